"""Small hand-built inputs with known answers, including odd rows.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from tarmac.plans import airlines as air
from tarmac.plans import destinations as dest
from tarmac.plans import feed as fd
from tarmac.plans import flight_stats as fs
from tarmac.plans import landing as ld
from tarmac.schemas import FEED_DDL, FLIGHT_COLUMNS, FLIGHTS_SCHEMA
from tarmac.sources.files import NotReady

HEADER = ",".join(n.upper() for n, _ in FLIGHT_COLUMNS)


def _line(airline="XX", delay="", dest="AAA", year="2024", month="1", day="1", extra=None):
    f = [""] * 31
    f[0], f[1], f[2], f[4], f[8], f[11] = year, month, day, airline, dest, delay
    for i, v in (extra or {}).items():
        f[i] = v
    return ",".join(f)


def _lines(spark, values, path="landing/flights/2024/01/02/10/a.csv"):
    rows = [(path, 1, HEADER)] + [(path, i + 2, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "path string, line_no int, value string")


@pytest.fixture
def delay_inputs(spark):
    lines = _lines(spark, [_line("A1", "10"), _line("A1", "30"), _line("A1", ""),
                           _line("B2", "20"), _line("C3", "-5"), _line("C3", "late"),
                           _line("D4", ""), _line("Z9", "50")])
    airlines = spark.createDataFrame(
        [("A1", "Alder Air", 2), ("B2", "Birch Air", 3), ("C3", "Cedar Air", 4), ("D4", "Dune Air", 5)],
        "iata_code string, airline string, line_no int")
    return lines, airlines


def test_delay_counters_and_top3(spark, delay_inputs, tmp_path):
    lines, airlines = delay_inputs
    res = air.top_delayed_airlines_job(spark, lines, airlines, str(tmp_path / "stage"),
                                       str(tmp_path / "out"), k=3)
    assert res.counters == {"read": 8, "accepted": 5, "dropped": 3}
    got = [(r.airline, r.avg_departure_delay) for r in res.top.orderBy("rank").collect()]
    assert got == [("NOT-FOUND", 50.0), ("Alder Air", 20.0), ("Birch Air", 20.0)]
    text = "".join(open(os.path.join(tmp_path / "out", f)).read()
                   for f in sorted(os.listdir(tmp_path / "out")) if f.startswith("part-"))
    assert text == "NOT-FOUND\t50.0\nAlder Air\t20.0\nBirch Air\t20.0\n"
    with pytest.raises(Exception):
        air.top_delayed_airlines_job(spark, lines, airlines, str(tmp_path / "stage2"),
                                     str(tmp_path / "out"), k=3)


def test_delay_ties_collapse(spark, delay_inputs, tmp_path):
    lines, airlines = delay_inputs
    res = air.top_delayed_airlines_job(spark, lines, airlines, str(tmp_path / "s"),
                                       str(tmp_path / "o"), k=3, collapse_ties=True)
    got = [(r.airline, r.avg_departure_delay) for r in res.top.orderBy("rank").collect()]
    assert got == [("NOT-FOUND", 50.0), ("Alder Air", 20.0), ("Cedar Air", -5.0)]


def test_sql_table_limit_before_join(spark, tmp_path):
    flights = spark.createDataFrame(
        [("A1", 10), ("A1", 30), ("A1", None), ("B2", 20), ("C3", -5), ("D4", None), ("Z9", 50)],
        "airline string, departure_delay int")
    full = flights.select(*[F.col(n) if n in ("airline", "departure_delay")
                            else F.lit(None).cast(t).alias(n) for n, t in FLIGHT_COLUMNS])
    airlines = spark.createDataFrame(
        [("A1", "Alder Air"), ("B2", "Birch Air"), ("C3", "Cedar Air"), ("D4", "Dune Air")],
        "iata_code string, airline string")
    fpath, apath = str(tmp_path / "flights"), str(tmp_path / "airlines")
    full.write.parquet(fpath)
    airlines.write.parquet(apath)
    db = "small_case_db"
    counts = {r.table_name: r.row_count
              for r in air.register_flight_catalog(spark, db, fpath, apath).collect()}
    assert counts == {"flights": 7, "airlines": 4}
    assert air.register_flight_catalog(spark, db, fpath, apath).count() == 2
    k3 = {r.iata_code for r in air.airline_delay_table(spark, db, k=3).collect()}
    assert k3 == {"A1", "B2"}
    k5 = {(r.iata_code, r.avg_departure_delay) for r in air.airline_delay_table(spark, db, k=5).collect()}
    assert k5 == {("A1", 20.0), ("B2", 20.0), ("C3", -5.0), ("D4", None)}
    stored = air.store_airline_delay_table(spark, db, "delays", str(tmp_path / "table"),
                                           air.airline_delay_table(spark, db, k=3))
    assert {r.iata_code for r in stored.collect()} == {"A1", "B2"}


def test_busiest_destination_small(spark):
    rows = [(2024, 1, "NNA"), (2024, 1, "NNB"), (2024, 1, "EEE"), (2024, 2, "SSS"),
            (2024, 2, "EEE"), (2024, 2, "XXX"), (2024, 2, "XXX"), (2024, 3, "XXX"), (2025, 1, "SSS")]
    flights = spark.createDataFrame(rows, "year int, month int, destination_airport string")
    airports = spark.createDataFrame(
        [("NNA", "North Field"), ("NNB", "North Field"), ("EEE", "East Field"),
         ("SSS", "South Field, Main")], "iata_code string, airport string")
    got = {tuple(r) for r in dest.busiest_destination_by_month(flights, airports).collect()}
    assert got == {(2024, 1, "North Field", 2), (2024, 2, "East Field", 1),
                   (2025, 1, "South Field, Main", 1)}


def _feed_rows(spark, payloads, start=dt.datetime(2024, 1, 1)):
    rows = [("t", 0, i, start + dt.timedelta(seconds=i), "text", bytearray(p.encode()))
            for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, FEED_DDL)


ORDERS = [  # made-up order messages; offset = position
    '{"data":{"id":1,"order_type":0,"datetime":"1704067200","amount":1,"price":10}}',
    '{"data":{"id":2,"order_type":1,"datetime":"1704067259","amount":3,"price":20}}',
    '{"data":{"id":3,"order_type":0,"datetime":"1704067260","amount":2,"price":20}}',
    '{"data":{"id":"4","order_type":"1","datetime":"1704067320","amount":"1","price":"30"}}',
    '{"event":"ack","data":{}}',
    '{broken',
]


def test_order_stats_batch_small(spark):
    got = {r.window.start.minute: (r["count"], r.average_price, r.total_sale)
           for r in fd.order_stats_per_minute_batch(_feed_rows(spark, ORDERS)).collect()}
    assert got == {0: (2, 15.0, 120.0), 1: (1, 20.0, 40.0), 2: (0, None, None)}
    notional = {r.window.start.minute: r.notional
                for r in fd.order_notional_per_minute(_feed_rows(spark, ORDERS)).collect()}
    assert notional == {0: 70.0, 1: 40.0}


def test_strict_decode_and_top2(spark):
    feed = _feed_rows(spark, ORDERS)
    acc = {r.offset: r.id for r in fd.decode_orders_strict(feed).collect()}
    assert acc == {0: 1, 1: 2, 2: 3, 3: 4}
    top = fd.top_priced_orders_per_pair(feed, k=2).orderBy("rank").collect()
    assert [r.id for r in top] == [4, 2]


def test_odd_json_values(spark):
    payloads = [  # made-up edge cases
        '{"data":{"id":1.0,"order_type":"2","amount":"NaN","price":1e400,"datetime":" 1704067200 "}}',
        '{"data":{"id":99999999999999999999,"order_type":0,"amount":1,"price":2,"datetime":1704067200}}',
        '[{"data":{"id":1}}]',
        '{"data":{"id":5,"order_type":0,"amount":1,"price":2,"datetime":"1704067200.5"}}',
    ]
    d = {r.offset: r for r in fd.decode_order_feed(_feed_rows(spark, payloads)).collect()}
    assert (d[0].id, d[0].order_type, d[0].amount, d[0].price) == (None, None, None, float("inf"))
    assert d[0].event_time == dt.datetime(2024, 1, 1)
    assert (d[1].id, d[1].order_type, d[1].event_time) == (None, 0, None)
    assert d[2].id is None
    assert (d[3].id, d[3].event_time) == (5, None)
    strict = {r.offset for r in fd.decode_orders_strict(_feed_rows(spark, payloads)).collect()}
    assert strict == {3}


def test_landing_line_oddities(spark):
    values = [
        _line("A1", " 12") + "\r",
        _line("A1", "+7"),
        _line("A1", "5.0"),
        _line("A1", "７"),
        "",
        "\r",
        _line("A1", "3", extra={25: '"A, ATC"'}),
        "2024,1,1,1,A1",
    ]
    lines = _lines(spark, values)
    c = ld.flight_parse_counters(lines).collect()[0]
    assert (c.lines, c.headers, c.blank, c.accepted, c.dropped) == (9, 1, 2, 3, 3)
    typed = {r.line_no: r for r in ld.parse_flight_lines(lines).collect()}
    assert typed[2].departure_delay == 12 and typed[3].departure_delay == 7
    assert typed[4].departure_delay is None and typed[5].departure_delay is None
    assert typed[8].cancellation_reason == "A, ATC" and typed[8].departure_delay == 3
    assert typed[9].airline == "A1" and typed[9].departure_delay is None
    assert set(typed) == {2, 3, 4, 5, 8, 9}


def test_marker_gated_hour_files(spark, tmp_path):
    root = tmp_path / "landing"
    for hour, marked in (("2024/01/02/10", True), ("2024/01/02/11", False)):
        d = root / hour
        d.mkdir(parents=True)
        (d / "a.csv").write_text(HEADER + "\n" + _line("A1", "1", "AAA") + "\n"
                                 + _line("A1", "2", "BBB") + "\n" + _line("A1", "3", "AAA") + "\n")
        if marked:
            (d / "_SUCCESS").write_text("")
    airports = spark.createDataFrame([("AAA", "Alpha"), ("BBB", "Beta")], "iata_code string, airport string")
    out = str(tmp_path / "out")
    rep = ld.run_hour_report(spark, str(root), "2024/01/02/10", airports, out)
    assert [tuple(r) for r in rep.collect()] == [(2024, 1, "Alpha", 2)]
    with pytest.raises(NotReady):
        ld.read_landing_hour(spark, str(root), "2024/01/02/11")
    ld.run_hour_report(spark, str(root), "2024/01/02/10", airports, out)
    assert os.listdir(out) == ["2024-01-02-10"]
    checks = {r.path.rsplit("/", 1)[-1]: (r.raw_lines, r.table_rows, r.difference)
              for r in ld.reconcile_files(spark, str(root / "2024/01/02/10" / "*.csv"),
                                          ld.read_landing_hour(spark, str(root), "2024/01/02/10"))
              .collect()}
    assert checks == {"a.csv": (4, 3, 0)}
    (root / "2024/01/02/12").mkdir(parents=True)
    (root / "2024/01/02/12/_SUCCESS").write_text("")
    assert ld.read_landing_hour(spark, str(root), "2024/01/02/12").count() == 0


def test_flights_schema_is_declared():
    assert [f.name for f in FLIGHTS_SCHEMA.fields][:5] == ["year", "month", "day", "day_of_week", "airline"]


def test_templates_take_values_literally(spark):
    from tarmac.functions.text import fill_template, replace_with_template
    df = spark.createDataFrame([("a$1\\b", "hello world")], "v string, content string")
    row = df.select(fill_template("<${x}>", "${x}", "v").alias("f"),
                    replace_with_template("content", "^.*$", "[${x}]", x=F.col("v")).alias("r")).first()
    assert row.f == "<a$1\\b>"
    assert row.r == "[a$1\\b]"


def test_scan_lines_numbers_lines_per_file(spark, tmp_path):
    from tarmac.sources.files import scan_lines
    (tmp_path / "a.csv").write_bytes(b"H\r\nx,1\r\n\r\ny,2\r\n")
    (tmp_path / "b.csv").write_bytes(b"H\nz,3")
    got = sorted((r.path.rsplit("/", 1)[-1], r.line_no, r.value)
                 for r in scan_lines(spark, str(tmp_path / "*.csv")).collect())
    assert got == [("a.csv", 1, "H\r"), ("a.csv", 2, "x,1\r"), ("a.csv", 3, "\r"),
                   ("a.csv", 4, "y,2\r"), ("b.csv", 1, "H"), ("b.csv", 2, "z,3")]
    counters = ld.flight_parse_counters(scan_lines(spark, str(tmp_path / "a.csv"))).first()
    assert (counters.lines, counters.headers, counters.blank) == (4, 1, 1)


def test_scan_lines_numbers_across_many_splits(spark, tmp_path):
    from tarmac.sources.files import scan_lines
    rng = random.Random(7)
    want = []
    for name in ("big.csv", "small.csv", "empty.csv"):
        n = {"big.csv": 400, "small.csv": 3, "empty.csv": 0}[name]
        lines = ["".join(rng.choice("ab,\r ") for _ in range(rng.randint(0, 40))) for _ in range(n)]
        (tmp_path / name).write_bytes(("\n".join(lines) + ("\n" if lines else "")).encode())
        want += [(name, i + 1, v) for i, v in enumerate(lines)]
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256")
    try:
        assert spark.read.text(str(tmp_path / "big.csv")).rdd.getNumPartitions() > 10
        df = scan_lines(spark, str(tmp_path / "*.csv"))
        got = sorted((r.path.rsplit("/", 1)[-1], r.line_no, r.value) for r in df.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == sorted(want)


def test_hour_reports_rerun_replaces_only_that_hour(spark, tmp_path):
    out = str(tmp_path / "hourly")
    first = spark.createDataFrame([("2025/01/06/10", 2025, 1, "Alpha", 2), ("2025/01/06/11", 2025, 1, "Beta", 5)],
                                  "hour string, year int, month int, airport string, flights_count bigint")
    ld.write_hour_reports(first, out)
    rerun = spark.createDataFrame([("2025/01/06/11", 2025, 1, "Gamma", 7)],
                                  "hour string, year int, month int, airport string, flights_count bigint")
    ld.write_hour_reports(rerun, out)
    got = sorted(tuple(r) for r in ld.read_hour_reports(spark, out).collect())
    assert got == [("2025/01/06/10", 2025, 1, "Alpha", 2), ("2025/01/06/11", 2025, 1, "Gamma", 7)]
    folders = [p for p in os.listdir(out) if p.startswith("hour=")]
    assert len(folders) == 2
    assert all(len([f for f in os.listdir(os.path.join(out, p)) if f.startswith("part-")]) == 1
               for p in folders)


def test_strict_number_rules(spark):
    def msg(id_, price):  # made-up order messages
        return '{"data":{"id":%s,"order_type":0,"amount":1,"price":%s}}' % (id_, price)
    payloads = [msg("1.0", "2"), msg('"5.0"', '"2.5"'), msg("1.5", "2"), msg('"1e3"', "2"),
                msg("7", "1e400"), msg("7", '"NaN"'), msg("99999999999999999999", "2"),
                msg('" 8"', "2"), msg("-3", "-0.5")]
    got = {r.offset: (r.id, r.price) for r in fd.decode_orders_strict(_feed_rows(spark, payloads)).collect()}
    assert got == {0: (1, 2.0), 1: (5, 2.5), 3: (1000, 2.0), 7: (8, 2.0), 8: (-3, -0.5)}


def test_duplicate_summary_tells_nulls_and_empty_texts_apart(spark):
    def flight(**values):
        return tuple(values.get(n) for n, _ in FLIGHT_COLUMNS)

    may, june = {"year": 2024, "month": 5}, {"year": 2024, "month": 6}
    rows = [flight(**may, taxi_in=5), flight(**may, taxi_out=5),
            flight(**may, airline="AB"), flight(**may, tail_number="AB"),
            flight(**may, airline="A", tail_number="B"), flight(**may, airline=""), flight(**may),
            *[flight(**june, airline="AB", departure_delay=0)] * 3, *[flight(**june)] * 2,
            flight(**june, airline="ab"), flight(), flight(), flight(year=5), flight(month=5)]
    found = fs.flight_duplicate_summary(spark.createDataFrame(rows, FLIGHTS_SCHEMA))
    assert {tuple(r) for r in found.collect()} == {
        (2024, 5, 7, 7, 0, 0), (2024, 6, 6, 3, 3, 2), (None, None, 2, 1, 1, 1),
        (5, None, 1, 1, 0, 0), (None, 5, 1, 1, 0, 0)}
    assert fs.flight_duplicate_summary(spark.createDataFrame([], FLIGHTS_SCHEMA)).count() == 0
