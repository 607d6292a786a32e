"""Inputs that once stopped a job or changed a result, and the command line."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from tarmac.functions.feed import decode_declared, decode_strict
from tarmac.operators.ranking import group_argmax
from tarmac.plans import airlines as air
from tarmac.schemas import FEED_DDL, FLIGHT_COLUMN_NAMES
from tarmac.session import checkpoint_root
from tarmac.sinks import write_single_tsv
from tarmac.sources.files import scan_ready_partition
from tarmac.streaming.order_state import OrderStateTable

T0 = dt.datetime(2025, 1, 6, 12)


def messages(spark, texts, start=0):
    """Feed rows around made-up message texts."""
    return spark.createDataFrame(
        [("t", 0, start + i, T0 + dt.timedelta(seconds=start + i), "text", bytearray(t.encode()))
         for i, t in enumerate(texts)], FEED_DDL)


def order(id_="1", price="2", amount="3", when=1736164800, event="order_created"):
    return (f'{{"data": {{"id": {id_}, "order_type": 0, "amount": {amount}, "price": {price}, '
            f'"datetime": "{when}"}}, "channel": "live_orders_xy", "event": "{event}"}}')


def test_what_counts_as_json_and_as_whole(spark):
    good = order()
    cases = {good: True, good + " junk": False, good + good: False, good + "," + good: False,
             good.replace('"', "'"): False, order(price="NaN"): False, "[" + good + "]": False,
             good.replace('"id": 1', '"id": 5, "id": 1'): True,
             order("9.21e18"): True, order('"9.21e18"'): True, order("1e-30"): False,
             order('"1e-30"'): False, order('"1.5"'): False, order('"150e-1"'): True,
             order('"1.0000000000000000000000001"'): False, order('"9.3e18"'): False, order("0.0"): True}
    rows = decode_strict(messages(spark, list(cases)), ["offset"]).collect()
    assert {list(cases)[r.offset]: r.accepted for r in rows} == cases
    junk = [x for x, ok in cases.items() if not ok][:6]
    assert all(r.id is None for r in decode_declared(messages(spark, junk), ["offset"]).collect())


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_replayed_compaction_keeps_the_state(spark, tmp_path, adaptive):
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    try:
        batches = [messages(spark, [order(str(i + j)) for j in range(5)], 10 * i) for i in range(4)]
        table = OrderStateTable(spark, str(tmp_path / "state"), compact_every=4)
        for i, b in enumerate(batches):
            table.merge_batch(b, i)
        state = sorted(table.current().collect())
        OrderStateTable(spark, table.root, compact_every=4).merge_batch(batches[3], 3)
        assert sorted(table.current().collect()) == state and len(state) == 8
        # A base without its commit marker is left over from a crash and not read.
        (tmp_path / "state/base/upto=9").mkdir()
        assert sorted(table.current().collect()) == state
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)


def test_small_operators(spark, tmp_path):
    df = spark.createDataFrame([("a", "x", None), ("a", "y", 1), ("b", "z", None)],
                               "k string, label string, n int")
    assert [tuple(r) for r in group_argmax(df, ["k"], "label", "n").collect()] == [("a", "y", 1)]
    hour = tmp_path / "2025/01/06/13"
    hour.mkdir(parents=True)
    (hour / "_SUCCESS").touch()
    assert scan_ready_partition(spark, str(tmp_path), "2025/01/06/13", "a int").count() == 0
    write_single_tsv(spark.createDataFrame([(" Trail ",)], "name string"), str(tmp_path / "tsv"))
    assert spark.read.text(str(tmp_path / "tsv")).first().value.strip('"') == " Trail "


def test_clusters_need_a_shared_folder():
    class Conf:
        get = staticmethod(lambda key, default=None: default)

    class Context:
        master = "spark://host:7077"
        getCheckpointDir = staticmethod(lambda: None)

    class Session:
        conf, sparkContext = Conf, Context

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(Session)


def test_catalog_over_csv_files(spark, tmp_path):
    (tmp_path / "flights.csv").write_text(
        ",".join(FLIGHT_COLUMN_NAMES).upper() + "\n" + "2024,1,1,1,AA,7,N1,X,Y,900,910,10" + "," * 19 + "\n")
    (tmp_path / "airlines.csv").write_text("IATA_CODE,AIRLINE\nAA,Alder Air\n")
    counts = air.register_flight_catalog(spark, "csv_case_db", str(tmp_path / "flights.csv"),
                                         str(tmp_path / "airlines.csv"), "csv")
    assert {tuple(r) for r in counts.collect()} == {("flights", 1), ("airlines", 1)}
    assert air.airline_delay_table(spark, "csv_case_db").first().avg_departure_delay == 10.0
