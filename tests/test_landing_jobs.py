"""Landing-line jobs against a plain-Python parse of the same lines."""

from __future__ import annotations

import collections
import datetime as dt
import re

import pytest

from tarmac import reports
from tarmac.plans import landing as ld
from tarmac.schemas import FLIGHT_COLUMNS
from tests import brute
from tests.conftest import data_dir

DATASETS = ["sf0.01", "odd"]


def _typed(line: dict) -> dict:
    fields = brute.csv_fields(brute.text_of(line))
    out = {"path": line["path"], "line_no": line["line_no"]}
    for i, (name, typ) in enumerate(FLIGHT_COLUMNS):
        raw = fields[i] if i < len(fields) else None
        if typ == "int":
            out[name] = brute.strict_int(raw)
        else:
            out[name] = raw if raw not in (None, "") else None
    return out


def _lines(ds):
    return brute.rows(data_dir(ds), "flight_lines")


@pytest.mark.parametrize("ds", DATASETS)
def test_load_flight_lines(spark, ds):
    exp = {(t["path"], t["line_no"]): t for t in map(_typed, filter(brute.is_data, _lines(ds)))}
    df = ld.parse_flight_lines(spark.read.parquet(f"{data_dir(ds)}/flight_lines.parquet"))
    got = {(r.path, r.line_no): r.asDict() for r in df.collect()}
    assert set(got) == set(exp)
    for k, e in exp.items():
        assert got[k] == e, k


@pytest.mark.parametrize("ds", DATASETS)
def test_reconcile_and_late_lines(spark, ds):
    lines = _lines(ds)
    raw = collections.Counter(l["path"] for l in lines)
    typed = collections.Counter(l["path"] for l in lines if brute.is_data(l))
    got = {r.path: (r.raw_lines, r.table_rows, r.difference)
           for r in reports.reconcile_flight_loads(spark, data_dir(ds)).collect()}
    assert got == {p: (n, typed[p], n - 1 - typed[p]) for p, n in raw.items()}

    late = collections.defaultdict(list)
    for l in filter(brute.is_data, lines):
        t = _typed(l)
        try:
            d = dt.date(t["year"], t["month"], t["day"])
        except (TypeError, ValueError):
            continue
        folder = l["path"].rsplit("/", 1)[0]
        fdate = dt.datetime.strptime("/".join(folder.split("/")[-4:-1]), "%Y/%m/%d").date()
        if (fdate - d).days > 1:
            late["/".join(folder.split("/")[-4:])].append(d)
    exp = {h: (len(v), min(v)) for h, v in late.items()}
    got = {r.hour: (r.late_lines, r.oldest_date)
           for r in reports.late_landing_flights(spark, data_dir(ds)).collect()}
    assert got == exp


def _kind(values: list[str]) -> str:
    vals = [v for v in values if v not in (None, "")]
    if not vals:
        return "STRING"
    ints = [v for v in vals if re.fullmatch(r"[+-]?[0-9]+", v)]
    if len(ints) == len(vals):
        if all(-2**31 <= int(v) < 2**31 for v in vals):
            return "INT"
        if all(-2**63 <= int(v) < 2**63 for v in vals):
            return "BIGINT"
    if all(re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", v) for v in vals):
        return "DOUBLE"
    return "STRING"


@pytest.mark.parametrize("ds", DATASETS)
def test_infer_landing_schema(spark, ds):
    lines = _lines(ds)
    header = brute.text_of(next(l for l in lines if l["line_no"] == 1)).split(",")
    cols = collections.defaultdict(list)
    for l in filter(brute.is_data, lines):
        for i, v in enumerate(brute.csv_fields(brute.text_of(l))[:len(header)]):
            cols[i].append(v)
    exp = {(i, n, _kind(cols[i])) for i, n in enumerate(header)}
    got = {tuple(r) for r in reports.infer_landing_schema(spark, data_dir(ds)).collect()}
    assert got == exp


@pytest.mark.parametrize("ds", DATASETS)
def test_hourly_destination_report(spark, ds):
    markers = {m["path"].rsplit("/", 1)[0] for m in brute.rows(data_dir(ds), "landing_markers")}
    airports = brute.rows(data_dir(ds), "airports")
    names = collections.defaultdict(list)
    for a in airports:
        if a["iata_code"] is not None:
            names[a["iata_code"]].append(a["airport"])
    counts = collections.Counter()
    for l in filter(brute.is_data, _lines(ds)):
        folder = l["path"].rsplit("/", 1)[0]
        if folder not in markers:
            continue
        t = _typed(l)
        for n in names.get(t["destination_airport"], []):
            counts[("/".join(folder.split("/")[-4:]), t["year"], t["month"], n)] += 1
    best = {}
    for (h, y, m, n), c in counts.items():
        key = (-c, n is None, n or "")
        if (h, y, m) not in best or key < best[(h, y, m)][0]:
            best[(h, y, m)] = (key, n, c)
    exp = {(h, y, m, n, c) for (h, y, m), (_, n, c) in best.items()}
    got = {tuple(r) for r in reports.hourly_destination_report(spark, data_dir(ds)).collect()}
    assert got == exp


@pytest.mark.parametrize("ds", DATASETS)
def test_enrich_flights_keeps_every_row(spark, ds):
    flights = brute.rows(data_dir(ds), "flights")
    df = reports.enrich_flights(spark, data_dir(ds))
    assert df.count() == len(flights)
    al = {}
    for a in brute.rows(data_dir(ds), "airlines"):
        code = (a["iata_code"] or "").strip("".join(map(chr, range(33))))
        if code and (code not in al or a["line_no"] > al[code][0]):
            al[code] = (a["line_no"], (a["airline"] or "").strip("".join(map(chr, range(33)))))
    got = collections.Counter((r.airline, r.airline_name) for r in df.select("airline", "airline_name").collect())
    exp = collections.Counter((f["airline"], (al[f["airline"]][1] or "NOT-FOUND")
                               if f["airline"] in al else "NOT-FOUND") for f in flights)
    assert got == exp
