"""Airport importance against a direct solution of its equations."""

from __future__ import annotations

import collections

import numpy as np
import pytest

from tarmac.plans.network import airport_importance
from tests import brute
from tests.conftest import data_dir


def solved(pairs):
    """Importance, departures and arrivals per code from a system of linear equations."""
    codes = sorted({c for p in pairs for c in p if c is not None})
    links = collections.Counter(p for p in pairs if None not in p)
    n, at = len(codes), {c: i for i, c in enumerate(codes)}
    flow = np.zeros((n, n))
    for (a, b), k in links.items():
        flow[at[b], at[a]] += k
    out = flow.sum(axis=0)
    step = np.where(out > 0, flow / np.where(out > 0, out, 1), 1 / n)
    x = np.linalg.solve(np.eye(n) - 0.85 * step, np.full(n, 0.15 / n))
    return {c: (x[i], out[i], flow[i].sum()) for c, i in at.items()}


def check(df, pairs):
    got = {r.airport: (r.importance, r.departures, r.arrivals) for r in df.collect()}
    expected = solved(pairs)
    assert got.keys() == expected.keys()
    for code, (importance, *flights) in expected.items():
        assert got[code][0] == pytest.approx(importance, rel=1e-6, abs=0)
        assert list(got[code][1:]) == flights
    assert sum(x for x, *_ in got.values()) == pytest.approx(1)


@pytest.mark.parametrize("ds", ["sf0.01", "odd"])
def test_sample_flights(spark, ds):
    flights = spark.read.parquet(f"{data_dir(ds)}/flights.parquet")
    check(airport_importance(flights), [(r["origin_airport"], r["destination_airport"])
                                        for r in brute.rows(data_dir(ds), "flights")])


@pytest.mark.parametrize("pairs", [
    [("A", "A")], [("A", None)], [("A", "B")], [("A", "B"), ("B", "A"), ("C", "c "), (None, None)],
    # Two rings with one link between them, and a chain that ends.
    [(f"x{i}", f"x{(i + 1) % 9}") for i in range(9)] * 50 + [(f"y{i}", f"y{(i + 1) % 7}") for i in range(7)] * 50
    + [("x0", "y0"), ("y3", "z1"), ("z1", "z2")]])
def test_made_up_networks(spark, pairs):
    df = spark.createDataFrame(pairs, "origin_airport string, destination_airport string")
    check(airport_importance(df), pairs)


def test_no_flights(spark):
    df = spark.createDataFrame([], "origin_airport string, destination_airport string")
    assert airport_importance(df).collect() == []
