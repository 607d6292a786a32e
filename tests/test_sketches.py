"""Approximate reports stay within their stated error bounds."""

from __future__ import annotations

import collections

import pytest

from tarmac import reports
from tests import brute
from tests.conftest import data_dir


@pytest.mark.parametrize("ds", ["sf0.01", "odd"])
def test_distinct_tails_within_five_percent(spark, ds):
    tails = collections.defaultdict(set)
    for f in brute.rows(data_dir(ds), "flights"):
        if f["tail_number"] is not None:
            tails[f["airline"]].add(f["tail_number"])
    got = {r.airline: r.tails_estimate
           for r in reports.approx_distinct_aircraft_by_airline(spark, data_dir(ds)).collect()}
    assert set(got) == set(tails)
    for k, v in tails.items():
        assert abs(got[k] - len(v)) <= 0.05 * len(v)


@pytest.mark.parametrize("ds", ["sf0.01", "odd"])
def test_quantiles_within_rank_error(spark, ds):
    delays = collections.defaultdict(list)
    for f in brute.rows(data_dir(ds), "flights"):
        if f["departure_delay"] is not None:
            delays[f["airline"]].append(f["departure_delay"])
    rows = reports.approx_delay_quantiles_by_airline(spark, data_dir(ds)).collect()
    assert {r.airline for r in rows} == set(delays)
    for r in rows:
        vals = delays[r.airline]
        n = len(vals)
        assert r.delays == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in vals
            below = sum(x < v for x in vals)
            at_or_below = sum(x <= v for x in vals)
            assert below < q * n + 0.01 * n and at_or_below >= q * n - 0.01 * n


@pytest.mark.parametrize("ds", ["sf0.01", "odd"])
def test_heavy_hitters(spark, ds):
    counts = collections.Counter(f["destination_airport"] for f in brute.rows(data_dir(ds), "flights")
                                 if f["destination_airport"] is not None)
    tenth = sorted(counts.values(), reverse=True)[:10][-1]
    rows = reports.approx_busiest_destinations(spark, data_dir(ds)).collect()
    assert len(rows) == min(10, len(counts))
    assert len({r.destination_airport for r in rows}) == len(rows)
    for r in rows:
        exact = counts[r.destination_airport]
        assert exact >= 0.98 * tenth
        assert abs(r.flights_estimate - exact) <= 0.01 * exact


@pytest.mark.parametrize("ds", ["sf0.01", "odd"])
def test_distinct_order_ids_per_hour(spark, ds):
    ids = collections.defaultdict(set)
    for m in brute.rows(data_dir(ds), "feed_messages"):
        d = brute.declared(m["value"])
        if d["event_time"] is not None and d["id"] is not None:
            ids[d["event_time"].replace(minute=0, second=0)].add(d["id"])
    got = {r.hour: r.ids_estimate
           for r in reports.approx_distinct_orders_per_hour(spark, data_dir(ds)).collect()}
    assert set(got) == set(ids)
    for k, v in ids.items():
        assert abs(got[k] - len(v)) <= 0.05 * len(v)
