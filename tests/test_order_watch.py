"""As-of lookup and the watching streams against plain-Python passes over the feed."""

from __future__ import annotations

import collections
import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tarmac import reports
from tarmac.operators.asof import latest_earlier
from tarmac.streaming import order_watch
from tests import brute
from tests.conftest import data_dir

PREFIX = "live_orders_"
LATENESS = dt.timedelta(minutes=3)


def pair_of(channel):
    return channel[len(PREFIX):] if (channel or "").startswith(PREFIX) else None


def arrivals(ds, table):
    """Text messages in arrival order with ``o`` (the JSON object), ``at`` (event time) and
    ``late`` (behind the watermark of all timed messages before)."""
    out, seen = [], None
    for m in brute.rows(data_dir(ds), table):
        m["timestamp"] = brute.naive(m["timestamp"])
        out.append(m)
    for m in sorted(out, key=brute.arrival_key):
        m["o"] = brute.parse(m["value"]) if m["frame"] == "text" else None
        d = (m["o"] or {}).get("data")
        m["at"] = brute.event_time(d.get("datetime")) if isinstance(d, dict) else None
        m["late"] = bool(m["at"] and seen and m["at"] <= seen - LATENESS)
        if m["at"]:
            seen = max(seen or m["at"], m["at"])
    return sorted(out, key=brute.arrival_key), seen


@pytest.mark.parametrize("ds", ["sf0.01"])
def test_price_moves(spark, ds):
    expected, last = {}, collections.defaultdict(list)
    for m in arrivals(ds, "partitioned_feed")[0]:
        order = brute.strict(m)
        if order and order["event"] == "order_created":
            pair = pair_of(order["channel"])
            before = next((x for x in reversed(last[pair]) if x[0] < m["timestamp"]), (None, None))
            expected[m["partition"], m["offset"]] = (m["timestamp"], pair, order["id"], order["price"], *before)
            last[pair].append((m["timestamp"], order["price"]))
    rows = reports.order_price_moves(spark, data_dir(ds)).collect()
    assert {(r.partition, r.offset): tuple(r)[2:8] for r in rows} == expected and len(rows) == len(expected)
    assert all(r.price_change == (None if r.previous_price is None else r.price - r.previous_price)
               for r in rows)


def test_latest_earlier_over_many_blocks(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["hot"] * 8 + ["a", None]), rng.choice([None, *range(60)]), i, rng.random() < 0.5)
            for i in range(700)]
    df = spark.createDataFrame(rows, "k string, s long, i long, ask boolean").withColumn(
        "t", F.timestamp_seconds("s"))
    got = latest_earlier(df, "k", "t", ["i"], ["i"], answers=~F.col("ask"), partitions=9).collect()
    assert len(got) == len(rows)
    for r in got:
        known = [(s, i) for k, s, i, ask in rows if k == r.k and s is not None and r.s is not None
                 and s < r.s and not ask]
        assert (r.previous.i if r.previous else None) == max(known, default=(None, None))[1]


@pytest.mark.parametrize("ds", ["sf0.01"])
def test_short_lived_orders(spark, ds):
    sides = {"order_created": [], "order_deleted": []}
    for m in arrivals(ds, "partitioned_feed")[0]:
        order = brute.strict(m)
        if order and m["at"] and order["event"] in sides:
            sides[order["event"]].append((m, order))
    every, sure = {}, set()
    for c, created in sides["order_created"]:
        for d, deleted in sides["order_deleted"]:
            seconds = (d["at"] - c["at"]).total_seconds()
            if created["id"] == deleted["id"] and 0 <= seconds <= 600:
                key = c["partition"], c["offset"], d["partition"], d["offset"]
                every[key] = (created["id"], created["amount"], created["price"], seconds)
                sure |= {key} if not c["late"] and not d["late"] else set()
    rows = [tuple(r) for r in reports.short_lived_orders(spark, data_dir(ds)).collect()]
    got = {r[:4]: r[4:] for r in rows}
    assert len(got) == len(rows) and sure and sure <= got.keys()
    assert all(every[k] == v for k, v in got.items())


def test_bursts(spark):
    times, late = collections.defaultdict(list), set()
    messages, _ = arrivals("sf0.01", "feed_messages")
    newest = None
    for m in messages:
        pair = pair_of(m["o"].get("channel")) if m["o"] and isinstance(m["o"].get("channel"), str) else None
        if pair and m["at"]:
            times[pair].append(m["at"])
            if newest and m["at"] <= newest - LATENESS:
                late.add((pair, m["at"]))
            newest = max(newest or m["at"], m["at"])
    expected = {}
    for pair, found in times.items():
        burst = []
        for t in [*sorted(found), dt.datetime.max]:
            if burst and t - burst[-1] > dt.timedelta(seconds=10):
                if (burst[-1] + dt.timedelta(seconds=10) <= newest - LATENESS
                        and not any((pair, x) in late for x in burst)):
                    expected[pair, burst[0]] = (burst[-1], len(burst))
                burst = []
            burst.append(t)
    rows = reports.order_bursts(spark, data_dir("sf0.01")).collect()
    got = {(r.pair, r.started): (r.ended, r.messages) for r in rows}
    assert len(got) == len(rows) and expected
    assert {k: got.get(k) for k in expected} == expected


def test_repeats_are_passed_on_once_across_restarts(spark, tmp_path):
    messages, _ = arrivals("sf0.01", "feed_messages")
    timed = [m for m in messages if m["at"]]
    feed = spark.read.parquet(f"{data_dir('sf0.01')}/feed_messages.parquet")
    topic, out, ck = (str(tmp_path / x) for x in ("topic", "out", "ck"))
    cuts = [m["timestamp"] for m in messages[::len(messages) // 3]][1:3]
    for low, high in zip([dt.datetime.min.replace(year=1971), *cuts], [*cuts, dt.datetime(2100, 1, 1)]):
        feed.where((F.col("timestamp") >= F.lit(low)) & (F.col("timestamp") < F.lit(high))).write.mode(
            "append").parquet(topic)
        order_watch.start_feed_without_repeats(spark, topic, out, ck, every=None).awaitTermination()
    rows = spark.read.parquet(out).collect()
    got = {bytes(r.value): (r.event_time, r.partition, r.offset) for r in rows}
    assert len(got) == len(rows) < len(timed)
    assert {bytes(m["value"]) for m in timed if not m["late"]} <= got.keys()
    places = {(m["at"], m["partition"], m["offset"]): bytes(m["value"]) for m in timed}
    assert all(places[v] == k for k, v in got.items())
