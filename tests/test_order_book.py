"""The order book against a replay of the feed, message by message."""

from __future__ import annotations

import collections
import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tarmac.operators.intervals import aligned_blocks, figures_at_steps
from tarmac.plans.order_book import ORDER_EVENTS, order_book_per_minute
from tests import brute
from tests.conftest import data_dir

PREFIX = "live_orders_"


def replayed_book(messages):
    """Every minute's book from the state of all orders at that minute."""
    used = []
    for m in messages:
        m["timestamp"] = brute.naive(m["timestamp"])
        order = brute.strict(m)
        if order and order["event"] in ORDER_EVENTS:
            used.append((brute.arrival_key(m), order))
    used.sort(key=lambda x: x[0])
    book, standing, i = {}, {}, 0
    minute = used[0][0][0].replace(second=0, microsecond=0) if used else None
    while i < len(used):
        minute += dt.timedelta(minutes=1)
        while i < len(used) and used[i][0][0] < minute:
            order = used[i][1]
            standing[order["id"]] = order
            i += 1
        pairs = collections.defaultdict(list)
        for order in standing.values():
            if order["event"] != "order_deleted":
                channel = order["channel"] or ""
                pairs[channel[len(PREFIX):] if channel.startswith(PREFIX) else None].append(order)
        for pair, orders in pairs.items():
            prices = lambda kind: [o["price"] for o in orders if o["order_type"] == kind]
            book[minute, pair] = (max(prices(0), default=None), min(prices(1), default=None),
                                  len(orders), sum(o["amount"] for o in orders))
    return book


@pytest.mark.parametrize("ds,table", [("sf0.001", "feed_messages"), ("odd", "feed_messages"),
                                      ("sf0.001", "partitioned_feed")])
def test_book_equals_a_replay(spark, ds, table):
    expected = replayed_book(brute.rows(data_dir(ds), table))
    rows = order_book_per_minute(spark.read.parquet(f"{data_dir(ds)}/{table}.parquet")).collect()
    got = {(r.minute, r.pair): tuple(r)[2:] for r in rows}
    assert len(got) == len(rows)
    assert got.keys() == expected.keys()
    for k, (high, low, orders, amount) in expected.items():
        assert got[k][:3] == (high, low, orders)
        assert got[k][3] == pytest.approx(amount, rel=1e-9)


def test_no_messages(spark):
    feed = spark.read.parquet(f"{data_dir('sf0.001')}/feed_messages.parquet").limit(0)
    assert order_book_per_minute(feed).collect() == []


def test_blocks_cover_a_stretch_once_with_few_pieces(spark):
    rng = random.Random(3)
    stretches = [(a, a + rng.choice([-1, 0, 1, 5, 100, 5000])) for a in
                 (rng.randint(-300, 9000) for _ in range(300))]
    df = spark.createDataFrame(stretches, "a long, b long")
    for r in df.withColumn("blocks", aligned_blocks(F.col("a"), F.col("b"))).collect():
        steps = [x for p in r.blocks for x in range(p.block * p.size, (p.block + 1) * p.size)]
        assert sorted(steps) == list(range(r.a, r.b + 1))
        assert max(collections.Counter(p.size for p in r.blocks).values(), default=0) <= 2


def test_figures_combine_overlapping_rows(spark):
    df = spark.createDataFrame([("k", 1, 3, 5.0), ("k", 3, 4, 7.0), (None, 9, 9, 1.0), ("k", 5, 4, 9.0)],
                               "key string, a long, b long, v double")
    got = figures_at_steps(df, ["key"], "a", "b", "at", {
        "most": (F.max, F.col("v")), "all": (F.sum, F.col("v"))}).collect()
    assert {(r.key, r.at): (r.most, r["all"]) for r in got} == {
        ("k", 1): (5, 5), ("k", 2): (5, 5), ("k", 3): (7, 12), ("k", 4): (7, 7), (None, 9): (1, 1)}
