"""Streaming jobs equal their batch forms; restarts and replays change nothing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tarmac import reports
from tarmac.plans import feed as fd
from tarmac.streaming.order_state import OrderStateTable
from tarmac.streaming.top_orders import RunningTopK, start_top_priced_orders
from tests.conftest import data_dir


def _feed(spark, ds):
    return spark.read.parquet(f"{data_dir(ds)}/feed_messages.parquet")


def _same(a, b):
    assert a.columns == b.columns
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("ds", ["sf0.001", "odd"])
def test_stream_decode_equals_batch(spark, ds):
    _same(reports.decode_order_feed(spark, data_dir(ds)), fd.decode_order_feed(_feed(spark, ds)))


@pytest.mark.parametrize("ds", ["sf0.001", "odd"])
def test_stream_order_state_equals_batch(spark, ds):
    _same(reports.latest_order_state(spark, data_dir(ds)), fd.latest_order_state(_feed(spark, ds)))


def test_archive_holds_every_text_message(spark):
    got = reports.archive_feed(spark, data_dir("sf0.001"))
    _same(got, fd.archive_rows(_feed(spark, "sf0.001")))


def test_order_state_replay_is_idempotent(spark, tmp_path):
    feed = _feed(spark, "sf0.001")
    table = OrderStateTable(spark, str(tmp_path / "state"))
    first = feed.where(F.col("offset") < 300)
    rest = feed.where(F.col("offset") >= 300)
    table.merge_batch(first, 0)
    table.merge_batch(rest, 1)
    before = table.current()
    _same(before, fd.latest_order_state(feed))
    table.merge_batch(rest, 1)
    _same(table.current(), fd.latest_order_state(feed))
    table.compact(1)
    _same(table.current(), fd.latest_order_state(feed))


def test_running_top_k_survives_restart_and_replay(spark, tmp_path):
    feed = _feed(spark, "sf0.01")
    topic, state, ck = str(tmp_path / "topic"), str(tmp_path / "state"), str(tmp_path / "ck")
    feed.where(F.col("offset") < 2500).write.parquet(topic)
    start_top_priced_orders(spark, topic, state, ck, every=None).awaitTermination()
    feed.where(F.col("offset") >= 2500).write.mode("append").parquet(topic)
    start_top_priced_orders(spark, topic, state, ck, every=None).awaitTermination()
    snap = [tuple(r) for r in RunningTopK(spark, state).snapshot()
            .select("rank", "partition", "offset", "price").orderBy("rank").collect()]
    exp = (fd.strict_orders(feed).where("accepted")
           .orderBy(F.desc("price"), "timestamp", "partition", "offset").limit(10)
           .select("partition", "offset", "price").collect())
    assert [r[1:] for r in snap] == [(r.partition, r.offset, r.price) for r in exp]
    tk = RunningTopK(spark, state)
    last = tk.latest_id()
    tk.process(feed.where(F.col("offset") >= 2500), last)
    again = RunningTopK(spark, state).snapshot().select("rank", "partition", "offset", "price")
    assert [tuple(r) for r in again.orderBy("rank").collect()] == snap
    counts = RunningTopK(spark, state).counts().collect()[0]
    n_acc = fd.strict_orders(feed).where("accepted").count()
    assert counts.accepted == n_acc
    assert counts.accepted + counts.rejected == feed.count()


def test_order_state_compacts_as_it_goes(spark, tmp_path):
    feed = _feed(spark, "sf0.001")
    table = OrderStateTable(spark, str(tmp_path / "state"), compact_every=2)
    for i, lo in enumerate(range(0, 600, 100)):
        table.merge_batch(feed.where((F.col("offset") >= lo) & (F.col("offset") < lo + 100)), i)
    _same(table.current(), fd.latest_order_state(feed))
    assert os.listdir(tmp_path / "state" / "log") == []
    assert sorted(os.listdir(tmp_path / "state" / "base")) == ["upto=1", "upto=3", "upto=5"]
