"""Different routes to the same answer agree."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tarmac import reports
from tarmac.operators.ranking import group_argmax, top_per_group
from tarmac.plans import airlines as air
from tarmac.plans import destinations as dest
from tarmac.plans import feed as fd
from tarmac.plans import landing as ld
from tarmac.schemas import FLIGHTS_SCHEMA
from tarmac.streaming.top_orders import RunningTopK, start_top_priced_orders
from tests.conftest import data_dir


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("ds", ["sf0.01", "odd"])
def test_argmax_aggregate_equals_window(spark, ds):
    flights = spark.read.schema(FLIGHTS_SCHEMA).parquet(f"{data_dir(ds)}/flights.parquet")
    airports = spark.read.parquet(f"{data_dir(ds)}/airports.parquet")
    counts = dest.destination_counts(flights, airports, ["year", "month"])
    agg = group_argmax(counts, ["year", "month"], "airport", "flights_count")
    win = top_per_group(counts, ["year", "month"],
                        [F.desc("flights_count"), F.asc_nulls_last("airport")], 1)
    assert _rows(agg.select("year", "month", "airport", "flights_count")) == \
        _rows(win.select("year", "month", "airport", "flights_count"))


@pytest.mark.parametrize("ds", ["sf0.01", "odd"])
def test_line_stage_equals_typed_means(spark, ds):
    lines = spark.read.parquet(f"{data_dir(ds)}/flight_lines.parquet")
    means, _ = air.airline_means_from_lines(lines)
    typed = ld.parse_flight_lines(lines)
    sql_side = (typed.where(F.col("departure_delay").isNotNull())
                .groupBy(F.coalesce("airline", F.lit("")).alias("iata_code"))
                .agg(F.avg("departure_delay").alias("avg_departure_delay"),
                     F.count("*").alias("accepted")))
    assert _rows(means) == _rows(sql_side)


def test_streamed_stats_equal_batch_on_closed_windows(spark):
    root = data_dir("sf0.01")
    streamed = reports.order_stats_per_minute(spark, root)
    batch = fd.order_stats_per_minute_batch(spark.read.parquet(f"{root}/feed_messages.parquet"))
    wm = fd.decoded(spark.read.parquet(f"{root}/feed_messages.parquet")).agg(
        F.max("event_time")).first()[0]
    closed = batch.where(F.col("window.end") <= F.lit(wm) - F.expr("INTERVAL 3 MINUTES"))
    assert _rows(streamed) == _rows(closed)


@pytest.mark.parametrize("pieces", [1, 4])
def test_running_top_k_independent_of_batching(spark, tmp_path, pieces):
    feed = spark.read.parquet(f"{data_dir('sf0.01')}/feed_messages.parquet")
    topic, state, ck = str(tmp_path / "t"), str(tmp_path / "s"), str(tmp_path / "c")
    n = feed.count()
    for i in range(pieces):
        feed.where((F.col("offset") >= i * n // pieces) & (F.col("offset") < (i + 1) * n // pieces)) \
            .coalesce(1).write.mode("append").parquet(topic)
    start_top_priced_orders(spark, topic, state, ck, every=None,
                            max_files_per_batch=1).awaitTermination()
    got = [tuple(r) for r in RunningTopK(spark, state).snapshot()
           .select("rank", "partition", "offset", "price").orderBy("rank").collect()]
    exp = (fd.strict_orders(feed).where("accepted")
           .orderBy(F.desc("price"), "timestamp", "partition", "offset").limit(10).collect())
    assert got == [(i + 1, r.partition, r.offset, r.price) for i, r in enumerate(exp)]
