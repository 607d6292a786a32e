"""Starting a topic by time, and batches bounded over interleaved partitions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tarmac.plans.feed import duplicate_feed_payloads

SINCE = dt.datetime(2025, 1, 7, tzinfo=dt.timezone.utc)


def test_one_payload_in_half_of_all_messages(spark):
    rows = spark.range(4000).select(
        F.lit(0).alias("partition"), F.col("id").alias("offset"), F.timestamp_seconds("id").alias("timestamp"),
        F.lit("text").alias("frame"), F.when(F.col("id") % 2 == 1, "again").otherwise(
            F.concat(F.lit("m"), F.col("id"))).cast("binary").alias("value"))
    got = duplicate_feed_payloads(rows).collect()
    assert [(bytes(r.value), r.copies, r.first_partition, r.first_offset) for r in got] == [(b"again", 2000, 0, 1)]
