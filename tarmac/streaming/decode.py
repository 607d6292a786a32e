"""Streaming decode of the raw feed into a typed Parquet table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tarmac.plans.feed import decode_order_feed
from tarmac.sources.topic import scan_topic
from tarmac.streaming.runner import start

DECODED_SCHEMA = ("partition int, offset bigint, timestamp timestamp, id bigint, "
                  "order_type bigint, amount double, price double, channel string, "
                  "event string, event_time timestamp")


def start_decode(spark: SparkSession, source: str, output: str, checkpoint: str,
                 every: str | None = "10 seconds", **intake) -> StreamingQuery:
    """Append every message, decoded with the declared schema, to ``output``."""
    return start(decode_order_feed(scan_topic(spark, source, **intake)), "parquet", output, checkpoint, every)


def read_decoded(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.schema(DECODED_SCHEMA).parquet(output)
