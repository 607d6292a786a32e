"""Streams that watch the order feed: short-lived orders, bursts and repeated messages.

All of them keep state only as long as the watermark allows, which trails the greatest event
time seen by the allowed lateness.  State and progress are in the checkpoint, so a restart
goes on with open orders, open bursts and known messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarmac.functions.feed import decode_strict, pair_of_channel
from tarmac.sources.topic import scan_topic
from tarmac.streaming.runner import start

PLACE = ["partition", "offset"]


def _timed(messages: DataFrame, keep: list[str], lateness: str, used: str = "true") -> DataFrame:
    """Decoded text messages with an event time for which ``used`` holds; they alone move the
    watermark."""
    text = messages.where(F.col("frame") == "text")
    return (decode_strict(text, keep).withColumn("pair", pair_of_channel("channel"))
            .where(F.col("v_json") & F.col("event_time").isNotNull() & F.expr(used))
            .withWatermark("event_time", lateness))


def short_lived_orders(created: DataFrame, deleted: DataFrame, within: int = 600,
                       lateness: str = "3 minutes") -> DataFrame:
    """Created orders with their deletion at most ``within`` seconds later.

    Both frames are the same feed, read once for each side.  Repeated messages give every
    combination; amount and price are those of the creation.
    """
    def side(messages: DataFrame, event: str, name: str) -> DataFrame:
        d = _timed(messages, PLACE, lateness, f"accepted AND event = '{event}'")
        return d.select(*[F.col(c).alias(f"{name}_{c}") for c in (*PLACE, "id", "event_time")],
                        *(["amount", "price"] if name == "created" else []))

    # With a bound on both times Spark knows when an open order can't match any more.
    match = F.expr(f"""created_id = deleted_id AND deleted_event_time >= created_event_time
                       AND deleted_event_time <= created_event_time + INTERVAL {int(within)} SECONDS""")
    seconds = F.unix_seconds("deleted_event_time") - F.unix_seconds("created_event_time")
    return side(created, "order_created", "created").join(
        side(deleted, "order_deleted", "deleted"), match).select(
        "created_partition", "created_offset", "deleted_partition", "deleted_offset",
        F.col("created_id").alias("id"), "amount", "price", seconds.alias("seconds_open"))


def order_bursts(messages: DataFrame, silence: str = "10 seconds", lateness: str = "3 minutes") -> DataFrame:
    """Per trading pair, stretches of messages that end when it falls silent.

    Messages at most ``silence`` apart in event time are in one burst.
    """
    return (_timed(messages, [], lateness, "pair != ''").groupBy("pair", F.session_window("event_time", silence).alias("w"))
            .agg(F.max("event_time").alias("ended"), F.count("*").alias("messages"))
            .select("pair", F.col("w.start").alias("started"), "ended", "messages"))


def feed_without_repeats(messages: DataFrame, lateness: str = "3 minutes") -> DataFrame:
    """Each different message with an event time once, however often it is sent.

    Copies have one event time, so once it lies behind the watermark further copies are
    late and the message can be forgotten.  Only a digest of it is remembered.
    """
    d = _timed(messages, [*PLACE, "value"], lateness).withColumn("digest", F.sha2("value", 256))
    return d.dropDuplicates(["digest", "event_time"]).select("value", "event_time", *PLACE)


def start_short_lived_orders(spark: SparkSession, source: str, output: str, checkpoint: str,
                             every: str | None = "10 seconds", within: int = 600,
                             lateness: str = "3 minutes", **intake) -> StreamingQuery:
    """Append matches to Parquet at ``output`` as they are found."""
    sides = [scan_topic(spark, source, **intake) for _ in range(2)]
    return start(short_lived_orders(*sides, within, lateness), "parquet", output, checkpoint, every)


def start_order_bursts(spark: SparkSession, source: str, output: str, checkpoint: str,
                       every: str | None = "10 seconds", **intake) -> StreamingQuery:
    """Append finished bursts to Parquet at ``output``, each once."""
    return start(order_bursts(scan_topic(spark, source, **intake)), "parquet", output, checkpoint, every)


def start_feed_without_repeats(spark: SparkSession, source: str, output: str, checkpoint: str,
                               every: str | None = "10 seconds", **intake) -> StreamingQuery:
    """Append each different message to Parquet at ``output``."""
    return start(feed_without_repeats(scan_topic(spark, source, **intake)), "parquet", output,
                 checkpoint, every)
