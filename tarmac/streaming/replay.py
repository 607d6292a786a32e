"""Bounded replay of a topic: micro-batches of at most L messages, with a report.

For a Kafka topic the bound is ``maxOffsetsPerTrigger``.  A file-backed topic
is stored as segment files that each hold at most ``segment_messages``
consecutive offsets of one partition, appended in offset order like a log; a
batch then takes at most ``L // segment_messages`` files.  The report records,
per batch and partition, how many messages and which offset range it took.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarmac.sources.files import list_children
from tarmac.sources.topic import KAFKA_PREFIX, scan_topic
from tarmac.streaming.runner import with_trigger

TASK_MESSAGES = 100_000  # messages of a micro-batch that one task counts
REPORT_SCHEMA = "partition int, messages bigint, first_offset bigint, last_offset bigint, batch_id bigint"


def batch_ranges(batch: DataFrame) -> DataFrame:
    """Per partition of a micro-batch: messages and first and last offset."""
    return batch.groupBy("partition").agg(
        F.count("*").alias("messages"), F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"))


def start_bounded_replay(spark: SparkSession, source: str, report: str, checkpoint: str,
                         max_messages: int = 10_000, segment_messages: int | None = None,
                         every: str | None = None) -> StreamingQuery:
    """Replay ``source`` from the earliest offset in batches of at most ``max_messages``."""
    if source.startswith(KAFKA_PREFIX):
        messages = scan_topic(spark, source, max_messages_per_batch=max_messages)
    else:
        per_file = segment_messages or max_messages
        files = max(1, max_messages // per_file)
        messages = scan_topic(spark, source, max_files_per_batch=files)

    tasks = -(-max_messages // TASK_MESSAGES)

    def record(batch: DataFrame, batch_id: int) -> None:
        # One task needs no shuffle, which would take longer than counting a small batch.
        batch_ranges(batch.coalesce(tasks)).write.mode("overwrite").parquet(f"{report}/batch_id={batch_id}")

    w = messages.writeStream.foreachBatch(record).option("checkpointLocation", checkpoint)
    return with_trigger(w, every).start()


def read_replay_report(spark: SparkSession, report: str) -> DataFrame:
    if not list_children(spark, report):
        return spark.createDataFrame([], REPORT_SCHEMA).select(
            "batch_id", "partition", "messages", "first_offset", "last_offset")
    return (spark.read.schema(REPORT_SCHEMA).parquet(report)
            .select("batch_id", "partition", "messages", "first_offset", "last_offset"))
