"""Current state of every order id, upserted from the feed micro-batch by micro-batch.

The table is merge-on-read: each micro-batch writes one row per order id it
touched (its newest event and how many events it saw) into
``root/log/batch_id=<id>``.  Rewriting that folder is idempotent, so a replayed
batch leaves the table unchanged; reading the table reduces the log by id,
newest arrival winning, with a shuffle on id only.  :meth:`OrderStateTable.compact`
folds the log into a base version so reads stay proportional to live ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarmac.functions.feed import decode_strict
from tarmac.sources.files import delete_path, list_children, path_exists
from tarmac.sources.topic import scan_topic
from tarmac.streaming.runner import with_trigger

ORDER_EVENTS = ("order_created", "order_changed", "order_deleted")
LOG_SCHEMA = ("id bigint, last struct<event: string, order_type: bigint, amount: double, "
              "price: double>, arrival struct<timestamp: timestamp, partition: int, "
              "offset: bigint>, events bigint, batch_id bigint")


def accepted_order_events(messages: DataFrame) -> DataFrame:
    """Accepted text messages whose event is an order event, with arrival keys."""
    d = decode_strict(messages.where(F.col("frame") == "text"),
                      ["timestamp", "partition", "offset"])
    return d.where(F.col("accepted") & F.col("event").isin(*ORDER_EVENTS))


def summarize_by_id(events: DataFrame) -> DataFrame:
    """One row per id: newest event (by arrival) and the number of events."""
    arrival = F.struct("timestamp", "partition", "offset")
    last = F.struct("event", "order_type", "amount", "price")
    return events.groupBy("id").agg(F.max_by(last, arrival).alias("last"),
                                    F.max(arrival).alias("arrival"),
                                    F.count("*").alias("events"))


def state_from_log(log: DataFrame) -> DataFrame:
    """Reduce log rows by id into ``id, last_event, order_type, amount, price, events, is_open``."""
    s = log.groupBy("id").agg(F.max_by("last", "arrival").alias("l"),
                              F.sum("events").cast("bigint").alias("events"))
    return s.select("id", F.col("l.event").alias("last_event"), "l.order_type", "l.amount",
                    "l.price", "events", (F.col("l.event") != "order_deleted").alias("is_open"))


class OrderStateTable:
    """Merge-on-read order state under ``root``.

    With ``compact_every`` set, every that many batches the log is folded into
    a new base, and the log folders this instance wrote and the base now
    covers are removed, so reads stay proportional to live order ids.
    """

    def __init__(self, spark: SparkSession, root: str, compact_every: int | None = None):
        self.spark, self.root, self.compact_every = spark, root.rstrip("/"), compact_every
        self._written: list[int] = []

    def merge_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch (``foreachBatch`` callback); idempotent per batch id."""
        summary = summarize_by_id(accepted_order_events(batch))
        summary.write.mode("overwrite").parquet(f"{self.root}/log/batch_id={batch_id}")
        self._written.append(batch_id)
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            self.compact(batch_id)
            covered = [b for b in self._written if b <= batch_id]
            for b in covered:
                delete_path(self.spark, f"{self.root}/log/batch_id={b}")
            self._written = [b for b in self._written if b > batch_id]

    def _bases(self) -> list[int]:
        """Compacted bases whose write committed, oldest first."""
        names = list_children(self.spark, f"{self.root}/base")
        return sorted(int(n.split("=", 1)[1]) for n in names if n.startswith("upto=")
                      and path_exists(self.spark, f"{self.root}/base/{n}/_SUCCESS"))

    def log(self) -> DataFrame:
        """Log rows still to be reduced: the newest compacted base plus later batches."""
        parts = []
        bases = self._bases()
        upto = bases[-1] if bases else None
        if upto is not None:
            parts.append(self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.root}/base/upto={upto}"))
        if list_children(self.spark, f"{self.root}/log"):
            batches = self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.root}/log")
            parts.append(batches if upto is None else batches.where(F.col("batch_id") > upto))
        if not parts:
            return self.spark.createDataFrame([], LOG_SCHEMA)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def current(self) -> DataFrame:
        """The state table: one row per order id."""
        return state_from_log(self.log())

    def compact(self, upto: int) -> None:
        """Fold the log up to batch ``upto`` into a base that later reads start from.

        A base that is complete stays as it is: it covers the batch already, and the
        log it was made from may be gone.  One left half written is not read, so
        writing it again loses nothing.
        """
        if upto in self._bases():
            return
        log = self.log().where(F.col("batch_id") <= upto)
        base = (log.groupBy("id").agg(
            F.max_by("last", "arrival").alias("last"), F.max("arrival").alias("arrival"),
            F.sum("events").cast("bigint").alias("events"))
            .withColumn("batch_id", F.lit(upto).cast("bigint")))
        base.write.mode("overwrite").parquet(f"{self.root}/base/upto={upto}")


def start_order_state(spark: SparkSession, source: str, root: str, checkpoint: str,
                      every: str | None = "10 seconds",
                      compact_every: int | None = 100, **intake) -> StreamingQuery:
    """Keep :class:`OrderStateTable` at ``root`` up to date with ``source``."""
    table = OrderStateTable(spark, root, compact_every)
    w = (scan_topic(spark, source, **intake).writeStream.foreachBatch(table.merge_batch)
         .option("checkpointLocation", checkpoint))
    return with_trigger(w, every).start()
