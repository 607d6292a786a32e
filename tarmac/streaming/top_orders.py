"""Running top-k of the highest-priced orders, durable across restarts.

Spark cannot sort an unaggregated stream, so each micro-batch is merged in
``foreachBatch``: the batch's own top k, together with the newest complete
snapshot of an *earlier* batch, reduced to the top k again and written as the
snapshot of this batch.  Writing by batch id makes a replayed batch rewrite
the same snapshot instead of counting its rows twice, and a restart continues
from the last snapshot the checkpoint agrees with.  Each batch handles at most
k remembered rows plus the batch itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarmac.functions.feed import decode_strict
from tarmac.operators.ranking import top_k
from tarmac.sources.files import delete_path, list_children, path_exists
from tarmac.sources.topic import scan_topic
from tarmac.streaming.runner import with_trigger

ORDER_COLUMNS = ["timestamp", "partition", "offset", "id", "order_type", "amount", "price"]
SNAPSHOT_SCHEMA = ("rank int, timestamp timestamp, partition int, offset bigint, id bigint, "
                   "order_type bigint, amount double, price double")
COUNTS_SCHEMA = "accepted bigint, rejected bigint"


def ranking_order() -> list:
    """Highest price first; equal prices go to the earlier arrival."""
    return [F.desc("price"), F.asc("timestamp"), F.asc("partition"), F.asc("offset")]


class RunningTopK:
    """Keeps the k highest-priced accepted orders seen so far under ``root``.

    Layout: ``root/snapshots/batch=<id>`` (k rows) and ``root/counts/batch=<id>``
    (cumulative accepted and rejected message counts).
    """

    def __init__(self, spark: SparkSession, root: str, k: int = 10, keep: int = 2):
        self.spark, self.root, self.k, self.keep = spark, root.rstrip("/"), k, keep
        self._written: list[int] = []

    def _dir(self, kind: str, batch_id: int) -> str:
        return f"{self.root}/{kind}/batch={batch_id}"

    def _complete_ids(self) -> list[int]:
        ids = []
        for name in list_children(self.spark, f"{self.root}/snapshots"):
            if name.startswith("batch="):
                i = int(name.split("=", 1)[1])
                if path_exists(self.spark, self._dir("snapshots", i) + "/_SUCCESS") and \
                        path_exists(self.spark, self._dir("counts", i) + "/_SUCCESS"):
                    ids.append(i)
        return sorted(ids)

    def previous_id(self, batch_id: int) -> int | None:
        """The newest complete snapshot strictly before ``batch_id``."""
        earlier = [i for i in self._complete_ids() if i < batch_id]
        return earlier[-1] if earlier else None

    def latest_id(self) -> int | None:
        ids = self._complete_ids()
        return ids[-1] if ids else None

    def snapshot(self, batch_id: int | None = None) -> DataFrame:
        """The top k after ``batch_id`` (default: the newest)."""
        i = self.latest_id() if batch_id is None else batch_id
        if i is None:
            return self.spark.createDataFrame([], SNAPSHOT_SCHEMA)
        return self.spark.read.schema(SNAPSHOT_SCHEMA).parquet(self._dir("snapshots", i))

    def counts(self, batch_id: int | None = None) -> DataFrame:
        i = self.latest_id() if batch_id is None else batch_id
        if i is None:
            return self.spark.createDataFrame([(0, 0)], COUNTS_SCHEMA)
        return self.spark.read.schema(COUNTS_SCHEMA).parquet(self._dir("counts", i))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch of raw messages (``foreachBatch`` callback)."""
        orders = decode_strict(batch, ["timestamp", "partition", "offset", "frame"]).withColumn(
            "ok", (F.col("frame") == "text") & F.col("accepted"))
        orders = orders.cache()
        try:
            prev = self.previous_id(batch_id)
            old = self.snapshot(prev).select(*ORDER_COLUMNS) if prev is not None else None
            fresh = top_k(orders.where("ok").select(*ORDER_COLUMNS), ranking_order(), self.k,
                          alias=None)
            pool = fresh if old is None else fresh.unionByName(old)
            top = top_k(pool, ranking_order(), self.k).select("rank", *ORDER_COLUMNS)
            top.write.mode("overwrite").parquet(self._dir("snapshots", batch_id))
            batch_counts = orders.agg(F.count_if("ok").alias("accepted"),
                                      F.count_if(~F.col("ok")).alias("rejected"))
            base = self.counts(prev) if prev is not None else \
                self.spark.createDataFrame([(0, 0)], COUNTS_SCHEMA)
            # Running totals: the previous totals plus this batch's counts.
            total = base.unionByName(batch_counts).agg(
                F.sum("accepted").cast("bigint").alias("accepted"),
                F.sum("rejected").cast("bigint").alias("rejected"))
            total.write.mode("overwrite").parquet(self._dir("counts", batch_id))
        finally:
            orders.unpersist()
        self._written.append(batch_id)
        self._prune()

    def _prune(self) -> None:
        # Only snapshots this instance wrote are removed, never older runs' ones.
        while len(self._written) > self.keep:
            old = self._written.pop(0)
            delete_path(self.spark, self._dir("snapshots", old))
            delete_path(self.spark, self._dir("counts", old))


def start_top_priced_orders(spark: SparkSession, source: str, root: str, checkpoint: str,
                            k: int = 10, every: str | None = "10 seconds", **intake) -> StreamingQuery:
    """Keep the running top k of ``source`` under ``root`` (see :class:`RunningTopK`)."""
    state = RunningTopK(spark, root, k)
    messages = scan_topic(spark, source, **intake)
    w = (messages.writeStream.foreachBatch(state.process)
         .option("checkpointLocation", checkpoint))
    return with_trigger(w, every).start()
