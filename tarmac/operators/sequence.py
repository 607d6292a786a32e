"""Global arrival positions, running maxima and prefix top-k without funnelling
rows into one task.

``arrival_sequence`` numbers rows 1..n in a total order: the rows are range
partitioned on the ordering keys (balanced by sampling, so a hot minute is
split like any other range), sorted inside each partition, and the position is
the partition's offset (a prefix sum over one count per partition) plus the
row's index inside it.

``prefix_top_k_entrants`` finds, for a sequence of scored rows, which are among the
k best at any point.  Every block's own top k is combined with those before it by a
parallel prefix, so each block starts from the k best so far and finds its own
entrants; no task holds more than one block.
"""

from __future__ import annotations

import bisect

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.operators.ranking import top_per_group
from tarmac.session import checkpoint_root

_SHIFT = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def ordered_blocks(df: DataFrame, order: list[str], partitions: int | None = None) -> DataFrame:
    """``df`` range partitioned on ``order`` into balanced blocks, sorted inside each.

    Adds ``__block`` (the block number, increasing with ``order``) and ``__mid``
    (increasing inside a block).  Block boundaries come from sampling the keys,
    so a hot minute or key range is split like any other.  The result is
    checkpointed: every later use sees the same blocks, and a lost executor
    recomputes from the checkpoint, not from the source.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Range partitioning samples its input in a separate job; keeping the
    # input until the blocks are written spares computing it twice.
    src = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return (src.repartitionByRange(n, *order).sortWithinPartitions(*order)
                .withColumn("__block", F.spark_partition_id())
                .withColumn("__mid", F.monotonically_increasing_id())).checkpoint()
    finally:
        src.unpersist()


def arrival_sequence(df: DataFrame, order: list[str], alias: str = "seq",
                     partitions: int | None = None) -> DataFrame:
    """``df`` with a 1-based position ``alias`` in ascending ``order``.

    ``order`` must identify rows (a total order) for positions to be stable.
    """
    ranged = ordered_blocks(df, order, partitions)
    sizes = ranged.groupBy("__block").agg(F.count("*").alias("__n"))
    # One row per block: a prefix sum over a small frame.
    starts = sizes.withColumn("__start", F.coalesce(F.sum("__n").over(
        Window.orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    pos = (F.col("__start") + (F.col("__mid") - F.shiftleft(F.col("__block").cast("bigint"),
                                                             _SHIFT)) + 1)
    return (ranged.join(F.broadcast(starts.select("__block", "__start")), "__block")
            .withColumn(alias, pos).drop("__block", "__mid", "__start"))


def prior_running_max(df: DataFrame, order: list[str], value: str, alias: str,
                      partitions: int | None = None) -> DataFrame:
    """``df`` with ``alias``: the greatest ``value`` among all rows strictly earlier
    in ``order`` (NULL for the first).

    A two-level scan: the maximum of each balanced block, a prefix maximum
    over one row per block, and a running maximum inside each block.
    """
    ranged = ordered_blocks(df, order, partitions)
    block_max = ranged.groupBy("__block").agg(F.max(value).alias("__bmax"))
    before = block_max.withColumn("__before", F.max("__bmax").over(
        Window.orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)))
    inside = F.max(value).over(Window.partitionBy("__block").orderBy("__mid").rowsBetween(
        Window.unboundedPreceding, -1))
    return (ranged.withColumn("__inside", inside)
            .join(F.broadcast(before.select("__block", "__before")), "__block")
            .withColumn(alias, F.greatest("__before", "__inside"))
            .drop("__block", "__mid", "__before", "__inside"))


_CHUNK = 4096


def _entrants_fn(k: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("seq", kind="stable")
        prices = pdf["score"].to_numpy(dtype="float64")
        seqs = pdf["seq"].to_numpy()
        top: list[tuple[float, int]] = []
        keep: list[int] = []
        exits: dict[int, int] = {}
        for start in range(0, len(pdf), _CHUNK):
            stop = min(start + _CHUNK, len(pdf))
            if len(top) < k:
                candidates = range(start, stop)
            else:
                # The k-th best price only rises, and a later row with an equal
                # price loses the tie, so rows at or below it cannot enter.
                floor = -top[-1][0]
                candidates = (start + np.nonzero(prices[start:stop] > floor)[0]).tolist()
            for i in candidates:
                key = (-float(prices[i]), int(seqs[i]))
                if len(top) < k or key < top[-1]:
                    bisect.insort(top, key)
                    keep.append(i)
                    if len(top) > k:
                        gone = top.pop()
                        exits[gone[1]] = int(seqs[i])
        out = pdf.iloc[keep].copy()
        out["seq_in"] = np.maximum(out["seq"], out["block_start"])
        out["seq_out"] = [exits.get(int(x), int(end) + 1)
                          for x, end in zip(out["seq"], out["block_end"])]
        return out.drop(columns=["block_start", "block_end"])
    return run


def prefix_top_k_entrants(df: DataFrame, k: int, total: int, seq: str = "seq",
                          score: str = "score", block_rows: int = 200_000) -> DataFrame:
    """Rows that are in the running top k (by ``score`` desc, then ``seq``), by block.

    ``df`` must hold ``seq`` (1..``total``) and ``score``; other columns are carried.
    A row is in the running top k from ``seq_in`` until just before ``seq_out``; one
    that stays over several blocks has a row for each.
    """
    cur = (df.withColumnRenamed(seq, "seq").withColumnRenamed(score, "score")
           .withColumn("__block", F.floor((F.col("seq") - 1) / block_rows)))
    blocks = -(-total // block_rows)
    order = [F.desc("score"), F.asc("seq")]
    # A parallel prefix: after each step a block's state covers twice as many blocks.
    state, step = top_per_group(cur, ["__block"], order, k, "__rank").drop("__rank"), 1
    later = lambda d, by: d.withColumn("__block", F.col("__block") + by).where(
        F.col("__block") < blocks)
    while step < blocks:
        state = (top_per_group(state.unionByName(later(state, step)), ["__block"], order, k,
                               "__rank").drop("__rank").checkpoint())
        step *= 2
    known = cur.unionByName(later(state, 1)) if blocks > 1 else cur
    start = F.col("__block") * block_rows + 1
    ready = (known.withColumn("block_start", start)
             .withColumn("block_end", F.least(start + block_rows - 1, F.lit(total))))
    schema = T.StructType([f for f in cur.schema.fields if f.name != "__block"] + [
        T.StructField("seq_in", T.LongType()), T.StructField("seq_out", T.LongType())])
    found = ready.groupBy("__block").applyInPandas(_drop_group(_entrants_fn(k)), schema)
    return found.withColumnRenamed("seq", seq).withColumnRenamed("score", score)


def _drop_group(fn):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        return fn(pdf.drop(columns=["__block"]))
    return run


def snapshot_members(entrants: DataFrame, first: int, every: int) -> DataFrame:
    """Explode each entrant into the snapshots ``N = first + every*i`` during which it is
    in the running top k: ``seq_in <= N < seq_out``."""
    lo = F.greatest(F.lit(0), F.ceil((F.col("seq_in") - first) / every))
    hi = F.floor((F.col("seq_out") - 1 - first) / every)
    return (entrants.where(hi >= lo)
            .withColumn("snapshot", F.explode(F.sequence(lo.cast("bigint"), hi.cast("bigint"))))
            .withColumn("snapshot", F.col("snapshot") * every + first))
