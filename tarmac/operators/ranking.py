"""Rankings, top-k and per-group winners with a total order for ties."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_in_group(df: DataFrame, keys: list[str], order: list[Column],
                  alias: str = "rank") -> DataFrame:
    """Number each group's rows from 1 following ``order``.

    With no keys the whole frame is one group, so use that only on an
    already-aggregated frame of bounded size.
    """
    w = Window.partitionBy(*keys).orderBy(*order) if keys else Window.orderBy(*order)
    return df.withColumn(alias, F.row_number().over(w))


def top_per_group(df: DataFrame, keys: list[str], order: list[Column], n: int = 1,
                  alias: str = "rank") -> DataFrame:
    """The first ``n`` rows of every group, numbered ``alias``.

    ``row_number() <= n`` is planned with a partial per-group limit before the
    shuffle, so a hot group never sends more than ``n`` rows per input task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(alias, F.row_number().over(w)).where(F.col(alias) <= n)


def top_k(df: DataFrame, order: list[Column], k: int, alias: str | None = "rank") -> DataFrame:
    """The ``k`` first rows by ``order``; each task keeps only its own top k."""
    top = df.orderBy(*order).limit(k)
    if alias is None:
        return top
    # At most k rows remain, so numbering them in one partition is cheap.
    return top.withColumn(alias, F.row_number().over(Window.orderBy(*order)))


def group_argmax(df: DataFrame, keys: list[str], label: str, score: str,
                 score_alias: str | None = None) -> DataFrame:
    """Per group, the label with the highest score; ties to the smallest label,
    a NULL label losing to any other.  Rows without a score don't compete.

    An aggregate, not a window: partial aggregation before the shuffle keeps
    a hot group as cheap as any other.
    """
    best = F.min(F.struct(
        (-F.col(score)).alias("neg"), F.col(label).isNull().alias("null_label"),
        F.col(label).alias("label"), F.col(score).alias("score")))
    return (df.where(F.col(score).isNotNull()).groupBy(*keys).agg(best.alias("__best"))
            .select(*keys, F.col("__best.label").alias(label),
                    F.col("__best.score").alias(score_alias or score)))


def top_k_distinct_scores(df: DataFrame, score: str, label: str, k: int,
                          alias: str = "rank") -> DataFrame:
    """The k highest distinct scores, each with the smallest label holding it."""
    groups = df.groupBy(score).agg(F.min(label).alias(label))
    return top_k(groups, [F.desc(score)], k, alias)
