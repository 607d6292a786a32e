"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.session import work_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node of an
    edge; ``edges`` has the bigint columns a and b.

    Alternates two steps until nothing changes: every node hands its larger, then
    its smaller neighbours to the smallest one it knows.  The number of rounds grows
    with the logarithm of the graph, the number of edges never.  Each round is
    written to the shared work folder.

    The smallest node of a large component neighbours all others.  The joins have a
    second key, which follows from the first, so that they get a shuffle of their own
    and not that of the grouping; only then can Spark split the node's rows.
    """
    spark = edges.sparkSession
    folder = work_dir(spark, "components")

    def with_least(df: DataFrame) -> DataFrame:
        least = df.groupBy("a").agg(F.min("b").alias("m"))
        return (df.withColumn("k", F.hash("a"))
                .join(least.withColumn("k", F.hash("a")), ["a", "k"]).drop("k"))

    def stored(df: DataFrame, step: int) -> tuple[DataFrame, tuple]:
        df.write.parquet(f"{folder}/{step}")
        df = spark.read.schema("a bigint, b bigint").parquet(f"{folder}/{step}")
        state = df.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_000_007)).first()
        return df, tuple(state)

    current, state = stored(edges.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), 0)
    step = 0
    while state[0]:
        step += 1
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (with_least(both).where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct())
        small = with_least(large).select(
            F.explode(F.array(F.struct(F.col("a"), F.col("m").alias("b")),
                              F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        before = state
        current, state = stored(small.select("e.a", "e.b").where("a != b").distinct(), step)
        if state == before:
            break
    return (current.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(current.select(F.col("b").alias("node"), F.col("b").alias("component"))
                         .distinct()))
