"""The route network: airports as nodes, flights as links between them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.importance import node_importance
from tarmac.session import work_dir


def airport_importance(flights: DataFrame) -> DataFrame:
    """Per airport code its importance in the network, and the flights that leave and reach it.

    A flight from an important airport weighs more, and weighs less if many others leave
    there.  Every row with both codes is a flight, repeated and cancelled ones too; codes
    count as stored.
    """
    spark = flights.sparkSession
    folder = work_dir(spark, "airport-importance")
    # From here on the work is on pairs of airports, not on flights.
    (flights.groupBy(F.col("origin_airport").alias("source"), F.col("destination_airport").alias("target"))
     .agg(F.count("*").alias("weight")).write.parquet(folder))
    pairs = spark.read.parquet(folder)
    links = pairs.where("source is not null and target is not null")
    end = lambda name, out, back: pairs.select(
        F.col(name).alias("node"), F.when(F.col(back).isNotNull(), F.col("weight")).alias(out)).where(
        "node is not null")
    counts = (end("source", "departures", "target").unionByName(
        end("target", "arrivals", "source"), allowMissingColumns=True).groupBy("node")
        .agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("departures", "arrivals")]))
    return counts.join(node_importance(links, counts.select("node")), "node").select(
        F.col("node").alias("airport"), "importance", "departures", "arrivals")
