"""Importance of the nodes of a weighted network, by the links that reach them."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.session import work_dir

STRIDE = 4  # steps taken in one go
STEPS = 4  # strides between two extrapolations


def _weights(products: np.ndarray) -> np.ndarray:
    """Weights adding up to 1 for which the weighted sum of the strides' changes is smallest,
    from the changes' scalar products."""
    size = np.sqrt(np.diag(products))
    size[size == 0] = 1
    scaled = products / np.outer(size, size) + 1e-14 * np.eye(len(size))
    w = np.linalg.lstsq(scaled, 1 / size, rcond=1e-13)[0] / size
    return w / w.sum()


def node_importance(links: DataFrame, nodes: DataFrame, follow: float = 0.85,
                    tolerance: float = 1e-6, max_rounds: int = 100) -> DataFrame:
    """``node`` and ``importance``, each within ``tolerance`` of its exact value, relatively.

    ``links`` has ``source, target, weight`` with one row per pair of nodes, ``nodes`` one
    row per ``node``.  A node hands on the part ``follow`` of its importance over its links,
    by weight, or evenly to all nodes if it has none; the rest is dealt evenly.  All values
    add up to 1.

    What nodes without links deal evenly only scales the result, so it is left out until
    the end.  Each step then brings any guess nearer to the solution by the factor
    ``follow``, a stride of several steps by a power ``f`` of it.  So the distance left is at
    most ``f / (1 - f)`` times what the stride changed, while every value is at least
    ``(1 - follow) / n``: this tells when to stop.  Parts of a network with few links between them would take many steps; the
    combination of a few strides whose changes best cancel each other is a nearer guess, and
    has to pass the same test.
    """
    spark = nodes.sparkSession
    folder = work_dir(spark, "importance")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("importance"))
    out = links.groupBy("source").agg(F.sum("weight").alias("out"))
    links = stored(links.join(out, "source").select(
        "source", "target", (follow * F.col("weight") / F.col("out")).alias("share")), "links")
    base = stored(nodes.select("node", F.lit((1 - follow) / n).alias("x")), "base")
    # Half of the tolerance is for the final scaling.
    nearer = follow ** STRIDE
    enough = tolerance / 2 * (1 - follow) / n * (1 - nearer) / nearer
    guess = base
    for number in range(max_rounds):
        steps = [guess]
        for step in range(STEPS):
            x = steps[-1]
            for _ in range(STRIDE):
                received = links.join(x.withColumnRenamed("node", "source"), "source").select(
                    F.col("target").alias("node"), (F.col("x") * F.col("share")).alias("x"))
                x = received.unionByName(base).groupBy("node").agg(F.sum("x").alias("x"))
            steps.append(stored(x, f"{number}-{step}"))
        all_steps = reduce(DataFrame.unionByName, [
            s.select("node", "x", F.lit(i).alias("step")) for i, s in enumerate(steps)])
        values = [F.sum(F.when(F.col("step") == i, F.col("x"))).alias(f"x{i}") for i in range(STEPS + 1)]
        changes = [F.col(f"x{i + 1}") - F.col(f"x{i}") for i in range(STEPS)]
        found = all_steps.groupBy("node").agg(*values).agg(
            F.sum(F.abs(changes[-1])), F.sum(f"x{STEPS}"),
            *[F.sum(changes[i] * changes[j]) for i in range(STEPS) for j in range(STEPS)]).first()
        if found[0] <= enough:
            return steps[-1].select("node", (F.col("x") / found[1]).alias("importance"))
        weights = _weights(np.array(found[2:], float).reshape(STEPS, STEPS)).tolist()
        weight = F.element_at(F.array(*map(F.lit, weights)), F.col("step"))
        guess = stored(all_steps.where("step > 0").groupBy("node").agg(F.sum(F.col("x") * weight).alias("x")),
                       f"{number}-guess")
    raise ArithmeticError(f"no solution within {max_rounds} rounds")
