"""A Merkle tree over the rows of a dataset, with a proof for every row.

Whoever holds the root digest can tell from a row and its proof, without the dataset,
that the row belongs to it and is unchanged.  Rows are leaves; each part of the dataset
(say, a language) has a tree of its own, and the parts' roots are the leaves of a last
tree.

Nodes are labelled by the interval of leaf ranks that they cover.  Eight levels make a
band, and the nodes of a band below one node are one row of a stored table, so that
neither a task nor a group ever holds more than 256 leaves.  The tables are built from
the leaves up.  Then, from the root down, every row is joined to the row of the next
band whose interval contains its own; what a parent's interval has besides a node's own
is the node's sibling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.operators.joins import maybe_broadcast
from tarmac.operators.sequence import arrival_sequence
from tarmac.session import work_dir

BAND = 8  # levels
WIDTH = 1 << BAND  # leaves of a subtree of one band


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 of a row as lower-case hex text.

    A value enters as its length in UTF-8 bytes, a colon and its text, a null as ``-``,
    so that no two different rows read the same.
    """
    def part(c: str | Column) -> Column:
        text = (F.col(c) if isinstance(c, str) else c).cast("string")
        return F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*map(part, columns)), 256)


def _levels(digests: Column, height: Column) -> Column:
    """The digests of a subtree's nodes, one array for each level from the leaves up."""
    def parents(row: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(row) - 1, F.lit(2)), lambda i: F.sha2(
            F.concat(F.get(row, i), F.coalesce(F.get(row, i + 1), F.lit(""))), 256))
    steps = F.filter(F.array(*map(F.lit, range(1, BAND + 1))), lambda level: level <= height)
    return F.aggregate(steps, F.array(digests), lambda done, _: F.concat(
        done, F.array(parents(F.element_at(done, -1)))))


def _siblings(levels: Column, leaf: Column) -> Column:
    """What ``leaf`` (its number in the subtree) meets on its way up: the digest of the
    other half of every parent's interval, empty if there is none, and its side."""
    def meet(row: Column, level: Column) -> Column:
        node = F.call_function("shiftright", leaf, level)
        return F.struct(F.coalesce(F.get(row, node.bitwiseXOR(F.lit(1))), F.lit("")).alias("digest"),
                        (node % 2 == 1).alias("before"))
    return F.transform(F.slice(levels, 1, F.size(levels) - 1), meet)


def _climb(leaves: DataFrame, folder: str) -> tuple[list[DataFrame], DataFrame]:
    """Store the bands above ``leaves`` (tree, size, rank, digest, row).

    Returns them from the lowest to the highest, and every tree's top node.
    """
    spark = leaves.sparkSession
    largest = leaves.agg(F.max("size")).first()[0] or 1
    bands, width = [], 1
    while not bands or width < largest:
        left = F.when(F.col("size") > 1, F.length(F.bin(F.col("size") - 1))).otherwise(0)
        height = F.greatest(F.lit(0), F.least(F.lit(BAND), left - BAND * len(bands)))
        width *= WIDTH
        start = F.floor(F.col("rank") / width).cast("bigint") * width
        (leaves.groupBy("tree", "size", start.alias("lo"))
         .agg(F.array_sort(F.collect_list(F.struct("rank", "digest", "row"))).alias("nodes"))
         .withColumn("hi", F.least("size", F.col("lo") + width))
         .withColumn("levels", _levels(F.col("nodes.digest"), height))
         .write.parquet(f"{folder}/{len(bands)}"))
        bands.append(spark.read.parquet(f"{folder}/{len(bands)}"))
        top = F.get(F.element_at("levels", -1), F.lit(0))
        leaves = bands[-1].select("tree", "size", F.col("lo").alias("rank"), top.alias("digest"),
                                  F.lit(None).cast("int").alias("row"))
    return bands, leaves.select("tree", "digest")


def _descend(bands: list[DataFrame], known: DataFrame) -> DataFrame:
    """Each leaf's ``row``, ``digest`` and ``steps`` to the root, with the columns of
    ``known``, which holds tree and the steps above its top."""
    carried = [c for c in known.columns if c not in ("tree", "steps")]
    above = known.withColumn("lo", F.lit(0).cast("bigint"))
    for i in range(len(bands) - 1, 0, -1):
        inner, width = WIDTH ** i, WIDTH ** (i + 1)
        outer = bands[i].join(above, ["tree", "lo"]).select(
            "tree", F.col("lo").alias("outer_lo"), F.col("hi").alias("outer_hi"), "levels",
            "steps", *carried, F.floor(F.col("lo") / width).alias("bucket"))
        nodes = bands[i - 1].select("tree", "lo", "hi", F.floor(F.col("lo") / width).alias("bucket"))
        within = (F.col("outer_lo") <= F.col("lo")) & (F.col("hi") <= F.col("outer_hi"))
        place = ((F.col("lo") - F.col("outer_lo")) / inner).cast("int")
        above = nodes.join(outer, ["tree", "bucket"]).where(within).select(
            "tree", "lo", F.concat(_siblings(F.col("levels"), place), "steps").alias("steps"),
            *carried)
    leaves = (bands[0].join(above, ["tree", "lo"])
              .select("lo", "levels", "steps", *carried, F.explode("nodes").alias("leaf")))
    place = (F.col("leaf.rank") - F.col("lo")).cast("int")
    return leaves.select("leaf.row", "leaf.digest", *carried,
                         F.concat(_siblings(F.col("levels"), place), "steps").alias("steps"))


def prove(df: DataFrame, digest: Column, order: str, part: str,
          keep: list[str | Column]) -> DataFrame:
    """The columns ``keep`` of every row, with its ``leaf`` digest, the roots of its part
    (``subroot``) and of the dataset (``root``), and ``steps``, its proof.

    A part's leaves ascend by ``order`` (nulls first), then by digest; parts ascend by
    name, the null one first.  On each level two neighbours make a parent, and a last one
    without a neighbour makes one alone.  A part with one row is its own root.  Repeated
    rows are leaves of their own.  A table without rows has no root and gives no rows.
    """
    folder = work_dir(df.sparkSession, "manifest")
    rows = df.select(F.col(part).alias("part"), F.col(order).alias("at"), digest.alias("digest"),
                     F.struct(*keep).alias("row"))
    placed = arrival_sequence(rows, ["part", "at", "digest"])
    # A part is known by the place of its first row, which also gives the parts' order.
    parts = placed.groupBy(F.col("part").alias("of")).agg(
        F.min("seq").alias("tree"), F.count("*").alias("size"))
    leaves = placed.join(maybe_broadcast(parts), F.col("part").eqNullSafe(F.col("of")))
    bands, tops = _climb(leaves.select("tree", "size", (F.col("seq") - F.col("tree")).alias("rank"),
                                       "digest", "row"), f"{folder}/rows")
    order_of_parts = arrival_sequence(tops, ["tree"])
    root_bands, root = _climb(order_of_parts.select(
        F.lit(0).cast("bigint").alias("tree"), F.lit(order_of_parts.count()).alias("size"),
        (F.col("seq") - 1).alias("rank"), "digest", F.col("tree").alias("row")), f"{folder}/parts")
    no_steps = F.array().cast("array<struct<digest: string, before: boolean>>")
    subroots = _descend(root_bands, root.select("tree", F.col("digest").alias("root"),
                                                no_steps.alias("steps")))
    proofs = _descend(bands, subroots.select(F.col("row").alias("tree"), "steps", "root",
                                             F.col("digest").alias("subroot")))
    return proofs.select("row.*", F.col("digest").alias("leaf"), "subroot", "root", "steps")


def fold(leaf: Column, steps: Column) -> Column:
    """The root that a row's digest and its proof lead to; another one than the
    dataset's if the row has changed."""
    return F.aggregate(steps, leaf, lambda node, s: F.sha2(
        F.when(s["before"], F.concat(s["digest"], node)).otherwise(F.concat(node, s["digest"])), 256))


def proof_digest(steps: Column) -> Column:
    """One digest of all digests in a proof, from the leaf up."""
    return F.sha2(F.array_join(F.transform(steps, lambda s: s["digest"]), ""), 256)
