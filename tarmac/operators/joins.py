"""Joins against small dictionaries, broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.text import default_if_blank

# Largest dictionary shipped to every task: at most this many rows and bytes.
DEFAULT_BROADCAST_ROWS = 200_000
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                   max_bytes: int = DEFAULT_BROADCAST_BYTES) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows and about ``max_bytes`` of data.

    Fetches the rendered length of at most ``max_rows + 1`` rows.  A limit
    that is collected reads partitions a few at a time and stops once it has
    enough rows, so the check costs the same however large ``df`` is; a limit
    under an aggregate would start a task for every partition.
    """
    text = F.concat_ws("\u0001", *[F.coalesce(F.col(c).cast("string"), F.lit(""))
                                   for c in df.columns])
    sizes = df.select(F.octet_length(text).alias("b")).limit(max_rows + 1).collect()
    return len(sizes) <= max_rows and sum(r.b for r in sizes) + 16 * len(sizes) <= max_bytes


def maybe_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                    max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """``df`` marked for broadcast when it is small enough, else unchanged.

    A side too large to broadcast is left to a shuffle (sort-merge) join.
    """
    return F.broadcast(df) if fits_broadcast(df, max_rows, max_bytes) else df


def join_broadcast(fact: DataFrame, dim: DataFrame, on: str | list[str] | Column,
                   how: str = "inner", max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Join a large table to a dictionary, broadcasting the dictionary if it is small."""
    return fact.join(maybe_broadcast(dim, max_rows), on, how)


def lookup_with_default(df: DataFrame, dim: DataFrame, key: str, dim_key: str,
                        value: str, out: str, default: str = "NOT-FOUND",
                        max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Add ``out``: ``dim.value`` for ``df.key``, or ``default`` when absent or blank.

    ``dim`` must hold at most one row per ``dim_key``; the left join then never
    adds or drops rows of ``df``.
    """
    d = dim.select(F.col(dim_key).alias("__lookup_key"), F.col(value).alias("__lookup_value"))
    joined = df.join(maybe_broadcast(d, max_rows),
                     F.col(key) == F.col("__lookup_key"), "left")
    return (joined.withColumn(out, default_if_blank("__lookup_value", default))
            .drop("__lookup_key", "__lookup_value"))
