"""Figures over rows that each hold for a stretch of time, at every step of it.

An order that stands for a week would give ten thousand rows, one a minute.  Instead each
stretch is cut into blocks of 1, 2, 4, ... steps that start at a multiple of their length,
at most two of a length.  Rows of one block are combined first, so that what is then spread
over the steps of a block is one row, however many stretches cover it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aligned_blocks(first: Column, last: Column) -> Column:
    """``array<struct<size, block>>``: the steps from ``first`` to ``last`` as blocks
    ``block * size`` to ``block * size + size - 1``; empty if ``last`` is smaller."""
    end = last + 1

    def of_size(level: Column) -> Column:
        size = F.call_function("shiftleft", F.lit(1).cast("bigint"), level)
        # The blocks of this size that lie wholly inside; only an odd one at either edge is
        # not part of a larger block inside.
        lo, hi = F.ceil(first / size).cast("bigint"), F.floor(end / size).cast("bigint")
        block = lambda number: F.struct(size.alias("size"), number.alias("block"))
        return F.when(lo < hi, F.concat(
            F.when(lo % 2 != 0, F.array(block(lo))).otherwise(F.array()),
            F.when((hi % 2 != 0) & ((lo % 2 == 0) | (hi - lo > 1)), F.array(block(hi - 1)))
            .otherwise(F.array()))).otherwise(F.array())

    levels = F.sequence(F.lit(0), F.length(F.bin(end - first)) - 1)
    return F.when(first <= last, F.flatten(F.transform(levels, of_size))).otherwise(F.array())


def figures_at_steps(df: DataFrame, keys: list[str], first: str, last: str, step: str,
                     figures: dict[str, tuple[Callable[[str], Column], Column]]) -> DataFrame:
    """``keys``, ``step`` and one column per figure, for every step that a row covers.

    A row holds from step ``first`` to step ``last`` (whole numbers, both included).  A
    figure is a function that can combine its own results, such as F.max, F.min or F.sum,
    and the value it takes from a row.  Null keys are keys of their own.
    """
    blocks = df.select(*keys, *[value.alias(name) for name, (_, value) in figures.items()],
                       F.explode(aligned_blocks(F.col(first), F.col(last))).alias("__b"))
    combine = [fn(name).alias(name) for name, (fn, _) in figures.items()]
    whole = blocks.groupBy(*keys, "__b").agg(*combine)
    start = F.col("__b.block") * F.col("__b.size")
    steps = F.sequence(start, start + F.col("__b.size") - 1)
    return whole.select(*keys, *figures, F.explode(steps).alias(step)).groupBy(
        *keys, step).agg(*combine)
