"""As-of lookup: every row meets the latest earlier row of its key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators.joins import maybe_broadcast
from tarmac.operators.sequence import ordered_blocks


def latest_earlier(df: DataFrame, key: str, time: str, ties: list[str], values: list[str],
                   alias: str = "previous", answers: Column | None = None,
                   partitions: int | None = None) -> DataFrame:
    """``df`` with the struct ``alias``: ``time`` and ``values`` of the latest row of the same
    key with an earlier ``time``, null if there is none.

    Rows of one time don't see each other; of several at the latest earlier time the one
    with the greatest ``ties`` counts.  Only rows where ``answers`` holds are looked up, so
    the rows of another table can be found by a union of both.  A null key is a key of its
    own; a row without a time neither finds nor is found.

    The rows are cut into balanced blocks by key and time, so a frequent key is spread over
    many.  What a block needs from those before it is one row: the latest of the key that
    it goes on with.
    """
    found = F.struct(F.col(time), *[F.col(t).alias(f"__tie{i}") for i, t in enumerate(ties)], *values)
    usable = F.col(time).isNotNull() if answers is None else F.col(time).isNotNull() & answers
    # Blocks keep rows of one key and time together.
    blocks = ordered_blocks(df.withColumn("__found", F.when(usable, found)), [key, time], partitions)
    micros = F.unix_micros(F.col(time))
    before = Window.partitionBy("__block", key).orderBy(micros).rangeBetween(Window.unboundedPreceding, -1)
    last = blocks.groupBy("__block", F.col(key).alias("__key")).agg(F.max("__found").alias("__last"))
    earlier = Window.partitionBy("__key").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    carried = (last.select(F.col("__block").alias("__of"), "__key", F.max("__last").over(earlier).alias("__carried"))
               .where("__carried is not null"))
    inside = blocks.withColumn("__inside", F.max("__found").over(before))
    joined = inside.join(maybe_broadcast(carried), (F.col("__block") == F.col("__of"))
                         & F.col(key).eqNullSafe(F.col("__key")), "left")
    best = F.when(F.col(time).isNotNull(), F.coalesce("__inside", "__carried"))
    return joined.withColumn("__best", best).select(
        *df.columns, F.when(F.col("__best").isNotNull(), F.struct(
            *[F.col(f"__best.{c}").alias(c) for c in [time, *values]])).alias(alias))
