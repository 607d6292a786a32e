"""The order book over time, rebuilt from the messages that create, change and delete orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.feed import pair_of_channel
from tarmac.operators.intervals import figures_at_steps
from tarmac.plans.feed import strict_orders

ORDER_EVENTS = ("order_created", "order_changed", "order_deleted")


def standing_orders(feed: DataFrame) -> DataFrame:
    """``pair, order_type, amount, price`` of every order from minute ``first`` to ``last``.

    Minutes count from the epoch.  At a minute the messages before it apply, so of an
    order's messages within one minute only the newest ever shows.  Keeping just that one
    bounds the rows of an id by the minutes, even if one id is in most messages.
    """
    used = strict_orders(feed).where(F.col("accepted") & F.col("event").isin(*ORDER_EVENTS))
    state = F.struct("event", pair_of_channel("channel").alias("pair"), "order_type", "amount",
                     "price")
    minute = F.floor(F.unix_micros("timestamp") / 60_000_000).cast("bigint")
    newest = used.groupBy("id", minute.alias("minute")).agg(
        F.max_by(state, F.struct("timestamp", "partition", "offset")).alias("s"))
    final = newest.agg((F.max("minute") + 1).alias("final"))
    replaced = F.lead("minute").over(Window.partitionBy("id").orderBy("minute"))
    # One row, so its size is known.
    return (newest.withColumn("replaced", replaced).crossJoin(F.broadcast(final))
            .where(F.col("s.event") != "order_deleted")
            .select("s.pair", "s.order_type", "s.amount", "s.price",
                    (F.col("minute") + 1).alias("first"),
                    F.coalesce("replaced", "final").alias("last")))


def order_book_per_minute(feed: DataFrame) -> DataFrame:
    """Per trading pair and minute, the best standing price of each order type, the number
    of standing orders and their amount.

    An order stands as its newest message before the minute says, until it is deleted; the
    last minute is the one after the newest message.  Minutes at which a pair has no
    standing order give no row; the channel without a pair's name is a pair of its own.
    """
    price = lambda kind: F.when(F.col("order_type") == kind, F.col("price"))
    book = figures_at_steps(standing_orders(feed), ["pair"], "first", "last", "at", {
        "highest_price_0": (F.max, price(0)), "lowest_price_1": (F.min, price(1)),
        "open_orders": (F.sum, F.lit(1).cast("bigint")), "open_amount": (F.sum, F.col("amount"))})
    return book.select(F.timestamp_seconds(F.col("at") * 60).alias("minute"), "pair",
                       "highest_price_0", "lowest_price_1", "open_orders", "open_amount")
