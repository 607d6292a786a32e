"""Batch jobs over the raw order feed (a topic read as a table).

Every message is decoded once per job with :mod:`tarmac.functions.feed`; the
jobs then group by event-time windows, arrival minutes or trading pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.feed import (decode_declared, decode_strict, pair_of_channel,
                                   top_level_fields, utf8_text)
from tarmac.operators.aggregates import order_stats_columns
from tarmac.functions.text import fill_template
from tarmac.functions.time import time_bucket_path, utc_floor
from tarmac.operators.asof import latest_earlier
from tarmac.operators.ranking import top_per_group
from tarmac.operators.routing import route_messages

ARRIVAL_ORDER = ["timestamp", "partition", "offset"]


def decoded(feed: DataFrame) -> DataFrame:
    """``partition, offset, timestamp`` plus the declared-schema order fields."""
    return decode_declared(feed, ["partition", "offset", "timestamp", "frame"])


def strict_orders(feed: DataFrame) -> DataFrame:
    """Text messages with the strict order fields and an ``accepted`` flag."""
    return decode_strict(feed.where(F.col("frame") == "text"), ["partition", "offset", "timestamp"])


def window_stats(feed: DataFrame, size: str, extra_keys: list[str] | None = None) -> DataFrame:
    """Order statistics per event-time window of ``size`` (and extra keys)."""
    d = decoded(feed).where(F.col("event_time").isNotNull())
    keys = [F.window("event_time", size).alias("window"), *(extra_keys or [])]
    return d.groupBy(*keys).agg(*order_stats_columns())


def order_stats_per_minute_batch(feed: DataFrame) -> DataFrame:
    """Per one-minute window: ``count``, ``average_price``, ``total_sale``; every window."""
    return window_stats(feed, "1 minute")


def order_stats_per_hour(feed: DataFrame) -> DataFrame:
    """As the per-minute statistics, over one-hour windows."""
    return window_stats(feed, "1 hour")


def order_type_stats_per_minute(feed: DataFrame) -> DataFrame:
    """Per one-minute window and order type (NULL its own group)."""
    return window_stats(feed, "1 minute", ["order_type"]).select(
        "window", "order_type", "count", "average_price", "total_sale")


def order_notional_per_minute(feed: DataFrame) -> DataFrame:
    """Per minute: orders with price and amount, their amount, notional and VWAP."""
    d = decoded(feed).where(F.col("event_time").isNotNull() & F.col("price").isNotNull()
                            & F.col("amount").isNotNull())
    agg = d.groupBy(F.window("event_time", "1 minute").alias("window")).agg(
        F.count("*").alias("orders"), F.sum("amount").alias("amount"),
        F.sum(F.col("price") * F.col("amount")).alias("notional"))
    return agg.withColumn("vwap", F.when(F.col("amount") != 0,
                                         F.col("notional") / F.col("amount")))


def order_events_by_type(feed: DataFrame) -> DataFrame:
    """Messages per arrival hour and top-level event name (NULL when none)."""
    fields = top_level_fields(feed, ["timestamp", "frame"])
    event = F.when(F.col("frame") == "text", F.col("event"))
    return (fields.groupBy(utc_floor("timestamp", 3600).alias("hour"), event.alias("event"))
            .agg(F.count("*").alias("messages")))


def duplicate_feed_payloads(feed: DataFrame) -> DataFrame:
    """Text payloads sent more than once, with copies and their first arrival."""
    # Payloads are long and rarely repeat, so their hashes are counted first.  The join has a
    # second key, which follows from the first: it then has a shuffle of its own, and Spark
    # can split the rows of a payload that is most of the feed.  Grouping after it combines
    # each task's copies before they move.
    text = feed.where(F.col("frame") == "text").withColumn("h", F.xxhash64("value"))
    repeated = text.groupBy("h").agg(F.count("*").alias("n")).where("n > 1").select("h")
    keyed = lambda df: df.withColumn("k", F.hash("h"))
    first = F.min(F.struct(*ARRIVAL_ORDER))
    return (keyed(text).join(keyed(repeated), ["h", "k"], "left_semi").groupBy("value")
            .agg(F.count("*").alias("copies"), first.alias("f"))
            .where(F.col("copies") >= 2)
            .select("value", "copies", F.col("f.partition").alias("first_partition"),
                    F.col("f.offset").alias("first_offset")))


def feed_arrival_lag(feed: DataFrame) -> DataFrame:
    """Per arrival minute: timed messages, mean and greatest arrival lag in seconds."""
    d = decoded(feed).where(F.col("event_time").isNotNull())
    lag = (F.unix_micros("timestamp") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    return (d.groupBy(utc_floor("timestamp", 60).alias("minute"))
            .agg(F.count("*").alias("messages"), F.avg(lag).alias("mean_lag_seconds"),
                 F.max(lag).alias("max_lag_seconds")))


def feed_quality_report(feed: DataFrame) -> DataFrame:
    """Messages per first quality problem: binary, not_json, control, missing_field,
    bad_number, bad_datetime, or ok."""
    d = decode_strict(feed, ["frame"])
    reason = (F.when(F.col("frame") == "binary", "binary")
              .when(~F.col("v_json"), "not_json")
              .when(F.coalesce(F.col("event").startswith("feed:"), F.lit(False)), "control")
              .when(F.col("missing"), "missing_field")
              .when(~F.col("accepted"), "bad_number")
              .when(F.col("event_time").isNull(), "bad_datetime")
              .otherwise("ok"))
    return d.groupBy(reason.alias("reason")).agg(F.count("*").alias("messages"))


def order_price_ohlc_per_minute(feed: DataFrame) -> DataFrame:
    """Per pair and event-time minute: open, high, low, close, amount and orders."""
    ok = strict_orders(feed).where(F.col("accepted") & F.col("event_time").isNotNull())
    order = F.struct("event_time", "timestamp", "partition", "offset")
    return (ok.groupBy(pair_of_channel("channel").alias("pair"),
                       F.window("event_time", "1 minute").alias("window"))
            .agg(F.min_by("price", order).alias("open"), F.max("price").alias("high"),
                 F.min("price").alias("low"), F.max_by("price", order).alias("close"),
                 F.sum("amount").alias("amount"), F.count("*").alias("orders")))


def top_priced_orders_per_pair(feed: DataFrame, k: int = 10) -> DataFrame:
    """Per trading pair, the k highest-priced accepted orders; earlier arrival wins ties."""
    ok = strict_orders(feed).where("accepted").withColumn("pair", pair_of_channel("channel"))
    top = top_per_group(ok, ["pair"], [F.desc("price"), *[F.asc(c) for c in ARRIVAL_ORDER]], k)
    return top.select("pair", "rank", "partition", "offset", "id", "price")


def late_order_events(feed: DataFrame, delay_seconds: int = 180) -> DataFrame:
    """Messages whose event time is at or before the watermark of all earlier messages.

    The watermark of a message is the greatest event time among messages that
    arrived before it, minus the delay: a running maximum in arrival order,
    computed over balanced blocks of the arrival order (see
    :func:`tarmac.operators.sequence.prior_running_max`).
    """
    from tarmac.operators.sequence import prior_running_max

    d = decoded(feed).where(F.col("event_time").isNotNull()).select(*ARRIVAL_ORDER, "event_time")
    seen = prior_running_max(d, ARRIVAL_ORDER, "event_time", "seen")
    wm = F.col("seen") - F.expr(f"INTERVAL {int(delay_seconds)} SECONDS")
    out = seen.withColumn("watermark", wm).where(F.col("event_time") <= F.col("watermark"))
    return out.select("partition", "offset", "event_time", "watermark",
                      ((F.unix_micros("watermark") - F.unix_micros("event_time"))
                       / 1_000_000).cast("bigint").alias("lateness_seconds"))


def route_feed_messages(feed: DataFrame) -> DataFrame:
    """``route``: drop for binary frames, control for feed events, store otherwise."""
    fields = top_level_fields(feed, ["partition", "offset", "frame"])
    routes = [("drop", F.col("frame") == "binary"), ("control", F.col("event").startswith("feed:"))]
    return route_messages(fields, routes, default="store").select("partition", "offset", "route")


def archive_rows(feed: DataFrame, pattern: str = "yyyy-MM-dd-HH-mm") -> DataFrame:
    """Text messages with their arrival ``minute`` label and payload text."""
    return (feed.where(F.col("frame") == "text")
            .select(time_bucket_path("timestamp", pattern).alias("minute"), "partition", "offset",
                    utf8_text("value").alias("payload")))


def archive_feed_manifest(feed: DataFrame, pattern: str = "yyyy-MM-dd-HH-mm") -> DataFrame:
    """Per arrival-minute folder: messages, payload bytes, first and last offset."""
    return (feed.where(F.col("frame") == "text")
            .groupBy(time_bucket_path("timestamp", pattern).alias("minute"))
            .agg(F.count("*").alias("messages"),
                 F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("bigint").alias("bytes"),
                 F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset")))


# Subscription request sent for one order channel; ${pair} is the trading pair.
SUBSCRIBE_TEMPLATE = ('{\n    "event": "feed:subscribe",\n    "data": {\n'
                      '        "channel": "live_orders_${pair}"\n    }\n}')


def render_subscribe_requests(feed: DataFrame, prefix: str = "live_orders_") -> DataFrame:
    """Subscription request text for every order channel seen in the feed."""
    pairs = (top_level_fields(feed.where(F.col("frame") == "text"), [])
             .where(F.col("channel").startswith(prefix))
             .select(F.substring("channel", len(prefix) + 1, 1 << 30).alias("pair"))
             .where(F.col("pair") != "").distinct())
    # JSON string escaping of the pair: backslash and double quote.
    escaped = F.regexp_replace("pair", r'(["\\])', r"\\$1")
    return pairs.select("pair", fill_template(SUBSCRIBE_TEMPLATE, "${pair}", escaped).alias("request"))


def latest_order_state(feed: DataFrame) -> DataFrame:
    """Current state of every order id from its accepted order events."""
    ok = strict_orders(feed).where(
        F.col("accepted") & F.col("event").isin("order_created", "order_changed", "order_deleted"))
    last = F.max_by(F.struct("event", "order_type", "amount", "price"),
                    F.struct(*ARRIVAL_ORDER))
    return (ok.groupBy("id").agg(last.alias("l"), F.count("*").alias("events"))
            .select("id", F.col("l.event").alias("last_event"), "l.order_type", "l.amount",
                    "l.price", "events", (F.col("l.event") != "order_deleted").alias("is_open")))


def order_price_moves(feed: DataFrame) -> DataFrame:
    """Each new order next to the price that its trading pair had just before.

    Orders that arrive at the same moment don't see each other; repeated messages count.
    """
    new = strict_orders(feed).where(F.col("accepted") & (F.col("event") == "order_created")).select(
        "partition", "offset", "timestamp", pair_of_channel("channel").alias("pair"), "id", "price")
    found = latest_earlier(new, "pair", "timestamp", ["partition", "offset"], ["price"])
    return found.select(*new.columns, F.col("previous.timestamp").alias("previous_timestamp"),
                        F.col("previous.price").alias("previous_price"),
                        (F.col("price") - F.col("previous.price")).alias("price_change"))


def decode_order_feed(feed: DataFrame) -> DataFrame:
    """Every message decoded with the declared schema, binary frames included."""
    return decoded(feed).select("partition", "offset", "timestamp", "id", "order_type",
                                "amount", "price", "channel", "event", "event_time")


def decode_orders_strict(feed: DataFrame) -> DataFrame:
    """Accepted orders from bare or quoted numbers (rejects are left out)."""
    return strict_orders(feed).where("accepted").select(
        "partition", "offset", "id", "order_type", "amount", "price")


def decode_orders_strict_job(spark, feed: DataFrame, path: str) -> tuple[DataFrame, DataFrame, dict]:
    """Decode orders strictly in one pass, quarantining what fails.

    Writes every message once under ``path/status=accepted`` (typed order
    fields) or ``path/status=rejected`` (partition, offset and the raw value),
    counting both in the same pass.  Returns the accepted rows, the quarantine
    and the counts.
    """
    from tarmac.operators.aggregates import record_counters

    d = decode_strict(feed, ["partition", "offset", "frame", "value"])
    ok = (F.col("frame") == "text") & F.col("accepted")
    d, obs = record_counters(d, "strict_orders", accepted=ok, rejected=~ok)
    out = d.select("partition", "offset", "id", "order_type", "amount", "price",
                   F.when(ok, F.lit(None).cast("binary")).otherwise(F.col("value")).alias("value"),
                   F.when(ok, "accepted").otherwise("rejected").alias("status"))
    out.write.mode("overwrite").partitionBy("status").parquet(path)
    counts = dict(obs.get)
    schema = ("partition int, offset bigint, id bigint, order_type bigint, amount double, "
              "price double, value binary")
    accepted = spark.read.schema(schema).parquet(f"{path}/status=accepted").select(
        "partition", "offset", "id", "order_type", "amount", "price")
    rejected = spark.read.schema(schema).parquet(f"{path}/status=rejected").select(
        "partition", "offset", "value")
    return accepted, rejected, counts


def rejected_orders(feed: DataFrame) -> DataFrame:
    """Messages the strict decode rejects, binary frames included, for a quarantine."""
    text = strict_orders(feed).where(~F.col("accepted")).select("partition", "offset")
    binary = feed.where(F.col("frame") != "text").select("partition", "offset")
    return text.unionByName(binary)



def top_orders_snapshots(feed: DataFrame, k: int = 10, first: int = 101,
                         every: int = 91) -> DataFrame:
    """The running top k after accepted messages number ``first``, ``first+every``, ...

    Accepted messages are numbered in arrival order; snapshot N holds the k
    highest prices among the first N (earlier arrival wins ties).  Only rows
    that ever enter the running top k are carried past the first reduction,
    and each is expanded into exactly the snapshots it belongs to.
    """
    from tarmac.operators.sequence import (arrival_sequence, prefix_top_k_entrants,
                                           snapshot_members)
    ok = (strict_orders(feed).where("accepted")
          .select(*ARRIVAL_ORDER, "id", "price"))
    seqd = arrival_sequence(ok, ARRIVAL_ORDER).drop("timestamp")
    total = seqd.count()
    if total < first:
        return seqd.sparkSession.createDataFrame(
            [], "snapshot bigint, rank int, partition int, offset bigint, id bigint, price double")
    entrants = prefix_top_k_entrants(seqd, k, total, seq="seq", score="price")
    members = snapshot_members(entrants, first, every)
    w = Window.partitionBy("snapshot").orderBy(F.desc("price"), F.asc("seq"))
    return (members.withColumn("rank", F.row_number().over(w))
            .select("snapshot", "rank", "partition", "offset", "id", "price"))


def order_flow_by_pair_per_hour(feed: DataFrame) -> DataFrame:
    """Per trading pair, event-time hour and order type: new orders, amount and notional.

    Counts accepted ``order_created`` messages with a valid event time
    (repeats included); ``pair`` is NULL for channels without the order prefix.
    """
    ok = strict_orders(feed).where(F.col("accepted") & (F.col("event") == "order_created")
                                   & F.col("event_time").isNotNull())
    return (ok.groupBy(pair_of_channel("channel").alias("pair"),
                       F.window("event_time", "1 hour").alias("window"), "order_type")
            .agg(F.count("*").alias("orders"), F.sum("amount").alias("amount"),
                 F.sum(F.col("price") * F.col("amount")).alias("notional")))
