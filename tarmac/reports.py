"""Ready-to-run jobs over a dataset folder.

A dataset folder holds one Parquet table per dataset: ``flights``,
``flight_lines``, ``landing_markers``, ``airlines``, ``airports`` and
``feed_messages`` (``<root>/<name>.parquet``).  Every function here takes a
session and that folder, runs one job and returns its result as a DataFrame.
Jobs that must also write files (staged means, reports, catalog tables) write
them to a fresh folder under the session's checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.plans import airlines as air
from tarmac.plans import destinations as dest
from tarmac.plans import dictionaries as dic
from tarmac.plans import feed as fd
from tarmac.plans import flight_stats as fs
from tarmac.plans import landing as ld
from tarmac.plans import connections, forecast, history, network, order_book
from tarmac.functions.time import utc_floor
from tarmac.operators import sketches as sk
from tarmac.schemas import FLIGHTS_SCHEMA
from tarmac.session import work_dir
from tarmac.sinks import stage_result, write_parquet, write_single_tsv
from tarmac.streaming import order_watch


def _path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def flights(spark: SparkSession, root: str) -> DataFrame:
    """The flight history, read with its declared 31-column schema."""
    return spark.read.schema(FLIGHTS_SCHEMA).parquet(_path(root, "flights"))


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(_path(root, name))


def _airports(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "airports")


def _airlines(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "airlines")


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "flight_lines")


def _feed(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "feed_messages")


# --- flight history ---------------------------------------------------------

def busiest_destination_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Busiest destination name per month, also written as one TSV file."""
    airports = spark.read.schema(
        "iata_code string, airport string, city string, state string, country string, "
        "latitude double, longitude double").parquet(_path(root, "airports"))
    out = dest.busiest_destination_by_month(flights(spark, root), airports)
    target = work_dir(spark, "busiest_destination_by_month")
    # The file is written from the staged rows; text can't hold every name as it is.
    staged = stage_result(spark, out, f"{target}/rows")
    write_single_tsv(staged.orderBy("year", "month"), f"{target}/tsv")
    return staged


def busiest_destination_by_year(spark: SparkSession, root: str) -> DataFrame:
    return dest.busiest_destination_by_year(flights(spark, root), _airports(spark, root))


def destination_rank_by_month(spark: SparkSession, root: str) -> DataFrame:
    return dest.destination_rank_by_month(flights(spark, root), _airports(spark, root))


def destination_traffic_by_month(spark: SparkSession, root: str) -> DataFrame:
    return fs.destination_traffic_by_month(flights(spark, root))


def airline_delay_ranking(spark: SparkSession, root: str) -> DataFrame:
    return fs.airline_delay_ranking(flights(spark, root))


def monthly_airline_delays(spark: SparkSession, root: str) -> DataFrame:
    return fs.monthly_airline_delays(flights(spark, root))


def most_delayed_airline_by_month(spark: SparkSession, root: str) -> DataFrame:
    return fs.most_delayed_airline_by_month(flights(spark, root))


def busiest_routes(spark: SparkSession, root: str) -> DataFrame:
    return fs.busiest_routes(flights(spark, root))


def top_delayed_origins(spark: SparkSession, root: str) -> DataFrame:
    return fs.top_delayed_origins(flights(spark, root))


def busiest_aircraft(spark: SparkSession, root: str) -> DataFrame:
    return fs.busiest_aircraft(flights(spark, root))


def airport_departures_and_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return fs.airport_departures_and_arrivals(flights(spark, root))


def taxi_times_by_airport(spark: SparkSession, root: str) -> DataFrame:
    return fs.taxi_times_by_airport(flights(spark, root))


def airline_cancellation_rates(spark: SparkSession, root: str) -> DataFrame:
    return fs.airline_cancellation_rates(flights(spark, root))


def cancellation_reasons_by_month(spark: SparkSession, root: str) -> DataFrame:
    return fs.cancellation_reasons_by_month(flights(spark, root))


def on_time_rate_by_airline(spark: SparkSession, root: str) -> DataFrame:
    return fs.on_time_rate_by_airline(flights(spark, root))


def delay_causes_by_airline(spark: SparkSession, root: str) -> DataFrame:
    return fs.delay_causes_by_airline(flights(spark, root))


def delay_by_departure_hour(spark: SparkSession, root: str) -> DataFrame:
    return fs.delay_by_departure_hour(flights(spark, root))


def weekday_delay_profile(spark: SparkSession, root: str) -> DataFrame:
    return fs.weekday_delay_profile(flights(spark, root))


def diverted_flights_by_destination(spark: SparkSession, root: str) -> DataFrame:
    return fs.diverted_flights_by_destination(flights(spark, root))


def aircraft_daily_utilization(spark: SparkSession, root: str) -> DataFrame:
    return fs.aircraft_daily_utilization(flights(spark, root))


def flight_volume_by_day(spark: SparkSession, root: str) -> DataFrame:
    return fs.flight_volume_by_day(flights(spark, root))


def delay_histogram_by_airline(spark: SparkSession, root: str) -> DataFrame:
    return fs.delay_histogram_by_airline(flights(spark, root))


def route_delay_profile(spark: SparkSession, root: str) -> DataFrame:
    return fs.route_delay_profile(flights(spark, root))


def flight_duplicate_summary(spark: SparkSession, root: str) -> DataFrame:
    return fs.flight_duplicate_summary(flights(spark, root))


def flight_null_profile(spark: SparkSession, root: str) -> DataFrame:
    return fs.flight_null_profile(flights(spark, root))


def approx_distinct_aircraft_by_airline(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct tail numbers per carrier from an HLL sketch (well within 5%)."""
    return sk.approx_distinct_per_group(flights(spark, root), "airline", "tail_number",
                                        "tails_estimate")


def approx_delay_quantiles_by_airline(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile delay per carrier (rank error 0.01%)."""
    return sk.approx_quantiles_per_group(flights(spark, root), "airline", "departure_delay",
                                         "delays")


def approx_busiest_destinations(spark: SparkSession, root: str) -> DataFrame:
    """The ten busiest destination codes from a frequent-items sketch, with estimated counts."""
    return sk.approx_heavy_hitters(flights(spark, root), "destination_airport",
                                   "flights_estimate", k=10)


# --- dictionaries -----------------------------------------------------------

def clean_airline_dictionary(spark: SparkSession, root: str) -> DataFrame:
    return dic.clean_airline_dictionary(_airlines(spark, root))


def clean_airport_dictionary(spark: SparkSession, root: str) -> DataFrame:
    return dic.clean_airport_dictionary(_airports(spark, root))


def shared_airport_names(spark: SparkSession, root: str) -> DataFrame:
    return dic.shared_airport_names(_airports(spark, root))


def unknown_airline_codes(spark: SparkSession, root: str) -> DataFrame:
    return dic.unknown_airline_codes(flights(spark, root), _airlines(spark, root))


def unknown_destination_codes(spark: SparkSession, root: str) -> DataFrame:
    return dic.unknown_destination_codes(flights(spark, root), _airports(spark, root))


def enrich_flights(spark: SparkSession, root: str) -> DataFrame:
    """Enriched flights, written as Parquet and returned from the written copy."""
    out = dic.enrich_flights(flights(spark, root), _airlines(spark, root), _airports(spark, root))
    target = work_dir(spark, "enrich_flights")
    write_parquet(out, target)
    return spark.read.parquet(target)


# --- carrier delay jobs -----------------------------------------------------

def _delay_job(spark: SparkSession, root: str, collapse: bool) -> air.DelayJobResult:
    base = work_dir(spark, "top_delayed_airlines")
    return air.top_delayed_airlines_job(spark, _lines(spark, root), _airlines(spark, root),
                                        staging=f"{base}/staging", output=f"{base}/output",
                                        collapse_ties=collapse)


def top_delayed_airlines(spark: SparkSession, root: str) -> DataFrame:
    """Five carriers with the highest mean delay from landing lines; staged, named, written as TSV."""
    return _delay_job(spark, root, collapse=False).top


def top_delayed_airlines_distinct_means(spark: SparkSession, root: str) -> DataFrame:
    """As the five most delayed carriers, equal means collapsed to the smallest name."""
    return _delay_job(spark, root, collapse=True).top


def stage_airline_means(spark: SparkSession, root: str) -> DataFrame:
    """Stage one of the delay job, persisted and read back."""
    means, _ = air.airline_means_from_lines(_lines(spark, root))
    target = work_dir(spark, "stage_airline_means")
    write_parquet(means, target)
    return spark.read.parquet(target)


def _catalog_db(root: str) -> str:
    import hashlib
    return "flights_" + hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:10]


def register_flight_catalog(spark: SparkSession, root: str) -> DataFrame:
    return air.register_flight_catalog(spark, _catalog_db(root), _path(root, "flights"),
                                       _path(root, "airlines"))


def airline_delay_table(spark: SparkSession, root: str) -> DataFrame:
    """Top-k carrier means joined to the raw dictionary, stored as a CSV table."""
    db = _catalog_db(root)
    air.register_flight_catalog(spark, db, _path(root, "flights"), _path(root, "airlines"))
    location = work_dir(spark, "airline_delay_table")
    staged = stage_result(spark, air.airline_delay_table(spark, db), f"{location}/rows")
    air.store_airline_delay_table(spark, db, "airline_delays", f"{location}/table", staged)
    return staged


# --- landing files ----------------------------------------------------------

def load_flight_lines(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows parsed from the landing lines, written as a table and read back."""
    typed = ld.parse_flight_lines(_lines(spark, root))
    target = work_dir(spark, "load_flight_lines")
    write_parquet(typed, target)
    return spark.read.parquet(target)


def flight_parse_counters(spark: SparkSession, root: str) -> DataFrame:
    return ld.flight_parse_counters(_lines(spark, root))


def reconcile_flight_loads(spark: SparkSession, root: str) -> DataFrame:
    """Load the typed table from the landing lines, then check it against the raw lines."""
    lines = _lines(spark, root)
    target = work_dir(spark, "reconcile_flight_loads")
    write_parquet(ld.parse_flight_lines(lines), target)
    return ld.reconcile_flight_loads(lines, spark.read.parquet(target))


def landing_readiness(spark: SparkSession, root: str) -> DataFrame:
    return ld.landing_readiness(_lines(spark, root), table(spark, root, "landing_markers"))


def late_landing_flights(spark: SparkSession, root: str) -> DataFrame:
    return ld.late_landing_flights(_lines(spark, root))


def infer_landing_schema(spark: SparkSession, root: str) -> DataFrame:
    lines = _lines(spark, root)
    return ld.infer_landing_schema(lines, ld.landing_header(lines))


def hourly_destination_report(spark: SparkSession, root: str) -> DataFrame:
    """Busiest destination per complete landing hour, written as one TSV per hour."""
    report = ld.hourly_destination_report(_lines(spark, root),
                                          table(spark, root, "landing_markers"),
                                          _airports(spark, root))
    target = work_dir(spark, "hourly_destination_report")
    staged = stage_result(spark, report, f"{target}/rows")
    ld.write_hour_reports(staged, f"{target}/tsv")
    return staged


def flight_history_merge(spark: SparkSession, root: str) -> DataFrame:
    """What every month gained when the complete landing hours were merged into the history."""
    path = f"{work_dir(spark, 'flight_history_merge')}/history"
    history.start_history(flights(spark, root), path)
    history.merge_landed_flights(spark, path, _lines(spark, root), table(spark, root, "landing_markers"))
    return history.monthly_gains(history.read_history(spark, path))


def arrival_delay_forecast(spark: SparkSession, root: str, cut: dt.date = dt.date(2024, 10, 1)) -> DataFrame:
    """Arrival delays of the flights from ``cut`` on, forecast by a stored model of earlier ones."""
    path = f"{work_dir(spark, 'arrival_delay_forecast')}/model"
    write_parquet(forecast.train_arrival_delay(flights(spark, root), cut), path)
    return forecast.forecast_arrival_delay(flights(spark, root), forecast.read_model(spark, path), cut)


def airport_importance(spark: SparkSession, root: str) -> DataFrame:
    return network.airport_importance(flights(spark, root))


def missed_connections(spark: SparkSession, root: str) -> DataFrame:
    return connections.missed_connections(flights(spark, root))


# --- order feed, batch --------------------------------------------------------

def order_stats_per_minute_batch(spark: SparkSession, root: str) -> DataFrame:
    return fd.order_stats_per_minute_batch(_feed(spark, root))


def order_stats_per_hour(spark: SparkSession, root: str) -> DataFrame:
    return fd.order_stats_per_hour(_feed(spark, root))


def order_type_stats_per_minute(spark: SparkSession, root: str) -> DataFrame:
    return fd.order_type_stats_per_minute(_feed(spark, root))


def order_notional_per_minute(spark: SparkSession, root: str) -> DataFrame:
    return fd.order_notional_per_minute(_feed(spark, root))


def order_events_by_type(spark: SparkSession, root: str) -> DataFrame:
    return fd.order_events_by_type(_feed(spark, root))


def duplicate_feed_payloads(spark: SparkSession, root: str) -> DataFrame:
    return fd.duplicate_feed_payloads(_feed(spark, root))


def feed_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return fd.feed_quality_report(_feed(spark, root))


def order_price_ohlc_per_minute(spark: SparkSession, root: str) -> DataFrame:
    return fd.order_price_ohlc_per_minute(_feed(spark, root))


def top_priced_orders_per_pair(spark: SparkSession, root: str) -> DataFrame:
    return fd.top_priced_orders_per_pair(_feed(spark, root))


def feed_arrival_lag(spark: SparkSession, root: str) -> DataFrame:
    return fd.feed_arrival_lag(_feed(spark, root))


def late_order_events(spark: SparkSession, root: str) -> DataFrame:
    return fd.late_order_events(_feed(spark, root))


def route_feed_messages(spark: SparkSession, root: str) -> DataFrame:
    return fd.route_feed_messages(_feed(spark, root))


def archive_feed_manifest(spark: SparkSession, root: str) -> DataFrame:
    return fd.archive_feed_manifest(_feed(spark, root))


def render_subscribe_requests(spark: SparkSession, root: str) -> DataFrame:
    return fd.render_subscribe_requests(_feed(spark, root))


def decode_orders_strict(spark: SparkSession, root: str) -> DataFrame:
    """Accepted orders; rejected messages go to a quarantine folder beside them."""
    accepted, _, _ = fd.decode_orders_strict_job(spark, _feed(spark, root),
                                                 work_dir(spark, "decode_orders_strict"))
    return accepted


def approx_distinct_orders_per_hour(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct order ids per event-time hour from an HLL sketch."""
    d = fd.decoded(_feed(spark, root)).where(F.col("event_time").isNotNull()
                                             & F.col("id").isNotNull())
    hour = utc_floor("event_time", 3600).alias("hour")
    return sk.approx_distinct_per_group(d.select(hour, "id"), "hour", "id", "ids_estimate")



def order_flow_by_pair_per_hour(spark: SparkSession, root: str) -> DataFrame:
    return fd.order_flow_by_pair_per_hour(_feed(spark, root))


def order_book_per_minute(spark: SparkSession, root: str) -> DataFrame:
    return order_book.order_book_per_minute(_feed(spark, root))


def order_price_moves(spark: SparkSession, root: str) -> DataFrame:
    return fd.order_price_moves(table(spark, root, "partitioned_feed"))


def top_orders_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return fd.top_orders_snapshots(_feed(spark, root))


def latest_order_state_batch(spark: SparkSession, root: str) -> DataFrame:
    """Order state computed in one batch pass (the streaming table's reference)."""
    return fd.latest_order_state(_feed(spark, root))


# --- order feed, streaming ----------------------------------------------------
# Each job reads the feed table as a file-backed topic, drains it with an
# ``availableNow`` trigger and returns what the sink holds afterwards.

def _topic(root: str) -> str:
    return _path(root, "feed_messages")


def order_stats_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """Watermarked per-minute order statistics, streamed to Parquet; each window written once."""
    from tarmac.streaming.order_stats import read_order_stats, start_order_stats
    base = work_dir(spark, "order_stats_per_minute")
    q = start_order_stats(spark, _topic(root), f"{base}/out", f"{base}/checkpoint", every=None)
    q.awaitTermination()
    return read_order_stats(spark, f"{base}/out")


def decode_order_feed(spark: SparkSession, root: str) -> DataFrame:
    from tarmac.streaming.decode import read_decoded, start_decode
    base = work_dir(spark, "decode_order_feed")
    start_decode(spark, _topic(root), f"{base}/out", f"{base}/checkpoint", every=None).awaitTermination()
    return read_decoded(spark, f"{base}/out")


def archive_feed(spark: SparkSession, root: str) -> DataFrame:
    """Text messages streamed unchanged into one folder per UTC arrival minute, at most
    10,000 messages at a time."""
    from tarmac.sources.topic import stage_segments
    from tarmac.streaming.archive import read_archive, start_archive
    base = work_dir(spark, "archive_feed")
    topic = stage_segments(_feed(spark, root), f"{base}/topic", 10_000)
    start_archive(spark, topic, f"{base}/archive", f"{base}/checkpoint",
                  every=None).awaitTermination()
    return read_archive(spark, f"{base}/archive")


def top_priced_orders(spark: SparkSession, root: str) -> DataFrame:
    """Running ten highest-priced orders, kept as durable per-batch snapshots by a stream."""
    from tarmac.streaming.top_orders import RunningTopK, start_top_priced_orders
    base = work_dir(spark, "top_priced_orders")
    start_top_priced_orders(spark, _topic(root), f"{base}/state", f"{base}/checkpoint",
                            every=None).awaitTermination()
    return RunningTopK(spark, f"{base}/state").snapshot().select(
        "rank", "partition", "offset", "id", "order_type", "amount", "price")


def latest_order_state(spark: SparkSession, root: str) -> DataFrame:
    from tarmac.streaming.order_state import OrderStateTable, start_order_state
    base = work_dir(spark, "latest_order_state")
    start_order_state(spark, _topic(root), f"{base}/state", f"{base}/checkpoint",
                      every=None).awaitTermination()
    return OrderStateTable(spark, f"{base}/state").current()


def _watch(spark: SparkSession, root: str, feed: str, start) -> DataFrame:
    """What the stream that ``start`` begins has written once it has taken in a whole feed."""
    base = work_dir(spark, start.__name__)
    start(spark, _path(root, feed), f"{base}/out", f"{base}/checkpoint", every=None).awaitTermination()
    return spark.read.parquet(f"{base}/out")


def short_lived_orders(spark: SparkSession, root: str) -> DataFrame:
    """Created orders matched with their deletion within ten minutes, by a stream."""
    return _watch(spark, root, "partitioned_feed", order_watch.start_short_lived_orders)


def order_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Bursts of messages per trading pair, written by a stream as they finish."""
    return _watch(spark, root, "feed_messages", order_watch.start_order_bursts)


def feed_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Each different feed message once, passed on by a stream."""
    return _watch(spark, root, "feed_messages", order_watch.start_feed_without_repeats)
