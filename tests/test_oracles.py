"""Each report against reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from tarmac import reports
from tarmac.plans import airlines, connections, destinations, dictionaries, flight_stats, landing

from tests.conftest import assert_same, data_dir, duck_for

CASES = [
    (reports.airline_delay_ranking, flight_stats.AIRLINE_DELAY_RANKING_SQL),
    (reports.most_delayed_airline_by_month, flight_stats.MOST_DELAYED_AIRLINE_BY_MONTH_SQL),
    (reports.monthly_airline_delays, flight_stats.MONTHLY_AIRLINE_DELAYS_SQL),
    (reports.destination_traffic_by_month, flight_stats.DESTINATION_TRAFFIC_BY_MONTH_SQL),
    (reports.busiest_routes, flight_stats.BUSIEST_ROUTES_SQL),
    (reports.top_delayed_origins, flight_stats.TOP_DELAYED_ORIGINS_SQL),
    (reports.busiest_aircraft, flight_stats.BUSIEST_AIRCRAFT_SQL),
    (reports.airport_departures_and_arrivals, flight_stats.AIRPORT_DEPARTURES_AND_ARRIVALS_SQL),
    (reports.taxi_times_by_airport, flight_stats.TAXI_TIMES_BY_AIRPORT_SQL),
    (reports.airline_cancellation_rates, flight_stats.AIRLINE_CANCELLATION_RATES_SQL),
    (reports.cancellation_reasons_by_month, flight_stats.CANCELLATION_REASONS_BY_MONTH_SQL),
    (reports.on_time_rate_by_airline, flight_stats.ON_TIME_RATE_BY_AIRLINE_SQL),
    (reports.delay_causes_by_airline, flight_stats.DELAY_CAUSES_BY_AIRLINE_SQL),
    (reports.delay_by_departure_hour, flight_stats.DELAY_BY_DEPARTURE_HOUR_SQL),
    (reports.weekday_delay_profile, flight_stats.WEEKDAY_DELAY_PROFILE_SQL),
    (reports.diverted_flights_by_destination, flight_stats.DIVERTED_FLIGHTS_BY_DESTINATION_SQL),
    (reports.aircraft_daily_utilization, flight_stats.AIRCRAFT_DAILY_UTILIZATION_SQL),
    (reports.flight_volume_by_day, flight_stats.FLIGHT_VOLUME_BY_DAY_SQL),
    (reports.delay_histogram_by_airline, flight_stats.DELAY_HISTOGRAM_BY_AIRLINE_SQL),
    (reports.flight_duplicate_summary, flight_stats.FLIGHT_DUPLICATE_SUMMARY_SQL),
    (reports.flight_null_profile, flight_stats.FLIGHT_NULL_PROFILE_SQL),
    (reports.busiest_destination_by_month, destinations.BUSIEST_DESTINATION_BY_MONTH_SQL),
    (reports.busiest_destination_by_year, destinations.BUSIEST_DESTINATION_BY_YEAR_SQL),
    (reports.destination_rank_by_month, destinations.DESTINATION_RANK_BY_MONTH_SQL),
    (reports.clean_airline_dictionary, dictionaries.CLEAN_AIRLINE_DICTIONARY_SQL),
    (reports.clean_airport_dictionary, dictionaries.CLEAN_AIRPORT_DICTIONARY_SQL),
    (reports.shared_airport_names, dictionaries.SHARED_AIRPORT_NAMES_SQL),
    (reports.unknown_airline_codes, dictionaries.UNKNOWN_AIRLINE_CODES_SQL),
    (reports.unknown_destination_codes, dictionaries.UNKNOWN_DESTINATION_CODES_SQL),
    (reports.route_delay_profile, flight_stats.ROUTE_DELAY_PROFILE_SQL),
    (reports.missed_connections, connections.MISSED_CONNECTIONS_SQL),
    (reports.flight_parse_counters, landing.FLIGHT_PARSE_COUNTERS_SQL),
    (reports.landing_readiness, landing.LANDING_READINESS_SQL),
    (reports.stage_airline_means, airlines.STAGE_AIRLINE_MEANS_SQL),
    (reports.top_delayed_airlines, airlines.TOP_DELAYED_AIRLINES_SQL),
    (reports.top_delayed_airlines_distinct_means, airlines.TOP_DELAYED_AIRLINES_DISTINCT_MEANS_SQL),
    (reports.airline_delay_table, airlines.AIRLINE_DELAY_TABLE_REFERENCE_SQL),
    (reports.register_flight_catalog, airlines.REGISTER_FLIGHT_CATALOG_SQL),
]


_DUCKS: dict = {}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_reference_sql(spark, fn, sql, dataset):
    if dataset not in _DUCKS:
        _DUCKS[dataset] = duck_for(data_dir(dataset))
    assert_same(fn(spark, data_dir(dataset)), _DUCKS[dataset], sql)
