"""Carrier and airport dictionaries: cleaning, checks and enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.text import blank_to_null, default_if_blank, trim_controls
from tarmac.operators.joins import maybe_broadcast
from tarmac.schemas import FLIGHT_COLUMN_NAMES

NOT_FOUND = "NOT-FOUND"


def clean_airline_dictionary(airlines: DataFrame) -> DataFrame:
    """One display name per carrier code.

    Code and name are control-trimmed; rows without a code are dropped; codes
    stay case-sensitive; the listing with the greatest ``line_no`` wins and a
    blank name becomes NOT-FOUND.  Fails if the dictionary cannot be read.
    """
    t = airlines.select(trim_controls("iata_code").alias("iata_code"),
                        trim_controls("airline").alias("airline"), "line_no")
    t = t.where(F.col("iata_code").isNotNull() & (F.col("iata_code") != ""))
    latest = F.max_by(F.struct("airline", "line_no"), "line_no")
    return (t.groupBy("iata_code").agg(latest.alias("w"))
            .select("iata_code", default_if_blank("w.airline", NOT_FOUND).alias("airline"),
                    F.col("w.line_no").alias("line_no")))


_AIRPORT_TEXT = ["iata_code", "airport", "city", "state", "country"]


def clean_airport_dictionary(airports: DataFrame) -> DataFrame:
    """One row per airport code, text control-trimmed, empty text NULL.

    Among a code's rows the greatest airport name wins (NULL losing), further
    ties broken by city, state, country, latitude and longitude, greatest first.
    """
    t = airports.select(*[blank_to_null(trim_controls(c)).alias(c) for c in _AIRPORT_TEXT],
                        "latitude", "longitude")
    t = t.where(F.col("iata_code").isNotNull())
    order_cols = ["airport", "city", "state", "country", "latitude", "longitude"]
    # struct ordering puts NULL first, so max() lets any value beat NULL.
    best = F.max(F.struct(*[F.col(c) for c in order_cols]))
    return (t.groupBy("iata_code").agg(best.alias("w"))
            .select("iata_code", *[F.col(f"w.{c}").alias(c) for c in order_cols]))


def airport_names(airports: DataFrame) -> DataFrame:
    """``iata_code, name``: one non-blank name per code for lookups."""
    return clean_airport_dictionary(airports).select("iata_code", F.col("airport").alias("name"))


def shared_airport_names(airports: DataFrame) -> DataFrame:
    """Names, exactly as stored, that two or more distinct codes share."""
    named = airports.where(F.col("airport").isNotNull() & F.col("iata_code").isNotNull())
    return (named.groupBy("airport")
            .agg(F.array_sort(F.collect_set("iata_code")).alias("code_list"))
            .select("airport", F.size("code_list").cast("bigint").alias("codes"), "code_list")
            .where(F.col("codes") >= 2))


def unknown_airline_codes(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Flight carrier codes absent from the control-trimmed dictionary, with flight counts."""
    codes = (airlines.select(trim_controls("iata_code").alias("code"))
             .where(F.col("code").isNotNull() & (F.col("code") != "")).distinct())
    counts = (flights.where(F.col("airline").isNotNull())
              .groupBy(F.col("airline").alias("iata_code")).agg(F.count("*").alias("flights")))
    return counts.join(maybe_broadcast(codes), F.col("iata_code") == F.col("code"), "left_anti")


def unknown_destination_codes(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Destination codes no airport row matches exactly, with flights and months."""
    codes = airports.select(F.col("iata_code").alias("code")).where(F.col("code").isNotNull()).distinct()
    per_month = (flights.where(F.col("destination_airport").isNotNull())
                 .groupBy("destination_airport", "year", "month").agg(F.count("*").alias("n")))
    unknown = per_month.join(maybe_broadcast(codes),
                             F.col("destination_airport") == F.col("code"), "left_anti")
    return (unknown.groupBy("destination_airport")
            .agg(F.sum("n").alias("flights"), F.count("*").alias("months")))


def enrich_flights(flights: DataFrame, airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """Every flight with ``airline_name`` and ``destination_name``; no row added or lost.

    Both dictionaries are reduced to one row per code first, so the left joins
    cannot multiply flights; missing or blank names become NOT-FOUND.
    """
    carriers = clean_airline_dictionary(airlines).select(
        F.col("iata_code").alias("__al_code"), F.col("airline").alias("__al_name"))
    places = airport_names(airports).select(
        F.col("iata_code").alias("__ap_code"), F.col("name").alias("__ap_name"))
    out = (flights
           .join(maybe_broadcast(carriers), F.col("airline") == F.col("__al_code"), "left")
           .join(maybe_broadcast(places), F.col("destination_airport") == F.col("__ap_code"), "left"))
    return out.select(*FLIGHT_COLUMN_NAMES,
                      default_if_blank("__al_name", NOT_FOUND).alias("airline_name"),
                      default_if_blank("__ap_name", NOT_FOUND).alias("destination_name"))


# --- Reference SQL (DuckDB dialect) over the raw dictionary views ------------
# Control-trim: strip U+0000..U+0020 at both ends.
_TRIM = "regexp_replace({c}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"

CLEAN_AIRLINE_DICTIONARY_SQL = f"""
WITH t AS (
  SELECT {_TRIM.format(c='iata_code')} AS iata_code, {_TRIM.format(c='airline')} AS airline,
         line_no FROM airlines)
SELECT iata_code, coalesce(nullif(arg_max(airline, line_no), ''), 'NOT-FOUND') AS airline,
       max(line_no) AS line_no
FROM t WHERE iata_code IS NOT NULL AND iata_code <> '' GROUP BY iata_code
"""

CLEAN_AIRPORT_DICTIONARY_SQL = f"""
WITH t AS (
  SELECT nullif({_TRIM.format(c='iata_code')}, '') AS iata_code,
         nullif({_TRIM.format(c='airport')}, '') AS airport,
         nullif({_TRIM.format(c='city')}, '') AS city,
         nullif({_TRIM.format(c='state')}, '') AS state,
         nullif({_TRIM.format(c='country')}, '') AS country, latitude, longitude
  FROM airports)
SELECT iata_code, airport, city, state, country, latitude, longitude FROM (
  SELECT *, row_number() OVER (PARTITION BY iata_code ORDER BY
      airport DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST,
      country DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST) AS rn
  FROM t WHERE iata_code IS NOT NULL) WHERE rn = 1
"""

SHARED_AIRPORT_NAMES_SQL = """
SELECT airport, count(DISTINCT iata_code) AS codes,
       list_sort(list(DISTINCT iata_code)) AS code_list
FROM airports WHERE airport IS NOT NULL AND iata_code IS NOT NULL
GROUP BY airport HAVING count(DISTINCT iata_code) >= 2
"""

UNKNOWN_AIRLINE_CODES_SQL = f"""
SELECT airline AS iata_code, count(*) AS flights FROM flights
WHERE airline IS NOT NULL AND airline NOT IN (
  SELECT {_TRIM.format(c='iata_code')} FROM airlines
  WHERE {_TRIM.format(c='iata_code')} IS NOT NULL AND {_TRIM.format(c='iata_code')} <> '')
GROUP BY airline
"""

UNKNOWN_DESTINATION_CODES_SQL = """
SELECT destination_airport, count(*) AS flights,
       count(DISTINCT (coalesce(year::VARCHAR, 'null') || '-' || coalesce(month::VARCHAR, 'null')))
         AS months
FROM flights WHERE destination_airport IS NOT NULL AND destination_airport NOT IN (
  SELECT iata_code FROM airports WHERE iata_code IS NOT NULL)
GROUP BY destination_airport
"""
