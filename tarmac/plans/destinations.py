"""Busiest destination airports by period, joined to the airport dictionary.

Flights are first counted per period and destination code, so the join to
the dictionary and everything after it touch one row per code and period, not
one per flight.  Joining every dictionary row with a matching code keeps the
dictionary's semantics: a code listed twice counts its flights once per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.joins import maybe_broadcast
from tarmac.operators.ranking import group_argmax, rank_in_group


def destination_counts(flights: DataFrame, airports: DataFrame,
                       period: list[str]) -> DataFrame:
    """Flights per period and airport name (as stored) after an exact code join."""
    per_code = (flights.where(F.col("destination_airport").isNotNull())
                .groupBy(*period, "destination_airport").agg(F.count("*").alias("n")))
    names = airports.select(F.col("iata_code").alias("__code"), F.col("airport"))
    joined = per_code.join(maybe_broadcast(names),
                           F.col("destination_airport") == F.col("__code"), "inner")
    return (joined.groupBy(*period, "airport")
            .agg(F.sum("n").cast("bigint").alias("flights_count")))


def busiest_destination(flights: DataFrame, airports: DataFrame,
                        period: list[str]) -> DataFrame:
    """Per period, the name with most flights; ties to the smallest name, NULL last."""
    counts = destination_counts(flights, airports, period)
    return group_argmax(counts, period, "airport", "flights_count").select(
        *period, "airport", "flights_count")


def busiest_destination_by_month(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """``year, month, airport, flights_count``: one row per month with a match."""
    return busiest_destination(flights, airports, ["year", "month"])


def busiest_destination_by_year(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """``year, airport, flights_count``: one row per year with a match."""
    return busiest_destination(flights, airports, ["year"])


def destination_rank_by_month(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Every airport name of every month, numbered by flights descending."""
    counts = destination_counts(flights, airports, ["year", "month"])
    ranked = rank_in_group(counts, ["year", "month"],
                           [F.desc("flights_count"), F.asc_nulls_last("airport")])
    return ranked.select("year", "month", "airport", "flights_count", "rank")


# --- Reference SQL (DuckDB dialect) over ``flights`` and ``airports`` views ---

_DESTINATION_COUNTS_SQL = """
WITH c AS (
  SELECT f.year, f.month, a.airport, count(*) AS flights_count
  FROM flights f JOIN airports a ON a.iata_code = f.destination_airport
  GROUP BY f.year, f.month, a.airport)
"""

BUSIEST_DESTINATION_BY_MONTH_SQL = _DESTINATION_COUNTS_SQL + """
SELECT year, month, airport, flights_count FROM (
  SELECT *, row_number() OVER (PARTITION BY year, month
                               ORDER BY flights_count DESC, airport ASC NULLS LAST) AS rn
  FROM c) WHERE rn = 1
"""

DESTINATION_RANK_BY_MONTH_SQL = _DESTINATION_COUNTS_SQL + """
SELECT year, month, airport, flights_count,
       (row_number() OVER (PARTITION BY year, month
                           ORDER BY flights_count DESC, airport ASC NULLS LAST))::INTEGER AS rank
FROM c
"""

BUSIEST_DESTINATION_BY_YEAR_SQL = """
WITH c AS (
  SELECT f.year, a.airport, count(*) AS flights_count
  FROM flights f JOIN airports a ON a.iata_code = f.destination_airport
  GROUP BY f.year, a.airport)
SELECT year, airport, flights_count FROM (
  SELECT *, row_number() OVER (PARTITION BY year
                               ORDER BY flights_count DESC, airport ASC NULLS LAST) AS rn
  FROM c) WHERE rn = 1
"""
