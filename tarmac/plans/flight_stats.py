"""Aggregate reports over the typed flight history.

Each report is a single grouped aggregation (partial aggregation before the
shuffle, so hot carriers and airports cost no more than others) or a top-k
that keeps only k rows per task before the final merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.ranking import rank_in_group, top_k
from tarmac.schemas import FLIGHT_COLUMN_NAMES


def _is(c: str, v: int):
    return F.col(c) == F.lit(v)


def airline_delay_ranking(flights: DataFrame) -> DataFrame:
    """All carrier codes by mean departure delay, highest first, ties by code."""
    per_code = flights.groupBy("airline").agg(
        F.avg("departure_delay").alias("avg_departure_delay"),
        F.count("departure_delay").alias("delays"))
    # One row per carrier code: a small frame, numbered in one partition.
    ranked = rank_in_group(per_code, [], [F.desc_nulls_last("avg_departure_delay"),
                                          F.asc_nulls_last("airline")])
    return ranked.select("rank", "airline", "avg_departure_delay", "delays")


def most_delayed_airline_by_month(flights: DataFrame) -> DataFrame:
    """Per year and month, the carrier with the highest mean departure delay."""
    per = (flights.groupBy("year", "month", "airline")
           .agg(F.avg("departure_delay").alias("avg_departure_delay"),
                F.count("departure_delay").alias("delays"))
           .where(F.col("delays") > 0))
    best = F.min(F.struct((-F.col("avg_departure_delay")).alias("k"),
                          F.col("airline").isNull().alias("n"), "airline",
                          "avg_departure_delay", "delays"))
    return (per.groupBy("year", "month").agg(best.alias("b"))
            .select("year", "month", "b.airline", "b.avg_departure_delay", "b.delays"))


def monthly_airline_delays(flights: DataFrame) -> DataFrame:
    """Per year, month and carrier: flights, delays and mean delays."""
    return flights.groupBy("year", "month", "airline").agg(
        F.count("*").alias("flights"), F.count("departure_delay").alias("delays"),
        F.avg("departure_delay").alias("mean_departure_delay"),
        F.avg("arrival_delay").alias("mean_arrival_delay"))


def destination_traffic_by_month(flights: DataFrame) -> DataFrame:
    """Flights per year, month and destination code, before any dictionary join."""
    return (flights.groupBy("year", "month", "destination_airport")
            .agg(F.count("*").alias("flights_count")))


def busiest_routes(flights: DataFrame, k: int = 20) -> DataFrame:
    """The k origin/destination pairs with the most flights."""
    counts = (flights.where(F.col("origin_airport").isNotNull()
                            & F.col("destination_airport").isNotNull())
              .groupBy("origin_airport", "destination_airport").agg(F.count("*").alias("flights")))
    return top_k(counts, [F.desc("flights"), F.asc("origin_airport"),
                          F.asc("destination_airport")], k).select(
        "rank", "origin_airport", "destination_airport", "flights")


def top_delayed_origins(flights: DataFrame, k: int = 10) -> DataFrame:
    """The k origin codes with the highest mean departure delay."""
    per = (flights.where(F.col("origin_airport").isNotNull())
           .groupBy("origin_airport")
           .agg(F.avg("departure_delay").alias("avg_departure_delay"),
                F.count("departure_delay").alias("delays"))
           .where(F.col("delays") > 0))
    return top_k(per, [F.desc("avg_departure_delay"), F.asc("origin_airport")], k).select(
        "rank", "origin_airport", "avg_departure_delay", "delays")


def busiest_aircraft(flights: DataFrame, k: int = 10) -> DataFrame:
    """The k tail numbers on the most flight rows."""
    per = (flights.where(F.col("tail_number").isNotNull())
           .groupBy("tail_number").agg(F.count("*").alias("flights")))
    return top_k(per, [F.desc("flights"), F.asc("tail_number")], k).select(
        "rank", "tail_number", "flights")


def airport_departures_and_arrivals(flights: DataFrame) -> DataFrame:
    """Per airport code, flights leaving from it and flights bound for it.

    Both roles are counted in one pass: each flight contributes one
    (code, role) pair per role through a two-element array, then a single
    grouped aggregation sums them.
    """
    roles = flights.select(F.explode(F.array(
        F.struct(F.col("origin_airport").alias("code"), F.lit(1).alias("dep"), F.lit(0).alias("arr")),
        F.struct(F.col("destination_airport").alias("code"), F.lit(0).alias("dep"), F.lit(1).alias("arr")),
    )).alias("r")).select("r.*").where(F.col("code").isNotNull())
    return roles.groupBy(F.col("code").alias("airport_code")).agg(
        F.sum("dep").cast("bigint").alias("departures"), F.sum("arr").cast("bigint").alias("arrivals"))


def taxi_times_by_airport(flights: DataFrame) -> DataFrame:
    """Per airport code, mean taxi-out of its departures and taxi-in of its arrivals."""
    roles = flights.select(F.explode(F.array(
        F.struct(F.col("origin_airport").alias("code"), F.col("taxi_out").alias("tout"),
                 F.lit(None).cast("int").alias("tin")),
        F.struct(F.col("destination_airport").alias("code"), F.lit(None).cast("int").alias("tout"),
                 F.col("taxi_in").alias("tin")),
    )).alias("r")).select("r.*").where(
        F.col("code").isNotNull() & (F.col("tout").isNotNull() | F.col("tin").isNotNull()))
    return roles.groupBy(F.col("code").alias("airport_code")).agg(
        F.count("tout").alias("taxi_outs"), F.avg("tout").alias("mean_taxi_out"),
        F.count("tin").alias("taxi_ins"), F.avg("tin").alias("mean_taxi_in"))


def airline_cancellation_rates(flights: DataFrame) -> DataFrame:
    """Per carrier: flights with a cancellation flag, cancelled ones, and the rate."""
    return (flights.where(F.col("cancelled").isNotNull()).groupBy("airline")
            .agg(F.count("*").alias("flights"), F.count_if(_is("cancelled", 1)).alias("cancelled"))
            .withColumn("cancellation_rate", F.try_divide("cancelled", "flights")))


def cancellation_reasons_by_month(flights: DataFrame) -> DataFrame:
    """Cancelled flights per year, month and reason code."""
    return (flights.where(_is("cancelled", 1))
            .groupBy("year", "month", "cancellation_reason").agg(F.count("*").alias("cancelled")))


def on_time_rate_by_airline(flights: DataFrame, threshold: int = 15) -> DataFrame:
    """Per carrier, the share of operated flights arriving at most ``threshold`` minutes late."""
    operated = flights.where(_is("cancelled", 0) & _is("diverted", 0)
                             & F.col("arrival_delay").isNotNull())
    return (operated.groupBy("airline")
            .agg(F.count("*").alias("operated"),
                 F.count_if(F.col("arrival_delay") <= threshold).alias("on_time"))
            .withColumn("on_time_rate", F.try_divide("on_time", "operated")))


_CAUSES = ["air_system_delay", "security_delay", "airline_delay", "late_aircraft_delay",
           "weather_delay"]


def delay_causes_by_airline(flights: DataFrame) -> DataFrame:
    """Per carrier, total minutes attributed to each of the five delay causes."""
    any_cause = F.lit(False)
    for c in _CAUSES:
        any_cause = any_cause | F.col(c).isNotNull()
    return flights.groupBy("airline").agg(
        F.count_if(any_cause).alias("attributed"),
        *[F.sum(c).cast("bigint").alias(c) for c in _CAUSES])


def delay_by_departure_hour(flights: DataFrame) -> DataFrame:
    """Mean departure delay by hour of the scheduled departure clock time."""
    return (flights.where(F.col("scheduled_departure").isNotNull())
            .groupBy(F.expr("scheduled_departure div 100").cast("int").alias("hour"))
            .agg(F.count("*").alias("flights"), F.count("departure_delay").alias("delays"),
                 F.avg("departure_delay").alias("avg_departure_delay")))


def weekday_delay_profile(flights: DataFrame) -> DataFrame:
    """Flights and mean delays by day of week (1 is Monday)."""
    return flights.groupBy("day_of_week").agg(
        F.count("*").alias("flights"),
        F.avg("departure_delay").alias("mean_departure_delay"),
        F.avg("arrival_delay").alias("mean_arrival_delay"))


def diverted_flights_by_destination(flights: DataFrame) -> DataFrame:
    """Per scheduled destination code, flights, diverted flights and the rate."""
    return (flights.groupBy("destination_airport")
            .agg(F.count("*").alias("flights"), F.count_if(_is("diverted", 1)).alias("diverted"))
            .withColumn("diversion_rate", F.try_divide("diverted", "flights")))


def aircraft_daily_utilization(flights: DataFrame) -> DataFrame:
    """Per aircraft and calendar day: flights, airborne minutes and distance."""
    return (flights.where(F.col("tail_number").isNotNull())
            .groupBy("tail_number", "year", "month", "day")
            .agg(F.count("*").alias("flights"), F.sum("air_time").cast("bigint").alias("air_time"),
                 F.sum("distance").cast("bigint").alias("distance")))


def flight_volume_by_day(flights: DataFrame) -> DataFrame:
    """Per calendar day: flights, cancellations and mean departure delay."""
    return flights.groupBy("year", "month", "day").agg(
        F.count("*").alias("flights"), F.count_if(_is("cancelled", 1)).alias("cancelled"),
        F.avg("departure_delay").alias("avg_departure_delay"))


def delay_histogram_by_airline(flights: DataFrame, width: int = 15) -> DataFrame:
    """Departure delays per carrier in ``width``-minute buckets (floor division)."""
    bucket = (F.floor(F.col("departure_delay") / width) * width).cast("int")
    return (flights.where(F.col("departure_delay").isNotNull())
            .groupBy("airline", bucket.alias("bucket_start")).agg(F.count("*").alias("flights")))


def _row_hash(columns: list[str], seed: int):
    # The hash passes over NULLs, so which columns are NULL is hashed as well.
    return F.xxhash64(F.lit(seed), *columns, *[F.col(c).isNull() for c in columns])


def flight_duplicate_summary(flights: DataFrame) -> DataFrame:
    """Per year and month, how many rows repeat another row exactly.

    Rows are equal when all 31 columns are (NULL equal to NULL).  Few rows repeat, so
    nearly every row has to be shuffled.  Two 64-bit hashes stand for its columns there:
    among ten billion different rows of a month, the chance that any two share both
    hashes is below one in 10^18.
    """
    hashes = [_row_hash(FLIGHT_COLUMN_NAMES, seed).alias(f"hash_{seed}") for seed in (1, 2)]
    copies = flights.groupBy("year", "month", *hashes).agg(F.count("*").alias("n"))
    return (copies.groupBy("year", "month")
            .agg(F.sum("n").cast("bigint").alias("rows"), F.count("*").alias("distinct_rows"),
                 F.count_if(F.col("n") > 1).alias("repeated_groups"))
            .select("year", "month", "rows", "distinct_rows",
                    (F.col("rows") - F.col("distinct_rows")).alias("excess_rows"),
                    "repeated_groups"))


def flight_null_profile(flights: DataFrame) -> DataFrame:
    """Null count and share of every flight column, in one scan."""
    total = F.count("*")
    wide = flights.agg(total.alias("__rows"),
                       *[F.count_if(F.col(c).isNull()).alias(c) for c in FLIGHT_COLUMN_NAMES])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("position"),
                 F.col(c).alias("nulls")) for i, c in enumerate(FLIGHT_COLUMN_NAMES)]))
    return (wide.select("__rows", stacked.alias("s"))
            .select("s.column_name", "s.position", "s.nulls",
                    F.try_divide("s.nulls", "__rows").alias("null_fraction")))


def route_delay_profile(flights: DataFrame, threshold: int = 15) -> DataFrame:
    """Per origin/destination route: flights, operated flights, mean delays and on-time share.

    A flight is operated when it is neither cancelled nor diverted and has an
    arrival delay; it is on time when that delay is at most ``threshold``.
    """
    operated = _is("cancelled", 0) & _is("diverted", 0) & F.col("arrival_delay").isNotNull()
    return (flights.where(F.col("origin_airport").isNotNull()
                          & F.col("destination_airport").isNotNull())
            .groupBy("origin_airport", "destination_airport")
            .agg(F.count("*").alias("flights"), F.count_if(operated).alias("operated"),
                 F.count_if(operated & (F.col("arrival_delay") <= threshold)).alias("on_time"),
                 F.avg("departure_delay").alias("mean_departure_delay"),
                 F.avg("arrival_delay").alias("mean_arrival_delay"))
            .withColumn("on_time_rate", F.try_divide("on_time", "operated")))


# --- Reference SQL (DuckDB dialect) over a ``flights`` view -----------------
# Each constant states what the function of the same stem returns; the tests
# compare both on the sample datasets.

AIRLINE_DELAY_RANKING_SQL = """
SELECT (row_number() OVER (ORDER BY avg(departure_delay) DESC NULLS LAST,
                                    airline ASC NULLS LAST))::INTEGER AS rank,
       airline, avg(departure_delay) AS avg_departure_delay,
       count(departure_delay) AS delays
FROM flights GROUP BY airline
"""

MOST_DELAYED_AIRLINE_BY_MONTH_SQL = """
WITH per AS (
  SELECT year, month, airline, avg(departure_delay) AS m, count(departure_delay) AS c
  FROM flights GROUP BY year, month, airline HAVING count(departure_delay) > 0)
SELECT year, month, airline, m AS avg_departure_delay, c AS delays FROM (
  SELECT *, row_number() OVER (PARTITION BY year, month
                               ORDER BY m DESC, airline ASC NULLS LAST) AS rn FROM per)
WHERE rn = 1
"""

MONTHLY_AIRLINE_DELAYS_SQL = """
SELECT year, month, airline, count(*) AS flights, count(departure_delay) AS delays,
       avg(departure_delay) AS mean_departure_delay, avg(arrival_delay) AS mean_arrival_delay
FROM flights GROUP BY year, month, airline
"""

DESTINATION_TRAFFIC_BY_MONTH_SQL = """
SELECT year, month, destination_airport, count(*) AS flights_count
FROM flights GROUP BY year, month, destination_airport
"""

BUSIEST_ROUTES_SQL = """
SELECT * FROM (
  SELECT (row_number() OVER (ORDER BY count(*) DESC, origin_airport,
                             destination_airport))::INTEGER AS rank,
         origin_airport, destination_airport, count(*) AS flights
  FROM flights WHERE origin_airport IS NOT NULL AND destination_airport IS NOT NULL
  GROUP BY origin_airport, destination_airport)
WHERE rank <= 20
"""

TOP_DELAYED_ORIGINS_SQL = """
SELECT * FROM (
  SELECT (row_number() OVER (ORDER BY avg(departure_delay) DESC, origin_airport))::INTEGER AS rank,
         origin_airport, avg(departure_delay) AS avg_departure_delay,
         count(departure_delay) AS delays
  FROM flights WHERE origin_airport IS NOT NULL
  GROUP BY origin_airport HAVING count(departure_delay) > 0)
WHERE rank <= 10
"""

BUSIEST_AIRCRAFT_SQL = """
SELECT * FROM (
  SELECT (row_number() OVER (ORDER BY count(*) DESC, tail_number))::INTEGER AS rank,
         tail_number, count(*) AS flights
  FROM flights WHERE tail_number IS NOT NULL GROUP BY tail_number)
WHERE rank <= 10
"""

AIRPORT_DEPARTURES_AND_ARRIVALS_SQL = """
WITH d AS (SELECT origin_airport AS code, count(*) AS n FROM flights
           WHERE origin_airport IS NOT NULL GROUP BY 1),
     a AS (SELECT destination_airport AS code, count(*) AS n FROM flights
           WHERE destination_airport IS NOT NULL GROUP BY 1)
SELECT coalesce(d.code, a.code) AS airport_code, coalesce(d.n, 0) AS departures,
       coalesce(a.n, 0) AS arrivals
FROM d FULL OUTER JOIN a ON d.code = a.code
"""

TAXI_TIMES_BY_AIRPORT_SQL = """
WITH o AS (SELECT origin_airport AS code, count(taxi_out) AS n, avg(taxi_out) AS m
           FROM flights WHERE origin_airport IS NOT NULL AND taxi_out IS NOT NULL GROUP BY 1),
     i AS (SELECT destination_airport AS code, count(taxi_in) AS n, avg(taxi_in) AS m
           FROM flights WHERE destination_airport IS NOT NULL AND taxi_in IS NOT NULL GROUP BY 1)
SELECT coalesce(o.code, i.code) AS airport_code, coalesce(o.n, 0) AS taxi_outs,
       o.m AS mean_taxi_out, coalesce(i.n, 0) AS taxi_ins, i.m AS mean_taxi_in
FROM o FULL OUTER JOIN i ON o.code = i.code
"""

AIRLINE_CANCELLATION_RATES_SQL = """
SELECT airline, count(*) AS flights, count(*) FILTER (WHERE cancelled = 1) AS cancelled,
       (count(*) FILTER (WHERE cancelled = 1))::DOUBLE / count(*) AS cancellation_rate
FROM flights WHERE cancelled IS NOT NULL GROUP BY airline
"""

CANCELLATION_REASONS_BY_MONTH_SQL = """
SELECT year, month, cancellation_reason, count(*) AS cancelled
FROM flights WHERE cancelled = 1 GROUP BY year, month, cancellation_reason
"""

ON_TIME_RATE_BY_AIRLINE_SQL = """
SELECT airline, count(*) AS operated, count(*) FILTER (WHERE arrival_delay <= 15) AS on_time,
       (count(*) FILTER (WHERE arrival_delay <= 15))::DOUBLE / count(*) AS on_time_rate
FROM flights WHERE cancelled = 0 AND diverted = 0 AND arrival_delay IS NOT NULL
GROUP BY airline
"""

DELAY_CAUSES_BY_AIRLINE_SQL = """
SELECT airline,
       count(*) FILTER (WHERE air_system_delay IS NOT NULL OR security_delay IS NOT NULL
                        OR airline_delay IS NOT NULL OR late_aircraft_delay IS NOT NULL
                        OR weather_delay IS NOT NULL) AS attributed,
       sum(air_system_delay)::BIGINT AS air_system_delay,
       sum(security_delay)::BIGINT AS security_delay,
       sum(airline_delay)::BIGINT AS airline_delay,
       sum(late_aircraft_delay)::BIGINT AS late_aircraft_delay,
       sum(weather_delay)::BIGINT AS weather_delay
FROM flights GROUP BY airline
"""

DELAY_BY_DEPARTURE_HOUR_SQL = """
SELECT (scheduled_departure // 100)::INTEGER AS hour, count(*) AS flights,
       count(departure_delay) AS delays, avg(departure_delay) AS avg_departure_delay
FROM flights WHERE scheduled_departure IS NOT NULL GROUP BY 1
"""

WEEKDAY_DELAY_PROFILE_SQL = """
SELECT day_of_week, count(*) AS flights, avg(departure_delay) AS mean_departure_delay,
       avg(arrival_delay) AS mean_arrival_delay
FROM flights GROUP BY day_of_week
"""

DIVERTED_FLIGHTS_BY_DESTINATION_SQL = """
SELECT destination_airport, count(*) AS flights,
       count(*) FILTER (WHERE diverted = 1) AS diverted,
       (count(*) FILTER (WHERE diverted = 1))::DOUBLE / count(*) AS diversion_rate
FROM flights GROUP BY destination_airport
"""

AIRCRAFT_DAILY_UTILIZATION_SQL = """
SELECT tail_number, year, month, day, count(*) AS flights,
       sum(air_time)::BIGINT AS air_time, sum(distance)::BIGINT AS distance
FROM flights WHERE tail_number IS NOT NULL GROUP BY tail_number, year, month, day
"""

FLIGHT_VOLUME_BY_DAY_SQL = """
SELECT year, month, day, count(*) AS flights,
       count(*) FILTER (WHERE cancelled = 1) AS cancelled,
       avg(departure_delay) AS avg_departure_delay
FROM flights GROUP BY year, month, day
"""

DELAY_HISTOGRAM_BY_AIRLINE_SQL = """
SELECT airline, (floor(departure_delay / 15) * 15)::INTEGER AS bucket_start, count(*) AS flights
FROM flights WHERE departure_delay IS NOT NULL GROUP BY 1, 2
"""

FLIGHT_DUPLICATE_SUMMARY_SQL = """
SELECT year, month, sum(n)::BIGINT AS rows, count(*) AS distinct_rows,
       (sum(n) - count(*))::BIGINT AS excess_rows,
       count(*) FILTER (WHERE n > 1) AS repeated_groups
FROM (SELECT *, count(*) AS n FROM flights GROUP BY ALL) GROUP BY year, month
"""

FLIGHT_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {i} AS position, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
    f"(count(*) FILTER (WHERE {c} IS NULL))::DOUBLE / count(*) AS null_fraction FROM flights"
    for i, c in enumerate(FLIGHT_COLUMN_NAMES))

ROUTE_DELAY_PROFILE_SQL = """
SELECT origin_airport, destination_airport, count(*) AS flights,
       count(*) FILTER (WHERE cancelled = 0 AND diverted = 0 AND arrival_delay IS NOT NULL)
         AS operated,
       count(*) FILTER (WHERE cancelled = 0 AND diverted = 0 AND arrival_delay <= 15) AS on_time,
       avg(departure_delay) AS mean_departure_delay, avg(arrival_delay) AS mean_arrival_delay,
       CASE WHEN count(*) FILTER (WHERE cancelled = 0 AND diverted = 0
                                  AND arrival_delay IS NOT NULL) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE cancelled = 0 AND diverted = 0 AND arrival_delay <= 15))::DOUBLE
                 / count(*) FILTER (WHERE cancelled = 0 AND diverted = 0 AND arrival_delay IS NOT NULL)
       END AS on_time_rate
FROM flights WHERE origin_airport IS NOT NULL AND destination_airport IS NOT NULL
GROUP BY origin_airport, destination_airport
"""
