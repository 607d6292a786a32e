"""Onward flights that leave before a late flight has arrived."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.time import civil_date

DAY = 1440  # minutes

MISSED_CONNECTIONS_SQL = """
WITH dated AS (
    SELECT *, epoch(try_cast(printf('%04d-%02d-%02d', year, month, day) AS DATE)) // 60 AS midnight
    FROM flights
    WHERE origin_airport <> destination_airport
      AND scheduled_departure BETWEEN 0 AND 2359 AND scheduled_departure % 100 < 60
), timed AS (
    SELECT row_number() OVER () AS id, origin_airport, destination_airport, arrival_delay,
           midnight + scheduled_departure // 100 * 60 + scheduled_departure % 100
               + departure_delay AS leaves,
           midnight + scheduled_arrival // 100 * 60 + scheduled_arrival % 100
               + CASE WHEN scheduled_arrival < scheduled_departure THEN 1440 ELSE 0 END AS due,
           scheduled_arrival BETWEEN 0 AND 2359 AND scheduled_arrival % 100 < 60 AS valid
    FROM dated WHERE midnight IS NOT NULL
), missed AS (
    SELECT a.id, a.destination_airport AS airport, count(d.id) AS n
    FROM (SELECT * FROM timed WHERE valid AND arrival_delay IS NOT NULL) a
    LEFT JOIN timed d ON d.origin_airport = a.destination_airport
        AND d.leaves >= a.due AND d.leaves < a.due + a.arrival_delay
    GROUP BY ALL
)
SELECT airport, count(*) AS arrivals, count(*) FILTER (n > 0) AS affected_arrivals,
       sum(n)::BIGINT AS missed_flights
FROM missed GROUP BY airport
"""


def _minutes(clock: str) -> Column:
    """Minutes after midnight of a clock time written as hhmm; null if it is none."""
    c = F.col(clock)
    return F.when(c.between(0, 2359) & (c % 100 < 60), F.floor(c / 100) * 60 + c % 100)


def missed_connections(flights: DataFrame) -> DataFrame:
    """Per airport its arrivals, those that miss an onward flight, and the flights missed.

    An arrival misses each flight that leaves the airport from the minute the arrival was
    due until just before it lands.  Flights without a date, a departure time or two
    different airports are left out; one without a delay never leaves or never arrives.
    Repeated rows count each time.

    Arrivals and departures are not paired.  Departures are counted by minute and summed
    up, so an arrival misses what the sum gains between its two times.  The running sums
    are made within single days of an airport, which keeps busy airports spread out.
    """
    midnight = F.unix_date(civil_date("year", "month", "day")).cast("bigint") * DAY
    start, end = _minutes("scheduled_departure"), _minutes("scheduled_arrival")
    due = midnight + end + F.when(end < start, DAY).otherwise(0)
    timed = (flights.where(F.col("origin_airport") != F.col("destination_airport"))
             .where(midnight.isNotNull() & start.isNotNull())
             .select("origin_airport", "destination_airport", due.alias("due"),
                     (midnight + start + F.col("departure_delay")).alias("leaves"),
                     (due + F.col("arrival_delay")).alias("lands")))
    departures = (timed.where("leaves is not null")
                  .groupBy(F.col("origin_airport").alias("airport"), F.col("leaves").alias("minute"))
                  .agg(F.count("*").alias("departures")))
    arrivals = (timed.where("lands is not null")
                .groupBy(F.col("destination_airport").alias("airport"), "due", "lands")
                .agg(F.count("*").alias("arrivals")))
    late = arrivals.where("lands > due")
    marks = (late.withColumn("minute", F.explode(F.array("due", "lands")))
             .unionByName(departures, allowMissingColumns=True)
             .withColumn("day", F.floor(F.col("minute") / DAY)))

    earlier_days = Window.partitionBy("airport").orderBy("day").rowsBetween(
        Window.unboundedPreceding, -1)
    days = (marks.groupBy("airport", "day").agg(F.sum("departures").alias("n"))
            .select("airport", "day", F.coalesce(F.sum("n").over(earlier_days), F.lit(0)).alias("base")))
    earlier = Window.partitionBy("airport", "day").orderBy("minute").rangeBetween(
        Window.unboundedPreceding, -1)
    left = (marks.withColumn("left", F.coalesce(F.sum("departures").over(earlier), F.lit(0)))
            .where("due is not null").join(days, ["airport", "day"])
            .withColumn("left", F.col("left") + F.col("base")))
    missed = (left.groupBy("airport", "due", "lands", "arrivals")
              .agg((F.max("left") - F.min("left")).alias("missed")))
    on_time = arrivals.where("lands <= due").withColumn("missed", F.lit(0).cast("bigint"))
    return missed.unionByName(on_time).groupBy("airport").agg(
        F.sum("arrivals").alias("arrivals"),
        F.sum(F.when(F.col("missed") > 0, F.col("arrivals")).otherwise(0)).alias("affected_arrivals"),
        F.sum(F.col("arrivals") * F.col("missed")).alias("missed_flights"))
