"""Merges landed flight files into the flight history, each delivery once.

The history is a table partitioned by year and month.  A row that came with a landing file
carries that file's digest, so the table itself tells which deliveries it holds: files that
are delivered again under another name, or merged again by a rerun, add nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.joins import maybe_broadcast
from tarmac.plans.landing import complete_hour_folders, folder_of, parse_flight_lines
from tarmac.schemas import FLIGHT_COLUMNS

HISTORY_DDL = ", ".join(f"{n} {t}" for n, t in FLIGHT_COLUMNS) + ", delivery string"


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The 31 flight columns and ``delivery``, null for rows that the history began with."""
    return spark.read.schema(HISTORY_DDL).parquet(path)


def _append(rows: DataFrame, path: str) -> None:
    # Rows of a month are spread over tasks, as one month may hold most of them.
    rows.write.mode("append").partitionBy("year", "month").parquet(path)


def start_history(flights: DataFrame, path: str) -> None:
    """Write ``flights`` as a new history table."""
    _append(flights.withColumn("delivery", F.lit(None).cast("string")), path)


def file_digests(lines: DataFrame) -> DataFrame:
    """``path, delivery``: a digest of every file's numbered lines.

    The digest adds up two hashes of each line, so parts of a file can be read by different
    tasks in any order, and no task holds a file.
    """
    def added(seed: int):
        # A decimal sum can't overflow here, unlike one of 64-bit numbers.
        return F.sum(F.xxhash64(F.lit(seed), "line_no", "value").cast("decimal(20,0)")).cast("string")

    return lines.groupBy("path").agg(
        F.concat_ws(":", F.count("*"), added(1), added(2)).alias("delivery"))


def merge_landed_flights(spark: SparkSession, path: str, lines: DataFrame, markers: DataFrame) -> int:
    """Add the flights of all complete hours to the history at ``path``.

    Of files with the same lines the one with the smallest path is added, unless the
    history has its delivery.  New rows go to files of their own, so months without new
    flights stay as they are.  Returns the number of files added.
    """
    ready = maybe_broadcast(complete_hour_folders(markers))
    landed = lines.withColumn("folder", folder_of("path")).join(ready, "folder", "left_semi")
    known = read_history(spark, path).where("delivery is not null").select("delivery").distinct()
    new = (file_digests(landed).groupBy("delivery").agg(F.min("path").alias("path"))
           .join(known, "delivery", "left_anti")).checkpoint()
    files = new.count()
    if files:
        # Lines of a file meet its one digest; a large file's lines stay where they are if
        # the digests can be broadcast.
        _append(parse_flight_lines(landed.join(maybe_broadcast(new.select("path")), "path", "left_semi"))
                .join(maybe_broadcast(new), "path").drop("path", "line_no"), path)
    return files


def monthly_gains(history: DataFrame) -> DataFrame:
    """Per month (nulls are months of their own) the flights that the history began with,
    those added since, their total and the sum of their departure delays."""
    return history.groupBy("year", "month").agg(
        F.count_if(F.col("delivery").isNull()).alias("history_flights"),
        F.count_if(F.col("delivery").isNotNull()).alias("added_flights"),
        F.count("*").alias("total_flights"), F.sum("departure_delay").alias("delay_minutes"))


# --- Reference SQL (DuckDB dialect) over the sample tables --------------------
# Digests of whole files as one text; integers are strict, as for all landing lines.
FLIGHT_HISTORY_MERGE_SQL = """
WITH l AS (
  SELECT * FROM flight_lines WHERE regexp_extract(path, '^(.*)/[^/]*$', 1) || '/_SUCCESS' IN (
    SELECT path FROM landing_markers)),
f AS (
  SELECT path, list((line_no, value) ORDER BY line_no) AS body FROM l GROUP BY path),
d AS (SELECT min(path) AS path FROM f GROUP BY body),
t AS (
  SELECT string_split(regexp_replace(value, '\\r$', ''), ',') AS c FROM l JOIN d USING (path)
  WHERE line_no <> 1 AND regexp_replace(value, '\\r$', '') <> ''),
i AS (
  SELECT list_transform([c[1], c[2], c[12]], lambda x: CASE WHEN regexp_matches(
    trim(x, ' ' || chr(9)), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(x, ' ' || chr(9)) AS INTEGER) END) AS v
  FROM t),
m AS (
  SELECT year, month, departure_delay, 0 AS added FROM flights
  UNION ALL SELECT v[1], v[2], v[3], 1 FROM i)
SELECT year, month, count(*) FILTER (WHERE added = 0) AS history_flights,
       count(*) FILTER (WHERE added = 1) AS added_flights, count(*) AS total_flights,
       sum(departure_delay)::BIGINT AS delay_minutes
FROM m GROUP BY year, month
"""
