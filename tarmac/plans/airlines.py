"""Most-delayed carriers, from raw landing lines or from the flight table.

The line-based job runs in two stages like the original batch job: stage one
averages departure delays per carrier code and persists the means; stage two
names the codes from the carrier dictionary and keeps the top k.  Counters of
lines read, accepted and dropped are observed during stage one's single pass.
"""

from __future__ import annotations

from dataclasses import dataclass, field as dc_field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.aggregates import record_counters
from tarmac.operators.joins import lookup_with_default
from tarmac.operators.ranking import top_k, top_k_distinct_scores
from tarmac.plans.dictionaries import NOT_FOUND, clean_airline_dictionary
from tarmac.sources.catalog import create_table_as, external_table, typed_csv_table
from tarmac.plans.landing import _LINE_FIELDS_SQL, delay_fields
from tarmac.schemas import AIRLINE_COLUMNS, FLIGHT_COLUMNS
from tarmac.sinks import AS_STORED, stage_result, write_tsv


def airline_means_from_lines(lines: DataFrame) -> tuple[DataFrame, object]:
    """Stage one: ``iata_code, avg_departure_delay, accepted`` per code.

    Lines with an invalid delay are dropped; an observation on the same pass
    counts data lines ``read``, ``accepted`` and ``dropped``.
    """
    fields, obs = record_counters(
        delay_fields(lines), "delay_lines",
        read=F.lit(True), accepted=F.col("delay").isNotNull(), dropped=F.col("delay").isNull())
    means = (fields.where(F.col("delay").isNotNull()).groupBy("iata_code")
             .agg(F.avg("delay").alias("avg_departure_delay"),
                  F.count("*").alias("accepted")))
    return means, obs


def name_means(means: DataFrame, airlines: DataFrame) -> DataFrame:
    """Stage two input: each code's mean with its dictionary name or NOT-FOUND."""
    names = clean_airline_dictionary(airlines)
    return lookup_with_default(means, names, "iata_code", "iata_code", "airline", "airline",
                               NOT_FOUND)


def top_named_means(named: DataFrame, k: int = 5) -> DataFrame:
    """The k codes with the highest mean, ties by code: ``rank, iata_code, airline, mean``."""
    return top_k(named, [F.desc("avg_departure_delay"), F.asc("iata_code")], k).select(
        "rank", "iata_code", "airline", "avg_departure_delay")


def top_distinct_means(named: DataFrame, k: int = 5) -> DataFrame:
    """Codes with exactly equal means collapse into one row with the smallest name."""
    return top_k_distinct_scores(named, "avg_departure_delay", "airline", k).select(
        "rank", "airline", "avg_departure_delay")


@dataclass
class DelayJobResult:
    """What the most-delayed-carrier job produced."""

    top: DataFrame
    counters: dict = dc_field(default_factory=dict)


def top_delayed_airlines_job(spark: SparkSession, lines: DataFrame, airlines: DataFrame,
                             staging: str, output: str, k: int = 5,
                             collapse_ties: bool = False) -> DelayJobResult:
    """Run both stages: stage the means, name them, write ``name<TAB>mean``.

    ``output`` must not exist yet.  With ``collapse_ties`` carriers with equal
    means collapse into one row carrying the smallest name.
    """
    means, obs = airline_means_from_lines(lines)
    staged = stage_result(spark, means, staging)
    counters = dict(obs.get)
    named = name_means(staged, airlines)
    top = top_distinct_means(named, k) if collapse_ties else top_named_means(named, k)
    write_tsv(top.orderBy("rank").select("airline", "avg_departure_delay"), output)
    return DelayJobResult(top=top, counters=counters)


# --- SQL job over catalog tables -------------------------------------------

def register_flight_catalog(spark: SparkSession, db: str, flights_path: str,
                            airlines_path: str, fmt: str = "parquet") -> DataFrame:
    """Create ``db`` and register flights and airlines over their files, if absent.

    With ``fmt="csv"`` the files' first lines are headers, and the columns have the
    declared names and types.
    Nothing is copied and a rerun changes nothing.  Returns each table's row
    count as a load check.
    """
    if fmt == "csv":
        typed_csv_table(spark, db, "flights", flights_path, FLIGHT_COLUMNS)
        typed_csv_table(spark, db, "airlines", airlines_path, AIRLINE_COLUMNS)
    else:
        external_table(spark, db, "flights", flights_path, fmt)
        external_table(spark, db, "airlines", airlines_path, fmt)
    return spark.sql(
        f"SELECT 'flights' AS table_name, count(*) AS row_count FROM {db}.flights "
        f"UNION ALL SELECT 'airlines', count(*) FROM {db}.airlines")


AIRLINE_DELAY_TABLE_SQL = """
WITH means AS (
  SELECT airline AS code, avg(departure_delay) AS avg_departure_delay
  FROM {db}.flights
  GROUP BY airline
  ORDER BY avg_departure_delay DESC NULLS LAST, code ASC NULLS LAST
  LIMIT {k}
)
SELECT a.iata_code, a.airline, m.avg_departure_delay
FROM means m JOIN {db}.airlines a ON a.iata_code = m.code
"""


def airline_delay_table(spark: SparkSession, db: str, k: int = 5) -> DataFrame:
    """The k highest carrier means, taken before an inner join with the raw dictionary.

    An unknown code takes one of the k places and then vanishes in the join,
    so fewer than k rows may remain; a code listed twice gives two rows.
    """
    return spark.sql(AIRLINE_DELAY_TABLE_SQL.format(db=db, k=int(k)))


def store_airline_delay_table(spark: SparkSession, db: str, table: str, location: str,
                              rows: DataFrame) -> DataFrame:
    """Store the rows of :func:`airline_delay_table` as a comma-separated table at
    ``location``; names may hold commas, quotes and line breaks."""
    rows.createOrReplaceTempView("airline_delay_rows")
    return create_table_as(spark, db, table, location, "SELECT * FROM airline_delay_rows",
                           options=AS_STORED | {"multiLine": "true"})


# --- Reference SQL (DuckDB dialect) over ``flight_lines`` and ``airlines`` ---

STAGE_AIRLINE_MEANS_SQL = _LINE_FIELDS_SQL + """
SELECT iata_code, avg(delay) AS avg_departure_delay, count(*) AS accepted
FROM v WHERE delay IS NOT NULL GROUP BY iata_code
"""

_NAMED_MEANS_SQL = _LINE_FIELDS_SQL + """,
m AS (SELECT iata_code, avg(delay) AS avg_departure_delay
      FROM v WHERE delay IS NOT NULL GROUP BY iata_code),
t AS (SELECT regexp_replace(iata_code, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS code,
             regexp_replace(airline, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS name,
             line_no FROM airlines),
n AS (SELECT code, arg_max(name, line_no) AS name FROM t
      WHERE code IS NOT NULL AND code <> '' GROUP BY code),
named AS (SELECT m.iata_code, coalesce(nullif(n.name, ''), 'NOT-FOUND') AS airline,
                 m.avg_departure_delay FROM m LEFT JOIN n ON n.code = m.iata_code)
"""

TOP_DELAYED_AIRLINES_SQL = _NAMED_MEANS_SQL + """
SELECT * FROM (
  SELECT (row_number() OVER (ORDER BY avg_departure_delay DESC, iata_code))::INTEGER AS rank,
         iata_code, airline, avg_departure_delay FROM named)
WHERE rank <= 5
"""

TOP_DELAYED_AIRLINES_DISTINCT_MEANS_SQL = _NAMED_MEANS_SQL + """
SELECT * FROM (
  SELECT (row_number() OVER (ORDER BY avg_departure_delay DESC))::INTEGER AS rank,
         min(airline) AS airline, avg_departure_delay
  FROM named GROUP BY avg_departure_delay)
WHERE rank <= 5
"""

AIRLINE_DELAY_TABLE_REFERENCE_SQL = """
WITH means AS (
  SELECT airline AS code, avg(departure_delay) AS avg_departure_delay
  FROM flights GROUP BY airline
  ORDER BY avg_departure_delay DESC NULLS LAST, code ASC NULLS LAST LIMIT 5)
SELECT a.iata_code, a.airline, m.avg_departure_delay
FROM means m JOIN airlines a ON a.iata_code = m.code
"""

REGISTER_FLIGHT_CATALOG_SQL = """
SELECT 'flights' AS table_name, count(*) AS row_count FROM flights
UNION ALL SELECT 'airlines', count(*) FROM airlines
"""
