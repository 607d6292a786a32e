"""Raw landing files: parsing, load checks, readiness and hourly reports.

Landing files arrive as ``<root>/yyyy/MM/dd/HH/<file>.csv`` and a
``_SUCCESS`` marker closes an hour.  Their lines are given to these jobs as a
frame of ``path, line_no, value`` (what a line reader yields).  Line 1 of every
file is a header; a line that is empty once a trailing carriage return is cut
is blank; every other line is a data line.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.text import (csv_text_fields, field, parse_flight_fields, split_naive,
                                   strict_int, strip_trailing_cr)
from tarmac.functions.time import civil_date
from tarmac.operators.joins import maybe_broadcast
from tarmac.operators.ranking import group_argmax
from tarmac.plans.destinations import busiest_destination
from tarmac.schemas import FLIGHT_COLUMN_NAMES, FLIGHT_COLUMNS
from tarmac.sinks import AS_STORED, stage_result, write_single_tsv
from tarmac.sources.files import (NotReady, list_children, match_paths, path_exists,
                                  scan_csv_by_name)

# Positions (from 0) of the carrier code and the departure delay in a line.
AIRLINE_FIELD = 4
DELAY_FIELD = 11


def folder_of(path: Column | str) -> Column:
    """The folder part of a path: everything before its last slash."""
    p = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(p, "^(.*)/[^/]*$", 1)


def hour_of_folder(folder: Column) -> Column:
    """``yyyy/MM/dd/HH``: the last four components of an hour folder."""
    return F.regexp_extract(folder, "([^/]+/[^/]+/[^/]+/[^/]+)$", 1)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``text`` (line without trailing CR), ``is_header`` and ``is_blank``."""
    text = strip_trailing_cr("value")
    return (lines.withColumn("text", text)
            .withColumn("is_header", F.col("line_no") == 1)
            .withColumn("is_blank", (F.col("line_no") != 1) & (F.col("text") == "")))


def data_lines(lines: DataFrame) -> DataFrame:
    """Only the data lines, with their ``text``."""
    c = classify_lines(lines)
    return c.where(~F.col("is_header") & ~F.col("is_blank")).drop("is_header", "is_blank")


def delay_fields(lines: DataFrame) -> DataFrame:
    """Data lines split on every comma: ``path, iata_code, delay`` (NULL if invalid)."""
    arr = split_naive("text")
    return data_lines(lines).select(
        "path", field(arr, AIRLINE_FIELD).alias("iata_code"),
        strict_int(field(arr, DELAY_FIELD)).alias("delay"))


def parse_flight_lines(lines: DataFrame) -> DataFrame:
    """Typed flight rows with ``path, line_no`` from every data line."""
    return parse_flight_fields(data_lines(lines), ["path", "line_no"])


def flight_parse_counters(lines: DataFrame) -> DataFrame:
    """Per landing file: lines, headers, blank, accepted and dropped.

    Counts come from the same pass that parses the delay field, so
    ``lines = headers + blank + accepted + dropped``.
    """
    c = classify_lines(lines)
    delay = strict_int(field(split_naive("text"), DELAY_FIELD))
    is_data = ~F.col("is_header") & ~F.col("is_blank")
    return c.groupBy("path").agg(
        F.count("*").alias("lines"), F.count_if("is_header").alias("headers"),
        F.count_if("is_blank").alias("blank"),
        F.count_if(is_data & delay.isNotNull()).alias("accepted"),
        F.count_if(is_data & delay.isNull()).alias("dropped"))


def reconcile_flight_loads(lines: DataFrame, typed: DataFrame) -> DataFrame:
    """Per file, raw lines minus one header against the typed table's rows.

    ``typed`` is the table written from these lines (it must keep ``path``).
    """
    raw = lines.groupBy("path").agg(F.count("*").alias("raw_lines"))
    loaded = typed.groupBy(F.col("path").alias("__p")).agg(F.count("*").alias("table_rows"))
    j = raw.join(loaded, F.col("path") == F.col("__p"), "left")
    rows = F.coalesce(F.col("table_rows"), F.lit(0)).cast("bigint")
    return j.select("path", "raw_lines", rows.alias("table_rows"),
                    (F.col("raw_lines") - 1 - rows).alias("difference"))


def landing_readiness(lines: DataFrame, markers: DataFrame) -> DataFrame:
    """Per hour folder: marked or not, when, and how many files and lines it holds."""
    data = (lines.groupBy(folder_of("path").alias("folder"))
            .agg(F.count_distinct("path").alias("files"), F.count("*").alias("lines")))
    marks = markers.select(folder_of("path").alias("m_folder"),
                           F.col("written_at").alias("marker_written_at"))
    j = data.join(marks, F.col("folder") == F.col("m_folder"), "full_outer")
    folder = F.coalesce("folder", "m_folder")
    return j.select(hour_of_folder(folder).alias("hour"),
                    F.col("m_folder").isNotNull().alias("marked"), "marker_written_at",
                    F.coalesce("files", F.lit(0)).alias("files"),
                    F.coalesce("lines", F.lit(0)).alias("lines"))


def folder_date(folder: Column) -> Column:
    """The date ``yyyy/MM/dd`` named by an hour folder."""
    return F.try_to_date(F.regexp_extract(folder, "([0-9]{4}/[0-9]{2}/[0-9]{2})/[^/]+$", 1),
                         "yyyy/MM/dd")


def late_landing_flights(lines: DataFrame, max_days: int = 1) -> DataFrame:
    """Per hour folder, data lines whose flight date is over ``max_days`` before it."""
    parsed = parse_flight_lines(lines)
    flight_date = civil_date("year", "month", "day")
    folder = folder_of("path")
    late = parsed.select(folder.alias("folder"), flight_date.alias("d")).where(
        F.col("d").isNotNull() & (F.date_diff(folder_date(F.col("folder")), F.col("d")) > max_days))
    return (late.groupBy("folder").agg(F.count("*").alias("late_lines"), F.min("d").alias("oldest_date"))
            .select(hour_of_folder(F.col("folder")).alias("hour"), "late_lines", "oldest_date"))


_INT_RE = "^[+-]?[0-9]+$"
_DECIMAL_RE = "^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def infer_landing_schema(lines: DataFrame, header: str) -> DataFrame:
    """Column names from ``header`` and a type per column inferred from all values.

    Per position the non-empty values decide: INT if every one is an integer
    fitting 32 bits, else BIGINT if every one fits 64 bits, else DOUBLE if
    every one is a decimal number, else STRING (also when there is none).
    One aggregation over the data computes every column's verdict at once.
    """
    names = header.split(",")
    n = len(names)
    vals = csv_text_fields(data_lines(lines), [], "text", n)
    aggs = []
    for i in range(n):
        v = F.col(f"f{i}")
        present = v.isNotNull() & (v != "")
        is_int = v.rlike(_INT_RE)
        aggs += [
            F.count_if(present).alias(f"n{i}"),
            F.count_if(present & ~(is_int & v.try_cast("int").isNotNull())).alias(f"i{i}"),
            F.count_if(present & ~(is_int & v.try_cast("bigint").isNotNull())).alias(f"l{i}"),
            F.count_if(present & ~v.rlike(_DECIMAL_RE)).alias(f"d{i}"),
        ]
    wide = vals.agg(*aggs)

    def verdict(i: int) -> Column:
        return (F.when(F.col(f"n{i}") == 0, "STRING")
                .when(F.col(f"i{i}") == 0, "INT")
                .when(F.col(f"l{i}") == 0, "BIGINT")
                .when(F.col(f"d{i}") == 0, "DOUBLE")
                .otherwise("STRING"))

    rows = F.explode(F.array(*[
        F.struct(F.lit(i).alias("position"), F.lit(names[i]).alias("column_name"),
                 verdict(i).alias("inferred_type")) for i in range(n)]))
    return wide.select(rows.alias("r")).select("r.*")


def landing_header(lines: DataFrame) -> str:
    """The header text of the landing files (line 1, trailing CR removed)."""
    row = (lines.where(F.col("line_no") == 1).select(strip_trailing_cr("value").alias("h"))
           .groupBy("h").count().orderBy(F.desc("count"), "h").first())
    return row["h"] if row else ",".join(n.upper() for n, _ in FLIGHT_COLUMNS)


def complete_hour_folders(markers: DataFrame, marker: str = "_SUCCESS") -> DataFrame:
    """Folders of the hours whose completion marker exists."""
    return (markers.where(F.col("path").endswith("/" + marker))
            .select(folder_of("path").alias("folder")).distinct())


def hourly_destination_report(lines: DataFrame, markers: DataFrame,
                              airports: DataFrame) -> DataFrame:
    """Per complete landing hour, the busiest destination name of each year and month.

    Lines of unmarked hours are never parsed: the marker list is joined (as a
    semi join) before parsing.  Counting and tie-breaking are those of the
    monthly busiest-destination report.
    """
    ready = maybe_broadcast(complete_hour_folders(markers))
    kept = (lines.withColumn("folder", folder_of("path"))
            .join(ready, "folder", "left_semi"))
    parsed = parse_flight_fields(data_lines(kept), ["folder"])
    per_code = (parsed.where(F.col("destination_airport").isNotNull())
                .groupBy("folder", "year", "month", "destination_airport")
                .agg(F.count("*").alias("n")))
    names = airports.select(F.col("iata_code").alias("__code"), "airport")
    joined = per_code.join(maybe_broadcast(names),
                           F.col("destination_airport") == F.col("__code"))
    counts = (joined.groupBy("folder", "year", "month", "airport")
              .agg(F.sum("n").cast("bigint").alias("flights_count")))
    best = group_argmax(counts, ["folder", "year", "month"], "airport", "flights_count")
    return best.select(hour_of_folder(F.col("folder")).alias("hour"), "year", "month",
                       "airport", "flights_count")


FLIGHT_TABLE_COLUMNS = ["path", "line_no", *FLIGHT_COLUMN_NAMES]


# --- Reference SQL (DuckDB dialect) over a ``flight_lines`` view -------------
# Data lines split on every comma; a strict integer is an optional sign and
# ASCII digits within 32 bits, after trimming spaces and tabs.

_LINE_FIELDS_SQL = """
WITH l AS (
  SELECT path, line_no, regexp_replace(value, '\\r$', '') AS text FROM flight_lines),
d AS (
  SELECT path, string_split(text, ',') AS f FROM l WHERE line_no <> 1 AND text <> ''),
p AS (
  SELECT path, f[5] AS iata_code, trim(f[12], ' ' || chr(9)) AS t FROM d),
v AS (
  SELECT path, iata_code,
         CASE WHEN regexp_matches(t, '^[+-]?[0-9]+$') THEN TRY_CAST(t AS INTEGER) END AS delay
  FROM p)
"""

FLIGHT_PARSE_COUNTERS_SQL = """
WITH l AS (
  SELECT path, line_no, regexp_replace(value, '\\r$', '') AS text FROM flight_lines),
c AS (
  SELECT path, line_no = 1 AS is_header, line_no <> 1 AND text = '' AS is_blank,
         trim(string_split(text, ',')[12], ' ' || chr(9)) AS t FROM l),
v AS (
  SELECT *, CASE WHEN regexp_matches(t, '^[+-]?[0-9]+$') THEN TRY_CAST(t AS INTEGER) END AS delay
  FROM c)
SELECT path, count(*) AS lines, count(*) FILTER (WHERE is_header) AS headers,
       count(*) FILTER (WHERE is_blank) AS blank,
       count(*) FILTER (WHERE NOT is_header AND NOT is_blank AND delay IS NOT NULL) AS accepted,
       count(*) FILTER (WHERE NOT is_header AND NOT is_blank AND delay IS NULL) AS dropped
FROM v GROUP BY path
"""

LANDING_READINESS_SQL = """
WITH d AS (
  SELECT regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder, count(DISTINCT path) AS files,
         count(*) AS lines FROM flight_lines GROUP BY 1),
m AS (
  SELECT regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder, written_at FROM landing_markers)
SELECT regexp_extract(coalesce(d.folder, m.folder), '([^/]+/[^/]+/[^/]+/[^/]+)$', 1) AS hour,
       m.folder IS NOT NULL AS marked, m.written_at AS marker_written_at,
       coalesce(d.files, 0) AS files, coalesce(d.lines, 0) AS lines
FROM d FULL OUTER JOIN m ON d.folder = m.folder
"""


# --- landing files on disk ----------------------------------------------------

def flights_by_name(spark, paths: str | list[str], columns: list[str]) -> DataFrame:
    """``path`` and the given flight columns, typed, of CSV files with headers of their own."""
    text = scan_csv_by_name(spark, paths, columns)
    types = dict(FLIGHT_COLUMNS)
    return text.select("path", *[(strict_int(c) if types[c] == "int" else F.col(c)).alias(c)
                                 for c in columns])


def read_landing_hour(spark, landing_root: str, hour: str, marker: str = "_SUCCESS") -> DataFrame:
    """Typed flight rows of one landing hour folder, read only when it is marked.

    ``hour`` is ``yyyy/MM/dd/HH`` under ``landing_root``.  Raises
    :class:`~tarmac.sources.files.NotReady` for an unmarked hour; a marked hour
    without data files gives an empty frame.  Every file's header names its columns,
    fields are parsed with the same rules as the landing-line jobs.
    """
    folder = f"{landing_root.rstrip('/')}/{hour.strip('/')}"
    if not path_exists(spark, f"{folder}/{marker}"):
        raise NotReady(folder)
    if not any(n.endswith(".csv") for n in list_children(spark, folder)):
        return spark.createDataFrame([], "path string, " + ", ".join(
            f"{n} {t}" for n, t in FLIGHT_COLUMNS))
    return flights_by_name(spark, f"{folder}/*.csv", FLIGHT_COLUMN_NAMES)


def hour_destination_report(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Busiest destination name per year and month of one hour's flights."""
    return busiest_destination(flights, airports, ["year", "month"])


HOUR_REPORT_SCHEMA = "year int, month int, airport string, flights_count bigint, hour string"


def write_hour_reports(report: DataFrame, out: str) -> None:
    """Write an hourly report as one tab-separated file per hour under ``out/hour=...``.

    Only the hours present in ``report`` are replaced (dynamic partition
    overwrite); the folders of other hours stay as they are.  Each hour's rows
    go to one task, so each hour folder holds one file.
    """
    (report.repartition("hour").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").options(**AS_STORED)
     .partitionBy("hour").csv(out, sep="\t"))


def read_hour_reports(spark, out: str) -> DataFrame:
    """The hourly reports written by :func:`write_hour_reports`."""
    return (spark.read.schema(HOUR_REPORT_SCHEMA).option("header", "false").option("multiLine", "true")
            .csv(out, sep="\t").select("hour", "year", "month", "airport", "flights_count"))


def run_hour_report(spark, landing_root: str, hour: str, airports: DataFrame,
                    out: str) -> DataFrame:
    """Report one complete landing hour into ``out/<yyyy-MM-dd-HH>`` as one TSV file.

    A rerun of the hour replaces that folder only; other hours are untouched.
    """
    report = hour_destination_report(read_landing_hour(spark, landing_root, hour), airports)
    write_single_tsv(report.orderBy("year", "month"),
                     f"{out.rstrip('/')}/{hour.strip('/').replace('/', '-')}")
    return report


DESTINATION_COLUMNS = ["year", "month", "destination_airport"]


def report_landing_hours(spark, landing_root: str, airports: DataFrame, out: str, staging: str,
                         hours: list[str] | None = None, marker: str = "_SUCCESS"
                         ) -> tuple[DataFrame, dict[str, str]]:
    """Report landing hours into ``out``, one tab-separated file for each complete hour.

    ``hours`` (``yyyy/MM/dd/HH``) are all below ``landing_root`` unless given.  Returns the
    report's rows, kept in the new folder ``staging``, and what became of each hour:
    ``not ready`` (no marker; its files are not read and an earlier report stays),
    ``empty`` (no flight with a known destination; its report is an empty file) or
    ``reported``.  A rerun replaces the files of its own hours only.
    """
    root = landing_root.rstrip("/")
    hour_of = lambda path: "/".join(path.rstrip("/").split("/")[-4:])
    marked = {hour_of(p[:-len(marker)]) for p in match_paths(spark, f"{root}/*/*/*/*/{marker}")}
    if hours is None:
        hours = [hour_of(p) for p in match_paths(spark, f"{root}/*/*/*/*")]
    state = {h: "empty" if h in marked else "not ready" for h in hours}
    with_files = {hour_of(p.rsplit("/", 1)[0]) for p in match_paths(spark, f"{root}/*/*/*/*/*.csv")}
    paths = [f"{root}/{h}/*.csv" for h in hours if h in marked and h in with_files]
    schema = "hour string, year int, month int, airport string, flights_count bigint"
    if paths:
        flights = flights_by_name(spark, paths, DESTINATION_COLUMNS).withColumn(
            "hour", hour_of_folder(folder_of("path")))
        report = busiest_destination(flights, airports, ["hour", "year", "month"])
    else:
        report = spark.createDataFrame([], schema)
    report.write.parquet(staging)
    report = spark.read.schema(schema).parquet(staging)
    write_hour_reports(report, out)
    state |= {r.hour: "reported" for r in report.select("hour").distinct().collect()}
    nothing = report.drop("hour").limit(0).repartition(1)

    def write_empty(hour: str) -> None:
        (nothing.write.mode("overwrite").options(**AS_STORED)
         .csv(f"{out}/hour={hour.replace('/', '%2F')}", sep="\t"))

    with ThreadPoolExecutor(8) as pool:
        list(pool.map(write_empty, (h for h, s in state.items() if s == "empty")))
    return report, state


def busiest_destination_from_csv(spark, flights: str | list[str], airports: str | list[str],
                                 out: str, staging: str) -> DataFrame:
    """The monthly busiest destinations from CSV files that name their columns.

    Written as one tab-separated file without header that replaces earlier output at
    ``out``; the returned rows are kept in the new folder ``staging``.
    """
    names = scan_csv_by_name(spark, airports, ["iata_code", "airport"])
    report = busiest_destination(flights_by_name(spark, flights, DESTINATION_COLUMNS), names,
                                 ["year", "month"])
    staged = stage_result(spark, report, staging)
    write_single_tsv(staged.orderBy("year", "month"), out)
    return staged


def reconcile_files(spark, path: str, typed: DataFrame, header_lines: int = 1) -> DataFrame:
    """Load check for files on disk: lines per file minus headers against typed rows.

    ``typed`` must carry the full source file path in ``path`` (as
    ``_metadata.file_path`` gives it).  Blank lines count as raw lines, so a
    nonzero ``difference`` also flags files with blank or lost lines.
    """
    raw = (spark.read.text(path).select(F.col("_metadata.file_path").alias("path"))
           .groupBy("path").agg(F.count("*").alias("raw_lines")))
    loaded = typed.groupBy(F.col("path").alias("__p")).agg(F.count("*").alias("table_rows"))
    j = raw.join(loaded, F.col("path") == F.col("__p"), "left")
    rows = F.coalesce(F.col("table_rows"), F.lit(0)).cast("bigint")
    return j.select("path", "raw_lines", rows.alias("table_rows"),
                    (F.col("raw_lines") - header_lines - rows).alias("difference"))
