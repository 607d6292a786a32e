"""Batch readers for Parquet tables and raw delimited files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.operators.joins import maybe_broadcast
from tarmac.session import checkpoint_root

# Reading options of a CSV file with a header: RFC 4180 quoting, nothing trimmed.
CSV_FILE_OPTIONS = {"header": "true", "sep": ",", "quote": '"', "escape": '"',
                    "mode": "PERMISSIVE", "ignoreLeadingWhiteSpace": "false",
                    "ignoreTrailingWhiteSpace": "false", "nullValue": "", "emptyValue": ""}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A Parquet table stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of a file or directory: ``path, value``."""
    return (spark.read.text(path)
            .select(F.col("_metadata.file_path").alias("path"), "value"))


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """``path, line_no, value``: every line of every file, numbered from 1 per file.

    Files are read in ordinary splits, so a large file is spread over many
    tasks.  A line belongs to the split it starts in, and rows of one split
    arrive together and in order, so each line's number is the lines of the
    file's earlier splits plus its place in its own split: one count per
    split, a prefix sum over the splits of each file, and a join back on the
    split.  Lines end at ``\\n`` only; a carriage return before it stays in
    the value, and a final newline does not make an extra empty line.
    """
    raw = (spark.read.option("lineSep", "\n").text(path)
           .select(F.col("_metadata.file_path").alias("path"),
                   F.col("_metadata.file_block_start").alias("__split"),
                   F.monotonically_increasing_id().alias("__row"), "value"))
    splits = raw.groupBy("path", "__split").agg(F.count("*").alias("__n"),
                                                F.min("__row").alias("__first"))
    earlier = Window.partitionBy("path").orderBy("__split").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = splits.select("path", "__split", "__first",
                           F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before"))
    line_no = F.col("__before") + (F.col("__row") - F.col("__first")) + 1
    return (raw.join(starts, ["path", "__split"])
            .select("path", line_no.cast("int").alias("line_no"), "value"))


def scan_delimited(spark: SparkSession, path: str, schema: str, sep: str = ",",
                   header: bool = False, quote: str = '"') -> DataFrame:
    """Typed scan with a declared schema; unparsable fields become NULL.

    ``quote=""`` switches quoting off so that every separator splits.
    """
    return (spark.read.schema(schema)
            .option("mode", "PERMISSIVE").option("header", str(header).lower())
            .option("quote", quote if quote else "\u0000")
            .csv(path, sep=sep))


def scan_skip_header(spark: SparkSession, path: str, schema: str, sep: str = ",") -> DataFrame:
    """As :func:`scan_delimited`, leaving out the first line of every file."""
    return scan_delimited(spark, path, schema, sep=sep, header=True)


def scan_csv_inferred(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Names from the header, types inferred from the data (an extra pass)."""
    return spark.read.csv(path, sep=sep, header=True, inferSchema=True)


# One field of a CSV line: quoted text, in which two quotes stand for one, or any other.
_CSV_FIELD = '(?:^|,)("(?:[^"]|"")*"|[^,]*)'


def csv_headers(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """``path, names``: the column names in the first line of every file, in lower case and
    without white space around them.

    Takes one pass over the text; the headers are checkpointed.
    """
    checkpoint_root(spark)
    lines = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("at"),
        F.monotonically_increasing_id().alias("row"), "value")
    first = (lines.where((F.col("at") == 0) & (F.trim("value") != ""))
             .groupBy("path").agg(F.min_by("value", "row").alias("line")))
    fields = F.regexp_extract_all(F.ltrim("line", F.lit("\ufeff")), F.lit(_CSV_FIELD), F.lit(1))
    plain = lambda x: F.lower(F.trim(F.replace(F.btrim(x, F.lit('"')), F.lit('""'), F.lit('"'))))
    return first.select("path", F.transform(fields, plain).alias("names")).checkpoint()


def scan_csv_by_name(spark: SparkSession, paths: str | list[str], columns: list[str]) -> DataFrame:
    """``path`` and the named columns, as text, of CSV files that each have their own header.

    Columns are found by name in any case and order, whatever else a file holds; one that
    a file lacks is null there, as are missing and empty fields.  Of a name that a header
    repeats the first column counts.  Blank lines are skipped, lines end in ``\\n`` or
    ``\\r\\n``, and double quotes may enclose commas.
    """
    headers = csv_headers(spark, paths)
    width = headers.agg(F.max(F.size("names"))).first()[0] or 1
    places = headers.select("path", *[F.array_position("names", c.lower()).cast("int").alias(f"p{i}")
                                      for i, c in enumerate(columns)])
    fields = [f"f{i}" for i in range(width)]
    rows = (spark.read.schema(", ".join(f"{f} string" for f in fields)).options(**CSV_FILE_OPTIONS)
            .csv(paths).select(F.col("_metadata.file_path").alias("path"), F.array(*fields).alias("f")))
    return rows.join(maybe_broadcast(places), "path").select(
        "path", *[F.nullif(F.get("f", F.col(f"p{i}") - 1), F.lit("")).alias(c)
                  for i, c in enumerate(columns)])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names a plain file rather than a folder."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


class NotReady(Exception):
    """The requested landing hour has no completion marker yet."""


def scan_ready_partition(spark: SparkSession, root: str, hour: str, schema: str,
                         marker: str = "_SUCCESS") -> DataFrame:
    """Read ``root/yyyy/MM/dd/HH`` only when its completion marker exists.

    Raises :class:`NotReady` for an unmarked hour, which is not the same as a
    marked hour holding no data (that returns an empty frame).
    """
    folder = f"{root.rstrip('/')}/{hour.strip('/')}"
    if not path_exists(spark, f"{folder}/{marker}"):
        raise NotReady(folder)
    if not any(name.endswith(".csv") for name in list_children(spark, folder)):
        return spark.createDataFrame([], schema)
    return scan_skip_header(spark, f"{folder}/*.csv", schema)


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside folder ``path`` (empty if it is absent)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def match_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Full paths of the files and folders that a glob pattern matches, sorted."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(pattern)
    found = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(p)
    return sorted(s.getPath().toString() for s in found or [])


def set_modified(spark: SparkSession, path: str, millis: int) -> None:
    """Set a file's modification time, in milliseconds since the epoch."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).setTimes(p, millis, -1)


def delete_path(spark: SparkSession, path: str) -> None:
    """Remove a folder this job wrote itself (recursively)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)
