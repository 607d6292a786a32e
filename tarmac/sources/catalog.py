"""Catalog tables over files in place, SQL over named frames, stored results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.sources.files import CSV_FILE_OPTIONS


def sql_literal(s: str) -> str:
    """``s`` as a single-quoted Spark SQL string literal."""
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def external_table(spark: SparkSession, db: str, name: str, path: str, fmt: str = "parquet",
                   schema: str | None = None, options: dict[str, str] | None = None) -> DataFrame:
    """Create ``db`` if needed and register ``db.name`` over the files at ``path``.

    Nothing is copied; if the table already exists it is left as it is, so a
    rerun changes nothing.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    cols = f" ({schema})" if schema else ""
    opts = ""
    if options:
        opts = " OPTIONS (" + ", ".join(f"{k} {sql_literal(v)}" for k, v in options.items()) + ")"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {db}.{name}{cols} USING {fmt}{opts} "
              f"LOCATION {sql_literal(path)}")
    return spark.table(f"{db}.{name}")


# A whole number as the landing files write it: spaces and tabs around it don't count, and
# digits are ASCII ones.
_STRICT_INT_SQL = ("CASE WHEN btrim({c}, ' \\t') RLIKE '^[+-]?[0-9]+$' "
                   "THEN try_cast(btrim({c}, ' \\t') AS INT) END")


def typed_csv_table(spark: SparkSession, db: str, name: str, path: str,
                    columns: list[tuple[str, str]]) -> DataFrame:
    """Register the CSV files at ``path`` in place as ``db.name`` with int and string columns.

    A CSV table that declares its types reads some texts as numbers that aren't any, such
    as full-width digits, and not others that are.  So the files are a table of text,
    ``<name>_text``, and ``name`` is a view of it that converts each value strictly; what
    doesn't fit is null.  Each file's first line is a header.  Nothing is changed if they
    exist.
    """
    external_table(spark, db, f"{name}_text", path, "csv",
                   ", ".join(f"{c} string" for c, _ in columns), CSV_FILE_OPTIONS)
    values = [f"{_STRICT_INT_SQL.format(c=c) if t == 'int' else c} AS {c}" for c, t in columns]
    spark.sql(f"CREATE VIEW IF NOT EXISTS {db}.{name} AS SELECT {', '.join(values)} "
              f"FROM {db}.{name}_text")
    return spark.table(f"{db}.{name}")


def csv_load_check(spark: SparkSession, db: str, names: list[str]) -> DataFrame:
    """Per table of :func:`typed_csv_table` and column: ``row_count``, the values ``filled`` in
    the files, those ``loaded`` into the table and those ``lost`` for not fitting their type."""
    def counts(table: str) -> DataFrame:
        df = spark.table(f"{db}.{table}")
        wide = df.agg(F.count("*").alias("rows"), *[
            F.count_if(F.col(c).cast("string") != "").alias(c) for c in df.columns])
        return wide.select("rows", F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n")) for c in df.columns]))
            .alias("c")).select("rows", "c.*")

    out = None
    for name in names:
        filled = counts(f"{name}_text").select("column_name", F.col("n").alias("filled"))
        one = counts(name).join(filled, "column_name").select(
            F.lit(name).alias("table_name"), F.lower("column_name").alias("column_name"),
            F.col("rows").alias("row_count"), "filled", F.col("n").alias("loaded"),
            (F.col("filled") - F.col("n")).alias("lost"))
        out = one if out is None else out.unionByName(one)
    return out


def sql_over_views(spark: SparkSession, sql: str, **frames: DataFrame) -> DataFrame:
    """Run ``sql`` with each keyword frame registered as a temporary view of that name."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


def create_table_as(spark: SparkSession, db: str, name: str, location: str, query: str,
                    fmt: str = "csv", options: dict[str, str] | None = None) -> DataFrame:
    """Store the result of ``query`` as table ``db.name`` at ``location``.

    ``location`` must not hold data yet; with ``fmt="csv"`` the table is
    comma-separated text without header.
    """
    opts = dict({"header": "false", "sep": ","} if fmt == "csv" else {}, **(options or {}))
    opt_sql = ""
    if opts:
        opt_sql = " OPTIONS (" + ", ".join(f"{k} {sql_literal(v)}" for k, v in opts.items()) + ")"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    spark.sql(f"DROP TABLE IF EXISTS {db}.{name}")
    spark.sql(f"CREATE TABLE {db}.{name} USING {fmt}{opt_sql} LOCATION {sql_literal(location)} "
              f"AS {query}")
    return spark.table(f"{db}.{name}")
