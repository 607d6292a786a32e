"""Writers for job results: delimited text, Parquet, staged intermediates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Text without a header that keeps the spaces around a value.
AS_STORED = {"header": "false", "ignoreLeadingWhiteSpace": "false",
             "ignoreTrailingWhiteSpace": "false"}


def write_tsv(df: DataFrame, path: str) -> None:
    """Tab-separated part files without header; fails if ``path`` exists."""
    df.write.mode("errorifexists").options(**AS_STORED).csv(path, sep="\t")


def write_single_tsv(df: DataFrame, path: str) -> None:
    """One tab-separated file without header, replacing earlier output.

    ``repartition(1)`` keeps the stages before it parallel; use it for small
    results only (a report, not a table).
    """
    df.repartition(1).write.mode("overwrite").options(**AS_STORED).csv(path, sep="\t")


def read_tsv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read tab-separated files written by :func:`write_tsv` or :func:`write_single_tsv`."""
    return (spark.read.schema(schema).option("header", "false").option("multiLine", "true")
            .csv(path, sep="\t"))


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite",
                  partition_by: list[str] | None = None) -> None:
    """Parquet files at ``path``, optionally partitioned by columns."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def stage_result(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Persist an intermediate result and read it back for the next stage.

    The written copy cuts the lineage, so a lost executor later recomputes
    from the staged files instead of from the raw input.
    """
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
