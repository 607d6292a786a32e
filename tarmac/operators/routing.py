"""Routing rows to named destinations by ordered conditions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def route_column(routes: list[tuple[str, Column]], default: str | None = None) -> Column:
    """The name of the first route whose condition holds (NULL conditions do not),
    else ``default``."""
    expr = None
    for name, cond in routes:
        c = F.coalesce(cond, F.lit(False))
        expr = F.when(c, F.lit(name)) if expr is None else expr.when(c, F.lit(name))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default)) if default is not None else expr


def route_messages(df: DataFrame, routes: list[tuple[str, Column]], default: str | None = None,
                   alias: str = "route", drop_unrouted: bool = False) -> DataFrame:
    """``df`` with ``alias`` naming each row's route; unrouted rows dropped on request."""
    out = df.withColumn(alias, route_column(routes, default))
    return out.where(F.col(alias).isNotNull()) if drop_unrouted else out
