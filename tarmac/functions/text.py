"""Text parsing expressions for raw delimited lines and dictionary fields.

Everything here returns a Column built from Spark built-ins, so it stays in
whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.schemas import FLIGHT_COLUMNS

ColumnLike = Column | str

# Characters stripped by a control-trim: U+0000 through U+0020 (space).
_CONTROL_CLASS = "[\\x{0000}-\\x{0020}]"


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_controls(c: ColumnLike) -> Column:
    """Strip every character from U+0000 to U+0020 at both ends.

    Plain ``trim`` only removes spaces, which leaves tabs and carriage returns.
    """
    return F.regexp_replace(_col(c), f"^{_CONTROL_CLASS}+|{_CONTROL_CLASS}+$", "")


def blank_to_null(c: ColumnLike) -> Column:
    """NULL for an empty string, the value otherwise."""
    return F.nullif(_col(c), F.lit(""))


def default_if_blank(c: ColumnLike, default: str) -> Column:
    """Replace NULL or empty text by ``default``."""
    return F.coalesce(blank_to_null(c), F.lit(default))


def strip_trailing_cr(c: ColumnLike) -> Column:
    """Remove one carriage return at the very end of a line."""
    return F.regexp_replace(_col(c), "\\r\\z", "")


def strict_int(c: ColumnLike) -> Column:
    """Parse a 32-bit integer the strict way, NULL when the text is not one.

    After trimming spaces and tabs the text must be an optional sign followed
    by ASCII digits that fit in 32 bits: ``5.0``, ``late`` and full-width
    digits are rejected.
    """
    t = F.btrim(_col(c), F.lit(" \t"))
    return F.when(t.rlike("^[+-]?[0-9]+$"), t.try_cast("int"))


def strict_long(c: ColumnLike) -> Column:
    """As :func:`strict_int`, for 64-bit integers."""
    t = F.btrim(_col(c), F.lit(" \t"))
    return F.when(t.rlike("^[+-]?[0-9]+$"), t.try_cast("bigint"))


def split_naive(c: ColumnLike, sep: str = ",") -> Column:
    """Split on every separator, quotes ignored, empty trailing fields kept."""
    return F.split(_col(c), re.escape(sep), -1)


def field(arr: Column, i: int) -> Column:
    """Field ``i`` (from 0) of a split line, NULL when the line is shorter."""
    return F.get(arr, i)


def join_fields(cols: list[ColumnLike], sep: str) -> Column:
    """Join values into one text; NULL becomes an empty field instead of vanishing."""
    return F.concat_ws(sep, *[F.coalesce(_col(c).cast("string"), F.lit("")) for c in cols])


# Reading options of a landing line: RFC 4180 quoting, nothing trimmed.
CSV_LINE_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE",
                    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                    "nullValue": "", "emptyValue": ""}


def csv_text_fields(df: DataFrame, keep: list[str], line: str, n: int) -> DataFrame:
    """``keep`` plus ``f0 .. f<n-1>``: the first n fields of a CSV line as text.

    Double quotes may enclose separators; missing fields are NULL.  The line
    is split by a one-row generator, so it is split exactly once however many
    fields later expressions or filters read.
    """
    ddl = ", ".join(f"f{i} string" for i in range(n))
    split = df.select(*keep, F.explode(F.array(F.from_csv(F.col(line), ddl, CSV_LINE_OPTIONS)))
                      .alias("__csv"))
    return split.select(*keep, *[F.col(f"__csv.f{i}").alias(f"f{i}") for i in range(n)])


def parse_flight_fields(df: DataFrame, keep: list[str], line: str = "text") -> DataFrame:
    """``keep`` plus the 31 typed flight columns parsed from a CSV line.

    Integers use :func:`strict_int`; strings are kept as written minus their
    quotes, an empty one being NULL; fields past the 31st are ignored.
    """
    text = csv_text_fields(df, keep, line, len(FLIGHT_COLUMNS))
    cols = []
    for i, (name, typ) in enumerate(FLIGHT_COLUMNS):
        raw = F.col(f"f{i}")
        cols.append((strict_int(raw) if typ == "int" else blank_to_null(raw)).alias(name))
    return text.select(*keep, *cols)


def parse_or_drop(df: DataFrame, col: str, parse=strict_int) -> DataFrame:
    """Replace ``col`` by its parsed value and drop the rows where parsing fails."""
    return df.withColumn(col, parse(col)).where(F.col(col).isNotNull())


def _replacement_literal(value: ColumnLike) -> Column:
    # In a regex replacement, "$" and "\" are special; escape them in the value.
    return F.regexp_replace(_col(value), r"([\\$])", r"\\$1")


def fill_template(template: str, placeholder: str, value: ColumnLike) -> Column:
    """``template`` with every ``placeholder`` replaced by ``value`` taken literally."""
    return F.regexp_replace(F.lit(template), re.escape(placeholder), _replacement_literal(value))


def replace_with_template(content: ColumnLike, pattern: str, template: str,
                          **values: ColumnLike) -> Column:
    """Replace the text matching ``pattern`` in ``content`` by ``template``, whose
    ``${name}`` placeholders are filled from the given columns.

    Anchor patterns meant to match the whole text (``^...$``): an unanchored
    ``.*`` also matches the empty string at the end.
    """
    filled = F.lit(template)
    for name, v in values.items():
        filled = F.regexp_replace(filled, re.escape("${" + name + "}"), _replacement_literal(v))
    return F.regexp_replace(_col(content), pattern, _replacement_literal(filled))
