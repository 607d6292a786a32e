"""Decoding of raw feed messages into typed order fields.

A message is parsed once with ``from_json`` into VARIANT leaves, so the JSON
token type of each field stays visible: the declared-schema decode keeps only
the token types the schema names, while the strict decode also accepts numbers
written as strings and rejects everything it cannot convert exactly.

Decoding is done in stages (parse, pick fields, read their JSON types,
convert).  The parsed message and the finished row each leave their stage
through a one-row generator, so neither projection collapsing nor a filter on
a decoded field can copy the parser or the conversions into later
expressions: every message is parsed and converted exactly once, whatever the
query does with the fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.text import ColumnLike, _col

# Parse target: every leaf a VARIANT so its JSON type can be checked; text
# that is not one complete JSON object lands in ``_corrupt``.
_MESSAGE_VARIANT_DDL = "data variant, channel variant, event variant, _corrupt string"
_PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt",
                  "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_FIELDS = ("id", "order_type", "amount", "price", "datetime")
_INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")

# JSON number literal, as RFC 8259 defines it, and the white space allowed around a quoted one.
JSON_NUMBER_RE = "^-?(0|[1-9][0-9]*)([.][0-9]+)?([eE][+-]?[0-9]+)?\\z"
WHITE_SPACE = " \t\n\u000b\f\r"

# Event times are whole epoch seconds between year 1 and the end of year 9999.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799


def utf8_text(value: ColumnLike) -> Column:
    """Message bytes as UTF-8 text, invalid sequences replaced by U+FFFD."""
    return F.make_valid_utf8(_col(value).cast("string"))


def parse_message(value: ColumnLike) -> Column:
    """Parse message bytes into ``struct<data, channel, event>`` of VARIANTs.

    Text that is not one complete JSON object (truncated, an array, a bare
    value) gives NULL; the parser would otherwise keep the fields it read
    before the error.
    """
    text = utf8_text(value)
    m = F.from_json(text, _MESSAGE_VARIANT_DDL, _PARSE_OPTIONS)
    return F.when(m.getField("_corrupt").isNull() & _is_one_value(text), m)


def _is_one_value(text: Column) -> Column:
    """Whether the text is a single JSON value: the parser stops after the first."""
    return F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _is_number_kind(kind: Column) -> Column:
    return kind.isin(*_INTEGER_KINDS) | kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT")


def data_field(msg: Column, name: str) -> Column:
    """VARIANT of ``data.<name>``, NULL unless ``data`` is an object holding it."""
    return F.try_variant_get(msg.getField("data"), f"$.{name}", "variant")


def epoch_seconds_text_to_timestamp(text: ColumnLike) -> Column:
    """Event time from text holding whole epoch seconds, NULL when it does not.

    The text is trimmed, then must be an optional sign and ASCII digits within
    year 1 to year 9999; fractions, milliseconds past 9999 and words give NULL.
    """
    t = F.btrim(_col(text), F.lit(" \t\r\n"))
    secs = F.when(t.rlike("^[+-]?[0-9]+$"), t.try_cast("bigint"))
    ok = secs.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS)
    return F.when(ok, F.timestamp_seconds(secs))


def once(df: DataFrame, keep: list[str], cols: list[Column]) -> DataFrame:
    """``keep`` plus ``cols``, each evaluated once per row.

    The columns leave through a one-row generator, so a later filter or
    projection that reads them reads the values instead of re-evaluating
    their expressions.
    """
    packed = F.explode(F.array(F.struct(*cols))).alias("__row")
    return df.select(*keep, packed).select(*keep, "__row.*")


def parsed_once(df: DataFrame, keep: list[str], value: str = "value") -> DataFrame:
    """``keep`` plus ``__m``, the parsed message, computed by a generator.

    ``explode`` of a one-element array yields exactly one row per input row;
    unlike a projection, later filters and projections cannot be rewritten to
    re-evaluate the parser.
    """
    # Of a repeated key the last value counts, as in most JSON readers.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = utf8_text(value)
    raw = df.select(*keep, _is_one_value(text).alias("__one"), F.from_json(
        text, _MESSAGE_VARIANT_DDL, _PARSE_OPTIONS).alias("__raw"))
    valid = F.when(F.col("__raw._corrupt").isNull() & F.col("__one"), F.col("__raw"))
    return raw.select(*keep, F.explode(F.array(valid)).alias("__m"))


def message_parts(df: DataFrame, keep: list[str], value: str = "value") -> DataFrame:
    """``keep`` plus ``v_json`` and one VARIANT column ``v_<field>`` per field.

    ``v_json`` is false for text that is not a JSON object; the fields are the
    five order fields inside ``data`` and the top-level ``channel`` and ``event``.
    """
    parsed = parsed_once(df, keep, value)
    m = F.col("__m")
    return parsed.select(
        *keep, m.isNotNull().alias("v_json"),
        *[data_field(m, n).alias(f"v_{n}") for n in _FIELDS],
        m.getField("channel").alias("v_channel"), m.getField("event").alias("v_event"))


_ALL = [*_FIELDS, "channel", "event"]


def _kinds(parts: DataFrame, keep: list[str]) -> DataFrame:
    return parts.select(*keep, "v_json", *[F.col(f"v_{n}") for n in _ALL],
                        *[_kind(F.col(f"v_{n}")).alias(f"k_{n}") for n in _ALL])


def _string_of(n: str) -> Column:
    return F.when(F.col(f"k_{n}") == "STRING", F.variant_get(F.col(f"v_{n}"), "$", "string"))


def decode_declared(df: DataFrame, keep: list[str], value: str = "value") -> DataFrame:
    """``keep`` plus the order fields decoded with the producer's declared schema.

    ``id`` and ``order_type`` count only as JSON integers, ``amount`` and
    ``price`` as JSON numbers, ``datetime`` as a JSON string; anything else,
    and all of an unparsable message, is NULL.  ``event_time`` is derived from
    ``datetime``; ``channel`` and ``event`` are top-level strings.
    """
    k = _kinds(message_parts(df, keep, value), keep)

    def integer(n: str) -> Column:
        return F.when(F.col(f"k_{n}").isin(*_INTEGER_KINDS),
                      F.try_variant_get(F.col(f"v_{n}"), "$", "bigint"))

    def number(n: str) -> Column:
        return F.when(_is_number_kind(F.col(f"k_{n}")),
                      F.try_variant_get(F.col(f"v_{n}"), "$", "double"))

    typed = k.select(*keep, integer("id").alias("id"), integer("order_type").alias("order_type"),
                     number("amount").alias("amount"), number("price").alias("price"),
                     _string_of("channel").alias("channel"), _string_of("event").alias("event"),
                     _string_of("datetime").alias("datetime"))
    names = ["id", "order_type", "amount", "price", "channel", "event", "datetime"]
    return once(typed, keep, [*[F.col(c) for c in names],
                              epoch_seconds_text_to_timestamp("datetime").alias("event_time")])


def _quoted_number(n: str) -> Column:
    """The number literal in a JSON string, without white space around it; else NULL."""
    as_text = F.btrim(F.variant_get(F.col(f"v_{n}"), "$", "string"), F.lit(WHITE_SPACE))
    return F.when((F.col(f"k_{n}") == "STRING") & as_text.rlike(JSON_NUMBER_RE), as_text)


def _whole_text(text: Column) -> Column:
    """A whole number within 64 bits written as ``text``, else NULL.

    With a fraction or an exponent the value is whole if no digit but zeros is left
    behind the point once the exponent has moved it.  This is told from the digits,
    as any decimal type would round some texts first.
    """
    fraction = F.regexp_extract(text, "[.]([0-9]+)", 1)
    exponent = F.coalesce(F.regexp_extract(text, "[eE]([+-]?[0-9]+)$", 1).try_cast("int"), F.lit(0))
    digits = F.concat(F.regexp_extract(text, "^-?([0-9]+)", 1), fraction)
    significant = F.rtrim(digits, F.lit("0"))
    places = F.length(fraction) - exponent - (F.length(digits) - F.length(significant))
    whole = F.when(F.ltrim(significant, F.lit("0")) == "", F.lit(0).cast("bigint")).when(
        places <= 0, text.try_cast("decimal(38,0)").try_cast("bigint"))
    return F.when(text.rlike("^-?[0-9]+$"), text.try_cast("bigint")).otherwise(whole)


def _strict_whole(n: str) -> Column:
    """``data.<n>`` as a whole 64-bit number from a JSON number or a quoted one."""
    kind, v = F.col(f"k_{n}"), F.col(f"v_{n}")
    dbl = F.try_variant_get(v, "$", "double")
    return (F.when(kind.isin(*_INTEGER_KINDS), F.try_variant_get(v, "$", "bigint"))
            .when(kind.startswith("DECIMAL"),
                  _whole_text(F.try_variant_get(v, "$", "string")))
            .when(kind.isin("DOUBLE", "FLOAT"),
                  F.when((dbl >= -(2.0**63)) & (dbl < 2.0**63) & (dbl % 1 == 0),
                         dbl.try_cast("bigint")))
            .when(kind == "STRING", _whole_text(_quoted_number(n))))


def _finite(d: Column) -> Column:
    return F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)


def _strict_finite(n: str) -> Column:
    """``data.<n>`` as a finite double from a JSON number or a quoted one."""
    kind, v = F.col(f"k_{n}"), F.col(f"v_{n}")
    return _finite(F.when(_is_number_kind(kind), F.try_variant_get(v, "$", "double"))
                   .when(kind == "STRING", _quoted_number(n).try_cast("double")))


def decode_strict(df: DataFrame, keep: list[str], value: str = "value") -> DataFrame:
    """``keep`` plus order fields converted from bare or quoted numbers, and ``accepted``.

    A message is accepted when it is a JSON object whose ``data`` has ``id``,
    ``order_type``, ``amount`` and ``price``, each a JSON number or a string
    of one (white space around it allowed), ``id`` and ``order_type`` whole and within 64 bits, ``amount`` and
    ``price`` finite.  Also carries ``channel``, ``event``, ``datetime``,
    ``event_time`` and the quality flags ``v_json`` and ``missing`` (some
    order field absent or null).
    """
    k = _kinds(message_parts(df, keep, value), keep)
    missing = F.lit(False)
    for n in _FIELDS:
        v = F.col(f"v_{n}")
        missing = missing | v.isNull() | F.coalesce(F.is_variant_null(v), F.lit(True))
    typed = k.select(
        *keep, "v_json", missing.alias("missing"),
        _string_of("channel").alias("channel"), _string_of("event").alias("event"),
        _string_of("datetime").alias("datetime"),
        _strict_whole("id").alias("id"), _strict_whole("order_type").alias("order_type"),
        _strict_finite("amount").alias("amount"), _strict_finite("price").alias("price"))
    ok = (F.col("id").isNotNull() & F.col("order_type").isNotNull()
          & F.col("amount").isNotNull() & F.col("price").isNotNull())
    names = ["v_json", "missing", "channel", "event", "datetime", "id", "order_type",
             "amount", "price"]
    return once(typed, keep, [*[F.col(c) for c in names], ok.alias("accepted"),
                              epoch_seconds_text_to_timestamp("datetime").alias("event_time")])


def top_level_fields(df: DataFrame, keep: list[str], value: str = "value") -> DataFrame:
    """``keep`` plus ``channel`` and ``event`` (top-level JSON strings or NULL)."""
    parsed = parsed_once(df, keep, value)
    m = F.col("__m")
    parts = parsed.select(*keep, m.getField("channel").alias("v_channel"),
                          m.getField("event").alias("v_event"))
    kinds = parts.select(*keep, "v_channel", "v_event",
                         _kind(F.col("v_channel")).alias("k_channel"),
                         _kind(F.col("v_event")).alias("k_event"))
    return kinds.select(*keep, _string_of("channel").alias("channel"),
                        _string_of("event").alias("event"))


def pair_of_channel(channel: ColumnLike, prefix: str = "live_orders_") -> Column:
    """Trading pair: the channel text after ``prefix``, NULL without the prefix."""
    c = _col(channel)
    return F.when(c.startswith(prefix), F.substring(c, len(prefix) + 1, 1 << 30))
