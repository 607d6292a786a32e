"""Personal data in texts: fixed patterns, and more spans found by weak supervision.

E-mail addresses, IP addresses, payment cards and phone numbers follow patterns and
checks.  Other long tokens with digits may be secrets.  Three labelers vote on each
of them: a pattern, a list of words that announce secrets, and the signs just
before.  Expectation-maximisation over the counts of the vote patterns estimates
how reliable each labeler is; the resulting probabilities train a naive Bayes
classifier on the span's form, which decides together with the votes.

Everything on the texts is a Spark expression; what reaches the driver are counts
by votes and form, at most 96 rows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARK, STAND_IN = "\ue000", "\ue001"  # private-use characters; one in a text counts as the other

# Each pattern finds what its plain form finds, but can't be made to back up: a match
# starts where a run of its first class starts or right after the match before.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?[0-9]){12,}+"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
SECRET = r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{16,}+"

BASE_KINDS = ["email", "ip", "card", "phone"]
SECRET_WORDS = ["token", "key", "apikey", "secret", "password", "passwd", "pwd", "auth", "bearer",
                "credential", "signature"]
CONTEXT_CHARS = 24
LABELERS = ["by_pattern", "by_word", "by_signs"]
FORMS = ["length", "letters"]


def _spans(text: Column, pattern: str, may_hold: Column) -> Column:
    """Leftmost matches that don't overlap, as (start, end, value) in code points.

    Matches are set off by a mark that the text can't hold, and the text is cut there.
    """
    marked = F.regexp_replace(F.translate(text, MARK, STAND_IN), pattern, f"{MARK}$0{MARK}")
    empty = F.array().cast("array<struct<start:int,end:int,value:string>>")
    start = F.struct(F.lit(0).alias("at"), F.lit(False).alias("inside"), empty.alias("found"))

    def step(state: Column, part: Column) -> Column:
        end = state["at"] + F.char_length(part)
        span = F.struct(state["at"].alias("start"), end.alias("end"), part.alias("value"))
        return F.struct(end.alias("at"), (~state["inside"]).alias("inside"),
                        F.when(state["inside"], F.concat(state["found"], F.array(span)))
                        .otherwise(state["found"]).alias("found"))

    return F.when(may_hold, F.aggregate(F.split(marked, MARK, -1), start, step,
                                        lambda s: s["found"])).otherwise(empty)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    doubled = F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.when(
        i % 2 == 1, c.cast("int") * 2 - F.when(c.cast("int") > 4, 9).otherwise(0))
        .otherwise(c.cast("int")))
    return F.aggregate(doubled, F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(0))) % 10 == 0


def _small_parts(value: Column) -> Column:
    part = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
    return value.rlike(rf"^{part}(?:\.{part}){{3}}$")


def with_base_spans(df: DataFrame, text: Column) -> DataFrame:
    """``df`` with one array of spans for each fixed kind."""
    digit = text.rlike("[0-9]")
    length = lambda v: F.length(_digits(v))
    return df.withColumns({
        "__email": _spans(text, EMAIL, F.contains(text, F.lit("@"))),
        "__ip": F.filter(_spans(text, IP, digit), lambda s: _small_parts(s["value"])),
        "__card": F.filter(_spans(text, CARD, digit), lambda s: (length(s["value"]) <= 19)
                           & _luhn(_digits(s["value"]))),
        "__phone": F.filter(_spans(text, PHONE, F.contains(text, F.lit("+"))),
                            lambda s: length(s["value"]).between(9, 15))})


def _votes(text: Column) -> Column:
    """Possible secrets with each labeler's vote and the features of their form."""
    def look(s: Column) -> Column:
        value, at = s["value"], s["start"]
        before = F.lower(F.substring(text, F.greatest(at - CONTEXT_CHARS, F.lit(0)) + 1,
                                     F.least(at, F.lit(CONTEXT_CHARS))))
        return F.struct(
            s["start"].alias("start"), s["end"].alias("end"),
            value.rlike("^(?:[0-9a-f]{32,}|[0-9A-F]{32,}|(?=.*[a-z])(?=.*[A-Z]).{20,})$")
            .cast("int").alias("by_pattern"),
            before.rlike(rf"(?:{'|'.join(SECRET_WORDS)})[^a-z]*$").cast("int").alias("by_word"),
            before.rlike("[=:][ ]?[\"']?$").cast("int").alias("by_signs"),
            F.least(F.floor(F.length(value) / 16), F.lit(4)).cast("int").alias("length"),
            (F.when(value.rlike("^[0-9_-]+$"), 0).when(value.rlike("^[0-9a-fA-F]+$"), 1)
             .otherwise(2)).alias("letters"))
    return F.transform(_spans(text, SECRET, text.rlike("[0-9]")), look)


@dataclass
class SpanClassifier:
    """Log odds that a candidate is a secret: a prior, and one term for each value."""

    prior: float = -20.0
    terms: dict[str, dict[int, float]] = field(default_factory=dict)

    def accepts(self, span: Column) -> Column:
        score = F.lit(self.prior)
        for name, odds in self.terms.items():
            value = F.lit(0.0)
            for k, v in odds.items():
                value = F.when(span[name] == k, v).otherwise(value)
            score = score + value
        return score > 0


def fit(counts: list[dict], rounds: int = 50) -> SpanClassifier:
    """Estimate the labelers by expectation-maximisation, then the classifier.

    ``counts`` has a row for each combination of votes and form, with its count
    ``n``.  At first every labeler is taken to be right four times out of five.
    Without candidates the classifier accepts nothing.
    """
    if not counts:
        return SpanClassifier()
    total = sum(r["n"] for r in counts)
    share, right = 0.5, {name: (0.8, 0.2) for name in LABELERS}
    for _ in range(rounds):
        weights = []
        for r in counts:
            yes, no = share, 1 - share
            for name, (p, q) in right.items():
                yes *= p if r[name] else 1 - p
                no *= q if r[name] else 1 - q
            weights.append(yes / (yes + no))
        positive = sum(w * r["n"] for w, r in zip(weights, counts))
        share = (positive + 1) / (total + 2)
        right = {name: (
            (sum(w * r["n"] for w, r in zip(weights, counts) if r[name]) + 1) / (positive + 2),
            (sum((1 - w) * r["n"] for w, r in zip(weights, counts) if r[name]) + 1)
            / (total - positive + 2)) for name in LABELERS}
    terms = {name: {1: math.log(p / q), 0: math.log((1 - p) / (1 - q))}
             for name, (p, q) in right.items()}
    for name in FORMS:
        values = {r[name] for r in counts}
        terms[name] = {v: math.log(
            (sum(w * r["n"] for w, r in zip(weights, counts) if r[name] == v) + 1)
            / (positive + len(values))
            / (sum((1 - w) * r["n"] for w, r in zip(weights, counts) if r[name] == v) + 1)
            * (total - positive + len(values))) for v in sorted(values)}
    return SpanClassifier(math.log(share / (1 - share)), terms)


def train(df: DataFrame, text: str = "text") -> SpanClassifier:
    """A classifier of secrets from all candidates in ``df``; needs no labels."""
    own = F.coalesce(F.col(text), F.lit(""))
    found = df.select(F.explode(_votes(own)).alias("s")).select("s.*")
    rows = found.groupBy(*LABELERS, *FORMS).agg(F.count("*").alias("n")).collect()
    return fit([r.asDict() for r in rows])


def find_personal_data(df: DataFrame, classifier: SpanClassifier, text: str = "text",
                       spans: str = "pii_spans") -> DataFrame:
    """``df`` with ``spans``: an array of (kind, start, end) in code points, end exclusive,
    ordered by kind (email, ip, card, phone, secret), then start.

    Spans of the first four kinds follow from patterns alone and may overlap; a
    secret never overlaps one of them.  A null or empty text has none.  An input
    column named as ``spans`` gives way to it.
    """
    own = F.coalesce(F.col(text), F.lit(""))
    based = with_base_spans(df, own)
    fixed = F.concat(*[F.col(f"__{k}") for k in BASE_KINDS])
    secrets = F.filter(_votes(own), lambda s: classifier.accepts(s) & ~F.exists(
        F.col("__fixed"), lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))

    def named(column: str, kind: str) -> Column:
        return F.transform(column, lambda s: F.struct(
            F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))

    return (based.withColumn("__fixed", fixed).withColumn("__secret", secrets)
            .withColumn(spans, F.concat(*[named(f"__{k}", k) for k in [*BASE_KINDS, "secret"]]))
            .drop("__fixed", *[f"__{k}" for k in [*BASE_KINDS, "secret"]]))


def redact(df: DataFrame, text: str = "text", spans: str = "pii_spans") -> DataFrame:
    """``df`` with each span of its texts replaced by its kind in angle brackets."""
    own = F.col(text)
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    order = F.array_sort(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def step(state: Column, s: Column) -> Column:
        new = F.concat(state["out"], F.substring(own, state["at"] + 1, s["start"] - state["at"]),
                       F.lit("<"), s["kind"], F.lit(">"))
        return F.struct(F.when(s["start"] >= state["at"], new).otherwise(state["out"]).alias("out"),
                        F.greatest(state["at"], s["end"]).alias("at"))

    rest = lambda s: F.concat(s["out"], F.substring(own, s["at"] + 1, F.char_length(own)))
    return df.withColumn(text, F.when(F.size(spans) > 0, F.aggregate(order, start, step, rest))
                         .otherwise(own))
