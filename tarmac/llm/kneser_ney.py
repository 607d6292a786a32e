"""Text quality as perplexity under a character n-gram model of trusted text.

The model is an interpolated Kneser-Ney model with three discounts for each
order.  Its counts are made by grouped sums and joins on the cluster: the longest
n-grams are counted, a shorter one counts the different characters seen before it,
and each count is joined with its context's total.

The tables hold what each order adds to the log probability of the one below, so a
prediction is a sum over the orders.  To score texts, the tables are dealt into shards
by whole contexts, and each shard gives every text a part of its log probability.  A
context has at most one n-gram for each character, so shards are of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.packed import Spans, place_in_table
from tarmac.operators.joins import maybe_broadcast
from tarmac.session import work_dir

ORDER = 5
PAD = "\n" * (ORDER - 1)  # stands before every text
SHARD_ROWS = 3_000_000
CHUNK_CHARS = 1 << 19
DEAL = 31  # multiplier of the hash that deals contexts into shards


def _points(texts: list[str]) -> np.ndarray:
    return np.frombuffer("".join(PAD + t for t in texts).encode("utf-32-le"), np.uint32)


def _groups(column: pa.Array, size: int) -> Iterator[tuple[int, list[str]]]:
    """Whole texts in lists of about ``size`` characters, with the first one's number."""
    held, total, first = [], 0, 0
    for i, x in enumerate(column):
        held.append(x.as_py() or "")
        total += len(held[-1])
        if total >= size:
            yield first, held
            held, total, first = [], 0, i + 1
    if held:
        yield first, held


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task code: n-grams of the highest order with their counts."""
    for batch in batches:
        for _, texts in _groups(batch.column(0), 8 * CHUNK_CHARS):
            points = _points(texts)
            windows = Spans(points).windows(ORDER)
            bounds = np.cumsum([len(PAD) + len(t) for t in texts])
            inside = np.ones(len(windows) + ORDER, bool)
            for back in range(1, ORDER):
                inside[bounds - back] = False
            at = np.flatnonzero(inside[:len(windows)])
            _, first, n = np.unique(windows[at], return_index=True, return_counts=True)
            chars = points[at[first][:, None] + np.arange(ORDER)].tobytes().decode("utf-32-le")
            yield pa.RecordBatch.from_arrays(
                [pa.array([chars[i:i + ORDER] for i in range(0, len(chars), ORDER)], pa.string()),
                 pa.array(n)], names=["g", "n"])


def discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, float, float]:
    """What a count of 1, 2 and 3 or more gives up to unseen n-grams."""
    y = n1 / (n1 + 2 * n2) if n1 else 0.5
    found = (1 - 2 * y * n2 / n1 if n1 else y, 2 - 3 * y * n3 / n2 if n2 else 2 * y,
             3 - 4 * y * n4 / n3 if n3 else 3 * y)
    return tuple(min(max(d, 0.05), i + 0.95) for i, d in enumerate(found))


def train(texts: DataFrame, text: str = "text") -> DataFrame:
    """The model's tables: ``kind`` (gram or context), ``g`` and ``value``.

    A gram's value is the log of its probability over that of the gram without its first
    character; a context's is the log weight of the next lower order, for characters not
    seen after it.  Order 1 starts from a uniform choice among all characters and one
    unknown.  Null texts count as empty.
    """
    spark = texts.sparkSession
    folder = work_dir(spark, "kneser-ney")
    level = (texts.select(F.col(text).alias("t")).mapInArrow(_count, "g string, n bigint")
             .groupBy("g").agg(F.sum("n").alias("n")))
    for k in range(ORDER, 0, -1):
        level.write.parquet(f"{folder}/counts-{k}")
        level = spark.read.schema("g string, n bigint").parquet(f"{folder}/counts-{k}")
        d = discounts(*level.agg(*[F.count_if(F.col("n") == i) for i in (1, 2, 3, 4)]).first())
        less = F.when(F.col("n") == 1, d[0]).when(F.col("n") == 2, d[1]).otherwise(d[2])
        counts = level.withColumn("context", F.substring("g", 1, k - 1)).withColumn("less", less)
        contexts = counts.groupBy("context").agg(F.sum("n").alias("total"),
                                                 F.sum("less").alias("given"))
        (counts.join(contexts, "context")
         .select("g", ((F.col("n") - F.col("less")) / F.col("total")).alias("share"),
                 (F.col("given") / F.col("total")).alias("weight"))
         .write.parquet(f"{folder}/shares-{k}"))
        level = level.groupBy(F.substring("g", 2, k).alias("g")).agg(F.count("*").alias("n"))

    shares = "g string, share double, weight double"
    uniform = 1 / (spark.read.schema(shares).parquet(f"{folder}/shares-1").count() + 1)
    for k in range(1, ORDER + 1):
        grams = spark.read.schema(shares).parquet(f"{folder}/shares-{k}")
        if k == 1:
            grams, below = grams.withColumn("lower", F.lit(uniform)), F.lit(uniform)
        else:
            lower = (spark.read.schema("kind string, g string, p double")
                     .parquet(f"{folder}/tables/order={k - 1}").where("kind = 'gram'")
                     .select(F.col("g").alias("end"), F.col("p").alias("lower")))
            grams, below = grams.withColumn("end", F.substring("g", 2, k)).join(lower, "end"), F.lit(1.0)
        p = F.col("share") + F.col("weight") * F.col("lower")
        contexts = grams.groupBy(F.substring("g", 1, k - 1).alias("g")).agg(F.first("weight").alias("weight"))
        (grams.select(F.lit("gram").alias("kind"), "g", p.alias("p"),
                      F.log(p / F.col("lower") * below).alias("value"))
         .unionByName(contexts.select(F.lit("context").alias("kind"), "g", F.lit(None).cast("double").alias("p"),
                                      F.log(F.col("weight") * below).alias("value")))
         .write.parquet(f"{folder}/tables/order={k}"))
    return (spark.read.schema("kind string, g string, value double, order int")
            .parquet(f"{folder}/tables"))


def _dealt(context: Column, shards: int) -> Column:
    """The shard of a context, by all its characters from the last one back."""
    return F.pmod(sum((F.ascii(F.substring(context, -i, 1)).cast("bigint") * DEAL ** (i - 1)
                       for i in range(1, ORDER)), F.lit(0)), F.lit(shards))


class Scorer:
    """Log probabilities from one shard of the tables."""

    def __init__(self, rows: pa.Table):
        kind, grams, value, order = (rows.column(i) for i in range(4))
        is_gram, value, order = np.asarray(kind) == "gram", np.asarray(value), np.asarray(order)
        self.tables = {}
        grams = np.array(grams.to_pylist(), object)
        for k in range(1, ORDER + 1):
            for name, chosen, width in (("gram", is_gram, k), ("context", ~is_gram, k - 1)):
                at = np.flatnonzero(chosen & (order == k))
                points = np.frombuffer("".join(grams[at]).encode("utf-32-le"), np.uint32)
                keys = (Spans(points).windows(width)[::width] if width
                        else np.zeros(len(at), np.uint64))
                by_key = np.argsort(keys)
                self.tables[name, k] = keys[by_key], value[at][by_key]

    def _look(self, name: str, k: int, keys: np.ndarray, missing: np.ndarray) -> np.ndarray:
        known, value = self.tables[name, k]
        if not len(known):
            return missing
        at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
        return np.where(known[at] == keys, value[at], missing)

    def log_probabilities(self, points: np.ndarray, at: np.ndarray, shard: int = 0,
                          shards: int = 1) -> np.ndarray:
        """This shard's part for the characters at ``at``, each after at least ORDER - 1 others."""
        spans = Spans(points)
        whole = spans.of(at - ORDER + 1, at + 1)
        _, first, back = np.unique(whole, return_index=True, return_inverse=True)
        at = at[first]
        total, dealt = np.zeros(len(at)), np.zeros(len(at), np.int64)
        for k in range(1, ORDER + 1):
            if k > 1:
                dealt += points[at - k + 1].astype(np.int64) * DEAL ** (k - 2)
            mine = np.flatnonzero(dealt % shards == shard) if shards > 1 else slice(None)
            end = at[mine]
            context = spans.of(end - k + 1, end) if k > 1 else np.zeros(len(end), np.uint64)
            unseen = self._look("context", k, context, np.zeros(len(end)))
            total[mine] += self._look("gram", k, spans.of(end - k + 1, end + 1), unseen)
        return total[back]


def perplexity(df: DataFrame, tables: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """Columns ``keep`` of every row and the ``perplexity`` of its text by character.

    A null or empty text has none (null).  Rows that repeat are scored each.
    """
    spark = df.sparkSession
    folder = work_dir(spark, "perplexity")
    shards = tables.count() // SHARD_ROWS + 1
    texts = df.select(*keep, place_in_table().alias("__row"),
                      F.col(text).alias("__text"))
    context = F.when(F.col("kind") == "context", F.col("g")).otherwise(
        F.expr("substring(g, 1, order - 1)"))
    schema = texts.drop("__text").schema.add("__log", "double").add("__n", "long")
    for shard in range(shards):
        rows = tables.where(_dealt(context, shards) == shard)
        shared = spark.sparkContext.broadcast(rows.toArrow())

        def score(batches: Iterator[pa.RecordBatch], shard=shard, shared=shared):
            scorer = Scorer(shared.value)
            for batch in batches:
                logs, n = np.zeros(batch.num_rows), np.zeros(batch.num_rows, np.int64)
                for first, group in _groups(batch.column(batch.num_columns - 1), CHUNK_CHARS):
                    points = _points(group)
                    sizes = np.array([len(t) for t in group])
                    text = np.repeat(np.arange(len(group)), sizes)
                    at = np.arange(len(text)) + len(PAD) * (text + 1)
                    p = scorer.log_probabilities(points, at, shard, shards)
                    own = slice(first, first + len(group))
                    logs[own] = np.bincount(text, weights=p, minlength=len(group))
                    n[own] = sizes
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:-1], pa.array(logs), pa.array(n)], names=schema.names)

        texts.mapInArrow(score, schema).write.parquet(f"{folder}/shard={shard}")
    parts = spark.read.schema(schema).parquet(*[f"{folder}/shard={i}" for i in range(shards)])
    whole = parts.groupBy("__row", *keep).agg(F.sum("__log").alias("log"), F.max("__n").alias("n"))
    return whole.select(*keep, F.when(F.col("n") > 0, F.exp(-F.col("log") / F.col("n")))
                        .alias("perplexity"))


def judge(df: DataFrame, trusted: DataFrame, doc_id: str = "doc_id", text: str = "text",
          lang: str = "lang", quantile: float = 0.99) -> DataFrame:
    """Per row: doc_id, lang, perplexity, threshold and ``kept``.

    ``trusted`` lists the ids of good texts.  The model learns from half of them, dealt by
    a hash of the id; the others set the limits, as texts that it has not seen.  A text is
    kept if its perplexity is at most the ``quantile`` of those in its language; a language
    without any, or a null one, takes the quantile of all.  A text without characters is
    not kept.  Where no trusted text is left to set limits by, the threshold is null and
    every text with characters is kept.
    """
    ids = trusted.select(F.col(doc_id).alias("doc_id")).where("doc_id is not null").distinct()
    docs = df.select(F.col(doc_id).alias("doc_id"), F.col(lang).alias("lang"), F.col(text).alias("text"))
    learnt = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(2)) == 0
    # The ids grow with the corpus, so they are never broadcast.
    good = docs.where(learnt).join(ids.hint("merge"), "doc_id", "left_semi")
    scored = perplexity(docs, train(good), ["doc_id", "lang"])
    cut = F.percentile_approx("perplexity", F.lit(quantile), F.lit(10_000)).alias("threshold")
    known = scored.where(~learnt).join(ids.hint("merge"), "doc_id", "left_semi")
    limits = known.where("lang is not null").groupBy("lang").agg(cut)
    overall = known.agg(cut.alias("overall")).first()[0]
    return (scored.join(maybe_broadcast(limits), "lang", "left")
            .withColumn("threshold", F.coalesce("threshold", F.lit(overall).cast("double")))
            .select("doc_id", "lang", "perplexity", "threshold",
                    (F.col("perplexity").isNotNull() & F.coalesce(
                        F.col("perplexity") <= F.col("threshold"), F.lit(True))).alias("kept")))
