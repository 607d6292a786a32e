"""Training texts that hold passages of a benchmark, also with some words replaced.

Spaced seeds: a mask takes some words of a short stretch and skips the others, so a
replaced word at a skipped place doesn't matter.  The hashes of all masked
stretches of the texts are joined with those of the benchmark.  Around each hit
both are laid over one another, and a stretch in which nearly all words agree is
contamination.

Everything is a Spark expression; no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.packed import place_in_table

SEEDS_PER_BROADCAST = 100_000
FILTER_BITS = 1 << 20
MASKS = ((0, 1, 2, 4, 5), (0, 1, 4, 6, 7))


@dataclass(frozen=True)
class Overlap:
    """``window`` aligned words of which at most ``replaced`` differ.

    Each mask lists the word offsets it looks at.  The two together hit every such
    window.
    """

    window: int = 13
    replaced: int = 2
    masks: tuple[tuple[int, ...], ...] = MASKS


# Scripts that put no space between words: Thai and Lao, Burmese, Khmer, kana, Han.
UNSPACED = (r"[\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}"
            r"\x{3400}-\x{9FFF}\x{20000}-\x{3FFFF}]")


def word_prints(text: Column) -> Column:
    """Hashes of a text's words: lower-cased runs of letters and digits, or single characters
    of scripts without spaces."""
    lower = F.lower(text)
    # Most texts have none of these characters, which is quick to tell.
    apart = F.when(lower.rlike(UNSPACED), F.regexp_replace(lower, f"({UNSPACED})", " $1 ")).otherwise(lower)
    words = F.array_remove(F.split(apart, r"[^\p{L}\p{N}]+"), "")
    return F.transform(words, lambda w: F.xxhash64(w))


def _seeds(prints: str, mask: tuple[int, ...]) -> Column:
    """The hash at each position of the words that a mask looks at, and of the mask."""
    p, name = F.col(prints), ",".join(map(str, mask))
    return F.transform(p, lambda _, i: F.xxhash64(F.lit(name), *[F.get(p, i + o) for o in mask]))


def _exploded(df: DataFrame, masks: list[tuple[int, ...]], at: str,
              wanted: Callable[[Column], Column]) -> DataFrame:
    """One row for each mask and position with a wanted seed: ``at`` and ``seed``.

    The others are left out before the rows are made, as each row repeats its text.
    """
    found = [F.transform(_seeds("prints", mask), lambda seed, at: F.when(
        wanted(seed), F.struct(at.alias("at"), seed.alias("seed")))) for mask in masks]
    return df.select("*", F.inline(F.array_compact(F.concat(*found))).alias(at, "seed"))


def _bits(seed: Column) -> list[Column]:
    return [F.shiftrightunsigned(seed, shift).bitwiseAND(FILTER_BITS - 1).cast("int")
            for shift in (0, 32)]


def _filter(seeds: DataFrame) -> Callable[[Column], Column]:
    """A test that all of ``seeds`` pass and few other values: a Bloom filter, as a constant."""
    bit = F.col("bit")
    held = dict(seeds.select(F.explode(F.array(*_bits(F.col("seed")))).alias("bit"))
                .groupBy(F.shiftright(bit, 6))
                .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"),
                                              bit.bitwiseAND(63)))).collect())
    words = ",".join(str(held.get(i, 0)) for i in range(FILTER_BITS // 64))
    table = F.split(F.lit(words), ",").cast("array<bigint>")

    def passes(seed: Column) -> Column:
        first, second = [F.getbit(F.get(table, F.shiftright(b, 6)), b.bitwiseAND(63)) == 1
                         for b in _bits(seed)]
        return first & second
    return passes


def contaminated(df: DataFrame, benchmark: DataFrame, overlap: Overlap = Overlap(),
                 doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
                 item_text: str = "text") -> DataFrame:
    """Per contaminated row and benchmark item: row, doc_id, item_id, equal_words.

    ``row`` numbers the rows of ``df`` in table order; repeated rows and ids are each
    reported.  ``equal_words`` is the number of agreeing words where the item lies
    over the text.  An item with fewer words than the window has to agree in all
    but its share of replaced words, and one under half a window in all words, in a row.
    Null and empty texts hold nothing.
    """
    items = (benchmark.select(F.col(item_id).alias("item_id"), word_prints(F.col(item_text)).alias("prints"))
             .where(F.size("prints") > 0))
    short = F.size("prints") * 2 < overlap.window
    # An item too short for the masks has one of its own, which looks at all its words.
    lengths = sorted(r.n for r in items.where(short).select(F.size("prints").alias("n")).distinct().collect())
    masks = [*overlap.masks, *(tuple(range(n)) for n in lengths)]
    seeds = reduce(DataFrame.unionByName, [
        _exploded(items.where(~short), overlap.masks, "item_at", lambda seed: F.lit(True)),
        *[_exploded(items.where(F.size("prints") == n), [tuple(range(n))], "item_at",
                    lambda seed: F.lit(True)).where("item_at = 0") for n in lengths],
    ]).withColumnRenamed("prints", "item")
    texts = df.select(F.col(doc_id).alias("doc_id"), place_in_table().alias("row"),
                      word_prints(F.col(text)).alias("prints"))
    # The benchmark goes to every task in slices of bounded size; one pass for each.
    slices = seeds.count() // SEEDS_PER_BROADCAST + 1
    parts = [seeds.where(F.pmod(F.xxhash64("seed"), F.lit(slices)) == i) for i in range(slices)]
    hits = reduce(DataFrame.unionByName, [
        _exploded(texts, masks, "at", _filter(part)).join(F.broadcast(part), "seed")
        for part in parts])

    item, prints, shift = F.col("item"), F.col("prints"), F.col("at") - F.col("item_at")
    agrees = F.transform(item, lambda w, i: F.coalesce(
        (F.get(prints, shift + i) == w).cast("int"), F.lit(0)))
    width = F.least(F.size("item"), F.lit(overlap.window))
    needed = width - F.floor(width * overlap.replaced / overlap.window)
    total = lambda a: F.aggregate(a, F.lit(0), lambda x, y: x + y)
    close = F.exists(F.sequence(F.lit(1), F.size("item") - width + 1),
                     lambda s: total(F.slice(F.col("agrees"), s, width)) >= needed)
    return (hits.select("row", "doc_id", "item_id", "item", agrees.alias("agrees"))
            .where(close).select("row", "doc_id", "item_id", total(F.col("agrees")).alias("n"))
            .groupBy("row", "doc_id", "item_id").agg(F.max("n").cast("bigint").alias("equal_words")))


def without_contaminated(df: DataFrame, benchmark: DataFrame, overlap: Overlap = Overlap(),
                         doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``df`` that hold no passage of ``benchmark``."""
    found = contaminated(df, benchmark, overlap, doc_id, text).select(F.col("row").alias("__row"))
    return (df.withColumn("__row", place_in_table())
            .join(found.distinct(), "__row", "left_anti").drop("__row"))
