"""Exact Jaccard join of texts on their word n-grams, and the groups it links.

The Jaccard distance is a metric, so pivots can split a set of texts: each text
belongs to the region of its nearest pivot, and to any other region whose pivot is
at most twice the search radius further away.  By the triangle inequality linked
texts then meet in a region, and regions are split again until they are small.

Unrelated texts all lie at a distance near 1 from each other and from any pivot, so
pivots can't split a whole corpus.  Two steps that lose no link come first:

1. A text can only link if nearly all its n-grams occur in other texts too.  Probes,
   the n-grams with a small hash, tell: if more of them are found nowhere else than a
   linked text may have on its own, the text links to nothing.
2. The sets of the others are dealt into parts by a hash of the n-grams.  Linked texts
   differ in few n-grams, hence in few parts, and the others are equal.  Texts meet only
   by such a part, some n-grams at once, so one chance phrase doesn't join them.

Texts joined by equal parts form the regions that the pivots start from.  What counts is
which texts are connected, so in a dense region only those that the first comparisons
leave outside its main group are compared with all others.

Texts with equal sets count as one throughout.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.components import connected_components
from tarmac.llm.packed import Chunk, Spans, chunks, mix, place_in_table
from tarmac.session import work_dir

PROBES = 2  # n-grams probed for each one that a linked text may have on its own
DENSE_TEXTS = 1000  # rows compared at a time in regions that pivots can't split
PIVOTS = 8
SPARSE = 25  # n-grams that one text in so many has, or fewer, are counted pair by pair
PAIRS = 1 << 21  # pairs counted at a time
REGION_TEXTS = 5000  # larger regions are dealt out in pairs of blocks


@dataclass(frozen=True)
class Similarity:
    """Texts link if ``100 * common >= percent * united`` of their word n-grams."""

    words: int = 5
    percent: int = 80

    def own(self, size: Column) -> Column:
        """How many of ``size`` n-grams a linked text can have that its partner lacks."""
        return F.floor((100 - self.percent) * size / 100)

    def probed(self, prints: np.ndarray) -> np.ndarray:
        """Which n-grams are probes, in every text alike."""
        share = min(PROBES * (100 - self.percent), 100)
        return mix(prints) % np.uint64(100) < share


def ngram_sets(chunk: Chunk, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and fingerprint of every distinct word n-gram, in order.

    A text with fewer words has its whole sequence as one; one without words none.
    """
    words, starts, _ = chunk.words(lower=True)
    bounds = chunk.per_text(starts)
    counts = np.diff(bounds)
    grams = np.where(counts > 0, np.maximum(counts - n + 1, 1), 0)
    text = np.repeat(np.arange(chunk.n), grams)
    begin = bounds[text] + np.arange(grams.sum()) - np.repeat(np.cumsum(grams) - grams, grams)
    prints = Spans(words).of(begin, np.minimum(begin + n, bounds[text + 1]))
    order = np.lexsort((prints, text))
    text, prints = text[order], prints[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (prints[1:] != prints[:-1])
    return text[new], prints[new]


def set_prints(text: np.ndarray, prints: np.ndarray, n: int) -> np.ndarray:
    """One fingerprint for each text's whole set."""
    total = np.zeros(n, np.uint64)
    np.add.at(total, text, mix(prints + np.uint64(1)))
    return mix(total)


def _describe(like: Similarity):
    """Task code: id, size, number of probes and set fingerprint of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for c in chunks(batch.column(2)):
                text, prints = ngram_sets(c, like.words)
                own = slice(c.first, c.first + c.n)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[own], batch.column(1)[own],
                     pa.array(np.bincount(text, minlength=c.n)),
                     pa.array(np.bincount(text[like.probed(prints)], minlength=c.n)),
                     pa.array(set_prints(text, prints, c.n).view(np.int64))],
                    names=["doc", "row", "size", "probes", "node"])
    return run


def _probe(like: Similarity):
    """Task code: the probes of the distinct sets among a task's texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, np.uint64)
        for batch in batches:
            for c in chunks(batch.column(0)):
                text, prints = ngram_sets(c, like.words)
                nodes = set_prints(text, prints, c.n)
                new = np.zeros(c.n, bool)
                new[np.unique(nodes, return_index=True)[1]] = True
                new &= ~np.isin(nodes, seen)
                seen = np.concatenate([seen, nodes[new]])
                chosen = new[text] & like.probed(prints)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(prints[chosen].view(np.int64)),
                     pa.array(nodes[text[chosen]].view(np.int64))], names=["gram", "node"])
    return run


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task code: of rows sorted by gram and node, the node of each whose gram has others."""
    gram, node, known = np.zeros(0, np.int64), np.zeros(0, np.int64), False
    for batch in batches:
        gram = np.concatenate([gram, batch.column(0)])
        node = np.concatenate([node, batch.column(1)])
        if not len(gram):
            continue
        new = np.ones(len(gram), bool)
        new[1:] = (gram[1:] != gram[:-1]) | (node[1:] != node[:-1])
        gram, node = gram[new], node[new]
        same = gram[1:] == gram[:-1]
        shared = np.append(same, False)
        shared[1:] |= same
        shared[0] |= known
        yield pa.RecordBatch.from_arrays([pa.array(node[:-1][shared[:-1]])], names=["node"])
        # The next batch may go on with the last row's gram.
        gram, node, known = gram[-1:], node[-1:], bool(shared[-1])
    if known:
        yield pa.RecordBatch.from_arrays([pa.array(node)], names=["node"])


def size_classes(percent: int, largest: int) -> np.ndarray:
    """First size of each class, so that linked sizes lie in one class or in neighbours."""
    first = [1]
    while first[-1] <= largest:
        first.append(first[-1] * 100 // percent + 1)
    return np.array(first + [first[-1] * 100 // percent + 1])


def set_parts(text: np.ndarray, prints: np.ndarray, n: int,
              percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and fingerprint of parts of its set; linked, unequal sets have one in common.

    Sets of two neighbouring classes are dealt into the same number of parts.  If two of
    them differ in at most d n-grams, all parts but d are equal.  Each set gives the d + 1
    with the most n-grams: the largest of the equal parts is among them on both sides.
    """
    size = np.bincount(text, minlength=n)
    first = size_classes(percent, int(size.max(initial=1)))
    own = np.searchsorted(first, size, side="right") - 1
    texts, parts = [], []
    for low in (own, own - 1):  # the lower one of two neighbouring classes
        largest = first[low + 2] - 1
        most = 2 * largest * (100 - percent) // (100 + percent)
        dealt = most + most // 4 + 1
        partner = np.minimum(largest, size * 100 // percent)
        differ = (size + partner) * (100 - percent) // (100 + percent)
        start = np.cumsum(dealt) - dealt
        at = start[text] + (mix(prints) % dealt[text].astype(np.uint64)).astype(np.int64)
        of = np.repeat(np.arange(n), dealt)
        place = np.arange(len(of)) - start[of]
        grams = np.bincount(at, minlength=len(of))
        part = np.zeros(len(of), np.uint64)
        np.add.at(part, at, mix(prints + np.uint64(1)))
        part = mix(part + mix((place << 32 | first[low + 2][of]).astype(np.uint64)))
        # Places within a text are also ranks in its sorted parts.
        order = np.lexsort((part, -grams, of))
        given = (place <= differ[of]) & (differ[of] > 0)
        texts.append(of[given])
        parts.append(part[order][given])
    return np.concatenate(texts), np.concatenate(parts)


def _parts(like: Similarity):
    """Task code: the parts by which every text may meet others, with the text's node."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = np.asarray(batch.column(0))
            for c in chunks(batch.column(1)):
                text, parts = set_parts(*ngram_sets(c, like.words), c.n, like.percent)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(parts.view(np.int64)), pa.array(nodes[c.first + text])],
                    names=["part", "node"])
    return run


class Region:
    """Distinct sets to be joined: ``text``, in order, and ``prints`` list their members."""

    def __init__(self, text: np.ndarray, prints: np.ndarray, n: int, percent: int):
        self.n, self.percent = n, percent
        _, self.item = np.unique(prints, return_inverse=True)
        self.size = np.bincount(text, minlength=n)
        self.first = np.cumsum(self.size) - self.size
        self.group = np.arange(n)

    def _items(self, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The n-grams of ``members`` that several of them have: member's place, n-gram."""
        size = self.size[members]
        place = np.repeat(np.arange(len(members)), size)
        at = np.arange(len(place)) + np.repeat(self.first[members] - np.cumsum(size) + size, size)
        _, item, count = np.unique(self.item[at], return_inverse=True, return_counts=True)
        shared = count[item] > 1
        return place[shared], item[shared]

    def _peel(self, members: np.ndarray) -> np.ndarray:
        """``members`` without those that have too many n-grams of their own to link."""
        while len(members):
            shared = np.bincount(self._items(members)[0], minlength=len(members))
            keep = 100 * shared >= self.percent * self.size[members]
            if keep.all():
                break
            members = members[keep]
        return members

    def _common(self, rows: np.ndarray, members: np.ndarray) -> np.ndarray:
        """Number of common n-grams of each of ``rows``, all members, with each of ``members``."""
        place = np.full(self.n, -1)
        place[members] = np.arange(len(members))
        row = np.full(len(members), -1)
        row[place[rows]] = np.arange(len(rows))
        text, item = self._items(members)
        count = np.bincount(item)
        common = np.zeros((len(rows), len(members)), np.float32)

        # N-grams that few texts have: one is added for each pair.
        few = SPARSE * count[item] <= len(members)
        order = np.argsort(item[few], kind="stable")
        holder, held = text[few][order], item[few][order]
        at = np.flatnonzero(row[holder] >= 0)
        first, pairs = np.searchsorted(held, held[at]), count[held[at]]
        ends = np.cumsum(pairs)
        low = 0
        while low < len(at):
            high = max(low + 1, np.searchsorted(ends, ends[low] + PAIRS))
            n = pairs[low:high]
            other = np.arange(n.sum()) + np.repeat(first[low:high] - np.cumsum(n) + n, n)
            np.add.at(common, (np.repeat(row[holder[at[low:high]]], n), holder[other]), 1)
            low = high

        # The others: products of 0/1 matrices.
        text, item = text[~few], item[~few]
        _, item = np.unique(item, return_inverse=True)
        order = np.argsort(item, kind="stable")
        text, item = text[order], item[order]
        wide = max(1, (1 << 23) // max(1, len(members)))
        for low in range(0, int(item.max(initial=-1)) + 1, wide):
            a, b = np.searchsorted(item, [low, low + wide])
            high = min(wide, int(item[-1]) + 1 - low)
            block = np.zeros((len(members), high), np.float32)
            block[text[a:b], item[a:b] - low] = 1
            common += block[place[rows]] @ block.T
        return common

    def _link(self, rows: np.ndarray, members: np.ndarray) -> np.ndarray:
        """Unites linked texts; returns the distances."""
        common = self._common(rows, members).astype(np.float64)
        united = self.size[rows][:, None] + self.size[members] - common
        links = 100 * common >= self.percent * united
        while True:  # every group joins the lowest one that any of its texts links to
            joined = np.arange(self.n)
            own, others = self.group[rows], self.group[members]
            np.minimum.at(joined, own, np.where(links, others, self.n).min(axis=1))
            np.minimum.at(joined, others, np.where(links, joined[own][:, None], self.n).min(axis=0))
            while (joined[joined] != joined).any():
                joined = joined[joined]
            new = joined[self.group]
            if (new == self.group).all():
                return 1 - common / united
            self.group = new

    def _join_dense(self, members: np.ndarray) -> None:
        """Links the texts of a region that pivots can't split.

        Texts that have come into one group need no comparison with each other, so after
        the first rows only those outside the main group are left to compare.
        """
        rows = members[:: -(-len(members) // DENSE_TEXTS)]
        rest = np.setdiff1d(members, rows)
        self._link(rows, members)
        main = members[np.argmax(np.bincount(self.group[members])[self.group[members]])]
        while True:
            rest = rest[self.group[rest] != self.group[main]]
            if not len(rest):
                return
            rows, rest = rest[:DENSE_TEXTS], rest[DENSE_TEXTS:]
            self._link(rows, members)

    def join(self, members: np.ndarray) -> None:
        """Links all texts of ``members`` that are similar."""
        members = self._peel(members)
        if not len(members):
            return
        pivots = members[:: max(1, len(members) // PIVOTS)][:PIVOTS]
        distance = self._link(pivots, members)
        if len(pivots) == len(members):
            return
        window = 2 * (100 - self.percent) / 100 + 1e-9
        regions = [members[near] for near in distance <= distance.min(axis=0) + window]
        sizes = [len(r) for r in regions]
        if max(sizes) > 0.7 * len(members) or sum(sizes) > 2 * len(members):
            self._join_dense(members)
            return
        for region in regions:
            self.join(region)


def _join_region(like: Similarity):
    """Group code: edges that connect the linked texts of one region."""

    def run(table: pa.Table) -> pa.Table:
        nodes = np.asarray(table.column("node"))
        parts, base = [], 0
        for c in chunks(table.column("text")):
            text, prints = ngram_sets(c, like.words)
            parts.append((text + base, prints))
            base += c.n
        text, prints = map(np.concatenate, zip(*parts))
        region = Region(text, prints, len(nodes), like.percent)
        region.join(np.arange(len(nodes)))
        # Groups name their lowest member; following names leads to one for all.
        linked = region.group != np.arange(len(nodes))
        return pa.table({"a": nodes[linked], "b": nodes[region.group[linked]]})
    return run


def _classes(df: DataFrame, like: Similarity, doc_id: str, text: str) -> DataFrame:
    """Per row of ``df``: doc, row (its number), size and class, null if the set is empty."""
    spark = df.sparkSession
    folder = work_dir(spark, "near-duplicates")
    texts = df.select(F.col(doc_id).cast("bigint").alias("doc"),
                      place_in_table().alias("row"), F.col(text).alias("text"))
    described = "doc bigint, row bigint, size bigint, probes bigint, node bigint"
    texts.mapInArrow(_describe(like), described).write.parquet(f"{folder}/sets")
    sets = spark.read.schema(described).parquet(f"{folder}/sets")

    # Whole texts go on only for one row of each distinct set that may link.
    pair = "gram bigint, node bigint"
    shared = (texts.select("text").mapInArrow(_probe(like), pair).repartition("gram")
              .sortWithinPartitions("gram", "node").mapInArrow(_shared, "node bigint")
              .groupBy("node").agg(F.count("*").alias("shared")))
    chosen = (sets.where("size > 0").groupBy("node")
              .agg(F.min("row").alias("row"), F.first("size").alias("size"),
                   F.first("probes").alias("probes"))
              .join(shared, "node", "left")
              .where(F.col("probes") - F.coalesce("shared", F.lit(0)) <= like.own(F.col("size"))))
    (texts.select("row", "text").join(chosen.select("row", "node"), "row")
     .select("node", "text").write.parquet(f"{folder}/candidates"))
    candidates = spark.read.schema("node bigint, text string").parquet(f"{folder}/candidates")

    least = F.min("node").over(Window.partitionBy("part"))
    regions = connected_components(candidates.mapInArrow(_parts(like), "part bigint, node bigint")
                                   .select(F.col("node").alias("a"), least.alias("b")))
    regions.write.parquet(f"{folder}/regions")
    regions = spark.read.schema("node bigint, component bigint").parquet(f"{folder}/regions")

    blocks = F.ceil(F.col("texts") / REGION_TEXTS).cast("int")
    sizes = regions.groupBy("component").agg(F.count("*").alias("texts"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = (regions.join(sizes.withColumn("blocks", blocks), "component")
             .withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .where("blocks = 1 or own != other")  # a pair of blocks joins each within itself too
             .select("node", "component", F.least("own", "other").alias("low"),
                     F.greatest("own", "other").alias("high")))
    links = (candidates.join(dealt, "node")
             .groupBy("component", "low", "high")
             .applyInArrow(_join_region(like), "a bigint, b bigint"))
    classes = connected_components(links)

    return sets.join(classes, "node", "left").select(
        "doc", "row", "size",
        F.coalesce("component", F.when(F.col("size") > 0, F.col("node"))).alias("class"))


def near_duplicate_groups(df: DataFrame, like: Similarity = Similarity(), doc_id: str = "doc_id",
                          text: str = "text") -> DataFrame:
    """Per row: doc_id, ``n_shingles`` (its distinct word n-grams) and ``component_id``, the
    smallest doc_id that links lead to, its own included.

    A-Z are lower-cased; words are runs of bytes other than space and 0x09-0x0D.  A
    text with fewer words than an n-gram has them all as one.  A null text or one
    without words has none and links to nothing.  Rows with one doc_id are compared
    by their texts like others; null ids are passed over where the smallest is
    sought.  Other columns are ignored.
    """
    labelled = _classes(df, like, doc_id, text)
    smallest = (labelled.where("class is not null").groupBy("class")
                .agg(F.min("doc").alias("smallest"), F.count("*").alias("members"))
                .where("members > 1"))
    return (labelled.join(smallest, "class", "left")
            .select(F.col("doc").alias("doc_id"), F.col("size").alias("n_shingles"),
                    F.coalesce("smallest", "doc").alias("component_id")))


def without_near_duplicates(df: DataFrame, like: Similarity = Similarity(),
                            doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of every group of near duplicates, and all rows without words.

    The row with the smallest doc_id stays, of equal ids the first in the table; a
    null id comes last.
    """
    labelled = _classes(df, like, doc_id, text).where("class is not null").withColumn(
        "place", F.struct(F.col("doc").isNull().alias("none"), "doc", "row"))
    stays = (labelled.groupBy("class").agg(F.min("place").alias("first"), F.count("*").alias("n"))
             .where("n > 1"))
    gone = (labelled.join(stays, "class").where(F.col("row") != F.col("first.row"))
            .select(F.col("row").alias("__row")))
    return (df.withColumn("__row", place_in_table())
            .join(gone, "__row", "left_anti").drop("__row"))
