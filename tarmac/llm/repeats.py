"""Later occurrences of long substrings in a corpus, found from few positions.

Looking up every window of a corpus would shuffle many times its size.  Instead
each window picks one of its own positions by rules that see nothing outside it,
so that equal windows pick the same position and neighbours mostly share theirs.
What is sorted is one row for each picked position: a key for the text there and
a fingerprint of all windows that picked it.

1. The rows are range-partitioned by splitters from a sample.  A splitter is a
   whole row, so a passage that very many texts hold is spread over buckets.
2. Each bucket sorts its rows.  Of equal fingerprints all but the first are later
   occurrences.  A first one is settled unless another fingerprint has the same
   key and the same text around it, or the key goes on in the next bucket.
3. The windows of those open rows, few in number, are compared one by one.

Texts are ordered by id, and rows with the same id by their place in the table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.packed import Chunk, Spans, chunks, mix, place_in_table
from tarmac.session import work_dir

NONE = np.uint64(2**64 - 1)
SAMPLED_ROWS_PER_BUCKET = 100

PARTS = 4

_ROWS = ("bucket int, key bigint, print bigint, doc bigint, row bigint, start int, "
         "counts bigint, cores bigint")
_KEY = ["key", "print", "doc", "row", "start"]


@dataclass
class Symbols:
    """A chunk's texts as symbols, and which positions its windows may pick.

    ``bounds`` are the texts' bounds among the symbols.  ``rank`` orders positions
    (the lowest is picked, ``NONE`` never), ``key`` names the text around them.  A
    window that starts at p picks from p + ``low`` to p + ``high``.
    """

    spans: Spans
    bounds: np.ndarray
    rank: np.ndarray
    key: np.ndarray
    low: int
    high: int


Reader = Callable[[Chunk], Symbols]


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` values in a row."""
    n = len(values)
    if n < width:
        return values[:0]
    padded = np.full(-(-n // width) * width, NONE)
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(after[:n - width + 1], before[width - 1:n])


def picked_runs(s: Symbols, width: int) -> tuple[np.ndarray, ...]:
    """Runs of windows that pick the same position: text number, first window, number of
    windows and core of each part, key and fingerprint.

    The parts divide windows by their distance from the position.  A part's core is what
    all its windows have in common, so runs with other cores share no window there.
    """
    n = s.spans.n
    starts = np.arange(max(0, n - width + 1))
    if not len(starts):
        return starts, starts, *[starts.astype(np.uint64)] * 4
    at = np.arange(n, dtype=np.uint64)
    packed = np.where(s.rank == NONE, NONE, (s.rank >> np.uint64(32) << np.uint64(32)) | at)
    pick = sliding_min(packed[s.low:], s.high - s.low + 1)[:len(starts)]
    # A window is whole if the text it starts in holds it to its end.
    room = np.zeros(n + 1, np.int64)
    lengths = np.diff(s.bounds)
    room[:n] = np.repeat(s.bounds[1:], lengths)
    whole = starts + width <= room[:len(starts)]
    first = whole.copy()
    first[1:] &= (pick[1:] != pick[:-1]) | ~whole[:-1]
    begin = np.flatnonzero(first)
    stops = np.flatnonzero(first | ~whole)
    end = np.append(stops, len(starts))[np.searchsorted(stops, begin, side="right")]
    text = np.searchsorted(s.bounds, begin, side="right") - 1
    position = (pick[begin] & np.uint64(2**32 - 1)).astype(np.int64)
    counts, cores = np.zeros((2, len(begin)), np.uint64)
    edges = s.high + 1 - np.arange(PARTS + 1) * (s.high + 1 - s.low) // PARTS
    for i, (far, near) in enumerate(zip(edges[:-1], edges[1:])):
        # Windows that start more than near - 1 and less than far before the position.
        own = np.minimum(end, position - near + 1) - np.maximum(begin, position - far + 1)
        core = s.spans.of(np.maximum(position - near, 0), np.minimum(position - far + 1 + width, n))
        counts |= np.maximum(own, 0).astype(np.uint64) << np.uint64(16 * i)
        cores |= (core & np.uint64(0xFFFF)) << np.uint64(16 * i)
    return text, begin, counts, cores, s.key[position], s.spans.of(begin, end - 1 + width)


def part(packed: np.ndarray, i: int) -> np.ndarray:
    """The value of part ``i`` of every run."""
    return packed >> (16 * i) & 0xFFFF


def _run_rows(reader: Reader, width: int, splitters: np.ndarray | None):
    """Task code: the rows of a batch's texts, each with its bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, row = (np.asarray(batch.column(i)) for i in (0, 1))
            for chunk in chunks(batch.column(2)):
                s = reader(chunk)
                text, begin, counts, cores, key, fingerprint = picked_runs(s, width)
                rows = [key.view(np.int64), fingerprint.view(np.int64), doc[text + chunk.first],
                        row[text + chunk.first], (begin - s.bounds[text])]
                bucket = _bucket(rows, splitters)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(bucket.astype(np.int32)), *(pa.array(x) for x in rows[:4]),
                     pa.array(rows[4].astype(np.int32)), pa.array(counts.view(np.int64)),
                     pa.array(cores.view(np.int64))],
                    names=["bucket", *_KEY, "counts", "cores"])
    return run


def _bucket(rows: list[np.ndarray], splitters: np.ndarray | None) -> np.ndarray:
    """How many splitters are at or below each row."""
    if splitters is None or not len(splitters):
        return np.zeros(len(rows[0]), np.int64)
    bucket = np.searchsorted(splitters[:, 0], rows[0], side="left")
    upto = np.searchsorted(splitters[:, 0], rows[0], side="right")
    tied = np.flatnonzero(upto > bucket)
    while len(tied):  # splitters with the row's own key: compare the other columns
        at = splitters[bucket[tied]]
        above, equal = np.zeros(len(tied), bool), np.ones(len(tied), bool)
        for i in range(1, 5):
            value = rows[i][tied]
            above |= equal & (value > at[:, i])
            equal &= value == at[:, i]
        tied = tied[above | equal]
        bucket[tied] += 1
        tied = tied[upto[tied] > bucket[tied]]
    return bucket


def sort_rows(columns: list[np.ndarray]) -> np.ndarray:
    """Order of rows by several columns: by the first, then only ties by the next ones."""
    order = np.argsort(columns[0], kind="stable")
    first = columns[0][order]
    tie = np.zeros(len(order) + 1, bool)
    tie[1:-1] = first[1:] == first[:-1]
    tied = np.flatnonzero(tie[:-1] | tie[1:])
    some = order[tied]
    order[tied] = some[np.lexsort([c[some] for c in reversed(columns)])]
    return order


def _settle(width: int, splitters: np.ndarray):
    """Task code: one bucket's later occurrences (``n`` 0: symbols start to end) and
    open rows (``n`` windows from start)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [[np.asarray(c) for c in b.columns] for b in batches if b.num_rows]
        if not parts:
            return
        bucket, key, fingerprint, doc, row, start, counts, cores = map(np.concatenate, zip(*parts))
        del parts
        # A task may hold several buckets; they follow one another in the order.
        order = sort_rows([key, fingerprint, doc, row, start])
        key, fingerprint, row, start, counts, cores, bucket = (
            x[order] for x in (key, fingerprint, row, start, counts, cores, bucket))
        same_key = np.zeros(len(key) + 1, bool)
        same_key[1:-1] = key[1:] == key[:-1]
        later = np.zeros(len(key), bool)
        later[1:] = same_key[1:-1] & (fingerprint[1:] == fingerprint[:-1]) \
            & (bucket[1:] == bucket[:-1])
        group = np.cumsum(~same_key[:-1]) - 1
        prints = np.bincount(group, weights=~later)
        border = np.isin(key, splitters[:, 0])
        n = sum(part(counts[later], i) for i in range(PARTS))
        yield _stretches(row[later], start[later], start[later] + n - 1 + width, 0 * n)

        at = np.flatnonzero(~later & ((prints[group] > 1) | border))
        begin = start[at].astype(np.int64)
        for i in range(PARTS):
            n = part(counts[at], i)
            has = np.flatnonzero(n)
            some = at[has]
            _, same, times = np.unique(group[some] << 16 | part(cores[some], i),
                                       return_inverse=True, return_counts=True)
            has = has[border[some] | (times[same] > 1)]
            yield _stretches(row[at[has]], begin[has], begin[has] + n[has] - 1 + width, n[has])
            begin += n
    return run


def _stretches(row: np.ndarray, *numbers: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(row), *(pa.array(x.astype(np.int32)) for x in numbers)],
        names=["row", "start", "end", "n"])


def _open_windows(reader: Reader, width: int):
    """Task code: fingerprints of the open rows' windows.  Of equal ones in this task
    only the first needs to be compared with other tasks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for batch in batches:
            doc, row = (np.asarray(batch.column(i)) for i in (0, 1))
            opens = batch.column(3)
            for chunk in chunks(batch.column(2)):
                s = reader(chunk)
                own = opens.slice(chunk.first, chunk.n)
                counts = np.diff(np.asarray(own.offsets))
                start, n = (np.asarray(own.flatten().field(i)).astype(np.int64) for i in (0, 1))
                text = np.repeat(np.repeat(np.arange(chunk.n), counts), n)
                inside = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                at = np.repeat(start, n) + inside
                begin = s.bounds[text] + at
                found.append((s.spans.of(begin, begin + width).view(np.int64),
                              doc[text + chunk.first], row[text + chunk.first], at))
        if not found:
            return
        columns = [np.concatenate(x) for x in zip(*found)]
        columns = [c[o] for o in [sort_rows(columns)] for c in columns]
        later = np.zeros(len(columns[0]), bool)
        later[1:] = columns[0][1:] == columns[0][:-1]
        # Settled windows get a fingerprint of their own, so none gathers in one task.
        unique = mix(columns[2].view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
                     + columns[3].astype(np.uint64)).view(np.int64)
        columns[0] = np.where(later, unique, columns[0])
        yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(later)],
                                         names=["print", "doc", "row", "start", "later"])
    return run


def later_occurrences(texts: DataFrame, reader: Reader, width: int) -> DataFrame:
    """For each row of ``texts`` with any, ``spans``: [start, end) in symbols, covering
    every window of ``width`` symbols that also starts earlier.

    ``texts`` comes from :func:`numbered`.  Join it with the result as it is, with all
    its columns: the texts are then dealt out by row once, for both joins.
    """
    spark = texts.sparkSession
    doc = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-(1 << 63))).alias("doc")
    read = texts.select(doc, "row", "text")
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    total = max(1, texts.count())
    share = min(1.0, 20 * n / total)
    sample = (read.where(F.pmod(F.xxhash64("row"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1)
              .mapInArrow(_run_rows(reader, width, None), _ROWS)
              .where(F.pmod(F.xxhash64("row", "start"), F.lit(8)) == 0).select(*_KEY).collect())
    keys = sorted(tuple(r) for r in sample)
    step = len(keys) / n
    splitters = np.array([keys[int(i * step)] for i in range(1, n)] if step >= 1 else [],
                         np.int64).reshape(-1, 5)

    folder = work_dir(spark, "later-occurrences")
    settled = "row bigint, start int, end int, n int"
    (read.mapInArrow(_run_rows(reader, width, splitters), _ROWS).repartitionById(n, F.col("bucket"))
     .mapInArrow(_settle(width, splitters), settled).write.parquet(folder))
    found = spark.read.schema(settled).parquet(folder)

    opens = (found.where("n > 0").groupBy("row")
             .agg(F.collect_list(F.struct("start", "n")).alias("opens")))
    windows = (texts.join(opens, "row").select(doc, "row", "text", "opens")
               .mapInArrow(_open_windows(reader, width),
                           "print bigint, doc bigint, row bigint, start bigint, later boolean"))
    place = F.struct("doc", "row", "start")
    first = F.min(place).over(Window.partitionBy("print"))
    more = (windows.withColumn("first", first).where(F.col("later") | (place != F.col("first")))
            .select("row", F.col("start").cast("int").alias("start"),
                    (F.col("start") + width).cast("int").alias("end")))
    return (found.where("n = 0").select("row", "start", "end").unionByName(more)
            .groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("spans")))


def numbered(df: DataFrame, doc_id: str, text: str) -> DataFrame:
    """The texts as doc_id and text, with a number for each ``row`` in table order."""
    return df.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"),
                     place_in_table().alias("row"))


def removed_mask(n: int, spans: list[dict]) -> np.ndarray:
    """Which of ``n`` symbols any span covers."""
    edges = np.zeros(n + 1, np.int32)
    np.add.at(edges, [s["start"] for s in spans], 1)
    np.add.at(edges, [s["end"] for s in spans], -1)
    return np.cumsum(edges[:n]) > 0
