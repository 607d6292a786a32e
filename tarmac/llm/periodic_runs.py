"""Passages that repeat themselves back to back, such as looping generated text.

A run is a longest stretch of words in which words a fixed number apart, its period, are
equal.  All runs of a text follow from its suffix array.  Where a run of period p ends,
two neighbouring copies of p words lie next to each other and go on differently; so both
belong to one interval of suffixes that share exactly their first p words, in different
parts of it.  For each interval only the suffixes outside its largest part are looked at,
and the inverse array tells whether the position p further or p back is in the interval
too.  From each such square the run reaches back as long as the words p apart agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tarmac.llm.packed import Chunk, chunks
from tarmac.llm.quality_rules import sorted_suffixes

RUN_TYPE = pa.struct([(x, pa.int64()) for x in ("start", "length", "period")])


def _reach(common: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first and last border around each border ``at`` up to which no border has less
    in common."""
    least = [common]
    while 2 << len(least) - 1 <= len(common):
        half = 1 << len(least) - 1
        least.append(np.minimum(least[-1][:-half], least[-1][half:]))
    first, last, depth = at.copy(), at.copy(), common[at]
    for level in range(len(least) - 1, -1, -1):
        step, most = 1 << level, len(least[level]) - 1
        ok = (first >= step) & (least[level][np.maximum(first - step, 0)] >= depth)
        first[ok] -= step
        ok = (last + 1 <= most) & (least[level][np.minimum(last + 1, most)] >= depth)
        last[ok] += step
    return first, last


def squares(order: np.ndarray, common: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and period of places where a string lies next to a copy of itself, all those
    at which a run ends among them.

    ``order`` holds suffixes of ``n`` symbols in sorted order, ``common`` what neighbours
    have in common.
    """
    borders = np.flatnonzero(common > 0)
    if not len(borders):
        return borders, borders
    first, last = _reach(common, borders)
    by = np.lexsort((borders, last, first))
    borders, first, last = borders[by], first[by], last[by]
    opens = np.append(True, (first[1:] != first[:-1]) | (last[1:] != last[:-1]))
    # An interval's parts: one up to its first border, and one behind each border.
    interval = np.cumsum(opens) - 1
    head = np.flatnonzero(opens)
    slots = np.arange(len(borders)) + interval + 1
    starts = np.empty(len(borders) + len(head), np.int64)
    starts[slots], starts[slots[head] - 1] = borders + 1, first[head]
    owner = np.empty(len(starts), np.int64)
    owner[slots], owner[slots[head] - 1] = interval, interval[head]
    is_last = np.append(owner[1:] != owner[:-1], True)
    sizes = np.where(is_last, last[head][owner] + 2, np.append(starts[1:], 0)) - starts
    largest = np.lexsort((sizes, owner))[is_last]
    sizes[largest] = 0
    total = int(sizes.sum())
    place = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(total)
    owner = np.repeat(owner, sizes)
    low, high, depth = first[head][owner], last[head][owner] + 1, common[borders[head]][owner]
    inverse = np.full(n, -1)
    inverse[order] = np.arange(len(order))
    i = order[place]
    found = []
    for other, start in ((i + depth, i), (i - depth, i - depth)):
        rank = np.where((other >= 0) & (other < n), inverse[np.clip(other, 0, n - 1)], -1)
        ok = (rank >= low) & (rank <= high)
        found.append((start[ok], depth[ok]))
    return tuple(map(np.concatenate, zip(*found)))


def find_runs(symbols: np.ndarray, texts: np.ndarray, least_length: int, least_periods: int
              ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and smallest period of every run of at least ``least_length`` symbols and
    ``least_periods`` (2 or more) periods, by start, then end."""
    none = np.zeros(0, np.int64)
    n = len(symbols)
    if n < 2:
        return none, none, none
    order, common, levels = sorted_suffixes(symbols, texts)
    # A run repeats all of itself but one period; texts without such a repeat have none.
    repeated = common >= least_length - least_length // least_periods
    suspect = np.zeros(texts[-1] + 1, bool)
    suspect[texts[order[:-1][repeated]]] = True
    kept = np.flatnonzero(suspect[texts[order]])
    if not len(kept):
        return none, none, none
    # All suffixes with the same first symbol in the same text stay or go together.
    common = np.where(np.diff(kept) == 1, common[kept[:-1]], 0)
    start, period = squares(order[kept], common, n)
    end = start + 2 * period
    same = levels[0]
    stops = (end >= n) | (same[np.minimum(end, n - 1)] != same[np.minimum(end, n - 1) - period])
    start, period, end = start[stops], period[stops], end[stops]
    for level in range(len(levels) - 1, -1, -1):
        back = start - (1 << level)
        ok = (back >= 0) & (levels[level][np.maximum(back, 0)]
                            == levels[level][np.maximum(back, 0) + period])
        start[ok] = back[ok]
    length = end - start
    long = (length >= least_length) & (length >= least_periods * period)
    start, end, period = start[long], end[long], period[long]
    by = np.lexsort((period, end, start))
    start, end, period = start[by], end[by], period[by]
    # The same stretch also has the multiples of its period.
    once = np.append(True, (start[1:] != start[:-1]) | (end[1:] != end[:-1]))[:len(start)]
    return start[once], end[once], period[once]


def _collapse(chunk: Chunk, least_length: int, least_periods: int) -> list[pa.Array]:
    """Per text: number of words, runs, and the words left, joined by one space."""
    words, starts, ends = chunk.words()
    bounds = chunk.per_text(starts)
    texts = np.repeat(np.arange(chunk.n), np.diff(bounds))
    first, last, period = find_runs(words, texts, least_length, least_periods)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, first + period, 1)
    np.add.at(change, last, -1)
    left = np.flatnonzero(np.cumsum(change[:-1]) == 0)
    # The byte behind a word that another one follows becomes the space between them.
    follows = np.append(texts[left][1:] == texts[left][:-1], False)[:len(left)]
    data = chunk.data.copy()
    data[ends[left][follows]] = 32
    edge = np.zeros(len(data) + 2, np.int64)
    edge[starts[left]] += 1
    np.add.at(edge, ends[left] + follows, -1)
    keep = np.cumsum(edge[:len(data)]) > 0
    offsets = np.concatenate([[0], np.cumsum(keep)])[chunk.bounds].astype(np.int64)
    kept = pa.LargeStringArray.from_buffers(chunk.n, pa.py_buffer(offsets),
                                            pa.py_buffer(data[keep])).cast(pa.string())
    of = texts[first]
    order = np.lexsort((period, first, of))
    runs = pa.StructArray.from_arrays(
        [pa.array(x[order]) for x in (first - bounds[of], last - first, period)],
        fields=list(RUN_TYPE))
    per_text = np.concatenate([[0], np.cumsum(np.bincount(of, minlength=chunk.n))])
    return [pa.array(np.diff(bounds)),
            pa.ListArray.from_arrays(pa.array(per_text, pa.int32()), runs), kept]


def collapse_runs(df: DataFrame, least_length: int = 24, least_periods: int = 3,
                  doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: doc_id, n_words, ``runs`` and ``kept``, the text with one period of each.

    Words are stretches of bytes other than space and 0x09-0x0D.  ``runs`` lists start
    (a word number from 0), length and smallest period of every run with at least
    ``least_length`` words and ``least_periods`` periods, by start, then period.  A word
    that a run contains after its first period is dropped; the others are joined by one
    space.  A null or empty text has no words and no runs.  Rows stay as many as they
    are; other columns are ignored.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(1)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[chunk.first:chunk.first + chunk.n],
                     *_collapse(chunk, least_length, least_periods)],
                    names=["doc_id", "n_words", "runs", "kept"])
    return df.select(doc_id, text).mapInArrow(
        work, f"doc_id {dict(df.dtypes)[doc_id]}, n_words bigint, "
              "runs array<struct<start: bigint, length: bigint, period: bigint>>, kept string")
