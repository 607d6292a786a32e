"""Rule-based text quality, with repetition found through a suffix array.

The words of many texts are sorted as suffixes at once.  Neighbours in that
order share the longest prefixes, so each suffix's longest repeat inside its own
text is the longer of two common prefixes.  The intervals of suffixes that share
a prefix are the maximal repeated substrings; their spans are united to give the
part of a text that is repeated.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tarmac.llm.packed import Chunk, Spans, annotate, chunks, mix

SYMBOLS = b"#*$%&|<>"


@dataclass(frozen=True)
class Rules:
    """Limits a text has to keep."""

    window: int = 8  # words a repeated substring has at least
    min_words: int = 20
    max_repeated_percent: int = 30  # of the words, covered by repeats
    max_longest_repeat: int = 100  # words in the longest repeated substring


def sorted_suffixes(symbols: np.ndarray, texts: np.ndarray
                    ) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """The suffix array of all texts, the length that neighbours in it have in common
    within one text, and ranks by the first 1, 2, 4, ... symbols of every position.

    ``symbols`` (at least one) are word fingerprints, ``texts`` the number of each one's
    text.  Only suffixes that still tie with another are ranked by more symbols, so the
    work follows the amount of repetition.
    """
    n = len(symbols)
    keys = mix(symbols ^ mix(texts.astype(np.uint64) + np.uint64(1)))
    _, rank, size = np.unique(keys, return_inverse=True, return_counts=True)
    open_ = np.flatnonzero(size[rank] > 1)
    # Ranks leave gaps: a group's rank is that of its first member.
    start = np.concatenate([[0], np.cumsum(size)[:-1]])
    rank = start[rank]
    levels, step = [rank], 1
    while len(open_):
        ahead = open_ + step
        second = np.where(ahead < n, rank[np.minimum(ahead, n - 1)] + 1, 0)
        order = np.lexsort((second, rank[open_]))
        at, first, second = open_[order], rank[open_][order], second[order]
        new_group = np.ones(len(at), bool)
        new_group[1:] = first[1:] != first[:-1]
        differs = new_group.copy()
        differs[1:] |= second[1:] != second[:-1]
        index = np.arange(len(at))
        rank = rank.copy()
        rank[at] = first + np.maximum.accumulate(np.where(differs, index, 0)) \
            - np.maximum.accumulate(np.where(new_group, index, 0))
        levels.append(rank)
        alone = differs & np.append(differs[1:], True)
        open_ = np.sort(at[~alone])
        step *= 2
    suffixes = np.empty(n, np.int64)
    suffixes[rank] = np.arange(n)
    i, j = suffixes[:-1].copy(), suffixes[1:].copy()
    common = np.zeros(n - 1, np.int64)
    for level in range(len(levels) - 1, -1, -1):
        ok = (i < n) & (j < n)
        equal = np.zeros(n - 1, bool)
        equal[ok] = levels[level][i[ok]] == levels[level][j[ok]]
        common[equal] += 1 << level
        i[equal] += 1 << level
        j[equal] += 1 << level
    return suffixes, common, levels


def longest_repeats(symbols: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """For each position, the length of the longest substring that starts there and
    also starts elsewhere in the same text (see :func:`sorted_suffixes`)."""
    out = np.zeros(len(symbols), np.int64)
    if not len(symbols):
        return out
    suffixes, common, _ = sorted_suffixes(symbols, texts)
    out[suffixes[1:]] = common
    out[suffixes[:-1]] = np.maximum(out[suffixes[:-1]], common)
    return out


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(values)])[bounds])


def _duplicate_lines(chunk: Chunk, word_starts: np.ndarray) -> np.ndarray:
    """Per text, the lines with a word that equal an earlier line of the text."""
    breaks = np.flatnonzero(chunk.data == 10)
    holder = np.searchsorted(chunk.bounds, breaks, side="right") - 1
    own = np.arange(chunk.n)
    # Every text starts one line and ends one; each break ends a line and starts one.
    text = np.concatenate([own, holder])
    starts = np.concatenate([chunk.bounds[:-1], breaks + 1])
    ends = np.concatenate([chunk.bounds[1:], breaks])
    starts, ends = starts[np.lexsort((starts, text))], ends[np.lexsort((ends, text))]
    text = np.sort(text)
    wordy = np.searchsorted(word_starts, ends) > np.searchsorted(word_starts, starts)
    starts, ends, text = starts[wordy], ends[wordy], text[wordy]
    key = mix(Spans(chunk.data).of(starts, ends) ^ mix(text.astype(np.uint64)))
    _, first = np.unique(key, return_index=True)
    later = np.ones(len(key), bool)
    later[first] = False
    return np.bincount(text[later], minlength=chunk.n)


def measure(chunk: Chunk, rules: Rules) -> dict[str, np.ndarray]:
    """The figures of every text of a chunk."""
    words, starts, ends = chunk.words()
    bounds = chunk.per_text(starts)
    texts = np.repeat(np.arange(chunk.n), np.diff(bounds))
    repeats = longest_repeats(words, texts)
    at = np.arange(len(words))
    reach = np.maximum.accumulate(np.where(repeats >= rules.window, at + repeats, 0)) \
        if len(words) else at
    d = chunk.data
    code_points = ((d & 0xC0) != 0x80) & (d != 32) & ((d < 9) | (d > 13))
    longest = np.zeros(chunk.n, np.int64)
    np.maximum.at(longest, texts, repeats)
    return {"n_words": np.diff(bounds), "word_chars": _sums(code_points, chunk.bounds),
            "n_symbols": _sums(np.isin(d, np.frombuffer(SYMBOLS, np.uint8)), chunk.bounds),
            "n_dup_lines": _duplicate_lines(chunk, starts),
            "n_repeat_words": _sums(reach > at, bounds), "longest_repeat": longest}


FIGURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
           "longest_repeat"]


def judge(df: DataFrame, text: str = "text", rules: Rules = Rules()) -> DataFrame:
    """``df`` with each text's figures, ``base_failed`` and ``kept``.

    ``n_repeat_words`` counts the words in repeated substrings of at least
    ``rules.window`` words.  A text fails the base rules if it is short or mostly
    repeats; it is kept if it passes them and its longest repeat is within bounds.
    A null or empty text has no words and fails.  Rows keep their order and
    repeats; input columns with the names of new ones give way to them.
    """
    fields = [T.StructField(x, T.LongType()) for x in FIGURES]
    fields += [T.StructField(x, T.BooleanType()) for x in ("base_failed", "kept")]

    def make():
        def work(col: pa.Array) -> list:
            parts = [measure(c, rules) for c in chunks(col)]
            f = {k: np.concatenate([p[k] for p in parts]) if parts else np.zeros(0, np.int64)
                 for k in FIGURES}
            failed = (f["n_words"] < rules.min_words) | (
                100 * f["n_repeat_words"] > rules.max_repeated_percent * f["n_words"])
            return [f[k] for k in FIGURES] + [
                failed, ~failed & (f["longest_repeat"] <= rules.max_longest_repeat)]
        return work

    return annotate(df, text, fields, make)
