"""Removal of long word sequences that occur earlier in the corpus, by recompression.

Words are named by fingerprint.  In each round every symbol is put in a left or a
right class by its name; a left one followed by a right one becomes one new
symbol, named after both.  As names and classes depend on the symbols alone, equal
phrases get equal symbols in every task, apart from a few words at either end.
A symbol can't pair with its like, so runs of one symbol stay apart and shifted
copies of a run are still cut alike.

After three rounds a symbol covers up to eight words and its border depends on
four words to each side.  Borders therefore serve as the positions that equal
windows have in common; the phrase around one leads to its other occurrences (see
:mod:`tarmac.llm.repeats`).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tarmac.llm.packed import Chunk, Spans, mix
from tarmac.llm.repeats import NONE, Symbols, later_occurrences, numbered, removed_mask

ROUNDS = 3
REACH = 1 << (ROUNDS - 1)  # words to each side that a border depends on
LEAST_WIDTH = 2 * REACH + (1 << ROUNDS) - 1


def symbol_borders(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Positions at which a symbol starts after the rounds of pairing."""
    names, starts = words, np.arange(len(words))
    fixed = np.zeros(len(words) + 1, bool)
    fixed[bounds] = True  # texts never pair
    for step in range(ROUNDS):
        right = (mix(names + np.uint64(step + 1)) & np.uint64(1)).astype(bool)
        joins = ~right[:-1] & right[1:] & ~fixed[starts[1:]]
        left = np.flatnonzero(joins)
        names = names.copy()
        names[left] = mix(names[left] * np.uint64(0x9E3779B97F4A7C15) + names[left + 1])
        stays = np.ones(len(names), bool)
        stays[left + 1] = False
        names, starts = names[stays], starts[stays]
    return starts


def word_symbols(chunk: Chunk) -> Symbols:
    """Reader of texts as words; windows pick borders between symbols."""
    words, starts, _ = chunk.words()
    bounds = chunk.per_text(starts)
    spans = Spans(words)
    rank, key = np.full(spans.n, NONE), np.zeros(spans.n, np.uint64)
    around = spans.windows(2 * REACH)
    borders = symbol_borders(words, bounds) if len(words) else starts
    borders = borders[(borders >= REACH) & (borders + REACH <= spans.n)]
    key[borders] = around[borders - REACH]
    rank[borders] = mix(key[borders]) & ~np.uint64(1)
    return Symbols(spans, bounds, rank, key, REACH, 0)


def phrase_symbols(width: int):
    def read(chunk: Chunk) -> Symbols:
        s = word_symbols(chunk)
        s.high = width - REACH
        return s
    return read


def remove_repeated_phrases(df: DataFrame, width: int = 20, doc_id: str = "doc_id",
                            text: str = "text") -> DataFrame:
    """Per row: doc_id, ``kept`` (the words left, joined by one space), n_words, n_removed.

    A word goes if a window of ``width`` words (15 or more) that covers it also starts
    earlier: in a text with a smaller id, or further up in the same one.  Words are
    runs of bytes other than space and 0x09-0x0D.  Of rows with the same id the first
    in the table counts as the earlier; a null id is the smallest.  A null text has no
    words.  Other columns are ignored.
    """
    if width < LEAST_WIDTH:
        raise ValueError(f"windows need {LEAST_WIDTH} words or more")
    texts = numbered(df, doc_id, text)
    spans = later_occurrences(texts, phrase_symbols(width), width)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for value, found in zip(batch.column(1).cast(pa.binary()), batch.column(2)):
                words = (value.as_py() or b"").split()
                n = gone = len(words)
                if found.is_valid:
                    removed = removed_mask(n, found.as_py())
                    words = [words[i] for i in np.flatnonzero(~removed)]
                out.append((b" ".join(words).decode(), n, gone - len(words)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([x[0] for x in out], pa.string()),
                 *(pa.array([x[i] for x in out], pa.int64()) for i in (1, 2))],
                names=["doc_id", "kept", "n_words", "n_removed"])

    id_type = dict(df.dtypes)[doc_id]
    return (texts.join(spans, "row", "left")
            .select("doc_id", "text", "spans")
            .mapInArrow(cut, f"doc_id {id_type}, kept string, n_words bigint, n_removed bigint"))
