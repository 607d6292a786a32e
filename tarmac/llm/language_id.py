"""Language of a text from its words, backing off to ever shorter character n-grams.

A known word adds its log frequency in each language.  An unseen word is cut
into character n-grams, the longest first: the first length of which the model
knows any gram decides.  The language with the highest sum wins.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.llm.packed import annotate

UNDETERMINED = "und"
LONGEST_GRAM = 5
CACHED_WORDS = 100_000

_WORD = re.compile(r"[^\W\d_]+")


def words_of(text: str) -> list[str]:
    """Lower-cased runs of letters."""
    return _WORD.findall(text.lower())


def grams_of(word: str, n: int) -> list[str]:
    """Character n-grams of a word with its borders marked."""
    w = f"<{word}>"
    return [w[i:i + n] for i in range(len(w) - n + 1)]


@dataclass
class Frequencies:
    """Log frequencies of strings: ``table`` has a column for each language."""

    rows: dict[str, int]
    table: np.ndarray


@dataclass
class LanguageModel:
    """Log frequencies by language: of words, and of n-grams of each length."""

    languages: list[str]
    words: Frequencies
    grams: Frequencies

    @cached_property
    def evidence(self) -> Evidence:
        """One for all tasks of a worker process, which keeps the model between them."""
        return Evidence(self)

    def known_grams(self, word: str) -> list[int]:
        """Rows of a word's n-grams of the longest length that has a known one."""
        rows = self.grams.rows
        for n in range(min(LONGEST_GRAM, len(word) + 2), 0, -1):
            if found := [rows[g] for g in grams_of(word, n) if g in rows]:
                return found
        return []


def _log_frequencies(counts: pa.Table, languages: list[str], by_length: bool) -> Frequencies:
    """From columns ``w`` and ``by``, a list of languages with their counts.  With
    ``by_length`` strings are set against those of their own length only."""
    keys, by = counts.column("w").to_pylist(), counts.column("by").combine_chunks()
    pairs, row = by.flatten(), np.repeat(np.arange(len(by)), np.diff(np.asarray(by.offsets)))
    names = pairs.field("l")
    table = np.full((len(keys), len(languages)), 0.5)
    table[row, np.asarray(pc.index_in(names, pa.array(languages, names.type)))] += np.asarray(
        pairs.field("n"))
    lengths = np.array([len(k) * by_length for k in keys], int)
    for length in np.unique(lengths):
        own = lengths == length
        table[own] = np.log(table[own] / table[own].sum(axis=0))
    return Frequencies({k: i for i, k in enumerate(keys)}, table.astype(np.float32))


def train(labelled: DataFrame, text: str = "text", lang: str = "lang",
          sample_rows: int = 20_000, max_entries: int = 150_000) -> LanguageModel:
    """Fit a model on rows with a text and a language.

    The fit uses a sample of about ``sample_rows`` labelled rows, picked by a hash of the
    text, and keeps the ``max_entries`` most frequent words and as many n-grams.
    Both bound the model, which goes to every task.  Without labelled rows the
    model has no language.
    """
    rows = labelled.select(F.col(text).alias("t"), F.col(lang).alias("l")).where(
        F.col("t").isNotNull() & F.col("l").isNotNull())
    n = rows.count()
    if n > sample_rows:
        share = int(sample_rows / n * (1 << 30))
        rows = rows.where(F.pmod(F.xxhash64("t"), F.lit(1 << 30)) < share)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[tuple[str, str]] = Counter()
        for batch in batches:
            for t, language in zip(batch.column(0), batch.column(1)):
                language = language.as_py()
                counts.update((language, w) for w in words_of(t.as_py()))
        keys = list(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array([k[0] for k in keys], pa.string()), pa.array([k[1] for k in keys], pa.string()),
             pa.array(list(counts.values()), pa.int64())], names=["l", "w", "n"])

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[tuple[str, str]] = Counter()
        for batch in batches:
            for language, w, c in zip(*(batch.column(i).to_pylist() for i in range(3))):
                for size in range(1, LONGEST_GRAM + 1):
                    for g in grams_of(w, size):
                        counts[language, g] += c
        keys = list(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array([k[0] for k in keys], pa.string()), pa.array([k[1] for k in keys], pa.string()),
             pa.array(list(counts.values()), pa.int64())], names=["l", "w", "n"])

    schema = "l string, w string, n bigint"
    by_word = rows.mapInArrow(count, schema).groupBy("l", "w").agg(F.sum("n").alias("n")).persist()
    try:
        languages = sorted(r.l for r in by_word.select("l").distinct().collect())

        def top(df: DataFrame) -> pa.Table:
            return (df.groupBy("w").agg(F.sum("n").alias("all"),
                                        F.collect_list(F.struct("l", "n")).alias("by"))
                    .orderBy(F.desc("all"), "w").limit(max_entries).select("w", "by").toArrow())

        words = _log_frequencies(top(by_word), languages, by_length=False)
        by_gram = by_word.mapInArrow(grams, schema).groupBy("l", "w").agg(F.sum("n").alias("n"))
        return LanguageModel(languages, words,
                             _log_frequencies(top(by_gram), languages, by_length=True))
    finally:
        by_word.unpersist()


class Evidence:
    """What words say about the language.  Unseen words get a row below the known ones as
    they turn up, and all give way when the table is full."""

    def __init__(self, model: LanguageModel):
        self.model = model
        width = len(model.languages)
        self.table = np.concatenate([model.words.table,
                                     np.zeros((CACHED_WORDS, width), np.float32)])
        # The last row is for words of which nothing is known.
        self.grams = np.concatenate([model.grams.table, np.zeros((1, width), np.float32)])
        self.rows = dict(model.words.rows)

    def _add(self, words: list[str]) -> None:
        grams, starts = [], []
        for word in words:
            starts.append(len(grams))
            grams += self.model.known_grams(word) or [len(self.grams) - 1]
        counts = np.diff(starts, append=len(grams))
        first = len(self.rows)
        self.table[first:first + len(words)] = (
            np.add.reduceat(self.grams[grams], starts, axis=0) / counts[:, None])
        self.rows.update(zip(words, range(first, first + len(words))))

    def total(self, words: list[str]) -> np.ndarray:
        """Sum over all words, for each language."""
        total = np.zeros(len(self.model.languages))
        for i in range(0, len(words), CACHED_WORDS):
            part = words[i:i + CACHED_WORDS]
            rows = list(map(self.rows.get, part))
            if None in rows:
                new = {w for w, row in zip(part, rows) if row is None}
                if len(self.rows) + len(new) > len(self.table):
                    self.rows = dict(self.model.words.rows)
                    new = set(part) - self.rows.keys()
                self._add(list(new))
                rows = list(map(self.rows.get, part))
            total += self.table[rows].sum(axis=0, dtype=np.float64)
        return total


def predict(text: str | None, evidence: Evidence) -> tuple[str, float | None]:
    """The most likely language and its share of the total likelihood."""
    languages, words = evidence.model.languages, words_of(text or "")
    if not any(any(map(str.isalpha, w)) for w in words):
        return UNDETERMINED, 0.0
    if not languages:
        return UNDETERMINED, None
    total = evidence.total(words)
    best = int(total.argmax())
    return languages[best], float(1 / sum(math.exp(max(x - total[best], -700)) for x in total))


def identify(df: DataFrame, model: LanguageModel, text: str = "text",
             language: str = "lang_pred", score: str = "score") -> DataFrame:
    """``df`` with the predicted language and a score from 0 to 1 for each text.

    Only the text is looked at.  A null text or one without a letter gets ``und``
    and 0; any other gets ``und`` and a null score if the model has no language.  Ties
    go to the language first in the alphabet.  Input columns with the names of the new
    ones give way to them.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    def make():
        evidence = shared.value.evidence

        def work(col):
            found = [predict(x.as_py(), evidence) for x in col]
            return [pa.array([x[i] for x in found], kind)
                    for i, kind in enumerate((pa.string(), pa.float64()))]
        return work

    return annotate(df, text, [T.StructField(language, T.StringType()),
                               T.StructField(score, T.DoubleType())], make)


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of the documents, kept from training to measure accuracy."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))
