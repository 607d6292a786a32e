"""Texts of an Arrow batch as packed bytes, with vectorised fingerprints of any span.

Operators that look at every byte or word of a corpus work on chunks of whole
texts laid end to end.  A span's fingerprint is a polynomial in its bytes (or
word fingerprints), taken from a running sum, so it costs the same for any
length and equal spans have equal fingerprints in every task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CHUNK_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15
_powers = np.ones((2, 1), np.uint64)


def powers(n: int) -> np.ndarray:
    """The first ``n + 1`` powers of the polynomial's base and those of its inverse,
    modulo 2**64."""
    global _powers
    if _powers.shape[1] <= n:
        steps = np.ones((2, max(n, CHUNK_BYTES) + 1), np.uint64)
        steps[0, 1:], steps[1, 1:] = _BASE, pow(_BASE, -1, 1 << 64)
        _powers = np.multiply.accumulate(steps, axis=1)
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class Spans:
    """Fingerprints of spans of a sequence of unsigned numbers."""

    def __init__(self, values: np.ndarray):
        self.n = len(values)
        up, self._down = powers(self.n)
        self._sums = np.zeros(self.n + 1, np.uint64)
        np.cumsum((values.astype(np.uint64) + np.uint64(1)) * up[:self.n], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One 64-bit fingerprint for each span ``[start, end)``."""
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts]
                   + (ends - starts).astype(np.uint64))

    def windows(self, width: int) -> np.ndarray:
        """Fingerprints of all spans of ``width`` items, by start."""
        m = self.n - width + 1
        if m <= 0:
            return np.zeros(0, np.uint64)
        return mix((self._sums[width:] - self._sums[:m]) * self._down[:m]
                   + np.uint64(width))


class Chunk:
    """Whole texts laid end to end: ``data`` holds the bytes of rows
    ``first .. first + n - 1``; text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, first: int):
        self.data, self.bounds, self.first, self.n = data, bounds, first, len(bounds) - 1

    def words(self, lower: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Fingerprint, start byte and end byte of every word (a run of bytes other
        than space and 0x09-0x0D); ``lower`` folds A-Z first."""
        d = self.data
        if lower:
            d = np.where((d >= 65) & (d <= 90), d | 32, d)
        inside = np.zeros(len(d) + 1, bool)
        inside[:-1] = (d != 32) & ((d < 9) | (d > 13))
        before = np.zeros(len(d) + 1, bool)
        before[1:] = inside[:-1]
        edge = np.zeros(len(d) + 1, bool)
        edge[self.bounds] = True
        starts = np.flatnonzero(inside & (~before | edge))
        ends = np.flatnonzero(before & (~inside | edge))
        return Spans(d).of(starts, ends), starts, ends

    def per_text(self, positions: np.ndarray) -> np.ndarray:
        """Bounds of each text's run in a sorted array of byte positions."""
        return np.searchsorted(positions, self.bounds)


def chunks(texts: pa.Array | pa.ChunkedArray, size: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Cut a string column into chunks of whole texts of about ``size`` bytes.

    A null counts as an empty text.  One longer text makes a chunk of its own.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if len(texts) == 0:
        return
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(at, at[i] + size, side="right")) - 1)
        yield Chunk(raw[at[i]:at[j]], at[i:j + 1] - at[i], i)
        i = j


def place_in_table() -> Column:
    """A number for each row that grows in table order.

    Operators that read their input more than once join on it.  The input therefore has
    to be a stored table, or filters and columns of one, so that every reading deals
    the rows alike; write the result of a join or repartition to a table first.

    How Spark splits files follows the number of cores that the cluster has at the time,
    unless ``spark.sql.files.minPartitionNum`` is set.  So that rows keep their numbers when
    executors come or go, the session's option is set to the present number if it is unset.
    """
    spark = SparkSession.active()
    if not spark.conf.get("spark.sql.files.minPartitionNum", None):
        spark.conf.set("spark.sql.files.minPartitionNum", spark.sparkContext.defaultParallelism)
    return F.monotonically_increasing_id()


def annotate(df: DataFrame, column: str, fields: list[T.StructField],
             make: Callable[[], Callable[[pa.Array], list]]) -> DataFrame:
    """``df`` with ``fields`` computed from ``column``, a batch at a time.

    ``make`` runs once per task and returns the function from a batch's column
    to one array per field.  An input column with the name of a new field gives
    way to it.
    """
    names = {f.name.lower() for f in fields}
    kept = [f for f in df.schema.fields if f.name.lower() not in names]
    schema = T.StructType(kept + fields)
    n = len(kept)
    # The column crosses to Python once, unless the result leaves it out.
    at = next((i for i, f in enumerate(kept) if f.name.lower() == column.lower()), n)
    extra = [df[f"`{column}`"].alias("__in")] if at == n else []
    source = df.select(*[df[f"`{f.name}`"] for f in kept], *extra)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            new = work(batch.column(at))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:n], *(pa.array(x) if isinstance(x, np.ndarray) else x
                                        for x in new)], names=schema.names)

    return source.mapInArrow(run, schema)
