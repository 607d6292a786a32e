"""Lines that many documents share, found through levelled sorted runs of line hashes.

Every batch of documents leaves one run: a table with the lines' keys, in buckets sorted
by key.  A new batch merges with the runs bucket by bucket, which moves none of them over
the network, and adds only what they don't settle yet.  A few runs of one level are
compacted to one of the next, so that a batch never meets many.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.packed import Chunk, Spans, chunks, mix
from tarmac.session import work_dir

KEY = ["h1", "h2"]
# A second reading of the bytes, so that a key has 128 independent bits.
OTHER_BYTES = mix(np.arange(1, 257, dtype=np.uint64))


class Lines:
    """The lines of a chunk's texts: text number, start and end byte (without the ``\\n``)
    and two hashes of the stripped text with A-Z in lower case."""

    def __init__(self, chunk: Chunk):
        d = chunk.data
        breaks = np.flatnonzero(d == 10)
        self.per_text = 1 + np.diff(np.searchsorted(breaks, chunk.bounds))
        self.last = np.cumsum(self.per_text) - 1
        first = self.last - self.per_text + 1
        n = int(self.per_text.sum())
        self.text = np.repeat(np.arange(chunk.n), self.per_text)
        inner = np.ones(n, bool)
        inner[first] = False
        self.starts, self.ends = np.empty(n, np.int64), np.empty(n, np.int64)
        self.starts[first], self.starts[inner] = chunk.bounds[:-1], breaks + 1
        self.ends[self.last], self.ends[np.append(inner[1:], False)] = chunk.bounds[1:], breaks
        solid = np.flatnonzero((d != 32) & ((d < 9) | (d > 13)))
        a, b = np.searchsorted(solid, self.starts), np.searchsorted(solid, self.ends)
        solid = np.append(solid, 0)
        start = np.where(a < b, solid[a], 0)
        end = np.where(a < b, solid[b - 1] + 1, 0)
        points = np.concatenate([[0], np.cumsum((d & 0xC0) != 0x80)])
        self.length = points[end] - points[start]
        lower = np.where((d >= 65) & (d <= 90), d | 32, d)
        self.h1 = Spans(lower).of(start, end)
        self.h2 = Spans(OTHER_BYTES[lower]).of(start, end)


def line_keys(df: DataFrame, doc_id: str, text: str, least_chars: int) -> DataFrame:
    """``doc_id, h1, h2``: every different line key of a document with at least
    ``least_chars`` characters."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(1)):
                lines = Lines(chunk)
                long = np.flatnonzero(lines.length >= least_chars)
                _, once = np.unique(mix(lines.h1[long] ^ mix(lines.text[long].astype(np.uint64))),
                                    return_index=True)
                at = long[once]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(chunk.first + lines.text[at])),
                     *(pa.array(h[at].view(np.int64)) for h in (lines.h1, lines.h2))],
                    names=["doc_id", *KEY])
    id_type = dict(df.dtypes)[doc_id]
    return df.select(doc_id, text).mapInArrow(read, f"doc_id {id_type}, h1 bigint, h2 bigint")


class LineRuns:
    """The runs of all batches so far, as tables ``<name>_<first batch>_<last batch>``.

    A row of a run is a line key with the number of documents that hold it and the
    greatest id among them.  The tables lie in ``folder``; a new object finds those that the
    catalog has under ``name``.  A compacted run covers the batches of those it was made from; these stay
    in place but are no longer read.
    """

    def __init__(self, spark: SparkSession, name: str, folder: str, settled: int = 3,
                 fanout: int = 4):
        self.spark, self.name, self.folder = spark, name, folder
        self.settled, self.fanout = settled, fanout
        found = [re.fullmatch(rf"{name}_(\d+)_(\d+)", t.name) for t in spark.catalog.listTables()]
        spans = [(int(m[1]), int(m[2])) for m in found if m]
        self.runs = sorted((a, b) for a, b in spans if not any(
            (c, d) != (a, b) and c <= a and b <= d for c, d in spans))

    def _read(self, run: tuple[int, int]) -> DataFrame:
        return self.spark.table(f"{self.name}_{run[0]}_{run[1]}")

    def _write(self, rows: DataFrame, run: tuple[int, int]) -> None:
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        table = f"{self.name}_{run[0]}_{run[1]}"
        (rows.write.bucketBy(buckets, *KEY).sortBy(*KEY)
         .option("path", f"{self.folder}/{table}").saveAsTable(table))

    def _merged(self, runs: list[tuple[int, int]]) -> DataFrame:
        # Read as plain files: Spark 4.1 takes a union of bucketed tables for bucketed too, but
        # deals its rows otherwise, so that a grouping of it would come apart.
        files = self.spark.read.schema(self._read(runs[0]).schema).parquet(
            *(f"{self.folder}/{self.name}_{a}_{b}" for a, b in runs))
        return files.groupBy(*KEY).agg(F.sum("documents").alias("documents"),
                                      F.max("newest").alias("newest"))

    def add(self, keys: DataFrame) -> None:
        """Add a batch of :func:`line_keys`; its documents must not be in an earlier one."""
        own = keys.groupBy(*KEY).agg(F.count("*").alias("documents"),
                                     F.max("doc_id").alias("newest"))
        for run in self.runs:
            # Enough documents hold these lines, and the newest is known: nothing to add.
            known = self._read(run).where(F.col("documents") >= self.settled).select(
                *KEY, F.col("newest").alias("known"))
            own = own.join(known, [own.h1 == known.h1, own.h2 == known.h2,
                                   own.newest <= known.known], "left_anti")
        batch = self.runs[-1][1] + 1 if self.runs else 0
        self._write(own, (batch, batch))
        self.runs.append((batch, batch))
        self._compact()

    def _compact(self) -> None:
        size = lambda run: run[1] - run[0]
        while len(self.runs) >= self.fanout:
            last = self.runs[-self.fanout:]
            if size(last[0]) != size(last[-1]):
                return
            whole = (last[0][0], last[-1][1])
            self._write(self._merged(last), whole)
            self.runs[-self.fanout:] = [whole]

    def shared(self) -> DataFrame:
        """``h1, h2, newest`` of the lines that enough documents hold."""
        return self._merged(self.runs).where(F.col("documents") >= self.settled).drop("documents")


def _cut(chunk: Chunk, dropped: pa.Array) -> list[pa.Array]:
    """The texts without their dropped lines, their numbers of lines and of dropped ones."""
    lines = Lines(chunk)
    sizes = np.asarray(dropped.value_lengths().fill_null(0))
    owner = np.repeat(np.arange(chunk.n), sizes).astype(np.uint64)
    drops = np.asarray(dropped.flatten()).view(np.uint64)
    gone = np.isin(mix(lines.h1 ^ mix(lines.text.astype(np.uint64))), mix(drops ^ mix(owner)))
    # A line goes with the break behind it; the last one left loses its break as well.
    edge = np.zeros(len(chunk.data) + 2, np.int64)
    is_last = np.zeros(len(gone), bool)
    is_last[lines.last] = True
    np.add.at(edge, lines.starts[gone], 1)
    np.add.at(edge, lines.ends[gone] + ~is_last[gone], -1)
    left = np.full(chunk.n, -1)
    np.maximum.at(left, lines.text[~gone], np.flatnonzero(~gone))
    left = left[(left >= 0) & (left != lines.last)]
    edge[lines.ends[left]] += 1
    edge[lines.ends[left] + 1] -= 1
    keep = np.cumsum(edge[:len(chunk.data)]) == 0
    ends = np.concatenate([[0], np.cumsum(keep)])[chunk.bounds]
    texts = pa.LargeStringArray.from_buffers(
        chunk.n, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(chunk.data[keep]))
    return [texts.cast(pa.string()), pa.array(lines.per_text),
            pa.array(np.bincount(lines.text[gone], minlength=chunk.n))]


def without_shared_lines(df: DataFrame, least_chars: int = 20, least_documents: int = 3,
                         batches: int = 4, doc_id: str = "doc_id", text: str = "text",
                         fanout: int = 4) -> DataFrame:
    """Per row: doc_id, ``kept`` (the text without shared lines), n_lines, n_dropped.

    Lines are equal if they are so without white space (0x20, 0x09-0x0D) at the ends and
    with A-Z in lower case.  One of at least ``least_chars`` characters that at least
    ``least_documents`` documents hold stays only in the one with the greatest id; all
    its lines there stay.  Rows with the same id count as documents of their own, and a
    null id as the smallest.  A null or empty text has one empty line.  Other columns are
    ignored.
    """
    spark = df.sparkSession
    folder = work_dir(spark, "line-runs")
    (line_keys(df, doc_id, text, least_chars)
     .withColumn("batch", F.pmod(F.xxhash64("doc_id"), F.lit(batches)))
     .write.partitionBy("batch").parquet(f"{folder}/keys"))
    id_type = dict(df.dtypes)[doc_id]
    keys = (spark.read.schema(f"doc_id {id_type}, h1 bigint, h2 bigint, batch int")
            .parquet(f"{folder}/keys"))
    runs = LineRuns(spark, f"lines_{uuid.uuid4().hex[:12]}", folder, least_documents, fanout)
    for batch in range(batches):
        runs.add(keys.where(F.col("batch") == batch))
    # From a table, so that the join has a shuffle of its own and Spark can split a
    # frequent line's rows.
    runs.shared().write.parquet(f"{folder}/shared")
    shared = (spark.read.schema(f"h1 bigint, h2 bigint, newest {id_type}")
              .parquet(f"{folder}/shared"))
    dropped = (keys.join(shared, KEY)
               .where(~F.col("doc_id").eqNullSafe(F.col("newest")))
               .groupBy(F.col("doc_id").alias("of")).agg(F.collect_set("h1").alias("dropped")))

    def cut(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            for chunk in chunks(batch.column(1)):
                rows = slice(chunk.first, chunk.first + chunk.n)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[rows], *_cut(chunk, batch.column(2)[rows])],
                    names=["doc_id", "kept", "n_lines", "n_dropped"])

    docs = df.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return (docs.join(dropped, F.col("doc_id").eqNullSafe(F.col("of")), "left")
            .select("doc_id", "text", "dropped")
            .mapInArrow(cut, f"doc_id {id_type}, kept string, n_lines bigint, n_dropped bigint"))
