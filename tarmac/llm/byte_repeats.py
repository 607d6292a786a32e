"""Removal of long byte strings that occur earlier in the corpus.

A sparse suffix array: suffixes start at the positions that windows pick by the
fingerprint of their first bytes.  They are sorted by their leading bytes, in
buckets between sampled splitters, and compared with their neighbours and across
the buckets' borders (see :mod:`tarmac.llm.repeats`).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tarmac.llm.packed import Chunk, Spans
from tarmac.llm.repeats import NONE, Symbols, later_occurrences, numbered, removed_mask

LEADING_BYTES = 24


def byte_suffixes(width: int):
    """Reader of texts as bytes; a suffix is known by its first bytes."""
    lead = min(LEADING_BYTES, width)

    def read(chunk: Chunk) -> Symbols:
        spans, data = Spans(chunk.data), chunk.data
        rank, key = np.full(spans.n, NONE), np.zeros(spans.n, np.uint64)
        prints = spans.windows(lead)
        m = len(prints)
        rank[:m] = prints & ~np.uint64(1)
        # Sorted by the first four bytes, then by the fingerprint of all leading ones.
        key[:m] = prints & np.uint64(0xFFFFFFFF)
        for i in range(min(4, lead)):
            key[:m] |= data[i:i + m].astype(np.uint64) << np.uint64(56 - 8 * i)
        return Symbols(spans, chunk.bounds, rank, key, 0, width - lead)
    return read


def remove_repeated_bytes(df: DataFrame, width: int = 100, doc_id: str = "doc_id",
                          text: str = "text") -> DataFrame:
    """Per row: doc_id, ``kept`` (the bytes left), n_bytes, n_removed, n_spans.

    A byte of the UTF-8 text goes if a string of ``width`` bytes that covers it also
    starts earlier: in a text with a smaller id, or further up in the same one.  Of
    rows with the same id the first in the table counts as the earlier; a null id is
    the smallest.  A null text is empty.  Other columns are ignored.
    """
    texts = numbered(df, doc_id, text)
    spans = later_occurrences(texts, byte_suffixes(width), width)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for value, found in zip(batch.column(1).cast(pa.binary()), batch.column(2)):
                data = value.as_py() or b""
                if not found.is_valid:
                    out.append((data, len(data), 0, 0))
                    continue
                gone = removed_mask(len(data), found.as_py())
                runs = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                out.append((np.frombuffer(data, np.uint8)[~gone].tobytes(), len(data),
                            int(gone.sum()), runs))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([x[0] for x in out], pa.binary()),
                 *(pa.array([x[i] for x in out], pa.int64()) for i in (1, 2, 3))],
                names=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    id_type = dict(df.dtypes)[doc_id]
    return (texts.join(spans, "row", "left")
            .select("doc_id", "text", "spans")
            .mapInArrow(cut, f"doc_id {id_type}, kept binary, n_bytes bigint, n_removed bigint, "
                             "n_spans bigint"))
