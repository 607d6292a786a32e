"""WARC archives of web pages with a two-level index of captures.

Pages are written as gzip members, one per record, into one archive per task.
The captures' keys, URLs with the host reversed, are sorted over the cluster into
compressed blocks; a sparse directory holds the first key and place of each
block.  A lookup searches the directory, opens one block and reads the record by
its byte range.

Files are written under names that no other attempt uses, and only those listed
in a committed table count, so a task that is run again leaves no half record.
"""

from __future__ import annotations

import bisect
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.packed import place_in_table

MIN_REVISIT_BYTES = 1000
BLOCK_KEYS = 2000
READ_AHEAD_BYTES = 1 << 22
DIRECTORY_SLICE = 500_000

_CAPTURES = "key string, page_id bigint, file string, at bigint, size bigint"
_BLOCKS = "first_key string, last_key string, file string, at bigint, size bigint"
_RECORDS = ("page_id bigint, url string, record_type string, refers_to bigint, "
            "payload binary, payload_bytes bigint, payload_digest string")


def url_key(url: Column) -> Column:
    """Sortable key of a URL: host labels from the right, then the rest, in lower case."""
    u = F.lower(F.coalesce(url, F.lit("")))
    host = F.regexp_extract(u, r"^(?:[a-z][a-z0-9+.-]*:)?//([^/?#:]*)", 1)
    rest = F.regexp_extract(u, r"^(?:[a-z][a-z0-9+.-]*:)?//[^/?#:]*(.*)$", 1)
    return F.when(host != "", F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","),
                                       F.lit(")"), rest)).otherwise(u)


def _open(path: str) -> tuple[pafs.FileSystem, str]:
    if path.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + path[5:].lstrip("/")
    return pafs.FileSystem.from_uri(path) if "://" in path else (pafs.LocalFileSystem(), path)


def _record(page_id, url, payload: bytes, digest: str, refers_to, revisit: bool,
            date: str) -> bytes:
    """One record as a gzip member of its own."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n" \
            f"Content-Length: {len(payload)}\r\n\r\n".encode()
    if not revisit:
        block += payload
    target = "".join(c if " " < c != "\x7f" else f"%{ord(c):02X}" for c in url or "")
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
            f"WARC-Date: {date}", f"WARC-Target-URI: {target}",
            "Content-Type: application/http;msgtype=response",
            f"WARC-Payload-Digest: sha1:{digest}", f"Content-Length: {len(block)}"]
    if revisit:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <urn:page:{'' if refers_to is None else refers_to}>"]
    data = "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"
    pack = zlib.compressobj(3, zlib.DEFLATED, 31)
    return pack.compress(data) + pack.flush()


def parse_record(member: bytes) -> dict:
    """Fields and payload of one gzip member.  A revisit has no payload of its own,
    but tells its size and digest."""
    data = zlib.decompress(member, 31)
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page = lambda x: int(x[10:-1]) if x and x[10:-1] else None
    revisit = fields["WARC-Type"] == "revisit"
    return {"page_id": page(fields["WARC-Record-ID"]), "url": fields.get("WARC-Target-URI", ""),
            "record_type": fields["WARC-Type"], "refers_to": page(fields.get("WARC-Refers-To")),
            "payload": None if revisit else payload,
            "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]),
            "payload_digest": (fields["WARC-Payload-Digest"][5:] if revisit
                               else hashlib.sha1(payload).hexdigest())}


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (page_id, url, html) below ``folder``; returns the block directory.

    A null html is an empty payload, a null URL an empty one.  Of equal payloads of
    at least 1000 bytes the one with the largest page_id is stored, and the others
    refer to it; of rows that also share the page_id, the last read is stored.
    Other columns are ignored.  An empty table makes an empty directory.
    """
    spark = pages.sparkSession
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"),
                        place_in_table().alias("row"))
    digests = rows.select("page_id", "row", F.sha1("html").alias("digest"),
                          F.octet_length("html").alias("n")).where(F.col("n") >= MIN_REVISIT_BYTES)
    stored = (digests.groupBy("digest").agg(F.count("*").alias("copies"),
                                            F.max(F.struct("page_id", "row")).alias("stored"))
              .where("copies > 1"))
    revisits = (digests.join(stored, "digest").where(F.col("row") != F.col("stored.row"))
                .select("row", F.col("stored.page_id").alias("refers_to"),
                        F.lit(True).alias("revisit")))
    marked = rows.join(revisits, "row", "left").select(
        "page_id", "url", "html", "refers_to", "revisit", url_key(F.col("url")).alias("key"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = _open(folder)
        name, at, out = f"pages-{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            places = []
            for page_id, url, html, refers_to, revisit in zip(*batch.columns[:5]):
                if out is None:
                    fs.create_dir(root, recursive=True)
                    out = fs.open_output_stream(f"{root}/{name}", compression=None)
                payload = html.as_py().encode()
                data = _record(page_id.as_py(), url.as_py(), payload,
                               hashlib.sha1(payload).hexdigest(), refers_to.as_py(),
                               bool(revisit.as_py()), date)
                out.write(data)
                places.append((at, len(data)))
                at += len(data)
            yield pa.RecordBatch.from_arrays(
                [batch.column(5), batch.column(0), pa.array([name] * len(places), pa.string()),
                 pa.array([p[0] for p in places], pa.int64()),
                 pa.array([p[1] for p in places], pa.int64())],
                names=["key", "page_id", "file", "at", "size"])
        if out is not None:
            out.close()

    marked.mapInArrow(write, _CAPTURES).write.parquet(f"{folder}/captures")
    captures = spark.read.schema(_CAPTURES).parquet(f"{folder}/captures")

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = _open(folder)
        name, at, waiting, blocks = f"index-{uuid.uuid4().hex}.gz", 0, [], []
        out = None

        def close_block(keys: list) -> None:
            nonlocal at, out
            if out is None:
                out = fs.open_output_stream(f"{root}/{name}", compression=None)
            data = zlib.compress("\n".join(map(json.dumps, keys)).encode())
            out.write(data)
            blocks.append((keys[0][0], keys[-1][0], name, at, len(data)))
            at += len(data)

        for batch in batches:
            waiting += zip(*(c.to_pylist() for c in batch.columns))
            while len(waiting) >= BLOCK_KEYS:
                close_block(waiting[:BLOCK_KEYS])
                waiting = waiting[BLOCK_KEYS:]
        if waiting:
            close_block(waiting)
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in zip(*blocks)],
                names=["first_key", "last_key", "file", "at", "size"])

    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (captures.repartitionByRange(n, "key", "page_id", "file", "at")
     .sortWithinPartitions("key", "page_id", "file", "at")
     .mapInArrow(index, _BLOCKS).write.parquet(f"{folder}/directory"))
    return spark.read.schema(_BLOCKS).parquet(f"{folder}/directory")


def _captures(fs: pafs.FileSystem, root: str, file: str, at: int, size: int) -> list:
    with fs.open_input_file(f"{root}/{file}") as f:
        return [json.loads(x) for x in zlib.decompress(f.read_at(size, at)).split(b"\n")]


def _records(fs: pafs.FileSystem, root: str, places: Iterable[tuple[str, int, int]]) -> Iterator[dict]:
    """Records at (file, offset, size), sorted; near ones are read in one request."""
    for file, own in groupby(places, key=lambda p: p[0]):
        with fs.open_input_file(f"{root}/{file}") as f:
            start, data = 0, b""
            for _, at, size in own:
                if at < start or at + size > start + len(data):
                    start, data = at, f.read_at(max(size, READ_AHEAD_BYTES), at)
                yield parse_record(data[at - start:at - start + size])


def _batches(records: Iterable[dict], schema: pa.Schema, size: int = 200) -> Iterator[pa.RecordBatch]:
    held: list[dict] = []
    for r in records:
        held.append(r)
        if len(held) >= size:
            yield pa.RecordBatch.from_pylist(held, schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_pylist(held, schema=schema)


_ARROW = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                    ("refers_to", pa.int64()), ("payload", pa.binary()),
                    ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])


def read_archives(directory: DataFrame, folder: str) -> DataFrame:
    """Every record that the directory leads to."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = _open(folder)
        for batch in batches:
            for file, at, size in zip(*(c.to_pylist() for c in batch.columns[2:])):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in list(zip(*_captures(fs, root, file, at, size)))[2:]],
                    names=["file", "at", "size"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = _open(folder)
        rows = (p for b in batches for p in zip(*(c.to_pylist() for c in b.columns)))
        yield from _batches(_records(fs, root, rows), _ARROW)

    found = directory.mapInArrow(places, "file string, at bigint, size bigint")
    n = int(directory.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (found.repartitionByRange(n, "file", "at").sortWithinPartitions("file", "at")
            .mapInArrow(read, _RECORDS))


def lookup(spark: SparkSession, directory: DataFrame, folder: str, urls: DataFrame,
           url: str = "url") -> DataFrame:
    """The records of each distinct URL in ``urls`` that has been captured.

    The directory, one row for 2000 captures, is searched in sorted slices of bounded
    size, so that a task never holds more than one slice.
    """
    wanted = urls.select(url_key(F.col(url)).alias("key")).distinct()
    parts = []
    rows = iter(directory.orderBy("first_key", "file", "at").toLocalIterator())
    while blocks := [tuple(r) for _, r in zip(range(DIRECTORY_SLICE), rows)]:
        shared = spark.sparkContext.broadcast(blocks)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            fs, root = _open(folder)
            blocks = shared.value
            firsts = [b[0] for b in blocks]
            for batch in batches:
                for key in batch.column(0).to_pylist():
                    # Blocks that may hold the key end with the last that starts at or before it.
                    i, places = bisect.bisect_right(firsts, key) - 1, []
                    while i >= 0 and blocks[i][1] >= key:
                        places += [tuple(c[2:]) for c in _captures(fs, root, *blocks[i][2:])
                                   if c[0] == key]
                        i -= 1
                    yield from _batches(_records(fs, root, sorted(places)), _ARROW)

        parts.append(wanted.mapInArrow(search, _RECORDS))
    out = spark.createDataFrame([], _RECORDS)
    for p in parts:
        out = out.unionByName(p)
    return out
