"""Byte-level BPE encoding and decoding with a table of last tokens per prefix.

For every prefix of a piece of text exactly one token can come last in the
prefix's encoding.  The table of those tokens is filled from left to right; the
encoding is read off it backwards.  Text can therefore be appended without
starting over, and after an edit only the entries from the edit up to where the
old table fits again are made anew.

A token may follow another if merging the bytes of both by rank would never
have joined bytes across their border.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.llm.packed import annotate

# The published split pattern of the rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Entries that each worker process keeps at most; more are made again.
CACHED_PIECES = 1_000_000
CACHED_PAIRS = 2_000_000
CACHED_PIECE_CHARS = 48
# Table entries that may be filled in one inside the other.
RECURSION_BYTES = 200


def parse_ranks(lines: Iterable[bytes]) -> dict[bytes, int]:
    """Ranks from the lines of a rank file: a token in base 64 and its id."""
    return {base64.b64decode(x.split()[0]): int(x.split()[1]) for x in lines if x.strip()}


class Vocabulary:
    """Token ranks and the rule for which token may follow which."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {i: t for t, i in ranks.items()}
        self.longest = max(map(len, ranks), default=1)
        self.halves = {i: self._halves(i) for i in self.tokens}
        self.unmade = {i for i, h in self.halves.items() if h == (-1, -1)}
        self._follows: dict[tuple[int, int], bool] = {}

    def _halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes ``token``; None for a single byte.

        (-1, -1) marks a token that merging never makes.
        """
        data = self.tokens[token]
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 2:
            rank, i = min((self.ranks.get(a + b, token), i)
                          for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank >= token:
                return -1, -1
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return None if len(parts) == 1 else (self.ranks[parts[0]], self.ranks[parts[1]])

    def follows(self, left: int, right: int) -> bool:
        """Whether ``right`` may come directly after ``left`` in an encoding."""
        known = self._follows.get((left, right))
        if known is None:
            if len(self._follows) >= CACHED_PAIRS:
                self._follows.clear()
            known = self._follows[left, right] = self._stay_apart(left, right)
        return known

    def _stay_apart(self, left: int, right: int) -> bool:
        # Undo the merges next to the border, latest first.  A merge across the
        # border that ranks before the one just undone would have come first.
        ranks, tokens, halves = self.ranks, self.tokens, self.halves
        before = float("inf")
        while True:
            if ranks.get(tokens[left] + tokens[right], before) < before:
                return False
            a, b = halves[left], halves[right]
            if a is None and b is None:
                return True
            if b is None or a is not None and left > right:
                before, left = left, a[1]
            else:  # of equal ranks the left one merges first, so one across wins
                before, right = right + 1, b[0]


class PrefixTable:
    """The last token of every prefix of one piece, which can grow and change.

    Entries are filled in when they are first asked for.
    """

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data = vocabulary, data
        self.last: list[int | None] = [-1] + [None] * len(data)
        self._hints: dict[int, int] = {}

    def append(self, more: bytes) -> None:
        """Add bytes at the end; all entries so far stay as they are."""
        self.data += more
        self.last += [None] * len(more)

    def replace(self, start: int, end: int, new: bytes) -> None:
        """Put ``new`` in place of bytes ``start:end``.

        Entries up to ``start`` stay.  Old entries after ``end`` are tried first
        when theirs are made anew: one that still fits is right, as only one can.
        """
        shift = start + len(new) - end
        self._hints = {at + shift: token for at, token in enumerate(self.last)
                       if at > end and token is not None}
        self.data = self.data[:start] + new + self.data[end:]
        self.last = self.last[:start + 1] + [None] * (len(self.data) - start)

    def _fill(self, end: int) -> int:
        v, data, last = self.vocabulary, self.data, self.last
        starts = range(max(0, end - v.longest), end)
        if end in self._hints:
            starts = [max(0, end - len(v.tokens[self._hints[end]])), *starts]
        for start in starts:
            token = v.ranks.get(data[start:end])
            if token is None or token in v.unmade:
                continue
            if start:
                before = last[start]
                if before is None:
                    before = self._fill(start)
                if not v.follows(before, token):
                    continue
            last[end] = token
            return token
        raise ValueError(f"no token for byte {data[end - 1]}")

    def ids(self) -> list[int]:
        """The encoding of the whole piece."""
        for at in range(RECURSION_BYTES, len(self.data) + 1):  # keeps the recursion flat
            if self.last[at - RECURSION_BYTES + 1] is None:
                self._fill(at - RECURSION_BYTES + 1)
        out, end = [], len(self.data)
        while end:
            token = self.last[end]
            out.append(self._fill(end) if token is None else token)
            end -= len(self.vocabulary.tokens[out[-1]])
        return out[::-1]


class _Pieces(dict):
    """Encoded pieces by text, as little-endian 32-bit ids."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, piece: str) -> bytes:
        data = piece.encode()
        whole = self.vocabulary.ranks.get(data)
        ids = [whole] if whole is not None else PrefixTable(self.vocabulary, data).ids()
        packed = np.array(ids, "<u4").tobytes()
        if len(piece) <= CACHED_PIECE_CHARS:
            if len(self) >= CACHED_PIECES:
                self.clear()
            self[piece] = packed
        return packed


class Encoder:
    """Encodes texts; each match of the split pattern is a piece of its own."""

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT):
        self.vocabulary = Vocabulary(ranks)
        self._pieces, self._split = _Pieces(self.vocabulary), regex.compile(split)

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        return b"".join(map(self._pieces.__getitem__, self._split.findall(text)))

    def decode(self, ids: bytes) -> bytes:
        """The bytes that ``ids`` stand for."""
        return b"".join(map(self.vocabulary.tokens.__getitem__,
                            np.frombuffer(ids, "<u4").tolist()))


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks of a local rank file (under 2 MB), read where the job is started."""
    with open(path, "rb") as f:
        return parse_ranks(f)


def encode_texts(df: DataFrame, ranks: dict[bytes, int], text: str = "text",
                 ids: str = "token_ids", split: str = SPLIT) -> DataFrame:
    """``df`` with ``ids``: each text's token ids as little-endian 32-bit integers.

    A null or empty text has no tokens.  Rows keep their order and repeats; an
    input column named as ``ids`` gives way to it.  The vocabulary, of fixed size,
    goes to every task.
    """
    shared = df.sparkSession.sparkContext.broadcast(ranks)

    def make():
        encoder = _encoder(shared, split)
        return lambda col: [pa.array([encoder.encode(x.as_py() or "") for x in col],
                                     pa.binary())]

    return annotate(df, text, [T.StructField(ids, T.BinaryType())], make)


def decode_ids(df: DataFrame, ranks: dict[bytes, int], ids: str = "token_ids",
               decoded: str = "decoded") -> DataFrame:
    """``df`` with ``decoded``: the bytes its token ids stand for (null: empty)."""
    shared = df.sparkSession.sparkContext.broadcast(ranks)

    def make():
        encoder = _encoder(shared, SPLIT)
        return lambda col: [pa.array([encoder.decode(x.as_py() or b"") for x in col],
                                     pa.binary())]

    return annotate(df, ids, [T.StructField(decoded, T.BinaryType())], make)


_encoders: dict[tuple[int, str], Encoder] = {}


def _encoder(shared, split: str) -> Encoder:
    """One encoder per worker process, so that its cache serves all tasks there."""
    key = (id(shared.value), split)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(shared.value, split)
    return _encoders[key]


def token_count(ids: str = "token_ids"):
    """Number of tokens in a column of packed ids."""
    return (F.octet_length(ids) / 4).cast("bigint")
