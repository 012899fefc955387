"""Byte-level BPE with numpy: all distinct pieces of a batch are merged together.

Texts are split by a pattern; the distinct pieces, grouped by length, fill padded
matrices of token ids.  In each round every row merges its leftmost pair of lowest
rank, found with one hashed lookup for all pairs, and the matrix closes the gaps.
Results equal those of a sequential encoder with the same ranks.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from tripscope.llm.tables import with_fields
from tripscope.llm.wordhash import HashTable

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"""
NONE = np.int32(2 ** 31 - 1)
LONG = 256  # pieces with more bytes are merged one at a time with a heap
KNOWN_PIECES = 400_000
PIECES_AT_ONCE = 200_000


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: one base64 token and its rank a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (x.split() for x in lines if x.strip())}


class BytePairs:
    """An encoder and decoder for one set of ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = {(ranks[t[:i]] << 32) | ranks[t[i:]]: r for t, r in ranks.items()
                 for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks}
        self.pairs = pairs
        self.merged = HashTable(np.array(list(pairs), np.uint64), np.array(list(pairs.values()), np.int32), NONE)
        tokens = [b""] * (max(ranks.values()) + 1)
        for t, r in ranks.items():
            tokens[r] = t
        self.token_size = np.array([len(t) for t in tokens], np.int64)
        self.token_start = np.cumsum(self.token_size) - self.token_size
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.pattern = regex.compile(PATTERN)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids: list[np.ndarray] = []
        self.sizes: list[np.ndarray] = []
        self.flat, self.size = np.empty(0, np.int32), np.empty(0, np.int64)

    def _merge(self, rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yields (row numbers, ids) as rows of equal length come to their end."""
        at = np.arange(len(rows))
        while len(rows):
            if rows.shape[1] == 1:
                yield at, rows
                return
            rank = self.merged((rows[:, :-1].astype(np.uint64) << np.uint64(32)) | rows[:, 1:].astype(np.uint64))
            best = rank.argmin(1)
            new = rank[np.arange(len(rows)), best]
            done = new == NONE
            if done.any():
                yield at[done], rows[done]
                rows, at, best, new = rows[~done], at[~done], best[~done], new[~done]
            rows[np.arange(len(rows)), best] = new
            keep = np.ones(rows.shape, bool)
            keep[np.arange(len(rows)), best + 1] = False
            rows = rows[keep].reshape(len(rows), rows.shape[1] - 1)

    def _merge_long(self, piece: bytes) -> np.ndarray:
        """One long piece by a heap of pairs and a linked list of its tokens."""
        ids = self.single[np.frombuffer(piece, np.uint8)].tolist()
        n = len(ids)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        rank = lambda i: self.pairs.get((ids[i] << 32) | ids[after[i]]) if after[i] < n else None
        heap = [(r, i, ids[i], ids[i + 1]) for i in range(n - 1) if (r := rank(i)) is not None]
        heapq.heapify(heap)
        while heap:
            new, i, a, b = heapq.heappop(heap)
            j = after[i]
            if ids[i] != a or j >= n or ids[j] != b:
                continue
            ids[i], ids[j], after[i] = new, -1, after[j]
            if after[i] < n:
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and (r := rank(k)) is not None:
                    heapq.heappush(heap, (r, k, ids[k], ids[after[k]]))
        return np.array([x for x in ids if x >= 0], np.int32)

    def _learn(self, pieces: list[str]) -> None:
        """Encode the pieces that are not known yet."""
        coded = [p.encode() for p in pieces]
        found: list[np.ndarray | None] = [None] * len(coded)
        by_length: dict[int, list[int]] = {}
        for i, b in enumerate(coded):
            if (whole := self.ranks.get(b)) is not None:
                found[i] = np.array([whole], np.int32)
            elif len(b) > LONG:
                found[i] = self._merge_long(b)
            else:
                by_length.setdefault(len(b), []).append(i)
        for length, which in by_length.items():
            data = np.frombuffer(b"".join(coded[i] for i in which), np.uint8).reshape(-1, length)
            for at, ids in self._merge(self.single[data]):
                for i, row in zip(at.tolist(), ids):
                    found[which[i]] = row
        self.known.update(zip(pieces, range(len(self.known), len(self.known) + len(pieces))))
        self.flat = np.concatenate([self.flat, *found])
        self.size = np.concatenate([self.size, np.array([len(x) for x in found], np.int64)])
        self.start = np.cumsum(self.size) - self.size

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if new := [p for p in dict.fromkeys(pieces) if p not in self.known]:
            if len(self.known) + len(new) > KNOWN_PIECES:
                self._forget()
                new = list(dict.fromkeys(pieces))
            self._learn(new)
        code = np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))
        size = self.size[code]
        return _gather(self.flat, self.start[code], size), size

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row and the number of ids of each text."""
        ids, counts, pieces, ends = [], np.zeros(len(texts), np.int64), [], []

        def flush() -> None:
            if pieces:
                flat, size = self._encode_pieces(pieces)
                ids.append(flat)
                total = np.r_[0, np.cumsum(size)]
                begin = 0
                for i, end in ends:
                    counts[i] += total[end] - total[begin]
                    begin = end
            pieces.clear()
            ends.clear()

        for i, text in enumerate(texts):
            matches = (m.group() for m in self.pattern.finditer(text or "")) if len(text or "") > 1 << 20 \
                else iter(self.pattern.findall(text or ""))
            while some := list(islice(matches, PIECES_AT_ONCE)):
                pieces += some
                ends.append((i, len(pieces)))
                if len(pieces) >= PIECES_AT_ONCE:
                    flush()
        flush()
        return np.concatenate(ids) if ids else np.empty(0, np.int32), counts

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of a row of ids and the number of bytes of each id."""
        size = self.token_size[ids]
        return _gather(self.token_bytes, self.token_start[ids], size), size


def _gather(flat: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The slices ``flat[start:start + size]`` one after another."""
    end = np.cumsum(size)
    return flat[np.repeat(start - end + size, size) + np.arange(end[-1] if len(end) else 0)]


def _slices(batch: pa.RecordBatch, most: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``most`` bytes each, one row at least."""
    at, row = 0, max(1, batch.nbytes // max(1, batch.num_rows))
    while at < batch.num_rows:
        part = batch.slice(at, max(1, most // row))
        yield part
        at += part.num_rows


_built: dict[int, BytePairs] = {}


def _coder(ranks) -> BytePairs:
    """One coder a worker process and broadcast value."""
    key = id(ranks.value)
    if key not in _built:
        _built.clear()
        _built[key] = BytePairs(ranks.value)
    return _built[key]


def shared_ranks(spark: SparkSession, path: str):
    """The rank file (at most some hundred thousand tokens) for every executor."""
    return spark.sparkContext.broadcast(read_ranks(path))


def encode(documents: DataFrame, ranks, text: str = "text", out: str = "ids") -> DataFrame:
    """Add ``out``, the token ids of each whole text, without special tokens.  A null
    or empty text has none.  All rows and other columns stay as they are, but for a
    column that is called ``out`` already, which is replaced."""
    others = [c for c in documents.columns if c != out]
    schema = with_fields(documents.select(*others).schema, f"`{out}` array<int>")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(ranks)
        for whole in batches:
            for batch in _slices(whole):
                ids, counts = coder.encode(batch.column(text).to_pylist())
                lists = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(counts)], pa.int32()), pa.array(ids))
                yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*others, out])

    return documents.select(*others).mapInArrow(run, schema)


def decode(encoded: DataFrame, ranks, ids: str = "ids", out: str = "decoded") -> DataFrame:
    """Add ``out``, the bytes that the ids stand for; a null list gives no bytes."""
    others = [c for c in encoded.columns if c != out]
    schema = with_fields(encoded.select(*others).schema, f"`{out}` binary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(ranks)
        for whole in batches:
            for batch in _slices(whole):
                column = batch.column(ids)
                counts = np.array([len(x) if x.is_valid else 0 for x in column], np.int64)
                data, size = coder.decode(column.flatten().to_numpy())
                ends = np.r_[0, np.cumsum(size)][np.r_[0, np.cumsum(counts)]]
                decoded = pa.Array.from_buffers(pa.binary(), batch.num_rows, [
                    None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays([*batch.columns, decoded], [*others, out])

    return encoded.select(*others).mapInArrow(run, schema)
