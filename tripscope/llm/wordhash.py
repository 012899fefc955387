"""Words of whole texts as 64-bit hashes, for a batch of documents at a time.

A word is a run of bytes outside space, tab, line feed, vertical tab, form feed
and carriage return.  The functions work on the flat byte buffer of an Arrow
string column, so the cost is a few numpy passes over the bytes and no Python
object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20
MULTIPLIER = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(MULTIPLIER, -1, 1 << 64)

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


# One value per byte value, so that a word's hash does not depend on byte order alone.
_BYTE_VALUE = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the n + 1 offsets of its values; a null
    counts as an empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    if len(column) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


class _Hasher:
    """Hashes the words of a piece of text; keeps the powers between pieces."""

    def __init__(self) -> None:
        self.size = 0

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if len(data) > self.size:
            self.size = max(len(data), PIECE_BYTES + 4096)
            self.up, self.down = _powers(MULTIPLIER, self.size), _powers(INVERSE, self.size)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[data] * self.up[:len(data)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * self.down[starts] + (ends - starts).astype(np.uint64))


_hasher = _Hasher()


def _pieces(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cuts of about PIECE_BYTES that never fall inside a word."""
    at = 0
    while at < len(data):
        end = min(at + PIECE_BYTES, len(data))
        if end < len(data):
            first = offsets[np.searchsorted(offsets, end)]
            step = 4096
            while end < first:
                gap = np.flatnonzero(_IS_SPACE[data[end:end + step]])
                if len(gap):
                    first = min(first, end + gap[0])
                    break
                end, step = end + step, step * 2
            end = int(first)
        yield at, end
        at = end


def hashed_words(column: pa.Array, lower: bool = True,
                 with_ends: bool = False) -> tuple[np.ndarray, ...]:
    """``(hashes, counts)``: the hash of each word of the batch in order, and the
    number of words of each text.  ``lower`` folds A-Z to a-z (other letters stay).
    ``with_ends`` adds the last two bytes of each word as one number."""
    data, offsets = text_bytes(column)
    hashes, places, tails = [], [], []
    for a, b in _pieces(data, offsets):
        part = data[a:b]
        inside = ~_IS_SPACE[part]
        begin = inside.copy()
        begin[1:] &= ~inside[:-1]
        finish = inside.copy()
        finish[:-1] &= ~inside[1:]
        cuts = offsets[np.searchsorted(offsets, a):np.searchsorted(offsets, b)] - a
        begin[cuts] = inside[cuts]
        finish[cuts[cuts > 0] - 1] = inside[cuts[cuts > 0] - 1]
        starts, ends = np.flatnonzero(begin), np.flatnonzero(finish) + 1
        if lower:
            part = _LOWER[part]
        hashes.append(_hasher(part, starts, ends))
        places.append(starts + a)
        if with_ends:
            before = np.where(ends - starts > 1, part[ends - 2], 0).astype(np.int64)
            tails.append(before * 256 + part[ends - 1])
    hashed = np.concatenate(hashes) if hashes else np.empty(0, np.uint64)
    at = np.concatenate(places) if places else np.empty(0, np.int64)
    counts = np.diff(np.searchsorted(at, offsets))
    if with_ends:
        return hashed, counts, np.concatenate(tails) if tails else np.empty(0, np.int64)
    return hashed, counts


class HashTable:
    """Values by 64-bit key for whole arrays of keys: open addressing in numpy.
    Keys must differ from each other; a missing key yields ``default``."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, default=0):
        keys = keys.astype(np.uint64)
        bits = max(4, int(len(keys) * 2).bit_length())
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.keys = np.zeros(1 << bits, np.uint64)
        self.used = np.zeros(1 << bits, bool)
        self.values = np.full(1 << bits, default, values.dtype)
        self.default = default
        left, slot = np.arange(len(keys)), self._slot(keys)
        while len(left):
            free = ~self.used[slot]
            place, first = np.unique(slot[free], return_index=True)
            won = left[free][first]
            self.keys[place], self.values[place], self.used[place] = keys[won], values[won], True
            rest = np.ones(len(left), bool)
            rest[np.flatnonzero(free)[first]] = False
            left, slot = left[rest], (slot[rest] + 1) & self.mask

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(MULTIPLIER)) >> self.shift).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        shape, keys = keys.shape, keys.ravel()
        slot = self._slot(keys)
        out = self.values[slot]
        wrong = np.flatnonzero(self.keys[slot] != keys)
        wrong = wrong[self.used[slot[wrong]]]
        out[(self.keys[slot] != keys)] = self.default
        slot = (slot[wrong] + 1) & self.mask
        while len(wrong):
            hit = self.used[slot] & (self.keys[slot] == keys[wrong])
            out[wrong[hit]] = self.values[slot[hit]]
            on = self.used[slot] & ~hit
            wrong, slot = wrong[on], (slot[on] + 1) & self.mask
        return out.reshape(shape)
