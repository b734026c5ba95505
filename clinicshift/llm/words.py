"""Vectorised word splitting and hashing of Arrow text columns.

Words are maximal runs of bytes other than space and ``\\t \\n \\v \\f \\r``.
Everything works on whole columns of UTF-8 bytes with numpy, a few megabytes at
a time, so cost and memory follow the text's size and not the number of words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at once; a longer text is handled on its own.
SLICE_BYTES = 1 << 21
#: Bytes hashed at once, and the length from which a word is hashed on its own.
CHUNK = 1 << 17
LONG_WORD = CHUNK // 2

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BASE = 0x9E3779B97F4A7C15


def _powers(base: int) -> np.ndarray:
    steps = np.full(CHUNK + 1, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


POWER = _powers(_BASE)
INVERSE = _powers(pow(_BASE, -1, 1 << 64))


@dataclass
class Texts:
    """The UTF-8 bytes of consecutive rows; text i is data[bounds[i]:bounds[i + 1]]."""

    first_row: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut a text column into runs of rows of about ``limit`` bytes; nulls count as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    if not len(column):
        return
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + limit, "right")) - 1)
        yield Texts(row, raw[bounds[row] : bounds[end]], bounds[row : end + 1] - bounds[row])
        row = end


@dataclass
class Words:
    """Words of a slice: byte range and row (within the slice) of each."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray

    def counts(self, n: int) -> np.ndarray:
        return np.bincount(self.rows, minlength=n)


def split_words(texts: Texts) -> Words:
    data, bounds = texts.data, texts.bounds
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none, none, none)
    word = ~SPACE[data]
    before = np.empty_like(word)
    before[0], before[1:] = False, word[:-1]
    before[bounds[:-1][bounds[:-1] < len(data)]] = False
    after = np.empty_like(word)
    after[-1], after[:-1] = False, word[1:]
    after[bounds[1:][bounds[1:] > 0] - 1] = False
    starts = np.flatnonzero(word & ~before)
    ends = np.flatnonzero(word & ~after) + 1
    return Words(starts, ends, np.searchsorted(bounds, starts, "right") - 1)


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte ranges that follow one another without overlap."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        lo = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, lo + CHUNK, "right")))
        hi = ends[to - 1]
        if hi - lo <= CHUNK:
            sums = np.zeros(hi - lo + 1, np.uint64)
            np.cumsum(BYTE[data[lo:hi]] * POWER[: hi - lo], out=sums[1:])
            s, e = starts[at:to] - lo, ends[at:to] - lo
            out[at:to] = mix((sums[e] - sums[s]) * INVERSE[s] + (e - s).astype(np.uint64))
        at = to
    for i in np.flatnonzero(ends - starts > LONG_WORD):
        out[i] = int.from_bytes(hashlib.blake2b(data[starts[i] : ends[i]].tobytes(), digest_size=8).digest(), "little")
    return out


def runs(keys: np.ndarray) -> np.ndarray:
    """Start of each run of equal neighbours, and the length at the end."""
    if not len(keys):
        return np.zeros(1, np.int64)
    return np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])


def binary_rows(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Binary column whose row i is the bytes of data[bounds[i]:bounds[i + 1]]."""
    size = data.dtype.itemsize
    return pa.Array.from_buffers(
        pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(np.ascontiguousarray(bounds, np.int64) * size), pa.py_buffer(np.ascontiguousarray(data))]
    ).cast(pa.binary())
