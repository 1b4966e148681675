"""Words of UTF-8 texts as numpy arrays: bounds and 64-bit hashes.

A word is a run of bytes other than the six ASCII white-space bytes. Whole
Arrow batches are handled at once, in slices of a few megabytes, so no Python
code runs per word and memory does not depend on the batch size (only on the
longest single text).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

#: Bytes and texts handled at once.
SLICE_BYTES = 1 << 20
SLICE_TEXTS = 1 << 15

_BYTE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers = {}


def _power(base: int, size: int) -> np.ndarray:
    """base ** 0, 1, 2, ... modulo 2 ** 64, kept for the next call."""
    known = _powers.get(base)
    if known is None or len(known) < size:
        size = max(size, SLICE_BYTES + 1)
        known = np.full(size, base, np.uint64)
        known[0] = 1
        np.cumprod(known, out=known)
        _powers[base] = known
    return known[:size]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


def hash_spans(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of values[start:end] for every span, from one running sum."""
    n = len(values)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(values * _power(_BASE, n + 1)[:n], out=total[1:])
    return mix((total[end] - total[start]) * _power(pow(_BASE, -1, 1 << 64), n + 1)[start])


def hash_bytes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return hash_spans(_BYTE[data], start, end)


def hash_runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` consecutive values."""
    start = np.arange(max(0, len(hashes) - size + 1))
    return hash_spans(hashes, start, start + size)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column and the bounds of its rows; null reads as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or bounds[0] == bounds[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[bounds[0]:bounds[-1]]
    return data, bounds - bounds[0]


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, bounds) of pieces of a string column."""
    data, bounds = text_bytes(column)
    row = 0
    while row < len(bounds) - 1:
        end = int(np.searchsorted(bounds, bounds[row] + size, "right")) - 1
        end = min(max(end, row + 1), row + SLICE_TEXTS, len(bounds) - 1)
        yield row, end, data[bounds[row]:bounds[end]], bounds[row:end + 1] - bounds[row]
        row = end


@dataclass
class Words:
    """Words of a slice: byte bounds, hashes, and the first word of each text
    (with the number of words as last entry)."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    def text_of(self) -> np.ndarray:
        """The text that each word is in."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def word_bounds(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    solid = ~SPACE[data]
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1]
    last[:-1] &= ~solid[1:]
    begins = bounds[:-1][bounds[:-1] < len(data)]
    first[begins] = solid[begins]
    ends = bounds[1:][bounds[1:] > 0] - 1
    last[ends] = solid[ends]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def find_words(data: np.ndarray, bounds: np.ndarray) -> Words:
    start, end = word_bounds(data, bounds)
    return Words(start, end, hash_bytes(data, start, end), np.searchsorted(start, bounds))


def ragged(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Indices start[0], start[0] + 1, ... of all spans, one after another."""
    before = np.cumsum(length) - length
    return np.repeat(start - before, length) + np.arange(int(length.sum()))


def binaries(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A binary column whose rows are the bytes between ``bounds``."""
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])


def signed(hashes: np.ndarray) -> pa.Array:
    """64-bit hashes as Spark's long."""
    return pa.array(np.ascontiguousarray(hashes).view(np.int64))
