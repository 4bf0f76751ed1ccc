"""Vectorised work on the words of many texts at once, as numpy arrays over their UTF-8 bytes.

A word is a run of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return, so words of valid UTF-8 are valid UTF-8.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2_000_000
_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(30))) * _MIX
    h = (h ^ (h >> np.uint64(27))) * _ODD
    return h ^ (h >> np.uint64(31))


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of ``batch`` whose texts take about ``limit`` bytes; one longer text is a slice alone."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    lo = 0
    while lo < len(sizes):
        before = ends[lo - 1] if lo else 0
        hi = max(lo + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(lo, hi - lo)
        lo = hi


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end and the offsets where each begins; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or at[-1] == at[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]], at - at[0]


def word_bounds(data: np.ndarray, at: np.ndarray, blank: np.ndarray = _BLANK) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the offsets of each text's words among them. ``blank`` marks the bytes between words."""
    full = ~blank[data]
    before, after = np.zeros_like(full), np.zeros_like(full)
    before[1:], after[:-1] = full[:-1], full[1:]
    filled = at[1:] > at[:-1]
    before[at[:-1][filled]] = False
    after[at[1:][filled] - 1] = False
    starts = np.flatnonzero(full & ~before)
    return starts, np.flatnonzero(full & ~after) + 1, np.searchsorted(starts, at)


def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n + 1, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class SpanHash:
    """64-bit hashes of any spans of a sequence, from prefix sums of a polynomial modulo 2**64."""

    _BASE = 0xD1342543DE82EF95
    _up, _down = _powers(1 << 16, _BASE), _powers(1 << 16, pow(_BASE, -1, 1 << 64))

    def __init__(self, values: np.ndarray):
        cls, n = type(self), len(values)
        if len(cls._up) <= n:
            cls._up, cls._down = _powers(2 * n, cls._BASE), _powers(2 * n, pow(cls._BASE, -1, 1 << 64))
        self.sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(values * cls._up[:n], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        raw = (self.sums[ends] - self.sums[starts]) * type(self)._down[starts]
        return mix(raw + (ends - starts).astype(np.uint64) * _ODD)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes, a bounded stretch of bytes at a time."""
    out = np.empty(len(starts), dtype=np.uint64)
    lo = 0
    while lo < len(starts):
        first = starts[lo]
        hi = max(lo + 1, int(np.searchsorted(ends, first + SLICE_BYTES, side="right")))
        part = data[first : ends[hi - 1]].astype(np.uint64) + np.uint64(1)
        out[lo:hi] = SpanHash(mix(part))(starts[lo:hi] - first, ends[lo:hi] - first)
        lo = hi
    return out
