"""Vectorised work on the UTF-8 bytes of many texts at once.

Texts arrive in Arrow batches.  These helpers view a batch as one NumPy byte array
with offsets, so that hashing and word splitting cost a few array operations per
batch instead of Python work per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Multiplier of the polynomial prefix hash and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20240229).integers(
    1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

# Bytes handled at once: bounds the temporary arrays to a few times eight this size.
PIECE_BYTES = 2 << 20


def slices(batches: Iterable[pa.RecordBatch], column: str,
           limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds about ``limit`` bytes in each slice; a
    longer text gets a slice of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            base = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, base + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def view(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and where each starts (one entry more than texts).
    Nulls count as empty texts."""
    if column.null_count:
        column = pc.fill_null(column, "" if pa.types.is_string(column.type)
                              or pa.types.is_large_string(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    if data is None:
        return np.zeros(0, np.uint8), offsets * 0
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Hasher:
    """Hashes of any byte ranges of one array after a single pass over it.

    The tables of powers are kept between calls and grow to the longest array seen.
    """

    def __init__(self) -> None:
        self._up = np.ones(1, np.uint64)
        self._down = np.ones(1, np.uint64)

    def _powers(self, n: int) -> None:
        while len(self._up) < n:
            k = len(self._up)
            up = np.uint64(pow(_BASE, k, 1 << 64))
            down = np.uint64(pow(_INVERSE, k, 1 << 64))
            self._up = np.concatenate([self._up, self._up * up])
            self._down = np.concatenate([self._down, self._down * down])

    def prefix(self, data: np.ndarray) -> np.ndarray:
        """Prefix sums to pass to ``ranges``; one entry more than bytes."""
        self._powers(len(data) + 1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data] * self._up[:len(data)], out=sums[1:])
        return sums

    def ranges(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each range; equal bytes give equal hashes anywhere."""
        return mix((sums[ends] - sums[starts]) * self._down[starts])

    def grams(self, sums: np.ndarray, k: int) -> np.ndarray:
        """The hash of every run of ``k`` bytes, by its start."""
        n = max(0, len(sums) - k)
        return mix((sums[k:k + n] - sums[:n]) * self._down[:n])


def words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray
          ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each maximal run of bytes for which the 256-entry table
    ``inside`` is true, and each text's first word (one entry more than texts).
    No word crosses two texts."""
    flags = np.zeros(len(data) + 2, np.int8)
    flags[1:-1] = inside[data]
    edge = np.diff(flags)
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    # A run that spans the border of two texts is cut there.
    cuts = np.unique(offsets[1:-1])
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    cuts = cuts[(flags[cuts] == 1) & (flags[cuts + 1] == 1)]
    if len(cuts):
        starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
    return starts, ends, np.searchsorted(starts, offsets)
