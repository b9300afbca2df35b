"""Whole texts as byte arrays: words, lines and their hashes for many rows at once.

An Arrow string column already holds its texts as one run of UTF-8 bytes.  The
functions here find words and lines in those bytes and hash them with numpy, so a
task makes no Python string per word.  All work goes in blocks of some megabytes;
a longer text is a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20
HASH_BYTES = 1 << 18

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
IN_WORD = ~SPACE
IN_LINE = np.ones(256, dtype=bool)
IN_LINE[0x0A] = False
# First bytes of characters: every byte but UTF-8 continuation bytes.
FIRST_BYTE = (np.arange(256) & 0xC0) != 0x80

# Polynomial hash modulo 2^64; an odd base has an inverse, so any span's hash is a
# difference of prefix sums times a power of that inverse.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_EXACT = np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)
_LOWER = _EXACT.copy()
_LOWER[ord("A") : ord("Z") + 1] = _EXACT[ord("a") : ord("z") + 1]


def _powers(base: int, count: int) -> np.ndarray:
    values = np.full(count, base, dtype=np.uint64)
    values[0] = 1
    return np.cumprod(values)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole result."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(29)
    values *= np.uint64(0xFF51AFD7ED558CCD)
    return values ^ (values >> np.uint64(32))


class TextBlock:
    """Consecutive rows of a string column: their bytes and where each row begins."""

    _forward = _powers(_BASE, HASH_BYTES)
    _backward = _powers(_INVERSE, HASH_BYTES)

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.data = data
        self.bounds = bounds

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def spans(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Longest runs of bytes marked in `inside`, never across rows: their starts,
        their ends, and the number of runs before each row and before the end."""
        marked = np.zeros(len(self.data) + 2, dtype=bool)
        marked[1:-1] = inside[self.data]
        edge = np.zeros(len(self.data) + 1, dtype=bool)
        edge[self.bounds] = True
        starts = np.flatnonzero(marked[1:] & (edge | ~marked[:-1]))
        ends = np.flatnonzero(marked[:-1] & (edge | ~marked[1:]))
        return starts, ends, np.searchsorted(starts, self.bounds)

    def words(self):
        """Runs of bytes other than space and the control characters 9 to 13."""
        return self.spans(IN_WORD)

    def count(self, table: np.ndarray) -> np.ndarray:
        """Bytes of each row that are marked in `table`."""
        total = np.zeros(len(self.data) + 1, dtype=np.int64)
        np.cumsum(table[self.data], out=total[1:])
        return np.diff(total[self.bounds])

    def hashes(self, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
        """64-bit hash of each span; `lower` reads A-Z as a-z.  Spans are in order."""
        values, table = np.empty(len(starts), dtype=np.uint64), _LOWER if lower else _EXACT
        first = 0
        while first < len(starts):
            origin = starts[first]
            last = max(first + 1, int(np.searchsorted(ends, origin + HASH_BYTES, "right")))
            size = int(ends[last - 1] - origin)
            forward, backward = self._forward, self._backward
            if size > HASH_BYTES:
                forward, backward = _powers(_BASE, size), _powers(_INVERSE, size)
            total = np.zeros(size + 1, dtype=np.uint64)
            part = table[self.data[origin : origin + size]]
            part *= forward[:size]
            np.cumsum(part, out=total[1:])
            begin = starts[first:last] - origin
            values[first:last] = total[ends[first:last] - origin] - total[begin]
            values[first:last] *= backward[begin]
            first = last
        return mix(values)


def text_blocks(column: pa.Array) -> Iterator[tuple[int, TextBlock]]:
    """A string column as blocks, each with the number of its first row.  Null texts
    are empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    if not len(column):
        return
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    whole = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(bounds, bounds[row] + BLOCK_BYTES, "right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, TextBlock(whole[bounds[row] : bounds[end]], bounds[row : end + 1] - bounds[row])
        row = end


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of `size` consecutive word hashes."""
    count = len(words) - size + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = words[:count].copy()
    for k in range(1, size):
        total = mix(total + np.uint64(k)) + words[k : k + count]
    return mix(total)
