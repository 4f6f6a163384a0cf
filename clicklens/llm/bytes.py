"""Vectorised helpers on the UTF-8 bytes behind an Arrow string column.

The operators of this package that run Python work on whole column buffers
with numpy instead of looping over rows or characters. A column is cut into
blocks of whole rows, so memory follows ``BLOCK_BYTES`` and the longest single
text, never the batch.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Text bytes handled at once; numpy temporaries take about 50 times as much.
BLOCK_BYTES = 1 << 19

#: ``tr``-like table that lower-cases A-Z and leaves every other byte alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_rng = np.random.default_rng(20260301)
_BYTE_CODES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_POWERS = np.ones(1, dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SALTS = _rng.integers(1, 1 << 63, 16, dtype=np.uint64)


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, end row, bytes, offsets)`` for consecutive rows of a
    string column. ``offsets`` has one entry more than rows and starts at 0; a
    null counts as an empty text. A text longer than ``limit`` is a block of
    its own."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not pa.types.is_large_string(column.type):
        column = column.cast(pa.large_string())
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, n + 1, column.offset * 8)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    start = 0
    while start < n:
        end = int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1
        end = min(n, max(end, start + 1))
        yield start, end, data[offsets[start] : offsets[end]], offsets[start : end + 1] - offsets[start]
        start = end


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the finaliser of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum ``values`` between consecutive ``offsets``; empty ranges give 0."""
    total = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype=values.dtype)
    full = np.flatnonzero(offsets[1:] > offsets[:-1])
    if len(full):
        total[full] = np.add.reduceat(values, offsets[full])
    return total


#: Bytes that part words: space and 0x09-0x0D.
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def words(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of every row: runs of bytes that ``gaps`` doesn't name.

    Returns the start and end of each word and, per row, the index of its
    first word (one entry more than rows). Words never cross rows."""
    space = gaps[data]
    inside = ~space
    first = inside.copy()
    first[1:] &= space[:-1]
    last = inside.copy()
    last[:-1] &= space[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    global _POWERS
    if not len(starts):
        return np.zeros(0, np.uint64)
    longest = int((ends - starts).max())
    if longest > len(_POWERS):
        _POWERS = np.cumprod(np.concatenate([[np.uint64(1)], np.full(2 * longest, _STEP)]), dtype=np.uint64)
    span = data[starts[0] : ends[-1]]
    at = np.arange(len(span), dtype=np.int64)
    lengths = np.diff(np.append(starts, ends[-1]))
    within = at - np.repeat(starts - starts[0], lengths)
    size = ends - starts
    used = within < np.repeat(size, lengths)
    codes = np.where(used, _BYTE_CODES[span] * _POWERS[np.where(used, within, 0)], np.uint64(0))
    return mix(np.add.reduceat(codes, starts - starts[0]) + size.astype(np.uint64))


def shingles(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words that stay in one row, with each
    run's row. A row with fewer words gives its whole sequence as one."""
    n, rows = len(hashes), len(first) - 1
    count = np.diff(first)
    row = np.repeat(np.arange(rows), count)
    if not n:
        return np.zeros(0, np.uint64), row
    left = np.repeat(first[1:], count) - np.arange(n)
    size = np.minimum(width, np.repeat(count, count))
    keep = left >= size
    total = np.zeros(n, np.uint64)
    for k in range(width):
        part = mix(hashes + _SALTS[k])
        shifted = np.zeros(n, np.uint64)
        shifted[: n - k] = part[k:] if k else part
        total += np.where(size > k, shifted, np.uint64(0))
    return mix(total + size.astype(np.uint64))[keep], row[keep]
