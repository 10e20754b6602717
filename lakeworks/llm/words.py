"""Vectorised word and n-gram hashing of Arrow text columns.

A word is a longest run of characters other than the space and the ASCII
controls tab to carriage return.  All of these are single bytes in UTF-8, so
words are found on the raw bytes of an Arrow column without decoding it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_MIX = (np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53))
STEP = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(33)

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> _SHIFT)) * _MIX[0]
    values = (values ^ (values >> _SHIFT)) * _MIX[1]
    return values ^ (values >> _SHIFT)


def unmix(values: np.ndarray) -> np.ndarray:
    """The values that ``mix`` scrambled."""
    for factor in reversed(_MIX):
        values = (values ^ (values >> _SHIFT)) * np.uint64(pow(int(factor), -1, 1 << 64))
    return values ^ (values >> _SHIFT)


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * STEP)


_POWERS: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(size: int) -> list[np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2 ** 64, from 0 to ``size`` at least."""
    if len(_POWERS[0]) < size:
        size = 1 << (size - 1).bit_length()
        for k, base in enumerate((int(STEP), pow(int(STEP), -1, 1 << 64))):
            _POWERS[k] = np.ones(size, dtype=np.uint64)
            _POWERS[k][1:] = np.uint64(base)
            np.multiply.accumulate(_POWERS[k], out=_POWERS[k])
    return _POWERS


def range_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each range of well-mixed 64-bit codes.

    Running sums of codes times powers of an odd number give the value of any
    range by one difference; the inverse power removes its place.
    """
    up, down = _powers(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * up[: len(codes)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def byte_range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each byte range, with A to Z in lower case if ``lower``."""
    return range_hashes((_BYTE_CODES[LOWER] if lower else _BYTE_CODES)[data], starts, ends)


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its rows; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    if not len(offsets):
        return data[:0], np.zeros(1, dtype=np.int64)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(offsets: np.ndarray, most: int = 1 << 20, rows_at_once: int = 1 << 15) -> Iterator[tuple[int, int]]:
    """Cut rows into runs of about ``most`` bytes (one row at least) to bound working arrays."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + most, side="right")) - 1
        last = min(max(last, first + 1), first + rows_at_once, rows)
        yield first, last
        first = last


class Words:
    """The words of some rows: byte ranges, hashes, and the range of words of each row."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lower: bool = True):
        self.data, self.offsets = data, offsets
        inside = ~SPACE[data]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        last = inside.copy()
        last[:-1] &= ~inside[1:]
        edges = offsets[1:-1]
        edges = edges[(edges > 0) & (edges < len(data))]
        first[edges] = inside[edges]
        last[edges - 1] = inside[edges - 1]
        self.starts = np.flatnonzero(first)
        self.ends = np.flatnonzero(last) + 1
        self.rows = np.searchsorted(self.starts, offsets)
        self.lower = lower

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, the same in every process."""
        return byte_range_hashes(self.data, self.starts, self.ends, self.lower)


def ngrams(words: np.ndarray, rows: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words within a row, and the row of each."""
    if len(words) < n:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    count = len(words) - n + 1
    value = words[:count].copy()
    for k in range(1, n):
        value = mix(value * STEP + words[k : count + k])
    row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    whole = row[:count] == row[n - 1 :]
    return value[whole], row[:count][whole]
