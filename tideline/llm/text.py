"""Words of many texts at once, as arrays over one UTF-8 buffer.

Operators that look at every word of a corpus receive Arrow batches. ``Words`` finds the words
of a whole batch with a few passes over its bytes, and hashes each word without creating a
Python string. A word is a longest run of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return, so no multi-byte character is ever cut.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: Odd multipliers of the polynomial hashes.
BASE, OTHER_BASE = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F
_SPANS_AT_ONCE = 1 << 16
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        known = _powers[base] = np.multiply.accumulate(steps)
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finishing steps of splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray, base: int = BASE) -> np.ndarray:
    """Hash of ``values[s:e]`` for every pair of ``start`` and ``end``; equal spans hash alike.

    Another odd ``base`` gives hashes that are independent of these. Spans should come in ascending order:
    a number of them are hashed at once, together with only the values that they reach over.
    """
    out = np.empty(len(start), np.uint64)
    for at in range(0, len(start), _SPANS_AT_ONCE):
        some = slice(at, at + _SPANS_AT_ONCE)
        first = int(start[some].min())
        low, high = start[some] - first, end[some] - first
        part = values[first : first + int(high.max())]
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * powers(base, len(part)), out=total[1:])
        inverse = powers(pow(base, -1, 1 << 64), len(part) + 1)
        out[some] = mix((total[high] - total[low]) * inverse[low])
    return out


def string_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its rows; NULL counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)
    at = at[column.offset : column.offset + len(column) + 1].astype(np.int64)
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


class Words:
    """The words of a string column.

    ``start`` and ``end`` are byte positions in ``data``; the words of row ``i`` are those from
    ``first[i]`` up to ``first[i + 1]``. ``apart`` tells for each byte whether it separates words.
    """

    def __init__(self, column: pa.Array, lower: bool = False, apart: np.ndarray = _SPACE):
        self.data, self.offsets = string_buffers(column)
        if lower:
            self.data = _LOWER[self.data]
        inside = ~apart[self.data]
        edge = np.zeros(len(inside) + 1, bool)
        edge[1:-1] = inside[1:] != inside[:-1]
        edge[self.offsets] = True
        opens, closes = edge[:-1] & inside, edge[1:] & inside
        self.start, self.end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        self.first = np.searchsorted(self.start, self.offsets)

    def __len__(self) -> int:
        return len(self.start)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def rows(self) -> np.ndarray:
        """The row that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.start, self.end)


def blocks(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = 4 << 20
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that one block holds about ``size`` bytes of text, or one longer row."""
    for batch in batches:
        at = string_buffers(batch.column(column))[1]
        row = 0
        while row < batch.num_rows:
            stop = int(np.searchsorted(at, at[row] + size, "right")) - 1
            stop = min(max(stop, row + 1), batch.num_rows)
            yield batch.slice(row, stop - row)
            row = stop


def ragged(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The indices ``start[i] .. start[i] + length[i] - 1`` of all ``i``, one after another."""
    ends = np.cumsum(length)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(start - (ends - length), length)


def binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary column over ``data``, cut at byte ``offsets``."""
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(np.ascontiguousarray(offsets, np.int64)), pa.py_buffer(np.ascontiguousarray(data))],
    ).cast(pa.binary())
