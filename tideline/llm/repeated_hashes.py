"""Which hashes occur more than once in a corpus, in bit arrays of fixed size.

Each hash has a slot; a slot's bit is set if two or more hashes fell into it. So the array may call
a single hash repeated, but never a repeated one single. Its size doesn't depend on the corpus, which
makes it safe to broadcast; the more hashes there are, the less it rules out.

Hashes may stand for contents, which have hashes of their own. A second array then tells which slots
hold different contents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tideline.llm.text import binary_column, blocks

_SLOTS = 28
_SEGMENTS = 8
_INNER = _SLOTS - _SEGMENTS
_SEGMENT_SIZE = (1 << _INNER) // 8


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _SLOTS)).astype(np.int64)


class RepeatedHashes:
    """The bit arrays. They stay compressed until a worker receives them: most of their bits are alike."""

    def __init__(self, segments: list[tuple[bytes, bytes]]):
        self.segments = segments

    def __getstate__(self) -> list[tuple[bytes, bytes]]:
        return self.segments

    def __setstate__(self, segments: list[tuple[bytes, bytes]]) -> None:
        unpack = lambda x: np.frombuffer(pa.decompress(x, _SEGMENT_SIZE, "zstd", asbytes=True), np.uint8)
        self.bits = [np.concatenate([unpack(x[which]) for x in segments]) for which in (0, 1)]

    def _is_set(self, which: int, hashes: np.ndarray) -> np.ndarray:
        slots = _slots(hashes)
        return (self.bits[which][slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 == 1

    def has(self, hashes: np.ndarray) -> np.ndarray:
        """Whether each hash may occur more than once."""
        return self._is_set(0, hashes)

    def differ(self, hashes: np.ndarray) -> np.ndarray:
        """Whether each hash may stand for different contents."""
        return self._is_set(1, hashes)


def _compressed(bits: np.ndarray) -> bytes:
    return pa.compress(bits.tobytes(), "zstd", asbytes=True)


def _packed(hashes: np.ndarray, contents: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """The slots in ascending order, each with the first bits of its content if there are any, and
    where each segment of slots begins."""
    slots = _slots(hashes)
    if contents is None:
        slots = np.sort(slots.astype(np.uint32))
        keys = slots % np.uint32(1 << _INNER)
    else:
        order = np.lexsort((contents, slots))
        slots = slots[order]
        keys = slots.astype(np.uint64) << np.uint64(64 - _INNER) | contents[order] >> np.uint64(_INNER)
    return keys, np.searchsorted(slots, np.arange((1 << _SEGMENTS) + 1) << _INNER)


class _Segment:
    """The slots of one segment: filled, filled again, and filled with different contents."""

    def __init__(self) -> None:
        self.filled, self.again, self.mixed = (np.zeros(1 << _INNER, bool) for _ in range(3))
        self.content = np.zeros(1 << _INNER, np.uint64)

    def add(self, keys: np.ndarray) -> None:
        with_content = keys.itemsize == 8
        slots = (keys >> np.uint64(64 - _INNER)).astype(np.int64) if with_content else keys
        twice, before = slots[1:] == slots[:-1], self.filled[slots]
        self.again[slots[before]] = True
        self.again[slots[1:][twice]] = True
        if with_content:
            self.mixed[slots[before & (self.content[slots] != keys)]] = True
            self.mixed[slots[1:][twice & (keys[1:] != keys[:-1])]] = True
            self.content[slots] = keys
        self.filled[slots] = True


def repeated_hashes(
    docs: DataFrame,
    hashes: Callable[[pa.Array], tuple[np.ndarray, np.ndarray | None]],
    text_at_once: int = 4 << 20,
) -> RepeatedHashes:
    """The bit arrays for what ``hashes`` takes from blocks of the column ``text``: hashes, and the
    hashes of their contents or None."""
    segments = np.arange(1 << _SEGMENTS, dtype=np.int32)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, size=text_at_once):
            keys, cuts = _packed(*hashes(block.column("text")))
            packed = binary_column(keys.view(np.uint8), keys.itemsize * cuts)
            wide = pa.array(np.full(len(segments), keys.itemsize == 8))
            yield pa.RecordBatch.from_arrays([pa.array(segments), wide, packed], names=["segment", "wide", "keys"])

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in range(3)), strict=True))
        for number, parts in groupby(rows, lambda row: row[0]):
            segment = _Segment()
            for _, wide, keys in parts:
                segment.add(np.frombuffer(keys, "<u8" if wide else "<u4"))
            bits = [pa.array([_compressed(np.packbits(x, bitorder="little"))]) for x in (segment.again, segment.mixed)]
            yield pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), *bits], names=["segment", "again", "mixed"])

    found = docs.select("text").mapInArrow(find, "segment int, wide boolean, keys binary")
    marked = found.repartition("segment").sortWithinPartitions("segment").mapInArrow(mark, "segment int, again binary, mixed binary")
    none = _compressed(np.zeros(_SEGMENT_SIZE, np.uint8))
    marks = {row["segment"]: (bytes(row["again"]), bytes(row["mixed"])) for row in marked.toLocalIterator()}
    return RepeatedHashes([marks.get(n, (none, none)) for n in range(len(segments))])
