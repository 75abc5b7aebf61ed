"""Pack documents into training sequences of fixed length, online and in bounded space.

Every partition keeps a fixed number of open windows. A document fills whole sequences first;
what remains of it goes to the open window that it fills best. When it fits into none, the
fullest window is closed and a new one opened. The windows still open at the end of a partition
are merged: their pieces are laid end to end and cut where a sequence is full, and the last
tokens go to sequences whose lengths are powers of two, which need no padding.

Rows: NULL text counts as empty, so such a document consists of its end token alone. Repeated
rows are packed each on their own. Other columns of the input are ignored. An empty table gives
an empty result.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.llm import bpe
from tideline.llm.text import blocks
from tideline.sources.storage import stash

SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long,"
    " sequence_id long, offset long, ids binary"
)
_NAMES = [x.split()[0] for x in SCHEMA.split(",")]
_TEXT_AT_ONCE = 8 << 20
_MERGED = 1 << 62


def _batch(rows: list[tuple], more: tuple[str, ...] = ()) -> pa.RecordBatch:
    types = [pa.int64()] * 7 + [pa.binary()] + [pa.bool_()] * len(more)
    columns = list(zip(*rows, strict=True)) or [()] * len(types)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=[*_NAMES, *more]
    )


class OpenWindows:
    """A fixed number of windows being filled, ordered by the room that is left in them."""

    def __init__(self, count: int, size: int):
        self.count, self.size = count, size
        self.room: list[tuple[int, int]] = []
        self.pieces: dict[int, list] = {}
        self.opened = 0

    def place(self, piece, length: int) -> list | None:
        """Put a piece into the window it fills best; the pieces of a window closed for it."""
        closed = None
        at = bisect_left(self.room, (length, -1))
        if at < len(self.room):
            room, window = self.room.pop(at)
        else:
            if len(self.room) == self.count:
                closed = self.pieces.pop(self.room.pop(0)[1])
            room, window = self.size, self.opened
            self.opened += 1
            self.pieces[window] = []
        self.pieces[window].append(piece)
        if room > length:
            insort(self.room, (room - length, window))
        else:
            full = self.pieces.pop(window)
            return full if closed is None else closed + [None] + full
        return closed


def _pack_partition(tokenizer: str, end_id: int, size: int, windows: int, keep_ids: bool):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 40
        waiting = OpenWindows(windows, size)
        rows: list[tuple] = []

        def close(pieces: list, is_open: bool = False) -> None:
            nonlocal sequence
            offset = 0
            for piece in pieces:
                if piece is None:
                    sequence, offset = sequence + 1, 0
                    continue
                doc, start, ids, total = piece
                kept = ids if keep_ids or is_open else None
                rows.append((doc, start, len(ids) // 4, zlib.crc32(ids), total, sequence, offset, kept, is_open))
                offset += len(ids) // 4
            sequence += 1

        for block in blocks(batches, size=_TEXT_AT_ONCE):
            ids, at = bpe.encode(tokenizer, block.column("text"), end_id)
            data = ids.astype("<u4", copy=False).tobytes()
            del ids
            for doc, begin, end in zip(block.column("doc_id").to_pylist(), at[:-1].tolist(), at[1:].tolist(), strict=True):
                total = end - begin
                rest = total % size
                for start in range(0, total - rest, size):
                    close([(doc, start, data[4 * (begin + start) : 4 * (begin + start + size)], total)])
                if rest:
                    closed = waiting.place((doc, total - rest, data[4 * (end - rest) : 4 * end], total), rest)
                    if closed:
                        close(closed)
            del data
            batch = _batch(rows, ("is_open",))
            rows.clear()
            yield batch
            del batch
        for pieces in waiting.pieces.values():
            close(pieces, is_open=True)
        yield _batch(rows, ("is_open",))

    return pack


def _merge_open(size: int, keep_ids: bool):
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = _MERGED + (TaskContext.get().partitionId() << 40)
        waiting: list[tuple] = []
        held = 0

        def cut(length: int) -> list[tuple]:
            """The first ``length`` waiting tokens as one sequence."""
            nonlocal held, sequence
            rows, offset = [], 0
            while offset < length:
                doc, start, ids, total = waiting.pop(0)
                taken = ids[: 4 * (length - offset)]
                n = len(taken) // 4
                rows.append((doc, start, n, zlib.crc32(taken), total, sequence, offset, taken if keep_ids else None))
                if len(taken) < len(ids):
                    waiting.insert(0, (doc, start + n, ids[len(taken) :], total))
                offset += n
            held -= length
            sequence += 1
            return rows

        for batch in batches:
            rows = []
            for doc, start, ids, total in zip(
                *(batch.column(c).to_pylist() for c in ("doc_id", "start", "ids", "doc_tokens")), strict=True
            ):
                waiting.append((doc, start, ids, total))
                held += len(ids) // 4
                while held >= size:
                    rows += cut(size)
            yield _batch(rows)
        rows = []
        while held:
            rows += cut(1 << (held.bit_length() - 1))
        yield _batch(rows)

    return merge


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int = 0,
    size: int = 1024,
    windows: int = 64,
    keep_ids: bool = True,
) -> DataFrame:
    """Sequences of at most ``size`` tokens, one row for each piece of a document.

    ``tokenizer`` is the definition read by ``bpe.read_tokenizer``; ``end_id`` follows each
    document. A row tells the document, where in it the piece starts, its length, its place in
    its sequence, and with ``keep_ids`` its token ids as little-endian unsigned 32-bit integers.
    A sequence is to be padded to ``size`` unless its length is a power of two.
    """
    pieces = stash(
        docs.select("doc_id", "text").mapInArrow(
            _pack_partition(tokenizer, end_id, size, windows, keep_ids), SCHEMA + ", is_open boolean"
        ),
        "packed",
    )
    left = pieces.where("is_open").drop("is_open")
    tasks = max(1, pieces.rdd.getNumPartitions() * windows // 4096)
    merged = left.repartition(tasks, "sequence_id").mapInArrow(_merge_open(size, keep_ids), SCHEMA)
    return pieces.where(~F.col("is_open")).drop("is_open").unionByName(merged)
