"""Token ids in compressed files that can be searched: one wavelet matrix per shard.

A wavelet matrix stores ids as bit-planes, highest bit first. After each plane the ids are
parted by that bit, those with 0 first and each part in its old order. With counts of the ones
before a position (rank) and their inverse (select), one file answers which id stands at a
position, how often an id occurs before a position, and where its n-th occurrence is, without
unpacking the rest.

Documents are written in ascending order of ``doc_id``; one file holds one shard of whole
documents. NULL text counts as empty. Repeated ids keep all their rows, and rows without one come
first. Other columns are ignored, and an empty table gives files without shards.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideline.llm import bpe
from tideline.llm.text import binary_column, blocks

SHARD = "shard long, n_tokens long, doc_ids array<long>, lengths array<long>, zeros array<long>, planes array<binary>, ones array<binary>"
_TEXT_AT_ONCE = 20 << 20
_WORD = 64


class WaveletMatrix:
    """Bit-planes of a sequence of ids with rank and select on every plane."""

    def __init__(self, planes: list[bytes], ones: list[bytes], zeros: list[int], length: int):
        self.planes, self.zeros, self.length = planes, zeros, length
        #: How many ones of a plane come before each of its words.
        self.ones = ones

    @classmethod
    def build(cls, ids: np.ndarray, bits: int) -> WaveletMatrix:
        planes, ones, zeros = [], [], []
        ids = ids.astype(np.uint16 if bits <= 16 else np.uint32)
        for bit in reversed(range(bits)):
            one = (ids & ids.dtype.type(1 << bit)).astype(bool)
            packed = np.packbits(one, bitorder="little")
            planes.append(packed.tobytes())
            words = np.add.reduceat(np.bitwise_count(packed), np.arange(0, len(packed), _WORD), dtype=np.uint32) if len(packed) else packed
            ones.append(np.append(0, np.cumsum(words)).astype("<u4").tobytes())
            low = ids[~one]
            zeros.append(len(low))
            ids = np.concatenate([low, ids[one]])
        return cls(planes, ones, zeros, len(ids))

    def bits(self, plane: int) -> np.ndarray:
        packed = np.frombuffer(self.planes[plane], np.uint8)
        return np.unpackbits(packed, count=self.length, bitorder="little").view(bool)

    def ids(self) -> np.ndarray:
        """All ids in their order."""
        out = np.zeros(self.length, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for plane in reversed(range(len(self.planes))):
            one, value = self.bits(plane), out.dtype.type(1 << (len(self.planes) - 1 - plane))
            wider = np.empty_like(out)
            wider[~one] = out[: self.zeros[plane]]
            wider[one] = out[self.zeros[plane] :] | value
            out = wider
        return out

    def rank(self, plane: int, position: int) -> int:
        """The ones of a plane before ``position``."""
        packed = np.frombuffer(self.planes[plane], np.uint8)
        word, byte = position // (8 * _WORD), position // 8
        count = int(np.frombuffer(self.ones[plane], "<u4")[word]) + int(np.bitwise_count(packed[word * _WORD : byte]).sum())
        return count + (int(packed[byte]) & ((1 << position % 8) - 1)).bit_count() if position % 8 else count

    def select(self, plane: int, one: bool, n: int) -> int:
        """The position of the ``n``-th one or zero (from 0) of a plane."""
        low, high = 0, self.length
        while low < high:
            middle = (low + high) // 2
            ones = self.rank(plane, middle + 1)
            if (ones if one else middle + 1 - ones) > n:
                high = middle
            else:
                low = middle + 1
        return low

    def access(self, position: int) -> int:
        """The id at a position."""
        value = 0
        for plane, zeros in enumerate(self.zeros):
            ones = self.rank(plane, position)
            one = self.rank(plane, position + 1) > ones
            value = 2 * value + one
            position = zeros + ones if one else position - ones
        return value

    def _range(self, token: int, end: int) -> tuple[int, int]:
        begin = 0
        for plane, zeros in enumerate(self.zeros):
            a, b = self.rank(plane, begin), self.rank(plane, end)
            one = token >> (len(self.planes) - 1 - plane) & 1
            begin, end = (zeros + a, zeros + b) if one else (begin - a, end - b)
        return begin, end

    def count(self, token: int, end: int | None = None) -> int:
        """How often an id occurs, or how often before ``end``."""
        if token >> len(self.planes):
            return 0
        begin, end = self._range(token, self.length if end is None else end)
        return end - begin

    def occurrence(self, token: int, n: int) -> int:
        """The position of the ``n``-th occurrence (from 0) of an id."""
        position = self._range(token, self.length)[0] + n
        for plane in reversed(range(len(self.planes))):
            one = bool(token >> (len(self.planes) - 1 - plane) & 1)
            position = self.select(plane, one, position - self.zeros[plane] if one else position)
        return position


def _write_shards(tokenizer: str, end_id: int, bits: int, shard_tokens: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, docs, lengths, held = [], [], [], 0
        numbers = count(TaskContext.get().partitionId() << 32)

        def shard() -> pa.RecordBatch:
            tree = WaveletMatrix.build(np.concatenate(ids), bits)
            row = {
                "shard": next(numbers),
                "n_tokens": tree.length,
                "doc_ids": pa.concat_arrays(docs).to_pylist(),
                "lengths": np.concatenate(lengths),
                "zeros": tree.zeros,
                "planes": tree.planes,
                "ones": tree.ones,
            }
            ints = pa.list_(pa.int64())
            types = [pa.int64(), pa.int64(), ints, ints, ints, pa.list_(pa.binary()), pa.list_(pa.binary())]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), types, strict=True)], names=list(row))

        for block in blocks(batches, size=_TEXT_AT_ONCE):
            coded, at = bpe.encode(tokenizer, block.column("text"), end_id)
            doc_ids, row = block.column("doc_id"), 0
            while row < len(doc_ids):
                stop = int(np.searchsorted(at, at[row] + shard_tokens - held, "right")) - 1
                stop = min(max(stop, row + (not held)), len(doc_ids))
                ids.append(coded[at[row] : at[stop]])
                docs.append(doc_ids.slice(row, stop - row))
                lengths.append(np.diff(at[row : stop + 1]))
                held += int(at[stop] - at[row])
                row = stop
                if row < len(doc_ids):
                    yield shard()
                    ids, docs, lengths, held = [], [], [], 0
        if held:
            yield shard()

    return write


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, end_id: int, bits: int = 16, shard_tokens: int = 1 << 22
) -> None:
    """Encode documents and write their ids to new files in the folder ``path``.

    ``bits`` must hold every id of the tokenizer. A shard ends before the document that would
    take it over ``shard_tokens``; a longer document has a shard of its own.
    """
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards = (
        docs.select("doc_id", "text")
        .repartitionByRange(tasks, "doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(_write_shards(tokenizer, end_id, bits, shard_tokens), SHARD)
    )
    shards.write.option("compression", "zstd").option("maxRecordsPerFile", 1).parquet(path)


def _trees(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, WaveletMatrix]]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i] for name in batch.schema.names}
            yield row, WaveletMatrix(*(row[c].as_py() for c in ("planes", "ones", "zeros", "n_tokens")))


def _read_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row, tree in _trees(batches):
        lengths = np.asarray(row["lengths"].values)
        ends = np.cumsum(lengths)
        ids, n = tree.ids().astype("<u4").view(np.uint8), len(lengths)
        yield pa.RecordBatch.from_arrays(
            [
                row["doc_ids"].values,
                pa.array(np.full(n, row["shard"].as_py())),
                pa.array(ends - lengths),
                pa.array(lengths),
                binary_column(ids, np.append(0, 4 * ends)),
            ],
            names=["doc_id", "shard", "start", "n_tokens", "ids"],
        )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document's ids from the files: doc_id, shard, start in the shard, n_tokens and ids
    (little-endian unsigned 32-bit integers)."""
    return (
        spark.read.schema(SHARD).parquet(path)
        .mapInArrow(_read_ids, "doc_id long, shard long, start long, n_tokens long, ids binary")
    )


def shard_starts(spark: SparkSession, path: str) -> DataFrame:
    """For every shard the number of ids in all shards before it. Shards are numbered in their order.

    One small row per shard is ordered, whatever the size of the files.
    """
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = spark.read.schema(SHARD).parquet(path).select("shard", "n_tokens")
    return shards.select("shard", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("shard_start"))


def find_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """Every occurrence of an id, found by rank and select: doc_id and position in the document."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, tree in _trees(batches):
            at = np.array([tree.occurrence(token, n) for n in range(tree.count(token))], np.int64)
            ends = np.cumsum(np.asarray(row["lengths"].values))
            doc = np.searchsorted(ends, at, "right")
            starts = ends - np.asarray(row["lengths"].values)
            yield pa.RecordBatch.from_arrays(
                [row["doc_ids"].values.take(pa.array(doc)), pa.array(at - starts[doc])], names=["doc_id", "position"]
            )

    return spark.read.schema(SHARD).parquet(path).mapInArrow(find, "doc_id long, position long")
