"""Compress vectors to a few bytes each: product quantisation with an exact tree search.

Vectors are cut into equal parts, and each part becomes the number of the nearest entry in the
codebook of its position. Codebooks are learned over all vectors in a fixed number of rounds. All of
it is whole-number arithmetic on ``floor(scale * x)``, so the result doesn't depend on how rows are
spread over tasks.

The nearest entry is found with a tree over the codebook (a GNAT: Brin, "Near neighbor search in large
metric spaces", 1995). A node holds split points and, for each pair of a split point and a subtree, the
smallest and largest distance between them. By the triangle inequality the distances of a query to the
split points rule out whole subtrees. Roots are rounded in the subtree's favour, and only subtrees that
are strictly farther go; what remains is compared by whole squared distances, ties to the lower index.

Left out are vectors that are NULL, hold NULL, NaN or infinite components or some too large for 64-bit
distances, or differ from the most common length. Repeated rows each count and each return. A table
without usable vectors gives no rows and no codebooks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, FloatType, LongType, StructType

from tideline.sources.storage import stash

_SPLITS = 4
_ROUNDING = 2.0**-48  # far more than the error of a root or a difference of roots


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between all rows of ``a`` and all rows of ``b``."""
    return ((a[:, None] - b[None]) ** 2).sum(2)


@dataclass
class DistanceTree:
    """A node: the numbers of its split points, its subtrees, and the least and greatest distance from
    each split point (row) to each subtree (column)."""

    points: np.ndarray
    subtrees: list[DistanceTree | None]
    least: np.ndarray
    greatest: np.ndarray

    @classmethod
    def build(cls, entries: np.ndarray, members: np.ndarray) -> DistanceTree:
        """A tree over the rows ``members`` of ``entries``. Split points are chosen far from each other."""
        chosen = [0]
        apart = _squares(entries[members], entries[members])
        while len(chosen) < min(_SPLITS, len(members)):
            left = apart[:, chosen].min(1)
            left[chosen] = -1
            chosen.append(int(left.argmax()))
        chosen.sort()
        rest = np.setdiff1d(np.arange(len(members)), chosen)
        owner = apart[rest][:, chosen].argmin(1)
        groups = [rest[owner == i] for i in range(len(chosen))]
        roots = [np.sqrt(apart[chosen][:, g]) for g in groups]
        return cls(
            members[chosen],
            [cls.build(entries, members[g]) if len(g) else None for g in groups],
            np.stack([r.min(1, initial=np.inf) for r in roots], 1),
            np.stack([r.max(1, initial=0) for r in roots], 1),
        )

    def search(self, entries: np.ndarray, x: np.ndarray, rows: np.ndarray, best: np.ndarray, which: np.ndarray) -> None:
        """Improve ``best`` (squared distance) and ``which`` (entry) for the ``rows`` of ``x``."""
        found = _squares(x[rows], entries[self.points])
        nearest = found.argmin(1)
        square, entry = found.min(1), self.points[nearest]
        better = (square < best[rows]) | ((square == best[rows]) & (entry < which[rows]))
        best[rows[better]], which[rows[better]] = square[better], entry[better]
        roots = np.sqrt(found)
        for i, subtree in enumerate(self.subtrees):
            if subtree is not None:
                gap = np.maximum(roots - self.greatest[:, i], self.least[:, i] - roots)
                gap -= _ROUNDING * (roots + self.greatest[:, i])
                near = gap.max(1) <= np.sqrt(best[rows]) * (1 + _ROUNDING)
                if near.any():
                    subtree.search(entries, x, rows[near], best, which)


class Codebooks:
    """The entries of every part (``values``: part, entry, component) and how to use them."""

    def __init__(self, values: np.ndarray, scale: int):
        self.values, self.scale = values, scale
        self.trees = [DistanceTree.build(v, np.arange(len(v))) for v in values]

    def cut(self, vectors: pa.Array) -> np.ndarray:
        """The vectors as whole numbers: part, row, component."""
        flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        parts, _, width = self.values.shape
        whole = np.floor(flat * self.scale).astype(np.int64)
        return whole.reshape(-1, parts, width).transpose(1, 0, 2)

    def encode(self, vectors: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The cut vectors, the entry nearest to each part (part, row) and its squared distance."""
        cut = self.cut(vectors)
        best = np.full(cut.shape[:2], np.iinfo(np.int64).max)
        which = np.full(cut.shape[:2], len(self.values[0]))
        for p, tree in enumerate(self.trees):
            tree.search(self.values[p], cut[p], np.arange(cut.shape[1]), best[p], which[p])
        return cut, which, best

    def text(self) -> str:
        """All components by part, entry and place, with commas between them."""
        return ",".join(map(str, self.values.ravel().tolist()))


def _usable(vector: Column, length: int, scale: int) -> Column:
    limit = math.sqrt(2.0**62 / length) / 2 / scale
    fits = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < limit, F.lit(False)))
    return (F.size(vector) == length) & fits


def _moved(vectors: DataFrame, books: Codebooks) -> np.ndarray:
    """The entries after one round: each the mean of its parts, rounded down; unused ones stay."""

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(books.values), np.zeros(books.values.shape[:2], np.int64)
        for batch in batches:
            cut, which, _ = books.encode(batch.column(0))
            for p in range(len(cut)):
                np.add.at(sums[p], which[p], cut[p])
                counts[p] += np.bincount(which[p], minlength=counts.shape[1])
        part, entry = np.nonzero(counts)
        used = [pa.array(x) for x in (part, entry, counts[part, entry])]
        yield pa.RecordBatch.from_arrays([*used, pa.array(list(sums[part, entry]), pa.list_(pa.int64()))], names=["part", "entry", "n", "sums"])

    places = vectors.mapInArrow(totals, "part long, entry long, n long, sums array<long>")
    added = places.select("part", "entry", "n", F.posexplode("sums").alias("place", "value"))
    means = added.groupBy("part", "entry", "place").agg(F.sum("value").alias("value"), F.sum("n").alias("n"))
    values = books.values.copy()
    for row in means.toLocalIterator():
        values[row["part"], row["entry"], row["place"]] = row["value"] // row["n"]
    return values


def fit_codebooks(
    rows: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096
) -> tuple[DataFrame, Codebooks | None]:
    """The usable rows of ``rows`` (vec_id, embedding and others) and codebooks learned from all of them.

    Codebooks start as the parts of the vectors with the smallest ``vec_id``.
    """
    if not 0 < entries <= 256:
        raise ValueError(f"a code of one byte takes 1 to 256 entries, not {entries}")
    lengths = rows.where("size(embedding) > 0").groupBy(F.size("embedding").alias("length")).count()
    common = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    if common is None:
        return rows.where(F.lit(False)), None
    length = common["length"]
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    kept = stash(rows.where(_usable(F.col("embedding"), length, scale)), "vectors")
    first = kept.select("vec_id", "embedding").orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries).collect()
    if not first:
        return kept, None
    empty = Codebooks(np.zeros((parts, 1, length // parts), np.int64), scale)
    books = Codebooks(empty.cut(pa.array([r["embedding"] for r in first])), scale)
    for _ in range(rounds):
        books = Codebooks(_moved(kept.select("embedding"), books), scale)
    return kept, books


def encode_vectors(kept: DataFrame, books: Codebooks | None) -> DataFrame:
    """``kept`` with ``code`` (one byte for each part) and ``error`` (squared distance to the vector that
    the code stands for) in place of the vector. Columns of these names are replaced."""
    others = kept.drop("embedding", "code", "error").schema
    schema = StructType([*others.fields]).add("code", BinaryType()).add("error", LongType())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, which, square = books.encode(batch.column("embedding"))
            codes = [row.tobytes() for row in which.T.astype(np.uint8)]
            new = [pa.array(codes, pa.binary()), pa.array(square.sum(0))]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others.names), *new], names=schema.names)

    return kept.select(*others.names, "embedding").mapInArrow(encode, schema)


def decode_vectors(coded: DataFrame, books: Codebooks) -> DataFrame:
    """``coded`` with the vector that each code stands for as ``embedding``. A NULL code gives NULL."""
    coded = coded.drop("embedding")
    schema = StructType([*coded.schema.fields]).add("embedding", ArrayType(FloatType()))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = np.arange(len(books.values))
        for batch in batches:
            codes = batch.column("code").to_pylist()
            vectors = [None if c is None else books.values[part, list(c)].ravel() / books.scale for c in codes]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(vectors, pa.list_(pa.float32()))], names=schema.names)

    return coded.mapInArrow(decode, schema)
