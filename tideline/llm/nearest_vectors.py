"""Nearest vectors by multi-index hashing.

Vectors get binary codes from learned rotations. A code is split into substrings of eight bits, and
every substring has an index of its own. Codes that differ in at most r bits differ in some
substring by no more than its share of r, so probing all near values of each substring finds every
code within r. Those are then ranked by the inner product of the original vectors.

For inner products of vectors of unequal length, one more component fills every stored vector up to
the largest length. The radius is learned with the rotations; where it finds too few, it is widened.

Vectors that are NULL, zero, of another length than most, or hold a NULL or a number that is not
finite take no part, nor do rows without a ``vec_id``. Of equal vectors only as many stay in the index as a result can hold, those
with the smallest ids, which outrank the others. Repeated rows count once; different vectors with one
``vec_id`` are neighbours of their own, and as a query the smallest of them counts. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_INDEXED = 1 << 15
_ASKED = 1 << 9
#: So many tasks share the queries to one part of the index.
_COPIES = 4
_BITS = 8
_NEAR = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8))


@dataclass
class CodeModel:
    """Rotations that turn vectors into bits, the largest length, and a radius in bits."""

    rotation: np.ndarray
    longest: float
    radius: int = 0

    def codes(self, vectors: np.ndarray, stored: bool) -> np.ndarray:
        more = np.sqrt(np.maximum(self.longest**2 - (vectors**2).sum(1), 0)) if stored else np.zeros(len(vectors))
        return np.packbits(np.column_stack([vectors, more]) @ self.rotation > 0, axis=1)


def _rotation(vectors: np.ndarray, seed: int, rounds: int = 30) -> np.ndarray:
    """A rotation after which the vectors lie close to the corners of a cube."""
    _, axes = np.linalg.eigh(vectors.T @ vectors)
    axes = axes[:, ::-1][:, : vectors.shape[1] // _BITS * _BITS or vectors.shape[1]]
    turned = vectors @ axes
    rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(axes.shape[1],) * 2))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(turned.T @ np.where(turned @ rotation > 0, 1.0, -1.0))
        rotation = left @ right
    return axes @ rotation


def fit_codes(sample: np.ndarray, longest: float, top: int, recall: float = 0.98, rotations: int = 2) -> CodeModel:
    """Learn codes from a sample, and the radius that holds ``recall`` of its nearest vectors."""
    more = np.sqrt(np.maximum(longest**2 - (sample**2).sum(1), 0))
    filled = np.column_stack([sample, more])
    model = CodeModel(np.column_stack([_rotation(filled, seed) for seed in range(rotations)]), longest)
    asked = sample[:: max(1, len(sample) // 500)]
    stored, codes = model.codes(sample, True), model.codes(asked, False)
    nearest = np.argsort(-(asked @ sample.T), axis=1)[:, 1 : top + 1]
    away = np.bitwise_count(stored[nearest] ^ codes[:, None]).sum(2)
    model.radius = int(np.quantile(away, recall)) if away.size else 0
    return model


class MultiIndex:
    """An index for each substring of the codes."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.order = np.argsort(codes, axis=0, kind="stable")
        self.sizes = np.stack([np.bincount(c, minlength=256) for c in codes.T]) if len(codes) else np.zeros((codes.shape[1], 256), int)

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """All codes that differ from ``code`` in at most ``radius`` bits."""
        share, rest = divmod(radius, len(code))
        found = np.zeros(len(self.codes), bool)
        for i, value in enumerate(code):
            probed = _NEAR[value] <= (share if i <= rest else share - 1)
            found[self.order[np.repeat(probed, self.sizes[i]), i]] = True
        which = np.flatnonzero(found)
        return which[np.bitwise_count(self.codes[which] ^ code).sum(1) <= radius]


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[int, list] = {}
    for batch in batches:
        blocks = np.asarray(batch.column("block"))
        vectors = np.asarray(batch.column("embedding").flatten()).reshape(len(blocks), -1)
        ids = np.asarray(batch.column("vec_id"))
        for block in np.unique(blocks):
            held.setdefault(int(block), []).append((ids[blocks == block], vectors[blocks == block]))
    for block, parts in held.items():
        ids, vectors = (np.concatenate(x) for x in zip(*parts, strict=True))
        packed = [pa.array([x.tobytes()]) for x in (ids.astype("<i8"), vectors.astype("<f4"))]
        yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), *packed], names=["block", "ids", "vectors"])


def _blocks(rows: DataFrame, size: int) -> tuple[DataFrame, int]:
    """The rows as packed blocks of about ``size`` vectors, and the number of blocks."""
    number = max(1, -(-rows.count() // size))
    block = F.pmod(F.xxhash64("vec_id"), F.lit(number)).cast("int").alias("block")
    packed = rows.select("vec_id", "embedding", block).repartition(number, "block")
    return packed.mapInArrow(_pack, "block int, ids binary, vectors binary"), number


def nearest_vectors(rows: DataFrame, queries: DataFrame, top: int = 20, sample: int = 20_000) -> DataFrame:
    """For each of ``queries`` its ``top`` rows of largest inner product, itself left out.

    Both have vec_id and embedding. Codes are learned from at most ``sample`` vectors, those with
    the lowest hashes of their ids; all are indexed. Returns query_id, rank, vec_id and score.
    """
    good = F.expr(
        "vec_id is not null and exists(embedding, x -> x != 0) and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < float('infinity'))"
    )
    result = "query_id long, vec_id long, score double"
    usual = rows.where(good).groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if usual is None:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows, queries = (x.where(good & (F.size("embedding") == usual["n"])).select("vec_id", "embedding") for x in (rows, queries))
    length = F.expr("aggregate(embedding, 0D, (s, x) -> s + double(x) * double(x))")
    longest = float(rows.agg(F.sqrt(F.max(length))).first()[0])
    chosen = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).toArrow()["embedding"].to_pylist()
    model = rows.sparkSession.sparkContext.broadcast(fit_codes(np.array(chosen, np.float64), longest, top))

    equal = Window.partitionBy("embedding").orderBy("vec_id")
    repeated = F.lag("vec_id").over(equal).eqNullSafe(F.col("vec_id"))
    rows = rows.select("*", F.dense_rank().over(equal).alias("copy"), repeated.alias("repeated"))
    index, parts = _blocks(rows.where((F.col("copy") <= top + 1) & ~F.col("repeated")), _INDEXED)
    asked, _ = _blocks(queries.groupBy("vec_id").agg(F.min("embedding").alias("embedding")), _ASKED)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each part of the index comes before the queries to it."""
        codes, width, part = model.value, usual["n"], None
        for batch in batches:
            for row in batch.to_pylist():
                some_ids = np.frombuffer(row["ids"], "<i8")
                some = np.frombuffer(row["vectors"], "<f4").reshape(-1, width).astype(np.float64)
                if not row["asks"]:
                    part, ids, vectors = row["part"], some_ids, some
                    tables = MultiIndex(codes.codes(vectors, True))
                    continue
                if row["part"] != part:
                    continue  # no vector fell into this part
                out = []
                for query, vector, code in zip(some_ids, some, codes.codes(some, False), strict=True):
                    radius, enough = codes.radius, min(top, int((ids != query).sum()))
                    while True:
                        near = tables.within(code, radius)
                        near = near[ids[near] != query]
                        if len(near) >= enough:
                            break
                        radius += _BITS
                    score = (vectors[near] * vector).sum(1)
                    best = np.lexsort((ids[near], -score))[:top]
                    out.append((np.full(len(best), query), ids[near][best], score[best]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(x)) for x in zip(*out, strict=True)], names=["query_id", "vec_id", "score"]
                )

    # Queries go to the index: they are fewer, and each part is built only once for a copy.
    copy = F.explode(F.sequence(F.lit(0), F.lit(_COPIES - 1)))
    stored = index.select(F.col("block").alias("part"), copy.alias("copy"), F.lit(0).alias("asks"), "ids", "vectors")
    every = F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    asking = asked.select(every.alias("part"), (F.col("block") % _COPIES).alias("copy"), F.lit(1).alias("asks"), "ids", "vectors")
    met = stored.unionByName(asking).repartition(parts * _COPIES, "part", "copy").sortWithinPartitions("part", "copy", "asks")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = met.mapInArrow(search, result).withColumn("rank", F.row_number().over(best))
    return found.where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")
