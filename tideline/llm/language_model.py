"""Score texts with a language model whose word pairs live in a log-frequency Bloom filter.

The model interpolates how often a word follows another with how often it occurs at all. Counts of
pairs are rounded down to powers of two. A pair of level n is put into the filter n times, as
(pair, 1) to (pair, n), so its level is found by asking for one after another until the answer is
no. The filter has a fixed number of bits and is broadcast.

Counts of single words are exact. Those of frequent words are broadcast, at most ``_MOST_WORDS`` of
them; for all others a text keeps the hashes of its words and joins their counts. The filter holds
pairs from the lowest count on at which it has at most ``_MOST_PAIRS``; a text keeps the hashes of
its other pairs too and joins their counts, rounded alike. So these limits don't change the scores.

Letters A-Z count as lower case, and each text ends with an end token. NULL counts as an empty text,
which is the end token alone. Repeated rows are counted and scored each on their own. Without
training texts every word is unknown.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.llm.text import Words, binary_column, blocks, mix, string_buffers
from tideline.sources.storage import stash

_END = np.uint64(0x5851F42D4C957F2D)
_MOST_WORDS = 1 << 21
_MOST_PAIRS = 1 << 24
_FILTER_BITS = 28
_PART_BITS = 10
_PROBES = 4
_LEVELS = 48
#: Pairs outside the filter are looked up in so many turns, each of which needs disk for its share only.
_TURNS = 4
#: Weight of pairs in the interpolation.
_PAIR_WEIGHT = 0.1
#: A pair that a text looks up, and what its count is multiplied with to compare it with the word alone.
_ASKED = np.dtype([("pair", "<u8"), ("weight", "<f4")])


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words with an end token after each text, and the offsets of the texts."""
    words = Words(column, lower=True)
    return np.insert(words.hashes(), words.first[1:], _END), words.first + np.arange(len(words.first))


def _pairs(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + word)


def _before(tokens: np.ndarray) -> np.ndarray:
    """The token before each one; texts begin after an end."""
    return np.append(_END, tokens[:-1]) if len(tokens) else tokens


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The counts of a block's words and pairs, packed by the first bits of their hashes."""
    parts = np.arange((1 << _PART_BITS) + 1, dtype=np.uint64)
    for block in blocks(batches, size=3 << 20):
        tokens = _tokens(block.column("text"))[0]
        for kind, keys in enumerate((tokens, _pairs(_before(tokens), tokens))):
            keys, counts = np.unique(keys, return_counts=True)
            cuts = np.searchsorted(keys >> np.uint64(64 - _PART_BITS), parts)
            columns = [binary_column(x.view(np.uint8), x.itemsize * cuts) for x in (keys, counts.astype("<u4"))]
            n = len(parts) - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(n, kind, np.int32)), pa.array(np.arange(n, dtype=np.int32)), *columns],
                names=["kind", "part", "keys", "counts"],
            )


def _levels(counts: np.ndarray, least: int = 1) -> np.ndarray:
    """1 for counts from ``least`` on, 2 from twice as much on, and so forth; 0 below."""
    return np.where(counts >= least, np.frexp(counts / least)[1], 0)


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[tuple[int, int], list[tuple[bytes, bytes]]] = {}
    for batch in batches:
        for kind, part, keys, counts in zip(*(batch.column(c).to_pylist() for c in range(4)), strict=True):
            held.setdefault((kind, part), []).append((keys, counts))
    for kind, part in list(held):
        keys, counts = zip(*held.pop((kind, part)), strict=True)
        keys, counts = np.frombuffer(b"".join(keys), "<u8"), np.frombuffer(b"".join(counts), "<u4")
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order].astype(np.int64)
        opens = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
        keys, counts = keys[opens], np.add.reduceat(counts, opens) if len(keys) else counts
        row = {
            "kind": kind,
            "part": part,
            "total": int(counts.sum()),
            "levels": np.bincount(_levels(counts), minlength=_LEVELS),
            "keys": keys.tobytes(),
            "counts": counts.astype("<i8").tobytes(),
        }
        types = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.binary(), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), types, strict=True)], names=list(row))


def _unpack(row) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(row["keys"], "<u8"), np.frombuffer(row["counts"], "<i8")


def _places(keys: np.ndarray, level: int, probe: int) -> np.ndarray:
    """The bit for one probe of (key, level), within the part of the filter that the key belongs to."""
    bits = np.uint64(_FILTER_BITS - _PART_BITS)
    salt = np.uint64((level * _PROBES + probe) * 0xD6E8FEB86659FD93 % (1 << 64))
    inner = mix(keys + salt) >> (np.uint64(64) - bits)
    return ((keys >> np.uint64(64 - _PART_BITS)) << bits | inner).astype(np.int64)


class LogFrequencyFilter:
    """Bits that know the level of each key; the answer may be too high, never too low."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits

    def has(self, keys: np.ndarray, level: int) -> np.ndarray:
        found = np.arange(len(keys))
        for probe in range(_PROBES):
            at = _places(keys[found], level, probe)
            found = found[(self.bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1]
        return found

    def levels(self, keys: np.ndarray) -> np.ndarray:
        out, left, level = np.zeros(len(keys), np.int64), np.arange(len(keys)), 1
        while len(left) and level < _LEVELS:
            left = left[self.has(keys[left], level)]
            out[left] = level
            level += 1
        return out


def filter_part(keys: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """The bits of one part of the filter for keys that all belong to it."""
    size = 1 << (_FILTER_BITS - _PART_BITS)
    bits = np.zeros(size, bool)
    for level in range(1, int(levels.max(initial=0)) + 1):
        some = keys[levels >= level]
        for probe in range(_PROBES):
            bits[_places(some, level, probe) & (size - 1)] = True
    return np.packbits(bits, bitorder="little")


def _least(levels: list[int], most: int) -> int:
    """The lowest power of two that at most ``most`` counts reach."""
    level = 1
    while sum(levels[level:]) > most:
        level += 1
    return 1 << (level - 1)


def _deal(batches: Iterator[pa.RecordBatch], turn: int) -> Iterator[pa.RecordBatch]:
    """The pairs that texts look up in one turn, packed by the first bits of their hashes."""
    parts = np.arange(turn, 1 << _PART_BITS, _TURNS)
    for block in blocks(batches, column="pairs"):
        data, at = string_buffers(block.column("pairs"))
        asked = data.view(_ASKED)
        row = np.repeat(np.asarray(block.column("row")), np.diff(at) // _ASKED.itemsize)
        part = (asked["pair"] >> np.uint64(64 - _PART_BITS)).astype(np.int64)
        order = np.flatnonzero(part % _TURNS == turn)
        order = order[np.argsort(part[order], kind="stable")]
        cuts = np.searchsorted(part[order], np.append(parts, 1 << _PART_BITS))
        columns = [binary_column(np.ascontiguousarray(x[order]).view(np.uint8), x.itemsize * cuts) for x in (asked["pair"], asked["weight"], row)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(parts.astype(np.int32)), pa.array(np.ones(len(parts), np.int32)), *columns],
            names=["part", "asks", "keys", "numbers", "rows"],
        )


def _answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the pairs found add to the scores of texts; the counts of a part come before its questions."""
    here, keys, counts = -1, np.zeros(0, np.uint64), np.zeros(0, np.float64)
    for batch in batches:
        rows, gains = [np.zeros(0, np.int64)], [np.zeros(0)]
        for part, asks, pairs, numbers, row in zip(*(batch.column(c) for c in range(5)), strict=True):
            pairs = np.frombuffer(pairs.as_buffer(), "<u8")
            if not asks.as_py():
                here, keys = part.as_py(), pairs
                counts = 2.0 ** (np.frombuffer(numbers.as_buffer(), np.uint8) - 1.0)
            elif part.as_py() == here and len(keys) and len(pairs):
                place = np.minimum(np.searchsorted(keys, pairs), len(keys) - 1)
                found = np.flatnonzero(keys[place] == pairs)
                rows.append(np.frombuffer(row.as_buffer(), "<i8")[found])
                gains.append(np.log10(1 + counts[place[found]] * np.frombuffer(numbers.as_buffer(), "<f4")[found]))
        distinct, which = np.unique(np.concatenate(rows), return_inverse=True)
        total = np.bincount(which, np.concatenate(gains), len(distinct))
        yield pa.RecordBatch.from_arrays([pa.array(distinct), pa.array(total)], names=["row", "gain"])


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        asked = np.empty(batch.num_rows, _ASKED)
        asked["pair"], asked["weight"] = np.asarray(batch.column("pair")).view(np.uint64), np.asarray(batch.column("weight"))
        packed = binary_column(asked.view(np.uint8), _ASKED.itemsize * np.arange(len(asked) + 1))
        yield pa.RecordBatch.from_arrays([batch.column("row"), packed], names=["row", "pairs"])


def _settled(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` stashed, and the shuffle files that led to it given back at once."""
    conf, name = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(name)
    conf.set(name, "true")
    try:
        # Only plans made from here on follow the setting.
        return stash(df.select("*"), purpose)
    finally:
        conf.set(name, before)


def _pair_gains(scored: DataFrame, counts: DataFrame, rare_words: DataFrame, least_pair: int) -> DataFrame:
    """What pairs outside the filter add to the score of each row."""

    def rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                keys, count = _unpack(row)
                few = count < least_pair
                packed = keys[few].tobytes(), _levels(count[few]).astype(np.uint8).tobytes(), b""
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["part"]], pa.int32()), pa.array([0], pa.int32()), *(pa.array([x]) for x in packed)],
                    names=["part", "asks", "keys", "numbers", "rows"],
                )

    schema = "part int, asks int, keys binary, numbers binary, rows binary"
    with_rare = scored.select("row", F.explode("rare_pairs").alias("p")).select("row", "p.*")
    for name, more in (("before", 0), ("word", 1)):
        # Rows without a rare word here stay out of the join, where they would all meet in one task.
        counted = with_rare.join(rare_words.withColumnRenamed("word", name), name)
        counted = counted.withColumn("weight", F.col("weight") / (F.col("count") + more)).select(with_rare.columns)
        with_rare = counted.unionByName(with_rare.where(F.col(name).isNull()))
    with_rare = with_rare.select("row", "pair", "weight").mapInArrow(_pack, "row long, pairs binary")
    asked = scored.select("row", "pairs").unionByName(_settled(with_rare, "rare-pairs"))

    def gains(turn: int) -> DataFrame:
        known = counts.where(f"kind = 1 and part % {_TURNS} = {turn}").select("part", "keys", "counts").mapInArrow(rest, schema)
        dealt = asked.mapInArrow(lambda batches: _deal(batches, turn), schema)
        together = known.unionByName(dealt).repartition("part").sortWithinPartitions("part", "asks")
        return together.mapInArrow(_answer, "row long, gain double").groupBy("row").agg(F.sum("gain").alias("gain"))

    found = reduce(DataFrame.unionByName, [_settled(gains(turn), "pair-gains") for turn in range(_TURNS)])
    return found.groupBy("row").agg(F.sum("gain").alias("gain"))


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """The log10 probability of each text of ``docs`` in the model learned from all of ``training``.

    Returns doc_id, n_tokens, n_known (tokens found in training), train_tokens, base_score (words
    alone, with one added to every count) and score (the model's).
    """
    spark = docs.sparkSession
    counted = training.select("text").mapInArrow(_count, "kind int, part int, keys binary, counts binary")
    counts = _settled(
        counted.repartition("kind", "part").mapInArrow(
            _merge, "kind int, part int, total long, levels array<long>, keys binary, counts binary"
        ),
        "ngram-counts",
    )
    sums = counts.groupBy("kind").agg(F.sum("total"), *(F.sum(F.col("levels")[i]) for i in range(_LEVELS))).collect()
    total, *levels = next((list(r)[1:] for r in sums if r["kind"] == 0), [0] * (_LEVELS + 1))
    pair_levels = next((list(r)[2:] for r in sums if r["kind"] == 1), [0] * _LEVELS)
    kinds = sum(levels)
    least_word = _least(levels, _MOST_WORDS)
    # A pair is never more frequent than its words, so the filter has no pair with a rare word.
    least_pair = max(_least(pair_levels, _MOST_PAIRS), least_word)

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                keys, count = _unpack(row)
                if row["kind"] == 1:
                    levels = _levels(count, least_pair)
                    packed = filter_part(keys[levels > 0], levels[levels > 0]).tobytes(), b""
                else:
                    keep = count >= least_word
                    packed = keys[keep].tobytes(), count[keep].tobytes()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["kind"]], pa.int32()), pa.array([row["part"]], pa.int32()), *(pa.array([x]) for x in packed)],
                    names=["kind", "part", "keys", "counts"],
                )

    bits = np.zeros((1 << _PART_BITS, 1 << (_FILTER_BITS - _PART_BITS - 3)), np.uint8)
    words: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for row in counts.mapInArrow(frequent, "kind int, part int, keys binary, counts binary").toLocalIterator():
        if row["kind"] == 1:
            bits[row["part"]] = np.frombuffer(row["keys"], np.uint8)
        else:
            words[row["part"]] = _unpack(row)
    none = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    known = [np.concatenate(x) for x in zip(none, *(words[p] for p in sorted(words)), strict=True)]
    model = spark.sparkContext.broadcast((bits.ravel(), *known))
    scale = float(np.log10(total + kinds + 1))
    unseen_pair = float(np.log10(1 - _PAIR_WEIGHT))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled, keys, values = model.value
        pairs = LogFrequencyFilter(filled)
        row = TaskContext.get().partitionId() << 40
        for block in blocks(batches, size=1 << 20):
            tokens, at = _tokens(block.column("text"))
            distinct, code = np.unique(tokens, return_inverse=True)
            place = np.minimum(np.searchsorted(keys, distinct), max(len(keys) - 1, 0))
            count = np.where(keys[place] == distinct, values[place], 0) if len(keys) else np.zeros(len(distinct), np.int64)
            own = count[code]
            end = count[np.searchsorted(distinct, _END)]
            before = np.append(end, own[:-1])
            alone = np.log10(own + 1) - scale
            both = np.flatnonzero((own > 0) & (before > 0))
            level = pairs.levels(_pairs(_before(tokens)[both], tokens[both]))
            often = np.where(level > 0, least_pair * 2.0 ** (level - 1), 0)
            smoothed = alone + np.where(before > 0, unseen_pair, 0)
            follows = np.minimum(often / before[both], 1)
            smoothed[both] = np.log10(_PAIR_WEIGHT * follows + (1 - _PAIR_WEIGHT) * 10 ** alone[both])
            rare = own == 0
            offsets = np.append(0, np.cumsum(rare))[at]
            unknown = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(tokens[rare].astype(np.int64)))
            # What a pair's count is divided by; a rare word's part in it is not known yet.
            divisor = np.maximum(before, 1) * np.where(rare, 1.0, own + 1)
            weight = _PAIR_WEIGHT / (1 - _PAIR_WEIGHT) * 10**scale / divisor
            left = np.zeros(len(tokens), bool)
            left[both[level == 0]] = least_pair > 1
            asked = np.empty(int(left.sum()), _ASKED)
            previous = _before(tokens)
            asked["pair"], asked["weight"] = _pairs(previous[left], tokens[left]), weight[left]
            asked = binary_column(asked.view(np.uint8), _ASKED.itemsize * np.append(0, np.cumsum(left))[at])
            partly = (rare | (before == 0)) & (least_word > 1)
            fields = {
                "pair": pa.array(_pairs(previous[partly], tokens[partly]).view(np.int64)),
                "weight": pa.array(weight[partly]),
                "before": pa.array(previous[partly].view(np.int64), mask=before[partly] > 0),
                "word": pa.array(tokens[partly].view(np.int64), mask=~rare[partly]),
            }
            rare_pairs = pa.ListArray.from_arrays(
                pa.array(np.append(0, np.cumsum(partly))[at], pa.int32()), pa.StructArray.from_arrays(list(fields.values()), list(fields))
            )
            sums = [np.add.reduceat(x, at[:-1]) for x in ((~rare).astype(np.int64), alone, smoothed)]
            numbers = pa.array(np.arange(row, row + len(block)))
            row += len(block)
            yield pa.RecordBatch.from_arrays(
                [numbers, block.column("doc_id"), pa.array(np.diff(at)), *map(pa.array, sums), unknown, asked, rare_pairs],
                names=["row", "doc_id", "n_tokens", "n_known", "base_score", "score", "rare", "pairs", "rare_pairs"],
            )

    scored = stash(
        docs.select("doc_id", "text").mapInArrow(
            score,
            "row long, doc_id long, n_tokens long, n_known long, base_score double, score double, rare array<long>, "
            "pairs binary, rare_pairs array<struct<pair: long, weight: double, before: long, word: long>>",
        ),
        "text-scores",
    )
    model.destroy()

    def rare_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                keys, count = _unpack(row)
                rare = count < least_word
                yield pa.RecordBatch.from_arrays([pa.array(keys[rare].astype(np.int64)), pa.array(count[rare])], names=["word", "count"])

    counted = counts.where("kind = 0").select("keys", "counts").mapInArrow(rare_counts, "word long, count long")
    more = (
        scored.select("row", F.explode("rare").alias("word")).groupBy("row", "word").agg(F.count("*").alias("times"))
        .join(counted, "word").groupBy("row")
        .agg(F.sum("times").alias("more_known"), F.sum(F.col("times") * F.log10(F.col("count") + 1)).alias("more"))
    )
    scores = scored.join(more, "row", "left").withColumn("gain", F.lit(0.0))
    if least_pair > 1:
        scores = scores.drop("gain").join(_pair_gains(scored, counts, counted, least_pair), "row", "left")
    return scores.na.fill(0, ["more_known", "more", "gain"]).select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.col("more_known")).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.col("more")).alias("base_score"),
        (F.col("score") + F.col("more") + F.col("more_known") * unseen_pair + F.col("gain")).alias("score"),
    )
