"""Toxicity of documents from two Kneser-Ney models over the spelling of words.

One model is counted on toxic, one on ordinary documents. Both predict each byte of a word from
the five before it and discount what they have seen; the freed probability goes to shared backoff
counts: in how many contexts of either class a shorter run of bytes ends that way. So an insult is
known by its stem, whatever its ending, and rare spellings weigh nothing in either direction.

An expression is up to three words in a row. Its toxicity is the difference of its two
log-likelihoods per word, that of a document is its highest one. A logistic curve, fitted on
labelled documents that were not counted, turns it into a score from 0 to 1.

NULL and empty texts get the score of an expression that is equally likely in both classes. If
the labels know one class alone, every score is 0. Repeated rows are scored alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from tideline.llm.labelled import labelled_sample
from tideline.llm.text import Words, blocks, ragged
from tideline.sources.storage import stash

_BEFORE = 5
_DISCOUNT = 0.75
_EXPRESSION = 3


@dataclass
class ToxicityModel:
    """Log-likelihood differences of runs of six bytes and, for runs not counted, of their contexts."""

    runs: np.ndarray
    run_weights: np.ndarray
    contexts: np.ndarray
    context_weights: np.ndarray
    slope: float = 0.0
    shift: float = 0.0

    def word_weights(self, runs: np.ndarray) -> np.ndarray:
        weights = _look_up(self.contexts, self.context_weights, runs >> np.uint64(8), 0.0)
        return _look_up(self.runs, self.run_weights, runs, weights)

    def score(self, toxicity: np.ndarray) -> np.ndarray:
        if not len(self.runs):
            return np.zeros(len(toxicity))
        return 1 / (1 + np.exp(-np.clip(self.slope * toxicity + self.shift, -500, 500)))


def _look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, otherwise) -> np.ndarray:
    if not len(keys):
        return np.broadcast_to(np.asarray(otherwise, np.float64), wanted.shape)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], otherwise)


def byte_runs(words: Words, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of the chosen words and the space after them, with the bytes before it in one
    integer; and where the runs of each word start."""
    start, length = words.start[which], (words.end - words.start)[which]
    at = np.cumsum(length + 1) - length - 1
    wide = np.full(int((length + 1).sum()) + _BEFORE, 0x20, np.uint8)
    where = ragged(at, length)
    wide[_BEFORE + where] = words.data[ragged(start, length)]
    place = np.arange(len(wide) - _BEFORE) - np.repeat(at, length + 1)
    runs = wide[_BEFORE:].astype(np.uint64)
    for back in range(1, _BEFORE + 1):
        before = np.where(place >= back, wide[_BEFORE - back : len(wide) - back], 0).astype(np.uint64)
        runs |= before << np.uint64(8 * back)
    return runs, at


def _distinct(words: Words) -> tuple[np.ndarray, np.ndarray]:
    _, which, inverse = np.unique(words.hashes(), return_index=True, return_inverse=True)
    return which, inverse


def _count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        words = Words(block.column("text"), lower=True)
        which, inverse = _distinct(words)
        toxic = np.asarray(block.column("toxic"))[words.rows()] == 1
        runs, at = byte_runs(words, which)
        per_word = np.diff(np.append(at, len(runs)))
        keys, place = np.unique(runs, return_inverse=True)
        columns = [pa.array(keys.astype(np.int64))]
        for chosen in (toxic, ~toxic):
            of_word = np.bincount(inverse[chosen], minlength=len(which))
            columns.append(pa.array(np.bincount(place, np.repeat(of_word, per_word), len(keys)).astype(np.int64)))
        yield pa.RecordBatch.from_arrays(columns, names=["run", "toxic", "ordinary"])


def _sums(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """The distinct keys, and each of the values summed by them."""
    distinct, place = np.unique(keys, return_inverse=True)
    return distinct, *(np.bincount(place, v, len(distinct)) for v in values)


def _last(runs: np.ndarray, length: int) -> np.ndarray:
    return runs & np.uint64((1 << 8 * length) - 1)


def _shared_backoff(runs: np.ndarray) -> np.ndarray:
    """For every run, the shared probability of its last byte after all bytes before it but the first."""
    levels, known = {}, runs
    for length in range(_BEFORE, 0, -1):
        known, contexts = _sums(_last(known, length), np.ones(len(known)))
        levels[length] = known, contexts
    probability = np.full(256, 1 / 256)
    below = np.zeros(1, np.uint64)
    for length in range(1, _BEFORE + 1):
        known, contexts = levels[length]
        before, total, kinds = _sums(known >> np.uint64(8), contexts, np.ones(len(known)))
        at = np.searchsorted(before, known >> np.uint64(8))
        lower = probability[np.searchsorted(below, _last(known, length - 1))]
        probability = (np.maximum(contexts - _DISCOUNT, 0) + _DISCOUNT * kinds[at] * lower) / total[at]
        below = known
    return probability[np.searchsorted(below, _last(runs, _BEFORE))]


def fit_counts(runs: np.ndarray, toxic: np.ndarray, ordinary: np.ndarray) -> ToxicityModel:
    """The two models' differences from the counts of runs in each class."""
    order = np.argsort(runs)
    runs, counts = runs[order], (toxic[order].astype(float), ordinary[order].astype(float))
    if not len(runs) or not counts[0].any() or not counts[1].any():
        nothing = np.zeros(0)
        return ToxicityModel(nothing.astype(np.uint64), nothing, nothing.astype(np.uint64), nothing)
    shared, context = _shared_backoff(runs), runs >> np.uint64(8)
    logs, freed = [], []
    for count in counts:
        contexts, total, kinds = _sums(context, count, count > 0)
        kept = np.where(total > 0, _DISCOUNT * kinds / np.maximum(total, 1), 1.0)
        at = np.searchsorted(contexts, context)
        seen = np.maximum(count - _DISCOUNT, 0) / np.maximum(total[at], 1)
        logs.append(np.log(seen + kept[at] * shared))
        freed.append(np.log(kept))
    return ToxicityModel(runs, logs[0] - logs[1], contexts, freed[0] - freed[1])


def document_toxicity(texts: pa.Array, model: ToxicityModel) -> np.ndarray:
    """The highest log-likelihood difference per word of each text's expressions."""
    words = Words(texts, lower=True)
    out = np.zeros(len(texts))
    if not len(words):
        return out
    which, inverse = _distinct(words)
    runs, at = byte_runs(words, which)
    weight = np.add.reduceat(model.word_weights(runs), at)[inverse]
    filled, first = words.counts > 0, words.first[:-1]
    total = np.append(0, np.cumsum(weight))
    last = np.arange(1, len(weight) + 1)
    begin = np.maximum(last - _EXPRESSION, np.repeat(first, words.counts))
    size = np.minimum(np.repeat(words.counts, words.counts), _EXPRESSION)
    out[filled] = np.maximum.reduceat((total[last] - total[begin]) / size, first[filled])
    return out


def _scored(model, column: str):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            found = pa.array(model.value.score(document_toxicity(block.column("text"), model.value)))
            kept = [n for n in block.schema.names if n != column]
            yield pa.RecordBatch.from_arrays([*(block.column(n) for n in kept), found], names=[*kept, column])

    return score


def score_toxicity(docs: DataFrame, model: ToxicityModel, column: str = "toxicity") -> DataFrame:
    """``docs`` with the toxicity of ``text`` from 0 to 1 in ``column``, which replaces one of that name."""
    kept = StructType([f for f in docs.schema if f.name != column])
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.mapInArrow(_scored(shared, column), kept.add(column, DoubleType()))


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve with softened targets, so that they stay finite."""
    ones = y.sum()
    target = np.where(y, (ones + 1) / (ones + 2), 1 / (len(y) - ones + 2))
    design, fit = np.stack([x, np.ones(len(x))], 1), np.zeros(2)
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(design @ fit, -30, 30)))
        slope = design.T @ (target - p) - 1e-3 * fit
        step = np.linalg.solve((design.T * (p * (1 - p) + 1e-9)) @ design + 1e-3 * np.eye(2), slope)
        fit = fit + np.clip(step, -1, 1)
        if np.abs(step).max() < 1e-6:
            break
    return float(fit[0]), float(fit[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 10_000) -> ToxicityModel:
    """Learn from documents that ``labels`` marks as ``toxic`` 1 or 0.

    At most ``per_class`` labelled documents of each class are used, those with the lowest hashes
    of their ids. A quarter of them is held back from counting to fit the logistic curve.
    """
    chosen = labelled_sample(labels, "toxic", per_class)
    sample = stash(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "toxicity-sample")
    held_back = F.pmod(F.xxhash64("doc_id", F.lit("fit")), F.lit(4)) == 0
    runs = sample.where(~held_back).mapInArrow(_count_runs, "run long, toxic long, ordinary long")
    counts = runs.groupBy("run").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")).toArrow()
    model = fit_counts(
        counts["run"].to_numpy().astype(np.uint64), counts["toxic"].to_numpy(), counts["ordinary"].to_numpy()
    )
    if len(model.runs):
        shared = docs.sparkSession.sparkContext.broadcast(model)

        def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in blocks(batches):
                found = pa.array(document_toxicity(block.column("text"), shared.value))
                yield pa.RecordBatch.from_arrays([found, block.column("toxic").cast(pa.int32())], names=["x", "toxic"])

        held = sample.where(held_back).mapInArrow(measure, "x double, toxic int").toArrow()
        model.slope, model.shift = _logistic(held["x"].to_numpy(), held["toxic"].to_numpy() == 1)
    return model
