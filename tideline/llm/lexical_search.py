"""The best documents for each of many texts, by weighted terms in common.

A term is a longest run of letters, digits and characters beyond ASCII, with A-Z in lower case. Rare
terms weigh more, repeats count less and less, and long documents need more of them; all scores are
whole numbers, so that ties are real and go to the smaller ``doc_id``.

The documents are read twice: once to count terms, once to rank. A task takes them in blocks. For each
item it marks in bitmaps which document holds which of the item's terms, and groups documents by their
mask of terms. The terms of a mask bound the score of its whole group, so groups are scored from the
highest bound down, until no bound reaches the worst score still in the ranking, which is kept from
block to block. Only the rankings of the tasks are moved.

Items are searched in groups with a bounded amount of text, so what is sent to the workers doesn't grow
with their number. Texts that are NULL, empty or without terms match nothing. Rows with one ``item_id``
are one item; documents without a ``doc_id`` are left out, and repeated ones rank side by side. Other
columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tideline.llm.text import Words, binary_column, blocks, ragged

_APART = np.zeros(256, bool)
_APART[:128] = [not chr(c).isalnum() for c in range(128)]
_TEXT_AT_ONCE = 4 << 20


def terms(texts: pa.Array) -> tuple[Words, pa.Array]:
    """The places of all terms, and the terms themselves."""
    words = Words(texts, lower=True, apart=_APART)
    return words, binary_column(words.data[~_APART[words.data]], np.append(0, np.cumsum(words.end - words.start)))


class Postings:
    """Which documents of a block hold which terms of ``vocabulary``, and how often, sorted by term."""

    def __init__(self, texts: pa.Array, vocabulary: pa.Array):
        words, found = terms(texts)
        self.lengths = words.counts
        term = np.asarray(pc.index_in(found, value_set=vocabulary).fill_null(-1)).astype(np.int64)
        keys, self.times = np.unique((term * len(texts) + words.rows())[term >= 0], return_counts=True)
        term, self.doc = np.divmod(keys, max(len(texts), 1))
        self.first = np.searchsorted(term, np.arange(len(vocabulary) + 1))

    def held(self) -> np.ndarray:
        """For each term, how many documents hold it."""
        return np.diff(self.first)


@dataclass
class Statistics:
    """What scores need of the whole corpus: documents with terms, all terms, and each term's weight."""

    documents: int
    terms: int
    weights: np.ndarray

    def gains(self, postings: Postings) -> np.ndarray:
        """What each posting adds to the score of its document."""
        lengths = postings.lengths
        if 90 * int(lengths.max(initial=0)) * self.documents >= 1 << 63:
            lengths = lengths.astype(object)  # whole numbers of any size
        size = (10 + 90 * lengths * self.documents // max(self.terms, 1)).astype(np.int64)
        worth = 1_000_000_000 * postings.times // (1000 * postings.times + 8 * size[postings.doc])
        return np.repeat(self.weights, postings.held()) * worth


def count_terms(docs: DataFrame, vocabulary: pa.Array) -> Statistics:
    """Count the terms of ``vocabulary`` over all documents."""
    n = len(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(n + 2, np.int64)
        for block in blocks(batches, size=_TEXT_AT_ONCE):
            postings = Postings(block.column("text"), vocabulary)
            totals[:n] += postings.held()
            totals[n:] += [np.count_nonzero(postings.lengths), postings.lengths.sum()]
        some = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(totals[some])], names=["term", "n"])

    totals = np.zeros(n + 2, np.int64)
    for row in docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toLocalIterator():
        totals[row["term"]] = row["n"]
    documents, all_terms = totals[n:].tolist()
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * held + 1))) for held in totals[:n].tolist()]
    return Statistics(documents, all_terms, np.array(weights, np.int64))


class Ranking:
    """The ``size`` best documents of one item so far."""

    def __init__(self, size: int):
        self.size = size
        self.docs, self.scores = np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def least(self) -> int:
        """The lowest score that may still enter."""
        return int(self.scores[-1]) if len(self.scores) == self.size else 1

    def add(self, docs: np.ndarray, scores: np.ndarray) -> None:
        docs, scores = np.append(self.docs, docs), np.append(self.scores, scores)
        best = np.lexsort((docs, -scores))[: self.size]
        best = best[scores[best] > 0]
        self.docs, self.scores = docs[best], scores[best]


def rank_block(own: np.ndarray, postings: Postings, gains: np.ndarray, doc_ids: np.ndarray, ranking: Ranking) -> None:
    """Enter the documents of a block into the ranking of the item with the terms ``own``."""
    held = postings.held()[own]
    own, held = own[held > 0], held[held > 0]
    if not len(own):
        return
    here = ragged(postings.first[own], held)
    doc, gain = postings.doc[here], gains[here]
    highest = np.maximum.reduceat(gain, np.cumsum(held) - held)

    words = -(-len(own) // 64)
    masks = np.zeros((len(doc_ids), words), "<u8")
    for i, some in enumerate(np.split(doc, np.cumsum(held)[:-1])):
        masks[some, i // 64] |= np.uint64(1 << i % 64)
    kind = "<u8" if words == 1 else np.dtype((np.void, 8 * words))
    groups, group = np.unique(masks.view(kind).ravel(), return_inverse=True)
    bits = np.unpackbits(groups.view(np.uint8).reshape(len(groups), -1), axis=1, bitorder="little")
    bound = bits[:, : len(own)] @ highest

    order, at, step = np.argsort(-bound), 0, 1
    while at < len(order) and bound[order[at]] >= ranking.least:
        chosen = np.zeros(len(groups), bool)
        chosen[order[at : at + step]] = True
        mine = chosen[group][doc]
        scores = np.zeros(len(doc_ids), np.int64)
        np.add.at(scores, doc[mine], gain[mine])
        some = np.flatnonzero(scores)
        ranking.add(doc_ids[some], scores[some])
        at, step = at + step, 2 * step


def _groups(items: DataFrame, size: int = 1 << 20) -> Iterator[list[tuple[int, str]]]:
    """The items in groups with about ``size`` characters of text, or one longer item."""
    group, length = [], 0
    for row in items.groupBy("item_id").agg(F.array_join(F.collect_list("text"), " ").alias("text")).toLocalIterator():
        if group and length + len(row["text"]) > size:
            yield group
            group, length = [], 0
        group.append((row["item_id"], row["text"]))
        length += len(row["text"])
    if group:
        yield group


def _search(docs: DataFrame, items: list[tuple[int, str]], size: int, schema: str) -> DataFrame:
    words, found = terms(pa.array([text for _, text in items], pa.string()))
    coded = found.dictionary_encode()
    vocabulary = coded.dictionary
    own = [np.unique(x) for x in np.split(np.asarray(coded.indices), words.first[1:-1])]
    statistics = count_terms(docs, vocabulary)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rankings = [Ranking(size) for _ in items]
        for block in blocks(batches, size=_TEXT_AT_ONCE):
            postings = Postings(block.column("text"), vocabulary)
            gains, doc_ids = statistics.gains(postings), np.asarray(block.column("doc_id"))
            for mine, ranking in zip(own, rankings, strict=True):
                rank_block(mine, postings, gains, doc_ids, ranking)
        for (item, _), ranking in zip(items, rankings, strict=True):
            columns = [pa.array([item] * len(ranking.docs), pa.int64()), pa.array(ranking.docs), pa.array(ranking.scores)]
            yield pa.RecordBatch.from_arrays(columns, names=["item_id", "doc_id", "score"])

    return docs.mapInArrow(rank, schema)


def search(docs: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """For each item (item_id, text) its ``size`` best documents: item_id, rank, doc_id, score."""
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    schema = "item_id long, doc_id long, score long"
    found = [_search(docs, group, size, schema) for group in _groups(items)]
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    every = reduce(DataFrame.unionByName, found) if found else docs.sparkSession.createDataFrame([], schema)
    return every.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= size).select("item_id", "rank", "doc_id", "score")
