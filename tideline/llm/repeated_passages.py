"""Remove passages of words that an earlier document has already.

Windows of words are counted in the bucket of their minimiser (see ``minimisers``), where sorting
them whole tells which are equal. A word goes if it lies in a window whose words also start in a
document with a smaller ``doc_id``. Windows are judged on the input, not on what is left of it.

NULL and empty texts, and those shorter than a window, stay as they are. Rows with one ``doc_id``
count as one document; those without one stay as they are. Columns named ``n_words`` or ``n_removed`` are replaced, others kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from tideline.llm import minimisers
from tideline.llm.text import Words, binary_column, blocks, ragged


def _sorted_windows(window: int) -> minimisers.Compare:
    def compare(bucket, strings, first_doc, first_start):
        words = Words(strings)
        count = words.counts - window + 1
        start = ragged(words.first[:-1], count)
        row = np.repeat(np.arange(len(count)), count)
        if not len(start):
            return (np.zeros(0, np.int64),) * 5
        begin, length = words.start[start], words.end[start + window - 1] - words.start[start]
        text = binary_column(words.data[ragged(begin, length)], np.append(0, np.cumsum(length)))
        rank = np.asarray(pc.rank(text, sort_keys="ascending", tiebreaker="dense")).astype(np.int64)
        offset = start - words.first[row]
        order = np.lexsort((first_start[row] + offset, first_doc[row], rank))
        first = order[np.searchsorted(rank[order], np.arange(1, rank.max() + 1))][rank - 1]
        return row, offset, np.full(len(row), window), first_doc[row][first], (first_start[row] + offset)[first]

    return compare


def _remove(names: list[str], spans: str):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, size=1 << 20):
            text = block.column("text")
            words = Words(text)
            gone = minimisers.covered_units(block.column(spans), words.first)
            removed = np.add.reduceat(np.append(gone, False).astype(np.int64), words.first[:-1]) if len(gone) else np.zeros(len(text), np.int64)
            removed = np.where(words.counts > 0, removed, 0)
            if gone.any():
                after = np.append(words.start[1:], len(words.data))
                after[words.first[1:][words.counts > 0] - 1] = words.offsets[1:][words.counts > 0]
                out = np.zeros(len(words.data) + 1, np.int64)
                np.add.at(out, words.start[gone], 1)
                np.add.at(out, after[gone], -1)
                keep = np.cumsum(out[:-1]) == 0
                kept = binary_column(words.data[keep], np.append(0, np.cumsum(keep))[words.offsets]).cast(pa.string())
                text = pc.if_else(text.is_null(), None, kept)
            new = {"text": text, "n_words": pa.array(words.counts), "n_removed": pa.array(removed)}
            yield pa.RecordBatch.from_arrays([new[n] if n in new else block.column(n) for n in names], names=names)

    return remove


def remove_repeated_passages(docs: DataFrame, window: int = 13, seed: int = 5) -> DataFrame:
    """``docs`` without the words of passages that an earlier document has, and with ``n_words``
    and ``n_removed``, the numbers of words before and of those removed."""
    docs = docs.drop("n_words", "n_removed")
    strings, occurrences = minimisers.packed_strings(docs, minimisers.WordUnits, window, seed)
    places = minimisers.first_places(strings, _sorted_windows(window))
    spans = minimisers.repeated_spans(occurrences, places, same_document=False)
    own = "_".join(["spans", *docs.columns])  # longer than any column's name, so equal to none
    schema = StructType([*docs.schema.fields]).add("n_words", LongType()).add("n_removed", LongType())
    return minimisers.join_spans(docs, spans, own).mapInArrow(_remove(schema.names, own), schema)
