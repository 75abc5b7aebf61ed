"""Remove byte strings of 100 bytes or more that already occurred earlier in the corpus.

Strings that may repeat meet in the bucket of their minimiser (see ``minimisers``). There their
suffixes are sorted, with the length of the prefix that each shares with the one before. A scan
with a stack turns those lengths into a tree of intervals; an interval whose suffixes are preceded
by different bytes is a maximal repeat, and all its suffixes are its occurrences. Each occurrence
but the earliest is removed. Matches never cross documents; overlapping ones count.

NULL counts as an empty text, and texts shorter than the length stay whole. Rows with one
``doc_id`` count as one document; those without one stay whole. Of the input's columns, ``doc_id`` alone is returned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tideline.llm import minimisers
from tideline.llm.text import binary_column, blocks, ragged, string_buffers

_MIXED = 256
_SUFFIXES_AT_ONCE = 1 << 16
#: Strings of different buckets share nothing long enough, so that whole buckets are compared, about so many strings at once.
_STRINGS_AT_ONCE = 1000


def _suffixes(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> pa.Array:
    """The suffixes as strings. Places of bytes take many times the memory of bytes, so few are held at once."""
    ends = np.append(0, np.cumsum(length))
    out = np.empty(int(ends[-1]), np.uint8)
    for at in range(0, len(start), _SUFFIXES_AT_ONCE):
        stop = min(at + _SUFFIXES_AT_ONCE, len(start))
        out[ends[at] : ends[stop]] = data[ragged(start[at:stop], length[at:stop])]
    return binary_column(out, ends)


def _shared_prefixes(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """How many bytes each suffix shares with the one before it in ``start``; 0 for the first."""
    width = int(length.max())
    rows = np.lib.stride_tricks.sliding_window_view(np.append(data, np.zeros(width, np.uint8)), width)
    out = np.zeros(len(start), np.int64)
    for at in range(1, len(start), _SUFFIXES_AT_ONCE):
        some = slice(at, min(at + _SUFFIXES_AT_ONCE, len(start)))
        before = slice(some.start - 1, some.stop - 1)
        differs = rows[start[some]] != rows[start[before]]
        same = np.where(differs.any(1), differs.argmax(1), width)
        out[some] = np.minimum(same, np.minimum(length[some], length[before]))
    return out


def repeat_intervals(shared: list[int], left: list[int], least: int) -> Iterator[tuple[int, int, int]]:
    """Maximal repeats among sorted suffixes: length, first and last suffix.

    ``shared`` has the prefix length that a suffix shares with the one before, ``left`` the byte
    before each suffix, or 256 where that is open.
    """
    stack: list[list[int]] = []
    for i in range(1, len(shared) + 1):
        now = shared[i] if i < len(shared) else 0
        begin, before = i - 1, left[i - 1]
        while stack and stack[-1][0] > now:
            length, begin, own = stack.pop()
            before = own if own == before else _MIXED
            if before == _MIXED:
                yield length, begin, i - 1
        if stack and stack[-1][0] == now:
            stack[-1][2] = stack[-1][2] if stack[-1][2] == before else _MIXED
        elif now >= least:
            stack.append([now, begin, before])


def maximal_repeats(
    strings: pa.Array, least: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All occurrences of all maximal repeats: repeat's number, string, offset and length."""
    data, at = string_buffers(strings)
    count = np.maximum(np.diff(at) - least + 1, 0)
    start, row = ragged(at[:-1], count), np.repeat(np.arange(len(count)), count)
    none = np.zeros(0, np.int64)
    if not len(start):
        return none, none, none, none
    length = at[row + 1] - start
    order = np.asarray(pc.sort_indices(_suffixes(data, start, length))).astype(np.int64)
    start, row, length = start[order], row[order], length[order]
    shared = _shared_prefixes(data, start, length)
    left = np.where(start > at[row], data[start - 1].astype(np.int64), _MIXED)

    # Only groups of suffixes that share enough and have different bytes before them hold repeats.
    opens = np.flatnonzero(shared < least)
    lowest, highest = np.minimum.reduceat(left, opens), np.maximum.reduceat(left, opens)
    size = np.diff(np.append(opens, len(start)))
    chosen = (size > 1) & ((lowest != highest) | (highest == _MIXED))
    members = ragged(opens[chosen], size[chosen])
    found = np.array(
        list(repeat_intervals(np.where(shared < least, 0, shared)[members].tolist(), left[members].tolist(), least)), np.int64
    ).reshape(-1, 3)
    each = found[:, 2] - found[:, 1] + 1
    which = members[ragged(found[:, 1], each)]
    return np.repeat(np.arange(len(found)), each), row[which], start[which] - at[row[which]], np.repeat(found[:, 0], each)


def _earliest(least: int) -> minimisers.Compare:
    def compare_some(strings, first_doc, first_start):
        repeat, row, offset, length = maximal_repeats(strings, least)
        if not len(repeat):
            return (repeat,) * 5
        order = np.lexsort((first_start[row] + offset, first_doc[row], repeat))
        first = order[np.searchsorted(repeat[order], np.arange(repeat[-1] + 1))][repeat]
        return row, offset, length, first_doc[row][first], (first_start[row] + offset)[first]

    def compare(bucket, strings, first_doc, first_start):
        found, at = [], 0
        while at < len(bucket) or not found:
            last = min(at + _STRINGS_AT_ONCE, len(bucket)) - 1
            stop = int(np.searchsorted(bucket, bucket[last], "right")) if len(bucket) else 0
            row, *others = compare_some(strings.slice(at, stop - at), first_doc[at:stop], first_start[at:stop])
            found.append((row + at, *others))
            at = stop
        return tuple(map(np.concatenate, zip(*found, strict=True)))

    return compare


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, size=1 << 20):
        data, at = string_buffers(block.column("text"))
        gone = minimisers.covered_units(block.column("spans"), at)
        before, opens = np.append(0, np.cumsum(gone)), gone.copy()
        opens[1:] &= ~gone[:-1]
        inner = at[:-1][np.diff(at) > 0]
        opens[inner] = gone[inner]
        spans = np.append(0, np.cumsum(opens))
        kept = binary_column(data[~gone], at - before[at])
        counts = [np.diff(at), np.diff(before[at]), np.diff(spans[at])]
        yield pa.RecordBatch.from_arrays(
            [block.column("doc_id"), *(pa.array(c.astype(np.int64)) for c in counts), kept],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
        )


def remove_repeated_bytes(docs: DataFrame, length: int = 100, seed: int = 32) -> DataFrame:
    """For each document: n_bytes, n_removed, n_spans (removed runs) and the bytes that are kept.

    A removed run may begin or end inside a character, so ``kept`` is binary.
    """
    strings, occurrences = minimisers.packed_strings(docs, minimisers.ByteUnits, length, seed)
    places = minimisers.first_places(strings, _earliest(length))
    spans = minimisers.repeated_spans(occurrences, places, same_document=True)
    found = minimisers.join_spans(docs.select("doc_id", "text"), spans, "spans")
    return found.mapInArrow(_remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
