"""Link documents whose sets of word shingles overlap almost wholly, and group what is linked.

Two sets that are similar enough differ in at most H shingles, where H follows from their sizes.
The space of shingles is partitioned into segments by hash; with H + 1 segments, two such sets
agree in one segment at least. Where sets are small, fewer and larger segments are told apart
better, so some of them are also indexed with each one of their shingles left out, which allows for
a difference there. ``plan_bands`` weighs the number of index entries against chance meetings for
every band of sizes. Sets that meet are compared exactly.

Only sets that may be similar to any other are indexed: those that share enough of their shingles
with the rest of the corpus. Equal sets count as one from the start. Sets that meet, directly or by others, form a group. The
more documents there are, the more groups are chained together by chance meetings. So sketches of the sets, some bytes each, are
compared first; they tell how many shingles differ at least, and take such chains apart without losing a link. What is left is
compared exactly. Large groups are compared in blocks, so that no task holds more than two blocks. Documents without
a word have an empty set and are linked with nothing, as are rows without a ``doc_id``. Repeated rows of a document don't matter.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby
from math import exp

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.llm.components import connected_components
from tideline.llm.few_documents import join_few
from tideline.llm.repeated_hashes import repeated_hashes
from tideline.llm.text import BASE, Words, binary_column, blocks, mix, ragged, span_hashes
from tideline.sources.storage import stash

_BLOCK = 1500
_SKETCHES = 20_000
_TEXT_AT_ONCE = 2 << 20
_LEAST_BITS = 64
_PARTS = 256
_CHANCE = 3000
_LEFT_OUT = np.uint64(1)


@dataclass(frozen=True)
class Band:
    """Sets of ``low`` to ``high`` shingles: their number of segments, and how many of those are
    indexed with one shingle left out."""

    low: int
    high: int
    segments: int
    loose: int


def plan_bands(percent: int, largest: int, ratio: float = 1.25) -> list[Band]:
    """Bands of set sizes up to ``largest`` with the cheapest allocation of segments for each."""
    bands, low = [], 1
    while low <= largest:
        high = max(low, int(low * ratio))
        other = high * 100 // percent
        differ = (high + other) * (100 - percent) // (100 + percent)

        def cost(loose: int) -> float:
            segments = differ + 1 - loose
            size = (low + high) / 2 / segments
            return segments + loose * size + _CHANCE * segments * exp(-size)

        loose = min(range((differ + 1) // 2 + 1), key=cost)
        bands.append(Band(low, high, differ + 1 - loose, loose))
        low = high + 1
    return bands


def shingles(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text as ascending hashes, and the offsets of the texts."""
    words = Words(column, lower=True)
    count = np.where(words.counts > 0, np.maximum(words.counts - size + 1, 1), 0)
    start = ragged(words.first[:-1], count)
    row = np.repeat(np.arange(len(count)), count)
    hashes = span_hashes(words.hashes(), start, np.minimum(start + size, words.first[row + 1]))
    order = np.lexsort((hashes, row))
    hashes, row = hashes[order], row[order]
    new = np.append(True, (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1]))[: len(row)]
    return hashes[new], np.searchsorted(row[new], np.arange(len(column) + 1))


def _only(hashes: np.ndarray, at: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    size = np.diff(at)
    return hashes[np.repeat(chosen, size)], np.append(0, np.cumsum(size[chosen]))


def index_entries(hashes: np.ndarray, at: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The row and value of every index entry of the sets in ``hashes``, cut at ``at``.

    The last bit of a value is set if a shingle was left out.
    """
    size = np.diff(at)
    bands = plan_bands(percent, int(size.max(initial=0)))
    lows = np.array([b.low for b in bands] or [1])
    own = np.searchsorted(lows, size, "right") - 1
    total = np.append(np.uint64(0), np.cumsum(mix(hashes)))
    rows, values = [], []
    for number, band in enumerate(bands):
        # A set is also looked up in the band below if a smaller set there can be similar.
        reach = (own == number) | ((own == number + 1) & (size * percent <= band.high * 100))
        chosen = np.flatnonzero(reach & (size > 0))
        if not len(chosen):
            continue
        which = ragged(at[chosen], size[chosen])
        order = np.repeat(np.arange(len(chosen)), size[chosen])
        segment = ((hashes[which] >> np.uint64(32)) * np.uint64(band.segments) >> np.uint64(32)).astype(np.int64)
        key = order * band.segments + segment
        cuts = np.searchsorted(key, np.arange(len(chosen) * band.segments + 1))
        begin = np.repeat(at[chosen], band.segments)
        inner = np.repeat(np.append(0, np.cumsum(size[chosen]))[:-1], band.segments)
        low, high = begin + cuts[:-1] - inner, begin + cuts[1:] - inner
        salt = np.uint64((band.low * BASE) % (1 << 64))
        places = np.tile(np.arange(band.segments), len(chosen)).astype(np.uint64)
        sums = total[high] - total[low]
        rows.append(np.repeat(chosen, band.segments))
        values.append(mix(sums + mix(places + salt)) & ~_LEFT_OUT)
        loose = segment < band.loose
        rows.append(chosen[order[loose]])
        left = sums[key[loose]] - mix(hashes[which[loose]])
        values.append(mix(left + mix(segment[loose].astype(np.uint64) + salt)) | _LEFT_OUT)
    if not rows:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate(rows), np.concatenate(values)


def _index(size: int, percent: int, repeated: Broadcast):
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row for each block and part of the index, with packed entries."""
        for block in blocks(batches, size=_TEXT_AT_ONCE):
            hashes, at = shingles(block.column("text"), size)
            shared = np.diff(np.append(0, np.cumsum(repeated.value.has(hashes)))[at])
            linkable = 100 * shared >= percent * np.diff(at)
            hashes, at = _only(hashes, at, linkable)
            block = block.filter(pa.array(linkable))
            row, value = index_entries(hashes, at, percent)
            name = np.diff(np.append(np.uint64(0), np.cumsum(mix(hashes ^ np.uint64(BASE))))[at])
            doc = np.asarray(block.column("doc_id"))
            # The entries of a document stand together in each part, so that its name and id compress well.
            part = value >> np.uint64(56)
            order = np.lexsort((row, part))
            row, value = row[order], value[order]
            cuts = np.searchsorted(part[order], np.arange(_PARTS + 1))
            packed = [value, name[row], doc[row]]
            columns = [binary_column(x.astype("<i8").view(np.uint8), 8 * cuts) for x in packed]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(_PARTS, dtype=np.int32)), *columns], names=["part", "entries", "names", "docs"]
            )

    return index


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each index entry that different sets share, a link from the first of them to the others.

    Sets that meet only with a shingle left out on both sides differ by two there, so an entry that
    no set has in full links nothing.
    """
    held: dict[int, list[tuple[bytes, bytes, bytes]]] = {}
    for batch in batches:
        for part, *packed in zip(*(batch.column(c).to_pylist() for c in range(4)), strict=True):
            held.setdefault(part, []).append(tuple(packed))
    for part in list(held):
        entry, name, doc = (np.frombuffer(b"".join(x), "<i8") for x in zip(*held.pop(part), strict=True))
        full, entry = entry & 1 == 0, entry >> 1
        order = np.argsort(entry[full])
        at = np.searchsorted(entry[full], entry, sorter=order)
        known = np.append(entry[full][order], -1 << 63)[at] == entry
        entry, name, doc = entry[known], name[known], doc[known]
        order = np.lexsort((doc, name, entry))
        entry, name, doc = entry[order], name[order], doc[order]
        new = np.append(True, (entry[1:] != entry[:-1]) | (name[1:] != name[:-1]))[: len(entry)]
        entry, doc = entry[new], doc[new]
        order = np.lexsort((doc, entry))
        entry, doc = entry[order], doc[order]
        opens = np.flatnonzero(np.append(True, entry[1:] != entry[:-1])[: len(entry)])
        first = np.repeat(doc[opens], np.diff(np.append(opens, len(entry))))
        pairs = np.unique(np.stack([first, doc], 1)[first != doc], axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])


def sketches(hashes: np.ndarray, at: np.ndarray) -> pa.Array:
    """For each set, bits that tell whether an odd number of its shingles fell there.

    Every shingle in only one of two sets changes one bit, so as many shingles differ at least as bits do. There are as many
    bits as shingles, rounded up to a power of two.
    """
    bits = sketch_bits(np.diff(at))
    begin = np.append(0, np.cumsum(bits))
    own = np.repeat(np.arange(len(bits)), np.diff(at))
    place = begin[own] + (mix(hashes + np.uint64(1)) & (bits[own] - 1).astype(np.uint64)).astype(np.int64)
    odd = np.bincount(place, minlength=begin[-1]) & 1
    return binary_column(np.packbits(odd.astype(bool), bitorder="little"), begin // 8)


def sketch_bits(size: np.ndarray) -> np.ndarray:
    """The length of the sketches of sets of this ``size``."""
    return 1 << np.ceil(np.log2(np.maximum(size, _LEAST_BITS))).astype(np.int64)


def resembling(size: np.ndarray, packed: list[bytes], percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """Numbers of sets, each with others that it may be linked with by their sketches.

    Pairs that may be linked are connected by these, directly or by others.
    """
    bits = sketch_bits(size)
    for width in np.unique(bits):
        # Sets that may be linked have sketches of one length, or the longer one is twice as long and is folded.
        some = np.flatnonzero((bits == width) | (bits == 2 * width))
        rows = np.zeros((len(some), width // 64), np.uint64)
        for n, number in enumerate(some):
            words = np.frombuffer(packed[number], "<u8")
            rows[n] = words if bits[number] == width else words[: len(words) // 2] ^ words[len(words) // 2 :]
        short = bits[some] == width
        waiting = np.arange(len(some))
        while len(waiting) > 1:
            reached, waiting = [waiting[0]], waiting[1:]
            while reached and len(waiting):
                one = reached.pop()
                differ = np.bitwise_count(rows[waiting] ^ rows[one]).sum(1, dtype=np.int64)
                near = differ * (100 + percent) <= (size[some[waiting]] + size[some[one]]) * (100 - percent)
                near &= short[waiting] | short[one]
                if near.any():
                    yield some[one], some[waiting[near]]
                    reached.extend(waiting[near])
                    waiting = waiting[~near]


def _describe(size: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, size=_TEXT_AT_ONCE):
            hashes, at = shingles(block.column("text"), size)
            names = [np.diff(np.append(np.uint64(0), np.cumsum(mix(hashes ^ np.uint64(s))))[at]).astype(np.int64) for s in (0, BASE)]
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), *map(pa.array, (np.diff(at), *names)), sketches(hashes, at)],
                names=["doc_id", "n_shingles", "name_1", "name_2", "sketch"],
            )

    return describe


def _sets(size: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, size=_TEXT_AT_ONCE):
            hashes, at = shingles(block.column("text"), size)
            others = [n for n in block.schema.names if n != "text"]
            packed = binary_column(hashes.astype("<u8").view(np.uint8), 8 * at)
            yield pa.RecordBatch.from_arrays(
                [*(block.column(n) for n in others), pa.array(np.diff(at)), packed], names=[*others, "n_shingles", "packed"]
            )

    return sets


def linked_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each of the given sets the first one that it is linked with, directly or by others."""
    size = np.array([len(x) for x in sets])
    tokens, code, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), size)
    common = times[code] > 1
    place = np.cumsum(times > 1) - 1
    row, code = row[common], place[code[common]]
    order = np.argsort(code, kind="stable")
    row, code = row[order], code[order]
    overlap = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(code[-1]) + 1 if len(code) else 0, 4096):
        some = slice(*np.searchsorted(code, [low, low + 4096]))
        has = np.zeros((len(sets), 4096), np.float32)
        has[row[some], code[some] - low] = 1
        overlap += has @ has.T
    np.fill_diagonal(overlap, size)
    linked = 100 * overlap >= percent * (size[:, None] + size[None, :] - overlap)
    first = np.arange(len(sets))
    while True:
        lower = np.array([first[near].min() for near in linked])
        lower = np.minimum(lower, first)[np.minimum(lower, first)]
        if (lower == first).all():
            return first
        first = lower


def _linked(percent: int):
    def linked(docs: np.ndarray, sizes: list[int], packed: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        first = linked_sets([np.frombuffer(x, "<u8") for x in packed], percent)
        other = first != np.arange(len(first))
        return docs[other], docs[first[other]]

    return linked


def _resembling(percent: int):
    def linked(docs: np.ndarray, sizes: list[int], packed: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        found = list(resembling(np.array(sizes), packed, percent))
        if not found:
            return docs[:0], docs[:0]
        return docs[np.repeat([one for one, _ in found], [len(x) for _, x in found])], docs[np.concatenate([x for _, x in found])]

    return linked


def _in_blocks(groups: DataFrame, block: int) -> DataFrame:
    """The nodes of ``groups`` as doc_id, with their group, their own block in it, and all its blocks."""
    blocks_of = groups.groupBy("component").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    return groups.join(blocks_of, "component").select(
        F.col("node").alias("doc_id"),
        F.col("component").alias("group"),
        own.alias("own"),
        F.sequence(F.lit(0), F.col("blocks") - 1).alias("others"),
    )


def _links(placed: DataFrame, linked: Callable) -> DataFrame:
    """What ``linked`` finds among the sets of any two blocks of a group.

    ``placed`` has the columns of ``_in_blocks``, n_shingles and packed, which is what the sets are compared by.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in range(6)), strict=True))
        for _, members in groupby(rows, lambda row: row[:3]):
            docs, sizes, packed = zip(*(row[3:] for row in members), strict=True)
            if len(docs) > 1:
                yield pa.RecordBatch.from_arrays([*map(pa.array, linked(np.array(docs, np.int64), sizes, packed))], names=["a", "b"])

    pairs = placed.select("group", "own", F.explode("others").alias("other"), "doc_id", "n_shingles", "packed").select(
        "group", F.least("own", "other").alias("left"), F.greatest("own", "other").alias("right"), "doc_id", "n_shingles", "packed"
    )
    return pairs.repartition("group", "left", "right").sortWithinPartitions("group", "left", "right", "doc_id").mapInArrow(compare, "a long, b long")


def link_documents(docs: DataFrame, percent: int = 80, size: int = 5) -> DataFrame:
    """Group documents whose sets of ``size``-word shingles share ``percent`` of their union.

    Letters A-Z count as lower case; a text of fewer words is one shingle. Returns for each
    document n_shingles, the number of distinct ones, and component_id, the smallest ``doc_id``
    that links lead to.
    """
    docs = docs.select("doc_id", "text")
    described = stash(docs.mapInArrow(_describe(size), "doc_id long, n_shingles long, name_1 long, name_2 long, sketch binary"), "shingle-sets")
    repeated = docs.sparkSession.sparkContext.broadcast(repeated_hashes(docs, lambda text: (shingles(text, size)[0], None), _TEXT_AT_ONCE))
    entries = docs.where("doc_id is not null").mapInArrow(_index(size, percent, repeated), "part int, entries binary, names binary, docs binary")
    meet = stash(entries.repartition("part").mapInArrow(_meetings, "a long, b long"), "meetings")
    repeated.destroy()
    met = _in_blocks(connected_components(meet), _SKETCHES)
    sketched = described.select("doc_id", "n_shingles", F.col("sketch").alias("packed")).distinct()
    groups = connected_components(_links(met.join(sketched, "doc_id"), _resembling(percent)))

    placed = stash(_in_blocks(groups, _BLOCK), "groups")
    sets = join_few(docs, placed).select("group", "own", "others", "doc_id", "text").mapInArrow(
        _sets(size), "group long, own int, others array<int>, doc_id long, n_shingles long, packed binary"
    )
    linked = connected_components(_links(sets, _linked(percent)))

    # Equal sets share a name; the first document of each stands for it in the links.
    named = described.where("n_shingles > 0").groupBy("name_1", "name_2").agg(F.min("doc_id").alias("node"))
    named = named.join(linked, "node", "left").select("name_1", "name_2", F.coalesce("component", "node").alias("component_id"))
    return described.join(named, ["name_1", "name_2"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    )
