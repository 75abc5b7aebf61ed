"""Long strings that occur in more than one place, found without moving the whole corpus.

A window is a fixed number of units (bytes or words) in a row. Its minimiser is the short seed in
it with the lowest hash, so equal windows have equal minimisers wherever they stand. Consecutive
windows that share one travel together as one packed string, and all strings with a minimiser
meet in one bucket. Four steps find what repeats:

1. ``repeated_hashes`` marks in bit arrays of fixed size which minimisers occur twice or more, and
   which of them in different strings. It may mark too many, never too few, and it alone is broadcast.
2. ``packed_strings`` finds the strings with such minimisers, with their documents and places. Where
   all strings of a minimiser are equal, their hash and place are enough.
3. ``first_places`` keeps equal strings once, with their first place, and compares the different
   strings of a bucket. Thousands of copies of a string are one row here.
4. ``repeated_spans`` returns to the places and collects for each document what occurred before.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.llm.repeated_hashes import repeated_hashes
from tideline.llm.text import OTHER_BASE, Words, binary_column, blocks, mix, ragged, span_hashes, string_buffers
from tideline.sources.storage import stash

_LOW = np.uint64(0xFFFFFFFF)
_PLACE = 1 << 40
#: Documents with spans are marked in 2 ** 26 bits (8 MB), which Spark builds in segments of 2 ** 15.
_DOC_SLOTS, _SEGMENT_BITS = 26, 15


class ByteUnits:
    """Every byte of a text is a unit."""

    text_at_once = 2 << 20

    def __init__(self, column: pa.Array):
        self.values, self.first = string_buffers(column)

    def pack(self, start: np.ndarray, end: np.ndarray) -> pa.Array:
        length = end - start
        return binary_column(self.values[ragged(start, length)], np.append(0, np.cumsum(length)))


class WordUnits:
    """Every word of a text is a unit; packed strings hold words with one space between them."""

    text_at_once = 4 << 20

    def __init__(self, column: pa.Array):
        self.words = Words(column)
        self.values, self.first = self.words.hashes(), self.words.first

    def pack(self, start: np.ndarray, end: np.ndarray) -> pa.Array:
        which = ragged(start, end - start)
        begin, length = self.words.start[which], (self.words.end - self.words.start)[which] + 1
        taken = ragged(begin, length)
        ends = np.cumsum(length)
        data = self.words.data[np.minimum(taken, len(self.words.data) - 1)]
        data[ends - 1] = 0x20
        return binary_column(data, np.append(0, ends)[np.append(0, np.cumsum(end - start))])


def minimiser_runs(units, window: int, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one minimiser: row, first unit, unit after the last, minimiser's hash."""
    n, width = len(units.values), window - seed + 1
    windows = np.maximum(np.diff(units.first) - window + 1, 0)
    at = ragged(units.first[:-1], windows)
    if not len(at):
        none = np.zeros(0, np.int64)
        return none, none, none, none.astype(np.uint64)
    places = np.arange(n - seed + 1)
    hashes = span_hashes(units.values, places, places + seed)
    lowest, covered = (hashes & ~_LOW) | places.astype(np.uint64), 1
    while covered < width:
        step = min(covered, width - covered)
        lowest = np.minimum(lowest[: len(lowest) - step], lowest[step:])
        covered += step
    chosen = (lowest[at] & _LOW).astype(np.int64)
    row = np.repeat(np.arange(len(windows)), windows)
    opens = np.flatnonzero(np.append(True, (chosen[1:] != chosen[:-1]) | (row[1:] != row[:-1])))
    last = np.append(opens[1:], len(at)) - 1
    # The lowest hashes lie close together; mixed again, they spread over all buckets.
    return row[opens], at[opens], at[last] + window, mix(hashes[chosen[opens]] + np.uint64(1))


def packed_strings(docs: DataFrame, form: type, window: int, seed: int) -> tuple[DataFrame, DataFrame]:
    """The packed strings whose minimiser may repeat, and all their occurrences.

    A string is known by its bucket and its hash (``name``). The first table has each string once for
    each block of texts, with its first place there (doc_id, start, end in units), how often the block
    has it (``times``) and, if others may share its bucket, the string itself. The second has bucket,
    name, doc_id and start of every occurrence; it is found anew, which takes less than keeping it.
    Rows without a ``doc_id`` are left out.
    """

    def named(text: pa.Array):
        units = form(text)
        row, start, end, bucket = minimiser_runs(units, window, seed)
        return units, row, start, end, bucket, span_hashes(units.values, start, end, OTHER_BASE)

    found = repeated_hashes(docs, lambda text: named(text)[4:], form.text_at_once)
    marked = docs.sparkSession.sparkContext.broadcast(found)

    def repeated(block: pa.RecordBatch):
        units, row, *columns = named(block.column("text"))
        keep = marked.value.has(columns[2])
        row, start, end, bucket, name = (x[keep] for x in (row, *columns))
        return units, np.asarray(block.column("doc_id"))[row], start, end, start - units.first[row], bucket, name

    def batch(schema: str, *columns) -> pa.RecordBatch:
        names, kinds = zip(*(x.split() for x in schema.split(", ")), strict=True)
        types = {"long": pa.int64(), "int": pa.int32()}
        arrays = [pa.array(c.astype(types[k].to_pandas_dtype())) if k in types else c for c, k in zip(columns, kinds, strict=True)]
        return pa.RecordBatch.from_arrays(arrays, names=list(names))

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, size=form.text_at_once):
            units, doc, start, end, place, bucket, name = repeated(block)
            order = np.lexsort((place, doc, name, bucket))
            bucket, name = bucket[order], name[order]
            first = np.flatnonzero(np.append(True, (name[1:] != name[:-1]) | (bucket[1:] != bucket[:-1]))[: len(name)])
            times = np.diff(np.append(first, len(name)))
            bucket, name, chosen = bucket[first], name[first], order[first]
            sent = np.flatnonzero(marked.value.differ(bucket))
            which = np.full(len(first), -1)
            which[sent] = np.arange(len(sent))
            text = units.pack(start[chosen[sent]], end[chosen[sent]]).take(pa.array(which, mask=which < 0))
            begin, length = place[chosen], (end - start)[chosen]
            yield batch(string_schema, bucket, name, doc[chosen], begin, begin + length, times, text)

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, size=1 << 20):
            _, doc, _, _, place, bucket, name = repeated(block)
            yield batch(place_schema, bucket, name, doc, place)

    place_schema = "bucket long, name long, doc_id long, start int"
    string_schema = f"{place_schema}, end int, times int, string binary"
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    return docs.mapInArrow(strings, string_schema), docs.mapInArrow(occurrences, place_schema)


#: Compares the strings of whole buckets: buckets, strings, first documents and first starts in;
#: for each span found in two places or more its string, offset, length, first document and start out.
Compare = Callable[[np.ndarray, pa.Array, np.ndarray, np.ndarray], tuple[np.ndarray, ...]]


def merged_spans(start: np.ndarray, end: np.ndarray, *groups: np.ndarray) -> tuple[np.ndarray, ...]:
    """Overlapping spans of one group joined to one: start, end, groups."""
    order = np.lexsort((start, *groups[::-1]))
    start, end, *groups = (x[order] for x in (start, end, *groups))
    if not len(start):
        return start, end, *groups
    other = np.append(True, np.any([g[1:] != g[:-1] for g in groups], axis=0))
    # Each group is moved beyond the one before, so that one running maximum serves all.
    beyond = (np.cumsum(other) - 1) * (int(end.max()) + 1)
    reach = np.maximum.accumulate(end + beyond)
    opens = np.flatnonzero(other | np.append(True, (start + beyond)[1:] > reach[:-1]))
    last = np.append(opens[1:], len(start)) - 1
    return start[opens], (reach - beyond)[last], *(g[opens] for g in groups)


def first_places(strings: DataFrame, compare: Compare) -> DataFrame:
    """For every distinct string, the spans in it that repeat and where each occurs first."""
    place = F.col("doc_id").cast("decimal(38,0)") * F.lit(_PLACE) + F.col("start")
    # The strings of a bucket move together once; grouping them needs no further move.
    distinct = strings.repartition("bucket").groupBy("bucket", "name", "string").agg(
        F.min(place.cast("decimal(38,0)")).alias("place"),
        F.sum("times").alias("times"),
        F.max(F.col("end") - F.col("start")).alias("length"),
    )
    document = F.floor(F.col("place") / F.lit(_PLACE).cast("decimal(38,0)")).cast("long")
    distinct = distinct.withColumn("first_doc", document).withColumn(
        "first_start", (F.col("place") - F.col("first_doc").cast("decimal(38,0)") * _PLACE).cast("long")
    )
    schema = "bucket long, name long, offset int, length int, first_doc long, first_start int"
    names, kinds = zip(*(x.split() for x in schema.split(", ")), strict=True)

    def compare_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def compared(table: pa.Table) -> pa.RecordBatch:
            """A string found twice repeats as a whole; others of its bucket may share parts of it."""
            table = table.combine_chunks()
            column = {n: table[n].combine_chunks() if table.num_rows else pa.array([], table[n].type) for n in table.column_names}
            column = {n: c.chunk(0) if isinstance(c, pa.ChunkedArray) else c for n, c in column.items()}
            value = {n: np.asarray(c) for n, c in column.items() if n != "string"}
            bucket = value["bucket"]
            other = np.append(True, bucket[1:] != bucket[:-1])
            alone = other & np.append(other[1:], True)
            whole, rest = np.flatnonzero(value["times"] > 1), np.flatnonzero(~alone)
            row, offset, length, doc, first = compare(
                bucket[rest], column["string"].take(pa.array(rest)), value["first_doc"][rest], value["first_start"][rest]
            )
            # Spans of a string that first occur in one place, side by side, repeat together.
            offset, end, row, doc, string_start = merged_spans(offset, offset + length, row, doc, first - offset)
            found = row, offset, end - offset, doc, string_start + offset
            which = np.concatenate([whole, rest[found[0]]])
            spans = [np.zeros(len(whole), np.int64), value["length"][whole], value["first_doc"][whole], value["first_start"][whole]]
            columns = [bucket[which], value["name"][which], *(np.concatenate([a, b]) for a, b in zip(spans, found[1:], strict=True))]
            kinds_here = [pa.int32() if k == "int" else pa.int64() for k in kinds]
            arrays = [pa.array(c.astype(k.to_pandas_dtype())) for c, k in zip(columns, kinds_here, strict=True)]
            return pa.RecordBatch.from_arrays(arrays, names=list(names))

        waiting: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            waiting = table if waiting is None else pa.concat_tables([waiting, table])
            bucket = waiting["bucket"].to_numpy()
            whole = int(np.searchsorted(bucket, bucket[-1])) if len(bucket) else 0
            if whole:
                yield compared(waiting.slice(0, whole))
                waiting = waiting.slice(whole)
        if waiting is not None and waiting.num_rows:
            yield compared(waiting)

    columns = ["bucket", "name", "string", "times", "length", "first_doc", "first_start"]
    return (
        distinct.select(*columns).sortWithinPartitions("bucket")
        .mapInArrow(compare_buckets, schema)
    )


def repeated_spans(occurrences: DataFrame, places: DataFrame, same_document: bool) -> DataFrame:
    """For each document the spans that also start earlier: doc_id and spans (start, end in units).

    With ``same_document``, an earlier start in the same document counts too.
    """
    earlier = F.col("first_doc") < F.col("doc_id")
    start = F.col("start") + F.col("offset")
    if same_document:
        earlier = earlier | ((F.col("first_doc") == F.col("doc_id")) & (F.col("first_start") < start))
    found = occurrences.join(places, ["bucket", "name"]).where(earlier)
    span = F.struct(start.alias("start"), (start + F.col("length")).alias("end"))
    spans = found.select("doc_id", span.alias("span")).groupBy("doc_id").agg(F.collect_list("span").alias("spans"))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("spans")
            offsets, flat = np.asarray(column.offsets).astype(np.int64), column.flatten()
            row = np.repeat(np.arange(len(column)), np.diff(offsets))
            begin, end, row = merged_spans(*(np.asarray(flat.field(n)).astype(np.int64) for n in ("start", "end")), row)
            joined = pa.StructArray.from_arrays([pa.array(begin), pa.array(end)], ["start", "end"])
            at = np.searchsorted(row, np.arange(len(column) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(at), joined)], names=["doc_id", "spans"])

    return spans.mapInArrow(merge, "doc_id long, spans array<struct<start: long, end: long>>")


def join_spans(docs: DataFrame, spans: DataFrame, name: str) -> DataFrame:
    """``docs`` with each document's ``spans`` as column ``name``; only documents that may have some are moved.

    Which ones these are is written into a bit array of fixed size, which is broadcast. Documents that
    share a bit with one that has spans are moved for nothing.
    """
    spans = stash(spans.withColumnRenamed("spans", name), "spans")
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(1 << _DOC_SLOTS))
    segment, bit = F.shiftright(slot, _SEGMENT_BITS), slot.bitwiseAND((1 << _SEGMENT_BITS) - 1)
    marks, number = f"{name}_marks", f"{name}_segment"  # longer than any column's name, so equal to none
    marked = spans.groupBy(segment.alias(number)).agg(F.bitmap_construct_agg(bit).alias(marks))
    byte = F.conv(F.hex(F.substring(F.col(marks), (F.shiftright(bit, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    has = F.coalesce(F.call_function("shiftright", byte, bit.bitwiseAND(7).cast("int")).bitwiseAND(1) == 1, F.lit(False))
    found = docs.join(F.broadcast(marked), segment == F.col(number), "left")
    moved = found.where(has).select(*docs.columns).join(spans, "doc_id", "left").select(*docs.columns, name)
    kind = spans.schema[name].dataType
    return moved.unionByName(found.where(~has).select(*docs.columns, F.lit(None).cast(kind).alias(name)))


def covered_units(spans: pa.ListArray, first: np.ndarray) -> np.ndarray:
    """Which units of a block lie in the spans of their rows; ``first`` has each row's first unit."""
    spans = spans.fill_null([]) if spans.null_count else spans
    offsets, flat = np.asarray(spans.offsets).astype(np.int64), spans.flatten()
    row = np.repeat(np.arange(len(spans)), np.diff(offsets))
    change = np.zeros(int(first[-1]) + 1, np.int64)
    for name, by in (("start", 1), ("end", -1)):
        np.add.at(change, np.minimum(first[row] + np.asarray(flat.field(name)), first[row + 1]), by)
    return np.cumsum(change)[:-1] > 0
