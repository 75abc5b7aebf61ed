"""How many tokens a SentencePiece model makes of each text, without encoding every text.

Where no piece reaches over a space, a text's tokens are those of its pre-tokens: words with the spaces
before them. The same words return all the time, so the pieces of each distinct pre-token are counted
once, in one place, and joined to how often each document has it.

Pre-tokens that many blocks of text hold are few and make up most of every text: a bounded number of
them goes to all workers, which add up their pieces at once. Only the others are shuffled to meet their
counts, and none of those is in many blocks. With a model whose pieces may reach over spaces, a whole
text counts as one pre-token.

NULL and empty texts have no bytes and no tokens. Rows with one ``doc_id`` count as one document, also
those without one. Columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.llm.piece_codec import MARKER, read_model, task_threads
from tideline.llm.text import binary_column, blocks, string_buffers
from tideline.sources.storage import stash

_TEXT_AT_ONCE = 4 << 20
_SENT_BYTES = 48


def pre_tokens(texts: pa.Array, apart: bool) -> tuple[pa.Array, np.ndarray]:
    """All pre-tokens, each with the spaces before it, and the row that each is from.

    The model puts a space before every text, and takes its own marker for one.
    """
    texts = texts.fill_null("")
    plain = pc.replace_substring(texts, MARKER, " ") if apart else texts
    data, at = string_buffers(pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", plain, "")))
    opens = np.zeros(len(data), bool)
    if apart:
        space = data == 0x20
        opens[1:] = space[1:] & ~space[:-1]
    opens[at[:-1][np.diff(at) > 0]] = True
    start = np.flatnonzero(opens)
    return binary_column(data, np.append(start, len(data))), np.searchsorted(at, start, "right") - 1


def count_pieces(distinct: DataFrame, content: bytes, apart: bool) -> DataFrame:
    """``distinct`` (pre_token, blocks) with the number of pieces of each pre-token."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_proto=content)
        # A letter before it keeps a space that stands alone; its own pieces are taken off.
        before = "x" if apart else ""
        extra = len(model.encode(before))
        for batch in batches:
            texts = [before + x.decode()[0 if apart else 1 :] for x in batch.column("pre_token").to_pylist()]
            pieces = [len(x) - extra for x in model.encode(texts, num_threads=task_threads())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(pieces, pa.int64())], names=["pre_token", "blocks", "pieces"])

    return distinct.mapInArrow(count, "pre_token binary, blocks long, pieces long")


def widespread(counted: DataFrame, most: int) -> pa.Table:
    """At most ``most`` short pre-tokens, namely all that are in at least as many blocks as a power of
    two, the lowest that leaves so few."""
    short = counted.where(F.length("pre_token") <= _SENT_BYTES)
    power = F.length(F.bin("blocks")) - 1
    sizes = dict(short.groupBy(power.alias("power")).count().collect())
    least, left = max(sizes, default=0) + 1, most
    while least and sizes.get(least - 1, 0) <= left:
        least -= 1
        left -= sizes.get(least, 0)
    return short.where(F.col("blocks") >= 1 << least).select("pre_token", "pieces").toArrow()


def count_tokens(docs: DataFrame, content: bytes, most_sent: int = 1 << 19) -> DataFrame:
    """For each document its number of bytes and of tokens: doc_id, n_bytes, n_tokens.

    ``content`` is the model file. At most ``most_sent`` pre-tokens are sent to all workers.
    """
    apart = read_model(content).words_apart()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, size=_TEXT_AT_ONCE):
            yield pa.RecordBatch.from_arrays([pre_tokens(block.column("text"), apart)[0].unique()], names=["pre_token"])

    distinct = docs.select("text").mapInArrow(find, "pre_token binary").groupBy("pre_token").agg(F.count("*").alias("blocks"))
    counted = stash(count_pieces(distinct, content, apart), "pre-tokens")
    sent = docs.sparkSession.sparkContext.broadcast(widespread(counted, most_sent).combine_chunks())

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each document one row with the tokens known here, and one for each other pre-token."""
        known = sent.value["pre_token"].combine_chunks()
        pieces = np.append(sent.value["pieces"].to_numpy(), 0)
        for block in blocks(batches, size=_TEXT_AT_ONCE):
            texts = block.column("text")
            found, row = pre_tokens(texts, apart)
            coded = found.dictionary_encode()
            code = np.asarray(coded.indices).astype(np.int64)
            place = np.asarray(pc.index_in(coded.dictionary, value_set=known).fill_null(-1))[code]
            tokens = np.bincount(row, pieces[place], len(texts)).astype(np.int64)
            pair, times = np.unique((row * len(coded.dictionary) + code)[place < 0], return_counts=True)
            other, code = np.divmod(pair, max(len(coded.dictionary), 1))
            n_bytes = np.append(np.diff(string_buffers(texts)[1]), np.zeros(len(other), np.int64))
            which = np.append(np.arange(len(texts)), other)
            code = pa.array(np.append(np.zeros(len(texts), np.int64), code), mask=np.arange(len(which)) < len(texts))
            columns = [block.column("doc_id").take(pa.array(which)), pa.array(n_bytes), coded.dictionary.take(code), pa.array(np.append(tokens, times))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_bytes", "pre_token", "n"])

    rows = stash(docs.select("doc_id", "text").mapInArrow(frequencies, "doc_id long, n_bytes long, pre_token binary, n long"), "pre-token-frequencies")
    joined = rows.where("pre_token is not null").join(counted, "pre_token").withColumn("n", F.col("n") * F.col("pieces"))
    every = rows.where("pre_token is null").unionByName(joined.select(*rows.columns))
    return every.groupBy("doc_id").agg(F.sum("n_bytes").alias("n_bytes"), F.sum("n").alias("n_tokens"))
