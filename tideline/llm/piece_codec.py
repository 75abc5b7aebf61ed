"""SentencePiece models on the tokenizers library: encode, decode, and compare with the original.

``read_model`` takes from the model file what encoding needs: pieces with scores, the kind of model,
the normaliser's table and flags, and whether unknown characters become bytes. ``build_tokenizer``
rebuilds that as a tokenizer: the marker for spaces, a unigram model from the scores or the merges
that they imply, byte fallback, and the way back to text.

If no piece has the marker after another character, no piece crosses a space, so each distinct word
of a batch is encoded once. Texts with several spaces in a row, one at an end or a marker of their
own are encoded whole. NULL counts as empty and has no ids. Columns other than ``doc_id`` and
``text`` are ignored. Batches are encoded and decoded with all cores of their task, unless told otherwise.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tideline.llm.text import binary_column, blocks, string_buffers

MARKER = "▁"
_UNIGRAM, _NORMAL, _BYTE, _BYTE_SIZE = 1, 1, 6, 8 << 20


@dataclass
class PieceModel:
    """What a model file says about encoding."""

    pieces: list[tuple[str, float, int]] = field(default_factory=list)
    kind: int = _UNIGRAM
    unknown: int = 0
    byte_fallback: bool = False
    table: bytes = b""
    prefix: bool = True
    squeeze: bool = True

    def words_apart(self) -> bool:
        """Whether no piece reaches over a space."""
        return self.prefix and not self.table and not self.squeeze and not any(
            MARKER in text.lstrip(MARKER) for text, _, _ in self.pieces
        )

    def strings(self) -> list[bytes]:
        """What each piece stands for in a text."""
        byte = lambda text: bytes([int(text[3:5], 16)])
        return [byte(t) if kind == _BYTE else t.replace(MARKER, " ").encode() for t, _, kind in self.pieces]


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Numbers and values of a protobuf message's fields."""
    at = 0

    def integer() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        number, kind = divmod(integer(), 8)
        if kind == 0:
            yield number, integer()
            continue
        size = {1: 8, 5: 4}.get(kind) or integer()
        yield number, message[at : at + size]
        at += size


def read_model(content: bytes) -> PieceModel:
    """Read a SentencePiece model file: pieces (field 1), training (2) and normaliser settings (3)."""
    model = PieceModel()
    for number, value in _fields(content):
        inner = dict(_fields(value)) if number in (1, 2, 3) else {}
        if number == 1:
            score = struct.unpack("<f", inner.get(2, b"\0\0\0\0"))[0]
            model.pieces.append((inner.get(1, b"").decode(), score, inner.get(3, _NORMAL)))
        elif number == 2:
            model.kind, model.unknown = inner.get(3, _UNIGRAM), inner.get(40, 0)
            model.byte_fallback = bool(inner.get(35, 0))
        elif number == 3:
            model.table = inner.get(2, b"")
            model.prefix, model.squeeze = bool(inner.get(3, 1)), bool(inner.get(4, 1))
    return model


def _merges(model: PieceModel) -> list[tuple[str, str]]:
    """Every way to join two pieces into a third, best score of the result first."""
    ids = {text: i for i, (text, _, _) in enumerate(model.pieces)}
    found = []
    for text, score, kind in model.pieces:
        if kind == _NORMAL:
            cuts = ((text[:i], text[i:]) for i in range(1, len(text)))
            found += [(-score, ids[a], ids[b], a, b) for a, b in cuts if a in ids and b in ids]
    return [(a, b) for *_, a, b in sorted(found)]


def build_tokenizer(model: PieceModel):
    """The model as a tokenizer of the tokenizers library."""
    from tokenizers import Regex, Tokenizer, decoders, models, normalizers

    if model.kind == _UNIGRAM:
        core = models.Unigram([(t, s) for t, s, _ in model.pieces], model.unknown, model.byte_fallback)
    else:
        core = models.BPE(
            {t: i for i, (t, _, _) in enumerate(model.pieces)},
            _merges(model),
            unk_token=model.pieces[model.unknown][0],
            fuse_unk=True,
            byte_fallback=model.byte_fallback,
        )
    steps = [normalizers.Precompiled(model.table)] if model.table else []
    if model.squeeze:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    steps += [normalizers.Prepend(MARKER)] if model.prefix else []
    tokenizer = Tokenizer(core)
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARKER)])
    back = [decoders.Replace(MARKER, " "), decoders.ByteFallback(), decoders.Fuse()]
    tokenizer.decoder = decoders.Sequence(back + ([decoders.Strip(" ", 1, 0)] if model.prefix else []))
    return tokenizer


@lru_cache(maxsize=2)
def _load(content: bytes, threads: int):
    os.environ["TOKENIZERS_PARALLELISM"] = str(threads > 1).lower()
    os.environ["RAYON_NUM_THREADS"] = str(threads)
    import sentencepiece

    model = read_model(content)
    original = sentencepiece.SentencePieceProcessor(model_proto=content)
    return build_tokenizer(model), model.words_apart(), model.prefix, original, pa.array(model.strings(), pa.binary())


def encode(content: bytes, texts: pa.Array, threads: int = 1) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All ids in a row, the offsets of the texts, and for each text whether the original library
    gives the same ids and whether decoding them gives the text again."""
    tokenizer, apart, prefix, original, strings = _load(content, threads)
    texts = texts.fill_null("")
    whole = pc.match_substring_regex(texts, f"^ |  | $|{MARKER}") if apart else pa.array(np.ones(len(texts), bool))
    split = pc.split_pattern(pc.if_else(whole, "", texts), " ")
    offsets = np.asarray(split.offsets).astype(np.int64)
    offsets -= offsets[0]
    coded = split.flatten().dictionary_encode()
    pieces, which = coded.dictionary.to_pylist(), np.array(coded.indices)
    alone = np.flatnonzero(np.asarray(whole))
    which[offsets[alone]] = len(pieces) + np.arange(len(alone))
    pieces += texts.take(pa.array(alone)).to_pylist()
    ids, same = [], []
    for at in range(0, len(pieces), 20_000):
        some = pieces[at : at + 20_000]
        found = [e.ids for e in tokenizer.encode_batch_fast(some, add_special_tokens=False)]
        same += [a == b for a, b in zip(found, original.encode(some, num_threads=threads), strict=True)]
        ids.append(pa.array(found, pa.list_(pa.uint32())))
    taken = pa.concat_arrays(ids).take(pa.array(which)) if len(which) else pa.array([], pa.list_(pa.uint32()))
    at = np.asarray(taken.offsets).astype(np.int64)
    same = np.logical_and.reduceat(np.array(same)[which], offsets[:-1]) if len(which) else np.zeros(0, bool)
    every, at = np.asarray(taken.flatten()), at[offsets] - at[0]
    data, ends = string_buffers(strings.take(pa.array(every)))
    before = " " if prefix else ""
    given = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(before, texts, ""))
    back = pc.equal(binary_column(data, ends[at]), given.cast(pa.binary()))
    return every, at, same, np.asarray(back)


def task_threads() -> int:
    """As many threads as the running task has cores (``spark.task.cpus``)."""
    return TaskContext.get().cpus()


def encode_texts(docs: DataFrame, content: bytes, threads: int | None = None) -> DataFrame:
    """For each document its ids (little-endian unsigned 32-bit integers), their number, ``same_ids``
    (the original library agrees) and ``same_text`` (decoding all of them gives the text again)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, size=_BYTE_SIZE):
            ids, at, same, back = encode(content, block.column("text"), threads or task_threads())
            packed = binary_column(ids.astype("<u4").view(np.uint8), 4 * at)
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(np.diff(at)), packed, pa.array(same), pa.array(back)],
                names=["doc_id", "n_tokens", "ids", "same_ids", "same_text"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, ids binary, same_ids boolean, same_text boolean")


def decode_texts(encoded: DataFrame, content: bytes, threads: int | None = None) -> DataFrame:
    """The text of each document from its ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _load(content, threads or task_threads())[0]
        for batch in batches:
            ids = [np.frombuffer(x or b"", "<u4").tolist() for x in batch.column("ids").to_pylist()]
            text = tokenizer.decode_batch(ids, skip_special_tokens=False)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(text, pa.string())], names=["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, text string")
