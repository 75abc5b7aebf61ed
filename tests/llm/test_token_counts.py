"""Token numbers against the original library on whole texts."""

import random

import pytest
import sentencepiece

from tideline.llm import bpe, token_counts
from tideline.llm.piece_codec import PieceModel

ODD = [
    None, "", " ", "   ", "a ", " a", "a  b", "a▁b", "▁", " ▁ ", "</s> <s>x", "\n a\n\n b", "x\t y", "　y", "emoji 🙂🙂 ",
    "a" * 5000, "word " * 3000, "é̀ ﬁ ①", "\u0000 z",
]


@pytest.fixture(scope="module")
def model():
    with open(bpe.tokenizer_file("piece_bpe_32k.model"), "rb") as f:
        return f.read()


@pytest.mark.parametrize("most_sent", [0, 5, 1 << 19])
def test_counts_equal_the_library(spark, model, monkeypatch, most_sent):
    monkeypatch.setattr(token_counts, "_TEXT_AT_ONCE", 3000)
    rng = random.Random(9)
    pool = ["the", "Stone", "über", "river's", "x", "窓", "", "\n", "1,200", "q" * 60]
    texts = ODD + [" ".join(rng.choices(pool, k=rng.randint(1, 200))) for _ in range(40)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_bytes string")
    got = token_counts.count_tokens(docs.repartition(3), model, most_sent)
    original = sentencepiece.SentencePieceProcessor(model_proto=model)
    expected = {i: (len((t or "").encode()), len(original.encode(t or ""))) for i, t in enumerate(texts)}
    assert {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in got.collect()} == expected


def test_repeated_rows_and_an_empty_table(spark, model):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a")], "doc_id long, text string")
    got = {tuple(r) for r in token_counts.count_tokens(docs, model).collect()}
    assert got == {(1, 6, 4), (None, 1, 1)}
    assert token_counts.count_tokens(docs.limit(0), model).count() == 0


def test_pieces_that_reach_over_spaces(spark, model, monkeypatch):
    """Without the promise that pieces stay within words, whole texts are counted."""
    monkeypatch.setattr(PieceModel, "words_apart", lambda self: False)
    original = sentencepiece.SentencePieceProcessor(model_proto=model)
    docs = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string")
    got = {r["doc_id"]: r["n_tokens"] for r in token_counts.count_tokens(docs, model).collect()}
    assert got == {i: len(original.encode(t or "")) for i, t in enumerate(ODD)}
