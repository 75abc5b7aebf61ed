"""Each operator against a brute-force version on small rows made up for the test.

The rows hold a NULL, an empty and a long text, equal texts, shared passages and a column whose
name an operator also uses.
"""

import hashlib
import random
import re
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tideline.llm import (
    bpe,
    jaccard,
    language_model,
    nearest_vectors,
    packing,
    piece_codec,
    quality,
    repeated_bytes,
    repeated_passages,
    toxicity,
    wavelet,
)

SCHEMA = "doc_id long, text string, n_words string"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    pool = ["river", "Stone", "über", "the", "a", "窓", "moss", "lamp", "of", "field", "x!", "7"]
    make = lambda n: " ".join(rng.choice(pool) + rng.choice(["", "", "s", "\n", "er"]) for _ in range(n))
    shared = make(40)
    out = [None, "", " \n\t ", "one", make(3000), "a b " * 90, shared, "end<|endoftext|> of <|endoftext|>text"]
    for _ in range(25):
        body = make(rng.randint(3, 120))
        out += [body, body[: len(body) // 2] + " " + shared + " " + make(5), body + " end"]
    return dict(enumerate([*out, out[9], shared]))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "kept") for i, t in texts.items()], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer():
    return bpe.read_tokenizer(bpe.tokenizer_file())


def expected_ids(tokenizer, text, end):
    return [*Tokenizer.from_str(tokenizer).encode(text or "", add_special_tokens=False).ids, end]


def test_packing_keeps_every_token(docs, empty, texts, tokenizer):
    rows = packing.pack_documents(docs, tokenizer, size=64, windows=4).collect()
    found, filled = {}, {}
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["start"])):
        got = found.setdefault(r["doc_id"], [])
        assert r["start"] == len(got)
        got += np.frombuffer(r["ids"], "<u4").tolist()
        filled.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert found == {i: expected_ids(tokenizer, t, 0) for i, t in texts.items()}
    for pieces in filled.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 64
    assert packing.pack_documents(empty, tokenizer).count() == 0


def test_token_files_round_trip_and_search(spark, docs, texts, tokenizer, tmp_path):
    path = str(tmp_path / "ids")
    wavelet.write_token_files(docs, path, tokenizer, end_id=2, shard_tokens=500)
    rows = {r["doc_id"]: np.frombuffer(r["ids"], "<u4").tolist() for r in wavelet.read_token_files(spark, path).collect()}
    want = {i: expected_ids(tokenizer, t, 2) for i, t in texts.items()}
    assert rows == want
    token = want[9][0]
    places = {(r["doc_id"], r["position"]) for r in wavelet.find_token(spark, path, token).collect()}
    assert places == {(i, at) for i, ids in want.items() for at, x in enumerate(ids) if x == token}


def test_wavelet_matrix():
    ids = np.random.default_rng(1).integers(0, 50, 1500)
    tree = wavelet.WaveletMatrix.build(ids, 6)
    assert (tree.ids() == ids).all()
    assert [tree.access(i) for i in range(0, 1500, 97)] == ids[::97].tolist()
    where = np.flatnonzero(ids == 7)
    assert tree.count(7) == len(where) and tree.count(7, 700) == (where < 700).sum()
    assert [tree.occurrence(7, n) for n in range(len(where))] == where.tolist()


def test_pieces_agree_with_the_original_library(docs, empty, texts):
    with open(bpe.tokenizer_file("piece_bpe_32k.model"), "rb") as f:
        content = f.read()
    encoded = piece_codec.encode_texts(docs, content)
    assert encoded.where("not same_ids or not same_text").count() == 0
    assert {r["doc_id"]: r["text"] for r in piece_codec.decode_texts(encoded, content).collect()} == {
        i: t or "" for i, t in texts.items()
    }
    assert piece_codec.encode_texts(empty, content).count() == 0


def test_repeated_passages(docs, empty, texts):
    left = {r["doc_id"]: r for r in repeated_passages.remove_repeated_passages(docs).collect()}
    first = {}
    for i, text in texts.items():
        own, gone = words(text), set()
        for at in range(len(own) - 12):
            if first.setdefault(tuple(own[at : at + 13]), i) < i:
                gone.update(range(at, at + 13))
        assert words(left[i]["text"]) == [w for at, w in enumerate(own) if at not in gone]
        assert (left[i]["n_words"], left[i]["n_removed"]) == (len(own), len(gone))
    assert left[0]["text"] is None
    assert repeated_passages.remove_repeated_passages(empty).count() == 0


def test_repeated_bytes(docs, empty, texts):
    left = {r["doc_id"]: r for r in repeated_bytes.remove_repeated_bytes(docs).collect()}
    seen = set()
    for i, text in texts.items():
        data, gone = (text or "").encode(), set()
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                gone.update(range(at, at + 100))
            seen.add(data[at : at + 100])
        kept = bytes(b for at, b in enumerate(data) if at not in gone)
        assert hashlib.sha256(left[i]["kept"]).digest() == hashlib.sha256(kept).digest()
        assert left[i]["n_spans"] == sum(at - 1 not in gone for at in gone)
    assert repeated_bytes.remove_repeated_bytes(empty).count() == 0


@pytest.mark.parametrize(("percent", "size"), [(90, 3), (80, 5)])
def test_similar_documents(docs, empty, texts, percent, size):
    sets, group = {}, {i: i for i in texts}
    for i, text in texts.items():
        own = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words(text)]
        sets[i] = {tuple(own[at : at + size]) for at in range(max(1, len(own) - size + 1))} if own else set()
    for i in sets:
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                old, new = sorted((group[i], group[j]), reverse=True)
                group = {k: new if g == old else g for k, g in group.items()}
    found = jaccard.link_documents(docs, percent, size).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {i: (len(s), group[i]) for i, s in sets.items()}
    assert jaccard.link_documents(empty, percent, size).count() == 0


def test_language_model_prefers_text_it_knows(docs, empty, texts):
    rows = {r["doc_id"]: r for r in language_model.score_texts(docs, docs.where("doc_id < 60")).collect()}
    assert rows[9]["score"] > rows[9]["base_score"]
    assert rows[0]["n_tokens"] == 1 and rows[4]["n_tokens"] == len(words(texts[4])) + 1
    assert language_model.score_texts(docs, empty).where("n_known > 0").count() == 0


def test_nearest_vectors(spark):
    rng = np.random.default_rng(5)
    vectors = [*rng.normal(size=(400, 16)).astype("f4").tolist(), *[[1.0] * 16] * 40, None, [0.0] * 16, [float("nan")] * 16, [None] * 16]
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    found = nearest_vectors.nearest_vectors(rows, rows.where("vec_id % 20 = 0"), top=10).collect()
    known, hits = np.array(vectors[:440]), 0
    for query in range(0, 440, 20):
        score = (known * known[query]).sum(1)
        score[query] = -np.inf
        best = np.lexsort((np.arange(440), -score))[:10]
        own = sorted((r["rank"], r["vec_id"]) for r in found if r["query_id"] == query)
        assert [rank for rank, _ in own] == list(range(1, 11))
        hits += len({v for _, v in own} & set(best.tolist()))
    assert hits >= 0.9 * 220
    assert nearest_vectors.nearest_vectors(rows.limit(0), rows.limit(0)).count() == 0


def test_nearest_vectors_of_repeated_rows(spark):
    rows = spark.createDataFrame([(0, [1.0, 0.0]), (0, [1.0, 0.0]), (1, [0.5, 0.5]), (1, [0.5, 0.5]), (2, [0.0, 1.0])], "vec_id long, embedding array<float>")
    found = nearest_vectors.nearest_vectors(rows, rows.where("vec_id = 0"))
    assert sorted(map(tuple, found.collect())) == [(0, 1, 1, 0.5), (0, 2, 2, 0.0)]


def test_toxicity_finds_stems_it_learned(spark, empty):
    # Insults and texts are made up for the test.
    rng = random.Random(1)
    plain = lambda: " ".join(rng.choice(["calm", "tree", "walks", "green", "over"]) for _ in range(20))
    rows = [(i, plain() + (f" zorgle{rng.choice(['n', 'st', ''])}" if i % 3 == 0 else ""), "") for i in range(300)]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = docs.select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"))
    model = toxicity.fit_toxicity(docs, labels)
    new = spark.createDataFrame([(0, "green zorgler", ""), (1, "green tree", ""), (2, None, "")], SCHEMA)
    score = {r["doc_id"]: r["toxicity"] for r in toxicity.score_toxicity(new, model).collect()}
    assert score[0] > 0.7 > 0.3 > max(score[1], score[2])
    assert toxicity.fit_toxicity(empty, labels.limit(0)).score(np.ones(2)).tolist() == [0, 0]


def test_quality_statistics_and_rules(spark, docs, empty):
    row = spark.createDataFrame([(1, "a b c d e\na b c d e\n#x! é\n#x! é", "")], SCHEMA)
    found = quality.text_statistics(row).first().asDict()
    assert {k: found[k] for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")} == {
        "n_words": 14, "word_chars": 18, "n_symbols": 2, "n_dup_lines": 2, "n_repeat_words": 10,
    }
    # Poor texts made up for the test repeat a symbol.
    rows = [(i, "plain words here " * 4 if i % 4 else "##bad## " * 12, "") for i in range(200)]
    counts = quality.text_statistics(spark.createDataFrame(rows, SCHEMA))
    labels = counts.select("doc_id", (F.col("doc_id") % 4 > 0).cast("int").alias("quality"))
    rules = quality.learn_rules(counts, labels)
    failed = counts.where(quality.failed_rule(rules).isNotNull())
    assert failed.count() == 50 and failed.where("doc_id % 4 > 0").count() == 0
    assert quality.learn_rules(quality.text_statistics(empty), labels) == []


def test_ids_of_irregular_texts(tokenizer):
    odd = ["", None, " ", "a  b", " x", "x ", "a \n b\n c", "it's 'they  'll", "<|endoftext|> a", "\x1c b", "é 　è"]
    ids, at = bpe.encode(tokenizer, pa.array(odd), 9)
    assert [ids[a:b].tolist() for a, b in zip(at, at[1:])] == [expected_ids(tokenizer, t, 9) for t in odd]


def test_rows_without_an_id(spark, docs, texts, tokenizer, tmp_path):
    nameless = spark.createDataFrame([(None, texts[9], ""), (None, None, "")], SCHEMA)
    rows = docs.unionByName(nameless).coalesce(2).withColumns({"spans": F.lit(1), "_counts": F.lit(2), "string": F.lit(3)})
    found = lambda df: df.where("doc_id is null")

    left = repeated_passages.remove_repeated_passages(rows)
    assert left.count() == len(texts) + 2 and {r["text"] for r in found(left).collect()} == {texts[9], None}
    left = repeated_bytes.remove_repeated_bytes(rows)
    assert left.count() == len(texts) + 2 and found(left).where("n_removed > 0").count() == 0
    linked = jaccard.link_documents(rows)
    assert linked.count() == len(texts) + 2 and found(linked).where("component_id is not null").count() == 0
    assert found(language_model.score_texts(rows, rows)).count() == 2
    assert found(quality.text_statistics(rows)).count() == 2
    assert {r["doc_tokens"] for r in found(packing.pack_documents(rows, tokenizer)).collect()} == {
        len(expected_ids(tokenizer, t, 0)) for t in (texts[9], None)
    }
    wavelet.write_token_files(rows, str(tmp_path / "ids"), tokenizer, end_id=2, shard_tokens=500)
    assert found(wavelet.read_token_files(spark, str(tmp_path / "ids"))).count() == 2


def test_counts_of_words_that_are_not_broadcast(docs, monkeypatch):
    repeated = docs.unionByName(docs.where("doc_id = 9"))
    order = ["doc_id", "n_known", "base_score"]
    whole = [tuple(r) for r in language_model.score_texts(repeated, docs).select(order).orderBy(order).collect()]
    monkeypatch.setattr(language_model, "_MOST_WORDS", 5)
    joined = [tuple(r) for r in language_model.score_texts(repeated, docs).select(order).orderBy(order).collect()]
    assert [r[:2] for r in joined] == [r[:2] for r in whole]
    assert np.allclose([r[2] for r in joined], [r[2] for r in whole])


@pytest.mark.parametrize("most_words", [5, 1 << 21])
def test_scores_do_not_depend_on_the_size_of_the_filter(docs, monkeypatch, most_words):
    scores = lambda: [r["score"] for r in language_model.score_texts(docs, docs.where("doc_id % 3 > 0")).orderBy("doc_id").collect()]
    whole = scores()
    monkeypatch.setattr(language_model, "_MOST_PAIRS", 5)
    monkeypatch.setattr(language_model, "_MOST_WORDS", most_words)
    assert np.allclose(scores(), whole, rtol=1e-6)


def test_pieces_use_all_cores_of_a_task(monkeypatch):
    with open(bpe.tokenizer_file("piece_bpe_32k.model"), "rb") as f:
        content = f.read()
    used, plain = [], piece_codec.encode
    monkeypatch.setattr(piece_codec.TaskContext, "get", lambda: SimpleNamespace(cpus=lambda: 3))
    monkeypatch.setattr(piece_codec, "encode", lambda *given: used.append(given[2]) or plain(*given))
    # The step is taken from the call, to run it here on one batch.
    frame = SimpleNamespace(select=lambda *_: SimpleNamespace(mapInArrow=lambda run, _: run))
    batch = pa.RecordBatch.from_pydict({"doc_id": [1], "text": ["a stone in the river"]})
    assert next(piece_codec.encode_texts(frame, content)(iter([batch])))["same_ids"].to_pylist() == [True]
    assert used == [3]
