"""The stages from raw documents to packed sequences, and the jobs over a folder of tables.

Texts and insults are made up for the test. Documents carry columns that operators also use.
"""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tideline.llm import bpe, queries

SCHEMA = "doc_id long, text string, n_words string, _toxicity int, component_id long"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    pool = ["calm", "tree", "walks", "green", "over", "stone", "river", "lamp", "of", "the", "moss", "field", "small", "boat"]
    make = lambda n: " ".join(rng.choice(pool) + rng.choice(["", "s", "er", "ing"]) for _ in range(n))
    passage = make(40)
    out = {i: make(rng.randint(30, 90)) for i in range(240)}
    out |= {i: t + " zorgle zorglen" for i, t in out.items() if i % 6 == 0}
    out |= {i: "##bad## " * 15 for i in out if i % 6 == 1}
    out |= {300: out[2], 301: out[3] + " end", 302: make(30) + " " + passage, 303: passage + " " + make(30)}
    return out | {400: None, 401: "", 402: "one", 403: make(4000)}


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame([(i, t, "mine", 5, -1) for i, t in texts.items()], SCHEMA)
    docs.repartition(3).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i % 6 != 1), int(i % 6 == 0)) for i in texts if i < 240]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def kept(spark, folder, stage):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = stage(spark, docs, folder)
    assert out.columns == docs.columns
    rows = out.collect()
    assert all((r["n_words"], r["_toxicity"], r["component_id"]) == ("mine", 5, -1) for r in rows)
    assert len({r["doc_id"] for r in rows}) == len(rows)
    return {r["doc_id"]: r["text"] for r in rows}


def test_toxic_documents_go(spark, folder, texts):
    left = kept(spark, folder, corpus_pipeline.drop_toxic)
    assert left == {i: t for i, t in texts.items() if "zorgle" not in (t or "")}


def test_poor_documents_go(spark, folder, texts):
    left = kept(spark, folder, corpus_pipeline.drop_poor)
    assert not any("##bad##" in (t or "") for t in left.values())
    assert {i for i, t in texts.items() if i < 240 and "##bad##" not in t} <= set(left)


def test_one_of_each_group_of_near_copies_stays(spark, folder, texts):
    left = kept(spark, folder, corpus_pipeline.drop_near_copies)
    bad = [i for i, t in texts.items() if "##bad##" in (t or "")]
    assert set(texts) - set(left) == {300, 301, *bad[1:]}


def test_repeated_passages_are_cut(spark, folder, texts):
    left = kept(spark, folder, corpus_pipeline.drop_repeated_passages)
    assert left[302] == texts[302] and 300 not in left
    assert left[303].split() == texts[303].split()[40:]
    assert left[400] is None and left[401] == ""


def test_stages_follow_each_other(spark, folder, texts):
    tokenizer = Tokenizer.from_file(bpe.tokenizer_file())
    packed = corpus_pipeline.run(spark, folder)
    ids = {}
    for r in sorted(packed.collect(), key=lambda r: (r["doc_id"], r["start"])):
        ids.setdefault(r["doc_id"], []).extend(np.frombuffer(r["ids"], "<u4").tolist())
    clean = [i for i, t in texts.items() if i < 240 and i % 6 > 1]
    assert set(clean) <= set(ids)
    assert all(ids[i] == [*tokenizer.encode(texts[i], add_special_tokens=False).ids, 0] for i in clean)
    assert [name for name, _ in corpus_pipeline.STAGES] == ["toxicity", "quality rules", "near copies", "repeated passages", "packing"]


def test_toxicity_job(spark, folder, texts):
    rows = {r["doc_id"]: r for r in queries.toxicity_scores(spark, folder).collect()}
    assert set(rows) == set(texts)
    for i, r in rows.items():
        assert r["held_out"] == (crc32(str(i).encode()) % 3 == 1)
        assert 0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.7) == ("zorgle" in (texts[i] or ""))


def test_quality_job(spark, folder, texts):
    for r in queries.quality_verdicts(spark, folder).collect():
        text = texts[r["doc_id"]] or ""
        words = WORDS.findall(text)
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        again = {j for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for j in range(i, i + 5)}
        lines = [line for line in text.split("\n") if WORDS.search(line)]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again)
        )
        assert r["base_failed"] == (len(words) < 10 or 100 * len(again) > 20 * len(words))
        assert not (r["kept"] and r["base_failed"])


def test_language_model_job(spark, folder, texts):
    words = {i: [w.lower() for w in WORDS.findall(t or "")] + [None] for i, t in texts.items()}
    counts = Counter(w for i, ws in words.items() if crc32(str(i).encode()) % 7 != 2 for w in ws)
    total = sum(counts.values())
    for r in queries.language_model_scores(spark, folder).collect():
        own = words[r["doc_id"]]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        assert r["held_out"] == (crc32(str(r["doc_id"]).encode()) % 7 == 2)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert r["base_score"] == pytest.approx(base) and r["score"] <= 0


def test_jobs_that_cut_texts_give_the_hash_of_what_is_left(spark, folder, texts):
    by_words = {r["doc_id"]: r for r in queries.passages_removed(spark, folder).collect()}
    by_bytes = {r["doc_id"]: r for r in queries.repeated_bytes_removed(spark, folder).collect()}
    assert set(by_words) == set(by_bytes) == set(texts)
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert by_words[303]["kept_sha256"] == digest(" ".join(texts[303].split()[40:])) and by_words[303]["n_removed"] == 40
    assert by_words[300]["kept_sha256"] == by_bytes[300]["kept_sha256"] == digest("")
    assert by_bytes[2]["kept_sha256"] == digest(texts[2]) and by_bytes[300]["n_spans"] == 1


def test_token_files_job(spark, folder, texts):
    tokenizer, at = Tokenizer.from_file(bpe.tokenizer_file()), 0
    rows = queries.token_files(spark, folder).orderBy("doc_id").collect()
    assert [r["doc_id"] for r in rows] == sorted(texts)
    for r in rows:
        ids = np.array([*tokenizer.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids, 2], "<u4")
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (at, len(ids), crc32(ids.tobytes()))
        at += len(ids)


def test_vector_code_job_sums_errors_by_label(spark, tmp_path):
    rng = random.Random(6)
    rows = [(i, [rng.uniform(-1, 1) for _ in range(16)], rng.choice([1, 2, None])) for i in range(80)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = queries.coded_embeddings(spark, str(tmp_path)).collect()
    label, totals = {i: x for i, _, x in rows}, Counter()
    for r in found:
        totals[label[r["vec_id"]]] += r["error"]
    assert len(found) == 80 and all(r["label_error"] == totals[label[r["vec_id"]]] and len(r["code"]) == 16 for r in found)
    assert len({r["codebooks_sha256"] for r in found}) == 1
