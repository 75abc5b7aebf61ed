"""Rankings against scoring every document for every item, on texts made up here."""

import math
import random
import re

from tideline.llm import lexical_search


def terms(text):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text)


def plain(docs, items, size):
    texts = [(i, terms(t)) for i, t in docs]
    full = [t for _, t in texts if t]
    n, length = len(full), sum(map(len, full))
    out = []
    for item, text in items:
        scores = []
        for doc, words in texts:
            score, m = 0, 10 + (90 * len(words) * n) // length if length else 0
            for t in set(terms(text)):
                df, tf = sum(t in w for w in full), words.count(t)
                score += math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) * (10**9 * tf // (1000 * tf + 8 * m))
            scores.append((-score, doc))
        out += [(item, r + 1, d, -s) for r, (s, d) in enumerate(sorted(scores)[:size]) if s < 0]
    return sorted(out)


def test_ranks_as_scoring_everything_does(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "_TEXT_AT_ONCE", 2000)
    rng = random.Random(2)
    pool = [f"w{i}" for i in range(90)] + ["Über", "ÜBER", "the", "The", "x-y", "窓", "a_b", "7"]
    weights = [1 / (i + 1) for i in range(len(pool))]
    make = lambda n: " ".join(rng.choices(pool, weights, k=n))
    docs = [(i, make(rng.choice([1, 5, 30, 200]))) for i in range(150)]
    docs += [(200 + i, docs[3][1]) for i in range(20)]  # ties
    docs += [(300, None), (301, ""), (302, " -_- "), (303, make(5000)), (-4, docs[3][1])]
    items = [(i, make(rng.choice([1, 4, 12]))) for i in range(20)]
    items += [(50, " ".join(pool)), (51, None), (52, ""), (53, "unseen"), (54, docs[3][1])]
    got = lexical_search.search(
        spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, score string").repartition(3),
        spark.createDataFrame(items, "item_id long, text string"),
        size=7,
    )
    assert sorted(tuple(r) for r in got.collect()) == plain(docs, items, 7)


def test_empty_tables_and_small_groups(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "red stone"), (2, "stone"), (None, "red")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "red"), (1, "stone"), (2, "stone")], "item_id long, text string")
    whole = sorted(map(tuple, lexical_search.search(docs, items).collect()))
    assert [(r[0], r[2]) for r in whole] == [(1, 1), (1, 2), (2, 2), (2, 1)]
    one_by_one = lambda items: ([x] for group in groups(items) for x in group)
    groups = lexical_search._groups
    monkeypatch.setattr(lexical_search, "_groups", one_by_one)
    assert sorted(map(tuple, lexical_search.search(docs, items).collect())) == whole
    assert lexical_search.search(docs.limit(0), items).count() == 0
    assert lexical_search.search(docs, items.limit(0)).count() == 0
