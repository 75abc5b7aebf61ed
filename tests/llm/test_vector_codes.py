"""Codebooks and codes against a plain version in Python's whole numbers, on vectors made up here."""

import math
import random

import numpy as np
import pytest

from tideline.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, error string"


def plain(rows, parts, entries, rounds):
    """Codes, errors and codebooks by comparing every part with every entry."""
    vectors = {i: [math.floor(4096 * x) for x in v] for i, v in rows}
    width = len(next(iter(vectors.values()))) // parts
    cut = lambda v, p: v[p * width : (p + 1) * width]
    square = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    first = sorted(vectors)[:entries]
    books = [[cut(vectors[i], p) for i in first] for p in range(parts)]
    nearest = lambda v, p: min((square(cut(v, p), e), n) for n, e in enumerate(books[p]))
    for _ in range(rounds):
        moved = []
        for p in range(parts):
            members = {}
            for v in vectors.values():
                members.setdefault(nearest(v, p)[1], []).append(cut(v, p))
            moved.append([[sum(c) // len(members[n]) for c in zip(*members[n])] if n in members else e for n, e in enumerate(books[p])])
        books = moved
    found = {i: [nearest(v, p) for p in range(parts)] for i, v in vectors.items()}
    return {i: (bytes(n for _, n in x), sum(d for d, _ in x)) for i, x in found.items()}, books


@pytest.fixture(scope="module")
def vectors():
    rng = random.Random(5)
    rows = [(i, [float(np.float32(rng.gauss(0, 0.2))) for _ in range(12)]) for i in range(300)]
    rows += [(300 + i, rows[7][1]) for i in range(40)]  # copies
    return rows + [(400 + i, [rng.choice([-0.25, 0.25]) for _ in range(12)]) for i in range(60)]  # ties


def test_codes_equal_a_plain_search(spark, vectors):
    odd = [
        (1000, None, 1, ""),
        (1001, [0.1] * 11 + [None], 1, ""),
        (1002, [float("nan")] * 12, 1, ""),
        (1003, [float("inf")] * 12, None, ""),
        (1004, [1e30] * 12, None, ""),
        (1005, [0.5] * 4, None, ""),
        (-1, [], None, ""),
    ]
    rows = spark.createDataFrame([(i, v, i % 3, "other") for i, v in vectors] + odd, SCHEMA).repartition(5)
    kept, books = vector_codes.fit_codebooks(rows, parts=4, entries=20, rounds=3)
    coded = vector_codes.encode_vectors(kept, books)
    expected, entries = plain(vectors, 4, 20, 3)
    assert books.values.tolist() == entries
    assert {r["vec_id"]: (bytes(r["code"]), r["error"]) for r in coded.collect()} == expected
    assert coded.columns == ["vec_id", "label", "code", "error"]

    near = {r["vec_id"]: r["embedding"] for r in vector_codes.decode_vectors(coded, books).collect()}
    for i, v in vectors:
        lost = sum((math.floor(4096 * a) - 4096 * b) ** 2 for a, b in zip(v, near[i]))
        assert round(lost) == expected[i][1]


def test_tree_finds_the_lowest_of_equally_near_entries():
    rng = np.random.default_rng(1)
    entries = rng.integers(-3, 4, (200, 3))
    x = rng.integers(-5, 6, (500, 3))
    tree = vector_codes.DistanceTree.build(entries, np.arange(200))
    best, which = np.full(500, np.iinfo(np.int64).max), np.full(500, 200)
    tree.search(entries, x, np.arange(500), best, which)
    squares = ((x[:, None] - entries[None]) ** 2).sum(2)
    assert (which == squares.argmin(1)).all() and (best == squares.min(1)).all()


def test_tables_without_usable_vectors(spark):
    for rows in ([], [(1, None, 1, ""), (2, [], 1, "")], [(1, [float("nan")] * 8, 1, "")]):
        kept, books = vector_codes.fit_codebooks(spark.createDataFrame(rows, SCHEMA))
        assert books is None and vector_codes.encode_vectors(kept, books).count() == 0
    uneven = spark.createDataFrame([(1, [0.5] * 9, 1, "")], SCHEMA)
    with pytest.raises(ValueError):
        vector_codes.fit_codebooks(uneven)
