"""Duplicate places against comparing every pair, on names made up here."""

import random
import unicodedata

import pytest

from tideline.operators import duplicates
from tideline.operators.components import connected_components
from tideline.operators.duplicates import duplicate_places
from tideline.plans import planning as P

from conftest import study_dir

ROW = 1 << 27


def cell(x, y):
    return (7 << 56) + ((2 * y + ROW) << 28) + (2 * x) % 32928


def steps(a, b):
    c = abs((a & (1 << 28) - 1) - (b & (1 << 28) - 1))
    c, r = min(c, 32928 - c), abs((a >> 28) - (b >> 28))
    return r + max(0, (c - r) // 2)


def errors(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(last + (x != y), row[j] + 1, row[j - 1] + 1)
    return row[-1]


def plain(places, max_steps):
    names = {i: unicodedata.normalize("NFC", " ".join((n or "").lower().split())) for i, n, _, c in places if c}
    cells = {i: c for i, _, _, c in places}
    ids = sorted(i for i, n in names.items() if n)
    group = {i: i for i in ids}
    pairs = [
        (a, b) for a in ids for b in ids
        if a < b and steps(cells[a], cells[b]) <= max_steps
        and errors(names[a], names[b]) <= max(len(names[a]), len(names[b])) // 6
    ]
    for _ in ids:
        for a, b in pairs:
            group[a] = group[b] = min(group[a], group[b])
    sizes = list(group.values())
    return {(i, g) for i, g in group.items() if sizes.count(g) > 1}


@pytest.mark.parametrize("max_steps", [0, 2])
def test_groups_equal_those_of_all_pairs(spark, max_steps):
    rng = random.Random(4)
    pool = ["Sæby", "Nørre Sæby", "Nieuwe Brug aan de Rijn", "Oak", "Upper Oakhampton-on-Sea", "窓町", "x" * 70]
    places = []
    for i in range(160):
        name = rng.choice(pool)
        for _ in range(rng.choice([0, 0, 1, 1, 2, 4])):
            at = rng.randrange(len(name) + 1)
            name = name[:at] + rng.choice(["", "e", "é", "s"]) + name[at + rng.choice([0, 1]) :]
        name = rng.choice([name, name.upper(), f"  {name} ", unicodedata.normalize("NFD", name), name.replace(" ", "  ")])
        places.append((i, name, rng.choice(["7", "about 7"]), cell(rng.randint(-4, 4), rng.randint(0, 2))))
    places += [(200, None, "1", cell(0, 0)), (201, "  ", "1", cell(0, 0)), (202, "", "1", cell(0, 0)), (203, "Oak", "1", None)]
    schema = "place_id long, name string, population string, cell long"
    got = duplicate_places(spark.createDataFrame(places, schema).repartition(3), max_steps).collect()
    assert {(r.place_id, r.group_id) for r in got} == plain(places, max_steps) and len(got) == len(plain(places, max_steps))
    assert {r.people for r in got} == {7, None}
    assert duplicate_places(spark.createDataFrame([], schema)).count() == 0


def test_duplicates_of_a_study(spark):
    rows = P.duplicate_places(spark, study_dir("sf0.01")).collect()
    sizes = [r.group_id for r in rows]
    assert len({r.place_id for r in rows}) == len(rows) and all(sizes.count(g) > 1 for g in sizes)


def test_exploded_names_are_not_broadcast(spark, monkeypatch, capsys):
    """Each name has dozens of pieces and parts round its cell, however small the table of names is."""
    monkeypatch.setattr(duplicates, "connected_components", lambda matches: matches.explain() or connected_components(matches))
    places = spark.createDataFrame([(1, "Oak", "7", cell(0, 0)), (2, "oak", "7", cell(1, 0))], "place_id long, name string, population string, cell long")
    assert {(r.place_id, r.group_id) for r in duplicate_places(places).collect()} == {(1, 1), (2, 1)}
    assert "Broadcast" not in capsys.readouterr().out
