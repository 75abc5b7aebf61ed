"""Ways and islands on random cells, against plain searches. Small tiles make paths cross many of them."""

import heapq
import random

import pytest
from pyspark.sql import functions as F

from tideline.functions.hexgrid import FINE_RES, ROW_BIAS, columns_round_equator
from tideline.operators import components, lattice_graph, sea

AROUND = 2 * columns_round_equator(FINE_RES)


def cell(c, r):
    return (FINE_RES << 56) + ((r + ROW_BIAS) << 28) + c % AROUND


def near(at):
    c, r = at
    return [((c + dc) % AROUND, r + dr) for dc, dr in ((2, 0), (-2, 0), (1, 1), (1, -1), (-1, 1), (-1, -1))]


@pytest.fixture
def ground(monkeypatch):
    """Land with gaps round the antimeridian and the equator: heights by (column, row)."""
    monkeypatch.setattr(lattice_graph, "LEVELS", (3, 12))
    rng = random.Random(1)
    spots = [((c + r % 2 - 30) % AROUND, r) for c in range(0, 60, 2) for r in range(-15, 15)]
    return {s: rng.randint(-3, 40) for s in spots if rng.random() < 0.7}


def table(spark, rows, schema):
    return spark.createDataFrame(rows, schema).repartition(3)


def plain_ways(height, sources):
    best, heap = {}, [(height[s], s) for s in sources]
    heapq.heapify(heap)
    while heap:
        h, at = heapq.heappop(heap)
        if at not in best:
            best[at] = h
            for other in near(at):
                if other in height:
                    heapq.heappush(heap, (max(h, height[other]), other))
    return best


def test_lowest_ways(spark, ground):
    sources = random.Random(7).sample(sorted(ground), 3)
    cells = table(spark, [(cell(*s), h) for s, h in ground.items()], "cell long, height int")
    got = lattice_graph.lowest_ways(cells, table(spark, [(cell(*s),) for s in sources], "cell long"))
    assert {r.cell: r.height for r in got.collect()} == {cell(*s): h for s, h in plain_ways(ground, sources).items()}


def test_islands(spark, ground):
    island, size = {}, {}
    for s in sorted(ground, key=lambda s: cell(*s)):
        if s not in island:
            members = plain_ways(dict.fromkeys(ground, 0), [s])
            island |= dict.fromkeys(members, cell(*s))
            size[cell(*s)] = len(members)
    got = lattice_graph.islands(table(spark, [(cell(*s),) for s in ground], "cell long")).collect()
    assert {(r.cell, r.island, r.island_cells) for r in got} == {(cell(*s), i, size[i]) for s, i in island.items()}
    assert len(got) == len(ground)


def test_onset_tells_the_flood_at_every_rise(spark, ground):
    water = set(random.Random(3).sample(sorted(ground), 5)) | {((AROUND - 2 + c) % AROUND, 16) for c in (0, 2)}
    grid = table(spark, [(cell(*s), h) for s, h in ground.items()] + [(cell(400, 0), None)], "cell long, elevation int")
    mask = table(spark, [(cell(*s),) for s in water], "cell long")
    onset = {r.cell: r.onset for r in sea.flood_onset(grid, mask).collect()}
    assert all(onset[c] >= max(0, h) for c, h in ((cell(*s), h) for s, h in ground.items()) if c in onset)
    for rise in (0, 9, 22):
        flooded = {r.cell for r in sea.sea_connected_flooding(grid, mask, rise).collect()}
        assert flooded == {c for c, o in onset.items() if o <= rise}
        open_cells = {s: 0 for s, h in ground.items() if h <= rise} | dict.fromkeys(water, 0)
        assert flooded == {cell(*s) for s in plain_ways(open_cells, water) if ground.get(s, 99) <= rise}


def test_without_sea_or_ground(spark, ground):
    grid = table(spark, [(cell(*s), h) for s, h in ground.items()], "cell long, elevation int")
    none = grid.where(F.lit(False))
    assert sea.flood_onset(grid, none.select("cell")).count() == 0
    assert sea.flood_onset(none, grid.select("cell")).count() == 0
    assert lattice_graph.islands(none.select("cell")).count() == 0


def test_connected_components(spark):
    rng = random.Random(1)
    edges = [(i, i + 1) for i in range(60)] + [(500, i) for i in range(100, 180)] + [(7, 7), (900, 901), (901, 900)]
    edges += [(rng.randint(1000, 1100), rng.randint(1000, 1100)) for _ in range(60)]
    lowest = {n: n for e in edges for n in e}
    while any(lowest[a] != lowest[b] for a, b in edges):
        for a, b in edges:
            lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    alone = {a for a, b in edges if a == b} - {n for a, b in edges if a != b for n in (a, b)}
    got = components.connected_components(table(spark, edges, "a long, b long")).collect()
    assert sorted((r.node, r.component) for r in got) == sorted((n, c) for n, c in lowest.items() if n not in alone)
    assert components.connected_components(table(spark, [], "a long, b long")).count() == 0
