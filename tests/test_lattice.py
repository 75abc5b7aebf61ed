"""Properties of the hexagonal lattice: nearest centre, metric laws, rings and wrap."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tideline.functions import hexgrid as H


def project(lat, lon, res):
    n = H.columns_round_equator(res)
    lat = max(-85.0, min(85.0, lat))
    x = (lon + 180.0) / 360.0 * n
    t = math.log(math.tan(math.pi / 4 + math.radians(lat) / 2)) / (2 * math.pi) * n / math.sqrt(3)
    return x, t


@pytest.fixture(scope="module")
def points(spark):
    rng = random.Random(7)
    pts = [(rng.uniform(-89.9, 89.9), rng.uniform(-180.0, 180.0)) for _ in range(3000)]
    pts += [(0.0, 0.0), (0.0, 180.0), (0.0, -180.0), (52.0, 4.36), (-33.9, 151.2), (89.0, 1.0)]
    df = spark.createDataFrame(pts, "lat double, lon double")
    return df.select(
        "lat",
        "lon",
        *[H.hex_cell(F.col("lat"), F.col("lon"), r).alias(f"c{r}") for r in (1, 4, 7)],
    ).collect()


@pytest.mark.parametrize("res", [1, 4, 7])
def test_cell_centre_is_nearest(points, res):
    """No lattice centre around the point is nearer than the chosen one (brute force)."""
    n = H.columns_round_equator(res)
    for p in points:
        cell = p[f"c{res}"]
        c = cell & H.FIELD_MASK
        r = ((cell >> H.FIELD_BITS) & H.FIELD_MASK) - H.ROW_BIAS
        assert cell >> H.RES_SHIFT == res
        x, t = project(p.lat, p.lon, res)
        best = None
        for dr in range(-4, 5):
            for dc in range(-6, 7):
                cc, rr = 2 * math.floor(x) + dc, 2 * math.floor(t) + dr
                if (cc + rr) % 2:
                    continue
                err = (x - cc / 2) ** 2 + 3 * (t - rr / 2) ** 2
                best = err if best is None else min(best, err)
        cx = c / 2
        # the chosen column is wrapped; compare on the unwrapped copy nearest the point
        cx = min((cx + k * n for k in (-1, 0, 1)), key=lambda v: abs(v - x))
        chosen = (x - cx) ** 2 + 3 * (t - r / 2) ** 2
        assert chosen <= best + 1e-9


def test_documented_cells(points):
    by = {(p.lat, p.lon): p for p in points}
    assert by[(0.0, 0.0)].c7 & H.FIELD_MASK == 16464
    assert by[(0.0, 180.0)].c7 == by[(0.0, -180.0)].c7
    p = by[(52.0, 4.36)]
    assert (p.c7 & H.FIELD_MASK, ((p.c7 >> 28) & H.FIELD_MASK) - H.ROW_BIAS) == (16862, 3226)
    assert (p.c1 & H.FIELD_MASK, ((p.c1 >> 28) & H.FIELD_MASK) - H.ROW_BIAS) == (49, 9)
    p = by[(-33.9, 151.2)]
    assert (p.c7 & H.FIELD_MASK, ((p.c7 >> 28) & H.FIELD_MASK) - H.ROW_BIAS) == (30293, -1905)


def test_unusable_positions_give_null(spark):
    rows = [(None, 1.0), (1.0, None), (float("nan"), 1.0), (1.0, float("nan")), (95.25, 1.0), (1.0, 181.0)]
    df = spark.createDataFrame(rows, "lat double, lon double")
    assert all(r.c is None for r in df.select(H.hex_cell(F.col("lat"), F.col("lon")).alias("c")).collect())


def test_steps_form_a_metric(spark, points):
    rng = random.Random(3)
    cells = [p.c7 for p in points]
    triples = [tuple(rng.sample(cells, 3)) for _ in range(2000)]
    triples += [(cells[0], cells[0], cells[1])]
    df = spark.createDataFrame(triples, "a bigint, b bigint, c bigint")
    got = df.select(
        "a", "b", "c",
        H.hex_steps(F.col("a"), F.col("b")).alias("ab"),
        H.hex_steps(F.col("b"), F.col("a")).alias("ba"),
        H.hex_steps(F.col("b"), F.col("c")).alias("bc"),
        H.hex_steps(F.col("a"), F.col("c")).alias("ac"),
    ).collect()
    for r in got:
        assert r.ab == r.ba
        assert (r.ab == 0) == (r.a == r.b)
        assert r.ac <= r.ab + r.bc


def test_antimeridian_does_not_lengthen(spark):
    df = spark.createDataFrame([(0.0, 179.99, 0.0, -179.97)], "la double, lo double, lb double, lob double")
    row = df.select(
        H.hex_steps(
            H.hex_cell(F.col("la"), F.col("lo")), H.hex_cell(F.col("lb"), F.col("lob"))
        ).alias("s")
    ).first()
    assert row.s == 1


@pytest.mark.parametrize("k", [0, 1, 2, 3, 23])
def test_ring_sizes_and_distances(spark, k):
    df = spark.createDataFrame([(52.0, 4.36), (0.0, 179.9)], "lat double, lon double").select(
        H.hex_cell(F.col("lat"), F.col("lon"), 1).alias("cell")
    )
    rows = H.explode_disk(df, "cell", k, 1).select(
        "cell", "ring_cell", "steps", H.hex_steps(F.col("cell"), F.col("ring_cell"), 1).alias("d")
    ).collect()
    per = {}
    for r in rows:
        per.setdefault(r.cell, set()).add(r.ring_cell)
        assert r.steps == r.d <= k
    for ring in per.values():
        assert len(ring) == 1 + 3 * k * (k + 1)
    if k <= 3:
        arr = df.select(H.disk_array(F.col("cell"), k, 1).alias("a")).collect()
        for r, cell in zip(arr, [x.cell for x in df.collect()]):
            assert set(r.a) == per[cell]


def test_ring_must_not_wrap():
    with pytest.raises(ValueError):
        H.check_ring(24, 1)
    with pytest.raises(ValueError):
        H.check_ring(-1, 1)
