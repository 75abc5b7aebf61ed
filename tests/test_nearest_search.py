"""The block search against a brute-force nearest search on random cells."""

import random

import pytest
from pyspark.sql import functions as F

from tideline.functions import hexgrid as H
from tideline.operators import nearest
from tideline.operators.nearest import UNLIMITED, nearest_search, target_cells


def unpack(cell):
    return cell & H.FIELD_MASK, ((cell >> H.FIELD_BITS) & H.FIELD_MASK) - H.ROW_BIAS


def steps(a, b, res):
    n2 = 2 * H.columns_round_equator(res)
    (ca, ra), (cb, rb) = unpack(a), unpack(b)
    dc = abs(ca - cb)
    dc = min(dc, n2 - dc)
    dr = abs(ra - rb)
    return dr + max(0, (dc - dr) // 2)


def random_points(rng, n):
    pts = []
    for _ in range(n):
        kind = rng.random()
        if kind < 0.3:  # a dense cluster, so ties and hot blocks occur
            pts.append((52.0 + rng.uniform(-0.05, 0.05), 4.4 + rng.uniform(-0.05, 0.05)))
        elif kind < 0.5:  # both sides of the antimeridian
            pts.append((rng.uniform(-10, 10), rng.choice([-1, 1]) * rng.uniform(179.0, 180.0)))
        elif kind < 0.6:  # beyond the latitude clamp
            pts.append((rng.choice([-1, 1]) * rng.uniform(84.0, 89.9), rng.uniform(-180, 180)))
        else:
            pts.append((rng.uniform(-60, 70), rng.uniform(-180, 180)))
    return pts


@pytest.mark.parametrize("seed", [1, 2])
def test_matches_brute_force(spark, seed):
    rng = random.Random(seed)
    def cells(pts):
        frame = spark.createDataFrame(pts, "lat double, lon double").select(
            H.hex_cell(F.col("lat"), F.col("lon"), 7).alias("cell"),
            H.hex_cell(F.col("lat"), F.col("lon"), 1).alias("coarse_cell"),
        )
        return [r.asDict() for r in frame.collect()]
    q = cells(random_points(rng, 300))
    t = cells(random_points(rng, 120))
    targets = [dict(c, dest_id=i + 1000) for i, c in enumerate(t)]
    reach = {}
    for c in q:
        near = [x for x in targets if steps(c["coarse_cell"], x["coarse_cell"], 1) <= 1]
        reach[(c["cell"], c["coarse_cell"])] = 1 if near else UNLIMITED
    qdf = spark.createDataFrame(
        [(c, cc, r) for (c, cc), r in reach.items()], "cell long, coarse_cell long, reach int"
    )
    tdf = target_cells(
        spark.createDataFrame(
            [(x["dest_id"], x["cell"], x["coarse_cell"]) for x in targets],
            "dest_id long, cell long, coarse_cell long",
        ),
        "dest_id",
    )
    got = {
        (r.cell, r.coarse_cell): (r.steps, r.tid, r.ties)
        for r in nearest_search(qdf, tdf, ["cell", "coarse_cell"], count_ties=True).collect()
    }
    for (cell, coarse), r in reach.items():
        allowed = [
            x for x in targets if r >= UNLIMITED or steps(coarse, x["coarse_cell"], 1) <= r
        ]
        best = min(steps(cell, x["cell"], 7) for x in allowed)
        tied = [x["dest_id"] for x in allowed if steps(cell, x["cell"], 7) == best]
        assert got[(cell, coarse)] == (best, min(tied), len(tied))


def test_step_limit_leaves_far_queries_without_answer(spark):
    rng = random.Random(9)
    pts = random_points(rng, 200)
    df = spark.createDataFrame(pts, "lat double, lon double").select(
        H.hex_cell(F.col("lat"), F.col("lon"), 7).alias("cell"),
        H.hex_cell(F.col("lat"), F.col("lon"), 1).alias("coarse_cell"),
    )
    rows = df.collect()
    queries = spark.createDataFrame(
        [(r.cell, r.coarse_cell) for r in rows[:100]], "cell long, coarse_cell long"
    ).dropDuplicates().withColumn("reach", F.lit(UNLIMITED))
    targets = target_cells(
        spark.createDataFrame(
            [(i, r.cell, r.coarse_cell) for i, r in enumerate(rows[100:])],
            "dest_id long, cell long, coarse_cell long",
        ),
        "dest_id",
    )
    got = {r.cell: r.steps for r in nearest_search(queries, targets, ["cell", "coarse_cell"], max_steps=300).collect()}
    for q in queries.collect():
        best = min(steps(q.cell, r.cell, 7) for r in rows[100:])
        assert got.get(q.cell) == (best if best <= 300 else None)


def test_pairs_are_never_sorted(spark, monkeypatch, capsys):
    """Queries and targets that meet are many more than either; only numbers are kept of them."""
    write = nearest.stash

    def explained(df, purpose):
        df.explain()
        return write(df, purpose)

    monkeypatch.setattr(nearest, "stash", explained)
    cell = H.hex_cell(F.lit(52.0), F.col("id") / 100, 7).alias("cell")
    coarse = H.hex_cell(F.lit(52.0), F.col("id") / 100, 1).alias("coarse_cell")
    queries = spark.range(50).select(cell, coarse, F.lit(UNLIMITED).alias("reach")).distinct()
    targets = target_cells(spark.range(60, 90).select(F.col("id").alias("dest_id"), cell, coarse), "dest_id")
    assert nearest_search(queries, targets, ["cell", "coarse_cell"]).count() == queries.count()
    plans = capsys.readouterr().out
    assert "HashAggregate" in plans and "SortAggregate" not in plans
