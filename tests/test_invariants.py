"""Laws the evacuation obeys on the study data, whatever the exact numbers."""

import pytest
from pyspark.sql import functions as F

from tideline.plans import queries as Q
from tideline.plans.evacuation import Evacuation
from tideline.sources.tables import Catalog

from conftest import study_dir


@pytest.fixture(scope="module")
def cat(spark):
    return Catalog(spark, study_dir("sf0.01"))


def test_moved_plus_unassigned_equals_flooded_population(cat):
    job = Evacuation(cat.osm(), cat.elevation(), 30)
    moved = job.total.first()["total"] or 0.0
    stranded = job.unassigned.agg(F.sum("num_evacuees")).first()[0] or 0
    flooded = job.flooded.agg(F.sum("num_evacuees")).first()[0] or 0
    assert moved + stranded == pytest.approx(flooded)
    moved_ids = {r.place_id for r in job.moves.select("place_id").distinct().collect()}
    stranded_ids = {r.place_id for r in job.unassigned.collect()}
    flooded_ids = {r.place_id for r in job.flooded.collect()}
    assert moved_ids | stranded_ids == flooded_ids and not moved_ids & stranded_ids


def test_step_limit_strands_far_places(cat):
    job = Evacuation(cat.osm(), cat.elevation(), 30, max_steps=60)
    near = job.nearest_city.collect()
    assert all(r.city_distance <= 60 for r in near)
    assert job.unassigned.count() + len(near) == job.flooded.count()
    free = Evacuation(cat.osm(), cat.elevation(), 30).nearest_city
    within = {r.place_id for r in free.where(F.col("city_distance") <= 60).collect()}
    assert within <= {r.place_id for r in near}


def test_flooded_set_grows_with_the_rise(spark):
    folder = study_dir("sf0.01")
    curve = Q.rise_exposure_curve(spark, folder, 60).orderBy("rise").collect()
    assert all(a.flooded_places <= b.flooded_places for a, b in zip(curve, curve[1:]))
    assert all(a.flooded_population <= b.flooded_population for a, b in zip(curve, curve[1:]))
    at30 = Q.flooded_places(spark, folder, 30)
    assert curve[30].flooded_places == at30.count()
    low = {r.place_id for r in Q.flooded_places(spark, folder, 10).collect()}
    assert low <= {r.place_id for r in at30.collect()}


def test_result_does_not_depend_on_partitioning(spark):
    folder = study_dir("sf0.01")
    base = sorted(Q.nearest_city(spark, folder).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = sorted(Q.nearest_city(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert base == other


def test_k1_widening_rows_agree_with_nearest_city(spark):
    folder = study_dir("sf0.01")
    wide = {r.place_id: r for r in Q.iterative_nearest_city(spark, folder).collect()}
    ring = {r.place_id: r for r in Q.nearest_city(spark, folder).collect()}
    matched = {r.place_id for r in Q.ring_match_split(spark, folder).collect() if r.matched}
    for pid, row in wide.items():
        if row.k == 1:
            assert pid in matched
            assert (row.dest_id, row.city_distance) == (ring[pid].dest_id, ring[pid].city_distance)


def test_apply_changes_is_idempotent(spark):
    from tideline.operators.changes import apply_changes

    cat = Catalog(spark, study_dir("sf0.01"))
    once = apply_changes(cat.osm(), cat.changes())
    twice = apply_changes(once, cat.changes())
    shuffled = apply_changes(cat.osm(), cat.changes().orderBy(F.rand(5)))
    key = ["type", "id", "version"]
    a = sorted(tuple(r) for r in once.select(*key).collect())
    assert a == sorted(tuple(r) for r in twice.select(*key).collect())
    assert a == sorted(tuple(r) for r in shuffled.select(*key).collect())


def test_same_named_places_stay_apart(spark):
    folder = study_dir("odd")
    moves = Q.evacuation_plan(spark, folder)
    per_id = moves.groupBy("place_id").agg(F.countDistinct("place").alias("n"))
    assert per_id.where(F.col("n") > 1).count() == 0
    per_pair = moves.groupBy("place_id", "dest_id").count()
    assert per_pair.where(F.col("count") > 1).count() == 0
