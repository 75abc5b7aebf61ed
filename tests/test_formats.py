"""Inputs read the same from ORC and Parquet; outputs round-trip."""

import os

import pytest
from pyspark.sql import functions as F

from tideline.operators import features as feat
from tideline.operators.ways import extract_region, in_box
from tideline.plans import planning, queries
from tideline.plans.evacuation import Evacuation
from tideline.sources import sinks
from tideline.sources.exports import new_export, newest_export
from tideline.sources.tables import Catalog, read_elevation, read_osm

from conftest import study_dir


def test_orc_map_export_reads_like_parquet(spark, tmp_path):
    src = os.path.join(study_dir("sf0.001"), "osm_entities.parquet")
    orc = str(tmp_path / "osm.orc")
    spark.read.parquet(src).write.orc(orc)
    a = feat.settlement_features(read_osm(spark, src))
    b = feat.settlement_features(read_osm(spark, orc, fmt="orc"))
    assert sorted(a.collect()) == sorted(b.collect())
    assert dict(read_osm(spark, orc, fmt="orc").dtypes)["lat"] == "double"


def test_elevation_reader_casts_and_prunes(spark):
    df = read_elevation(spark, os.path.join(study_dir("sf0.001"), "elevation_samples.parquet"))
    assert df.dtypes == [("tile", "string"), ("lat", "double"), ("lon", "double"), ("elevation", "int")]


def test_missing_column_is_reported(spark, tmp_path):
    bad = str(tmp_path / "bad.parquet")
    spark.range(3).withColumnRenamed("id", "lat").write.parquet(bad)
    try:
        read_elevation(spark, bad)
    except ValueError as e:
        assert "lon" in str(e)
    else:
        raise AssertionError("a missing column must be reported")


def test_the_newest_complete_export_counts(spark, tmp_path):
    moves = spark.createDataFrame(
        [(2, "b", 5, "x", 1.0), (1, "a", 6, None, 2.0), (3, None, 5, "x", None)],
        "place_id long, place string, dest_id long, destination string, num_evacuees double",
    )
    folder = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        newest_export(spark, folder, "relocation")
    sinks.write_relocation(moves, os.path.join(new_export(folder), "relocation"))
    sinks.write_relocation(moves.where(F.col("place_id") < 3), os.path.join(new_export(folder), "relocation"))
    os.makedirs(os.path.join(new_export(folder), "relocation"))  # a run that was cut off
    rows = spark.read.orc(newest_export(spark, folder, "relocation")).collect()
    assert [(r.place, r.destination) for r in rows] == [("a", None), ("b", "x")]


def test_the_evacuation_takes_an_extracted_region_as_its_map(spark, tmp_path):
    folder, out = study_dir("sf0.01"), str(tmp_path / "region")
    box = {"south": 50.7, "west": 3.3, "north": 53.6, "east": 7.3}
    region = planning.extract_map_region(spark, folder, out, **box)
    again = extract_region(region, **box)
    key = lambda rows: sorted((r.type, r.id, r.version, r.lat, r.nds) for r in rows.collect())
    assert key(again) == key(region) and region.count() > 0
    osm = read_osm(spark, newest_export(spark, out, "osm_entities.orc"))
    moves = Evacuation(osm, Catalog(spark, folder).elevation(), 30).moves
    assert moves.count() > 0 and moves.join(region.select(F.col("id").alias("place_id")), "place_id", "left_anti").count() == 0


def test_boxes_may_cross_the_antimeridian(spark):
    points = spark.createDataFrame([(0.0, 179.5), (0.0, -179.5), (0.0, 170.0), (5.0, 180.0), (None, 180.0)], "lat double, lon double")
    inside = points.where(in_box(F.col("lat"), F.col("lon"), -5, 175, 5, -175))
    assert sorted(r.lon for r in inside.collect()) == [-179.5, 179.5, 180.0]


def test_bucketed_tables_are_saved_once(spark):
    first = set(queries.bucket_elevation_cells(spark, study_dir("sf0.001"), buckets=4).inputFiles())
    assert first and set(queries.bucket_elevation_cells(spark, study_dir("sf0.001"), buckets=4).inputFiles()) == first
