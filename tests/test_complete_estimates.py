"""Nobody is left out: places without a tag, places far from samples, folders of part files."""

from pyspark.sql import functions as F

from conftest import study_dir
from tideline.functions.hexgrid import FINE_RES, hex_cell
from tideline.functions.parsing import parse_rise_text
from tideline.operators.estimation import estimate_elevation
from tideline.plans import queries as Q
from tideline.plans.evacuation import Evacuation, broadcast_limit
from tideline.sources import storage
from tideline.sources.tables import Catalog


def test_untagged_places_get_a_population(spark):
    rows = Q.impute_place_population(spark, study_dir())
    untagged = rows.where("population is null")
    assert untagged.count() > 0
    assert untagged.where("predicted is null and source <> 'none'").count() == 0


def test_far_places_take_the_nearest_sample(spark):
    points = spark.createDataFrame([(1, 0.0, 0.0), (2, 0.0, 3.0)], "place_id long, lat double, lon double")
    places = points.select("place_id", hex_cell(F.col("lat"), F.col("lon"), FINE_RES).alias("cell"))
    sample = spark.createDataFrame([(0.0, 3.05, 17)], "lat double, lon double, elevation int")
    grid = sample.select(hex_cell(F.col("lat"), F.col("lon"), FINE_RES).alias("cell"), "elevation")
    found = {r["place_id"]: r for r in estimate_elevation(places, grid).collect()}
    assert found[1]["estimated_elevation"] == found[2]["estimated_elevation"] == 17
    assert found[1]["nearest_steps"] > 6 >= found[2]["nearest_steps"]


def test_inputs_are_processed_once(spark, monkeypatch):
    written = []
    real = storage.stash

    def counted(df, purpose="stage"):
        written.append(tuple(df.columns))
        return real(df, purpose)

    monkeypatch.setattr("tideline.plans.evacuation.stash", counted)
    cat = Catalog(spark, study_dir("sf0.001"))
    Evacuation(cat.osm(), cat.elevation(), 30).search_refuges()
    assert sum("has_population" in c for c in written) == 1
    assert sum("elevation" in c and "category" in c for c in written) == 1


def test_streams_read_folders_of_part_files(spark, tmp_path):
    for name in ("osm_entities", "elevation_samples", "osm_changes"):
        source = spark.read.parquet(f"{study_dir('sf0.001')}/{name}.parquet")
        source.repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    for job in (Q.stream_cell_elevation, Q.stream_osm_changes, Q.stream_flooded_places):
        parts, single = job(spark, str(tmp_path)), job(spark, study_dir("sf0.001"))
        assert parts.count() == single.count() > 0
    deleted = Q.stream_osm_changes(spark, str(tmp_path)).where("action = 'delete'")
    assert deleted.where("lat is not null or tags is not null").count() == 0


def test_orc_exports_are_found(spark, tmp_path):
    source = Catalog(spark, study_dir("sf0.001")).osm()
    source.write.orc(str(tmp_path / "osm_entities.orc"))
    assert Catalog(spark, str(tmp_path)).osm().count() == source.count()


def test_rise_texts_and_broadcast_units(spark):
    # Texts made up for the test.
    rows = spark.createDataFrame([("30\n",), ("30",)], "t string").select(parse_rise_text(F.col("t"))).collect()
    assert [r[0] for r in rows] == [None, 30]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1MB")
    assert broadcast_limit(spark) == 1 << 20
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
