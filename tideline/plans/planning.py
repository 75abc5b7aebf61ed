"""Ready-to-run jobs for emergency planning: where the sea comes, who is cut off, who has room.

Like those in ``tideline.plans.queries``, each is a function of a ``SparkSession`` and a study folder, with
parameters that are checked before any data is read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.parsing import check_rise, parse_population
from tideline.operators import elevation as elev
from tideline.operators import features as feat
from tideline.operators import duplicates, history, map_tiles, refuges, roads, sea, sessions, ways
from tideline.operators.lattice_graph import islands
from tideline.plans import stages
from tideline.plans.evacuation import Evacuation
from tideline.plans.queries import DEFAULT_RISE
from tideline.plans.sweep import validate_rise_scenarios
from tideline.sources.exports import new_export, newest_export
from tideline.sources.storage import fresh_folder, stash
from tideline.sources.tables import Catalog
from tideline.streaming import edits


def sea_connected_flooding(spark: SparkSession, data_dir: str, rise: int = DEFAULT_RISE) -> DataFrame:
    """Cells at or below the rise that the sea can reach; low land behind higher ground stays dry."""
    rise = check_rise(rise)
    cat = Catalog(spark, data_dir)
    return sea.sea_connected_flooding(elev.elevation_grid(cat.elevation()), sea.sea_cells(cat.sea_mask()), rise)


def sea_flood_onset(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every located place the lowest rise at which the sea reaches it, NULL if none does."""
    cat = Catalog(spark, data_dir)
    study = Evacuation(cat.osm(), cat.elevation(), 0)
    onset = sea.flood_onset(study.grid, sea.sea_cells(cat.sea_mask())).select("cell", "onset")
    return study.located.join(onset, "cell", "left").select("place_id", F.col("name").alias("place"), "elevation", "onset")


def stranded_places(spark: SparkSession, data_dir: str, rise: int = DEFAULT_RISE) -> DataFrame:
    """Dry places on dry land without a safe city, with the size of that land in cells."""
    cat = Catalog(spark, data_dir)
    study = Evacuation(cat.osm(), cat.elevation(), rise)
    land = stash(islands(study.grid.where(F.col("elevation") > study.rise).select("cell")), "islands")
    served = study.safe.select("cell").join(land, "cell").select("island").distinct()
    dry = study.located.where(F.col("elevation") > study.rise)
    return dry.join(land.join(served, "island", "left_anti"), "cell").select(
        "place_id", F.col("name").alias("place"), parse_population(F.col("population")).alias("people"), "island", "island_cells"
    )


def capacity_limited_evacuation(
    spark: SparkSession, data_dir: str, rise: int = DEFAULT_RISE, capacity_share: float = 0.25
) -> DataFrame:
    """The evacuation when each city takes in at most a share of its own population."""
    cat = Catalog(spark, data_dir)
    return stages.capacity_limited_evacuation(Evacuation(cat.osm(), cat.elevation(), rise), capacity_share)


def staged_evacuation(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """Evacuations at all valid requested rises in turn, moving people again when their refuge floods."""
    cat = Catalog(spark, data_dir)
    rises = validate_rise_scenarios(cat.scenarios()).where("valid")
    return stages.staged_evacuation(Evacuation(cat.osm(), cat.elevation(), 0, k=k), rises, k)


def flooded_ways(spark: SparkSession, data_dir: str, rise: int = DEFAULT_RISE) -> DataFrame:
    """Roads and buildings with at least one flooded node."""
    rise = check_rise(rise)
    cat = Catalog(spark, data_dir)
    return ways.flooded_ways(cat.osm(full=True), elev.elevation_grid(cat.elevation()), rise)


def road_evacuation(spark: SparkSession, data_dir: str, rise: int = DEFAULT_RISE) -> DataFrame:
    """For every flooded place the nearest safe city over dry roads, or none if it is cut off."""
    cat = Catalog(spark, data_dir)
    study = Evacuation(cat.osm(), cat.elevation(), rise)
    return roads.road_refuges(roads.stretches(cat.osm(full=True), study.grid, study.rise), study.flooded, study.safe)


def refuge_sites(spark: SparkSession, data_dir: str, rise: int = DEFAULT_RISE, reach: int = 10) -> DataFrame:
    """Dry places to open as refuges, most useful first, so that flooded people find one within reach."""
    cat = Catalog(spark, data_dir)
    study = Evacuation(cat.osm(), cat.elevation(), rise)
    dry = study.located.where(F.col("elevation") > study.rise)
    return refuges.refuge_sites(dry.select("place_id", F.col("name").alias("place"), "cell"), study.flooded, reach)


def extract_map_region(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    south: float = 50.7,
    west: float = 3.3,
    north: float = 53.6,
    east: float = 7.3,
) -> DataFrame:
    """Write the map of a box of degrees as an ORC export of its own; return it read back.

    The export is a study's ``osm_entities.orc``, so other jobs can take its folder as their map.
    """
    out_dir = out_dir or fresh_folder(spark, "map-region")
    region = ways.extract_region(Catalog(spark, data_dir).stored("osm_entities"), south, west, north, east)
    region.write.orc(os.path.join(new_export(out_dir), "osm_entities.orc"))
    return spark.read.orc(newest_export(spark, out_dir, "osm_entities.orc"))


def scenario_map_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places and people at risk in each valid scenario, on the map as it stood when it was requested."""
    cat = Catalog(spark, data_dir)
    valid = validate_rise_scenarios(cat.scenarios()).where("valid").select("scenario_id", "rise_m")
    asked = valid.join(cat.scenarios().select("scenario_id", "requested_at"), "scenario_id")
    return history.flooding_as_of(
        history.place_history(cat.osm(), cat.changes()), elev.elevation_grid(cat.elevation()), asked
    )


def duplicate_places(spark: SparkSession, data_dir: str, max_steps: int = 2) -> DataFrame:
    """Settlements that are mapped more than once under nearly the same name."""
    return duplicates.duplicate_places(feat.settlement_features(Catalog(spark, data_dir).osm()), max_steps)


def flood_map_tiles(
    spark: SparkSession, data_dir: str, rise: int = DEFAULT_RISE, max_zoom: int = 12
) -> DataFrame:
    """Cells and flooded cells per web map tile at every zoom."""
    return map_tiles.flood_map_tiles(elev.elevation_grid(Catalog(spark, data_dir).elevation()), rise, max_zoom)


def edit_sessions(spark: SparkSession, data_dir: str, gap_minutes: float = 60) -> DataFrame:
    """Bursts of edits per editor over the snapshot and the change feed, which is read as a stream."""
    cat = Catalog(spark, data_dir)
    known = sessions.edits(cat.osm(full=True))
    return edits.stream_edit_sessions(spark, known, cat.path("osm_changes"), gap_minutes)
