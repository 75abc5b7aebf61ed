"""Places located on the elevation grid and classified against a sea-level rise.

The raster is reduced to one row per cell before it meets the places (aggregate before
join), and the join reuses the cell partitioning of that aggregate, so only the small
place table is shuffled for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tideline.functions.hexgrid import COARSE_RES, disk_array, hex_cell
from tideline.functions.parsing import check_rise, parse_population, parse_safe_population


def join_place_elevation(places: DataFrame, grid: DataFrame) -> DataFrame:
    """Each place whose cell has a non-null lowest elevation, with that elevation.

    Keeps every place column; places without a cell or sample give no row.
    """
    cells = grid.where(F.col("elevation").isNotNull())
    return places.where(F.col("cell").isNotNull()).join(cells, "cell", "inner")


def unlocated_places(places: DataFrame, grid: DataFrame) -> DataFrame:
    """Places that can neither flood nor receive people, with the reason."""
    cells = grid.where(F.col("elevation").isNotNull()).select("cell")
    return places.join(cells, "cell", "left_anti").select(
        "place_id",
        F.col("name").alias("place"),
        "category",
        F.when(F.col("cell").isNull(), F.lit("no_position"))
        .otherwise(F.lit("no_elevation"))
        .alias("reason"),
    )


def flood_classification(located: DataFrame, rise: int) -> DataFrame:
    """``flooded`` at or below the rise, else ``safe_city`` for cities, else ``dry``."""
    rise = check_rise(rise)
    return located.select(
        "place_id",
        F.col("name").alias("place"),
        "category",
        "cell",
        "elevation",
        F.when(F.col("elevation") <= rise, F.lit("flooded"))
        .when(F.col("category") == "city", F.lit("safe_city"))
        .otherwise(F.lit("dry"))
        .alias("status"),
        parse_population(F.col("population")).alias("num_evacuees"),
    )


def flooded_places(located: DataFrame, rise: int) -> DataFrame:
    """Located places at or below the rise, any category, whole population leaving.

    Columns: ``place_id, place, num_evacuees, cell, coarse_cell, elevation``.
    """
    rise = check_rise(rise)
    return located.where(F.col("elevation") <= rise).select(
        "place_id",
        F.col("name").alias("place"),
        parse_population(F.col("population")).alias("num_evacuees"),
        "cell",
        "coarse_cell",
        "elevation",
    )


def with_coarse_ring(flooded: DataFrame, k: int = 1) -> DataFrame:
    """Add ``coarse_cells``: every coarse cell within ``k`` steps of the place's own."""
    return flooded.withColumn("coarse_cells", disk_array(F.col("coarse_cell"), k, COARSE_RES))


def safe_cities(located: DataFrame, rise: int) -> DataFrame:
    """Cities above the rise: ``dest_id, destination, safe_population, cell, coarse_cell``."""
    rise = check_rise(rise)
    return located.where((F.col("elevation") > rise) & (F.col("category") == "city")).select(
        F.col("place_id").alias("dest_id"),
        F.col("name").alias("destination"),
        F.col("population").alias("safe_population"),
        "cell",
        "coarse_cell",
    )


def parsed_populations(places: DataFrame) -> DataFrame:
    """``place_id, population, evacuees`` for every place."""
    return places.select(
        "place_id", "population", parse_population(F.col("population")).alias("evacuees")
    )


def parsed_city_populations(places: DataFrame) -> DataFrame:
    """``dest_id, population, old_population`` for every city."""
    return places.where(F.col("category") == "city").select(
        F.col("place_id").alias("dest_id"),
        "population",
        parse_safe_population(F.col("population")).alias("old_population"),
    )


def rise_exposure_curve(located: DataFrame, max_rise: int = 100) -> DataFrame:
    """Flooded places and people for every whole-metre rise from 0 to ``max_rise``.

    Places are counted per elevation level first (one small aggregate; levels below 0
    collapse to -1 and levels above ``max_rise`` drop out), so the running sum runs over
    at most 8850 rows whatever the size of the map: that bounded table is the only thing
    ordered in one partition.
    """
    max_rise = check_rise(max_rise)
    spark = located.sparkSession
    per_level = (
        located.select(
            F.greatest(F.col("elevation"), F.lit(-1)).alias("level"),
            parse_population(F.col("population")).alias("evacuees"),
        )
        .where(F.col("level") <= max_rise)
        .groupBy("level")
        .agg(F.count(F.lit(1)).alias("places"), F.sum("evacuees").alias("people"))
    )
    levels = spark.range(-1, max_rise + 1).select(F.col("id").cast("int").alias("level"))
    running = Window.orderBy("level").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        levels.join(F.broadcast(per_level), "level", "left")
        .select(
            F.col("level").alias("rise"),
            F.sum(F.coalesce("places", F.lit(0))).over(running).cast("bigint").alias("flooded_places"),
            F.sum(F.coalesce("people", F.lit(0))).over(running).cast("bigint").alias("flooded_population"),
        )
        .where(F.col("rise") >= 0)
    )


def flood_exposure_by_region(located: DataFrame, rise: int) -> DataFrame:
    """Per coarse cell: flooded places, their people and safe cities at the rise."""
    rise = check_rise(rise)
    flooded = F.col("elevation") <= rise
    return (
        located.select(
            "coarse_cell",
            flooded.alias("flooded"),
            ((~flooded) & (F.col("category") == "city")).alias("safe"),
            parse_population(F.col("population")).alias("evacuees"),
        )
        .groupBy("coarse_cell")
        .agg(
            F.count(F.when(F.col("flooded"), 1)).alias("flooded_places"),
            F.coalesce(F.sum(F.when(F.col("flooded"), F.col("evacuees"))), F.lit(0))
            .cast("bigint")
            .alias("flooded_population"),
            F.count(F.when(F.col("safe"), 1)).alias("safe_cities"),
        )
    )
