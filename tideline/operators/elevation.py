"""Elevation raster operators: validation, cell indexing, per-cell minimum, profiles.

The raster is by far the largest input. Every operator here reads it once, projects only
the columns it needs and reduces it with a partial (map-side) aggregate, so what crosses
the shuffle is one row per cell and task, not one row per sample.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tideline.functions.hexgrid import COARSE_RES, FINE_RES, hex_cell, valid_position

VOID = -9999


def valid_samples(samples: DataFrame) -> DataFrame:
    """Samples with a usable position; repeats, NULL and void elevations are kept."""
    return samples.where(valid_position(F.col("lat"), F.col("lon")))


def invalid_samples(samples: DataFrame) -> DataFrame:
    """Samples whose position is missing, NaN or out of range (the quarantine side)."""
    return samples.where(~F.coalesce(valid_position(F.col("lat"), F.col("lon")), F.lit(False)))


def hex_index_points(samples: DataFrame, res: int = FINE_RES) -> DataFrame:
    """Every sample with its cell at ``res``; NULL cell for an unusable position."""
    return samples.withColumn("cell", hex_cell(F.col("lat"), F.col("lon"), res))


def sample_cells(samples: DataFrame, res: int = FINE_RES) -> DataFrame:
    """Validated samples as ``(cell, elevation)``.

    Positions are validated first, so the cell is never NULL; the key is declared
    non-null so that a later join on it does not make the optimizer push an inferred
    ``cell IS NOT NULL`` filter, and with it a second evaluation of the lattice
    arithmetic, down onto every raw sample.
    """
    return valid_samples(samples).select(
        F.coalesce(hex_cell(F.col("lat"), F.col("lon"), res), F.lit(-1).cast("bigint")).alias(
            "cell"
        ),
        "elevation",
    )


def elevation_grid(samples: DataFrame) -> DataFrame:
    """Lowest elevation per fine cell (void -9999 wins; NULL if all samples are NULL).

    One scan, one projection, one two-phase hash aggregate on a bigint key.
    """
    return sample_cells(samples).groupBy("cell").agg(F.min("elevation").alias("elevation"))


def min_elevation_window(samples: DataFrame, salt_buckets: int = 32) -> DataFrame:
    """The per-cell minimum through ranking, ordered by elevation (not by cell id).

    Equal to ``elevation_grid`` but sorts samples, so it is the slower form. Ranking runs
    in two rounds so that a cell holding a large share of all samples is never sorted
    in one task: first within ``(cell, salt)`` groups, the salt spreading each cell over
    ``salt_buckets`` tasks, then within the cell over at most ``salt_buckets`` winners.
    """
    salted = samples.withColumn(
        "_salt", F.pmod(F.xxhash64("tile", "lat", "lon", "elevation"), F.lit(salt_buckets))
    )
    indexed = valid_samples(salted).select(
        F.coalesce(hex_cell(F.col("lat"), F.col("lon"), FINE_RES), F.lit(-1).cast("bigint")).alias(
            "cell"
        ),
        "elevation",
        "_salt",
    )
    lowest_first = F.col("elevation").asc_nulls_last()
    first_round = Window.partitionBy("cell", "_salt").orderBy(lowest_first)
    second_round = Window.partitionBy("cell").orderBy(lowest_first)
    winners = (
        indexed.withColumn("_rank", F.row_number().over(first_round))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )
    return (
        winners.withColumn("_rank", F.row_number().over(second_round))
        .where(F.col("_rank") == 1)
        .select("cell", "elevation")
    )


def approx_elevation_quantiles(samples: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of elevation per coarse cell.

    Void and NULL elevations are left out. The sketch is merged map-side, so a coarse
    cell holding a large share of all samples costs one sketch per task.
    """
    usable = valid_samples(samples).where(
        F.col("elevation").isNotNull() & (F.col("elevation") != VOID)
    )
    q = F.percentile_approx("elevation", [0.05, 0.5, 0.95], accuracy)
    return (
        usable.select(
            hex_cell(F.col("lat"), F.col("lon"), COARSE_RES).alias("coarse_cell"), "elevation"
        )
        .groupBy("coarse_cell")
        .agg(F.count(F.lit(1)).alias("samples"), q.alias("_q"))
        .select(
            "coarse_cell",
            "samples",
            F.col("_q")[0].cast("int").alias("p05"),
            F.col("_q")[1].cast("int").alias("p50"),
            F.col("_q")[2].cast("int").alias("p95"),
        )
    )


def elevation_tile_audit(samples: DataFrame) -> DataFrame:
    """Per source tile: samples, NULL and void elevations, bad positions, exact repeats.

    Repeats are counted with one grouping on all four columns, then rolled up per tile,
    so neither step holds a tile's rows in one place.
    """
    bad = ~F.coalesce(valid_position(F.col("lat"), F.col("lon")), F.lit(False))
    usable_elev = F.when(F.col("elevation") != VOID, F.col("elevation"))
    # NaN latitudes compare equal in Spark's grouping, matching "identical rows".
    per_value = samples.groupBy("tile", "lat", "lon", "elevation").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_value.groupBy("tile").agg(
        F.sum("n").alias("samples"),
        F.sum(F.when(F.col("elevation").isNull(), F.col("n")).otherwise(0)).alias(
            "null_elevation"
        ),
        F.sum(F.when(F.col("elevation") == VOID, F.col("n")).otherwise(0)).alias("voids"),
        F.sum(F.when(bad, F.col("n")).otherwise(0)).alias("bad_position"),
        F.sum(F.col("n") - 1).alias("repeated"),
        F.min(usable_elev).alias("min_elevation"),
        F.max(usable_elev).alias("max_elevation"),
    )
