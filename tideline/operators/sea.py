"""Flooding from the sea: low land floods only where water has a way to it.

A cell floods at a rise when a chain of neighbouring cells at or below the rise, or of open sea, links
it with the sea. The lowest such rise is a cell's onset: the highest ground on the best way from the sea,
its own included. One search gives the onset of every cell, and with it the flood at any rise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.functions.hexgrid import FINE_RES, hex_cell
from tideline.functions.parsing import MAX_RISE, check_rise
from tideline.operators.elevation import valid_samples
from tideline.operators.lattice_graph import lowest_ways
from tideline.sources.storage import stash


def sea_cells(mask: DataFrame) -> DataFrame:
    """Cells with a sample of exactly ``sea`` at a usable position."""
    sea = valid_samples(mask.where(F.col("surface") == "sea"))
    return sea.select(hex_cell(F.col("lat"), F.col("lon"), FINE_RES).alias("cell")).distinct()


def _reached_from_sea(grid: DataFrame, sea: DataFrame, passable: Column) -> DataFrame:
    ground = grid.where(F.col("elevation").isNotNull() & passable)
    water = sea.select("cell", F.lit(True).alias("_sea"))
    height = F.when(F.col("_sea"), 0).otherwise(F.greatest("elevation", F.lit(0)))
    cells = stash(ground.join(water, "cell", "full").select("cell", "elevation", height.cast("int").alias("height")), "ground")
    ways = lowest_ways(cells, sea)
    return cells.where("elevation is not null").select("cell", "elevation").join(ways, "cell")


def flood_onset(grid: DataFrame, sea: DataFrame) -> DataFrame:
    """The lowest rise (0 or more) at which the sea floods each cell: cell, elevation, onset.

    Cells that no rise up to the highest one floods give no row.
    """
    reached = _reached_from_sea(grid, sea, F.col("elevation") <= MAX_RISE)
    return reached.select("cell", "elevation", F.greatest("height", "elevation").alias("onset"))


def sea_connected_flooding(grid: DataFrame, sea: DataFrame, rise: int) -> DataFrame:
    """Cells at or below the rise that water from the sea reaches: cell, elevation."""
    return _reached_from_sea(grid, sea, F.col("elevation") <= check_rise(rise)).select("cell", "elevation")
