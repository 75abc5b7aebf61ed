"""Flooded land summed up for the square tiles of web maps."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.functions.hexgrid import FINE_RES, cell_col, cell_row, columns_round_equator
from tideline.functions.parsing import check_rise


def flood_map_tiles(grid: DataFrame, rise: int, max_zoom: int = 12) -> DataFrame:
    """Cells with an elevation, and those at or below the rise, in each tile from zoom 0 to ``max_zoom``.

    A cell counts where its centre lies. Cells are counted in the smallest tiles first; all larger ones
    are sums of those, so the raster's cells are read and moved once for all zooms.
    Columns: ``zoom, x, y, cells, flooded_cells``.
    """
    rise = check_rise(rise)
    if not 0 <= max_zoom <= 24:
        raise ValueError(f"max_zoom must lie in 0..24, got {max_zoom}")
    around = 2 * columns_round_equator(FINE_RES)
    x = F.floor(F.shiftleft(cell_col(F.col("cell")), max_zoom) / around)
    y = F.floor((0.5 - cell_row(F.col("cell")) * (math.sqrt(3) / around)) * (1 << max_zoom))
    smallest = (
        grid.where(F.col("elevation").isNotNull())
        .groupBy(x.alias("x"), y.alias("y"))
        .agg(F.count("*").alias("cells"), F.count_if(F.col("elevation") <= rise).alias("flooded_cells"))
    )
    up = F.lit(max_zoom) - F.col("zoom")
    return (
        smallest.select("*", F.explode(F.sequence(F.lit(0), F.lit(max_zoom))).alias("zoom"))
        .groupBy("zoom", *(F.call_function("shiftright", F.col(c), up).cast("int").alias(c) for c in ("x", "y")))
        .agg(F.sum("cells").alias("cells"), F.sum("flooded_cells").alias("flooded_cells"))
    )
