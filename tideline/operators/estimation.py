"""Estimates that keep places in the evacuation when their tags or samples are missing.

Both estimators learn only from the data at hand with grouped aggregates and
equi-joins, so they scale like the rest of the job:

* ``impute_population`` predicts a missing or junk population tag from the median of
  parsable populations of the same category in the same coarse cell, falling back to
  the category's median over the whole map.
* ``estimate_elevation`` gives a place whose cell has no sample an inverse-distance
  weighted elevation from the sampled fine cells within ``k`` grid steps, or that of the
  nearest sampled cell where those have none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.functions.hexgrid import FINE_RES, explode_disk
from tideline.functions.parsing import parse_population
from tideline.operators.nearest import UNLIMITED, nearest_search, target_cells
from tideline.sources.storage import stash


def impute_population(places: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Parsed or predicted evacuees for every place.

    ``places`` has ``place_id, category, population, coarse_cell``. Returns
    ``place_id, category, population, evacuees, predicted, source`` where ``predicted``
    equals ``evacuees`` when the tag parses and ``source`` says where the value came
    from: ``tag``, ``coarse_cell_median``, ``category_median`` or ``none``.
    """
    parsed = places.withColumn("evacuees", parse_population(F.col("population")))
    known = parsed.where(F.col("evacuees").isNotNull() & (F.col("evacuees") >= 0))
    median = F.percentile_approx("evacuees", 0.5, accuracy)
    local = known.groupBy("category", "coarse_cell").agg(median.alias("local_median"))
    overall = known.groupBy("category").agg(median.alias("category_median"))
    joined = parsed.join(local, ["category", "coarse_cell"], "left").join(
        overall, "category", "left"
    )
    predicted = F.coalesce("evacuees", "local_median", "category_median").cast("int")
    source = (
        F.when(F.col("evacuees").isNotNull(), F.lit("tag"))
        .when(F.col("local_median").isNotNull(), F.lit("coarse_cell_median"))
        .when(F.col("category_median").isNotNull(), F.lit("category_median"))
        .otherwise(F.lit("none"))
    )
    return joined.select(
        "place_id", "category", "population", "evacuees", predicted.alias("predicted"),
        source.alias("source"),
    )


def _nearest_elevation(places: DataFrame, usable: DataFrame) -> DataFrame:
    """Elevation of the nearest sampled cell, however far it is."""
    anywhere = F.lit(0).cast("bigint").alias("coarse_cell")
    cells = usable.select(F.col("ring_cell").alias("id"), F.col("ring_cell").alias("cell"), anywhere, "elevation")
    queries = places.select("place_id", "cell", anywhere, F.lit(UNLIMITED).alias("reach"))
    found = nearest_search(queries, target_cells(cells, "id"), ["place_id", "cell"])
    return found.join(usable, F.col("tid") == F.col("ring_cell")).select(
        "place_id",
        "cell",
        F.col("elevation").cast("double").alias("estimated_elevation"),
        F.lit(1).cast("bigint").alias("neighbours"),
        F.col("steps").alias("nearest_steps"),
    )


def estimate_elevation(places: DataFrame, grid: DataFrame, k: int = 6) -> DataFrame:
    """Inverse-distance weighted elevation from sampled cells 1 to ``k`` steps away.

    ``places`` has ``place_id, cell``; ``grid`` has ``cell, elevation``. The place's own
    cell is not used, so the estimate is the same whether or not it holds a sample (which
    is what lets it be checked against places that do). Void cells (-9999) are skipped.
    Returns ``place_id, cell, estimated_elevation, neighbours, nearest_steps``. A place with
    no sampled cell within ``k`` steps takes the elevation of the nearest one beyond, which
    ``nearest_steps`` tells; only a grid without any usable cell gives no row.
    """
    ring = explode_disk(
        places.where(F.col("cell").isNotNull()).select("place_id", "cell"), "cell", k, FINE_RES
    ).where(F.col("steps") >= 1)
    usable = grid.where(F.col("elevation").isNotNull() & (F.col("elevation") != -9999)).select(
        F.col("cell").alias("ring_cell"), "elevation"
    )
    weight = F.lit(1.0) / (F.col("steps") * F.col("steps"))
    near = (
        ring.join(usable, "ring_cell")
        .groupBy("place_id", "cell")
        .agg(
            (F.sum(weight * F.col("elevation")) / F.sum(weight)).alias("estimated_elevation"),
            F.count(F.lit(1)).alias("neighbours"),
            F.min("steps").alias("nearest_steps"),
        )
    )
    located = places.where(F.col("cell").isNotNull()).select("place_id", "cell")
    far = stash(located.join(near, "place_id", "left_anti"), "far-places")
    return near if far.isEmpty() else near.unionByName(_nearest_elevation(far, usable))
