"""Data-quality profiles that say whether a map is fit for an evacuation run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.functions.parsing import parse_population
from tideline.operators.features import PLACE_TYPES, latest_nodes


def place_tag_audit(osm: DataFrame) -> DataFrame:
    """Per raw ``place`` value on current nodes: count, with population, parsable, used.

    Values are compared exactly, so ``'City'`` and ``' city'`` are their own rows.
    """
    nodes = latest_nodes(osm, F.map_contains_key(F.col("tags"), "place"))
    pop = F.col("tags")["population"]
    return (
        nodes.select(
            F.col("tags")["place"].alias("place_value"),
            F.map_contains_key(F.col("tags"), "population").alias("has_pop"),
            parse_population(pop).isNotNull().alias("parses"),
        )
        .groupBy("place_value")
        .agg(
            F.count(F.lit(1)).alias("nodes"),
            F.count(F.when(F.col("has_pop"), 1)).alias("with_population"),
            F.count(F.when(F.col("parses"), 1)).alias("parsed"),
        )
        .withColumn("used", F.coalesce(F.col("place_value").isin(*PLACE_TYPES), F.lit(False)))
    )
