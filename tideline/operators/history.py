"""The map as it stood at given moments, from a snapshot and the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tideline.functions.hexgrid import FINE_RES, hex_cell
from tideline.functions.parsing import parse_population
from tideline.operators.changes import ENTITY, dedupe_changes
from tideline.operators.features import PLACE_TYPES


def place_history(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Every state of every settlement, and from when until when it was the current one.

    At any moment the highest version written by then counts; at equal versions a change beats the
    snapshot, then the higher change id. So a state ends when the first one ranked above it was written,
    and one written after such a state never begins. Only nodes that were a settlement at some time are
    moved, reduced to what a settlement needs.
    Columns: ``place_id, num_evacuees, cell, since, until`` (NULL: still current).
    """
    tag = lambda key: F.col("tags")[key]
    settled = tag("place").isin(*PLACE_TYPES) & F.map_contains_key("tags", "population") & ~F.map_contains_key("tags", "harbour")

    def states(rows: DataFrame, deleted, change_id) -> DataFrame:
        return rows.where(F.col("type") == "node").select(
            F.col("id").alias("place_id"),
            "version",
            F.col("ts").alias("since"),
            change_id.cast("long").alias("change_id"),
            (F.coalesce(settled, F.lit(False)) & ~deleted).alias("settled"),
            parse_population(tag("population")).alias("num_evacuees"),
            hex_cell(F.col("lat"), F.col("lon"), FINE_RES).alias("cell"),
        )

    feed = states(dedupe_changes(changes), F.col("action").eqNullSafe("delete"), F.col("change_id"))
    rows = states(snapshot, F.lit(False), F.lit(None)).unionByName(feed)
    rows = rows.join(rows.where("settled").select("place_id").distinct(), "place_id", "left_semi")
    # Copies of a state share its rank; each would end the other, so they are removed first.
    rows = rows.dropDuplicates(["place_id", "version", "change_id"])
    above = Window.partitionBy("place_id").orderBy(F.desc("version"), F.desc_nulls_last("change_id"))
    until = F.min("since").over(above.rowsBetween(Window.unboundedPreceding, -1))
    return (
        rows.withColumn("until", until)
        .where(F.col("settled") & (F.col("until").isNull() | (F.col("until") > F.col("since"))))
        .select("place_id", "num_evacuees", "cell", "since", "until")
    )


def flooding_as_of(history: DataFrame, grid: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Places and people at risk in each scenario (scenario_id, rise_m, requested_at) on its day's map.

    Scenarios are requests typed by people, so their distinct moments and rises are broadcast.
    """
    located = history.where(F.col("cell").isNotNull()).join(grid.where(F.col("elevation").isNotNull()), "cell")
    asked = scenarios.select("rise_m", "requested_at").distinct()
    current = (F.col("since") <= F.col("requested_at")) & (F.col("until").isNull() | (F.col("until") > F.col("requested_at")))
    at_risk = (
        located.join(F.broadcast(asked), current & (F.col("elevation") <= F.col("rise_m")))
        .groupBy("rise_m", "requested_at")
        .agg(F.count("*").alias("flooded_places"), F.sum("num_evacuees").alias("flooded_population"))
    )
    return scenarios.join(at_risk, ["rise_m", "requested_at"], "left").select(
        "scenario_id", "rise_m", F.coalesce("flooded_places", F.lit(0)).alias("flooded_places"), "flooded_population"
    )
