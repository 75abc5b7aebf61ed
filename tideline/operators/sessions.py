"""Bursts of map edits by one editor."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

EDIT_COLUMNS = ["uid", "ts", "type", "id", "version", "place"]
EDIT_SCHEMA = "uid bigint, ts timestamp, type string, id bigint, version bigint, place boolean"


def edits(rows: DataFrame) -> DataFrame:
    """What sessions need of map rows: editor, time, entity version, and whether it is a tagged place."""
    place = (F.col("type") == "node") & F.map_contains_key("tags", "place")
    return (
        rows.where(F.col("uid").isNotNull())
        .select("uid", "ts", "type", "id", "version", F.coalesce(place, F.lit(False)).alias("place"))
        .distinct()
    )


def edit_sessions(edits: DataFrame, gap_minutes: float = 60) -> DataFrame:
    """Longest runs of one editor's edits without a pause of more than ``gap_minutes``.

    Edits in one slot of that length always belong together. So each editor's slots are summed up first,
    whatever their number of edits, and only slots are put in order: a bulk import is a few rows there.
    Columns: ``uid, first_edit, last_edit, edits`` (distinct entity versions), ``places`` (distinct nodes).
    """
    gap = round(gap_minutes * 60_000_000)
    if gap <= 0:
        raise ValueError(f"gap_minutes must be positive, got {gap_minutes}")
    edits = edits.withColumn("slot", F.floor(F.unix_micros("ts") / F.lit(gap)))
    slots = edits.groupBy("uid", "slot").agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    in_order = Window.partitionBy("uid").orderBy("slot")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    begins = F.when(F.coalesce(pause > gap, F.lit(True)), F.col("first"))
    slots = slots.withColumn("begins", begins).select(
        "uid", "slot", F.last("begins", ignorenulls=True).over(in_order).alias("first_edit")
    )
    # An entity version may come from both tables; it counts once in a session.
    entities = (
        edits.join(slots, ["uid", "slot"])
        .groupBy("uid", "first_edit", "type", "id", "version")
        .agg(F.max("place").alias("place"), F.max("ts").alias("last"))
        .groupBy("uid", "first_edit", "type", "id")
        .agg(F.count("*").alias("edits"), F.max("place").alias("place"), F.max("last").alias("last"))
    )
    return entities.groupBy("uid", "first_edit").agg(
        F.max("last").alias("last_edit"), F.sum("edits").alias("edits"), F.count_if("place").alias("places")
    )
