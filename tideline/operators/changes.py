"""Snapshot cleaning, the change feed, and merging the feed into the snapshot.

An entity is ``(type, id)``; node 5 and way 5 are different entities. Versions only grow,
so "newest" is decided by version alone, whatever the order rows arrive in. Each merge
is one shuffle on the entity key: the snapshot's own deduplication and the merge with
the feed share it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.functions.hexgrid import valid_position

ACTIONS = ("create", "modify", "delete")
ENTITY = ["type", "id"]
SNAPSHOT_COLUMNS = ["type", "id", "version", "lat", "lon", "tags", "ts"]


def _newest(rows: DataFrame, order: Column, value_cols: list[str]) -> DataFrame:
    """The row with the greatest ``order`` per entity (one hash-partitioned shuffle)."""
    return (
        rows.groupBy(*ENTITY)
        .agg(F.max_by(F.struct(*value_cols), order).alias("_v"))
        .select(*ENTITY, "_v.*")
    )


def clean_snapshot(osm: DataFrame) -> DataFrame:
    """One row per entity at its highest version; unusable node positions become NULL.

    Exact repeats are copies of one version, so which copy survives does not matter.
    Ways and relations carry no position.
    """
    newest = _newest(osm, F.col("version"), ["version", "lat", "lon", "tags", "ts"])
    usable = (F.col("type") == "node") & F.coalesce(
        valid_position(F.col("lat"), F.col("lon")), F.lit(False)
    )
    return newest.select(
        "type",
        "id",
        "version",
        F.when(usable, F.col("lat")).alias("lat"),
        F.when(usable, F.col("lon")).alias("lon"),
        "tags",
        "ts",
    )


def unusable_nodes(osm: DataFrame) -> DataFrame:
    """Node rows whose position is missing, NaN or out of range (the quarantine side)."""
    ok = F.coalesce(valid_position(F.col("lat"), F.col("lon")), F.lit(False))
    return osm.where((F.col("type") == "node") & ~ok)


def dedupe_changes(changes: DataFrame) -> DataFrame:
    """Replays are exact copies of one change id, so one row per change id remains."""
    return changes.dropDuplicates(["change_id"])


def change_validity(changes: DataFrame) -> Column:
    """False for an unknown action, a create not at version 1, a node create or modify
    without a usable position, or a delete that carries tags."""
    action = F.col("action")
    positioned = (
        F.col("lat").isNotNull()
        & F.col("lon").isNotNull()
        & F.col("lat").between(-90.0, 90.0)
        & F.col("lon").between(-180.0, 180.0)
    )
    needs_position = action.isin("create", "modify") & (F.col("type") == "node")
    carries_tags = F.col("tags").isNotNull() & (F.size("tags") > 0)
    return F.coalesce(
        action.isin(*ACTIONS)
        & ~((action == "create") & (F.col("version") != 1))
        & ~(needs_position & ~positioned)
        & ~((action == "delete") & carries_tags),
        F.lit(False),
    )


def ingest_changes(changes: DataFrame) -> DataFrame:
    """Distinct change rows with a ``valid`` flag."""
    return dedupe_changes(changes).select(
        "change_id",
        "seq",
        "action",
        "type",
        "id",
        "version",
        "lat",
        "lon",
        "tags",
        "ts",
        "arrived",
        change_validity(changes).alias("valid"),
    )


def apply_changes(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Each entity at its highest version over snapshot and feed; deletes disappear.

    A change wins a tie with the snapshot at equal version, and among changes the
    higher change id wins, so the result is the same in any order and on any rerun.
    """
    snap = snapshot.select(
        *SNAPSHOT_COLUMNS,
        F.lit(False).alias("deleted"),
        F.lit(0).alias("_src"),
        F.lit(None).cast("bigint").alias("change_id"),
    )
    feed = dedupe_changes(changes).select(
        *SNAPSHOT_COLUMNS,
        (F.col("action") == "delete").alias("deleted"),
        F.lit(1).alias("_src"),
        "change_id",
    )
    order = F.struct("version", "_src", F.coalesce("change_id", F.lit(-1)))
    merged = _newest(
        snap.unionByName(feed), order, ["version", "lat", "lon", "tags", "ts", "deleted"]
    )
    return merged.where(~F.col("deleted")).select(*SNAPSHOT_COLUMNS)


def change_feed_audit(changes: DataFrame) -> DataFrame:
    """Per UTC day of the edit: rows, replays, creates, modifies, deletes, late arrivals.

    Replays are copies of one change id, so distinct rows are distinct change ids. The
    day is taken from epoch seconds, independent of the session time zone.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("ts") / 86400).cast("int"))
    late = (F.unix_micros("arrived") - F.unix_micros("ts")) > 3600 * 1_000_000
    per_id = changes.groupBy("change_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first(day).alias("day"),
        F.first("action").alias("action"),
        F.first(late).alias("late"),
    )
    return per_id.groupBy("day").agg(
        F.sum("copies").alias("rows"),
        (F.sum("copies") - F.count(F.lit(1))).alias("replays"),
        F.count(F.when(F.col("action") == "create", 1)).alias("creates"),
        F.count(F.when(F.col("action") == "modify", 1)).alias("modifies"),
        F.count(F.when(F.col("action") == "delete", 1)).alias("deletes"),
        F.count(F.when(F.col("late"), 1)).alias("late"),
    )
