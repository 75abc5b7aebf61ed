"""Settlements and harbours from a map snapshot.

The map holds many versions and exact repeats of an entity. Only the newest version of a
node counts, so the newest version is found with a hash aggregate over the narrow
``(id, version)`` projection of all nodes; the wide tag maps travel only for the small
set of nodes that carry one of the wanted keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.functions.hexgrid import COARSE_RES, FINE_RES, hex_cell

WANTED_KEYS = ("name", "place", "population", "harbour")
# Settlement categories that can flood or receive people.
PLACE_TYPES = ("city", "town", "village", "hamlet")
# The legacy category list, with its 'halmet' misspelling, kept to reproduce earlier outputs.
PLACE_TYPES_AS_CODED = ("city", "town", "village", "halmet")


def filter_nodes(osm: DataFrame) -> DataFrame:
    """Rows whose type is exactly ``'node'``; pushed down to the scan as a filter."""
    return osm.where(F.col("type") == "node").select("id", "lat", "lon", "tags")


def wanted_tags(tags: Column) -> Column:
    """The tag map reduced to the four keys the evacuation uses."""
    return F.map_filter(tags, lambda k, v: k.isin(*WANTED_KEYS))


def explode_tags(nodes: DataFrame) -> DataFrame:
    """One row ``(id, lat, lon, key, value)`` per wanted tag; NULL or empty maps give none.

    The map is filtered before it is exploded, so unwanted tags never become rows.
    """
    return nodes.select("id", "lat", "lon", F.explode(wanted_tags(F.col("tags"))))


def pivot_tags(tag_rows: DataFrame) -> DataFrame:
    """Regroup exploded tags into one row per node with a column per wanted key."""
    return (
        tag_rows.groupBy("id", "lat", "lon")
        .pivot("key", list(WANTED_KEYS))
        .agg(F.first("value"))
        .select("id", "lat", "lon", *WANTED_KEYS)
    )


def latest_nodes(osm: DataFrame, keep: Column | None = None) -> DataFrame:
    """Newest version of every node, restricted to rows matching ``keep``."""
    return latest_entities(osm, "node", keep)


def latest_entities(osm: DataFrame, kind: str, keep: Column | None = None) -> DataFrame:
    """Newest version of every entity of a type, restricted to rows matching ``keep``.

    ``keep`` is applied before the wide rows are shuffled; the newest version is decided
    over every version of the kept ids, so an older tagged version never survives a
    newer untagged one.
    Exact repeats collapse to one row.
    """
    entities = osm.where(F.col("type") == kind)
    rows = entities if keep is None else entities.where(keep)
    versions = entities.select("id", "version")
    if keep is not None:
        # Only ids that ever carry a wanted key can survive, so the version aggregate
        # runs over their rows alone; the id set is broadcast when its runtime size
        # allows, and the full table is then never shuffled.
        versions = versions.join(rows.select("id").distinct(), "id", "left_semi")
    newest = versions.groupBy("id").agg(F.max("version").alias("_newest"))
    return (
        rows.join(newest, "id")
        .where(F.col("version") == F.col("_newest"))
        .drop("_newest")
        .dropDuplicates(["id"])
    )


def feature_nodes(osm: DataFrame) -> DataFrame:
    """Newest node versions that carry a wanted key, with the tags as columns.

    Columns: ``id, lat, lon, name, place, population, harbour, has_population,
    has_harbour, cell, coarse_cell`` (the ``has_`` flags test the key, whatever its
    value; cells are NULL for an unusable position). Cells are computed here, once, for
    the small set of tagged nodes.
    """
    tags = wanted_tags(F.col("tags"))
    latest = latest_nodes(osm, F.size(tags) > 0).select("id", "lat", "lon", tags.alias("w"))
    return latest.select(
        "id",
        "lat",
        "lon",
        *[F.col("w")[k].alias(k) for k in WANTED_KEYS],
        F.map_contains_key("w", "population").alias("has_population"),
        F.map_contains_key("w", "harbour").alias("has_harbour"),
        hex_cell(F.col("lat"), F.col("lon"), FINE_RES).alias("cell"),
        hex_cell(F.col("lat"), F.col("lon"), COARSE_RES).alias("coarse_cell"),
    )


def current_pivot(osm: DataFrame) -> DataFrame:
    """Pivoted wanted tags of the newest version of each node (the tag-table form)."""
    latest = latest_nodes(osm, F.size(wanted_tags(F.col("tags"))) > 0)
    return pivot_tags(explode_tags(latest.select("id", "lat", "lon", "tags")))


def filter_features(pivoted: DataFrame, place_types=PLACE_TYPES) -> DataFrame:
    """Usable settlements (listed category with a population) or ``harbour = 'yes'``."""
    return pivoted.where(
        (F.col("place").isin(*place_types) & F.col("population").isNotNull())
        | (F.col("harbour") == "yes")
    )


def settlements(features: DataFrame, place_types=PLACE_TYPES, tagged: bool = True) -> DataFrame:
    """Places that can flood or receive people, with their fine cell.

    A place has a listed category, a population key and no harbour key at all: any
    harbour tag, even ``'no'``, marks a port that neither evacuates nor receives. Without
    ``tagged``, places that lack the population key are returned too.
    Columns: ``place_id, name, category, population, lat, lon, cell, coarse_cell``.
    """
    return features.where(
        F.col("place").isin(*place_types)
        & (F.col("has_population") | F.lit(not tagged))
        & ~F.col("has_harbour")
    ).select(
        F.col("id").alias("place_id"),
        "name",
        F.col("place").alias("category"),
        "population",
        "lat",
        "lon",
        "cell",
        "coarse_cell",
    )


def harbours(features: DataFrame) -> DataFrame:
    """Nodes tagged exactly ``harbour = 'yes'`` with fine and coarse cells."""
    return features.where(F.col("harbour") == "yes").select(
        F.col("id").alias("harbour_id"),
        "lat",
        "lon",
        "cell",
        "coarse_cell",
    )


def settlement_features(osm: DataFrame, place_types=PLACE_TYPES) -> DataFrame:
    """Settlements of a raw map snapshot."""
    return settlements(feature_nodes(osm), place_types)


def harbour_features(osm: DataFrame) -> DataFrame:
    """Harbours of a raw map snapshot."""
    return harbours(feature_nodes(osm))
