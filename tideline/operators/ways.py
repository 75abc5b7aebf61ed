"""Roads and buildings: ways of the map, resolved to the positions of their nodes.

A way names its nodes by id, and both have versions; only the newest of each counts. Nodes are reduced to
one number, their cell, before they are moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.functions.hexgrid import FINE_RES, hex_cell
from tideline.functions.parsing import check_rise
from tideline.operators.features import latest_entities
from tideline.sources.storage import stash


def node_values(osm: DataFrame, value: Column, name: str) -> DataFrame:
    """``value`` of the newest version of every node, as column ``name`` beside ``id``."""
    nodes = osm.where(F.col("type") == "node").select("id", "version", value.alias(name))
    return nodes.groupBy("id").agg(F.max_by(name, "version").alias(name))


def flooded_ways(osm: DataFrame, grid: DataFrame, rise: int) -> DataFrame:
    """Roads and buildings with a node in a cell at or below the rise.

    Columns: ``way_id, highway, building`` (raw tags), ``nodes`` (distinct ids named), ``located_nodes``
    (those in a cell with an elevation) and ``flooded_nodes``. A node that very many ways share is one row
    on its side of the join; the ways' side can be split at runtime, and counts combine before they move.
    """
    rise = check_rise(rise)
    tagged = F.map_contains_key("tags", "highway") | F.map_contains_key("tags", "building")
    newest = latest_entities(osm, "way", tagged)
    ways = stash(
        newest.select(
            F.col("id").alias("way_id"),
            F.col("tags")["highway"].alias("highway"),
            F.col("tags")["building"].alias("building"),
            F.array_distinct(F.filter("nds", lambda n: n.isNotNull())).alias("nds"),
        ),
        "ways",
    )
    cells = node_values(osm, hex_cell(F.col("lat"), F.col("lon"), FINE_RES), "cell")
    located = cells.join(grid.where(F.col("elevation").isNotNull()), "cell").select("id", "elevation")
    touched = ways.select("way_id", F.explode("nds").alias("id")).join(located, "id").groupBy("way_id").agg(
        F.count("*").alias("located_nodes"), F.count_if(F.col("elevation") <= rise).alias("flooded_nodes")
    )
    return ways.join(touched.where(F.col("flooded_nodes") > 0), "way_id").select(
        "way_id", "highway", "building", F.size("nds").cast("bigint").alias("nodes"), "located_nodes", "flooded_nodes"
    )


def in_box(lat: Column, lon: Column, south: float, west: float, north: float, east: float) -> Column:
    """Whether a position lies in a box of degrees, edges included; ``west > east`` crosses the antimeridian."""
    across = (lon >= west) | (lon <= east) if west > east else (lon >= west) & (lon <= east)
    return F.coalesce((lat >= south) & (lat <= north) & across, F.lit(False))


def extract_region(osm: DataFrame, south: float, west: float, north: float, east: float) -> DataFrame:
    """The part of a map that belongs to a box: its nodes, all ways with a node there, and all their nodes.

    Entities keep all columns and come once, in their newest version. Relations are left out. Extracting
    the same box from the result gives the result again.
    """
    inside = stash(
        node_values(osm, in_box(F.col("lat"), F.col("lon"), south, west, north, east), "inside")
        .where("inside").select("id"),
        "nodes-in-box",
    )
    ways = stash(latest_entities(osm, "way"), "ways")
    named = ways.select(F.col("id").alias("way_id"), F.explode("nds").alias("id"))
    touching = ways.join(named.join(inside, "id", "left_semi").select(F.col("way_id").alias("id")).distinct(), "id", "left_semi")
    touching = stash(touching.select(*osm.columns), "touching-ways")
    wanted = touching.select(F.explode("nds").alias("id")).unionByName(inside).distinct()
    nodes = latest_entities(osm.join(wanted, "id", "left_semi"), "node")
    return touching.unionByName(nodes.select(*osm.columns))
