"""Nearest cities over dry roads.

Roads are cut into stretches between two nodes, and the search runs from the cities outwards over all of
them at once. The map is divided into tiles: a tile is searched with Dijkstra's method as far as it goes, and
then offers what it found to its neighbours. So rounds grow with the tiles that a route crosses, not with
its stretches, and only tiles with a better offer than before are searched again.
"""

from __future__ import annotations

import heapq
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.functions.hexgrid import FINE_RES, cell_col, cell_row, hex_cell, hex_steps
from tideline.functions.parsing import check_rise
from tideline.operators.features import latest_entities
from tideline.operators.ways import node_values
from tideline.sources.storage import stash

#: Rows of cells in a tile, about 40 km.
TILE = 16
_REACHED = "node long, steps long, dest_id long"


def _tile(cell: Column) -> Column:
    return F.floor(cell_col(cell) / (2 * TILE)) * (1 << 24) + F.floor(cell_row(cell) / TILE)


def stretches(osm: DataFrame, grid: DataFrame, rise: int) -> DataFrame:
    """Stretches of all roads in both directions: ``a``, ``b``, their steps apart, and for each end its tile
    and whether it is flooded. Nodes without a usable position end a stretch."""
    rise = check_rise(rise)
    roads = latest_entities(osm, "way", F.map_contains_key("tags", "highway")).where(F.size("nds") > 1)
    ends = F.transform(F.sequence(F.lit(1), F.size("nds") - 1), lambda i: F.struct(F.get("nds", i - 1).alias("a"), F.get("nds", i).alias("b")))
    pairs = roads.select(F.inline(ends)).where("a <> b")
    pairs = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    nodes = node_values(osm, hex_cell(F.col("lat"), F.col("lon"), FINE_RES), "cell").where(F.col("cell").isNotNull())
    nodes = nodes.join(grid.select("cell", (F.col("elevation") <= rise).alias("wet")), "cell", "left")
    end = lambda name: nodes.select(
        F.col("id").alias(name), F.col("cell").alias(f"{name}_cell"), F.coalesce("wet", F.lit(False)).alias(f"{name}_wet")
    )
    steps = hex_steps(F.col("a_cell"), F.col("b_cell"), FINE_RES).cast("long")
    return pairs.join(end("a"), "a").join(end("b"), "b").select(
        "a", "b", steps.alias("steps"), "a_wet", "b_wet", _tile(F.col("a_cell")).alias("a_tile"), _tile(F.col("b_cell")).alias("tile")
    )


def _search_tile(rows: pa.Table) -> pa.Table:
    """The nearest city of each node in a tile. Rows without ``a`` are nodes reached from outside or before."""
    roads, heap = defaultdict(list), []
    for a, b, steps, dest in zip(*(rows[c].to_pylist() for c in ("a", "b", "steps", "dest_id")), strict=True):
        if a is None:
            heap.append((steps, dest, b))
        else:
            roads[a].append((b, steps))
    heapq.heapify(heap)
    found = {}
    while heap:
        steps, dest, node = heapq.heappop(heap)
        if node not in found:
            found[node] = steps, dest
            for other, length in roads[node]:
                if other not in found:
                    heapq.heappush(heap, (steps + length, dest, other))
    columns = [list(found), [s for s, _ in found.values()], [d for _, d in found.values()]]
    return pa.table([pa.array(c, pa.int64()) for c in columns] + [pa.array([rows["tile"][0].as_py()] * len(found), pa.int64())], ["node", "steps", "dest_id", "tile"])


def nearest_by_road(roads: DataFrame, cities: DataFrame) -> DataFrame:
    """The nearest city (``dest_id``, also its node) of every node that dry roads link with one.

    Ties go to the lowest id. Returns node, steps and dest_id.
    """
    dry = stash(roads.where("not a_wet and not b_wet"), "dry-roads")
    inner, across = dry.where("a_tile = tile"), dry.where("a_tile <> tile")
    tiles = roads.where("not a_wet").groupBy(F.col("a").alias("dest_id")).agg(F.first("a_tile").alias("tile"))
    offers = cities.select("dest_id").join(tiles, "dest_id").select(F.col("dest_id").alias("node"), F.lit(0).cast("long").alias("steps"), "dest_id", "tile")
    known = stash(offers.where(F.lit(False)), "reached")
    offers = stash(offers, "offers")
    while not offers.isEmpty():
        again = offers.select("tile").distinct()
        starts = offers.unionByName(known.join(again, "tile", "left_semi"))
        starts = starts.select(F.lit(None).cast("long").alias("a"), F.col("node").alias("b"), "steps", "dest_id", "tile")
        edges = inner.join(again, "tile", "left_semi").select("a", "b", "steps", F.lit(None).cast("long").alias("dest_id"), "tile")
        searched = stash(edges.unionByName(starts).groupBy("tile").applyInArrow(_search_tile, f"{_REACHED}, tile long"), "searched")
        known = stash(known.join(again, "tile", "left_anti").select(*searched.columns).unionByName(searched), "reached")
        out = searched.select(F.col("node").alias("a"), F.col("steps").alias("_so_far"), "dest_id").join(across, "a")
        best = out.groupBy("b", "tile").agg(F.min(F.struct((F.col("_so_far") + F.col("steps")).alias("steps"), "dest_id")).alias("offer"))
        before = known.select(F.col("node").alias("b"), F.struct("steps", "dest_id").alias("before"))
        better = best.join(before, "b", "left").where(F.col("before").isNull() | (F.col("offer") < F.col("before")))
        offers = stash(better.select(F.col("b").alias("node"), "offer.steps", "offer.dest_id", "tile"), "offers")
    return known.select("node", "steps", "dest_id")


def road_refuges(roads: DataFrame, flooded: DataFrame, safe: DataFrame) -> DataFrame:
    """For every flooded place the nearest safe city over dry roads, NULL where none can be reached.

    A place's own node may be flooded; no other node on the way is.
    Columns: ``place_id, dest_id, destination, road_steps``.
    """
    roads = stash(roads, "stretches")
    reached = nearest_by_road(roads, safe)
    first = roads.where("not b_wet").join(flooded.select(F.col("place_id").alias("a")), "a", "left_semi")
    first = first.select("a", F.col("b").alias("node"), F.col("steps").alias("_first"))
    routes = first.join(reached, "node").groupBy(F.col("a").alias("place_id")).agg(
        F.min(F.struct((F.col("_first") + F.col("steps")).alias("road_steps"), "dest_id")).alias("route")
    )
    found = flooded.select("place_id").join(routes, "place_id", "left").select("place_id", "route.*")
    return found.join(safe.select("dest_id", "destination"), "dest_id", "left").select("place_id", "dest_id", "destination", "road_steps")
