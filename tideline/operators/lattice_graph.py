"""Paths and connected areas over the cells of the fine grid.

Neighbouring cells are edges of a graph. It is solved tile by tile: first inside square tiles, where only
what matters to cells on a tile's rim is handed on, then across tiles. The number of steps is fixed
or grows with the number of tiles, never with the number of cells that a path crosses.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.functions.hexgrid import FINE_RES, cell_col, cell_row, neighbour_cell
from tideline.operators.components import connected_components
from tideline.sources.storage import stash

#: Each pair of neighbours is met once by looking in these three directions.
FORWARD = ((2, 0), (1, 1), (-1, 1))
#: Rows of cells in a tile of each level. The last graph covers the globe; it holds only what the tiles
#: of 2048 rows (about a hundred on the globe) hand on, whatever the amount of data.
LEVELS = (64, 2048)
#: Where paths start. It is no cell.
SOURCE = -1
_EDGES = "a long, b long, height int"


def _tile(cell: Column, rows: int) -> Column:
    return F.floor(cell_col(cell) / (2 * rows)) * (1 << 24) + F.floor(cell_row(cell) / rows)


def _neighbour(cell: Column, dc: int, dr: int) -> Column:
    return neighbour_cell(cell, F.lit(dc), F.lit(dr), FINE_RES)


def _on_rim(cell: Column, rows: int) -> Column:
    """Whether a cell has a neighbour in another tile."""
    around = F.array(*[_tile(_neighbour(cell, s * dc, s * dr), rows) for dc, dr in FORWARD for s in (1, -1)])
    return F.exists(around, lambda tile: tile != _tile(cell, rows))


def neighbours(cells: DataFrame) -> DataFrame:
    """All pairs of neighbouring cells (``cell``, ``height``), also across the antimeridian: a, b and the
    greater of both heights. Cells must be distinct."""
    other = F.array(*[_neighbour(F.col("cell"), dc, dr) for dc, dr in FORWARD])
    ahead = cells.select(F.col("cell").alias("a"), F.col("height").alias("_h"), F.explode(other).alias("b"))
    return ahead.join(cells.withColumnRenamed("cell", "b"), "b").select("a", "b", F.greatest("_h", "height").alias("height"))


def _merges(a: list[int], b: list[int], size: int) -> Iterator[tuple[int, int, int]]:
    """Join nodes by edges in the given order. For each edge that joins two trees: the root that
    remains (of the larger tree), the other root and the edge's number."""
    root, weight = list(range(size)), [1] * size

    def top(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    for i, (x, y) in enumerate(zip(a, b, strict=True)):
        x, y = top(x), top(y)
        if x != y:
            if weight[x] < weight[y]:
                x, y = y, x
            root[y] = x
            weight[x] += weight[y]
            yield x, y, i


def _by_height(edges: pa.Table) -> tuple[np.ndarray, list[int], list[int], list[int]]:
    """The nodes of ``edges``, and both ends (as places among the nodes) and heights, lowest first."""
    height = edges["height"].to_numpy()
    order = np.argsort(height, kind="stable")
    ends = np.concatenate([edges["a"].to_numpy()[order], edges["b"].to_numpy()[order]])
    nodes, place = np.unique(ends, return_inverse=True)
    return nodes, place[: len(order)].tolist(), place[len(order) :].tolist(), height[order].tolist()


def _hand_on(edges: pa.Table) -> pa.Table:
    """The fewest edges that keep the lowest way between any two nodes on the rim, and the source."""
    nodes, a, b, height = _by_height(edges)
    outer = [edges[end].filter(edges[f"{end}_outer"]).to_numpy() for end in ("a", "b")]
    shown = np.where(np.isin(nodes, np.concatenate([*outer, [SOURCE]])), np.arange(len(nodes)), -1).tolist()
    kept = []
    for x, y, i in _merges(a, b, len(nodes)):
        if shown[x] >= 0 and shown[y] >= 0:
            kept.append((*sorted((shown[x], shown[y])), height[i]))  # the source comes first
        shown[x] = max(shown[x], shown[y])
    a, b, height = np.array(kept, np.int64).reshape(-1, 3).T
    return pa.table({"a": nodes[a], "b": nodes[b], "height": height.astype(np.int32)})


def _reached(edges: pa.Table) -> pa.Table:
    """For each node that has a way from the source, the greatest height on the lowest such way."""
    nodes, a, b, height = _by_height(edges)
    found = {}
    dry = {i: [i] for i in range(len(nodes)) if nodes[i] != SOURCE}
    for x, y, i in _merges(a, b, len(nodes)):
        if x in dry and y in dry:
            dry[x] += dry.pop(y)
        else:
            found |= dict.fromkeys(dry.pop(x if x in dry else y), height[i])
    cells = np.fromiter(found.keys(), np.int64, len(found))
    return pa.table({"cell": nodes[cells], "height": np.fromiter(found.values(), np.int32, len(found))})


def lowest_ways(cells: DataFrame, sources: DataFrame) -> DataFrame:
    """How high one must climb from the nearest-lying source to each cell, on the best way.

    ``cells`` has distinct cells with the ``height`` of passing each, ``sources`` those of them where
    ways start. Returns ``cell`` and ``height`` for all cells that can be reached.
    """
    starts = sources.join(cells, "cell").select(F.lit(SOURCE).cast("long").alias("a"), F.col("cell").alias("b"), "height")
    levels = [stash(neighbours(cells).unionByName(starts), "neighbours")]
    within = lambda rows: (F.col("a") == SOURCE) | (_tile(F.col("a"), rows) == _tile(F.col("b"), rows))
    for rows in LEVELS:
        edges = levels[-1]
        outer = {f"{end}_outer": (F.col(end) != SOURCE) & _on_rim(F.col(end), rows) for end in ("a", "b")}
        inner = edges.where(within(rows)).withColumns(outer)
        handed_on = inner.groupBy(_tile(F.col("b"), rows)).applyInArrow(_hand_on, _EDGES)
        levels.append(stash(handed_on.unionByName(edges.where(~within(rows))), "handed-on"))

    reached = levels.pop().groupBy().applyInArrow(_reached, "cell long, height int")
    for rows in reversed(LEVELS):
        known = reached.select(F.lit(SOURCE).cast("long").alias("a"), F.col("cell").alias("b"), "height")
        inner = levels.pop().where(within(rows)).unionByName(known)
        reached = stash(inner.groupBy(_tile(F.col("b"), rows)).applyInArrow(_reached, "cell long, height int"), "reached")
    return reached


def _parts(edges: pa.Table) -> pa.Table:
    """The lowest cell that each cell is connected with inside a tile."""
    nodes, a, b, _ = _by_height(edges)
    lowest = np.arange(len(nodes))
    members = [[i] for i in range(len(nodes))]
    for x, y, _ in _merges(a, b, len(nodes)):
        members[x] += members[y]
        members[y] = []
    for group in members:
        lowest[group] = min(group, default=0)
    return pa.table({"cell": nodes, "part": nodes[lowest]})


def islands(cells: DataFrame) -> DataFrame:
    """Connected areas of ``cells`` (``cell``, distinct): cell, island (its lowest cell), island_cells."""
    edges = stash(neighbours(cells.select("cell", F.lit(0).alias("height"))), "neighbours")
    same_tile = _tile(F.col("a"), LEVELS[0]) == _tile(F.col("b"), LEVELS[0])
    inner = edges.where(same_tile).groupBy(_tile(F.col("b"), LEVELS[0])).applyInArrow(_parts, "cell long, part long")
    parts = stash(cells.select("cell").join(inner, "cell", "left").select("cell", F.coalesce("part", "cell").alias("part")), "parts")
    part_of = lambda end: parts.select(F.col("cell").alias(end), F.col("part").alias(f"{end}_part"))
    across = edges.where(~same_tile).join(part_of("a"), "a").join(part_of("b"), "b")
    joined = connected_components(across.select(F.col("a_part").alias("a"), F.col("b_part").alias("b")))
    sizes = parts.groupBy("part").count().join(joined.withColumnRenamed("node", "part"), "part", "left")
    sizes = stash(sizes.select("part", "count", F.coalesce("component", "part").alias("island")), "island-parts")
    totals = sizes.groupBy("island").agg(F.sum("count").alias("island_cells"))
    return parts.join(sizes.select("part", "island"), "part").join(totals, "island").select("cell", "island", "island_cells")
