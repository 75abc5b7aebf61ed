"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.sources.storage import stash


def connected_components(edges: DataFrame) -> DataFrame:
    """The lowest node that each node of ``edges`` (a, b: long) is connected with: node, component.

    Every node points to the lowest node known to it. In each round nodes pass on what they point to
    along the edges, edges move from nodes to what these point to, and those within one component go,
    so the graph shrinks and the number of rounds grows with the logarithm of its longest path. Lowest
    nodes are found by partial aggregates, so a node with very many edges isn't gathered in one task.
    """
    pairs = edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    left = stash(pairs.distinct(), "edges")
    rounds = []
    while not left.isEmpty():
        both = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # Lowest of the node and its neighbours; a node that points to itself is a root.
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        points = _to_roots(lowest.select(F.col("a").alias("node"), "low"))
        rounds.append(points)
        moved = left.join(points.select(F.col("node").alias("a"), F.col("low").alias("x")), "a")
        moved = moved.join(points.select(F.col("node").alias("b"), F.col("low").alias("y")), "b").where("x <> y")
        left = stash(moved.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "edges")
    if not rounds:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = rounds.pop()
    while rounds:
        # What a node pointed to in an earlier round may have been joined to others later.
        earlier = rounds.pop()
        later = found.select(F.col("node").alias("low"), F.col("low").alias("_later"))
        found = stash(
            earlier.join(later, "low", "left").select("node", F.coalesce("_later", "low").alias("low")), "pointers"
        )
    return found.select("node", F.col("low").alias("component"))


def _to_roots(points: DataFrame) -> DataFrame:
    """Follow pointers (node, low) to their ends by doubling the distance each time."""
    while True:
        points = stash(points, "pointers")
        beyond = points.select(F.col("node").alias("low"), F.col("low").alias("_next"))
        further = points.join(beyond, "low").where("_next <> low")
        if further.isEmpty():
            return points
        points = points.join(beyond, "low").select("node", F.col("_next").alias("low"))
