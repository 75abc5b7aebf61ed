"""Settlements that are mapped more than once under nearly the same name.

Comparing all names of a region with each other would grow with the square of its places. Instead, a name
that may have ``e`` errors is cut into ``e + 1`` pieces: one of them is untouched and stands in the other
name too, at most ``e`` letters away. Names meet by such a piece and a nearby cell, and only those that
meet are compared in full.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tideline.functions.hexgrid import FINE_RES, explode_disk
from tideline.functions.parsing import parse_population
from tideline.operators.components import connected_components
from tideline.sources.storage import stash

#: One letter in so many may be wrong. Pieces then have up to as many letters.
LETTERS_PER_ERROR = 6


@F.pandas_udf(StringType())
def comparable_name(names: pd.Series) -> pd.Series:
    """Lower case, composed characters, and single spaces between words only."""
    return names.map(lambda x: unicodedata.normalize("NFC", " ".join(x.lower().split())), na_action="ignore")


def _pieces(named: DataFrame, max_steps: int) -> DataFrame:
    """The pieces of each name, once for each cell in which a match may lie."""
    length = F.length("name")
    count = F.floor(length / LETTERS_PER_ERROR).cast("int") + 1
    start = lambda i: F.floor(i * length / count).cast("int")
    piece = lambda i: F.struct(start(i).alias("at"), F.substring("name", start(i) + 1, start(i + 1) - start(i)).alias("piece"))
    pieces = named.select("*", F.inline(F.transform(F.sequence(F.lit(0), count - 1), piece)))
    return explode_disk(pieces, "cell", max_steps, FINE_RES).drop("cell", "steps").withColumnRenamed("ring_cell", "cell")


def _parts(named: DataFrame) -> DataFrame:
    """Everything in a name that may be a piece of a name as long or longer."""
    size = F.explode(F.sequence(F.least(F.length("name"), F.lit(3)), F.least(F.length("name"), F.lit(LETTERS_PER_ERROR))))
    sized = named.select("*", size.alias("size"))
    placed = sized.select("*", F.explode(F.sequence(F.lit(0), F.length("name") - F.col("size"))).alias("at"))
    return placed.withColumn("piece", F.substring("name", F.col("at") + 1, F.col("size"))).drop("size")


def duplicate_places(places: DataFrame, max_steps: int = 2) -> DataFrame:
    """Places that match another, directly or through others, with the lowest id of their group.

    Two places match when their cells are at most ``max_steps`` apart and a sixth of the longer name's
    letters, rounded down, or fewer must be put in, taken out or replaced. Places without a cell or a name
    match nothing. Columns: ``place_id, group_id, place, people``.
    """
    if max_steps < 0:
        raise ValueError(f"max_steps must not be negative, got {max_steps}")
    named = places.where(F.col("cell").isNotNull()).select(
        "place_id", F.col("name").alias("place"), "population", "cell", comparable_name("name").alias("name")
    )
    named = stash(named.where("name <> ''"), "named-places")
    # Places of one name in one cell match; the lowest stands for all.
    first = stash(named.groupBy("cell", "name").agg(F.min("place_id").alias("node")), "names")
    # A name becomes dozens of rows here, so names are dealt to tasks first, and neither side is broadcast.
    dealt = first.repartition(int(places.sparkSession.conf.get("spark.sql.shuffle.partitions")), "node").withColumn("letters", F.length("name"))
    errors = F.floor(F.col("letters") / LETTERS_PER_ERROR).alias("errors")
    longer = _pieces(dealt, max_steps).select(
        "cell", "piece", F.col("at").alias("_at"), F.col("name").alias("_name"), F.col("letters").alias("_letters"), errors, F.col("node").alias("a")
    )
    met = (
        _parts(dealt).join(longer.hint("merge"), ["cell", "piece"])
        .where("node <> a and _letters - letters between 0 and errors and abs(at - _at) <= errors")
        .select("a", "_name", "errors", F.col("node").alias("b"), "name")
        .distinct()
    )
    matches = met.where(F.levenshtein("name", "_name") <= F.col("errors")).select("a", "b")
    groups = connected_components(matches).select("node", F.col("component").alias("group_id"))
    grouped = stash(
        named.join(first, ["cell", "name"]).join(groups, "node", "left").select(
            "place_id", F.coalesce("group_id", "node").alias("group_id"), "place", parse_population(F.col("population")).alias("people")
        ),
        "grouped-places",
    )
    several = grouped.groupBy("group_id").count().where("count > 1").select("group_id")
    return grouped.join(several, "group_id").select("place_id", "group_id", "place", "people")
