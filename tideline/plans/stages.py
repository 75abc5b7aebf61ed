"""Evacuations that build on each other, and evacuations into cities with limited room."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.functions.parsing import parse_population, parse_safe_population
from tideline.operators.capacity import share_out
from tideline.operators.evacuation import WATERWORLD, WATERWORLD_ID
from tideline.plans.evacuation import Evacuation
from tideline.plans.sweep import flooded_per_rise, sweep_moves
from tideline.sources.storage import stash


def _named(moves: DataFrame, study: Evacuation) -> DataFrame:
    """``moves`` with the raw names of place and destination."""
    names = study.places.select("place_id", F.col("name").alias("place"))
    to = names.select(F.col("place_id").alias("dest_id"), F.col("place").alias("destination"))
    named = moves.join(names, "place_id", "left").join(to, "dest_id", "left")
    at_sea = F.col("dest_id") == WATERWORLD_ID
    return named.withColumn("destination", F.when(at_sea, F.lit(WATERWORLD)).otherwise(F.col("destination")))


def staged_evacuation(study: Evacuation, rises: DataFrame, k: int = 1) -> DataFrame:
    """Moves at each rise (``rise_m``) in ascending order, with the people received before.

    A place floods for good, and only dry cities receive, so each place sends people at one stage only:
    the first that floods it. All first floods are routed in one search. People then follow those routes
    all at once, hop by hop, until nobody stands where water comes later: a few hops, not one for each rise.
    Columns: ``rise, place_id, place, dest_id, destination, num_evacuees``.
    """
    first = flooded_per_rise(study.located, rises)
    first = first.groupBy("place_id").agg(F.min("rise_m").alias("rise_m")).join(first, ["place_id", "rise_m"])
    # One person for each place, so that moves are the shares of each route.
    one = stash(first.withColumn("num_evacuees", F.lit(1)), "first-floods")
    routes = stash(sweep_moves(study, one, k).withColumnRenamed("num_evacuees", "share"), "routes")
    people = parse_population(F.col("population")).cast("double")
    arrived = study.places.select("place_id", people.alias("people")).where("people > 0")
    hops = []
    while not hops or not hops[-1].isEmpty():
        moved = arrived.join(routes, "place_id").withColumn("people", F.col("people") * F.col("share"))
        hops.append(stash(moved.select("rise_m", "place_id", "dest_id", "people"), "hop"))
        arrived = hops[-1].groupBy(F.col("dest_id").alias("place_id")).agg(F.sum("people").alias("people"))
    moves = reduce(DataFrame.unionByName, hops).groupBy("rise_m", "place_id", "dest_id").agg(F.sum("people").alias("num_evacuees"))
    return _named(moves, study).select(
        F.col("rise_m").alias("rise"), "place_id", "place", "dest_id", "destination", "num_evacuees"
    )


def capacity_limited_evacuation(study: Evacuation, capacity_share: float = 0.25) -> DataFrame:
    """Moves to the nearest safe cities with room, each taking ``capacity_share`` of its own population.

    The part of a place that leaves by harbour does so as in the plain evacuation. People for whom no
    city has room form a row without a destination.
    Columns: ``place_id, dest_id, destination, num_evacuees``.
    """
    if not capacity_share >= 0:
        raise ValueError(f"capacity_share must not be negative, got {capacity_share}")
    leaving = study.flooded.where("num_evacuees > 0").select("place_id", "num_evacuees", "cell")
    by_sea = F.when(F.col("route") == "harbour", F.lit(study.harbour_share)).otherwise(F.lit(0.0))
    shares = study.routed.select("place_id", by_sea.alias("by_sea"))
    leaving = stash(leaving.join(shares, "place_id", "left").fillna(0.0, ["by_sea"]), "leaving")
    people = F.col("num_evacuees") * (1 - F.col("by_sea"))
    capacity = F.floor(parse_safe_population(F.col("safe_population")) * capacity_share).cast("double")
    cities = study.safe.select("dest_id", capacity.alias("room"), "cell")
    moves = share_out(leaving.select("place_id", people.alias("people"), "cell"), cities)
    at_sea = leaving.where("by_sea > 0").select(
        "place_id", F.lit(WATERWORLD_ID).cast("bigint").alias("dest_id"), (F.col("num_evacuees") * F.col("by_sea")).alias("people")
    )
    return _named(moves.unionByName(at_sea), study).select(
        "place_id", "dest_id", "destination", F.col("people").alias("num_evacuees")
    )
