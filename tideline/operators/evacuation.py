"""From nearest refuges to moves, destination totals and the evacuee total."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WATERWORLD = "Waterworld"
WATERWORLD_ID = -1


def join_city_harbour(nearest_city: DataFrame, nearest_harbour: DataFrame) -> DataFrame:
    """One refuge row per place with a city; the harbour distance may be NULL."""
    return nearest_city.join(
        nearest_harbour.select("place_id", "harbour_distance"), "place_id", "left"
    ).select("place_id", "dest_id", "destination", "city_distance", "harbour_distance")


def route_by_distance(refuges: DataFrame) -> DataFrame:
    """``route`` is ``'harbour'`` when a harbour is known and no farther than the city."""
    by_harbour = F.col("harbour_distance").isNotNull() & (
        F.col("harbour_distance") <= F.col("city_distance")
    )
    return refuges.withColumn(
        "route", F.when(by_harbour, F.lit("harbour")).otherwise(F.lit("city"))
    )


def _move(dest_id, destination, share):
    return F.struct(
        dest_id.cast("bigint").alias("dest_id"),
        destination.cast("string").alias("destination"),
        (F.col("num_evacuees").cast("double") * F.lit(share)).alias("num_evacuees"),
    )


def split_moves(routed: DataFrame, harbour_share: float = 0.25) -> DataFrame:
    """One or two moves per routed place, generated in a single pass (no union).

    A harbour-route place sends ``1 - harbour_share`` of its people to the city and
    ``harbour_share`` to Waterworld (id -1); a city-route place sends everyone to the
    city. ``routed`` needs ``place_id, place, num_evacuees, dest_id, destination, route``.
    """
    city_share = 1.0 - harbour_share
    to_city = _move(F.col("dest_id"), F.col("destination"), city_share)
    to_sea = _move(F.lit(WATERWORLD_ID), F.lit(WATERWORLD), harbour_share)
    all_city = _move(F.col("dest_id"), F.col("destination"), 1.0)
    moves = F.when(F.col("route") == "harbour", F.array(to_city, to_sea)).otherwise(
        F.array(all_city)
    )
    return routed.select("place_id", "place", F.inline(moves)).select(
        "place_id", "place", "dest_id", "destination", "num_evacuees"
    )


def harbour_split(routed: DataFrame, harbour_share: float = 0.25) -> DataFrame:
    """Only the two moves of each harbour-route place."""
    return split_moves(routed.where(F.col("route") == "harbour"), harbour_share)


def destination_totals(moves: DataFrame, city_populations: DataFrame) -> DataFrame:
    """Evacuees received per destination id with its population before the moves.

    ``city_populations`` has ``dest_id, old_population``; Waterworld's is 0.
    """
    received = moves.groupBy("dest_id").agg(
        F.first("destination", ignorenulls=True).alias("destination"),
        F.sum("num_evacuees").alias("evacuees_received"),
    )
    return received.join(city_populations.select("dest_id", "old_population"), "dest_id", "left").select(
        "dest_id",
        F.when(F.col("dest_id") == WATERWORLD_ID, F.lit(WATERWORLD))
        .otherwise(F.col("destination"))
        .alias("destination"),
        "evacuees_received",
        F.when(F.col("dest_id") == WATERWORLD_ID, F.lit(0.0))
        .otherwise(F.col("old_population"))
        .alias("old_population"),
    )


def population_change(totals: DataFrame) -> DataFrame:
    """``new_population = old_population + evacuees_received`` per destination."""
    return totals.select(
        "dest_id",
        "destination",
        "old_population",
        (F.col("old_population") + F.col("evacuees_received")).alias("new_population"),
    )


def total_evacuees(moves: DataFrame) -> DataFrame:
    """One row: the sum of all moved people, NULL when nobody moves."""
    return moves.agg(F.sum("num_evacuees").cast("double").alias("total"))


def distance_profile(routed: DataFrame, harbour_share: float = 0.25) -> DataFrame:
    """Per destination city: places sent there, people, and grid steps they travel.

    ``routed`` has ``place_id, dest_id, destination, city_distance, num_evacuees, route``.
    Harbour-route places count with the share that goes to the city. Steps are the
    place-to-city distance. Every aggregate combines map-side, so a destination receiving
    a large share of all places is never gathered into one task.
    """
    share = F.when(F.col("route") == "harbour", F.lit(1.0 - harbour_share)).otherwise(F.lit(1.0))
    return routed.groupBy("dest_id").agg(
        F.first("destination", ignorenulls=True).alias("destination"),
        F.count(F.lit(1)).alias("places"),
        F.sum(F.col("num_evacuees") * share).alias("evacuees"),
        F.min("city_distance").alias("min_steps"),
        F.avg("city_distance").alias("mean_steps"),
        F.max("city_distance").alias("max_steps"),
    )
