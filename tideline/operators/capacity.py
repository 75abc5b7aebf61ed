"""Evacuation to cities with limited room.

Pairs of a place and a city are served nearest first, then by lower place and city id. One by one, that
would be a loop over all pairs. Here it runs in rounds that give the same result:

* Pairs are made by bands of distance, and only between people who still wait and cities that still have
  room. After a band, one or the other has run out in most neighbourhoods, so wider bands stay small. The
  first band is one step wide and each one doubles the distance: where places lie dense, most rooms are
  taken within a step or two, and farther pairs with those cities are never made.
* In a round a city serves the places nearest to it, as far as each of them has no nearer open city left.
  No pair that comes earlier in the order can touch those, so they are final.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tideline.operators.nearest import pairs_within
from tideline.sources.storage import stash

#: Farthest steps of each band; the last covers the globe.
BANDS = tuple(1 << i for i in range(17))


def _round(pairs: DataFrame) -> DataFrame:
    """One round over open pairs (place_id, dest_id, steps, people, room): who is ``taken``, and the people
    and room left after it."""
    by_place, by_city = Window.partitionBy("place_id"), Window.partitionBy("dest_id")
    choice, turn = F.struct("steps", "dest_id"), F.struct("steps", "place_id")
    chosen = pairs.withColumn("first", choice == F.min(choice).over(by_place))
    stop = F.min(F.when(~F.col("first"), turn)).over(by_city)
    served = chosen.withColumn("asks", F.when(F.col("first") & (stop.isNull() | (turn < stop)), F.col("people")).otherwise(0.0))
    up_to_here = F.sum("asks").over(by_city.orderBy("steps", "place_id").rowsBetween(Window.unboundedPreceding, 0))
    taken = F.greatest(F.lit(0.0), F.least(F.col("asks"), F.col("room") - up_to_here + F.col("asks")))
    served = served.withColumn("taken", taken)
    return served.select(
        "place_id",
        "dest_id",
        "steps",
        "taken",
        (F.col("people") - F.sum("taken").over(by_place)).alias("people"),
        (F.col("room") - F.sum("taken").over(by_city)).alias("room"),
    )


def _left(rows: DataFrame, key: str, amount: str, moves: DataFrame) -> DataFrame:
    """``rows`` with what ``moves`` took off ``amount``; those with nothing left go."""
    gone = moves.groupBy(key).agg(F.sum("taken").alias("_gone"))
    return rows.join(gone, key, "left").withColumn(amount, F.col(amount) - F.coalesce("_gone", F.lit(0.0))).drop("_gone").where(F.col(amount) > 0)


def share_out(places: DataFrame, cities: DataFrame) -> DataFrame:
    """Who goes where: place_id, dest_id, people; people without room have no ``dest_id``.

    ``places`` has ``place_id, people, cell``, ``cities`` ``dest_id, room, cell``.
    """
    waiting = stash(places.where(F.col("people") > 0), "waiting")
    cities = stash(cities.where(F.col("room") > 0), "cities")
    moves, nearer = [], -1
    for farthest in BANDS:
        if waiting.isEmpty() or cities.isEmpty():
            break
        pairs = stash(pairs_within(waiting, cities, nearer, farthest), "pairs")
        before = len(moves)
        while not pairs.isEmpty():
            after = stash(_round(pairs), "round")
            moves.append(after.where("taken > 0").select("place_id", "dest_id", "taken"))
            pairs = after.where("people > 0 and room > 0").drop("taken")
        if len(moves) > before:
            served = reduce(DataFrame.unionByName, moves[before:])
            waiting = stash(_left(waiting, "place_id", "people", served), "waiting")
            cities = stash(_left(cities, "dest_id", "room", served), "cities")
        nearer = farthest
    homeless = waiting.select("place_id", F.lit(None).cast("bigint").alias("dest_id"), F.col("people").alias("taken"))
    return reduce(DataFrame.unionByName, [homeless, *moves]).withColumnRenamed("taken", "people")
