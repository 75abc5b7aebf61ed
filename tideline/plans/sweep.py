"""Evacuations for many sea-level rises in one pass.

Rather than one full run per requested rise, the sweep keys every flooded place by
``(rise, place)`` and runs a single nearest-city search in which a city is eligible
when it stays dry at the query's rise. The harbour distance does not depend on the rise,
so it is searched once for every place that floods at any requested rise. The rises
themselves are bounded (at most 8849 whole metres), so their table is broadcast.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.functions.parsing import parse_population, parse_rise_text, rise_reason
from tideline.operators import evacuation as evac
from tideline.operators.nearest import UNLIMITED, nearest_search, ring_reach, target_cells
from tideline.plans.evacuation import Evacuation, nearest_harbours

log = logging.getLogger(__name__)


def validate_rise_scenarios(scenarios: DataFrame) -> DataFrame:
    """Every scenario with its raw rise text, parsed rise (NULL if invalid) and a flag."""
    rise = parse_rise_text(F.col("rise"))
    return scenarios.select(
        "scenario_id",
        F.col("rise").alias("rise_text"),
        rise.alias("rise_m"),
        rise.isNotNull().alias("valid"),
    )


def invalid_rise_scenarios(scenarios: DataFrame) -> DataFrame:
    """The rejected scenarios and why, reported instead of failing a sweep."""
    return scenarios.select(
        "scenario_id",
        F.col("rise").alias("rise_text"),
        rise_reason(F.col("rise")).alias("reason"),
    ).where(F.col("reason").isNotNull())


def report_invalid_rises(scenarios: DataFrame, path: str) -> int:
    """Write the rejected scenarios with their reasons to ``path``; return how many."""
    rejected = invalid_rise_scenarios(scenarios)
    rejected.write.mode("overwrite").parquet(path)
    count = scenarios.sparkSession.read.parquet(path).count()
    if count:
        log.warning("%d requested rises rejected; reasons written to %s", count, path)
    return count


def flooded_per_rise(located: DataFrame, rises: DataFrame) -> DataFrame:
    """The flooded places at every rise in ``rises`` (one column ``rise_m``)."""
    levels = F.broadcast(rises.select("rise_m").distinct())
    return located.join(levels, F.col("elevation") <= F.col("rise_m")).select(
        "rise_m",
        "place_id",
        F.col("name").alias("place"),
        parse_population(F.col("population")).alias("num_evacuees"),
        "cell",
        "coarse_cell",
    )


def sweep_moves(study: Evacuation, flooded: DataFrame, k: int = 1) -> DataFrame:
    """The moves of places that flood at given rises: rise_m, place_id, dest_id, num_evacuees."""
    located = study.located
    cities = located.where(F.col("category") == "city").select(
        F.col("place_id").alias("dest_id"),
        F.col("name").alias("destination"),
        "cell",
        "coarse_cell",
        F.col("elevation").alias("t_elev"),
    )
    targets = target_cells(cities, "dest_id", ("t_elev",))
    coarse = targets.groupBy("t_coarse").agg(F.max("t_elev").alias("t_top"))
    dry = F.col("t_top") > F.col("rise_m")
    matched = ring_reach(flooded, coarse, k, keys=("rise_m",), eligible=dry).select(
        "rise_m", "coarse_cell", F.lit(True).alias("_m")
    )
    # At a rise that covers every city there is nothing to search for.
    highest = cities.agg(F.max("t_elev")).first()[0]
    queries = (
        flooded.where(F.col("rise_m") < F.lit(highest))
        .select("rise_m", "cell", "coarse_cell")
        .distinct()
        .join(matched, ["rise_m", "coarse_cell"], "left")
        .select(
            "rise_m",
            "cell",
            "coarse_cell",
            F.when(F.col("_m"), F.lit(k)).otherwise(F.lit(UNLIMITED)).alias("reach"),
        )
    )
    found = nearest_search(
        queries,
        targets,
        ["rise_m", "cell", "coarse_cell"],
        eligible=F.col("t_elev") > F.col("rise_m"),
    )
    nearest = flooded.join(found, ["rise_m", "cell", "coarse_cell"]).select(
        "rise_m", "place_id", "place", "num_evacuees", F.col("tid").alias("dest_id"),
        F.col("steps").alias("city_distance"),
    )
    places = flooded.select("place_id", "cell", "coarse_cell").distinct()
    harbour = nearest_harbours(places, study.harbours, k)
    routed = evac.route_by_distance(
        nearest.join(cities.select("dest_id", "destination"), "dest_id").join(
            harbour, "place_id", "left"
        )
    )
    return _split_per_rise(routed, study.harbour_share)


def _split_per_rise(routed: DataFrame, harbour_share: float) -> DataFrame:
    """One or two moves per routed ``(rise, place)``, as in a single evacuation."""
    people = F.col("num_evacuees").cast("double")
    to_city = F.struct(F.col("dest_id"), (people * (1.0 - harbour_share)).alias("n"))
    to_sea = F.struct(
        F.lit(evac.WATERWORLD_ID).cast("bigint").alias("dest_id"), (people * harbour_share).alias("n")
    )
    all_city = F.struct(F.col("dest_id"), people.alias("n"))
    moves = F.when(F.col("route") == "harbour", F.array(to_city, to_sea)).otherwise(
        F.array(all_city)
    )
    return routed.select("rise_m", "place_id", F.inline(moves)).withColumnRenamed(
        "n", "num_evacuees"
    )


def rise_sweep(study: Evacuation, scenarios: DataFrame, k: int = 1) -> DataFrame:
    """Per valid scenario: flooded places and people, people moved, Waterworld's share,
    and the number of destinations. Invalid scenarios give no row."""
    valid = validate_rise_scenarios(scenarios).where(F.col("valid"))
    flooded = flooded_per_rise(study.located, valid)
    moves = sweep_moves(study, flooded, k)
    per_flood = flooded.groupBy("rise_m").agg(
        F.count(F.lit(1)).alias("flooded_places"),
        F.sum("num_evacuees").cast("bigint").alias("flooded_population"),
    )
    per_move = moves.groupBy("rise_m").agg(
        F.sum("num_evacuees").alias("moved"),
        F.sum(F.when(F.col("dest_id") == evac.WATERWORLD_ID, F.col("num_evacuees"))).alias(
            "to_waterworld"
        ),
        F.countDistinct("dest_id").alias("destinations"),
    )
    return (
        valid.select("scenario_id", "rise_m")
        .join(per_flood, "rise_m", "left")
        .join(per_move, "rise_m", "left")
        .select(
            "scenario_id",
            "rise_m",
            F.coalesce("flooded_places", F.lit(0)).cast("bigint").alias("flooded_places"),
            "flooded_population",
            "moved",
            "to_waterworld",
            F.coalesce("destinations", F.lit(0)).cast("bigint").alias("destinations"),
        )
    )
