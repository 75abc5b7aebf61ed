"""The evacuation job: flooded places, nearest refuges, moves and their summaries.

``Evacuation`` wires the operators for one sea-level rise. Every stage is a lazy
DataFrame built on first use; the two small tables that several stages share (tagged
map nodes and located places) are checkpointed once, so the map and the raster are
each scanned a single time however many outputs are asked for. ``run`` writes the
relocation and population tables and reports the total.

Default rules key everything on node ids. ``literal=True`` applies the legacy rule set,
kept to reproduce earlier outputs: names as keys, the ``halmet`` category, harbour distance -1
when no harbour is near, and the global fallback whenever a ring city is unnamed.
"""

from __future__ import annotations

import logging
import os
import re
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.functions.parsing import check_rise, parse_safe_population
from tideline.operators import elevation as elev
from tideline.operators import evacuation as evac
from tideline.operators import features as feat
from tideline.operators import flood
from tideline.operators.nearest import (
    UNLIMITED,
    nearest_search,
    ring_reach,
    target_cells,
)
from tideline.sources import sinks
from tideline.sources.exports import new_export
from tideline.sources.storage import fresh_folder, stash

log = logging.getLogger(__name__)

# Bytes per populated cell id in a broadcast hash relation, with room for its overhead.
CELL_BYTES = 64
DEFAULT_BROADCAST_LIMIT = 64 << 20


def broadcast_limit(spark) -> int:
    """Largest table to broadcast: Spark's auto-broadcast threshold when it is set."""
    raw = str(spark.conf.get("spark.sql.autoBroadcastJoinThreshold")).strip().lower()
    parts = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", raw)
    if parts is None:
        return DEFAULT_BROADCAST_LIMIT
    return max(0, int(parts[1]) << (10 * " kmgtp".index(parts[2] or " ")))


def nearest_cities(
    flooded: DataFrame,
    safe: DataFrame,
    k: int = 1,
    max_steps: int | None = None,
    count_ties: bool = False,
    fallback_when_unnamed: bool = False,
) -> DataFrame:
    """Nearest safe city of each flooded place: in its coarse ring, else anywhere.

    Returns ``place_id, dest_id, city_distance`` (and ``tied_cities`` with
    ``count_ties``). Places with no reachable city give no row.
    """
    targets = target_cells(safe, "dest_id")
    coarse = targets.select("t_coarse").distinct()
    matched = ring_reach(flooded, coarse, k).select("coarse_cell", F.lit(True).alias("_m"))
    if fallback_when_unnamed:
        unnamed = target_cells(safe.where(F.col("destination").isNull()), "dest_id")
        blocked = ring_reach(flooded, unnamed.select("t_coarse").distinct(), k)
        matched = matched.join(blocked.select("coarse_cell"), "coarse_cell", "left_anti")
    queries = (
        flooded.select("cell", "coarse_cell")
        .distinct()
        .join(matched, "coarse_cell", "left")
        .select(
            "cell",
            "coarse_cell",
            F.when(F.col("_m"), F.lit(k)).otherwise(F.lit(UNLIMITED)).alias("reach"),
        )
    )
    found = nearest_search(
        queries, targets, ["cell", "coarse_cell"], max_steps=max_steps, count_ties=count_ties
    )
    out = flooded.select("place_id", "cell", "coarse_cell").join(found, ["cell", "coarse_cell"])
    cols = [
        "place_id",
        F.col("tid").alias("dest_id"),
        F.col("steps").alias("city_distance"),
    ]
    if count_ties:
        cols.append(F.col("ties").alias("tied_cities"))
    return out.select(*cols)


def nearest_harbours(flooded: DataFrame, harbours: DataFrame, k: int = 1) -> DataFrame:
    """Steps to the nearest harbour in each flooded place's coarse ring, NULL if none."""
    targets = target_cells(harbours, "harbour_id")
    near = ring_reach(flooded, targets.select("t_coarse").distinct(), k).select("coarse_cell")
    queries = (
        flooded.select("cell", "coarse_cell")
        .distinct()
        .join(near, "coarse_cell", "left_semi")
        .withColumn("reach", F.lit(k))
    )
    found = nearest_search(queries, targets, ["cell", "coarse_cell"])
    return (
        flooded.select("place_id", "cell", "coarse_cell")
        .join(found, ["cell", "coarse_cell"], "left")
        .select("place_id", F.col("steps").alias("harbour_distance"))
    )


def widening_nearest_city(flooded: DataFrame, safe: DataFrame, max_k: int = 23) -> DataFrame:
    """Nearest safe city within the smallest coarse ring ``k`` (1..``max_k``) holding one.

    The smallest ring per coarse cell comes from one bounded join of coarse cells (a few
    thousand on the globe), then a single block search restricted to that ring.
    Returns ``place_id, dest_id, city_distance, k``; places with no city within
    ``max_k`` coarse steps give no row.
    """
    targets = target_cells(safe, "dest_id")
    coarse = targets.select("t_coarse").distinct()
    rings = ring_reach(flooded, coarse, max_k).select(
        "coarse_cell", F.greatest(F.col("ring_steps"), F.lit(1)).alias("reach")
    )
    queries = flooded.select("cell", "coarse_cell").distinct().join(rings, "coarse_cell")
    found = nearest_search(queries, targets, ["cell", "coarse_cell", "reach"])
    return (
        flooded.select("place_id", "cell", "coarse_cell")
        .join(found, ["cell", "coarse_cell"])
        .select(
            "place_id",
            F.col("tid").alias("dest_id"),
            F.col("steps").alias("city_distance"),
            F.col("reach").alias("k"),
        )
    )


@dataclass
class Outputs:
    """Where a run wrote its tables, and the total it reported."""

    moves: str
    relocation: str
    population: str
    unassigned: str
    total: float | None


class Evacuation:
    """The evacuation of one sea-level rise over a map snapshot and an elevation raster."""

    def __init__(
        self,
        osm: DataFrame,
        samples: DataFrame,
        rise: int,
        k: int = 1,
        max_steps: int | None = None,
        harbour_share: float = 0.25,
        literal: bool = False,
    ):
        self.rise = check_rise(rise)
        self.osm = osm
        self.samples = samples
        self.k = k
        self.max_steps = max_steps
        self.harbour_share = harbour_share
        self.literal = literal
        self.place_types = feat.PLACE_TYPES_AS_CODED if literal else feat.PLACE_TYPES

    @property
    def spark(self):
        return self.osm.sparkSession

    # -- inputs ---------------------------------------------------------------------
    @cached_property
    def features(self) -> DataFrame:
        return stash(feat.feature_nodes(self.osm))

    @cached_property
    def places(self) -> DataFrame:
        return feat.settlements(self.features, self.place_types)

    @cached_property
    def harbours(self) -> DataFrame:
        return feat.harbours(self.features)

    @cached_property
    def grid(self) -> DataFrame:
        return elev.elevation_grid(self.samples)

    @cached_property
    def located(self) -> DataFrame:
        """Places with their cell's lowest elevation, checkpointed once.

        When the set of populated cells is small enough to broadcast (checked by
        counting it), samples outside those cells are dropped before the raster's
        aggregate, so only populated cells reach the shuffle; otherwise the whole raster
        is reduced per cell and then joined.
        """
        cells = self.places.select("cell").where(F.col("cell").isNotNull()).distinct()
        grid = self.grid
        if cells.count() * CELL_BYTES <= broadcast_limit(self.spark):
            kept = elev.sample_cells(self.samples).join(F.broadcast(cells), "cell", "left_semi")
            grid = kept.groupBy("cell").agg(F.min("elevation").alias("elevation"))
        return stash(flood.join_place_elevation(self.places, grid))

    # -- classification ------------------------------------------------------------
    @cached_property
    def flooded(self) -> DataFrame:
        return flood.flooded_places(self.located, self.rise)

    @cached_property
    def safe(self) -> DataFrame:
        return flood.safe_cities(self.located, self.rise)

    # -- refuges -------------------------------------------------------------------
    @cached_property
    def nearest_city(self) -> DataFrame:
        found = nearest_cities(
            self.flooded,
            self.safe,
            self.k,
            self.max_steps,
            fallback_when_unnamed=self.literal,
        )
        names = self.safe.select("dest_id", "destination")
        return found.join(names, "dest_id").select(
            "place_id", "dest_id", "destination", "city_distance"
        )

    @cached_property
    def nearest_harbour(self) -> DataFrame:
        return nearest_harbours(self.flooded, self.harbours, self.k)

    def search_refuges(self) -> None:
        """Run the city and harbour searches side by side.

        They are independent chains of small jobs, so submitting them from two threads
        lets Spark schedule both at once instead of one after the other.
        """
        if "nearest_city" in self.__dict__ and "nearest_harbour" in self.__dict__:
            return
        # Both searches read these; built first, they are computed once and not once per thread.
        _ = self.features, self.located
        with ThreadPoolExecutor(max_workers=2) as pool:
            city = pool.submit(lambda: self.nearest_city)
            harbour = pool.submit(lambda: self.nearest_harbour)
            city.result()
            harbour.result()

    @cached_property
    def refuges(self) -> DataFrame:
        self.search_refuges()
        return evac.join_city_harbour(self.nearest_city, self.nearest_harbour)

    @cached_property
    def routed(self) -> DataFrame:
        return evac.route_by_distance(self.refuges).join(
            self.flooded.select("place_id", "place", "num_evacuees"), "place_id"
        )

    # -- moves ---------------------------------------------------------------------
    @cached_property
    def moves(self) -> DataFrame:
        """``place_id, place, dest_id, destination, num_evacuees`` (literal: by name)."""
        if self.literal:
            return self._literal_moves()
        return evac.split_moves(self.routed, self.harbour_share)

    @cached_property
    def city_populations(self) -> DataFrame:
        return flood.parsed_city_populations(self.places)

    @cached_property
    def destinations(self) -> DataFrame:
        """``dest_id, destination, evacuees_received, old_population``."""
        if self.literal:
            return self._literal_destinations(self.moves)
        return evac.destination_totals(self.moves, self.city_populations)

    @cached_property
    def population(self) -> DataFrame:
        return evac.population_change(self.destinations)

    @cached_property
    def total(self) -> DataFrame:
        return evac.total_evacuees(self.moves)

    @cached_property
    def unassigned(self) -> DataFrame:
        """Flooded places that receive no city, so their people appear in no move."""
        return self.flooded.join(
            self.nearest_city.select("place_id"), "place_id", "left_anti"
        ).select("place_id", "place", "num_evacuees")

    # -- the legacy rules -----------------------------------------------------------
    def _literal_moves(self) -> DataFrame:
        """Moves keyed on names, as the legacy rules compute them.

        Among namesakes the place with the nearest city speaks for the name (ties to the
        lowest place and city ids); the harbour distance is the smallest over all
        namesakes, -1 when one of them has no harbour near.
        """
        self.search_refuges()
        # The namesake with the nearest city (then lowest ids) speaks for the name: a
        # grouped minimum over a struct, combined map-side, so a very common name is
        # never gathered into one task.
        best = F.min(F.struct("city_distance", "place_id", "dest_id", "destination", "num_evacuees"))
        city = (
            self.nearest_city.join(
                self.flooded.select("place_id", "place", "num_evacuees"), "place_id"
            )
            .where(F.col("place").isNotNull())
            .groupBy("place")
            .agg(best.alias("_b"))
            .select("place", "_b.*")
        )
        harbour = (
            self.nearest_harbour.join(self.flooded.select("place_id", "place"), "place_id")
            .where(F.col("place").isNotNull())
            .groupBy("place")
            .agg(F.min(F.coalesce("harbour_distance", F.lit(-1))).alias("harbour_distance"))
        )
        routed = city.join(harbour, "place").withColumn(
            "route",
            F.when(F.col("harbour_distance") <= F.col("city_distance"), F.lit("harbour")).otherwise(
                F.lit("city")
            ),
        )
        return evac.split_moves(routed, self.harbour_share)

    def _literal_destinations(self, moves: DataFrame) -> DataFrame:
        """Totals per destination name; a name's population is averaged over its moves."""
        pops = self.safe.select(
            "dest_id", parse_safe_population(F.col("safe_population")).alias("_pop")
        )
        return (
            moves.join(pops, "dest_id", "left")
            .withColumn(
                "_pop",
                F.when(F.col("dest_id") == evac.WATERWORLD_ID, F.lit(0.0)).otherwise(F.col("_pop")),
            )
            .groupBy("destination")
            .agg(
                F.min("dest_id").alias("dest_id"),
                F.sum("num_evacuees").alias("evacuees_received"),
                F.avg("_pop").alias("old_population"),
            )
            .select("dest_id", "destination", "evacuees_received", "old_population")
        )

    # -- the writing job -----------------------------------------------------------
    def run(self, out_dir: str | None = None) -> Outputs:
        """Write the moves, the sorted relocation table, the population table and the flooded
        places that get no city; report the total.

        The moves are written once as Parquet and everything else is derived from that
        table, so the three outputs agree and a lost executor never re-decides a move.
        Each run writes to a new folder in ``out_dir``; ``newest_export`` finds the last complete one.
        """
        out_dir = new_export(out_dir or fresh_folder(self.spark, "evacuation"))
        moves_path = os.path.join(out_dir, "moves")
        self.moves.write.parquet(moves_path)
        moves = self.spark.read.parquet(moves_path)
        relocation = sinks.write_relocation(moves, os.path.join(out_dir, "relocation"))
        if self.literal:
            destinations = self._literal_destinations(moves)
        else:
            destinations = evac.destination_totals(moves, self.city_populations)
        population = sinks.write_population(
            evac.population_change(destinations), os.path.join(out_dir, "population")
        )
        unassigned = os.path.join(out_dir, "unassigned")
        self.unassigned.write.parquet(unassigned)
        total = evac.total_evacuees(moves).first()["total"]
        log.info("rise %s m: %s evacuees in total", self.rise, total)
        print(f"total number of evacuees at a rise of {self.rise} m: {total}")
        return Outputs(moves_path, relocation, population, unassigned, total)
