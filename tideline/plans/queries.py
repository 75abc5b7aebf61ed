"""Ready-to-run jobs over a study folder holding the four input tables.

Each function takes a ``SparkSession`` and the folder with ``osm_entities``,
``elevation_samples``, ``osm_changes`` and ``rise_scenarios`` (as Parquet), plus keyword
parameters, and returns a DataFrame. Parameters are checked before any data is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.hexgrid import COARSE_RES, FINE_RES, check_ring, explode_disk, hex_steps
from tideline.functions.parsing import check_rise
from tideline.functions.parsing import parse_population as parse_population_col
from tideline.operators import elevation as elev
from tideline.operators import evacuation as evac
from tideline.operators import features as feat
from tideline.operators import flood
from tideline.operators import nearest as near
from tideline.operators import audits
from tideline.operators import changes as chg
from tideline.operators import estimation
from tideline.plans import ingest, sweep
from tideline.plans.evacuation import Evacuation, nearest_cities, widening_nearest_city
from tideline.sources import sinks
from tideline.sources.exports import newest_export
from tideline.sources.storage import fresh_folder, stash
from tideline.sources.tables import Catalog
from tideline.streaming import jobs as streams

DEFAULT_RISE = 30


def _study(spark: SparkSession, data_dir: str, rise: int = DEFAULT_RISE, **kw) -> Evacuation:
    rise = check_rise(rise)
    if "k" in kw:
        check_ring(kw["k"], COARSE_RES)
    cat = Catalog(spark, data_dir)
    return Evacuation(cat.osm(), cat.elevation(), rise, **kw)


# -- map features ----------------------------------------------------------------------


def filter_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Node rows of the snapshot as stored: ``id, lat, lon, tags``."""
    return feat.filter_nodes(Catalog(spark, data_dir).osm())


def explode_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per wanted tag of every node row: ``id, lat, lon, key, value``."""
    return feat.explode_tags(feat.filter_nodes(Catalog(spark, data_dir).osm()))


def pivot_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest node versions with the wanted tags as columns."""
    return feat.current_pivot(Catalog(spark, data_dir).osm())


def filter_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivoted nodes that are usable settlements or harbours."""
    return feat.filter_features(feat.current_pivot(Catalog(spark, data_dir).osm()))


def settlement_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settlements with position and fine cell."""
    return feat.settlement_features(Catalog(spark, data_dir).osm()).drop("coarse_cell")


def harbour_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harbours with fine and coarse cell."""
    return feat.harbour_features(Catalog(spark, data_dir).osm())


def parse_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every settlement's raw population tag and its integer evacuee count."""
    return flood.parsed_populations(settlement_features(spark, data_dir))


def parse_safe_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every city's raw population tag and its value as a destination's population."""
    return flood.parsed_city_populations(settlement_features(spark, data_dir))


# -- elevation ---------------------------------------------------------------------------


def hex_index_points(spark: SparkSession, data_dir: str, res: int = FINE_RES) -> DataFrame:
    """Every elevation sample with its cell at ``res``."""
    return elev.hex_index_points(Catalog(spark, data_dir).elevation(), res)


def elevation_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest elevation per fine cell."""
    return elev.elevation_grid(Catalog(spark, data_dir).elevation())


def min_elevation_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest elevation per fine cell through ranking."""
    return elev.min_elevation_window(Catalog(spark, data_dir).elevation())


# -- flooding ----------------------------------------------------------------------------


def join_place_elevation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places with the lowest elevation of their cell."""
    study = _study(spark, data_dir)
    return flood.join_place_elevation(study.places, study.grid).select(
        "place_id", "cell", "elevation"
    )


def flood_classification(spark: SparkSession, data_dir: str, rise: int = DEFAULT_RISE) -> DataFrame:
    """Every located place as flooded, safe city or dry."""
    study = _study(spark, data_dir, rise)
    located = flood.join_place_elevation(study.places, study.grid)
    return flood.flood_classification(located, study.rise)


def flooded_places(
    spark: SparkSession, data_dir: str, rise: int = DEFAULT_RISE, k: int = 1
) -> DataFrame:
    """Flooded places with evacuees and their coarse neighbourhood."""
    study = _study(spark, data_dir, rise, k=k)
    located = flood.join_place_elevation(study.places, study.grid)
    return flood.with_coarse_ring(flood.flooded_places(located, study.rise), k).select(
        "place_id", "place", "num_evacuees", "cell", "coarse_cells"
    )


def safe_cities(spark: SparkSession, data_dir: str, rise: int = DEFAULT_RISE) -> DataFrame:
    """Cities above the rise that can receive evacuees."""
    study = _study(spark, data_dir, rise)
    located = flood.join_place_elevation(study.places, study.grid)
    return flood.safe_cities(located, study.rise)


# -- lattice jobs ------------------------------------------------------------------------


def hex_neighbourhood(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """For every located settlement, the coarse cells within ``k`` steps of its own."""
    check_ring(k, COARSE_RES)
    places = feat.settlement_features(Catalog(spark, data_dir).osm()).where(
        F.col("cell").isNotNull()
    )
    ring = explode_disk(places.select("place_id", "coarse_cell"), "coarse_cell", k, COARSE_RES)
    return ring.select("place_id", F.col("ring_cell").alias("coarse_cell"), "steps")


def hex_pair_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid steps between each settlement and each harbour of the same coarse cell."""
    features = feat.feature_nodes(Catalog(spark, data_dir).osm())
    places = feat.settlements(features).select("place_id", "cell", "coarse_cell")
    ports = feat.harbours(features).select(
        "harbour_id", F.col("cell").alias("h_cell"), "coarse_cell"
    )
    places, ports = near.salted(places.where(F.col("coarse_cell").isNotNull()), ports)
    return places.join(ports, ["coarse_cell", "part"]).select(
        "place_id", "harbour_id", hex_steps(F.col("cell"), F.col("h_cell"), FINE_RES).alias("steps")
    )


# -- nearest refuges ---------------------------------------------------------------------


def ring_join_cities(
    spark: SparkSession, data_dir: str, rise: int = DEFAULT_RISE, k: int = 1
) -> DataFrame:
    """Flooded places paired with the safe cities of their coarse ring."""
    study = _study(spark, data_dir, rise, k=k)
    return near.ring_pairs(study.flooded, study.safe, "dest_id", k).select("place_id", "dest_id")


def ring_join_harbours(
    spark: SparkSession, data_dir: str, rise: int = DEFAULT_RISE, k: int = 1
) -> DataFrame:
    """Flooded places paired with the harbours of their coarse ring, with steps."""
    study = _study(spark, data_dir, rise, k=k)
    return near.ring_pairs(study.flooded, study.harbours, "harbour_id", k).select(
        "place_id",
        "harbour_id",
        hex_steps(F.col("cell"), F.col("t_cell"), FINE_RES).alias("harbour_distance"),
    )


def _matched(study: Evacuation, k: int) -> DataFrame:
    targets = near.target_cells(study.safe, "dest_id")
    hit = near.ring_reach(study.flooded, targets.select("t_coarse").distinct(), k)
    return study.flooded.join(hit.select("coarse_cell", F.lit(True).alias("_m")), "coarse_cell", "left").select(
        "place_id", "cell", F.coalesce(F.col("_m"), F.lit(False)).alias("matched")
    )


def ring_match_split(
    spark: SparkSession, data_dir: str, rise: int = DEFAULT_RISE, k: int = 1
) -> DataFrame:
    """Whether each flooded place has a safe city in its coarse ring."""
    study = _study(spark, data_dir, rise, k=k)
    return _matched(study, k).select("place_id", "matched")


def fallback_cross_join(
    spark: SparkSession, data_dir: str, rise: int = DEFAULT_RISE, k: int = 1
) -> DataFrame:
    """Every place without a ring city paired with every safe city."""
    study = _study(spark, data_dir, rise, k=k)
    unmatched = _matched(study, k).where(~F.col("matched"))
    return near.fallback_pairs(unmatched, study.safe).select("place_id", "dest_id")


def city_candidates(
    spark: SparkSession, data_dir: str, rise: int = DEFAULT_RISE, k: int = 1
) -> DataFrame:
    """Ring pairs plus fallback pairs, with their distance in fine steps."""
    study = _study(spark, data_dir, rise, k=k)
    ring = near.ring_pairs(study.flooded, study.safe, "dest_id", k).where(
        F.col("dest_id").isNotNull()
    )
    unmatched = _matched(study, k).where(~F.col("matched"))
    fallback = near.fallback_pairs(unmatched, study.safe)
    cols = ["place_id", "dest_id", hex_steps(F.col("cell"), F.col("t_cell"), FINE_RES).alias("city_distance")]
    return ring.select(*cols).unionByName(fallback.select(*cols))


def reachable_candidates(
    spark: SparkSession,
    data_dir: str,
    rise: int = DEFAULT_RISE,
    k: int = 1,
    max_steps: int | None = None,
) -> DataFrame:
    """Candidate pairs with a defined distance, within ``max_steps`` when given."""
    pairs = city_candidates(spark, data_dir, rise, k).where(F.col("city_distance").isNotNull())
    if max_steps is not None:
        pairs = pairs.where(F.col("city_distance") <= max_steps)
    return pairs


def min_city_distance(
    spark: SparkSession,
    data_dir: str,
    rise: int = DEFAULT_RISE,
    k: int = 1,
    max_steps: int | None = None,
) -> DataFrame:
    """Fewest steps from each flooded place to a candidate city."""
    study = _study(spark, data_dir, rise, k=k, max_steps=max_steps)
    return study.nearest_city.select("place_id", "city_distance")


def nearest_city(
    spark: SparkSession,
    data_dir: str,
    rise: int = DEFAULT_RISE,
    k: int = 1,
    max_steps: int | None = None,
) -> DataFrame:
    """Nearest safe city of each flooded place, ties to the lowest id."""
    study = _study(spark, data_dir, rise, k=k, max_steps=max_steps)
    return study.nearest_city


def tied_nearest_cities(
    spark: SparkSession,
    data_dir: str,
    rise: int = DEFAULT_RISE,
    k: int = 1,
    max_steps: int | None = None,
) -> DataFrame:
    """Flooded places with two or more equally near cities, and the one chosen."""
    study = _study(spark, data_dir, rise, k=k, max_steps=max_steps)
    found = nearest_cities(study.flooded, study.safe, k, max_steps, count_ties=True)
    return found.where(F.col("tied_cities") >= 2).select(
        "place_id", "city_distance", "tied_cities", F.col("dest_id").alias("chosen_dest_id")
    )


def nearest_harbour(
    spark: SparkSession, data_dir: str, rise: int = DEFAULT_RISE, k: int = 1
) -> DataFrame:
    """Steps to the nearest harbour in the ring of each flooded place, NULL if none."""
    study = _study(spark, data_dir, rise, k=k)
    return study.nearest_harbour


def join_city_harbour(
    spark: SparkSession,
    data_dir: str,
    rise: int = DEFAULT_RISE,
    k: int = 1,
    max_steps: int | None = None,
) -> DataFrame:
    """Nearest city and nearest-harbour distance of each assigned flooded place."""
    return _study(spark, data_dir, rise, k=k, max_steps=max_steps).refuges


def route_by_distance(
    spark: SparkSession,
    data_dir: str,
    rise: int = DEFAULT_RISE,
    k: int = 1,
    max_steps: int | None = None,
) -> DataFrame:
    """Harbour or city route of each refuge row."""
    study = _study(spark, data_dir, rise, k=k, max_steps=max_steps)
    return evac.route_by_distance(study.refuges).select("place_id", "route")


def split_evacuees(
    spark: SparkSession,
    data_dir: str,
    rise: int = DEFAULT_RISE,
    k: int = 1,
    max_steps: int | None = None,
) -> DataFrame:
    """The city and Waterworld shares of every harbour-route place."""
    study = _study(spark, data_dir, rise, k=k, max_steps=max_steps)
    return evac.harbour_split(study.routed, study.harbour_share)


# -- the evacuation and its summaries ----------------------------------------------------


def evacuation_plan(
    spark: SparkSession, data_dir: str, rise: int = DEFAULT_RISE, k: int = 1
) -> DataFrame:
    """Run the evacuation, writing its tables, and return the moves."""
    study = _study(spark, data_dir, rise, k=k)
    out = study.run()
    return spark.read.parquet(out.moves)


def evacuation_distance_profile(
    spark: SparkSession, data_dir: str, rise: int = DEFAULT_RISE, k: int = 1
) -> DataFrame:
    """How far evacuees travel to each destination city, in grid steps."""
    study = _study(spark, data_dir, rise, k=k)
    return evac.distance_profile(study.routed, study.harbour_share)


def destination_totals(
    spark: SparkSession, data_dir: str, rise: int = DEFAULT_RISE, k: int = 1
) -> DataFrame:
    """Evacuees received and population before the moves, per destination."""
    return _study(spark, data_dir, rise, k=k).destinations


def destination_population(
    spark: SparkSession, data_dir: str, rise: int = DEFAULT_RISE, k: int = 1
) -> DataFrame:
    """Population before and after the moves, per destination."""
    return _study(spark, data_dir, rise, k=k).population


def total_evacuees(
    spark: SparkSession, data_dir: str, rise: int = DEFAULT_RISE, k: int = 1
) -> DataFrame:
    """The total number of people moved, also printed."""
    study = _study(spark, data_dir, rise, k=k)
    total = stash(study.total, "total")
    print(f"total number of evacuees at a rise of {study.rise} m: {total.first()['total']}")
    return total


def unassigned_places(
    spark: SparkSession,
    data_dir: str,
    rise: int = DEFAULT_RISE,
    max_steps: int | None = None,
) -> DataFrame:
    """Flooded places that receive no destination."""
    return _study(spark, data_dir, rise, max_steps=max_steps).unassigned


def evacuation_plan_literal(spark: SparkSession, data_dir: str, rise: int = DEFAULT_RISE) -> DataFrame:
    """The evacuation under the legacy rules: the relocation table keyed on names."""
    study = _study(spark, data_dir, rise, literal=True)
    out = study.run()
    return spark.read.parquet(out.moves).select("place", "num_evacuees", "destination")


def write_relocation_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, rise: int = DEFAULT_RISE
) -> DataFrame:
    """Write the relocation table to a new export in ``out_dir`` and return the newest one read back."""
    out_dir = out_dir or fresh_folder(spark, "relocation")
    _study(spark, data_dir, rise).run(out_dir)
    return spark.read.orc(newest_export(spark, out_dir, "relocation"))


def write_population_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, rise: int = DEFAULT_RISE
) -> DataFrame:
    """Write the population table to a new export in ``out_dir`` and return the newest one read back."""
    out_dir = out_dir or fresh_folder(spark, "population")
    _study(spark, data_dir, rise).run(out_dir)
    return spark.read.orc(newest_export(spark, out_dir, "population"))


# -- ingestion and the change feed -------------------------------------------------------


def ingest_osm_snapshot(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the snapshot into a table (one row per entity) and quarantine bad nodes."""
    out = ingest.ingest_snapshot(Catalog(spark, data_dir).osm(), out_dir or fresh_folder(spark, "snapshot"))
    return out.table


def ingest_elevation_samples(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Keep the samples with a usable position; quarantine the rest with their count."""
    out = ingest.ingest_samples(
        Catalog(spark, data_dir).elevation(), out_dir or fresh_folder(spark, "samples")
    )
    return out.table


def ingest_osm_changes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct change rows with a validity flag; valid ones appended to a changes table."""
    out = ingest.ingest_feed(
        Catalog(spark, data_dir).changes(), out_dir or fresh_folder(spark, "changes")
    )
    return out.table


def apply_osm_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot with the change feed merged in: newest versions, deletes removed."""
    cat = Catalog(spark, data_dir)
    return chg.apply_changes(cat.osm(), cat.changes())


def evacuation_plan_after_changes(
    spark: SparkSession, data_dir: str, rise: int = DEFAULT_RISE, k: int = 1
) -> DataFrame:
    """The evacuation on the map as updated by the change feed."""
    rise = check_rise(rise)
    cat = Catalog(spark, data_dir)
    merged = stash(chg.apply_changes(cat.osm(), cat.changes()), "merged-map")
    study = Evacuation(merged, cat.elevation(), rise, k=k)
    return spark.read.parquet(study.run().moves)


def change_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day of the feed: rows, replays, changes by action and late arrivals."""
    return chg.change_feed_audit(Catalog(spark, data_dir).changes())


# -- scenarios ---------------------------------------------------------------------------


def validate_rise_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every requested rise checked and parsed; the reasons for rejections are reported."""
    scenarios = Catalog(spark, data_dir).scenarios()
    sweep.report_invalid_rises(scenarios, fresh_folder(spark, "rejected-rises"))
    return sweep.validate_rise_scenarios(scenarios)


def rise_sweep(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """The evacuation summarised for every valid requested rise.

    Invalid requests are reported with their reasons instead of failing the run.
    """
    check_ring(k, COARSE_RES)
    cat = Catalog(spark, data_dir)
    sweep.report_invalid_rises(cat.scenarios(), fresh_folder(spark, "rejected-rises"))
    study = Evacuation(cat.osm(), cat.elevation(), 0, k=k)
    return sweep.rise_sweep(study, cat.scenarios(), k)


def rise_exposure_curve(spark: SparkSession, data_dir: str, max_rise: int = 100) -> DataFrame:
    """Flooded places and people at every whole-metre rise up to ``max_rise``."""
    max_rise = check_rise(max_rise)
    return flood.rise_exposure_curve(_study(spark, data_dir).located, max_rise)


def flood_exposure_by_region(
    spark: SparkSession, data_dir: str, rise: int = DEFAULT_RISE
) -> DataFrame:
    """Flooded places, their people and safe cities per coarse cell."""
    study = _study(spark, data_dir, rise)
    return flood.flood_exposure_by_region(study.located, study.rise)


# -- audits ------------------------------------------------------------------------------


def place_tag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw place values on current nodes and how usable they are."""
    return audits.place_tag_audit(Catalog(spark, data_dir).osm())


def elevation_tile_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raster tile: samples, gaps, voids, bad positions and repeats."""
    return elev.elevation_tile_audit(Catalog(spark, data_dir).elevation())


def unlocated_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settlements with no usable position or elevation, and why."""
    study = _study(spark, data_dir)
    return flood.unlocated_places(study.places, study.grid)


def approx_elevation_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 5th, 50th and 95th elevation percentiles per coarse cell."""
    return elev.approx_elevation_quantiles(Catalog(spark, data_dir).elevation())


# -- widening search ---------------------------------------------------------------------


def iterative_nearest_city(spark: SparkSession, data_dir: str, rise: int = DEFAULT_RISE) -> DataFrame:
    """Nearest safe city within the smallest coarse ring (1 to 23) that holds one."""
    study = _study(spark, data_dir, rise)
    return widening_nearest_city(study.flooded, study.safe)


# -- bucketed tables ---------------------------------------------------------------------


def _bucketed_grid(spark: SparkSession, cat: Catalog, buckets: int) -> str:
    """The name of the bucketed cell table of a raster, saved on first use."""
    name = f"cell_elevation_{sinks.input_mark(spark, cat.path('elevation_samples'))}_{buckets}"
    return sinks.save_bucketed(elev.elevation_grid(cat.elevation()), name, fresh_folder(spark, name), buckets)


def bucket_elevation_cells(spark: SparkSession, data_dir: str, buckets: int = 1188) -> DataFrame:
    """The cell elevation table bucketed and sorted by cell; later runs on the same raster reuse it."""
    return sinks.read_table(spark, _bucketed_grid(spark, Catalog(spark, data_dir), buckets))


def bucketed_cell_join(spark: SparkSession, data_dir: str, buckets: int = 1188) -> DataFrame:
    """Join places to cell elevation through two tables bucketed alike by cell, saved on first use."""
    cat = Catalog(spark, data_dir)
    name = f"place_cells_{sinks.input_mark(spark, cat.path('osm_entities'))}_{buckets}"
    places = feat.settlement_features(cat.osm()).where(F.col("cell").isNotNull()).select("place_id", "cell")
    sinks.save_bucketed(places, name, fresh_folder(spark, name), buckets)
    joined = sinks.bucketed_join(spark, name, _bucketed_grid(spark, cat, buckets))
    return joined.where(F.col("elevation").isNotNull()).select("place_id", "cell", "elevation")


# -- streams -----------------------------------------------------------------------------


def stream_cell_elevation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest elevation per cell, kept by a stream over the sample files."""
    return streams.stream_cell_elevation(spark, Catalog(spark, data_dir).path("elevation_samples"))


def stream_osm_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of every changed entity, kept by a stream over the change files."""
    return streams.stream_osm_changes(spark, Catalog(spark, data_dir).path("osm_changes")).select(
        "type", "id", "version", "action", "lat", "lon", "tags", "ts"
    )


def stream_flooded_places(spark: SparkSession, data_dir: str, rise: int = DEFAULT_RISE) -> DataFrame:
    """Places reported as flooded while the sample files stream in."""
    rise = check_rise(rise)
    static = stash(
        settlement_features(spark, data_dir).select(
            "place_id",
            F.col("name").alias("place"),
            parse_population_col(F.col("population")).alias("num_evacuees"),
            "cell",
        ),
        "stream-places",
    )
    samples = Catalog(spark, data_dir).path("elevation_samples")
    return streams.stream_flooded_places(spark, static, rise, samples)


# -- estimates ---------------------------------------------------------------------------


def impute_place_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed or predicted evacuees for every settlement, with a population tag or without."""
    places = feat.settlements(feat.feature_nodes(Catalog(spark, data_dir).osm()), tagged=False)
    return estimation.impute_population(places)


def estimate_missing_elevation(spark: SparkSession, data_dir: str, k: int = 6) -> DataFrame:
    """Estimated elevation for settlements whose cell has no sample."""
    study = _study(spark, data_dir)
    missing = flood.unlocated_places(study.places, study.grid).where(
        F.col("reason") == "no_elevation"
    )
    places = study.places.join(missing.select("place_id"), "place_id", "left_semi")
    return estimation.estimate_elevation(places, study.grid, k)
