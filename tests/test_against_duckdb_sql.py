import pytest

from tideline.plans import queries as Q
from tideline.plans import duckdb_sql as R

from conftest import assert_same_rows, duck, study_dir

CASES = [
    ("settlement_features", R.SETTLEMENT_FEATURES_SQL),
    ("harbour_features", R.HARBOUR_FEATURES_SQL),
    ("parse_population", R.PARSE_POPULATION_SQL),
    ("parse_safe_population", R.PARSE_SAFE_POPULATION_SQL),
    ("elevation_grid", R.ELEVATION_GRID_SQL),
    ("join_place_elevation", R.JOIN_PLACE_ELEVATION_SQL),
    ("flood_classification", R.FLOOD_CLASSIFICATION_SQL),
    ("safe_cities", R.SAFE_CITIES_SQL),
    ("ring_match_split", R.RING_MATCH_SPLIT_SQL),
    ("city_candidates", R.CITY_CANDIDATES_SQL),
    ("min_city_distance", R.MIN_CITY_DISTANCE_SQL),
    ("nearest_city", R.NEAREST_CITY_SQL),
    ("tied_nearest_cities", R.TIED_NEAREST_CITIES_SQL),
    ("ring_join_harbours", R.RING_JOIN_HARBOURS_SQL),
    ("nearest_harbour", R.NEAREST_HARBOUR_SQL),
    ("join_city_harbour", R.JOIN_CITY_HARBOUR_SQL),
    ("route_by_distance", R.ROUTE_BY_DISTANCE_SQL),
    ("split_evacuees", R.SPLIT_EVACUEES_SQL),
    ("evacuation_plan", R.EVACUATION_MOVES_SQL),
    ("destination_totals", R.DESTINATION_TOTALS_SQL),
    ("destination_population", R.DESTINATION_POPULATION_SQL),
    ("total_evacuees", R.TOTAL_EVACUEES_SQL),
    ("unassigned_places", R.UNASSIGNED_PLACES_SQL),
    ("write_relocation_table", R.RELOCATION_TABLE_SQL),
    ("write_population_table", R.POPULATION_TABLE_SQL),
    ("filter_nodes", R.FILTER_NODES_SQL),
    ("explode_tags", R.EXPLODE_TAGS_SQL),
    ("pivot_tags", R.PIVOT_TAGS_SQL),
    ("filter_features", R.FILTER_FEATURES_SQL),
    ("hex_index_points", R.HEX_INDEX_POINTS_SQL),
    ("flooded_places", R.FLOODED_PLACES_SQL),
    ("hex_neighbourhood", R.HEX_NEIGHBOURHOOD_SQL),
    ("hex_pair_distance", R.HEX_PAIR_DISTANCE_SQL),
    ("ring_join_cities", R.RING_JOIN_CITIES_SQL),
    ("fallback_cross_join", R.FALLBACK_CROSS_JOIN_SQL),
    ("reachable_candidates", R.REACHABLE_CANDIDATES_SQL),
    ("iterative_nearest_city", R.ITERATIVE_NEAREST_CITY_SQL),
    ("min_elevation_window", R.MIN_ELEVATION_WINDOW_SQL),
    ("bucket_elevation_cells", R.BUCKET_ELEVATION_CELLS_SQL),
    ("bucketed_cell_join", R.BUCKETED_CELL_JOIN_SQL),
    ("stream_cell_elevation", R.STREAM_CELL_ELEVATION_SQL),
    ("stream_flooded_places", R.STREAM_FLOODED_PLACES_SQL),
    ("ingest_osm_snapshot", R.INGEST_OSM_SNAPSHOT_SQL),
    ("ingest_elevation_samples", R.INGEST_ELEVATION_SAMPLES_SQL),
    ("ingest_osm_changes", R.INGEST_OSM_CHANGES_SQL),
    ("apply_osm_changes", R.APPLY_OSM_CHANGES_SQL),
    ("evacuation_plan_after_changes", R.EVACUATION_PLAN_AFTER_CHANGES_SQL),
    ("stream_osm_changes", R.STREAM_OSM_CHANGES_SQL),
    ("change_feed_audit", R.CHANGE_FEED_AUDIT_SQL),
    ("rise_exposure_curve", R.RISE_EXPOSURE_CURVE_SQL),
    ("flood_exposure_by_region", R.FLOOD_EXPOSURE_BY_REGION_SQL),
    ("place_tag_audit", R.PLACE_TAG_AUDIT_SQL),
    ("elevation_tile_audit", R.ELEVATION_TILE_AUDIT_SQL),
    ("unlocated_places", R.UNLOCATED_PLACES_SQL),
    ("validate_rise_scenarios", R.VALIDATE_RISE_SCENARIOS_SQL),
    ("rise_sweep", R.RISE_SWEEP_SQL),
    ("evacuation_distance_profile", R.EVACUATION_DISTANCE_PROFILE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_duckdb_sql(spark, scale, name, sql):
    folder = study_dir(scale)
    df = getattr(Q, name)(spark, folder)
    assert_same_rows(df, duck(folder), sql)
