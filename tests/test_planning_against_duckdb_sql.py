import pytest

from tideline.plans import planning as P
from tideline.plans import planning_sql as R

from conftest import assert_same_rows, duck, study_dir

CASES = [
    ("flood_map_tiles", R.FLOOD_MAP_TILES_SQL),
    ("sea_connected_flooding", R.SEA_CONNECTED_FLOODING_SQL),
    ("flooded_ways", R.FLOODED_WAYS_SQL),
    ("extract_map_region", R.EXTRACT_MAP_REGION_SQL),
    ("scenario_map_as_of", R.SCENARIO_MAP_AS_OF_SQL),
    ("edit_sessions", R.EDIT_SESSIONS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_duckdb_sql(spark, scale, name, sql):
    folder = study_dir(scale)
    assert_same_rows(getattr(P, name)(spark, folder), duck(folder), sql)
