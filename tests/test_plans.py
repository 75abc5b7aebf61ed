"""The physical plans the jobs are meant to have."""

from tideline.plans import queries as Q

from conftest import study_dir


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_node_filter_reaches_the_scan(spark):
    text = plan(Q.filter_nodes(spark, study_dir("sf0.01")))
    assert "EqualTo(type,node)" in text


def test_grid_is_a_partial_hash_aggregate_without_python(spark):
    text = plan(Q.elevation_grid(spark, study_dir("sf0.01")))
    assert "partial_min" in text and "HashAggregate" in text
    assert "ReadSchema: struct<lat:double,lon:double,elevation:int>" in text
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert node not in text


def test_grid_key_is_computed_once_per_sample(spark):
    text = plan(Q.join_place_elevation(spark, study_dir("sf0.01")))
    scan_filter = [line for line in text.splitlines() if "Filter" in line and "lat#" in line]
    assert all("shiftleft" not in line for line in scan_filter)


def test_bucketed_join_does_not_shuffle(spark):
    df = Q.bucketed_cell_join(spark, study_dir("sf0.001"), buckets=16)
    df.count()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in text or "BroadcastHashJoin" in text
    assert "Exchange hashpartitioning" not in text


def test_evacuation_has_no_python_evaluation(spark):
    for job in (Q.nearest_city, Q.destination_population, Q.flood_classification):
        text = plan(job(spark, study_dir("sf0.001")))
        assert "EvalPython" not in text and "PythonUDF" not in text
