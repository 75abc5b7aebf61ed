"""Estimators and sketches, checked on held-out data and against exact ranks."""

import duckdb
from pyspark.sql import functions as F

from tideline.operators import estimation
from tideline.plans import queries as Q
from tideline.plans.evacuation import Evacuation
from tideline.sources.tables import Catalog

from conftest import duck, study_dir


def test_imputed_population_beats_a_global_median(spark):
    folder = study_dir("sf0.1")
    places = Evacuation(Catalog(spark, folder).osm(), Catalog(spark, folder).elevation(), 0).places
    known = places.withColumn("truth", Q.parse_population_col(F.col("population"))).where(
        F.col("truth").isNotNull() & (F.col("truth") >= 0)
    )
    held = known.withColumn("fold", F.abs(F.hash("place_id")) % 5)
    # one fold's population tags are hidden behind a junk value made up for the test
    masked = held.withColumn(
        "population", F.when(F.col("fold") == 0, F.lit("unknown")).otherwise(F.col("population"))
    )
    pred = estimation.impute_population(masked).join(held.select("place_id", "truth", "fold"), "place_id")
    test = pred.where(F.col("fold") == 0)
    assert test.where(F.col("source") == "tag").count() == 0
    overall = held.where(F.col("fold") != 0).approxQuantile("truth", [0.5], 0.001)[0]
    err = test.select(F.avg(F.abs(F.col("predicted") - F.col("truth")))).first()[0]
    base = test.select(F.avg(F.abs(F.lit(overall) - F.col("truth")))).first()[0]
    assert err < base


def test_estimated_elevation_beats_a_global_mean(spark):
    folder = study_dir("sf0.01")
    job = Evacuation(Catalog(spark, folder).osm(), Catalog(spark, folder).elevation(), 0)
    located = job.located.where(F.col("elevation") != -9999)
    est = estimation.estimate_elevation(located.select("place_id", "cell"), job.grid, k=6)
    both = est.join(located.select("place_id", "elevation"), "place_id")
    assert both.count() > 0.8 * located.count()
    mean = located.agg(F.avg("elevation")).first()[0]
    err = both.select(F.avg(F.abs(F.col("estimated_elevation") - F.col("elevation")))).first()[0]
    base = both.select(F.avg(F.abs(F.lit(mean) - F.col("elevation")))).first()[0]
    assert err < base


def test_quantiles_lie_within_one_percent_of_exact_rank(spark):
    folder = study_dir("sf0.01")
    from tideline.plans import duckdb_sql as R

    got = {r.coarse_cell: r for r in Q.approx_elevation_quantiles(spark, folder).collect()}
    con = duck(folder)
    rows = con.sql(
        f"""SELECT {R.cell_sql('lat', 'lon', 1)} AS coarse_cell, list_sort(list(elevation)) AS e
        FROM elevation_samples
        WHERE {R.valid_sql('lat', 'lon')} AND elevation IS NOT NULL AND elevation <> -9999
        GROUP BY 1"""
    ).fetchall()
    assert len(rows) == len(got)
    for cell, values in rows:
        r = got[cell]
        n = len(values)
        assert r.samples == n and r.p05 <= r.p50 <= r.p95
        for q, v in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            lo, hi = values.index(v), n - 1 - values[::-1].index(v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
