"""A hand-checkable study: every point on the equator, samples exactly at the points.

On the equator a fine cell's column is round(lon * 16464 / 360) doubled, so every distance
below can be worked out by hand. The names and numbers are made up for the test.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tideline.plans.evacuation import Evacuation

OSM = "id bigint, type string, lat double, lon double, tags map<string,string>, version bigint, ts timestamp"
SAMPLES = "tile string, lat double, lon double, elevation int"
TS = dt.datetime(2020, 1, 1)


def tags(name=None, place=None, population=None, harbour=None):
    out = {"name": name, "place": place, "population": population, "harbour": harbour}
    return {k: v for k, v in out.items() if v is not None}


NODES = [
    (1, "node", 0.0, tags("Dryton", "city", "1000"), [50]),
    (2, "node", 3.0, tags("Highburg", "city", "2000"), [11]),
    (3, "node", 0.3, tags("Lowtown", "town", "400"), [10, 40]),
    (4, "node", -0.3, tags("Marsh", "village", "100"), [-2]),
    (5, "node", 0.6, tags(harbour="yes"), []),
    (6, "node", 3.3, tags("Evenby", "village", "80"), [5]),
    (7, "node", 3.6, tags(harbour="yes"), []),
    (8, "node", 40.0, tags("Faraway", "town", "200"), [0]),
    (9, "node", -0.6, tags("Tiny", "hamlet", "40"), [1]),
    (10, "node", 2.4, tags("Marsh", "village", "60"), [3]),
    (11, "node", -0.9, tags("Vague", "town", "about 50"), [2]),
    (12, "node", -6.0, tags("Portcity", "city", "5000", "yes"), [90]),
    (13, "way", 0.2, tags("Outline", "city", "900"), [70]),
    (14, "node", 1.5, tags("Nodata", "town", "70"), []),
    (15, "node", 0.9, tags("Hill", "town", "300"), [30]),
]


@pytest.fixture(scope="module")
def study(spark):
    osm = spark.createDataFrame([(i, t, 0.0, lon, tg, 1, TS) for i, t, lon, tg, _ in NODES], OSM)
    samples = spark.createDataFrame(
        [("N000E000", 0.0, lon, e) for _, _, lon, _, elevs in NODES for e in elevs], SAMPLES
    )
    return osm, samples


def moves_of(job):
    return sorted(
        (r.place, r.destination, r.num_evacuees) for r in job.moves.collect()
    )


def test_default_rules(study):
    job = Evacuation(*study, rise=10)
    assert moves_of(job) == [
        ("Evenby", "Highburg", 60.0),
        ("Evenby", "Waterworld", 20.0),
        ("Faraway", "Highburg", 200.0),
        ("Lowtown", "Dryton", 300.0),
        ("Lowtown", "Waterworld", 100.0),
        ("Marsh", "Dryton", 100.0),
        ("Marsh", "Highburg", 60.0),
        ("Tiny", "Dryton", 40.0),
        ("Vague", "Dryton", None),
    ]
    assert job.total.first()["total"] == 880.0
    pop = {r.destination: (r.old_population, r.new_population) for r in job.population.collect()}
    assert pop == {"Dryton": (1000.0, 1440.0), "Highburg": (2000.0, 2320.0), "Waterworld": (0.0, 120.0)}
    assert job.unassigned.count() == 0


def test_as_coded_rules(study):
    job = Evacuation(*study, rise=10, literal=True)
    assert moves_of(job) == [
        ("Evenby", "Highburg", 60.0),
        ("Evenby", "Waterworld", 20.0),
        ("Faraway", "Highburg", 150.0),
        ("Faraway", "Waterworld", 50.0),
        ("Lowtown", "Dryton", 300.0),
        ("Lowtown", "Waterworld", 100.0),
        ("Marsh", "Dryton", 100.0),
        ("Vague", "Dryton", None),
    ]
    assert job.total.first()["total"] == 780.0
    pop = {r.destination: (r.old_population, r.new_population) for r in job.population.collect()}
    assert pop == {"Dryton": (1000.0, 1400.0), "Highburg": (2000.0, 2210.0), "Waterworld": (0.0, 170.0)}


def test_run_writes_sorted_relocation_and_population(study, tmp_path):
    job = Evacuation(*study, rise=10)
    out = job.run(str(tmp_path / "run"))
    spark = study[0].sparkSession
    rows = [(r.place, r.destination) for r in spark.read.orc(out.relocation).collect()]
    assert rows == sorted(rows)
    assert spark.read.orc(out.population).count() == 3
    assert out.total == 880.0
    again = Evacuation(*study, rise=10).run(str(tmp_path / "run"))
    assert spark.read.orc(again.relocation).count() == 9


def test_nothing_floods(study):
    job = Evacuation(*study, rise=0)
    rows = moves_of(job)
    assert rows == [("Faraway", "Highburg", 200.0), ("Marsh", "Dryton", 100.0)]
    dry = Evacuation(study[0].where(~F.col("id").isin(4, 8)), study[1], rise=0)
    assert dry.moves.count() == 0
    assert dry.total.first()["total"] is None


def test_no_safe_city_leaves_everyone_unassigned(study):
    job = Evacuation(*study, rise=8848)
    assert job.moves.count() == 0
    assert job.unassigned.count() == job.flooded.count() > 0


@pytest.mark.parametrize("rise", [-1, 8849, "abc", " 5", 2.5, True])
def test_invalid_rise_is_rejected(study, rise):
    with pytest.raises(ValueError):
        Evacuation(*study, rise=rise)


def test_bounds_are_accepted(study):
    Evacuation(*study, rise=0)
    Evacuation(*study, rise=8848)
