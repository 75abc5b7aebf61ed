"""Evacuations in stages and under capacities, against one-by-one simulations."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tideline.operators import capacity
from tideline.plans import planning as P
from tideline.plans import queries as Q
from tideline.operators.capacity import share_out

from conftest import duck, study_dir
from tideline.plans import duckdb_sql as R


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_staged_evacuation_follows_people(spark, scale):
    folder = study_dir(scale)
    got = P.staged_evacuation(spark, folder).collect()
    con = duck(folder)
    people = Counter({i: max(0, n or 0) for i, n in con.sql(f"SELECT place_id, evacuees FROM ({R.PARSE_POPULATION_SQL})").fetchall()})
    total = sum(people.values())
    rises = con.sql(f"SELECT DISTINCT rise_m FROM ({R.VALIDATE_RISE_SCENARIOS_SQL}) WHERE valid ORDER BY 1").fetchall()
    expected = {}
    for (rise,) in rises:
        routes = con.sql(R.with_base("SELECT place_id, dest_id, by_harbour FROM refuge", rise)).fetchall()
        for place, city, by_harbour in routes:
            leaving = people.pop(place, 0)
            for dest, share in ((city, 0.75), (-1, 0.25)) if by_harbour else ((city, 1),):
                if leaving:
                    expected[rise, place, dest] = leaving * share
                    people[dest] += leaving * share
        assert sum(people.values()) == pytest.approx(total)
    assert {(r.rise, r.place_id, r.dest_id): pytest.approx(r.num_evacuees) for r in got} == expected
    assert len(got) == len(expected)

    first = {(r.place_id, r.place, r.dest_id, r.destination, r.num_evacuees) for r in got if r.rise == rises[0][0]}
    plan = Q.evacuation_plan(spark, folder, rises[0][0]).where("num_evacuees > 0")
    assert first == {(r.place_id, r.place, r.dest_id, r.destination, r.num_evacuees) for r in plan.collect()}


def served_one_by_one(steps, people, room):
    """Serve pairs (steps, place, city) in order."""
    people, room, out = dict(people), dict(room), {}
    for _, place, city in sorted(steps):
        n = min(people[place], room[city])
        if n > 0:
            out[place, city] = n
            people[place] -= n
            room[city] -= n
    return out | {(p, None): n for p, n in people.items() if n > 0}


def test_capacity_limited_evacuation_serves_the_nearest_first(spark):
    folder = study_dir("sf0.01")
    got = {(r.place_id, r.dest_id): r.num_evacuees for r in P.capacity_limited_evacuation(spark, folder).collect()}
    con = duck(folder)
    pairs = con.sql(R.with_base("SELECT d, place_id, dest_id FROM pairs")).fetchall()
    at_sea = dict(con.sql(R.with_base("SELECT place_id, by_harbour FROM refuge")).fetchall())
    people = dict(con.sql(R.with_base("SELECT place_id, num_evacuees FROM flooded WHERE num_evacuees > 0")).fetchall())
    room = con.sql(R.with_base(f"SELECT dest_id, {R.safe_population_sql('safe_population')} FROM safe")).fetchall()
    seeking = {p: n * (0.75 if at_sea.get(p) else 1) for p, n in people.items()}
    pairs = [x for x in pairs if x[1] in people]
    expected = served_one_by_one(pairs, seeking, {c: max(0, (n or 0) * 0.25 // 1) for c, n in room})
    assert got == expected | {(p, -1): n * 0.25 for p, n in people.items() if at_sea.get(p)}


def test_full_cities_send_people_on(spark):
    at = lambda x: (7 << 56) + ((1 << 27) << 28) + 2 * x
    places = [(1, 10.0, at(100)), (2, 10.0, at(104)), (3, 5.0, at(90)), (4, 0.0, at(91)), (5, 7.0, at(130))]
    cities = [(11, 12.0, at(101)), (12, 6.0, at(106)), (13, 0.0, at(104)), (14, 3.0, at(140))]
    got = share_out(
        spark.createDataFrame(places, "place_id long, people double, cell long"),
        spark.createDataFrame(cities, "dest_id long, room double, cell long"),
    )
    steps = [(abs(a - b) // 2, p, c) for p, _, a in places for c, _, b in cities]
    expected = served_one_by_one(steps, {i: n for i, n, _ in places}, {i: n for i, n, _ in cities})
    assert {(r.place_id, r.dest_id): r.people for r in got.collect()} == expected


def test_full_cities_are_not_paired_with_places_farther_off(spark, monkeypatch):
    made = []

    def counted(*args):
        made.append(pairs_within(*args))
        return made[-1]

    pairs_within = capacity.pairs_within
    monkeypatch.setattr(capacity, "pairs_within", counted)
    at = lambda x: (7 << 56) + ((1 << 27) << 28) + 2 * x
    got = share_out(
        spark.createDataFrame([(i, 5.0, at(3 * i)) for i in range(30)], "place_id long, people double, cell long"),
        spark.createDataFrame([(100 + i, 5.0, at(3 * i + 1)) for i in range(30)], "dest_id long, room double, cell long"),
    )
    assert {(r.place_id, r.dest_id, r.people) for r in got.collect()} == {(i, 100 + i, 5.0) for i in range(30)}
    assert sum(pairs.count() for pairs in made) == 30


def test_stranded_places_lie_on_land_without_a_safe_city(spark):
    folder = study_dir("sf0.01")
    rows = P.stranded_places(spark, folder).collect()
    dry = {r.place_id: r.cell for r in Q.flood_classification(spark, folder).where(F.col("status") != "flooded").collect()}
    safe = {r.cell for r in Q.safe_cities(spark, folder).collect()}
    assert rows and all(r.place_id in dry and dry[r.place_id] not in safe and r.island <= dry[r.place_id] for r in rows)
    higher = {r.place_id for r in P.stranded_places(spark, folder, 60).collect()}
    still_dry = {r.place_id for r in Q.flood_classification(spark, folder, 60).where(F.col("status") != "flooded").collect()}
    assert {r.place_id for r in rows} & still_dry <= higher


@pytest.mark.parametrize("scale,reach", [("sf0.01", 10), ("odd", 40)])
def test_refuge_sites_equal_choosing_one_by_one(spark, scale, reach):
    con = duck(study_dir(scale))
    pairs = con.sql(R.with_base(
        f"SELECT l.place_id, l.name, f.place_id, f.num_evacuees FROM located l, flooded f WHERE l.elevation > {R.RISE}"
        f" AND f.num_evacuees > 0 AND {R.steps_sql('l.cell', 'f.cell', 7)} <= {reach}"
    )).fetchall()
    serves, names = {}, {}
    for site, name, place, people in pairs:
        serves.setdefault(site, {})[place] = people
        names[site] = name
    expected = []
    while serves:
        site = min(serves, key=lambda s: (-sum(serves[s].values()), s))
        taken = serves.pop(site)
        expected.append((len(expected) + 1, site, names[site], sum(taken.values())))
        serves = {s: left for s, p in serves.items() if (left := {k: v for k, v in p.items() if k not in taken})}
    got = P.refuge_sites(spark, study_dir(scale), reach=reach).collect()
    assert sorted(map(tuple, got)) == expected and expected
