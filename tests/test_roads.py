"""Road routes of a study against Dijkstra's method from every flooded place."""

import heapq
from collections import defaultdict

import pytest

from tideline.operators import roads
from tideline.plans import duckdb_sql as R
from tideline.plans import planning as P

from conftest import duck, study_dir


def plain_routes(con, rise):
    node = dict(
        (i, (c, e is not None and e <= rise))
        for i, c, e in con.sql(
            R.with_base(f"SELECT id, c.cell, elevation FROM (SELECT id, {R.cell_sql('lat', 'lon', 7)} AS cell FROM cur) c "
                        "LEFT JOIN grid ON grid.cell = c.cell WHERE c.cell IS NOT NULL", rise)
        ).fetchall()
    )
    ways = con.sql("""SELECT arg_max(nds, version), arg_max(map_contains(tags, 'highway'), version)
      FROM osm_entities WHERE type = 'way' GROUP BY id""").fetchall()
    cells = {c for c, _ in node.values()}
    split = {c: (c & (1 << 28) - 1, ((c >> 28) & (1 << 28) - 1) - (1 << 27)) for c in cells}

    def steps(a, b):
        (c, r), (d, s) = split[node[a][0]], split[node[b][0]]
        across, up = min(abs(c - d), 32928 - abs(c - d)), abs(r - s)
        return up + max(0, (across - up) // 2)

    near = defaultdict(dict)
    for nds, road in ways:
        for a, b in zip(nds, nds[1:]) if road else ():
            if a in node and b in node and a != b:
                near[a][b] = near[b][a] = steps(a, b)
    safe = dict(con.sql(R.with_base("SELECT dest_id, destination FROM safe", rise)).fetchall())
    out = {}
    for (place,) in con.sql(R.with_base("SELECT place_id FROM flooded", rise)).fetchall():
        heap, seen, best = [(0, place)], set(), None
        while heap:
            far, at = heapq.heappop(heap)
            if at in seen or (best and far > best[0]):
                continue
            seen.add(at)
            if at in safe:
                best = min(best or (far, at), (far, at))
            for other, length in near[at].items():
                if not node[other][1]:
                    heapq.heappush(heap, (far + length, other))
        out[place] = (best[1], safe[best[1]], best[0]) if best else (None, None, None)
    return out


@pytest.mark.parametrize("scale,rise,tile", [("sf0.01", 5, 2), ("odd", 30, 16)])
def test_routes_equal_those_of_a_plain_search(spark, monkeypatch, scale, rise, tile):
    monkeypatch.setattr(roads, "TILE", tile)
    rows = P.road_evacuation(spark, study_dir(scale), rise).collect()
    got = {r.place_id: (r.dest_id, r.destination, r.road_steps) for r in rows}
    assert got == plain_routes(duck(study_dir(scale)), rise) and len(got) == len(rows)
    assert any(dest for dest, _, _ in got.values())
