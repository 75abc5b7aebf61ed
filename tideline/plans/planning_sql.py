"""Brute-force SQL statements of what the planning jobs compute, for checking them with DuckDB.

Like those in ``tideline.plans.duckdb_sql``: one SELECT over the input tables for each job, with its default
parameters.
"""

from __future__ import annotations

import math

from tideline.functions.hexgrid import FIELD_BITS, ROW_BIAS, columns_round_equator
from tideline.plans.duckdb_sql import (
    PLACE_LIST,
    RISE,
    VALIDATE_RISE_SCENARIOS_SQL,
    cell_sql,
    col_sql,
    population_sql,
    row_sql,
    valid_sql,
    with_base,
)

_AROUND = 2 * columns_round_equator(7)

FLOOD_MAP_TILES_SQL = with_base(
    f"""SELECT zoom, CAST(floor({col_sql('cell')} * pow(2, zoom) / {_AROUND}) AS INTEGER) AS x,
  CAST(floor((0.5 - {row_sql('cell')} * {math.sqrt(3) / _AROUND!r}) * pow(2, zoom)) AS INTEGER) AS y,
  count(*) AS cells, count(*) FILTER (elevation <= {RISE}) AS flooded_cells
FROM grid, (SELECT unnest(range(13)) AS zoom) WHERE elevation IS NOT NULL GROUP BY ALL"""
)

_STEPS = " UNION ALL ".join(
    f"SELECT {dc} AS dc, {dr} AS dr" for dc, dr in ((2, 0), (-2, 0), (1, 1), (1, -1), (-1, 1), (-1, -1))
)
_NEXT = (
    f"((cell & ~{(1 << 56) - 1}) + (({row_sql('cell')} + dr + {ROW_BIAS}) << {FIELD_BITS})"
    f" + (({col_sql('cell')} + dc + {_AROUND}) % {_AROUND}))"
)
#: Water spreads step by step over cells that are low or sea.
SEA_CONNECTED_FLOODING_SQL = (
    "WITH RECURSIVE "
    + with_base(
        f"""sea AS (SELECT DISTINCT {cell_sql('lat', 'lon', 7)} AS cell FROM sea_mask
  WHERE surface = 'sea' AND {valid_sql('lat', 'lon')}),
low AS (SELECT cell, elevation FROM grid WHERE elevation <= {RISE}),
open AS (SELECT cell FROM sea UNION SELECT cell FROM low),
edges AS (SELECT o.cell, p.cell AS other FROM (SELECT cell, {_NEXT} AS other FROM open, ({_STEPS})) o
  JOIN open p ON p.cell = o.other),
reached AS (SELECT cell FROM sea UNION SELECT other FROM reached JOIN edges USING (cell))
SELECT cell, elevation FROM low WHERE cell IN (SELECT cell FROM reached)"""
    ).removeprefix("WITH ")
)

_CURRENT = """current AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY type, id ORDER BY version DESC) AS rn FROM osm_entities)
  WHERE rn = 1)"""

FLOODED_WAYS_SQL = with_base(
    f"""{_CURRENT},
ways AS (SELECT id AS way_id, tags['highway'] AS highway, tags['building'] AS building,
    list_distinct(list_filter(nds, lambda n: n IS NOT NULL)) AS nds
  FROM current WHERE type = 'way' AND (map_contains(tags, 'highway') OR map_contains(tags, 'building'))),
heights AS (SELECT id, elevation FROM cur
  JOIN grid ON grid.cell = {cell_sql('lat', 'lon', 7)} WHERE elevation IS NOT NULL)
SELECT way_id, any_value(highway) AS highway, any_value(building) AS building, count(*) AS nodes,
  count(elevation) AS located_nodes, count(*) FILTER (elevation <= {RISE}) AS flooded_nodes
FROM (SELECT *, unnest(nds) AS id FROM ways) LEFT JOIN heights USING (id)
GROUP BY way_id HAVING count(*) FILTER (elevation <= {RISE}) > 0"""
)

EXTRACT_MAP_REGION_SQL = f"""WITH {_CURRENT},
inside AS (SELECT id FROM current WHERE type = 'node'
  AND CAST(lat AS DOUBLE) BETWEEN 50.7 AND 53.6 AND CAST(lon AS DOUBLE) BETWEEN 3.3 AND 7.3),
named AS (SELECT id AS way_id, unnest(nds) AS id FROM current WHERE type = 'way'),
touching AS (SELECT DISTINCT way_id FROM named JOIN inside USING (id))
SELECT * FROM current WHERE
  type = 'way' AND id IN (FROM touching)
  OR type = 'node' AND (id IN (FROM inside) OR id IN (SELECT id FROM named JOIN touching USING (way_id) WHERE id IS NOT NULL))"""

SCENARIO_MAP_AS_OF_SQL = with_base(
    f"""asked AS (SELECT scenario_id, rise_m, requested_at FROM ({VALIDATE_RISE_SCENARIOS_SQL})
  JOIN rise_scenarios USING (scenario_id) WHERE valid),
states AS (
  SELECT id, version, ts, 0 AS source, 0 AS change_id, false AS deleted, tags, lat, lon
  FROM osm_entities WHERE type = 'node'
  UNION ALL
  SELECT id, version, ts, 1, change_id, coalesce(action = 'delete', false), tags, lat, lon
  FROM osm_changes WHERE type = 'node'),
map AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY scenario_id, id ORDER BY version DESC, source DESC, change_id DESC) AS rn
    FROM asked JOIN states ON ts <= requested_at)
  WHERE rn = 1 AND NOT deleted AND tags['place'] IN {PLACE_LIST} AND map_contains(tags, 'population')
    AND NOT map_contains(tags, 'harbour')),
hit AS (
  SELECT scenario_id, {population_sql("tags['population']")} AS people
  FROM map JOIN grid ON grid.cell = {cell_sql('CAST(lat AS DOUBLE)', 'CAST(lon AS DOUBLE)', 7)}
  WHERE elevation <= rise_m)
SELECT scenario_id, any_value(rise_m) AS rise_m, count(hit.scenario_id) AS flooded_places,
  CAST(sum(people) AS BIGINT) AS flooded_population
FROM asked LEFT JOIN hit USING (scenario_id) GROUP BY scenario_id"""
)

_EDITS = ", ".join(["uid", "ts", "type", "id", "version", "tags"])
EDIT_SESSIONS_SQL = f"""WITH edits AS (
  SELECT {_EDITS} FROM osm_entities WHERE uid IS NOT NULL
  UNION ALL SELECT {_EDITS} FROM osm_changes WHERE uid IS NOT NULL),
begins AS (
  SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY uid ORDER BY ts) > INTERVAL 60 MINUTE, true) AS new FROM edits),
numbered AS (
  SELECT *, count(*) FILTER (new) OVER (PARTITION BY uid ORDER BY ts ROWS UNBOUNDED PRECEDING) AS session FROM begins)
SELECT uid, min(ts) AS first_edit, max(ts) AS last_edit, count(DISTINCT (type, id, version)) AS edits,
  count(DISTINCT id) FILTER (type = 'node' AND map_contains(tags, 'place')) AS places
FROM numbered GROUP BY uid, session"""
