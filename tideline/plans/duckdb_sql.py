"""Brute-force SQL statements of what the jobs compute, for checking them with DuckDB.

Each constant is one SELECT over the input tables registered as views under their own
names (``osm_entities``, ``elevation_samples``, ``osm_changes``, ``rise_scenarios``), with
the default parameters of the matching job in ``tideline.plans.queries``. They pair every
flooded place with every safe city and harbour, which is fine for checking on small
inputs and is exactly what the Spark jobs avoid at scale. The lattice arithmetic repeats
the column expressions of ``tideline.functions.hexgrid`` term for term, so both engines
round alike.
"""

from __future__ import annotations

import math

from tideline.functions.hexgrid import (
    FIELD_BITS,
    FIELD_MASK,
    MAX_LAT,
    RES_SHIFT,
    ROW_BIAS,
    columns_round_equator,
)
from tideline.functions.parsing import (
    _DIGITS_FROM,
    _DIGITS_TO,
    INTEGER_PART_PATTERN,
    NUMBER_PATTERN,
)

RISE = 30
K = 1


def valid_sql(lat: str, lon: str) -> str:
    return (
        f"({lat} IS NOT NULL AND {lon} IS NOT NULL AND NOT isnan({lat}) AND NOT isnan({lon})"
        f" AND {lat} BETWEEN -90 AND 90 AND {lon} BETWEEN -180 AND 180)"
    )


def cell_sql(lat: str, lon: str, res: int) -> str:
    """Cell id of a point, as ``hexgrid.hex_cell``."""
    n = columns_round_equator(res)
    latc = f"least(greatest({lat}, {-MAX_LAT!r}), {MAX_LAT!r})"
    x = f"(({lon} + 180.0) / 360.0 * {float(n)!r})"
    t = (
        f"(ln(tan({math.pi / 4!r} + radians({latc}) / 2.0)) / {2 * math.pi!r}"
        f" * {n / math.sqrt(3.0)!r})"
    )
    ia, ja = f"floor({x} + 0.5)", f"floor({t} + 0.5)"
    ib, jb = f"floor({x})", f"floor({t})"
    ea = f"(({x} - {ia}) * ({x} - {ia}) + 3.0 * ({t} - {ja}) * ({t} - {ja}))"
    eb = (
        f"(({x} - {ib} - 0.5) * ({x} - {ib} - 0.5)"
        f" + 3.0 * ({t} - {jb} - 0.5) * ({t} - {jb} - 0.5))"
    )
    c = f"CAST(CASE WHEN {ea} <= {eb} THEN 2 * {ia} ELSE 2 * {ib} + 1 END AS BIGINT)"
    r = f"CAST(CASE WHEN {ea} <= {eb} THEN 2 * {ja} ELSE 2 * {jb} + 1 END AS BIGINT)"
    cw = f"((({c}) % {2 * n} + {2 * n}) % {2 * n})"
    packed = f"(CAST({res} AS BIGINT) << {RES_SHIFT}) + (({r}) + {ROW_BIAS}) * {1 << FIELD_BITS} + {cw}"
    return f"(CASE WHEN {valid_sql(lat, lon)} THEN {packed} END)"


def col_sql(cell: str) -> str:
    return f"({cell} & {FIELD_MASK})"


def row_sql(cell: str) -> str:
    return f"((({cell} >> {FIELD_BITS}) & {FIELD_MASK}) - {ROW_BIAS})"


def steps_sql(a: str, b: str, res: int) -> str:
    """Grid steps between two cells, as ``hexgrid.hex_steps``."""
    n2 = 2 * columns_round_equator(res)
    dc0 = f"abs({col_sql(a)} - {col_sql(b)})"
    dc = f"least({dc0}, {n2} - {dc0})"
    dr = f"abs({row_sql(a)} - {row_sql(b)})"
    return f"CAST({dr} + greatest(0, ({dc} - {dr}) // 2) AS INTEGER)"


def trimmed_sql(text: str) -> str:
    return f"regexp_replace({text}, '^\\s+|\\s+$', '', 'g')"


def population_sql(text: str) -> str:
    s = trimmed_sql(text)
    return (
        f"(CASE WHEN regexp_matches({s}, '{NUMBER_PATTERN}') THEN"
        f" TRY_CAST(regexp_extract({s}, '{INTEGER_PART_PATTERN}', 0) AS INTEGER) END)"
    )


def safe_population_sql(text: str) -> str:
    s = trimmed_sql(text)
    return f"(CASE WHEN regexp_matches({s}, '{NUMBER_PATTERN}') THEN TRY_CAST({s} AS DOUBLE) END)"


PLACE_LIST = "('city', 'town', 'village', 'hamlet')"


def base_sql(rise: int = RISE, k: int = K, snapshot: str = "osm_entities") -> str:
    """CTEs shared by the evacuation statements: places, harbours, grid, classes, pairs."""
    return f"""
nodes AS (
  SELECT id, version, CAST(lat AS DOUBLE) AS lat, CAST(lon AS DOUBLE) AS lon, tags
  FROM {snapshot} WHERE type = 'node'),
newest AS (SELECT id, max(version) AS v FROM nodes GROUP BY id),
cur AS (
  SELECT n.id, any_value(n.lat) AS lat, any_value(n.lon) AS lon, any_value(n.tags) AS tags
  FROM nodes n JOIN newest w ON n.id = w.id AND n.version = w.v GROUP BY n.id),
places AS (
  SELECT id AS place_id, tags['name'] AS name, tags['place'] AS category,
         tags['population'] AS population, lat, lon,
         {cell_sql('lat', 'lon', 7)} AS cell, {cell_sql('lat', 'lon', 1)} AS coarse
  FROM cur
  WHERE tags['place'] IN {PLACE_LIST} AND map_contains(tags, 'population')
    AND NOT map_contains(tags, 'harbour')),
harbours AS (
  SELECT id AS harbour_id, {cell_sql('lat', 'lon', 7)} AS cell, {cell_sql('lat', 'lon', 1)} AS coarse
  FROM cur WHERE tags['harbour'] = 'yes'),
grid AS (
  SELECT {cell_sql('lat', 'lon', 7)} AS cell, min(elevation) AS elevation
  FROM elevation_samples WHERE {valid_sql('lat', 'lon')} GROUP BY 1),
located AS (
  SELECT p.*, g.elevation FROM places p JOIN grid g ON p.cell = g.cell
  WHERE g.elevation IS NOT NULL),
flooded AS (
  SELECT place_id, name AS place, {population_sql('population')} AS num_evacuees, cell, coarse
  FROM located WHERE elevation <= {rise}),
safe AS (
  SELECT place_id AS dest_id, name AS destination, population AS safe_population, cell, coarse
  FROM located WHERE elevation > {rise} AND category = 'city'),
pairs AS (
  SELECT f.place_id, s.dest_id, {steps_sql('f.cell', 's.cell', 7)} AS d,
         {steps_sql('f.coarse', 's.coarse', 1)} <= {k} AS in_ring
  FROM flooded f CROSS JOIN safe s),
matched AS (SELECT place_id, bool_or(in_ring) AS m FROM pairs GROUP BY 1),
cand AS (
  SELECT p.place_id, p.dest_id, p.d FROM pairs p JOIN matched m USING (place_id)
  WHERE p.in_ring OR NOT m.m),
nearest AS (
  SELECT place_id, dest_id, d AS city_distance FROM (
    SELECT *, row_number() OVER (PARTITION BY place_id ORDER BY d, dest_id) AS rn FROM cand)
  WHERE rn = 1),
hpairs AS (
  SELECT f.place_id, h.harbour_id, {steps_sql('f.cell', 'h.cell', 7)} AS hd
  FROM flooded f JOIN harbours h ON {steps_sql('f.coarse', 'h.coarse', 1)} <= {k}),
hnear AS (SELECT place_id, min(hd) AS harbour_distance FROM hpairs GROUP BY 1),
refuge AS (
  SELECT n.place_id, n.dest_id, s.destination, n.city_distance, h.harbour_distance,
         coalesce(h.harbour_distance <= n.city_distance, false) AS by_harbour
  FROM nearest n JOIN safe s USING (dest_id) LEFT JOIN hnear h USING (place_id)),
moves AS (
  SELECT r.place_id, f.place, r.dest_id, r.destination,
         CAST(f.num_evacuees AS DOUBLE) * CASE WHEN r.by_harbour THEN 0.75 ELSE 1.0 END AS num_evacuees
  FROM refuge r JOIN flooded f USING (place_id)
  UNION ALL
  SELECT r.place_id, f.place, -1, 'Waterworld', CAST(f.num_evacuees AS DOUBLE) * 0.25
  FROM refuge r JOIN flooded f USING (place_id) WHERE r.by_harbour),
citypop AS (
  SELECT place_id AS dest_id, {safe_population_sql('population')} AS old_population
  FROM places WHERE category = 'city'),
totals AS (
  SELECT m.dest_id, any_value(m.destination) AS destination,
         sum(m.num_evacuees) AS evacuees_received,
         CASE WHEN m.dest_id = -1 THEN 0.0 ELSE any_value(c.old_population) END AS old_population
  FROM moves m LEFT JOIN citypop c USING (dest_id) GROUP BY m.dest_id)
"""


def with_base(select: str, rise: int = RISE, k: int = K) -> str:
    """The shared CTEs followed by ``select``, which may open with more CTEs."""
    if select.lstrip().upper().startswith("SELECT"):
        return f"WITH {base_sql(rise, k)}\n{select}"
    return f"WITH {base_sql(rise, k)},\n{select}"


SETTLEMENT_FEATURES_SQL = with_base(
    "SELECT place_id, name, category, population, lat, lon, cell FROM places"
)
HARBOUR_FEATURES_SQL = with_base(
    "SELECT harbour_id, lat, lon, cell, coarse AS coarse_cell FROM harbours "
    "JOIN (SELECT id AS harbour_id, lat, lon FROM cur) USING (harbour_id)"
)
PARSE_POPULATION_SQL = with_base(
    f"SELECT place_id, population, {population_sql('population')} AS evacuees FROM places"
)
PARSE_SAFE_POPULATION_SQL = with_base(
    f"SELECT place_id AS dest_id, population, {safe_population_sql('population')} AS old_population "
    "FROM places WHERE category = 'city'"
)
ELEVATION_GRID_SQL = with_base("SELECT cell, elevation FROM grid")
JOIN_PLACE_ELEVATION_SQL = with_base("SELECT place_id, cell, elevation FROM located")
FLOOD_CLASSIFICATION_SQL = with_base(
    f"""SELECT place_id, name AS place, category, cell, elevation,
  CASE WHEN elevation <= {RISE} THEN 'flooded' WHEN category = 'city' THEN 'safe_city' ELSE 'dry' END AS status,
  {population_sql('population')} AS num_evacuees
FROM located"""
)
SAFE_CITIES_SQL = with_base(
    "SELECT dest_id, destination, safe_population, cell, coarse AS coarse_cell FROM safe"
)
RING_MATCH_SPLIT_SQL = with_base(
    "SELECT f.place_id, coalesce(m.m, false) AS matched FROM flooded f LEFT JOIN matched m USING (place_id)"
)
CITY_CANDIDATES_SQL = with_base("SELECT place_id, dest_id, d AS city_distance FROM cand")
MIN_CITY_DISTANCE_SQL = with_base("SELECT place_id, min(d) AS city_distance FROM cand GROUP BY 1")
NEAREST_CITY_SQL = with_base(
    "SELECT n.place_id, n.dest_id, s.destination, n.city_distance FROM nearest n JOIN safe s USING (dest_id)"
)
TIED_NEAREST_CITIES_SQL = with_base(
    """SELECT c.place_id, c.d AS city_distance, count(*) AS tied_cities, min(c.dest_id) AS chosen_dest_id
FROM cand c JOIN nearest n ON c.place_id = n.place_id AND c.d = n.city_distance
GROUP BY c.place_id, c.d HAVING count(*) >= 2"""
)
RING_JOIN_HARBOURS_SQL = with_base(
    """SELECT place_id, harbour_id, hd AS harbour_distance FROM hpairs
UNION ALL
SELECT place_id, NULL, NULL FROM flooded WHERE place_id NOT IN (SELECT place_id FROM hpairs)"""
)
NEAREST_HARBOUR_SQL = with_base(
    "SELECT f.place_id, h.harbour_distance FROM flooded f LEFT JOIN hnear h USING (place_id)"
)
JOIN_CITY_HARBOUR_SQL = with_base(
    "SELECT place_id, dest_id, destination, city_distance, harbour_distance FROM refuge"
)
ROUTE_BY_DISTANCE_SQL = with_base(
    "SELECT place_id, CASE WHEN by_harbour THEN 'harbour' ELSE 'city' END AS route FROM refuge"
)
SPLIT_EVACUEES_SQL = with_base(
    "SELECT * FROM moves WHERE place_id IN (SELECT place_id FROM refuge WHERE by_harbour)"
)
EVACUATION_MOVES_SQL = with_base(
    "SELECT place_id, place, dest_id, destination, num_evacuees FROM moves"
)
DESTINATION_TOTALS_SQL = with_base(
    "SELECT dest_id, destination, evacuees_received, old_population FROM totals"
)
DESTINATION_POPULATION_SQL = with_base(
    "SELECT dest_id, destination, old_population, old_population + evacuees_received AS new_population FROM totals"
)
TOTAL_EVACUEES_SQL = with_base("SELECT CAST(sum(num_evacuees) AS DOUBLE) AS total FROM moves")
UNASSIGNED_PLACES_SQL = with_base(
    "SELECT place_id, place, num_evacuees FROM flooded WHERE place_id NOT IN (SELECT place_id FROM nearest)"
)
RELOCATION_TABLE_SQL = with_base("SELECT place, num_evacuees, destination FROM moves")
POPULATION_TABLE_SQL = with_base(
    "SELECT destination, old_population, old_population + evacuees_received AS new_population FROM totals"
)


# -- map features ----------------------------------------------------------------------

RAW_NODES = (
    "SELECT id, CAST(lat AS DOUBLE) AS lat, CAST(lon AS DOUBLE) AS lon, tags "
    "FROM osm_entities WHERE type = 'node'"
)
WANTED = "('name', 'place', 'population', 'harbour')"
ANY_WANTED = (
    "(map_contains(tags, 'name') OR map_contains(tags, 'place') "
    "OR map_contains(tags, 'population') OR map_contains(tags, 'harbour'))"
)

FILTER_NODES_SQL = RAW_NODES
EXPLODE_TAGS_SQL = f"""SELECT id, lat, lon, e.key AS key, e.value AS value FROM (
  SELECT id, lat, lon, unnest(map_entries(tags)) AS e FROM ({RAW_NODES}))
WHERE e.key IN {WANTED}"""
PIVOT_TAGS_SQL = with_base(
    f"""SELECT id, lat, lon, tags['name'] AS name, tags['place'] AS place,
  tags['population'] AS population, tags['harbour'] AS harbour
FROM cur WHERE {ANY_WANTED}"""
)
FILTER_FEATURES_SQL = with_base(
    f"""SELECT * FROM (
  SELECT id, lat, lon, tags['name'] AS name, tags['place'] AS place,
    tags['population'] AS population, tags['harbour'] AS harbour
  FROM cur WHERE {ANY_WANTED})
WHERE (place IN {PLACE_LIST} AND population IS NOT NULL) OR harbour = 'yes'"""
)

# -- lattice -----------------------------------------------------------------------------

HEX_INDEX_POINTS_SQL = (
    f"SELECT tile, lat, lon, elevation, {cell_sql('lat', 'lon', 7)} AS cell FROM elevation_samples"
)


def _disk_sql(cell: str, k: int, res: int) -> list[tuple[str, int]]:
    """Cell expressions of a disk, in the order of ``hexgrid.disk_offsets``."""
    from tideline.functions.hexgrid import disk_offsets

    n2 = 2 * columns_round_equator(res)
    out = []
    for dc, dr, steps in disk_offsets(k):
        c = f"((({col_sql(cell)} + ({dc})) % {n2} + {n2}) % {n2})"
        r = f"({row_sql(cell)} + ({dr}))"
        out.append(
            (f"((CAST({res} AS BIGINT) << {RES_SHIFT}) + ({r} + {ROW_BIAS}) * {1 << FIELD_BITS} + {c})", steps)
        )
    return out


def _disk_list(cell: str, k: int, res: int) -> str:
    return "[" + ", ".join(e for e, _ in _disk_sql(cell, k, res)) + "]"


def _disk_rows(cell: str, k: int, res: int) -> str:
    cells = ", ".join(e for e, _ in _disk_sql(cell, k, res))
    steps = ", ".join(str(s) for _, s in _disk_sql(cell, k, res))
    return f"unnest([{cells}]) AS ring_cell, unnest([{steps}]) AS steps"


FLOODED_PLACES_SQL = with_base(
    f"SELECT place_id, place, num_evacuees, cell, {_disk_list('coarse', K, 1)} AS coarse_cells FROM flooded"
)
HEX_NEIGHBOURHOOD_SQL = with_base(
    f"""SELECT place_id, ring_cell AS coarse_cell, CAST(steps AS INTEGER) AS steps FROM (
  SELECT place_id, {_disk_rows('coarse', K, 1)} FROM places WHERE cell IS NOT NULL)"""
)
HEX_PAIR_DISTANCE_SQL = with_base(
    f"""SELECT p.place_id, h.harbour_id, {steps_sql('p.cell', 'h.cell', 7)} AS steps
FROM places p JOIN harbours h ON p.coarse = h.coarse"""
)

# -- candidate pairs ----------------------------------------------------------------------

RING_JOIN_CITIES_SQL = with_base(
    """SELECT place_id, dest_id FROM pairs WHERE in_ring
UNION ALL
SELECT place_id, NULL FROM matched WHERE NOT m"""
)
FALLBACK_CROSS_JOIN_SQL = with_base(
    "SELECT p.place_id, p.dest_id FROM pairs p JOIN matched m USING (place_id) WHERE NOT m.m"
)
REACHABLE_CANDIDATES_SQL = CITY_CANDIDATES_SQL
ITERATIVE_NEAREST_CITY_SQL = with_base(
    f"""SELECT place_id, dest_id, city_distance, k FROM (
  SELECT q.place_id, q.dest_id, q.d AS city_distance, q.k,
    row_number() OVER (PARTITION BY q.place_id ORDER BY q.d, q.dest_id) AS rn
  FROM (
    SELECT f.place_id, s.dest_id, {steps_sql('f.cell', 's.cell', 7)} AS d,
      {steps_sql('f.coarse', 's.coarse', 1)} AS cd,
      greatest(1, min({steps_sql('f.coarse', 's.coarse', 1)}) OVER (PARTITION BY f.place_id)) AS k
    FROM flooded f CROSS JOIN safe s) q
  WHERE q.cd <= q.k AND q.k <= 23)
WHERE rn = 1"""
)

# -- bucketed and streamed forms --------------------------------------------------------

MIN_ELEVATION_WINDOW_SQL = ELEVATION_GRID_SQL
BUCKET_ELEVATION_CELLS_SQL = ELEVATION_GRID_SQL
BUCKETED_CELL_JOIN_SQL = JOIN_PLACE_ELEVATION_SQL
STREAM_CELL_ELEVATION_SQL = ELEVATION_GRID_SQL
STREAM_FLOODED_PLACES_SQL = with_base(
    "SELECT place_id, name AS place, " + population_sql("population")
    + f" AS num_evacuees, elevation FROM located WHERE elevation <= {RISE}"
)

# -- the snapshot and its change feed ------------------------------------------------------

INGEST_OSM_SNAPSHOT_SQL = f"""WITH newest AS (SELECT type, id, max(version) AS v FROM osm_entities GROUP BY 1, 2),
cur AS (
  SELECT o.type, o.id, o.version, any_value(CAST(o.lat AS DOUBLE)) AS lat,
    any_value(CAST(o.lon AS DOUBLE)) AS lon, any_value(o.tags) AS tags, any_value(o.ts) AS ts
  FROM osm_entities o JOIN newest n ON o.type = n.type AND o.id = n.id AND o.version = n.v
  GROUP BY 1, 2, 3)
SELECT type, id, version,
  CASE WHEN type = 'node' AND {valid_sql('lat', 'lon')} THEN lat END AS lat,
  CASE WHEN type = 'node' AND {valid_sql('lat', 'lon')} THEN lon END AS lon,
  tags, ts
FROM cur"""
INGEST_ELEVATION_SAMPLES_SQL = (
    f"SELECT tile, lat, lon, elevation FROM elevation_samples WHERE {valid_sql('lat', 'lon')}"
)
_DISTINCT_CHANGES = """SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY change_id ORDER BY seq) AS rn FROM osm_changes)
WHERE rn = 1"""
INGEST_OSM_CHANGES_SQL = f"""SELECT change_id, seq, action, type, id, version,
  CAST(lat AS DOUBLE) AS lat, CAST(lon AS DOUBLE) AS lon, tags, ts, arrived,
  coalesce(
    action IN ('create', 'modify', 'delete')
    AND NOT (action = 'create' AND version <> 1)
    AND NOT (action IN ('create', 'modify') AND type = 'node' AND NOT (
      lat IS NOT NULL AND lon IS NOT NULL AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180))
    AND NOT (action = 'delete' AND tags IS NOT NULL AND cardinality(tags) > 0),
    false) AS valid
FROM ({_DISTINCT_CHANGES})"""
_MERGED = f"""SELECT type, id, version, lat, lon, tags, ts FROM (
  SELECT *, row_number() OVER (
    PARTITION BY type, id ORDER BY version DESC, src DESC, coalesce(change_id, -1) DESC) AS rn
  FROM (
    SELECT type, id, version, CAST(lat AS DOUBLE) AS lat, CAST(lon AS DOUBLE) AS lon, tags, ts,
      false AS deleted, 0 AS src, CAST(NULL AS BIGINT) AS change_id FROM osm_entities
    UNION ALL
    SELECT type, id, version, CAST(lat AS DOUBLE), CAST(lon AS DOUBLE), tags, ts,
      action = 'delete', 1, change_id FROM ({_DISTINCT_CHANGES})))
WHERE rn = 1 AND NOT deleted"""
APPLY_OSM_CHANGES_SQL = _MERGED
EVACUATION_PLAN_AFTER_CHANGES_SQL = (
    f"WITH merged AS ({_MERGED}),\n{base_sql(RISE, K, snapshot='merged')}\n"
    "SELECT place_id, place, dest_id, destination, num_evacuees FROM moves"
)
STREAM_OSM_CHANGES_SQL = f"""SELECT type, id, version, action, CAST(lat AS DOUBLE) AS lat,
  CAST(lon AS DOUBLE) AS lon, tags, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY type, id ORDER BY version DESC, change_id DESC) AS rn
  FROM ({_DISTINCT_CHANGES}))
WHERE rn = 1"""
CHANGE_FEED_AUDIT_SQL = f"""WITH per_id AS (
  SELECT change_id, count(*) AS copies, any_value(CAST(timezone('UTC', ts) AS DATE)) AS day,
    any_value(action) AS action, any_value(arrived > ts + INTERVAL 1 HOUR) AS late
  FROM osm_changes GROUP BY change_id)
SELECT day, sum(copies) AS rows, sum(copies) - count(*) AS replays,
  count(*) FILTER (WHERE action = 'create') AS creates,
  count(*) FILTER (WHERE action = 'modify') AS modifies,
  count(*) FILTER (WHERE action = 'delete') AS deletes,
  count(*) FILTER (WHERE late) AS late
FROM per_id GROUP BY day"""

# -- scenarios, exposure and audits ---------------------------------------------------------

RISE_EXPOSURE_CURVE_SQL = with_base(
    f"""SELECT CAST(r.rise AS INTEGER) AS rise, count(l.place_id) AS flooded_places,
  coalesce(sum({population_sql('l.population')}), 0) AS flooded_population
FROM (SELECT unnest(range(0, 101)) AS rise) r LEFT JOIN located l ON l.elevation <= r.rise
GROUP BY r.rise"""
)
FLOOD_EXPOSURE_BY_REGION_SQL = with_base(
    f"""SELECT coarse AS coarse_cell,
  count(*) FILTER (WHERE elevation <= {RISE}) AS flooded_places,
  coalesce(sum({population_sql('population')}) FILTER (WHERE elevation <= {RISE}), 0) AS flooded_population,
  count(*) FILTER (WHERE elevation > {RISE} AND category = 'city') AS safe_cities
FROM located GROUP BY coarse"""
)
PLACE_TAG_AUDIT_SQL = with_base(
    f"""SELECT tags['place'] AS place_value, count(*) AS nodes,
  count(*) FILTER (WHERE map_contains(tags, 'population')) AS with_population,
  count(*) FILTER (WHERE {population_sql("tags['population']")} IS NOT NULL) AS parsed,
  coalesce(tags['place'] IN {PLACE_LIST}, false) AS used
FROM cur WHERE map_contains(tags, 'place') GROUP BY tags['place']"""
)
ELEVATION_TILE_AUDIT_SQL = f"""SELECT tile, count(*) AS samples,
  count(*) FILTER (WHERE elevation IS NULL) AS null_elevation,
  count(*) FILTER (WHERE elevation = -9999) AS voids,
  count(*) FILTER (WHERE NOT coalesce({valid_sql('lat', 'lon')}, false)) AS bad_position,
  count(*) - count(DISTINCT (lat, lon, elevation)) AS repeated,
  min(elevation) FILTER (WHERE elevation <> -9999) AS min_elevation,
  max(elevation) FILTER (WHERE elevation <> -9999) AS max_elevation
FROM elevation_samples GROUP BY tile"""
UNLOCATED_PLACES_SQL = with_base(
    """SELECT place_id, name AS place, category,
  CASE WHEN cell IS NULL THEN 'no_position' ELSE 'no_elevation' END AS reason
FROM places WHERE place_id NOT IN (SELECT place_id FROM located)"""
)

_RISE_CHECK = f"""SELECT scenario_id, rise AS rise_text,
  CASE WHEN ok THEN v END AS rise_m, coalesce(ok, false) AS valid FROM (
  SELECT scenario_id, rise, v,
    regexp_matches(rise, '^[+-]?\\p{{Nd}}+$') AND v BETWEEN 0 AND 8848 AS ok
  FROM (SELECT *, TRY_CAST(translate(rise, '{_DIGITS_FROM}', '{_DIGITS_TO}') AS INTEGER) AS v
        FROM rise_scenarios))"""
VALIDATE_RISE_SCENARIOS_SQL = _RISE_CHECK

RISE_SWEEP_SQL = with_base(
    f"""sc AS ({_RISE_CHECK}),
rises AS (SELECT DISTINCT rise_m FROM sc WHERE valid),
fl AS (
  SELECT r.rise_m, l.place_id, {population_sql('l.population')} AS num_evacuees, l.cell, l.coarse
  FROM located l JOIN rises r ON l.elevation <= r.rise_m),
sf AS (
  SELECT r.rise_m, l.place_id AS dest_id, l.cell, l.coarse
  FROM located l JOIN rises r ON l.elevation > r.rise_m WHERE l.category = 'city'),
pr AS (
  SELECT f.rise_m, f.place_id, s.dest_id, {steps_sql('f.cell', 's.cell', 7)} AS d,
    {steps_sql('f.coarse', 's.coarse', 1)} <= {K} AS in_ring
  FROM fl f JOIN sf s ON f.rise_m = s.rise_m),
mt AS (SELECT rise_m, place_id, bool_or(in_ring) AS m FROM pr GROUP BY 1, 2),
cd AS (SELECT p.* FROM pr p JOIN mt USING (rise_m, place_id) WHERE p.in_ring OR NOT mt.m),
nr AS (
  SELECT rise_m, place_id, dest_id, d FROM (
    SELECT *, row_number() OVER (PARTITION BY rise_m, place_id ORDER BY d, dest_id) AS rn FROM cd)
  WHERE rn = 1),
hp AS (
  SELECT l.place_id, min({steps_sql('l.cell', 'h.cell', 7)}) AS hd
  FROM located l JOIN harbours h ON {steps_sql('l.coarse', 'h.coarse', 1)} <= {K} GROUP BY 1),
mv AS (
  SELECT n.rise_m, n.dest_id,
    CAST(f.num_evacuees AS DOUBLE) * CASE WHEN coalesce(h.hd <= n.d, false) THEN 0.75 ELSE 1.0 END AS n
  FROM nr n JOIN fl f USING (rise_m, place_id) LEFT JOIN hp h USING (place_id)
  UNION ALL
  SELECT n.rise_m, -1, CAST(f.num_evacuees AS DOUBLE) * 0.25
  FROM nr n JOIN fl f USING (rise_m, place_id) JOIN hp h USING (place_id) WHERE h.hd <= n.d),
pf AS (SELECT rise_m, count(*) AS flooded_places, sum(num_evacuees) AS flooded_population FROM fl GROUP BY 1),
pm AS (
  SELECT rise_m, sum(n) AS moved, sum(n) FILTER (WHERE dest_id = -1) AS to_waterworld,
    count(DISTINCT dest_id) AS destinations
  FROM mv GROUP BY 1)
SELECT sc.scenario_id, sc.rise_m, coalesce(pf.flooded_places, 0) AS flooded_places,
  pf.flooded_population, pm.moved, pm.to_waterworld, coalesce(pm.destinations, 0) AS destinations
FROM sc LEFT JOIN pf USING (rise_m) LEFT JOIN pm USING (rise_m) WHERE sc.valid"""
)

EVACUATION_DISTANCE_PROFILE_SQL = with_base(
    """SELECT r.dest_id, any_value(r.destination) AS destination, count(*) AS places,
  sum(CAST(f.num_evacuees AS DOUBLE) * CASE WHEN r.by_harbour THEN 0.75 ELSE 1.0 END) AS evacuees,
  min(r.city_distance) AS min_steps, avg(r.city_distance) AS mean_steps,
  max(r.city_distance) AS max_steps
FROM refuge r JOIN flooded f USING (place_id) GROUP BY r.dest_id"""
)
