"""Nearest-refuge search on the hexagonal grid.

``nearest_search`` finds, for every query cell, the eligible target with the fewest fine
grid steps, ties to the lowest target id, without pairing every query with every target:

* Both sides are first reduced to distinct cells. Targets in one cell (and coarse cell)
  are interchangeable for distance, so only the lowest id per cell stays; queries in one
  cell share an answer. A hot cell therefore costs one row, not a third of the table.
* The search expands in levels. At a level with block size ``s`` every query looks only
  at the 3x3 blocks of side ``s`` around its own block (in axial coordinates ``u, v``),
  an equi-join on the block key. Every cell within ``s`` steps lies in those blocks, so a
  best distance of at most ``s`` is exact and final; other queries go on to the next,
  wider level. Pairs are made twice, first for the distance, then for the targets at that
  distance, so that a task keeps a number per query and never sorts or stores the pairs. Most queries finish at the first level, and each level's survivors are
  checkpointed, so lineage stays short.
* The antimeridian is handled by adding each target twice more, shifted by one turn of
  the globe; the smallest distance over the copies is the wrapped distance.

Eligibility restricts which targets count for a query: a coarse ring (``reach``: coarse
steps between the query's and the target's coarse cells), an optional step limit and an
optional extra condition, such as a city being dry at the query's rise.

The pair-listing operators below (ring joins, the fallback cross join, candidate lists)
return what their names say; the evacuation itself uses only ``nearest_search``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.functions.hexgrid import (
    COARSE_RES,
    FINE_RES,
    axial_u,
    axial_v,
    check_ring,
    columns_round_equator,
    explode_disk,
    hex_steps,
)
from tideline.sources.storage import stash

# Coarse reach meaning "any target anywhere".
UNLIMITED = 1 << 20
# Block sides of the search levels in fine steps; the last covers the whole globe.
LEVELS = (64, 512, 4096, 1 << 16)
# The pairs of one coarse cell are listed by so many tasks.
PARTS = 16


def target_cells(targets: DataFrame, id_col: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Targets reduced to one row per ``(cell, coarse_cell, *extra)``.

    Columns: ``t_cell, t_coarse, *extra, tid`` (lowest id of the cell), ``n`` (targets).
    """
    return (
        targets.where(F.col("cell").isNotNull())
        .groupBy(F.col("cell").alias("t_cell"), F.col("coarse_cell").alias("t_coarse"), *extra)
        .agg(F.min(id_col).alias("tid"), F.count(F.lit(1)).alias("n"))
    )


def _blocks(u: Column, v: Column, s: int) -> tuple[Column, Column]:
    return F.floor(u / F.lit(s)), F.floor(v / F.lit(s))


def nearest_search(
    queries: DataFrame,
    targets: DataFrame,
    keys: list[str],
    *,
    eligible: Column | None = None,
    max_steps: int | None = None,
    count_ties: bool = False,
) -> DataFrame:
    """Nearest eligible target for each distinct query.

    ``queries`` has the ``keys`` (non-null, unique together), ``cell``, ``coarse_cell``
    and ``reach`` (coarse steps allowed, ``UNLIMITED`` for any). ``targets`` comes from
    ``target_cells``. ``eligible`` may refer to query columns and ``t_`` target columns.

    Returns ``keys, tid, steps`` and, with ``count_ties``, ``ties``: how many targets lie
    at that smallest distance. Queries with no eligible target give no row.
    """
    n = columns_round_equator(FINE_RES)
    extra_q = [c for c in queries.columns if c not in {"cell", "coarse_cell", "reach", *keys}]
    q_cols = [*keys, *extra_q, "coarse_cell", "reach", "u", "v"]
    pending = queries.select(
        *keys,
        *extra_q,
        "coarse_cell",
        "reach",
        axial_u(F.col("cell")).alias("u"),
        axial_v(F.col("cell")).alias("v"),
    )
    shift = F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1))).alias("_turn")
    ghosts = stash(
        targets.select("*", shift).select(
            *targets.columns,
            (axial_u(F.col("t_cell")) + F.col("_turn") * n).alias("t_u"),
            (axial_v(F.col("t_cell")) + F.col("_turn") * n).alias("t_v"),
        ),
        "targets",
    )
    cols = [*keys, "tid", "steps"] + (["ties"] if count_ties else [])
    if ghosts.isEmpty():
        empty = queries.select(*keys).where(F.lit(False))
        return empty.select(
            *keys,
            F.lit(None).cast("bigint").alias("tid"),
            F.lit(None).cast("int").alias("steps"),
            *([F.lit(None).cast("bigint").alias("ties")] if count_ties else []),
        )
    du = F.col("t_u") - F.col("u")
    dv = F.col("t_v") - F.col("v")
    steps = F.greatest(F.abs(du), F.abs(dv), F.abs(du - dv)).cast("int")
    coarse_ok = (F.col("reach") >= UNLIMITED) | (
        hex_steps(F.col("coarse_cell"), F.col("t_coarse"), COARSE_RES) <= F.col("reach")
    )

    def meetings(rows: DataFrame, s: int) -> DataFrame:
        """``rows`` with every eligible target in the 3x3 blocks of side ``s`` round them."""
        qb, qv = _blocks(F.col("u"), F.col("v"), s)
        around = F.array(
            *[
                F.struct((qb + i).alias("bu"), (qv + j).alias("bv"))
                for i in (-1, 0, 1)
                for j in (-1, 0, 1)
            ]
        )
        tb, tv = _blocks(F.col("t_u"), F.col("t_v"), s)
        t = ghosts.select("*", tb.alias("bu"), tv.alias("bv"))
        pairs = rows.select("*", F.inline(around)).join(t, ["bu", "bv"]).where(coarse_ok)
        if eligible is not None:
            pairs = pairs.where(eligible)
        return pairs if max_steps is None else pairs.where(steps <= max_steps)

    found = []
    for s in LEVELS:
        last = s == LEVELS[-1] or (max_steps is not None and s >= max_steps)
        # The distance alone first: a number is kept per query, whatever the number of pairs.
        best = meetings(pending, s).groupBy(*keys).agg(F.min(steps).alias("steps"))
        outcome = stash(pending.join(best, keys, "left"), "search-level")
        resolved = F.col("steps").isNotNull() if last else F.col("steps") <= s
        # Then the targets at that distance, of which there are few. One may be met on both sides of the antimeridian.
        nearest = meetings(outcome.where(resolved).withColumnRenamed("steps", "_best"), s).where(steps == F.col("_best"))
        nearest = nearest.select(*keys, F.col("_best").alias("steps"), "tid", "n").distinct()
        found.append(nearest.groupBy(*keys, "steps").agg(F.min("tid").alias("tid"), F.sum("n").alias("ties")))
        pending = outcome.where(~F.coalesce(resolved, F.lit(False))).select(*q_cols)
        if last or pending.isEmpty():
            break
    return stash(reduce(DataFrame.unionByName, found).select(*cols), "nearest")


def pairs_within(places: DataFrame, cities: DataFrame, nearer: int, farthest: int) -> DataFrame:
    """All pairs of a place and a city more than ``nearer`` and at most ``farthest`` steps apart.

    Both have a ``cell``, and no other column in common. Cities are looked up in the 3x3 blocks of side
    ``farthest`` round a place, and stand on both sides of the antimeridian. Returns the other columns and ``steps``.
    """
    n, side = columns_round_equator(FINE_RES), max(farthest, 1)
    turn = F.explode(F.array(*[F.lit(i * n) for i in (-1, 0, 1)])).alias("_turn")
    bu, bv = _blocks(axial_u(F.col("cell")), axial_v(F.col("cell")), side)
    around = [F.struct((bu + i).alias("_bu"), (bv + j).alias("_bv")) for i in (-1, 0, 1) for j in (-1, 0, 1)]
    targets = cities.select("*", turn)
    tu, tv = _blocks(axial_u(F.col("cell")) + F.col("_turn"), axial_v(F.col("cell")) + F.col("_turn"), side)
    targets = targets.select("*", tu.alias("_bu"), tv.alias("_bv")).withColumnRenamed("cell", "_target").drop("_turn")
    pairs = places.select("*", F.inline(F.array(*around))).join(targets, ["_bu", "_bv"])
    pairs = pairs.withColumn("steps", hex_steps(F.col("cell"), F.col("_target"), FINE_RES))
    near = pairs.where((F.col("steps") > nearer) & (F.col("steps") <= farthest))
    # In wide bands a city may be met on both sides of the antimeridian.
    return near.drop("cell", "_target", "_bu", "_bv").distinct()


def ring_reach(
    queries: DataFrame,
    target_coarse: DataFrame,
    k: int,
    keys: tuple[str, ...] = (),
    eligible: Column | None = None,
) -> DataFrame:
    """Distinct ``(*keys, coarse_cell)`` of the queries with a target within ``k`` coarse steps.

    Both sides are at most one row per coarse cell (a few thousand on the globe), so the
    ring explode and the equi-join stay small whatever the size of the data.
    """
    check_ring(k, COARSE_RES)
    ring = explode_disk(
        queries.select(*keys, "coarse_cell").where(F.col("coarse_cell").isNotNull()).distinct(),
        "coarse_cell",
        k,
        COARSE_RES,
    )
    hits = ring.join(target_coarse, ring["ring_cell"] == target_coarse["t_coarse"])
    if eligible is not None:
        hits = hits.where(eligible)
    return hits.groupBy(*keys, "coarse_cell").agg(F.min("steps").alias("ring_steps"))


def salted(places: DataFrame, targets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both sides with a ``part`` to join on besides their key, which spreads one key's pairs over tasks.

    Each place has one part, each target (there are far fewer) all of them.
    """
    every = F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part")
    part = F.pmod(F.xxhash64("place_id"), F.lit(PARTS)).cast("int")
    return places.withColumn("part", part), targets.select("*", every)


def ring_pairs(flooded: DataFrame, targets: DataFrame, id_col: str, k: int = 1) -> DataFrame:
    """Every ``(place_id, target)`` whose target coarse cell lies in the place's ring.

    Places with no such target keep one row with a NULL target. Those are known from the coarse cells
    alone, so the list of pairs isn't moved again to find them.
    """
    ring = explode_disk(
        flooded.select("place_id", "cell", "coarse_cell"), "coarse_cell", k, COARSE_RES
    ).drop("steps", "coarse_cell")
    tgt = targets.select(
        F.col(id_col), F.col("cell").alias("t_cell"), F.col("coarse_cell").alias("ring_cell")
    )
    ring, tgt = salted(ring, tgt)
    pairs = ring.join(tgt, ["ring_cell", "part"]).select("place_id", "cell", id_col, "t_cell")
    occupied = targets.select(F.col("coarse_cell").alias("t_coarse")).where("t_coarse is not null").distinct()
    reached = ring_reach(flooded, occupied, k).select("coarse_cell")
    alone = flooded.join(reached, "coarse_cell", "left_anti").select("place_id", "cell")
    return pairs.unionByName(alone, allowMissingColumns=True)


def fallback_pairs(unmatched: DataFrame, safe: DataFrame) -> DataFrame:
    """Every unmatched place with every safe city: the definition of the fallback.

    Its size is the product of both sides by construction; the evacuation never builds
    it and uses ``nearest_search`` with unlimited reach instead.
    """
    return unmatched.select("place_id", "cell").crossJoin(
        safe.select("dest_id", F.col("cell").alias("t_cell"))
    )
