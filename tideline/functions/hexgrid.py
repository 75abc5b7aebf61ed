"""Hexagonal lattice on the Mercator plane, written as Spark column expressions.

Every point is assigned the nearest centre of a regular hexagonal lattice laid on the
Mercator projection. A resolution ``res`` has ``n = round(48 * 7 ** ((res - 1) / 2))``
hexagons round the equator: 48 at resolution 1 (about 835 km across) and 16464 at
resolution 7 (about 2.4 km). Cells are addressed in doubled coordinates ``(c, r)`` with
``c + r`` even; ``c`` wraps round the antimeridian modulo ``2n``. The id packs both:
``res * 2**56 + (r + 2**27) * 2**28 + c``.

The nearest centre is found from two rectangular cosets of the lattice (Conway and Sloane,
"Fast quantizing and decoding algorithms for lattice quantizers and codes", 1982), so the
whole computation stays inside Spark's generated code: no Python runs per row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_LAT = 85.0
ROW_BIAS = 1 << 27
FIELD_BITS = 28
FIELD_MASK = (1 << FIELD_BITS) - 1
RES_SHIFT = 56
FINE_RES = 7
COARSE_RES = 1


def columns_round_equator(res: int) -> int:
    """Number of hexagons along the equator at a resolution (48 at 1, 16464 at 7)."""
    if not 0 <= res <= 15:
        raise ValueError(f"resolution must lie in 0..15, got {res}")
    return int(math.floor(48 * 7 ** ((res - 1) / 2) + 0.5))


def valid_position(lat: Column, lon: Column) -> Column:
    """True when both coordinates are present, not NaN and inside the degree ranges."""
    return (
        lat.isNotNull()
        & lon.isNotNull()
        & ~F.isnan(lat)
        & ~F.isnan(lon)
        & lat.between(-90.0, 90.0)
        & lon.between(-180.0, 180.0)
    )


def pack_cell(c: Column, r: Column, res: int) -> Column:
    """Pack doubled coordinates into a bigint cell id."""
    return (
        F.lit(res << RES_SHIFT).cast("bigint")
        + F.shiftleft((r + F.lit(ROW_BIAS)).cast("bigint"), FIELD_BITS)
        + c.cast("bigint")
    )


def cell_col(cell: Column) -> Column:
    """Doubled column ``c`` of a cell id."""
    return cell.bitwiseAND(F.lit(FIELD_MASK))


def cell_row(cell: Column) -> Column:
    """Doubled row ``r`` of a cell id."""
    return F.shiftright(cell, FIELD_BITS).bitwiseAND(F.lit(FIELD_MASK)) - F.lit(ROW_BIAS)


def hex_cell(lat: Column, lon: Column, res: int = FINE_RES) -> Column:
    """Cell id of ``(lat, lon)``; NULL for a missing, NaN or out-of-range coordinate.

    Latitudes beyond +-85 degrees are clamped before projecting. An unusable position
    is turned into NULL inputs rather than guarded by an outer ``CASE``, so the repeated
    projection terms stay outside conditional branches and Spark's common-subexpression
    elimination computes each of them once per row. (The clamp alone would turn a NULL
    latitude into -85, but the column term is NULL then, so the id is NULL.)
    """
    n = columns_round_equator(res)
    ok = valid_position(lat, lon)
    lat_ok = F.when(ok, lat)
    lon_ok = F.when(ok, lon)
    lat_c = F.least(F.greatest(lat_ok, F.lit(-MAX_LAT)), F.lit(MAX_LAT))
    x = (lon_ok + F.lit(180.0)) / F.lit(360.0) * F.lit(float(n))
    t = (
        F.log(F.tan(F.lit(math.pi / 4) + F.radians(lat_c) / F.lit(2.0)))
        / F.lit(2 * math.pi)
        * F.lit(n / math.sqrt(3.0))
    )
    ia = F.floor(x + F.lit(0.5))
    ja = F.floor(t + F.lit(0.5))
    ib = F.floor(x)
    jb = F.floor(t)
    err_a = (x - ia) * (x - ia) + F.lit(3.0) * (t - ja) * (t - ja)
    err_b = (x - ib - F.lit(0.5)) * (x - ib - F.lit(0.5)) + F.lit(3.0) * (
        t - jb - F.lit(0.5)
    ) * (t - jb - F.lit(0.5))
    use_a = err_a <= err_b
    c = F.when(use_a, ia * 2).otherwise(ib * 2 + 1)
    r = F.when(use_a, ja * 2).otherwise(jb * 2 + 1)
    return pack_cell(F.pmod(c, F.lit(2 * n)), r, res)


def hex_steps(cell_a: Column, cell_b: Column, res: int = FINE_RES) -> Column:
    """Grid steps between two cells of one resolution, wrapping round the antimeridian.

    ``dc = min(|dc|, 2n - |dc|)``, ``dr = |dr|``, ``steps = dr + max(0, (dc - dr) / 2)``.
    NULL when either cell is NULL.
    """
    n2 = 2 * columns_round_equator(res)
    dc0 = F.abs(cell_col(cell_a) - cell_col(cell_b))
    dc = F.when(dc0 <= F.lit(n2) - dc0, dc0).otherwise(F.lit(n2) - dc0)
    dr = F.abs(cell_row(cell_a) - cell_row(cell_b))
    extra = F.when(dc > dr, F.shiftright(dc - dr, 1)).otherwise(F.lit(0).cast("bigint"))
    return (dr + extra).cast("int")


def disk_offsets(k: int) -> list[tuple[int, int, int]]:
    """Offsets ``(dc, dr, steps)`` of every cell within ``k`` steps, own cell first."""
    if k < 0:
        raise ValueError(f"k must be non-negative, got {k}")
    out = []
    for dr in range(-k, k + 1):
        for dc in range(-2 * k, 2 * k + 1):
            if (dc + dr) % 2:
                continue
            adc, adr = abs(dc), abs(dr)
            steps = adr + max(0, (adc - adr) // 2)
            if steps <= k:
                out.append((dc, dr, steps))
    out.sort(key=lambda o: (o[2], o[1], o[0]))
    return out


def check_ring(k: int, res: int = COARSE_RES) -> None:
    """A ring must not wrap onto itself: ``2k < n``."""
    n = columns_round_equator(res)
    if not 0 <= k or not 2 * k < n:
        raise ValueError(f"k must satisfy 0 <= k and 2k < {n} at resolution {res}, got {k}")


def neighbour_cell(cell: Column, dc: Column, dr: Column, res: int) -> Column:
    """The cell at offset ``(dc, dr)`` from ``cell``, wrapping the column."""
    n2 = 2 * columns_round_equator(res)
    return pack_cell(
        F.pmod(cell_col(cell) + dc, F.lit(n2)), cell_row(cell) + dr, res
    )


def disk_array(cell: Column, k: int, res: int = COARSE_RES) -> Column:
    """Array of the ``1 + 3k(k+1)`` cell ids within ``k`` steps of ``cell``."""
    check_ring(k, res)
    offsets = F.array(
        *[F.struct(F.lit(dc).alias("dc"), F.lit(dr).alias("dr")) for dc, dr, _ in disk_offsets(k)]
    )
    return F.when(
        cell.isNotNull(),
        F.transform(offsets, lambda o: neighbour_cell(cell, o["dc"], o["dr"], res)),
    )


def disk_rows(cell: Column, k: int, res: int = COARSE_RES) -> Column:
    """Generator column: one struct ``(cell, steps)`` per cell within ``k`` steps.

    Use with ``F.inline`` so each input row becomes ``1 + 3k(k+1)`` rows.
    """
    check_ring(k, res)
    offsets = F.array(
        *[
            F.struct(F.lit(dc).alias("dc"), F.lit(dr).alias("dr"), F.lit(s).alias("steps"))
            for dc, dr, s in disk_offsets(k)
        ]
    )
    return F.transform(
        offsets,
        lambda o: F.struct(
            neighbour_cell(cell, o["dc"], o["dr"], res).alias("ring_cell"),
            o["steps"].alias("steps"),
        ),
    )


def explode_disk(df, cell: str, k: int, res: int = COARSE_RES, out: str = "ring_cell"):
    """One row per cell within ``k`` steps of ``df[cell]``, with its distance ``steps``.

    The offsets are generated by two bounded ``sequence`` explodes and a filter, so a wide
    ring (``k = 23`` has 1657 cells) costs no literal array in the plan.
    """
    check_ring(k, res)
    dr = F.explode(F.sequence(F.lit(-k), F.lit(k))).alias("_dr")
    dc = F.explode(F.sequence(F.lit(-2 * k), F.lit(2 * k))).alias("_dc")
    adr, adc = F.abs(F.col("_dr")), F.abs(F.col("_dc"))
    steps = adr + F.greatest(F.lit(0), F.floor((adc - adr) / 2).cast("int"))
    return (
        df.select("*", dr)
        .select("*", dc)
        .where(((F.col("_dc") + F.col("_dr")) % 2 == 0) & (steps <= k))
        .select(
            "*",
            neighbour_cell(F.col(cell), F.col("_dc"), F.col("_dr"), res).alias(out),
            steps.cast("int").alias("steps"),
        )
        .drop("_dr", "_dc")
    )


def axial_u(cell: Column) -> Column:
    """First axial coordinate ``(c + r) / 2`` (exact, since ``c + r`` is even)."""
    return F.shiftright(cell_col(cell) + cell_row(cell), 1)


def axial_v(cell: Column) -> Column:
    """Second axial coordinate ``(c - r) / 2``."""
    return F.shiftright(cell_col(cell) - cell_row(cell), 1)
