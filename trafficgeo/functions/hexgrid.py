"""Planar hexagon grid on network metres.

Pointy-top hexagons with edge ``e``; cell centres lie at ``(e*sqrt3*(q + r/2), 1.5*e*r)`` for
integer axial coordinates q, r, one centre at (0, 0). A point belongs to the cell with the
nearest centre (cube rounding). Cell ids pack resolution and axial coordinates:
``res * 2^56 + (q + 2^27) * 2^28 + (r + 2^27)``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from trafficgeo.config import DEFAULT_RESOLUTION, HEX_EDGE_RES10_M
from trafficgeo.functions.geometry import col_

SQRT3 = math.sqrt(3.0)
_OFFSET = 1 << 27


def edge_length(resolution: int = DEFAULT_RESOLUTION) -> float:
    """Hexagon edge in metres; each resolution step divides the cell area by 7."""
    return HEX_EDGE_RES10_M * 7.0 ** ((10 - resolution) / 2.0)


def cell_area_km2(resolution: int = DEFAULT_RESOLUTION) -> float:
    e = edge_length(resolution)
    return 3.0 * SQRT3 / 2.0 * e * e / 1e6


def axial(x, y, resolution: int = DEFAULT_RESOLUTION):
    """Axial (q, r) of the nearest cell centre, as long columns."""
    e = edge_length(resolution)
    x, y = col_(x), col_(y)
    qf = (x * (SQRT3 / 3.0) - y / 3.0) / e
    rf = (y * (2.0 / 3.0)) / e
    sf = -qf - rf
    q = F.floor(qf + 0.5)
    r = F.floor(rf + 0.5)
    s = F.floor(sf + 0.5)
    dq = F.abs(q - qf)
    dr = F.abs(r - rf)
    ds = F.abs(s - sf)
    fix_q = (dq > dr) & (dq > ds)
    fix_r = ~fix_q & (dr > ds)
    q2 = F.when(fix_q, -r - s).otherwise(q)
    r2 = F.when(fix_r, -q - s).otherwise(r)
    return q2.cast("long"), r2.cast("long")


def cell_id_of(q, r, resolution: int = DEFAULT_RESOLUTION) -> Column:
    base = resolution * (1 << 56)
    return (F.lit(base).cast("long") + (col_(q) + _OFFSET) * F.lit(1 << 28) + (col_(r) + _OFFSET)).cast("long")


def cell_id(x, y, resolution: int = DEFAULT_RESOLUTION) -> Column:
    """Cell id of point (x, y); null when either coordinate is null."""
    q, r = axial(x, y, resolution)
    return F.when(col_(x).isNotNull() & col_(y).isNotNull(), cell_id_of(q, r, resolution))


def centre(q, r, resolution: int = DEFAULT_RESOLUTION):
    e = edge_length(resolution)
    return (F.lit(e * SQRT3) * (col_(q) + col_(r) / 2.0), F.lit(1.5 * e) * col_(r))
