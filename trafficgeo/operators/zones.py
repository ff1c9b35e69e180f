"""Union area of the faceted zones around a line's segments, overlaps counted once.

Each segment's zone is a convex counter-clockwise polygon. The boundary of the union is made of
the pieces of zone edges that lie inside no other zone of the same line; by Green's theorem the
union's area is half the sum of ``x1*y2 - x2*y1`` over those oriented pieces, so the pieces never
need to be joined into rings. A line is one row and needs no other, so nothing is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from trafficgeo.config import QUARTER_SEGMENTS

_SHARED_EDGE_M = 1e-8
_ZONES_AT_ONCE = 512


def _rings(a: np.ndarray, b: np.ndarray, radius: float, quarter_segments: int) -> np.ndarray:
    """The zones' vertices (zone, vertex, x and y): half a turn around ``b``, then half a turn around ``a``."""
    turn = np.arange(2 * quarter_segments + 1) * (math.pi / (2 * quarter_segments))
    alpha = np.arctan2(b[:, 1] - a[:, 1], b[:, 0] - a[:, 0])[:, None]

    def arc(centre, angle):
        return centre[:, None, :] + radius * np.stack((np.cos(angle), np.sin(angle)), axis=2)

    return np.concatenate((arc(b, alpha - math.pi / 2 + turn), arc(a, alpha + math.pi / 2 + turn)), axis=1)


def _covered(start: np.ndarray, along: np.ndarray, corner: np.ndarray, side: np.ndarray, slack: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each edge and each convex zone, the stretch of the edge (0 to 1) inside the zone; 1 to 1 if none is."""
    with np.errstate(divide="ignore", invalid="ignore"):
        # inside a zone's side the cross product is positive; it is c0 + c1 t at the edge's point t
        c0 = (side[None, :, :, 0] * (start[:, None, None, 1] - corner[None, :, :, 1])
              - side[None, :, :, 1] * (start[:, None, None, 0] - corner[None, :, :, 0]) + slack)
        c1 = side[None, :, :, 0] * along[:, None, None, 1] - side[None, :, :, 1] * along[:, None, None, 0]
        root = -c0 / c1
    lo = np.where(c1 > 0, root, 0.0).max(axis=2).clip(min=0.0)
    hi = np.where(c1 < 0, root, 1.0).min(axis=2).clip(max=1.0)
    none = ((c1 == 0) & (c0 <= 0)).any(axis=2) | (lo >= hi)
    return np.where(none, 1.0, lo), np.where(none, 1.0, hi)


def union_area(path: np.ndarray, radius: float, quarter_segments: int = QUARTER_SEGMENTS) -> float:
    """The area within the zones of all segments of ``path``, an array of x and y; 0 without a segment."""
    ends = np.concatenate((path[:-1], path[1:]), axis=1)
    ends = ends[np.isfinite(ends).all(axis=1)]
    if not len(ends):
        return 0.0
    ends = ends - np.tile(ends[0, :2], 2)
    # a stretch passed twice, or a repeated vertex, adds nothing to the union
    back = (ends[:, 0] > ends[:, 2]) | ((ends[:, 0] == ends[:, 2]) & (ends[:, 1] > ends[:, 3]))
    ends[back] = ends[back][:, [2, 3, 0, 1]]
    ends = np.unique(ends[(ends[:, :2] != ends[:, 2:]).any(axis=1)], axis=0)
    if not len(ends):
        return 2 * quarter_segments * radius * radius * math.sin(math.pi / (2 * quarter_segments))
    rings = _rings(ends[:, :2], ends[:, 2:], radius, quarter_segments)
    sides = np.roll(rings, -1, axis=1) - rings
    # of two zones with a common edge, the first keeps it
    slack = _SHARED_EDGE_M * np.linalg.norm(sides, axis=2)
    low, high = rings.min(axis=1), rings.max(axis=1)
    area = 0.0
    for k in range(len(rings)):
        near = np.flatnonzero((low <= high[k]).all(axis=1) & (high >= low[k]).all(axis=1))
        near = near[near != k]
        near = near[np.argsort(np.abs(near - k), kind="stable")]
        start, along = rings[k], sides[k]
        lo = hi = np.ones((len(start), 1))
        at, size = 0, 4
        while at < len(near) and len(start):
            some = near[at : at + size]
            enter, leave = _covered(start, along, rings[some], sides[some], np.where(some < k, 1.0, -1.0)[:, None] * slack[some])
            # edges inside one of the nearest zones need no other
            left = ~((enter <= 0.0) & (leave >= 1.0)).any(axis=1)
            start, along = start[left], along[left]
            lo, hi = np.concatenate((lo, enter), axis=1)[left], np.concatenate((hi, leave), axis=1)[left]
            at, size = at + size, min(2 * size, _ZONES_AT_ONCE)
        order = np.argsort(lo, axis=1, kind="stable")
        lo, hi = np.take_along_axis(lo, order, axis=1), np.take_along_axis(hi, order, axis=1)
        reached = np.concatenate((np.zeros((len(lo), 1)), np.maximum.accumulate(hi, axis=1)[:, :-1]), axis=1)
        free = np.maximum(lo - reached, 0.0).sum(axis=1)
        area += float(free @ (start[:, 0] * along[:, 1] - start[:, 1] * along[:, 0])) / 2.0
    return area


def union_zone_areas(lines: DataFrame, keys: list[str], path: str, radius: float, quarter_segments: int = QUARTER_SEGMENTS) -> DataFrame:
    """``keys, n_zones, zone_area`` of each line: its segments and the area that their zones cover together.

    Null paths and those of under two points have no zones and an area of 0. Segments with a null end are left out.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch["_points"]
            flat = points.flatten()
            xy = np.stack([flat.field(k).to_numpy(zero_copy_only=False).astype(np.float64) for k in (0, 1)], axis=1)
            sizes = points.value_lengths().to_numpy()
            paths = np.split(xy, np.cumsum(sizes)[:-1])
            yield pa.record_batch({**{k: batch[k] for k in keys}, "n_zones": pa.array(np.maximum(sizes - 1, 0).astype(np.int64)),
                                   "zone_area": pa.array([union_area(p, float(radius), quarter_segments) for p in paths], pa.float64())})

    points = F.transform(F.coalesce(F.col(path), F.array()), lambda p: F.struct(p["x"].cast("double").alias("x"), p["y"].cast("double").alias("y")))
    given = lines.select(*keys, points.alias("_points"))
    schema = StructType([given.schema[k] for k in keys] + [StructField("n_zones", LongType()), StructField("zone_area", DoubleType())])
    return given.mapInArrow(run, schema)
