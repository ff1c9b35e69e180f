"""Planar geometry as column expressions.

Shapes are plain Spark values: a point is ``struct<x double, y double>``, a path (line) is an
array of points, a segment is ``struct<ax, ay, bx, by>``. Everything here is arithmetic on
columns, so it stays inside whole-stage code generation where no higher-order function is used.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def point(x, y) -> Column:
    """A point struct, null when either coordinate is null."""
    x, y = col_(x), col_(y)
    return F.when(x.isNotNull() & y.isNotNull(), F.struct(x.alias("x"), y.alias("y")))


def segment_distance(px, py, ax, ay, bx, by) -> Column:
    """Shortest planar distance from point p to segment a-b (a point when a equals b).

    The projection parameter is clamped with ``least``/``greatest`` and a zero-length segment
    divides to null (then 0), so each input appears only a few times in the expression tree.
    A null coordinate of p gives null.
    """
    px, py, ax, ay, bx, by = map(col_, (px, py, ax, ay, bx, by))
    dx = bx - ax
    dy = by - ay
    return directed_segment_distance(px, py, ax, ay, dx, dy, dx * dx + dy * dy)


def directed_segment_distance(px, py, ax, ay, dx, dy, len2) -> Column:
    """:func:`segment_distance` for a segment given by its start, direction and squared length."""
    px, py, ax, ay, dx, dy, len2 = map(col_, (px, py, ax, ay, dx, dy, len2))
    t = F.least(F.greatest(F.try_divide((px - ax) * dx + (py - ay) * dy, len2), F.lit(0.0)), F.lit(1.0))
    ex = px - (ax + t * dx)
    ey = py - (ay + t * dy)
    return F.sqrt(ex * ex + ey * ey)


def segments(path, x: str = "x", y: str = "y") -> Column:
    """Consecutive vertex pairs of a path as ``array<struct<ax, ay, bx, by, dx, dy, len2>>``.

    Direction ``(dx, dy)`` and squared length are stored with each segment so that distance
    tests do not recompute them. Empty below two vertices.
    """
    path = col_(path)
    n = F.greatest(F.size(path) - 1, F.lit(0))

    def seg(a, b):
        dx = b[x] - a[x]
        dy = b[y] - a[y]
        return F.struct(a[x].alias("ax"), a[y].alias("ay"), b[x].alias("bx"), b[y].alias("by"),
                        dx.alias("dx"), dy.alias("dy"), (dx * dx + dy * dy).alias("len2"))

    return F.zip_with(F.slice(path, 1, n), F.slice(path, 2, n), seg)


def path_length(path, x: str = "x", y: str = "y") -> Column:
    """Summed planar length of a path's segments (0 for fewer than two vertices)."""
    return F.aggregate(segments(path, x, y), F.lit(0.0), lambda acc, s: acc + F.sqrt(s.len2))


UNROLLED_SEGMENTS = 16


def path_distance(px, py, segs, unrolled: int = UNROLLED_SEGMENTS) -> Column:
    """Distance from point p to the nearest of the segments (null for a null point or no segment).

    The first ``unrolled`` segments are measured by plain expressions that Spark compiles into
    the stage's generated code (``get`` gives null past the end, and ``least`` skips nulls);
    longer lines measure the remaining segments with a fold, which binds the point once in its
    accumulator.
    """
    px, py, segs = col_(px), col_(py), col_(segs)
    terms = []
    for i in range(unrolled):
        s = F.get(segs, i)
        terms.append(directed_segment_distance(px, py, s["ax"], s["ay"], s["dx"], s["dy"], s["len2"]))
    start = F.struct(px.alias("px"), py.alias("py"), F.lit(None).cast("double").alias("d"))

    def step(acc, s):
        d = directed_segment_distance(acc.px, acc.py, s.ax, s.ay, s.dx, s.dy, s.len2)
        return F.struct(acc.px.alias("px"), acc.py.alias("py"), F.least(acc.d, d).alias("d"))

    rest = F.when(F.size(segs) > unrolled,
                  F.aggregate(F.slice(segs, unrolled + 1, 1 << 30), start, step, lambda acc: acc.d))
    return F.least(*terms, rest)


def buffer_zone_area(length, radius: float, quarter_segments: int = 8) -> Column:
    """Area of a segment's zone drawn with straight facets at the rounded ends.

    Two half-polygons of ``2 * quarter_segments`` facets form one regular polygon of
    ``4 * quarter_segments`` sides, so the area is ``2 r L + n/2 r^2 sin(2 pi / n)``.
    """
    n = 4 * quarter_segments
    disc = n / 2.0 * radius * radius * math.sin(2.0 * math.pi / n)
    return F.lit(2.0 * radius) * col_(length) + F.lit(disc)


def buffer_ring(ax, ay, bx, by, radius: float, quarter_segments: int = 8) -> Column:
    """Counter-clockwise closed ring of a segment's faceted zone.

    For a segment a->b with direction alpha the ring is ``2q + 1`` vertices around b from
    alpha - pi/2, then ``2q + 1`` around a from alpha + pi/2, then the first vertex again.
    When a equals b it is the regular ``4q``-gon around a, closed.
    """
    ax, ay, bx, by = map(col_, (ax, ay, bx, by))
    half = 2 * quarter_segments
    step = math.pi / half
    alpha = F.atan2(by - ay, bx - ax)
    r = F.lit(float(radius))
    ks = F.sequence(F.lit(0), F.lit(half))

    def arc(cx, cy, start):
        return F.transform(ks, lambda k: F.struct((cx + r * F.cos(start + k * step)).alias("x"),
                                                  (cy + r * F.sin(start + k * step)).alias("y")))

    around_b = arc(bx, by, alpha - math.pi / 2)
    around_a = arc(ax, ay, alpha + math.pi / 2)
    capsule = F.concat(around_b, around_a, F.slice(around_b, 1, 1))
    disc_ks = F.sequence(F.lit(0), F.lit(2 * half - 1))
    disc = F.transform(disc_ks, lambda k: F.struct((ax + r * F.cos(k * step)).alias("x"),
                                                   (ay + r * F.sin(k * step)).alias("y")))
    disc = F.concat(disc, F.slice(disc, 1, 1))
    same = (ax == bx) & (ay == by)
    return F.when(same, disc).otherwise(capsule)


def ring_area(ring) -> Column:
    """Absolute shoelace area of a closed ring (first vertex repeated at the end)."""
    ring = col_(ring)
    s = F.aggregate(segments(ring), F.lit(0.0), lambda acc, e: acc + (e.ax * e.by - e.bx * e.ay))
    return F.abs(s) / 2.0


def orientation(ax, ay, bx, by, cx, cy) -> Column:
    """Sign (-1, 0, 1) of the turn a -> b -> c."""
    v = (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)
    return F.signum(v)


def on_segment(px, py, ax, ay, bx, by) -> Column:
    """Point p lies within the bounding box of a-b (used after a collinearity test)."""
    return ((px >= F.least(ax, bx)) & (px <= F.greatest(ax, bx))
            & (py >= F.least(ay, by)) & (py <= F.greatest(ay, by)))


def segments_meet(s, e) -> Column:
    """True when segments s and e (``ax, ay, bx, by`` structs) touch or cross, collinear overlaps included."""
    o1 = orientation(s.ax, s.ay, s.bx, s.by, e.ax, e.ay)
    o2 = orientation(s.ax, s.ay, s.bx, s.by, e.bx, e.by)
    o3 = orientation(e.ax, e.ay, e.bx, e.by, s.ax, s.ay)
    o4 = orientation(e.ax, e.ay, e.bx, e.by, s.bx, s.by)
    general = (o1 != o2) & (o3 != o4)
    return (general
            | ((o1 == 0) & on_segment(e.ax, e.ay, s.ax, s.ay, s.bx, s.by))
            | ((o2 == 0) & on_segment(e.bx, e.by, s.ax, s.ay, s.bx, s.by))
            | ((o3 == 0) & on_segment(s.ax, s.ay, e.ax, e.ay, e.bx, e.by))
            | ((o4 == 0) & on_segment(s.bx, s.by, e.ax, e.ay, e.bx, e.by)))


def point_on_edge(px, py, e) -> Column:
    """Point p lies on segment e."""
    cross = (e.bx - e.ax) * (py - e.ay) - (e.by - e.ay) * (px - e.ax)
    return (cross == 0.0) & on_segment(px, py, e.ax, e.ay, e.bx, e.by)


def crosses_ray_right(px, py, e) -> Column:
    """Edge e crosses the horizontal ray from p towards +x (half-open in y)."""
    straddles = (e.ay > py) != (e.by > py)
    x_at = e.ax + (py - e.ay) * (e.bx - e.ax) / F.when(e.by != e.ay, e.by - e.ay)
    return straddles & (px < x_at)
