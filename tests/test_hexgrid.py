import math
import random

from pyspark.sql import functions as F

from trafficgeo.functions.hexgrid import SQRT3, cell_area_km2, cell_id, edge_length
from trafficgeo.operators import grid

E = edge_length(10)


def _nearest(x, y):
    r0 = round(y / (1.5 * E))
    best = None
    for r in range(r0 - 2, r0 + 3):
        q0 = round(x / (E * SQRT3) - r / 2)
        for q in range(q0 - 2, q0 + 3):
            cx, cy = E * SQRT3 * (q + r / 2), 1.5 * E * r
            d = (x - cx) ** 2 + (y - cy) ** 2
            if best is None or d < best[0]:
                best = (d, q, r)
    return best


def _ix(q, r):
    return 10 * 2 ** 56 + (q + 2 ** 27) * 2 ** 28 + (r + 2 ** 27)


def test_cell_is_nearest_centre(spark):
    random.seed(7)
    pts = [(random.uniform(-20000, 20000), random.uniform(-20000, 20000)) for _ in range(3000)] + [(0.0, 0.0)]
    df = spark.createDataFrame(pts + [(None, 1.0)], "x double, y double")
    for r in df.select("x", "y", cell_id(F.col("x"), F.col("y")).alias("ix")).collect():
        if r.x is None:
            assert r.ix is None
            continue
        d, q, rr = _nearest(r.x, r.y)
        if r.ix != _ix(q, rr):
            # a point equally near two centres may take either
            q2 = ((r.ix >> 28) & (2 ** 28 - 1)) - 2 ** 27
            r2 = (r.ix & (2 ** 28 - 1)) - 2 ** 27
            d2 = (r.x - E * SQRT3 * (q2 + r2 / 2)) ** 2 + (r.y - 1.5 * E * r2) ** 2
            assert math.isclose(d, d2, rel_tol=1e-9, abs_tol=1e-9)


def test_cell_area():
    assert math.isclose(cell_area_km2(10), 0.015046, abs_tol=5e-6)


def test_cover_equals_brute_force(spark):
    lines = spark.createDataFrame([(1, [(0.0, 0.0), (400.0, 130.0), (420.0, 600.0)]), (2, [(-900.0, 50.0), (-900.0, 50.0)])],
                                  "id int, path array<struct<x:double,y:double>>")
    got = {(r.id, r.ix) for r in grid.cover_zones(lines, ["id"], "path", 150.0).collect()}
    want = set()
    segs = {1: [((0.0, 0.0), (400.0, 130.0)), ((400.0, 130.0), (420.0, 600.0))], 2: [((-900.0, 50.0), (-900.0, 50.0))]}
    for i, ss in segs.items():
        for r in range(-20, 20):
            for q in range(-40, 40):
                cx, cy = E * SQRT3 * (q + r / 2), 1.5 * E * r
                for (ax, ay), (bx, by) in ss:
                    dx, dy = bx - ax, by - ay
                    l2 = dx * dx + dy * dy
                    t = 0.0 if l2 == 0 else max(0.0, min(1.0, ((cx - ax) * dx + (cy - ay) * dy) / l2))
                    if math.hypot(cx - (ax + t * dx), cy - (ay + t * dy)) < 150.0:
                        want.add((i, _ix(q, r)))
    assert got == want
