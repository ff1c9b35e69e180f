import math
import random

from trafficgeo.operators.zones import union_zone_areas

R = 150.0
DISC = 16 * R * R * math.sin(math.pi / 16)


def _areas(spark, paths):
    df = spark.createDataFrame([(i, p) for i, p in enumerate(paths)], "id int, path array<struct<x:double,y:double>>")
    return {r.id: r.zone_area for r in union_zone_areas(df, ["id"], "path", R).collect()}


def test_single_and_straight_lines(spark):
    got = _areas(spark, [[(0.0, 0.0), (400.0, 0.0)],
                         [(0.0, 0.0), (300.0, 0.0), (700.0, 0.0)],
                         [(10.0, 10.0), (10.0, 10.0)]])
    assert math.isclose(got[0], 2 * R * 400 + DISC, rel_tol=1e-9)
    assert math.isclose(got[1], 2 * R * 700 + DISC, rel_tol=1e-9)
    assert math.isclose(got[2], DISC, rel_tol=1e-9)


def _inside_convex(p, ring):
    for (ax, ay), (bx, by) in zip(ring, ring[1:]):
        if (bx - ax) * (p[1] - ay) - (by - ay) * (p[0] - ax) < 0:
            return False
    return True


def _ring(a, b):
    alpha = math.atan2(b[1] - a[1], b[0] - a[0])
    if a == b:
        pts = [(a[0] + R * math.cos(k * math.pi / 16), a[1] + R * math.sin(k * math.pi / 16)) for k in range(32)]
    else:
        pts = [(b[0] + R * math.cos(alpha - math.pi / 2 + k * math.pi / 16),
                b[1] + R * math.sin(alpha - math.pi / 2 + k * math.pi / 16)) for k in range(17)]
        pts += [(a[0] + R * math.cos(alpha + math.pi / 2 + k * math.pi / 16),
                 a[1] + R * math.sin(alpha + math.pi / 2 + k * math.pi / 16)) for k in range(17)]
    return pts + [pts[0]]


def test_bent_line_against_grid_count(spark):
    path = [(0.0, 0.0), (200.0, 50.0), (230.0, 300.0), (60.0, 320.0)]
    got = _areas(spark, [path])[0]
    rings = [_ring(a, b) for a, b in zip(path, path[1:])]
    step = 2.0
    count = 0
    random.seed(5)
    x = -200.0
    while x < 450.0:
        y = -200.0
        while y < 520.0:
            if any(_inside_convex((x, y), r) for r in rings):
                count += 1
            y += step
        x += step
    assert math.isclose(got, count * step * step, rel_tol=3e-3)


def test_shared_zone_edges_count_once(spark):
    straight = 2 * R * 400 + DISC
    got = _areas(spark, [[(0.0, 0.0), (400.0, 0.0), (0.0, 0.0)], [(0.0, 0.0), (400.0, 0.0), (400.0, 0.0)],
                         [(0.0, 0.0), (400.0, 0.0), (400.0, 300.0)]])
    assert math.isclose(got[0], straight, rel_tol=1e-6) and math.isclose(got[1], straight, rel_tol=1e-6)
    # an independent count over a fine grid of the two zones
    assert math.isclose(got[2], 275290.6, rel_tol=1e-5)


def test_odd_paths_and_long_lines(spark):
    rng = random.Random(3)
    winding = [(0.0, 0.0)]
    for _ in range(1500):
        winding.append((winding[-1][0] + rng.uniform(0.1, 2.0), winding[-1][1] + rng.uniform(-1.0, 1.0)))
    got = _areas(spark, [None, [], [(1.0, 2.0)], [(0.0, 0.0), None, (400.0, 0.0)], winding])
    assert [got[k] for k in range(4)] == [0.0] * 4
    length = math.dist(winding[0], winding[-1])
    assert 2 * R * length + 0.99 * DISC < got[4] < 2 * (R + 40) * (length + 80) + 2 * DISC
