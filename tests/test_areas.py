import os
import random

from trafficgeo.operators import osm
from trafficgeo.plans import hotspot, report, traffic
from tests.helpers import emission_rows, sample


def ring(*points):
    return [(*a, *b) for a, b in zip(points, points[1:] + points[:1])]


def strip_area(edges):
    """Even-odd area from strips between all heights where edges end or cross."""
    heights = {y for e in edges for y in (e[1], e[3])}
    for i, (ax, ay, bx, by) in enumerate(edges):
        for cx, cy, dx, dy in edges[:i]:
            across = (bx - ax) * (dy - cy) - (by - ay) * (dx - cx)
            if across:
                t = ((cx - ax) * (dy - cy) - (cy - ay) * (dx - cx)) / across
                if 0 <= t <= 1:
                    heights.add(ay + t * (by - ay))
    heights = sorted(heights)
    total = 0.0
    for lo, hi in zip(heights, heights[1:]):
        y = (lo + hi) / 2
        xs = sorted(ax + (y - ay) / (by - ay) * (bx - ax) for ax, ay, bx, by in edges if min(ay, by) < y < max(ay, by))
        total += (hi - lo) * sum(b - a for a, b in zip(xs[::2], xs[1::2]))
    return total


def test_areas_of_outlines_that_cross(spark):
    rng = random.Random(6)
    shapes = [ring((0.0, 0.0), (100.0, 100.0), (100.0, 0.0), (0.0, 100.0)),
              ring((0.0, 0.0), (200.0, 0.0), (200.0, 200.0), (0.0, 200.0)) + ring((100.0, 100.0), (300.0, 100.0), (300.0, 300.0), (100.0, 300.0)),
              ring((0.0, 0.0), (200.0, 0.0), (200.0, 200.0), (0.0, 200.0)) + ring((50.0, 0.0), (250.0, 0.0), (250.0, 200.0), (50.0, 200.0))]
    shapes += [ring(*[(rng.uniform(0, 900), rng.uniform(0, 900)) for _ in range(9)]) for _ in range(12)]
    rows = [(k, *e) for k, shape in enumerate(shapes) for e in shape]
    edges = spark.createDataFrame(rows, "id int, x1 double, y1 double, x2 double, y2 double")
    found = {r.id: r.area for r in osm.region_areas(edges, ["id"], 250.0).collect()}
    assert abs(found[1] - 60_000) < 1e-3 and abs(found[2] - 20_000) < 1e-3
    for k, shape in enumerate(shapes):
        assert abs(found[k] - strip_area(shape)) < 1e-3, k


def test_long_chains_of_ways_close(spark):
    n = 300
    edges = spark.createDataFrame([(1, "outer", (k * 7) % n, 0, k, (k + 1) % n) for k in range(n)] + [(1, "inner", 5, 0, 900, 900)],
                                  "relation_id long, role string, member int, seq int, n1 long, n2 long")
    found = osm.ring_labels(spark, edges).collect()
    assert len(found) == len({(k * 7) % n for k in range(n)}) + 1
    assert {(r.role, r.ring) for r in found} == {("outer", 0), ("inner", 5)}


def test_report_holds_every_row(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    counts = {r.result: r["count"] for r in report.traffic_report(spark, folder).groupBy("result").count().collect()}
    assert counts["hotspot_lane_samples"] == hotspot.hotspot_lane_samples(spark, folder).count()
    assert counts["lane_traffic_summary"] == traffic.lane_traffic_summary(spark, folder).count()
    assert max(counts.values()) > 20


def test_lanes_without_positions_keep_their_rows(spark, scratch):
    pollutants = dict(co=9.0, co2=9.0, hc=9.0, nox=9.0, pmx=9.0)
    rows = [sample("a", 1, 1.0, None, None, **pollutants), sample("a", 2, 2.0, None, None, **pollutants),
            sample("b", 3, 1.0, 0.0, 0.0, 1.0, 1.0, 1.0, 1.0, 1.0), sample("b", 4, 9.0, 50.0, 0.0)]
    emission_rows(spark, rows).write.parquet(f"{scratch}/emission_samples.parquet")
    assert hotspot.lane_positions(spark, scratch).count() == 2
    assert [r.vehicle_x for r in hotspot.lane_positions(spark, scratch, lane="b", offset=9.0).collect()] == [50.0]
    ranked = hotspot.top_lane_zone_vehicle_counts(spark, scratch).orderBy("rank").collect()
    assert [tuple(r) for r in ranked] == [(1, "a", 0), (2, "b", 2)]
