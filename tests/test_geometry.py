import math

from pyspark.sql import functions as F

from trafficgeo.functions.geometry import buffer_ring, buffer_zone_area, path_length, ring_area, segment_distance
from trafficgeo.functions.projection import local_to_lonlat, lonlat_to_local
from trafficgeo.operators import osm


def test_segment_distance_cases(spark):
    df = spark.createDataFrame(
        [(50.0, 175.0, 175.0), (-30.0, 40.0, 50.0), (130.0, -40.0, 50.0), (20.0, 0.0, 0.0), (None, 1.0, None)],
        "px double, py double, want double")
    got = df.select(segment_distance("px", "py", F.lit(0.0), F.lit(0.0), F.lit(100.0), F.lit(0.0)).alias("d"),
                    "want").collect()
    for r in got:
        assert (r.d is None and r.want is None) or math.isclose(r.d, r.want, abs_tol=1e-9)


def test_zero_length_segment_is_a_point(spark):
    r = spark.range(1).select(segment_distance(F.lit(3.0), F.lit(4.0), F.lit(0.0), F.lit(0.0), F.lit(0.0),
                                               F.lit(0.0)).alias("d")).first()
    assert r.d == 5.0


def test_buffer_ring_area_matches_closed_form(spark):
    df = spark.range(1).select(buffer_ring(F.lit(0.0), F.lit(0.0), F.lit(100.0), F.lit(0.0), 175.0).alias("ring"))
    r = df.select(F.size("ring").alias("n"), ring_area(F.col("ring")).alias("a"),
                  buffer_zone_area(F.lit(100.0), 175.0).alias("closed")).first()
    assert r.n == 35
    assert math.isclose(r.a, 130594.2578, abs_tol=1e-3)
    assert math.isclose(r.closed, 130594.2578, abs_tol=1e-3)


def test_disc_when_chord_is_a_point(spark):
    df = spark.range(1).select(buffer_ring(F.lit(5.0), F.lit(5.0), F.lit(5.0), F.lit(5.0), 10.0).alias("ring"))
    r = df.select(F.size("ring").alias("n"), ring_area(F.col("ring")).alias("a")).first()
    assert r.n == 33
    assert math.isclose(r.a, 16 * 100 * math.sin(math.pi / 16), rel_tol=1e-12)


def test_path_length_and_projection_round_trip(spark):
    df = spark.createDataFrame([([(0.0, 0.0), (3.0, 4.0), (3.0, 10.0)],), ([(1.0, 1.0)],)],
                               "p array<struct<x:double,y:double>>")
    assert [r.l for r in df.select(path_length(F.col("p")).alias("l")).collect()] == [11.0, 0.0]
    pts = spark.createDataFrame([(20.3, 44.8), (21.1375, 45.2625)], "lon double, lat double")
    x, y = lonlat_to_local(F.col("lon"), F.col("lat"))
    lon, lat = local_to_lonlat(x, y)
    for r in pts.select("lon", "lat", lon.alias("lon2"), lat.alias("lat2")).collect():
        assert math.isclose(r.lon, r.lon2, abs_tol=1e-12) and math.isclose(r.lat, r.lat2, abs_tol=1e-12)


def _box(x0, y0, x1, y1):
    return [(x0, y0, x1, y0), (x1, y0, x1, y1), (x1, y1, x0, y1), (x0, y1, x0, y0)]


def _holed_square(spark):
    edges = _box(0.0, 0.0, 10.0, 10.0) + _box(4.0, 4.0, 6.0, 6.0)
    return spark.createDataFrame([(1,) + e for e in edges], "r int, x1 double, y1 double, x2 double, y2 double")


def test_point_in_polygon_with_hole(spark):
    edges = _holed_square(spark)
    bands = osm.edge_bands(edges, [], 1.5)
    pts = spark.createDataFrame([(2.0, 2.0, True, True), (0.0, 5.0, False, True), (4.0, 5.0, False, True),
                                 (5.0, 5.0, False, False), (20.0, 5.0, False, False), (None, 1.0, None, None)],
                                "x double, y double, c boolean, i boolean")
    for r in osm.locate_points(pts, bands, "x", "y", 1.5).collect():
        assert (r.contains, r.intersects) == (r.c, r.i), r


def test_area_with_hole_ignores_edge_direction(spark):
    edges = _holed_square(spark)
    flipped = edges.select("r", F.col("x2").alias("x1"), F.col("y2").alias("y1"),
                           F.col("x1").alias("x2"), F.col("y1").alias("y2"))
    mixed = edges.filter(F.col("x1") < 5).unionByName(flipped.filter(F.col("x1") >= 5))
    for e in (edges, mixed):
        assert osm.region_areas(e, ["r"], 1.5).first().area == 96.0


def test_duplicated_ring_cancels(spark):
    edges = _holed_square(spark)
    doubled = spark.createDataFrame([(2,) + e for e in _box(0.0, 0.0, 2.0, 2.0) * 2],
                                    "r int, x1 double, y1 double, x2 double, y2 double")
    areas = {r.r: r.area for r in osm.region_areas(edges.unionByName(doubled), ["r"], 1.0).collect()}
    assert areas.get(1) == 96.0 and areas.get(2, 0.0) == 0.0


def test_lines_meeting_area(spark):
    edges = _holed_square(spark)
    lines = spark.createDataFrame([
        (1, [(-1.0, 2.0), (11.0, 2.0)]),
        (2, [(10.0, 2.0), (10.0, 12.0)]),
        (3, [(4.5, 5.0), (5.5, 5.0)]),
        (4, [(2.0, 2.0), (3.0, 3.0)]),
        (5, [(20.0, 20.0), (30.0, 30.0)]),
    ], "id int, path array<struct<lon:double,lat:double>>")
    hits = {r.id for r in osm.lines_meeting_area(lines, "id", "path", edges, 1.5).collect()}
    assert hits == {1, 2, 4}


def test_path_distance_on_long_lines(spark):
    import random
    from trafficgeo.functions.geometry import path_distance, segments
    random.seed(9)
    path = [(math.cos(k / 5.0) * 100 + k, math.sin(k / 3.0) * 50) for k in range(40)]
    pts = [(random.uniform(-150, 200), random.uniform(-120, 120)) for _ in range(300)] + [(None, 1.0)]
    df = spark.createDataFrame([(x, y, path) for x, y in pts], "x double, y double, p array<struct<x:double,y:double>>")
    got = df.select("x", "y", path_distance(F.col("x"), F.col("y"), segments(F.col("p"))).alias("d")).collect()
    for r in got:
        if r.x is None:
            assert r.d is None
            continue
        best = min(_seg(r.x, r.y, a, b) for a, b in zip(path, path[1:]))
        assert math.isclose(r.d, best, rel_tol=1e-12, abs_tol=1e-12)


def _seg(x, y, a, b):
    dx, dy = b[0] - a[0], b[1] - a[1]
    l2 = dx * dx + dy * dy
    t = 0.0 if l2 == 0 else max(0.0, min(1.0, ((x - a[0]) * dx + (y - a[1]) * dy) / l2))
    return math.sqrt((x - (a[0] + t * dx)) ** 2 + (y - (a[1] + t * dy)) ** 2)
