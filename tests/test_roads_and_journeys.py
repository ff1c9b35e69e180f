"""Roads, journeys, lane shapes, runs and polygon zones on small rows made up for the tests."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tests.helpers import emission_rows, sample
from trafficgeo.functions.wkt import line_wkt, number_text, parse_polygon_wkt, parse_wkt, polygon_wkt, with_number_text
from trafficgeo.operators import polygons
from trafficgeo.operators import traffic as tr
from trafficgeo.plans import lanes

WAYS = "way_id long, node_ids array<long>, tags array<struct<key string, value string>>"


def _road(way, nodes, *tags):
    return way, nodes, [("highway", "primary"), *tags]


def test_runs_compare_both_ways(spark):
    a = emission_rows(spark, [sample("l", 1, 0.0, 0.0, 0.0, co2=5), sample("l", -1, 0.0, 0.0, 0.0, co=1), sample("only", 2, 0.0, 0.0, 0.0)])
    b = emission_rows(spark, [sample("l", 1, 0.0, 0.0, 0.0, co2=2), sample(None, 3, 0.0, 0.0, 0.0, co2=9)])
    assert {tuple(r) for r in tr.compare_runs(a, b).collect()} == {("l", 2, 1, 1, 1, 6.0, 2.0, -4.0), ("only", 1, 0, 1, 0, 0.0, 0.0, 0.0)}
    assert {r.lane_id: r.emission_change for r in tr.compare_runs(b, a).collect()} == {"l": 4.0, "only": 0.0}
    assert all(r.emission_change == 0 for r in tr.compare_runs(a, a).collect())


def test_polygon_zones_respect_holes_and_edges(spark):
    zones = spark.createDataFrame([
        ("ring", "polygon((0 0,  10 0, 10 10, 0 10, 0 0) ,( 4 4, 6 4, 6 6, 4 6, 4 4), (1 1, 1 2, 2 2, 2 1, 1 1))"),
        ("turned", "POLYGON ((10 10, 10 0, 0 0, 0 10, 10 10))"), ("bad", "POLYGON ((0 0, 1))"), ("none", None)], "name string, wkt string")
    spots = [(1, 3.0, 3.0), (1, 3.0, 3.0), (2, 5.0, 5.0), (3, 4.0, 5.0), (4, 0.0, 5.0), (-5, 8.0, 4.0), (6, 1.5, 1.5), (7, 20.0, 5.0), (8, None, 5.0)]
    em = emission_rows(spark, [sample("l", v, 0.0, x, y) for v, x, y in spots])
    got = {r[0]: (r[1], r[2]) for r in polygons.polygon_zone_vehicle_counts(em, zones, "name", "wkt").collect()}
    assert got == {"ring": (3, 1), "turned": (6, 4), "bad": (0, 0), "none": (0, 0)}


def test_lines_and_polygons_survive_a_round_trip(spark):
    rng = random.Random(7)
    values = [rng.uniform(-1e5, 1e5) for _ in range(200)] + [0.0, -0.0, 1e7, 1.5e-7, -123456789.125, 200.0]
    same = with_number_text(spark.createDataFrame([(v,) for v in values], "v double"), "v", "a").select("a", number_text(F.col("v")).alias("b"))
    assert all(r.a == r.b for r in same.collect())
    path = [(rng.uniform(-9e3, 9e3), rng.uniform(-9e3, 9e3)) for _ in range(30_000)]
    df = spark.createDataFrame([(path, [path[:4], path[4:8]])], "p array<struct<x double, y double>>, r array<array<struct<x double, y double>>>")
    texts = df.select("p", "r", line_wkt("p").alias("line"), polygon_wkt("r").alias("polygon"))
    row = texts.select("p", "r", parse_wkt("line")[1].alias("line"), parse_polygon_wkt("polygon").alias("polygon")).first()
    assert row.line == row.p and row.polygon == row.r


def test_lane_shapes_hold_the_line_and_its_zone(spark, data_dir):
    rows = lanes.export_lane_shapes(spark, f"{data_dir}/sf0.001")
    rows = rows.select("lane_id", "line_wkt", parse_wkt("line_wkt")[1].alias("line"), parse_polygon_wkt("zone_wkt").alias("zone")).collect()
    assert rows
    for r in rows:
        a, b = r.line
        (ring,) = r.zone
        assert ring[0] == ring[-1] and len(ring) == (33 if a == b else 35)
        for v in ring:
            assert min(math.dist(a, v), math.dist(b, v)) == pytest.approx(175, abs=1e-3)


def test_one_lane_at_one_offset(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    end = lanes.lane_end_samples(spark, folder).filter("lane_end = 'end'").first()
    on_lane = lanes.lane_end_samples(spark, folder, end.lane_id)
    at = lanes.lane_end_samples(spark, folder, end.lane_id, end.vehicle_pos)
    assert at.count() == on_lane.filter(F.col("vehicle_pos") == F.lit(end.vehicle_pos).cast("float")).count() > 0
