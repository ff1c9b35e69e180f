"""Queries where very many lines and samples share an area, on rows made up for the tests."""

import os

from pyspark.sql import functions as F

from trafficgeo.operators import grid, jams, polygons
from trafficgeo.plans import bridges


def test_paired_samples_are_dealt_out_so_that_each_part_repeats_few_texts(spark):
    cover = spark.range(400).select(F.concat(F.col("id"), F.repeat(F.lit("x"), 9000)).alias("zone"), (F.col("id") % 40).alias("ix"))
    points = spark.range(500).select("id", (F.col("id") % 50).alias("ix"))
    pairs = grid.pair_on_cells(points, cover, "zone")
    texts = pairs.select(F.spark_partition_id().alias("part"), "zone").distinct().groupBy("part").agg(F.sum(F.length("zone")).alias("size"))
    assert texts.agg(F.max("size")).first()[0] < 2_000_000
    wanted = points.join(cover, "ix").select("id", "ix", "zone")
    assert pairs.count() == wanted.count() == 4000 and pairs.exceptAll(wanted).isEmpty()


def test_cell_pairs_are_not_broadcast(spark):
    cells = spark.range(100).select(*[F.col("id").alias(c) for c in jams.CELL])
    others = cells.toDF("nx", "ny", "nt")
    joined = jams._cell_pairs(cells, [(0, 0, 0), (1, 1, 1)]).join(others, ["nx", "ny", "nt"])
    assert "BroadcastHashJoin" not in joined._jdf.queryExecution().executedPlan().toString()
    assert joined.count() == 199


def test_samples_near_bridges_are_counted_by_short_keys(spark, data_dir):
    counted = bridges.bridge_vehicle_counts(spark, os.path.join(data_dir, "sf0.001"))
    plan = counted._jdf.queryExecution().executedPlan().toString()
    assert "count(distinct" in plan and "keys=[bridge_geometry" not in plan


def test_samples_in_cells_wholly_inside_a_polygon_are_counted_before_they_meet_it(spark):
    # a ring with more corners than edges are tested in generated code, and a hole
    corners = [(0, 0), (100, 20), (200, 0), (300, 20), (400, 0), (400, 400), (300, 380), (200, 400), (100, 380), (0, 400), (0, 0)]
    hole = [(190, 190), (210, 190), (210, 210), (190, 210), (190, 190)]
    rings = [[(float(x), float(y)) for x, y in ring] for ring in (corners, hole)]
    zones = spark.createDataFrame([(1, rings)], "zone int, rings array<array<struct<x:double,y:double>>>")
    spots = [(110.0, 110.0)] * 50 + [(100.0, 19.0), (100.0, 21.0), (200.0, 200.0), (190.0, 200.0), (0.0, 50.0), (189.0, 200.0), (None, 5.0)]
    points = spark.createDataFrame([(7, x, y) for x, y in spots], "vehicle_id int, vehicle_x double, vehicle_y double")
    counted = sorted(tuple(r) for r in polygons.count_in_polygons(points, zones, "zone", "rings", "vehicle_id").collect())
    assert counted == [(1, 7, 1), (1, 7, 1), (1, 7, 50)]
    assert polygons.in_polygons(points, zones, "zone", "rings").count() == 52
