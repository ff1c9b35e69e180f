"""Physical plans stay on the JVM and never pair every row with every row."""

import os

import pytest

from trafficgeo.operators.quality import dedupe
from trafficgeo.plans import bridges, hotspot, maps, traffic

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas")

JOBS = [hotspot.hotspot_zone_vehicle_count, hotspot.hotspot_zone_lanes, hotspot.relate_to_hotspot,
        hotspot.hotspot_lane_samples, hotspot.top_lane_zone_vehicle_counts, traffic.lane_vehicle_counts,
        traffic.vehicle_trip_lengths, traffic.cell_traffic_heatmap, traffic.export_wkt,
        bridges.longest_bridge_vehicle_count, bridges.within_distance_join, bridges.bridge_cell_traffic,
        bridges.bridge_zone_areas, maps.samples_in_city, maps.ways_intersecting_city, maps.city_area,
        maps.assemble_ways]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_and_no_cartesian(spark, data_dir, job):
    df = job(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for node in FORBIDDEN:
        assert node not in plan, node


def test_flagship_scan_is_pruned_and_filtered(spark, data_dir):
    df = hotspot.hotspot_zone_vehicle_count(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "vehicle_route" not in plan
    assert "GreaterThanOrEqual(vehicle_id,1)" in plan


def test_lane_totals_aggregate_map_side(spark, data_dir):
    df = traffic.lane_pollutant_totals(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "partial_sum" in plan and "SortAggregate" not in plan


def test_dedupe_collapses_copies_before_the_shuffle(spark, data_dir):
    df = dedupe(spark.read.parquet(os.path.join(data_dir, "sf0.001", "emission_samples.parquet")))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("HashAggregate") >= 2
