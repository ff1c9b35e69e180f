"""The main traffic report end to end: the results of the zone and bridge analyses in order."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficgeo.config import materialize
from trafficgeo.operators import hotspot as hs
from trafficgeo.plans import bridges, hotspot, traffic
from trafficgeo.sources import tables


def traffic_report(spark: SparkSession, folder: str) -> DataFrame:
    """Eight results: the hotspot lane, its zone's area, the vehicles in the zone, the in-zone samples with
    their lanes' reports, the lane traffic summary, the samples farthest from the hotspot, the vehicles near
    the longest bridge and their statistics.

    One row ``position, result, row`` per row of each result, the row as JSON. The hotspot is found once.
    """
    top = materialize(spark, hs.hotspot_lanes(tables.emissions(spark, folder), 1), "hotspot")
    chord = hs.chord_of(top)
    sections = {
        "hotspot_lane": top.select("lane_id", "total_emission"),
        "hotspot_zone_area": top.select("lane_id", "chord_length", hs.zone_area(F.col("chord_length")).alias("zone_area")),
        "hotspot_zone_vehicle_count": hotspot.hotspot_zone_vehicle_count(spark, folder, chord=chord),
        "hotspot_lane_samples": hotspot.hotspot_lane_samples(spark, folder, chord=chord),
        "lane_traffic_summary": traffic.lane_traffic_summary(spark, folder),
        "farthest_samples": hotspot.farthest_samples(spark, folder, chord=chord),
        "longest_bridge_vehicle_count": bridges.longest_bridge_vehicle_count(spark, folder),
        "longest_bridge_vehicle_stats": bridges.longest_bridge_vehicle_stats(spark, folder),
    }
    rows = [df.select(F.lit(position).alias("position"), F.lit(name).alias("result"), F.to_json(F.struct(*df.columns)).alias("row"))
            for position, (name, df) in enumerate(sections.items(), 1)]
    return reduce(DataFrame.unionByName, rows)


def print_report(report: DataFrame, rows: int = 20) -> None:
    """Print the first ``rows`` rows of each of the report's results in order."""
    for position in range(1, 9):
        report.filter(F.col("position") == position).select("result", "row").show(rows, truncate=False)
