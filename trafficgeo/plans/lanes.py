"""Shapes of lanes, for drawing them: the samples at their ends, their lines and the zones around them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficgeo.config import HOTSPOT_RADIUS_M, QUARTER_SEGMENTS
from trafficgeo.functions.geometry import buffer_ring
from trafficgeo.functions.wkt import line_wkt, polygon_wkt
from trafficgeo.operators import traffic as tr
from trafficgeo.operators.interval_join import covering_intervals
from trafficgeo.sources import tables

LANE_END_SAMPLES_SQL = """
WITH e AS (SELECT lane_id, min(vehicle_pos) AS lowest, max(vehicle_pos) AS highest
           FROM emission_samples WHERE lane_id IS NOT NULL GROUP BY lane_id)
SELECT lane_id, 'start' AS lane_end, vehicle_pos, vehicle_x, vehicle_y
FROM emission_samples JOIN e USING (lane_id) WHERE vehicle_pos = lowest
UNION ALL
SELECT lane_id, 'end', vehicle_pos, vehicle_x, vehicle_y
FROM emission_samples JOIN e USING (lane_id) WHERE vehicle_pos = highest
"""

TIME_ALIGNED_LANE_SAMPLES_SQL = """
SELECT e.lane_id, timestep_time, vehicle_id, vehicle_speed, vehicle_CO2, interval_id, interval_begin, interval_end, lane_speed, lane_density
FROM emission_samples e JOIN lane_intervals l
  ON e.lane_id = l.lane_id AND interval_begin <= timestep_time AND timestep_time < interval_end
WHERE vehicle_id >= 1
"""


def lane_end_samples(spark: SparkSession, folder: str, lane: str | None = None, offset: float | None = None) -> DataFrame:
    """The samples at exactly each lane's lowest and highest offset, from which lane lines are drawn.

    With ``lane``, all samples of that lane instead, or only those at ``offset``; their ``lane_end`` is null.
    """
    em = tables.emissions(spark, folder)
    if lane is None:
        return tr.lane_end_samples(em)
    rows = em.filter(F.col("lane_id") == F.lit(lane))
    if offset is not None:
        rows = rows.filter(F.col("vehicle_pos") == F.lit(offset).cast("float"))
    return rows.select("lane_id", F.lit(None).cast("string").alias("lane_end"), "vehicle_pos", "vehicle_x", "vehicle_y")


def export_lane_shapes(spark: SparkSession, folder: str, radius: float = HOTSPOT_RADIUS_M) -> DataFrame:
    """Each lane's line and the zone around it as well-known text, for map tools.

    Line ends are exact; the zone's vertices are rounded to a tenth of a millimetre.
    """
    chords = tr.chords_of(tables.emissions(spark, folder))
    ends = [F.struct(F.col(f"{c}.x").alias("x"), F.col(f"{c}.y").alias("y")) for c in ("start", "end")]
    ring = F.transform(buffer_ring("start.x", "start.y", "end.x", "end.y", radius, QUARTER_SEGMENTS),
                       lambda p: F.struct(F.round(p["x"], 4).alias("x"), F.round(p["y"], 4).alias("y")))
    return chords.select("lane_id", line_wkt(F.array(*ends)).alias("line_wkt"), polygon_wkt(F.array(ring)).alias("zone_wkt"))


def time_aligned_lane_samples(spark: SparkSession, folder: str) -> DataFrame:
    """The lane conditions that each vehicle met: its samples with the reports of their lane that cover their moment.

    Reports may have any length, overlap or leave gaps. Repeated samples and re-issued reports pair each time.
    """
    samples = tr.valid_vehicles(tables.emissions(spark, folder)).select("lane_id", "timestep_time", "vehicle_id", "vehicle_speed", "vehicle_CO2")
    reports = tables.lanes(spark, folder).select("lane_id", "interval_id", "interval_begin", "interval_end", "lane_speed", "lane_density")
    return covering_intervals(samples, reports, ["lane_id"], "timestep_time", "interval_begin", "interval_end")
