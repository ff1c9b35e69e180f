"""Journeys of vehicles: the lanes they used in order, and their trips between parts of the city."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficgeo.config import TRIP_RESOLUTION
from trafficgeo.functions.hexgrid import cell_id
from trafficgeo.operators import tracks
from trafficgeo.operators.traffic import valid_vehicles
from trafficgeo.plans.traffic import hex_cells_sql
from trafficgeo.sources import tables

LANE_VISITS_SQL = """
WITH d AS (SELECT DISTINCT * FROM emission_samples WHERE vehicle_id >= 1 AND lane_id IS NOT NULL),
m AS (SELECT *, CAST(lane_id IS DISTINCT FROM lag(lane_id) OVER w AS INT) AS starts
      FROM d WINDOW w AS (PARTITION BY vehicle_id ORDER BY timestep_time, lane_id)),
v AS (SELECT *, sum(starts) OVER (PARTITION BY vehicle_id ORDER BY timestep_time, lane_id) AS visit FROM m)
SELECT vehicle_id, CAST(visit AS INT) AS visit, lane_id, min(timestep_time) AS enter_time,
       max(timestep_time) AS leave_time, count(*) AS samples, sum(vehicle_CO2) AS total_CO2,
       max(vehicle_waiting) AS max_vehicle_waiting
FROM v GROUP BY vehicle_id, visit, lane_id
"""

_TRIP_ENDS_SQL = hex_cells_sql("""
(SELECT vehicle_id, timestep_time, vehicle_x, vehicle_y,
        row_number() OVER (PARTITION BY vehicle_id ORDER BY timestep_time, vehicle_x, vehicle_y) AS first,
        row_number() OVER (PARTITION BY vehicle_id ORDER BY timestep_time DESC, vehicle_x DESC, vehicle_y DESC) AS last
 FROM emission_samples WHERE vehicle_id >= 1 AND vehicle_x IS NOT NULL AND vehicle_y IS NOT NULL)""",
                               resolution=TRIP_RESOLUTION)

ORIGIN_DESTINATION_FLOWS_SQL = f"""
WITH e AS (SELECT * FROM {_TRIP_ENDS_SQL}),
c AS (SELECT vehicle_id, coalesce(sum(vehicle_CO2), 0) AS co2 FROM emission_samples GROUP BY vehicle_id)
SELECT o.ix AS origin_ix, d.ix AS destination_ix, count(*) AS trips,
       avg(CAST(d.timestep_time AS DOUBLE) - o.timestep_time) AS mean_duration, sum(co2) AS total_CO2
FROM e o JOIN e d ON o.vehicle_id = d.vehicle_id AND o.first = 1 AND d.last = 1 JOIN c ON c.vehicle_id = o.vehicle_id
GROUP BY o.ix, d.ix
"""


def lane_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Each vehicle's visits to lanes in order, with times, samples, CO2 and the longest wait on each.

    A visit is an unbroken run of a vehicle's samples on one lane; repeated rows count once. They are removed before
    the samples are dealt out by vehicle, so that many copies of a row are no one task's job.
    """
    rows = valid_vehicles(tables.emissions(spark, folder)).filter(F.col("lane_id").isNotNull()).distinct()
    in_order = Window.partitionBy("vehicle_id").orderBy("timestep_time", "lane_id")
    starts = F.when(F.lag("lane_id").over(in_order) == F.col("lane_id"), 0).otherwise(1)
    visits = rows.withColumn("starts", starts).withColumn("visit", F.sum("starts").over(in_order).cast("int"))
    return visits.groupBy("vehicle_id", "visit", "lane_id").agg(
        F.min("timestep_time").alias("enter_time"), F.max("timestep_time").alias("leave_time"),
        F.count(F.lit(1)).alias("samples"), F.sum("vehicle_CO2").alias("total_CO2"),
        F.max("vehicle_waiting").alias("max_vehicle_waiting"))


def origin_destination_flows(spark: SparkSession, folder: str, resolution: int = TRIP_RESOLUTION) -> DataFrame:
    """Trips between hexagon cells: how many vehicles, their mean duration in seconds and their CO2.

    A vehicle's trip leads from its first to its last known position. ``resolution`` sets the cell size.
    """
    known = F.col("vehicle_x").isNotNull() & F.col("vehicle_y").isNotNull()
    seen = F.when(known, F.struct(F.col("timestep_time").alias("t"), F.col("vehicle_x").alias("x"), F.col("vehicle_y").alias("y")))
    trips = valid_vehicles(tables.emissions(spark, folder)).groupBy("vehicle_id").agg(
        F.min(seen).alias("o"), F.max(seen).alias("d"), F.sum("vehicle_CO2").alias("co2")).filter(F.col("o").isNotNull())
    return trips.groupBy(cell_id(F.col("o.x"), F.col("o.y"), resolution).alias("origin_ix"),
                         cell_id(F.col("d.x"), F.col("d.y"), resolution).alias("destination_ix")).agg(
        F.count(F.lit(1)).alias("trips"), F.avg(F.col("d.t").cast("double") - F.col("o.t")).alias("mean_duration"),
        F.coalesce(F.sum("co2"), F.lit(0.0)).alias("total_CO2"))


def simplify_trajectories(spark: SparkSession, folder: str, tolerance: float = 5.0) -> DataFrame:
    """Every vehicle's track reduced to the few points that keep its shape within ``tolerance`` metres."""
    return tracks.simplified_tracks(tables.emissions(spark, folder), tolerance)


def frequent_routes(spark: SparkSession, folder: str, min_vehicles: int = 3) -> DataFrame:
    """The stretches of lanes that at least ``min_vehicles`` vehicles drove in the same order, of every length."""
    return tracks.frequent_routes(spark, tracks.lane_sequences(tables.emissions(spark, folder)), min_vehicles)
