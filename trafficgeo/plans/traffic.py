"""Lane, vehicle, time and grid-cell summaries of the simulator output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficgeo.config import VALID_MIN_ID
from trafficgeo.functions.geometry import point
from trafficgeo.functions.hexgrid import cell_area_km2
from trafficgeo.functions.wkt import with_point_wkt
from trafficgeo.operators import grid, jams
from trafficgeo.operators import traffic as tr
from trafficgeo.schemas import POLLUTANTS
from trafficgeo.sources import tables

_SUMS_SQL = ", ".join(f"sum(vehicle_{p}) AS total_{p}" for p in POLLUTANTS)

LANE_POLLUTANT_TOTALS_SQL = f"""
SELECT lane_id, {_SUMS_SQL} FROM emission_samples WHERE lane_id IS NOT NULL GROUP BY lane_id
"""

LANE_TOTAL_EMISSION_SQL = f"""
WITH s AS ({LANE_POLLUTANT_TOTALS_SQL})
SELECT lane_id, total_CO + total_CO2 + total_HC + total_NOx + total_PMx AS total_emission FROM s
WHERE total_CO > 0 AND total_CO2 > 0 AND total_HC > 0 AND total_NOx > 0 AND total_PMx > 0
"""

TOP_EMISSION_LANES_SQL = f"""
WITH t AS ({LANE_TOTAL_EMISSION_SQL})
SELECT CAST(row_number() OVER (ORDER BY total_emission DESC, lane_id) AS INT) AS rank, lane_id, total_emission
FROM t ORDER BY rank LIMIT 10
"""

LANE_CHORDS_SQL = """
WITH p AS (
  SELECT lane_id, vehicle_x, vehicle_y,
         row_number() OVER (PARTITION BY lane_id ORDER BY vehicle_pos, vehicle_x, vehicle_y) AS ra,
         row_number() OVER (PARTITION BY lane_id ORDER BY vehicle_pos DESC, vehicle_x DESC, vehicle_y DESC) AS rb
  FROM emission_samples
  WHERE lane_id IS NOT NULL AND vehicle_pos IS NOT NULL AND vehicle_x IS NOT NULL AND vehicle_y IS NOT NULL)
SELECT a.lane_id, a.vehicle_x AS start_x, a.vehicle_y AS start_y, b.vehicle_x AS end_x, b.vehicle_y AS end_y,
       sqrt((b.vehicle_x - a.vehicle_x) * (b.vehicle_x - a.vehicle_x)
          + (b.vehicle_y - a.vehicle_y) * (b.vehicle_y - a.vehicle_y)) AS chord_length
FROM p a JOIN p b ON a.lane_id = b.lane_id AND a.ra = 1 AND b.rb = 1
"""

LANE_ZONE_AREAS_SQL = f"""
WITH c AS ({LANE_CHORDS_SQL})
SELECT lane_id, chord_length, 2 * 175 * chord_length + 16 * 175 * 175 * sin(pi() / 16) AS zone_area FROM c
"""

_METRICS_SQL = """
SELECT *, CAST(CASE WHEN lane_laneDensity <> 0 THEN lane_sampledSeconds / 24e0 / lane_laneDensity END AS FLOAT) AS lane_length,
       CAST(lane_sampledSeconds * lane_speedRelative AS FLOAT) AS total_distance_travelled,
       CAST(3600e0 * lane_entered / 24000e0 AS FLOAT) AS traffic_volume_begin,
       CAST(3600e0 * lane_left / 24000e0 AS FLOAT) AS traffic_volume_end
FROM lane_intervals
"""

LANE_METRICS_SQL = f"""
SELECT lane_id, interval_id, interval_begin, lane_length, total_distance_travelled, traffic_volume_begin,
       traffic_volume_end FROM ({_METRICS_SQL})
"""

LANE_TRAFFIC_SUMMARY_SQL = f"""
SELECT lane_id, avg(lane_length) AS avg_lane_length, sum(total_distance_travelled) AS sum_total_distance_travelled,
       avg(traffic_volume_begin) AS mean_traffic_volume_begin, avg(traffic_volume_end) AS mean_traffic_volume_end
FROM ({_METRICS_SQL}) WHERE lane_id IS NOT NULL GROUP BY lane_id HAVING avg(lane_length) > 0
"""

LANE_VEHICLE_COUNTS_SQL = """
WITH l AS (SELECT lane_id FROM emission_samples WHERE lane_id IS NOT NULL
           UNION SELECT lane_id FROM lane_intervals WHERE lane_id IS NOT NULL)
SELECT l.lane_id, count(DISTINCT e.vehicle_id) AS vehicle_count
FROM l LEFT JOIN emission_samples e ON e.lane_id = l.lane_id GROUP BY l.lane_id
"""

LANE_EXTENTS_SQL = """
WITH l AS (SELECT lane_id FROM emission_samples WHERE lane_id IS NOT NULL
           UNION SELECT lane_id FROM lane_intervals WHERE lane_id IS NOT NULL)
SELECT l.lane_id, min(e.vehicle_pos) AS start_pos_lane, max(e.vehicle_pos) AS end_pos_lane
FROM l LEFT JOIN emission_samples e ON e.lane_id = l.lane_id GROUP BY l.lane_id
"""

COUNT_VEHICLES_SQL = "SELECT count(DISTINCT vehicle_id) AS vehicles FROM emission_samples WHERE vehicle_id >= 1"

VALID_VEHICLES_SQL = "SELECT * FROM emission_samples WHERE vehicle_id >= 1"

DISTINCT_POSITIONS_SQL = "SELECT DISTINCT lane_id, vehicle_pos, vehicle_x, vehicle_y FROM emission_samples"

VEHICLE_STATISTICS_SQL = """
SELECT vehicle_id, sum(vehicle_fuel) AS sum_vehicle_fuel, avg(vehicle_speed) AS avg_vehicle_speed,
       avg(vehicle_electricity) AS avg_vehicle_electricity, max(vehicle_waiting) AS max_vehicle_waiting
FROM emission_samples WHERE vehicle_id >= 1 GROUP BY vehicle_id
"""

VEHICLE_EMISSION_TOTALS_SQL = f"""
SELECT vehicle_id, count(*) AS samples, min(timestep_time) AS first_time, max(timestep_time) AS last_time,
       {_SUMS_SQL}, sum(vehicle_fuel) AS total_fuel, sum(vehicle_electricity) AS total_electricity
FROM emission_samples WHERE vehicle_id >= 1 GROUP BY vehicle_id
"""

TOP_POLLUTING_VEHICLES_SQL = """
WITH v AS (SELECT vehicle_id, sum(vehicle_CO2) AS total_CO2 FROM emission_samples
           WHERE vehicle_id >= 1 GROUP BY vehicle_id HAVING count(vehicle_CO2) > 0)
SELECT CAST(row_number() OVER (ORDER BY total_CO2 DESC, vehicle_id) AS INT) AS rank, vehicle_id, total_CO2
FROM v ORDER BY rank LIMIT 20
"""

ECLASS_EMISSION_TOTALS_SQL = """
SELECT vehicle_eclass, vehicle_type, count(*) AS samples, count(DISTINCT vehicle_id) AS vehicles,
       sum(vehicle_CO2) AS total_CO2, sum(vehicle_NOx) AS total_NOx, sum(vehicle_PMx) AS total_PMx,
       sum(vehicle_fuel) AS total_fuel
FROM emission_samples GROUP BY vehicle_eclass, vehicle_type
"""

NETWORK_EMISSION_PER_MINUTE_SQL = """
SELECT CAST(floor(timestep_time / 60e0) AS BIGINT) AS minute, count(*) AS samples,
       count(DISTINCT vehicle_id) AS vehicles, sum(vehicle_CO2) AS total_CO2, sum(vehicle_NOx) AS total_NOx,
       sum(vehicle_PMx) AS total_PMx, sum(vehicle_fuel) AS total_fuel,
       sum(vehicle_electricity) AS total_electricity, avg(vehicle_speed) AS avg_speed
FROM emission_samples GROUP BY 1
"""

LANE_INTERVAL_EMISSIONS_SQL = """
WITH s AS (
  SELECT lane_id, CAST(300 * floor(timestep_time / 300e0) AS FLOAT) AS interval_begin, count(*) AS samples,
         count(DISTINCT vehicle_id) AS vehicles, sum(vehicle_CO2) AS total_CO2, sum(vehicle_NOx) AS total_NOx
  FROM emission_samples WHERE lane_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT lane_id, interval_begin, max(lane_entered) AS reported_entered FROM lane_intervals GROUP BY 1, 2)
SELECT s.*, r.reported_entered FROM s LEFT JOIN r USING (lane_id, interval_begin)
"""

LANE_OCCUPANCY_PEAKS_SQL = """
WITH r AS (
  SELECT lane_id, interval_begin, lane_occupancy, lane_laneDensity,
         row_number() OVER (PARTITION BY lane_id ORDER BY lane_occupancy DESC, interval_begin,
                            lane_laneDensity DESC NULLS LAST) AS rn
  FROM lane_intervals WHERE lane_id IS NOT NULL AND lane_occupancy IS NOT NULL)
SELECT lane_id, interval_begin, lane_occupancy, lane_laneDensity FROM r WHERE rn = 1
"""

TOP_LANE_PER_POLLUTANT_SQL = f"""
WITH s AS ({LANE_POLLUTANT_TOTALS_SQL}),
u AS (
  SELECT 'CO' AS pollutant, lane_id, total_CO AS total FROM s UNION ALL
  SELECT 'CO2', lane_id, total_CO2 FROM s UNION ALL
  SELECT 'HC', lane_id, total_HC FROM s UNION ALL
  SELECT 'NOx', lane_id, total_NOx FROM s UNION ALL
  SELECT 'PMx', lane_id, total_PMx FROM s),
r AS (SELECT *, row_number() OVER (PARTITION BY pollutant ORDER BY total DESC, lane_id) AS rn
      FROM u WHERE total IS NOT NULL)
SELECT pollutant, lane_id, total FROM r WHERE rn = 1
"""

WITH_POINTS_SQL = """
SELECT timestep_time, vehicle_id, lane_id,
       CASE WHEN vehicle_x IS NOT NULL AND vehicle_y IS NOT NULL
            THEN struct_pack(x := vehicle_x, y := vehicle_y) END AS point
FROM emission_samples
"""

VEHICLE_TRIP_LENGTHS_SQL = """
WITH d AS (SELECT DISTINCT * FROM emission_samples),
p AS (
  SELECT vehicle_id, vehicle_x, vehicle_y,
         lag(vehicle_x) OVER w AS px, lag(vehicle_y) OVER w AS py
  FROM d WHERE vehicle_id >= 1 AND vehicle_x IS NOT NULL AND vehicle_y IS NOT NULL
  WINDOW w AS (PARTITION BY vehicle_id ORDER BY timestep_time NULLS FIRST, vehicle_pos NULLS FIRST,
                                              vehicle_x NULLS FIRST, vehicle_y NULLS FIRST))
SELECT vehicle_id, CAST(count(*) AS INT) AS n_points,
       coalesce(sum(sqrt((vehicle_x - px) * (vehicle_x - px) + (vehicle_y - py) * (vehicle_y - py))), 0) AS trip_length
FROM p GROUP BY vehicle_id
"""


def lane_pollutant_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per lane: total CO, CO2, HC, NOx and PMx over all its samples."""
    return tr.lane_pollutant_totals(tables.emissions(spark, folder))


def lane_total_emission(spark: SparkSession, folder: str) -> DataFrame:
    """Lanes whose five totals are all positive, with their unweighted sum."""
    return tr.lane_total_emission(tr.lane_pollutant_totals(tables.emissions(spark, folder)))


def top_emission_lanes(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` lanes with the largest total emission; rank 1 is the hotspot."""
    ranked = tr.ranked_emission_lanes(tr.lane_summary(tables.emissions(spark, folder)), k)
    return ranked.select("rank", "lane_id", "total_emission")


def lane_chords(spark: SparkSession, folder: str) -> DataFrame:
    """Per lane, the straight line from its lowest-offset sample to its highest."""
    return tr.lane_chords(tables.emissions(spark, folder)).select(
        "lane_id", "start_x", "start_y", "end_x", "end_y", "chord_length")


def lane_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Every lane interval report with lane length, distance travelled and traffic volumes."""
    return tr.lane_metrics(tables.lanes(spark, folder)).select(
        "lane_id", "interval_id", "interval_begin", "lane_length", "total_distance_travelled",
        "traffic_volume_begin", "traffic_volume_end")


def lane_traffic_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per lane, the mean length, total distance travelled and mean traffic volumes of its reports."""
    return tr.lane_traffic_summary(tr.lane_metrics(tables.lanes(spark, folder)))


def lane_vehicle_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct vehicles per lane of either table; report-only lanes count 0."""
    return tr.lane_vehicle_counts(tables.emissions(spark, folder), tables.lanes(spark, folder))


def lane_extents(spark: SparkSession, folder: str) -> DataFrame:
    """Per lane of either table, the lowest and highest sampled offset."""
    return tr.lane_extents(tables.emissions(spark, folder), tables.lanes(spark, folder))


def count_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    """The number of distinct valid vehicle ids."""
    return tr.valid_vehicles(tables.emissions(spark, folder)).agg(F.count_distinct("vehicle_id").alias("vehicles"))


def valid_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    """Emission samples of valid vehicles only."""
    return tr.valid_vehicles(tables.emissions(spark, folder))


def union_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Both traffic tables stacked into one 40-column table."""
    return tr.union_traffic(tables.lanes(spark, folder), tables.emissions(spark, folder))


def distinct_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Each lane, offset and x/y combination once."""
    return tr.distinct_positions(tables.emissions(spark, folder))


def vehicle_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Per valid vehicle over the run: fuel, mean speed, mean electricity and longest wait."""
    return tr.vehicle_statistics(tables.emissions(spark, folder))


def vehicle_emission_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per valid vehicle: samples, first and last time, pollutant, fuel and electricity totals."""
    return tr.vehicle_emission_totals(tables.emissions(spark, folder))


def top_polluting_vehicles(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` valid vehicles with the largest CO2 total."""
    totals = (tr.valid_vehicles(tables.emissions(spark, folder)).groupBy("vehicle_id")
              .agg(F.sum("vehicle_CO2").cast("double").alias("total_CO2"))
              .filter(F.col("total_CO2").isNotNull()))
    return tr.top_by(totals, k, [F.desc("total_CO2"), F.asc("vehicle_id")]).select("rank", "vehicle_id", "total_CO2")


def _sum(c: str, name: str):
    return F.sum(c).cast("double").alias(name)


def eclass_emission_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Samples, vehicles and totals per emission class and vehicle type."""
    return tr.traffic_by(tables.emissions(spark, folder), ["vehicle_eclass", "vehicle_type"], [
        _sum("vehicle_CO2", "total_CO2"), _sum("vehicle_NOx", "total_NOx"), _sum("vehicle_PMx", "total_PMx"),
        _sum("vehicle_fuel", "total_fuel")])


def network_emission_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Network-wide samples, active vehicles and totals per minute of simulation time."""
    em = tables.emissions(spark, folder).withColumn("minute", F.floor(F.col("timestep_time") / 60.0))
    return tr.traffic_by(em, ["minute"], [
        _sum("vehicle_CO2", "total_CO2"), _sum("vehicle_NOx", "total_NOx"), _sum("vehicle_PMx", "total_PMx"),
        _sum("vehicle_fuel", "total_fuel"), _sum("vehicle_electricity", "total_electricity"),
        F.avg("vehicle_speed").alias("avg_speed")])


def lane_interval_emissions(spark: SparkSession, folder: str, period: float = 300.0) -> DataFrame:
    """Per lane and reporting interval, emitted pollutants next to the lane's own report.

    Both sides are aggregated to one row per (lane, interval) before they are joined.
    """
    em = (tables.emissions(spark, folder).filter(F.col("lane_id").isNotNull())
          .withColumn("interval_begin", (F.lit(period) * F.floor(F.col("timestep_time") / period)).cast("float")))
    sampled = tr.traffic_by(em, ["lane_id", "interval_begin"], [
        _sum("vehicle_CO2", "total_CO2"), _sum("vehicle_NOx", "total_NOx")])
    reported = (tables.lanes(spark, folder).groupBy("lane_id", "interval_begin")
                .agg(F.max("lane_entered").alias("reported_entered")))
    return sampled.join(reported, ["lane_id", "interval_begin"], "left")


def lane_occupancy_peaks(spark: SparkSession, folder: str) -> DataFrame:
    """Per lane, the report with its highest occupancy (earliest on ties, then the largest density)."""
    lanes = tables.lanes(spark, folder).filter(F.col("lane_id").isNotNull() & F.col("lane_occupancy").isNotNull())
    best = lanes.groupBy("lane_id").agg(F.max(F.struct(
        F.col("lane_occupancy"), (-F.col("interval_begin")).alias("neg_begin"),
        F.coalesce(F.col("lane_laneDensity").isNotNull(), F.lit(False)).alias("has_density"),
        F.col("lane_laneDensity"))).alias("b"))
    return best.select("lane_id", (-F.col("b.neg_begin")).cast("float").alias("interval_begin"),
                       F.col("b.lane_occupancy").alias("lane_occupancy"),
                       F.col("b.lane_laneDensity").alias("lane_laneDensity"))


def top_lane_per_pollutant(spark: SparkSession, folder: str) -> DataFrame:
    """For each pollutant, the lane with the largest total of it."""
    return tr.top_lane_per_pollutant(tr.lane_pollutant_totals(tables.emissions(spark, folder)))


def approx_lane_vehicle_counts(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct vehicles per lane (HyperLogLog++), for dashboards over very large runs."""
    return (tables.emissions(spark, folder).filter(F.col("lane_id").isNotNull()).groupBy("lane_id")
            .agg(F.approx_count_distinct("vehicle_id", rsd).alias("approx_vehicles")))


def approx_speed_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile speed per lane (rank error about ``1/accuracy``)."""
    q = F.percentile_approx("vehicle_speed", [0.5, 0.9], accuracy)
    return (tables.emissions(spark, folder)
            .filter(F.col("lane_id").isNotNull() & F.col("vehicle_speed").isNotNull())
            .groupBy("lane_id").agg(q.alias("q"))
            .select("lane_id", F.col("q")[0].cast("float").alias("median_speed"),
                    F.col("q")[1].cast("float").alias("p90_speed")))


def with_points(spark: SparkSession, folder: str) -> DataFrame:
    """Every sample with its position as a point value."""
    em = tables.emissions(spark, folder)
    return em.select("timestep_time", "vehicle_id", "lane_id", point("vehicle_x", "vehicle_y").alias("point"))


def export_wkt(spark: SparkSession, folder: str) -> DataFrame:
    """Every sample with its position as WKT ``POINT (X Y)`` text."""
    em = tables.emissions(spark, folder).select("timestep_time", "vehicle_id", "lane_id", "vehicle_x", "vehicle_y")
    return with_point_wkt(em, "vehicle_x", "vehicle_y", "wkt").select("timestep_time", "vehicle_id", "lane_id", "wkt")


def _trajectory_rows(spark: SparkSession, folder: str, min_id: int) -> DataFrame:
    return (tables.emissions(spark, folder).distinct()
            .filter((F.col("vehicle_id") >= min_id) & F.col("vehicle_x").isNotNull() & F.col("vehicle_y").isNotNull()))


def vehicle_trajectories(spark: SparkSession, folder: str, min_id: int = VALID_MIN_ID) -> DataFrame:
    """Per valid vehicle, its de-duplicated positions joined in time order into one line.

    A vehicle has at most one sample per simulation step, so its line is bounded by the run's
    length; the group is one vehicle, never the whole table.
    """
    rows = _trajectory_rows(spark, folder, min_id)
    pts = F.sort_array(F.collect_list(F.struct("timestep_time", "vehicle_pos", "vehicle_x", "vehicle_y")))
    traj = rows.groupBy("vehicle_id").agg(pts.alias("pts"))
    return traj.select(
        "vehicle_id", F.size("pts").cast("int").alias("n_points"),
        F.transform("pts", lambda p: F.struct(p["vehicle_x"].alias("x"), p["vehicle_y"].alias("y"))).alias("path"),
        F.col("pts")[0]["timestep_time"].alias("first_time"),
        F.element_at("pts", -1)["timestep_time"].alias("last_time"))


def vehicle_trip_lengths(spark: SparkSession, folder: str, min_id: int = VALID_MIN_ID,
                         bucket_seconds: float = 60.0) -> DataFrame:
    """Per valid vehicle, the planar length of its ordered trajectory.

    Samples are ordered by time, then offset, x and y, a missing offset first. Steps are measured
    inside windows of one vehicle and one time bucket, and the step from each bucket's last point
    to the next bucket's first point is added from the buckets' ends; no window holds more than
    one bucket of one vehicle, however many rows a vehicle id carries.
    """
    rows = (_trajectory_rows(spark, folder, min_id)
            .withColumn("bucket", F.floor(F.col("timestep_time") / bucket_seconds)))
    order = ["timestep_time", "vehicle_pos", "vehicle_x", "vehicle_y"]
    w = Window.partitionBy("vehicle_id", "bucket").orderBy(*order)
    dx = F.col("vehicle_x") - F.lag("vehicle_x").over(w)
    dy = F.col("vehicle_y") - F.lag("vehicle_y").over(w)
    key = F.struct(*[F.col(c) for c in order])
    buckets = (rows.select("vehicle_id", "bucket", key.alias("k"), F.sqrt(dx * dx + dy * dy).alias("step"))
               .groupBy("vehicle_id", "bucket")
               .agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("step"), F.lit(0.0)).alias("inner"),
                    F.min("k").alias("first"), F.max("k").alias("last")))
    wb = Window.partitionBy("vehicle_id").orderBy("bucket")
    prev = F.lag("last").over(wb)
    gx = F.col("first.vehicle_x") - prev["vehicle_x"]
    gy = F.col("first.vehicle_y") - prev["vehicle_y"]
    joined = buckets.withColumn("gap", F.coalesce(F.sqrt(gx * gx + gy * gy), F.lit(0.0)))
    return joined.groupBy("vehicle_id").agg(
        F.sum("n").cast("int").alias("n_points"),
        (F.sum("inner") + F.sum("gap")).alias("trip_length"))


def index_points(spark: SparkSession, folder: str) -> DataFrame:
    """Every sample with the id of its hexagon grid cell."""
    em = tables.emissions(spark, folder).select("timestep_time", "vehicle_id", "lane_id", "vehicle_x", "vehicle_y")
    return grid.index_points(em).select("timestep_time", "vehicle_id", "lane_id", "ix")


def _located_cells(spark: SparkSession, folder: str) -> DataFrame:
    em = tables.emissions(spark, folder).filter(F.col("vehicle_x").isNotNull() & F.col("vehicle_y").isNotNull())
    return grid.index_points(em)


def with_cell_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Per grid cell with samples: its area in square kilometres and its sample count."""
    counts = _located_cells(spark, folder).groupBy("ix").agg(F.count(F.lit(1)).alias("samples"))
    return counts.select("ix", F.lit(cell_area_km2()).alias("grid_area"), "samples")


def cell_traffic_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Per grid cell: samples, distinct vehicles, pollutant totals and mean speed."""
    return tr.traffic_by(_located_cells(spark, folder), ["ix"], [
        _sum("vehicle_CO2", "total_CO2"), _sum("vehicle_NOx", "total_NOx"), _sum("vehicle_PMx", "total_PMx"),
        F.avg("vehicle_speed").alias("avg_speed")])


def approx_cell_vehicle_counts(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct vehicles per grid cell, for a city-wide heat map."""
    return (_located_cells(spark, folder).groupBy("ix")
            .agg(F.approx_count_distinct("vehicle_id", rsd).alias("approx_vehicles")))


def hex_cells_sql(source: str, axial: bool = False, resolution: int = 10) -> str:
    """DuckDB text adding the hexagon cell id ``ix`` of (vehicle_x, vehicle_y) to ``source``
    (and its axial ``hq``, ``hr`` when ``axial``)."""
    import math
    e = 76.1 * 7 ** ((10 - resolution) / 2)
    c1 = math.sqrt(3.0) / 3.0
    c2 = 2.0 / 3.0
    keep = " q AS hq, r AS hr," if axial else ""
    return f"""
(SELECT * EXCLUDE (qf, rf, q0, r0, s0, dq, dr, ds, q, r),{keep}
        CASE WHEN vehicle_x IS NOT NULL AND vehicle_y IS NOT NULL
             THEN {resolution * 2**56} + (q + 134217728) * 268435456 + (r + 134217728) END AS ix
 FROM (SELECT *, CAST(CASE WHEN dq > dr AND dq > ds THEN -r0 - s0 ELSE q0 END AS BIGINT) AS q,
              CAST(CASE WHEN NOT (dq > dr AND dq > ds) AND dr > ds THEN -q0 - s0 ELSE r0 END AS BIGINT) AS r
       FROM (SELECT *, abs(q0 - qf) AS dq, abs(r0 - rf) AS dr, abs(s0 - (-qf - rf)) AS ds
             FROM (SELECT *, floor(qf + 0.5e0) AS q0, floor(rf + 0.5e0) AS r0, floor(-qf - rf + 0.5e0) AS s0
                   FROM (SELECT *, (vehicle_x * {c1!r} - vehicle_y / 3e0) / {e!r} AS qf,
                                   (vehicle_y * {c2!r}) / {e!r} AS rf FROM {source})))))"""


INDEX_POINTS_SQL = f"SELECT timestep_time, vehicle_id, lane_id, ix FROM {hex_cells_sql('emission_samples')}"

WITH_CELL_AREAS_SQL = f"""
SELECT ix, 3 * sqrt(3e0) / 2 * 76.1e0 * 76.1e0 / 1e6 AS grid_area, count(*) AS samples
FROM {hex_cells_sql('emission_samples')} WHERE ix IS NOT NULL GROUP BY ix
"""

CELL_TRAFFIC_HEATMAP_SQL = f"""
SELECT ix, count(*) AS samples, count(DISTINCT vehicle_id) AS vehicles, sum(vehicle_CO2) AS total_CO2,
       sum(vehicle_NOx) AS total_NOx, sum(vehicle_PMx) AS total_PMx, avg(vehicle_speed) AS avg_speed
FROM {hex_cells_sql('emission_samples')} WHERE ix IS NOT NULL GROUP BY ix
"""


# Speed below which a sample counts as standing, in m/s (the simulator's halting threshold).
STANDING_SPEED = 0.1

LANE_CONGESTION_SQL = """
SELECT lane_id, count(*) AS samples, count(DISTINCT vehicle_id) AS vehicles, avg(vehicle_speed) AS avg_speed,
       avg(CASE WHEN vehicle_speed IS NULL THEN NULL WHEN vehicle_speed < 0.1e0 THEN 1e0 ELSE 0e0 END) AS standing_share,
       avg(vehicle_waiting) AS avg_waiting, max(vehicle_waiting) AS max_waiting, sum(vehicle_CO2) AS total_CO2
FROM emission_samples WHERE lane_id IS NOT NULL GROUP BY lane_id
"""


def lane_congestion(spark: SparkSession, folder: str, standing_speed: float = STANDING_SPEED) -> DataFrame:
    """Per lane: samples, vehicles, mean speed, share of standing samples, waits and CO2.

    Congested lanes (slow, many standing samples) next to high CO2 totals explain where a
    hotspot comes from.
    """
    em = tables.emissions(spark, folder).filter(F.col("lane_id").isNotNull())
    standing = F.when(F.col("vehicle_speed").isNotNull(),
                      F.when(F.col("vehicle_speed") < standing_speed, 1.0).otherwise(0.0))
    return tr.traffic_by(em, ["lane_id"], [
        F.avg("vehicle_speed").alias("avg_speed"), F.avg(standing).alias("standing_share"),
        F.avg("vehicle_waiting").alias("avg_waiting"), F.max("vehicle_waiting").alias("max_waiting"),
        _sum("vehicle_CO2", "total_CO2")])


def _union_traffic_sql() -> str:
    from trafficgeo.schemas import EMISSION_SCHEMA, LANE_SCHEMA
    lane_cols = [f.name for f in LANE_SCHEMA.fields]
    extra = [f for f in EMISSION_SCHEMA.fields if f.name not in lane_cols]
    duck = {"float": "FLOAT", "double": "DOUBLE", "int": "INTEGER", "string": "VARCHAR"}
    first = ", ".join(lane_cols + [f"CAST(NULL AS {duck[f.dataType.simpleString()]}) AS {f.name}" for f in extra])
    second = ", ".join([("lane_id" if c == "lane_id" else
                         f"CAST(NULL AS {duck[LANE_SCHEMA[c].dataType.simpleString()]}) AS {c}") for c in lane_cols]
                       + [f.name for f in extra])
    return f"SELECT {first} FROM lane_intervals UNION ALL SELECT {second} FROM emission_samples"


UNION_TRAFFIC_SQL = _union_traffic_sql()

EXPORT_WKT_SQL = r"""
SELECT timestep_time, vehicle_id, lane_id,
       CASE WHEN vehicle_x IS NOT NULL AND vehicle_y IS NOT NULL
            THEN 'POINT (' || regexp_replace(CAST(vehicle_x AS VARCHAR), '\.0$', '') || ' '
                 || regexp_replace(CAST(vehicle_y AS VARCHAR), '\.0$', '') || ')' END AS wkt
FROM emission_samples
"""

VEHICLE_TRAJECTORIES_SQL = """
WITH d AS (SELECT DISTINCT * FROM emission_samples
           WHERE vehicle_id >= 1 AND vehicle_x IS NOT NULL AND vehicle_y IS NOT NULL)
SELECT vehicle_id, CAST(count(*) AS INT) AS n_points,
       list(struct_pack(x := vehicle_x, y := vehicle_y)
            ORDER BY timestep_time NULLS FIRST, vehicle_pos NULLS FIRST, vehicle_x NULLS FIRST, vehicle_y NULLS FIRST) AS path,
       min(timestep_time) AS first_time, max(timestep_time) AS last_time
FROM d GROUP BY vehicle_id
"""


SIGNIFICANT_EMISSION_CELLS_SQL = f"""
WITH c AS (SELECT hq, hr, ix, sum(coalesce(vehicle_CO, 0e0) + coalesce(vehicle_CO2, 0e0) + coalesce(vehicle_HC, 0e0)
                                  + coalesce(vehicle_NOx, 0e0) + coalesce(vehicle_PMx, 0e0)) AS emission
           FROM {hex_cells_sql('emission_samples', axial=True)} WHERE ix IS NOT NULL GROUP BY hq, hr, ix),
w AS (SELECT count(*) AS n, avg(emission) AS m, stddev_pop(emission) AS s FROM c),
a AS (SELECT c.ix, c.emission, count(*) AS k, sum(o.emission) AS t
      FROM c JOIN c o ON abs(c.hq - o.hq) <= 1 AND abs(c.hr - o.hr) <= 1 AND abs(c.hq - o.hq + c.hr - o.hr) <= 1 GROUP BY c.ix, c.emission)
SELECT ix, emission, CAST(k AS INT) AS cells,
       (t - k * m) / nullif(s * sqrt((n * k - k * k) / nullif(CAST(n - 1 AS DOUBLE), 0)), 0) AS z_score
FROM a, w
"""


def significant_emission_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Emission per grid cell, and whether its neighbourhood emits more or less than chance would explain."""
    emission = sum((F.coalesce(F.col(f"vehicle_{p}").cast("double"), F.lit(0.0)) for p in POLLUTANTS), F.lit(0.0))
    return grid.neighbourhood_scores(tables.emissions(spark, folder), emission).withColumnRenamed("total", "emission")


def traffic_jams(spark: SparkSession, folder: str, radius: float = 50.0, seconds: float = 60.0, min_vehicles: int = 3) -> DataFrame:
    """Where and when traffic stood still: groups of vehicles standing close together in space and time."""
    return jams.traffic_jams(tables.emissions(spark, folder), radius, seconds, min_vehicles)
