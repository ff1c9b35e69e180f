"""Analyses around the hotspot: the most polluting lane and the zone around its chord.

The hotspot is the lane whose five pollutant totals are all positive and whose sum of them is
largest (ties to the smaller lane id). Its chord runs from its sample with the smallest
``(vehicle_pos, vehicle_x, vehicle_y)`` to the one with the largest. Distances are planar, in
the samples' metres.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficgeo.config import HOTSPOT_RADIUS_M, QUARTER_SEGMENTS, SECOND_ZONE_RADIUS_M, VALID_MIN_ID, materialize
from trafficgeo.functions.geometry import buffer_ring, ring_area
from trafficgeo.operators import hotspot as hs
from trafficgeo.operators import traffic as tr
from trafficgeo.operators.spatial_join import within_distance
from trafficgeo.sources import tables

# Lane sums, the hotspot and its chord, shared by the reference SQL below (DuckDB dialect).
HOTSPOT_SQL = """
WITH sums AS (
  SELECT lane_id, sum(vehicle_CO) AS t_co, sum(vehicle_CO2) AS t_co2, sum(vehicle_HC) AS t_hc,
         sum(vehicle_NOx) AS t_nox, sum(vehicle_PMx) AS t_pmx
  FROM emission_samples WHERE lane_id IS NOT NULL GROUP BY lane_id),
hot AS (
  SELECT lane_id, t_co + t_co2 + t_hc + t_nox + t_pmx AS total_emission FROM sums
  WHERE t_co > 0 AND t_co2 > 0 AND t_hc > 0 AND t_nox > 0 AND t_pmx > 0
  ORDER BY total_emission DESC, lane_id LIMIT 1),
pts AS (
  SELECT e.lane_id, vehicle_x, vehicle_y,
         row_number() OVER (ORDER BY vehicle_pos, vehicle_x, vehicle_y) AS ra,
         row_number() OVER (ORDER BY vehicle_pos DESC, vehicle_x DESC, vehicle_y DESC) AS rb
  FROM emission_samples e JOIN hot USING (lane_id)
  WHERE vehicle_pos IS NOT NULL AND vehicle_x IS NOT NULL AND vehicle_y IS NOT NULL),
chord AS (
  SELECT hot.lane_id, hot.total_emission, a.vehicle_x AS ax, a.vehicle_y AS ay,
         b.vehicle_x AS bx, b.vehicle_y AS by_
  FROM hot, pts a, pts b WHERE a.ra = 1 AND b.rb = 1),
rel AS (
  SELECT s.*, c.lane_id AS hot_lane,
         CASE WHEN (c.bx - c.ax) * (c.bx - c.ax) + (c.by_ - c.ay) * (c.by_ - c.ay) > 0
              THEN ((s.vehicle_x - c.ax) * (c.bx - c.ax) + (s.vehicle_y - c.ay) * (c.by_ - c.ay))
                   / ((c.bx - c.ax) * (c.bx - c.ax) + (c.by_ - c.ay) * (c.by_ - c.ay))
              ELSE 0 END AS t0,
         c.ax, c.ay, c.bx, c.by_
  FROM emission_samples s, chord c),
rel2 AS (
  SELECT *, CASE WHEN t0 < 0 THEN 0 WHEN t0 > 1 THEN 1 ELSE t0 END AS t FROM rel),
related AS (
  SELECT *, sqrt((vehicle_x - (ax + t * (bx - ax))) * (vehicle_x - (ax + t * (bx - ax)))
               + (vehicle_y - (ay + t * (by_ - ay))) * (vehicle_y - (ay + t * (by_ - ay)))) AS distance
  FROM rel2)
"""

HOTSPOT_ZONE_VEHICLE_COUNT_SQL = HOTSPOT_SQL + """
SELECT (SELECT lane_id FROM chord) AS lane_id, count(DISTINCT vehicle_id) AS vehicle_count
FROM related WHERE vehicle_id >= 1 AND distance < 175
HAVING (SELECT count(*) FROM chord) > 0
"""

HOTSPOT_ZONE_VEHICLE_COUNT_R150_SQL = HOTSPOT_SQL + """
SELECT (SELECT lane_id FROM chord) AS lane_id, count(DISTINCT vehicle_id) AS vehicle_count
FROM related WHERE vehicle_id >= 0 AND distance < 150
HAVING (SELECT count(*) FROM chord) > 0
"""

RELATE_TO_HOTSPOT_SQL = HOTSPOT_SQL + """
SELECT timestep_time, vehicle_id, lane_id, distance, distance < 175 AS contains, distance <= 175 AS intersects
FROM related
"""

FARTHEST_SAMPLES_SQL = HOTSPOT_SQL + """
SELECT CAST(row_number() OVER (ORDER BY distance DESC, timestep_time, vehicle_id, lane_id, vehicle_x, vehicle_y) AS INT) AS rank,
       vehicle_id, timestep_time, lane_id, distance
FROM related WHERE vehicle_id >= 1 AND distance IS NOT NULL
ORDER BY rank LIMIT 20
"""

HOTSPOT_ZONE_VEHICLES_SQL = HOTSPOT_SQL + """
SELECT vehicle_id, count(*) AS samples, min(timestep_time) AS first_time, max(timestep_time) AS last_time
FROM related WHERE vehicle_id >= 1 AND distance < 175 GROUP BY vehicle_id
"""

HOTSPOT_ZONE_SQL = HOTSPOT_SQL + """
SELECT lane_id, total_emission, ax AS start_x, ay AS start_y, bx AS end_x, by_ AS end_y,
       sqrt((bx - ax) * (bx - ax) + (by_ - ay) * (by_ - ay)) AS chord_length,
       2 * 175 * sqrt((bx - ax) * (bx - ax) + (by_ - ay) * (by_ - ay)) + 16 * 175 * 175 * sin(pi() / 16) AS zone_area
FROM chord
"""

LANE_POSITIONS_SQL = HOTSPOT_SQL + """
SELECT lane_id, vehicle_pos, vehicle_x, vehicle_y FROM emission_samples JOIN hot USING (lane_id)
"""

CLIP_POINTS_SQL = HOTSPOT_SQL + """
SELECT timestep_time, vehicle_id, lane_id,
       CASE WHEN distance <= 150 THEN struct_pack(x := vehicle_x, y := vehicle_y) END AS clipped
FROM related
"""

HOTSPOT_LANE_SAMPLES_SQL = HOTSPOT_SQL + """
SELECT r.lane_id, r.timestep_time, r.vehicle_id, r.vehicle_x, r.vehicle_y, r.distance,
       l.interval_id, l.interval_begin,
       CAST(CASE WHEN l.lane_laneDensity <> 0 THEN l.lane_sampledSeconds / 24e0 / l.lane_laneDensity END AS FLOAT) AS lane_length,
       CAST(l.lane_sampledSeconds * l.lane_speedRelative AS FLOAT) AS total_distance_travelled,
       CAST(3600e0 * l.lane_entered / 24000e0 AS FLOAT) AS traffic_volume_begin,
       CAST(3600e0 * l.lane_left / 24000e0 AS FLOAT) AS traffic_volume_end
FROM related r JOIN lane_intervals l ON r.lane_id = l.lane_id
WHERE r.vehicle_id >= 1 AND r.distance < 175
"""

ZONE_LANE_TRAFFIC_SUMMARY_SQL = HOTSPOT_SQL + """, zl AS (
  SELECT DISTINCT lane_id FROM related WHERE vehicle_id >= 1 AND distance < 175 AND lane_id IS NOT NULL),
m AS (
  SELECT lane_id,
         CAST(CASE WHEN lane_laneDensity <> 0 THEN lane_sampledSeconds / 24e0 / lane_laneDensity END AS FLOAT) AS ll,
         CAST(lane_sampledSeconds * lane_speedRelative AS FLOAT) AS td,
         CAST(3600e0 * lane_entered / 24000e0 AS FLOAT) AS vb,
         CAST(3600e0 * lane_left / 24000e0 AS FLOAT) AS ve
  FROM lane_intervals JOIN zl USING (lane_id))
SELECT lane_id, avg(ll) AS avg_lane_length, sum(td) AS sum_total_distance_travelled,
       avg(vb) AS mean_traffic_volume_begin, avg(ve) AS mean_traffic_volume_end
FROM m GROUP BY lane_id
"""

HOTSPOT_ZONE_LANES_SQL = HOTSPOT_SQL + """, z AS (
  SELECT lane_id, vehicle_id FROM related WHERE vehicle_id >= 1 AND distance < 175)
SELECT (SELECT lane_id FROM chord) AS hotspot_lane, lane_id, count(*) AS samples,
       count(DISTINCT vehicle_id) AS vehicles,
       count(DISTINCT vehicle_id) / (SELECT count(DISTINCT vehicle_id) FROM z) AS vehicle_share
FROM z WHERE lane_id IS NOT NULL GROUP BY lane_id
"""

TOP_LANE_ZONE_VEHICLE_COUNTS_SQL = """
WITH sums AS (
  SELECT lane_id, sum(vehicle_CO) AS t_co, sum(vehicle_CO2) AS t_co2, sum(vehicle_HC) AS t_hc,
         sum(vehicle_NOx) AS t_nox, sum(vehicle_PMx) AS t_pmx
  FROM emission_samples WHERE lane_id IS NOT NULL GROUP BY lane_id),
top AS (
  SELECT CAST(row_number() OVER (ORDER BY t_co + t_co2 + t_hc + t_nox + t_pmx DESC, lane_id) AS INT) AS rank, lane_id
  FROM sums WHERE t_co > 0 AND t_co2 > 0 AND t_hc > 0 AND t_nox > 0 AND t_pmx > 0
  ORDER BY rank LIMIT 10),
pts AS (
  SELECT e.lane_id, vehicle_x, vehicle_y,
         row_number() OVER (PARTITION BY e.lane_id ORDER BY vehicle_pos, vehicle_x, vehicle_y) AS ra,
         row_number() OVER (PARTITION BY e.lane_id ORDER BY vehicle_pos DESC, vehicle_x DESC, vehicle_y DESC) AS rb
  FROM emission_samples e JOIN top USING (lane_id)
  WHERE vehicle_pos IS NOT NULL AND vehicle_x IS NOT NULL AND vehicle_y IS NOT NULL),
chord AS (
  SELECT top.rank, top.lane_id, a.vehicle_x AS ax, a.vehicle_y AS ay, b.vehicle_x AS bx, b.vehicle_y AS by_
  FROM top JOIN pts a ON a.lane_id = top.lane_id AND a.ra = 1 JOIN pts b ON b.lane_id = top.lane_id AND b.rb = 1),
rel AS (
  SELECT c.rank, s.vehicle_id, s.vehicle_x, s.vehicle_y, c.ax, c.ay, c.bx, c.by_,
         greatest(0, least(1, CASE WHEN (c.bx - c.ax) * (c.bx - c.ax) + (c.by_ - c.ay) * (c.by_ - c.ay) > 0
              THEN ((s.vehicle_x - c.ax) * (c.bx - c.ax) + (s.vehicle_y - c.ay) * (c.by_ - c.ay))
                   / ((c.bx - c.ax) * (c.bx - c.ax) + (c.by_ - c.ay) * (c.by_ - c.ay)) ELSE 0 END)) AS t
  FROM emission_samples s, chord c WHERE s.vehicle_id >= 1),
d AS (
  SELECT rank, vehicle_id,
         sqrt((vehicle_x - (ax + t * (bx - ax))) * (vehicle_x - (ax + t * (bx - ax)))
            + (vehicle_y - (ay + t * (by_ - ay))) * (vehicle_y - (ay + t * (by_ - ay)))) AS distance FROM rel)
SELECT top.rank, top.lane_id, count(DISTINCT d.vehicle_id) AS vehicle_count
FROM top LEFT JOIN d ON d.rank = top.rank AND d.distance < 175 GROUP BY top.rank, top.lane_id
"""

HOTSPOT_BUFFER_POLYGON_SQL = HOTSPOT_SQL + """,
g AS (SELECT lane_id, ax, ay, bx, by_, atan2(by_ - ay, bx - ax) AS al FROM chord),
r AS (
  SELECT lane_id,
         CASE WHEN ax = bx AND ay = by_ THEN
           list_concat([struct_pack(x := ax + 175e0 * cos(k * (pi() / 16)), y := ay + 175e0 * sin(k * (pi() / 16)))
                        FOR k IN range(32)],
                       [struct_pack(x := ax + 175e0 * cos(0e0), y := ay + 175e0 * sin(0e0))])
         ELSE
           list_concat([struct_pack(x := bx + 175e0 * cos(al - pi() / 2 + k * (pi() / 16)),
                                    y := by_ + 175e0 * sin(al - pi() / 2 + k * (pi() / 16))) FOR k IN range(17)],
                       [struct_pack(x := ax + 175e0 * cos(al + pi() / 2 + k * (pi() / 16)),
                                    y := ay + 175e0 * sin(al + pi() / 2 + k * (pi() / 16))) FOR k IN range(17)],
                       [struct_pack(x := bx + 175e0 * cos(al - pi() / 2), y := by_ + 175e0 * sin(al - pi() / 2))])
         END AS ring
  FROM g)
SELECT lane_id, CAST(len(ring) - 1 AS INT) AS n_vertices, ring,
       abs(list_sum([ring[i].x * ring[i + 1].y - ring[i + 1].x * ring[i].y FOR i IN range(1, len(ring))])) / 2
         AS area
FROM r
"""


def hotspot_zone_vehicle_count(spark: SparkSession, folder: str, radius: float = HOTSPOT_RADIUS_M,
                               min_id: int = VALID_MIN_ID, chord: Column | None = None) -> DataFrame:
    """How many distinct valid vehicles passed within ``radius`` of the hotspot lane's chord.

    Every sample row is tested, not only the hotspot's. One row ``lane_id, vehicle_count``;
    no row when no lane has all five pollutant totals positive. ``chord`` is the hotspot's, if known.
    """
    return hs.zone_vehicle_count(tables.emissions(spark, folder), radius, min_id, chord)


def hotspot_zone_vehicle_count_r150(spark: SparkSession, folder: str) -> DataFrame:
    """The zone count with radius 150 m, counting vehicle ids from 0."""
    return hs.zone_vehicle_count(tables.emissions(spark, folder), SECOND_ZONE_RADIUS_M, 0)


def relate_to_hotspot(spark: SparkSession, folder: str, radius: float = HOTSPOT_RADIUS_M) -> DataFrame:
    """Every sample's distance to the hotspot chord, with inside (``<``) and touching (``<=``) flags."""
    em = tables.emissions(spark, folder)
    rel = hs.relate_to_chord(em, hs.hotspot_chord(em), radius)
    return rel.select("timestep_time", "vehicle_id", "lane_id", "distance", "contains", "intersects")


def farthest_samples(spark: SparkSession, folder: str, k: int = 20, chord: Column | None = None) -> DataFrame:
    """The ``k`` valid-vehicle samples farthest from the hotspot chord, ranked."""
    em = tables.emissions(spark, folder)
    rel = hs.relate_to_chord(em, hs.hotspot_chord(em) if chord is None else chord)
    rel = tr.valid_vehicles(rel).filter(F.col("distance").isNotNull())
    order = [F.desc("distance"), F.asc("timestep_time"), F.asc("vehicle_id"), F.asc("lane_id"),
             F.asc("vehicle_x"), F.asc("vehicle_y")]
    return tr.top_by(rel, k, order).select("rank", "vehicle_id", "timestep_time", "lane_id", "distance")


def hotspot_zone_vehicles(spark: SparkSession, folder: str, radius: float = HOTSPOT_RADIUS_M) -> DataFrame:
    """Each valid vehicle inside the hotspot zone with its in-zone samples and first and last time."""
    em = tables.emissions(spark, folder)
    inside = hs.in_zone(em, hs.hotspot_chord(em), radius, VALID_MIN_ID)
    return inside.groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("samples"),
        F.min("timestep_time").alias("first_time"), F.max("timestep_time").alias("last_time"))


def hotspot_zone(spark: SparkSession, folder: str, radius: float = HOTSPOT_RADIUS_M) -> DataFrame:
    """The hotspot lane, its total emission, chord and the area of its faceted zone."""
    top = hs.hotspot_lanes(tables.emissions(spark, folder), 1)
    return top.select("lane_id", "total_emission", "start_x", "start_y", "end_x", "end_y", "chord_length",
                      hs.zone_area(F.col("chord_length"), radius).alias("zone_area"))


def hotspot_buffer_polygon(spark: SparkSession, folder: str, radius: float = HOTSPOT_RADIUS_M) -> DataFrame:
    """The hotspot zone as a closed counter-clockwise vertex ring, with its area."""
    top = hs.hotspot_lanes(tables.emissions(spark, folder), 1)
    ring = top.select("lane_id", buffer_ring(F.col("start_x"), F.col("start_y"), F.col("end_x"), F.col("end_y"),
                                             radius, QUARTER_SEGMENTS).alias("ring"))
    return ring.select("lane_id", (F.size("ring") - 1).cast("int").alias("n_vertices"), "ring",
                       ring_area(F.col("ring")).alias("area"))


def lane_zone_areas(spark: SparkSession, folder: str, radius: float = HOTSPOT_RADIUS_M) -> DataFrame:
    """Per lane, the chord length and the area of the faceted zone around the chord."""
    chords = tr.lane_chords(tables.emissions(spark, folder))
    return chords.select("lane_id", "chord_length", hs.zone_area(F.col("chord_length"), radius).alias("zone_area"))


def lane_positions(spark: SparkSession, folder: str, lane: str | None = None, offset: float | None = None) -> DataFrame:
    """Offset and x/y of every sample on a lane, the hotspot if none is named, or only of those at ``offset``."""
    em = tables.emissions(spark, folder)
    hotspot = tr.ranked_emission_lanes(tr.lane_summary(em), 1).select("lane_id")
    on_lane = em.filter(F.col("lane_id") == (hotspot.scalar() if lane is None else F.lit(lane)))
    if offset is not None:
        on_lane = on_lane.filter(F.col("vehicle_pos") == F.lit(offset).cast("float"))
    return (on_lane
            .select("lane_id", "vehicle_pos", "vehicle_x", "vehicle_y"))


def clip_points(spark: SparkSession, folder: str, radius: float = SECOND_ZONE_RADIUS_M) -> DataFrame:
    """Each sample's position kept when inside or on the hotspot's zone, else null."""
    em = tables.emissions(spark, folder)
    rel = hs.relate_to_chord(em, hs.hotspot_chord(em), radius)
    clipped = F.when(F.col("intersects"), F.struct(F.col("vehicle_x").alias("x"), F.col("vehicle_y").alias("y")))
    return rel.select("timestep_time", "vehicle_id", "lane_id", clipped.alias("clipped"))


def _zone_lanes_input(em: DataFrame, radius: float, chord: Column | None = None) -> DataFrame:
    return hs.in_zone(em, hs.hotspot_chord(em) if chord is None else chord, radius, VALID_MIN_ID)


def hotspot_lane_samples(spark: SparkSession, folder: str, radius: float = HOTSPOT_RADIUS_M,
                         chord: Column | None = None) -> DataFrame:
    """In-zone samples paired with every interval report of their lane, with the four lane metrics.

    The reports are first cut down to the zone's lanes (a semi-join on the few distinct lanes in
    the zone), so the many-to-many join that follows has a small side to broadcast.
    """
    em = tables.emissions(spark, folder)
    inside = _zone_lanes_input(em, radius, chord).select("lane_id", "timestep_time", "vehicle_id", "vehicle_x",
                                                  "vehicle_y", "distance")
    zone_lanes = inside.select("lane_id").filter(F.col("lane_id").isNotNull()).distinct()
    reports = tr.lane_metrics(tables.lanes(spark, folder)).join(zone_lanes, "lane_id", "left_semi")
    reports = reports.select("lane_id", "interval_id", "interval_begin", "lane_length", "total_distance_travelled",
                             "traffic_volume_begin", "traffic_volume_end")
    return inside.join(reports, "lane_id")


def zone_lane_traffic_summary(spark: SparkSession, folder: str, radius: float = HOTSPOT_RADIUS_M) -> DataFrame:
    """The lane traffic summary for only the lanes that carry valid samples inside the hotspot zone."""
    em = tables.emissions(spark, folder)
    zone_lanes = _zone_lanes_input(em, radius).select("lane_id").filter(F.col("lane_id").isNotNull()).distinct()
    reports = tr.lane_metrics(tables.lanes(spark, folder)).join(zone_lanes, "lane_id", "left_semi")
    return tr.lane_traffic_summary(reports, positive_only=False)


def hotspot_zone_lanes(spark: SparkSession, folder: str, radius: float = HOTSPOT_RADIUS_M) -> DataFrame:
    """Every lane with valid samples inside the hotspot zone and its share of the zone's vehicles.

    Columns ``hotspot_lane, lane_id, samples, vehicles, vehicle_share``: in-zone samples and
    distinct vehicles on the lane, and those vehicles over all distinct vehicles in the zone (the
    zone vehicle count, which also counts samples without a lane). Shows whether the zone's
    traffic runs along the hotspot lane itself or on crossing and parallel lanes.

    The in-zone samples are reduced once to distinct ``(lane, vehicle)`` pairs (combined
    map-side, so a lane holding a large share of the samples is one partial row per task). The
    pairs are written, and the per-lane counts and the zone total are both computed from them.
    """
    em = tables.emissions(spark, folder)
    cols = em.select("lane_id", "vehicle_id", "vehicle_x", "vehicle_y").filter(F.col("vehicle_id") >= VALID_MIN_ID)
    bound = hs.bind_chord(cols, hs.hotspot_chord(em))
    inside = bound.filter(hs.chord_distance(F.col("chord")) < F.lit(float(radius)))
    pairs = inside.groupBy(F.col("chord")["lane_id"].alias("hotspot_lane"), "lane_id", "vehicle_id").agg(
        F.count(F.lit(1)).alias("samples"))
    pairs = materialize(spark, pairs, "zone-pairs")
    zone_vehicles = pairs.agg(F.count_distinct("vehicle_id")).scalar()
    lanes = (pairs.filter(F.col("lane_id").isNotNull())
             .groupBy("hotspot_lane", "lane_id")
             .agg(F.sum("samples").alias("samples"), F.count(F.lit(1)).alias("vehicles")))
    return lanes.select("hotspot_lane", "lane_id", "samples", "vehicles",
                        (F.col("vehicles") / zone_vehicles).alias("vehicle_share"))


def top_lane_zone_vehicle_counts(spark: SparkSession, folder: str, k: int = 10,
                                 radius: float = HOTSPOT_RADIUS_M) -> DataFrame:
    """For each of the ``k`` most polluting lanes, distinct valid vehicles within ``radius`` of its chord.

    The ``k`` chords become a small cell index; each sample joins only the chords whose padded
    cells contain it, instead of being measured against all of them.
    """
    em = tables.emissions(spark, folder)
    ranked = materialize(spark, tr.ranked_emission_lanes(tr.lane_summary(em), k), "top-lanes")
    top = hs.with_chords(em, ranked).select(
        "rank",
        F.array(F.struct(F.col("start_x").alias("x"), F.col("start_y").alias("y")),
                F.struct(F.col("end_x").alias("x"), F.col("end_y").alias("y"))).alias("path"))
    chords = top.select(F.col("rank").alias("zone_rank"), "path")
    near = within_distance(tr.valid_vehicles(em).select("vehicle_id", "vehicle_x", "vehicle_y"),
                           chords, ["zone_rank"], "path", radius)
    counts = near.groupBy("zone_rank").agg(F.count_distinct("vehicle_id").alias("vehicle_count"))
    return (ranked.select("rank", "lane_id")
            .join(counts.withColumnRenamed("zone_rank", "rank"), "rank", "left")
            .select("rank", "lane_id", F.coalesce("vehicle_count", F.lit(0)).cast("long").alias("vehicle_count")))


def approx_hotspot_vehicle_count(spark: SparkSession, folder: str, radius: float = HOTSPOT_RADIUS_M,
                                 rsd: float = 0.005) -> DataFrame:
    """The flagship zone count estimated with HyperLogLog++ (``rsd`` relative standard deviation)."""
    em = tables.emissions(spark, folder)
    chord = hs.hotspot_chord(em)
    est = hs.in_zone(em, chord, radius, VALID_MIN_ID).agg(F.approx_count_distinct("vehicle_id", rsd).alias("approx_count"))
    return est.select(chord["lane_id"].alias("lane_id"), "approx_count").filter(F.col("lane_id").isNotNull())
