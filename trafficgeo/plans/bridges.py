"""Analyses of the bridges file against the traffic.

A bridge is a distinct non-null geometry text of the bridges file (a GeoJSON LineString of
lon/lat vertices); repeated features count once. Samples (network metres) are compared with
bridges either in degrees after mapping the samples to lon/lat, or in metres after mapping the
bridge vertices to the network plane.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficgeo.config import BRIDGE_NEAR_DEG, BRIDGE_NEAR_M, BRIDGE_ZONE_RADIUS_M, VALID_MIN_ID, materialize
from trafficgeo.functions.geometry import path_distance, path_length, segments
from trafficgeo.functions.projection import local_to_lonlat
from trafficgeo.operators import grid
from trafficgeo.operators import traffic as tr
from trafficgeo.operators.keys import KEY, with_compact_key
from trafficgeo.operators.nearest import nearest_lines
from trafficgeo.operators.spatial_join import within_distance
from trafficgeo.sources import tables
from trafficgeo.sources.features import bridges as distinct_bridges
from trafficgeo.sources.features import decode_features

_COS0_SQL = "cos(radians(45.2625e0))"

# Distinct bridges, their segments in lon/lat and in network metres (DuckDB dialect).
BRIDGE_SEGMENTS_SQL = f"""
WITH b AS (SELECT DISTINCT geometry AS g FROM bridge_features WHERE geometry IS NOT NULL),
v AS (SELECT g, CAST(json_extract(g, '$.coordinates') AS DOUBLE[][]) AS c FROM b),
seg AS (
  SELECT g, i, c[i][1] AS ax, c[i][2] AS ay, c[i + 1][1] AS bx, c[i + 1][2] AS by_
  FROM v, LATERAL range(1, len(c)) t(i)),
segm AS (
  SELECT g, i,
         radians(ax - 21.1375e0) * 6371008.8e0 * {_COS0_SQL} AS ax, radians(ay - 45.2625e0) * 6371008.8e0 AS ay,
         radians(bx - 21.1375e0) * 6371008.8e0 * {_COS0_SQL} AS bx, radians(by_ - 45.2625e0) * 6371008.8e0 AS by_
  FROM seg),
lens AS (
  SELECT v.g, CAST(len(c) AS INT) AS n_vertices,
         coalesce((SELECT sum(sqrt((bx - ax) * (bx - ax) + (by_ - ay) * (by_ - ay))) FROM seg WHERE seg.g = v.g), 0) AS length_deg,
         coalesce((SELECT sum(sqrt((bx - ax) * (bx - ax) + (by_ - ay) * (by_ - ay))) FROM segm WHERE segm.g = v.g), 0) AS length_m
  FROM v),
longest AS (SELECT g, length_deg FROM lens ORDER BY length_deg DESC, g LIMIT 1),
pts AS (
  SELECT row_number() OVER () AS sid, *,
         21.1375e0 + degrees(vehicle_x / (6371008.8e0 * {_COS0_SQL})) AS lon,
         45.2625e0 + degrees(vehicle_y / 6371008.8e0) AS lat
  FROM emission_samples)
"""


def _seg_distance_sql(px: str, py: str) -> str:
    t = (f"greatest(0, least(1, CASE WHEN (bx - ax) * (bx - ax) + (by_ - ay) * (by_ - ay) > 0 THEN "
         f"(({px} - ax) * (bx - ax) + ({py} - ay) * (by_ - ay)) / ((bx - ax) * (bx - ax) + (by_ - ay) * (by_ - ay)) "
         f"ELSE 0 END))")
    return (f"sqrt(({px} - (ax + {t} * (bx - ax))) * ({px} - (ax + {t} * (bx - ax))) + "
            f"({py} - (ay + {t} * (by_ - ay))) * ({py} - (ay + {t} * (by_ - ay))))")


BRIDGE_LENGTHS_SQL = BRIDGE_SEGMENTS_SQL + """
SELECT g AS bridge_geometry, n_vertices, length_deg, length_m FROM lens
"""

LONGEST_FEATURES_SQL = BRIDGE_SEGMENTS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY length_deg DESC, g) AS INT) AS rank, g AS bridge_geometry, n_vertices, length_deg
FROM lens ORDER BY rank LIMIT 10
"""

_NEAR_LONGEST_SQL = BRIDGE_SEGMENTS_SQL + f""",
near AS (
  SELECT p.sid, min({_seg_distance_sql('p.lon', 'p.lat')}) AS distance
  FROM pts p, seg s JOIN longest l ON s.g = l.g
  WHERE p.vehicle_x IS NOT NULL AND p.vehicle_y IS NOT NULL GROUP BY p.sid),
rel AS (SELECT p.*, n.distance FROM pts p LEFT JOIN near n USING (sid))
"""

LONGEST_BRIDGE_VEHICLE_COUNT_SQL = _NEAR_LONGEST_SQL + """
SELECT (SELECT length_deg FROM longest) AS bridge_length, count(DISTINCT vehicle_id) AS vehicle_on_bridge
FROM rel WHERE vehicle_id >= 1 AND distance < 0.05 HAVING (SELECT count(*) FROM longest) > 0
"""

LONGEST_BRIDGE_VEHICLE_STATS_SQL = _NEAR_LONGEST_SQL + """
SELECT vehicle_id, sum(vehicle_fuel) AS sum_vehicle_fuel, avg(vehicle_speed) AS avg_vehicle_speed,
       avg(vehicle_electricity) AS avg_vehicle_electricity, max(vehicle_waiting) AS max_vehicle_waiting
FROM rel WHERE vehicle_id >= 1 AND distance < 0.05 GROUP BY vehicle_id
"""

LONGEST_WAITING_VEHICLES_SQL = _NEAR_LONGEST_SQL + """
SELECT CAST(row_number() OVER (ORDER BY max(vehicle_waiting) DESC NULLS LAST, vehicle_id) AS INT) AS rank,
       vehicle_id, max(vehicle_waiting) AS max_vehicle_waiting
FROM rel WHERE vehicle_id >= 1 AND distance < 0.05 GROUP BY vehicle_id ORDER BY rank LIMIT 20
"""

_NEAR_BRIDGES_SQL = BRIDGE_SEGMENTS_SQL + f""",
pairs AS (
  SELECT p.sid, s.g, min({_seg_distance_sql('p.vehicle_x', 'p.vehicle_y')}) AS distance
  FROM pts p, segm s WHERE p.vehicle_x IS NOT NULL AND p.vehicle_y IS NOT NULL GROUP BY p.sid, s.g),
near AS (SELECT p.*, pr.g, pr.distance FROM pairs pr JOIN pts p USING (sid) WHERE pr.distance < 50)
"""

WITHIN_DISTANCE_JOIN_SQL = _NEAR_BRIDGES_SQL + """
SELECT g AS bridge_geometry, timestep_time, vehicle_id, lane_id, distance FROM near
"""

BRIDGE_VEHICLE_COUNTS_SQL = _NEAR_BRIDGES_SQL + """
SELECT l.g AS bridge_geometry, count(n.sid) AS samples,
       count(DISTINCT CASE WHEN n.vehicle_id >= 1 THEN n.vehicle_id END) AS vehicles
FROM lens l LEFT JOIN near n ON n.g = l.g GROUP BY l.g
"""

RELATE_TO_LONGEST_BRIDGE_SQL = BRIDGE_SEGMENTS_SQL + f""",
ends AS (
  SELECT CAST(json_extract(g, '$.coordinates') AS DOUBLE[][]) AS c FROM longest),
near AS (
  SELECT p.sid, min({_seg_distance_sql('p.lon', 'p.lat')}) AS distance
  FROM pts p, seg s JOIN longest l ON s.g = l.g
  WHERE p.vehicle_x IS NOT NULL AND p.vehicle_y IS NOT NULL GROUP BY p.sid)
SELECT p.timestep_time, p.vehicle_id, p.lane_id, n.distance, n.distance = 0 AS intersects,
       CASE WHEN n.distance IS NOT NULL THEN n.distance = 0
            AND NOT ((p.lon = ends.c[1][1] AND p.lat = ends.c[1][2])
                     OR (p.lon = ends.c[len(ends.c)][1] AND p.lat = ends.c[len(ends.c)][2])) END AS contains
FROM pts p LEFT JOIN near n USING (sid), ends
"""


def ingest_bridge_features(spark: SparkSession, folder: str) -> DataFrame:
    """Typed bridge features: geometry type, lon/lat vertices, tag map and a stable feature id."""
    return decode_features(tables.bridge_features(spark, folder))


def _bridges(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_bridges(tables.bridge_features(spark, folder))


def _with_lengths(b: DataFrame) -> DataFrame:
    return (b.withColumn("length_deg", path_length(F.col("vertices"), "lon", "lat"))
            .withColumn("length_m", path_length(F.col("path"))))


def bridge_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Per bridge: vertex count, planar length in degrees and in network metres."""
    return _with_lengths(_bridges(spark, folder)).select("bridge_geometry", "n_vertices", "length_deg", "length_m")


def longest_features(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` longest bridges by planar length in degrees."""
    b = _with_lengths(_bridges(spark, folder))
    return tr.top_by(b, k, [F.desc("length_deg"), F.asc("bridge_geometry")]).select(
        "rank", "bridge_geometry", "n_vertices", "length_deg")


def longest_bridge(spark: SparkSession, folder: str) -> Column:
    """Scalar struct of the longest bridge: ``bridge_geometry``, ``length_deg``, lon/lat ``segs``,
    first and last vertex. Null when the file has no bridge."""
    b = _with_lengths(_bridges(spark, folder))
    top = b.orderBy(F.desc("length_deg"), F.asc("bridge_geometry")).limit(1)
    lons = F.transform("vertices", lambda v: v["lon"])
    lats = F.transform("vertices", lambda v: v["lat"])
    return top.select(F.struct(
        "bridge_geometry", "length_deg",
        segments(F.col("vertices"), "lon", "lat").alias("segs"),
        F.col("vertices")[0].alias("first"), F.element_at("vertices", -1).alias("last"),
        F.array_min(lons).alias("min_lon"), F.array_max(lons).alias("max_lon"),
        F.array_min(lats).alias("min_lat"), F.array_max(lats).alias("max_lat")).alias("b")).scalar()


def _lonlat_samples(spark: SparkSession, folder: str) -> DataFrame:
    em = tables.emissions(spark, folder)
    lon, lat = local_to_lonlat(F.col("vehicle_x"), F.col("vehicle_y"))
    return em.withColumn("lon", lon).withColumn("lat", lat)


def _near_longest(spark: SparkSession, folder: str, max_distance: float) -> tuple[DataFrame, Column]:
    """Valid-vehicle samples closer than ``max_distance`` degrees to the longest bridge.

    Two exact shortcuts decide most rows with plain arithmetic: a point closer than the radius
    to the first vertex is near, and a point outside the bridge's box padded by the radius is
    not. Only the rows in between measure every segment.
    """
    b = longest_bridge(spark, folder)
    r = float(max_distance)
    em = tr.valid_vehicles(_lonlat_samples(spark, folder)).filter(
        F.col("lon").isNotNull() & F.col("lat").isNotNull())
    em = em.select("*", F.explode(F.array(b)).alias("bridge"))
    lb = F.col("bridge")
    first = lb["first"]
    accept = ((F.col("lon") - first["lon"]) ** 2 + (F.col("lat") - first["lat"]) ** 2) < r * r
    reject = ((F.col("lon") < lb["min_lon"] - r) | (F.col("lon") > lb["max_lon"] + r)
              | (F.col("lat") < lb["min_lat"] - r) | (F.col("lat") > lb["max_lat"] + r))
    exact = path_distance(F.col("lon"), F.col("lat"), lb["segs"]) < r
    near = em.filter(F.when(accept, True).when(reject, False).otherwise(exact))
    return near.drop("bridge"), b


def longest_bridge_vehicle_count(spark: SparkSession, folder: str, max_distance: float = BRIDGE_NEAR_DEG) -> DataFrame:
    """Distinct valid vehicles within ``max_distance`` degrees of the longest bridge."""
    near, b = _near_longest(spark, folder, max_distance)
    counted = near.agg(F.count_distinct("vehicle_id").alias("vehicle_on_bridge"))
    return (counted.select(b["length_deg"].alias("bridge_length"), "vehicle_on_bridge")
            .filter(F.col("bridge_length").isNotNull()))


def longest_bridge_vehicle_stats(spark: SparkSession, folder: str, max_distance: float = BRIDGE_NEAR_DEG) -> DataFrame:
    """Per valid vehicle near the longest bridge: fuel, mean speed, mean electricity, longest wait."""
    near, _ = _near_longest(spark, folder, max_distance)
    return tr.vehicle_statistics(near)


def longest_waiting_vehicles(spark: SparkSession, folder: str, max_distance: float = BRIDGE_NEAR_DEG,
                             k: int = 20) -> DataFrame:
    """The ``k`` vehicles near the longest bridge with the longest single wait."""
    near, _ = _near_longest(spark, folder, max_distance)
    waits = near.groupBy("vehicle_id").agg(F.max("vehicle_waiting").alias("max_vehicle_waiting"))
    return tr.top_by(waits, k, [F.desc_nulls_last("max_vehicle_waiting"), F.asc("vehicle_id")]).select(
        "rank", "vehicle_id", "max_vehicle_waiting")


def relate_to_longest_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Every sample's distance in degrees to the longest bridge, with on-line flags."""
    b = longest_bridge(spark, folder)
    em = _lonlat_samples(spark, folder).select("*", F.explode(F.array(b)).alias("bridge"))
    lb = F.col("bridge")
    em = em.filter(lb.isNotNull())
    d = em.withColumn("distance", path_distance(F.col("lon"), F.col("lat"), lb["segs"]))
    at_end = (((F.col("lon") == lb["first"]["lon"]) & (F.col("lat") == lb["first"]["lat"]))
              | ((F.col("lon") == lb["last"]["lon"]) & (F.col("lat") == lb["last"]["lat"])))
    return d.select("timestep_time", "vehicle_id", "lane_id", "distance",
                    (F.col("distance") == 0.0).alias("intersects"),
                    F.when(F.col("distance").isNotNull(), (F.col("distance") == 0.0) & ~at_end).alias("contains"))


def _near_bridges(spark: SparkSession, folder: str, radius: float) -> DataFrame:
    em = tables.emissions(spark, folder).select("timestep_time", "vehicle_id", "lane_id", "vehicle_x", "vehicle_y")
    return within_distance(em, _bridges(spark, folder), ["bridge_geometry"], "path", radius)


def within_distance_join(spark: SparkSession, folder: str, radius: float = BRIDGE_NEAR_M) -> DataFrame:
    """Each sample paired with every bridge whose line passes within ``radius`` metres."""
    return _near_bridges(spark, folder, radius).select("bridge_geometry", "timestep_time", "vehicle_id", "lane_id",
                                                       "distance")


def nearest_bridges(spark: SparkSession, folder: str, count: int = 3) -> DataFrame:
    """The ``count`` bridges nearest to every vehicle position, however far away, with their distances in metres."""
    samples = tables.emissions(spark, folder).select("timestep_time", "vehicle_id", "lane_id", "vehicle_x", "vehicle_y")
    return nearest_lines(samples, _bridges(spark, folder), "bridge_geometry", "path", count).drop("vehicle_x", "vehicle_y")


def bridge_vehicle_counts(spark: SparkSession, folder: str, radius: float = BRIDGE_NEAR_M) -> DataFrame:
    """Per bridge: samples (any vehicle) and distinct valid vehicles within ``radius`` metres."""
    # counted by a short key: tasks that count distinct vehicles keep a row for each bridge and vehicle in memory
    every = materialize(spark, with_compact_key(_bridges(spark, folder), ["bridge_geometry"])
                        .select("bridge_geometry", "path", F.col(KEY).alias("bridge")), "bridges")
    em = tables.emissions(spark, folder).select("vehicle_id", "vehicle_x", "vehicle_y")
    counts = within_distance(em, every, ["bridge"], "path", radius).groupBy("bridge").agg(
        F.count(F.lit(1)).alias("samples"),
        F.count_distinct(F.when(F.col("vehicle_id") >= VALID_MIN_ID, F.col("vehicle_id"))).alias("vehicles"))
    return every.join(counts, "bridge", "left").select(
        "bridge_geometry", F.coalesce("samples", F.lit(0)).cast("long").alias("samples"),
        F.coalesce("vehicles", F.lit(0)).cast("long").alias("vehicles"))


def _cover(spark: SparkSession, folder: str, radius: float) -> DataFrame:
    # written first, so that a small cover reaches the samples without a shuffle
    return materialize(spark, grid.cover_zones(_bridges(spark, folder), ["bridge_geometry"], "path", radius), "zone-cells")


def cover_bridge_zones(spark: SparkSession, folder: str, radius: float = BRIDGE_ZONE_RADIUS_M) -> DataFrame:
    """Grid cells whose centre lies within ``radius`` metres of each bridge."""
    return _cover(spark, folder, radius)


def _indexed_samples(spark: SparkSession, folder: str) -> DataFrame:
    em = tables.emissions(spark, folder).filter(F.col("vehicle_x").isNotNull() & F.col("vehicle_y").isNotNull())
    return grid.index_points(em.select("timestep_time", "vehicle_id", "lane_id", "vehicle_x", "vehicle_y"))


def join_on_cells(spark: SparkSession, folder: str, radius: float = BRIDGE_ZONE_RADIUS_M) -> DataFrame:
    """Each sample paired with every bridge whose zone covers the sample's grid cell.

    Where bridges lie close together, every sample repeats many long geometry texts. Samples are therefore dealt out
    by cell, to parts with so few different texts that Parquet writes each text once a file.
    """
    return grid.pair_on_cells(_indexed_samples(spark, folder).select("timestep_time", "vehicle_id", "lane_id", "ix"),
                              _cover(spark, folder, radius), "bridge_geometry").select(
        "bridge_geometry", "timestep_time", "vehicle_id", "lane_id", "ix")


def bridge_cell_match_count(spark: SparkSession, folder: str, radius: float = BRIDGE_ZONE_RADIUS_M) -> DataFrame:
    """Total (sample, zone) pairs sharing a cell, each feature row of the file being one zone.

    Counted without forming the pairs: samples per cell times zones per cell, summed.
    """
    raw = tables.bridge_features(spark, folder).filter(F.col("geometry").isNotNull())
    copies = raw.groupBy(F.col("geometry").alias("bridge_geometry")).agg(F.count(F.lit(1)).alias("copies"))
    zones = (_cover(spark, folder, radius).join(copies, "bridge_geometry")
             .groupBy("ix").agg(F.sum("copies").alias("zones")))
    samples = _indexed_samples(spark, folder).groupBy("ix").agg(F.count(F.lit(1)).alias("samples"))
    return (samples.join(zones, "ix")
            .agg(F.coalesce(F.sum(F.col("samples") * F.col("zones")), F.lit(0)).cast("long").alias("matches")))


def bridge_cell_traffic(spark: SparkSession, folder: str, radius: float = BRIDGE_ZONE_RADIUS_M) -> DataFrame:
    """Per bridge: samples and distinct vehicles whose grid cell lies in the bridge's zone.

    Samples are first reduced to one row per (cell, vehicle) with a count, so the join to the
    zone cover carries at most one row per vehicle and cell.
    """
    per_cell = (_indexed_samples(spark, folder).groupBy("ix", "vehicle_id")
                .agg(F.count(F.lit(1)).alias("n")))
    joined = per_cell.join(_cover(spark, folder, radius), "ix")
    return joined.groupBy("bridge_geometry").agg(
        F.sum("n").cast("long").alias("samples"), F.count_distinct("vehicle_id").alias("vehicles"))


def _cell_cover_sql() -> str:
    import math
    from trafficgeo.plans.traffic import hex_cells_sql
    e = 76.1
    return BRIDGE_SEGMENTS_SQL + f""",
hexed AS {hex_cells_sql('emission_samples', axial=True)},
cells AS (SELECT DISTINCT ix, hq, hr FROM hexed WHERE ix IS NOT NULL),
cc AS (SELECT ix, {e * math.sqrt(3.0)!r} * (hq + hr / 2e0) AS cx, {1.5 * e!r} * hr AS cy FROM cells),
cov AS (SELECT s.g, c.ix FROM cc c, segm s GROUP BY s.g, c.ix HAVING min({_seg_distance_sql('c.cx', 'c.cy')}) < 150)
"""


JOIN_ON_CELLS_SQL = _cell_cover_sql() + """
SELECT cov.g AS bridge_geometry, h.timestep_time, h.vehicle_id, h.lane_id, h.ix
FROM hexed h JOIN cov ON h.ix = cov.ix
"""

BRIDGE_CELL_TRAFFIC_SQL = _cell_cover_sql() + """
SELECT cov.g AS bridge_geometry, count(*) AS samples, count(DISTINCT h.vehicle_id) AS vehicles
FROM hexed h JOIN cov ON h.ix = cov.ix GROUP BY cov.g
"""

BRIDGE_CELL_MATCH_COUNT_SQL = _cell_cover_sql() + """
SELECT count(*) AS matches
FROM hexed h JOIN cov ON h.ix = cov.ix JOIN bridge_features f ON f.geometry = cov.g
"""


def bridge_zone_areas(spark: SparkSession, folder: str, radius: float = BRIDGE_ZONE_RADIUS_M) -> DataFrame:
    """Per bridge, the area in square metres of the union of its segments' faceted zones, with the
    plain sum of the segment zone areas for comparison."""
    from trafficgeo.functions.geometry import buffer_zone_area
    from trafficgeo.operators.zones import union_zone_areas

    summed = _bridges(spark, folder).withColumn("sum_segment_areas", F.aggregate(
        segments(F.col("path")), F.lit(0.0), lambda acc, s: acc + buffer_zone_area(F.sqrt(s.len2), radius)))
    union = union_zone_areas(summed, ["bridge_geometry", "sum_segment_areas"], "path", radius)
    return union.select("bridge_geometry", "n_zones", "zone_area", "sum_segment_areas")
