"""Map extract analyses: ways, bridges, the city area and its relation to traffic and bridges.

The city is every relation tagged ``place=city`` whose ``name`` equals the given name exactly;
its area is the set of points inside an odd number of the rings formed by the outer and inner
member ways. Metric results map lon/lat to the network plane first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficgeo.config import CITY_NAME, materialize, work_dir
from trafficgeo.functions.geometry import path_length
from trafficgeo.functions.projection import local_to_lonlat, lonlat_to_local, lonlat_to_mercator, project_path
from trafficgeo.operators import osm
from trafficgeo.operators.exposure import emissions_near
from trafficgeo.operators.outlines import outlines
from trafficgeo.sources import tables
from trafficgeo.sources.features import bridges as distinct_bridges
from trafficgeo.sources.geojson import write_line_features

# Band heights of the edge index: degrees for lon/lat tests, metres for areas.
BAND_DEG = 0.002
BAND_M = 200.0

ASSEMBLE_WAYS_SQL = """
WITH e AS (SELECT way_id, unnest(node_ids) AS node_id, generate_subscripts(node_ids, 1) AS seq FROM osm_ways),
j AS (SELECT e.way_id, e.seq, n.lon, n.lat FROM e LEFT JOIN osm_nodes n USING (node_id))
SELECT way_id, CAST(count(*) AS INT) AS n_vertices,
       list(struct_pack(lon := lon, lat := lat) ORDER BY seq) AS path
FROM j GROUP BY way_id HAVING count(lon) = count(*) AND count(*) >= 2
"""

WAYS_MISSING_NODES_SQL = """
WITH e AS (SELECT way_id, unnest(node_ids) AS node_id FROM osm_ways),
m AS (SELECT e.way_id, count(*) FILTER (WHERE n.node_id IS NULL) AS missing
      FROM e LEFT JOIN osm_nodes n USING (node_id) GROUP BY e.way_id),
w AS (SELECT w.way_id, len(w.node_ids) AS n, coalesce(m.missing, 0) AS missing FROM osm_ways w LEFT JOIN m USING (way_id))
SELECT way_id, CASE WHEN missing > 0 THEN 'missing_node' ELSE 'too_few_nodes' END AS reason, CAST(missing AS INT) AS missing
FROM w WHERE missing > 0 OR n < 2
"""

SELECT_BRIDGES_SQL = """
WITH t AS (
  SELECT way_id, (list_filter(tags, lambda x: x.key = 'highway'))[1].value AS highway,
         (list_filter(tags, lambda x: x.key = 'bridge'))[1].value AS bridge FROM osm_ways)
SELECT way_id, highway, bridge FROM t
WHERE bridge = 'yes' AND (contains(highway, 'primary') OR highway = 'secondary')
"""

SELECT_CITY_SQL = """
SELECT relation_id FROM osm_relations
WHERE len(list_filter(tags, lambda x: x.key = 'place' AND x.value = 'city')) > 0
  AND len(list_filter(tags, lambda x: x.key = 'name' AND x.value = 'Сребрноград')) > 0
"""

PROJECT_COORDINATES_SQL = """
SELECT node_id, radians(lon - 21.1375e0) * 6371008.8e0 * cos(radians(45.2625e0)) AS x,
       radians(lat - 45.2625e0) * 6371008.8e0 AS y,
       6378137e0 * radians(lon) AS mx, 6378137e0 * ln(tan(pi() / 4 + radians(lat) / 2)) AS my
FROM osm_nodes
"""

ROAD_LENGTH_BY_CLASS_SQL = f"""
WITH w AS ({ASSEMBLE_WAYS_SQL}),
h AS (SELECT way_id, (list_filter(tags, lambda x: x.key = 'highway'))[1].value AS highway FROM osm_ways),
s AS (
  SELECT w.way_id, i,
         radians(path[i].lon - 21.1375e0) * 6371008.8e0 * cos(radians(45.2625e0)) AS ax,
         radians(path[i].lat - 45.2625e0) * 6371008.8e0 AS ay,
         radians(path[i + 1].lon - 21.1375e0) * 6371008.8e0 * cos(radians(45.2625e0)) AS bx,
         radians(path[i + 1].lat - 45.2625e0) * 6371008.8e0 AS by_
  FROM w, LATERAL range(1, len(path)) t(i)),
l AS (SELECT way_id, sum(sqrt((bx - ax) * (bx - ax) + (by_ - ay) * (by_ - ay))) AS length_m FROM s GROUP BY way_id)
SELECT h.highway, count(*) AS ways, sum(l.length_m) AS length_m
FROM l JOIN h USING (way_id) WHERE h.highway IS NOT NULL GROUP BY h.highway
"""

# Boundary edges of the named city (DuckDB dialect), shared by the city SQL below.
CITY_EDGES_SQL = """
WITH city AS (
  SELECT relation_id, members FROM osm_relations
  WHERE len(list_filter(tags, lambda x: x.key = 'place' AND x.value = 'city')) > 0
    AND len(list_filter(tags, lambda x: x.key = 'name' AND x.value = 'Сребрноград')) > 0),
m AS (SELECT relation_id, unnest(members) AS m, generate_subscripts(members, 1) AS member FROM city),
mw AS (SELECT relation_id, member, m.ref AS way_id, m.role AS role FROM m
       WHERE m.type = 'way' AND m.role IN ('outer', 'inner')),
wn AS (SELECT way_id, unnest(node_ids) AS node_id, generate_subscripts(node_ids, 1) AS seq FROM osm_ways
       WHERE way_id IN (SELECT way_id FROM mw)),
j AS (SELECT wn.*, n.lon, n.lat FROM wn LEFT JOIN osm_nodes n USING (node_id)),
miss AS (SELECT way_id, count(*) FILTER (WHERE lon IS NULL) AS miss FROM j GROUP BY way_id),
broken AS (SELECT DISTINCT mw.relation_id FROM mw LEFT JOIN osm_ways w USING (way_id) LEFT JOIN miss USING (way_id)
           WHERE w.way_id IS NULL OR coalesce(miss.miss, 0) > 0),
e AS (
  SELECT mw.relation_id, mw.member, mw.way_id, mw.role, a.seq - 1 AS seq, a.lon AS x1, a.lat AS y1,
         b.lon AS x2, b.lat AS y2, a.node_id AS n1, b.node_id AS n2
  FROM mw JOIN j a ON a.way_id = mw.way_id JOIN j b ON b.way_id = a.way_id AND b.seq = a.seq + 1
  WHERE mw.relation_id NOT IN (SELECT relation_id FROM broken)),
ends AS (SELECT relation_id, n1 AS node FROM e UNION ALL SELECT relation_id, n2 FROM e),
odd AS (SELECT DISTINCT relation_id FROM ends GROUP BY relation_id, node HAVING count(*) % 2 = 1),
boundary AS (SELECT * FROM e WHERE relation_id NOT IN (SELECT relation_id FROM odd))
"""

CITY_BOUNDARY_SQL = CITY_EDGES_SQL + """
SELECT relation_id, way_id, CAST(seq AS INT) AS seq, role, x1, y1, x2, y2 FROM boundary
"""

SAMPLES_LOCATED_SQL = CITY_EDGES_SQL + """,
pts AS (
  SELECT row_number() OVER () AS sid, timestep_time, vehicle_id, lane_id, vehicle_CO2, vehicle_NOx, vehicle_PMx,
         21.1375e0 + degrees(vehicle_x / (6371008.8e0 * cos(radians(45.2625e0)))) AS px,
         45.2625e0 + degrees(vehicle_y / 6371008.8e0) AS py
  FROM emission_samples),
c AS (
  SELECT p.sid,
         sum(CASE WHEN (y1 > py) <> (y2 > py) AND px < x1 + (py - y1) * (x2 - x1) / (y2 - y1) THEN 1 ELSE 0 END) AS n,
         bool_or((x2 - x1) * (py - y1) - (y2 - y1) * (px - x1) = 0 AND px BETWEEN least(x1, x2) AND greatest(x1, x2)
                 AND py BETWEEN least(y1, y2) AND greatest(y1, y2)) AS on_edge
  FROM pts p, boundary b WHERE p.px IS NOT NULL AND p.py IS NOT NULL GROUP BY p.sid),
located AS (
  SELECT pts.*,
         CASE WHEN px IS NULL OR py IS NULL THEN NULL ELSE coalesce(n % 2 = 1 AND NOT on_edge, false) END AS contains,
         CASE WHEN px IS NULL OR py IS NULL THEN NULL ELSE coalesce(n % 2 = 1 OR on_edge, false) END AS intersects
  FROM pts LEFT JOIN c USING (sid))
"""

SAMPLES_IN_CITY_SQL = SAMPLES_LOCATED_SQL + """
SELECT timestep_time, vehicle_id, lane_id, contains, intersects FROM located
"""

CITY_EMISSION_TOTALS_SQL = SAMPLES_LOCATED_SQL + """
SELECT intersects AS in_city, count(*) AS samples, count(DISTINCT vehicle_id) AS vehicles,
       sum(vehicle_CO2) AS total_CO2, sum(vehicle_NOx) AS total_NOx, sum(vehicle_PMx) AS total_PMx
FROM located GROUP BY 1
"""


def _lines_meeting_city_sql(lines: str) -> str:
    """DuckDB text: ``hits(id)`` of lines ``(id, path list<struct<lon, lat>>)`` meeting the city area."""
    def o(ax, ay, bx, by, cx, cy):
        return f"sign(({bx} - {ax}) * ({cy} - {ay}) - ({by} - {ay}) * ({cx} - {ax}))"

    def on(px, py, ax, ay, bx, by):
        return (f"({px} BETWEEN least({ax}, {bx}) AND greatest({ax}, {bx}) "
                f"AND {py} BETWEEN least({ay}, {by}) AND greatest({ay}, {by}))")

    o1, o2 = o("s.ax", "s.ay", "s.bx", "s.by_", "b.x1", "b.y1"), o("s.ax", "s.ay", "s.bx", "s.by_", "b.x2", "b.y2")
    o3, o4 = o("b.x1", "b.y1", "b.x2", "b.y2", "s.ax", "s.ay"), o("b.x1", "b.y1", "b.x2", "b.y2", "s.bx", "s.by_")
    meets = (f"(({o1}) <> ({o2}) AND ({o3}) <> ({o4})) "
             f"OR (({o1}) = 0 AND {on('b.x1', 'b.y1', 's.ax', 's.ay', 's.bx', 's.by_')}) "
             f"OR (({o2}) = 0 AND {on('b.x2', 'b.y2', 's.ax', 's.ay', 's.bx', 's.by_')}) "
             f"OR (({o3}) = 0 AND {on('s.ax', 's.ay', 'b.x1', 'b.y1', 'b.x2', 'b.y2')}) "
             f"OR (({o4}) = 0 AND {on('s.bx', 's.by_', 'b.x1', 'b.y1', 'b.x2', 'b.y2')})")
    return f""",
lines AS ({lines}),
segs AS (SELECT id, path[i].lon AS ax, path[i].lat AS ay, path[i + 1].lon AS bx, path[i + 1].lat AS by_
         FROM lines, LATERAL range(1, len(path)) t(i)),
touch AS (SELECT DISTINCT s.id FROM segs s, boundary b WHERE {meets}),
firsts AS (SELECT id, path[1].lon AS px, path[1].lat AS py FROM lines),
inside AS (
  SELECT f.id FROM firsts f, boundary b GROUP BY f.id
  HAVING sum(CASE WHEN (y1 > py) <> (y2 > py) AND px < x1 + (py - y1) * (x2 - x1) / (y2 - y1) THEN 1 ELSE 0 END) % 2 = 1
      OR bool_or((x2 - x1) * (py - y1) - (y2 - y1) * (px - x1) = 0 AND {on('px', 'py', 'x1', 'y1', 'x2', 'y2')})),
hits AS (SELECT id FROM touch UNION SELECT id FROM inside)
"""


WAYS_INTERSECTING_CITY_SQL = CITY_EDGES_SQL + _lines_meeting_city_sql(
    "SELECT way_id AS id, n_vertices, path FROM (" + ASSEMBLE_WAYS_SQL + ")") + """
SELECT id AS way_id, n_vertices FROM lines WHERE id IN (SELECT id FROM hits)
"""

BRIDGES_IN_CITY_SQL = CITY_EDGES_SQL + _lines_meeting_city_sql(
    "SELECT g AS id, [struct_pack(lon := c[1], lat := c[2]) FOR c IN "
    "CAST(json_extract(g, '$.coordinates') AS DOUBLE[][])] AS path "
    "FROM (SELECT DISTINCT geometry AS g FROM bridge_features WHERE geometry IS NOT NULL)") + """
SELECT id AS bridge_geometry, id IN (SELECT id FROM hits) AS in_city FROM lines
"""

EXTRACT_BRIDGES_SQL = CITY_EDGES_SQL + _lines_meeting_city_sql(
    "SELECT w.way_id AS id, w.n_vertices, w.path, b.highway FROM (" + ASSEMBLE_WAYS_SQL + ") w JOIN ("
    + SELECT_BRIDGES_SQL + ") b USING (way_id)") + """
SELECT id AS way_id, highway, n_vertices, id IN (SELECT id FROM hits) AS in_city FROM lines
"""


def _nodes(spark, folder):
    return tables.osm_nodes(spark, folder)


def _ways(spark, folder):
    return tables.osm_ways(spark, folder)


def _relations(spark, folder):
    return tables.osm_relations(spark, folder)


def assemble_ways(spark: SparkSession, folder: str) -> DataFrame:
    """Every way whose nodes all exist, as an ordered line of lon/lat vertices."""
    return osm.assemble_ways(_ways(spark, folder), _nodes(spark, folder)).select("way_id", "n_vertices", "path")


def ways_missing_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Ways whose line cannot be built: a missing node or fewer than two entries."""
    return osm.ways_missing_nodes(_ways(spark, folder), _nodes(spark, folder))


def select_bridges(spark: SparkSession, folder: str) -> DataFrame:
    """Map ways tagged as bridges of primary or secondary roads."""
    return osm.select_bridges(_ways(spark, folder)).select("way_id", "highway", "bridge")


def select_city(spark: SparkSession, folder: str, name: str = CITY_NAME) -> DataFrame:
    """Relations that are the named city."""
    return osm.select_city(_relations(spark, folder), name).select("relation_id")


def _city_edges(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return osm.city_edges(_relations(spark, folder), _ways(spark, folder), _nodes(spark, folder), name)


def city_boundary(spark: SparkSession, folder: str, name: str = CITY_NAME) -> DataFrame:
    """Boundary edges of the named city, from its outer and inner member ways, in lon/lat."""
    return _city_edges(spark, folder, name).select("relation_id", "way_id", "seq", "role", "x1", "y1", "x2", "y2")


def _edge_length():
    return F.sqrt((F.col("x2") - F.col("x1")) ** 2 + (F.col("y2") - F.col("y1")) ** 2)


def city_area(spark: SparkSession, folder: str, name: str = CITY_NAME, band: float = BAND_M) -> DataFrame:
    """Per city relation: its area in square metres (holes removed) and its boundary length."""
    edges = osm.projected(_city_edges(spark, folder, name))
    areas = osm.region_areas(edges, ["relation_id"], band)
    lengths = edges.groupBy("relation_id").agg(F.sum(_edge_length()).alias("boundary_m"))
    return areas.join(lengths, "relation_id").select("relation_id", F.col("area").alias("area_m2"), "boundary_m")


def assemble_areas(spark: SparkSession, folder: str, band: float = BAND_M) -> DataFrame:
    """Multipolygon and boundary relations that close, with their edge count and area in square metres."""
    rel = osm.area_relations(_relations(spark, folder))
    edges = osm.projected(osm.boundary_edges(rel, _ways(spark, folder), _nodes(spark, folder)))
    counts = edges.groupBy("relation_id").agg(F.count(F.lit(1)).alias("n_edges"))
    areas = osm.region_areas(edges, ["relation_id"], band)
    return counts.join(areas, "relation_id", "left").select(
        "relation_id", "n_edges", F.coalesce("area", F.lit(0.0)).alias("area_m2"))


def project_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Map nodes in network metres and in web Mercator metres."""
    n = _nodes(spark, folder)
    x, y = lonlat_to_local(F.col("lon"), F.col("lat"))
    mx, my = lonlat_to_mercator(F.col("lon"), F.col("lat"))
    return n.select("node_id", x.alias("x"), y.alias("y"), mx.alias("mx"), my.alias("my"))


def road_length_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Ways and total length in metres per ``highway`` value."""
    ways = _ways(spark, folder).withColumn("highway", osm.tag(F.col("tags"), "highway")).filter(
        F.col("highway").isNotNull())
    lines = osm.assemble_ways(ways, _nodes(spark, folder)).join(ways.select("way_id", "highway"), "way_id")
    return (lines.withColumn("length_m", path_length(project_path(F.col("path"))))
            .groupBy("highway").agg(F.count(F.lit(1)).alias("ways"), F.sum("length_m").alias("length_m")))


def ways_intersecting_city(spark: SparkSession, folder: str, name: str = CITY_NAME,
                           band: float = BAND_DEG) -> DataFrame:
    """Map ways whose line touches, crosses or lies inside the city area."""
    lines = osm.assemble_ways(_ways(spark, folder), _nodes(spark, folder))
    hits = osm.lines_meeting_area(lines, "way_id", "path", _city_edges(spark, folder, name), band)
    return lines.join(hits, "way_id", "left_semi").select("way_id", "n_vertices")


def _with_in_city(lines: DataFrame, key: str, edges: DataFrame, band: float) -> DataFrame:
    hits = osm.lines_meeting_area(lines, key, "path", edges, band).withColumn("in_city", F.lit(True))
    return lines.join(hits, key, "left").withColumn("in_city", F.coalesce("in_city", F.lit(False)))


def extract_bridges(spark: SparkSession, folder: str, out: str | None = None, name: str = CITY_NAME,
                    band: float = BAND_DEG) -> DataFrame:
    """Main-road bridge ways with their line and whether they touch the city, written as GeoJSON.

    Every kept bridge is written (one Feature per way, all tags as properties) to ``out``, which
    is replaced on each run; the returned table lists ``way_id, highway, n_vertices, in_city``.
    """
    ways = osm.select_bridges(_ways(spark, folder))
    lines = osm.assemble_ways(ways.select("way_id", "node_ids"), _nodes(spark, folder))
    lines = lines.join(ways.select("way_id", "highway", F.map_from_entries("tags").alias("properties")), "way_id")
    flagged = _with_in_city(lines, "way_id", _city_edges(spark, folder, name), band)
    target = out or work_dir(spark, "bridges-geojson")
    flagged = materialize(spark, flagged, "city-bridges")
    write_line_features(flagged, target)
    return flagged.select("way_id", "highway", "n_vertices", "in_city")


def bridges_in_city(spark: SparkSession, folder: str, name: str = CITY_NAME, band: float = BAND_DEG) -> DataFrame:
    """For each bridge of the bridges file, whether its line meets the city area."""
    b = distinct_bridges(tables.bridge_features(spark, folder)).select(
        "bridge_geometry", F.col("vertices").alias("path"))
    flagged = _with_in_city(b, "bridge_geometry", _city_edges(spark, folder, name), band)
    return flagged.select("bridge_geometry", "in_city")


def samples_in_city(spark: SparkSession, folder: str, name: str = CITY_NAME, band: float = BAND_DEG) -> DataFrame:
    """For every emission sample, whether its position is inside the city (``contains``) or on it too."""
    located = samples_in_city_rows(spark, folder, name, band)
    return located.select("timestep_time", "vehicle_id", "lane_id", "contains", "intersects")


def city_ring_assembly(spark: SparkSession, folder: str, name: str = CITY_NAME, band: float = BAND_M) -> DataFrame:
    """The city relation's member ways of each role joined end to end into closed rings.

    One row per ring: ``relation_id, role, n_ways, n_vertices`` (distinct nodes) and its enclosed
    area in square metres. Rings that do not close leave their relation out.
    """
    edges = materialize(spark, _city_edges(spark, folder, name), "city-edges")
    labels = osm.ring_labels(spark, edges)
    ringed = edges.join(labels, ["relation_id", "role", "member"])
    keys = ["relation_id", "role", "ring"]
    ends = ringed.select(*keys, F.explode(F.array("n1", "n2")).alias("node_id"))
    open_rel = (ends.groupBy(*keys, "node_id").count().filter(F.col("count") % 2 == 1)
                .select("relation_id").distinct())
    ringed = ringed.join(open_rel, "relation_id", "left_anti")
    stats = ringed.groupBy(*keys).agg(
        F.count_distinct("member").cast("int").alias("n_ways"))
    stats = stats.join(ends.groupBy(*keys).agg(F.count_distinct("node_id").cast("int").alias("n_vertices")), keys)
    areas = osm.region_areas(osm.projected(ringed), keys, band)
    return stats.join(areas, keys).select("relation_id", "role", "n_ways", "n_vertices",
                                           F.col("area").alias("area_m2"))


def city_emission_totals(spark: SparkSession, folder: str, name: str = CITY_NAME, band: float = BAND_DEG) -> DataFrame:
    """Samples, vehicles and pollutant totals inside the city (boundary included) and outside it.

    ``in_city`` is null for samples without a position.
    """
    located = samples_in_city_rows(spark, folder, name, band)
    return located.groupBy(F.col("intersects").alias("in_city")).agg(
        F.count(F.lit(1)).alias("samples"), F.count_distinct("vehicle_id").alias("vehicles"),
        F.sum("vehicle_CO2").cast("double").alias("total_CO2"), F.sum("vehicle_NOx").cast("double").alias("total_NOx"),
        F.sum("vehicle_PMx").cast("double").alias("total_PMx"))


def samples_in_city_rows(spark: SparkSession, folder: str, name: str = CITY_NAME, band: float = BAND_DEG) -> DataFrame:
    """Every emission row with ``contains`` and ``intersects`` for the city area."""
    em = tables.emissions(spark, folder)
    lon, lat = local_to_lonlat(F.col("vehicle_x"), F.col("vehicle_y"))
    em = em.withColumn("lon", lon).withColumn("lat", lat)
    # written first, so that its size is known and a small index reaches the samples without a shuffle
    cells = materialize(spark, osm.area_cells(_city_edges(spark, folder, name), band), "city-cells")
    return osm.locate_in_cells(em, cells, "lon", "lat", band)


def city_outline(spark: SparkSession, folder: str, name: str = CITY_NAME) -> DataFrame:
    """The named city's outline as one multi-polygon in well-known text, with ordered rings and holes."""
    return outlines(osm.city_edges(tables.osm_relations(spark, folder), tables.osm_ways(spark, folder), tables.osm_nodes(spark, folder), name))


BUILDING_EXPOSURE_SQL = """
WITH b AS (SELECT way_id, node_ids, list_filter(tags, lambda t: t.key = 'building')[1].value AS building FROM osm_ways
           WHERE len(node_ids) >= 4 AND node_ids[1] = node_ids[-1] AND len(list_filter(tags, lambda t: t.key = 'building')) > 0),
e AS (SELECT way_id, building, unnest(node_ids) AS node_id, generate_subscripts(node_ids, 1) AS spot FROM b),
v AS (SELECT way_id, building, spot, radians(lon - 21.1375e0) * 6371008.8e0 * cos(radians(45.2625e0)) AS x,
             radians(lat - 45.2625e0) * 6371008.8e0 AS y FROM e LEFT JOIN osm_nodes USING (node_id)),
w AS (SELECT * FROM v WHERE way_id NOT IN (SELECT way_id FROM v WHERE x IS NULL)),
s AS (SELECT way_id, x AS ax, y AS ay, lead(x) OVER o - x AS dx, lead(y) OVER o - y AS dy FROM w WINDOW o AS (PARTITION BY way_id ORDER BY spot) QUALIFY dx IS NOT NULL),
m AS (SELECT row_number() OVER () AS n, vehicle_id, vehicle_x AS px, vehicle_y AS py, vehicle_NOx, vehicle_PMx, vehicle_noise FROM emission_samples),
d AS (SELECT way_id, n, coalesce(greatest(0, least(1, ((px - ax) * dx + (py - ay) * dy) / nullif(dx * dx + dy * dy, 0))), 0) AS t, px, py, ax, ay, dx, dy
      FROM m JOIN s ON px BETWEEN least(ax, ax + dx) - 100 AND greatest(ax, ax + dx) + 100 AND py BETWEEN least(ay, ay + dy) - 100 AND greatest(ay, ay + dy) + 100),
near AS (SELECT DISTINCT way_id, n FROM d WHERE sqrt((px - ax - t * dx) ** 2 + (py - ay - t * dy) ** 2) < 100)
SELECT k.way_id, k.building, count(m.n) AS samples, count(DISTINCT vehicle_id) FILTER (WHERE vehicle_id >= 1) AS vehicles,
       coalesce(sum(vehicle_NOx), 0) AS total_NOx, coalesce(sum(vehicle_PMx), 0) AS total_PMx,
       10 * log10(avg(10e0 ** (vehicle_noise / 10e0))) AS noise_db
FROM (SELECT DISTINCT way_id, building FROM w) k LEFT JOIN near USING (way_id) LEFT JOIN m USING (n) GROUP BY k.way_id, k.building
"""


def building_exposure(spark: SparkSession, folder: str, radius: float = 100.0) -> DataFrame:
    """Which buildings stand in polluted and noisy air: what vehicles emit less than ``radius`` metres from each outline.

    A building is a closed way with a ``building`` tag, of at least four entries with all their nodes. Those without
    traffic nearby are listed too.
    """
    ways = tables.osm_ways(spark, folder).withColumn("building", osm.tag(F.col("tags"), "building"))
    ways = ways.filter(F.col("building").isNotNull() & (F.size("node_ids") >= 4) & (F.col("node_ids")[0] == F.element_at("node_ids", -1)))
    lines = osm.assemble_ways(ways, tables.osm_nodes(spark, folder)).select("way_id", project_path(F.col("path")).alias("path"))
    lines = materialize(spark, lines.join(ways.select("way_id", "building"), "way_id"), "buildings")
    near = emissions_near(tables.emissions(spark, folder), lines.select("way_id", "path"), radius)
    return lines.join(near, "way_id", "left").select(
        "way_id", "building", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("samples", "vehicles")],
        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("total_NOx", "total_PMx")], "noise_db")
