"""Map extract jobs: ways resolved to lines, tag rules, area boundaries and spatial tests.

Areas are kept as unordered edge tables ``(region, ax, ay, bx, by)``. Even-odd rules need no
ring order: a point is inside when a ray from it crosses an odd number of edges, and an edge
bounds the area on its right exactly when a ray from its midpoint crosses an odd number of the
other edges. Edges are indexed by horizontal bands so that a point or a segment meets only the
edges of its own bands.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficgeo.config import CITY_NAME, materialize
from trafficgeo.functions.geometry import crosses_ray_right, point_on_edge, segments, segments_meet
from trafficgeo.functions.projection import lonlat_to_local
from trafficgeo.operators.components import connected_components


def tag(tags: Column, key: str) -> Column:
    """Value of ``key`` in an ``array<struct<key, value>>`` tag list, or null."""
    return F.get(F.filter(tags, lambda t: t["key"] == F.lit(key)), 0)["value"]


def has_tag(tags: Column, key: str, value: str) -> Column:
    return F.exists(tags, lambda t: (t["key"] == F.lit(key)) & (t["value"] == F.lit(value)))


def resolve_ways(ways: DataFrame, nodes: DataFrame) -> DataFrame:
    """Every way with its node entries resolved: ``way_id, n_entries, missing, pts``.

    ``pts`` is the ordered ``array<struct<seq, node_id, lon, lat>>``; ``missing`` counts entries
    (repeats included) whose node is absent. The join is on node id, so both tables shuffle by
    node id once; each way then gathers only its own entries.
    """
    entries = ways.select("way_id", F.posexplode("node_ids").alias("seq", "node_id"))
    located = entries.join(nodes.select("node_id", "lon", "lat"), "node_id", "left")
    per_way = located.groupBy("way_id").agg(
        F.count(F.lit(1)).alias("n_joined"),
        F.count("lon").alias("found"),
        F.sort_array(F.collect_list(F.struct("seq", "node_id", "lon", "lat"))).alias("pts"))
    return (ways.select("way_id", F.size("node_ids").alias("n_entries"))
            .join(per_way, "way_id", "left")
            .select("way_id", F.col("n_entries").cast("int").alias("n_entries"),
                    (F.col("n_entries") - F.coalesce("found", F.lit(0))).cast("int").alias("missing"),
                    "pts"))


def assemble_ways(ways: DataFrame, nodes: DataFrame) -> DataFrame:
    """Ways whose nodes all exist and that have two or more entries, as lon/lat lines.

    Output ``way_id, n_vertices, path`` (``struct<lon, lat>`` in node order) and ``nodes``
    (the node ids in order).
    """
    r = resolve_ways(ways, nodes).filter((F.col("missing") == 0) & (F.col("n_entries") >= 2))
    return r.select(
        "way_id", F.col("n_entries").alias("n_vertices"),
        F.transform("pts", lambda p: F.struct(p["lon"].alias("lon"), p["lat"].alias("lat"))).alias("path"),
        F.transform("pts", lambda p: p["node_id"]).alias("nodes"))


def ways_missing_nodes(ways: DataFrame, nodes: DataFrame) -> DataFrame:
    """Quarantine of ways whose line cannot be built, with the reason and missing entry count."""
    r = resolve_ways(ways, nodes)
    reason = (F.when(F.col("missing") > 0, F.lit("missing_node"))
              .when(F.col("n_entries") < 2, F.lit("too_few_nodes")))
    return r.select("way_id", reason.alias("reason"), "missing").filter(F.col("reason").isNotNull())


def select_bridges(ways: DataFrame) -> DataFrame:
    """Ways tagged ``bridge=yes`` exactly whose ``highway`` contains ``primary`` or equals ``secondary``."""
    bridge = tag(F.col("tags"), "bridge")
    highway = tag(F.col("tags"), "highway")
    keep = (bridge == "yes") & (highway.contains("primary") | (highway == "secondary"))
    return ways.withColumn("highway", highway).withColumn("bridge", bridge).filter(F.coalesce(keep, F.lit(False)))


def select_city(relations: DataFrame, name: str = CITY_NAME) -> DataFrame:
    """Relations tagged ``place=city`` with exactly this ``name``."""
    return relations.filter(has_tag(F.col("tags"), "place", "city") & has_tag(F.col("tags"), "name", name))


def area_relations(relations: DataFrame) -> DataFrame:
    """Relations tagged ``type=multipolygon`` or ``type=boundary``."""
    return relations.filter(has_tag(F.col("tags"), "type", "multipolygon") | has_tag(F.col("tags"), "type", "boundary"))


def boundary_edges(areas: DataFrame, ways: DataFrame, nodes: DataFrame) -> DataFrame:
    """Edges of the given relations' outer and inner member ways, for relations that close.

    One row per consecutive vertex pair of each member: ``relation_id, member, way_id, seq, role,
    x1, y1, x2, y2`` (lon/lat) and the end node ids. A relation is dropped when a member way or
    one of its nodes is missing, or when some node ends an odd number of its edges.
    """
    members = (areas.select("relation_id", F.posexplode("members").alias("member", "m"))
               .filter((F.col("m.type") == "way") & F.col("m.role").isin("outer", "inner"))
               .select("relation_id", "member", F.col("m.ref").alias("way_id"), F.col("m.role").alias("role")))
    # only member ways are resolved: the relations name few ways compared with the whole map
    member_ways = ways.join(members.select("way_id").distinct(), "way_id", "left_semi")
    resolved = resolve_ways(member_ways, nodes)
    joined = members.join(resolved, "way_id", "left")
    broken = (joined.filter(F.col("n_entries").isNull() | (F.col("missing") > 0))
              .select("relation_id").distinct())
    pairs = F.zip_with(F.slice("pts", 1, F.greatest(F.size("pts") - 1, F.lit(0))),
                       F.slice("pts", 2, F.greatest(F.size("pts") - 1, F.lit(0))),
                       lambda a, b: F.struct(a["lon"].alias("x1"), a["lat"].alias("y1"), b["lon"].alias("x2"),
                                             b["lat"].alias("y2"), a["node_id"].alias("n1"), b["node_id"].alias("n2")))
    edges = (joined.join(broken, "relation_id", "left_anti")
             .select("relation_id", "member", "way_id", "role", F.posexplode(pairs).alias("seq", "e"))
             .select("relation_id", "member", "way_id", F.col("seq").cast("int").alias("seq"), "role",
                     "e.x1", "e.y1", "e.x2", "e.y2", "e.n1", "e.n2"))
    ends = edges.select("relation_id", F.explode(F.array("n1", "n2")).alias("node_id"))
    odd = (ends.groupBy("relation_id", "node_id").count().filter(F.col("count") % 2 == 1)
           .select("relation_id").distinct())
    return edges.join(odd, "relation_id", "left_anti")


def city_edges(relations: DataFrame, ways: DataFrame, nodes: DataFrame, name: str = CITY_NAME) -> DataFrame:
    return boundary_edges(select_city(relations, name), ways, nodes)


def _edge_struct(ax, ay, bx, by) -> Column:
    return F.struct(ax.alias("ax"), ay.alias("ay"), bx.alias("bx"), by.alias("by"))


def projected(edges: DataFrame) -> DataFrame:
    """Edge coordinates mapped from lon/lat to network metres."""
    x1, y1 = lonlat_to_local(F.col("x1"), F.col("y1"))
    x2, y2 = lonlat_to_local(F.col("x2"), F.col("y2"))
    return edges.withColumns({"x1": x1, "y1": y1, "x2": x2, "y2": y2})


def edge_bands(edges: DataFrame, keys: list[str], band: float) -> DataFrame:
    """``keys, band, edges``: for each horizontal band of height ``band``, the edges that reach it."""
    b = float(band)
    spread = edges.select(
        *keys, _edge_struct(F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2")).alias("e"),
        F.explode(F.sequence(F.floor(F.least("y1", "y2") / b), F.floor(F.greatest("y1", "y2") / b))).alias("band"))
    return spread.groupBy(*keys, "band").agg(F.collect_list("e").alias("edges"))


def locate_points(points: DataFrame, bands: DataFrame, x: str, y: str, band: float,
                  keys: list[str] | None = None) -> DataFrame:
    """Adds ``contains`` (strictly inside) and ``intersects`` (inside or on an edge) to every row.

    Both are null for a null coordinate and false where no edge band reaches the point.
    """
    keys = keys or []
    b = float(band)
    pts = points.withColumn("_band", F.floor(F.col(y) / b))
    right = bands.withColumnRenamed("band", "_band")
    joined = pts.join(right, keys + ["_band"], "left")
    px, py = F.col(x), F.col(y)
    crossings = F.aggregate(F.coalesce("edges", F.array()), F.lit(0),
                            lambda acc, e: acc + F.when(crosses_ray_right(px, py, e), 1).otherwise(0))
    on_edge = F.exists(F.coalesce("edges", F.array()), lambda e: point_on_edge(px, py, e))
    known = px.isNotNull() & py.isNotNull()
    inside = (crossings % 2) == 1
    return (joined.withColumn("_on", on_edge).withColumn("_in", inside)
            .withColumn("contains", F.when(known, F.col("_in") & ~F.col("_on")))
            .withColumn("intersects", F.when(known, F.col("_in") | F.col("_on")))
            .drop("_band", "edges", "_on", "_in"))


def area_cells(edges: DataFrame, cell: float) -> DataFrame:
    """``cx, cy, edges``: the square cells that the area of ``edges`` covers or that an edge may pass through.

    ``edges`` is null for a cell that lies wholly inside, and else holds what a ray to the right of it may cross.
    """
    c = float(cell)
    spread = edges.select(_edge_struct(F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2")).alias("e"),
                          F.explode(F.sequence(F.floor(F.least("y1", "y2") / c), F.floor(F.greatest("y1", "y2") / c))).alias("cy"))
    rows = spread.groupBy("cy").agg(F.collect_list("e").alias("row"), F.min(F.least("e.ax", "e.bx")).alias("x0"), F.max(F.greatest("e.ax", "e.bx")).alias("x1"))
    cells = rows.withColumn("cx", F.explode(F.sequence(F.floor(F.col("x0") / c), F.floor(F.col("x1") / c))))
    ahead = cells.withColumn("edges", F.filter("row", lambda e: F.floor(F.greatest(e["ax"], e["bx"]) / c) >= F.col("cx")))
    crossed = F.exists("edges", lambda e: F.floor(F.least(e["ax"], e["bx"]) / c) <= F.col("cx"))
    x, y = (F.col("cx") + 0.5) * c, (F.col("cy") + 0.5) * c
    inside = F.size(F.filter("edges", lambda e: crosses_ray_right(x, y, e))) % 2 == 1
    return (ahead.withColumn("crossed", crossed).filter(F.col("crossed") | inside)
            .select("cx", "cy", F.when(F.col("crossed"), F.col("edges")).alias("edges")))


def locate_in_cells(points: DataFrame, cells: DataFrame, x: str, y: str, cell: float) -> DataFrame:
    """Like :func:`locate_points`, by the cells of :func:`area_cells`: only points near an edge are tested against any."""
    c, px, py = float(cell), F.col(x), F.col(y)
    placed = points.withColumn("_cx", F.floor(px / c)).withColumn("_cy", F.floor(py / c))
    index = cells.select(F.col("cx").alias("_cx"), F.col("cy").alias("_cy"), F.col("edges").alias("_edges"), F.lit(True).alias("_met"))
    joined = placed.join(index, ["_cx", "_cy"], "left")
    known, whole = px.isNotNull() & py.isNotNull(), F.col("_met") & F.col("_edges").isNull()
    near = F.coalesce("_edges", F.array())
    inside = F.size(F.filter(near, lambda e: crosses_ray_right(px, py, e))) % 2 == 1
    tested = joined.withColumn("_on", F.exists(near, lambda e: point_on_edge(px, py, e))).withColumn("_in", F.coalesce(whole, F.lit(False)) | inside)
    return (tested.withColumn("contains", F.when(known, F.col("_in") & ~F.col("_on")))
            .withColumn("intersects", F.when(known, F.col("_in") | F.col("_on"))).drop("_cx", "_cy", "_edges", "_met", "_on", "_in"))


def lines_meeting_area(lines: DataFrame, key: str, path: str, edges: DataFrame, band: float) -> DataFrame:
    """Keys of lines (``struct<lon, lat>`` paths) that touch, cross or lie inside the area of ``edges``.

    A line meets the area when one of its segments meets a boundary edge, or, failing that, when
    its first vertex is inside; without a boundary contact the whole line is on one side.
    """
    bands = edge_bands(edges, [], band)
    b = float(band)
    segs = lines.select(key, F.explode(segments(F.col(path), "lon", "lat")).alias("s"))
    spread = segs.withColumn("band", F.explode(F.sequence(F.floor(F.least("s.ay", "s.by") / b),
                                                          F.floor(F.greatest("s.ay", "s.by") / b))))
    touching = (spread.join(bands, "band")
                .filter(F.exists("edges", lambda e: segments_meet(F.col("s"), e)))
                .select(key).distinct())
    first = lines.select(key, F.col(path)[0]["lon"].alias("lon"), F.col(path)[0]["lat"].alias("lat"))
    inside = locate_points(first, bands, "lon", "lat", band).filter(F.col("intersects")).select(key)
    return touching.unionByName(inside).distinct()


def split_at_crossings(edges: DataFrame, keys: list[str], band: float) -> DataFrame:
    """The edges of each region cut where another of its edges crosses them or ends on them.

    Returns ``keys, x1, y1, x2, y2``. Where edges overlap, their pieces get the same ends.
    """
    near = 1e-6  # metres
    numbered = edges.select(*keys, "x1", "y1", "x2", "y2").withColumn("edge", F.struct("x1", "y1", "x2", "y2"))
    b = float(band)
    reach = F.sequence(F.floor(F.least("y1", "y2") / b), F.floor(F.greatest("y1", "y2") / b))
    joined = numbered.withColumn("band", F.explode(reach)).join(edge_bands(edges, keys, band), keys + ["band"])
    x1, y1 = F.col("x1"), F.col("y1")
    dx, dy = F.col("x2") - x1, F.col("y2") - y1
    len2 = dx * dx + dy * dy

    def cut(t, x, y):
        return F.struct(t.alias("t"), x.alias("x"), y.alias("y"))

    def at_end(x, y):
        # an end of the other edge that lies on this one keeps its own coordinates
        t = (dx * (x - x1) + dy * (y - y1)) / len2
        off = F.abs(dx * (y - y1) - dy * (x - x1)) / F.sqrt(len2)
        return F.when((len2 > 0) & (off <= near) & (t > 0) & (t < 1), cut(t, x, y))

    def crossing(e):
        ex, ey = e.bx - e.ax, e.by - e.ay
        across = dx * ey - dy * ex
        t = ((e.ax - x1) * ey - (e.ay - y1) * ex) / F.when(across != 0, across)
        u = ((e.ax - x1) * dy - (e.ay - y1) * dx) / F.when(across != 0, across)
        return F.when((t > 0) & (t < 1) & (u > 0) & (u < 1), cut(t, x1 + t * dx, y1 + t * dy))

    cuts = F.flatten(F.transform("edges", lambda e: F.array(crossing(e), at_end(e.ax, e.ay), at_end(e.bx, e.by))))
    found = (joined.select(*keys, "edge", F.filter(cuts, lambda c: c.isNotNull()).alias("cuts"))
             .filter(F.size("cuts") > 0).groupBy(*keys, "edge").agg(F.flatten(F.collect_set("cuts")).alias("cuts")))
    start, end = F.col("edge"), F.col("edge")
    points = F.concat(F.array(cut(F.lit(0.0), start["x1"], start["y1"])),
                      F.array_sort(F.array_distinct(F.coalesce("cuts", F.array().cast("array<struct<t:double,x:double,y:double>>")))),
                      F.array(cut(F.lit(1.0), end["x2"], end["y2"])))
    pieces = numbered.select(*keys, "edge").join(found, keys + ["edge"], "left").select(*keys, points.alias("p"))
    pairs = F.zip_with(F.slice("p", 1, F.size("p") - 1), F.slice("p", 2, F.size("p") - 1), lambda a, c: F.struct(
        a["x"].alias("x1"), a["y"].alias("y1"), c["x"].alias("x2"), c["y"].alias("y2")))
    return pieces.select(*keys, F.explode(pairs).alias("e")).select(*keys, "e.*").filter("x1 <> x2 OR y1 <> y2")


def region_areas(edges: DataFrame, keys: list[str], band: float) -> DataFrame:
    """``keys, area``: the even-odd area of each region's edges (any direction, any order).

    Edges that cross are cut there first, and identical pieces cancel in pairs. Each remaining piece adds ``x_mid * |dy|`` when the
    area lies to its left and subtracts it when the area lies to its right.
    """
    spark = edges.sparkSession
    edges = materialize(spark, edges.select(*keys, "x1", "y1", "x2", "y2"), "outlines")
    edges = materialize(spark, split_at_crossings(edges, keys, band), "outline-pieces")
    lo = F.when((F.col("x1") < F.col("x2")) | ((F.col("x1") == F.col("x2")) & (F.col("y1") <= F.col("y2"))), True)
    norm = edges.select(*keys,
                        F.when(lo, F.col("x1")).otherwise(F.col("x2")).alias("x1"),
                        F.when(lo, F.col("y1")).otherwise(F.col("y2")).alias("y1"),
                        F.when(lo, F.col("x2")).otherwise(F.col("x1")).alias("x2"),
                        F.when(lo, F.col("y2")).otherwise(F.col("y1")).alias("y2"))
    kept = (norm.groupBy(*keys, "x1", "y1", "x2", "y2").count().filter(F.col("count") % 2 == 1).drop("count"))
    bands = edge_bands(kept, keys, band)
    b = float(band)
    mids = (kept.filter(F.col("y1") != F.col("y2"))
            .withColumn("mx", (F.col("x1") + F.col("x2")) / 2.0)
            .withColumn("my", (F.col("y1") + F.col("y2")) / 2.0)
            .withColumn("band", F.floor(F.col("my") / b)))
    joined = mids.join(bands, keys + ["band"])
    mx, my = F.col("mx"), F.col("my")

    def crosses_other(acc, e):
        same = (e.ax == F.col("x1")) & (e.ay == F.col("y1")) & (e.bx == F.col("x2")) & (e.by == F.col("y2"))
        return acc + F.when(~same & crosses_ray_right(mx, my, e), 1).otherwise(0)

    crossings = F.aggregate("edges", F.lit(0), crosses_other)
    weight = mx * F.abs(F.col("y2") - F.col("y1"))
    signed = F.when(crossings % 2 == 1, -weight).otherwise(weight)
    return joined.groupBy(*keys).agg(F.sum(signed).alias("area"))


def ring_labels(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Chain member ways of one relation and role that share an end node into rings.

    Returns ``relation_id, role, member, ring`` with ``ring`` the smallest member position of the chain.
    """
    keys = ["relation_id", "role"]
    firsts = edges.groupBy(*keys, "member").agg(F.min(F.struct("seq", "n1")).alias("f"), F.max(F.struct("seq", "n2")).alias("l"))
    ends = materialize(spark, firsts.select(*keys, "member", F.xxhash64(*keys, "member").alias("a"),
                                            F.explode(F.array(F.col("f.n1"), F.col("l.n2"))).alias("node_id")), "ring-ends")
    shared = ends.groupBy(*keys, "node_id").agg(F.min("a").alias("b"))
    chains = connected_components(spark, ends.join(shared, keys + ["node_id"]).select("a", "b"))
    members = (ends.select(*keys, "member", "a").distinct().join(chains.withColumnRenamed("node", "a"), "a", "left")
               .withColumn("chain", F.coalesce("component", "a")))
    rings = members.groupBy(*keys, "chain").agg(F.min("member").alias("ring"))
    return members.join(rings, keys + ["chain"]).select(*keys, "member", "ring")
