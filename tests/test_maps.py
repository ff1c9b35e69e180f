import json
import math
import os
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from trafficgeo.config import EARTH_RADIUS_M, ORIGIN_LAT, ORIGIN_LON
from trafficgeo.plans import bridges as bridge_plans
from trafficgeo.plans import maps
from trafficgeo.sources.features import decode_features, read_features

COS0 = math.cos(math.radians(ORIGIN_LAT))


def _proj(lon, lat):
    return math.radians(lon - ORIGIN_LON) * EARTH_RADIUS_M * COS0, math.radians(lat - ORIGIN_LAT) * EARTH_RADIUS_M


def _rings(segs):
    """Chain unordered segments into closed rings (for checking only)."""
    adj = defaultdict(list)
    for i, (a, b) in enumerate(segs):
        adj[a].append(i)
        adj[b].append(i)
    used, rings = set(), []
    for i in range(len(segs)):
        if i in used:
            continue
        used.add(i)
        start, pt = segs[i]
        ring = [start, pt]
        while pt != start:
            j = next(j for j in adj[pt] if j not in used)
            used.add(j)
            a, b = segs[j]
            pt = b if a == pt else a
            ring.append(pt)
        rings.append(ring)
    return rings


def _shoelace(ring):
    return abs(sum(ring[k][0] * ring[k + 1][1] - ring[k + 1][0] * ring[k][1] for k in range(len(ring) - 1))) / 2


def test_city_area_equals_chained_rings(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    edges = maps.city_boundary(spark, folder).collect()
    assert edges
    want = 0.0
    for role, sign in (("outer", 1), ("inner", -1)):
        segs = [(_proj(e.x1, e.y1), _proj(e.x2, e.y2)) for e in edges if e.role == role]
        want += sign * sum(_shoelace(r) for r in _rings(segs))
    got = maps.city_area(spark, folder).first()
    assert math.isclose(got.area_m2, want, rel_tol=1e-9)
    rings = maps.city_ring_assembly(spark, folder).collect()
    outer = sum(r.area_m2 for r in rings if r.role == "outer")
    inner = sum(r.area_m2 for r in rings if r.role == "inner")
    assert math.isclose(outer - inner, want, rel_tol=1e-9)


def test_unknown_city_gives_nothing(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    assert maps.city_boundary(spark, folder, name="Nowhere").count() == 0
    flags = maps.samples_in_city(spark, folder, name="Nowhere")
    assert flags.filter(F.col("intersects")).count() == 0


def _meets(s, e):
    def orient(a, b, c):
        v = (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])
        return (v > 0) - (v < 0)

    def on(p, a, b):
        return min(a[0], b[0]) <= p[0] <= max(a[0], b[0]) and min(a[1], b[1]) <= p[1] <= max(a[1], b[1])

    a, b = s
    c, d = e
    o1, o2, o3, o4 = orient(a, b, c), orient(a, b, d), orient(c, d, a), orient(c, d, b)
    return ((o1 != o2 and o3 != o4) or (o1 == 0 and on(c, a, b)) or (o2 == 0 and on(d, a, b))
            or (o3 == 0 and on(a, c, d)) or (o4 == 0 and on(b, c, d)))


def _inside_or_on(p, edges):
    n, on = 0, False
    for (x1, y1), (x2, y2) in edges:
        if (y1 > p[1]) != (y2 > p[1]) and p[0] < x1 + (p[1] - y1) * (x2 - x1) / (y2 - y1):
            n += 1
        if (x2 - x1) * (p[1] - y1) - (y2 - y1) * (p[0] - x1) == 0 and _meets(((p[0], p[1]), (p[0], p[1])), ((x1, y1), (x2, y2))):
            on = True
    return n % 2 == 1 or on


def test_ways_meeting_city_equal_brute_force(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    edges = [((e.x1, e.y1), (e.x2, e.y2)) for e in maps.city_boundary(spark, folder).collect()]
    ways = maps.assemble_ways(spark, folder).collect()
    want = set()
    for w in ways:
        pts = [(p.lon, p.lat) for p in w.path]
        segs = list(zip(pts, pts[1:]))
        if any(_meets(s, e) for s in segs for e in edges) or _inside_or_on(pts[0], edges):
            want.add(w.way_id)
    got = {r.way_id for r in maps.ways_intersecting_city(spark, folder).collect()}
    assert got == want


def test_extract_bridges_writes_readable_features(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.01")
    out = os.path.join(scratch, "bridges")
    flagged = maps.extract_bridges(spark, folder, out=out)
    rows = flagged.collect()
    feats = decode_features(read_features(spark, out)).collect()
    assert len(feats) == len(rows) > 0
    assert {f.geometry_type for f in feats} == {"LineString"}
    assert all(f.bridge == "yes" for f in feats)
    assert sorted(f.n_vertices for f in feats) == sorted(r.n_vertices for r in rows)
    maps.extract_bridges(spark, folder, out=out)
    assert read_features(spark, out).count() == len(rows)


def test_feature_reader_accepts_array_and_lines(spark, scratch):
    # made-up bridge features for the reader
    feats = [{"type": "Feature", "geometry": {"type": "LineString", "coordinates": [[20.4, 44.8], [20.41, 44.8]]},
              "properties": {"bridge": "yes", "highway": "primary", "name": "Мост"}}] * 2
    with open(os.path.join(scratch, "array.geojson"), "w") as f:
        f.write(json.dumps(feats) + "\n]")
    with open(os.path.join(scratch, "lines.json"), "w") as f:
        f.write("\n".join(json.dumps(x) for x in feats))
    for name in ("array.geojson", "lines.json"):
        d = decode_features(read_features(spark, os.path.join(scratch, name))).collect()
        assert len(d) == 2 and d[0].feature_id == d[1].feature_id
        assert d[0].tags["name"] == "Мост" and d[0].highway == "primary" and d[0].n_vertices == 2


def test_bridge_counts_cover_every_bridge(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    counts = bridge_plans.bridge_vehicle_counts(spark, folder)
    lengths = bridge_plans.bridge_lengths(spark, folder)
    assert counts.count() == lengths.count()
    pairs = bridge_plans.within_distance_join(spark, folder)
    per = Counter(r.bridge_geometry for r in pairs.collect())
    assert {r.bridge_geometry: r.samples for r in counts.collect() if r.samples} == dict(per)


def test_city_totals_add_up(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    totals = {r.in_city: r for r in maps.city_emission_totals(spark, folder).collect()}
    flags = maps.samples_in_city(spark, folder)
    assert sum(r.samples for r in totals.values()) == flags.count()
    assert totals[True].samples == flags.filter(F.col("intersects")).count()


def test_bridge_tag_rule(spark):
    from trafficgeo.operators.osm import select_bridges
    cases = [("yes", "primary", True), ("yes", "primary_link", True), ("yes", "secondary", True),
             ("yes", "secondary_link", False), ("yes", "motorway", False), ("yes", None, False),
             ("viaduct", "primary", False), (None, "primary", False), ("Yes", "primary", False),
             ("yes ", "primary", False)]
    rows = []
    for i, (b, h, _) in enumerate(cases):
        tags = [t for t in (("bridge", b), ("highway", h)) if t[1] is not None]
        rows.append((i, [10, 11], tags))
    ways = spark.createDataFrame(rows, "way_id long, node_ids array<long>, tags array<struct<key:string,value:string>>")
    kept = {r.way_id for r in select_bridges(ways).collect()}
    assert kept == {i for i, c in enumerate(cases) if c[2]}


def test_city_name_must_match_exactly(spark):
    from trafficgeo.operators.osm import select_city
    # made-up relations around the city name
    rel = spark.createDataFrame([
        (1, [("place", "city"), ("name", "Сребрноград")]),
        (2, [("place", "town"), ("name", "Сребрноград")]),
        (3, [("place", "city"), ("name", "Ново Сребрноград")]),
        (4, [("place", "city"), ("name", "Сребрноград ")]),
    ], "relation_id long, tags array<struct<key:string,value:string>>")
    assert [r.relation_id for r in select_city(rel).collect()] == [1]
