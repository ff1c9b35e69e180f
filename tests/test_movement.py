"""Roads driven, shortest drives, jams, shared routes, tracks and nearest lines against plain searches, on rows made up for the tests."""

import heapq
import math
import random
from collections import defaultdict

import pytest

from tests.helpers import emission_rows, sample
from trafficgeo.functions.wkt import parse_polygon_wkt
from trafficgeo.operators import grid, jams, outlines, routing, tracks
from trafficgeo.operators.interval_join import covering_intervals

EDGES = "relation_id long, n1 long, x1 double, y1 double, n2 long, x2 double, y2 double"


def to_segment(p, a, b):
    dx, dy = b[0] - a[0], b[1] - a[1]
    t = max(0.0, min(1.0, ((p[0] - a[0]) * dx + (p[1] - a[1]) * dy) / (dx * dx + dy * dy))) if dx or dy else 0.0
    return math.hypot(p[0] - a[0] - t * dx, p[1] - a[1] - t * dy)


def to_line(p, line):
    return min(to_segment(p, a, b) for a, b in zip(line, line[1:], strict=False))


def test_intervals_of_any_length_cover_moments(spark):
    rng = random.Random(1)
    reports = [(rng.choice("ab"), n, b, b + rng.choice([0.25, 1.0, 7.0, 64.0, 300.0, 5000.0, -3.0, 0.0, math.inf])) for n, b in
               enumerate([rng.uniform(-400, 900) // 0.25 * 0.25 for _ in range(120)])]
    moments = [(rng.choice(["a", "b", None]), rng.uniform(-500, 1000) // 0.25 * 0.25) for _ in range(300)] * 2
    got = covering_intervals(spark.createDataFrame(moments, "lane string, t float"), spark.createDataFrame(reports, "lane string, n int, b float, e float"), ["lane"], "t", "b", "e")
    want = [(lane, t, n) for lane, t in moments for of, n, b, e in reports if of == lane and b <= t < e]
    assert sorted((r.lane, r.t, r.n) for r in got.collect()) == sorted(want)


def test_shortest_drives_cross_many_tiles(spark):
    rng = random.Random(2)
    side = 12
    place = {i: (i % side * 0.001 + rng.uniform(0, 4e-4), i // side * 0.001 + rng.uniform(0, 4e-4)) for i in range(side * side)}
    ways = []
    for i in place:
        for j in (i + 1 if i % side < side - 1 else None, i + side):
            if j in place and rng.random() < 0.9:
                ways.append((len(ways), [i, j], [("highway", "road"), ("oneway", rng.choice(["yes", "-1", "no", "no", "no"]))]))
    ways += [(900, [0, 5000], [("highway", "road")]), (901, [0, 143], [("railway", "rail")])]
    nodes = spark.createDataFrame([(n, 21.1375 + x, 45.2625 + y) for n, (x, y) in place.items()], "node_id long, lon double, lat double")
    places, links = routing.drivable_links(spark, spark.createDataFrame(ways, "way_id long, node_ids array<long>, tags array<struct<key string, value string>>"), nodes, 250.0)
    ahead = defaultdict(list)
    for r in links.collect():
        ahead[r.a].append((r.b, r.length))
    least, queue = {0: 0.0}, [(0.0, 0)]
    while queue:
        d, n = heapq.heappop(queue)
        for b, length in ahead[n] if d == least[n] else ():
            if d + length < least.get(b, math.inf):
                least[b] = d + length
                heapq.heappush(queue, (least[b], b))
    got = {r.node_id: r.distance for r in routing.shortest_ways(spark, links, places.filter("node_id = 0")).collect()}
    assert places.select("tile").distinct().count() >= 20 and len(least) > 50
    assert got == pytest.approx(least)


def cheapest_roads(positions, roads):
    """All sequences of roads for a few positions, compared one by one."""
    best = [(0, [])]
    for p in positions:
        near = [(w, math.floor(to_line(p, line) + 0.5) ** 2) for w, (line, _) in roads.items() if to_line(p, line) < 150]
        if near:
            best = [(total + cost + (0 if not way or way[-1] == w else 400 if set(roads[way[-1]][1]) & set(roads[w][1]) else 10_000), [*way, w])
                    for total, way in best for w, cost in near]
    return min(best)[1]


@pytest.mark.parametrize("side", [260, 900])
def test_jams_equal_a_plain_search(spark, side):
    rng = random.Random(side)
    points = [(rng.randint(1, 9), float(rng.randint(0, 400)), rng.uniform(-side, side), rng.uniform(0, side)) for _ in range(700)]
    points = [*points, *[(v, float(t), 40.0 * v, 5.0) for v in range(20, 40) for t in range(100, 140, 4)]]
    close = [[j for j, q in enumerate(points) if math.dist(p[2:], q[2:]) <= 50 and abs(p[1] - q[1]) <= 60] for p in points]
    dense = {i for i, near in enumerate(close) if len({points[j][0] for j in near}) >= 3}
    want, seen = [], set()
    for i in dense:
        jam, queue = [], [i] if i not in seen else []
        seen.add(i)
        while queue:
            jam.append(k := queue.pop())
            queue += [j for j in close[k] if j in dense and j not in seen and not seen.add(j)]
        if jam:
            own = [points[k] for k in jam]
            want.append((min(p[1] for p in own), max(p[1] for p in own), len(own), len({p[0] for p in own}), sum(p[2] for p in own) / len(own)))
    rows = [sample("l", v, 0.0, x, y, t=t) | {"vehicle_speed": 0.05} for v, t, x, y in points] + [sample("l", 1, 0.0, 0.0, 0.0) | {"vehicle_speed": 0.1}]
    got = [tuple(r)[:5] for r in jams.traffic_jams(emission_rows(spark, rows + rows[:50])).collect()]
    assert len(want) > 1 and sorted(got) == [pytest.approx(w) for w in sorted(want)]


def test_frequent_routes_of_every_length(spark):
    rng = random.Random(5)
    shared = [rng.choice("abcdefgh") for _ in range(30)]
    journeys = {v: [rng.choice("xyz") for _ in range(3)] + shared[rng.randint(0, 9):rng.randint(20, 30)] + [rng.choice("abc") for _ in range(4)] for v in range(12)} | {50: ["a"], 51: []}
    drivers = defaultdict(set)
    for v, lanes in journeys.items():
        for a in range(len(lanes)):
            for b in range(a + 2, len(lanes) + 1):
                drivers[tuple(lanes[a:b])].add(v)
    got = tracks.frequent_routes(spark, spark.createDataFrame(list(journeys.items()), "vehicle_id int, lanes array<string>"), 3).collect()
    assert len(got) == len({tuple(r.lanes) for r in got}) and all(r.n_lanes == len(r.lanes) for r in got)
    assert {tuple(r.lanes): r.vehicles for r in got} == {route: len(by) for route, by in drivers.items() if len(by) >= 3}


def test_visits_are_unbroken_runs(spark):
    rows = [sample(lane, 1, 0.0, 0.0, 0.0, t=float(t)) for t, lane in enumerate(["a", "a", None, "a", "b", "a", "a"])] + [sample("c", 0, 0.0, 0.0, 0.0)]
    assert [tuple(r) for r in tracks.lane_sequences(emission_rows(spark, rows * 2)).collect()] == [(1, ["a", "b", "a"])]


def test_tracks_keep_their_shape(spark):
    rng = random.Random(6)
    path = [(0.0, 0.0)]
    for _ in range(300):
        path.append((path[-1][0] + rng.uniform(-1, 4), path[-1][1] + rng.uniform(-3, 3)))
    rows = [sample("l", 1, 0.0, x, y, t=float(t)) for t, (x, y) in enumerate(path)] + [sample("l", 2, 0.0, 7.0, 8.0), sample("l", 3, 0.0, None, 8.0)]
    got = {r.vehicle_id: r for r in tracks.simplified_tracks(emission_rows(spark, rows * 2), 5.0).collect()}
    kept = [tuple(p) for p in got[1].path]
    places = [path.index(p) for p in kept]
    assert got[1].n_points == 301 and got[1].n_kept == len(kept) < 150 and places == sorted(places) and places[0] == 0 and places[-1] == 300
    for a, b in zip(places, places[1:], strict=False):
        assert all(to_segment(p, path[a], path[b]) <= 5 for p in path[a:b])
    assert set(got) == {1, 2} and (got[2].n_points, got[2].n_kept, [tuple(p) for p in got[2].path]) == (1, 1, [(7.0, 8.0)])


def ring(first, corners):
    nodes = list(range(first, first + len(corners)))
    steps = [(nodes[k - 1], *corners[k - 1], nodes[k], *corners[k]) for k in range(len(corners))]
    return [s if k % 2 else (*s[3:], *s[:3]) for k, s in enumerate(steps)]


def square(x, y, half):
    return [(x - half, y - half), (x + half, y - half), (x + half, y + half), (x - half, y + half)]


def test_outline_orders_rings_and_nests_holes(spark):
    edges = ring(0, square(0.5, 0.5, 10.0)) + ring(10, square(1.0, 1.0, 5.0)) + ring(20, square(1.0, 1.0, 0.00001)) + ring(30, square(90.0, 0.0, 2.0))
    edges += [(0, -9.5, -9.5, 40, -20.0, -9.5), (40, -20.0, -9.5, 41, -20.0, -20.0), (41, -20.0, -20.0, 0, -9.5, -9.5)]  # touches the first ring
    random.Random(8).shuffle(edges)
    row = outlines.outlines(spark.createDataFrame([(7, *e) for e in edges], EDGES)).first()
    assert (row.relation_id, row.polygons, row.holes) == (7, 4, 1) and "e-" not in row.outline_wkt
    texts = row.outline_wkt.removeprefix("MULTIPOLYGON (").removesuffix(")").replace(")), ((", "))|((").split("|")
    shapes = spark.createDataFrame([(f"POLYGON {t}",) for t in texts], "t string").select(parse_polygon_wkt("t").alias("p")).collect()
    assert sorted(len(r.p) for r in shapes) == [1, 1, 1, 2] and all(tuple(x[0]) == tuple(x[-1]) for r in shapes for x in r.p)
    corners = {tuple(p) for r in shapes for x in r.p for p in x}
    assert corners == {e[1:3] for e in edges} | {e[4:6] for e in edges}


def test_neighbourhood_scores_need_some_variation(spark):
    flat = emission_rows(spark, [sample("l", 1, 0.0, 500.0 * k, 0.0, co=2.0) for k in range(5)] + [sample("l", 1, 0.0, None, 0.0, co=2.0)])
    rows = grid.neighbourhood_scores(flat, flat["vehicle_CO"]).collect()
    assert [(r.total, r.cells, r.z_score) for r in rows] == [(2.0, 1, None)] * 5
    assert grid.neighbourhood_scores(flat.limit(1), flat["vehicle_CO"]).first().z_score is None
