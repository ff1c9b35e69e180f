import math

from pyspark.sql import functions as F

from tests.helpers import emission_rows, lane_rows, sample
from trafficgeo.operators import hotspot as hs
from trafficgeo.operators import traffic as tr
from trafficgeo.operators.spatial_join import within_distance


def _hand_worked(spark):
    # made-up samples: four lanes around a chord from (0, 0) to (100, 0)
    rows = [
        sample("A", 1, 0.0, 0.0, 0.0, 1, 10, 1, 1, 1),
        sample("A", 2, 100.0, 100.0, 0.0, 1, 10, 1, 1, 1),
        sample("A", 2, 100.0, 100.0, 0.0),
        sample("B", 3, 0.0, 50.0, 174.0, 1, 1000, 1, 1, 0),
        sample("C", 4, 0.0, 50.0, 175.0, 1, 1, 1, 1, 1),
        sample("C", 0, 10.0, 50.0, 10.0),
        sample("C", None, 20.0, 50.0, 20.0),
        sample("D", 5, 0.0, 220.0, 160.0),
    ]
    return emission_rows(spark, rows)


def test_hotspot_ignores_lane_without_pmx(spark):
    em = _hand_worked(spark)
    top = hs.hotspot_lanes(em, 1).first()
    assert (top.lane_id, top.start_x, top.start_y, top.end_x, top.end_y) == ("A", 0.0, 0.0, 100.0, 0.0)
    totals = {r.lane_id: r.total_emission for r in tr.lane_total_emission(tr.lane_pollutant_totals(em)).collect()}
    assert totals == {"A": 28.0, "C": 5.0}


def test_zone_counts_at_both_radii(spark):
    em = _hand_worked(spark)
    counts = {(r, m): hs.zone_vehicle_count(em, r, m).first().vehicle_count
              for r in (175.0, 150.0) for m in (1, 0)}
    assert counts == {(175.0, 1): 3, (175.0, 0): 4, (150.0, 1): 2, (150.0, 0): 3}


def test_no_hotspot_gives_no_row(spark):
    em = emission_rows(spark, [sample("A", 1, 0.0, 0.0, 0.0, 1, 1, 1, 1, 0)])
    assert hs.zone_vehicle_count(em).count() == 0


def test_boundary_flags(spark):
    em = _hand_worked(spark)
    rel = hs.relate_to_chord(em, hs.hotspot_chord(em), 175.0)
    on = rel.filter((F.col("vehicle_x") == 50.0) & (F.col("vehicle_y") == 175.0)).first()
    assert on.distance == 175.0 and on.contains is False and on.intersects is True


def test_lane_metrics_hand_case(spark):
    lanes = lane_rows(spark, [
        {"interval_begin": 0.0, "interval_end": 300.0, "interval_id": "i", "edge_id": "e", "lane_id": "L",
         "lane_sampledSeconds": 480.0, "lane_laneDensity": 4.0, "lane_speedRelative": 0.5,
         "lane_entered": 20, "lane_left": 10},
        {"interval_begin": 300.0, "interval_end": 600.0, "interval_id": "i", "edge_id": "e", "lane_id": "L",
         "lane_sampledSeconds": 480.0, "lane_laneDensity": 0.0, "lane_speedRelative": 0.5,
         "lane_entered": 20, "lane_left": 10}])
    rows = tr.lane_metrics(lanes).orderBy("interval_begin").collect()
    assert (rows[0].lane_length, rows[0].total_distance_travelled, rows[0].traffic_volume_begin,
            rows[0].traffic_volume_end) == (5.0, 240.0, 3.0, 1.5)
    assert rows[1].lane_length is None


def test_lane_counts_include_report_only_lanes(spark):
    em = _hand_worked(spark)
    lanes = lane_rows(spark, [{"interval_begin": 0.0, "interval_end": 1.0, "interval_id": "i", "edge_id": "e",
                               "lane_id": "Z"}])
    counts = {r.lane_id: r.vehicle_count for r in tr.lane_vehicle_counts(em, lanes).collect()}
    assert counts == {"A": 2, "B": 1, "C": 2, "D": 1, "Z": 0}


def test_within_distance_equals_brute_force(spark):
    import random
    random.seed(3)
    pts = [(float(i % 7), random.uniform(-300, 300), random.uniform(-300, 300)) for i in range(1500)]
    pts += pts[:50] + [(1.0, None, 5.0)]
    points = spark.createDataFrame(pts, "t double, vehicle_x double, vehicle_y double")
    lines = spark.createDataFrame([
        (1, [(-200.0, -200.0), (0.0, 10.0), (250.0, 30.0)]),
        (2, [(100.0, 100.0), (100.0, 100.0)]),
        (3, [(-250.0, 250.0), (-240.0, 260.0)]),
    ], "id int, path array<struct<x:double,y:double>>")
    for cell in (None, 13.0, 500.0):
        got = sorted((r.t, r.vehicle_x, r.vehicle_y, r.id, round(r.distance, 9))
                     for r in within_distance(points, lines, ["id"], "path", 60.0, cell=cell).collect())
        want = []
        for t, x, y in pts:
            if x is None or y is None:
                continue
            for lid, path in [(1, [(-200.0, -200.0), (0.0, 10.0), (250.0, 30.0)]), (2, [(100.0, 100.0)] * 2),
                              (3, [(-250.0, 250.0), (-240.0, 260.0)])]:
                best = None
                for (ax, ay), (bx, by) in zip(path, path[1:]):
                    dx, dy = bx - ax, by - ay
                    l2 = dx * dx + dy * dy
                    tt = 0.0 if l2 == 0 else max(0.0, min(1.0, ((x - ax) * dx + (y - ay) * dy) / l2))
                    d = math.sqrt((x - (ax + tt * dx)) ** 2 + (y - (ay + tt * dy)) ** 2)
                    best = d if best is None else min(best, d)
                if best < 60.0:
                    want.append((t, x, y, lid, round(best, 9)))
        assert got == sorted(want)


def test_zone_lane_shares_hand_case(spark, tmp_path):
    from trafficgeo.plans.hotspot import hotspot_zone_lanes
    # made-up samples: hotspot lane H along (0, 0)-(1000, 0), a crossing lane B and a lane-less sample
    rows = [
        sample("H", 1, 0.0, 0.0, 0.0, 10, 10, 10, 10, 10),
        sample("H", 1, 1000.0, 1000.0, 0.0, 10, 10, 10, 10, 10),
        sample("H", 2, 200.0, 200.0, 0.0, 10, 10, 10, 10, 10),
        sample("B", 2, 0.0, 500.0, 100.0, 1, 1, 1, 1, 1),
        sample("B", 2, 0.0, 500.0, 100.0, 1, 1, 1, 1, 1),
        sample("B", 3, 10.0, 500.0, 300.0, 1, 1, 1, 1, 1),
        sample("B", 0, 20.0, 400.0, 10.0, 1, 1, 1, 1, 1),
        sample("B", 5, 30.0, 600.0, 175.0, 1, 1, 1, 1, 1),
        sample(None, 4, 0.0, 300.0, 50.0),
    ]
    emission_rows(spark, rows).write.parquet(str(tmp_path / "emission_samples.parquet"))
    got = {r.lane_id: (r.hotspot_lane, r.samples, r.vehicles, round(r.vehicle_share, 9))
           for r in hotspot_zone_lanes(spark, str(tmp_path)).collect()}
    # zone vehicles are 1, 2 and the lane-less 4; vehicle 0 is invalid and 5 sits on the boundary
    assert got == {"H": ("H", 3, 2, round(2 / 3, 9)), "B": ("H", 2, 1, round(1 / 3, 9))}


def test_hotspot_without_valid_vehicles_counts_zero(spark):
    # made-up samples: the only lane's vehicles all have the invalid id 0 or no id
    em = emission_rows(spark, [sample("A", 0, 0.0, 0.0, 0.0, 1, 1, 1, 1, 1),
                               sample("A", None, 10.0, 10.0, 0.0, 1, 1, 1, 1, 1)])
    assert [tuple(r) for r in hs.zone_vehicle_count(em, 175.0, 1).collect()] == [("A", 0)]
    assert [tuple(r) for r in hs.zone_vehicle_count(em, 175.0, 0).collect()] == [("A", 1)]
