import os

from pyspark.sql import functions as F

from trafficgeo.plans import hotspot, traffic


def _close(est, exact, rel):
    return abs(est - exact) <= 1 if exact < 20 else abs(est - exact) <= rel * exact


def test_approx_lane_counts_within_bounds(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    est = {r.lane_id: r.approx_vehicles for r in traffic.approx_lane_vehicle_counts(spark, folder).collect()}
    em = traffic.valid_vehicles(spark, folder).sparkSession.read.parquet(os.path.join(folder, "emission_samples.parquet"))
    exact = {r.lane_id: r.n for r in em.filter(F.col("lane_id").isNotNull()).groupBy("lane_id")
             .agg(F.count_distinct("vehicle_id").alias("n")).collect()}
    assert set(est) == set(exact)
    assert all(_close(est[k], exact[k], 0.05) for k in exact)


def test_approx_cell_counts_within_bounds(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    est = {r.ix: r.approx_vehicles for r in traffic.approx_cell_vehicle_counts(spark, folder).collect()}
    exact = {r.ix: r.vehicles for r in traffic.cell_traffic_heatmap(spark, folder).collect()}
    assert set(est) == set(exact)
    assert all(_close(est[k], exact[k], 0.05) for k in exact)


def test_approx_hotspot_count_within_bounds(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    est = hotspot.approx_hotspot_vehicle_count(spark, folder).first()
    exact = hotspot.hotspot_zone_vehicle_count(spark, folder).first()
    assert est.lane_id == exact.lane_id
    assert _close(est.approx_count, exact.vehicle_count, 0.02)


def test_speed_quantiles_have_close_ranks(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    got = {r.lane_id: r for r in traffic.approx_speed_quantiles(spark, folder).collect()}
    em = spark.read.parquet(os.path.join(folder, "emission_samples.parquet"))
    speeds = {}
    for r in em.filter(F.col("lane_id").isNotNull() & F.col("vehicle_speed").isNotNull()).select(
            "lane_id", "vehicle_speed").collect():
        speeds.setdefault(r.lane_id, []).append(r.vehicle_speed)
    assert set(got) == set(speeds)
    for lane, vals in speeds.items():
        vals.sort()
        n = len(vals)
        for q, v in ((0.5, got[lane].median_speed), (0.9, got[lane].p90_speed)):
            lo = sum(1 for s in vals if s < v)
            hi = sum(1 for s in vals if s <= v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1, (lane, q, v)
