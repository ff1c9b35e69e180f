import os

from pyspark.sql import functions as F

from tests.helpers import bag, lane_rows
from trafficgeo.operators import upsert
from trafficgeo.plans import quality
from trafficgeo.schemas import LANE_KEY
from trafficgeo.sources import tables


def _reports(spark):
    base = {"interval_end": 300.0, "edge_id": "e", "lane_laneDensity": 1.0}
    rows = [
        dict(base, interval_begin=0.0, interval_id="m", lane_id="a", lane_entered=1),
        dict(base, interval_begin=0.0, interval_id="m", lane_id="a", lane_entered=1),
        dict(base, interval_begin=0.0, interval_id="m", lane_id="a", lane_entered=5),
        dict(base, interval_begin=300.0, interval_id="m", lane_id="a", lane_entered=2),
        dict(base, interval_begin=0.0, interval_id="m", lane_id="b", lane_entered=None),
    ]
    return lane_rows(spark, rows)


def test_merge_keeps_one_whole_row_per_key(spark, scratch):
    df = _reports(spark)
    table = os.path.join(scratch, "t")
    first = upsert.merge_into(spark, table, df, LANE_KEY)
    assert first.count() == 3
    assert first.groupBy(*LANE_KEY).count().filter("count > 1").count() == 0
    originals = {tuple(r) for r in df.collect()}
    assert all(tuple(r) in originals for r in first.collect())
    again = upsert.merge_into(spark, table, df, LANE_KEY)
    assert bag(again.collect()) == bag(first.collect())


def test_merge_halves_in_either_order_give_the_same_keys(spark, scratch):
    df = _reports(spark)
    a = df.filter(F.col("lane_id") == "a")
    b = df.filter(F.col("lane_id") != "a")
    keys = []
    for i, parts in enumerate([(a, b), (b, a)]):
        root = os.path.join(scratch, f"t{i}")
        for p in parts:
            out = upsert.merge_into(spark, root, p, LANE_KEY)
        keys.append(sorted(tuple(r) for r in out.select(*LANE_KEY).collect()))
    assert keys[0] == keys[1]


def test_interrupted_merge_is_not_visible(spark, scratch):
    df = _reports(spark)
    root = os.path.join(scratch, "t")
    upsert.merge_into(spark, root, df, LANE_KEY)
    # a version folder without a commit marker, as a stopped merge would leave behind
    df.limit(1).write.parquet(upsert.version_path(root, 2))
    os.remove(os.path.join(upsert.version_path(root, 2), "_SUCCESS"))
    assert upsert.committed_versions(spark, root) == [1]
    assert upsert.read_current(spark, root).count() == 3


def test_merge_rewrites_only_the_key_ranges_it_changes(spark, scratch):
    rows = [(k, t, 0) for k in "abc" for t in (0.0, 50.0, 150.0, 250.0)] + [("a", None, 0)]
    by_time = F.floor(F.col("t") / 100)
    root = os.path.join(scratch, "t")

    def merge(batch):
        return upsert.merge_into(spark, root, spark.createDataFrame(batch, "k string, t double, v int"), ["k", "t"], by_time)

    assert merge([]).count() == 0
    assert sorted(merge(rows).collect(), key=str) == sorted(rows, key=str)
    update = [("a", 150.0, 1), ("d", 160.0, 1), ("d", 160.0, 1), ("d", 900.0, 2)]
    expected = [r for r in rows if r[:2] != ("a", 150.0)] + [update[0], update[1], update[3]]
    assert sorted(merge(update).collect(), key=str) == sorted(expected, key=str)
    newest = upsert.version_path(root, upsert.committed_versions(spark, root)[-1])
    assert sorted(n for n in os.listdir(newest) if "=" in n) == ["_range=1", "_range=9"]
    assert sorted(merge([]).collect(), key=str) == sorted(expected, key=str)


def test_merge_into_a_table_written_whole(spark, scratch):
    root = os.path.join(scratch, "t")
    upsert.replace_with(spark, root, spark.createDataFrame([(1, 0), (200, 0)], "k int, v int"))
    merged = upsert.merge_into(spark, root, spark.createDataFrame([(1, 5)], "k int, v int"), ["k"], F.floor(F.col("k") / 100))
    assert sorted(tuple(r) for r in merged.collect()) == [(1, 5), (200, 0)]


def test_dedupe_is_idempotent(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "odd")
    once = quality.dedupe_emission_samples(spark, folder, os.path.join(scratch, "a"))
    twice = once.distinct()
    assert once.count() == twice.count() < tables.emissions(spark, folder).count()


def test_validation_splits_every_row_once(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "odd")
    counts = {r.rule: r.rows for r in quality.validate_emission_samples(spark, folder, scratch).collect()}
    assert set(counts) == {"bad_vehicle_id", "no_lane", "no_position", "no_emission", "negative_value", "bad_time"}
    clean = spark.read.parquet(os.path.join(scratch, "quality=clean"))
    bad = spark.read.parquet(os.path.join(scratch, "quality=quarantine"))
    assert clean.filter(F.size("broken_rules") > 0).count() == 0
    em = tables.emissions(spark, folder)
    assert clean.count() + bad.count() == em.count()
    assert bag(clean.unionByName(bad).drop("broken_rules").collect()) == bag(em.collect())
    assert counts["bad_vehicle_id"] == em.filter(F.col("vehicle_id").isNull() | (F.col("vehicle_id") < 1)).count()
