import os

from pyspark.sql import functions as F

from tests.helpers import bag
from trafficgeo.operators import upsert
from trafficgeo.operators import traffic as tr
from trafficgeo.schemas import LANE_KEY
from trafficgeo.sources import tables
from trafficgeo.streaming import jobs


def _arrive(df, source, parts, which):
    bucket = F.pmod(F.xxhash64(*df.columns), F.lit(parts))
    for b in which:
        df.filter(bucket == b).write.mode("append").parquet(source)


def test_ingest_survives_restart(spark, data_dir, scratch):
    em = tables.emissions(spark, os.path.join(data_dir, "odd"))
    src, out, ck = (os.path.join(scratch, n) for n in ("src", "out", "ck"))
    _arrive(em, src, 3, [0])
    jobs.ingest_emissions(spark, src, out, ck, max_files_per_trigger=1)
    _arrive(em, src, 3, [1, 2])
    jobs.ingest_emissions(spark, src, out, ck, max_files_per_trigger=1)
    jobs.ingest_emissions(spark, src, out, ck)
    assert bag(spark.read.parquet(out).collect()) == bag(em.collect())


def test_lane_totals_equal_batch_totals(spark, data_dir, scratch):
    em = tables.emissions(spark, os.path.join(data_dir, "sf0.001"))
    src, out, ck = (os.path.join(scratch, n) for n in ("src", "out", "ck"))
    _arrive(em, src, 2, [0])
    jobs.lane_totals(spark, src, out, ck)
    _arrive(em, src, 2, [1])
    jobs.lane_totals(spark, src, out, ck)
    got = upsert.read_current(spark, out)
    assert bag(got.collect()) == bag(tr.lane_pollutant_totals(em).collect())


def test_lane_upsert_stream_has_one_row_per_key(spark, data_dir, scratch):
    lanes = tables.lanes(spark, os.path.join(data_dir, "odd"))
    src, out, ck = (os.path.join(scratch, n) for n in ("src", "out", "ck"))
    _arrive(lanes, src, 2, [0])
    jobs.lane_interval_upsert(spark, src, out, ck)
    _arrive(lanes, src, 2, [1])
    jobs.lane_interval_upsert(spark, src, out, ck)
    got = upsert.read_current(spark, out)
    assert got.count() == lanes.select(*LANE_KEY).distinct().count()
    assert got.groupBy(*LANE_KEY).count().filter("count > 1").count() == 0


def test_merged_windows_take_one_small_file_per_range(spark, data_dir, scratch):
    em = tables.emissions(spark, os.path.join(data_dir, "sf0.001"))
    src, out, ck = (os.path.join(scratch, n) for n in ("src", "out", "ck"))
    _arrive(em, src, 1, [0])
    jobs.windowed_lane_emissions(spark, src, out, ck)
    got = upsert.read_current(spark, out)
    assert got.agg(F.sum("samples")).first()[0] == em.filter("lane_id IS NOT NULL").count()
    assert len(got.inputFiles()) == len(upsert.current_folders(spark, out))


def test_merged_lane_state_gives_the_batch_hotspot(spark, data_dir):
    from trafficgeo.operators import hotspot as hs
    em = tables.emissions(spark, os.path.join(data_dir, "odd"))
    bucket = F.pmod(F.xxhash64(*em.columns), F.lit(3))
    parts = [tr.lane_state(em.filter(bucket == b)) for b in range(3)]
    merged = tr.merge_lane_state(parts[0].unionByName(parts[1]).unionByName(parts[2]))
    got = hs.hotspot_from_state(merged).first()
    want = hs.hotspot_lanes(em, 1).first()
    assert (got.lane_id, got.ax, got.ay, got.bx, got.by) == (want.lane_id, want.start_x, want.start_y,
                                                            want.end_x, want.end_y)


def test_hotspot_stream_equals_batch(spark, data_dir, scratch):
    from trafficgeo.operators import hotspot as hs
    em = tables.emissions(spark, os.path.join(data_dir, "odd"))
    src, state, out, ck = (os.path.join(scratch, n) for n in ("src", "state", "out", "ck"))
    _arrive(em, src, 4, [0, 1])
    jobs.hotspot_vehicle_count(spark, src, state, out, ck, max_files_per_trigger=1)
    _arrive(em, src, 4, [2, 3])
    jobs.hotspot_vehicle_count(spark, src, state, out, ck, max_files_per_trigger=1)
    jobs.hotspot_vehicle_count(spark, src, state, out, ck)
    got = upsert.read_current(spark, out).collect()
    assert [tuple(r) for r in got] == [tuple(r) for r in hs.zone_vehicle_count(em).collect()]
