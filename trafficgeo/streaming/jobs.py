"""Streaming ingest, running totals, windowed totals, keyed merges and the hotspot zone count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trafficgeo.config import HOTSPOT_RADIUS_M, MERGE_RANGE_S, VALID_MIN_ID
from trafficgeo.operators import hotspot as hs
from trafficgeo.operators import traffic as tr
from trafficgeo.operators import upsert
from trafficgeo.schemas import EMISSION_SCHEMA, LANE_KEY, LANE_SCHEMA


def file_stream(spark: SparkSession, source: str, schema: StructType, fmt: str = "parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """New files of ``source`` as a stream of rows with a fixed schema (``parquet``, ``csv`` or ``json``)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "csv":
        reader = reader.option("sep", ";").option("header", True).option("enforceSchema", True)
    return reader.format(fmt).load(source)


def _run(writer, checkpoint: str) -> None:
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def ingest_emissions(spark: SparkSession, source: str, target: str, checkpoint: str, fmt: str = "parquet",
                     max_files_per_trigger: int | None = None) -> None:
    """Append every arriving emission file to the Parquet table at ``target`` exactly once.

    The file sink records each batch in its own log, so a batch that is replayed after a stop is
    not written twice, and readers of ``target`` see only committed files.
    """
    rows = file_stream(spark, source, EMISSION_SCHEMA, fmt, max_files_per_trigger)
    _run(rows.writeStream.format("parquet").option("path", target).outputMode("append"), checkpoint)


def lane_totals(spark: SparkSession, source: str, table: str, checkpoint: str,
                max_files_per_trigger: int | None = None) -> None:
    """Keep per-lane pollutant totals over all rows received, late ones included.

    The running sums live in the stream's state store; after each batch the complete result
    replaces the table (as a new version named by the batch id).
    """
    totals = tr.lane_pollutant_totals(file_stream(spark, source, EMISSION_SCHEMA,
                                                  max_files_per_trigger=max_files_per_trigger))

    def publish(batch: DataFrame, batch_id: int) -> None:
        upsert.replace_with(batch.sparkSession, table, batch, version=batch_id + 1)

    _run(totals.writeStream.outputMode("complete").foreachBatch(publish), checkpoint)


def windowed_lane_emissions(spark: SparkSession, source: str, table: str, checkpoint: str,
                            window_seconds: int = 60, watermark: str | None = None,
                            max_files_per_trigger: int | None = None) -> None:
    """Per lane and window of simulation time: samples, CO2 and NOx totals, merged into a keyed table.

    Windows are event-time windows over ``timestep_time``; rows that arrive after later steps
    still update their own window. Only the windows changed by a batch are emitted (update
    mode) and merged by ``(lane_id, window_start)``; a merge rewrites only the stretches of time that it changes. A ``watermark`` (such as ``"10 minutes"``)
    bounds the state for endless streams, at the price of ignoring rows later than it.
    """
    rows = file_stream(spark, source, EMISSION_SCHEMA, max_files_per_trigger=max_files_per_trigger)
    rows = rows.filter(F.col("lane_id").isNotNull()).withColumn(
        "event_time", F.timestamp_seconds(F.col("timestep_time").cast("double")))
    if watermark:
        rows = rows.withWatermark("event_time", watermark)
    win = F.window("event_time", f"{window_seconds} seconds")
    agg = rows.groupBy("lane_id", win.alias("w")).agg(
        F.count(F.lit(1)).alias("samples"),
        F.sum("vehicle_CO2").cast("double").alias("total_CO2"),
        F.sum("vehicle_NOx").cast("double").alias("total_NOx"))
    out = agg.select("lane_id", F.unix_seconds(F.col("w.start")).cast("float").alias("window_start"),
                     "samples", "total_CO2", "total_NOx")

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert.merge_into(spark, table, batch, ["lane_id", "window_start"], F.floor(F.col("window_start") / MERGE_RANGE_S))

    _run(out.writeStream.outputMode("update").foreachBatch(merge), checkpoint)


def vehicle_trips(spark: SparkSession, source: str, table: str, checkpoint: str, gap_seconds: int = 60,
                  max_files_per_trigger: int | None = None) -> None:
    """Keep each vehicle's trips: a trip ends when more than ``gap_seconds`` pass before the vehicle's next row.

    Trips are session windows over ``timestep_time``, kept in the stream's state store. Rows that arrive late still
    count in their own trip, and one that closes the gap between two trips joins them. After each batch, the
    complete trips replace the table, as a new version named by the batch id.
    """
    rows = file_stream(spark, source, EMISSION_SCHEMA, max_files_per_trigger=max_files_per_trigger)
    rows = rows.filter(F.col("vehicle_id") >= VALID_MIN_ID).withColumn(
        "event_time", F.timestamp_seconds(F.col("timestep_time").cast("double")))
    # sessions end before their gap is over, so one microsecond more keeps rows exactly the gap apart together
    session = F.session_window("event_time", f"{gap_seconds} seconds 1 microsecond")
    trips = rows.groupBy("vehicle_id", session.alias("w")).agg(
        F.min("timestep_time").alias("start_time"), F.max("timestep_time").alias("end_time"), F.count(F.lit(1)).alias("samples"),
        F.sum("vehicle_CO2").alias("total_CO2"), F.sum("vehicle_fuel").alias("total_fuel")).drop("w")

    def publish(batch: DataFrame, batch_id: int) -> None:
        upsert.replace_with(batch.sparkSession, table, batch, version=batch_id + 1)

    _run(trips.writeStream.outputMode("complete").foreachBatch(publish), checkpoint)


def lane_interval_upsert(spark: SparkSession, source: str, table: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> None:
    """Merge arriving lane reports into the keyed table: new keys inserted, matched keys replaced.

    Each merge rewrites only the stretches of time that its reports belong to.
    """
    rows = file_stream(spark, source, LANE_SCHEMA, max_files_per_trigger=max_files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert.merge_into(spark, table, batch, LANE_KEY, F.floor(F.col("interval_begin") / MERGE_RANGE_S))

    _run(rows.writeStream.foreachBatch(merge), checkpoint)


def hotspot_vehicle_count(spark: SparkSession, source: str, state: str, table: str, checkpoint: str,
                          radius: float = HOTSPOT_RADIUS_M, min_id: int = VALID_MIN_ID,
                          max_files_per_trigger: int | None = None) -> None:
    """Keep the hotspot zone count current as samples arrive.

    Per batch, a small per-lane state (five totals and the chord's end samples) is merged with
    the batch's own lane summary, and the hotspot and its chord are read from it. While the chord
    stays the same, the batch's in-zone vehicles are added to the stored set of zone vehicles;
    when it moves, the set is recounted over the sample history, which every batch appends to.
    State tables are versioned by batch id, so a batch replayed after a stop starts again from
    the state before it.
    """
    cols = ["timestep_time", "vehicle_CO", "vehicle_CO2", "vehicle_HC", "vehicle_NOx", "vehicle_PMx",
            "vehicle_id", "lane_id", "vehicle_pos", "vehicle_x", "vehicle_y"]
    rows = file_stream(spark, source, EMISSION_SCHEMA, max_files_per_trigger=max_files_per_trigger).select(*cols)
    root = state.rstrip("/")
    history, lanes_t, zone_t, chord_t = (f"{root}/{n}" for n in ("history", "lanes", "zone", "chord"))

    def before(s, path, batch_id):
        versions = [v for v in upsert.committed_versions(s, path) if v <= batch_id]
        return s.read.parquet(upsert.version_path(path, versions[-1])) if versions else None

    def recount(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        version = batch_id + 1
        batch.write.mode("overwrite").parquet(f"{history}/batch={batch_id}")
        part = tr.lane_state(batch)
        prev = before(s, lanes_t, batch_id)
        merged = tr.merge_lane_state(part if prev is None else prev.unionByName(part))
        upsert.replace_with(s, lanes_t, merged, version=version)
        lanes = s.read.parquet(upsert.version_path(lanes_t, version))
        top = hs.hotspot_from_state(lanes)
        upsert.replace_with(s, chord_t, top, version=version)
        new_chord = s.read.parquet(upsert.version_path(chord_t, version)).collect()
        old = before(s, chord_t, batch_id)
        old_chord = old.collect() if old is not None else None
        previous_zone = before(s, zone_t, batch_id)
        if not new_chord:
            zone = s.createDataFrame([], "vehicle_id int")
        else:
            c = new_chord[0]
            chord = F.struct(F.lit(c.lane_id).alias("lane_id"), F.lit(c.total_emission).alias("total_emission"),
                             F.lit(c.ax).alias("ax"), F.lit(c.ay).alias("ay"), F.lit(c.bx).alias("bx"),
                             F.lit(c.by).alias("by"), F.lit(c.dx).alias("dx"), F.lit(c.dy).alias("dy"),
                             F.lit(c.len2).alias("len2"))
            ends = ("lane_id", "ax", "ay", "bx", "by")
            stays = bool(old_chord) and all(old_chord[0][n] == c[n] for n in ends)
            if stays and previous_zone is not None:
                fresh = hs.in_zone(batch, chord, radius, min_id).select("vehicle_id")
                zone = previous_zone.unionByName(fresh).distinct()
            else:
                seen = s.read.parquet(history).filter(F.col("batch") <= batch_id).drop("batch")
                zone = hs.in_zone(seen, chord, radius, min_id).select("vehicle_id").distinct()
        upsert.replace_with(s, zone_t, zone, version=version)
        counted = s.read.parquet(upsert.version_path(zone_t, version)).agg(
            F.count(F.lit(1)).alias("vehicle_count"))
        result = (counted.select(F.lit(new_chord[0].lane_id if new_chord else None).cast("string").alias("lane_id"),
                                 "vehicle_count").filter(F.col("lane_id").isNotNull()))
        upsert.replace_with(s, table, result, version=version)

    _run(rows.writeStream.foreachBatch(recount), checkpoint)
