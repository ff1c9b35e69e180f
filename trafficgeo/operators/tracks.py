"""Vehicles' tracks reduced to the points that keep their shape, and the routes that many vehicles share."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficgeo.config import materialize
from trafficgeo.operators.traffic import valid_vehicles


def kept_points(x: np.ndarray, y: np.ndarray, tolerance: float) -> np.ndarray:
    """Positions of the points that keep a line's shape: its ends, and wherever a dropped point would lie farther than
    ``tolerance`` from the segment that replaces it, the farthest one."""
    keep = np.zeros(len(x), bool)
    keep[[0, -1]] = True
    open_parts = [(0, len(x) - 1)]
    while open_parts:
        a, b = open_parts.pop()
        if b - a < 2:
            continue
        px, py, dx, dy = x[a + 1 : b], y[a + 1 : b], x[b] - x[a], y[b] - y[a]
        length2 = dx * dx + dy * dy
        t = np.clip(((px - x[a]) * dx + (py - y[a]) * dy) / length2, 0.0, 1.0) if length2 else 0.0
        away = np.hypot(px - (x[a] + t * dx), py - (y[a] + t * dy))
        at = int(away.argmax())
        if away[at] > tolerance:
            keep[a + 1 + at] = True
            open_parts += [(a, a + 1 + at), (a + 1 + at, b)]
    return np.flatnonzero(keep)


def simplified_tracks(emissions: DataFrame, tolerance: float) -> DataFrame:
    """``vehicle_id, n_points, n_kept, path`` of every valid vehicle with known positions, taken in time order.

    Repeated rows count once. A task holds one vehicle's track at a time, as long as the run at most.
    """
    points = F.sort_array(F.collect_set(F.struct("timestep_time", "vehicle_x", "vehicle_y")))
    known = F.col("vehicle_x").isNotNull() & F.col("vehicle_y").isNotNull()
    tracks = valid_vehicles(emissions).filter(known).groupBy("vehicle_id").agg(points.alias("points"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = batch["points"].flatten()
            x, y = (flat.field(c).to_numpy(zero_copy_only=False) for c in ("vehicle_x", "vehicle_y"))
            sizes = np.asarray(batch["points"].value_lengths())
            starts = np.concatenate(([0], np.cumsum(sizes)))
            kept = [a + kept_points(x[a:b], y[a:b], tolerance) for a, b in zip(starts, starts[1:], strict=False)]
            at = np.concatenate([*kept, np.zeros(0, np.int64)]).astype(np.int64)
            counts = np.array([len(k) for k in kept], np.int32)
            path = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(counts))).astype(np.int32)),
                                            pa.StructArray.from_arrays([pa.array(x[at]), pa.array(y[at])], ["x", "y"]))
            yield pa.record_batch([batch["vehicle_id"], pa.array(sizes.astype(np.int32)), pa.array(counts), path], ["vehicle_id", "n_points", "n_kept", "path"])

    return tracks.mapInArrow(run, "vehicle_id int, n_points int, n_kept int, path array<struct<x:double,y:double>>")


def lane_sequences(emissions: DataFrame) -> DataFrame:
    """``vehicle_id, lanes``: the lanes that each valid vehicle visited, in order."""
    rows = valid_vehicles(emissions).filter(F.col("lane_id").isNotNull())
    seen = rows.groupBy("vehicle_id").agg(F.sort_array(F.collect_set(F.struct("timestep_time", "lane_id"))).alias("seen"))
    entered = F.filter("seen", lambda s, i: (i == 0) | (s["lane_id"] != F.get(F.col("seen"), i - 1)["lane_id"]))
    return seen.select("vehicle_id", entered["lane_id"].alias("lanes"))


def frequent_routes(spark: SparkSession, journeys: DataFrame, min_vehicles: int) -> DataFrame:
    """``lanes, n_lanes, vehicles``: every sequence of two or more lanes that enough vehicles drove without a detour.

    ``journeys`` has ``vehicle_id, lanes``. A route can only be frequent if all its parts are. So each round counts
    the routes of up to twice the length that is already known, but only inside stretches whose parts are all frequent;
    the number of rounds grows with the logarithm of the longest frequent route.
    """
    known, found = 1, []
    stretches = journeys.select("vehicle_id", "lanes")
    while True:
        stretches = materialize(spark, stretches.filter(F.size("lanes") > known).withColumn("stretch", F.monotonically_increasing_id()), "stretches")
        size = F.size("lanes")
        places = F.flatten(F.transform(F.sequence(F.lit(known + 1), F.least(F.lit(2 * known), size)), lambda n: F.transform(
            F.sequence(F.lit(1), size - n + 1), lambda at: F.struct(at.alias("at"), n.alias("n")))))
        driven = stretches.select("vehicle_id", "stretch", "lanes", F.explode(places).alias("p")).select(
            "vehicle_id", "stretch", F.slice("lanes", F.col("p.at"), F.col("p.n")).alias("route"), "p.at", "p.n")
        counts = driven.groupBy("route").agg(F.count_distinct("vehicle_id").alias("vehicles")).filter(F.col("vehicles") >= min_vehicles)
        counts = materialize(spark, counts.select(F.col("route").alias("lanes"), F.size("route").alias("n_lanes"), "vehicles"), "frequent-routes")
        found.append(counts)
        known *= 2
        longest = counts.filter(F.col("n_lanes") == known).select(F.col("lanes").alias("route"))
        if longest.isEmpty():
            break
        # the journeys cut to stretches on which every part of the length now known is frequent
        starts = driven.filter(F.col("n") == known).join(longest, "route", "left_semi").groupBy("stretch").agg(F.sort_array(F.collect_list("at")).alias("starts"))
        first = F.array_except("starts", F.transform("starts", lambda s: s + 1))
        last = F.array_except("starts", F.transform("starts", lambda s: s - 1))
        cut = F.explode(F.zip_with(first, last, lambda a, b: F.struct(a.alias("a"), b.alias("b"))))
        stretches = stretches.join(starts, "stretch").select("vehicle_id", "lanes", cut.alias("c")).select(
            "vehicle_id", F.slice("lanes", F.col("c.a"), F.col("c.b") - F.col("c.a") + known).alias("lanes"))
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    return every
