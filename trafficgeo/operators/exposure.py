"""What vehicles emit near each building.

Square cells that lie wholly within the radius of a building pass on their totals per vehicle, whatever the number of
samples in them. Only the samples in cells that the radius cuts through are measured one by one.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficgeo.config import VALID_MIN_ID, materialize
from trafficgeo.functions.geometry import directed_segment_distance, segments

_SUMS = ["samples", "total_NOx", "total_PMx", "noise", "noisy"]


def _cells_near(outlines: DataFrame, radius: float, cell: float) -> DataFrame:
    """``cx, cy, way_id, segs, whole``: the cells that reach within ``radius`` of an outline, and if they do wholly."""
    c, half = float(cell), float(cell) * math.sqrt(0.5)
    segs = outlines.select("way_id", F.explode(segments(F.col("path"))).alias("s"))
    cells = (segs.withColumn("cx", F.explode(F.sequence(F.floor((F.least("s.ax", "s.bx") - radius) / c), F.floor((F.greatest("s.ax", "s.bx") + radius) / c))))
             .withColumn("cy", F.explode(F.sequence(F.floor((F.least("s.ay", "s.by") - radius) / c), F.floor((F.greatest("s.ay", "s.by") + radius) / c)))))
    away = directed_segment_distance((F.col("cx") + 0.5) * c, (F.col("cy") + 0.5) * c, "s.ax", "s.ay", "s.dx", "s.dy", "s.len2")
    near = cells.withColumn("away", away).filter(F.col("away") <= radius + half)
    return near.groupBy("cx", "cy", "way_id").agg(F.collect_list("s").alias("segs"), (F.min("away") < radius - half - 1e-6).alias("whole"))


def emissions_near(emissions: DataFrame, outlines: DataFrame, radius: float, cell: float = 25.0) -> DataFrame:
    """``way_id, samples, vehicles, total_NOx, total_PMx, noise_db`` of every outline (``way_id, path``) with samples less
    than ``radius`` away. A sample counts at every outline it is near; ``noise_db`` is the mean noise energy in decibels."""
    spark, c = emissions.sparkSession, float(cell)
    index = materialize(spark, _cells_near(outlines, float(radius), c), "cells-near-outlines")
    x, y = F.col("vehicle_x"), F.col("vehicle_y")
    located = emissions.filter(x.isNotNull() & y.isNotNull()).select(
        F.floor(x / c).alias("cx"), F.floor(y / c).alias("cy"), "vehicle_x", "vehicle_y", "vehicle_id", F.lit(1).alias("samples"),
        F.col("vehicle_NOx").alias("total_NOx"), F.col("vehicle_PMx").alias("total_PMx"),
        F.pow(F.lit(10.0), F.col("vehicle_noise") / 10.0).alias("noise"), F.col("vehicle_noise").isNotNull().cast("int").alias("noisy"))
    by_cell = located.groupBy("cx", "cy", "vehicle_id").agg(*[F.sum(s).alias(s) for s in _SUMS])
    whole = by_cell.join(index.filter("whole").select("cx", "cy", "way_id"), ["cx", "cy"])
    away = F.array_min(F.transform("segs", lambda s: directed_segment_distance(x, y, s["ax"], s["ay"], s["dx"], s["dy"], s["len2"])))
    cut = located.join(index.filter("NOT whole").select("cx", "cy", "way_id", "segs"), ["cx", "cy"]).filter(away < float(radius))
    near = whole.select("way_id", "vehicle_id", *_SUMS).unionByName(cut.select("way_id", "vehicle_id", *_SUMS))
    # added up per vehicle first, so that the different vehicles are simply counted
    per_vehicle = near.groupBy("way_id", "vehicle_id").agg(*[F.sum(s).alias(s) for s in _SUMS])
    return per_vehicle.groupBy("way_id").agg(
        F.sum("samples").alias("samples"), F.count_if(F.col("vehicle_id") >= VALID_MIN_ID).alias("vehicles"), F.sum("total_NOx").alias("total_NOx"),
        F.sum("total_PMx").alias("total_PMx"), (10 * F.log10(F.try_divide(F.sum("noise"), F.sum("noisy")))).alias("noise_db"))
