"""Distance joins between points and lines without comparing every pair.

Each line segment is spread over the square cells that its box, padded by the radius, covers;
for every (line, cell) the segments are gathered into one array. A point looks up its own cell
with an equi-join and measures only those segments. A point within the radius of a segment
always lies in one of the segment's padded cells, so the result is exact. Each (point, line)
pair appears once, because a point has one cell and a line one row per cell, so identical
sample rows need no key to be told apart.

The cell table grows with the lines (bridges, chords), not with the traffic. It is written before
the join, so Spark broadcasts it when its size is under the broadcast threshold and falls back to a
sort-merge join (with skew splitting for crowded cells) otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficgeo.config import materialize
from trafficgeo.functions.geometry import path_distance, segments
from trafficgeo.operators.keys import KEY, with_compact_key


def segment_cells(lines: DataFrame, keys: list[str], path: str, radius: float, cell: float) -> DataFrame:
    """``keys, cx, cy, segs``: the segments of each line that reach each square cell."""
    segs = lines.select(*keys, F.explode(segments(F.col(path))).alias("seg"))
    r = float(radius)
    c = float(cell)
    spans = segs.select(
        *keys, "seg",
        F.floor((F.least("seg.ax", "seg.bx") - r) / c).alias("x0"),
        F.floor((F.greatest("seg.ax", "seg.bx") + r) / c).alias("x1"),
        F.floor((F.least("seg.ay", "seg.by") - r) / c).alias("y0"),
        F.floor((F.greatest("seg.ay", "seg.by") + r) / c).alias("y1"))
    cells = (spans.withColumn("cx", F.explode(F.sequence("x0", "x1")))
             .withColumn("cy", F.explode(F.sequence("y0", "y1"))))
    return cells.groupBy(*keys, "cx", "cy").agg(F.collect_list("seg").alias("segs"))


def within_distance(points: DataFrame, lines: DataFrame, keys: list[str], path: str, radius: float,
                    x: str = "vehicle_x", y: str = "vehicle_y", cell: float | None = None,
                    strict: bool = True) -> DataFrame:
    """Point rows paired with every line within ``radius``; adds the line ``keys`` and ``distance``.

    ``path`` holds each line's vertices as ``struct<x, y>`` in the points' units. Points with a
    null coordinate never pair. ``strict`` keeps ``distance < radius``, otherwise ``<=``.
    """
    c = float(cell or radius)
    # both are written first: Spark then knows their sizes and leaves the points where they are if it can
    spark = points.sparkSession
    named = materialize(spark, with_compact_key(lines, keys), "lines")
    index = materialize(spark, segment_cells(named, [KEY], path, radius, c), "line-cells")
    located = (points.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
               .withColumn("cx", F.floor(F.col(x) / c))
               .withColumn("cy", F.floor(F.col(y) / c)))
    paired = located.join(index, ["cx", "cy"]).withColumn("distance", path_distance(F.col(x), F.col(y), F.col("segs")))
    keep = F.col("distance") < F.lit(float(radius)) if strict else F.col("distance") <= F.lit(float(radius))
    near = paired.filter(keep).drop("cx", "cy", "segs")
    # the line keys (often long geometry text) are attached once, from the small line table
    return near.join(named.select(*keys, KEY).distinct(), KEY).drop(KEY)
