"""Hexagon grid cells for points and for zones around lines.

Points get the id of the cell with the nearest centre. A zone covers the cells whose centre is
closer than the radius to its line: each segment enumerates only the centres inside its padded
box, so the work per zone is proportional to its area, not to the grid.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficgeo.config import DEFAULT_RESOLUTION, materialize
from trafficgeo.functions.geometry import segment_distance, segments
from trafficgeo.functions.hexgrid import axial, cell_id, cell_id_of, centre, edge_length

SQRT3 = math.sqrt(3.0)


def index_points(df: DataFrame, x: str = "vehicle_x", y: str = "vehicle_y",
                 resolution: int = DEFAULT_RESOLUTION, out: str = "ix") -> DataFrame:
    """Adds the cell id of each row's point (null for a null coordinate)."""
    return df.withColumn(out, cell_id(F.col(x), F.col(y), resolution))


def cover_zones(lines: DataFrame, keys: list[str], path: str, radius: float,
                resolution: int = DEFAULT_RESOLUTION) -> DataFrame:
    """``keys, ix``: every cell whose centre is closer than ``radius`` to the line, each pair once.

    The de-duplication shuffles a compact fingerprint of the keys; the keys come back with one
    join to the lines at the end.
    """
    from trafficgeo.operators.keys import KEY, with_compact_key
    named = with_compact_key(lines, keys)
    return (named.select(*keys, KEY).distinct().join(_cover(named, [KEY], path, radius, resolution), KEY)
            .select(*keys, "ix"))


def _cover(lines: DataFrame, keys: list[str], path: str, radius: float, resolution: int) -> DataFrame:
    e = edge_length(resolution)
    row_h = 1.5 * e
    col_w = e * SQRT3
    r = float(radius)
    segs = lines.select(*keys, F.explode(segments(F.col(path))).alias("s"))
    rows = segs.withColumn("cr", F.explode(F.sequence(
        F.floor((F.least("s.ay", "s.by") - r) / row_h), F.ceil((F.greatest("s.ay", "s.by") + r) / row_h))))
    qs = rows.withColumn("cq", F.explode(F.sequence(
        F.floor((F.least("s.ax", "s.bx") - r) / col_w - F.col("cr") / 2.0),
        F.ceil((F.greatest("s.ax", "s.bx") + r) / col_w - F.col("cr") / 2.0))))
    cx, cy = centre(F.col("cq"), F.col("cr"), resolution)
    near = qs.filter(segment_distance(cx, cy, F.col("s.ax"), F.col("s.ay"), F.col("s.bx"), F.col("s.by")) < r)
    return near.select(*keys, cell_id_of(F.col("cq"), F.col("cr"), resolution).alias("ix")).distinct()


# Parquet gives up its dictionary of a file's different values at 1 MB.
_TEXT_BYTES_A_PART = 700_000


def pair_on_cells(points: DataFrame, cover: DataFrame, key: str) -> DataFrame:
    """Point rows paired with the ``key`` text of every zone of ``cover`` that holds their cell ``ix``.

    Points are dealt out by cell to as many parts as the zones' texts need, so that a written part repeats few texts.
    """
    size = cover.agg(F.sum(F.octet_length(key))).first()[0] or 0
    parts = size // _TEXT_BYTES_A_PART + 1
    zones = cover.groupBy("ix").agg(F.collect_list(key).alias("_zones")).repartition(parts, "ix")
    return (points.join(cover.select("ix").distinct(), "ix", "left_semi").repartition(parts, "ix").join(zones, "ix")
            .select(*points.columns, F.explode("_zones").alias(key)))


# Steps in axial coordinates from a cell to itself and to the six cells that touch it.
NEIGHBOURHOOD = [(0, 0), (1, 0), (-1, 0), (0, 1), (0, -1), (1, -1), (-1, 1)]


def neighbourhood_scores(points: DataFrame, value: Column, x: str = "vehicle_x", y: str = "vehicle_y",
                         resolution: int = DEFAULT_RESOLUTION) -> DataFrame:
    """``ix, total, cells, z_score`` of every cell that holds points: how unusual its neighbourhood's total is.

    The score is the Getis-Ord statistic: the summed totals of the cell and its neighbours, against what as many
    cells drawn at random would have, in standard deviations. It is null where that is undefined. Points are first
    added up by cell; each cell then passes its total to its neighbours.
    """
    q, r = axial(x, y, resolution)
    located = points.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
    cells = materialize(points.sparkSession, located.groupBy(q.alias("q"), r.alias("r")).agg(F.sum(value).alias("total")), "cell-totals")
    passed = F.explode(F.array(*[F.struct((F.col("q") + dq).alias("q"), (F.col("r") + dr).alias("r"), F.lit(dq == dr == 0).alias("own"))
                                 for dq, dr in NEIGHBOURHOOD]))
    around = cells.select("total", passed.alias("to")).groupBy("to.q", "to.r").agg(
        F.sum("total").alias("t"), F.count(F.lit(1)).alias("k"), F.max(F.when(F.col("to.own"), F.col("total"))).alias("total"))
    whole = cells.agg(F.struct(F.count(F.lit(1)).alias("n"), F.avg("total").alias("m"), F.stddev_pop("total").alias("s")).alias("w")).scalar()
    n, m, s, k = F.col("w.n"), F.col("w.m"), F.col("w.s"), F.col("k")
    spread = s * F.sqrt(F.try_divide((n * k - k * k).cast("double"), n - 1))
    return around.filter(F.col("total").isNotNull()).withColumn("w", whole).select(
        cell_id_of(F.col("q"), F.col("r"), resolution).alias("ix"), "total", k.cast("int").alias("cells"), F.try_divide(F.col("t") - k * m, spread).alias("z_score"))
