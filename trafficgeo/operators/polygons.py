"""Points inside polygons of any shape, found through square cells instead of comparing every pair."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficgeo.config import VALID_MIN_ID, materialize
from trafficgeo.functions.geometry import crosses_ray_right, point_on_edge, segments
from trafficgeo.functions.wkt import parse_polygon_wkt
from trafficgeo.operators.keys import KEY, with_compact_key

_UNROLLED_EDGES = 4


def polygon_cells(zones: DataFrame, key: str, rings: str, cell: float) -> DataFrame:
    """``key, cx, cy, edges``: the square cells that a polygon covers or that its edges may pass through.

    ``edges`` holds the polygon's edges in that row of cells, from the cell on to the right, or null for a cell that lies wholly inside.
    """
    c = float(cell)
    ring = zones.select(key, F.explode(rings).alias("r"))
    edges = ring.select(key, F.explode(segments(F.concat("r", F.slice("r", 1, 1)))).alias("e")).select(
        key, "e.ax", "e.ay", "e.bx", "e.by")
    rows = edges.withColumn("cy", F.explode(F.sequence(F.floor(F.least("ay", "by") / c), F.floor(F.greatest("ay", "by") / c))))
    rows = rows.groupBy(key, "cy").agg(F.collect_list(F.struct("ax", "ay", "bx", "by")).alias("edges"),
                                       F.min(F.least("ax", "bx")).alias("x0"), F.max(F.greatest("ax", "bx")).alias("x1"))
    cells = rows.withColumn("cx", F.explode(F.sequence(F.floor(F.col("x0") / c), F.floor(F.col("x1") / c))))
    crossed = F.exists("edges", lambda e: (F.floor(F.least(e["ax"], e["bx"]) / c) <= F.col("cx"))
                       & (F.floor(F.greatest(e["ax"], e["bx"]) / c) >= F.col("cx")))
    centre_inside = _odd_crossings((F.col("cx") + 0.5) * c, (F.col("cy") + 0.5) * c)
    return (cells.withColumn("crossed", crossed).filter(F.col("crossed") | centre_inside)
            .select(key, "cx", "cy", F.when(F.col("crossed"), F.filter(  # rays to the right never meet edges left of the cell
                "edges", lambda e: F.floor(F.greatest(e["ax"], e["bx"]) / c) >= F.col("cx"))).alias("edges")))


def _odd_crossings(px, py):
    return F.size(F.filter("edges", lambda e: crosses_ray_right(px, py, e))) % 2 == 1


def _inside(px, py):
    """An odd number of ``edges`` is crossed and the point is on none; the first edges are tested in generated code."""
    first = [F.get("edges", F.lit(i)) for i in range(_UNROLLED_EDGES)]
    rest = F.slice("edges", _UNROLLED_EDGES + 1, 1 << 30)
    more = F.size("edges") > _UNROLLED_EDGES
    crossed = sum((F.coalesce(crosses_ray_right(px, py, e), F.lit(False)).cast("int") for e in first),
                  F.when(more, F.size(F.filter(rest, lambda e: crosses_ray_right(px, py, e)))).otherwise(0))
    touched = F.when(more, F.exists(rest, lambda e: point_on_edge(px, py, e))).otherwise(False)
    for e in first:
        touched = touched | F.coalesce(point_on_edge(px, py, e), F.lit(False))
    return (crossed % 2 == 1) & ~touched


def _located(points: DataFrame, x: str, y: str, cell: float) -> DataFrame:
    return (points.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
            .withColumn("cx", F.floor(F.col(x) / float(cell))).withColumn("cy", F.floor(F.col(y) / float(cell))))


def in_polygons(points: DataFrame, zones: DataFrame, key: str, rings: str, x: str = "vehicle_x", y: str = "vehicle_y",
                cell: float = 50.0) -> DataFrame:
    """Point rows paired with the ``key`` of every polygon they lie strictly inside, holes left out.

    A point is inside when a ray from it crosses an odd number of edges and it lies on none, so the rings'
    directions and first vertices do not matter. Only points in cells that an edge may cross are tested.
    """
    # written first, so that a small index reaches the points without a shuffle
    index = materialize(points.sparkSession, polygon_cells(zones, key, rings, cell), "polygon-cells")
    inside = F.col("edges").isNull() | _inside(F.col(x), F.col(y))
    return _located(points, x, y, cell).join(index, ["cx", "cy"]).filter(inside).drop("cx", "cy", "edges")


def count_in_polygons(points: DataFrame, zones: DataFrame, key: str, rings: str, of: str, x: str = "vehicle_x", y: str = "vehicle_y",
                      cell: float = 50.0) -> DataFrame:
    """``key, of, n``: how many points of each ``of`` lie strictly inside each polygon, in one row or several.

    A cell that lies wholly inside many polygons gives each its points counted by ``of``, not one by one.
    """
    index = materialize(points.sparkSession, polygon_cells(zones, key, rings, cell), "polygon-cells")
    located = _located(points.select(of, x, y), x, y, cell)
    whole = located.groupBy("cx", "cy", of).agg(F.count(F.lit(1)).alias("n")).join(index.filter("edges IS NULL"), ["cx", "cy"])
    border = located.join(index.filter("edges IS NOT NULL"), ["cx", "cy"]).filter(_inside(F.col(x), F.col(y)))
    return whole.select(key, of, "n").unionByName(border.select(key, of, F.lit(1).cast("long").alias("n")))


def polygon_zone_vehicle_counts(emissions: DataFrame, zones: DataFrame, key: str, wkt: str) -> DataFrame:
    """Samples and distinct valid vehicles inside each zone, given as a ``POLYGON`` text per ``key``.

    A sample counts in every zone that holds it. Zones without samples, or whose text does not parse, have 0.
    """
    named = with_compact_key(zones, [key]).withColumn("rings", parse_polygon_wkt(F.col(wkt)))
    named = materialize(emissions.sparkSession, named, "polygon-zones")
    counts = count_in_polygons(emissions, named, KEY, "rings", "vehicle_id").groupBy(KEY).agg(
        F.sum("n").alias("samples"),
        F.count_distinct(F.when(F.col("vehicle_id") >= VALID_MIN_ID, F.col("vehicle_id"))).alias("vehicles"))
    return named.join(counts, KEY, "left").select(
        key, F.coalesce("samples", F.lit(0)).cast("long").alias("samples"),
        F.coalesce("vehicles", F.lit(0)).cast("long").alias("vehicles"))
