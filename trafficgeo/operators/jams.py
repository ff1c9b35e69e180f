"""Traffic jams: dense groups of standing vehicles in space and time.

Points are dealt out to cells so small that all points of a cell are close to each other. A cell with enough vehicles
is dense as a whole, and a cell's dense points belong to one jam, so that crowded places are handled cell by cell, not
point by point. Only points in thinly filled cells are compared with the points around them, and only cells whose
outermost points don't settle the matter are compared in detail.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficgeo.config import VALID_MIN_ID, materialize
from trafficgeo.operators.components import connected_components

CELL = ["cx", "cy", "ct"]
# Cells that points close to each other may lie in. Those two steps away in both directions are too far.
_AROUND = [(dx, dy, dt) for dx, dy, dt in product(range(-2, 3), range(-2, 3), range(-1, 2)) if abs(dx * dy) < 4]


def _shifted(steps: list[tuple[int, int, int]]) -> Column:
    return F.explode(F.array(*[F.struct((F.col("cx") + dx).alias("nx"), (F.col("cy") + dy).alias("ny"), (F.col("ct") + dt).alias("nt"))
                               for dx, dy, dt in steps]))


def _cell_pairs(cells: DataFrame, steps: list[tuple[int, int, int]]) -> DataFrame:
    # Spark takes the pairs for as small as the cells' file is, and would broadcast them through the driver
    return cells.select("*", _shifted(steps).alias("n")).select(*cells.columns, "n.*").hint("merge")


def _within(ax: Column, ay: Column, bx: Column, by: Column, radius: float) -> Column:
    return (ax - bx) * (ax - bx) + (ay - by) * (ay - by) <= radius * radius


def dense_points(spark: SparkSession, points: DataFrame, radius: float, seconds: float, min_vehicles: int) -> DataFrame:
    """The points with ``min_vehicles`` different vehicles among the points close to them, themselves included."""
    by_cell = points.groupBy(*CELL, "vehicle_id").agg(F.lit(1).alias("one")).groupBy(*CELL).agg(F.count("one").alias("vehicles"))
    by_cell = materialize(spark, by_cell, "standing-cells")
    crowded = points.join(by_cell.filter(F.col("vehicles") >= min_vehicles).select(*CELL).hint("merge"), CELL, "left_semi")

    thin = by_cell.filter(F.col("vehicles") < min_vehicles).select(*CELL)
    # a vehicle that stays in place is one row a cell: its first and last time decide whether it is close in time
    stands = points.groupBy(F.col("cx").alias("nx"), F.col("cy").alias("ny"), F.col("ct").alias("nt"), F.col("vehicle_id").alias("other"),
                            F.col("vehicle_x").alias("x"), F.col("vehicle_y").alias("y")).agg(F.min("timestep_time").alias("first"), F.max("timestep_time").alias("last"))
    around = _cell_pairs(thin, _AROUND).join(stands, ["nx", "ny", "nt"])
    met = points.join(around, CELL).filter(
        _within(F.col("vehicle_x"), F.col("vehicle_y"), F.col("x"), F.col("y"), radius)
        & ((F.col("nt") <= F.col("ct")) | (F.col("first") - F.col("timestep_time").cast("double") <= seconds))
        & ((F.col("nt") >= F.col("ct")) | (F.col("timestep_time").cast("double") - F.col("last") <= seconds)))
    lone = met.groupBy(*points.columns).agg(F.count_distinct("other").alias("vehicles")).filter(F.col("vehicles") >= min_vehicles)
    return crowded.unionByName(lone.select(*points.columns))


def _linked_cells(spark: SparkSession, dense: DataFrame, radius: float, seconds: float) -> DataFrame:
    """``a, b``: numbers of cells that hold points close to each other."""
    spots = materialize(spark, dense.groupBy(*CELL, "vehicle_x", "vehicle_y").agg(
        F.min("timestep_time").cast("double").alias("first"), F.max("timestep_time").cast("double").alias("last")), "jam-spots")
    spot = F.struct("vehicle_x", "vehicle_y", "first", "last")
    x, y = F.col("vehicle_x"), F.col("vehicle_y")
    outermost = F.array(*[pick(spot, by) for by in (x, y, x + y, x - y) for pick in (F.min_by, F.max_by)])
    cells = materialize(spark, spots.groupBy(*CELL).agg(
        outermost.alias("outer"), F.min("vehicle_x").alias("x0"), F.max("vehicle_x").alias("x1"), F.min("vehicle_y").alias("y0"), F.max("vehicle_y").alias("y1"),
        F.min("first").alias("first"), F.max("last").alias("last")), "jam-cells")

    onward = [s for s in _AROUND if s[2] == 1 or (s[2] == 0 and s > (0, 0, 0))]
    others = cells.toDF("nx", "ny", "nt", *[f"n_{c}" for c in cells.columns[3:]])
    gap_x = F.greatest(F.lit(0.0), F.col("n_x0") - F.col("x1"), F.col("x0") - F.col("n_x1"))
    gap_y = F.greatest(F.lit(0.0), F.col("n_y0") - F.col("y1"), F.col("y0") - F.col("n_y1"))

    def close(p: Column, q: Column) -> Column:
        # the second cell is never earlier, so that only its first time and the other's last matter
        return _within(p["vehicle_x"], p["vehicle_y"], q["vehicle_x"], q["vehicle_y"], radius) & (q["first"] - p["last"] <= seconds)

    pairs = _cell_pairs(cells, onward).join(others, ["nx", "ny", "nt"]).filter(
        (gap_x * gap_x + gap_y * gap_y <= radius * radius) & (F.col("n_first") - F.col("last") <= seconds))
    settled = F.exists("outer", lambda p: F.exists("n_outer", lambda q: close(p, q)))
    pairs = materialize(spark, pairs.select(*CELL, "nx", "ny", "nt", settled.alias("settled")), "jam-cell-pairs")
    left = pairs.filter("NOT settled").join(spots.select(*CELL, spot.alias("p")), CELL)
    right = spots.select(F.col("cx").alias("nx"), F.col("cy").alias("ny"), F.col("ct").alias("nt"), spot.alias("q"))
    found = left.join(right, ["nx", "ny", "nt"]).filter(close(F.col("p"), F.col("q"))).select(*CELL, "nx", "ny", "nt").distinct()
    return pairs.filter("settled").drop("settled").unionByName(found).select(F.xxhash64(*CELL).alias("a"), F.xxhash64("nx", "ny", "nt").alias("b"))


def traffic_jams(emissions: DataFrame, radius: float = 50.0, seconds: float = 60.0, min_vehicles: int = 3, standing_speed: float = 0.1) -> DataFrame:
    """One row per jam: ``start_time, end_time, points, vehicles, center_x, center_y`` of its dense points.

    Points are close if at most ``radius`` metres and ``seconds`` apart, dense with ``min_vehicles`` vehicles close to
    them, and in one jam if a chain of close dense points links them. Repeated rows count once.
    """
    spark = emissions.sparkSession
    side = radius / 2 ** 0.5
    standing = emissions.filter((F.col("vehicle_id") >= VALID_MIN_ID) & (F.col("vehicle_speed") < F.lit(standing_speed)))
    points = standing.select("vehicle_id", "timestep_time", "vehicle_x", "vehicle_y").dropna().distinct()
    points = materialize(spark, points.withColumns({
        "cx": F.floor(F.col("vehicle_x") / side), "cy": F.floor(F.col("vehicle_y") / side), "ct": F.floor(F.col("timestep_time") / seconds)}), "standing-points")
    dense = materialize(spark, dense_points(spark, points, radius, seconds, min_vehicles), "dense-points")
    jams = materialize(spark, connected_components(spark, _linked_cells(spark, dense, radius, seconds)), "jams")
    own = F.xxhash64(*CELL)
    return dense.withColumn("node", own).join(jams, "node", "left").groupBy(F.coalesce("component", "node").alias("jam")).agg(
        F.min("timestep_time").alias("start_time"), F.max("timestep_time").alias("end_time"), F.count(F.lit(1)).alias("points"),
        F.count_distinct("vehicle_id").alias("vehicles"), F.avg("vehicle_x").alias("center_x"), F.avg("vehicle_y").alias("center_y")).drop("jam")
