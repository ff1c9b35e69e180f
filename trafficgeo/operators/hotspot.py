"""The hotspot: the lane with the largest total emission, its chord and the zone around it.

The hotspot is one row, so it reaches the samples as a scalar subquery: Spark runs the lane
aggregation once, and every sample row then evaluates a few arithmetic expressions against the
chord's four coordinates inside whole-stage code generation. No join, no broadcast table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficgeo.config import HOTSPOT_RADIUS_M, QUARTER_SEGMENTS
from trafficgeo.functions.geometry import buffer_zone_area, directed_segment_distance
from trafficgeo.operators.traffic import (all_positive, chord_ends, lane_summary, ranked_emission_lanes,
                                          total_emission, with_chord_columns)


def hotspot_lanes(emissions: DataFrame, k: int = 1) -> DataFrame:
    """Top ``k`` lanes by total emission with their chords (``start_x`` ... ``end_y``).

    The top-k list has at most ``k`` rows, so it is broadcast to find those lanes' chords.
    """
    return with_chords(emissions, ranked_emission_lanes(lane_summary(emissions), k))


def with_chords(emissions: DataFrame, top: DataFrame) -> DataFrame:
    """The few lanes of ``top`` that have positions, with their chords."""
    carry = [c for c in top.columns if c not in ("lane_id", "pmin", "pmax")]
    ends = chord_ends(emissions, F.broadcast(top), carry)
    return with_chord_columns(ends)


def hotspot_chord(emissions: DataFrame) -> Column:
    """Scalar struct ``lane_id, total_emission, ax, ay, bx, by, dx, dy, len2`` of the hotspot.

    Null when no lane qualifies. Direction and squared length are computed once, on the single
    hotspot row, so the per-sample expression stays small.
    """
    return chord_of(hotspot_lanes(emissions, 1))


def chord_of(top: DataFrame) -> Column:
    """The scalar chord struct of a table of one lane with its chord; null if it has no row."""
    dx = F.col("end_x") - F.col("start_x")
    dy = F.col("end_y") - F.col("start_y")
    chord = top.select(F.struct(
        F.col("lane_id"), F.col("total_emission"),
        F.col("start_x").alias("ax"), F.col("start_y").alias("ay"),
        F.col("end_x").alias("bx"), F.col("end_y").alias("by"),
        dx.alias("dx"), dy.alias("dy"), (dx * dx + dy * dy).alias("len2")).alias("chord"))
    return chord.scalar()


def chord_distance(chord: Column, x: str = "vehicle_x", y: str = "vehicle_y") -> Column:
    """Planar distance from each row's point to the chord; null for a null coordinate."""
    return directed_segment_distance(F.col(x), F.col(y), chord["ax"], chord["ay"], chord["dx"], chord["dy"],
                                     chord["len2"])


def bind_chord(emissions: DataFrame, chord: Column, name: str = "chord") -> DataFrame:
    """Attach the scalar chord to every row as one struct column.

    A one-element ``explode`` evaluates the subquery once per row and hides it behind a
    generator, so filters on distances stay above it and the plan holds a single copy of the
    subquery instead of one per field reference.
    """
    return emissions.select("*", F.explode(F.array(chord)).alias(name))


def relate_to_chord(emissions: DataFrame, chord: Column, radius: float = HOTSPOT_RADIUS_M) -> DataFrame:
    """Every row with ``hotspot_lane``, ``distance``, ``contains`` (< radius) and ``intersects`` (<= radius).

    No rows when there is no hotspot.
    """
    bound = bind_chord(emissions, chord)
    c = F.col("chord")
    return (bound
            .withColumn("hotspot_lane", c["lane_id"])
            .filter(F.col("hotspot_lane").isNotNull())
            .withColumn("distance", chord_distance(c))
            .withColumn("contains", F.col("distance") < F.lit(float(radius)))
            .withColumn("intersects", F.col("distance") <= F.lit(float(radius)))
            .drop("chord"))


def in_zone(emissions: DataFrame, chord: Column, radius: float, min_id: int) -> DataFrame:
    """Rows of valid vehicles strictly inside the zone of the chord."""
    bound = bind_chord(emissions.filter(F.col("vehicle_id") >= F.lit(min_id)), chord)
    return (bound.withColumn("distance", chord_distance(F.col("chord")))
            .filter(F.col("distance") < F.lit(float(radius))).drop("chord"))


def zone_vehicle_count(emissions: DataFrame, radius: float = HOTSPOT_RADIUS_M, min_id: int = 1,
                       chord: Column | None = None) -> DataFrame:
    """One row: the hotspot lane and the distinct valid vehicles inside its zone; none without a hotspot."""
    valid = emissions.select("vehicle_id", "vehicle_x", "vehicle_y").filter(F.col("vehicle_id") >= F.lit(min_id))
    # One row without a vehicle carries the hotspot's lane through when no valid vehicle exists.
    placeholder = valid.sparkSession.range(1).select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in valid.schema.fields])
    bound = bind_chord(valid.unionByName(placeholder), hotspot_chord(emissions) if chord is None else chord)
    inside = chord_distance(F.col("chord")) < F.lit(float(radius))
    counted = bound.agg(F.max(F.col("chord")["lane_id"]).alias("lane_id"),
                        F.count_distinct(F.when(inside, F.col("vehicle_id"))).alias("vehicle_count"))
    return counted.filter(F.col("lane_id").isNotNull())


def zone_area(length: Column, radius: float = HOTSPOT_RADIUS_M) -> Column:
    return buffer_zone_area(length, radius, QUARTER_SEGMENTS)


def hotspot_from_state(lanes: DataFrame) -> DataFrame:
    """The hotspot row (``lane_id, total_emission, ax, ay, bx, by, dx, dy, len2``) from a lane state."""
    top = (lanes.filter(all_positive()).withColumn("total_emission", total_emission())
           .orderBy(F.desc("total_emission"), F.asc("lane_id")).limit(1))
    dx = F.col("end.x") - F.col("start.x")
    dy = F.col("end.y") - F.col("start.y")
    return top.select("lane_id", "total_emission", F.col("start.x").alias("ax"), F.col("start.y").alias("ay"),
                      F.col("end.x").alias("bx"), F.col("end.y").alias("by"), dx.alias("dx"), dy.alias("dy"),
                      (dx * dx + dy * dy).alias("len2"))
