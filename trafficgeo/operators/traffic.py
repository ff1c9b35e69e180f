"""Lane and vehicle aggregations over emission samples and lane interval reports.

All aggregates are algebraic (sum, min, max, count, distinct count), so Spark combines them
map-side before the shuffle; a lane that carries a large share of all rows costs one partial
row per input partition, not a hot reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trafficgeo.config import LANE_LENGTH_PERIOD, TRAFFIC_VOLUME_HORIZON, VALID_MIN_ID, materialize
from trafficgeo.schemas import POLLUTANTS

TOTALS = [f"total_{p}" for p in POLLUTANTS]


def valid_vehicles(emissions: DataFrame, min_id: int = VALID_MIN_ID) -> DataFrame:
    """Rows whose vehicle id is non-null and at least ``min_id``."""
    return emissions.filter(F.col("vehicle_id") >= F.lit(min_id))


def _pollutant_sums():
    return [F.sum(f"vehicle_{p}").cast("double").alias(f"total_{p}") for p in POLLUTANTS]


def _known_position():
    return F.col("vehicle_pos").isNotNull() & F.col("vehicle_x").isNotNull() & F.col("vehicle_y").isNotNull()


def _offset_extremes():
    """Lowest and highest ``vehicle_pos`` over rows whose offset and position are all known."""
    pos = F.when(_known_position(), F.col("vehicle_pos"))
    return [F.min(pos).alias("pmin"), F.max(pos).alias("pmax")]


def chord_ends(emissions: DataFrame, extremes: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """``lane_id, start, end`` for the lanes of ``extremes`` (``lane_id, pmin, pmax``), plus the
    ``carry`` columns of ``extremes`` (one value per lane).

    Only samples at a lane's lowest or highest offset survive the join, so the final struct
    min/max (which Spark can only do with a sort-based aggregate) runs over a handful of rows.
    """
    carry = carry or []
    pts = emissions.filter(F.col("lane_id").isNotNull() & _known_position()).select(
        "lane_id", "vehicle_pos", "vehicle_x", "vehicle_y")
    at_ends = (pts.join(extremes.select("lane_id", "pmin", "pmax", *carry), "lane_id")
               .filter((F.col("vehicle_pos") == F.col("pmin")) | (F.col("vehicle_pos") == F.col("pmax"))))
    key = F.struct(F.col("vehicle_pos").alias("pos"), F.col("vehicle_x").alias("x"), F.col("vehicle_y").alias("y"))
    return at_ends.groupBy("lane_id").agg(
        *[F.first(c).alias(c) for c in carry],
        F.min(F.when(F.col("vehicle_pos") == F.col("pmin"), key)).alias("start"),
        F.max(F.when(F.col("vehicle_pos") == F.col("pmax"), key)).alias("end"))


def chords_of(emissions: DataFrame) -> DataFrame:
    """``lane_id, start, end``: each lane's samples with the smallest and largest
    ``(vehicle_pos, vehicle_x, vehicle_y)``, as ``struct<pos, x, y>``.

    A hash aggregate finds each lane's lowest and highest offset; the samples are then joined to
    those extremes (a table that grows with the lanes, not with the traffic).
    """
    ext = (emissions.filter(F.col("lane_id").isNotNull()).groupBy("lane_id").agg(*_offset_extremes())
           .filter(F.col("pmin").isNotNull()))
    # written first, so that a small table of lanes reaches the samples without a shuffle
    return chord_ends(emissions, materialize(emissions.sparkSession, ext, "lane-extremes"))


def lane_pollutant_totals(emissions: DataFrame) -> DataFrame:
    """Per lane: totals of CO, CO2, HC, NOx and PMx (nulls skipped)."""
    return emissions.filter(F.col("lane_id").isNotNull()).groupBy("lane_id").agg(*_pollutant_sums())


def all_positive():
    cond = F.lit(True)
    for t in TOTALS:
        cond = cond & F.coalesce(F.col(t) > 0.0, F.lit(False))
    return cond


def total_emission():
    out = F.col(TOTALS[0])
    for t in TOTALS[1:]:
        out = out + F.col(t)
    return out


def lane_total_emission(totals: DataFrame) -> DataFrame:
    """Lanes whose five totals are all above 0, with their unweighted sum ``total_emission``."""
    return totals.filter(all_positive()).select("lane_id", total_emission().alias("total_emission"))


def lane_summary(emissions: DataFrame) -> DataFrame:
    """Per lane, in one hash aggregate: the five totals, ``total_emission`` and the lowest and
    highest known offset (``pmin``, ``pmax``) from which the chord is found."""
    return (emissions.filter(F.col("lane_id").isNotNull()).groupBy("lane_id")
            .agg(*_pollutant_sums(), *_offset_extremes())
            .withColumn("total_emission", total_emission()))


def ranked_emission_lanes(summary: DataFrame, k: int) -> DataFrame:
    """The ``k`` lanes with the largest total emission among those with all five totals positive.

    Ties go to the smaller lane id. ``orderBy + limit`` plans a per-partition top-k, so only
    ``k`` rows per partition reach the final merge.
    """
    top = (summary.filter(all_positive())
           .orderBy(F.desc("total_emission"), F.asc("lane_id"))
           .limit(k))
    w = Window.orderBy(F.desc("total_emission"), F.asc("lane_id"))
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def lane_chords(emissions: DataFrame) -> DataFrame:
    """Per lane: the straight line from its lowest-offset sample to its highest."""
    return with_chord_columns(chords_of(emissions))


def with_chord_columns(df: DataFrame) -> DataFrame:
    return (df.withColumns({
        "start_x": F.col("start.x"), "start_y": F.col("start.y"),
        "end_x": F.col("end.x"), "end_y": F.col("end.y")})
        .withColumn("chord_length", F.sqrt((F.col("end_x") - F.col("start_x")) ** 2
                                           + (F.col("end_y") - F.col("start_y")) ** 2)))


def lane_extents(emissions: DataFrame, lanes: DataFrame) -> DataFrame:
    """Lowest and highest sampled offset per lane of either table (null without samples)."""
    from_samples = (emissions.filter(F.col("lane_id").isNotNull()).groupBy("lane_id")
                    .agg(F.min("vehicle_pos").alias("start_pos_lane"), F.max("vehicle_pos").alias("end_pos_lane")))
    from_reports = (lanes.select("lane_id").filter(F.col("lane_id").isNotNull()).distinct()
                    .select("lane_id", F.lit(None).cast("float").alias("start_pos_lane"),
                            F.lit(None).cast("float").alias("end_pos_lane")))
    return (from_samples.unionByName(from_reports).groupBy("lane_id")
            .agg(F.min("start_pos_lane").alias("start_pos_lane"), F.max("end_pos_lane").alias("end_pos_lane")))


def lane_vehicle_counts(emissions: DataFrame, lanes: DataFrame) -> DataFrame:
    """Distinct vehicles per lane over both tables; lanes that only have reports count 0."""
    counted = (emissions.filter(F.col("lane_id").isNotNull()).groupBy("lane_id")
               .agg(F.count_distinct("vehicle_id").alias("vehicle_count")))
    reported = (lanes.select("lane_id").filter(F.col("lane_id").isNotNull()).distinct()
                .select("lane_id", F.lit(0).cast("long").alias("vehicle_count")))
    return counted.unionByName(reported).groupBy("lane_id").agg(F.max("vehicle_count").alias("vehicle_count"))


def lane_end_samples(emissions: DataFrame) -> DataFrame:
    """The samples at exactly a lane's lowest (``start``) and highest offset (``end``), ties and repeats kept."""
    on_lane = emissions.filter(F.col("lane_id").isNotNull()).select("lane_id", "vehicle_pos", "vehicle_x", "vehicle_y")
    extremes = (on_lane.groupBy("lane_id").agg(F.min("vehicle_pos").alias("lowest"), F.max("vehicle_pos").alias("highest"))
                .filter(F.col("lowest").isNotNull()))
    # written first, so that a small table of lanes reaches the samples without a shuffle
    extremes = materialize(emissions.sparkSession, extremes, "lane-offsets")
    ends = F.array_compact(F.array(F.when(F.col("vehicle_pos") == F.col("lowest"), "start"),
                                   F.when(F.col("vehicle_pos") == F.col("highest"), "end")))
    return on_lane.join(extremes, "lane_id").select(
        "lane_id", F.explode(ends).alias("lane_end"), "vehicle_pos", "vehicle_x", "vehicle_y")


def compare_runs(before: DataFrame, after: DataFrame) -> DataFrame:
    """Samples, vehicles and emission of each lane in two runs, and the change of emission.

    A lane that one run lacks has zeros there. Swapping the runs turns the sign of ``emission_change``.
    """
    def summary(run: DataFrame, name: str) -> DataFrame:
        sums = [F.coalesce(s, F.lit(0.0)) for s in _pollutant_sums()]
        return run.filter(F.col("lane_id").isNotNull()).groupBy("lane_id").agg(
            F.count(F.lit(1)).alias(f"samples_{name}"),
            F.count_distinct(F.when(F.col("vehicle_id") >= VALID_MIN_ID, F.col("vehicle_id"))).alias(f"vehicles_{name}"),
            sum(sums[1:], sums[0]).alias(f"emission_{name}"))

    names = [f"{c}_{run}" for c in ("samples", "vehicles", "emission") for run in ("before", "after")]
    both = summary(before, "before").join(summary(after, "after"), "lane_id", "full").fillna(0, names)
    return both.select("lane_id", *names, (F.col("emission_after") - F.col("emission_before")).alias("emission_change"))


def lane_metrics(lanes: DataFrame, period: float = LANE_LENGTH_PERIOD,
                 horizon: int = TRAFFIC_VOLUME_HORIZON) -> DataFrame:
    """Adds ``lane_length``, ``total_distance_travelled`` and traffic volumes at begin and end.

    The lane length divides by the lane density; a zero density gives null, not an error.
    """
    length = F.try_divide(F.col("lane_sampledSeconds") / F.lit(float(period)), F.col("lane_laneDensity").cast("double"))
    length = F.when(F.col("lane_laneDensity") != 0, length)
    return lanes.withColumns({
        "lane_length": length.cast("float"),
        "total_distance_travelled": (F.col("lane_sampledSeconds") * F.col("lane_speedRelative")).cast("float"),
        "traffic_volume_begin": (F.lit(3600.0) * F.col("lane_entered") / F.lit(float(horizon))).cast("float"),
        "traffic_volume_end": (F.lit(3600.0) * F.col("lane_left") / F.lit(float(horizon))).cast("float"),
    })


def lane_traffic_summary(metrics: DataFrame, positive_only: bool = True) -> DataFrame:
    """Per lane: mean length, total distance travelled and mean traffic volumes."""
    out = (metrics.filter(F.col("lane_id").isNotNull()).groupBy("lane_id").agg(
        F.avg("lane_length").alias("avg_lane_length"),
        F.sum("total_distance_travelled").cast("double").alias("sum_total_distance_travelled"),
        F.avg("traffic_volume_begin").alias("mean_traffic_volume_begin"),
        F.avg("traffic_volume_end").alias("mean_traffic_volume_end")))
    if positive_only:
        out = out.filter(F.col("avg_lane_length") > 0.0)
    return out


def union_traffic(lanes: DataFrame, emissions: DataFrame) -> DataFrame:
    """Both tables stacked by column name, each padded with typed nulls."""
    return lanes.unionByName(emissions, allowMissingColumns=True)


def distinct_positions(emissions: DataFrame) -> DataFrame:
    return emissions.select("lane_id", "vehicle_pos", "vehicle_x", "vehicle_y").distinct()


def vehicle_statistics(emissions: DataFrame, min_id: int = VALID_MIN_ID) -> DataFrame:
    """Per valid vehicle: fuel used, mean speed, mean electricity and longest wait."""
    return valid_vehicles(emissions, min_id).groupBy("vehicle_id").agg(
        F.sum("vehicle_fuel").cast("double").alias("sum_vehicle_fuel"),
        F.avg("vehicle_speed").alias("avg_vehicle_speed"),
        F.avg("vehicle_electricity").alias("avg_vehicle_electricity"),
        F.max("vehicle_waiting").alias("max_vehicle_waiting"))


def vehicle_emission_totals(emissions: DataFrame, min_id: int = VALID_MIN_ID) -> DataFrame:
    sums = [F.sum(f"vehicle_{p}").cast("double").alias(f"total_{p}") for p in POLLUTANTS]
    return valid_vehicles(emissions, min_id).groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("samples"),
        F.min("timestep_time").alias("first_time"), F.max("timestep_time").alias("last_time"),
        *sums,
        F.sum("vehicle_fuel").cast("double").alias("total_fuel"),
        F.sum("vehicle_electricity").cast("double").alias("total_electricity"))


def top_by(df: DataFrame, k: int, order) -> DataFrame:
    """Top ``k`` rows by ``order`` with a 1-based ``rank``; ties follow the order's later keys."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def traffic_by(emissions: DataFrame, keys, extra=()) -> DataFrame:
    """Samples, distinct vehicles and pollutant totals per group."""
    return emissions.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("samples"),
        F.count_distinct("vehicle_id").alias("vehicles"),
        *extra)


def top_lane_per_pollutant(totals: DataFrame) -> DataFrame:
    """For each pollutant, the lane with its largest total (ties to the smaller lane id).

    Two aggregations instead of a window: the largest total per pollutant, then the smallest
    lane id among lanes that reach it, so no single task sorts all lanes.
    """
    stacked = totals.select("lane_id", F.explode(F.array(*[
        F.struct(F.lit(p).alias("pollutant"), F.col(f"total_{p}").alias("total")) for p in POLLUTANTS
    ])).alias("t")).select("lane_id", "t.pollutant", "t.total").filter(F.col("total").isNotNull())
    best = stacked.groupBy("pollutant").agg(F.max("total").alias("total"))
    return (stacked.join(F.broadcast(best), ["pollutant", "total"])
            .groupBy("pollutant", "total").agg(F.min("lane_id").alias("lane_id"))
            .select("pollutant", "lane_id", "total"))


def lane_state(emissions: DataFrame) -> DataFrame:
    """Per lane: the five totals and the chord's end samples ``start``/``end`` (``struct<pos, x, y>``).

    Mergeable: totals add and ends take the smaller and larger struct, so the state of a stream
    is the merge of the batches' states. Meant for one batch at a time, where the struct
    aggregate's sort is small.
    """
    known = _known_position()
    key = F.struct(F.col("vehicle_pos").alias("pos"), F.col("vehicle_x").alias("x"), F.col("vehicle_y").alias("y"))
    return (emissions.filter(F.col("lane_id").isNotNull()).groupBy("lane_id")
            .agg(*_pollutant_sums(), F.min(F.when(known, key)).alias("start"), F.max(F.when(known, key)).alias("end")))


def merge_lane_state(states: DataFrame) -> DataFrame:
    """Combine lane states of several batches into one row per lane."""
    return states.groupBy("lane_id").agg(*[F.sum(t).alias(t) for t in TOTALS],
                                         F.min("start").alias("start"), F.max("end").alias("end"))
