"""Rows joined with the intervals that cover their moment, without comparing every pair.

Time is cut into slots, and an interval is listed in the slots it reaches. So that intervals of any length, from
seconds to the whole run, reach at most two slots, each has slots of its own length class, a power of two that is not
shorter than the interval. A row looks up one slot in every class that occurs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficgeo.config import materialize

# Classes of intervals of up to one second, and of those longer than any finite time.
_SHORTEST, _LONGEST = 0, 128


def _slot(time: Column, level: Column) -> Column:
    return F.floor(time.cast("double") / F.pow(F.lit(2.0), level))


def covering_intervals(rows: DataFrame, intervals: DataFrame, keys: list[str], time: str, begin: str, end: str) -> DataFrame:
    """Every pair of a row and an interval with equal ``keys`` and ``begin <= time < end``.

    Intervals may overlap, leave gaps and repeat; one whose end is not above its begin covers nothing. Apart from
    ``keys``, the two sides must not share column names. A key's rows are spread over its time slots, and the rows
    are only shuffled if the intervals are too many to broadcast.
    """
    length = F.col(end).cast("double") - F.col(begin).cast("double")
    # a little more than the logarithm, so that rounding never picks a class shorter than the interval
    level = F.ceil(F.log2(length) + 1e-9)
    level = F.when(level <= _SHORTEST, _SHORTEST).when(level < _LONGEST, level).otherwise(_LONGEST).cast("int")
    listed = intervals.filter(F.col(end) > F.col(begin)).withColumn("_level", level)
    first = _slot(F.col(begin), F.col("_level"))
    listed = listed.withColumn("_slot", F.explode(F.array(first, first + 1)))
    listed = materialize(rows.sparkSession, listed.filter((F.col("_slot") == first) | (F.col("_slot") * F.pow(F.lit(2.0), F.col("_level")) < F.col(end))), "interval-slots")
    levels = sorted(r[0] for r in listed.select("_level").distinct().collect())  # at most one for each class
    placed = rows.withColumn("_level", F.explode(F.array(*[F.lit(k) for k in levels]).cast("array<int>")))
    placed = placed.withColumn("_slot", _slot(F.col(time), F.col("_level")))
    return placed.join(listed, [*keys, "_level", "_slot"]).filter(
        (F.col(begin) <= F.col(time)) & (F.col(time) < F.col(end))).drop("_level", "_slot")
