"""Data-quality jobs: rule checks, de-duplication and keyed merges of lane reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficgeo.config import work_dir
from trafficgeo.operators import quality, upsert
from trafficgeo.schemas import LANE_KEY, LANE_SCHEMA
from trafficgeo.sources import tables

_EMISSIONS = ["vehicle_CO", "vehicle_CO2", "vehicle_HC", "vehicle_NOx", "vehicle_PMx", "vehicle_fuel"]
_NON_NEGATIVE = _EMISSIONS + ["vehicle_electricity", "vehicle_speed", "vehicle_pos", "vehicle_waiting"]
_COUNTS = [f.name for f in LANE_SCHEMA.fields if f.dataType.simpleString() == "int"]


def _any(cols, test):
    out = F.lit(False)
    for c in cols:
        out = out | F.coalesce(test(F.col(c)), F.lit(False))
    return out


def emission_rules(run_seconds: float = 3600.0) -> dict:
    """Basic rules for emission samples, by name."""
    return {
        "bad_vehicle_id": F.col("vehicle_id").isNull() | (F.col("vehicle_id") < 1),
        "no_lane": F.col("lane_id").isNull(),
        "no_position": F.col("vehicle_x").isNull() | F.col("vehicle_y").isNull(),
        "no_emission": _any(_EMISSIONS, lambda c: c.isNull()),
        "negative_value": _any(_NON_NEGATIVE, lambda c: c < 0),
        "bad_time": (F.col("timestep_time") < 0) | (F.col("timestep_time") >= run_seconds),
    }


VALIDATE_EMISSION_SAMPLES_SQL = """
SELECT * FROM (VALUES
  ('bad_vehicle_id', (SELECT count(*) FROM emission_samples WHERE vehicle_id IS NULL OR vehicle_id < 1)),
  ('no_lane', (SELECT count(*) FROM emission_samples WHERE lane_id IS NULL)),
  ('no_position', (SELECT count(*) FROM emission_samples WHERE vehicle_x IS NULL OR vehicle_y IS NULL)),
  ('no_emission', (SELECT count(*) FROM emission_samples WHERE vehicle_CO IS NULL OR vehicle_CO2 IS NULL
      OR vehicle_HC IS NULL OR vehicle_NOx IS NULL OR vehicle_PMx IS NULL OR vehicle_fuel IS NULL)),
  ('negative_value', (SELECT count(*) FROM emission_samples WHERE vehicle_CO < 0 OR vehicle_CO2 < 0
      OR vehicle_HC < 0 OR vehicle_NOx < 0 OR vehicle_PMx < 0 OR vehicle_fuel < 0 OR vehicle_electricity < 0
      OR vehicle_speed < 0 OR vehicle_pos < 0 OR vehicle_waiting < 0)),
  ('bad_time', (SELECT count(*) FROM emission_samples WHERE timestep_time < 0 OR timestep_time >= 3600))
) t(rule, rows)
"""

VALIDATE_LANE_INTERVALS_SQL = """
WITH d AS (SELECT *, count(*) AS copies FROM lane_intervals GROUP BY ALL),
k AS (SELECT lane_id, interval_id, interval_begin, count(*) AS variants
      FROM (SELECT DISTINCT * FROM lane_intervals) GROUP BY ALL)
SELECT * FROM (VALUES
  ('bad_interval', (SELECT count(*) FROM lane_intervals WHERE NOT (interval_end > interval_begin))),
  ('zero_density', (SELECT count(*) FROM lane_intervals WHERE lane_laneDensity = 0 OR lane_laneDensity IS NULL)),
  ('negative_count', (SELECT count(*) FROM lane_intervals WHERE lane_arrived < 0 OR lane_departed < 0
      OR lane_entered < 0 OR lane_laneChangedFrom < 0 OR lane_laneChangedTo < 0 OR lane_left < 0)),
  ('repeated', (SELECT coalesce(sum(copies), 0) FROM d WHERE copies > 1)),
  ('conflict', (SELECT count(*) FROM lane_intervals JOIN k USING (lane_id, interval_id, interval_begin) WHERE variants > 1))
) t(rule, rows)
"""

DEDUPE_EMISSION_SAMPLES_SQL = "SELECT DISTINCT * FROM emission_samples"


def validate_emission_samples(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Check every emission row against the rules; write clean and quarantined rows; count per rule."""
    base = out or work_dir(spark, "emission-quality")
    return quality.split_by_rules(tables.emissions(spark, folder), emission_rules(), base)


def validate_lane_intervals(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Check lane reports for broken intervals, zero density, negative counts, repeats and conflicts.

    Repeats and conflicts come from one row per distinct report with its number of copies and of
    differing reports under its key; every report row picks them up through a null-safe join.
    """
    base = out or work_dir(spark, "lane-quality")
    lanes = tables.lanes(spark, folder)
    cols = lanes.columns
    info = quality.copies_and_variants(lanes, LANE_KEY)
    info = info.select(*[F.col(c).alias(f"_d_{c}") for c in cols], "copies", "variants")
    match = None
    for c in cols:
        cond = F.col(c).eqNullSafe(F.col(f"_d_{c}"))
        match = cond if match is None else match & cond
    joined = lanes.join(info, match).select(*cols, "copies", "variants")
    rules = {
        "bad_interval": ~(F.col("interval_end") > F.col("interval_begin")),
        "zero_density": F.col("lane_laneDensity").isNull() | (F.col("lane_laneDensity") == 0),
        "negative_count": _any(_COUNTS, lambda c: c < 0),
        "repeated": F.col("copies") > 1,
        "conflict": F.col("variants") > 1,
    }
    return quality.split_by_rules(joined, rules, base)


def dedupe_emission_samples(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Remove exact repeated emission rows and write the clean table."""
    target = out or work_dir(spark, "emissions-deduped")
    quality.dedupe(tables.emissions(spark, folder)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def upsert_lane_intervals(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Merge all lane reports into a keyed table (one report per lane, measurement and start)."""
    root = table or work_dir(spark, "lane-table")
    return upsert.merge_into(spark, root, tables.lanes(spark, folder), LANE_KEY)
