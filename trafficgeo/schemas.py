"""Declared schemas of the simulator outputs and the bridges file.

Columns bind by position when reading text, so the order here is part of the format.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Emission output: one row per vehicle per simulation step.
EMISSION_SCHEMA = (
    StructType()
    .add("timestep_time", "float").add("vehicle_CO", "float").add("vehicle_CO2", "float")
    .add("vehicle_HC", "float").add("vehicle_NOx", "float").add("vehicle_PMx", "float")
    .add("vehicle_angle", "float").add("vehicle_eclass", "string")
    .add("vehicle_electricity", "float").add("vehicle_fuel", "float")
    .add("vehicle_id", "integer").add("lane_id", "string").add("vehicle_noise", "float")
    .add("vehicle_pos", "float").add("vehicle_route", "string").add("vehicle_speed", "float")
    .add("vehicle_type", "string").add("vehicle_waiting", "float")
    .add("vehicle_x", "double").add("vehicle_y", "double")
)

# Lane output: one row per lane per reporting interval.
LANE_SCHEMA = (
    StructType()
    .add("interval_begin", "float").add("interval_end", "float").add("interval_id", "string")
    .add("edge_id", "string").add("lane_arrived", "integer").add("lane_density", "float")
    .add("lane_departed", "integer").add("lane_entered", "integer").add("lane_id", "string")
    .add("lane_laneChangedFrom", "integer").add("lane_laneChangedTo", "integer")
    .add("lane_laneDensity", "float").add("lane_left", "integer").add("lane_occupancy", "float")
    .add("lane_overlapTraveltime", "float").add("lane_sampledSeconds", "float")
    .add("lane_speed", "float").add("lane_speedRelative", "float").add("lane_timeloss", "float")
    .add("lane_traveltime", "float").add("lane_waitingTime", "float")
)

# The bridges file: GeoJSON features whose members are kept as raw JSON text.
FEATURE_SCHEMA = StructType().add("type", "string").add("geometry", "string").add("properties", "string")

POLLUTANTS = ["CO", "CO2", "HC", "NOx", "PMx"]

LANE_KEY = ["lane_id", "interval_id", "interval_begin"]


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order, cast to the declared types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
