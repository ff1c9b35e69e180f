"""Constants shared by the analyses, and session helpers."""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# The network's local plane: point (0, 0) lies at this lon/lat, and metres map to degrees
# with a mean Earth radius (equirectangular projection around the origin).
ORIGIN_LON = 21.1375
ORIGIN_LAT = 45.2625
EARTH_RADIUS_M = 6371008.8
# Sphere radius of the web Mercator projection (EPSG:3857).
MERCATOR_RADIUS_M = 6378137.0

# Constants of the lane metrics: sampled seconds are divided by 24 for the lane length and
# counts are scaled by 3600 / 24000 for traffic volumes.
LANE_LENGTH_PERIOD = 24.0
TRAFFIC_VOLUME_HORIZON = 24000

# Zone radii and thresholds used by the analyses.
HOTSPOT_RADIUS_M = 175.0
SECOND_ZONE_RADIUS_M = 150.0
BRIDGE_ZONE_RADIUS_M = 150.0
BRIDGE_NEAR_M = 50.0
BRIDGE_NEAR_DEG = 0.05
ROAD_NEAR_M = 150.0
VALID_MIN_ID = 1

# Hexagon grid: edge length at resolution 10, in metres.
HEX_EDGE_RES10_M = 76.1
DEFAULT_RESOLUTION = 10
# Resolution of the cells between which trips are counted (edges of about 1.4 km).
TRIP_RESOLUTION = 7

# Seconds of simulation time in one folder of a keyed table that streams merge into.
MERGE_RANGE_S = 900

# Name of the city whose boundary the map analyses use.
CITY_NAME = "Сребрноград"

# Facets per quarter circle of a buffered zone's rounded ends.
QUARTER_SEGMENTS = 8

COS_ORIGIN_LAT = math.cos(math.radians(ORIGIN_LAT))


_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


def shared_dir(spark: SparkSession) -> str:
    """The folder that the driver and all executors share for tables written between steps.

    It is the session's ``spark.checkpoint.dir``, else the context's checkpoint folder. Only a session without
    other machines falls back to a folder in its warehouse; on a cluster, one of the two must be set.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base:
        if not re.match(r"local(\[|$)", sc.master):
            raise ValueError("Set spark.checkpoint.dir to a folder that the driver and all executors share")
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_work"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder name for a table that a job writes, under the shared folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write a frame as Parquet under the shared folder and read it back.

    It is computed once, whatever reads it later, and survives lost executors.
    """
    path = work_dir(spark, name)
    df.write.parquet(path)
    if (written := _written.get()) is not None:
        written.append(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def written_tables() -> Iterator[list[str]]:
    """The folders that ``materialize`` writes inside the block, in their order."""
    token = _written.set([])
    try:
        yield _written.get()
    finally:
        _written.reset(token)


def remove_tables(spark: SparkSession, written: Iterable[str]) -> None:
    """Delete tables listed by ``written_tables``, once nothing reads them any more."""
    sc = spark.sparkContext
    for folder in written:
        path = sc._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(path, True)


def recommended_settings(cores: int, shuffle_partition_mb: int = 256, total_shuffle_gb: float | None = None) -> dict:
    """Session settings the analyses are designed for.

    Adaptive execution re-plans joins by measured size (broadcasting small cell and band
    indexes) and splits skewed partitions, such as a lane or a grid cell holding a large share of
    all samples. Shuffle partitions default to a few per core, or to the expected shuffle volume
    divided by ``shuffle_partition_mb`` when ``total_shuffle_gb`` is known.
    """
    partitions = max(2 * cores, 8)
    if total_shuffle_gb:
        partitions = max(partitions, int(total_shuffle_gb * 1024 / shuffle_partition_mb))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": f"{shuffle_partition_mb}m",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.session.timeZone": "UTC",
    }
