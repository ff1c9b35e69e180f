"""Semicolon-delimited simulator output (emissions and lane intervals).

Columns bind by position: the header line is skipped and its names are ignored. A field that
does not parse as its declared type becomes null and the row is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from trafficgeo.schemas import EMISSION_SCHEMA, LANE_SCHEMA


def read_delimited(spark: SparkSession, path: str, schema: StructType, sep: str = ";") -> DataFrame:
    """Read a file or folder of delimited text on any Hadoop file system by a fixed schema."""
    return (spark.read.schema(schema)
            .option("sep", sep)
            .option("header", True)
            .option("enforceSchema", True)
            .option("mode", "PERMISSIVE")
            .csv(path))


def read_emissions_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_delimited(spark, path, EMISSION_SCHEMA)


def read_lanes_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_delimited(spark, path, LANE_SCHEMA)


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write a typed table as Parquet, replacing the folder, and return a reader over it."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
