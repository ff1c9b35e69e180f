"""Loading the analysis tables from a folder of Parquet files, with the declared types."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from trafficgeo.schemas import EMISSION_SCHEMA, FEATURE_SCHEMA, LANE_SCHEMA, conform


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def emissions(spark: SparkSession, folder: str) -> DataFrame:
    """Emission samples with the declared 20 columns and types."""
    return conform(read_table(spark, folder, "emission_samples"), EMISSION_SCHEMA)


def lanes(spark: SparkSession, folder: str) -> DataFrame:
    """Lane interval reports with the declared 21 columns and types."""
    return conform(read_table(spark, folder, "lane_intervals"), LANE_SCHEMA)


def bridge_features(spark: SparkSession, folder: str) -> DataFrame:
    """Raw bridge features: ``type``, ``geometry`` and ``properties`` as JSON text."""
    return conform(read_table(spark, folder, "bridge_features"), FEATURE_SCHEMA)


def osm_nodes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "osm_nodes")


def osm_ways(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "osm_ways")


def osm_relations(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "osm_relations")


TABLE_NAMES = ["emission_samples", "lane_intervals", "bridge_features", "osm_nodes", "osm_ways", "osm_relations"]


def register_views(spark: SparkSession, folder: str | None = None, **frames: DataFrame) -> list[str]:
    """Make tables available to SQL as temporary views.

    With ``folder``, every analysis table found there is registered under its own name (with
    the declared types for the simulator tables); keyword arguments register further frames.
    Returns the registered names.
    """
    loaders = {"emission_samples": emissions, "lane_intervals": lanes, "bridge_features": bridge_features,
               "osm_nodes": osm_nodes, "osm_ways": osm_ways, "osm_relations": osm_relations}
    names = []
    if folder is not None:
        fs = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration())
        for name in TABLE_NAMES:
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(folder, name))):
                loaders[name](spark, folder).createOrReplaceTempView(name)
                names.append(name)
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
        names.append(name)
    return names
