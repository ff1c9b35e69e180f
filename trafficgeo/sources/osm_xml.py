"""Map extracts in OSM XML (plain or compressed, e.g. ``.osm.bz2``) read with Spark's XML source.

Each element kind is read with its own row tag, so nodes, ways and relations come out as three
DataFrames with the same columns as the Parquet map tables. Compressed text is split by the
Hadoop codec when it supports splitting (bzip2 does).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_TAG = "array<struct<_k:string,_v:string>>"
NODE_XML = f"_id long, _lat double, _lon double, _version int, _timestamp string, tag {_TAG}"
WAY_XML = f"_id long, _version int, _timestamp string, nd array<struct<_ref:long>>, tag {_TAG}"
RELATION_XML = (f"_id long, _version int, _timestamp string, "
                f"member array<struct<_type:string,_ref:long,_role:string>>, tag {_TAG}")


def _read(spark: SparkSession, path: str, row_tag: str, schema: str) -> DataFrame:
    return spark.read.format("xml").option("rowTag", row_tag).schema(schema).load(path)


def _tags():
    return F.transform(F.coalesce(F.col("tag"), F.array()),
                       lambda t: F.struct(t["_k"].alias("key"), t["_v"].alias("value")))


def _ts():
    return F.to_timestamp(F.col("_timestamp"))


def read_osm_xml(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(nodes, ways, relations)`` of an OSM XML extract."""
    nodes = _read(spark, path, "node", NODE_XML).select(
        F.col("_id").alias("node_id"), F.col("_lon").alias("lon"), F.col("_lat").alias("lat"),
        F.col("_version").alias("version"), _ts().alias("ts"), _tags().alias("tags"))
    ways = _read(spark, path, "way", WAY_XML).select(
        F.col("_id").alias("way_id"),
        F.transform(F.coalesce(F.col("nd"), F.array()), lambda n: n["_ref"]).alias("node_ids"),
        F.col("_version").alias("version"), _ts().alias("ts"), _tags().alias("tags"))
    relations = _read(spark, path, "relation", RELATION_XML).select(
        F.col("_id").alias("relation_id"),
        F.transform(F.coalesce(F.col("member"), F.array()), lambda m: F.struct(
            m["_type"].alias("type"), m["_ref"].alias("ref"), m["_role"].alias("role"))).alias("members"),
        F.col("_version").alias("version"), _ts().alias("ts"), _tags().alias("tags"))
    return nodes, ways, relations
