"""GeoJSON features: the bridges file.

The file is a JSON array of features (or JSON Lines); each element becomes a row whose
``geometry`` and ``properties`` members are kept as raw JSON text by the fixed schema, then
decoded with ``from_json``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficgeo.functions.projection import project_path
from trafficgeo.schemas import FEATURE_SCHEMA

GEOMETRY_JSON = "struct<type:string, coordinates:array<array<double>>>"


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """Read a GeoJSON feature array or JSON Lines file as ``type, geometry, properties`` text.

    A feature array written on one line is read by a single task; for large files write JSON
    Lines (one feature per line, as :func:`trafficgeo.sources.geojson.write_line_features` does)
    so that the file splits across tasks.
    """
    return spark.read.schema(FEATURE_SCHEMA).json(path)


def feature_id(geometry: Column, properties: Column) -> Column:
    """Stable id from the geometry and properties text: equal features share it."""
    framed = F.concat_ws("|", F.length(geometry).cast("string"), geometry,
                         F.coalesce(F.length(properties).cast("string"), F.lit("-1")),
                         F.coalesce(properties, F.lit("")))
    return F.sha2(framed, 256)


def decode_features(raw: DataFrame) -> DataFrame:
    """Typed features: geometry type, ``(lon, lat)`` vertices and a tag map; rows without geometry dropped."""
    g = F.from_json(F.col("geometry"), GEOMETRY_JSON)
    tags = F.from_json(F.col("properties"), "map<string,string>")
    verts = F.transform(g["coordinates"], lambda c: F.struct(c[0].alias("lon"), c[1].alias("lat")))
    return (raw.filter(F.col("geometry").isNotNull())
            .select(
                feature_id(F.col("geometry"), F.col("properties")).alias("feature_id"),
                g["type"].alias("geometry_type"),
                F.size(verts).cast("int").alias("n_vertices"),
                verts.alias("vertices"),
                tags.alias("tags"))
            .withColumn("bridge", F.col("tags")["bridge"])
            .withColumn("highway", F.col("tags")["highway"]))


def bridges(raw: DataFrame) -> DataFrame:
    """One row per distinct non-null geometry text: ``bridge_geometry``, lon/lat ``vertices`` and
    the same line in network metres as ``path``.

    Bridges are few (they grow with the road network, not with the traffic), so later joins can
    broadcast them.
    """
    g = F.from_json(F.col("bridge_geometry"), GEOMETRY_JSON)
    verts = F.transform(g["coordinates"], lambda c: F.struct(c[0].alias("lon"), c[1].alias("lat")))
    return (raw.select(F.col("geometry").alias("bridge_geometry"))
            .filter(F.col("bridge_geometry").isNotNull())
            .distinct()
            .withColumn("vertices", verts)
            .withColumn("n_vertices", F.size("vertices").cast("int"))
            .withColumn("path", project_path(F.col("vertices"))))
