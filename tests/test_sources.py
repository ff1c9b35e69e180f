import os

from pyspark.sql import functions as F

from tests.helpers import bag
from trafficgeo.operators.osm import assemble_ways
from trafficgeo.sources import tables, text
from trafficgeo.sources.osm_xml import read_osm_xml


def test_delimited_text_binds_by_position(spark, data_dir, scratch):
    em = tables.emissions(spark, os.path.join(data_dir, "odd"))
    path = os.path.join(scratch, "em")
    renamed = em.toDF(*[f"c{i}" for i in range(len(em.columns))])
    renamed.write.option("sep", ";").option("header", True).csv(path)
    back = text.read_emissions_csv(spark, path)
    assert back.columns == em.columns
    assert bag(back.collect()) == bag(em.collect())


def test_unparsable_field_becomes_null(spark, scratch):
    path = os.path.join(scratch, "lanes.csv")
    # made-up lane report lines; the second has a broken count
    with open(path, "w") as f:
        f.write("a;b;c;d;e;f;g;h;i;j;k;l;m;n;o;p;q;r;s;t;u\n")
        f.write("0;300;m;e;1;2.5;1;4;e_0;0;0;2.5;3;10;5;100;9;0.5;1;2;0\n")
        f.write("0;300;m;e;x1;2.5;1;4;e_1;0;0;2.5;3;10;5;100;9;0.5;1;2;0\n")
    rows = text.read_lanes_csv(spark, path).orderBy("lane_id").collect()
    assert len(rows) == 2 and rows[0].lane_arrived == 1 and rows[1].lane_arrived is None
    assert rows[1].lane_entered == 4


def _write_osm(spark, folder, path):
    nodes = tables.osm_nodes(spark, folder)
    ways = tables.osm_ways(spark, folder)

    def esc(c):
        for a, b in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;")):
            c = F.regexp_replace(c, a, b)
        return c

    def tags(col):
        return F.array_join(F.transform(col, lambda t: F.concat(F.lit('<tag k="'), esc(t["key"]), F.lit('" v="'),
                                                                esc(t["value"]), F.lit('"/>'))), "")

    n = nodes.select(F.concat(F.lit('<node id="'), F.col("node_id").cast("string"), F.lit('" lat="'),
                              F.col("lat").cast("string"), F.lit('" lon="'), F.col("lon").cast("string"),
                              F.lit('" version="1">'), tags(F.col("tags")), F.lit("</node>")).alias("value"))
    w = ways.select(F.concat(F.lit('<way id="'), F.col("way_id").cast("string"), F.lit('" version="1">'),
                             F.array_join(F.transform("node_ids", lambda r: F.concat(F.lit('<nd ref="'),
                                                                                      r.cast("string"),
                                                                                      F.lit('"/>'))), ""),
                             tags(F.col("tags")), F.lit("</way>")).alias("value"))
    head = spark.range(1).select(F.lit('<?xml version="1.0" encoding="UTF-8"?><osm version="0.6">').alias("value"))
    tail = spark.range(1).select(F.lit("</osm>").alias("value"))
    head.unionByName(n).unionByName(w).unionByName(tail).coalesce(1).write.option("compression", "bzip2").text(path)


def test_osm_xml_round_trip(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    path = os.path.join(scratch, "extract")
    _write_osm(spark, folder, path)
    nodes, ways, relations = read_osm_xml(spark, path)
    assert nodes.count() == tables.osm_nodes(spark, folder).count()
    assert relations.count() == 0
    got = assemble_ways(ways, nodes).select("way_id", "path")
    want = assemble_ways(tables.osm_ways(spark, folder), tables.osm_nodes(spark, folder)).select("way_id", "path")
    assert bag(got.collect()) == bag(want.collect())


def test_recommended_settings_scale_partitions():
    from trafficgeo.config import recommended_settings
    small = recommended_settings(8)
    big = recommended_settings(8000, total_shuffle_gb=100_000)
    assert small["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert int(small["spark.sql.shuffle.partitions"]) == 16
    assert int(big["spark.sql.shuffle.partitions"]) == 400_000
