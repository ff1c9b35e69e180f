import random
from decimal import Decimal

from pyspark.sql import functions as F

from trafficgeo.functions.wkt import parse_wkt, with_number_text, with_point_wkt


def _plain(v):
    t = format(Decimal(repr(v)), "f")
    if "." in t:
        t = t.rstrip("0").rstrip(".")
    return "0" if t == "-0" else t


def test_number_text_is_shortest_round_trip(spark):
    random.seed(11)
    vals = [random.uniform(-1e5, 1e5) for _ in range(3000)] + [random.random() * 10 ** random.randint(-9, 15)
                                                              for _ in range(3000)]
    vals += [200.0, 0.0, -0.0, 1e7, 1e-4, -2.5e-4, 0.1, 123456789.125]
    df = spark.createDataFrame([(v,) for v in vals] + [(None,)], "v double")
    for r in with_number_text(df, "v", "s").collect():
        if r.v is None:
            assert r.s is None
        else:
            assert r.s == _plain(r.v), r
            assert float(r.s) == r.v


def test_point_wkt_and_parse_round_trip(spark):
    df = spark.createDataFrame([(7111.23, -1902.5), (200.0, 0.001), (None, 1.0)], "x double, y double")
    out = with_point_wkt(df, "x", "y", "wkt")
    kind, verts = parse_wkt(F.col("wkt"))
    rows = out.select("x", "y", "wkt", kind.alias("k"), verts.alias("v")).collect()
    assert rows[0].wkt == "POINT (7111.23 -1902.5)" and rows[1].wkt == "POINT (200 0.001)"
    for r in rows:
        if r.x is None:
            assert r.wkt is None and r.k is None
        else:
            assert r.k == "POINT" and (r.v[0].x, r.v[0].y) == (r.x, r.y)


def test_parse_ignores_case_and_spaces(spark):
    df = spark.createDataFrame([("LINESTRING (1 2, 3.5 -4)",), ("  linestring(  1 2 ,3.5   -4 )  ",),
                                ("POINT (1 2, 3 4)",), ("POLYGON ((0 0, 1 1, 1 0, 0 0))",), ("POINT (1)",)], "w string")
    kind, verts = parse_wkt(F.col("w"))
    rows = df.select(kind.alias("k"), verts.alias("v")).collect()
    assert rows[0].k == rows[1].k == "LINESTRING"
    assert [tuple(p) for p in rows[0].v] == [tuple(p) for p in rows[1].v] == [(1.0, 2.0), (3.5, -4.0)]
    assert all(r.k is None and r.v is None for r in rows[2:])


def test_delimited_points(spark):
    from trafficgeo.functions.wkt import parse_delimited_points
    df = spark.createDataFrame([("1.5,2, 3,-4",), ("1,2,3",), ("a,b",), ("7111.23,1902.94",)], "t string")
    rows = [r.p for r in df.select(parse_delimited_points(F.col("t")).alias("p")).collect()]
    assert [tuple(p) for p in rows[0]] == [(1.5, 2.0), (3.0, -4.0)]
    assert rows[1] is None and rows[2] is None
    assert [tuple(p) for p in rows[3]] == [(7111.23, 1902.94)]


def test_register_views(spark, data_dir):
    from trafficgeo.sources.tables import register_views
    import os
    names = register_views(spark, os.path.join(data_dir, "sf0.001"))
    assert "emission_samples" in names and "osm_relations" in names
    n = spark.sql("SELECT count(*) AS n FROM emission_samples").first().n
    assert n == spark.read.parquet(os.path.join(data_dir, "sf0.001", "emission_samples.parquet")).count()
