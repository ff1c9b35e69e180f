"""Connected components of links that are spread over a cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficgeo.config import materialize


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``node, component`` for every id in the links' columns ``a`` and ``b``: the smallest id reachable.

    Each round links every node and its larger neighbours to the smallest one it sees, then does the same
    with the smaller neighbours, until only stars remain; chains shorten by a constant factor per round.
    Rows are only grouped with partial minima or joined, so a node with very many links is no one task's
    job. Each round's links are written to the shared folder. No links give an empty result.
    """
    pair = [F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")]
    now = materialize(spark, links.filter("a <> b").select(*pair).distinct(), "links")
    state = None
    while True:
        mark = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == state or not mark[0]:
            break
        state = mark
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.distinct()
        small = large.groupBy("a").agg(F.min("b").alias("m"))
        star = large.join(small, "a").select(
            F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        now = materialize(spark, star.select("e.*").filter("a <> b").distinct(), "links")
    stars = now.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
