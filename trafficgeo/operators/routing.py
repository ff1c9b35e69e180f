"""Shortest ways through the road network, found tile by tile.

The map is cut into square tiles. Each round takes the tiles that a shorter way has just reached, follows the roads
inside them at once, and hands on the ways that lead into other tiles. The number of rounds depends on the tiles that
the ways cross, not on the number of road nodes, and a task holds the roads of one tile only.
"""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficgeo.config import materialize
from trafficgeo.functions.projection import lonlat_to_local
from trafficgeo.operators.osm import resolve_ways, tag
from trafficgeo.operators.roads import tagged_roads

TILE_M = 10_000.0


def drivable_links(spark: SparkSession, ways: DataFrame, nodes: DataFrame, tile: float = TILE_M) -> tuple[DataFrame, DataFrame]:
    """The nodes of all roads, ``node_id, x, y, tile``, and the links a vehicle may drive, ``tile, a, b, b_tile, length``.

    Roads with a missing node are left out. ``oneway=yes`` allows a road's own direction only, ``oneway=-1`` the other.
    """
    way = tag(F.col("tags"), "oneway")
    directions = tagged_roads(ways).select("way_id", F.when(way == "yes", "ahead").when(way == "-1", "back").otherwise("both").alias("open"))
    roads = resolve_ways(tagged_roads(ways), nodes).filter("missing = 0 AND n_entries > 0").join(directions, "way_id")

    def place(p):
        x, y = lonlat_to_local(p["lon"], p["lat"])
        cut = F.floor(x / tile) * F.lit(1 << 32) + F.floor(y / tile)
        return F.struct(p["node_id"].alias("node_id"), x.alias("x"), y.alias("y"), cut.alias("tile"))

    roads = materialize(spark, roads.select("open", F.transform("pts", place).alias("pts")), "road-nodes")
    places = roads.select(F.explode("pts").alias("p")).select("p.*").distinct()

    n = F.size("pts") - 1
    steps = roads.select("open", F.explode(F.zip_with(F.slice("pts", 1, n), F.slice("pts", 2, n), lambda a, b: F.struct(a.alias("a"), b.alias("b")))).alias("s"))
    length = F.hypot(F.col("s.b.x") - F.col("s.a.x"), F.col("s.b.y") - F.col("s.a.y"))

    def link(a, b):
        return F.struct(F.col(f"s.{a}.tile").alias("tile"), F.col(f"s.{a}.node_id").alias("a"), F.col(f"s.{b}.node_id").alias("b"),
                        F.col(f"s.{b}.tile").alias("b_tile"), length.alias("length"))

    ahead, back = F.when(F.col("open") != "back", link("a", "b")), F.when(F.col("open") != "ahead", link("b", "a"))
    links = steps.select(F.explode(F.array(ahead, back)).alias("l")).filter("l IS NOT NULL").select("l.*")
    return places, links.groupBy("tile", "a", "b", "b_tile").agg(F.min("length").alias("length"))


def _follow(links: pd.DataFrame, seeds: pd.DataFrame) -> pd.DataFrame:
    """Shortest distances from the reached nodes of one tile to its other nodes and to the first nodes beyond it."""
    ahead: dict[int, list[tuple[int, float, int]]] = {}
    for a, b, length, b_tile in zip(links["a"].tolist(), links["b"].tolist(), links["length"].tolist(), links["b_tile"].tolist(), strict=True):
        ahead.setdefault(a, []).append((b, length, b_tile))
    tile = seeds["tile"].iloc[0] if len(seeds) else None
    least = dict(zip(seeds["node_id"].tolist(), seeds["distance"].tolist(), strict=True))
    beyond: dict[tuple[int, int], float] = {}
    queue = [(d, node) for node, d in least.items()]
    heapq.heapify(queue)
    while queue:
        d, node = heapq.heappop(queue)
        if d > least[node]:
            continue
        for b, length, b_tile in ahead.get(node, ()):
            if b_tile != tile:
                beyond[b_tile, b] = min(d + length, beyond.get((b_tile, b), float("inf")))
            elif d + length < least.get(b, float("inf")):
                least[b] = d + length
                heapq.heappush(queue, (d + length, b))
    inside = [(tile, node, d, False) for node, d in least.items()]
    return pd.DataFrame(inside + [(*to, d, True) for to, d in beyond.items()], columns=["tile", "node_id", "distance", "entered"])


def shortest_ways(spark: SparkSession, links: DataFrame, start: DataFrame) -> DataFrame:
    """``node_id, distance`` of every node that can be reached from the nodes of ``start`` (``tile, node_id``)."""
    links = materialize(spark, links, "road-links")
    seeds = materialize(spark, start.select("tile", "node_id", F.lit(0.0).alias("distance")), "reached-nodes")
    rounds: list[DataFrame] = []
    while not seeds.isEmpty():
        active = links.join(seeds.select("tile").distinct(), "tile", "left_semi")
        found = active.groupBy("tile").cogroup(seeds.groupBy("tile")).applyInPandas(
            _follow, "tile long, node_id long, distance double, entered boolean")
        rounds.append(materialize(spark, found, "reached-tiles"))
        known = _least(rounds).withColumnRenamed("distance", "known")
        entered = rounds[-1].filter("entered").groupBy("tile", "node_id").agg(F.min("distance").alias("distance"))
        shorter = F.col("known").isNull() | (F.col("distance") < F.col("known"))
        seeds = materialize(spark, entered.join(known, "node_id", "left").filter(shorter).select("tile", "node_id", "distance"), "reached-nodes")
    return _least(rounds) if rounds else links.selectExpr("a AS node_id", "length AS distance").limit(0)


def _least(rounds: list[DataFrame]) -> DataFrame:
    every = rounds[0]
    for more in rounds[1:]:
        every = every.unionByName(more)
    return every.filter("NOT entered").groupBy("node_id").agg(F.min("distance").alias("distance"))
