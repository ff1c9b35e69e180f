"""Near-duplicate embeddings by a pivot-permutation index."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficgeo.config import materialize
from trafficgeo.llm.components import spanning_links
from trafficgeo.llm.tiles import Tile, in_parts, tile_pairs
from trafficgeo.operators.components import connected_components
from trafficgeo.sources.tables import read_table

MIN_COSINE = 0.9
MIN_PIVOTS, MAX_PIVOTS = 256, 4096
NEAREST = 7
_PIVOT_COSINE = 0.5
_TILE = 256
_PART_ROWS = 2048


def _matrix(column: pa.Array) -> np.ndarray:
    """Rows of one length as unit vectors in double precision."""
    values = np.asarray(column.flatten(), np.float64).reshape(len(column), -1)
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def pivot_count(rows: int, nearest: int = NEAREST) -> int:
    """As many pivots as keep the average inverted list within one part, between ``MIN_PIVOTS`` and ``MAX_PIVOTS``.

    There is a list for every two pivots, so lists stay short while pivots grow with the root of the rows.
    """
    return min(max(MIN_PIVOTS, math.isqrt(rows * nearest * (nearest - 1) // _PART_ROWS)), MAX_PIVOTS)


def choose_pivots(vectors: DataFrame, count: int) -> np.ndarray:
    """At most ``count`` unit vectors from a fixed sample of ``max(4096, 4 * count)`` rows, no two of them alike.

    Near copies as pivots would order their neighbours by chance, so each pivot keeps a distance.
    """
    rows = vectors.orderBy(F.xxhash64("node"), "node").limit(max(4096, 4 * count)).select("embedding").toArrow()["embedding"]
    if not len(rows):
        return np.zeros((0, 1))
    found = _matrix(rows.combine_chunks())
    chosen: list[int] = []
    for k in range(len(found)):
        if len(chosen) < count and (not chosen or (found[chosen] @ found[k]).max() < _PIVOT_COSINE):
            chosen.append(k)
    return found[chosen]


def _posting_keys(order: np.ndarray, pivots: int) -> np.ndarray:
    """One key for every two of each row's nearest pivots."""
    order = np.sort(order, axis=1)
    pairs = list(combinations(range(order.shape[1]), 2)) or [(0, 0)]
    return np.stack([order[:, a] * pivots + order[:, b] for a, b in pairs], axis=1)


def near_duplicates(spark: SparkSession, vectors: DataFrame, min_cosine: float = MIN_COSINE, pivots: int | None = None, nearest: int = NEAREST) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` of every row of ``vec_id, embedding``.

    Each vector is described by its ``nearest`` pivots. Inverted lists hold the vectors that share two
    pivots; within each list all pairs are verified by their cosine in double precision, and a pair found in
    several lists counts in the one of its first two common pivots. Equal vectors become one first. Long
    lists are dealt to several tasks in parts, each with each. Unless given, the number of ``pivots`` follows the rows. ``n_links`` counts the other rows with a
    found cosine of at least ``min_cosine``, and ``component_id`` is the smallest ``vec_id`` reachable.

    Vectors of different lengths are never linked; each length has an index of its own. Null and all-zero vectors,
    those with null or non-finite components and those without an id have no links. An empty table gives no rows.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                          F.when(F.col("vec_id").isNotNull(), F.col("embedding").cast("array<double>")).alias("embedding"))
    sound = rows.filter(
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0))
    nodes = sound.groupBy("embedding").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"))
    nodes = materialize(spark, nodes, "vectors")
    counted = spark.createDataFrame([], "a long, b long, links long")
    for row in nodes.select(F.size("embedding").alias("n")).distinct().collect():  # as a rule, one
        counted = counted.unionByName(_links(spark, nodes.filter(F.size("embedding") == row.n), min_cosine, pivots, nearest))
    parts = connected_components(spark, counted.select("a", "b"))
    links = counted.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    known = (nodes.join(links, "node", "left").join(parts, "node", "left")
             .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "node").alias("component_id")))
    return (rows.join(known, "embedding", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def _links(spark: SparkSession, nodes: DataFrame, min_cosine: float, pivots: int | None, nearest: int) -> DataFrame:
    """``a, b, links`` of different vectors of one length, found through an index with pivots of their own."""
    found = choose_pivots(nodes, pivots or pivot_count(nodes.count(), nearest))
    nearest = min(nearest, len(found))
    pivot_table = spark.sparkContext.broadcast(found)

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = _matrix(batch["embedding"]) @ pivot_table.value.T
            order = np.argsort(-near, axis=1, kind="stable")[:, :nearest]
            keys = _posting_keys(order.astype(np.int64), len(pivot_table.value))
            listed = pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1, dtype=np.int32) * keys.shape[1]), pa.array(keys.ravel()))
            near = np.sort(order, axis=1).astype(np.int32)
            described = pa.ListArray.from_arrays(pa.array(np.arange(len(near) + 1, dtype=np.int32) * near.shape[1]), pa.array(near.ravel()))
            yield pa.record_batch({"node": batch["node"], "copies": batch["copies"], "embedding": batch["embedding"], "pivots": described, "postings": listed})

    indexed = materialize(spark, nodes.select("node", "copies", "embedding").mapInArrow(
        index, "node long, copies long, embedding array<double>, pivots array<int>, postings array<long>"), "vector-index")
    postings = indexed.select("node", "copies", "embedding", "pivots", F.explode("postings").alias("posting"))
    counted = (in_parts(spark, postings, "posting", "node", _PART_ROWS)
               .select("key", "posting", "own", "inner", "node", "copies", "embedding", "pivots")
               .repartition("key").sortWithinPartitions("key")
               .mapInArrow(_verify(min_cosine, len(found)), "a long, b long, links long"))
    return materialize(spark, counted, "vector-links")


def _verify(min_cosine: float, pivots: int):
    def columns(batches: Iterable[pa.RecordBatch]) -> Iterator[Tile]:
        for batch in batches:
            yield {"vectors": _matrix(batch["embedding"]), "pivots": np.asarray(batch["pivots"].flatten()).reshape(batch.num_rows, -1),
                   **{name: batch[name].to_numpy(zero_copy_only=False) for name in ("key", "posting", "own", "inner", "node", "copies")}}

    def first_common(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        shared = (left[:, :, None] == right[:, None, :]).any(axis=2)
        at = np.argsort(~shared, axis=1, kind="stable")[:, :2]
        two = np.take_along_axis(left, at, axis=1).astype(np.int64)
        return two[:, 0] * pivots + two[:, -1]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for old, tile in tile_pairs(columns(batches), _TILE):
            alike = old["vectors"] @ tile["vectors"].T >= min_cosine
            if old is tile:
                alike = np.triu(alike, 1)
            p, q = np.nonzero(alike)
            # two parts of a long list meet in one group, which leaves the pairs inside each part to its own group
            right = (old["key"][p] == tile["key"][q]) & (old["inner"][p] | (old["own"][p] != tile["own"][q]))
            p, q = p[right], q[right]
            if pivots > 1:
                first = first_common(old["pivots"][p], tile["pivots"][q]) == old["posting"][p]
                p, q = p[first], q[first]
            if not len(p):
                continue
            n = len(old["node"])
            ids = np.concatenate((old["node"], tile["node"]))
            links = np.bincount(p, tile["copies"][q], len(ids)) + np.bincount(n + q, old["copies"][p], len(ids))
            a, b = spanning_links(p, n + q, ids)
            linked = np.flatnonzero(links)
            yield pa.record_batch({"a": pa.array(np.concatenate((ids[linked], a))), "b": pa.array(np.concatenate((ids[linked], b))),
                                   "links": pa.array(np.concatenate((links[linked], np.zeros(len(a)))).astype(np.int64))})

    return run


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links, groups and kept rows among all embeddings, whatever their labels."""
    return near_duplicates(spark, read_table(spark, folder, "embeddings"))
