"""Tiles of a sorted stream of rows, paired within groups of equal keys."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficgeo.config import materialize

Tile = dict[str, np.ndarray]


def in_parts(spark: SparkSession, rows: DataFrame, group: str, member: str, part_rows: int) -> DataFrame:
    """``rows`` with the columns ``key``, ``own`` and ``inner``, ready to be compared within each ``key``.

    Groups of over ``part_rows`` rows are dealt in parts by ``member``, and every two parts meet under a key of
    their own. So no task holds much more than two parts, and no pair of a group is missed. ``own`` is the part
    of a row; ``inner`` marks the key under which a part meets only itself.
    """
    sizes = rows.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / part_rows).cast("int").alias("parts"))
    # a written table has a known size, by which Spark chooses the join
    long_groups = materialize(spark, sizes.filter("parts > 1"), "long-groups")
    return (rows.join(long_groups, group, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
            .withColumn("own", F.pmod(F.xxhash64(member), F.col("parts")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .withColumn("key", F.xxhash64(group, F.least("own", "other"), F.greatest("own", "other")))
            .withColumn("inner", F.col("own") == F.col("other")).drop("parts", "other"))


def tile_pairs(columns: Iterable[Tile], size: int, near: Callable[[Tile, Tile], bool] = lambda a, b: True) -> Iterator[tuple[Tile, Tile]]:
    """Pairs of tiles that together hold every pair of rows with the same ``key``.

    ``columns`` are batches of numpy columns of equal length, in the order of ``key``. Each tile of at
    most ``size`` rows comes with itself and with the earlier tiles of the group it continues, unless
    ``near`` denies that two tiles can hold anything alike; such an earlier tile is then forgotten, so
    ``near`` must stay false for later tiles of the group.
    """
    group: list[Tile] = []
    for batch in columns:
        for at in range(0, len(batch["key"]), size):
            tile = {name: values[at : at + size] for name, values in batch.items()}
            group = [old for old in group if old["key"][-1] == tile["key"][0] and near(old, tile)]
            yield tile, tile
            for old in group:
                yield old, tile
            if len(tile["key"]) and tile["key"][0] != tile["key"][-1]:
                group = []
            group.append(tile)
