"""Compact join keys for wide identifiers such as geometry text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = "_key"


def compact_key(keys: list[str]) -> Column:
    """A 96-bit fingerprint of the key columns (64-bit xxHash and 32-bit Murmur3 together).

    Shuffles then move 12 bytes per row instead of the full key text; the original key is
    restored with one join at the end.
    """
    return F.struct(F.xxhash64(*keys).alias("h1"), F.hash(*keys).alias("h2"))


def with_compact_key(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.withColumn(KEY, compact_key(keys))
