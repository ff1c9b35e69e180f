"""A keyed table of Parquet versions: merge batches of rows so that each key holds one row.

Each merge writes a new version folder ``v<number>`` next to the previous ones; a version counts
once Spark has written its ``_SUCCESS`` marker. A merge writes only the key ranges that it changes,
each to a folder of its own, so its work follows the batch and not the table. Readers take the newest
committed folder of every range, so a merge that stops half-way leaves the table as it was, and
running it again writes the same version again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficgeo.config import materialize, remove_tables, written_tables

_RANGE = "_range"


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    fs, path = _fs(spark, root)
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v") and name[1:].isdigit():
            if fs.exists(status.getPath().suffix("/_SUCCESS")):
                out.append(int(name[1:]))
    return sorted(out)


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v{version:08d}"


def current_folders(spark: SparkSession, root: str) -> dict[str, str]:
    """The newest committed folder of each key range; a version written whole stands alone, under an empty name."""
    found: dict[str, str] = {}
    for version in reversed(committed_versions(spark, root)):
        folder = version_path(root, version)
        fs, path = _fs(spark, folder)
        ranges = [n for n in (status.getPath().getName() for status in fs.listStatus(path)) if n.startswith(f"{_RANGE}=")]
        if not ranges:
            return found or {"": folder}
        for name in ranges:
            found.setdefault(name, f"{folder}/{name}")
    return found


def read_current(spark: SparkSession, root: str) -> DataFrame | None:
    folders = current_folders(spark, root)
    return spark.read.parquet(*folders.values()) if folders else None


def one_row_per_key(rows: DataFrame, key: list[str]) -> DataFrame:
    """Collapse rows to one whole row per key: the largest of the key's rows, compared as a struct."""
    rest = [c for c in rows.columns if c not in key]
    best = rows.groupBy(*key).agg(F.max(F.struct(*rest)).alias("_row"))
    return best.select(*key, *[F.col("_row")[c].alias(c) for c in rest]).select(*rows.columns)


def merge_rows(current: DataFrame | None, updates: DataFrame, key: list[str]) -> DataFrame:
    """Keys of ``updates`` replace their rows in ``current``; new keys are inserted."""
    fresh = one_row_per_key(updates, key)
    if current is None:
        return fresh
    kept = current.join(updates.select(*key), key, "left_anti").select(*current.columns)
    return kept.unionByName(fresh.select(*current.columns))


def merge_into(spark: SparkSession, root: str, updates: DataFrame, key: list[str], key_range: Column | None = None) -> DataFrame:
    """Merge ``updates`` into the keyed table at ``root`` and return the new current version.

    ``key_range`` is a whole number made from key columns alone, the same for every merge into a table. Only ranges that
    ``updates`` reach are read and written again; without it, the table is one range. No updates leave the table as it is.

    Only ``updates`` are computed in their own session, all else in ``spark``. A stream's batches come in a session without
    adaptive execution, where each merge would write a file per shuffle partition and range, however small.
    """
    versions = committed_versions(spark, root)
    target = version_path(root, (versions[-1] + 1) if versions else 1)
    number = F.coalesce((F.lit(0) if key_range is None else key_range).cast("long"), F.lit(-1)).alias(_RANGE)
    with written_tables() as written:
        arrived = materialize(spark, updates, "updates")
    changed = [f"{_RANGE}={row[0]}" for row in arrived.select(number).distinct().collect()]
    folders = current_folders(spark, root)
    if changed:
        old = [folders[name] for name in ["", *changed] if name in folders]
        merged = merge_rows(spark.read.parquet(*old) if old else None, arrived, key)
        merged.select("*", number).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(_RANGE).parquet(target)
    elif not folders:
        arrived.write.mode("overwrite").parquet(target)
    remove_tables(spark, written)
    return read_current(spark, root)


def replace_with(spark: SparkSession, root: str, rows: DataFrame, version: int | None = None) -> None:
    """Write ``rows`` as the next version of the table (a full replacement of its content).

    ``version`` pins the version number, so that a batch replayed after a stop rewrites the same
    version instead of adding one.
    """
    versions = committed_versions(spark, root)
    target = version_path(root, version if version is not None else ((versions[-1] + 1) if versions else 1))
    rows.write.mode("overwrite").parquet(target)
