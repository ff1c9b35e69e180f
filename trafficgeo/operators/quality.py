"""Rule checks that split a table into clean and quarantined rows, and exact de-duplication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_broken_rules(df: DataFrame, rules: dict[str, Column], out: str = "broken_rules") -> DataFrame:
    """Adds ``out``: the names of the rules a row breaks (a null test counts as not broken)."""
    names = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules.items()]
    return df.withColumn(out, F.array_compact(F.array(*names)))


def split_by_rules(df: DataFrame, rules: dict[str, Column], out: str) -> DataFrame:
    """Write every row once, partitioned by outcome: rows breaking no rule to ``out/quality=clean``
    and the others to ``out/quality=quarantine``, each with its ``broken_rules`` list (empty for
    clean rows); the folder is replaced. Return ``rule, rows``: rows breaking each rule, 0 included.

    One scan of the input produces both tables; the counts are read back from the quarantine
    part, which holds only the broken rows.
    """
    flagged = with_broken_rules(df, rules).withColumn(
        "quality", F.when(F.size("broken_rules") == 0, F.lit("clean")).otherwise(F.lit("quarantine")))
    flagged.write.mode("overwrite").partitionBy("quality").parquet(out)
    spark = df.sparkSession
    bad_path = f"{out.rstrip('/')}/quality=quarantine"
    schema = flagged.drop("quality").schema
    bad = spark.read.schema(schema).parquet(bad_path) if _exists(spark, bad_path) else spark.createDataFrame([], schema)
    counts = bad.agg(*[F.coalesce(F.sum(F.array_contains("broken_rules", name).cast("long")), F.lit(0)).alias(name)
                       for name in rules])
    pairs = ", ".join(f"'{name}', `{name}`" for name in rules)
    return counts.select(F.expr(f"stack({len(rules)}, {pairs}) AS (rule, rows)"))


def _exists(spark, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def copies_and_variants(df: DataFrame, key: list[str]) -> DataFrame:
    """Each distinct row of ``df`` with ``copies`` (identical rows) and ``variants`` (distinct rows
    sharing its key). Identical rows collapse map-side, so a huge group of copies costs one row
    per partition before the shuffle."""
    distinct = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    variants = distinct.groupBy(*key).agg(F.count(F.lit(1)).alias("variants"))
    return distinct.join(variants, key)


def dedupe(df: DataFrame) -> DataFrame:
    """One row per distinct row (nulls equal to nulls)."""
    return df.distinct()
