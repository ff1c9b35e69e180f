"""How the wording of each source differs from the other sources of its language and from the language as a whole."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficgeo.config import materialize
from trafficgeo.sources.tables import read_table

MIN_DOCS = 10
TOP_TERMS = 10
# Shares are whole numbers of this unit, so that all sums are exact.
_UNIT = 1_000_000_000
# Term counts held by a task before it passes them on, and cells of the table of terms by sources compared at once.
_HELD_TERMS = 400_000
_BLOCK_CELLS = 1 << 22

# Terms are runs of ASCII letters and non-ASCII characters; only ASCII letters change their case.
_TO_TERMS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term by group, and the texts that hold it; each group also has a row with an empty term."""
    held: dict[tuple, tuple[Counter, Counter]] = {}

    def passed_on() -> Iterator[pa.RecordBatch]:
        for (lang, source), (counts, texts) in held.items():
            terms = pa.array([b"", *counts], pa.binary()).cast(pa.string())
            same = [pa.array([v], pa.string()).take(pa.array(np.zeros(len(terms), np.int64))) for v in (lang, source)]
            numbers = [pa.array([0, *counts.values()], pa.int64()), pa.array([0, *(texts[t] for t in counts)], pa.int64())]
            yield pa.record_batch([*same, terms, *numbers], ["lang", "source", "term", "n", "docs"])
        held.clear()

    size = 0
    for batch in batches:
        for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), batch["text"], strict=True):
            terms = text.as_buffer().to_pybytes().translate(_TO_TERMS).split()
            counts, texts = held.setdefault((lang, source), (Counter(), Counter()))
            size -= len(counts)
            counts.update(terms)
            texts.update(set(terms))
            size += len(counts)
            if size > _HELD_TERMS:
                yield from passed_on()
                size = 0
    yield from passed_on()


def _share(n: str, total: str, terms: str) -> Column:
    """The smoothed share of ``n`` occurrences in ``total`` over a vocabulary of ``terms``, in whole units."""
    return F.expr(f"1 + (CAST({_UNIT} AS DECIMAL(10, 0)) * CAST({n} + 2 AS DECIMAL(19, 0))) DIV CAST({total} + 2 * {terms} AS DECIMAL(19, 0))")


def _gap(p: str, q: str) -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) DIV ({p} + {q})")


def _compare_block(terms: pd.DataFrame, groups: pd.DataFrame) -> pd.DataFrame:
    """Summed gaps over one block of the vocabulary for every two groups of a language.

    The terms are reordered so that equal shares stand together, each group's shares become runs, and two groups
    are compared once for each stretch on which neither changes.
    """
    numbers = groups["g"].to_numpy()
    at, size = np.unique(terms["term_id"], return_inverse=True)[1], terms["term_id"].nunique()
    shares = np.repeat(groups["p0"].to_numpy()[:, None], size, axis=1)
    row = np.zeros(numbers.max() + 1, np.int64)
    row[numbers] = np.arange(len(numbers))
    shares[row[terms["g"].to_numpy()], at] = terms["p"].to_numpy()
    if size:
        fullest_first = np.argsort(-np.bincount(row[terms["g"].to_numpy()], minlength=len(numbers)), kind="stable")
        shares = shares[:, np.lexsort(shares[fullest_first])]
    starts = [np.flatnonzero(np.concatenate(([True], s[1:] != s[:-1]))) if size else np.zeros(0, np.int64) for s in shares]
    values = [s[b] for s, b in zip(shares, starts, strict=True)]
    found = []
    for i, j in combinations(range(len(numbers)), 2):
        cuts = np.union1d(starts[i], starts[j])
        p = values[i][np.searchsorted(starts[i], cuts, "right") - 1]
        q = values[j][np.searchsorted(starts[j], cuts, "right") - 1]
        found.append(int(((p - q) ** 2 // (p + q) * np.diff(cuts, append=size)).sum()))
    a, b = np.array(list(combinations(numbers, 2)), np.int32).reshape(-1, 2).T
    return pd.DataFrame({"lang": groups["lang"].iloc[0], "a": a, "b": b, "value": np.array(found, np.int64)})


def audit_sources(spark: SparkSession, docs: DataFrame, min_docs: int = MIN_DOCS, top: int = TOP_TERMS) -> DataFrame:
    """``lang, source, part, item, value, rank``: what sets each source apart within its language.

    The vocabulary of a language holds the terms in at least ``min_docs`` of its texts. The value compares smoothed
    shares p and q of a term as ``(p - q)^2 / (p + q)`` in whole billionths. In part ``pair``, every other source of
    the language is an item, with the sum over the vocabulary. In part ``term``, the items are the ``top`` terms that
    the source uses more than its language does. Ranks go by value, then item.

    Null texts, languages and sources count as empty ones. Every source of a language appears, even without terms;
    a language without a vocabulary has sums of 0. Each repeated row counts. An empty table gives no rows.
    """
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counted = texts.mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long")
    # one shuffle by term serves both the counts by source and the language's vocabulary
    by_source = counted.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    by_term = by_source.groupBy("lang", "term").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("sources"))
    kept = by_term.filter((F.col("docs") >= min_docs) | (F.col("term") == "")).withColumn("term_id", F.monotonically_increasing_id())
    kept = materialize(spark, kept, "vocabulary")

    uses = kept.select("lang", "term", "term_id", F.col("n").alias("lang_n"), F.explode("sources").alias("s")).select(
        "lang", "term", "term_id", "lang_n", "s.*")
    langs = kept.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count_if(F.col("term") != "").alias("terms"), F.max(F.size("sources")).alias("size"))
    totals = uses.groupBy("lang", "source").agg(F.sum("n").alias("total")).join(langs, "lang")
    blocks = F.greatest(F.lit(1), F.ceil(F.col("terms") * F.col("size") / _BLOCK_CELLS)).cast("int")
    groups = materialize(spark, totals.withColumn("blocks", blocks).withColumn(
        "g", F.row_number().over(Window.partitionBy("lang").orderBy("source"))), "sources")

    shares = uses.filter("term <> ''").join(groups, ["lang", "source"]).withColumn("p", _share("n", "total", "terms"))
    telling = shares.withColumn("q", _share("lang_n", "lang_total", "terms")).filter("n > 0 AND p > q")
    telling = telling.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _gap("p", "q").alias("value"))

    in_blocks = shares.select("lang", F.pmod(F.xxhash64("term_id"), "blocks").cast("int").alias("block"), "term_id", "g", "p")
    in_blocks = in_blocks.toDF(*in_blocks.columns)  # columns of its own, since both sides of the comparison read the groups
    present = groups.withColumn("n", F.lit(0)).withColumn("p0", F.when(F.col("terms") > 0, _share("n", "total", "terms")).otherwise(1))
    present = present.select("lang", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "g", "p0")
    sums = (in_blocks.groupBy("lang", "block").cogroup(present.groupBy("lang", "block"))
            .applyInPandas(_compare_block, "lang string, a int, b int, value long")
            .groupBy("lang", "a", "b").agg(F.sum("value").alias("value")))
    both = sums.select("lang", "value", F.explode(F.array(F.struct(F.col("a").alias("g"), F.col("b").alias("o")),
                                                          F.struct(F.col("b").alias("g"), F.col("a").alias("o")))).alias("e")).select("lang", "value", "e.*")
    names = groups.select("lang", "g", "source")
    pairs = both.join(names, ["lang", "g"]).join(names.select("lang", F.col("g").alias("o"), F.col("source").alias("item")), ["lang", "o"])
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value")

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    best = telling.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(best)


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """The wording of all documents' sources compared within their languages."""
    return audit_sources(spark, read_table(spark, folder, "documents"))
