"""Prepare a corpus for training: filter toxic texts, drop recurring lines, near-duplicates and benchmark
passages, then pack what is left into sequences.

Each stage takes ``(spark, docs, folder)`` with the documents that the stage before it kept and the folder
of the tables, and returns a DataFrame. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from trafficgeo.config import materialize, remove_tables, written_tables
from trafficgeo.llm import decontamination, line_dedup, packing, simhash, toxicity
from trafficgeo.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a model of the toxicity labels finds harmless."""
    return toxicity.without_toxic(docs, read_table(spark, folder, "labels"))


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without lines that recur across unrelated ones. ``n_chars`` follows the text."""
    return line_dedup.drop_recurring_lines(spark, docs).selectExpr(
        *["CASE WHEN n_dropped > 0 THEN length(text) ELSE n_chars END AS n_chars" if c == "n_chars" else f"`{c}`" for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose fingerprints are near each other."""
    return simhash.keep_one_per_group(spark, docs).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontamination.without_passages(spark, docs, read_table(spark, folder, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' pieces with their places in sequences of 4096 tokens."""
    return packing.pack(spark, docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_recurring_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written and read back by the next.

    Once a stage's result is written, the tables that led to it are removed.
    """
    docs, previous = read_table(spark, folder, "documents"), []
    for name, stage in STAGES:
        with written_tables() as written:
            docs = materialize(spark, stage(spark, docs, folder), f"stage-{name}")
        *finished, result = written
        remove_tables(spark, previous + finished)
        previous = [result]
    return docs
