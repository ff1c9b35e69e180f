"""Lines that recur across documents, found by a tree of line templates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficgeo.config import materialize
from trafficgeo.sources.tables import read_table

MIN_TOKENS = 5
MIN_CONTEXTS = 3
MIN_CONTEXT_SHARE = 0.5
_MORE_FREQUENT = 2  # a context with this many times the texts of another may be that of the original
_LEADING_TOKENS = 3
_SEGMENTS = 3
_FREE_SEGMENT_TOKENS = 8  # shorter lines of a template must agree in every word
# A token with a digit in it varies from line to line: a date, a count, an address, an id.
_VARIABLE = r"(?<!\S)[^\s0-9]*+[0-9]\S*"


def _line_keys(line: Column) -> Column:
    """``line`` (its hash), ``path`` and ``keys`` of a line; null for lines of fewer than ``MIN_TOKENS`` tokens.

    The path has the token count and the leading tokens, with variable tokens masked. Each key leaves out
    one segment of the other tokens, so lines of one template that differ in one field share a key.
    """
    def keyed(tokens: Column) -> Column:
        n = F.size(tokens)
        path = F.xxhash64(n, F.slice(tokens, 1, _LEADING_TOKENS))
        rest = n - _LEADING_TOKENS
        borders = [(rest * k / _SEGMENTS).cast("int") for k in range(_SEGMENTS + 1)]
        segments = [F.xxhash64(F.slice(tokens, _LEADING_TOKENS + 1 + a, b - a)) for a, b in zip(borders, borders[1:], strict=False)]
        free = [F.xxhash64(path, F.lit(k), *[s for i, s in enumerate(segments) if i != k]) for k in range(_SEGMENTS)]
        keys = F.when(n >= _FREE_SEGMENT_TOKENS, F.array(*free)).otherwise(F.array(F.xxhash64(path, *segments)))
        return F.when(n >= MIN_TOKENS, F.struct(F.xxhash64(line).alias("line"), path.alias("path"), keys.alias("keys")))

    masked = F.when(line.rlike("[0-9]"), F.regexp_replace(line, _VARIABLE, "<*>")).otherwise(line)
    tokens = F.split(F.trim(masked), " ")
    return F.transform(F.array(tokens), keyed)[0]


def _contexts(found: DataFrame) -> DataFrame:
    """The contexts of each template, with the number of different texts in each."""
    return found.select("key", "first", "final", "text").distinct().groupBy("key", "first", "final").agg(F.count(F.lit(1)).alias("n"))


def _recurring_beside_copies(spark: SparkSession, contexts: DataFrame, min_contexts: int, min_share: float) -> DataFrame:
    """The ``key`` of templates that recur once the contexts of near copies are taken away."""
    contexts = marked = materialize(spark, contexts, "template-contexts")
    for side in ("first", "final"):
        most = contexts.groupBy(F.col("key").alias("_key"), F.col(side).alias("_side")).agg(F.max("n").alias(f"most_{side}"))
        marked = marked.join(most, (F.col("key") == F.col("_key")) & F.col(side).eqNullSafe(F.col("_side"))).drop("_key", "_side")
    copied = F.greatest("most_first", "most_final") >= _MORE_FREQUENT * F.col("n")
    left = marked.groupBy("key").agg(F.count_if(~copied).alias("others"), F.count_if(copied).alias("copied"))
    return left.filter((F.col("others") >= min_contexts) & (F.col("others") >= min_share * F.col("copied"))).select("key")


def recurring_lines(spark: SparkSession, docs: DataFrame, min_contexts: int = MIN_CONTEXTS, min_context_share: float = MIN_CONTEXT_SHARE) -> DataFrame:
    """``doc_id, dropped``: the hashes of each document's lines whose template recurs across documents.

    Copies of one document are no recurrence: they share their other lines too. So a template counts the
    contexts it appears in, the first and the last of its document's other line paths in the order of
    their hashes. It recurs if it has at least ``min_contexts`` of them and at least ``min_context_share``
    as many as different texts: equal texts, and repeats within one, count once.

    A large group of near copies adds many texts but few contexts. Where that keeps a template below the share,
    contexts that have the first or the last path of a much more frequent one are taken for near copies of it.
    The template recurs if at least ``min_contexts`` others are left, and at least ``min_context_share`` as many
    as were taken away. Documents without recurring lines, or without an id, are left out.
    """
    lines = F.transform(F.split("text", "\n"), _line_keys)
    keyed = docs.select("doc_id", F.col("text").cast("string").alias("text")).select("doc_id", F.xxhash64("text").alias("text"), lines.alias("lines"))
    paths = F.array_sort(F.array_distinct(F.filter("lines.path", lambda p: p.isNotNull())))
    found = (keyed.withColumn("paths", paths).select("doc_id", "text", "paths", F.explode("lines").alias("line"))
             .filter("line is not null"))
    first = F.when(F.col("paths")[0] != F.col("line.path"), F.col("paths")[0]).otherwise(F.get("paths", F.lit(1)))
    final = F.element_at("paths", -1)
    final = F.when(final != F.col("line.path"), final).otherwise(F.get("paths", F.size("paths") - 2))
    found = found.select("doc_id", "text", "line.line", first.alias("first"), final.alias("final"), F.explode("line.keys").alias("key"))
    found = materialize(spark, found, "line-keys")
    counted = (_contexts(found).groupBy("key").agg(F.count(F.lit(1)).alias("contexts"), F.sum("n").alias("n"))
               .filter(F.col("contexts") >= min_contexts))
    counted = materialize(spark, counted.select("key", (F.col("contexts") >= min_context_share * F.col("n")).alias("recurs")), "line-templates")
    # the few templates in question are a table of their own, which Spark can broadcast by its size
    copied = materialize(spark, counted.filter("NOT recurs").select("key"), "copied-templates")
    beside_copies = _recurring_beside_copies(spark, _contexts(found.join(copied, "key", "left_semi")), min_contexts, min_context_share)
    recurring = counted.filter("recurs").select("key").unionByName(beside_copies)
    # a document's own lines bound the list
    return (found.filter("doc_id IS NOT NULL").join(recurring, "key", "left_semi")
            .groupBy("doc_id").agg(F.collect_set("line").alias("dropped")))


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, **options) -> DataFrame:
    """All rows of ``docs`` with their texts less the lines that recur across documents, and ``n_dropped``.

    Short lines and rows without an id stay as they are. Null texts stay null. A text of recurring lines alone
    becomes empty.
    """
    dropped = recurring_lines(spark, docs, **options).select(F.col("doc_id").alias("_doc"), "dropped")
    joined = docs.join(dropped, F.col("doc_id") == F.col("_doc"), "left").drop("_doc")
    lines = F.split("text", "\n")
    kept = F.filter(lines, lambda line: ~F.array_contains("dropped", F.xxhash64(line)))
    text = F.when(F.col("dropped").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    return joined.select(*[text.alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns],
                         F.coalesce(F.when(F.col("dropped").isNotNull(), F.size(lines) - F.size(kept)), F.lit(0)).alias("n_dropped"))


def documents_without_recurring_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents' ids and texts less recurring lines, and how many lines went."""
    return drop_recurring_lines(spark, read_table(spark, folder, "documents").select("doc_id", "text"))
