"""Toxicity of texts by a factorization machine over hashed terms."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficgeo.llm.words import hashed_words
from trafficgeo.sources.tables import read_table

MAX_TRAINING_DOCS = 16_000
TERM_BITS = 20
MAX_TERMS = 4096
FACTORS = 4
_MIN_DOCS = 4
_STEPS = 120
_RATE = 0.1
_SHRINK = 1e-3


def document_terms(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For chunks of texts: the first text's index, and the distinct pairs of text and hashed term in it.

    A text's terms are its lower-case words and the words' first five bytes, which forms of a word share.
    """
    for at, words, stems, firsts in hashed_words(texts):
        doc = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts)).astype(np.uint64) << np.uint64(TERM_BITS)
        pairs = np.unique(np.concatenate([doc | (h >> np.uint64(64 - TERM_BITS)) for h in (words, stems)]))
        yield at, (pairs >> np.uint64(TERM_BITS)).astype(np.int64), (pairs & np.uint64((1 << TERM_BITS) - 1)).astype(np.int64)


@dataclass
class FactorizationMachine:
    """A logistic model with a weight for each known term and a factor product for each pair of them."""

    slots: np.ndarray  # place of each hashed term in the weights, or -1
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def _logits(self, doc: np.ndarray, slot: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        sums = np.stack([np.bincount(doc, f[slot], n) for f in self.factors])
        squares = np.bincount(doc, (self.factors**2).sum(0)[slot], n)
        return self.bias + np.bincount(doc, self.weights[slot], n) + ((sums**2).sum(0) - squares) / 2, sums

    def scores(self, doc: np.ndarray, term: np.ndarray, n: int) -> np.ndarray:
        """Probabilities for ``n`` texts from their pairs of text and term."""
        slot = self.slots[term]
        known = slot >= 0
        return _probability(self._logits(doc[known], slot[known], n)[0])

    @classmethod
    def fit(cls, doc: np.ndarray, term: np.ndarray, labels: np.ndarray) -> FactorizationMachine:
        """Learn from distinct pairs of text and term and a label of 0 or 1 for each text.

        At most ``MAX_TERMS`` terms, those that tell the labels apart best, get weights; the rest are noise to the model.
        """
        n, rate = len(labels), (labels.sum() + 1) / (len(labels) + 20)  # one in twenty, where little is known
        count = np.bincount(term, minlength=1 << TERM_BITS)
        toxic = np.bincount(term, labels[doc], 1 << TERM_BITS)
        telling = np.where(count >= _MIN_DOCS, np.abs(toxic - rate * count) / np.sqrt(rate * (1 - rate) * np.maximum(count, 1)), 0)
        chosen = np.argsort(-telling, kind="stable")[:MAX_TERMS]
        chosen = chosen[telling[chosen] > 3]
        slots = np.full(1 << TERM_BITS, -1)
        slots[chosen] = np.arange(len(chosen))
        start = np.random.default_rng(11).normal(0, 0.01, (FACTORS, len(chosen)))
        model = cls(slots, float(np.log(rate / (1 - rate))), np.zeros(len(chosen)), start)
        slot = slots[term]
        doc, slot = doc[slot >= 0], slot[slot >= 0]
        if not len(slot):
            return model
        moments = [[np.zeros_like(p), np.zeros_like(p)] for p in (np.zeros(1), model.weights, model.factors)]
        for step in range(1, _STEPS + 1):
            logits, sums = model._logits(doc, slot, n)
            wrong = (_probability(logits) - labels) / n
            size = len(chosen)
            slopes = [np.array([wrong.sum()]), np.bincount(slot, wrong[doc], size) + _SHRINK * model.weights / size,
                      np.stack([np.bincount(slot, wrong[doc] * (s[doc] - f[slot]), size) for s, f in zip(sums, model.factors, strict=True)]) + _SHRINK * model.factors / size]
            moves = []
            for (first, second), slope in zip(moments, slopes, strict=True):
                first += 0.1 * (slope - first)
                second += 0.001 * (slope**2 - second)
                moves.append(_RATE * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8))
            model.bias -= float(moves[0][0])
            model.weights -= moves[1]
            model.factors -= moves[2] / 10
        return model


def _probability(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -500, 500)))


def is_held_out(doc_id) -> F.Column:
    """Whether a document is kept from training, to measure the model: one in five, by its id."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def train(docs: DataFrame, labels: DataFrame, max_docs: int = MAX_TRAINING_DOCS) -> FactorizationMachine:
    """Fit a model to at most ``max_docs`` labelled documents that are not held out, chosen by a hash of the id.

    Of several labels of a document the highest counts. Without labelled texts the model has no terms.
    """
    known = (labels.filter("toxic is not null and doc_id is not null").groupBy(F.col("doc_id").alias("labelled"))
             .agg(F.max("toxic").cast("double").alias("toxic_label")).filter(~is_held_out(F.col("labelled"))))
    sample = F.broadcast(known.orderBy(F.xxhash64("labelled"), "labelled").limit(max_docs))

    def terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, doc, term in document_terms(batch["text"]):
                n = int(doc.max()) + 1 if len(doc) else 0
                own = np.split(term.astype("<i4"), np.searchsorted(doc, np.arange(1, n))) if n else []
                yield pa.record_batch({"label": batch["toxic_label"].slice(at, n), "terms": pa.array([x.tobytes() for x in own], pa.binary())})

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(sample, F.col("doc_id") == F.col("labelled"))
    found = rows.select("text", "toxic_label").mapInArrow(terms, "label double, terms binary").toArrow()
    parts = [np.frombuffer(x, "<i4") for x in found["terms"].to_pylist()]
    doc = np.repeat(np.arange(len(parts)), [len(x) for x in parts])
    term = np.concatenate(parts) if parts else np.zeros(0, np.int64)
    return FactorizationMachine.fit(doc, term, np.asarray(found["label"].to_pylist(), float))


def text_scores(texts: pa.Array, model: FactorizationMachine) -> np.ndarray:
    """The model's probability for each text; texts without words get its bias alone."""
    found = np.full(len(texts), _probability(np.array(model.bias)))
    for at, doc, term in document_terms(texts):
        n = int(doc.max()) + 1 if len(doc) else 0
        found[at : at + n] = model.scores(doc, term, n)
    return found


def score(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every row; ``predicted`` is 1 from a score of 0.5."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": pa.array(text_scores(batch["text"], shared.value))})

    scored = docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(run, "doc_id long, score double")
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that a model learned from ``labels`` finds harmless, with their columns.

    Each row is judged by its own text, so rows without an id or with a repeated one are no exception, and
    no row is shuffled.
    """
    shared = docs.sparkSession.sparkContext.broadcast(train(docs, labels))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(text_scores(batch["text"], shared.value) < 0.5))

    return docs.mapInArrow(run, docs.schema)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, learned from the labels of four fifths of them.

    Null and empty texts get the share of toxic labels as their score.
    """
    docs = read_table(spark, folder, "documents")
    return score(docs, train(docs, read_table(spark, folder, "labels")))
