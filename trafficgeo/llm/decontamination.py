"""Benchmark passages in training documents: SimHash windows, Hamming blocks, exact similarity."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficgeo.llm.words import hashed_words, shingles
from trafficgeo.sources.tables import read_table

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
MAX_BITS = 16
_ITEMS_PER_PASS = 10_000
_FILTER_BITS = 20
_WINDOWS = 4096
_PAIRS = 1 << 22


def simhashes(words: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """The majority bits of the word hashes in each window of ``size`` words."""
    bits = np.unpackbits(words.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.int32)
    sums = np.concatenate((np.zeros((1, 64), np.int32), np.cumsum(bits, axis=0, dtype=np.int32)))
    return np.packbits(2 * (sums[starts + size] - sums[starts]) > size, axis=1, bitorder="little").view("<u8").ravel()


def similarity(a: Counter, b: Counter) -> float:
    """Weighted Jaccard similarity of two shingle counts: shared occurrences over all occurrences."""
    shared = sum(min(n, b[s]) for s, n in a.items())
    return shared / (sum(a.values()) + sum(b.values()) - shared)


class PassageIndex:
    """Benchmark items by number of words, with an index of the blocks of bits of their fingerprints.

    With one block more than ``max_bits``, fingerprints within that distance agree on at least one block. For each
    value of a block, the index holds the set of items that have it, one bit an item.
    """

    def __init__(self, items: list[tuple[object, str]], shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS):
        self.max_bits, self.shingle_words = max_bits, shingle_words
        edges = np.linspace(0, 64, max_bits + 2).round().astype(int).tolist()
        self.blocks = [(np.uint64(a), np.uint64((1 << (b - a)) - 1)) for a, b in zip(edges, edges[1:], strict=False)]
        self.by_size: dict[int, tuple[list[object], np.ndarray, list[Counter]]] = {}
        self.holders: dict[int, list[np.ndarray]] = {}
        sized: dict[int, list] = {}
        known: list[np.ndarray] = []
        sizes: list[np.ndarray] = []
        for at, words, _, firsts in hashed_words(pa.array([t for _, t in items], pa.string())):
            for k in range(len(firsts) - 1):
                own = words[firsts[k] : firsts[k + 1]]
                if len(own):
                    grams, _ = shingles(own, np.array([0, len(own)]), shingle_words)
                    prints = simhashes(own, np.zeros(1, np.int64), len(own))[0]
                    sized.setdefault(len(own), []).append((items[at + k][0], prints, Counter(grams.tolist())))
                    known.append(grams)
                    sizes.append(np.full(len(grams), len(own)))
        for size, rows in sized.items():
            ids, prints, grams = zip(*rows, strict=True)
            self.by_size[size] = (list(ids), np.array(prints, np.uint64), list(grams))
            self.holders[size] = [self._sets(self.by_size[size][1], *block) for block in self.blocks]
        grams = np.concatenate(known) if known else np.zeros(0, np.uint64)
        order = np.argsort(grams, kind="stable")
        self.grams, self.sizes = grams[order], (np.concatenate(sizes) if sizes else np.zeros(0, np.int64))[order]
        self.seen = np.zeros(1 << _FILTER_BITS, bool)
        self.seen[grams >> np.uint64(64 - _FILTER_BITS)] = True

    @staticmethod
    def _sets(prints: np.ndarray, shift: np.uint64, mask: np.uint64) -> np.ndarray:
        """For each value of a block, the items that have it, as a row of bits."""
        found = np.zeros((int(mask) + 1, len(prints)), bool)
        found[(prints >> shift) & mask, np.arange(len(prints))] = True
        return np.packbits(found, axis=1)

    def known(self, grams: np.ndarray) -> np.ndarray:
        """Positions of the shingles that some item has."""
        maybe = np.flatnonzero(self.seen[grams >> np.uint64(64 - _FILTER_BITS)])
        at = np.minimum(np.searchsorted(self.grams, grams[maybe]), len(self.grams) - 1)
        return maybe[self.grams[at] == grams[maybe]] if len(self.grams) else maybe

    def candidates(self, size: int, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Windows and items of one size whose fingerprints share a block and lie within the distance."""
        items = self.by_size[size][1]
        found = []
        step = max(1, _PAIRS // len(items))
        for at in range(0, len(prints), step):
            own = prints[at : at + step]
            mates = np.zeros((len(own), -(-len(items) // 8)), np.uint8)
            for (shift, mask), sets in zip(self.blocks, self.holders[size], strict=True):
                mates |= sets[(own >> shift) & mask]
            p, q = np.nonzero(np.unpackbits(mates, axis=1, count=len(items)))
            near = np.bitwise_count(own[p] ^ items[q]) <= self.max_bits
            found.append((at + p[near], q[near]))
        return np.concatenate([p for p, _ in found]), np.concatenate([q for _, q in found])

    def passages(self, words: np.ndarray, min_similarity: float) -> dict[object, tuple[float, int, int]]:
        """Items found in one document's words, each with its best similarity, first word and size."""
        n = self.shingle_words
        best: dict[object, tuple[float, int, int]] = {}
        spots: dict[int, set[int]] = {}
        for length in {n, *(s for s in self.by_size if s < n)}:
            if length > len(words):
                continue
            grams, at = shingles(words, np.array([0, len(words)]), length)
            hits = self.known(grams)
            for gram, spot in zip(grams[hits], at[hits], strict=True):
                a, b = np.searchsorted(self.grams, gram, "left"), np.searchsorted(self.grams, gram, "right")
                for size in set(self.sizes[a:b].tolist()):
                    window = min(size, len(words))
                    if min(size, n) <= length and (window == size or (window - n + 1) / (size - n + 1) >= min_similarity):
                        spots.setdefault(size, set()).update(range(max(0, spot + length - window), min(spot, len(words) - window) + 1))
        for size, found in spots.items():
            every = np.array(sorted(found), np.int64)
            ids, _, counts = self.by_size[size]
            window = min(size, len(words))
            # windows that start near each other share their sums; a long text never needs those of all its words
            borders = np.flatnonzero(np.diff(every // _WINDOWS)) + 1
            for starts in np.split(every, borders) if len(every) else ():
                prints = simhashes(words[starts[0] : starts[-1] + window], starts - starts[0], window)
                for p, q in zip(*self.candidates(size, prints), strict=True):
                    start = int(starts[p])
                    own, _ = shingles(words[start : start + window], np.array([0, window]), n)
                    alike = similarity(Counter(own.tolist()), counts[q])
                    if alike >= min_similarity and alike > best.get(ids[q], (0.0,))[0]:
                        best[ids[q]] = (alike, start, window)
        return best


def _held(items: PassageIndex, texts: pa.Array, min_similarity: float) -> Iterator[tuple[int, dict[object, tuple[float, int, int]]]]:
    """Positions of the texts that hold items, each with its items."""
    for at, words, _, firsts in hashed_words(texts):
        hit = np.zeros(len(firsts) - 1, bool)
        for length in {items.shingle_words, *(s for s in items.by_size if s < items.shingle_words)}:
            grams, spots = shingles(words, firsts, length)
            hit[np.searchsorted(firsts, spots[items.known(grams)], "right") - 1] = True
        for k in np.flatnonzero(hit):
            found = items.passages(words[firsts[k] : firsts[k + 1]], min_similarity)
            if found:
                yield at + int(k), found


def _indexes(spark: SparkSession, benchmark: DataFrame, shingle_words: int, max_bits: int) -> Iterator[Broadcast]:
    """The benchmark's items in broadcast indexes of a bounded number of items each."""
    items = benchmark.select("item_id", F.col("text").cast("string").alias("text")).filter("text is not null").distinct()
    passes = -(-items.count() // _ITEMS_PER_PASS)
    for k in range(passes):
        chosen = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k)
        yield spark.sparkContext.broadcast(PassageIndex([tuple(r) for r in chosen.collect()], shingle_words, max_bits))


def _search(index: Broadcast, min_similarity: float, item_type: pa.DataType):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(batch["doc_id"][k].as_py(), item, *best) for k, held in _held(index.value, batch["text"], min_similarity) for item, best in held.items()]
            if found:
                ids, item, alike, start, size = zip(*found, strict=True)
                yield pa.record_batch({"doc_id": pa.array(ids, pa.int64()), "item_id": pa.array(item, item_type), "similarity": pa.array(alike, pa.float64()),
                                       "first_word": pa.array(start, pa.int64()), "n_words": pa.array(size, pa.int64())})

    return run


def _clean_rows(index: Broadcast, min_similarity: float):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clean = np.ones(batch.num_rows, bool)
            clean[[k for k, _ in _held(index.value, batch["text"].cast(pa.string()), min_similarity)]] = False
            yield batch.filter(pa.array(clean))

    return run


def find_passages(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, min_similarity: float = MIN_SIMILARITY,
                  shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Benchmark items that documents hold: ``doc_id, item_id, similarity, first_word, n_words``.

    Windows of each item's number of words move over every document; a document with fewer words is one window. Those whose SimHash lies within
    ``max_bits`` of the item's are compared exactly by their weighted word shingles. A window that shares
    no shingle with any item cannot be similar enough, so it gets no fingerprint. Words are lower-case
    runs of letters and digits; items with fewer than ``shingle_words`` words must match whole.

    The benchmark is read in passes of a bounded number of items, and each pass goes over all documents.
    Null and empty texts hold nothing, and null or empty items are found nowhere.
    """
    ids = benchmark.select("item_id")
    schema = f"doc_id long, item_id {ids.schema['item_id'].dataType.simpleString()}, similarity double, first_word long, n_words long"
    item_type = ids.limit(0).toArrow().schema.field(0).type
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    found = spark.createDataFrame([], schema)
    for index in _indexes(spark, benchmark, shingle_words, max_bits):
        found = found.unionByName(texts.mapInArrow(_search(index, min_similarity, item_type), schema))
    return found


def without_passages(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, min_similarity: float = MIN_SIMILARITY,
                     shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with their columns.

    Each row is judged by its own text, so rows without an id or with a repeated one are no exception, and
    no row is shuffled.
    """
    for index in _indexes(spark, benchmark, shingle_words, max_bits):
        docs = docs.mapInArrow(_clean_rows(index, min_similarity), docs.schema)
    return docs


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in all documents, one row for each document and item."""
    return find_passages(spark, read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
