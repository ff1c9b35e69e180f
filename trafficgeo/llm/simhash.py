"""SimHash near-duplicates: texts whose 64-bit fingerprints differ in a few bits."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficgeo.config import materialize
from trafficgeo.llm.components import spanning_links
from trafficgeo.llm.tiles import Tile, in_parts, tile_pairs
from trafficgeo.operators.components import connected_components
from trafficgeo.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
_TILE = 128
_PART_ROWS = 16384


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The majority bits of the XXH64 hashes (seed 42) of a text's word shingles, repeats included.

    Words are separated by ASCII white space; only A to Z are lower-cased. A text with fewer words has
    one shingle of all of them; one without words, or null, has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]).tolist()
    starts = [0, *ends]
    runs = max(1, len(words) - shingle_words + 1)
    last = min(shingle_words, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[starts[i] : ends[i + last] - 1], 42) for i in range(runs)], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, runs, 1 << 16):
        ones += np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > runs, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, text_hash, fingerprint`` (a signed long with the 64 bits) of every row."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(x.as_py(), shingle_words) for x in batch["text"]], np.uint64)
            yield pa.record_batch({"doc_id": batch["doc_id"], "text_hash": batch["text_hash"], "fingerprint": pa.array(bits.view(np.int64))})

    text = F.col("text").cast("string")
    return docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("text_hash")).mapInArrow(run, "doc_id long, text_hash long, fingerprint long")


def block_masks(max_bits: int, shared: int = 2) -> list[int]:
    """Bit masks of which two fingerprints agree on at least one whole, if they differ in at most ``max_bits``.

    The 64 bits fall into ``max_bits + shared`` blocks; at least ``shared`` of them hold no difference.
    """
    edges = np.linspace(0, 64, max_bits + shared + 1).round().astype(int).tolist()
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
    masks = [sum(c) for c in combinations(blocks, shared)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _links_in_tiles(max_bits: int):
    def columns(batches: Iterable[pa.RecordBatch]) -> Iterator[Tile]:
        for batch in batches:
            yield {name: batch[name].to_numpy(zero_copy_only=False) for name in ("key", "ones", "fingerprint", "node")}

    def near(old: Tile, tile: Tile) -> bool:
        # rows of a group come in the order of their population counts
        return tile["ones"][0] - old["ones"][-1] <= max_bits

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for old, tile in tile_pairs(columns(batches), _TILE, near):
            bits = old["fingerprint"].view(np.uint64)[:, None] ^ tile["fingerprint"].view(np.uint64)[None, :]
            p, q = np.nonzero(np.bitwise_count(bits) <= max_bits)
            ids = np.concatenate((old["node"], tile["node"]))
            apart = ids[p] != ids[len(old["node"]) + q]
            if apart.any():
                a, b = spanning_links(p[apart], len(old["node"]) + q[apart], ids)
                yield pa.record_batch({"a": pa.array(a), "b": pa.array(b)})

    return run


def near_duplicates(spark: SparkSession, docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, text_hash, fingerprint, component_id`` of every row: the smallest ``doc_id`` reachable over links.

    Two texts link if their fingerprints differ in at most ``max_bits`` bits. Rows with the same
    fingerprint become one first, so copies cost no comparison. The others are dealt to groups that agree on
    two blocks of bits, sorted by population count, and compared exactly, tile against tile; pairs of tiles
    whose population counts differ by more than ``max_bits`` are skipped. Large groups are dealt to several tasks
    in parts, each with each. No pair within the distance is missed. Null and empty texts have fingerprint 0 and link like any other; rows without an id link with
    nothing and have no ``component_id``. An empty table gives no rows.
    """
    found = materialize(spark, fingerprints(docs, shingle_words), "fingerprints")
    nodes = materialize(spark, found.filter("doc_id IS NOT NULL").groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "fingerprint-nodes")
    groups = F.explode(F.array(*[F.xxhash64(F.lit(k), F.col("fingerprint").bitwiseAND(F.lit(mask))) for k, mask in enumerate(block_masks(max_bits))]))
    dealt = nodes.select("fingerprint", "node", F.bit_count("fingerprint").alias("ones"), groups.alias("blocks"))
    dealt = in_parts(spark, dealt, "blocks", "fingerprint", _PART_ROWS).select("key", "ones", "fingerprint", "node")
    links = dealt.repartition("key").sortWithinPartitions("key", "ones").mapInArrow(_links_in_tiles(max_bits), "a long, b long")
    parts = connected_components(spark, links)
    known = nodes.join(parts, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return found.join(known, "fingerprint", "left").select(
        "doc_id", "text_hash", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` with the smallest ``doc_id`` of their group of near-duplicates, with their columns.

    Rows without an id stay. Of rows that repeat both an id and its text one stays.
    """
    groups = near_duplicates(spark, docs, shingle_words, max_bits).filter("doc_id IS NOT NULL")
    texts = groups.groupBy(F.col("doc_id").alias("_doc"), F.col("text_hash").alias("_hash")).agg(
        (F.min("component_id") == F.col("doc_id")).alias("_first"), F.count(F.lit(1)).alias("_n"))
    others = materialize(spark, texts.filter("NOT _first OR _n > 1"), "copies")
    same = (F.col("doc_id") == F.col("_doc")) & (F.xxhash64(F.col("text").cast("string")) == F.col("_hash"))
    repeated = docs.join(others.filter("_first"), same, "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(others, same, "left_anti").union(repeated)


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicates among all documents, with the fingerprint as 16 hexadecimal digits."""
    found = near_duplicates(spark, read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
