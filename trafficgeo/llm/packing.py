"""Best-fit packing of tokenized documents into training sequences of a fixed length."""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trafficgeo.config import materialize
from trafficgeo.sources.tables import read_table

SEQUENCE_TOKENS = 4096
END_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"
_BATCH_DOCS = 4000
_BATCH_BYTES = 4_000_000
_FILLING_NODES = 300
_SEARCH_NODES = 30_000
_Pattern = tuple[int, ...]
_Runs = tuple[tuple[int, int], ...]  # lengths, and how many documents of each


# A word of letters that have one code point each in either case, and the marks that may follow it.
_PLAIN_WORD = "^(?P<word>[A-Za-zÀ-ÖØ-Þà-öø-ÿ]+)(?P<marks>[.,!?;:%&$#*]*)$"
# Byte-level vocabularies write printable bytes as themselves and the others as code points from 256 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_LETTERS = {b: 256 + k for k, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_str(definition)


def _split_words(words: pa.Array) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Each word as a plain lower-case part, marks that follow it, or a rest that is neither; the others are null."""
    found = pc.extract_regex(words, _PLAIN_WORD)
    rest = pc.if_else(pc.is_null(found), words, pa.scalar(None, words.type))
    return pc.utf8_lower(pc.struct_field(found, "word")), pc.struct_field(found, "marks"), rest


def token_ids(tokenizer: Tokenizer, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts in one array, and where each text begins, with the total as the last entry.

    The tokenizer must be a lower-casing byte-level one that keeps runs of letters and of marks together and
    lets no token cross white space. Each different word is then encoded once per batch, and plain words
    skip the normalizer and the pattern, which leave them whole. Null texts have no tokens.
    """
    words = pc.split_pattern(pc.replace_substring(pc.fill_null(texts.cast(pa.large_string()), ""), "\n", " "), " ")
    coded = pc.dictionary_encode(words.flatten())
    model = tokenizer.model
    flat, sizes, parts = array("I"), array("q", [0]), []
    for kind, column in enumerate(_split_words(coded.dictionary)):
        part = pc.dictionary_encode(column)
        parts.append(pc.fill_null(pc.add(part.indices.cast(pa.int64()), len(sizes)), 0).to_numpy(zero_copy_only=False))
        for text in part.dictionary.to_pylist():
            before = len(flat)
            if kind == 0:
                letters = text if text.isascii() else text.encode().decode("latin-1").translate(_BYTE_LETTERS)
                flat.extend([t.id for t in model.tokenize(letters)])
            elif text:
                flat.extend(tokenizer.encode(text, add_special_tokens=False).ids)
            sizes.append(len(flat) - before)
    sizes = np.array(sizes)
    firsts = np.cumsum(sizes) - sizes
    index = np.stack(parts, axis=1)[coded.indices.to_numpy(zero_copy_only=False)].ravel()
    counts = sizes[index]
    before = np.concatenate(([0], np.cumsum(counts)))
    ids = np.array(flat, np.uint32)[np.repeat(firsts[index] - before[:-1], counts) + np.arange(before[-1])]
    borders = np.concatenate(([0], np.cumsum(pc.list_value_length(words).to_numpy(zero_copy_only=False))))
    return ids, before[len(parts) * borders.astype(np.int64)]


def _portions(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in parts of so little text that its words need little memory; a longer document is a part of its own."""
    sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
    ends, at = np.cumsum(sizes, dtype=np.int64), 0
    while at < batch.num_rows:
        fit = int(np.searchsorted(ends, ends[at] - sizes[at] + _BATCH_BYTES, "right"))
        end = min(max(fit, at + 1), at + _BATCH_DOCS)
        yield batch.slice(at, end - at)
        at = end


def tokenized_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of at most ``capacity`` tokens of every document, each document ended by the id 1.

    ``part`` and ``nth`` number the pieces of one length within the task that made them.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part = _tokenizer(definition.value), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for whole in batches:
            for batch in _portions(whole):
                rows = []
                ids, borders = token_ids(tokenizer, batch["text"])
                for k, doc_id in enumerate(batch["doc_id"].to_pylist()):
                    own = np.append(ids[borders[k] : borders[k + 1]], np.uint32(END_ID)).astype("<u4")
                    for piece, start in enumerate(range(0, len(own), capacity)):
                        cut = own[start : start + capacity]
                        rows.append((doc_id, piece, start, len(cut), zlib.crc32(cut.tobytes()), part, int(seen[len(cut)])))
                        seen[len(cut)] += 1
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _PIECE_TYPES, strict=True)], _PIECE_NAMES)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, nth long"
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(run, schema)


_PIECE_NAMES = ["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth"]
_PIECE_TYPES = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]


def _fillings(counts: list[int], present: int, room: int, keep: int) -> list[_Runs]:
    """The best fillings of ``room`` with the lengths at hand, least waste first, larger lengths first.

    Only fillings into which no further length fits count: the others are dominated. Each length is taken as
    often as it fits at once, so the way to a filling is as long as its different lengths, not its documents.
    The first filling is the greedy one, which is always found.
    """
    best: list[tuple[int, int, _Runs]] = []
    stack: list[tuple[int, int, int, _Runs]] = [(room, room, room, ())]
    node = 0
    while stack and (node < _FILLING_NODES or not best) and not (len(best) >= keep and best[keep - 1][0] == 0):
        node += 1
        left, longest, most, runs = stack.pop()
        length = (present & ((2 << min(left, longest)) - 1)).bit_length() - 1
        if length <= 0:
            spare = present & ((2 << left) - 1)
            for n, times in runs:
                if times == counts[n]:
                    spare &= ~(1 << n)
            if not spare >> 1:
                best = sorted([*best, (left, node, runs)])[:keep]
            continue
        times = min(counts[length], left // length, most)
        if present & ((1 << length) - 1):  # only shorter lengths can use the room of one document less
            stack.append((left, length, times - 1, runs) if times > 1 else (left, length - 1, room, runs))
        stack.append((left - times * length, length - 1, room, (*runs, (length, times))))
    return [runs for _, _, runs in best]


def plan_bins(lengths: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[_Pattern, int]]:
    """Fillings and how often each is used, to pack ``lengths[n]`` documents of ``n`` tokens in few bins.

    Bin completion: the largest remaining length opens a bin, and its undominated fillings are tried, the
    best fit first, each for as many bins as the lengths allow. The first descent gives the first
    incumbent; a branch is left as soon as its waste rules out fewer bins than the incumbent has. The search
    ends at the lower bound or after a fixed number of steps, but not before the first incumbent. Its input has
    at most ``capacity`` entries, whatever the number of documents.
    """
    total = sum(n * c for n, c in lengths.items())
    least = max(-(-total // capacity), sum(c for n, c in lengths.items() if 2 * n > capacity))
    counts, present = [0] * (capacity + 1), 0
    for n, c in lengths.items():
        counts[n] += c
        present |= (c > 0) << n
    incumbent: list[tuple[_Runs, int]] = []
    fewest, bins, waste = float("inf"), 0, 0
    chosen: list[tuple[_Runs, int, list[_Runs]]] = []
    untried: list[_Runs] | None = None
    step = 0
    while step < max(_SEARCH_NODES, 4 * capacity) or fewest == float("inf"):
        step += 1
        if not present:
            if bins < fewest:
                fewest, incumbent = bins, [(p, t) for p, t, _ in chosen]
            if fewest <= least:
                break
        open_branch = bool(present) and waste <= (fewest - 1) * capacity - total if fewest < float("inf") else bool(present)
        if open_branch and untried is None:
            top = present.bit_length() - 1
            counts[top] -= 1
            rest = present if counts[top] else present & ~(1 << top)
            fillings = _fillings(counts, rest, capacity - top, 3)
            untried = [((top, f[0][1] + 1), *f[1:]) if f and f[0][0] == top else ((top, 1), *f) for f in fillings]
            counts[top] += 1
        if open_branch and untried:
            runs = untried.pop(0)
            times = min(counts[n] // k for n, k in runs)
            chosen.append((runs, times, untried))
            sign, untried = -1, None
        elif chosen:
            runs, times, untried = chosen.pop()
            sign = 1
        else:
            break
        bins -= sign * times
        waste -= sign * times * (capacity - sum(n * k for n, k in runs))
        for n, k in runs:
            counts[n] += sign * times * k
            present = present | (1 << n) if counts[n] else present & ~(1 << n)
    return [(tuple(n for n, k in runs for _ in range(k)), times) for runs, times in incumbent]


def pack(spark: SparkSession, docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every document's pieces with the sequence and offset where each lies.

    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``. Only documents longer than
    ``capacity`` tokens are cut. Pieces fill sequences without gaps from offset 0. Null and empty texts
    are one piece with the end id alone; an empty table gives no rows. The driver sees only how many pieces
    of each length there are.
    """
    pieces = materialize(spark, tokenized_pieces(docs, tokenizer_path, capacity), "pieces")
    made = materialize(spark, pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n")), "piece-counts")
    lengths = {r.length: r.n for r in made.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    keys, firsts, sequences, offsets = [], [], [], []
    used, sequence = dict.fromkeys(lengths, 0), 0
    for pattern, times in plan_bins(lengths, capacity):
        offset = 0
        for n in pattern:
            keys.append((n << 48) + used[n])
            firsts.append(used[n])
            sequences.append(sequence)
            offsets.append(offset)
            used[n] += times
            offset += n
        sequence += times
    order = np.argsort(np.array(keys, np.int64))
    slots = spark.sparkContext.broadcast([np.array(x, np.int64)[order] for x in (keys, firsts, sequences, offsets)])

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, firsts, sequences, offsets = slots.value
        for batch in batches:
            rank = batch["rank"].to_numpy()
            at = np.searchsorted(keys, (batch["length"].to_numpy() << 48) + rank, "right") - 1
            columns = [batch[c] for c in _PIECE_NAMES[:5]]
            yield pa.record_batch([*columns, pa.array(sequences[at] + rank - firsts[at]), pa.array(offsets[at])], [*_PIECE_NAMES[:5], "sequence_id", "offset"])

    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    made = made.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    ranked = pieces.join(made, ["length", "part"]).select(*_PIECE_NAMES[:5], (F.col("earlier") + F.col("nth")).alias("rank"))
    return ranked.mapInArrow(place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def packed_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 4096 tokens; the vocabulary lies in ``tokenizer_dir``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack(spark, read_table(spark, folder, "documents"), path)
