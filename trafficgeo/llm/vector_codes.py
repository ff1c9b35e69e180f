"""Embeddings compressed to short codes, with codebooks fitted exactly on blocks of neighbouring vectors.

Each part of the vectors is sorted along a Hilbert curve into flat blocks, which keep the smallest and largest value
of every component and the components' sums. In each round, the distances between codebook entries and a block's box
leave a shortlist of entries that can be nearest to a vector in it. A block with one such entry is assigned whole,
by its sums; the others measure their vectors against the shortlist in whole numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficgeo.config import materialize
from trafficgeo.sources.tables import read_table

SCALE = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6
_BLOCK = 32
_CHUNK_CELLS = 1 << 19
_CURVE_AXES, _CURVE_BITS = 8, 8

# For each vector length, the entries of each part: whole numbers, one row an entry.
Codebooks = dict[int, list[np.ndarray]]


def hilbert_order(values: np.ndarray) -> np.ndarray:
    """Row numbers in the order of a Hilbert curve through the eight components that vary most."""
    spread = np.ptp(values, axis=0) if len(values) else np.zeros(values.shape[1])
    axes = np.sort(np.argsort(-spread, kind="stable")[:_CURVE_AXES])
    if not len(axes):
        return np.arange(len(values))
    low, spread = values[:, axes].min(axis=0), np.maximum(spread[axes], 1)
    x = list(((values[:, axes] - low) * float((1 << _CURVE_BITS) - 1) / spread).astype(np.uint64).T)
    for bit in range(_CURVE_BITS - 1, 0, -1):
        below = np.uint64((1 << bit) - 1)
        for i in range(len(x)):
            turned = (x[i] >> np.uint64(bit)) & np.uint64(1) == 1
            swapped = np.where(turned, np.uint64(0), (x[0] ^ x[i]) & below)
            x[0] = x[0] ^ np.where(turned, below, swapped)
            x[i] = x[i] ^ swapped if i else x[0]
    for i in range(1, len(x)):
        x[i] = x[i] ^ x[i - 1]
    flip = np.zeros(len(values), np.uint64)
    for bit in range(_CURVE_BITS - 1, 0, -1):
        flip ^= np.where((x[-1] >> np.uint64(bit)) & np.uint64(1) == 1, np.uint64((1 << bit) - 1), np.uint64(0))
    key = np.zeros(len(values), np.uint64)
    for bit in range(_CURVE_BITS - 1, -1, -1):
        for axis in x:
            key = (key << np.uint64(1)) | (((axis ^ flip) >> np.uint64(bit)) & np.uint64(1))
    return np.argsort(key, kind="stable")


def _widths(length: int, parts: int) -> list[int]:
    """Sizes of the consecutive parts; where the length doesn't divide evenly, the first ones are one longer."""
    return [length // parts + (j < length % parts) for j in range(parts)]


@dataclass
class Blocks:
    """One part of a chunk of vectors: flat blocks of ``_BLOCK`` rows, the last one filled up with its last row."""

    order: np.ndarray
    values: np.ndarray
    low: np.ndarray
    high: np.ndarray
    sums: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, part: np.ndarray) -> Blocks:
        order = hilbert_order(part).astype(np.int32)
        count = -(-len(part) // _BLOCK)
        filled = np.concatenate((order, np.repeat(order[-1:], count * _BLOCK - len(part))))
        values = part[filled].reshape(count, _BLOCK, -1)
        sizes = np.full(count, _BLOCK)
        sizes[-1] -= len(filled) - len(part)
        sums = np.add.reduceat(part[order], np.arange(count) * _BLOCK, axis=0, dtype=np.int64)
        return cls(order, values, values.min(axis=1), values.max(axis=1), sums, sizes)

    def shortlists(self, entries: np.ndarray) -> np.ndarray:
        """For each block, which entries can be nearest to a vector inside its box."""
        e = entries[None].astype(np.int64)
        low, high = self.low[:, None].astype(np.int64), self.high[:, None].astype(np.int64)
        nearest = (np.maximum(np.maximum(low - e, e - high), 0) ** 2).sum(axis=2)
        farthest = (np.maximum(np.abs(e - low), np.abs(e - high)) ** 2).sum(axis=2)
        return nearest <= farthest.min(axis=1, keepdims=True)

    def assign(self, entries: np.ndarray, listed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of every row and its squared distance; of equally near ones, the first."""
        reach = 2 * max(int(np.abs(self.values).max(initial=0)), int(np.abs(entries).max(initial=0)))
        kind = np.int32 if reach * reach * max(1, entries.shape[1]) < 1 << 31 else np.int64
        values = self.values.astype(kind, copy=False)
        least = np.full(values.shape[:2], np.iinfo(kind).max, kind)
        nearest = np.zeros(values.shape[:2], np.uint8)
        for k, entry in enumerate(entries.astype(kind)):
            at = np.flatnonzero(listed[:, k])
            apart = values[at] - entry
            distance = np.einsum("bnw,bnw->bn", apart, apart)
            closer = distance < least[at]
            least[at] = np.where(closer, distance, least[at])
            nearest[at] = np.where(closer, np.uint8(k), nearest[at])
        return nearest, least

    def totals(self, entries: np.ndarray) -> np.ndarray:
        """For each entry, the number of its rows and the sums of their components."""
        listed = self.shortlists(entries)
        alone = listed.sum(axis=1) == 1
        found = np.zeros((len(entries), 1 + entries.shape[1]), np.int64)
        np.add.at(found, listed[alone].argmax(axis=1), np.column_stack((self.sizes[alone], self.sums[alone])))
        rest = Blocks(self.order, self.values[~alone], self.low, self.high, self.sums, self.sizes[~alone])
        nearest = rest.assign(entries, listed[~alone])[0]
        real = np.arange(_BLOCK) < rest.sizes[:, None]
        # sums of a chunk stay far below 2^53, so that floating point keeps them exact
        own = (nearest[real][None] == np.arange(len(entries))[:, None]).astype(np.float64)
        found[:, 0] += own.sum(axis=1).astype(np.int64)
        found[:, 1:] += (own @ rest.values[real].astype(np.float64)).astype(np.int64)
        return found


_ARRAYS = {"order": np.int32, "values": np.int32, "low": np.int32, "high": np.int32, "sums": np.int64, "sizes": np.int64}


def _whole_numbers(column: pa.Array, length: int, parts: int) -> np.ndarray:
    scaled = np.floor(np.asarray(column.flatten(), np.float64).reshape(len(column), length) * SCALE)
    largest = np.abs(scaled).max(initial=0)
    if largest >= 1 << 31 or 4 * int(largest) ** 2 * (length // parts + 1) >= 1 << 62:
        raise ValueError("A component is too large for exact distances in 64 bits")
    return scaled.astype(np.int32)


def _blocks_of(parts: int):
    """Turn vectors into chunks, each with the sorted blocks of all its parts."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["length"].to_numpy()
            for length in np.unique(lengths).tolist():
                own = batch.filter(pa.array(lengths == length))
                step = max(_BLOCK, _CHUNK_CELLS // max(length, 1))
                for at in range(0, own.num_rows, step):
                    rows = own.slice(at, step)
                    cut = np.split(_whole_numbers(rows["embedding"], length, parts), np.cumsum(_widths(length, parts))[:-1], axis=1)
                    blocks = [Blocks.of(part) for part in cut]
                    whole = pa.array([0, rows.num_rows], pa.int32())
                    stored = [pa.array([[np.ascontiguousarray(getattr(b, name), kind).tobytes() for b in blocks]], pa.list_(pa.binary())) for name, kind in _ARRAYS.items()]
                    yield pa.record_batch([pa.array([length], pa.int32()), pa.ListArray.from_arrays(whole, rows["vec_id"]), pa.ListArray.from_arrays(whole, rows["label"]), *stored],
                                          ["length", "vec_id", "label", *_ARRAYS])

    return run


def _stored_blocks(batch: pa.RecordBatch, at: int, parts: int) -> list[Blocks]:
    found = []
    for j, width in enumerate(_widths(batch["length"][at].as_py(), parts)):
        order, values, low, high, sums, sizes = (np.frombuffer(batch[name][at].values[j].as_buffer(), kind) for name, kind in _ARRAYS.items())
        count = len(sizes)
        found.append(Blocks(order, values.reshape(count, _BLOCK, width), *(a.reshape(count, width) for a in (low, high, sums)), sizes))
    return found


def _add_up(codebooks: Codebooks, parts: int):
    """Each task's totals of every entry: ``length, slot, total``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for at in range(batch.num_rows):
                length = batch["length"][at].as_py()
                found = [b.totals(entries).ravel() for b, entries in zip(_stored_blocks(batch, at, parts), codebooks[length], strict=True)]
                totals[length] = totals.get(length, 0) + np.concatenate(found)
        for length, total in totals.items():
            yield pa.record_batch({"length": pa.array(np.full(len(total), length, np.int32)), "slot": pa.array(np.arange(len(total), dtype=np.int32)), "total": pa.array(total)})

    return run


def _encode(codebooks: Codebooks, digests: dict[int, str], parts: int):
    """Codes and errors of all vectors, in the order in which they were stored."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                length, ids = batch["length"][at].as_py(), batch["vec_id"][at].values
                codes, errors = np.zeros((len(ids), parts), np.uint8), np.zeros(len(ids), np.int64)
                for j, (b, entries) in enumerate(zip(_stored_blocks(batch, at, parts), codebooks[length], strict=True)):
                    nearest, distance = b.assign(entries, b.shortlists(entries))
                    codes[b.order, j] = nearest.ravel()[: len(ids)]
                    errors[b.order] += distance.ravel()[: len(ids)]
                digits = codes.tobytes().hex()
                texts = [digits[k : k + 2 * parts] for k in range(0, len(digits), 2 * parts)]
                yield pa.record_batch([ids, batch["label"][at].values, pa.array(texts, pa.string()), pa.array(errors), pa.array([digests[length]] * len(ids), pa.string())],
                                      ["vec_id", "label", "code", "error", "codebooks_sha256"])

    return run


def _first_codebooks(vectors: DataFrame, parts: int, entries: int) -> Codebooks:
    """The parts of the vectors with the smallest ids; a fixed number of rows for each vector length."""
    order = Window.partitionBy("length").orderBy(F.asc_nulls_last("vec_id"), "embedding")
    rows = vectors.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= entries).orderBy("length", "rank").toArrow().combine_chunks()
    found: Codebooks = {}
    for length in rows["length"].unique().to_pylist():
        own = rows.filter(pc.equal(rows["length"], length))["embedding"].combine_chunks()
        found[length] = np.split(_whole_numbers(own, length, parts).astype(np.int64), np.cumsum(_widths(length, parts))[:-1], axis=1)
    return found


def compress(spark: SparkSession, vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, Codebooks]:
    """``vec_id, label, code, error, codebooks_sha256`` of the rows of ``vec_id, label, embedding``, and the codebooks.

    Components become whole numbers, ``floor(4096 * x)``, and vectors are cut into ``parts`` consecutive parts. Each
    part's codebook starts with the vectors of the smallest ids. A round assigns each part to its nearest entry and
    moves every used entry to the floor of its parts' mean. ``code`` names the nearest final entries, two hexadecimal
    digits a part, and ``error`` is the squared distance to them.

    Vectors that are null or hold null or non-finite components give no row. Vectors of different lengths have
    codebooks of their own. Repeated rows count each; rows without an id keep a null one and come last in the order of
    ids. An empty table gives no rows. Components from about 65,000 on, whose squares don't fit, raise an error.
    """
    typed = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", F.col("embedding").cast("array<double>").alias("embedding"))
    sound = typed.filter(F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))).withColumn("length", F.size("embedding"))
    label = typed.schema["label"].dataType.simpleString()
    stored = ", ".join(f"{name} array<binary>" for name in _ARRAYS)
    blocks = materialize(spark, sound.mapInArrow(_blocks_of(parts), f"length int, vec_id array<long>, label array<{label}>, {stored}"), "vector-blocks")
    codebooks = _first_codebooks(sound, parts, entries)
    for _ in range(rounds):
        added = blocks.drop("vec_id", "label").mapInArrow(_add_up(codebooks, parts), "length int, slot int, total long")
        totals: dict[int, dict[int, int]] = {}
        for row in added.groupBy("length", "slot").agg(F.sum("total").alias("total")).collect():  # a few numbers for each entry
            totals.setdefault(row.length, {})[row.slot] = row.total
        codebooks = {length: _moved(codebooks[length], np.array([slots[k] for k in range(len(slots))])) for length, slots in totals.items()}
    digests = {length: hashlib.sha256(",".join(str(x) for part in book for x in part.ravel().tolist()).encode()).hexdigest() for length, book in codebooks.items()}
    coded = blocks.mapInArrow(_encode(codebooks, digests, parts), f"vec_id long, label {label}, code string, error long, codebooks_sha256 string")
    return coded, codebooks


def _moved(book: list[np.ndarray], totals: np.ndarray) -> list[np.ndarray]:
    found, at = [], 0
    for entries in book:
        count, width = entries.shape
        own = totals[at : at + count * (width + 1)].reshape(count, width + 1)
        at += own.size
        found.append(np.where(own[:, :1] > 0, own[:, 1:] // np.maximum(own[:, :1], 1), entries))
    return found


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all embeddings, their errors, and the errors added up over equal labels."""
    coded = materialize(spark, compress(spark, read_table(spark, folder, "embeddings"))[0], "vector-codes")
    by_label = materialize(spark, coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors")
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select("vec_id", "code", "error", "label_error", "codebooks_sha256")
