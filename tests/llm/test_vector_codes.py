"""Compressed vectors against plain rounds of nearest entries and means over all rows."""

import numpy as np
import pytest

from trafficgeo.llm import vector_codes

SCHEMA = "vec_id long, label int, embedding array<float>, code string"


def plain_codes(rows, rounds):
    values = np.floor(4096 * np.array([r[2] for r in sorted(rows)], np.float32).astype(np.float64)).astype(np.int64)
    codes, errors, books = [], 0, []
    for part in np.split(values, 8, axis=1):
        entries = part[:16].copy()
        for k in range(rounds + 1):
            apart = ((part[:, None] - entries[None]) ** 2).sum(axis=2)
            near = apart.argmin(axis=1)
            for e in set(near.tolist()) if k < rounds else ():
                entries[e] = part[near == e].sum(axis=0) // (near == e).sum()
        codes.append(near)
        errors = errors + apart.min(axis=1)
        books.append(entries)
    return {r[0]: ("".join(f"{c[i]:02x}" for c in codes), int(errors[i])) for i, r in enumerate(sorted(rows))}, books


def test_equals_plain_rounds(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(0, 1, (20, 24))
    rows = [(int(i), int(i % 3), (centres[i % 20] * (i % 7 > 0) + rng.normal(0, 0.05, 24)).tolist(), None) for i in rng.permutation(1500)]
    rows = [*rows, *[(5000 + i, 1, rows[0][2], None) for i in range(200)]]
    coded, books = vector_codes.compress(spark, spark.createDataFrame(rows, SCHEMA))
    want, want_books = plain_codes(rows, vector_codes.ROUNDS)
    assert {r.vec_id: (r.code, r.error) for r in coded.collect()} == want
    assert all(np.array_equal(a, b) for a, b in zip(books[24], want_books, strict=True))


def test_unfit_vectors_and_other_lengths(spark):
    rows = [(1, None, [1.0] * 8, "x"), (1, None, [1.0] * 8, "x"), (None, 2, [2.0] * 8, None), (3, 2, None, None), (4, 2, [float("nan")] * 8, None),
            (5, 2, [float("inf")] * 8, None), (6, 2, [None] * 8, None), (7, 2, [1.0] * 11, None), (8, 2, [], None), (9, 0, [0.0] * 8, None)]
    vectors = spark.createDataFrame(rows, SCHEMA)
    got = sorted((r.vec_id or 0, r.label, r.code[:4], r.error) for r in vector_codes.compress(spark, vectors)[0].drop("codebooks_sha256").collect() if r.label != 2)
    assert got == [(1, None, "0000", 0), (1, None, "0000", 0), (9, 0, "0202", 0)]
    assert vector_codes.compress(spark, vectors)[0].count() == 6
    assert vector_codes.compress(spark, vectors.limit(0))[0].count() == 0
    with pytest.raises(Exception, match="too large"):
        vector_codes.compress(spark, spark.createDataFrame([(1, 1, [1e9] * 8, None)], SCHEMA))


def test_blocks_hold_neighbours():
    values = np.random.default_rng(1).integers(-500, 500, (4096, 3)).astype(np.int32)
    blocks = vector_codes.Blocks.of(values)
    assert sorted(blocks.order.tolist()) == list(range(4096))
    assert (blocks.high - blocks.low).mean() < 0.4 * np.ptp(values.reshape(-1, 32, 3), axis=1).mean()
