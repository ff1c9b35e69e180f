import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from trafficgeo.llm import packing


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)


def test_token_ids_equal_direct_encoding(path):
    tokenizer = Tokenizer.from_file(path)
    texts = ["Hello, World!!", None, "", "  Ça\tva\nété ÉTÉ don't 12ab ½ ß Straße", "naïve é İI <|endoftext|> x<|endoftext|>y", "a.b, c?! 漢字   $$$ %%a", "x" * 300]
    ids, borders = packing.token_ids(tokenizer, pa.array(texts))
    for k, text in enumerate(texts):
        assert ids[borders[k]:borders[k + 1]].tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids


def best_fit_decreasing(lengths, capacity):
    room: list[int] = []
    for n in sorted((n for n, c in lengths.items() for _ in range(c)), reverse=True):
        fits = [r for r in room if r >= n]
        if fits:
            room[room.index(min(fits))] -= n
        else:
            room.append(capacity - n)
    return len(room)


def test_plan_uses_every_length_in_few_bins():
    rng = random.Random(3)
    for lengths in ({}, {7: 1}, {10: 5}, {6: 3, 5: 3, 4: 3}, {rng.randint(1, 100): rng.randint(1, 50) for _ in range(60)}):
        capacity = 100 if lengths and max(lengths) > 10 else 10
        used: dict[int, int] = {}
        bins = 0
        for pattern, times in packing.plan_bins(lengths, capacity):
            assert sum(pattern) <= capacity
            bins += times
            for n in pattern:
                used[n] = used.get(n, 0) + times
        assert used == lengths
        assert bins <= best_fit_decreasing(lengths, capacity)


def test_branching_beats_the_first_descent():
    # 6+4, 5+5 and 6+4 fill three bins of ten; taking the best fit first must not end above that
    assert sum(t for _, t in packing.plan_bins({6: 2, 5: 2, 4: 2}, 10)) == 3


def test_many_short_documents_share_bins():
    for lengths in ({1: 10_000}, {n: 3000 + n for n in range(1, 11)}, {1: 50_000, **{n: 2 for n in range(20, 3000, 7)}}):
        plan = packing.plan_bins(lengths, 4096)
        used: dict[int, int] = {}
        for pattern, times in plan:
            assert sum(pattern) <= 4096
            for n in pattern:
                used[n] = used.get(n, 0) + times
        assert used == lengths
        assert sum(times for _, times in plan) == -(-sum(n * c for n, c in lengths.items()) // 4096)


def test_pieces_lie_gapless_and_hold_the_ids(spark, path):
    tokenizer = Tokenizer.from_file(path)
    texts = {1: "one two three", 2: None, 3: "", 4: "word " * 100, 5: "one two three", 6: "1 2 3 4 5 6 7 8 9 0 1 2 3 4 5"}
    docs = spark.createDataFrame([(k, v, 9) for k, v in texts.items()], "doc_id long, text string, length int")
    rows = packing.pack(spark, docs, path, capacity=16).collect()
    for k, text in texts.items():
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        own = sorted((r for r in rows if r.doc_id == k), key=lambda r: r.piece)
        assert [r.start for r in own] == list(range(0, len(ids), 16))
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes()) for r in own)
        assert sum(r.length for r in own) == len(ids)
    for s in {r.sequence_id for r in rows}:
        end = 0
        for r in sorted((r for r in rows if r.sequence_id == s), key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 16
    assert packing.pack(spark, docs.limit(0), path).count() == 0


def test_portions_hold_little_text_and_every_document():
    texts = ["a" * 900_000] * 10 + [None, ""] + ["b" * 9_000_000] + ["c"] * 9_000
    portions = list(packing._portions(pa.record_batch([pa.array(range(len(texts))), pa.array(texts)], ["doc_id", "text"])))
    assert [i for p in portions for i in p["doc_id"].to_pylist()] == list(range(len(texts)))
    sizes = [sum(len(t or "") for t in p["text"].to_pylist()) for p in portions]
    assert sorted(sizes)[-2] <= 4_000_000 and max(sizes) == 9_000_000 and max(p.num_rows for p in portions) <= 4_000
