import random

import numpy as np
import xxhash

from trafficgeo.llm import embeddings, simhash
from trafficgeo.operators.components import connected_components


def smallest_reachable(ids, linked):
    label = {i: i for i in ids}
    moved = True
    while moved:
        moved = False
        for a, b in linked:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                moved = True
    return label


def test_components_of_chains_stars_and_none(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, k) for k in range(101, 130)] + [(5, 5), (200, 201), (201, 200)]
    found = {r.node: r.component for r in connected_components(spark, spark.createDataFrame(links, "a long, b long")).collect()}
    expected = smallest_reachable({i for link in links for i in link}, links)
    assert found == {k: v for k, v in expected.items()}
    assert connected_components(spark, spark.createDataFrame([], "a long, b long")).count() == 0


def plain_fingerprint(text):
    words = [w for w in "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()]
    grams = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64(g, seed=42).intdigest() for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups_equal_brute_force(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    texts = [None, "", " \t\n", "One", "É One two", "a b c d"]
    for _ in range(25):
        base = [rng.choice(words) for _ in range(400)]
        texts.append(" ".join(base))
        for _ in range(3):
            copy = list(base)
            copy[rng.randrange(400)] = "changed"
            texts.append(" ".join(copy))
    texts += [texts[10]] * 5
    docs = spark.createDataFrame([(i * 3, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    found = {r.doc_id: r for r in simhash.near_duplicates(spark, docs).collect()}
    prints = {i * 3: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {k: r.fingerprint & (1 << 64) - 1 for k, r in found.items()} == prints
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    assert {k: r.component_id for k, r in found.items()} == smallest_reachable(prints, links)
    kept = simhash.keep_one_per_group(spark, docs)
    assert kept.columns == docs.columns and kept.count() == len({r.component_id for r in found.values()})
    assert simhash.near_duplicates(spark, docs.limit(0)).count() == 0


def test_masks_miss_no_pair_within_the_distance():
    rng = random.Random(1)
    masks = [m & (1 << 64) - 1 for m in simhash.block_masks(4)]
    for _ in range(500):
        change = sum(1 << b for b in rng.sample(range(64), 4))
        assert any(change & m == 0 for m in masks)


def test_embedding_links_reach_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(60, 24))
    rows = [v for v in base] + [v + rng.normal(size=24) * s for v in base[:30] for s in (0.05, 0.2, 0.3)] + [base[0], base[0], base[1] * 7]
    odd = [None, [0.0] * 24, [float("nan")] * 24, [float("inf")] + [1.0] * 23, [None] + [1.0] * 23, [1.0, 2.0]]
    data = [(i, [float(x) for x in v], 1) for i, v in enumerate(rows)] + [(1000 + i, v, 1) for i, v in enumerate(odd)]
    vectors = spark.createDataFrame(data, "vec_id long, embedding array<double>, node int")
    found = {r.vec_id: r for r in embeddings.near_duplicates(spark, vectors).collect()}
    unit = np.array(rows) / np.linalg.norm(rows, axis=1, keepdims=True)
    alike = unit @ unit.T >= 0.9
    np.fill_diagonal(alike, False)
    links = np.array([found[i].n_links for i in range(len(rows))])
    assert (links <= alike.sum(1)).all()
    assert links.sum() >= 0.9 * alike.sum()
    assert found[0].n_links >= 2 and found[len(rows) - 1].component_id == 1 and not found[len(rows) - 1].kept
    for i in range(len(odd)):
        assert (found[1000 + i].n_links, found[1000 + i].component_id, found[1000 + i].kept) == (0, 1000 + i, True)
    assert embeddings.near_duplicates(spark, vectors.limit(0)).count() == 0
    assert embeddings.near_duplicates(spark, vectors.filter("vec_id >= 1000")).count() == len(odd)


def test_long_lists_in_parts_count_each_link_once(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "_PART_ROWS", 7)
    rng = np.random.default_rng(4)
    centre = rng.normal(size=16)
    rows = [centre + rng.normal(size=16) * 0.01 for _ in range(50)] + list(rng.normal(size=(40, 16)))
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<double>")
    found = {r.vec_id: r for r in embeddings.near_duplicates(spark, vectors).collect()}
    links = [found[i].n_links for i in range(50)]
    assert max(links) == 49 and sum(links) >= 0.9 * 50 * 49
    assert {found[i].component_id for i in range(50)} == {0}


def test_rows_without_an_id_and_repeated_rows(spark):
    words = " ".join(f"w{i}" for i in range(60))
    rows = [(None, words), (None, None), (None, words), (5, words), (5, words), (5, "other text"), (7, words), (8, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = [(r.doc_id, r.component_id) for r in simhash.near_duplicates(spark, docs).collect()]
    assert sorted(found, key=str) == sorted([(None, None)] * 3 + [(5, 5)] * 3 + [(7, 5), (8, 8)], key=str)
    kept = [tuple(r) for r in simhash.keep_one_per_group(spark, docs).collect()]
    assert sorted(kept, key=str) == sorted(rows[:4] + [rows[5], rows[7]], key=str)
    vectors = spark.createDataFrame([(None, [1.0, 2.0]), (3, [1.0, 2.0]), (3, [1.0, 2.0]), (4, [1.0, 2.01])], "vec_id long, embedding array<double>")
    links = [tuple(r) for r in embeddings.near_duplicates(spark, vectors).collect()]
    assert sorted(links, key=str) == sorted([(None, 0, None, True), (3, 2, 3, True), (3, 2, 3, True), (4, 2, 3, False)], key=str)


def test_large_groups_of_fingerprints_in_parts_miss_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "_PART_ROWS", 5)
    base = [f"w{i}" for i in range(300)]
    texts = [" ".join(base[:k] + ["changed"] + base[k + 1:]) for k in range(0, 300, 4)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in simhash.near_duplicates(spark, docs).collect()}
    prints = {k: r.fingerprint & (1 << 64) - 1 for k, r in found.items()}
    assert len(set(prints.values())) > 30
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    assert {k: r.component_id for k, r in found.items()} == smallest_reachable(prints, links)


def test_more_vectors_get_more_pivots_and_keep_their_links(spark):
    counts = [embeddings.pivot_count(n) for n in (0, 10**6, 10**8, 10**12)]
    assert counts == sorted(counts) and counts[0] == embeddings.MIN_PIVOTS < counts[2] < counts[3] == embeddings.MAX_PIVOTS
    rng = np.random.default_rng(8)
    base = rng.normal(size=(1500, 48))
    rows = np.concatenate((base, base[:500] + rng.normal(size=(500, 48)) * 0.4))
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    alike = int((unit @ unit.T >= 0.9).sum()) - len(rows)
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<double>")
    for pivots in (embeddings.MIN_PIVOTS, 1024):
        links = embeddings.near_duplicates(spark, vectors, pivots=pivots).agg({"n_links": "sum"}).first()[0]
        assert 0.9 * alike <= links <= alike
