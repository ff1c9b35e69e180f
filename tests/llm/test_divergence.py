"""Source comparison against a plain count in Python, on texts made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import pytest

from trafficgeo.llm import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain_audit(rows, min_docs, top):
    texts, counts, out = defaultdict(Counter), defaultdict(Counter), set()
    for lang, source, text in rows:
        terms = [t.translate(LOWER) for t in TERM.findall(text or "")]
        texts[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
    for lang in texts:
        kept = [t for t, n in texts[lang].items() if n >= min_docs]
        own = {s: c for (other, s), c in counts.items() if other == lang}

        def shares(c, kept=kept):
            total = sum(c[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 1_000_000_000 * (c[t] + 2) // total for t in kept}

        p, q = {s: shares(c) for s, c in own.items()}, shares(sum(own.values(), Counter()))
        gap = lambda a, b: (a - b) ** 2 // (a + b)
        for s, c in own.items():
            pairs = sorted((-sum(gap(p[s][t], p[o][t]) for t in kept), o.encode()) for o in own if o != s)
            telling = sorted((-gap(p[s][t], q[t]), t.encode()) for t in kept if c[t] and p[s][t] > q[t])[:top]
            out |= {(lang, s, part, item.decode(), -v, i + 1) for part, found in (("pair", pairs), ("term", telling)) for i, (v, item) in enumerate(found)}
    return out


@pytest.mark.parametrize("cells", [divergence._BLOCK_CELLS, 50])
def test_equals_a_plain_count(spark, monkeypatch, cells):
    monkeypatch.setattr(divergence, "_BLOCK_CELLS", cells)
    rng = random.Random(4)
    words = ["Über", "über", "IT'S", "Zebra", "a1b", "ко", "Ко", " ", "x_y"] + [f"w{chr(97 + i)}" for i in range(20)]
    rows = [(rng.choice(["en", "de", None]), rng.choice(["a", "b", "c", "", None, "é"]), " ".join(rng.choice(words) for _ in range(rng.randint(0, 12))))
            for _ in range(150)] + [("xx", "only", "word"), ("yy", "a", None), ("yy", "b", ""), ("en", "a", None)]
    rows += rows[:20]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "lang string, source string, text string, term int, n int")
    got = [tuple(r) for r in divergence.audit_sources(spark, docs, 5, 3).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_audit(rows, 5, 3)


def test_no_rows(spark):
    assert divergence.audit_sources(spark, spark.createDataFrame([], "lang string, source string, text string")).count() == 0
