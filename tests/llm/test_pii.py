"""All addresses, card, phone and account numbers here are made up for the tests."""

import hashlib
import random
import re
import time

from trafficgeo.llm import pii

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_search(text):
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in m[0].split(".")),
                    "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]:
                found.append((kind, m.start(), m.end()))
    return found


def test_spans_equal_a_plain_search():
    rng = random.Random(2)
    bits = ["a", "1", "0", "9", ".", "@", "+", " ", "-", "(", ")", "25", "é", "x.y", "55.", "1234", "4111", "a@b.c", "+1 "]
    seen = set()
    for _ in range(30_000):
        text = "".join(rng.choice(bits) for _ in range(rng.randint(0, 40)))
        want = plain_search(text)
        assert [s[:3] for s in pii.personal_spans(text) if s[0] in PATTERNS] == want, text
        seen |= {kind for kind, _, _ in want}
    assert seen == set(PATTERNS)


def test_checksums_and_words_nearby_decide():
    def kinds(text):
        return [(kind, text[a:b]) for kind, a, b, _ in pii.personal_spans(text)]

    assert kinds("IBAN DE89 3704 0044 0532 0130 00 THIS IS IT") == [("iban", "DE89 3704 0044 0532 0130 00")]
    assert kinds("IBAN DE88 3704 0044 0532 0130 00") == []
    assert kinds("my amex card 3782 822463 10005") == [("short_card", "3782 822463 10005")] and kinds("count 3782 822463 10005 of") == []
    assert kinds("call 030 123 4567 today") == [("local_phone", "030 123 4567")] and kinds("between 030 123 4567 things") == []
    near, far = pii.personal_spans("phone +1 (555) 555-0100"), pii.personal_spans("order +1 (555) 555-0100")
    assert near[0][3] > far[0][3] and near[0][:3] == far[0][:3]


def test_long_texts_take_little_time():
    start = time.time()
    for text in ("a" * 1_000_000, "1" * 1_000_000, "+1(" * 300_000, "a@" * 500_000, "1 " * 500_000, "AB12 " * 100_000, "12-" * 100_000):
        pii.personal_spans(text)
    assert time.time() - start < 30


def test_rows_of_any_kind(spark):
    docs = spark.createDataFrame([(1, "é a.b@c.org", "x"), (1, "é a.b@c.org", "x"), (None, "10.0.0.1", None), (2, None, None), (3, "", None)], "doc_id long, text string, found string")
    got = [(r.doc_id, [tuple(s)[:3] for s in r.found]) for r in pii.find_personal_data(docs).collect()]
    assert got == [(1, [("email", 2, 11)])] * 2 + [(None, [("ip", 0, 8)]), (2, []), (3, [])]
    assert pii.find_personal_data(docs.limit(0)).count() == 0


def test_digests_of_all_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = pii.document_personal_data(spark, folder).collect()
    assert {r.doc_id for r in rows} == set(texts) and sum(r.n_card for r in rows) > 0
    for r in rows:
        want = plain_search(texts[r.doc_id])
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(sum(k == kind for k, _, _ in want) for kind in PATTERNS)
        assert r.base_sha256 == hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in want).encode()).hexdigest()
        assert len(r.scores) == len([s for s in r.spans.split(",") if s])
