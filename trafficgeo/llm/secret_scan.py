"""Secrets in texts: known credential patterns, and candidate strings of high entropy."""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficgeo.sources.tables import read_table

Span = tuple[int, int, str]

# Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "entropy")
_ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
_ASSIGN_VALUE = 12
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")

WINDOW = 20
# Character classes of candidate strings, with the least bits a character that their best window must have, for
# strings of at least each of _LENGTHS. About 99 of 100 random strings of that class and length have more.
_LENGTHS = (16, 18, 20, 24, 32, 40)
_CLASSES = ((re.compile(r"[0-9A-Fa-f]+"), (2.68, 2.78, 2.88, 3.02, 3.14, 3.26)), (re.compile(r"[0-9A-Za-z]+"), (3.32, 3.5, 3.6, 3.76, 3.86, 3.9)),
            (re.compile(r"[0-9A-Za-z+/_=-]+"), (3.32, 3.5, 3.62, 3.76, 3.86, 3.96)))
_CANDIDATE = re.compile(r"[0-9A-Za-z+/_=-]{16,}")
# Long strings that are no secrets: words without digits, digits alone, names and numbers joined by dashes, underscores
# or slashes, words and numbers run together, and UUIDs.
_ALLOWED = re.compile(r"[A-Za-z+/_=-]+|[0-9+/_=-]+|[A-Za-z][a-z]*[0-9]{0,4}(?:[_/-][A-Z]?[a-z]*[0-9]{0,4})*|[A-Za-z][a-z]{2,}(?:[A-Z][a-z]{2,}|[0-9]{1,4}(?![0-9]))*|"
                      r"[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}")
_COUNT_BITS = [0.0] + [n * math.log2(n) for n in range(1, WINDOW + 1)]


def highest_entropy(text: str, window: int = WINDOW) -> float:
    """The most bits of Shannon entropy a character in any window of the text, from counts kept while it slides."""
    counts: dict[str, int] = {}
    bits = most = 0.0
    for i, new in enumerate(text):
        n = counts[new] = counts.get(new, 0) + 1
        bits += _COUNT_BITS[n] - _COUNT_BITS[n - 1]
        if i >= window - 1:
            most = max(most, math.log2(window) - bits / window)
            old = text[i - window + 1]
            n = counts[old] = counts[old] - 1
            bits += _COUNT_BITS[n] - _COUNT_BITS[n + 1]
    return most


def pattern_spans(text: str) -> list[Span]:
    """Credential patterns: assignments to telling names, access keys, and long hexadecimal runs."""
    spans = [(m.start(), m.end(), "assign") for m in _ASSIGN.finditer(text) if len(m[1]) >= _ASSIGN_VALUE]
    if "AKIA" in text:
        spans += [(m.start(), m.end(), "access") for m in _ACCESS.finditer(text)]
    return spans + [(m.start(), m.end(), "hex") for m in _HEX.finditer(text)]


def entropy_spans(text: str, known: list[Span]) -> list[Span]:
    """Candidate strings outside the known spans with a window of high entropy for their character class."""
    found = []
    known = sorted(known)
    starts, ends = [a for a, _, _ in known], [0, *accumulate((b for _, b, _ in known), max)]
    for m in _CANDIDATE.finditer(text):
        own = m[0]
        if _ALLOWED.fullmatch(own) or ends[bisect_left(starts, m.end())] > m.start():
            continue
        least = next(bits for pattern, bits in _CLASSES if pattern.fullmatch(own))
        if highest_entropy(own, min(WINDOW, len(own))) >= least[bisect_right(_LENGTHS, len(own)) - 1]:
            found.append((m.start(), m.end(), "entropy"))
    return found


def listed(spans: list[Span]) -> str:
    """``kind:start:end`` of each span by start, then kind, joined by commas."""
    return ",".join(f"{kind}:{a}:{b}" for a, b, kind in sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1])))


def find_secrets(docs: DataFrame) -> DataFrame:
    """Secrets in every row: ``doc_id, n_assign, n_access, n_hex, base_sha256, spans``.

    Positions count code points, with an exclusive end. ``base_sha256`` digests the list of the pattern
    spans alone; ``spans`` also lists strings of high entropy. Null texts count as empty.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                text = text.as_py() or ""
                base = pattern_spans(text)
                kinds = [kind for _, _, kind in base]
                rows.append((*map(kinds.count, KINDS[:3]), hashlib.sha256(listed(base).encode()).hexdigest(), listed(base + entropy_spans(text, base))))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (*[pa.int64()] * 3, pa.string(), pa.string()), strict=True)] if rows else []
            if rows:
                yield pa.record_batch([batch["doc_id"], *columns], ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents."""
    return find_secrets(read_table(spark, folder, "documents"))
