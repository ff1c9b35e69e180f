"""Personal data in texts: patterns propose spans, checksums confirm them, and words nearby adjust their scores."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficgeo.sources.tables import read_table

# Kinds in the order in which they are listed. Spans of the first four are always reported, the others only with
# a score of at least MIN_SCORE.
PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, "iban", "short_card", "local_phone")
MIN_SCORE = 0.5
_PRIOR = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.8, "short_card": 0.4, "local_phone": 0.25}

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_HOST = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_DIGIT_CHAIN = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
_LOCAL_PHONE = re.compile(r"(?<![\w+.])\(?0?[0-9]{2,5}\)?(?:[\x20./-]{1,2}[0-9]{2,5}){1,4}(?![\w.])")
# Digits that card numbers shorter than 16 digits begin with, by length.
_SHORT_CARD_STARTS = {13: ("4",), 14: ("30", "36", "38"), 15: ("34", "37")}

_NEAR = 40
_SUPPORT = 0.3
# Words that make a kind likelier when they stand nearby, and words that speak for another meaning of a number.
_CONTEXT = {
    "email": r"e-?mail|contact|kontakt|contacto|courriel|correo",
    "ip": r"ip|address|adresse|host|server|client|login",
    "card": r"card|credit|visa|mastercard|karte|kreditkarte|carte|tarjeta",
    "phone": r"phone|tel|call|mobile|fax|telefon|handy|t[ée]l[ée]phone|tel[ée]fono|m[óo]vil",
    "iban": r"iban|bank|account|konto|compte|cuenta",
}
_CONTEXT["short_card"], _CONTEXT["local_phone"] = _CONTEXT["card"] + "|amex|diners", _CONTEXT["phone"]
_SUPPORTING = {kind: re.compile(rf"(?<!\w)(?:{words})(?!\w)", re.IGNORECASE) for kind, words in _CONTEXT.items()}
_OPPOSING = re.compile(r"(?<!\w)(?:version|invoice|order|isbn|rechnung|facture|factura|page|section)(?!\w)", re.IGNORECASE)


def passes_luhn(digits: str) -> bool:
    """The digits' weighted sum, every second one from the right doubled, ends in zero."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def passes_mod97(iban: str) -> bool:
    """The number formed by an IBAN, its first four characters moved to the end, leaves 1 when divided by 97."""
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses found from their ``@``, so that long runs of letters are not searched from each letter anew."""
    end = 0
    at = text.find("@")
    while at >= 0:
        host = _HOST.match(text, at + 1)
        if host:
            start = at
            while start > end and text[start - 1] in _LOCAL_PART:
                start -= 1
            if start < at:
                end = host.end()
                yield start, end
        at = text.find("@", max(at + 1, end))


def _proposals(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans whose form and checksum fit their kind, leftmost first within each kind."""
    for start, end in _emails(text):
        yield "email", start, end
    for m in _IP.finditer(text):
        parts = [p.lstrip("0") for p in m[0].split(".")]
        if all(len(p) < 3 or (len(p) == 3 and p <= "255") for p in parts):
            yield "ip", m.start(), m.end()
    for m in _DIGIT_CHAIN.finditer(text):
        if m.end() - m.start() >= 13:
            digits = m[0].replace(" ", "").replace("-", "")
            starts = _SHORT_CARD_STARTS.get(len(digits))
            if (16 <= len(digits) <= 19 or (starts and digits.startswith(starts))) and passes_luhn(digits):
                yield "short_card" if starts else "card", m.start(), m.end()
    for m in _PHONE.finditer(text):
        if 8 <= sum(map(str.isdigit, m[0])) <= 15:
            yield "phone", m.start(), m.end()
    for m in _IBAN.finditer(text):
        # capitals after the number may look like more groups of it: the longest part that the checksum confirms counts
        end = m.end()
        while end > m.start():
            iban = text[m.start():end].replace(" ", "")
            if len(iban) < 15:
                break
            if len(iban) <= 34 and passes_mod97(iban):
                yield "iban", m.start(), end
                break
            end = text.rfind(" ", m.start(), end)
    for m in _LOCAL_PHONE.finditer(text):
        if 7 <= sum(map(str.isdigit, m[0])) <= 12:
            yield "local_phone", m.start(), m.end()


def personal_spans(text: str) -> list[tuple[str, int, int, float]]:
    """``kind, start, end, score`` of the personal data in one text, by kind as listed in ``KINDS``, then start."""
    found, taken = [], set()
    for kind, start, end in _proposals(text):
        around = text[max(0, start - _NEAR):start] + "\n" + text[end:end + _NEAR]
        score = _PRIOR[kind]
        if _SUPPORTING[kind].search(around):
            score += _SUPPORT
        if _OPPOSING.search(around):
            score -= _SUPPORT
        if kind in PATTERN_KINDS:
            taken.add(end)
        elif score < MIN_SCORE or end in taken:
            continue
        found.append((kind, start, end, round(min(1.0, max(0.0, score)), 2)))
    return found


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, found`` of every row: the personal data in its text, an array of ``kind, start, end, score``.

    E-mail addresses, IP addresses, card numbers of 16 to 19 digits and international phone numbers are always
    reported. IBANs, shorter card numbers and phone numbers without a country code need a score of ``MIN_SCORE``,
    which most of them only reach with a telling word nearby. Card numbers must pass the Luhn check, and IBANs leave
    1 when divided by 97. Positions count code points, with an exclusive end. The array is ordered by kind, then start.

    Whole texts are searched, in time that grows with their length. Null texts count as empty and have an empty
    array, repeated rows are reported each, rows without an id keep a null one, and an empty table gives no rows.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [[dict(zip(("kind", "start", "end", "score"), s, strict=True)) for s in personal_spans(text.as_py() or "")]
                    for text in batch["text"]]
            yield pa.record_batch([batch["doc_id"], pa.array(rows, pa.list_(span))], ["doc_id", "found"])

    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    kept = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(run, f"doc_id {kept}, found array<struct<kind string, start long, end long, score double>>")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents: ``doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans, scores``.

    ``spans`` lists each span as ``kind:start:end``, joined by commas, and ``scores`` their scores in the same order.
    ``base_sha256`` digests the list of the four kinds that are always reported.
    """
    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds):
        return F.filter("found", lambda s: s["kind"].isin(*kinds))

    base = of(*PATTERN_KINDS)
    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in PATTERN_KINDS]
    return find_personal_data(read_table(spark, folder, "documents")).select(
        "doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"), F.col("found.score").alias("scores"))
