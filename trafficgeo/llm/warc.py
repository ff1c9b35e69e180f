"""Web pages as WARC archives with a two-level capture index over them."""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from urllib.parse import quote, urlsplit

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficgeo.config import materialize, work_dir
from trafficgeo.sources.tables import read_table

ARCHIVE_BYTES = 64 << 20
BLOCK_LINES = 1000
MIN_REVISIT_BYTES = 0
NO_PAGE_ID = (1 << 63) - 1  # stands in archives for a page without an id
CAPTURED_AT = "1970-01-01T00:00:00Z"
_COMPRESSION = 4
_CAPTURE = "url_key string, page_id long, archive string, offset long, length long"
_BLOCK = "first_key string, first_page long, file string, offset long, length long"


def url_key(url: str | None) -> str:
    """A URL with its host reversed, so that captures of one site and its parts sort together.

    Scheme, port, user and fragment are left out. A null or unreadable URL is its own key.
    """
    try:
        parts = urlsplit(url or "")
        host = ",".join(reversed((parts.hostname or "").split(".")))
    except ValueError:
        return quote(url, safe="/:?#[]@!$&'()*+,;=%")
    return quote(f"{host}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else ""), safe="/:?#[]@!$&'()*+,;=%")


def _files(folder: str) -> tuple[pa.fs.FileSystem, str]:
    if folder.startswith("file:/") and not folder.startswith("file://"):
        folder = folder.removeprefix("file:")
    return pa.fs.FileSystem.from_uri(folder)


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, captured_at: str = CAPTURED_AT) -> bytes:
    """A compressed WARC record: the payload as a response, or a revisit of the page that has the same one.

    A revisit keeps the HTTP headers, with the full payload's length, but not the payload.
    """
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {captured_at}",
            f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    if url is not None:
        head.append("WARC-Target-URI: " + quote(url, safe="/:?#[]@!$&'()*+,;=%"))
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n", _COMPRESSION, mtime=0)


def parse_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers (names in lower case) and payload of a compressed record."""
    def fields(head: bytes) -> dict[str, str]:
        lines = head.decode().split("\r\n")[1:]
        return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}

    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    warc = fields(head)
    http, _, payload = rest[: int(warc["content-length"])].partition(b"\r\n\r\n")
    return warc, fields(http), payload


def _page_id() -> Column:
    return F.coalesce(F.col("page_id").cast("long"), F.lit(NO_PAGE_ID)).alias("page_id")


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Write a record per row of ``page_id, url, html`` to archives in ``folder``; returns where each lies.

    Of the pages with equal payloads of at least ``min_revisit_bytes``, that with the smallest id is a
    response and the others revisit it. Null pages are empty. Rows without an id come last. A task that runs again writes new
    files, and only files of tasks that ended are in the result.
    """
    spark = pages.sparkSession
    payload = F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8")
    digests = materialize(spark, pages.select(_page_id(), F.sha1(payload).alias("digest"), F.octet_length(payload).alias("size")), "page-digests")
    first = (digests.filter(F.col("size") >= min_revisit_bytes).groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
             .filter("n > 1").select("digest", "first"))
    revisits = (digests.join(first, "digest").filter("page_id > first")
                .select(F.col("page_id").alias("_page"), F.col("digest").alias("_digest"), F.col("first").alias("refers_to")).distinct())
    rows = (pages.select(_page_id(), F.col("url").cast("string").alias("url"), payload.alias("payload"))
            .join(revisits, (F.col("page_id") == F.col("_page")) & (F.sha1("payload") == F.col("_digest")), "left").drop("_page", "_digest"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = _files(folder)
        out, name, at = None, "", 0
        for batch in batches:
            found = []
            for page_id, url, html, refers_to in zip(*(batch[c].to_pylist() for c in ("page_id", "url", "payload", "refers_to")), strict=True):
                if out is None or at >= ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    name, at = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = files.open_output_stream(f"{path}/{name}", compression=None)
                data = record(page_id, url, html, refers_to)
                out.write(data)
                found.append((url_key(url), page_id, name, at, len(data)))
                at += len(data)
            yield _rows(found, _CAPTURE)
        if out is not None:
            out.close()

    files, path = _files(folder)
    files.create_dir(path)
    return materialize(spark, rows.mapInArrow(run, _CAPTURE), "captures")


def _rows(rows: list[tuple], schema: str) -> pa.RecordBatch:
    names, kinds = zip(*(c.split() for c in schema.split(", ")), strict=True)
    types = [pa.int64() if k == "long" else pa.string() for k in kinds]
    return pa.record_batch([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], list(names))


def write_index(captures: DataFrame, folder: str, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Sort captures by URL key into compressed blocks, and return the sparse directory: a row per block."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = _files(folder)
        name, lines, blocks, at = f"{uuid.uuid4().hex}.cdx.z", [], [], 0
        with files.open_output_stream(f"{path}/{name}", compression=None) as out:
            def flush() -> None:
                nonlocal at
                data = zlib.compress("\n".join("\t".join(map(str, line)) for line in lines).encode())
                blocks.append((lines[0][0], lines[0][1], name, at, len(data)))
                out.write(data)
                at += len(data)
                lines.clear()

            for batch in batches:
                for line in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    lines.append(line)
                    if len(lines) == block_lines:
                        flush()
            if lines:
                flush()
        yield _rows(blocks, _BLOCK)

    files, path = _files(folder)
    files.create_dir(path)
    ordered = captures.repartitionByRange("url_key", "page_id").sortWithinPartitions("url_key", "page_id")
    return materialize(captures.sparkSession, ordered.mapInArrow(run, _BLOCK), "block-directory")


def _directories(directory: DataFrame, folder: str) -> list[tuple[str, int, str]]:
    """Write each index file's part of the directory beside it; returns the files in key order, one row each."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = _files(folder)
        name = out = None
        for batch in batches:
            firsts = []
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if row[2] == name:  # a file's rows may go on in the next batch
                    out.write(b"\n")
                else:
                    if out is not None:
                        out.close()
                    name = row[2]
                    out = files.open_output_stream(f"{path}/{name}.directory", compression=None)
                    firsts.append(row)
                out.write("\t".join(map(str, row)).encode())
            yield _rows(firsts, _BLOCK)
        if out is not None:
            out.close()

    ordered = directory.repartition("file").sortWithinPartitions("file", "offset")
    found = ordered.mapInArrow(run, _BLOCK).groupBy("file").agg(F.min(F.struct("first_key", "first_page")).alias("k")).collect()
    return sorted((r.k.first_key, r.k.first_page, r.file) for r in found)


def look_up(wanted: DataFrame, directory: DataFrame, folder: str) -> DataFrame:
    """Every capture of the wanted ``page_id, url`` rows once, found in the index alone.

    Index files, then blocks, are found by binary search over their first keys; one block is then read by
    its range and searched in turn. Wanted rows come in key order, so each block is read once a task.
    """
    tops = wanted.sparkSession.sparkContext.broadcast(_directories(directory, folder))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = _files(folder)
        file = block = before = None
        blocks: list = []
        lines: list = []
        for batch in batches:
            found = []
            for key, page_id in zip(batch["url_key"].to_pylist(), batch["page_id"].to_pylist(), strict=True):
                own = (key, page_id)
                at = bisect_right(tops.value, own, key=lambda r: r[:2]) - 1
                if at < 0 or own == before:
                    continue
                before = own
                if file != tops.value[at][2]:
                    file, block = tops.value[at][2], None
                    with files.open_input_file(f"{path}/{file}.directory") as source:
                        blocks = [(k, int(p), int(a), int(n)) for k, p, _, a, n in (r.split("\t") for r in source.read().decode().split("\n"))]
                # captures of one key may begin at the end of the block before the first that starts with it
                for at in range(max(0, bisect_left(blocks, own, key=lambda r: r[:2]) - 1), bisect_right(blocks, own, key=lambda r: r[:2])):
                    if block != at:
                        block = at
                        with files.open_input_file(f"{path}/{file}") as source:
                            source.seek(blocks[at][2])
                            rows = zlib.decompress(source.read(blocks[at][3])).decode().split("\n")
                        lines = [(k, int(p), name, int(a), int(n)) for k, p, name, a, n in (r.split("\t") for r in rows)]
                    found += lines[bisect_left(lines, own, key=lambda r: r[:2]) : bisect_right(lines, own, key=lambda r: r[:2])]
            yield _rows(found, _CAPTURE)

    def keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"url_key": pa.array(map(url_key, batch["url"].to_pylist()), pa.string()), "page_id": batch["page_id"]})

    keyed = wanted.select(_page_id(), F.col("url").cast("string").alias("url")).mapInArrow(keys, "url_key string, page_id long")
    return keyed.repartitionByRange("url_key", "page_id").sortWithinPartitions("url_key", "page_id").mapInArrow(run, _CAPTURE)


def read_records(captures: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """The records at the captures' places: ``page_id, payload_bytes, payload_digest, record_type, refers_to``
    and, if asked for, ``payload`` (null for revisits)."""
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = _files(folder)
        name = source = None
        for batch in batches:
            found, payloads = [], []
            for archive, offset, length in zip(*(batch[c].to_pylist() for c in ("archive", "offset", "length")), strict=True):
                if archive != name:
                    name, source = archive, files.open_input_file(f"{path}/{archive}")
                source.seek(offset)
                warc, http, payload = parse_record(source.read(length))
                of = warc.get("warc-refers-to")
                page_id = int(warc["warc-record-id"][10:-1])
                found.append((None if page_id == NO_PAGE_ID else page_id, int(http["content-length"]), warc["warc-payload-digest"].removeprefix("sha1:"), warc["warc-type"], int(of[10:-1]) if of else None))
                payloads.append(None if of else payload)
            rows = _rows(found, schema)
            yield rows.append_column("payload", pa.array(payloads, pa.binary())) if with_payload else rows

    ordered = captures.repartition("archive").sortWithinPartitions("archive", "offset")
    return ordered.mapInArrow(run, schema + ", payload binary" * with_payload)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, index them, and read each page's record back through the index."""
    pages = read_table(spark, folder, "pages")
    archives, index = work_dir(spark, "archives"), work_dir(spark, "capture-index")
    directory = write_index(write_archives(pages, archives), index)
    return read_records(look_up(pages, directory, index), archives, with_payload=False)
