import base64
import hashlib

from trafficgeo.llm import warc


def test_keys_sort_by_reversed_host():
    assert warc.url_key("https://u@www.Example.org:80/a b?q=1#f") == "org,example,www)/a%20b?q=1"
    assert warc.url_key(None) == ")/" and warc.url_key("http://[bad") == "http://[bad"


def test_pages_read_back_through_the_index(spark, scratch):
    html = {1: "<p>é</p>", 2: None, 3: "<p>é</p>", 4: "x" * 100_000, 5: "", 6: "<p>é</p>", 7: "\r\n\r\n"}
    urls = {1: "http://a.org/1", 2: None, 3: "http://a.org/1", 4: "http://b.a.org/\n x\t", 5: "", 6: "http://[bad", 7: "http://a.org/1"}
    pages = spark.createDataFrame([(k, urls[k], v, 0) for k, v in html.items()], "page_id long, url string, html string, offset int")
    directory = warc.write_index(warc.write_archives(pages, f"{scratch}/archives"), f"{scratch}/index", block_lines=2)
    found = {r.page_id: r for r in warc.read_records(warc.look_up(pages, directory, f"{scratch}/index"), f"{scratch}/archives").collect()}
    assert len(found) == len(html)
    first = {}
    for k, text in html.items():
        payload = (text or "").encode()
        same = first.setdefault(payload, k)
        r = found[k]
        assert r.payload_bytes == len(payload) and r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (r.record_type, r.refers_to) == (("response", None) if same == k else ("revisit", same))
        assert r.payload == (payload if same == k else None)
    other = spark.createDataFrame([(1, "http://nowhere.org/")], "page_id long, url string")
    assert warc.look_up(other, directory, f"{scratch}/index").count() == 0
    none = warc.write_index(warc.write_archives(pages.limit(0), f"{scratch}/none"), f"{scratch}/none-index")
    assert warc.look_up(pages, none, f"{scratch}/none-index").count() == 0


def test_repeated_and_missing_page_ids(spark, scratch):
    rows = [(None, None, None), (None, "http://a.org/", "<p>x"), (3, "http://a.org/", "<p>x"), (3, "http://a.org/", "<p>x"), (3, "http://a.org/", "<p>other"), (4, "http://a.org/", "<p>x")]
    rows += [(3, "http://a.org/", f"<p>{k}") for k in range(9)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    directory = warc.write_index(warc.write_archives(pages, f"{scratch}/archives"), f"{scratch}/index", block_lines=2)
    found = warc.read_records(warc.look_up(pages, directory, f"{scratch}/index"), f"{scratch}/archives").collect()
    told = sorted(((r.page_id, r.refers_to, None if r.payload is None else bytes(r.payload).decode()) for r in found), key=str)
    assert told == sorted([(None, None, ""), (None, 3, None), (4, 3, None), (3, None, "<p>other")]
                          + [(3, None, "<p>x")] * 2 + [(3, None, f"<p>{k}") for k in range(9)], key=str)


def test_directory_longer_than_a_batch(spark, scratch):
    pages = spark.createDataFrame([(k, f"http://a.org/{k}", f"<p>{k}") for k in range(40)], "page_id long, url string, html string")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    try:
        directory = warc.write_index(warc.write_archives(pages, f"{scratch}/archives"), f"{scratch}/index", block_lines=1)
        found = warc.look_up(pages, directory, f"{scratch}/index").collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert sorted(r.page_id for r in found) == list(range(40))
