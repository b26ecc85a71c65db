import base64
import gzip
import hashlib
from pathlib import Path

from sparktab.llm import warc
from sparktab.session import job_dir

PAGES = [
    (1, "http://www.example.com/a?b=1#c", "<p>one</p>"), (2, "https://example.com/", "<p>two</p>"),
    (3, "http://www.example.com/a?b=1", "<p>one</p>"), (4, None, "\r\n\r\nWARC/1.1\r\n\r\n"), (5, "http://[bad", None),
    (6, "", ""), (7, "http://example.org/ü\r\n x", "é" * 100_000), (8, "http://example.org/z", "<p>one</p>"),
]


def archive(spark, rows):
    pages, folder = spark.createDataFrame(rows, "page_id long, url string, html string"), job_dir(spark, "warc-test")
    entries = warc.write_archives(pages, folder)
    return pages, entries, warc.write_index(entries, folder), folder


def test_pages_come_back_through_the_index(spark, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK_ENTRIES", 2)
    pages, entries, parts, folder = archive(spark, PAGES)
    out = {r.page_id: r for r in warc.lookup(pages.select("url"), parts, folder).collect()}
    assert len(out) == entries.count() == len(PAGES)
    for page, url, html in PAGES:
        data, r = (html or "").encode(), out[page]
        assert (r.url or None, r.payload_bytes) == (url or None, len(data))
        assert r.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        first = {3: 1, 8: 1, 6: 5}.get(page)
        assert (r.record_type, r.refers_to) == (("revisit", first) if first else ("response", None))
        assert r.payload == (None if first else data)


def test_lookup_returns_only_what_is_asked_for(spark):
    _, _, parts, folder = archive(spark, PAGES)
    ask = spark.createDataFrame([("https://EXAMPLE.com",), ("http://www.example.com/a?b=1",), ("http://nowhere/",)], "u string")
    assert sorted(r.page_id for r in warc.lookup(ask, parts, folder).collect()) == [1, 2, 3]


def test_archives_are_plain_warc_files(spark):
    folder = archive(spark, PAGES[:2])[3]
    data = b"".join(gzip.decompress(p.read_bytes()) for p in Path(folder.removeprefix("file:")).glob("archives/*.warc.gz"))
    assert data.count(b"WARC/1.1\r\nWARC-Type: response\r\n") == 2 and data.endswith(b"\r\n\r\n")


def test_an_empty_table(spark):
    pages, entries, parts, folder = archive(spark, [])
    assert parts == [] and entries.count() == warc.lookup(pages.select("url"), parts, folder).count() == 0


def test_url_keys_keep_a_site_together():
    assert warc.url_key("HTTPS://User@Blog.Example.com:8080/p?q#f") == "com,example,blog:8080)/p?q"
