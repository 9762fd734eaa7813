"""Archives of made-up pages: every payload comes back, and lookups read only what they name."""

from __future__ import annotations

import base64
import gzip
import hashlib

from aquifer.llm import archives
from aquifer.llm.archives import archived_pages, build_index, captures, indexed_records, url_key, write_archives
from aquifer.llm.files import read_files
from aquifer.llm.tables import prepare, work_path

SCHEMA = "page_id long, url string, html string, sha1 string, first int"
PAGES = [
    (1, "http://www.example.com/a?x=1", "<p>same</p>"), (5, "https://b.example.com/", "<p>same</p>"),
    (3, "http://example.com/a?x=1#part", "<p>Ünïcode 中</p>\r\n\r\nWARC/1.1\r\n"), (2, None, None), (4, "", ""),
    (6, "http://[bad", "<p>1</p>"), (7, "http://example.org/with space\nline", "x" * 300_000), (7, "u", "x" * 300_000),
    (8, "http://example.com/a", "<p>2</p>"), (None, "http://example.net", "<p>3</p>"),
]


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def table(spark, rows):
    prepare(spark)
    return spark.createDataFrame([(*r, "s", 1) for r in rows], SCHEMA)


def test_every_page_comes_back(spark, monkeypatch):
    monkeypatch.setattr(archives, "FILE_BYTES", 500)
    monkeypatch.setattr(archives, "BLOCK_LINES", 2)
    found = archived_pages(table(spark, PAGES)).collect()
    refers = {1: 5, 2: 4}
    expected = [
        (p, len((h or "").encode()), digest(h), "revisit" if p in refers else "response", refers.get(p)) for p, _, h in PAGES
    ]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))
    assert archived_pages(table(spark, [])).collect() == []


def test_lookup_by_url_and_valid_gzip(spark, monkeypatch):
    monkeypatch.setattr(archives, "BLOCK_LINES", 2)
    stored, index = work_path(spark, "test-archives"), work_path(spark, "test-index")
    write_archives(table(spark, PAGES), stored)
    build_index(spark, stored, index)
    found = captures(spark, index, "http://example.com/a?x=1")
    assert sorted(r.headers["WARC-Record-ID"] for r in found) == ["<urn:page:1>", "<urn:page:3>"]
    assert [r.payload.decode() for r in found if r.headers["WARC-Type"] == "response"] == [PAGES[2][2]]
    assert captures(spark, index, "http://example.com/none") == []
    assert sum(gzip.decompress(r.content).count(b"WARC-Type") for r in read_files(spark, stored).collect()) == len(PAGES)


def test_a_table_of_urls_is_looked_up_by_byte_ranges(spark, monkeypatch):
    monkeypatch.setattr(archives, "BLOCK_LINES", 2)
    stored, index = work_path(spark, "test-archives"), work_path(spark, "test-index")
    # Many captures of one URL fill several blocks.
    write_archives(table(spark, PAGES + [(n, None, f"<p>{n}</p>") for n in range(20, 27)]), stored)
    build_index(spark, stored, index)
    # Damage one record in its place: a lookup of other URLs must not come across it.
    places = archives.capture_places(spark, index, spark.createDataFrame([("http://example.com/a",)], "url string"))
    [(path, offset, length)] = places.collect()
    with open(path.removeprefix("file:"), "r+b") as file:
        file.seek(offset)
        file.write(bytes(length))
    urls = [("http://example.com/a?x=1",), ("http://example.com/a?x=1",), (None,), ("http://example.com/none",)]
    found = indexed_records(spark, stored, index, spark.createDataFrame(urls, "url string")).collect()
    assert sorted(r.page_id for r in found) == [1, 2, 3, 4, *range(20, 27)]


def test_a_store_without_range_reads_gives_the_same_records(spark, monkeypatch):
    stored, index = work_path(spark, "test-archives"), work_path(spark, "test-index")
    write_archives(table(spark, PAGES), stored)
    build_index(spark, stored, index)
    urls = spark.createDataFrame([("http://example.com/a?x=1",), (None,)], "url string")
    ranges = sorted(map(str, indexed_records(spark, stored, index, urls).collect()))
    monkeypatch.setattr(archives, "qualified", lambda spark, path: f"store:{path}")
    assert sorted(map(str, indexed_records(spark, stored, index, urls).collect())) == ranges


def test_url_keys_sort_by_host_from_the_right():
    assert url_key("http://user@www.blog.Example.com:80/x?q=1#f") == "com,example,blog)/x?q=1"
    assert url_key("https://example.com") == "com,example)/"
