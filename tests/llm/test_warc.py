"""Archives survive the round trip through files and index."""

from __future__ import annotations

import glob
import gzip
import hashlib

from pyspark.sql import functions as F

from paneldash.llm import warc

BIG = "é" * 700
PAGES = [(1, "http://www.Example.com/a?b=1", BIG), (2, "http://www.example.com/a?b=1", BIG),
         (3, "https://x.org/", "small"), (4, "https://x.org/", "small"), (5, None, None),
         (6, "no url\r\nX: y", ""), (7, "http://é.net/€", "\r\n\r\n\0 body\0\r\n\r\n" * 200),
         (8, "http://a.b", BIG), (9, "http://a.b", "x" * 3_000_000), (None, "http://n", BIG),
         (10, "http://" + "l" * 500, "end")]


def archive(spark, rows, folder):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archives(warc.plan_records(pages.withColumn("key", F.lit(1))), f"{folder}/warc")
    warc.write_index(warc.list_captures(spark, f"{folder}/warc"), f"{folder}/index")
    return pages


def test_every_page_comes_back(spark, tmp_path):
    pages = archive(spark, PAGES, tmp_path)
    keys = pages.select(warc.url_key(F.col("url")).alias("key"))
    got = {r.page_id: r for r in warc.read_records(warc.lookup(keys, f"{tmp_path}/index")).collect()}
    assert len(got) == len(PAGES)
    for page, _, html in PAGES:
        body, row = (html or "").encode(), got[page]
        assert (row.payload_bytes, row.payload_digest) == (len(body), hashlib.sha1(body).hexdigest())
        refers = 8 if page in (1, 2) else None
        assert (row.record_type, row.refers_to) == ("revisit" if refers else "response", refers)
        assert refers or bytes(row.payload) == body


def test_files_are_plain_gzip_and_lookups_are_selective(spark, tmp_path):
    archive(spark, PAGES, tmp_path)
    text = b"".join(gzip.open(f).read() for f in glob.glob(f"{tmp_path}/warc/part-*"))
    assert text.count(b"WARC/1.1\r\n") == len(PAGES)
    one = spark.createDataFrame([("org,x)/",), ("org,none)/",)], "key string")
    found = warc.read_records(warc.lookup(one, f"{tmp_path}/index")).collect()
    assert sorted(r.page_id for r in found) == [3, 4]


def test_no_pages(spark, tmp_path):
    keys = archive(spark, [], tmp_path).select(F.col("url").alias("key"))
    assert warc.lookup(keys, f"{tmp_path}/index").count() == 0
