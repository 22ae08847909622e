"""Archives read back against the pages they were written from."""

import base64
import gzip
import hashlib
import os

from funnelscope.llm import warc
from funnelscope.session import scratch_path

SCHEMA = "page_id long, url string, html string, digest int"


def _digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def test_round_trip(spark, sf0001):
    odd = [(-1, "http://a/\r\nX: y", "<p>é\r\n\r\nWARC/1.1\r\n", None), (-2, None, None, None), (-3, "http://c", "", None),
           (-4, "http://d", "<p>é\r\n\r\nWARC/1.1\r\n", None), (-5, "u", "x" * 3_000_000, None), (None, "u", "", None)]
    pages = spark.createDataFrame(odd, SCHEMA).union(
        spark.read.parquet(f"{sf0001}/pages.parquet").selectExpr("page_id", "url", "html", "1"))
    expected = {r.page_id: (r.html or "").encode() for r in pages.collect()}
    firsts = {}
    for page_id, payload in expected.items():
        firsts[payload] = min(firsts.get(payload, 10**9), 10**9 if page_id is None else page_id)
    folder = scratch_path(spark, "warc")
    index = warc.write_archives(pages, folder)
    rows = {r.page_id: r for r in warc.read_archives(index).collect()}
    assert rows.keys() == expected.keys() and index.count() == len(expected)
    for page_id, payload in expected.items():
        row, first = rows[page_id], firsts[payload]
        assert row.payload_digest == _digest(payload)
        assert (row.record_type, row.payload, row.refers_to) == (
            ("response", payload, None) if page_id == first else ("revisit", None, first))

    # Every member of an archive is a whole record.
    for entry in index.limit(5).collect():
        with open(entry.archive.removeprefix("file:"), "rb") as file:
            file.seek(entry.offset)
            assert gzip.decompress(file.read(entry.length)).startswith(b"WARC/1.1\r\n")
    assert os.path.isdir(f"{folder}/streams".removeprefix("file:"))


def test_short_payloads_and_no_pages(spark):
    pages = spark.createDataFrame([(1, "u", "ab", 0), (2, "u", "ab", 0), (3, "u", "abcdef", 0), (4, "u", "abcdef", 0)], SCHEMA)
    index = warc.write_archives(pages, scratch_path(spark, "warc"), least_bytes=4)
    assert {(r.page_id, r.refers_to) for r in warc.read_archives(index).collect()} == {(1, None), (2, None), (3, None), (4, 3)}
    assert warc.read_archives(warc.write_archives(pages.where("page_id = 9"), scratch_path(spark, "warc"))).collect() == []
