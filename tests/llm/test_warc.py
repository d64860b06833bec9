import gzip
import hashlib
from collections import defaultdict

import pytest

from tally.llm import warc


def expected(pages):
    payloads = {page_id: (html or "").encode() for page_id, html in pages}
    first = defaultdict(list)
    for page_id, payload in payloads.items():
        first[payload].append(page_id)
    rows = []
    for page_id, payload in payloads.items():
        least = min(first[payload])
        revisit = len(payload) >= 100 and least != page_id
        kind = "revisit" if revisit else "response"
        rows.append((page_id, len(payload), hashlib.sha256(payload).hexdigest(), kind, least if revisit else None))
    return sorted(rows)


def test_stored_pages_come_back_whole(spark, small_dir):
    pages = spark.read.parquet(f"{small_dir}/pages.parquet").select("page_id", "html").collect()
    assert sorted(map(tuple, warc.archive_pages(spark, small_dir).collect())) == expected(map(tuple, pages))


@pytest.mark.parametrize("segment_bytes", [60, 1000, 1 << 20])
def test_payloads_survive_segments_and_copies(spark, out, segment_bytes):
    long = "é\r\n\r\nWARC/1.1\r\n0\r\n\r\n" * 700
    pages = [(3, long), (2, long), (9, long), (4, None), (5, ""), (6, "x" * 99), (7, "x" * 99), (8, "y" * 100), (1, "y" * 100)]
    rows = [(i, f"http://a.example/{i}\r\nX: 1" if i % 2 else None, html, "extra") for i, html in pages]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string, digest string")
    warc.write_archives(frame, out + "/archives", segment_bytes)
    read = warc.read_archives(spark, out + "/archives").collect()
    wanted = expected(pages)
    assert sorted((int(r.page_id), r.payload_bytes, r.digest, r.record_type, r.refers_to and int(r.refers_to)) for r in read) == wanted
    html = dict(pages)
    assert all(r.payload.decode() == (html[int(r.page_id)] or "") for r in read if r.record_type == "response")


def test_repeated_and_unnamed_pages(spark, out):
    rows = [(1, None, "z" * 200)] * 2 + [(None, None, "z" * 200), (None, None, "w" * 200), (None, None, "w" * 200)]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), out + "/a")
    found = sorted((r.page_id or "", r.record_type, r.refers_to or "") for r in warc.read_archives(spark, out + "/a").collect())
    assert found == [("", "response", ""), ("", "response", ""), ("", "revisit", "1"), ("1", "response", ""), ("1", "response", "")]


def test_responses_that_are_not_whole_have_no_payload(spark, tmp_path):
    page = {"page_id": 1, "url": None, "digest": "d", "refers_to": None, "payload": b"p" * 500}
    records = [r + b"\r\n\r\n" for r in warc.page_records(page, "2020-01-01T00:00:00Z", 200)]
    (tmp_path / "whole.warc.gz").write_bytes(b"".join(gzip.compress(r) for r in records[::-1]))
    page["page_id"] = 2
    records = [r + b"\r\n\r\n" for r in warc.page_records(page, "2020-01-01T00:00:00Z", 200)]
    (tmp_path / "missing.warc").write_bytes(b"".join(records[:1] + records[2:]))
    rows = {r.page_id: r.payload for r in warc.read_archives(spark, str(tmp_path)).collect()}
    assert rows == {"1": b"p" * 500, "2": None}


def test_an_empty_table(spark, out):
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), out + "/a")
    assert warc.read_archives(spark, out + "/a").collect() == []
