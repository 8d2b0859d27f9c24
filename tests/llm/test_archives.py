"""Archives: round trips, payloads that look like records, and repeated payloads."""

import hashlib

import pytest

from taxilake.llm import warc
from taxilake.session import run_folder


def test_pages_come_back_from_small_blocks(spark):
    # A made-up page that quotes a whole record, and one that quotes only its mark.
    quoted = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    pages = [None, "", "short", "short", "é" * 60, "é" * 60, "é" * 60, quoted, quoted * 3 + "x" * 700, "WARC/1.1\r\nno header", "long " * 900]
    pages += [f"page {k} " * (k % 40) for k in range(60)] + [quoted + "WARC/1.0\r\n" * 9]
    rows = [(k, None if k == 4 else f"http://x/{k}\r\nWARC-Type: y", text, "extra") for k, text in enumerate(pages)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, digest string")
    path = run_folder(spark, "test-archives")
    warc.write_archives(df.repartition(2), path)
    first = {}
    for k, text in enumerate(pages):
        first.setdefault(text, k)
    for block_size in (170, 1000, 10**6):
        got = {int(r.record_id.removeprefix(warc.PAGE_ID)): r for r in warc.read_archives(spark, path, block_size).collect()}
        assert sorted(got) == list(range(len(pages)))
        for k, text in enumerate(pages):
            body, r = (text or "").encode(), got[k]
            copy = len(body) >= 100 and first[text] != k
            assert (r.record_type, r.payload_bytes) == ("revisit" if copy else "response", len(body))
            assert r.payload == (None if copy else body)
            assert r.refers_to == (f"{warc.PAGE_ID}{first[text]}" if copy else None)
            assert r.payload_digest == f"sha256:{hashlib.sha256(body).hexdigest()}"
            assert r.target_uri == (None if k == 4 else f"http://x/{k}%0D%0AWARC-Type: y")


def test_any_bytes_survive_and_pages_may_lack_an_id(spark):
    body = bytes(range(256)) * 2
    df = spark.createDataFrame([(None, None, body), (7, "u", body), (7, "u", body), (9, "v", body)], "page_id long, url string, html binary")
    path = run_folder(spark, "test-archives")
    warc.write_archives(df, path)
    got = sorted((r.record_id, r.record_type, r.refers_to, r.payload) for r in warc.read_archives(spark, path).collect())
    page = f"{warc.PAGE_ID}7"
    assert got == [
        (warc.PAGE_ID, "revisit", page, None), (page, "response", None, body), (page, "response", None, body), (f"{warc.PAGE_ID}9", "revisit", page, None)
    ]


def test_empty_and_broken_archives(spark, tmp_path):
    path = run_folder(spark, "test-archives")
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert warc.read_archives(spark, path).count() == 0
    whole = b"WARC/1.0\r\nWARC-Type: metadata\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    (tmp_path / "broken.warc").write_bytes(whole * 5 + whole[:-9])
    for block_size in (100, 10**6):
        with pytest.raises(Exception, match="no whole record at byte 295"):
            warc.read_archives(spark, str(tmp_path), block_size).count()


def test_pages_of_a_folder(spark, tmp_path):
    rows = [(1, "u", "x" * 100), (2, "v", "x" * 100), (3, None, None)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    got = warc.archived_pages(spark, str(tmp_path))
    assert dict(got.dtypes) | {"url": ""} == {
        "page_id": "bigint", "payload_bytes": "bigint", "payload_digest": "string", "record_type": "string", "refers_to": "bigint", "url": ""
    }
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert sorted(tuple(r)[:5] for r in got.collect()) == [
        (1, 100, digest("x" * 100), "response", None), (2, 100, digest("x" * 100), "revisit", 1), (3, 0, digest(""), "response", None)
    ]
