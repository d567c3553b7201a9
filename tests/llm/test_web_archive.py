"""Archives give back what was written, and broken ones are refused."""

from __future__ import annotations

import base64
import hashlib
import io

import pytest

from qalens.llm.web_archive import frames, parsed, read_archives, record_bytes, write_archive, write_archives


def test_round_trip(spark, tmp_path):
    pages = [(1, "http://a/ b%", "<p>é</p>"), (2, None, None), (3, "http://c", ""), (4, "http://d", "<p>é</p>"),
             (5, "u:\r\nX-Bad: 1", "\r\n\r\nWARC/1.1"), (6, "http://e", "y" * 3_000_000)]
    pages += [(i, f"http://host/{i}", f"<html>page {i % 40} " + "words and words " * 50) for i in range(10, 200)]
    frame = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, payload string")
    archives = write_archives(frame.repartition(2), f"file://{tmp_path}/warc", limit=2000)
    assert archives.count() > 2
    first = {}
    for page, _, html in pages:
        first.setdefault(html or "", page)
    got = {r.page_id: r for r in read_archives(archives).collect()}
    assert len(got) == len(pages)
    for page, url, html in pages:
        row, data = got[page], (html or "").encode()
        assert row.url == url and row.payload_bytes == len(data)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        if first[html or ""] == page:
            assert (row.record_type, row.refers_to, bytes(row.payload)) == ("response", None, data)
        else:
            assert (row.record_type, row.refers_to, row.payload) == ("revisit", first[html or ""], None)


def test_small_payloads_are_stored_each_time(spark, tmp_path):
    frame = spark.createDataFrame([(1, "a", "xy"), (2, "b", "xy"), (None, "c", "long text")], "page_id long, url string, html string")
    rows = read_archives(write_archives(frame, f"file://{tmp_path}/warc", min_bytes=3)).collect()
    assert [r.record_type for r in rows] == ["response"] * 3
    assert read_archives(write_archives(frame.limit(0), f"file://{tmp_path}/none")).count() == 0


def test_broken_archives_are_refused():
    record = record_bytes(1, "http://a", b"text", 1, False, "1970-01-01T00:00:00Z")
    out = io.BytesIO()
    write_archive(out, iter([record] * 3))
    assert len(list(frames(io.BytesIO(out.getvalue())))) == 3
    with pytest.raises(ValueError):
        list(frames(io.BytesIO(out.getvalue()[:-3])))
    for broken in (record.replace(b"text", b"texts"), record.replace(b"text", b"tent"), record.replace(b"WARC/1.1", b"WARC/9"),
                   record.replace(b"Content-Length: ", b"Content-Len: ")):
        with pytest.raises(ValueError):
            parsed(broken)
