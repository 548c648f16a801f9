"""Derived records: links, headers, digests, and text."""

from __future__ import annotations

import base64
import hashlib

from clickweave.llm.warc_derivatives import derive_records, plain_text

SCHEMA = (
    "record_id string, target_uri string, date string, http_header string, payload binary, "
    "payload_digest string, block int, header int"
)


def test_records_are_linked_and_complete(spark):
    # Pages made up for the test.
    page = "<html><head><title>T</title></head><body><p>Caf&eacute; &amp; <b>bar</b><p>two</body>".encode()
    head = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nX-Odd: a: b\r\n\r\n"
    rows = [
        ("<urn:uuid:1>", "http://a.example/", "2026-01-01T00:00:00Z", head, bytearray(page), "sha1:SOURCE", 1, 1),
        ("<urn:uuid:2>", "http://b.example/i.png", None, "HTTP/1.1 200 OK\nContent-Type: image/png", bytearray(b"\x89"), None, 1, 1),
        (None, None, None, None, None, None, None, None),
    ]
    found = derive_records(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((str(r.refers_to), r.record_type) for r in found) == [
        ("<urn:uuid:1>", "conversion"),
        ("<urn:uuid:1>", "metadata"),
        ("<urn:uuid:2>", "metadata"),
        ("None", "conversion"),
        ("None", "metadata"),
    ]
    records = {(r.refers_to, r.record_type): r for r in found}
    text, meta = records["<urn:uuid:1>", "conversion"], records["<urn:uuid:1>", "metadata"]
    assert text.block == "Café & bar\ntwo"
    data = text.block.encode()
    assert text.block_digest == "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()
    assert f"Content-Length: {len(data)}\r\n" in text.header and "WARC-Refers-To: <urn:uuid:1>\r\n" in text.header
    for line in ("sha1:SOURCE", "source-http-header: X-Odd: a: b", f"conversion-record-id: {text.record_id}"):
        assert line in meta.block
    assert derive_records(spark.createDataFrame([], SCHEMA)).count() == 0


def test_plain_text_of_odd_pages():
    assert plain_text("a < b <!-- x <p> --> c<script>var t='</p>'</script> d<br>&lt;i&gt;") == "a < b c d\n<i>"
    assert plain_text("<p>open <script>never closed") == "open"
    assert plain_text("") == ""


def test_long_pages_of_unclosed_tags_take_one_pass():
    # Read to the end for each tag, this page would take hours.
    assert plain_text("<b>x</b>" + "<p <b " * 500_000).startswith("x<p <b <p")
