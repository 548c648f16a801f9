"""Metadata and plain-text records derived from archived HTTP responses.

For every WARC response record there is a metadata record with the source's
HTTP headers and digest, and for text pages a conversion record with the
plain text. Both name the response in WARC-Refers-To, and the metadata record
names the conversion, so each can be traced to its page and back.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|head)\b.*?(?:</\1\s*>|\Z)", re.I | re.S)
BREAKS = re.compile(
    r"</?(?:p|div|br|li|ul|ol|h[1-6]|tr|table|article|section|nav|header|footer|aside|blockquote|pre|hr|dl|dt|dd|form)\b[^>]*>",
    re.I,
)
TAGS = re.compile(r"</?[a-z][^>]*>|<![^>]*>", re.I)
BLANKS = re.compile(r"[^\S\n]+")
LINES = re.compile(r" ?\n[ \n]*")
CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w.:-]+)", re.I)

SCHEMA = (
    "record_id string, record_type string, refers_to string, target_uri string, date string, "
    "content_type string, content_length long, block_digest string, header string, block string"
)


def derive_records(responses: DataFrame) -> DataFrame:
    """Derived records of ``responses``, one metadata record each and a conversion record for text pages.

    Columns read: record_id, target_uri, date, http_header (status line and
    header lines as received), payload (binary) and payload_digest. header is
    the WARC header of the derived record; with a blank line and the block
    after it, it is ready for a WARC file. Missing values leave out their
    header line; a null payload is an empty page, a missing digest is
    computed. Ids follow from the source's id, so a rerun gives the same
    records, and repeated responses repeat their records.
    """

    def derive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [record for response in batch.to_pylist() for record in _records(response)]
            columns = zip(*rows, strict=True) if rows else [[]] * len(names)
            kinds = [pa.int64() if name == "content_length" else pa.string() for name in names]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    names = [c.split()[0] for c in SCHEMA.split(", ")]
    read = ["record_id", "target_uri", "date", "http_header", "payload", "payload_digest"]
    return responses.select(*read).mapInArrow(derive, SCHEMA)


def plain_text(page: str) -> str:
    """The visible text of an HTML page, one line for each block of text."""
    page = _replaced(BREAKS, "\n", HIDDEN.sub(" ", page.replace("\n", " ").replace("\r", " ")))
    return LINES.sub("\n", BLANKS.sub(" ", html.unescape(_replaced(TAGS, "", page)))).strip()


def _replaced(tags: re.Pattern, new: str, page: str) -> str:
    """``page`` with other text for its tags. None ends after the last ">", where each open one would be read to the end."""
    end = page.rfind(">") + 1
    return tags.sub(new, page[:end]) + page[end:]


def digest(data: bytes) -> str:
    """A digest as WARC headers write it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _records(response: dict) -> Iterator[tuple]:
    payload, source = response["payload"] or b"", response["record_id"]
    lines = [line.strip() for line in (response["http_header"] or "").splitlines() if line.strip()]
    fields = {k.strip().lower(): v.strip() for k, sep, v in (line.partition(":") for line in lines[1:]) if sep}
    source_digest = response["payload_digest"] or digest(payload)
    kind = fields.get("content-type", "text/html")
    told = [("source-payload-digest", source_digest), ("source-payload-length", len(payload))]
    told += [("source-http-status", lines[0])] if lines else []
    told += [("source-http-header", line) for line in lines[1:]]

    conversion = None
    if kind.lower().startswith(("text/", "application/xhtml")):
        charset = CHARSET.search(kind)
        try:
            text = payload.decode(charset[1] if charset else "utf-8", "replace")
        except LookupError:
            text = payload.decode("utf-8", "replace")
        text = text if kind.lower().startswith("text/plain") else plain_text(text)
        conversion = _record("conversion", response, "text/plain; charset=utf-8", text, source_digest)
        told.append(("conversion-record-id", conversion[0]))
    block = "".join(f"{name}: {value}\r\n" for name, value in told)
    yield _record("metadata", response, "application/warc-fields", block, source_digest)
    if conversion:
        yield conversion


def _record(kind: str, response: dict, content_type: str, block: str, source_digest: str) -> tuple:
    source, uri, date = response["record_id"], response["target_uri"], response["date"]
    record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {source} {uri} {source_digest}')}>"
    data = block.encode()
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": record_id,
        "WARC-Refers-To": source,
        "WARC-Target-URI": uri,
        "WARC-Date": date,
        "WARC-Block-Digest": digest(data),
        "Content-Type": content_type,
        "Content-Length": len(data),
    }
    header = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return record_id, kind, source, uri, date, content_type, len(data), digest(data), header, block
