"""Metadata and plain-text conversion records derived from WARC response records.

Each response gives two records that refer to it: ``metadata`` with the source's WARC and HTTP headers and
its digests, and ``conversion`` with the page's text.  Record ids are made from the source's id, so a job
that runs again writes the same records.
"""

from __future__ import annotations

import base64
import hashlib
import html
import uuid
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

SCHEMA = ("record_type string, record_id string, refers_to string, target_uri string, "
          "source_payload_digest string, block_digest string, text string, record binary, error string")

_HIDDEN = regex.compile(r"(?is)<!--.*?(?:-->|\Z)|<(script|style|noscript|template|title)\b.*?(?:</\1\s*>|\Z)")
_BREAK = regex.compile(r"(?i)</?(?:p|div|br|li|ul|ol|h[1-6]|tr|table|section|article|header|footer|nav|blockquote|pre)\b[^>]*>")
_TAG = regex.compile(r"""<[a-zA-Z/!?](?:[^"'>]|"[^"]*"|'[^']*')*+>|<[a-zA-Z/!?][^>]*(?:>|\Z)""")
_BLANK = regex.compile(r"[^\S\n]+")
_LINES = regex.compile(r" ?\n\s*")
_CHARSET = regex.compile(r"(?i)charset=[\"']?([\w-]+)")


def plain_text(page: str) -> str:
    """The readable text of an HTML page: one line per block, without scripts, styles and comments."""
    text = _TAG.sub("", _BREAK.sub("\n", _HIDDEN.sub(" ", page)))
    return _LINES.sub("\n", _BLANK.sub(" ", html.unescape(text))).strip()


def headers_of(block: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """First line, headers and rest of a block; a line that starts with a blank continues the one before."""
    head, _, rest = block.partition(b"\r\n\r\n")
    first, *lines = head.decode("utf-8", "replace").split("\r\n")
    headers: list[tuple[str, str]] = []
    for line in lines:
        if line[:1] in (" ", "\t") and headers:
            headers[-1] = (headers[-1][0], f"{headers[-1][1]} {line.strip()}")
        else:
            name, _, value = line.partition(":")
            headers.append((name.strip(), value.strip()))
    return first, headers, rest


def digest_of(block: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def derived_record(kind: str, source: dict[str, str], content_type: str, block: bytes) -> dict[str, object]:
    """A record of type ``kind`` that refers to the source record whose headers are given."""
    source_id = source["warc-record-id"]
    record_id = f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {source_id}').urn}>"
    headers = {"WARC-Type": kind, "WARC-Record-ID": record_id, "WARC-Refers-To": source_id,
               "WARC-Date": source.get("warc-date", ""), "WARC-Target-URI": source.get("warc-target-uri", ""),
               "WARC-Block-Digest": digest_of(block), "Content-Type": content_type, "Content-Length": str(len(block))}
    head = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value)
    return {"record_type": kind, "record_id": record_id, "refers_to": source_id,
            "target_uri": source.get("warc-target-uri"), "block_digest": headers["WARC-Block-Digest"],
            "record": b"WARC/1.0\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"}


def derive(record: bytes | None) -> list[dict[str, object]]:
    """The metadata and conversion records of one response record, or one row that says what is wrong."""
    _, headers, rest = headers_of(record or b"")
    source = {name.lower(): value for name, value in headers}
    complete = b"\r\n\r\n" in (record or b"")
    if not complete or source.get("warc-type") != "response" or "warc-record-id" not in source:
        return [{"error": "not a WARC response record with an id"}]
    size = source.get("content-length", "")
    block = rest[:int(size)] if size.isdecimal() else rest
    if size.isdecimal() and len(block) < int(size):
        return [{"error": "record is shorter than its Content-Length", "refers_to": source["warc-record-id"]}]
    status, http, body = headers_of(block)
    payload_digest = source.get("warc-payload-digest") or digest_of(body)
    charset = _CHARSET.search(dict((n.lower(), v) for n, v in http).get("content-type", ""))
    try:
        page = body.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        page = body.decode("utf-8", "replace")
    text = plain_text(page)
    fields = [("source-payload-digest", payload_digest), ("source-block-digest", source.get("warc-block-digest") or digest_of(block)),
              ("http-status-line", status), *((f"http-header-{name}", value) for name, value in http),
              *((f"source-header-{name}", value) for name, value in headers)]
    about = "".join(f"{name}: {value}\r\n" for name, value in fields).encode()
    return [derived_record("metadata", source, "application/warc-fields", about) | {"source_payload_digest": payload_digest},
            derived_record("conversion", source, "text/plain; charset=utf-8", text.encode("utf-8", "replace"))
            | {"source_payload_digest": payload_digest, "text": text}]


def derive_records(responses: DataFrame, key: str) -> DataFrame:
    """Derive records from the column ``record`` (a whole WARC response record each).

    Returns the integer column ``key`` and, per derived record, its type, id, the id it refers to, target
    URI, digests, text (conversion records) and the record itself.  A null or malformed record gives one row
    with only ``error`` filled.  Repeated rows give repeated records; other columns are ignored.
    """
    names = ["record_type", "record_id", "refers_to", "target_uri", "source_payload_digest", "block_digest",
             "text", "record", "error"]

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.binary() if name == "record" else pa.string() for name in names]
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                rows = [(k, row) for k, record in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True)
                        for row in derive(record)]
                yield pa.record_batch([pa.array([k for k, _ in rows], pa.int64()),
                                       *(pa.array([row.get(name) for _, row in rows], kind)
                                         for name, kind in zip(names, types, strict=True))], names=[key, *names])

    return responses.select(responses[key].cast("long"), "record").mapInArrow(convert, f"{key} long, {SCHEMA}")
