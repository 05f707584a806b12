"""Derivatives of web archives: metadata and plain text for every archived response.

A WARC response record holds what a server sent. Two records are derived from
it: ``metadata`` with the source's HTTP headers and digests as fields, and
``conversion`` with the page as plain text. Both refer to the response by its
identifier and keep its address, date and digests.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from wayfarer.llm.html_text import parse

CHARSET = re.compile(rb"""charset\s*=\s*["']?\s*([A-Za-z0-9_.:-]+)""", re.I)
SCHEMA = "record_no long, warc_type string, record_id string, refers_to string, target_uri string, warc_date string, source_digest string, block_digest string, record binary"


def fields(head: bytes) -> list[tuple[str, str]]:
    """Names and values of header lines; a line that begins with white space continues the one before."""
    lines = re.sub(r"\r?\n[ \t]+", " ", head.decode("utf-8", "replace")).splitlines()
    return [(name.strip(), value.strip()) for name, parted, value in (line.partition(":") for line in lines) if parted]


def digest(block: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def inflated(body: bytes, encoding: str) -> bytes:
    """The decoded body, as far as it isn't damaged; nothing for encodings that can't be read here."""
    if encoding in ("", "identity"):
        return body
    if encoding not in ("gzip", "x-gzip", "deflate"):
        return b""
    # Servers send deflated bodies with and without a header, and at times plain ones.
    for window in (47, -15):
        decoder, out = zlib.decompressobj(window), b""
        try:
            for at in range(0, len(body), 4096):
                out += decoder.decompress(body[at : at + 4096])
                while decoder.eof and decoder.unused_data[:2] == b"\x1f\x8b":  # gzip members follow each other
                    rest, decoder = decoder.unused_data, zlib.decompressobj(window)
                    out += decoder.decompress(rest)
        except zlib.error:
            pass
        if out:
            return out
    return b"" if body[:2] == b"\x1f\x8b" else body


def body_of(message: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status line, headers and decoded body of an HTTP response; a damaged encoding leaves the body as far as it goes."""
    head, _, body = message.partition(b"\r\n\r\n")
    status, _, rest = head.partition(b"\r\n")
    headers = fields(rest)
    named = {name.lower(): value.lower() for name, value in headers}
    if "chunked" in named.get("transfer-encoding", ""):
        whole, at = b"", 0
        while size := re.compile(rb"([0-9a-fA-F]+)[^\r\n]*\r\n").match(body, at):
            length = int(size[1], 16)
            whole += body[size.end() : size.end() + length]
            at = size.end() + length + 2
            if not length:
                break
        body = whole
    for encoding in reversed(named.get("content-encoding", "identity").split(",")):
        body = inflated(body, encoding.strip())
    return status.decode("utf-8", "replace"), headers, body


def plain_text(body: bytes, content_type: str) -> str:
    """A page's text, one block a line; other text as it is; nothing for other content."""
    if not content_type.startswith(("text/", "application/xhtml")):
        return ""
    charset = CHARSET.search(content_type.encode()) or CHARSET.search(body[:2048])
    try:
        text = body.decode(charset[1].decode() if charset else "utf-8", "replace")
    except (LookupError, UnicodeError):
        text = body.decode("utf-8", "replace")
    if "html" not in content_type:
        return text
    blocks: dict[int, list[str]] = {}
    for block, words, _ in parse(text)[1]:
        blocks.setdefault(block, []).append(words)
    return "\n".join(line for line in (" ".join("".join(parts).split()) for parts in blocks.values()) if line)


def built(kind: str, source: dict[str, str], content_type: str, block: bytes) -> dict[str, object]:
    """A record of ``kind`` that refers to the response with the headers ``source``."""
    refers_to = source.get("warc-record-id", "")
    record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {refers_to}')}>"
    head = {
        "WARC-Type": kind, "WARC-Record-ID": record_id, "WARC-Refers-To": refers_to, "WARC-Target-URI": source.get("warc-target-uri", ""),
        "WARC-Date": source.get("warc-date", ""), "WARC-Block-Digest": digest(block), "Content-Type": content_type, "Content-Length": str(len(block)),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items() if value)
    return {
        "warc_type": kind, "record_id": record_id, "refers_to": refers_to or None, "target_uri": source.get("warc-target-uri"), "warc_date": source.get("warc-date"),
        "source_digest": source.get("warc-payload-digest"), "block_digest": head["WARC-Block-Digest"], "record": f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n",
    }


def derived_from(record: bytes | None) -> list[dict[str, object]]:
    """The metadata and the conversion record of a response; nothing for other records."""
    head, parted, rest = (record or b"").partition(b"\r\n\r\n")
    source = {name.lower(): value for name, value in fields(head)}
    if not parted or not head.startswith(b"WARC/") or source.get("warc-type") != "response":
        return []
    length = source.get("content-length", "")
    message = rest[: int(length)] if re.fullmatch("[0-9]{1,18}", length) else rest
    status, headers, body = body_of(message)
    content_type = next((value for name, value in headers if name.lower() == "content-type"), "text/html").lower()
    known = [("http-status", status), *((f"http-header-{name}", value) for name, value in headers)]
    known += [(name, source[name]) for name in ("warc-payload-digest", "warc-block-digest", "warc-ip-address") if name in source]
    about = "".join(f"{name}: {value}\r\n" for name, value in known).encode()
    return [built("metadata", source, "application/warc-fields", about), built("conversion", source, "text/plain; charset=utf-8", plain_text(body, content_type).encode("utf-8", "replace"))]


def derived(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [column.split()[0] for column in SCHEMA.split(", ")]
    types = [pa.int64(), *[pa.string()] * 7, pa.binary()]
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            part = batch.slice(start, 500)
            rows = [{"record_no": no, **new} for no, record in zip(part.column("record_no").to_pylist(), part.column("record").to_pylist()) for new in derived_from(record)]
            yield pa.RecordBatch.from_arrays([pa.array([row[name] for row in rows], kind) for name, kind in zip(names, types)], names)


def derive_records(responses: DataFrame) -> DataFrame:
    """Two WARC records for every response in ``responses`` (``record_no, record``, others ignored).

    ``record`` holds whole WARC records. The result has ``record_no``, the
    type and identifier of the new record, what it refers to, the address, date
    and payload digest of the response, the digest of the new block, and the
    new ``record`` itself. Null, damaged and other records have no derivatives;
    repeated rows have theirs again.
    """
    return responses.select("record_no", "record").mapInArrow(derived, SCHEMA)
