"""Read and write WARC 1.1 records, each stored as a separate gzip member."""

from __future__ import annotations

import base64
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

# Constants defined by the WARC and HTTP specs, plus two custom headers for page IDs.
VERSION = "WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_RESPONSE = "application/http; msgtype=response"
BLANK_LINE = b"\r\n\r\n"
PAGE_HEADER = "Page-ID"
ORIGINAL_HEADER = "Refers-To-Page-ID"

GZIP_FORMAT = 31
READ_BYTES = 1 << 14


def digest(data: bytes) -> str:
    """Return the SHA-1 digest in WARC header format, ``sha1:<base32>``."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def info_record(file_name: str, date: str) -> bytes:
    """Build the ``warcinfo`` record that starts a WARC file."""
    headers = {"WARC-Filename": file_name, "Content-Type": "application/warc-fields"}
    block = b"software: daybeam\r\nformat: WARC File Format 1.1\r\n"
    return _serialise_record(
        "warcinfo", _record_id(date, file_name), date, headers, block
    )


def page_record(
    page_id: int,
    url: str | None,
    payload: bytes,
    original_page_id: int | None,
    date: str,
) -> bytes:
    """Build a ``response`` record, or a payload-free ``revisit`` if `original_page_id` is set."""
    payload_digest = digest(payload)
    headers = {
        "WARC-Target-URI": (
            quote(url, safe=string.punctuation) if url else f"urn:page:{page_id}"
        ),
        "WARC-Payload-Digest": payload_digest,
        PAGE_HEADER: page_id,
        "Content-Type": HTTP_RESPONSE,
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _serialise_headers("HTTP/1.1 200 OK", http_headers)
    record_id = _record_id(date, page_id, payload_digest)
    if original_page_id is None:
        return _serialise_record("response", record_id, date, headers, block + payload)
    headers["WARC-Profile"] = REVISIT_PROFILE
    headers["WARC-Refers-To"] = _record_id(date, original_page_id, payload_digest)
    headers[ORIGINAL_HEADER] = original_page_id
    return _serialise_record("revisit", record_id, date, headers, block)


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers and content block. Raise on a truncated or corrupt record."""
    for record in _read_gzip_members(stream):
        headers, body = split_head(record)
        block = body[: int(headers["Content-Length"])]
        if (
            body[len(block) :] != BLANK_LINE
            or digest(block) != headers["WARC-Block-Digest"]
        ):
            raise ValueError(
                f"record {headers['WARC-Record-ID']} does not match its headers"
            )
        yield headers, block


def split_head(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC record or HTTP message into parsed headers and the remaining bytes."""
    head, _, body = message.partition(BLANK_LINE)
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:]), body


def _record_id(*parts) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, '/'.join(map(str, parts))).urn}>"


def _serialise_headers(start_line: str, headers: dict) -> bytes:
    lines = [start_line, *(f"{name}: {value}" for name, value in headers.items())]
    return "\r\n".join(lines).encode() + BLANK_LINE


def _serialise_record(
    record_type: str, record_id: str, date: str, headers: dict, block: bytes
) -> bytes:
    base_headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
    }
    block_headers = {"WARC-Block-Digest": digest(block), "Content-Length": len(block)}
    return (
        _serialise_headers(VERSION, base_headers | headers | block_headers)
        + block
        + BLANK_LINE
    )


def _read_gzip_members(stream: BinaryIO) -> Iterator[bytes]:
    buffer = b""
    while buffer := buffer or stream.read(READ_BYTES):
        decompressor = zlib.decompressobj(GZIP_FORMAT)
        parts = [decompressor.decompress(buffer)]
        while not decompressor.eof:
            if not (chunk := stream.read(READ_BYTES)):
                raise ValueError("the archive ends within a record")
            parts.append(decompressor.decompress(chunk))
        buffer = decompressor.unused_data
        yield b"".join(parts)
