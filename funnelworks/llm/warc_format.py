"""Serialize and parse WARC 1.1 records (ISO 28500) and the HTTP messages they contain."""

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator, Mapping
from typing import BinaryIO

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_RESPONSE = "application/http;msgtype=response"
HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\n"
    b"Content-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n"
    b"\r\n"
)

_MAX_LINE_BYTES = 1 << 24
_READ_BYTES = 1 << 24
_HEADER_END = re.compile(rb"\r?\n\r?\n")
_IS_CHUNKED = re.compile(
    rb"^transfer-encoding:.*\bchunked\s*$", re.IGNORECASE | re.MULTILINE
)
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\r\n]*)?\r?\n")
_LINE_END = re.compile(rb"\r?\n")


class FormatError(ValueError):
    """Raised when a WARC record or HTTP message is malformed."""


def compute_payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest as uppercase Base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(*content: object) -> str:
    """Derive a deterministic record ID from ``content`` so that retries write the same ID."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, ascii(content))}>"


def build_chunked_response(payload: bytes, chunk_bytes: int) -> bytes:
    """Wrap the payload in an HTTP response with chunked transfer encoding."""
    chunks = (
        payload[pos : pos + chunk_bytes] for pos in range(0, len(payload), chunk_bytes)
    )
    return b"".join(
        [HTTP_HEAD, *(b"%x\r\n%b\r\n" % (len(c), c) for c in chunks), b"0\r\n\r\n"]
    )


def extract_http_payload(message: bytes) -> bytes:
    """Return the HTTP message body with any chunk framing, extensions and trailers removed."""
    header_end = _HEADER_END.search(message)
    if not header_end:
        raise FormatError("HTTP head without an end")
    if not _IS_CHUNKED.search(message, 0, header_end.start()):
        return message[header_end.end() :]
    chunks, pos = [], header_end.end()
    while size_line := _CHUNK_SIZE.match(message, pos):
        size = int(size_line[1], 16)
        if not size:
            return b"".join(chunks)
        if not (chunk_end := _LINE_END.match(message, size_line.end() + size)):
            break
        chunks.append(message[size_line.end() : chunk_end.start()])
        pos = chunk_end.end()
    raise FormatError("broken chunked framing")


def serialize_segmented_records(
    headers: Mapping, block: bytes, segment_bytes: int
) -> Iterator[bytes]:
    """Yield a record, followed by continuation records if the block exceeds ``segment_bytes``."""
    if len(block) <= segment_bytes:
        yield serialize_record(headers, block)
        return
    yield serialize_record({**headers, "WARC-Segment-Number": 1}, block[:segment_bytes])
    origin_id = headers["WARC-Record-ID"]
    for segment_number, pos in enumerate(
        range(segment_bytes, len(block), segment_bytes), start=2
    ):
        continuation_headers = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": record_id(origin_id, segment_number),
            "WARC-Date": headers["WARC-Date"],
            "WARC-Target-URI": headers["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if pos + segment_bytes >= len(block) else None
            ),
        }
        yield serialize_record(continuation_headers, block[pos : pos + segment_bytes])


def serialize_record(headers: Mapping, block: bytes) -> bytes:
    """Serialize a single record, omitting headers whose value is ``None``."""
    fields = {**headers, "Content-Length": len(block)}
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (lines.encode(), block)


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(headers, block)`` for each record in the stream, with header names lowercased."""
    while line := stream.readline(_MAX_LINE_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise FormatError("no record starts here")
        headers, name = {}, ""
        while (
            text := stream.readline(_MAX_LINE_BYTES)
            .decode(errors="replace")
            .rstrip("\r\n")
        ):
            if text[0] in " \t" and name:
                headers[name] = f"{headers[name]} {text.strip()}".strip()
            else:
                field, _, value = text.partition(":")
                name = field.strip().lower()
                headers[name] = value.strip()
        length = parse_int64(headers.get("content-length"))
        if length is None or length < 0:
            raise FormatError("record without a length")
        yield headers, _read_exactly(stream, length)


def parse_int64(text: str | None) -> int | None:
    """Parse a header value as a 64-bit integer, returning ``None`` if it is missing or invalid."""
    is_integer = text is not None and re.fullmatch(r"-?[0-9]{1,19}", text)
    return int(text) if is_integer and -(1 << 63) <= int(text) < 1 << 63 else None


def _read_exactly(stream: BinaryIO, length: int) -> bytes:
    parts = []
    while length:
        parts.append(stream.read(min(length, _READ_BYTES)))
        if not parts[-1]:
            raise FormatError("record cut short")
        length -= len(parts[-1])
    return b"".join(parts)
