"""Serialization and parsing of WARC 1.1 records and the HTTP messages they contain."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

CRLF = b"\r\n"
GZIP_LEVEL = 3

_CHUNK_HEADER = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_HEADER_FOLD = re.compile(r"\r?\n[ \t]+")


class FramingError(ValueError):
    """Raised when a WARC record or HTTP message is truncated or has malformed framing."""


def serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as its own gzip member, so that a reader can seek to any record."""
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    header_bytes = f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode()
    return zlib.compress(
        header_bytes + block + CRLF + CRLF, GZIP_LEVEL, wbits=16 + zlib.MAX_WBITS
    )


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers (names lowercased) and content block from an uncompressed stream."""
    while line := stream.readline():
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise FramingError("no record where one should start")
        header_lines = []
        while (line := stream.readline()).strip():
            header_lines.append(line)
        headers = _fields(b"".join(header_lines))
        length = parse_int64(headers.get("content-length"))
        if length is None or length < 0 or len(block := stream.read(length)) < length:
            raise FramingError("record cut short")
        yield headers, block


def parse_int64(field: str | None) -> int | None:
    """Parse a signed 64-bit integer. Return None if the field is missing, invalid or out of range."""
    try:
        value = int(field or "")
    except ValueError:
        return None
    return value if -(1 << 63) <= value < 1 << 63 else None


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes, chunk_bytes: int) -> bytes:
    chunks = (
        payload[offset : offset + chunk_bytes]
        for offset in range(0, len(payload), chunk_bytes)
    )
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in (*chunks, b""))


def extract_http_payload(message: bytes) -> bytes:
    """Return the body of an HTTP message, decoding chunked transfer encoding if present."""
    header_bytes, separator, body = message.partition(CRLF + CRLF)
    if not separator:
        raise FramingError("HTTP headers cut short")
    transfer_encoding = _fields(header_bytes).get("transfer-encoding", "")
    return (
        _decode_chunked_body(body)
        if transfer_encoding.lower().endswith("chunked")
        else body
    )


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked HTTP body, ignoring any chunk extensions and trailers."""
    chunks, offset = [], 0
    while header := _CHUNK_HEADER.match(body, offset):
        start, size = header.end(), int(header[1], 16)
        if size == 0:
            return b"".join(chunks)
        offset = start + size + len(CRLF)
        if body[start + size : offset] != CRLF:
            break
        chunks.append(body[start : start + size])
    raise FramingError("broken chunk framing")


def _fields(header_bytes: bytes) -> dict[str, str]:
    lines = _HEADER_FOLD.sub(" ", header_bytes.decode(errors="replace")).split("\n")
    parts = (line.partition(":") for line in lines)
    return {name.lower(): value.strip() for name, colon, value in parts if colon}
