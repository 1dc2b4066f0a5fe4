"""Serialise and parse WARC 1.1 records and the HTTP messages they contain."""

from __future__ import annotations

import gzip
import io
import zlib
from collections.abc import Iterator, Mapping

CRLF = b"\r\n"


class FramingError(ValueError):
    """Raised when WARC or HTTP data is malformed or truncated."""


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a record as a separate gzip member so that readers can seek to it. Null headers are omitted."""
    fields = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    header_bytes = f"WARC/1.1\r\n{fields}Content-Length: {len(block)}\r\n\r\n".encode()
    return zlib.compress(header_bytes + block + CRLF + CRLF, level=1, wbits=31)


def _parse_headers(lines: list[bytes]) -> dict[str, str]:
    """Parse headers into a dict keyed by lowercase name. Leading whitespace marks a continuation line."""
    fields, name = {}, ""
    for line in b"".join(lines).decode(errors="replace").split("\n"):
        if line[:1] in (" ", "\t") and name in fields:
            fields[name] = f"{fields[name]} {line.strip()}".strip()
        elif ":" in line:
            name, _, value = line.partition(":")
            fields[name := name.lower()] = value.strip()
    return fields


def _read_headers(stream: io.BufferedIOBase) -> dict[str, str]:
    lines = []
    while (line := stream.readline()) not in (CRLF, b"\n"):
        if not line:
            raise FramingError("headers are cut off")
        lines.append(line)
    return _parse_headers(lines)


def parse_int64(raw_value: str | None) -> int | None:
    """Parse a header value as an int64, returning None if it is missing, invalid or out of range."""
    try:
        value = int(raw_value)
    except (TypeError, ValueError):
        return None
    return value if -(2**63) <= value < 2**63 else None


def parse_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers and block from a plain or gzipped archive, decompressing incrementally.

    Raises:
        FramingError: The archive is corrupt beyond the records already yielded.
    """
    stream = io.BytesIO(content)
    if content.startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        while line := stream.readline():
            if line.isspace():
                continue
            if not line.startswith(b"WARC/"):
                raise FramingError("a record does not start with a version line")
            headers = _read_headers(stream)
            length = parse_int64(headers.get("content-length"))
            if length is None or not 0 <= length < 2**31:
                raise FramingError("a record has no valid length")
            if len(block := stream.read(length)) < length:
                raise FramingError("a record is cut off")
            yield headers, block
    except (EOFError, zlib.error, gzip.BadGzipFile) as error:
        raise FramingError("the compressed data is damaged") from error


def encode_chunked(payload: bytes, chunk_size: int) -> bytes:
    """Encode ``payload`` using HTTP chunked transfer encoding."""
    chunks = [
        payload[start : start + chunk_size]
        for start in range(0, len(payload), chunk_size)
    ]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def _read_chunks(stream: io.BytesIO) -> Iterator[bytes]:
    while True:
        size_hex = stream.readline().partition(b";")[0].strip()
        if not 0 < len(size_hex) < 16 or size_hex.strip(b"0123456789abcdefABCDEF"):
            raise FramingError("a chunk has no valid size")
        if not (size := int(size_hex, 16)):
            return
        chunk = stream.read(size)
        if len(chunk) < size or stream.readline() not in (CRLF, b"\n"):
            raise FramingError("a chunk does not have its stated size")
        yield chunk


def extract_http_payload(message: bytes) -> bytes:
    """Return the body of an HTTP message, stripping any chunked framing, chunk extensions and trailers.

    Raises:
        FramingError: The headers or the chunks are incomplete.
    """
    stream = io.BytesIO(message)
    if _read_headers(stream).get("transfer-encoding", "").lower().endswith("chunked"):
        return b"".join(_read_chunks(stream))
    return stream.read()
