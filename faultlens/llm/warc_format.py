"""Serialize and parse WARC 1.1 records (ISO 28500) and the HTTP messages they contain (RFC 9112)."""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping

_CHUNK_HEADER = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_CHUNKED_ENCODING_HEADER = re.compile(rb"(?im)^transfer-encoding:[^\r\n]*\bchunked\s*$")


class MalformedRecordError(ValueError):
    """Raised when the input violates the WARC or HTTP format. The message gives the reason."""


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize one WARC record, omitting fields whose value is None."""
    all_fields = {**fields, "Content-Length": len(block)}
    header = "".join(
        f"{name}: {value}\r\n"
        for name, value in all_fields.items()
        if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)


def iter_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(fields, block)`` for each record in a plain or gzipped archive. Field names are lowercased."""
    stream = io.BytesIO(archive)
    if archive.startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        for version_line in stream:
            if version_line.isspace():
                continue
            fields = _read_fields(stream) if version_line.startswith(b"WARC/") else {}
            length = parse_non_negative_int(fields.get("content-length"))
            if length is None:
                raise MalformedRecordError("bad record header")
            yield fields, _read_block(stream, length)
    except (EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise MalformedRecordError("bad compression") from error


def _read_fields(stream: io.BufferedIOBase) -> dict[str, str]:
    fields, name = {}, None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if name and line[0] in " \t":
            fields[name] = f"{fields[name]} {line.strip()}".lstrip()
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            fields[name] = value.strip()
    return fields


def _read_block(stream: io.BufferedIOBase, length: int) -> bytes:
    """Read ``length`` bytes incrementally, so a corrupt Content-Length cannot trigger a huge allocation."""
    parts = []
    while length:
        part = stream.read(min(length, 1 << 24))
        if not part:
            raise MalformedRecordError("truncated record")
        parts.append(part)
        length -= len(part)
    return b"".join(parts)


def parse_non_negative_int(value: str | None) -> int | None:
    """Parse a header value of up to 18 decimal digits. Return None if it is missing or invalid."""
    return int(value) if value and re.fullmatch("[0-9]{1,18}", value) else None


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    chunks = (
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    )
    return (
        b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks)
        + b"0\r\n\r\n"
    )


def extract_http_payload(message: bytes) -> bytes:
    """Return the HTTP body, decoding any chunked encoding. Chunk extensions and trailers are skipped."""
    headers, _, body = message.partition(b"\r\n\r\n")
    if not _CHUNKED_ENCODING_HEADER.search(headers):
        return body
    chunks, offset = [], 0
    while chunk_header := _CHUNK_HEADER.match(body, offset):
        end = chunk_header.end() + int(chunk_header[1], 16)
        if end == chunk_header.end():
            return b"".join(chunks)
        if body[end : end + 2] != b"\r\n":
            break
        chunks.append(body[chunk_header.end() : end])
        offset = end + 2
    raise MalformedRecordError("bad chunk framing")
