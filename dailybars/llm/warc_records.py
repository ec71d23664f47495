"""Parse and format WARC 1.1 records (ISO 28500): a version line, named fields, a content block and two CRLFs."""

import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

from dailybars.errors import InputError

BLANK_LINE = b"\r\n\r\n"
_MAX_HEADER_BYTES = _CHUNK_BYTES = 1 << 20

# HTTP framing (RFC 9112). Some servers end lines with a bare LF instead of CRLF.
_HTTP_HEADER_END = re.compile(rb"\n\r?\n")
_CHUNKED = re.compile(
    rb"^transfer-encoding:.*\bchunked\s*$", re.IGNORECASE | re.MULTILINE
)
_CHUNK_SIZE = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]{1,15})[ \t]*(?:;[^\n]*)?\r?\n")


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a record, adding Content-Length and omitting fields set to None."""
    fields = {**fields, "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join(["WARC/1.1", *lines]).encode() + BLANK_LINE + block + BLANK_LINE


def read_header(stream: BinaryIO) -> tuple[bytes, dict[str, str]] | None:
    """Return the next record's raw header and its fields keyed by lowercase name, or None at EOF."""
    line = b"\n"
    while line.isspace():
        line = stream.readline(_MAX_HEADER_BYTES)
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise InputError("A record does not start with a WARC version")
    header, fields, name = bytearray(line), {}, ""
    while not line.isspace():
        line = stream.readline(_MAX_HEADER_BYTES)
        header += line
        if not line or len(header) > _MAX_HEADER_BYTES:
            raise InputError("A record's header does not end")
        text = line.decode(errors="replace")
        if text[0] in " \t" and name:
            fields[name] = f"{fields[name]} {text.strip()}".strip()
        elif ":" in text:
            name = text.partition(":")[0].strip().lower()
            fields[name] = text.partition(":")[2].strip()
    if not fields.get("content-length", "").isdecimal():
        raise InputError("A record has no valid Content-Length")
    return bytes(header), fields


def read_block(stream: BinaryIO, fields: Mapping[str, str]) -> Iterator[bytes]:
    """Yield the content block after a header in chunks, so that a record need not fit in memory."""
    remaining = int(fields["content-length"])
    while remaining:
        chunk = stream.read(min(remaining, _CHUNK_BYTES))
        if not chunk:
            raise InputError("A record is shorter than its Content-Length")
        remaining -= len(chunk)
        yield chunk


def extract_payload(fields: Mapping[str, str], block: bytes) -> bytes:
    """Return the body of an HTTP message, dechunked but not decompressed, or the whole block for other records.

    A truncated capture returns the bytes received. Some crawlers dechunk the body themselves but keep the
    Transfer-Encoding header, so a body that is not actually chunked is returned unchanged.
    """
    if not fields.get("content-type", "").lower().startswith("application/http"):
        return block
    if not (header_end := _HTTP_HEADER_END.search(block)):
        return b""
    body = block[header_end.end() :]
    return (
        _decode_chunked(body) if _CHUNKED.search(block, 0, header_end.start()) else body
    )


def _decode_chunked(body: bytes) -> bytes:
    chunks, offset = [], 0
    while size_line := _CHUNK_SIZE.match(body, offset):
        if not (size := int(size_line[1], 16)):
            return b"".join(chunks)
        offset = size_line.end() + size
        chunks.append(body[size_line.end() : offset])
    is_truncated = chunks and b"\n" not in body[offset:].lstrip()
    return b"".join(chunks) if is_truncated else body
