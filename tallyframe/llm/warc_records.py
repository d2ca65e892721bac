"""Serialize and parse WARC 1.1 records (ISO 28500) and the HTTP responses they contain."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_GZIP_WBITS = 31
_MAX_HEADER_LINE_BYTES = 1 << 24

_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
_CHUNKED_ENCODING_PATTERN = re.compile(
    rb"^transfer-encoding:[^\r\n]*\bchunked[ \t]*\r?$", re.IGNORECASE | re.MULTILINE
)
_CHUNK_SIZE_PATTERN = re.compile(rb"([0-9a-fA-F]+)[ \t]*(?:;[^\r\n]*)?\r?\n")
_LINE_END_PATTERN = re.compile(rb"\r?\n")


class FramingError(ValueError):
    """Raised when a WARC record or chunked HTTP body is malformed."""


def record_id(*key_parts: object) -> str:
    """Derive a deterministic record id from ``key_parts``, so a retried task writes identical records."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def format_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"


def parse_digest(value: str | None) -> str | None:
    """Parse a digest field into a lowercase hex SHA-1. Return None if it is malformed or uses another algorithm."""
    match = re.fullmatch(
        "sha-?1:(?:([a-z2-7]{32})|([0-9a-f]{40}))", (value or "").lower()
    )
    return match and (match[2] or base64.b32decode(match[1], casefold=True).hex())


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as a standalone gzip member, omitting fields whose value is None."""
    block_fields = {
        "WARC-Block-Digest": format_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n"
        for name, value in {**fields, **block_fields}.items()
        if value is not None
    )
    return zlib.compress(
        f"WARC/1.1\r\n{header}\r\n".encode() + block + b"\r\n\r\n", 1, _GZIP_WBITS
    )


def format_segments(
    fields: Mapping[str, object], block: bytes, segment_bytes: int
) -> Iterator[bytes]:
    """Yield a serialized record, followed by continuation records if its block exceeds ``segment_bytes``."""
    starts = range(0, len(block), segment_bytes)
    origin_id = fields["WARC-Record-ID"]
    yield format_record(
        {**fields, "WARC-Segment-Number": 1 if len(starts) > 1 else None},
        block[:segment_bytes],
    )
    for segment_no, start in enumerate(starts[1:], 2):
        continuation = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": record_id(origin_id, segment_no),
            "WARC-Date": fields["WARC-Date"],
            "WARC-Target-URI": fields["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": segment_no,
            "WARC-Segment-Total-Length": (
                len(block) if segment_no == len(starts) else None
            ),
        }
        yield format_record(continuation, block[start : start + segment_bytes])


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's fields, keyed by lowercase name, and its block. Only one record is in memory at a time."""
    while version_line := _read_header_line(stream):
        if not version_line.strip():
            continue
        if not version_line.startswith(b"WARC/"):
            raise FramingError("A record does not start with its version.")
        fields, name = {}, None
        while (line := _read_header_line(stream).decode(errors="replace")).strip():
            if line[0] in " \t" and name:
                fields[name] = f"{fields[name]} {line.strip()}".strip()
            else:
                name, _, value = line.partition(":")
                name = name.strip().lower()
                fields[name] = value.strip()
        length = parse_int64(fields.get("content-length"))
        if (
            length is None
            or not 0 <= length < 1 << 31
            or len(block := stream.read(length)) < length
        ):
            raise FramingError("A record is not as long as it says.")
        yield fields, block


def _read_header_line(stream: BinaryIO) -> bytes:
    if (
        len(line := stream.readline(_MAX_HEADER_LINE_BYTES + 1))
        > _MAX_HEADER_LINE_BYTES
    ):
        raise FramingError("A header line does not end.")
    return line


def parse_int64(value: str | None) -> int | None:
    """Parse a field as a signed 64-bit integer. Return None if it is missing, malformed or out of range."""
    is_valid = (
        value
        and re.fullmatch("-?[0-9]{1,19}", value)
        and -(1 << 63) <= int(value) < 1 << 63
    )
    return int(value) if is_valid else None


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode a payload with HTTP chunked transfer encoding."""
    chunks = (
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    )
    return (
        b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks)
        + b"0\r\n\r\n"
    )


def decode_chunked(body: bytes) -> bytes:
    """Decode a chunked HTTP body; the inverse of ``encode_chunked``. Chunk extensions and trailers are ignored."""
    chunks, offset = [], 0
    while size_line := _CHUNK_SIZE_PATTERN.match(body, offset):
        start = size_line.end()
        stop = size_line.end() + int(size_line[1], 16)
        if start == stop:
            return b"".join(chunks)
        if stop > len(body) or not (line_end := _LINE_END_PATTERN.match(body, stop)):
            break
        chunks.append(body[start:stop])
        offset = line_end.end()
    raise FramingError("The chunks do not lead to a last, empty one.")


def split_http_message(block: bytes) -> tuple[str, bytes]:
    """Split an HTTP message into its header section and body, decoding the body if it is chunked."""
    headers, *body = _HEADER_END_PATTERN.split(block, maxsplit=1)
    body = b"".join(body)
    return headers.decode("latin-1"), (
        decode_chunked(body) if _CHUNKED_ENCODING_PATTERN.search(headers) else body
    )
