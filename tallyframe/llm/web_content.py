"""Convert archived HTTP responses to HTML pages by decompressing their payloads and decoding the text."""

from __future__ import annotations

import codecs
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.batches import rows_to_batches, map_partitions

_CONTENT_ENCODING_PATTERN = re.compile(
    r"^content-encoding:(.*)$", re.IGNORECASE | re.MULTILINE
)
_HEADER_CHARSET_PATTERN = re.compile(
    r"""^content-type:.*charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE | re.MULTILINE
)
_META_CHARSET_PATTERN = re.compile(
    r"""<meta[^>]*charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE
)

# The HTML spec requires the charset declaration to appear within this many bytes of the start of the page.
_CHARSET_SNIFF_BYTES = 1024

_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}

# Browsers decode these charsets using a superset, and pages rely on that behaviour.
_CHARSET_SUPERSETS = {
    "ascii": "cp1252",
    "iso8859-1": "cp1252",
    "gb2312": "gb18030",
    "shift_jis": "cp932",
    "euc_kr": "cp949",
}

# zlib wbits values to try for each content encoding. Servers send "deflate" both with and without the zlib header.
_WINDOW_BITS = {"gzip": (31,), "x-gzip": (31,), "deflate": (15, -15)}


def decode_pages(records_df: DataFrame, max_bytes: int = 256 << 20) -> DataFrame:
    """Decode each row of ``resolve_revisits`` to ``page_id``, ``url``, ``html`` and ``problem``, without a shuffle.

    A null ``page_id`` falls back to a hash of the record id. ``html`` is null if there is no payload. It is also null,
    with ``problem`` defaulting to ``bad_content``, if the compressed payload is corrupt, is neither gzip nor deflate,
    or decompresses to more than ``max_bytes``. Bytes that are invalid in the charset are replaced with U+FFFD.
    Duplicate rows are preserved, and empty input produces no rows.
    """

    def decode_record(record: dict) -> dict:
        if (payload := record.pop("payload")) is None:
            return record
        headers = record["http_head"] or ""
        if (content := unpack(headers, payload, max_bytes)) is None:
            return record | {"problem": record["problem"] or "bad_content"}
        return record | {"html": decode(headers, content)}

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        pages = (
            decode_record(record.as_py())
            for batch in batches
            for record in batch.to_struct_array()
        )
        return rows_to_batches(pages, ["page_id", "url", "html", "problem"])

    page_id = F.coalesce("page_id", F.xxhash64("record_id")).alias("page_id")
    payloads_df = records_df.select(page_id, "url", "http_head", "payload", "problem")
    return map_partitions(
        payloads_df,
        decode_partition,
        "page_id long, url string, html string, problem string",
    )


def unpack(headers: str, payload: bytes, max_bytes: int) -> bytes | None:
    """Decompress a payload according to its ``Content-Encoding`` headers. Return None on failure."""
    for encoding in reversed(
        re.findall(
            r"[\w-]+", ",".join(_CONTENT_ENCODING_PATTERN.findall(headers)).lower()
        )
    ):
        if payload and encoding != "identity":
            attempts = (
                _inflate(payload, window_bits, max_bytes)
                for window_bits in _WINDOW_BITS.get(encoding, ())
            )
            payload = next(
                (content for content in attempts if content is not None), None
            )
    return payload


def decode(headers: str, content: bytes) -> str:
    """Decode using the first supported charset from the BOM, HTTP headers or meta tags, falling back to UTF-8."""
    charsets = [
        charset for bom, charset in _BYTE_ORDER_MARKS.items() if content.startswith(bom)
    ]
    charsets += _HEADER_CHARSET_PATTERN.findall(
        headers
    ) + _META_CHARSET_PATTERN.findall(content[:_CHARSET_SNIFF_BYTES].decode("latin-1"))
    for charset in charsets:
        try:
            codec = codecs.lookup(charset).name
            # Some codecs emit lone surrogates, which are not valid in Spark strings.
            return (
                content.decode(_CHARSET_SUPERSETS.get(codec, codec), "replace")
                .encode(errors="replace")
                .decode()
            )
        except (LookupError, UnicodeError):
            continue
    return content.decode(errors="replace")


def _inflate(compressed: bytes, window_bits: int, max_bytes: int) -> bytes | None:
    decompressor = zlib.decompressobj(window_bits)
    try:
        content = decompressor.decompress(compressed, max_bytes + 1)
    except zlib.error:
        return None
    return content if decompressor.eof and len(content) <= max_bytes else None
