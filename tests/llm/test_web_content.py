"""Tests for decoding HTTP responses. All responses, including corrupt ones, are synthetic."""

import gzip
import hashlib
import zlib

import pytest

from tallyframe.llm.warc import read_warc, resolve_revisits
from tallyframe.llm.warc_records import format_digest, encode_chunked
from tallyframe.llm.web_content import decode_pages, decode, unpack
from tests.llm.test_warc import record
from tests.support import assert_same_rows

PAGE = "<p>café “au lait”</p>"
PAGE_BYTES = PAGE.encode()


@pytest.mark.parametrize(
    ("codings", "payload", "expected"),
    [
        ("identity", PAGE_BYTES, PAGE_BYTES),
        ("GZIP", gzip.compress(PAGE_BYTES), PAGE_BYTES),
        ("deflate", zlib.compress(PAGE_BYTES), PAGE_BYTES),
        ("deflate", zlib.compress(PAGE_BYTES, wbits=-15), PAGE_BYTES),
        ("deflate, gzip", gzip.compress(zlib.compress(PAGE_BYTES)), PAGE_BYTES),
        ("gzip", b"", b""),
        ("gzip", gzip.compress(PAGE_BYTES)[:-9], None),
        ("gzip", gzip.compress(bytes(100)), bytes(100)),
        ("gzip", gzip.compress(bytes(101)), None),
        ("br", PAGE_BYTES, None),
    ],
    ids=[
        "plain",
        "gzip",
        "zlib",
        "raw",
        "twice",
        "empty",
        "cut",
        "largest",
        "too large",
        "unknown",
    ],
)
def test_content_encodings(codings, payload, expected):
    assert (
        unpack(
            f"HTTP/1.1 200 OK\r\nContent-Encoding: {codings}\r\nServer: x", payload, 100
        )
        == expected
    )


@pytest.mark.parametrize(
    ("charset", "text", "encoding"),
    [
        ("ISO-8859-1", PAGE, "cp1252"),
        ('"koi8-r"', "<meta charset=utf-8>труба", "koi8-r"),
        ("unheard-of", "<meta charset='Shift_JIS'>管", "shift_jis"),
        ("latin1", PAGE, "utf-16"),
        ("latin1", PAGE, "utf-8-sig"),
        ("base64", PAGE, "utf-8"),
        ("idna", PAGE, "utf-8"),
    ],
)
def test_character_encodings(charset, text, encoding):
    assert (
        decode(
            f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset={charset}",
            text.encode(encoding),
        )
        == text
    )


def test_decodes_responses_and_revisits_into_pages(spark, tmp_path):
    headers = b"HTTP/1.1 200 OK\r\nContent-Type: text/html;charset=latin1\r\nContent-Encoding: gzip\r\n"
    compressed = gzip.compress(PAGE.encode("cp1252"))
    message = (
        headers + b"Transfer-Encoding: chunked\r\n\r\n" + encode_chunked(compressed, 7)
    )
    digest = format_digest(hashlib.sha1(compressed).digest())
    records = [
        *(
            record(message, Type="response", Record_ID=name, Target_URI=name)
            for name in ("first", "copy")
        ),
        record(
            headers + b"\r\n" + compressed[:20],
            Type="response",
            Record_ID="cut",
            Target_URI="cut",
        ),
        record(
            b"", Type="revisit", Record_ID="a", Target_URI="by id", Refers_To="first"
        ),
        record(
            b"",
            Type="revisit",
            Record_ID="b",
            Target_URI="by digest",
            Payload_Digest=digest,
        ),
        record(b"", Type="revisit", Record_ID="c", Target_URI="by nothing"),
    ]
    (tmp_path / "crawl.warc").write_bytes(b"".join(records))

    resolved_df = resolve_revisits(read_warc(spark, str(tmp_path)))
    actual = decode_pages(resolved_df).collect()
    expected = [(url, PAGE, None) for url in ("first", "copy", "by id", "by digest")]
    expected += [("cut", None, "bad_content"), ("by nothing", None, "missing_response")]
    assert_same_rows([page[1:] for page in actual], expected)
    assert len({page.page_id for page in actual}) == len(records)
    assert decode_pages(resolved_df.limit(0)).isEmpty()
