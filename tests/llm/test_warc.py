"""Tests for reading and writing WARC files. All pages and archives, including corrupt ones, are synthetic."""

import gzip
import hashlib
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyframe.llm import queries
from tallyframe.llm.warc import (
    ArchiveLayout,
    read_warc,
    resolve_revisits,
    with_revisit_targets,
    write_warc,
)
from tallyframe.llm.warc_records import FramingError, decode_chunked, encode_chunked
from tallyframe.runtime import session_setting
from tests.llm.samples import pages, random_text
from tests.support import assert_same_rows

CHUNKED_RESPONSE = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: Chunked\r\n\r\n5;x=1\r\nhello\r\nA\r\n, archive!\r\n0\r\nA: b\r\n\r\n"


def record(block, **fields):
    field_lines = "".join(
        f"WARC-{name.replace('_', '-')}: {value}\r\n" for name, value in fields.items()
    )
    header = f"WARC/1.0\r\n{field_lines}Content-Type:\r\n application/http\r\nContent-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def segments(record_id, total=len(CHUNKED_RESPONSE)):
    continuation_fields = {"Type": "continuation", "Segment_Origin_ID": record_id}
    return [
        record(
            CHUNKED_RESPONSE[:49],
            Type="response",
            Record_ID=record_id,
            Segment_Number=1,
        ),
        record(CHUNKED_RESPONSE[49:60], **continuation_fields, Segment_Number=2),
        record(
            CHUNKED_RESPONSE[60:],
            **continuation_fields,
            Segment_Number=3,
            Segment_Total_Length=total,
        ),
    ]


@given(st.binary(), st.integers(1, 40))
def test_chunked_encoding_round_trip(payload, chunk_size):
    assert decode_chunked(encode_chunked(payload, chunk_size)) == payload


@pytest.mark.parametrize(
    "body",
    [
        b"",
        b"5\r\nhel",
        b"5\r\nhello\r\n",
        b"3\r\nhello\r\n0\r\n\r\n",
        b"f" * 40 + b"\r\n",
    ],
)
def test_malformed_chunks_raise_framing_error(body):
    with pytest.raises(FramingError):
        decode_chunked(body)


def test_segments_are_reassembled_across_files_and_validated(spark, tmp_path):
    valid = segments("good")
    with_gap = segments("gap")
    truncated = segments("cut")
    bad_length = segments("wrong", total=5)
    (tmp_path / "a b.warc").write_bytes(
        b"".join([valid[2], with_gap[0], *bad_length, *truncated[:2], valid[1]])
    )
    unsegmented = [
        record(
            CHUNKED_RESPONSE,
            Type="response",
            Record_ID="forged",
            Payload_Digest="sha1:" + "A" * 32,
        ),
        record(CHUNKED_RESPONSE[:60], Type="response", Record_ID="short"),
        record(b"", Type="revisit", Record_ID="again", Refers_To="good"),
        record(b"", Type="revisit", Record_ID="orphan", Refers_To="nothing"),
    ]
    gzip_members = [
        gzip.compress(part)
        for part in (valid[1], with_gap[2], valid[0], *unsegmented, unsegmented[0])
    ]
    (tmp_path / "c.warc.gz").write_bytes(b"".join(gzip_members)[:-40])

    records_df = read_warc(spark, str(tmp_path))
    assert records_df.filter("problem = 'damaged_file'").count() == 1
    expected = [
        ("good", b"hello, archive!", None),
        ("again", b"hello, archive!", None),
        ("gap", None, "missing_segments"),
        ("cut", None, "missing_segments"),
        ("wrong", None, "wrong_length"),
        ("forged", b"hello, archive!", "wrong_digest"),
        ("short", None, "bad_chunks"),
        ("orphan", None, "missing_response"),
    ]
    assert_same_rows(
        resolve_revisits(records_df).select("record_id", "payload", "problem"), expected
    )

    metadata_df = resolve_revisits(read_warc(spark, str(tmp_path), with_payloads=False))
    expected_metadata = [
        (record_id, None, payload and len(payload), problem)
        for record_id, payload, problem in expected
    ]
    assert_same_rows(
        metadata_df.select("record_id", "payload", "payload_bytes", "problem"),
        expected_metadata,
    )


def test_frequent_duplicate_payloads_are_dropped_without_partition_skew(spark):
    """A third of the pages share one payload, a third are empty, and the rest are duplicate pairs."""
    text_expr = "binary(CASE id % 3 WHEN 0 THEN 'the common page' WHEN 1 THEN '' ELSE 'a pair of ' || id div 6 END)"
    pages_df = spark.range(6000).selectExpr(
        "id AS page_id", "string(NULL) AS url", f"{text_expr} AS text"
    )
    with (
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        session_setting(spark, "spark.sql.adaptive.enabled", "false"),
    ):
        result_df = with_revisit_targets(
            pages_df.withColumn("digest", F.unhex(F.sha1("text"))),
            revisit_bytes=10,
            n_common=1,
        )
        actual = result_df.selectExpr(
            "page_id", "response.page_id", "length(text) = 0", "spark_partition_id()"
        ).collect()
    response_ids = [(5997, None, n // 6 * 6 + 5)[n % 3] for n in range(6000)]
    expected = [
        (n, response_id, n % 3 != 2 and n != 5997)
        for n, response_id in enumerate(response_ids)
    ]
    assert_same_rows([row[:3] for row in actual], expected)
    assert max(Counter(row[3] for row in actual).values()) < 1000


def test_edge_case_pages_round_trip(spark, tmp_path):
    large = "é" * 500
    small = "x" * 999
    long = random_text("long", 30_000) + "\r\n\r\nWARC/1.1\r\n0\r\n\r\n"
    cases = [
        *[
            (page_id, f"http://example.org/{page_id}", large, "revisit", 40)
            for page_id in range(30)
        ],
        (None, "http://example.org/é", large, "revisit", 40),
        *[(40, None, large, "response", None)] * 2,
        (41, "", small, "response", None),
        (42, "", small, "response", None),
        (-(2**63), "u", None, "response", None),
        (44, "u", "", "response", None),
        (45, "u", long, "response", None),
    ]
    layout = ArchiveLayout(segment_bytes=700, chunk_bytes=300)
    files = write_warc(
        pages(spark, [case[:3] for case in cases]), str(tmp_path), layout
    ).collect()
    assert sum(file.n_pages for file in files) == len(cases)
    assert sorted(file.file_name for file in files) == sorted(
        file.name for file in tmp_path.iterdir()
    )

    resolved_df = resolve_revisits(read_warc(spark, str(tmp_path)))
    expected = [
        (page_id, url, (html or "").encode(), *rest, None)
        for page_id, url, html, *rest in cases
    ]
    assert_same_rows(
        resolved_df.select(
            "page_id", "url", "payload", "record_type", "refers_to", "problem"
        ),
        expected,
    )


def test_url_is_escaped_to_prevent_header_injection(spark, tmp_path):
    write_warc(pages(spark, [(1, "u\r\nPage-ID: 2", "x")]), str(tmp_path))
    assert b"URI: u%0D%0APage-ID:%202\r\n" in gzip.decompress(
        next(tmp_path.iterdir()).read_bytes()
    )


def test_oversized_header_line_is_flagged(spark, tmp_path):
    # Simulate a corrupt file with a 16 MiB header line.
    (tmp_path / "a.warc").write_bytes(
        b"WARC/1.1\r\nX: " + b"x" * (1 << 24) + b"\r\nContent-Length: 0\r\n\r\n"
    )
    assert_same_rows(
        read_warc(spark, str(tmp_path)).select("problem"), [("damaged_file",)]
    )


def test_empty_input(spark, tmp_path):
    assert write_warc(pages(spark, []), str(tmp_path)).isEmpty()
    assert resolve_revisits(read_warc(spark, str(tmp_path))).isEmpty()


def test_round_trip_query_matches_python_reference(spark, medium):
    payloads = {page.page_id: (page.html or "").encode() for page in medium["pages"]}
    response_ids = {
        payload: page_id
        for page_id, payload in sorted(payloads.items())
        if len(payload) >= 1000
    }
    expected = [
        (page_id, len(payload), hashlib.sha1(payload).hexdigest())
        + (
            ("response", None)
            if response_ids.get(payload, page_id) == page_id
            else ("revisit", response_ids[payload])
        )
        for page_id, payload in payloads.items()
    ]
    actual = queries.warc_round_trip(spark, medium.path).collect()
    assert_same_rows([row[:5] for row in actual], expected)
    assert any(row.n_segments > 1 for row in actual)
