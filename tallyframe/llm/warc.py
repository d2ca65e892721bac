"""Write pages to WARC files, and read WARC files with segmented records reassembled.

A large record may be split into segments spread across any number of files. The reader groups segments by origin id,
sorts them by segment number, and validates their completeness and total length. Chunked transfer encoding can only be
decoded after reassembly, since a segment boundary may fall anywhere. Unsegmented records bypass this shuffle.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import posixpath
import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm import warc_records as records
from tallyframe.llm.batches import chunks, rows_to_batches, map_partitions
from tallyframe.llm.files import (
    create_output_dir,
    open_file,
    partition_file_name,
    whole_file,
)
from tallyframe.runtime import join_aggregates, store

# Standard WARC profile URI for a revisit whose payload is identical to that of an earlier record.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_RESPONSE_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
_PLACEHOLDER_URL = "urn:tallyframe:no-url"

_RECORD_FIELDS = {
    "record_id": "string",
    "record_type": "string",
    "page_id": "long",
    "url": "string",
    "captured_at": "string",
    "http_head": "string",
    "payload": "binary",
    "payload_bytes": "long",
    "payload_digest": "string",
    "refers_to_record": "string",
    "n_segments": "long",
    "problem": "string",
    "file": "string",
}
_SEGMENT_FIELDS = {
    "origin_id": "string",
    "segment_no": "long",
    "fields": "map<string, string>",
    "block": "binary",
}

_BATCH_BYTES = 4 << 20

# Broadcast the digests of the N most duplicated payloads. Any other payload accounts for at most 1/N of all pages.
_MAX_COMMON_PAYLOADS = 10_000


@dataclass(frozen=True)
class ArchiveLayout:
    """Options for writing WARC files.

    Record blocks are split into segments of ``segment_bytes``, and HTTP bodies into chunks of ``chunk_bytes``.
    Payloads of at least ``revisit_bytes`` are deduplicated. ``captured_at`` is the timestamp set on every record.
    """

    segment_bytes: int = 16 << 10
    chunk_bytes: int = 4 << 10
    revisit_bytes: int = 1000
    captured_at: datetime = field(default_factory=lambda: datetime.now(UTC))


def write_warc(
    pages_df: DataFrame, path: str, layout: ArchiveLayout | None = None
) -> DataFrame:
    """Write one record per row to ``part-*.warc.gz`` in a new directory, and return the file names and page counts.

    Among pages sharing a large payload, the one with the largest ``page_id``, then ``url``, is written as the response
    and the rest as revisits; nulls sort lowest. Duplicate rows produce identical records. Null html is written as an
    empty payload, null ids and URLs round-trip as null, and empty input produces no files. Whitespace and control
    characters in URLs are percent-encoded.
    """
    spark = pages_df.sparkSession
    layout = layout or ArchiveLayout()
    folder = create_output_dir(spark, path)
    df = pages_df.selectExpr(
        "bigint(page_id) AS page_id",
        "string(url) AS url",
        "binary(nvl(html, '')) AS text",
    )
    with_targets_df = with_revisit_targets(
        df.withColumn("digest", F.unhex(F.sha1("text"))), layout.revisit_bytes
    )
    schema = "file_name string, n_pages long"
    return store(
        map_partitions(
            with_targets_df, partial(_write_archive, folder, layout), schema
        ),
        "archives",
    )


def with_revisit_targets(
    pages_df: DataFrame, revisit_bytes: int, n_common: int = _MAX_COMMON_PAYLOADS
) -> DataFrame:
    """Add a ``response`` column identifying the canonical page for each duplicated payload.

    The input has the columns ``page_id``, ``url``, ``text`` and ``digest``. The ``n_common`` most frequent payloads
    are resolved with a broadcast join, and their revisits drop their text before the shuffle. These rows and small
    pages need no match in the join that resolves the remaining payloads, so they get per-page join keys to avoid skew.
    """
    page = F.struct("page_id", "url")
    is_large = F.length("text") >= revisit_bytes
    counts_df = (
        pages_df.filter(is_large)
        .groupBy("digest")
        .agg(F.max(page).alias("response"), F.count("*").alias("copies"))
    )
    duplicates_df = store(counts_df.filter("copies > 1"), "repeated-payloads")
    hot_keys_df = (
        duplicates_df.orderBy(F.desc("copies"), "digest")
        .limit(n_common)
        .selectExpr("digest", "response AS known")
    )
    hot_response = F.col("known")
    page_key = F.xxhash64(page).cast("string").cast("binary")
    keyed_df = pages_df.join(F.broadcast(hot_keys_df), "digest", "left").select(
        *("page_id", "url", "digest", "known"),
        F.when(hot_response.isNull() | hot_response.eqNullSafe(page), F.col("text"))
        .otherwise(F.lit(b""))
        .alias("text"),
        F.when(hot_response.isNull() & is_large, F.col("digest"))
        .otherwise(page_key)
        .alias("key"),
    )
    joined_df = keyed_df.join(
        duplicates_df.selectExpr("digest AS key", "response"), "key", "left"
    )
    return joined_df.select(
        "page_id",
        "url",
        "text",
        "digest",
        F.coalesce(hot_response, "response").alias("response"),
    )


def read_warc(spark: SparkSession, path: str, with_payloads: bool = True) -> DataFrame:
    """Read all ``*.warc`` and ``*.warc.gz`` files under ``path``, reassembling each segmented record into one row.

    ``payload`` has its HTTP framing removed, and ``payload_digest`` is its hex SHA-1. A revisit has no payload, only
    its declared digest; see ``resolve_revisits``. Corrupt data never fails the job. It is reported in ``problem`` as
    ``missing_segments``, ``wrong_length``, ``bad_chunks`` or ``wrong_digest``, and a single ``damaged_file`` row
    represents the unreadable remainder of a file. Each record must fit in one row.

    If ``with_payloads`` is false, payloads are still decoded, measured and verified, but are left null and not stored.
    """
    files_df = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    scanned_df = map_partitions(
        files_df.select("path"),
        partial(_scan_archives, with_payloads),
        _to_ddl(_RECORD_FIELDS | _SEGMENT_FIELDS),
    )
    scanned_df = store(scanned_df, "records", compression="zstd")
    # Collect one group per record. Copied archives may contain duplicate segments, so deduplicate them first.
    segments_df = (
        scanned_df.filter("origin_id IS NOT NULL")
        .groupBy("origin_id", "segment_no")
        .agg(
            F.min_by(F.struct("file", "fields", "block"), "file").alias("one"),
            F.count("*").alias("copies"),
        )
        .groupBy("origin_id")
        .agg(
            F.collect_list(F.struct("segment_no", "copies", "one.*")).alias("segments")
        )
    )
    reassembled_df = map_partitions(
        segments_df.select("segments"),
        partial(_reassemble_batches, with_payloads),
        _to_ddl(_RECORD_FIELDS),
    )
    reassembled_df = store(reassembled_df, "reassembled", compression="zstd")
    return (
        scanned_df.filter("origin_id IS NULL")
        .select(*_RECORD_FIELDS)
        .unionByName(reassembled_df)
    )


def resolve_revisits(records_df: DataFrame) -> DataFrame:
    """Return the responses and revisits from ``read_warc``, filling in each revisit's content from its response.

    ``refers_to`` is set to the response's ``page_id``. A revisit with no record reference resolves to the response
    with the same payload digest and the largest ``page_id``. If the response is not in the archive, ``problem`` is
    ``missing_response``. Payloads are shuffled only if the caller selects them.
    """
    content_cols = [
        "http_head",
        "payload",
        "payload_bytes",
        "payload_digest",
        "problem",
    ]
    responses_df, revisits_df = (
        records_df.filter(F.col("record_type") == record_type)
        for record_type in ("response", "revisit")
    )
    canonical_df = responses_df.groupBy("payload_digest").agg(
        F.max(F.struct("page_id", "record_id")).alias("holder")
    )
    by_digest_df = join_aggregates(
        revisits_df.filter("refers_to_record IS NULL"),
        canonical_df,
        "payload_digest",
        "left",
    )
    by_digest_df = by_digest_df.withColumn(
        "refers_to_record", F.col("holder.record_id")
    ).drop("holder")
    originals_df = responses_df.dropDuplicates(["record_id"]).selectExpr(
        "record_id AS refers_to_record",
        "page_id AS refers_to",
        "true AS is_found",
        *content_cols,
    )
    revisits_df = (
        revisits_df.filter("refers_to_record IS NOT NULL")
        .unionByName(by_digest_df)
        .drop(*content_cols)
    )
    revisits_df = join_aggregates(revisits_df, originals_df, "refers_to_record", "left")
    revisits_df = revisits_df.withColumn(
        "problem", F.expr("if(is_found, problem, 'missing_response')")
    ).drop("is_found")
    return responses_df.withColumn("refers_to", F.lit(None).cast("long")).unionByName(
        revisits_df
    )


def _write_archive(
    folder: str, layout: ArchiveLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    pages = chain.from_iterable(
        chunk.to_pylist() for chunk in chunks(batches, _BATCH_BYTES)
    )
    if (first_page := next(pages, None)) is None:
        return
    file_name = partition_file_name(".warc.gz")
    date = layout.captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    warcinfo = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": records.record_id(folder, file_name, date),
        "WARC-Date": date,
    }
    warcinfo |= {"WARC-Filename": file_name, "Content-Type": "application/warc-fields"}
    n_pages = 0
    with whole_file(folder, file_name) as stream:
        stream.write(
            records.format_record(
                warcinfo, b"software: tallyframe\r\nformat: WARC File Format 1.1\r\n"
            )
        )
        for page in chain([first_page], pages):
            stream.write(b"".join(_format_page(page, date, layout)))
            n_pages += 1
    yield {"file_name": [file_name], "n_pages": [n_pages]}


def _format_page(page: dict, date: str, layout: ArchiveLayout) -> Iterable[bytes]:
    def make_record_id(row: dict) -> str:
        return records.record_id(row["page_id"], row["url"], page["digest"], date)

    url = (
        _PLACEHOLDER_URL
        if page["url"] is None
        else re.sub(r"[\s\x00-\x1f]", lambda match: quote(match[0]), page["url"])
    )
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": records.format_digest(page["digest"]),
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if (
        page["response"]
        and (response_id := make_record_id(page["response"]))
        != fields["WARC-Record-ID"]
    ):
        fields |= {
            "WARC-Type": "revisit",
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": response_id,
        }
        return [records.format_record(fields, _HTTP_RESPONSE_HEADER)]
    block = _HTTP_RESPONSE_HEADER + records.encode_chunked(
        page["text"], layout.chunk_bytes
    )
    return records.format_segments(fields, block, layout.segment_bytes)


def _scan_archives(
    with_payloads: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    files = chain.from_iterable(batch["path"].to_pylist() for batch in batches)
    return rows_to_batches(
        _flatten_records(map(_scan_archive, files), with_payloads),
        _RECORD_FIELDS | _SEGMENT_FIELDS,
    )


def _flatten_records(
    groups: Iterable[Iterable[dict]], with_payloads: bool
) -> Iterator[dict]:
    return (
        record if with_payloads else record | {"payload": None}
        for record in chain.from_iterable(groups)
    )


def _scan_archive(file: str) -> Iterator[dict]:
    """Yield a file's unsegmented records decoded, and its segments raw for later reassembly."""
    with io.BufferedReader(
        open_file(*posixpath.split(file)), _BATCH_BYTES
    ) as raw_stream:
        stream = (
            gzip.GzipFile(fileobj=raw_stream, mode="rb")
            if file.endswith(".gz")
            else raw_stream
        )
        try:
            for fields, block in records.parse_records(stream):
                segment_no = records.parse_int64(fields.get("warc-segment-number"))
                origin_id = fields.get(
                    "warc-segment-origin-id", fields.get("warc-record-id")
                )
                if segment_no is None or origin_id is None:
                    yield _decode_record(file, fields, block)
                else:
                    yield {
                        "file": file,
                        "origin_id": origin_id,
                        "segment_no": segment_no,
                        "fields": fields,
                        "block": block,
                    }
        except (records.FramingError, gzip.BadGzipFile, zlib.error, EOFError):
            yield {"file": file, "problem": "damaged_file"}


def _reassemble_batches(
    with_payloads: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    groups = (group.as_py() for batch in batches for group in batch["segments"])
    return rows_to_batches(
        _flatten_records(map(_reassemble_segments, groups), with_payloads),
        _RECORD_FIELDS,
    )


def _reassemble_segments(segments: list[dict]) -> list[dict]:
    """Reassemble a record from its segments, and return it once per copy of its first segment."""
    segments.sort(key=lambda segment: segment["segment_no"])
    first = segments[0]
    block = b"".join(segment["block"] for segment in segments)
    total_length = records.parse_int64(
        dict(segments[-1]["fields"]).get("warc-segment-total-length")
    )
    if total_length is None or [segment["segment_no"] for segment in segments] != list(
        range(1, len(segments) + 1)
    ):
        record = _extract_record_metadata(first["file"], dict(first["fields"])) | {
            "problem": "missing_segments"
        }
    elif total_length != len(block):
        record = _extract_record_metadata(first["file"], dict(first["fields"])) | {
            "problem": "wrong_length"
        }
    else:
        record = _decode_record(first["file"], dict(first["fields"]), block)
    return [record | {"n_segments": len(segments)}] * first["copies"]


def _extract_record_metadata(file: str, fields: dict[str, str]) -> dict:
    url = fields.get("warc-target-uri")
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "page_id": records.parse_int64(fields.get("page-id")),
        "url": None if url == _PLACEHOLDER_URL else url,
        "captured_at": fields.get("warc-date"),
        "payload_digest": records.parse_digest(fields.get("warc-payload-digest")),
        "refers_to_record": fields.get("warc-refers-to"),
        "n_segments": 1,
        "file": file,
    }


def _decode_record(file: str, fields: dict[str, str], block: bytes) -> dict:
    record = _extract_record_metadata(file, fields)
    if record["record_type"] == "revisit":
        return record
    try:
        is_http = fields.get("content-type", "").startswith("application/http")
        headers, payload = (
            records.split_http_message(block) if is_http else (None, block)
        )
    except records.FramingError:
        return record | {"problem": "bad_chunks"}
    digest = hashlib.sha1(payload).hexdigest()
    problem = None if record["payload_digest"] in (None, digest) else "wrong_digest"
    payload_fields = {
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": digest,
    }
    return record | payload_fields | {"http_head": headers, "problem": problem}


def _to_ddl(columns: dict[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
