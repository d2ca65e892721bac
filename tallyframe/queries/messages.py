"""Queries on stored records from the request topic."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyframe.models.colour import ColourDetector
from tallyframe.operators import messages
from tallyframe.plans import backlog
from tallyframe.runtime import scratch_folder
from tallyframe.sources.tables import Tables

# Fixed processing time keeps responses deterministic across runs.
BACKFILL_TIMESTAMP = datetime(2025, 3, 10)


def parse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each record as a request and report the rejection reason for invalid records."""
    records = Tables(spark, data_dir).balanced("count_requests")
    return backlog.validate_requests(records, scratch_folder(spark, "screened")).drop(
        "msg_value", "route"
    )


def extract_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size in bytes and SHA-256 digest of each request's payload."""
    requests = messages.filter_requests(
        Tables(spark, data_dir).balanced("count_requests")
    )
    payload_metadata = messages.extract_payloads(
        requests, strip_header=True
    ).selectExpr(
        *messages.RECORD_KEYS,
        "had_header",
        "bigint(length(file_bytes)) AS byte_count",
        "sha2(file_bytes, 256) AS payload_sha256",
    )
    return payload_metadata.distinct()


def backfill_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the JSON response for each stored request."""
    records = Tables(spark, data_dir)["count_requests"]
    return backlog.backfill_responses(
        records, scratch_folder(spark, "backfill"), ColourDetector(), BACKFILL_TIMESTAMP
    )
