"""Batch jobs over stored records from the request topic."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyframe.kernels.codec import DEFAULT_CODEC, Codec
from tallyframe.models.base import Detector
from tallyframe.operators import messages
from tallyframe.sources.sinks import write_images

_RESPONSE_SCHEMA = "msg_partition int, msg_offset bigint, request_id string, status string, total_pipe int, response string"


def validate_requests(records: DataFrame, target: str) -> DataFrame:
    """Give each record a verdict. ``records/route=quarantine`` keeps the rejected ones with their raw value."""
    validated = messages.parse_requests(records).selectExpr(
        *messages.RECORD_KEYS,
        "request_id",
        "verdict",
        "bigint(length(image_text)) AS image_chars",
        "IF(verdict = 'accepted', NULL, msg_value) AS msg_value",
        "IF(verdict = 'accepted', 'accepted', 'quarantine') AS route",
    )
    return write_images(validated.distinct(), f"{target}/records", ["route"])


def backfill_responses(
    records: DataFrame,
    target: str,
    detector: Detector,
    clock: datetime | None = None,
    codec: Codec = DEFAULT_CODEC,
) -> DataFrame:
    """Answer each request once, into ``responses/status=success`` and ``responses/status=error``."""
    responses = messages.process_requests(
        messages.deduplicate_records(records), detector, codec, clock
    )
    write_images(
        responses.select(StructType.fromDDL(_RESPONSE_SCHEMA).names),
        f"{target}/responses",
        ["status"],
    )
    return read_responses(records.sparkSession, target)


def read_responses(
    spark: SparkSession, target: str, status: str | None = None
) -> DataFrame:
    """Read all responses of a backfill, or only the partition for the given ``status``."""
    responses = (
        spark.read.schema(_RESPONSE_SCHEMA)
        .parquet(f"{target}/responses")
        .select(StructType.fromDDL(_RESPONSE_SCHEMA).names)
    )
    return responses.filter(F.col("status") == status) if status else responses
