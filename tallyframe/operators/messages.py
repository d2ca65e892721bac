"""Transform request topic records into responses. Parsing and scoring support both batch and streaming DataFrames.

A request is a JSON object whose ``image`` field holds a base64-encoded image file.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.encoding import (
    from_base64,
    has_data_uri,
    validate_json,
    extract_string_field,
    strip_data_uri,
)
from tallyframe.kernels.codec import DEFAULT_CODEC, Codec
from tallyframe.models.base import Detector
from tallyframe.operators.inference import detect_objects
from tallyframe.operators.pictures import OutputFormat, with_base64
from tallyframe.operators.rowwise import evaluate_once
from tallyframe.runtime import repartition_if_small

RECORD_KEYS = ("msg_partition", "msg_offset")

# Response JSON fields and timestamp format.
RESPONSE_FIELDS = (
    "request_id",
    "status",
    "processed_time",
    "total_pipe",
    "out_image",
    "error_message",
)
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

ERROR_MESSAGES = {
    "not_string": "The value of 'image' is not a string.",
    "bad_base64": "The value of 'image' is not valid base64.",
    "bad_image": "The image file is damaged or in an unsupported format.",
    "too_large": "There was not enough memory to decode the image.",
    "model_error": "The image could not be counted.",
}

# Fast path: nearly all requests match this pattern, which guarantees strict JSON, so they can skip the parser.
_SIMPLE_REQUEST_PATTERN = r'\A\{"image": ?"[A-Za-z0-9+/=]*+"\}\z'

_VERDICT_EXPR = r"""
    CASE WHEN msg_value IS NULL THEN 'null_value'
         WHEN json IS NULL THEN 'bad_json'
         WHEN json NOT RLIKE r'\A\s*+\{' THEN 'not_object'
         WHEN field.has_key THEN 'accepted'
         ELSE 'no_image'
    END
"""

_ERROR_CAUSE_EXPR = """
    CASE WHEN failure IS NOT NULL THEN IF(NOT readable, 'too_large', 'model_error')
         WHEN NOT readable THEN nvl(cause, 'bad_image')
    END
"""


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Deduplicate stored records by partition and offset. For streams, use ``deduplicate_deliveries``."""
    return repartition_if_small(records.dropDuplicates(list(RECORD_KEYS)))


def parse_requests(records: DataFrame) -> DataFrame:
    """Add ``request_id``, the validation result ``verdict``, and ``image_text`` if the image field is a string."""
    decoded = records.withColumn("json", F.expr("try_validate_utf8(string(msg_value))"))
    decoded = evaluate_once(
        decoded, "is_plain", F.col("json").rlike(_SIMPLE_REQUEST_PATTERN)
    )
    is_simple = F.col("is_plain")
    validated = evaluate_once(
        decoded,
        "json",
        F.when(is_simple, F.col("json")).otherwise(validate_json("json")),
    )
    simple_field = F.expr(
        """struct(true AS has_key, split_part(json, '"', 4) AS text)"""
    )
    parsed = evaluate_once(
        validated,
        "field",
        F.when(is_simple, simple_field).otherwise(
            extract_string_field("json", "image")
        ),
    )
    return parsed.selectExpr(
        *records.columns,
        "nvl(msg_key, concat(msg_partition, '-', msg_offset)) AS request_id",
        f"{_VERDICT_EXPR} AS verdict",
        "field.text AS image_text",
    )


def filter_requests(records: DataFrame) -> DataFrame:
    """Parse records and keep those with an ``image`` key, regardless of its value."""
    return parse_requests(records).filter("verdict = 'accepted'")


def extract_payloads(requests: DataFrame, strip_header: bool) -> DataFrame:
    """Decode ``image_text`` into ``file_bytes`` (null for invalid base64) and flag data URIs in ``had_header``."""
    base64_text = strip_data_uri("image_text") if strip_header else F.col("image_text")
    stripped = requests.withColumns(
        {"had_header": has_data_uri("image_text"), "image_text": base64_text}
    )
    return evaluate_once(stripped, "file_bytes", from_base64("image_text")).drop(
        "image_text"
    )


def score_requests(
    requests: DataFrame,
    detector: Detector,
    echo: bool = True,
    codec: Codec = DEFAULT_CODEC,
) -> DataFrame:
    """Count all detections in each unmodified image, adding ``status`` and ``total_pipe`` or the error's ``cause``.

    Failures, including model errors, are isolated to the affected row and reported in its ``error_message``.
    ``echo`` adds the re-encoded image as ``out_image``.
    """
    type_checked = requests.withColumn(
        "cause", F.expr("IF(image_text IS NULL, 'not_string', NULL)")
    )
    payloads = extract_payloads(type_checked, strip_header=False).drop("had_header")
    payloads = payloads.withColumn(
        "cause", F.expr("nvl(cause, IF(file_bytes IS NULL, 'bad_base64', NULL))")
    )
    output_format = OutputFormat.FILE if echo else OutputFormat.NOTHING
    detections = detect_objects(
        payloads, detector, deliver=output_format, codec=codec, isolate=True
    )
    error_messages = F.create_map(
        *(F.lit(text) for entry in ERROR_MESSAGES.items() for text in entry)
    )
    scored = detections.withColumn("cause", F.expr(_ERROR_CAUSE_EXPR)).withColumns(
        {
            "status": F.expr("IF(cause IS NULL, 'success', 'error')"),
            "total_pipe": F.array_size("boxes"),
            "error_message": F.when(
                F.isnotnull("cause"),
                F.concat_ws(" ", error_messages[F.col("cause")], "failure"),
            ),
        }
    )
    scored = scored.drop("readable", "boxes", "out_sha256", "failure")
    return with_base64(scored) if echo else scored


def build_responses(scored: DataFrame, clock: datetime | None = None) -> DataFrame:
    """Add the remaining ``RESPONSE_FIELDS`` and serialize the non-null ones as a JSON line in ``response``.

    ``processed_time`` is ``clock`` if given, otherwise the timestamp of the current batch.
    """
    now = (
        F.lit(clock.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")
        if clock
        else F.current_timestamp()
    )
    return with_response_json(
        scored.withColumn("processed_time", F.date_format(now, TIME_FORMAT))
    )


def with_response_json(responses: DataFrame) -> DataFrame:
    """Add the JSON ``response`` column. The input must have all ``RESPONSE_FIELDS``."""
    return responses.withColumn(
        "response", F.to_json(F.struct(*RESPONSE_FIELDS), {"ignoreNullFields": "true"})
    )


def process_requests(
    records: DataFrame,
    detector: Detector,
    codec: Codec = DEFAULT_CODEC,
    clock: datetime | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return one response per accepted request, passing through the record columns listed in ``carry``."""
    requests = filter_requests(records).select(
        *RECORD_KEYS, *carry, "request_id", "image_text"
    )
    return build_responses(score_requests(requests, detector, codec=codec), clock)
