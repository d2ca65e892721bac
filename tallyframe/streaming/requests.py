"""Streaming queries over the request topic.

Producer clocks can be days behind and no record may be dropped as late, so these queries use no watermark.
Queries that deduplicate redeliveries therefore keep one bit of state per record, in compressed bitmaps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyframe.functions.scalars import utc_hour
from tallyframe.kernels.codec import DEFAULT_CODEC, Codec
from tallyframe.models.base import Detector
from tallyframe.operators import messages
from tallyframe.operators.messages import RECORD_KEYS
from tallyframe.sources.sinks import AppendOnlyTable, BatchTable
from tallyframe.sources.topics import ResponseSink
from tallyframe.streaming.control import start
from tallyframe.streaming.deliveries import deduplicate_deliveries


def count_stream(
    records: DataFrame,
    sink: ResponseSink,
    checkpoint: str,
    detector: Detector,
    codec: Codec = DEFAULT_CODEC,
    drain: bool = False,
) -> StreamingQuery:
    """Respond to every request with a count or an error. The query is stateless and needs no shuffle."""
    return start(
        sink.writer(messages.process_requests(records, detector, codec)),
        checkpoint,
        drain,
    )


def routed_requests_table(spark: SparkSession, path: str) -> AppendOnlyTable:
    """The outputs of ``isolate_failures``: the folders ``status=success`` and ``status=error``."""
    schema = (
        "msg_partition int, msg_offset bigint, request_id string, total_pipe int, cause string, "
        "msg_value binary, status string"
    )
    return AppendOnlyTable(spark, path, schema, partition_by=["status"])


def isolate_failures(
    records: DataFrame,
    table: AppendOnlyTable,
    checkpoint: str,
    detector: Detector,
    codec: Codec = DEFAULT_CODEC,
    drain: bool = False,
) -> StreamingQuery:
    """Route each request and its raw value to the success or error partition, recording the cause of each failure."""
    requests_df = messages.filter_requests(records).select(
        *RECORD_KEYS, "request_id", "msg_value", "image_text"
    )
    return start(
        table.writer(
            messages.score_requests(requests_df, detector, echo=False, codec=codec)
        ),
        checkpoint,
        drain,
    )


def hourly_totals_table(spark: SparkSession, path: str) -> BatchTable:
    """Return the output table of ``keep_hourly_totals``."""
    schema = "hour_start timestamp, records bigint, dropped bigint, successes bigint, errors bigint, pipes bigint"
    return BatchTable(spark, path, schema, ["hour_start"])


def keep_hourly_totals(
    records: DataFrame,
    table: BatchTable,
    checkpoint: str,
    detector: Detector,
    codec: Codec = DEFAULT_CODEC,
    drain: bool = False,
) -> StreamingQuery:
    """Aggregate deduplicated records into record, outcome and pipe counts per UTC hour of ``sent_at``."""
    parsed_df = messages.parse_requests(
        deduplicate_deliveries(records, *RECORD_KEYS)
    ).select("sent_at", "verdict", "image_text")
    totals_df = (
        messages.score_requests(parsed_df, detector, echo=False, codec=codec)
        .groupBy(utc_hour("sent_at").alias("hour_start"))
        .agg(
            F.expr("count(*) AS records"),
            F.expr("count_if(verdict <> 'accepted') AS dropped"),
            F.expr("count_if(status = 'success') AS successes"),
            F.expr("count_if(verdict = 'accepted' AND status = 'error') AS errors"),
            F.expr("nvl(sum(total_pipe), 0) AS pipes"),
        )
    )
    return start(
        totals_df.writeStream.outputMode("update").foreachBatch(table.write),
        checkpoint,
        drain,
    )


def latest_responses_table(spark: SparkSession, path: str) -> BatchTable:
    """Return the output table of ``keep_current_answers``."""
    schema = (
        "request_id string, msg_partition int, msg_offset bigint, sent_at timestamp, status string, "
        "total_pipe int, attempts bigint"
    )
    return BatchTable(spark, path, schema, ["request_id"])


def keep_current_answers(
    records: DataFrame,
    table: BatchTable,
    checkpoint: str,
    detector: Detector,
    codec: Codec = DEFAULT_CODEC,
    drain: bool = False,
) -> StreamingQuery:
    """Upsert the response to the latest request for each ``request_id``, along with its number of distinct requests."""
    requests_df = messages.filter_requests(
        deduplicate_deliveries(records, *RECORD_KEYS)
    )
    responses_df = messages.score_requests(
        requests_df.select(*RECORD_KEYS, "request_id", "sent_at", "image_text"),
        detector,
        echo=False,
        codec=codec,
    )
    latest_response = F.max(
        F.struct("sent_at", *RECORD_KEYS, "status", "total_pipe")
    ).alias("newest")
    latest_df = (
        responses_df.groupBy("request_id")
        .agg(latest_response, F.expr("count(*) AS attempts"))
        .select("*", "newest.*")
    )
    return start(
        latest_df.writeStream.outputMode("update").foreachBatch(table.write),
        checkpoint,
        drain,
    )
