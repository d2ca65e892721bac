"""Request processing that allows model failures to be retried later.

A streaming query has exactly-once guarantees for only one sink, so responses and failed requests are written to a
single journal table. Downstream queries read from it: one publishes the responses and another replays the failures.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyframe.kernels.codec import DEFAULT_CODEC, Codec
from tallyframe.models.base import Detector
from tallyframe.operators import messages
from tallyframe.operators.messages import RECORD_KEYS
from tallyframe.sources.sinks import AppendOnlyTable
from tallyframe.sources.topics import ResponseSink
from tallyframe.streaming.control import start

_JOURNAL_SCHEMA = (
    "msg_partition int, msg_offset bigint, request_id string, status string, processed_time string, total_pipe int, "
    "out_image string, error_message string, msg_key string, sent_at timestamp, msg_value binary, attempts int, "
    "first_outcome string, outcome string"
)

# Columns needed to replay a request, in addition to its partition and offset.
_RETRY_COLUMNS = ("msg_key", "sent_at", "msg_value", "attempts", "first_outcome")


@dataclass(frozen=True)
class Journal:
    """A table of responses partitioned by ``outcome``, which is either ``success`` or the cause of the error.

    Error rows retain the request's raw ``msg_value``. ``attempts`` and ``first_outcome`` carry over across replays.
    """

    spark: SparkSession
    path: str

    def writer(self, responses_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer for the journal. The caller sets the checkpoint and trigger."""
        entries_df = responses_df.withColumns(
            {
                "outcome": F.expr("nvl(cause, 'success')"),
                "first_outcome": F.expr("coalesce(first_outcome, cause, 'success')"),
                "msg_value": F.expr("IF(status = 'error', msg_value, NULL)"),
            }
        )
        return AppendOnlyTable(
            self.spark, self.path, _JOURNAL_SCHEMA, partition_by=["outcome"]
        ).writer(entries_df)

    def read(self) -> DataFrame:
        """Read the entries of all committed batches."""
        return self.spark.read.schema(_JOURNAL_SCHEMA).parquet(self.path)

    def stream(self) -> DataFrame:
        """Read the entries as a stream. Each batch becomes visible once it is committed."""
        return self.spark.readStream.schema(_JOURNAL_SCHEMA).parquet(self.path)


def answer_into_journal(
    records: DataFrame,
    journal: Journal,
    checkpoint: str,
    detector: Detector,
    codec: Codec = DEFAULT_CODEC,
    drain: bool = False,
) -> StreamingQuery:
    """Process requests like ``count_stream`` and journal the responses, retaining the payload of failed requests."""
    first_attempt_df = records.withColumns(
        {"attempts": F.lit(1), "first_outcome": F.lit(None).cast("string")}
    )
    return start(
        journal.writer(
            messages.process_requests(
                first_attempt_df, detector, codec, carry=_RETRY_COLUMNS
            )
        ),
        checkpoint,
        drain,
    )


def publish_responses(
    journal: Journal, sink: ResponseSink, checkpoint: str, drain: bool = False
) -> StreamingQuery:
    """Publish a journal's responses unchanged to a topic or file sink, without rescoring any image."""
    return start(
        sink.writer(messages.with_response_json(journal.stream())), checkpoint, drain
    )


def replay_failures(
    journal: Journal,
    sink: ResponseSink,
    checkpoint: str,
    detector: Detector,
    codec: Codec = DEFAULT_CODEC,
    drain: bool = False,
    causes: Sequence[str] = ("model_error",),
) -> StreamingQuery:
    """Retry the requests that failed with one of ``causes``, reading only the matching journal partitions.

    Each failure is replayed once per checkpoint, regardless of restarts. If ``sink`` is another journal, requests
    that fail again can be replayed from there.
    """
    failed_df = (
        journal.stream()
        .filter(F.col("outcome").isin(list(causes)))
        .select(*RECORD_KEYS, *_RETRY_COLUMNS)
    )
    retry_df = failed_df.withColumn("attempts", F.col("attempts") + 1)
    return start(
        sink.writer(
            messages.process_requests(retry_df, detector, codec, carry=_RETRY_COLUMNS)
        ),
        checkpoint,
        drain,
    )


def get_latest_responses(*journals: Journal) -> DataFrame:
    """Return each request's latest entry, given a journal and its replay journals in order. Duplicates are kept."""

    def merge_replay(entries_df: DataFrame, replayed_df: DataFrame) -> DataFrame:
        unretried_df = entries_df.filter("outcome <> 'success'").join(
            replayed_df, list(RECORD_KEYS), "anti"
        )
        return (
            entries_df.filter("outcome = 'success'")
            .unionByName(unretried_df)
            .unionByName(replayed_df)
        )

    return reduce(merge_replay, (journal.read() for journal in journals))
