"""Request sources and response sinks for the counting stream: Kafka topics or file-based substitutes.

Kafka requires Spark's ``spark-sql-kafka-0-10`` package on the classpath.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

# Default topics used by producers.
REQUEST_TOPIC = "kafka_input"
RESPONSE_TOPIC = "kafka_output"

_STORED_RESPONSE_SCHEMA = (
    "msg_partition int, msg_offset bigint, request_id string, status string, processed_time string, "
    "total_pipe int, out_image string, error_message string"
)


class ResponseSink(Protocol):
    """A sink for the output of ``build_responses``."""

    def writer(self, responses: DataFrame) -> DataStreamWriter:
        """Return a stream writer. The caller sets the checkpoint location and trigger."""


@dataclass(frozen=True)
class Topic:
    """A Kafka topic. ``options`` are passed to Spark's Kafka source or sink and override the defaults."""

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def source_options(self) -> dict[str, str]:
        """Return the source options. By default, new streams start at the latest offsets and skip expired records."""
        defaults = {
            "subscribe": self.name,
            "startingOffsets": "latest",
            "failOnDataLoss": "false",
        }
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a stream with the ``count_requests`` schema.

        Busy partitions are split across tasks, which distributes the images over all cores without a shuffle.
        """
        reader = spark.readStream.format("kafka").option(
            "minPartitions", spark.sparkContext.defaultParallelism
        )
        return from_kafka_records(reader.options(**self.source_options()).load())

    def writer(self, responses: DataFrame) -> DataStreamWriter:
        """Return a Kafka stream writer. Delivery is at-least-once; consumers can deduplicate on the message key."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }
        return (
            to_kafka_records(responses).writeStream.format("kafka").options(**options)
        )


@dataclass(frozen=True)
class ResponseFileSink:
    """A folder of JSON Lines files. Spark's commit log provides exactly-once semantics."""

    path: str

    def writer(self, responses: DataFrame) -> DataStreamWriter:
        """Return a stream writer that writes one response per line, with the partition and offset of its request."""
        columns = StructType.fromDDL(_STORED_RESPONSE_SCHEMA).names
        return (
            responses.select(columns)
            .writeStream.format("json")
            .option("path", self.path)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the responses of all committed batches."""
        return spark.read.schema(_STORED_RESPONSE_SCHEMA).json(self.path)


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map rows from Spark's Kafka source to the ``count_requests`` schema."""
    return records.selectExpr(
        "`offset` AS msg_offset",
        "`partition` AS msg_partition",
        "string(`key`) AS msg_key",
        "`timestamp` AS sent_at",
        "`value` AS msg_value",
    )


def to_kafka_records(responses: DataFrame) -> DataFrame:
    """Map responses to the key and value columns of Spark's Kafka sink."""
    return responses.selectExpr("request_id AS `key`", "response AS `value`")
