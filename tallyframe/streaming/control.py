"""Startup of streaming queries."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyframe.runtime import SHUFFLE_PARTITIONS, tune_local_shuffle_partitions


def start(writer: DataStreamWriter, checkpoint: str, drain: bool) -> StreamingQuery:
    """Start a streaming query that records its progress in ``checkpoint``. Any sink failure terminates it."""
    spark = SparkSession.active()
    writer = writer.option("checkpointLocation", checkpoint)
    # State partitions are never coalesced, so every batch would incur the overhead of the default 200.
    # A query keeps the config it started with, so the override can be unset afterwards.
    was_tuned = tune_local_shuffle_partitions(spark)
    try:
        return (writer.trigger(availableNow=True) if drain else writer).start()
    finally:
        if was_tuned:
            spark.conf.unset(SHUFFLE_PARTITIONS)
