"""Streaming aggregations over detector calls, whose boxes are stored in a static table.

Each call arrives once, so these queries are stateless: each micro-batch is aggregated and merged into
the output table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyframe.functions.scalars import utc_day
from tallyframe.operators.accuracy import (
    ACCURACY_PCT_EXPR,
    compare_counts,
    count_outcomes,
)
from tallyframe.operators.detections import with_direct_count
from tallyframe.runtime import materialize
from tallyframe.sources.sinks import BatchTable
from tallyframe.streaming.control import start

_LATEST_VALUE_TEMPLATE = "max_by({0}, struct(called_at, call_id)) AS {0}"


def _merge_batches(
    calls: DataFrame,
    detections: DataFrame,
    table: BatchTable,
    aggregate: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataStreamWriter:
    """Return a stream writer that aggregates each micro-batch and merges it into ``table``.

    A stream-static join would scan all boxes for every batch; filtering on the batch's ID range lets Parquet skip data.
    """

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        min_call_id, max_call_id = batch_df.agg(
            F.min("call_id"), F.max("call_id")
        ).first()
        table.write(
            aggregate(
                batch_df,
                detections.filter(F.col("call_id").between(min_call_id, max_call_id)),
            ),
            batch_id,
        )

    return calls.writeStream.foreachBatch(merge_batch)


def latest_counts_table(spark: SparkSession, path: str) -> BatchTable:
    """Return the output table of ``maintain_latest_counts``."""
    schema = "image_id bigint, model_name string, call_id bigint, called_at timestamp, total_pipe bigint, calls bigint"
    merge_exprs = [
        *map(_LATEST_VALUE_TEMPLATE.format, ["call_id", "called_at", "total_pipe"]),
        "sum(calls) AS calls",
    ]
    return BatchTable(spark, path, schema, ["image_id", "model_name"], merge_exprs)


def maintain_latest_counts(
    calls: DataFrame,
    detections: DataFrame,
    table: BatchTable,
    checkpoint: str,
    drain: bool = False,
) -> StreamingQuery:
    """Maintain the latest call's pipe count and the total number of calls for each image and model."""

    def aggregate_batch(batch_df: DataFrame, boxes: DataFrame) -> DataFrame:
        latest_exprs = [
            F.expr(_LATEST_VALUE_TEMPLATE.format(name))
            for name in ("call_id", "called_at")
        ]
        return with_direct_count(
            batch_df.groupBy(*table.keys).agg(
                *latest_exprs, F.expr("count(*) AS calls")
            ),
            boxes,
        )

    return start(
        _merge_batches(calls, detections, table, aggregate_batch), checkpoint, drain
    )


def daily_accuracy_table(spark: SparkSession, path: str) -> BatchTable:
    """Return the output table of ``maintain_daily_accuracy``."""
    schema = "model_name string, call_day date, total bigint, correct bigint, accuracy_pct double"
    merge_exprs = [
        "sum(total) AS total",
        "sum(correct) AS correct",
        "100 * sum(correct) / sum(total) AS accuracy_pct",
    ]
    return BatchTable(spark, path, schema, ["model_name", "call_day"], merge_exprs)


def maintain_daily_accuracy(
    calls: DataFrame,
    detections: DataFrame,
    ground_truth: DataFrame,
    table: BatchTable,
    checkpoint: str,
    drain: bool = False,
) -> StreamingQuery:
    """Maintain each model's exact-count accuracy per UTC day.

    ``ground_truth``, from ``direct_ground_truth``, is materialized once at startup.
    """
    ground_truth = materialize(ground_truth)

    def aggregate_batch(batch_df: DataFrame, boxes: DataFrame) -> DataFrame:
        comparisons = compare_counts(batch_df, boxes, ground_truth)
        return count_outcomes(
            comparisons, ["model_name", utc_day("called_at").alias("call_day")]
        ).selectExpr("*", ACCURACY_PCT_EXPR)

    return start(
        _merge_batches(calls, detections, table, aggregate_batch), checkpoint, drain
    )
