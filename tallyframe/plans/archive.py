"""Bucketed storage of recorded calls and boxes, optimized for repeated evaluation.

Labels and thresholds change far more often than images are scored, and the boxes are by far the largest table.
An archive shuffles them once, at write time: both tables are deduplicated, bucketed and sorted by call.
Later joins between boxes and calls need no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.defaults import DIRECT_CONFIDENCE, MATCH_IOU_THRESHOLDS
from tallyframe.operators import accuracy, matching
from tallyframe.operators.detections import (
    CALL_KEYS,
    filter_direct_confidence,
    filter_valid_boxes,
)
from tallyframe.operators.groups import (
    MAX_GROUP_ROWS,
    find_large_groups,
    split_by_groups,
)
from tallyframe.sources.buckets import read_bucketed, write_bucketed
from tallyframe.sources.sinks import write_table
from tallyframe.sources.tables import SCHEMAS, Tables

# One task processes each bucket. Sorting this many boxes, or calls with their ground-truth boxes, takes about 50 MB.
BUCKET_BOXES = 500_000
BUCKET_CALLS = 20_000

_SORT_COLUMNS = {"detector_calls": CALL_KEYS, "detections": (*CALL_KEYS, "box_no")}
_LAYOUT_SCHEMA = "buckets int, has_large_calls boolean"


@dataclass(frozen=True)
class CallArchive:
    """Bucketed ``calls`` and ``boxes``, plus unbucketed tables for any ``large`` calls that would skew a bucket."""

    calls: DataFrame
    boxes: DataFrame
    large: Tables | None

    def compare_counts(
        self, truth: DataFrame, threshold: float = DIRECT_CONFIDENCE
    ) -> DataFrame:
        """Compute ``accuracy.compare_counts`` with a bucketed join. Only per-call counts are joined to the ground truth."""
        per_class = (
            filter_direct_confidence(self.boxes, threshold)
            .groupBy("call_id", "class_id")
            .count()
        )
        counts = F.map_from_entries(
            F.collect_list(F.struct("class_id", "count"))
        ).alias("counts")
        calls_with_counts = self.calls.join(
            per_class.groupBy("call_id").agg(counts).hint("merge"), "call_id", "left"
        )
        compared = accuracy.with_correctness(
            accuracy.join_ground_truth(calls_with_counts, truth), "counts[class_id]"
        )
        if self.large is None:
            return compared
        large_inputs = self.large["detector_calls"], self.large["detections"]
        return compared.unionByName(
            accuracy.compare_counts(*large_inputs, truth, threshold)
        )

    def match_detections(
        self,
        files: DataFrame,
        labels: DataFrame,
        iou_thresholds: Sequence[float] = MATCH_IOU_THRESHOLDS,
    ) -> DataFrame:
        """Compute ``matching.match_detections`` for labelled calls, shuffling the ground truth but not the detections."""

        def prepare_inputs(
            calls: DataFrame, boxes: DataFrame
        ) -> tuple[DataFrame, DataFrame]:
            return matching.get_labelled_calls(
                calls, files, labels
            ), filter_valid_boxes(boxes, truncate=False)

        matched = matching.match_bucketed_detections(
            *prepare_inputs(self.calls, self.boxes), iou_thresholds
        )
        if self.large is None:
            return matched
        large_inputs = prepare_inputs(
            self.large["detector_calls"], self.large["detections"]
        )
        return matched.unionByName(
            matching.match_detections(*large_inputs, iou_thresholds)
        )


def archive_calls(
    calls: DataFrame,
    detections: DataFrame,
    target: str,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> CallArchive:
    """Write or overwrite an archive. The bucket count scales with the boxes and calls, with at least one per core."""
    spark = calls.sparkSession
    required_buckets = (
        max(detections.count() // BUCKET_BOXES, calls.count() // BUCKET_CALLS) + 1
    )
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    num_buckets = min(
        max(required_buckets, spark.sparkContext.defaultParallelism), max_buckets
    )
    large_groups = find_large_groups(detections, CALL_KEYS, max_group_rows)
    layout = spark.range(1, numPartitions=1).selectExpr(
        f"{num_buckets} AS buckets", f"{large_groups is not None} has_large_calls"
    )
    # Reading with the wrong bucket count gives incorrect results, so the layout stays empty until all data is written.
    write_table(layout.limit(0), f"{target}/layout")
    for (name, sort_columns), df in zip(_SORT_COLUMNS.items(), (calls, detections)):
        if large_groups is not None:
            df, large_df = split_by_groups(df, large_groups, CALL_KEYS)
            write_table(large_df, f"{target}/large/{name}.parquet")
        write_bucketed(df, f"{target}/{name}", num_buckets, sort_columns)
    write_table(layout, f"{target}/layout")
    return open_archive(spark, target)


def open_archive(spark: SparkSession, target: str) -> CallArchive:
    """Open an archive written by this or any other Spark session."""
    layout = spark.read.schema(_LAYOUT_SCHEMA).parquet(f"{target}/layout").first()
    if layout is None:
        raise FileNotFoundError(f"The archive in {target} was not written to its end.")
    calls, boxes = (
        read_bucketed(
            spark, f"{target}/{name}", SCHEMAS[name], layout.buckets, sort_columns
        )
        for name, sort_columns in _SORT_COLUMNS.items()
    )
    return CallArchive(
        calls,
        boxes,
        Tables(spark, f"{target}/large") if layout.has_large_calls else None,
    )
