"""Filters and counts over recorded boxes.

A box is keyed by ``call_id`` and ``box_no``. Recorded rows may contain duplicates; each box operator
deduplicates them in whichever way is cheapest for that operator.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.defaults import CASCADE_CONFIDENCE, DIRECT_CONFIDENCE, MAX_DETECTIONS
from tallyframe.functions import paths
from tallyframe.functions.boxes import (
    CORNER_COLUMNS,
    caption_columns,
    corners,
    is_valid_box,
    passes_cascade_threshold,
    passes_direct,
)
from tallyframe.operators.catalog import with_class
from tallyframe.operators.groups import split_by_group_size
from tallyframe.operators.ranking import BUCKET_ROWS, with_row_number

CALL_KEYS = ("call_id",)

# Sort order for processing boxes: descending confidence, with ties broken by model output order.
CONFIDENCE_ORDER = (("conf", "descending"), ("box_no", "ascending"))


def confidence_sort_columns() -> list[Column]:
    """Return ``CONFIDENCE_ORDER`` as Spark sort columns."""
    return [
        F.desc(name) if direction == "descending" else F.asc(name)
        for name, direction in CONFIDENCE_ORDER
    ]


def deduplicate_boxes(
    boxes_df: DataFrame, keys: Sequence[str] = CALL_KEYS
) -> DataFrame:
    """Drop duplicate rows by ``keys`` and ``box_no``."""
    return boxes_df.dropDuplicates([*keys, "box_no"])


def filter_valid_boxes(detections_df: DataFrame, truncate: bool = True) -> DataFrame:
    """Return the valid boxes, with centre and size converted to corner coordinates."""
    return (
        detections_df.filter(is_valid_box())
        .select("*", *corners(truncate))
        .drop("cx", "cy", "w", "h")
    )


def filter_cascade_confidence(
    detections_df: DataFrame, threshold: float = CASCADE_CONFIDENCE
) -> DataFrame:
    """Return the valid boxes that pass the cascade's confidence threshold."""
    return filter_valid_boxes(detections_df.filter(passes_cascade_threshold(threshold)))


def filter_direct_confidence(
    detections_df: DataFrame, threshold: float = DIRECT_CONFIDENCE
) -> DataFrame:
    """Return the valid boxes that pass the direct method's confidence threshold."""
    return filter_valid_boxes(detections_df.filter(passes_direct(threshold)))


def flatten_detections(outputs_df: DataFrame) -> DataFrame:
    """Explode ``boxes`` into one row per box, with corner coordinates for the valid ones."""
    return (
        outputs_df.selectExpr("image_id", "posexplode(boxes) AS (box_no, box)")
        .select("image_id", "box_no", "box.*")
        .withColumn("sound", is_valid_box().eqNullSafe(True))
        .withColumns(
            {
                name: F.when(F.col("sound"), corner)
                for name, corner in zip(CORNER_COLUMNS, corners())
            }
        )
        .drop("cx", "cy", "w", "h")
    )


def count_boxes(
    boxes_df: DataFrame,
    group_keys: Sequence[str] = CALL_KEYS,
    counts: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Count the distinct boxes matching each condition in ``counts``; by default, count all as ``boxes``.

    Each box sets one bit in a per-call bitmap, so duplicates set the same bit. The 64-bit words are partially
    aggregated before the shuffle, which therefore carries one row per 64 boxes and distributes even a huge call.
    """
    counts = counts or {"boxes": F.lit(True)}
    bit_mask = F.expr("shiftleft(1L, box_no & 63)")
    return (
        boxes_df.groupBy(
            *dict.fromkeys([*group_keys, *CALL_KEYS]),
            F.expr("shiftright(box_no, 6) AS word"),
        )
        .agg(
            *(
                F.bit_or(F.when(condition, bit_mask).otherwise(0)).alias(name)
                for name, condition in counts.items()
            )
        )
        .groupBy(*group_keys)
        .agg(*(F.expr(f"sum(bit_count({name})) AS {name}") for name in counts))
    )


def count_per_call(calls_df: DataFrame, detections_df: DataFrame) -> DataFrame:
    """Count each call's valid boxes, those passing each confidence threshold, and invalid boxes, including zeros."""
    is_valid = F.col("sound")
    conditions = {
        "all_boxes": is_valid,
        "pass_cascade": is_valid & passes_cascade_threshold(),
        "pass_direct": is_valid & passes_direct(),
        "faulty_boxes": ~is_valid,
    }
    counts_df = count_boxes(
        detections_df.withColumn("sound", is_valid_box().eqNullSafe(True)),
        counts=conditions,
    )
    return (
        calls_df.select("call_id", "image_id", "model_name")
        .join(counts_df, "call_id", "left")
        .fillna(0, list(conditions))
    )


def with_direct_count(
    calls_df: DataFrame, detections_df: DataFrame, threshold: float = DIRECT_CONFIDENCE
) -> DataFrame:
    """Add ``total_pipe``, each call's count of boxes of any class that pass the direct method's threshold."""
    counts_df = count_boxes(
        filter_direct_confidence(detections_df, threshold)
    ).withColumnRenamed("boxes", "total_pipe")
    return calls_df.join(counts_df, "call_id", "left").fillna(0, ["total_pipe"])


def get_latest_calls(
    calls_df: DataFrame, keys: Sequence[str] = ("image_id", "model_name")
) -> DataFrame:
    """Return the latest call for each key. Spark also applies the one-row-per-key limit before the shuffle."""
    latest_first_window = Window.partitionBy(*keys).orderBy(
        F.desc("called_at"), F.desc("call_id")
    )
    return (
        calls_df.withColumn("age", F.row_number().over(latest_first_window))
        .filter("age = 1")
        .drop("age")
    )


def number_detections(
    boxes_df: DataFrame, max_group_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Number each call's boxes from 1 in model output order and add captions. Only large calls need bucketing."""
    small_groups_df, large_groups_df = split_by_group_size(
        boxes_df, CALL_KEYS, max_group_rows
    )
    call_window = Window.partitionBy(*CALL_KEYS).orderBy("box_no")
    numbered_df = (
        small_groups_df.withColumns(
            {
                "ordinal": F.dense_rank().over(call_window),
                "previous": F.lag("box_no").over(call_window),
            }
        )
        .filter("previous IS DISTINCT FROM box_no")
        .drop("previous")
    )
    if large_groups_df is not None:
        bucket = F.expr(f"box_no div {max_group_rows}")
        numbered_df = numbered_df.unionByName(
            with_row_number(
                deduplicate_boxes(large_groups_df),
                CALL_KEYS,
                bucket,
                ["box_no"],
                "ordinal",
            )
        )
    return numbered_df.select(
        "call_id",
        "box_no",
        F.expr("int(ordinal) AS ordinal"),
        *caption_columns("ordinal"),
    )


def top_detections(boxes_df: DataFrame, limit: int = MAX_DETECTIONS) -> DataFrame:
    """Return each call's top boxes by confidence, ranked in ``place``. Each task applies the limit locally first."""
    rank = F.row_number().over(
        Window.partitionBy(*CALL_KEYS).orderBy(*confidence_sort_columns())
    )
    return (
        deduplicate_boxes(boxes_df)
        .withColumn("place", rank)
        .filter(f"place <= {limit}")
    )


def dominant_class(
    boxes_df: DataFrame, files_df: DataFrame, classes_df: DataFrame
) -> DataFrame:
    """Find each image's most frequent class across all its calls and compare it with its folder's class."""
    dominant_df = (
        count_boxes(boxes_df, ["image_id", "class_id"])
        .groupBy("image_id")
        .agg(
            F.expr("sum(boxes) AS boxes"),
            F.expr("min_by(class_id, struct(-boxes, class_id)) AS class_id"),
            F.expr("max(boxes) AS class_boxes"),
        )
    )
    folder_classes_df = files_df.filter(
        paths.is_in_class_folder(any_depth=True)
    ).select("image_id", paths.extract_class_folder().alias("folder"))
    folder_classes_df = with_class(
        folder_classes_df, classes_df, loose=True, name="folder_class_id"
    ).drop("folder")
    return dominant_df.join(folder_classes_df, "image_id", "left").withColumn(
        "disagrees", F.expr("class_id <> folder_class_id")
    )
