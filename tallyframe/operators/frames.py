"""Join each call's recorded boxes to its image for rendering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.boxes import CORNER_COLUMNS
from tallyframe.kernels.canvas import OUTLINE_THICKNESS
from tallyframe.kernels.codec import DEFAULT_CODEC, Codec
from tallyframe.operators.detections import CALL_KEYS, count_boxes
from tallyframe.operators.groups import MAX_GROUP_ROWS, split_by_group_size
from tallyframe.operators.pictures import with_image_size
from tallyframe.runtime import join_large_payloads, materialize


def with_recorded_boxes(
    files_df: DataFrame,
    calls_df: DataFrame,
    boxes_df: DataFrame,
    codec: Codec = DEFAULT_CODEC,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Add ``call_id``, ``box_count`` and the ``boxes`` to draw. ``calls_df`` must have at most one row per image.

    A call with too many boxes for one row gets a list that renders identically and is bounded by the image size.
    """
    calls_df = calls_df.select("call_id", "image_id")
    call_boxes_df = boxes_df.select("call_id", "box_no", *CORNER_COLUMNS).join(
        calls_df, "call_id", "semi"
    )
    small_groups_df, large_groups_df = split_by_group_size(
        materialize(call_boxes_df), CALL_KEYS, max_group_rows
    )
    image_boxes_df = (
        calls_df.join(small_groups_df, "call_id")
        .groupBy("call_id", "image_id")
        .agg(
            F.collect_set(
                F.struct("box_no", F.struct(*CORNER_COLUMNS).alias("corners"))
            ).alias("found")
        )
        .selectExpr(
            "image_id", "found.corners AS boxes", "bigint(size(found)) AS box_count"
        )
    )
    if large_groups_df is not None:
        counts_df = calls_df.join(
            count_boxes(large_groups_df).withColumnRenamed("boxes", "box_count"),
            "call_id",
        )
        image_sizes_df = with_image_size(
            join_large_payloads(files_df.select("image_id", "file_bytes"), counts_df),
            codec,
        )
        boxes_with_size_df = large_groups_df.join(
            image_sizes_df.select("call_id", "width", "height"), "call_id"
        )
        image_boxes_df = image_boxes_df.unionByName(
            counts_df.join(
                _longest_outline_edges(boxes_with_size_df), "call_id", "left"
            ).drop("call_id")
        )
    joined_df = files_df.join(calls_df, "image_id", "left").join(
        image_boxes_df, "image_id", "left"
    )
    return joined_df.withColumn("boxes", F.expr("nvl(boxes, array())")).fillna(
        0, ["box_count"]
    )


def _longest_outline_edges(boxes_df: DataFrame) -> DataFrame:
    """Split outlines into edges, thin boxes that render solid. Keep the longest per start pixel, as it covers the rest."""
    inset = OUTLINE_THICKNESS - 1
    edges_expr = f"""
        stack(4, true, x1, y1, x2, least(y1 + {inset}, y2), true, x1, greatest(y2 - {inset}, y1), x2, y2,
                 false, x1, y1, least(x1 + {inset}, x2), y2, false, greatest(x2 - {inset}, x1), y1, x2, y2)
        AS (is_level, x1, y1, x2, y2)
    """
    clamped_start = [F.expr(f"greatest({name}, 0) AS {name}") for name in ("x1", "y1")]
    return (
        boxes_df.selectExpr("call_id", "width", "height", edges_expr)
        .filter(
            "greatest(x1, 0) <= x2 AND greatest(y1, 0) <= y2 AND x1 < width AND y1 < height"
        )
        .groupBy(
            "call_id",
            "is_level",
            F.expr("IF(is_level, y2, x2) AS far_edge"),
            *clamped_start,
        )
        .agg(F.max("x2").alias("x2"), F.max("y2").alias("y2"))
        .groupBy("call_id")
        .agg(F.collect_list(F.struct(*CORNER_COLUMNS)).alias("boxes"))
    )
