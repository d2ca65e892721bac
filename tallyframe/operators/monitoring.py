"""Sketch-based monitoring of production detections. Per-group state has a fixed size and merges before the shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.scalars import utc_day
from tallyframe.operators.detections import count_boxes, deduplicate_boxes

QUANTILE_PCTS = (5, 25, 50, 75, 95)

# Quantiles have a relative rank error of at most 0.1%; distinct counts have a standard error of about 0.8%.
_QUANTILE_ACCURACY = 1000
_SKETCH_BITS = 14


def approx_confidence_quantiles(calls: DataFrame, boxes: DataFrame) -> DataFrame:
    """Compute the box count and approximate confidence quantiles per model and class."""
    quantiles = F.percentile_approx(
        "conf", [percent / 100 for percent in QUANTILE_PCTS], _QUANTILE_ACCURACY
    )
    quantile_exprs = [
        f"quantiles[{i}] AS p{percent:02}" for i, percent in enumerate(QUANTILE_PCTS)
    ]
    return (
        deduplicate_boxes(boxes)
        .join(calls.select("call_id", "model_name"), "call_id")
        .groupBy("model_name", "class_id")
        .agg(F.expr("count(*) AS boxes"), quantiles.alias("quantiles"))
        .selectExpr("model_name", "class_id", "boxes", *quantile_exprs)
    )


def approx_images_per_class(calls: DataFrame, boxes: DataFrame) -> DataFrame:
    """Count boxes per class and UTC day, with approximate daily and cumulative distinct image counts."""
    call_days = calls.select("call_id", utc_day("called_at").alias("call_day"))
    cumulative_window = Window.partitionBy("class_id").orderBy("call_day")
    return (
        count_boxes(boxes, ["call_id", "image_id", "class_id"])
        .join(call_days, "call_id")
        .groupBy("class_id", "call_day")
        .agg(
            F.sum("boxes").alias("boxes"),
            F.hll_sketch_agg("image_id", _SKETCH_BITS).alias("sketch"),
        )
        .withColumn("images", F.hll_sketch_estimate("sketch"))
        .withColumn(
            "images_so_far",
            F.hll_sketch_estimate(F.hll_union_agg("sketch").over(cumulative_window)),
        )
        .drop("sketch")
    )
