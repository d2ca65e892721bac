"""Exact-count accuracy: a prediction is correct only if its count equals the count in the image's label file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.defaults import CROWD_SIZE, DIRECT_CONFIDENCE
from tallyframe.functions import paths
from tallyframe.operators.catalog import (
    cascade_images,
    direct_images,
    cross_join_classes,
    foreground_classes,
)
from tallyframe.operators.detections import (
    count_boxes,
    filter_direct_confidence,
    get_latest_calls,
)
from tallyframe.operators.groups import MAX_GROUP_ROWS, salted_join
from tallyframe.operators.labels import with_truth_count
from tallyframe.operators.ranking import with_row_number_by_range

ACCURACY_PCT_EXPR = "try_divide(100 * correct, total) AS accuracy_pct"

_SKIP_REASON_EXPR = """
    CASE WHEN class_id IS NULL THEN 'unknown_folder'
         WHEN label_state IN ('missing', 'unreadable') THEN 'no_label'
         WHEN truth_count = 0 THEN 'no_truth'
    END
"""


def with_skip_reason(images: DataFrame, label_files: DataFrame) -> DataFrame:
    """Add ``truth_count`` to each class-folder image, and a ``skip_reason`` if it cannot be evaluated."""
    return with_truth_count(images, label_files).withColumn(
        "skip_reason", F.expr(_SKIP_REASON_EXPR)
    )


def mark_unreadable_skipped(images: DataFrame) -> DataFrame:
    """Set ``skip_reason`` for unreadable images that do not already have one, and drop ``readable``."""
    reason = F.expr("nvl(skip_reason, IF(readable, NULL, 'unreadable'))")
    return images.withColumn("skip_reason", reason).drop("readable")


def direct_ground_truth(
    files: DataFrame, label_files: DataFrame, classes: DataFrame
) -> DataFrame:
    """Return the ``class_id`` and positive ``truth_count`` of the images used to evaluate the direct method."""
    counted = with_truth_count(direct_images(files, classes), label_files)
    return counted.filter("truth_count > 0").select(
        "image_id", "class_id", "truth_count"
    )


def cascade_ground_truth(
    files: DataFrame, label_files: DataFrame, classes: DataFrame
) -> DataFrame:
    """Return the ``class_id`` and positive ``truth_count`` of the images used to evaluate the cascade."""
    counted = with_truth_count(cascade_images(files, classes), label_files)
    return counted.filter("truth_count > 0").select(
        "image_id", "file_path", "class_id", "truth_count"
    )


def join_ground_truth(
    calls: DataFrame, ground_truth: DataFrame, limit: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Join calls to their images' ground truth, salting images with more than ``limit`` calls to avoid skew."""
    return salted_join(calls, ground_truth, "image_id", "call_id", limit)


def compare_counts(
    calls: DataFrame,
    detections: DataFrame,
    ground_truth: DataFrame,
    threshold: float = DIRECT_CONFIDENCE,
) -> DataFrame:
    """For calls on images in ``ground_truth``, return the predicted count of the image's class and its correctness."""
    return _compare_cases(join_ground_truth(calls, ground_truth), detections, threshold)


def compare_latest_counts(
    calls: DataFrame,
    detections: DataFrame,
    ground_truth: DataFrame,
    threshold: float = DIRECT_CONFIDENCE,
) -> DataFrame:
    """Like ``compare_counts``, but only for the latest call per model and image, so the join key is not skewed."""
    return _compare_cases(
        get_latest_calls(calls).join(ground_truth, "image_id"), detections, threshold
    )


def _compare_cases(
    cases: DataFrame, detections: DataFrame, threshold: float
) -> DataFrame:
    predicted_counts = count_boxes(
        filter_direct_confidence(detections, threshold), ["call_id", "class_id"]
    )
    return with_correctness(
        cases.join(predicted_counts, ["call_id", "class_id"], "left"), "boxes"
    )


def with_correctness(cases: DataFrame, count_expr: str) -> DataFrame:
    """Return calls with their ground truth, ``predicted_count`` (``count_expr``, or 0 if null) and a ``correct`` flag."""
    return cases.selectExpr(
        *("call_id", "image_id", "model_name", "called_at", "class_id", "truth_count"),
        f"nvl({count_expr}, 0) AS predicted_count",
        "predicted_count = truth_count AS correct",
    )


def count_outcomes(outcomes: DataFrame, keys: Sequence) -> DataFrame:
    """Count the total and correct outcomes per group."""
    return outcomes.groupBy(*keys).agg(
        F.expr("count(*) AS total"), F.expr("count_if(correct) AS correct")
    )


def _compute_accuracy(
    expected_groups: DataFrame, outcomes: DataFrame, keys: list[str]
) -> DataFrame:
    counts = expected_groups.join(count_outcomes(outcomes, keys), keys, "left").fillna(
        0, ["total", "correct"]
    )
    return counts.selectExpr("*", ACCURACY_PCT_EXPR)


def accuracy_by_class(outcomes: DataFrame, classes: DataFrame) -> DataFrame:
    """Compute accuracy per pipe class. It is null for classes with no outcomes."""
    return _compute_accuracy(foreground_classes(classes), outcomes, ["class_id"])


def accuracy_by_model_and_class(
    calls: DataFrame, detections: DataFrame, ground_truth: DataFrame, classes: DataFrame
) -> DataFrame:
    """Compute accuracy per model and pipe class, using each model's latest call on each image."""
    expected_groups = cross_join_classes(calls.select("model_name").distinct(), classes)
    return _compute_accuracy(
        expected_groups,
        compare_latest_counts(calls, detections, ground_truth),
        ["model_name", "class_id"],
    )


def sort_for_report(outcomes: DataFrame) -> DataFrame:
    """Sort by class and ``file_name``, and add the row number within each class as ``place``."""
    named_outcomes = outcomes.withColumn("file_name", paths.file_name())
    return with_row_number_by_range(
        named_outcomes, ["class_id"], ["file_name", "image_id"], "place"
    )


def compare_models(outcomes: DataFrame) -> DataFrame:
    """Compare each pair of models per class, on the images that both have scored.

    ``outcomes`` has one row per image and model. Images with identical outcomes are aggregated first, so
    model pairs are generated once per outcome pattern rather than once per image.
    """
    outcome_expr = "struct(model_name, predicted_count - truth_count AS error)"
    patterns = (
        outcomes.groupBy("image_id", "class_id")
        .agg(F.expr(f"sort_array(collect_list({outcome_expr})) AS outcomes"))
        .groupBy("class_id", "outcomes")
        .agg(F.expr("count(*) AS images"))
    )
    conditions = {
        "both_right": "a.error = 0 AND b.error = 0",
        "only_a": "a.error = 0 AND b.error <> 0",
        "only_b": "a.error <> 0 AND b.error = 0",
        "both_wrong": "a.error <> 0 AND b.error <> 0",
    }
    return (
        patterns.selectExpr("*", "posexplode(outcomes) AS (place, a)")
        .selectExpr("*", "explode(slice(outcomes, place + 2, size(outcomes))) AS b")
        .groupBy(
            F.expr("a.model_name AS model_a"),
            F.expr("b.model_name AS model_b"),
            "class_id",
        )
        .agg(
            F.expr("sum(images) AS images"),
            *(
                F.expr(f"sum(IF({condition}, images, 0)) AS {name}")
                for name, condition in conditions.items()
            ),
            F.expr(
                "sum(images * (b.error - a.error)) / sum(images) AS mean_difference"
            ),
        )
    )


def count_error_by_crowding(
    outcomes: DataFrame, crowd_size: int = CROWD_SIZE
) -> DataFrame:
    """Summarise the magnitude and sign of count errors per model and class, for crowded and uncrowded images."""
    return (
        outcomes.withColumn("error", F.expr("predicted_count - truth_count"))
        .groupBy(
            "model_name", "class_id", F.expr(f"truth_count > {crowd_size} AS crowded")
        )
        .agg(
            F.expr("count(*) AS calls"),
            F.expr("count_if(error < 0) AS too_low"),
            F.expr("count_if(error = 0) AS exactly_right"),
            F.expr("count_if(error > 0) AS too_high"),
            F.expr("avg(error) AS mean_error"),
            F.expr("avg(abs(error)) AS mean_abs_error"),
            F.expr("max(abs(error)) AS worst_error"),
        )
    )


def count_stability(counted_calls: DataFrame) -> DataFrame:
    """Summarise the variation in ``total_pipe`` for images that a model has scored more than once.

    The exact median is computed from a histogram of counts, so a frequently scored image reduces to a few rows.
    """
    window = Window.partitionBy("image_id", "model_name")
    histogram = (
        counted_calls.groupBy("image_id", "model_name", "total_pipe")
        .agg(F.expr("count(*) AS times"))
        .withColumn("calls", F.sum("times").over(window))
        .withColumn("through", F.sum("times").over(window.orderBy("total_pipe")))
    )
    lower_median, upper_median = (
        f"min(IF(2 * through {op} calls, total_pipe, NULL))" for op in (">=", ">")
    )
    return (
        histogram.filter("calls > 1")
        .groupBy("image_id", "model_name", "calls")
        .agg(
            F.expr("min(total_pipe) AS min_count"),
            F.expr("max(total_pipe) AS max_count"),
            F.expr(f"({lower_median} + {upper_median}) / 2 AS median_count"),
            F.expr("min_by(total_pipe, struct(-times, total_pipe)) AS usual_count"),
            F.expr("max(times) AS usual_calls"),
        )
    )
