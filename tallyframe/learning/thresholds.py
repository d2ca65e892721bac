"""Tune and load confidence thresholds per model and class."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.defaults import DIRECT_CONFIDENCE
from tallyframe.functions import paths
from tallyframe.operators.accuracy import join_ground_truth
from tallyframe.operators.catalog import cross_join_classes
from tallyframe.operators.detections import filter_valid_boxes
from tallyframe.operators.labels import with_label_classes
from tallyframe.operators.sweeps import confidence_sweep
from tallyframe.sources.sinks import write_table

_DEFAULT_THRESHOLD_PCT = round(100 * DIRECT_CONFIDENCE)


def tune_class_thresholds(
    calls: DataFrame,
    detections: DataFrame,
    files: DataFrame,
    label_files: DataFrame,
    classes: DataFrame,
    target: str,
) -> DataFrame:
    """Select the integer percent threshold that gives an exact count on the most training cases.

    The thresholds and their validation results are saved to ``thresholds``. A case is a (call, class) pair where
    the class appears in the image's label file. Ties are broken by distance from the default threshold, so a class
    with no training cases keeps the default.
    """
    keys = ["model_name", "class_id"]
    ground_truth = (
        with_label_classes(
            files.filter(paths.in_split(("train", "valid"))), label_files
        )
        .select(
            "image_id",
            (paths.top_folder() == "train").alias("trains"),
            F.explode("label_classes"),
        )
        .groupBy("image_id", "trains", F.expr("bigint(col) AS class_id"))
        .agg(F.expr("count(*) AS truth_count"))
    )
    accuracy_curves = (
        confidence_sweep(
            join_ground_truth(calls, ground_truth),
            filter_valid_boxes(detections),
            [*keys, "trains"],
        )
        .groupBy(*keys, "threshold_pct")
        .agg(
            F.expr("sum(IF(trains, calls, 0)) AS train_cases"),
            F.expr("sum(IF(trains, correct, 0)) AS train_right"),
            F.expr("sum(IF(trains, 0, calls)) AS valid_cases"),
            F.expr("sum(IF(trains, 0, correct)) AS valid_right"),
        )
    )
    result_columns = accuracy_curves.columns[len(keys) :]
    sort_key = F.expr(
        f"struct(-train_right, abs(threshold_pct - {_DEFAULT_THRESHOLD_PCT}), threshold_pct)"
    )
    best_thresholds = accuracy_curves.groupBy(keys).agg(
        F.min_by(F.struct(*result_columns), sort_key).alias("best"),
        F.expr(
            f"sum(IF(threshold_pct = {_DEFAULT_THRESHOLD_PCT}, valid_right, 0)) AS valid_right_default"
        ),
    )
    thresholds = (
        cross_join_classes(calls.select("model_name").distinct(), classes)
        .join(best_thresholds, keys, "left")
        .select(*keys, "best.*", "valid_right_default")
        .fillna(_DEFAULT_THRESHOLD_PCT, ["threshold_pct"])
        .fillna(0)
    )
    return write_table(thresholds, f"{target}/thresholds")


def load_all_thresholds(spark: SparkSession, target: str) -> DataFrame:
    """Load the saved ``threshold`` for each ``model_name`` and ``class_id``."""
    thresholds = spark.read.parquet(f"{target}/thresholds")
    return thresholds.selectExpr(
        "model_name", "class_id", "threshold_pct / 100 AS threshold"
    )


def load_thresholds(spark: SparkSession, target: str, model_name: str) -> DataFrame:
    """Load one model's ``threshold`` per ``class_id``, in the schema expected by ``count_class_objects``."""
    return (
        load_all_thresholds(spark, target)
        .filter(F.col("model_name") == model_name)
        .drop("model_name")
    )
