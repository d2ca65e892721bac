"""Predict a call's object count from its raw boxes, as an alternative to a fixed confidence threshold.

The model is a linear regression on the number of boxes in each confidence bin after overlap suppression.
Each coefficient is the contribution of one box in that bin to the pipe count.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.defaults import DIRECT_CONFIDENCE
from tallyframe.functions import paths
from tallyframe.functions.boxes import CORNER_COLUMNS, passes_direct
from tallyframe.learning.thresholds import load_all_thresholds
from tallyframe.operators.accuracy import join_ground_truth
from tallyframe.operators.detections import (
    count_boxes,
    filter_valid_boxes,
    with_direct_count,
)
from tallyframe.operators.labels import with_label_classes
from tallyframe.operators.suppression import suppress_overlaps
from tallyframe.runtime import broadcast_if_small, materialize
from tallyframe.sources.sinks import write_table

_NUM_CONFIDENCE_BINS = 10

# Just enough L2 regularization to stabilize the fit when bins are collinear.
_RIDGE_PENALTY = 0.01


@dataclass(frozen=True)
class CountModel:
    """Linear model: ``intercept`` plus the dot product of the per-bin box counts and the coefficients, ``worths``."""

    intercept: float
    worths: list[float]


def build_count_features(detections: DataFrame) -> DataFrame:
    """Build the regression features for each call with at least one valid box.

    Returns ``plain_count`` and the number of boxes left after overlap suppression, both in total (``survivors``)
    and per confidence bin (``bands``).
    """
    retained_boxes = suppress_overlaps(
        filter_valid_boxes(detections, truncate=False).select(
            "call_id", "box_no", "conf", *CORNER_COLUMNS
        )
    )
    bin_counts_sql = ", ".join(
        f"double(count_if(band = {bin_idx}))" for bin_idx in range(_NUM_CONFIDENCE_BINS)
    )
    histograms = (
        retained_boxes.withColumn(
            "band",
            F.expr(
                f"least(greatest(floor(conf * {_NUM_CONFIDENCE_BINS}), 0), {_NUM_CONFIDENCE_BINS - 1})"
            ),
        )
        .groupBy("call_id")
        .agg(
            F.expr("count(*) AS survivors"), F.expr(f"array({bin_counts_sql}) AS bands")
        )
    )
    return with_direct_count(histograms, detections).withColumnRenamed(
        "total_pipe", "plain_count"
    )


def with_learned_count(features: DataFrame, model: CountModel | None) -> DataFrame:
    """Add ``learned_count`` to the output of ``build_count_features``, using ``plain_count`` if there is no model."""
    if model is None:
        return features.withColumn("learned_count", F.col("plain_count"))
    prediction = sum(
        (F.col("bands")[bin_idx] * coef for bin_idx, coef in enumerate(model.worths)),
        F.lit(model.intercept),
    )
    return features.withColumn(
        "learned_count", F.greatest(F.rint(prediction), F.lit(0)).cast("bigint")
    )


def load_count_model(spark: SparkSession, target: str) -> CountModel | None:
    """Load the model saved by ``learn_count_correction``.

    Returns None if there was no training data. Raises if training was never run.
    """
    model_row = spark.read.parquet(f"{target}/model").first()
    return model_row and CountModel(*model_row)


def apply_count_correction(
    calls: DataFrame,
    detections: DataFrame,
    correction_folder: str,
    thresholds_folder: str,
    target: str,
) -> DataFrame:
    """Count each call with the default threshold, the tuned thresholds and the learned model, and write to ``counts``.

    The two folders are the output locations of ``learn_count_correction`` and ``tune_class_thresholds``. This is
    inference only and reads no labels. All three counts are 0 for a call with no valid boxes.
    """
    spark = calls.sparkSession
    model = load_count_model(spark, correction_folder)
    thresholds = load_all_thresholds(spark, thresholds_folder)
    boxes_with_thresholds = (
        filter_valid_boxes(detections)
        .join(calls.select("call_id", "model_name"), "call_id")
        .join(
            broadcast_if_small(thresholds, thresholds.count()),
            ["model_name", "class_id"],
            "left",
        )
        .fillna(DIRECT_CONFIDENCE, ["threshold"])
    )
    counts = (
        calls.select("call_id")
        .join(
            count_boxes(
                boxes_with_thresholds,
                counts={"tuned_count": passes_direct("threshold")},
            ),
            "call_id",
            "left",
        )
        .join(
            with_learned_count(build_count_features(detections), model),
            "call_id",
            "left",
        )
        .selectExpr(
            "call_id", "plain_count", "tuned_count", "learned_count AS corrected_count"
        )
    )
    return write_table(counts.fillna(0), f"{target}/counts")


def learn_count_correction(
    calls: DataFrame,
    detections: DataFrame,
    files: DataFrame,
    label_files: DataFrame,
    target: str,
) -> DataFrame:
    """Fit the count model on the train split and save it to ``model``.

    Returns the ground-truth, plain and learned counts for the validation and test splits.
    """
    ground_truth = (
        with_label_classes(files.filter(paths.in_split()), label_files)
        .filter("size(label_classes) > 0")
        .withColumn("split_name", paths.top_folder())
        .selectExpr(
            "image_id", "split_name", "bigint(size(label_classes)) AS truth_count"
        )
    )
    labelled_calls = materialize(
        join_ground_truth(calls, ground_truth).select(
            "call_id", "split_name", "truth_count"
        )
    )
    examples = materialize(
        labelled_calls.join(
            build_count_features(detections.join(labelled_calls, "call_id", "semi")),
            "call_id",
        )
    )
    train_df = examples.filter("split_name = 'train'")
    model = None
    if not train_df.isEmpty():
        # Errors grow with the count, so weight by the inverse box count to keep a few dense images from dominating.
        weighted_df = train_df.withColumns(
            {
                "features": array_to_vector(F.col("bands")),
                "weight": 1 / F.col("survivors"),
            }
        )
        regression = LinearRegression(
            labelCol="truth_count",
            weightCol="weight",
            regParam=_RIDGE_PENALTY,
            solver="normal",
        )
        fitted = regression.fit(weighted_df)
        model = CountModel(fitted.intercept, fitted.coefficients.toArray().tolist())
    model_data = [(model.intercept, model.worths)] if model else []
    model_data = calls.sparkSession.createDataFrame(
        model_data, "intercept double, worths array<double>"
    )
    write_table(model_data.coalesce(1), f"{target}/model")
    held_out = with_learned_count(examples.filter("split_name <> 'train'"), model)
    return held_out.select("call_id", "truth_count", "plain_count", "learned_count")
