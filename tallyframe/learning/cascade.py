"""Train the cascade's segmenter and detector on the labelled splits, and count objects with the saved weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.kernels.codec import DEFAULT_CODEC, Codec
from tallyframe.learning.detector import train_detector
from tallyframe.learning.segmenter import train_segmenter
from tallyframe.models.learned import PixelClassifier, RegionDetector
from tallyframe.operators.counting import CascadeSettings
from tallyframe.operators.masks import Foreground
from tallyframe.plans import evaluation
from tallyframe.runtime import exists, qualify_path

# Invert the mask because the trained segmenter's first channel is the background probability.
TRAINED_CASCADE_SETTINGS = CascadeSettings(Foreground(invert=True))

_GROUND_TRUTH_COLUMNS = ("image_id", "class_id", "truth_count")
_COUNT_COLUMNS = ("detector_count", "region_count", "final_count")


def train_and_count(
    files: DataFrame,
    label_files: DataFrame,
    classes: DataFrame,
    coco_files: DataFrame,
    target: str,
    codec: Codec = DEFAULT_CODEC,
) -> DataFrame:
    """Train both models, save them under ``segmenter`` and ``detector``, and run ``count_with_trained_models``.

    The class folders used to evaluate the counts are excluded from training. If either model has no training
    images, the counts are null.
    """
    spark = files.sparkSession
    train_segmenter(files, coco_files, f"{target}/segmenter", codec=codec)
    train_detector(files, label_files, classes, f"{target}/detector", codec=codec)
    if all(exists(spark, model.path) for model in load_trained_models(spark, target)):
        return count_with_trained_models(files, label_files, classes, target, codec)
    images = evaluation.eligible_images(files, label_files, classes, codec).filter(
        "skip_reason IS NULL"
    )
    return images.select(
        *_GROUND_TRUTH_COLUMNS,
        *(F.lit(None).cast("bigint").alias(name) for name in _COUNT_COLUMNS),
    )


def count_with_trained_models(
    files: DataFrame,
    label_files: DataFrame,
    classes: DataFrame,
    target: str,
    codec: Codec = DEFAULT_CODEC,
) -> DataFrame:
    """Return the ground-truth and predicted counts for each evaluated image.

    The full output of ``evaluate_cascade`` is written to ``evaluation``.
    """
    spark = files.sparkSession
    evaluation_dir = f"{target}/evaluation"
    models = load_trained_models(spark, target)
    evaluation.evaluate_cascade(
        files,
        label_files,
        classes,
        evaluation_dir,
        *models,
        TRAINED_CASCADE_SETTINGS,
        codec,
    )
    results = spark.read.parquet(f"{evaluation_dir}/images").filter(
        "skip_reason IS NULL"
    )
    return results.withColumnRenamed("predicted_count", "final_count").select(
        *_GROUND_TRUTH_COLUMNS, *_COUNT_COLUMNS
    )


def load_trained_models(
    spark: SparkSession, target: str
) -> tuple[PixelClassifier, RegionDetector]:
    """Return the segmenter and detector for the best checkpoints saved by ``train_and_count``."""
    root = qualify_path(spark, target)
    return PixelClassifier(f"{root}/segmenter/best.npz"), RegionDetector(
        f"{root}/detector/best.npz"
    )
