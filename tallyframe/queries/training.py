"""Queries that prepare training data and fit models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyframe.functions.boxes import CORNER_COLUMNS
from tallyframe.learning import (
    calibration,
    cascade,
    correction,
    detector,
    segmenter,
    thresholds,
)
from tallyframe.plans import datasets
from tallyframe.runtime import scratch_folder
from tallyframe.sources.tables import Tables

_WARM_UP_EPOCHS = 3


def _read_labelled_images(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    tables = Tables(spark, data_dir)
    return tables.balanced("image_files"), tables.balanced("label_files")


def _read_labelled_calls(spark: SparkSession, data_dir: str) -> tuple[DataFrame, ...]:
    tables = Tables(spark, data_dir)
    return (
        tables["detector_calls"],
        tables["detections"],
        tables["image_files"],
        tables.balanced("label_files"),
    )


def enhance_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the dataset splits as edge maps and return the status of each image."""
    return datasets.enhance_dataset(
        *_read_labelled_images(spark, data_dir), scratch_folder(spark, "enhanced")
    )


def build_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the segmenter's image-mask pairs and return their metadata and batch assignments."""
    tables = Tables(spark, data_dir)
    output_dir = scratch_folder(spark, "pairs")
    pairs_df = datasets.build_training_set(
        tables["image_files"], tables.balanced("coco_files"), output_dir
    )
    metadata_columns = (
        "annotations",
        "image_sha256",
        "mask_sha256",
        "foreground_pixels",
    )
    return pairs_df.select(
        "image_id", "dataset", "split_name", "batch_no", *metadata_columns
    )


def augment_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each image's sampled augmentation parameters and transformed boxes; ``line_no`` 0 means no boxes."""
    augmented_df = datasets.augment_dataset(
        *_read_labelled_images(spark, data_dir), scratch_folder(spark, "augmented")
    )
    param_columns = ("flipped", "zoom", "shift_x", "shift_y")
    boxes_df = augmented_df.selectExpr(
        "image_id", *param_columns, "inline_outer(concat(boxes, lost_boxes))"
    )
    return boxes_df.selectExpr(
        "image_id",
        "nvl(line_no, 0) AS line_no",
        "class_id",
        *param_columns,
        *CORNER_COLUMNS,
        "kept",
    )


def mosaic_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four tiles of each mosaic, with their source images and visible box counts."""
    mosaics_df = datasets.mosaic_dataset(
        *_read_labelled_images(spark, data_dir), scratch_folder(spark, "mosaics")
    )
    tiles_df = mosaics_df.selectExpr("image_id", "cut_x", "cut_y", "inline(tiles)")
    return tiles_df.selectExpr(
        "image_id",
        "tile",
        "source_id",
        "cut_x",
        "cut_y",
        "bigint(size(boxes)) AS boxes",
    )


def train_segmenter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a segmenter and return its errors and loss on each validation image."""
    tables = Tables(spark, data_dir)
    output_dir = scratch_folder(spark, "segmenter")
    return segmenter.train_segmenter(
        tables.balanced("image_files"), tables.balanced("coco_files"), output_dir
    )


def train_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a detector briefly from scratch, resume training, and return per-epoch losses and validation scores."""
    inputs = (
        *_read_labelled_images(spark, data_dir),
        Tables(spark, data_dir)["pipe_classes"],
    )
    output_dir = scratch_folder(spark, "detector")
    detector.train_detector(*inputs, output_dir, _WARM_UP_EPOCHS)
    return detector.train_detector(*inputs, output_dir)


def train_and_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a cascade and return its predicted counts and the ground truth for the images in the class folders."""
    tables = Tables(spark, data_dir)
    inputs = (
        *_read_labelled_images(spark, data_dir),
        tables["pipe_classes"],
        tables.balanced("coco_files"),
    )
    return cascade.train_and_count(*inputs, scratch_folder(spark, "cascade"))


def tune_class_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best confidence threshold per model and class, with its validation results."""
    classes_df = Tables(spark, data_dir)["pipe_classes"]
    output_dir = scratch_folder(spark, "thresholds")
    return thresholds.tune_class_thresholds(
        *_read_labelled_calls(spark, data_dir), classes_df, output_dir
    )


def calibrate_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's calibration curve, which maps confidence to the probability that a box is a real pipe."""
    return calibration.calibrate_confidence(
        *_read_labelled_calls(spark, data_dir), scratch_folder(spark, "calibration")
    )


def learn_count_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a count correction and return the ground-truth, baseline and corrected counts of each held-out call."""
    return correction.learn_count_correction(
        *_read_labelled_calls(spark, data_dir), scratch_folder(spark, "correction")
    )


def count_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a count correction, tune thresholds, and return each call's baseline, tuned and corrected counts."""
    inputs = _read_labelled_calls(spark, data_dir)
    model_dir = scratch_folder(spark, "corrected")
    correction.learn_count_correction(*inputs, model_dir)
    thresholds.tune_class_thresholds(
        *inputs, Tables(spark, data_dir)["pipe_classes"], model_dir
    )
    return correction.apply_count_correction(
        *inputs[:2], model_dir, model_dir, model_dir
    )
