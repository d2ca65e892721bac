"""Queries that count pipes in images and evaluate the counts against the label files."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.models.colour import BrightnessSegmenter, ColourDetector
from tallyframe.operators.counting import CascadeSettings
from tallyframe.operators.masks import ROI_COLUMNS_NAMES
from tallyframe.plans import counting, evaluation, recording
from tallyframe.runtime import scratch_folder
from tallyframe.sources.tables import Tables

# Timestamps of the two scheduled runs that ``record_detections`` replays.
RECORDING_TIMESTAMPS = (
    datetime(2025, 3, 7, tzinfo=UTC),
    datetime(2025, 3, 10, tzinfo=UTC),
)


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).balanced("image_files")


def _class_folders(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    tables = Tables(spark, data_dir)
    return (
        tables.balanced("image_files"),
        tables.balanced("label_files"),
        tables["pipe_classes"],
    )


def count_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the objects in each request's image using the direct method."""
    records = Tables(spark, data_dir)["count_requests"]
    counts = counting.count_objects(
        records, scratch_folder(spark, "counts"), ColourDetector()
    )
    return counts.select("msg_partition", "msg_offset", "total_pipe", "out_sha256")


def count_class_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count objects of the expected class in each class-folder image using the direct method."""
    files, _, classes = _class_folders(spark, data_dir)
    counts = counting.count_class_objects(
        files, classes, scratch_folder(spark, "counts"), ColourDetector()
    )
    return counts.select("image_id", "class_id", "total_pipe", "out_sha256")


def cascade_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cascade's region of interest and counts for each image."""
    output_dir = scratch_folder(spark, "counts")
    counts = counting.cascade_count(
        _files(spark, data_dir), output_dir, BrightnessSegmenter(), ColourDetector()
    )
    return counts.select(
        "image_id", *ROI_COLUMNS_NAMES, "detector_count", "region_count", "final_count"
    )


def cascade_count_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cascade's counts for each image, merging clusters of nearby boxes in crowded images."""
    models = (BrightnessSegmenter(), ColourDetector())
    output_dir = scratch_folder(spark, "counts")
    counts = counting.cascade_count(
        _files(spark, data_dir), output_dir, *models, CascadeSettings(merge_crowds=True)
    )
    return counts.select(
        "image_id",
        *ROI_COLUMNS_NAMES,
        "kept_count",
        "crowded",
        "detector_count",
        "region_count",
        "final_count",
    )


def record_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calls and boxes stored after two runs: one on images modified before the first run, one on all."""
    files, output_dir, (first_run_at, second_run_at) = (
        _files(spark, data_dir),
        scratch_folder(spark, "recorded"),
        RECORDING_TIMESTAMPS,
    )
    recording.record_detections(
        files.filter(F.col("modified_at") < first_run_at),
        output_dir,
        ColourDetector(),
        "stand-in",
        first_run_at,
    )
    return recording.record_detections(
        files, output_dir, ColourDetector(), "stand-in", second_run_at
    )


def preview_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw all detected boxes on each image, without preprocessing."""
    previews = counting.preview_detections(
        _files(spark, data_dir), scratch_folder(spark, "previews"), ColourDetector()
    )
    return previews.select("image_id", "objects", "out_sha256")


def count_brightened(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the boxes in each image before and after brightness equalization."""
    counts = counting.count_brightened(
        _files(spark, data_dir), scratch_folder(spark, "previews"), ColourDetector()
    )
    return counts.select("image_id", "plain_count", "bright_count")


def evaluate_direct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the direct method's exact-match count accuracy per class."""
    output_dir = scratch_folder(spark, "evaluation")
    return evaluation.evaluate_direct(
        *_class_folders(spark, data_dir), output_dir, ColourDetector()
    )


def evaluate_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cascade's exact-match count accuracy per class."""
    inputs = _class_folders(spark, data_dir)
    output_dir = scratch_folder(spark, "evaluation")
    return evaluation.evaluate_cascade(
        *inputs, output_dir, BrightnessSegmenter(), ColourDetector()
    )


def compare_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the direct method and the cascade on the same images, per class."""
    return evaluation.compare_methods(
        *_class_folders(spark, data_dir), BrightnessSegmenter(), ColourDetector()
    )


def sampled_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cascade's accuracy from a sample of 100 images per class."""
    tables = Tables(spark, data_dir)
    inputs = (tables["image_files"], tables["label_files"], tables["pipe_classes"])
    output_dir = scratch_folder(spark, "sample")
    return evaluation.sampled_accuracy(
        *inputs, output_dir, BrightnessSegmenter(), ColourDetector()
    )
