"""Queries on annotation masks and recorded segmenter outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators import counting, masks, pictures, sparse_masks
from tallyframe.operators.labels import attach_annotations, with_label_boxes
from tallyframe.plans import exports
from tallyframe.runtime import scratch_folder
from tallyframe.sources.coco import read_coco
from tallyframe.sources.tables import Tables


def _read_cascade_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).balanced("cascade_outputs")


def rasterize_masks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rasterize each training image's class mask and return the pixel count per label."""
    tables = Tables(spark, data_dir)
    inputs = tables.balanced("image_files"), tables.balanced("coco_files")
    return exports.export_class_masks(*inputs, scratch_folder(spark, "masks")).select(
        "image_id", F.inline("labels")
    )


def binarize_masks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each probability map to a binary mask at the size of its source image."""
    exported = exports.export_masks(
        _read_cascade_outputs(spark, data_dir), scratch_folder(spark, "masks")
    )
    return exported.select("image_id", "foreground_pixels", "mask_sha256")


def mask_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export run-length encoded annotation and predicted masks, and return each with its area and region of interest."""
    tables = Tables(spark, data_dir)
    inputs = (
        tables.balanced("image_files"),
        tables.balanced("coco_files"),
        _read_cascade_outputs(spark, data_dir),
    )
    rle_masks = exports.export_mask_runs(*inputs, scratch_folder(spark, "runs"))
    return sparse_masks.with_area_and_roi(
        rle_masks.select("mask_kind", "image_id", "width", "height", "runs")
    )


def mask_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each image's region of interest."""
    return masks.compute_mask_roi(
        _read_cascade_outputs(spark, data_dir).drop("boxes")
    ).select("image_id", *masks.ROI_COLUMNS_NAMES)


def count_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the connected foreground components in each mask, which gives the segmenter's object count."""
    region_stats = masks.measure_regions(
        _read_cascade_outputs(spark, data_dir).drop("boxes")
    )
    return region_stats.select(
        "image_id", "region_count", "largest_region", "smallest_region"
    )


def crop_to_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crop each image to its region of interest."""
    image_files = (
        Tables(spark, data_dir).balanced("image_files").select("image_id", "file_bytes")
    )
    return exports.export_crops(
        image_files,
        _read_cascade_outputs(spark, data_dir),
        scratch_folder(spark, "crops"),
    ).select(
        "image_id",
        F.col("image.width").alias("crop_width"),
        F.col("image.height").alias("crop_height"),
        pictures.pixel_digest().alias("crop_sha256"),
    )


def cascade_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recorded cascade's boxes after non-maximum suppression, in full-image coordinates."""
    return counting.explode_cascade_boxes(
        counting.replay_cascade(_read_cascade_outputs(spark, data_dir))
    )


def fallback_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recorded cascade's counts and the model that produced the final count."""
    counts = counting.replay_cascade(_read_cascade_outputs(spark, data_dir))
    return counts.select(
        "image_id", "detector_count", "region_count", "final_count", "counted_by"
    )


def roi_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many labelled pipes each region of interest crops out and how much of the image it covers."""
    tables = Tables(spark, data_dir)
    labelled = with_label_boxes(tables["image_files"], tables.balanced("label_files"))
    return masks.roi_coverage(
        masks.compute_mask_roi(_read_cascade_outputs(spark, data_dir).drop("boxes")),
        labelled,
    )


def segmentation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pixel accuracy and cross-entropy for the recorded softmax maps."""
    tables = Tables(spark, data_dir)
    annotated = attach_annotations(
        tables["image_files"], read_coco(tables.balanced("coco_files"))
    )
    return masks.segmentation_metrics(tables["softmax_maps"], annotated)
