"""Queries on folders, label files and annotations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyframe.operators import catalog, labels
from tallyframe.plans import annotations, datasets, evaluation
from tallyframe.runtime import scratch_folder
from tallyframe.sources import coco
from tallyframe.sources.tables import Tables


def scan_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the files that each of the four folder-scanning jobs would process."""
    return catalog.scan_images(Tables(spark, data_dir)["image_files"])


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the image count and steps per epoch for each split."""
    return catalog.split_sizes(Tables(spark, data_dir)["image_files"])


def resolve_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each class folder to a class ID by both exact and normalized name."""
    tables = Tables(spark, data_dir)
    return catalog.resolve_classes(tables["image_files"], tables["pipe_classes"])


def assign_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each training image a position and batch in every epoch."""
    return catalog.assign_batches(Tables(spark, data_dir)["image_files"])


def pair_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label file path and label state for each image."""
    tables = Tables(spark, data_dir)
    return labels.with_label_state(tables["image_files"], tables["label_files"])


def missing_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the images that have no label file, with the expected label path."""
    tables = Tables(spark, data_dir)
    return labels.find_missing_labels(tables["image_files"], tables["label_files"])


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the label files into one row per labelled pipe."""
    return labels.read_labels(Tables(spark, data_dir).balanced("label_files"))


def label_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate pipes per image, crowded image counts and box sizes by top-level folder and class."""
    tables = Tables(spark, data_dir)
    return labels.label_statistics(
        tables["image_files"], tables.balanced("label_files"), tables["pipe_classes"]
    )


def eligible_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each class-folder image's ground-truth count and the reason, if any, that evaluation skips it."""
    tables = Tables(spark, data_dir)
    images = evaluation.eligible_images(
        tables.balanced("image_files"), tables["label_files"], tables["pipe_classes"]
    )
    return images.select("image_id", "class_id", "truth_count", "skip_reason")


def read_coco(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid COCO annotations with file names, corner coordinates in pixels and mask labels."""
    return datasets.import_annotations(
        Tables(spark, data_dir).balanced("coco_files"), scratch_folder(spark, "coco")
    )


def coco_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid COCO documents and annotations with their rejection reasons."""
    audited = coco.audit_coco(Tables(spark, data_dir).balanced("coco_files"))
    return audited.filter("problem IS NOT NULL").select(
        "coco_id", "ann_no", "dataset", "split_name", "problem"
    )


def merge_coco_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all COCO exports into one file per split and read the annotations back from those files."""
    tables = Tables(spark, data_dir)
    output_dir = scratch_folder(spark, "merged")
    merged = annotations.merge_coco_exports(
        tables.balanced("coco_files"), tables["pipe_classes"], output_dir
    )
    return coco.filter_valid_annotations(
        coco.audit_coco(merged, originals=True)
    ).selectExpr(
        "split_name",
        "ann_no",
        "bigint(image_key) AS coco_image_id",
        "file_name",
        "x1",
        "y1",
        "x2",
        "y2",
        "mask_label",
    )


def annotations_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training image's annotations in rasterization order."""
    tables = Tables(spark, data_dir)
    annotated = labels.attach_annotations(
        tables["image_files"], coco.read_coco(tables.balanced("coco_files"))
    )
    return annotated.selectExpr(
        "image_id", "bigint(size(annotations)) AS annotation_count", "annotations"
    )
