"""Join ground truth from label files and COCO annotations to images."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.defaults import CROWD_SIZE
from tallyframe.functions import paths
from tallyframe.functions.labels import (
    LINE_FIELDS,
    parse_label_boxes,
    label_classes,
    parse_label_lines,
    label_state,
    unzip_boxes,
)
from tallyframe.functions.scalars import let
from tallyframe.operators.catalog import training_images
from tallyframe.operators.rowwise import evaluate_once


def read_labels(label_files_df: DataFrame) -> DataFrame:
    """Parse label files into one row per labelled pipe."""
    return label_files_df.select(
        "dataset", "file_path", F.inline(parse_label_lines("file_text"))
    )


def with_label_value(
    files_df: DataFrame, label_files_df: DataFrame, column_name: str, value: Column
) -> DataFrame:
    """Return the image files with ``label_path`` and a value computed from that label file, null if it is missing.

    The value is computed before the join to avoid shuffling the label text unless it is needed.
    """
    labels_df = evaluate_once(label_files_df, column_name, value).selectExpr(
        "dataset", "file_path AS label_path", column_name
    )
    images_df = files_df.filter(paths.has_extension()).withColumn(
        "label_path", paths.label_path()
    )
    return images_df.join(labels_df, ["dataset", "label_path"], "left")


def with_label_boxes(
    files_df: DataFrame, label_files_df: DataFrame, unzipped: bool = False
) -> DataFrame:
    """Add ``truths``, the label lines that have coordinates; null if the label file is missing or unreadable.

    If ``unzipped``, the boxes are stored as one array per field, which reduces the size of this and downstream joins.
    """
    truth_boxes = parse_label_boxes("file_text")
    if unzipped:
        truth_boxes = let(truth_boxes, lambda boxes: unzip_boxes(boxes, LINE_FIELDS))
    return with_label_value(files_df, label_files_df, "truths", truth_boxes).drop(
        "label_path"
    )


def with_label_classes(files_df: DataFrame, label_files_df: DataFrame) -> DataFrame:
    """Add ``label_classes``, the class of each label line; null if the label file is missing or unreadable."""
    return with_label_value(
        files_df, label_files_df, "label_classes", label_classes("file_text")
    ).drop("label_path")


def with_label_state(files_df: DataFrame, label_files_df: DataFrame) -> DataFrame:
    """Return each image's label path and whether that file is missing, unreadable, empty or present."""
    return with_label_value(
        files_df, label_files_df, "label_state", label_state("file_text")
    ).selectExpr(
        "image_id",
        "dataset",
        "label_path",
        "nvl(label_state, 'missing') AS label_state",
    )


def find_missing_labels(files_df: DataFrame, label_files_df: DataFrame) -> DataFrame:
    """Return the images that have no label file, with the expected label path."""
    images_df = files_df.filter(paths.has_extension()).withColumn(
        "label_path", paths.label_path()
    )
    labels_df = label_files_df.selectExpr("dataset", "file_path AS label_path")
    unlabelled_df = images_df.join(labels_df, ["dataset", "label_path"], "anti")
    return unlabelled_df.select("image_id", "dataset", "file_path", "label_path")


def with_truth_count(images_df: DataFrame, label_files_df: DataFrame) -> DataFrame:
    """Add ``label_state`` and ``truth_count``, the number of label lines that match the image's ``class_id``."""
    label_summary = F.struct(
        label_state("file_text").alias("state"),
        label_classes("file_text").alias("classes"),
    )
    return with_label_value(
        images_df, label_files_df, "label", label_summary
    ).selectExpr(
        *images_df.columns,
        "nvl(label.state, 'missing') AS label_state",
        "bigint(nvl(array_size(filter(label.classes, class -> class = class_id)), 0)) AS truth_count",
    )


def label_statistics(
    files_df: DataFrame,
    label_files_df: DataFrame,
    classes_df: DataFrame,
    crowd_size: int = CROWD_SIZE,
) -> DataFrame:
    """Aggregate pipe counts, crowded image counts and mean box size by top-level folder and class."""
    file_stats_df = (
        read_labels(label_files_df)
        .groupBy("dataset", F.col("file_path").alias("label_path"), "class_id")
        .agg(
            *map(
                F.expr,
                [
                    "count(*) AS pipes",
                    "count(w) AS boxes",
                    "sum(w) AS w",
                    "sum(h) AS h",
                ],
            )
        )
    )
    images_df = files_df.filter(paths.has_extension()).select(
        "dataset",
        paths.label_path().alias("label_path"),
        paths.top_folder().alias("top_folder"),
    )
    totals_df = (
        images_df.join(file_stats_df, ["dataset", "label_path"])
        .groupBy("top_folder", "class_id")
        .agg(
            F.expr("count(*) AS images"),
            F.expr("sum(pipes) AS pipes"),
            F.expr("max(pipes) AS max_pipes"),
            F.expr(f"count_if(pipes > {crowd_size}) AS crowded_images"),
            F.expr("try_divide(sum(w), sum(boxes)) AS mean_w"),
            F.expr("try_divide(sum(h), sum(boxes)) AS mean_h"),
        )
    )
    return totals_df.join(classes_df, "class_id", "left").select(
        "top_folder", "class_id", "class_name", *totals_df.columns[2:]
    )


def group_annotations_by_file(annotations_df: DataFrame) -> DataFrame:
    """Collect each file's ``annotations`` into an array in draw order: by COCO document, then position."""
    sorted_annotations_expr = "sort_array(collect_list(struct(coco_id, ann_no, struct(x1, y1, x2, y2, mask_label) AS box)))"
    return annotations_df.groupBy("dataset", "split_name", "file_name").agg(
        F.expr(f"{sorted_annotations_expr}.box AS annotations")
    )


def attach_annotations(files_df: DataFrame, annotations_df: DataFrame) -> DataFrame:
    """Return the training images with their ``annotations``, defaulting to an empty array."""
    return (
        training_images(files_df)
        .join(
            group_annotations_by_file(annotations_df),
            ["dataset", "split_name", "file_name"],
            "left",
        )
        .withColumn("annotations", F.expr("nvl(annotations, array())"))
    )
