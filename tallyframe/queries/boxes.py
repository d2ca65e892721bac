"""Queries on the recorded boxes of detector calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyframe.defaults import DETECTOR_IOU, MAX_DETECTIONS
from tallyframe.functions.boxes import CORNER_COLUMNS, passes_direct
from tallyframe.operators import (
    accuracy,
    clustering,
    detections,
    monitoring,
    pairs,
    suppression,
)
from tallyframe.operators.detections import (
    filter_cascade_confidence,
    filter_direct_confidence,
    filter_valid_boxes,
)
from tallyframe.sources.tables import Tables

_RANKED_COLUMNS = ("call_id", "box_no", "place", "class_id", "conf")


def flatten_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the cascade's nested detector output to one row per box."""
    return detections.flatten_detections(Tables(spark, data_dir)["cascade_outputs"])


def filter_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the boxes that pass the cascade's confidence threshold, flagging those that also pass the direct method's."""
    boxes = detections.deduplicate_boxes(
        filter_cascade_confidence(Tables(spark, data_dir)["detections"])
    )
    return boxes.withColumn("passes_direct", passes_direct())


def count_per_image(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the boxes in each detector call at each confidence threshold."""
    tables = Tables(spark, data_dir)
    return detections.count_per_call(tables["detector_calls"], tables["detections"])


def number_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sequence numbers and captions to each call's counted boxes."""
    return detections.number_detections(
        filter_direct_confidence(Tables(spark, data_dir)["detections"])
    )


def top_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 300 boxes of each call by confidence."""
    return detections.top_detections(
        filter_valid_boxes(Tables(spark, data_dir)["detections"])
    ).select(*_RANKED_COLUMNS)


def overlapping_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of high-confidence boxes that overlap enough to be the same pipe."""
    return pairs.overlapping_boxes(
        filter_cascade_confidence(Tables(spark, data_dir)["detections"])
    )


def nearby_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of high-confidence boxes whose centres are within 20 pixels of each other."""
    return pairs.nearby_boxes(
        filter_cascade_confidence(Tables(spark, data_dir)["detections"])
    )


def suppress_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the cascade's class-agnostic non-maximum suppression to the high-confidence boxes."""
    boxes = filter_cascade_confidence(Tables(spark, data_dir)["detections"]).drop(
        "image_id"
    )
    return suppression.suppress_overlaps(boxes).select(
        *_RANKED_COLUMNS, *CORNER_COLUMNS
    )


def suppress_overlaps_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the detector's post-processing: per-class non-maximum suppression, then keep the top 300 boxes."""
    boxes = filter_valid_boxes(
        Tables(spark, data_dir)["detections"], truncate=False
    ).drop("image_id")
    nms_boxes = suppression.suppress_overlaps(boxes, DETECTOR_IOU, by_class=True)
    return nms_boxes.filter(f"place <= {MAX_DETECTIONS}").select(*_RANKED_COLUMNS)


def cluster_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the high-confidence boxes into connected components of nearby boxes."""
    clustered = clustering.cluster_boxes(
        filter_cascade_confidence(Tables(spark, data_dir)["detections"])
    )
    return clustered.select("call_id", "box_no", "cluster_id", "cluster_size")


def merge_crowded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the high-confidence boxes, merging each cluster in a crowded call into one enclosing box."""
    return clustering.merge_crowded_boxes(
        filter_cascade_confidence(Tables(spark, data_dir)["detections"])
    )


def crowd_adjusted_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each call's boxes after confidence filtering, non-maximum suppression and crowd merging."""
    tables = Tables(spark, data_dir)
    return clustering.crowd_adjusted_count(
        tables["detector_calls"], filter_cascade_confidence(tables["detections"])
    )


def count_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much a model's count varies across repeated calls on the same image."""
    tables = Tables(spark, data_dir)
    return accuracy.count_stability(
        detections.with_direct_count(tables["detector_calls"], tables["detections"])
    )


def dominant_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each image's dominant detected pipe class with the class of its folder."""
    tables = Tables(spark, data_dir)
    return detections.dominant_class(
        filter_direct_confidence(tables["detections"]),
        tables["image_files"],
        tables["pipe_classes"],
    )


def approx_confidence_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate confidence quantiles per model and class."""
    tables = Tables(spark, data_dir)
    return monitoring.approx_confidence_quantiles(
        tables["detector_calls"], filter_valid_boxes(tables["detections"])
    )


def approx_images_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily and cumulative distinct image counts for each detected pipe class."""
    tables = Tables(spark, data_dir)
    return monitoring.approx_images_per_class(
        tables["detector_calls"], filter_direct_confidence(tables["detections"])
    )
