"""The direct and cascade counting methods.

The direct method overlays edges on the image, runs the detector and counts the boxes that pass the confidence
threshold. The cascade segments the image, runs the detector on the region of interest (ROI) and applies
non-maximum suppression. If no boxes remain, it falls back to counting the mask's connected regions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.defaults import (
    CASCADE_CONFIDENCE,
    CASCADE_IOU,
    CLUSTER_RADIUS,
    CROWD_SIZE,
    DIRECT_CONFIDENCE,
    STRONG_EDGE_THRESHOLD,
)
from tallyframe.functions import boxes
from tallyframe.kernels import enhance
from tallyframe.kernels.codec import DEFAULT_CODEC, Codec
from tallyframe.models.base import Detector, Scorer, Segmenter
from tallyframe.operators import masks
from tallyframe.operators.clustering import with_cluster_count
from tallyframe.operators.inference import BOXES_TYPE, detect_objects, to_boxes
from tallyframe.operators.pictures import (
    OutputFormat,
    annotate_images,
    crop,
    map_images,
)
from tallyframe.operators.suppression import suppress_overlaps_in_array


@dataclass(frozen=True)
class CascadeSettings:
    """Thresholds for the cascade. ``own_class_only`` counts only boxes that match each row's ``class_id``.

    With ``merge_crowds``, images with more than ``crowd_size`` boxes count boxes within ``crowd_radius`` as one.
    """

    foreground: masks.Foreground = masks.Foreground()
    confidence: float = CASCADE_CONFIDENCE
    iou: float = CASCADE_IOU
    merge_crowds: bool = False
    own_class_only: bool = False
    crowd_size: int = CROWD_SIZE
    crowd_radius: float = CLUSTER_RADIUS


def render_detections(
    detections_df: DataFrame, codec: Codec = DEFAULT_CODEC
) -> DataFrame:
    """Draw ``boxes`` on ``image``, encode the result, and add a sequence number and caption to each box."""
    annotated_df = annotate_images(detections_df, OutputFormat.FILE, codec)
    return annotated_df.withColumn("boxes", boxes.add_box_captions("boxes")).drop(
        "frame_pixels"
    )


def count_direct(
    df: DataFrame,
    detector: Detector,
    threshold: float | str = DIRECT_CONFIDENCE,
    own_class_only: bool = False,
    framed: bool = False,
    codec: Codec = DEFAULT_CODEC,
) -> DataFrame:
    """Add the filtered ``boxes`` and their count, ``total_pipe``, which is 0 for an unreadable image.

    ``threshold`` is a number or a column name. ``own_class_only`` counts only boxes that match each row's
    ``class_id``, and ``framed`` adds the edge overlay image with the counted boxes drawn on it.
    """
    output_format = OutputFormat.PIXELS if framed else OutputFormat.NOTHING
    detections_df = detect_objects(
        df,
        detector,
        lambda image: enhance.overlay(image, STRONG_EDGE_THRESHOLD)[0],
        output_format,
        codec,
    )
    filtered_df = detections_df.withColumn(
        "boxes", boxes.filter_direct_boxes("boxes", threshold)
    )
    if own_class_only:
        filtered_df = filtered_df.withColumn(
            "boxes", boxes.filter_boxes_by_class("boxes", "class_id")
        )
    if framed:
        filtered_df = render_detections(filtered_df, codec)
    return filtered_df.withColumn("total_pipe", F.expr("nvl(array_size(boxes), 0)"))


def count_cascade(
    df: DataFrame,
    segmenter: Segmenter,
    detector: Detector,
    settings: CascadeSettings = CascadeSettings(),
    codec: Codec = DEFAULT_CODEC,
) -> DataFrame:
    """Add the ROI, the filtered ``boxes`` within it, and the counts from ``with_fallback_counts``."""
    segment = Scorer(segmenter, Segmenter, df.sparkSession)
    detect = Scorer(detector, Detector, df.sparkSession)
    foreground = settings.foreground

    def score_batch(batch: Sequence[tuple]) -> list[dict]:
        images = [image for (image,) in batch]
        results, crops = [], {}
        for image, probs in zip(images, segment(images)):
            mask = foreground.mask(probs, image.shape[1], image.shape[0])
            roi = foreground.region(mask)
            if roi and (cropped := crop(image, *roi.values())).size:
                crops[len(results)] = cropped
            results.append(
                {**roi, "region_count": len(mask.region_sizes()), "boxes": []}
            )
        for index, detections in zip(crops, detect(list(crops.values())), strict=True):
            results[index]["boxes"] = to_boxes(detections)
        return results

    scored_df = map_images(
        df,
        score_batch,
        f"{masks.ROI_SCHEMA}, region_count bigint, boxes {BOXES_TYPE}",
        codec=codec,
    )
    return with_fallback_counts(_filter_cascade_boxes(scored_df, settings), settings)


def replay_cascade(
    outputs_df: DataFrame, settings: CascadeSettings = CascadeSettings()
) -> DataFrame:
    """Reproduce ``count_cascade`` from the well-formed rows of ``cascade_outputs`` without running the models."""
    regions_df = masks.measure_regions(
        outputs_df.withColumn("boxes", boxes.filter_valid_boxes("boxes")),
        settings.foreground,
    )
    roi_boxes_df = regions_df.withColumn(
        "boxes", F.expr("IF(roi_x1 IS NULL OR boxes IS NULL, array(), boxes)")
    )
    return with_fallback_counts(_filter_cascade_boxes(roi_boxes_df, settings), settings)


def _filter_cascade_boxes(scored_df: DataFrame, settings: CascadeSettings) -> DataFrame:
    confident_df = scored_df.withColumn(
        "boxes", boxes.filter_cascade_boxes("boxes", settings.confidence)
    )
    nms_df = suppress_overlaps_in_array(confident_df, "boxes", settings.iou)
    return (
        nms_df.withColumn("boxes", boxes.filter_boxes_by_class("boxes", "class_id"))
        if settings.own_class_only
        else nms_df
    )


def with_fallback_counts(
    df: DataFrame, settings: CascadeSettings = CascadeSettings()
) -> DataFrame:
    """Add ``kept_count``, ``crowded``, the detector and final counts, and ``counted_by`` from ``boxes`` and ``region_count``."""
    count_expr = "kept_count"
    if settings.merge_crowds:
        df = with_cluster_count(df, radius=settings.crowd_radius)
        count_expr = "IF(crowded, clusters, kept_count)"
    return df.selectExpr(
        "*",
        "bigint(array_size(boxes)) AS kept_count",
        f"kept_count > {settings.crowd_size} AS crowded",
        f"{count_expr} AS detector_count",
        "IF(detector_count > 0, detector_count, region_count) AS final_count",
        "IF(detector_count > 0, 'detector', IF(region_count > 0, 'segmenter', 'none')) AS counted_by",
    ).drop("clusters")


def explode_cascade_boxes(counts_df: DataFrame) -> DataFrame:
    """Return one row per retained cascade box, translated from crop to full-image coordinates."""
    translated_corners = (
        "x1 + roi_x1 AS x1",
        "y1 + roi_y1 AS y1",
        "x2 + roi_x1 AS x2",
        "y2 + roi_y1 AS y2",
    )
    exploded_df = counts_df.select("image_id", "roi_x1", "roi_y1", F.inline("boxes"))
    return exploded_df.selectExpr(
        "image_id", "box_no", "class_id", "conf", *translated_corners
    )
