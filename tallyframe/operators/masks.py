"""Build foreground masks from a segmenter's probability maps, and class masks from annotations."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.defaults import (
    MASK_LABELS,
    MASK_THRESHOLD,
    MIN_PROBABILITY,
    ROI_MARGIN,
    SEGMENTER_SIZE,
)
from tallyframe.kernels import canvas
from tallyframe.kernels.regions import UpscaledMask
from tallyframe.operators.pictures import IMAGE_TYPE, to_image_struct
from tallyframe.operators.rowwise import to_batch_function, map_rows
from tallyframe.runtime import join_large_payloads

ROI_COLUMNS_NAMES = ("roi_x1", "roi_y1", "roi_x2", "roi_y2")
ROI_SCHEMA = ", ".join(f"{name} int" for name in ROI_COLUMNS_NAMES)
REGION_SCHEMA = "region_count bigint, largest_region bigint, smallest_region bigint"


@dataclass(frozen=True)
class Foreground:
    """Settings for thresholding a probability map into foreground and padding its region of interest (ROI).

    Set ``invert`` when the segmenter's ``channel`` holds the background probability.
    """

    threshold: float = MASK_THRESHOLD
    margin: int = ROI_MARGIN
    channel: int = 0
    invert: bool = False

    def mask(self, probs: np.ndarray, width: int, height: int) -> UpscaledMask:
        """Threshold a rows x columns x channels map in its native dtype; NaN is never foreground."""
        plane = probs[..., self.channel]
        return UpscaledMask(
            (1 - plane if self.invert else plane) > plane.dtype.type(self.threshold),
            width,
            height,
        )

    def region(self, mask: UpscaledMask) -> dict:
        """Return the ``ROI_SCHEMA`` values, or an empty dict if there is no foreground."""
        return dict(zip(ROI_COLUMNS_NAMES, mask.envelope(self.margin) or ()))


def compute_region_stats(mask: UpscaledMask) -> dict:
    """Return the ``REGION_SCHEMA`` values: the region count and the largest and smallest region sizes."""
    sizes = mask.region_sizes().tolist()
    return {
        "region_count": len(sizes),
        "largest_region": max(sizes, default=None),
        "smallest_region": min(sizes, default=None),
    }


def is_well_formed(channels: int = 1) -> Column:
    """Check that a recorded map has positive dimensions and the expected number of values."""
    has_positive_dims = "map_size > 0 AND img_width > 0 AND img_height > 0"
    return F.expr(
        f"({has_positive_dims} AND array_size(probs) = {channels}D * map_size * map_size) <=> true"
    )


def _map_masks(
    maps_df: DataFrame,
    foreground: Foreground,
    added_schema: str,
    func: Callable[[UpscaledMask], dict],
) -> DataFrame:
    def process_row(
        probs: np.ndarray | None, size: int, width: int, height: int
    ) -> dict:
        return (
            {}
            if probs is None
            else func(foreground.mask(probs.reshape(size, size, 1), width, height))
        )

    return map_rows(
        maps_df,
        to_batch_function(process_row),
        ["probs", "map_size", "img_width", "img_height"],
        added_schema,
        drops=["probs"],
    )


def binarize_masks(
    maps_df: DataFrame, foreground: Foreground = Foreground()
) -> DataFrame:
    """Add ``well_formed`` and, for well-formed maps, an image-sized 0/255 ``mask`` and its foreground pixel count."""

    def render_mask(mask: UpscaledMask) -> dict:
        pixels = mask.pixels()
        return {
            "mask": to_image_struct(pixels * np.uint8(255)),
            "foreground_pixels": np.count_nonzero(pixels),
        }

    flagged_df = maps_df.withColumns(
        {
            "well_formed": is_well_formed(),
            "probs": F.when(is_well_formed(), F.col("probs")),
        }
    )
    return _map_masks(
        flagged_df,
        foreground,
        f"mask {IMAGE_TYPE}, foreground_pixels bigint",
        render_mask,
    )


def compute_mask_roi(
    maps_df: DataFrame, foreground: Foreground = Foreground()
) -> DataFrame:
    """Return the well-formed maps with their ROI, the padded bounding box of all foreground pixels."""
    return _map_masks(
        maps_df.filter(is_well_formed()), foreground, ROI_SCHEMA, foreground.region
    )


def measure_regions(
    maps_df: DataFrame, foreground: Foreground = Foreground()
) -> DataFrame:
    """Like ``compute_mask_roi``, but also add the count and min/max sizes of the 8-connected foreground regions."""

    def measure_mask(mask: UpscaledMask) -> dict:
        return foreground.region(mask) | compute_region_stats(mask)

    return _map_masks(
        maps_df.filter(is_well_formed()),
        foreground,
        f"{ROI_SCHEMA}, {REGION_SCHEMA}",
        measure_mask,
    )


def roi_coverage(roi_df: DataFrame, labelled_df: DataFrame) -> DataFrame:
    """Count each image's ``truths`` centred outside its ROI, and compute the ROI's fraction of the image area."""
    is_centre_in_roi = """
        box.cx * img_width >= roi_x1 AND box.cx * img_width < roi_x2
        AND box.cy * img_height >= roi_y1 AND box.cy * img_height < roi_y2
    """
    return roi_df.join(labelled_df.filter("size(truths) > 0"), "image_id").selectExpr(
        "image_id",
        "bigint(size(truths)) AS pipes",
        f"bigint(size(filter(truths, box -> ({is_centre_in_roi}) IS NOT TRUE))) AS pipes_outside",
        "nvl(double(roi_x2 - roi_x1) * (roi_y2 - roi_y1) / (double(img_width) * img_height), 0) AS area_share",
    )


def rasterize_masks(df: DataFrame, size: int = SEGMENTER_SIZE) -> DataFrame:
    """Rasterize each image's ``annotations`` into a square class ``mask``, scaled from its ``width`` and ``height``.

    ``labels`` lists each label present in the mask, with its pixel count and the sums of its pixel coordinates.
    """

    def rasterize_row(annotations: list[dict], width: int, height: int) -> dict:
        mask = canvas.rasterize_mask(annotations, width, height, size)
        label_stats, coords = [], np.arange(size)
        for label in sorted({0, *(box["mask_label"] for box in annotations)}):
            column_counts, row_counts = (
                (mask == label).sum(axis=axis, dtype=np.int32) for axis in (0, 1)
            )
            if row_counts.any():
                label_stats.append(
                    (
                        label,
                        row_counts.sum(),
                        column_counts @ coords,
                        row_counts @ coords,
                    )
                )
        return {"mask": to_image_struct(mask), "labels": label_stats}

    added_schema = f"mask {IMAGE_TYPE}, labels array<struct<mask_label: int, pixels: bigint, sum_x: bigint, sum_y: bigint>>"
    return map_rows(
        df,
        to_batch_function(rasterize_row),
        ["annotations", "width", "height"],
        added_schema,
        drops=["annotations"],
    )


def score_mask_pixels(
    probs: np.ndarray, true_labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each mask pixel, whether the argmax label is correct and the cross-entropy loss."""
    probs = probs.reshape(true_labels.size, -1)
    true_labels = true_labels.ravel()
    true_label_probs = probs[np.arange(len(true_labels)), true_labels].astype(
        np.float64
    )
    return probs.argmax(axis=1) == true_labels, -np.log(
        np.maximum(true_label_probs, MIN_PROBABILITY)
    )


def segmentation_metrics(maps_df: DataFrame, annotated_df: DataFrame) -> DataFrame:
    """Compute accuracy and cross-entropy of recorded softmax maps per true label, and overall as label -1."""

    def score_row(
        probs: np.ndarray, size: int, width: int, height: int, annotations: list[dict]
    ) -> dict:
        if not np.isfinite(probs).all():
            return {}
        true_labels = canvas.rasterize_mask(annotations, width, height, size).ravel()
        is_correct, loss = score_mask_pixels(probs, true_labels)
        pixel_counts, correct_counts, loss_sums = (
            np.bincount(true_labels, weights) for weights in (None, is_correct, loss)
        )
        return {
            "scores": [
                (
                    label,
                    pixel_counts[label],
                    int(correct_counts[label]),
                    loss_sums[label],
                )
                for label in np.flatnonzero(pixel_counts)
            ]
        }

    joined_df = join_large_payloads(
        maps_df.filter(is_well_formed(MASK_LABELS)),
        annotated_df.select("image_id", "annotations"),
    )
    input_columns = ["probs", "map_size", "img_width", "img_height", "annotations"]
    added_schema = (
        "scores array<struct<label: int, cells: bigint, correct: bigint, loss: double>>"
    )
    return (
        map_rows(
            joined_df.select(input_columns),
            to_batch_function(score_row),
            input_columns,
            added_schema,
            drops=input_columns,
        )
        .select(F.inline("scores"))
        .rollup("label")
        .agg(*(F.sum(name).alias(name) for name in ("cells", "correct", "loss")))
        .selectExpr(
            "nvl(label, -1) AS mask_label",
            "cells",
            "correct",
            "correct / cells AS accuracy",
            "loss / cells AS mean_loss",
        )
    )
