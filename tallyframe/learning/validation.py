"""Validate detector weights after each epoch in one lightweight pass over the stored proposals.

Each image row holds both its proposals and its ground-truth boxes, so matching needs no shuffle. Each task emits a
histogram of detections and true positives by class and confidence, whose size is independent of the data volume.
Detections in the same bin form a single point on the precision-recall curve.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.defaults import DIRECT_CONFIDENCE, MATCH_IOU_THRESHOLDS, MIN_PROBABILITY
from tallyframe.kernels import graphs
from tallyframe.models import learned
from tallyframe.models.learned import NUM_REGION_FEATURES, Weights
from tallyframe.operators.groups import to_corner_matrix, flatten_lists
from tallyframe.operators.matching import ground_truth_corners

DETECTION_METRICS = ("box_precision", "box_recall", "map50", "map50_95")

# Bins have equal width in log-odds, in descending confidence. The first half holds boxes that pass the count threshold.
_NUM_BINS = 1024
_BINS_PER_LOG_ODDS = 32

# Histogram rows for each class: ground-truth boxes, detections, then one row of true positives per IoU threshold.
_TRUTHS, _BOXES, _HITS = range(3)


def evaluate_detector(images: DataFrame, weights: Weights) -> dict[str, float]:
    """Return ``DETECTION_METRICS`` macro-averaged over classes with ground truth, or an empty dict if none has any."""
    partial_counts = images.select("proposals", "truths").mapInArrow(
        partial(_accumulate_histogram, weights), "cell bigint, n bigint"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    histogram = _empty_histogram(weights)
    histogram.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    class_metrics = [
        _compute_metrics(class_histogram)
        for class_histogram in histogram
        if class_histogram[_TRUTHS].any()
    ]
    return (
        dict(zip(DETECTION_METRICS, np.mean(class_metrics, axis=0).tolist()))
        if class_metrics
        else {}
    )


def _empty_histogram(weights: Weights) -> np.ndarray:
    return np.zeros(
        (len(weights["class_ids"]), _HITS + len(MATCH_IOU_THRESHOLDS), _NUM_BINS),
        np.int64,
    )


def _accumulate_histogram(
    weights: Weights, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    histogram = _empty_histogram(weights)
    for batch in batches:
        (proposals, image_idx), (gt_boxes, gt_image_idx) = map(
            flatten_lists, (batch["proposals"], batch["truths"])
        )
        features = (
            proposals["features"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, NUM_REGION_FEATURES)
        )
        detections = learned.classify_regions(
            weights, to_corner_matrix(proposals).T, features
        )
        order = np.lexsort((-detections.conf, image_idx))
        class_idx = np.searchsorted(weights["class_ids"], detections.class_id[order])
        gt_class_idx = np.searchsorted(
            weights["class_ids"], gt_boxes["class_id"].to_numpy()
        )
        bins = _confidence_to_bins(detections.conf[order])
        np.add.at(histogram, (gt_class_idx, _TRUTHS, 0), 1)
        np.add.at(histogram, (class_idx, _BOXES, bins), 1)

        group_ids = np.append(image_idx[order], gt_image_idx) * len(
            histogram
        ) + np.append(class_idx, gt_class_idx)
        corners = np.hstack(
            [detections.corners[order].T, ground_truth_corners(gt_boxes)]
        )
        for iou_idx, (matched, _, _) in enumerate(
            graphs.match(group_ids, corners, len(order), MATCH_IOU_THRESHOLDS)
        ):
            np.add.at(
                histogram, (class_idx[matched], _HITS + iou_idx, bins[matched]), 1
            )
    nonzero_idx = np.flatnonzero(histogram)
    yield pa.record_batch({"cell": nonzero_idx, "n": histogram.flat[nonzero_idx]})


def _confidence_to_bins(conf: np.ndarray) -> np.ndarray:
    def log_odds(prob):
        return np.log(
            np.maximum(prob, MIN_PROBABILITY) / np.maximum(1 - prob, MIN_PROBABILITY)
        )

    bins_above_threshold = np.floor(
        (log_odds(conf) - log_odds(DIRECT_CONFIDENCE)) * _BINS_PER_LOG_ODDS
    )
    return (
        (_NUM_BINS // 2 - 1 - bins_above_threshold)
        .clip(0, _NUM_BINS - 1)
        .astype(np.int64)
    )


def _compute_metrics(histogram: np.ndarray) -> tuple[float, ...]:
    num_gt = histogram[_TRUTHS].sum()
    cum_detections = histogram[_BOXES].cumsum()
    cum_tp = histogram[_HITS:].cumsum(axis=1)
    precision = cum_tp / np.maximum(cum_detections, 1)
    precision_envelopes = np.pad(
        np.maximum.accumulate(precision[:, ::-1], axis=1)[:, ::-1], ((0, 0), (0, 1))
    )
    scaled_recalls = np.arange(101) * num_gt
    ap_per_iou = [
        envelope[np.searchsorted(100 * tp, scaled_recalls)].mean()
        for envelope, tp in zip(precision_envelopes, cum_tp)
    ]
    threshold_bin = _NUM_BINS // 2 - 1
    return (
        precision[0, threshold_bin],
        cum_tp[0, threshold_bin] / num_gt,
        ap_per_iou[0],
        np.mean(ap_per_iou),
    )
