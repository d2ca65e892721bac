"""Order-dependent box suppression, clustering and matching, vectorized over all images in an Arrow batch.

``group`` holds the image index of each box. ``corners`` has the rows x1, y1, x2, y2 and one column per
box, in processing order.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

# These chunk sizes bound task memory when thousands of boxes overlap.
_PAIRS_AT_ONCE = 1 << 18
_WAVE_BOXES = 1024


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all pairs (i, j) with ``starts[i] <= j < stops[i]``."""
    lengths = np.maximum(stops - starts, 0)
    range_idx = np.arange(len(starts)).repeat(lengths)
    return (
        range_idx,
        np.arange(len(range_idx)) + (starts + lengths - lengths.cumsum())[range_idx],
    )


def positions_in_group(group: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each row within its group. ``group`` must be sorted."""
    return np.arange(len(group)) - np.searchsorted(group, group)


def merge_components(
    root: np.ndarray, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    """Merge components along the given edges (union-find). Each node's root is the lowest node in its component."""
    root = root.copy()
    while (unmerged := root[first] != root[second]).any():
        first = root[first[unmerged]]
        second = root[second[unmerged]]
        np.minimum.at(root, np.maximum(first, second), np.minimum(first, second))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
    return root


def _sweep_overlapping_intervals(
    group: np.ndarray, start: np.ndarray, stop: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of intervals that overlap or touch within a group, in chunks of bounded size."""
    offset = group * (2 * max(abs(start).max(initial=0), abs(stop).max(initial=0)) + 2)
    order = np.argsort(offset + start)
    next_idx = np.arange(1, len(order) + 1)
    end_idx = np.searchsorted((offset + start)[order], (offset + stop)[order], "right")
    chunk_ids = np.maximum(end_idx - next_idx, 0).cumsum() // _PAIRS_AT_ONCE
    for rows in np.split(next_idx - 1, np.flatnonzero(np.diff(chunk_ids)) + 1):
        first, second = expand_ranges(next_idx[rows], end_idx[rows])
        yield order[rows[first]], order[second]


def _find_overlapping_pairs(
    group: np.ndarray,
    corners: np.ndarray,
    min_iou: float,
    side: np.ndarray | None = None,
):
    """Return (lower index, higher index, IoU) for overlaps of at least ``min_iou``. If given, ``side`` must differ."""
    x1, y1, x2, y2 = corners
    area = (x2 - x1) * (y2 - y1)
    pairs = []
    for a, b in _sweep_overlapping_intervals(group, x1, x2):
        overlap_height = np.minimum(y2[a], y2[b]) - np.maximum(y1[a], y1[b])
        candidates = np.flatnonzero(
            overlap_height > 0
            if side is None
            else (overlap_height > 0) & (side[a] != side[b])
        )
        a, b = a[candidates], b[candidates]
        intersection = (
            np.minimum(x2[a], x2[b]) - np.maximum(x1[a], x1[b])
        ) * overlap_height[candidates]
        iou = np.divide(
            intersection,
            area[a] + area[b] - intersection,
            out=np.zeros(len(a)),
            where=intersection > 0,
        )
        meets_threshold = (iou >= min_iou) & (iou > 0)
        pairs.append(
            (
                np.minimum(a, b)[meets_threshold],
                np.maximum(a, b)[meets_threshold],
                iou[meets_threshold],
            )
        )
    return tuple(np.concatenate(parts) for parts in zip(*pairs))


def non_max_suppression(
    group: np.ndarray,
    corners: np.ndarray,
    iou_thresholds: Sequence[float],
    classes: np.ndarray | None = None,
) -> np.ndarray:
    """Run greedy non-maximum suppression and return a keep mask for each IoU threshold.

    If ``classes`` is given, suppression is applied per class. Boxes are processed in chunks, so that
    those already suppressed are never compared again.
    """
    chunk_ids = positions_in_group(group) // _WAVE_BOXES
    if classes is not None:
        unique_classes, class_idx = np.unique(classes, return_inverse=True)
        group = group * len(unique_classes) + class_idx
    keep_masks = np.zeros((len(iou_thresholds), len(group)), bool)
    for chunk_id in range(chunk_ids.max(initial=-1) + 1):
        keep_masks[:, chunk_ids == chunk_id] = True
        rows = np.flatnonzero(
            keep_masks.any(axis=0)
            & (chunk_id == 0 or np.isin(group, group[chunk_ids == chunk_id]))
        )
        earlier, later, iou = _find_overlapping_pairs(
            group[rows], corners[:, rows], min(iou_thresholds)
        )
        for keep, threshold in zip(keep_masks, iou_thresholds):
            higher_ranked = rows[earlier[iou > threshold]]
            lower_ranked = rows[later[iou > threshold]]
            while (conflicts := keep[higher_ranked] & keep[lower_ranked]).any():
                higher_ranked = higher_ranked[conflicts]
                lower_ranked = lower_ranked[conflicts]
                unresolved = np.zeros(len(keep), bool)
                unresolved[lower_ranked] = True
                keep[lower_ranked[~unresolved[higher_ranked]]] = False
    return keep_masks


def cluster(group: np.ndarray, corners: np.ndarray, radius: float) -> np.ndarray:
    """Cluster box centres by single linkage within ``radius``, and return the lowest index in each box's cluster."""
    x, y = (corners[:2] + corners[2:]) / 2
    root = np.arange(len(group))
    for a, b in _sweep_overlapping_intervals(group, x, x + radius):
        within_radius = (x[a] - x[b]) ** 2 + (y[a] - y[b]) ** 2 <= radius**2
        root = merge_components(root, a[within_radius], b[within_radius])
    return root


def match(
    group: np.ndarray, corners: np.ndarray, boxes: int, iou_thresholds: Sequence[float]
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Greedily match predictions (the first ``boxes`` columns) one-to-one with the ground-truth boxes after them.

    Yields the matched prediction indices, ground-truth indices and IoUs for each threshold. Predictions are
    processed in chunks and compared only with ground-truth boxes that are still unmatched.
    """
    matched_masks = np.zeros((len(iou_thresholds), len(group)), bool)
    matches = [[] for _ in iou_thresholds]
    for chunk in np.split(
        np.arange(boxes), range(2 * _WAVE_BOXES, boxes, 2 * _WAVE_BOXES)
    ):
        unmatched_gt = boxes + np.flatnonzero(
            np.isin(group[boxes:], group[chunk]) & ~matched_masks[:, boxes:].all(axis=0)
        )
        rows = np.append(
            chunk[np.isin(group[chunk], group[unmatched_gt])], unmatched_gt
        )
        pred_idx, gt_idx, iou = _find_overlapping_pairs(
            group[rows], corners[:, rows], min(iou_thresholds), side=rows < boxes
        )
        order = np.lexsort((gt_idx, -iou, pred_idx))
        pred_idx = rows[pred_idx[order]]
        gt_idx = rows[gt_idx[order]]
        iou = iou[order]
        for threshold, matched, pairs in zip(iou_thresholds, matched_masks, matches):
            selected = _greedy_match(
                pred_idx,
                gt_idx,
                np.flatnonzero((iou >= threshold) & ~matched[gt_idx]),
                matched,
            )
            pairs.append((pred_idx[selected], gt_idx[selected] - boxes, iou[selected]))
    return (tuple(map(np.concatenate, zip(*pairs))) for pairs in matches)


def _greedy_match(
    pred_idx: np.ndarray, gt_idx: np.ndarray, edges: np.ndarray, matched: np.ndarray
) -> np.ndarray:
    """For each prediction in order, select the first of its ``edges`` whose ground-truth box is unmatched."""
    selected = np.zeros(len(pred_idx), bool)
    prev_edge_count = np.inf
    while 0 < len(edges) < 0.75 * prev_edge_count:
        # An edge that ranks first for both of its endpoints would also be selected by a sequential scan.
        best_edge = np.full(len(matched), len(pred_idx))
        np.minimum.at(best_edge, pred_idx[edges], edges)
        np.minimum.at(best_edge, gt_idx[edges], edges)
        mutual_best = edges[
            (best_edge[pred_idx[edges]] == edges) & (best_edge[gt_idx[edges]] == edges)
        ]
        selected[mutual_best] = matched[pred_idx[mutual_best]] = matched[
            gt_idx[mutual_best]
        ] = True
        prev_edge_count = len(edges)
        edges = edges[~(matched[pred_idx[edges]] | matched[gt_idx[edges]])]
    # When many boxes overlap, each round resolves only one pair, so fall back to a sequential scan for the rest.
    for pred_edges in np.split(edges, np.flatnonzero(np.diff(pred_idx[edges])) + 1):
        first_edge = pred_edges[~matched[gt_idx[pred_edges]]][:1]
        selected[first_edge] = matched[gt_idx[first_edge]] = True
    return selected
