"""One-to-one matching of detections to ground-truth boxes, as in the COCO evaluation (Lin et al., 2014).

Detections are matched greedily in descending order of confidence, each to the unmatched ground-truth box with the
highest IoU. Most calls are shuffled once and matched within a task. Oversized calls are first pruned in salted rounds,
which gives the same result. A call's ground truth comes from one label file and so always fits in a row.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.defaults import MATCH_IOU_THRESHOLDS
from tallyframe.functions import paths
from tallyframe.functions.boxes import CORNER_COLUMNS, MAX_COORDINATE
from tallyframe.functions.labels import unzip_boxes
from tallyframe.kernels import graphs
from tallyframe.operators.detections import (
    CALL_KEYS,
    CONFIDENCE_ORDER,
    deduplicate_boxes,
)
from tallyframe.operators.groups import (
    MAX_GROUP_ROWS,
    to_corner_matrix,
    flatten_lists,
    find_large_groups,
    map_groups,
    salted_join,
    split_by_groups,
    extend_schema,
)
from tallyframe.operators.labels import with_label_boxes
from tallyframe.runtime import broadcast_if_small, materialize

# Subtracted from IoU thresholds so that floating-point error does not reject a match.
_TOLERANCE = 1e-9

# Label coordinates are not validated. Those beyond this limit cannot match any valid detection.
_MAX_TRUTH_COORDINATE = 10 * MAX_COORDINATE

_BOX_COLUMNS = ("box_no", "class_id", "conf")
_TRUTH_COLUMNS = ("line_no", "class_id", *CORNER_COLUMNS)
_MATCH_SCHEMA = "line_no int, truth_class_id bigint, iou double, hits int"


def ground_truth_in_pixels(width: str, height: str) -> Column:
    """Convert ``truths``, zipped or unzipped, from normalized centre and size to boxes with pixel corners."""
    corners = [
        f"zip_with(truths.cx, truths.w, (cx, w) -> cx * {width} - w * {width} / 2) AS x1",
        f"zip_with(truths.cy, truths.h, (cy, h) -> cy * {height} - h * {height} / 2) AS y1",
        f"zip_with(truths.cx, truths.w, (cx, w) -> cx * {width} + w * {width} / 2) AS x2",
        f"zip_with(truths.cy, truths.h, (cy, h) -> cy * {height} + h * {height} / 2) AS y2",
    ]
    return F.arrays_zip("truths.line_no", "truths.class_id", *map(F.expr, corners))


def ground_truth_corners(truths: pa.Table) -> np.ndarray:
    """Apply ``to_corner_matrix`` to ground-truth boxes, zeroing those with out-of-range coordinates."""
    corners = to_corner_matrix(truths)
    return np.where((abs(corners) <= _MAX_TRUTH_COORDINATE).all(axis=0), corners, 0)


def get_labelled_calls(
    calls: DataFrame, files: DataFrame, label_files: DataFrame
) -> DataFrame:
    """Return the calls whose image has a readable label file, with ``top_folder`` and ground truth in ``truths``."""
    labelled_images = (
        with_label_boxes(files, label_files, unzipped=True)
        .filter("truths IS NOT NULL")
        .select("image_id", paths.top_folder().alias("top_folder"), "truths")
    )
    return salted_join(calls, labelled_images, "image_id", "call_id").select(
        "call_id",
        "model_name",
        "top_folder",
        ground_truth_in_pixels("img_width", "img_height").alias("truths"),
    )


def match_detections(
    labelled_calls: DataFrame,
    boxes: DataFrame,
    iou_thresholds: Sequence[float] = MATCH_IOU_THRESHOLDS,
    by_class: bool = True,
    keys: Sequence[str] = CALL_KEYS,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Return a full outer join of each labelled call's detections and ground truth, with the call's other columns.

    Detections have ``box_no``, ``class_id`` and ``conf``; ground-truth boxes have ``line_no`` and ``truth_class_id``.
    A pair matched at the first threshold shares a row, along with its ``iou``. Bit i of ``hits`` is set
    if the row's detection is matched at ``iou_thresholds[i]``.
    """
    min_ious = [iou - _TOLERANCE for iou in iou_thresholds]
    boxes = boxes.select(*keys, *_BOX_COLUMNS, *CORNER_COLUMNS)
    large_groups = find_large_groups(boxes, keys, max_group_rows)
    if large_groups is None:
        return _match_in_tasks(labelled_calls, boxes, min_ious, by_class, keys)
    small_calls, large_calls = split_by_groups(labelled_calls, large_groups, keys)
    small_boxes, large_boxes = split_by_groups(boxes, large_groups, keys)
    matches = _match_in_tasks(small_calls, small_boxes, min_ious, by_class, keys)
    return matches.unionByName(
        _match_in_rounds(
            large_calls, large_boxes, min_ious, by_class, keys, max_group_rows
        )
    )


def match_bucketed_detections(
    labelled_calls: DataFrame,
    boxes: DataFrame,
    iou_thresholds: Sequence[float] = MATCH_IOU_THRESHOLDS,
) -> DataFrame:
    """Like ``match_detections``, for boxes bucketed by call. Each call's boxes must fit in one task.

    The boxes are not shuffled: they are sorted once and streamed through a sort-merge join with the calls.
    """
    row_num = F.row_number().over(Window.partitionBy(*CALL_KEYS).orderBy("box_no"))
    numbered = boxes.select(
        *CALL_KEYS,
        F.struct(*_BOX_COLUMNS, *CORNER_COLUMNS).alias("box"),
        row_num.alias("place"),
    )
    joined = labelled_calls.join(numbered.hint("merge"), list(CALL_KEYS), "left")
    # Emit one call-level row per call, alongside its first box or alone if it has no boxes.
    flagged = joined.withColumn(
        "is_call",
        F.expr("explode(IF(place = 1, array(true, false), array(place IS NULL)))"),
    )
    cogrouped = flagged.withColumn("box", F.expr("IF(is_call, NULL, box)")).select(
        *labelled_calls.columns, "box.*"
    )
    cogrouped = cogrouped.withColumn(
        "truths", F.expr("IF(box_no IS NULL, truths, NULL)")
    )
    return _match_cogrouped(
        cogrouped,
        [iou - _TOLERANCE for iou in iou_thresholds],
        by_class=True,
        keys=CALL_KEYS,
        adjacent=True,
    )


def _match_in_tasks(
    labelled_calls: DataFrame,
    boxes: DataFrame,
    min_ious: Sequence[float],
    by_class: bool,
    keys: Sequence[str],
) -> DataFrame:
    """Match each call within one task. Calls are unioned and shuffled with their boxes to avoid a separate join."""
    labelled_calls = labelled_calls.withColumn(
        "truths", unzip_boxes(F.col("truths"), _TRUTH_COLUMNS)
    )
    cogrouped = (
        boxes.unionByName(labelled_calls, allowMissingColumns=True)
        .select(*labelled_calls.columns, *_BOX_COLUMNS, *CORNER_COLUMNS)
        .repartition(*keys)
        .sortWithinPartitions(*keys)
        .withColumn(
            "truths", F.arrays_zip(*(f"truths.{name}" for name in _TRUTH_COLUMNS))
        )
    )
    return _match_cogrouped(cogrouped, min_ious, by_class, keys, adjacent=True)


def _match_cogrouped(
    cogrouped: DataFrame,
    min_ious: Sequence[float],
    by_class: bool,
    keys: Sequence[str],
    adjacent: bool = False,
) -> DataFrame:
    """Match groups made up of one call-level row, with ``truths`` and a null ``box_no``, and one row per detection."""
    call_columns = cogrouped.drop("truths", *_BOX_COLUMNS, *CORNER_COLUMNS).columns

    def match_batch(batch: pa.Table, group_ids: np.ndarray) -> pa.Table:
        is_call = batch["box_no"].is_null().to_numpy()
        is_labelled_box = ~is_call & np.isin(group_ids, group_ids[is_call])
        calls = batch.filter(is_call)
        detections = batch.select([*_BOX_COLUMNS, *CORNER_COLUMNS]).filter(
            is_labelled_box
        )
        truths, truth_call_idx = flatten_lists(calls["truths"])
        call_idx = np.concatenate(
            [
                np.searchsorted(group_ids[is_call], group_ids[is_labelled_box]),
                truth_call_idx,
            ]
        )
        match_idx, match_ious, hits = _assign_matches(
            detections, truths, call_idx, min_ious, by_class
        )

        # Emit one row per detection and one per unmatched ground-truth box.
        unmatched_idx = np.setdiff1d(np.arange(len(truths)), match_idx)
        source_idx = np.append(
            np.arange(len(detections)), len(detections) + unmatched_idx
        )
        truth_idx = np.append(match_idx, unmatched_idx)
        no_box = source_idx >= len(detections)
        no_truth = truth_idx < 0
        columns = [
            *calls.select(call_columns).take(call_idx[source_idx]).columns,
            *detections.select(_BOX_COLUMNS)
            .take(pa.array(source_idx, mask=no_box))
            .columns,
            *truths.select(["line_no", "class_id"])
            .take(pa.array(truth_idx, mask=no_truth))
            .columns,
            pa.array(
                np.pad(match_ious, (0, len(unmatched_idx))), mask=no_box | no_truth
            ),
            np.pad(hits, (0, len(unmatched_idx))),
        ]
        return pa.table(columns, schema.names)

    schema = extend_schema(
        cogrouped.select(*call_columns, *_BOX_COLUMNS).schema, _MATCH_SCHEMA
    )
    return map_groups(
        cogrouped, keys, CONFIDENCE_ORDER, match_batch, schema, adjacent=adjacent
    )


def _assign_matches(
    boxes: pa.Table,
    truths: pa.Table,
    group_ids: np.ndarray,
    min_ious: Sequence[float],
    by_class: bool,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each detection's ground-truth index (or -1) and IoU at the first threshold, and its ``hits`` bitmask.

    ``group_ids`` identifies the call of each row of ``boxes``, followed by each row of ``truths``.
    """
    if by_class:
        class_ids = np.concatenate(
            [boxes["class_id"].to_numpy(), truths["class_id"].to_numpy()]
        )
        unique_classes, class_idx = np.unique(class_ids, return_inverse=True)
        group_ids = group_ids * len(unique_classes) + class_idx
    corners = np.hstack([to_corner_matrix(boxes), ground_truth_corners(truths)])
    match_idx = np.full(len(boxes), -1)
    match_ious = np.zeros(len(boxes))
    hits = np.zeros(len(boxes), np.int32)
    for threshold_idx, (box_idx, truth_idx, iou) in enumerate(
        graphs.match(group_ids, corners, len(boxes), min_ious)
    ):
        hits[box_idx] |= 1 << threshold_idx
        if threshold_idx == 0:
            match_idx[box_idx], match_ious[box_idx] = truth_idx, iou
    return match_idx, match_ious, hits


def _match_in_rounds(
    labelled_calls: DataFrame,
    boxes: DataFrame,
    min_ious: Sequence[float],
    by_class: bool,
    keys: Sequence[str],
    bucket_rows: int,
) -> DataFrame:
    """Match oversized calls by iteratively pruning detections that cannot match.

    Each round salts a call's detections into buckets (the ``heat`` column), matches each bucket against all of the
    call's ground truth and keeps the matched detections, until they fit in a single bucket.

    Adding detections can only reduce the ground truth available to the others. A detection that is unmatched in its
    bucket is therefore unmatched in the whole call, and dropping it affects no other match. The bucket size is at least
    four times the number of detections that can match, so the number of rounds is logarithmic.
    """
    keys = list(keys)
    labelled_calls = materialize(labelled_calls)
    boxes = materialize(deduplicate_boxes(boxes, keys))
    bucket_size = f"greatest({bucket_rows}, {4 * len(min_ious)} * size(truths))"
    candidates = boxes
    while True:
        candidate_counts = candidates.groupBy(keys).count().join(labelled_calls, keys)
        bucket_counts = materialize(
            candidate_counts.selectExpr(*keys, f"ceil(count / {bucket_size}) AS heats")
        )
        num_calls, max_buckets = bucket_counts.selectExpr(
            "count(*)", "nvl(max(heats), 1)"
        ).first()
        if max_buckets == 1:
            break
        bucket_counts = broadcast_if_small(bucket_counts, num_calls)
        salted_boxes = candidates.join(bucket_counts, keys).selectExpr(
            *boxes.columns, "pmod(xxhash64(box_no), heats) AS heat"
        )
        replicated_calls = labelled_calls.join(bucket_counts, keys).selectExpr(
            *keys, "truths", "explode(sequence(0, heats - 1)) AS heat"
        )
        matched_boxes = _match_in_tasks(
            replicated_calls, salted_boxes, min_ious, by_class, [*keys, "heat"]
        ).filter("hits <> 0")
        candidates = materialize(
            candidates.join(matched_boxes, [*keys, "box_no"], "semi")
        )

    pruned_boxes = (
        boxes.drop(*CORNER_COLUMNS)
        .join(candidates, [*keys, "box_no"], "anti")
        .join(labelled_calls.drop("truths"), keys)
    )
    matches = _match_in_tasks(labelled_calls, candidates, min_ious, by_class, keys)
    return matches.unionByName(
        pruned_boxes.withColumn("hits", F.lit(0)), allowMissingColumns=True
    )
