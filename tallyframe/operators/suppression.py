"""Greedy non-maximum suppression (NMS): keep a box unless a higher-ranked kept box overlaps it.

A suppressed box cannot suppress others, so NMS cannot be expressed as a single join. Normal-sized calls
are shuffled once and processed within a task. Calls too large for one task are processed with iterative
grid joins, which give exactly the same result.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.defaults import CASCADE_IOU
from tallyframe.functions.boxes import CORNER_COLUMNS
from tallyframe.functions.scalars import double_literal
from tallyframe.kernels import graphs
from tallyframe.operators.detections import (
    CALL_KEYS,
    CONFIDENCE_ORDER,
    confidence_sort_columns,
    deduplicate_boxes,
)
from tallyframe.operators.groups import (
    MAX_GROUP_ROWS,
    to_corner_matrix,
    flatten_lists,
    map_groups,
    split_by_group_size,
    union_all,
    extend_schema,
)
from tallyframe.operators.pairs import CELL, overlap_cells, overlap_join
from tallyframe.operators.ranking import with_row_number_by_range
from tallyframe.runtime import materialize, ship_package

# Each iteration considers the top ``_CONTENDERS`` boxes in each grid cell and in each of a call's ``_LANES``
# hash buckets. The remaining boxes are deferred to a later iteration.
_CONTENDERS = 256
_LANES = 48


def suppress_overlaps(
    boxes: DataFrame,
    iou: float = CASCADE_IOU,
    by_class: bool = False,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Return the boxes kept by NMS for each call, with their 1-based confidence rank as ``place``."""
    small_groups, large_groups = split_by_group_size(boxes, CALL_KEYS, max_group_rows)
    kept_small = _suppress_in_tasks(small_groups, iou, by_class)
    if large_groups is None:
        return kept_small
    kept_large = with_row_number_by_range(
        _suppress_iteratively(large_groups, iou, by_class, max_group_rows),
        CALL_KEYS,
        confidence_sort_columns(),
        "place",
    )
    return kept_small.unionByName(kept_large.withColumn("place", F.expr("int(place)")))


def count_kept_boxes(
    boxes: DataFrame,
    iou_thresholds: Sequence[float],
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Return a ``kept`` array for each call with the number of boxes kept at each IoU threshold."""

    def count_per_call(table: pa.Table, group_ids: np.ndarray) -> pa.Table:
        group_starts = np.flatnonzero(graphs.positions_in_group(group_ids) == 0)
        kept_counts = np.add.reduceat(
            graphs.non_max_suppression(
                group_ids, to_corner_matrix(table), iou_thresholds
            ),
            group_starts,
            axis=1,
            dtype=np.int64,
        )
        return (
            table.select(CALL_KEYS)
            .take(group_starts)
            .append_column("kept", pa.array(kept_counts.T.tolist()))
        )

    small_groups, large_groups = split_by_group_size(
        boxes.select(*CALL_KEYS, "box_no", "conf", *CORNER_COLUMNS),
        CALL_KEYS,
        max_group_rows,
    )
    schema = extend_schema(boxes.select(*CALL_KEYS).schema, "kept array<bigint>")
    counts = map_groups(
        small_groups, CALL_KEYS, CONFIDENCE_ORDER, count_per_call, schema
    )
    if large_groups is None:
        return counts

    def suppress_at_threshold(step: int) -> DataFrame:
        return _suppress_iteratively(
            large_groups, iou_thresholds[step], False, max_group_rows
        ).select(*CALL_KEYS, F.lit(step).alias("step"))

    # The iterations for one threshold are small jobs that leave most cores idle, so run all thresholds concurrently.
    with ThreadPoolExecutor(len(iou_thresholds)) as pool:
        jobs = [
            inheritable_thread_target(boxes.sparkSession)(suppress_at_threshold)
            for _ in iou_thresholds
        ]
        futures = [pool.submit(job, step) for step, job in enumerate(jobs)]
        kept_boxes = union_all(future.result() for future in futures)
    threshold_counts = F.array(
        *(F.expr(f"count_if(step = {step})") for step in range(len(iou_thresholds)))
    )
    return counts.unionByName(
        kept_boxes.groupBy(*CALL_KEYS).agg(threshold_counts.alias("kept"))
    )


def suppress_overlaps_in_array(
    df: DataFrame, column: str = "boxes", iou: float = CASCADE_IOU
) -> DataFrame:
    """Apply NMS to an array column of boxes in model output order. Needs no shuffle and supports streaming."""

    @F.arrow_udf(df.schema[column].dataType)
    def apply_nms(box_lists: pa.Array) -> pa.Array:
        boxes, row_ids = flatten_lists(box_lists)
        order = np.lexsort((-boxes["conf"].to_numpy(), row_ids))
        kept_indices = np.sort(
            order[
                graphs.non_max_suppression(
                    row_ids, to_corner_matrix(boxes)[:, order], [iou]
                )[0]
            ]
        )
        offsets = np.searchsorted(row_ids[kept_indices], np.arange(len(box_lists) + 1))
        return pa.ListArray.from_arrays(
            offsets,
            box_lists.flatten().take(kept_indices),
            box_lists.type,
            mask=box_lists.is_null(),
        )

    ship_package(df.sparkSession)
    return df.withColumn(column, apply_nms.asNondeterministic()(column))


def _suppress_in_tasks(boxes: DataFrame, iou: float, by_class: bool) -> DataFrame:
    def apply_nms(table: pa.Table, group_ids: np.ndarray) -> pa.Table:
        class_ids = table["class_id"].to_numpy() if by_class else None
        keep_mask = graphs.non_max_suppression(
            group_ids, to_corner_matrix(table), [iou], class_ids
        )[0]
        return table.filter(keep_mask).append_column(
            "place",
            pa.array(graphs.positions_in_group(group_ids[keep_mask]) + 1, pa.int32()),
        )

    return map_groups(
        boxes,
        CALL_KEYS,
        CONFIDENCE_ORDER,
        apply_nms,
        extend_schema(boxes.schema, "place int"),
    )


def _suppress_iteratively(
    boxes: DataFrame, iou: float, by_class: bool, max_group_rows: int
) -> DataFrame:
    """Keep the boxes that cannot be suppressed, remove those they overlap, and repeat until each call fits in a task."""
    group_keys = [*CALL_KEYS, "class_id"] if by_class else list(CALL_KEYS)
    box_keys = [*CALL_KEYS, "box_no"]
    kept_dfs = []
    pending = materialize(deduplicate_boxes(boxes))
    while pending is not None:
        kept_ids = _find_local_maxima(pending, iou, group_keys).unionByName(
            _suppress_top_boxes(pending, iou, by_class)
        )
        kept_boxes = materialize(pending.join(kept_ids, box_keys, "semi"))
        suppressed_ids = (
            overlap_join(
                overlap_cells(kept_boxes, iou), overlap_cells(pending, iou), group_keys
            )
            .filter(f"iou > {double_literal(iou)}")
            .select("b.call_id", "b.box_no")
        )
        remaining = materialize(
            pending.join(
                suppressed_ids.unionByName(kept_boxes.select(box_keys)),
                box_keys,
                "anti",
            )
        )
        small_groups, pending = split_by_group_size(
            remaining, CALL_KEYS, max_group_rows
        )
        kept_dfs += [
            kept_boxes,
            _suppress_in_tasks(small_groups, iou, by_class).drop("place"),
        ]
    return materialize(union_all(kept_dfs))


def _suppress_top_boxes(boxes: DataFrame, iou: float, by_class: bool) -> DataFrame:
    """Apply NMS to each call's top-ranked boxes, which no other box can affect. This resolves long overlap chains."""
    bucket_window = Window.partitionBy(
        *CALL_KEYS, F.expr(f"pmod(xxhash64(box_no), {_LANES})")
    ).orderBy(*confidence_sort_columns())
    preceding_window = (
        Window.partitionBy(*CALL_KEYS)
        .orderBy(*confidence_sort_columns())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # The merged per-bucket top boxes match the call's overall ranking only until the first bucket reaches its limit.
    top_boxes = (
        boxes.withColumn("rank", F.row_number().over(bucket_window))
        .filter(f"rank <= {_CONTENDERS}")
        .withColumn("deepest", F.max("rank").over(preceding_window))
        .filter(f"nvl(deepest, 0) < {_CONTENDERS}")
    )
    return _suppress_in_tasks(top_boxes, iou, by_class).select(*CALL_KEYS, "box_no")


def _find_local_maxima(
    boxes: DataFrame, iou: float, group_keys: Sequence[str]
) -> DataFrame:
    """Find boxes that no higher-ranked box overlaps, across the whole image in parallel.

    If a box is in the top N of each of its grid cells, so are all of its higher-ranked neighbours. This
    avoids comparing every pair of boxes in a dense cell.
    """
    cells = overlap_cells(boxes, iou)
    rank = F.row_number().over(
        Window.partitionBy(*group_keys, *CELL).orderBy(*confidence_sort_columns())
    )
    top_per_cell = materialize(
        cells.withColumn("rank", rank).filter(f"rank <= {_CONTENDERS}").drop("rank")
    )
    cell_counts, top_cell_counts = (
        df.groupBy(*CALL_KEYS, "box_no").count() for df in (cells, top_per_cell)
    )
    overlapped_ids = (
        overlap_join(top_per_cell, top_per_cell, group_keys)
        .filter(
            f"iou > {double_literal(iou)} AND (a.conf > b.conf OR a.conf = b.conf AND a.box_no < b.box_no)"
        )
        .select("b.call_id", "b.box_no")
    )
    candidates = top_cell_counts.join(
        cell_counts, [*CALL_KEYS, "box_no", "count"], "semi"
    ).drop("count")
    return candidates.join(overlapped_ids, [*CALL_KEYS, "box_no"], "anti")
