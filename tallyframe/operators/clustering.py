"""Cluster boxes by the distance between their centres, and merge the clusters in crowded calls.

This is DBSCAN (Ester et al., 1996) with every point a core point. Normal-sized calls are shuffled once and
clustered within a single task. Oversized calls are clustered with distributed joins, which give the same result.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.defaults import CASCADE_IOU, CLUSTER_RADIUS, CROWD_SIZE
from tallyframe.functions.boxes import CORNER_COLUMNS
from tallyframe.functions.scalars import double_literal
from tallyframe.kernels import graphs
from tallyframe.operators.detections import (
    CALL_KEYS,
    CONFIDENCE_ORDER,
    count_boxes,
    deduplicate_boxes,
)
from tallyframe.operators.groups import (
    MAX_GROUP_ROWS,
    to_corner_matrix,
    flatten_lists,
    map_groups,
    split_by_group_size,
    extend_schema,
)
from tallyframe.operators.pairs import box_centres
from tallyframe.operators.ranking import with_group_size
from tallyframe.operators.suppression import suppress_overlaps
from tallyframe.runtime import materialize, ship_package

# With a cell width of 0.7 * radius, all centres in a cell are neighbours and any other neighbour is within two cells.
_CELL_SIZE_RATIO = 0.7
_FORWARD_NEIGHBOUR_OFFSETS = [
    (dx, dy) for dx in range(3) for dy in range(-2, 3) if (dx, dy) > (0, 0)
]
_CELL_STRIDE = 1 << 31


def cluster_boxes(
    boxes: DataFrame,
    radius: float = CLUSTER_RADIUS,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Return box corners with ``cluster_id`` (the cluster's lowest ``box_no``), ``cluster_size`` and ``call_size``."""

    def assign_clusters(table: pa.Table, group_ids: np.ndarray) -> pa.Table:
        roots = graphs.cluster(group_ids, to_corner_matrix(table), radius)
        cluster_columns = [
            table["box_no"].take(roots),
            np.bincount(roots)[roots],
            np.bincount(group_ids)[group_ids],
        ]
        return pa.table([*table.columns, *cluster_columns], schema.names)

    small, large = split_by_group_size(
        boxes.select(*CALL_KEYS, "box_no", *CORNER_COLUMNS), CALL_KEYS, max_group_rows
    )
    schema = extend_schema(
        small.schema, "cluster_id int, cluster_size bigint, call_size bigint"
    )
    clustered = map_groups(
        small, CALL_KEYS, [("box_no", "ascending")], assign_clusters, schema
    )
    return (
        clustered
        if large is None
        else clustered.unionByName(_cluster_by_joins(large, radius, max_group_rows))
    )


def merge_crowded_boxes(
    boxes: DataFrame,
    crowd_size: int = CROWD_SIZE,
    radius: float = CLUSTER_RADIUS,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Merge each cluster into one enclosing box in calls with more than ``crowd_size`` boxes; keep all other boxes."""
    return (
        cluster_boxes(boxes, radius, max_group_rows)
        .withColumn("crowded", F.expr(f"call_size > {crowd_size}"))
        .groupBy(*CALL_KEYS, F.expr("IF(crowded, cluster_id, box_no) AS cluster_id"))
        .agg(
            F.expr("count(*) AS members"),
            *(
                F.expr(f"{func}({name}) AS {name}")
                for func, name in zip(("min", "min", "max", "max"), CORNER_COLUMNS)
            ),
            F.expr("any(crowded) AS crowded"),
        )
    )


def crowd_adjusted_count(
    calls: DataFrame,
    boxes: DataFrame,
    iou: float = CASCADE_IOU,
    crowd_size: int = CROWD_SIZE,
    radius: float = CLUSTER_RADIUS,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Count each call's boxes on input (``confident``), after NMS (``kept``) and after crowd merging (``final_count``)."""

    def count_per_call(table: pa.Table, group_ids: np.ndarray) -> pa.Table:
        corners = to_corner_matrix(table)
        group_starts = np.flatnonzero(graphs.positions_in_group(group_ids) == 0)
        keep = graphs.non_max_suppression(group_ids, corners, [iou])[0]
        roots = np.unique(graphs.cluster(group_ids[keep], corners[:, keep], radius))
        counts = [
            np.bincount(ids, minlength=len(group_starts))
            for ids in (group_ids, group_ids[keep], group_ids[keep][roots])
        ]
        return pa.table([table["call_id"].take(group_starts), *counts], schema.names)

    small, large = split_by_group_size(
        boxes.select(*CALL_KEYS, "box_no", "conf", *CORNER_COLUMNS),
        CALL_KEYS,
        max_group_rows,
    )
    schema = extend_schema(
        boxes.select(*CALL_KEYS).schema,
        "confident bigint, kept bigint, clusters bigint",
    )
    call_counts = map_groups(small, CALL_KEYS, CONFIDENCE_ORDER, count_per_call, schema)
    if large is not None:
        nms_boxes = suppress_overlaps(large, iou, max_group_rows=max_group_rows)
        call_counts = call_counts.unionByName(
            cluster_boxes(nms_boxes, radius, max_group_rows)
            .groupBy(*CALL_KEYS)
            .agg(
                F.expr("count(*) AS kept"),
                F.expr("count_if(box_no = cluster_id) AS clusters"),
            )
            .join(count_boxes(large).withColumnRenamed("boxes", "confident"), "call_id")
        )
    all_counts = calls.select(*CALL_KEYS).join(call_counts, "call_id", "left").fillna(0)
    return all_counts.selectExpr(
        *CALL_KEYS,
        "confident",
        "kept",
        f"IF(kept > {crowd_size}, clusters, kept) AS final_count",
    )


def with_cluster_count(
    df: DataFrame, column: str = "boxes", radius: float = CLUSTER_RADIUS
) -> DataFrame:
    """Add ``clusters``, the number of clusters in an array column of boxes, without a shuffle."""

    @F.arrow_udf("bigint")
    def count_clusters(box_lists: pa.Array) -> pa.Array:
        boxes, row_indices = flatten_lists(box_lists)
        roots = np.unique(graphs.cluster(row_indices, to_corner_matrix(boxes), radius))
        return pa.array(np.bincount(row_indices[roots], minlength=len(box_lists)))

    ship_package(df.sparkSession)
    return df.withColumn("clusters", count_clusters(column))


def _cluster_by_joins(
    boxes: DataFrame, radius: float, max_group_rows: int
) -> DataFrame:
    """Cluster by connecting grid cells instead of boxes, so the graph stays sparse regardless of box density."""
    # Centres are multiples of half a pixel, so even with a tiny radius a quarter-pixel cell holds only identical centres.
    cell_width = double_literal(max(_CELL_SIZE_RATIO * radius, 0.25))
    cell_id_expr = f"floor(x / {cell_width}) * {_CELL_STRIDE} + floor(y / {cell_width})"
    binned_boxes = materialize(
        box_centres(deduplicate_boxes(boxes)).selectExpr("*", f"{cell_id_expr} AS node")
    )

    points = binned_boxes.select(*CALL_KEYS, "node", "x", "y").distinct()
    neighbour_cells = ", ".join(
        f"node + {dx * _CELL_STRIDE + dy}" for dx, dy in _FORWARD_NEIGHBOUR_OFFSETS
    )
    probes = points.selectExpr("*", f"explode(array({neighbour_cells})) AS other")
    within_radius = f"(p.x - s.x) * (p.x - s.x) + (p.y - s.y) * (p.y - s.y) <= {double_literal(radius**2)}"
    join_condition = F.expr(
        f"p.call_id = s.call_id AND p.other = s.node AND {within_radius}"
    )
    edges = (
        probes.alias("p")
        .join(points.alias("s"), join_condition, "semi")
        .select(*CALL_KEYS, "node", "other")
        .distinct()
    )

    cells = binned_boxes.groupBy(*CALL_KEYS, "node").agg(
        F.min("box_no").alias("lowest"), F.count("*").alias("members")
    )
    cells = _with_component(cells, edges, max_group_rows)
    clusters = cells.groupBy(*CALL_KEYS, "component").agg(
        F.min("lowest").alias("cluster_id"), F.sum("members").alias("cluster_size")
    )
    labels = cells.join(clusters, [*CALL_KEYS, "component"]).select(
        *CALL_KEYS, "node", "cluster_id", "cluster_size"
    )
    return (
        with_group_size(binned_boxes, CALL_KEYS, "call_size")
        .join(labels, [*CALL_KEYS, "node"])
        .drop("node", "x", "y")
    )


def _with_component(
    nodes: DataFrame, edges: DataFrame, max_group_rows: int
) -> DataFrame:
    """Add each node's connected ``component`` using randomised contraction (Bögeholz et al., 2020).

    Each iteration replaces a node with the lowest-hash node among itself and its neighbours, which shrinks any
    graph by a constant factor. Once a call has few enough edges, its components are computed in a single task.
    """
    nodes = nodes.withColumn("component", F.col("node"))
    edges = materialize(edges)
    for iteration in count():
        small, large = split_by_group_size(edges, CALL_KEYS, max_group_rows)
        successors = _components_in_tasks(small)
        if large is None:
            return materialize(_remap_nodes(nodes, "component", successors))
        neighbourhood = large.selectExpr(
            *CALL_KEYS,
            "stack(4, node, node, node, other, other, node, other, other) AS (member, neighbour)",
        )
        representatives = neighbourhood.groupBy(*CALL_KEYS, "member").agg(
            F.expr(f"min_by(neighbour, xxhash64({iteration}, neighbour)) AS successor")
        )
        successors = materialize(successors.unionByName(representatives))
        nodes = materialize(_remap_nodes(nodes, "component", successors))
        remapped_edges = _remap_nodes(
            _remap_nodes(large, "node", successors), "other", successors
        )
        edges = materialize(
            remapped_edges.filter("node <> other")
            .selectExpr(
                *CALL_KEYS,
                "least(node, other) AS node",
                "greatest(node, other) AS other",
            )
            .distinct()
        )


def _components_in_tasks(edges: DataFrame) -> DataFrame:
    def find_components(table: pa.Table, group_ids: np.ndarray) -> pa.Table:
        endpoints = np.concatenate(
            [table["node"].to_numpy(), table["other"].to_numpy()]
        )
        _, first_idx, inverse = np.unique(
            [np.tile(group_ids, 2), endpoints],
            axis=1,
            return_index=True,
            return_inverse=True,
        )
        roots = graphs.merge_components(
            np.arange(len(first_idx)), *inverse.reshape(2, -1)
        )
        return pa.table(
            [
                table["call_id"].take(first_idx % len(table)),
                endpoints[first_idx],
                endpoints[first_idx][roots],
            ],
            schema.names,
        )

    schema = extend_schema(
        edges.select(*CALL_KEYS).schema, "member bigint, successor bigint"
    )
    sort_keys = [("node", "ascending"), ("other", "ascending")]
    return map_groups(
        edges, CALL_KEYS, sort_keys, find_components, schema, identity=["node", "other"]
    )


def _remap_nodes(df: DataFrame, column: str, successors: DataFrame) -> DataFrame:
    joined = df.join(
        successors.withColumnRenamed("member", column), [*CALL_KEYS, column], "left"
    )
    return joined.withColumn(column, F.coalesce("successor", column)).drop("successor")
