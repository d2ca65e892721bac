"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.runtime import join_aggregates, store


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Given a two-column edge list, return each ``node`` with the smallest id in its component as ``root``.

    Root nodes are omitted. The number of iterations is logarithmic in the length of the longest path. Each step is an
    aggregation and a join, so a node's neighbours are never collected into one row. Each iteration is checkpointed.
    """
    src, dst = edge_list.columns
    edges = edge_list.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    ).filter("node != root")
    while True:
        edges = store(_small_star(_large_star(edges)), "components")
        if _is_star_forest(edges):
            return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "inline(array(struct(node, root AS other), struct(root AS node, node AS other)))"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    min_neighbours = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("smallest")
    )
    return join_aggregates(edges, min_neighbours, "root", "left").select(
        "node", F.coalesce("smallest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    edge_exprs = ("if(root = smallest, node, root) AS node", "smallest AS root")
    return (
        join_aggregates(edges, min_neighbours, "node")
        .selectExpr(*edge_exprs)
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    node_stats = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("other").alias("smallest"), F.count("*").alias("degree"))
    )
    return node_stats.filter("smallest < node AND degree > 1").count() == 0
