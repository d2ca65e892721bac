"""Grouped operations, and detection of skewed groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyframe.functions.boxes import CORNER_COLUMNS
from tallyframe.runtime import broadcast_if_small, materialize_summary, ship_package

# A detector with 640-pixel input proposes at most 8,400 boxes, so typical images stay below this limit.
MAX_GROUP_ROWS = 10_000


def find_large_groups(
    df: DataFrame, keys: Sequence[str], limit: int
) -> DataFrame | None:
    """Return the keys and ``group_size`` of groups above ``limit``, or None. Triggers a job that shuffles only counts."""
    group_sizes_df = df.groupBy(*keys).agg(F.expr("count(*) AS group_size"))
    large_groups_df, group_count = materialize_summary(
        group_sizes_df.filter(f"group_size > {limit}")
    )
    return broadcast_if_small(large_groups_df, group_count) if group_count else None


def split_by_groups(
    df: DataFrame, groups_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into the rows without a matching key in ``groups_df`` and the rows with one."""
    unmatched_df, matched_df = (
        df.join(groups_df, list(keys), how).select(df.columns)
        for how in ("anti", "semi")
    )
    return unmatched_df, matched_df


def split_by_group_size(
    df: DataFrame, keys: Sequence[str], limit: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into groups of at most ``limit`` rows and larger groups. The latter is None if there are none."""
    large_groups_df = find_large_groups(df, keys, limit)
    return (
        (df, None)
        if large_groups_df is None
        else split_by_groups(df, large_groups_df, keys)
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    identity: str,
    limit: int = MAX_GROUP_ROWS,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join that salts keys with more than ``limit`` rows into buckets of roughly that size.

    Adaptive query execution detects skew from input size, so it misses narrow rows joined to a wide ``lookup_df`` row.
    """
    hot_keys_df = find_large_groups(df, [key], limit)
    if hot_keys_df is None:
        return df.join(lookup_df, key, how)

    def add_salt(side_df: DataFrame, salt_expr: str) -> DataFrame:
        return side_df.join(hot_keys_df, key, "left").selectExpr(
            *side_df.columns, f"{salt_expr} AS salt"
        )

    num_buckets_expr = f"nvl(group_size div {limit}, 1)"
    replicated_lookup_df = add_salt(
        lookup_df, f"explode(sequence(0, {num_buckets_expr} - 1))"
    )
    return (
        add_salt(df, f"pmod(xxhash64({identity}), {num_buckets_expr})")
        .join(replicated_lookup_df, [key, "salt"], how)
        .drop("salt")
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    sort_keys: Sequence[tuple[str, str]],
    func: Callable[[pa.Table, np.ndarray], pa.Table],
    schema: StructType,
    identity: Sequence[str] = ("box_no",),
    adjacent: bool = False,
) -> DataFrame:
    """Call ``func`` with batches of complete groups, each sorted by ``sort_keys``, and each row's group index.

    ``keys`` must be non-null, and ``sort_keys`` are Arrow sort keys. Rows in a group with the same ``identity``
    are duplicates, and only one is passed to ``func``. ``applyInArrow`` would need one call and one Arrow stream
    per group, which costs far more than processing an image's few dozen boxes. Set ``adjacent`` to skip the
    shuffle when each group's rows are already contiguous.
    """
    ship_package(df.sparkSession)

    def process_complete_groups(table: pa.Table) -> list[pa.RecordBatch]:
        table = table.combine_chunks().sort_by(
            [*((key, "ascending") for key in keys), *sort_keys]
        )
        table = table.filter(_differs_from_previous(table, [*keys, *identity]))
        return func(
            table, _differs_from_previous(table, keys).cumsum() - 1
        ).to_batches()

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending_batches: list[pa.RecordBatch] = []
        for batch in batches:
            table = pa.Table.from_batches([*pending_batches, batch])
            last_group_start = np.flatnonzero(_differs_from_previous(table, keys))[-1]
            if last_group_start:
                yield from process_complete_groups(table.slice(0, last_group_start))
            pending_batches = table.slice(last_group_start).to_batches()
        if pending_batches:
            yield from process_complete_groups(pa.Table.from_batches(pending_batches))

    # Spark uses radix sort for a single sort key, so sorting within groups is left to Arrow.
    return (
        df if adjacent else df.repartition(*keys).sortWithinPartitions(*keys)
    ).mapInArrow(process_partition, schema)


def _differs_from_previous(table: pa.Table, columns: Sequence[str]) -> np.ndarray:
    differs = reduce(
        pc.or_, (pc.not_equal(table[name][1:], table[name][:-1]) for name in columns)
    )
    return np.append(True, differs.fill_null(True).to_numpy())


def to_corner_matrix(boxes: pa.Table) -> np.ndarray:
    """Convert the corner columns to the 4 x N float64 matrix that the box kernels expect."""
    return np.array([boxes[name].to_numpy() for name in CORNER_COLUMNS], np.float64)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[pa.Table, np.ndarray]:
    """Flatten a list-of-structs column into a table, and return it with each element's parent row index."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    elements = pc.list_flatten(lists)
    columns = {
        field.name: pc.struct_field(elements, field.name) for field in elements.type
    }
    return pa.table(columns), np.arange(len(lists)).repeat(lengths)


def extend_schema(schema: StructType, fields_ddl: str) -> StructType:
    """Return ``schema`` with the fields in ``fields_ddl`` appended."""
    return StructType(schema.fields + StructType.fromDDL(fields_ddl).fields)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)
