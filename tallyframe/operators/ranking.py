"""Row numbers and running aggregates that avoid processing a whole group in a single task.

A window partitioned by class or dataset sorts all of its rows in one task. Here each group is split into
ordered buckets. Windows run per bucket and are combined with the aggregate of the preceding buckets.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.runtime import broadcast_if_small, fits_broadcast, materialize

# Target bucket size: one task sorts this many narrow rows in well under a second.
BUCKET_ROWS = 50_000


def _with_preceding_bucket_aggregates(
    df: DataFrame, keys: Sequence[str], agg_func: str, values: Mapping[str, str]
) -> DataFrame:
    """Add each of ``values`` aggregated over the group's preceding buckets; null in the first bucket."""
    bucket_window = Window.partitionBy(*keys).orderBy("_bucket")
    preceding_window = bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    bucket_aggregates = (
        df.groupBy(*keys, "_bucket")
        .agg(
            *(
                F.expr(f"{agg_func}({value}) AS {name}")
                for name, value in values.items()
            )
        )
        .select(
            *keys,
            "_bucket",
            F.lag("_bucket").over(bucket_window).alias("_previous"),
            *(
                F.expr(f"{agg_func}({name})").over(preceding_window).alias(name)
                for name in values
            ),
        )
    )
    return df.join(
        bucket_aggregates.filter("_previous IS NOT NULL").drop("_previous"),
        [*keys, "_bucket"],
        "left",
    )


def with_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order: Sequence[Column | str],
    sum_exprs: Mapping[str, str],
) -> DataFrame:
    """Add a running sum, including the current row, for each column name and expression in ``sum_exprs``."""
    running_window = (
        Window.partitionBy(*keys, "_bucket")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: F.expr(f"sum({value})").over(running_window) + F.expr(f"nvl({name}, 0)")
        for name, value in sum_exprs.items()
    }
    bucketed = _with_preceding_bucket_aggregates(
        df.withColumn("_bucket", bucket), keys, "sum", sum_exprs
    )
    return bucketed.withColumns(totals).drop("_bucket")


def with_preceding_minimum(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order: Sequence[Column | str],
    value: str,
    name: str,
) -> DataFrame:
    """Add the minimum of ``value`` over the preceding rows; null for the first row of a group."""
    preceding_window = (
        Window.partitionBy(*keys, "_bucket")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucketed = _with_preceding_bucket_aggregates(
        df.withColumn("_bucket", bucket), keys, "min", {name: value}
    )
    return bucketed.withColumn(
        name, F.least(F.expr(f"min({value})").over(preceding_window), name)
    ).drop("_bucket")


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order: Sequence[Column | str],
    name: str,
) -> DataFrame:
    """Add a 1-based row number within each group. ``bucket`` must be non-decreasing when sorted by ``order``."""
    return with_running_sums(df, keys, bucket, order, {name: "1"})


def with_row_number_by_range(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add row numbers using one distributed sort, for orderings with no natural buckets, such as by name.

    Range boundaries are sampled, so the sorted data is materialized before it is reused. The result is sorted.
    """
    sorted_df = df.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
    sorted_df = materialize(
        sorted_df.withColumns(
            {"_range": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    cumulative_rows = F.sum("rows").over(Window.partitionBy(*keys).orderBy("_range"))
    offsets = materialize(
        sorted_df.groupBy(*keys, "_range")
        .agg(F.expr("count(*) AS rows"), F.expr("max(_id) AS last"))
        .select(*keys, "_range", (cumulative_rows - F.col("last")).alias("_shift"))
    )
    num_offsets = offsets.count()
    joined = sorted_df.join(broadcast_if_small(offsets, num_offsets), [*keys, "_range"])
    numbered = joined.selectExpr(*df.columns, f"_id + _shift AS {name}")
    # A broadcast join preserves row order; a shuffle join does not.
    return numbered if fits_broadcast(num_offsets) else numbered.orderBy(*keys, name)


def with_group_size(
    df: DataFrame, keys: Sequence[str], name: str = "group_size"
) -> DataFrame:
    """Add the row count of each row's group, using partial aggregation rather than a window."""
    return df.join(df.groupBy(*keys).agg(F.count("*").alias(name)), list(keys))


def with_random_row_number(
    df: DataFrame, keys: Sequence[str], random_value: Column, identity: str, name: str
) -> DataFrame:
    """Add a 0-based row number ordered by a uniform random value. Requires the column from ``with_group_size``."""
    bucket = F.expr(f"floor(_draw * ceil(group_size / {BUCKET_ROWS}))")
    numbered = with_row_number(
        df.withColumn("_draw", random_value), keys, bucket, ["_draw", identity], name
    )
    return numbered.withColumn(name, F.col(name) - 1).drop("_draw")
