"""Path-based bucketed, sorted Parquet tables, which support joins and aggregations on the bucket key without a shuffle.

Spark only tracks bucketing through its catalog. Each table is registered there just long enough to be written or
opened, so no metastore is required and no entries are left behind.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.runtime import qualify_path
from tallyframe.sources.sinks import claim_output_folder


def write_bucketed(
    df: DataFrame, path: str, num_buckets: int, sort_columns: Sequence[str]
) -> None:
    """Deduplicate ``df`` on ``sort_columns`` and write one file per bucket, bucketed by the first sort column."""
    spark = df.sparkSession
    # Once sorted, duplicates share a rank. ``dropDuplicates`` would hold the whole bucket in two hash tables.
    window = Window.partitionBy(sort_columns[0]).orderBy(*sort_columns)
    is_first = F.row_number().over(window) == F.rank().over(window)
    deduplicated_df = (
        df.repartition(num_buckets, sort_columns[0])
        .withColumn("_is_first", is_first)
        .filter("_is_first")
    )
    writer = deduplicated_df.drop("_is_first").write.bucketBy(
        num_buckets, sort_columns[0]
    )
    location = qualify_path(spark, claim_output_folder(spark, path))
    with _temporary_table_name(spark) as table_name:
        writer.sortBy(*sort_columns).saveAsTable(
            table_name, "parquet", "overwrite", path=location
        )


def read_bucketed(
    spark: SparkSession,
    path: str,
    schema: str,
    num_buckets: int,
    sort_columns: Sequence[str],
) -> DataFrame:
    """Read a table written by ``write_bucketed`` with the same ``num_buckets`` and ``sort_columns``."""
    bucket_spec = f"CLUSTERED BY ({sort_columns[0]}) SORTED BY ({', '.join(sort_columns)}) INTO {num_buckets} BUCKETS"
    location = qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet {bucket_spec} LOCATION '{location}'"
        )
        return spark.table(table_name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit, which leaves its files intact."""
    table_name = f"tallyframe_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
