"""Table sinks for batch and streaming output.

Batch writers overwrite the previous run's output and return a DataFrame that reads it back. Downstream steps
use the stored rows, so expensive work is not recomputed when an executor is lost.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tallyframe.runtime import exists, hadoop_path, write_file

# Parquet checks its buffer sizes every 100 rows by default, which is too infrequent for rows that hold images.
IMAGE_WRITE_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.block.size": str(32 << 20),
}


def claim_output_folder(spark: SparkSession, path: str) -> str:
    """Mark ``path`` as job output that later runs may overwrite. Raise if it already exists without a marker."""
    parent, name = posixpath.split(path)
    marker_path = posixpath.join(parent, f".{name}.tallyframe")
    file_system, folder = hadoop_path(spark, path)
    if not file_system.exists(hadoop_path(spark, marker_path)[1]):
        if file_system.exists(folder):
            raise FileExistsError(
                f"{path} exists and is not the output of an earlier run; choose another target."
            )
        write_file(spark, marker_path, b"")
    return path


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), **options: str
) -> DataFrame:
    """Write ``df`` as Parquet."""
    writer = df.write.mode("overwrite").options(
        partitionOverwriteMode="static", **options
    )
    writer.parquet(
        claim_output_folder(df.sparkSession, path), partitionBy=list(partition_by)
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_images(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), **options: str
) -> DataFrame:
    """Write rows that hold images or other large values as Parquet."""
    return write_table(df, path, partition_by, **{**IMAGE_WRITE_OPTIONS, **options})


def write_dense_arrays(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    rows_per_group: int = 64,
    **options: str,
) -> DataFrame:
    """Write rows that hold raw pixels or probabilities as Parquet, capping the row count of each row group.

    Spark reads a row group's values in one batch. They compress so well that a byte limit would not bound its size.
    """
    options |= {
        "parquet.block.row.count.limit": str(rows_per_group),
        "parquet.enable.dictionary": "false",
    }
    return write_images(df, path, partition_by, **options)


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as CSV files with a header."""
    df.write.mode("overwrite").csv(
        claim_output_folder(df.sparkSession, path), header=True
    )
    return df.sparkSession.read.schema(df.schema).csv(path, header=True)


def read_if_present(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if ``path`` does not exist yet."""
    if exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema).limit(0)


@dataclass(frozen=True)
class AppendOnlyTable:
    """A Parquet table that a stream appends to. Spark's commit log provides exactly-once semantics."""

    spark: SparkSession
    path: str
    schema: str
    partition_by: Sequence[str] = ()

    def writer(self, df: DataFrame) -> DataStreamWriter:
        """Return a stream writer. The caller sets the checkpoint location and trigger."""
        writer = df.select(StructType.fromDDL(self.schema).names).writeStream.format(
            "parquet"
        )
        return writer.partitionBy(*self.partition_by).options(
            path=self.path, **IMAGE_WRITE_OPTIONS
        )

    def read(self) -> DataFrame:
        """Read the rows of all committed batches."""
        return self.spark.read.schema(self.schema).parquet(self.path)


@dataclass(frozen=True)
class BatchTable:
    """A Parquet table with one partition per micro-batch, holding one row for each key that the batch changed.

    Rows are merged on read: the latest row per key is kept, unless ``combine`` gives a SQL aggregate for each
    non-key column.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    combine: Sequence[str] = ()

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch's partition, overwriting it if the batch is replayed. Can be passed to ``foreachBatch``."""
        if exists(self.spark, f"{self.path}/batch_id={batch_id + 1}"):
            raise ValueError(
                f"{self.path} is already past batch {batch_id}; was it written from another checkpoint?"
            )
        batch_df = df.select(
            *StructType.fromDDL(self.schema).names, F.lit(batch_id).alias("batch_id")
        )
        batch_df.write.option("partitionOverwriteMode", "dynamic").parquet(
            self.path, "overwrite", "batch_id"
        )

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        df = read_if_present(self.spark, self.path, f"{self.schema}, batch_id bigint")
        if self.combine:
            current_df = df.groupBy(*self.keys).agg(*map(F.expr, self.combine))
        else:
            latest_first_window = Window.partitionBy(*self.keys).orderBy(
                F.desc("batch_id")
            )
            current_df = df.withColumn(
                "age", F.row_number().over(latest_first_window)
            ).filter("age = 1")
        return current_df.select(StructType.fromDDL(self.schema).names)
