"""Read and write directory trees of image and label files as tables, using the data source in ``trees``."""

from __future__ import annotations

import posixpath
from contextlib import suppress
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.paths import is_label_file
from tallyframe.operators.rowwise import to_batch_function, for_each_row, map_rows
from tallyframe.runtime import qualify_path, register_source, repartition_by_keys, store
from tallyframe.sources.storage import open_root, read_file
from tallyframe.sources.trees import (
    RESERVED_FOLDER,
    FileTreeDataSource,
    build_relative_path,
)

PATH_COLUMNS = ["dataset", "file_path"]


def list_tree(
    spark: SparkSession,
    root: str,
    dataset: str | None = None,
    where: Column | None = None,
) -> DataFrame:
    """List the files matching ``where``, with ``dataset``, ``top_folder``, ``file_path``, size and modification time.

    Filters on the first two columns, and prefix filters on the third, are pushed down to prune directories. If
    ``dataset`` is given, the root is treated as a single dataset with that name. The listing is materialized so that
    later steps see a consistent snapshot, and so that Spark, which plans all uses of a Python data source alike,
    cannot apply one step's filter to another step's scan.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    reader = spark.read.format(register_source(spark, FileTreeDataSource)).option(
        "tasks", spark.sparkContext.defaultParallelism
    )
    files_df = reader.option("dataset", dataset or "").load(qualify_path(spark, root))
    return store(files_df if where is None else files_df.filter(where), "listing")


def load_files(
    listing: DataFrame, root: str, rooted_at_dataset: bool = False
) -> DataFrame:
    """Add ``file_bytes`` to materialized ``list_tree`` rows; it is null if the file is missing or access is denied.

    The listing is repartitioned by path first, so that even a single huge directory is read by many tasks.
    """
    root = qualify_path(listing.sparkSession, root)
    paths_df = repartition_by_keys(
        listing,
        *PATH_COLUMNS,
        total_bytes=listing.agg(F.sum("byte_count")).first()[0] or 0,
    )

    def load_file(dataset: str, file_path: str) -> dict:
        try:
            return {
                "file_bytes": read_file(
                    root, file_path if rooted_at_dataset else f"{dataset}/{file_path}"
                )
            }
        except (FileNotFoundError, PermissionError):
            return {}

    return map_rows(
        paths_df,
        to_batch_function(load_file),
        reads=PATH_COLUMNS,
        adds="file_bytes binary",
    )


def read_tree(
    spark: SparkSession,
    root: str,
    dataset: str | None = None,
    where: Column | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Load the files found by ``list_tree`` as the ``image_files`` and ``label_files`` tables."""
    listing = list_tree(spark, root, dataset, where)
    predicates = (~is_label_file(), is_label_file())
    images_df, labels_df = (
        load_files(listing.filter(predicate), root, bool(dataset))
        for predicate in predicates
    )
    return as_image_files(images_df), as_label_files(labels_df)


def as_image_files(files_df: DataFrame) -> DataFrame:
    """Convert loaded non-label files to the ``image_files`` schema. ``image_id`` is a hash of the dataset and path."""
    return files_df.filter(~is_label_file()).selectExpr(
        "xxhash64(dataset, file_path) AS image_id",
        "dataset",
        "file_path",
        "timestamp_micros(modified_ns div 1000) AS modified_at",
        "file_bytes",
    )


def as_label_files(files_df: DataFrame) -> DataFrame:
    """Convert loaded label files to the ``label_files`` schema. ``file_text`` is null unless it is valid UTF-8."""
    text_expr = "try_validate_utf8(string(file_bytes)) AS file_text"
    return files_df.filter(is_label_file()).selectExpr(
        "dataset", "file_path", text_expr
    )


def write_tree(files_df: DataFrame, root: str) -> None:
    """Write ``file_bytes`` to ``<root>/<dataset>/<file_path>``, skipping rows with null content.

    Paths must be unique. Each file is created or overwritten atomically.
    """
    spark = files_df.sparkSession
    writer = files_df.select(*PATH_COLUMNS, "file_bytes").write.format(
        register_source(spark, FileTreeDataSource)
    )
    writer.mode("append").save(qualify_path(spark, root))


def retire_files(files_df: DataFrame, root: str) -> None:
    """Soft-delete files from a tree by moving them to a new directory under ``.tallyframe/retired``."""
    root = qualify_path(files_df.sparkSession, root)
    archive_dir = (
        f"{RESERVED_FOLDER}/retired/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex[:8]}"
    )

    def archive_file(dataset: str, file_path: str) -> None:
        (file_system, base_path), path = open_root(root), build_relative_path(
            dataset, file_path
        )
        file_system.create_dir(posixpath.dirname(f"{base_path}/{archive_dir}/{path}"))
        # An earlier attempt of this task may have moved the file already.
        with suppress(FileNotFoundError):
            file_system.move(f"{base_path}/{path}", f"{base_path}/{archive_dir}/{path}")

    for_each_row(
        repartition_by_keys(files_df.select(PATH_COLUMNS), *PATH_COLUMNS), archive_file
    )
