"""Incremental ingestion of a directory tree into a table of files.

Each load appends a new ``load_no`` partition to a Parquet table. A file's latest row is its current version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyframe.functions import paths
from tallyframe.runtime import broadcast_if_small, materialize
from tallyframe.sources.folders import PATH_COLUMNS, list_tree, load_files
from tallyframe.sources.sinks import IMAGE_WRITE_OPTIONS, read_if_present

_FILE_SCHEMA = (
    "dataset string, file_path string, layout string, byte_count bigint, file_sha256 string, "
    "modified_ns bigint, file_bytes binary"
)


def ingest_folders(
    spark: SparkSession, root: str, target: str, dataset: str | None = None
) -> DataFrame:
    """Append new and changed files under ``root`` to the table at ``target``, and return ``read_ingested_files``.

    Only files whose size or modification time differs from the table's are read; if there are none, nothing is written.
    Files deleted from the source stay in the table. Files that cannot be opened are retried on the next load.
    """
    latest = _with_latest_load_no(_read_loads(spark, target)).filter("load_no = newest")
    changed = materialize(
        list_tree(spark, root, dataset).join(
            latest, [*PATH_COLUMNS, "byte_count", "modified_ns"], "anti"
        )
    )
    if not changed.isEmpty():
        new_records = load_files(changed, root, bool(dataset)).withColumns(
            {
                "layout": paths.layout(),
                "byte_count": F.expr("bigint(length(file_bytes))"),
                "file_sha256": F.sha2("file_bytes", 256),
                "load_no": F.lit(_get_last_load_no(spark, target) + 1),
            }
        )
        writer = new_records.select(
            *StructType.fromDDL(_FILE_SCHEMA).names, "load_no"
        ).write.options(**IMAGE_WRITE_OPTIONS)
        writer.parquet(target, "append", "load_no")
    return read_ingested_files(spark, target)


def read_ingested_files(spark: SparkSession, target: str) -> DataFrame:
    """Return the latest successfully loaded row for each file.

    Superseded rows are identified without reading file contents. If there are few enough, their keys are
    broadcast to avoid shuffling the contents.
    """
    loads = _read_loads(spark, target)
    superseded = materialize(
        _with_latest_load_no(loads)
        .filter("load_no < newest")
        .select(*PATH_COLUMNS, "load_no")
    )
    current = loads.join(
        broadcast_if_small(superseded, superseded.count()), superseded.columns, "anti"
    )
    return current.filter("byte_count IS NOT NULL").select(
        StructType.fromDDL(_FILE_SCHEMA).names
    )


def read_failed_files(spark: SparkSession, target: str) -> DataFrame:
    """Return the files that the last load listed but could not open."""
    return (
        _read_loads(spark, target)
        .filter(f"load_no = {_get_last_load_no(spark, target)} AND byte_count IS NULL")
        .select(PATH_COLUMNS)
    )


def _read_loads(spark: SparkSession, target: str) -> DataFrame:
    return read_if_present(spark, target, f"{_FILE_SCHEMA}, load_no bigint")


def _get_last_load_no(spark: SparkSession, target: str) -> int:
    return _read_loads(spark, target).selectExpr("nvl(max(load_no), -1)").first()[0]


def _with_latest_load_no(loads: DataFrame) -> DataFrame:
    return loads.filter("byte_count IS NOT NULL").withColumn(
        "newest", F.max("load_no").over(Window.partitionBy(PATH_COLUMNS))
    )
