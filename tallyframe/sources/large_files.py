"""Parallel writes to a single file, for tools that expect one file regardless of size."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.operators.rowwise import for_each_row
from tallyframe.runtime import (
    broadcast_if_small,
    materialize_summary,
    qualify_path,
    ship_package,
    repartition_by_keys,
    store,
)
from tallyframe.sources.sinks import IMAGE_WRITE_OPTIONS
from tallyframe.sources.storage import is_mounted, open_root

# A multiple of any page size, so that two machines never write to the same page of a network drive.
BLOCK_BYTES = 8 << 20


def write_large_files(
    chunks: DataFrame, folder: str, block_bytes: int = BLOCK_BYTES
) -> None:
    """Write one file per ``name`` by concatenating the ``content`` of its chunks in ``chunk_no`` order.

    A running sum of the sizes gives each chunk's offset, and tasks write the blocks of a file in parallel. On
    append-only storage, such as HDFS or S3, each file is written by one task, which holds a few chunks at a time.
    Files are staged and only moved to their final path, replacing any existing file, once they are complete.
    """
    spark = chunks.sparkSession
    ship_package(spark)
    folder, staging_dir, chunk_keys = (
        qualify_path(spark, folder),
        f".drafts-{uuid4().hex}",
        ["name", "chunk_no"],
    )
    block_bytes = block_bytes if is_mounted(folder) else 1 << 62
    chunks = store(
        chunks.selectExpr(*chunk_keys, "content", "length(content) AS size"),
        "chunks",
        **IMAGE_WRITE_OPTIONS,
    )
    end_offset = F.sum("size").over(Window.partitionBy("name").orderBy("chunk_no"))
    start_offsets, chunk_count = materialize_summary(
        chunks.select(*chunk_keys, (end_offset - F.col("size")).alias("start"))
    )
    block_slices = (
        chunks.join(broadcast_if_small(start_offsets, chunk_count), chunk_keys)
        .withColumn(
            "block",
            F.expr(
                f"explode(sequence(start div {block_bytes}, (start + size) div {block_bytes}))"
            ),
        )
        .withColumn("skipped", F.expr(f"greatest(block * {block_bytes} - start, 0)"))
        .withColumn(
            "taken",
            F.expr(f"least((block + 1) * {block_bytes} - start, size) - skipped"),
        )
        .selectExpr(
            *chunk_keys,
            "block",
            "substring(content, int(skipped) + 1, int(taken)) AS content",
        )
    )

    def write_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for (name, block), block_rows in groupby(rows, itemgetter("name", "block")):
            with _open_at_offset(
                folder, f"{staging_dir}/{name}", block * block_bytes
            ) as stream:
                for block_row in block_rows:
                    stream.write(block_row["content"])
            yield pa.record_batch({"name": [name]})

    def commit_file(name: str) -> None:
        file_system, base_path = open_root(folder)
        # An earlier attempt of this task may have already moved the staged file.
        if file_system.get_file_info(f"{base_path}/{staging_dir}/{name}").is_file:
            file_system.move(f"{base_path}/{staging_dir}/{name}", f"{base_path}/{name}")

    repartitioned = repartition_by_keys(
        block_slices,
        "name",
        "block",
        total_bytes=chunks.selectExpr("nvl(sum(size), 0)").first()[0],
    )
    staged_files = (
        repartitioned.sortWithinPartitions("name", "block", "chunk_no")
        .drop("chunk_no")
        .mapInArrow(write_blocks, "name string")
    )
    file_system, base_path = open_root(folder)
    file_system.create_dir(f"{base_path}/{staging_dir}")
    try:
        for_each_row(store(staged_files.distinct(), "drafts"), commit_file)
    finally:
        file_system.delete_dir(f"{base_path}/{staging_dir}")


@contextmanager
def _open_at_offset(folder: str, path: str, offset: int) -> Iterator[BinaryIO]:
    file_system, base_path = open_root(folder)
    if isinstance(file_system, fs.LocalFileSystem):
        with os.fdopen(
            os.open(f"{base_path}/{path}", os.O_WRONLY | os.O_CREAT, 0o666), "wb"
        ) as stream:
            stream.seek(offset)
            yield stream
    else:
        with file_system.open_output_stream(
            f"{base_path}/{path}", compression=None
        ) as stream:
            yield stream
