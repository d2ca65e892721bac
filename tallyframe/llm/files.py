"""File I/O for formats that Spark cannot write natively, safe under task failures and retries."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import SparkSession

from tallyframe.runtime import hadoop_path, qualify_path
from tallyframe.sources.storage import open_root


def create_output_dir(spark: SparkSession, path: str) -> str:
    """Create an output directory and return its URI. Raises if it is not empty, so nothing is ever overwritten."""
    file_system, folder = hadoop_path(spark, path)
    if file_system.exists(folder) and file_system.listStatusIterator(folder).hasNext():
        raise FileExistsError(f"{path} is not empty; choose another target.")
    file_system.mkdirs(folder)
    return qualify_path(spark, path)


def partition_file_name(suffix: str) -> str:
    """Return the file name for the current partition, which is stable across task attempts."""
    return f"part-{TaskContext.get().partitionId():06d}{suffix}"


@contextmanager
def whole_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Yield a stream to a hidden temporary file that is renamed on success, so readers never see a partial file."""
    file_system, base_path = open_root(folder)
    temp_path = f"{base_path}/.{name}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(temp_path, f"{base_path}/{name}")


def open_file(folder: str, name: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, base_path = open_root(folder)
    return file_system.open_input_file(f"{base_path}/{name}")
