"""A streaming source that tails text files as they are appended to.

Spark's built-in file source reads each file once. This source tracks a byte offset per file in the stream's
checkpoint. A micro-batch contains the lines whose line feed falls between two offsets, so a partial line is deferred
until it is complete, and a replayed batch contains the same lines. Executors read the new bytes.

Each offset is stored with a checksum of the preceding kilobyte. This distinguishes a file that was appended to from one
that was replaced by a longer file, and is the only part of a changed file that is read during planning.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from fnmatch import fnmatchcase
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from tallyframe.runtime import qualify_path, register_source
from tallyframe.sources.storage import open_file, open_root

# Approximate bytes read per task. A file that has grown by more is split across several tasks.
RANGE_BYTES = 16 << 20

_LOOKBACK_BYTES = 4096
_CHECKSUM_BYTES = 1024
_PLANNING_THREADS = 16


def tail_lines(
    spark: SparkSession, folder: str, pattern: str = "*", range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Recursively tail the files under ``folder`` whose names match ``pattern``, including files created later.

    Each row has the ``path`` relative to the folder, a ``line`` without its LF or CRLF, and the byte ``position`` at
    which the line starts. If the most recently read kilobyte of a file has changed or is missing, the file is treated
    as replaced or truncated and is read again from position 0.
    """
    options = {
        "pattern": pattern,
        "range_bytes": range_bytes,
        "tasks": spark.sparkContext.defaultParallelism,
    }
    reader = spark.readStream.format(
        register_source(spark, FileTailDataSource)
    ).options(**options)
    return reader.load(qualify_path(spark, folder)).selectExpr(
        "path", "position", "make_valid_utf8(string(line)) AS line"
    )


class FileTailDataSource(DataSource):
    """The streaming data source used by ``tail_lines``."""

    @classmethod
    def name(cls) -> str:
        return "growing_files"

    def schema(self) -> str:
        return "path string, position bigint, line binary"

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _FileTailStreamReader(self.options)


class _FileTailStreamReader(DataSourceStreamReader):
    """Stream reader whose offsets map paths to ``<size>:<checksum>`` markers. A partition is a list of byte ranges."""

    def __init__(self, options: Mapping[str, str]):
        self._root = options["path"]
        self._pattern = options["pattern"]
        self._range_bytes = int(options["range_bytes"])
        self._tasks = int(options["tasks"])
        self._marks: dict[tuple[str, int, int], str] = {}

    def initialOffset(self) -> dict[str, str]:
        return {}

    def latestOffset(self) -> dict[str, str]:
        file_system, base_path = open_root(self._root)
        file_infos = file_system.get_file_info(
            fs.FileSelector(base_path, recursive=True)
        )
        matching_files = (
            info
            for info in file_infos
            if info.is_file and fnmatchcase(info.base_name, self._pattern)
        )
        versions = sorted(
            (info.path[len(base_path) :].lstrip("/"), info.size, info.mtime_ns)
            for info in matching_files
        )
        new_versions = [version for version in versions if version not in self._marks]
        with ThreadPoolExecutor(_PLANNING_THREADS) as pool:
            self._marks.update(
                zip(
                    new_versions,
                    pool.map(lambda version: self._mark(*version[:2]), new_versions),
                )
            )
        self._marks = {version: self._marks[version] for version in versions}
        return {path: marker for (path, _, _), marker in self._marks.items()}

    def partitions(
        self, start: dict[str, str], end: dict[str, str]
    ) -> list[InputPartition]:
        sizes = {
            path: _size(marker)
            for path, marker in end.items()
            if marker != start.get(path)
        }
        with ThreadPoolExecutor(_PLANNING_THREADS) as pool:
            resume_offsets = list(
                pool.map(self._known_bytes, sizes, map(start.get, sizes))
            )
        ranges = [
            (path, range_start, min(range_start + self._range_bytes, size))
            for (path, size), resume_offset in zip(sizes.items(), resume_offsets)
            for range_start in range(resume_offset, size, self._range_bytes)
        ]
        new_bytes = sum(range_end - range_start for _, range_start, range_end in ranges)
        num_tasks = min(len(ranges), max(self._tasks, new_bytes // self._range_bytes))
        return [
            InputPartition(ranges[task::num_tasks]) for task in range(num_tasks)
        ] or [InputPartition([])]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        for path, range_start, range_end in partition.value:
            with suppress(FileNotFoundError), open_file(self._root, path) as file:
                range_end = min(range_end, file.size())
                range_start = _find_line_start(file, min(range_start, range_end))
                *lines, _partial_line = file.read_at(
                    range_end - range_start, range_start
                ).split(b"\n")
                lengths = np.array([len(line) + 1 for line in lines], np.int64)
                stripped_lines = pa.array(
                    [line.removesuffix(b"\r") for line in lines], pa.binary()
                )
                columns = [
                    pa.repeat(path, len(lines)),
                    pa.array(range_start + lengths.cumsum() - lengths),
                    stripped_lines,
                ]
                yield from pa.table(columns, ["path", "position", "line"]).to_batches(
                    10_000
                )

    def _mark(self, path: str, size: int) -> str:
        """Return the marker for a file's first ``size`` bytes, or the empty-file marker if it is shorter or missing."""
        with suppress(FileNotFoundError), open_file(self._root, path) as file:
            if size <= file.size():
                checksum_bytes = min(size, _CHECKSUM_BYTES)
                return f"{size}:{crc32(file.read_at(checksum_bytes, size - checksum_bytes))}"
        return "0:0"

    def _known_bytes(self, path: str, marker: str | None) -> int:
        """Return the byte offset to resume from: the size in ``marker`` if it still matches the file, otherwise 0."""
        return (
            _size(marker) if marker and self._mark(path, _size(marker)) == marker else 0
        )


def _size(marker: str) -> int:
    return int(marker.partition(":")[0])


def _find_line_start(file: pa.NativeFile, position: int) -> int:
    """Return the start offset of the line that contains the byte at ``position``."""
    while position:
        chunk_start = max(position - _LOOKBACK_BYTES, 0)
        if (
            line_offset := file.read_at(position - chunk_start, chunk_start).rfind(
                b"\n"
            )
            + 1
        ):
            return chunk_start + line_offset
        position = chunk_start
    return 0
