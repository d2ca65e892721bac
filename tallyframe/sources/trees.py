"""A Spark data source that reads and writes directory trees laid out as ``<root>/<dataset>/<file_path>``.

Spark's built-in file sources skip empty files and names that start with ``_`` or ``.``, but an empty label file is
meaningful. They also list every file before the first task starts, and cannot write files with specified names.
"""

from __future__ import annotations

import errno
import os
import posixpath
import stat
from collections.abc import Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from dataclasses import dataclass
from itertools import islice
from pathlib import Path
from uuid import uuid4
from zlib import crc32

import pyarrow as pa
from pyarrow import fs
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    StringStartsWith,
    WriterCommitMessage,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tallyframe.sources.storage import is_mounted, open_root

# Top-level entries with this prefix hold staged files and metadata, and are excluded from the tree.
RESERVED_FOLDER = ".tallyframe"

# Columns derived from the leading folders of a path.
_PARTITION_COLUMNS = ("dataset", "top_folder")

_LISTING_SCHEMA = pa.schema(
    dict.fromkeys([*_PARTITION_COLUMNS, "file_path"], pa.string())
    | dict.fromkeys(["byte_count", "modified_ns"], pa.int64())
)

# Both layouts keep their files three folders below the root. Planning lists the folders above that level, but stops
# early once it has found enough folders to balance the tasks.
_MAX_PLANNING_DEPTH = 3
_MAX_PLANNING_FOLDERS = 20_000
_SHARDS_PER_TASK = 200


class FileTreeDataSource(DataSource):
    """Reads a tree's file listing, and writes ``file_bytes`` to the path given by ``dataset`` and ``file_path``.

    Read options: ``dataset`` treats the root as a single dataset with that name, ``tasks`` is the minimum number of
    tasks, and a folder gets one extra shard for every ``lane_bytes`` that its directory index takes on disk.

    Read through ``list_tree``, or reload the source for each query. Spark 4.1 caches the plan of a loaded Python
    source, so a second query on the same DataFrame would only see the folders that the first query did not prune.
    """

    @classmethod
    def name(cls) -> str:
        return "file_tree"

    def schema(self) -> StructType:
        return from_arrow_schema(_LISTING_SCHEMA)

    def reader(self, schema: StructType) -> TreeReader:
        return TreeReader(self.options)

    def writer(self, schema: StructType, overwrite: bool) -> TreeWriter:
        if overwrite:
            raise ValueError(
                "A tree is never emptied. Append to it: that replaces the files of the same names."
            )
        return TreeWriter(self.options["path"])


@dataclass(frozen=True)
class FolderShard:
    """The entries of a folder whose names hash to bucket ``lane`` of ``lanes``. Includes subfolders if ``deep``."""

    folder: tuple[str, ...]
    deep: bool = True
    lane: int = 0
    lanes: int = 1


class TreeReader(DataSourceReader):
    """Lists the files of a tree, using filter pushdown to prune folders.

    Equality and ``IN`` filters on ``dataset`` and ``top_folder`` resolve folders directly, without listing the parent.
    A prefix filter on ``file_path`` prunes non-matching folders. Planning only considers folders. Tasks stream the
    files, and a large folder is sharded across several tasks, each of which inspects its own subset of the names.

    Symlinks are followed unless they are dangling or cyclic. Non-UTF-8 bytes in a name are listed as backslash
    escapes. The escaped name cannot be opened, so jobs report it like any other unreadable file.
    """

    def __init__(self, options: Mapping[str, str]):
        self._root = options["path"]
        self._top = (options["dataset"],) if options.get("dataset") else ()
        self._tasks = int(options.get("tasks", 1))
        self._lane_bytes = int(options.get("lane_bytes", 1 << 20))
        self._names: dict[int, set[str]] = {}
        self._prefixes: list[str] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for predicate in filters:
            if (
                isinstance(predicate, (EqualTo, In))
                and predicate.attribute[0] in _PARTITION_COLUMNS
            ):
                level = _PARTITION_COLUMNS.index(predicate.attribute[0])
                allowed_names = (
                    set(predicate.value)
                    if isinstance(predicate, In)
                    else {predicate.value}
                )
                self._names[level] = (
                    self._names.get(level, allowed_names) & allowed_names
                )
            elif isinstance(predicate, StringStartsWith) and predicate.attribute == (
                "file_path",
            ):
                self._prefixes.append(predicate.value)
        # Pushdown only prunes folders, so Spark must still evaluate the filters on each file.
        return filters

    def partitions(self) -> list[InputPartition]:
        file_system, base_path = open_root(self._root)
        if file_system.get_file_info(base_path).type != fs.FileType.Directory:
            raise FileNotFoundError(f"There is no folder {self._root}.")
        shards, folders = [], [self._top] if self._is_open(self._top) else []
        with ThreadPoolExecutor(16) as pool:
            while folders:
                descend = (
                    len(folders[0]) < _MAX_PLANNING_DEPTH
                    and len(folders) <= _MAX_PLANNING_FOLDERS
                )
                plans = list(pool.map(self._plan, folders, [descend] * len(folders)))
                shards += [
                    shard for folder_shards, _ in plans for shard in folder_shards
                ]
                folders = sorted(
                    folder for _, subfolders in plans for folder in subfolders
                )
        num_tasks = min(len(shards), max(self._tasks, len(shards) // _SHARDS_PER_TASK))
        return [
            InputPartition(shards[task::num_tasks]) for task in range(num_tasks)
        ] or [InputPartition([])]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        files = (file for shard in partition.value for file in self._files(shard))
        while rows := list(islice(files, 10_000)):
            yield pa.record_batch(list(map(list, zip(*rows))), schema=_LISTING_SCHEMA)

    def _plan(
        self, folder: tuple[str, ...], descend: bool
    ) -> tuple[list[FolderShard], list[tuple[str, ...]]]:
        """Return a folder's shards and the subfolders that they do not cover."""
        if (allowed_names := self._names.get(len(folder))) is not None:
            allowed_folders = [
                (*folder, name) for name in allowed_names if is_plain_name(name)
            ]
            return [FolderShard(folder, deep=False)], list(
                filter(self._is_open, allowed_folders)
            )
        num_buckets = min(
            self._index_bytes(folder) // self._lane_bytes + 1, self._tasks
        )
        if num_buckets > 1 or not descend:
            return [
                FolderShard(folder, True, bucket, num_buckets)
                for bucket in range(num_buckets)
            ], []
        subfolders = (
            (*folder, name)
            for name, file_stats in self._entries(FolderShard(folder))
            if file_stats is None
        )
        return [FolderShard(folder, deep=False)], list(
            filter(self._is_open, subfolders)
        )

    def _is_open(self, folder: tuple[str, ...]) -> bool:
        path = "".join(f"{name}/" for name in folder[1:])
        matches_prefixes = all(
            path.startswith(prefix) or prefix.startswith(path)
            for prefix in self._prefixes
        )
        return matches_prefixes and all(
            name in self._names.get(level, [name]) for level, name in enumerate(folder)
        )

    def _files(self, shard: FolderShard) -> Iterator[tuple]:
        for name, file_stats in self._entries(shard):
            path = (*shard.folder, name)
            if file_stats and len(path) > 1:
                yield *map(
                    _escape_file_name, (*path[:2], "/".join(path[1:]))
                ), *file_stats
            elif file_stats is None and shard.deep and self._is_open(path):
                yield from self._files(FolderShard(path))

    def _entries(
        self, shard: FolderShard
    ) -> Iterator[tuple[str, tuple[int, int] | None]]:
        """Yield a shard's names, with ``(size, mtime)`` for files and None for folders. Ignore a missing folder."""
        file_system, location = self._locate(shard.folder)

        def is_in_shard(name: str) -> bool:
            return crc32(os.fsencode(name)) % shard.lanes == shard.lane and not (
                shard.folder == self._top and name.startswith(RESERVED_FOLDER)
            )

        allowed_names = self._names.get(len(shard.folder))
        with suppress(FileNotFoundError, NotADirectoryError):
            if is_mounted(self._root):
                candidate_names = (
                    (entry.name for entry in os.scandir(location))
                    if allowed_names is None
                    else filter(is_plain_name, allowed_names)
                )
                yield from _list_local_entries(
                    location, filter(is_in_shard, candidate_names)
                )
                return
            if allowed_names is not None:
                file_infos = file_system.get_file_info(
                    [
                        f"{location}/{name}"
                        for name in allowed_names
                        if is_plain_name(name)
                    ]
                )
            else:
                file_infos = file_system.get_file_info(
                    fs.FileSelector(location, allow_not_found=True)
                )
            for info in file_infos:
                if info.type in (
                    fs.FileType.File,
                    fs.FileType.Directory,
                ) and is_in_shard(info.base_name):
                    yield info.base_name, (
                        (info.size, info.mtime_ns) if info.is_file else None
                    )

    def _index_bytes(self, folder: tuple[str, ...]) -> int:
        """Return the size of a folder's directory index, or 0. Only mounted file systems report it without a listing."""
        with suppress(FileNotFoundError, NotADirectoryError):
            if is_mounted(self._root):
                return os.stat(self._locate(folder)[1]).st_size
        return 0

    def _locate(self, folder: tuple[str, ...]) -> tuple[fs.FileSystem, str]:
        file_system, base_path = open_root(self._root)
        return file_system, posixpath.join(base_path, *folder[len(self._top) :])


def _list_local_entries(
    folder: str, names: Iterable[str]
) -> Iterator[tuple[str, tuple[int, int] | None]]:
    """Stat each of ``names`` and yield regular files with ``(size, mtime)`` and folders with None."""
    for name in names:
        path = f"{folder}/{name}"
        try:
            stat_result = os.stat(path)
        except OSError as error:
            if error.errno in (errno.ENOENT, errno.ENOTDIR, errno.ELOOP):
                continue
            raise
        if stat.S_ISREG(stat_result.st_mode):
            yield name, (stat_result.st_size, stat_result.st_mtime_ns)
        elif stat.S_ISDIR(stat_result.st_mode) and not _is_symlink_cycle(Path(path)):
            yield name, None


def _is_symlink_cycle(folder: Path) -> bool:
    return folder.is_symlink() and any(map(folder.samefile, folder.parents))


def _escape_file_name(name: str) -> str:
    return os.fsencode(name).decode(errors="backslashreplace")


class TreeWriter(DataSourceArrowWriter):
    """Writes files to a per-job staging folder and moves them into place once a task has written all of its files.

    The tree never contains a partial file, and a task that fails while writing changes nothing. Each task moves its
    own files, so the job's commit or abort only has to delete the staging folder, regardless of the file count.
    A failed job may have replaced some files, each in full; it is safe to rerun.
    """

    def __init__(self, root: str):
        self._root = root
        self._drafts = f"{RESERVED_FOLDER}-drafts-{uuid4().hex}"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        file_system, base_path = open_root(self._root)
        staging_dir = f"{base_path}/{self._drafts}/{uuid4().hex}"
        target_paths = []
        file_system.create_dir(staging_dir)
        for batch in iterator:
            for dataset, file_path, content in zip(
                batch["dataset"], batch["file_path"], batch["file_bytes"]
            ):
                if content.is_valid:
                    target_paths.append(
                        f"{base_path}/{build_relative_path(dataset.as_py(), file_path.as_py())}"
                    )
                    with file_system.open_output_stream(
                        f"{staging_dir}/{len(target_paths)}"
                    ) as stream:
                        stream.write(content.as_buffer())
        for folder in set(map(posixpath.dirname, target_paths)):
            file_system.create_dir(folder)
        for file_no, target_path in enumerate(target_paths, 1):
            file_system.move(f"{staging_dir}/{file_no}", target_path)
        return WriterCommitMessage()

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        file_system, base_path = open_root(self._root)
        file_system.create_dir(base_path)
        self._discard_drafts()

    def abort(self, messages: list[WriterCommitMessage | None]) -> None:
        self._discard_drafts()

    def _discard_drafts(self) -> None:
        file_system, base_path = open_root(self._root)
        with suppress(FileNotFoundError):
            file_system.delete_dir(f"{base_path}/{self._drafts}")


def is_plain_name(name: str | None) -> bool:
    """Return whether ``name`` is a single path component other than ``.`` or ``..``."""
    return name not in (None, "", ".", "..") and "/" not in name


def build_relative_path(dataset: str, file_path: str) -> str:
    """Build a file's path relative to the root, rejecting path traversal and reserved names."""
    path = f"{dataset}/{file_path}"
    if path.startswith(RESERVED_FOLDER) or not all(map(is_plain_name, path.split("/"))):
        raise ValueError(f"{path!r} is not a plain path below the root.")
    return path
