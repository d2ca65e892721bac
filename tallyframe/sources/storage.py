"""File access on any storage backend through Arrow file systems, which are also available in Python workers."""

from __future__ import annotations

import os
import re
from functools import lru_cache
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs


@lru_cache(maxsize=16)
def open_root(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and a path within it."""
    if "://" in uri and not uri.startswith("file:"):
        return fs.FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", uri), safe=":/@"))
    return fs.LocalFileSystem(), os.path.abspath(uri.removeprefix("file:"))


def is_mounted(uri: str) -> bool:
    """Return whether the path is on a mounted file system, such as a local disk or a network drive."""
    return isinstance(open_root(uri)[0], fs.LocalFileSystem)


def open_file(uri: str, relative_path: str = "") -> pa.NativeFile:
    """Open the file at ``uri``, or at ``relative_path`` under it, for random-access reads."""
    file_system, base_path = open_root(uri)
    return file_system.open_input_file(
        f"{base_path}/{relative_path}" if relative_path else base_path
    )


def read_file(uri: str, relative_path: str = "") -> bytes:
    """Read the entire file at ``uri``, or at ``relative_path`` under it."""
    with open_file(uri, relative_path) as stream:
        return stream.read()
