"""Zstandard seekable format: independent frames followed by a seek table of their sizes and checksums.

The seek table and the caller-supplied index that precedes it are both skippable frames, so any Zstandard tool
can decompress a file to its original content.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
import zstandard
from xxhash import xxh64_intdigest

from tallyframe.llm.batches import lengths_to_offsets

# Format magic numbers. The index uses an unassigned value from the skippable frame range.
_INDEX_MAGIC = 0x184D2A50
_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80

_SKIPPABLE_HEADER = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")
_SEEK_TABLE_ENTRY = np.dtype([("stored", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])


class CorruptFileError(OSError):
    """Raised when a file is truncated or a frame fails checksum validation."""


class SeekableWriter:
    """Write a seekable Zstandard file. Call ``add_frame`` for each block of content, then ``finish``."""

    def __init__(self, stream: pa.NativeFile, level: int):
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._entries: list[tuple[int, int, int]] = []

    def add_frame(self, content: bytes) -> None:
        self._append(self._compressor.compress(content), content)

    def finish(self, index: bytes) -> None:
        self._append(
            _pack_skippable_frame(
                _INDEX_MAGIC,
                zstandard.ZstdCompressor(write_checksum=True).compress(index),
            ),
            b"",
        )
        footer = _FOOTER.pack(len(self._entries), _CHECKSUM_FLAG, _FOOTER_MAGIC)
        self._stream.write(
            _pack_skippable_frame(
                _TABLE_MAGIC,
                np.array(self._entries, _SEEK_TABLE_ENTRY).tobytes() + footer,
            )
        )

    def _append(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._entries.append((len(frame), len(content), _checksum(content)))


class SeekableReader:
    """Read frames on demand, loading only the seek table on open.

    ``plain_offsets`` holds each frame's start offset in the decompressed content.
    """

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        frame_count, flags, magic = _FOOTER.unpack(self._tail(_FOOTER.size))
        if (flags, magic) != (_CHECKSUM_FLAG, _FOOTER_MAGIC):
            raise CorruptFileError("The file does not end in a seek table.")
        self._entries = np.frombuffer(
            self._tail(frame_count * _SEEK_TABLE_ENTRY.itemsize + _FOOTER.size),
            _SEEK_TABLE_ENTRY,
            frame_count,
        )
        self._stored_offsets = lengths_to_offsets(self._entries["stored"])
        self.plain_offsets = lengths_to_offsets(self._entries["plain"])

    def index(self) -> bytes:
        return self._unpack(len(self._entries) - 1, skip=_SKIPPABLE_HEADER.size)

    def frame(self, frame_number: int) -> bytes:
        content = self._unpack(frame_number)
        if _checksum(content) != self._entries["checksum"][frame_number]:
            raise CorruptFileError(f"Frame {frame_number} does not match its checksum.")
        return content

    def _unpack(self, frame_number: int, skip: int = 0) -> bytes:
        start, stop = self._stored_offsets[frame_number : frame_number + 2].tolist()
        try:
            return self._decompressor.decompress(
                self._file.read_at(stop - start - skip, start + skip)
            )
        except zstandard.ZstdError as error:
            raise CorruptFileError(
                f"Frame {frame_number} cannot be unpacked."
            ) from error

    def _tail(self, length: int) -> bytes:
        if length > self._file.size():
            raise CorruptFileError("The file is cut short.")
        return self._file.read_at(length, self._file.size() - length)


def _pack_skippable_frame(magic: int, content: bytes) -> bytes:
    return _SKIPPABLE_HEADER.pack(magic, len(content)) + content


def _checksum(content: bytes) -> int:
    return xxh64_intdigest(content) & 0xFFFFFFFF
