"""Image encoding and decoding. Pixels are ``uint8`` arrays, either height x width x 3 (BGR) or grayscale."""

from __future__ import annotations

import io
import struct
import zlib
from dataclasses import dataclass
from functools import cache
from importlib import import_module
from typing import Protocol

import numpy as np

_PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"

# Samples per pixel for the grayscale, RGB and RGBA PNG colour types.
_PNG_CHANNELS = {0: 1, 2: 3, 6: 4}
_SUB, _UP, _PAETH = 1, 2, 4


class Codec(Protocol):
    """Image codec interface used by jobs. Instances are pickled and sent to the executors."""

    name: str

    def decode(self, content: bytes) -> np.ndarray | None:
        """Decode a file to three-channel pixels. For an invalid file, return None or raise."""

    def encode(self, pixels: np.ndarray) -> bytes:
        """Encode pixels in the format identified by ``name``."""


class PngCodec:
    """Default codec with no extra dependencies. Reads non-interlaced 8-bit PNG and 24-bit BMP, and writes PNG."""

    name = "png"

    def decode(self, content: bytes) -> np.ndarray | None:
        if content.startswith(_PNG_SIGNATURE):
            return _read_png(content)
        return _read_bmp(content) if content.startswith(b"BM") else None

    def encode(self, pixels: np.ndarray) -> bytes:
        height, width = pixels.shape[:2]
        samples = (swap_channels(pixels) if pixels.ndim == 3 else pixels).reshape(
            height, -1
        )
        scanlines = np.full((height, samples.shape[1] + 1), _UP, np.uint8)
        scanlines[0, 1:] = samples[0]
        scanlines[1:, 1:] = samples[1:] - samples[:-1]
        header = struct.pack(
            ">IIBBBBB", width, height, 8, 2 if pixels.ndim == 3 else 0, 0, 0, 0
        )
        chunks = (b"IHDR" + header, b"IDAT" + zlib.compress(scanlines, 1), b"IEND")
        return _PNG_SIGNATURE + b"".join(
            struct.pack(">I", len(chunk) - 4)
            + chunk
            + struct.pack(">I", zlib.crc32(chunk))
            for chunk in chunks
        )


@dataclass(frozen=True)
class JpegCodec:
    """Reads any format Pillow supports and writes JPEG. Pillow must be installed on every node."""

    quality: int = 95
    name = "jpeg"

    def decode(self, content: bytes) -> np.ndarray:
        with import_module("PIL.Image").open(io.BytesIO(content)) as image:
            oriented = import_module("PIL.ImageOps").exif_transpose(image)
            return swap_channels(np.asarray(oriented.convert("RGB")))

    def encode(self, pixels: np.ndarray) -> bytes:
        image = import_module("PIL.Image").fromarray(
            swap_channels(pixels) if pixels.ndim == 3 else pixels
        )
        buffer = io.BytesIO()
        image.save(buffer, "JPEG", quality=self.quality, subsampling=0)
        return buffer.getvalue()


DEFAULT_CODEC = PngCodec()


def swap_channels(pixels: np.ndarray) -> np.ndarray:
    """Convert between BGR and RGB, dropping any alpha channel."""
    return np.stack([pixels[..., 2], pixels[..., 1], pixels[..., 0]], axis=-1)


def _read_bmp(content: bytes) -> np.ndarray:
    offset, header_size, width, height, planes, bit_depth, compression = (
        struct.unpack_from("<IIiiHHI", content, 10)
    )
    if not (
        40 <= header_size <= offset - 14
        and width > 0
        and height
        and (planes, bit_depth, compression) == (1, 24, 0)
    ):
        raise ValueError("not an uncompressed 24-bit BMP")
    stride = (3 * width + 3) // 4 * 4
    scanlines = np.frombuffer(content, np.uint8, stride * abs(height), offset).reshape(
        -1, stride
    )
    return (
        scanlines[:: -1 if height > 0 else 1, : 3 * width].reshape(-1, width, 3).copy()
    )


def _parse_png_chunks(content: bytes) -> list[tuple[bytes, bytes]]:
    chunks, offset = [], len(_PNG_SIGNATURE)
    while not chunks or chunks[-1][0] != b"IEND":
        end = offset + 8 + struct.unpack_from(">I", content, offset)[0]
        chunk = content[offset + 4 : end]
        if zlib.crc32(chunk) != struct.unpack_from(">I", content, end)[0]:
            raise ValueError("damaged PNG chunk")
        chunks.append((chunk[:4], chunk[4:]))
        offset = end + 4
    return chunks


def _read_png(content: bytes) -> np.ndarray:
    (first_type, header), *chunks = _parse_png_chunks(content)
    width, height, bit_depth, colour_type, *methods = struct.unpack(">IIBBBBB", header)
    if (
        first_type != b"IHDR"
        or bit_depth != 8
        or colour_type not in _PNG_CHANNELS
        or any(methods)
        or not width * height
    ):
        raise ValueError("not a plain 8-bit PNG")
    expected_size = height * (width * _PNG_CHANNELS[colour_type] + 1)
    decompressor = zlib.decompressobj()
    raw = decompressor.decompress(
        b"".join(data for chunk_type, data in chunks if chunk_type == b"IDAT"),
        expected_size + 1,
    )
    if len(raw) != expected_size or not decompressor.eof:
        raise ValueError("PNG data of the wrong length")
    scanlines = np.frombuffer(raw, np.uint8).reshape(height, -1)
    filters = scanlines[:, 0]
    deltas = scanlines[:, 1:].reshape(height, width, -1)
    if filters.max() > _PAETH:
        raise ValueError("unknown PNG row filter")
    samples = (_unfilter_rows if filters.max() <= _UP else _unfilter_diagonals)(
        filters, deltas
    )
    return np.dstack([samples] * 3) if colour_type == 0 else swap_channels(samples)


def _unfilter_rows(filters: np.ndarray, deltas: np.ndarray) -> np.ndarray:
    samples = deltas.copy()
    samples[filters == _SUB] = deltas[filters == _SUB].cumsum(axis=1, dtype=np.uint8)
    for prev_row in np.flatnonzero(filters[1:] == _UP).tolist():
        samples[prev_row + 1] += samples[prev_row]
    return samples


@cache
def _build_predictor_table() -> np.ndarray:
    """Build a lookup table of predictions by filter type, left and upper sample, relative to the upper-left sample."""
    left, up = np.meshgrid(*[np.arange(-255, 257, dtype=np.int16)] * 2, indexing="ij")
    dist_left = abs(up)
    dist_up = abs(left)
    dist_up_left = abs(left + up)
    paeth = np.where(
        dist_left <= np.minimum(dist_up, dist_up_left),
        left,
        np.where(dist_up <= dist_up_left, up, 0),
    )
    return np.stack([left, left, up, (left + up) >> 1, paeth]).astype(np.uint8).ravel()


def _unfilter_diagonals(filters: np.ndarray, deltas: np.ndarray) -> np.ndarray:
    """Reverse filters that use the left and upper pixels, vectorized per anti-diagonal, whose pixels are independent."""
    height, width, channels = deltas.shape
    padded = np.zeros((channels, height + 1, width + 1), np.int32)
    padded[:, 1:, 1:] = np.moveaxis(deltas, -1, 0)
    # Re-encode unfiltered rows with the Sub filter so that one lookup table handles all rows.
    unfiltered_rows = np.flatnonzero(filters == 0) + 1
    padded[:, unfiltered_rows, 1:] = np.diff(padded[:, unfiltered_rows])
    flat = padded.reshape(channels, -1)
    lut = _build_predictor_table()
    lut_offsets = (filters.astype(np.int32) * 512 + 255) * 512 + 255
    for diagonal in range(height + width - 1):
        top = max(0, diagonal - width + 1)
        bottom = min(height, diagonal + 1)
        start, stop = top * width + diagonal, (bottom - 1) * width + diagonal + 1
        up_left, up, left, current = (
            flat[:, start + shift : stop + shift : width]
            for shift in (0, 1, width + 1, width + 2)
        )
        current[:] = (
            current
            + up_left
            + lut.take(
                lut_offsets[top:bottom] + 512 * (left - up_left) + (up - up_left)
            )
        ) & 255
    return np.moveaxis(padded[:, 1:, 1:].astype(np.uint8), 0, -1)
