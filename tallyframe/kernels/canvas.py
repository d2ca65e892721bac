"""Resizing, compositing and drawing operations on a single image."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

import numpy as np

# Box outline colour (BGR) and thickness in pixels.
OUTLINE_COLOUR = (0, 255, 0)
OUTLINE_THICKNESS = 2

# Gray level for canvas areas not covered by an image.
FILL_VALUE = 114

# Rows are interpolated in chunks of this size so that they fit in the CPU cache.
_ROWS_PER_CHUNK = 32


def resize(image: np.ndarray, width: int, height: int) -> np.ndarray:
    """Resize by bilinear interpolation between pixel centres, using integer arithmetic and rounding half up."""
    scale = int(4 * width * height)
    acc_dtype = np.uint32 if 256 * scale < 2**32 else np.uint64
    left, right, x_weights = _interpolation_weights(image.shape[1], width)
    upper, lower, y_weights = _interpolation_weights(image.shape[0], height)
    x_weights = x_weights.repeat(3).astype(acc_dtype)
    y_weights = y_weights[:, None].astype(acc_dtype)
    if len(image) > 2 * height:
        image, (upper, lower) = image[np.append(upper, lower)], np.arange(
            2 * height
        ).reshape(2, -1)
    samples = image.reshape(len(image), -1)
    left, right = (
        (3 * columns[:, None] + np.arange(3)).ravel() for columns in (left, right)
    )
    rows = np.ascontiguousarray(samples[:, left]) * (2 * width - x_weights)
    rows += np.ascontiguousarray(samples[:, right]) * x_weights
    # Rounding offset: the vertical pass scales this up to scale / 2.
    rows += width
    resized = np.empty((height, 3 * width), np.uint8)
    for chunk in (
        slice(top, top + _ROWS_PER_CHUNK) for top in range(0, height, _ROWS_PER_CHUNK)
    ):
        blended = rows.take(upper[chunk], axis=0)
        lower_rows = rows.take(lower[chunk], axis=0)
        blended *= 2 * height - y_weights[chunk]
        lower_rows *= y_weights[chunk]
        blended += lower_rows
        resized[chunk] = (
            blended >> (scale.bit_length() - 1)
            if scale.bit_count() == 1
            else blended // scale
        )
    return resized.reshape(height, width, 3)


def _interpolation_weights(
    src_size: int, dst_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the two source indices around each output index, and the second one's weight out of 2 * dst_size."""
    index, weight = np.divmod(
        (2 * np.arange(dst_size) + 1) * src_size - dst_size, 2 * dst_size
    )
    return np.maximum(index, 0), np.minimum(index + 1, src_size - 1), weight


def create_canvas(width: int, height: int) -> np.ndarray:
    """Create a blank canvas filled with ``FILL_VALUE``."""
    return np.full((height, width, 3), FILL_VALUE, np.uint8)


def paste(
    canvas: np.ndarray, image: np.ndarray, x1: float, y1: float, x2: float, y2: float
) -> None:
    """Resize ``image`` into a rectangle given in normalized canvas coordinates, clipping it to the canvas."""
    left, right = (round(x * canvas.shape[1]) for x in (x1, x2))
    top, bottom = (round(y * canvas.shape[0]) for y in (y1, y2))
    visible = _clipped_view(canvas, left, top, right, bottom)
    if visible.size:
        resized = resize(image, right - left, bottom - top)
        visible[:] = _clipped_view(
            resized, -left, -top, canvas.shape[1] - left, canvas.shape[0] - top
        )


def _clipped_view(array: np.ndarray, x1: int, y1: int, x2: int, y2: int) -> np.ndarray:
    """Return a view of a half-open rectangle clipped to ``array``. Negative coordinates do not wrap."""
    return array[max(y1, 0) : max(y2, 0), max(x1, 0) : max(x2, 0)]


def draw_boxes(
    image: np.ndarray, boxes: Iterable[Mapping[str, int]]
) -> tuple[np.ndarray, int]:
    """Return a copy of the image with an outline just inside each box, and the number of pixels drawn."""
    outline_mask = np.zeros(image.shape[:2], bool)
    for box in boxes:
        x1 = box["x1"]
        y1 = box["y1"]
        x2 = box["x2"] + 1
        y2 = box["y2"] + 1
        _clipped_view(outline_mask, x1, y1, x2, min(y1 + OUTLINE_THICKNESS, y2)).fill(
            True
        )
        _clipped_view(outline_mask, x1, max(y2 - OUTLINE_THICKNESS, y1), x2, y2).fill(
            True
        )
        _clipped_view(outline_mask, x1, y1, min(x1 + OUTLINE_THICKNESS, x2), y2).fill(
            True
        )
        _clipped_view(outline_mask, max(x2 - OUTLINE_THICKNESS, x1), y1, x2, y2).fill(
            True
        )
    outline_indices = np.flatnonzero(outline_mask)
    annotated = image.copy()
    annotated.reshape(-1, 3)[outline_indices] = OUTLINE_COLOUR
    return annotated, len(outline_indices)


def rasterize_mask(
    annotations: Iterable[Mapping[str, int]], width: int, height: int, size: int
) -> np.ndarray:
    """Rasterize annotations into a ``size`` x ``size`` class mask. Later annotations overwrite earlier ones.

    Rounding the scaled corners up gives the same result as a nearest-neighbour resize of a full-size mask.
    """
    mask = np.zeros((size, size), np.uint8)
    for box in annotations:
        x1 = -(-box["x1"] * size // width)
        x2 = -(-box["x2"] * size // width)
        y1 = -(-box["y1"] * size // height)
        y2 = -(-box["y2"] * size // height)
        _clipped_view(mask, x1, y1, x2, y2).fill(box["mask_label"])
    return mask


def adjust_hsv(
    image: np.ndarray, hue_gain: float, saturation_gain: float, value_gain: float
) -> np.ndarray:
    """Multiply hue, saturation and value by their gains."""
    blue, green, red = (image[..., channel].astype(np.float32) for channel in range(3))
    value = np.maximum(np.maximum(blue, green), red)
    chroma = value - np.minimum(np.minimum(blue, green), red)
    raw_hue = np.select(
        [value == red, value == green],
        [green - blue, blue - red + 2 * chroma],
        red - green + 4 * chroma,
    )
    hue = (raw_hue / np.maximum(chroma, 1) % 6) * hue_gain
    saturation = np.minimum(chroma / np.maximum(value, 1) * saturation_gain, 1)
    value = np.minimum(value * value_gain, 255)
    sectors = [(hue + offset) % 6 for offset in (1, 3, 5)]
    planes = [
        value * (1 - saturation * np.minimum(sector, 4 - sector).clip(0, 1))
        for sector in sectors
    ]
    return np.dstack([(plane + 0.5).astype(np.uint8) for plane in planes])
