"""Contrast, edge and brightness enhancement for a single image.

Grayscale operations use integer arithmetic and round half up, so the output is identical on every machine.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

import numpy as np

# CLAHE parameters (Zuiderveld, 1994): tiles per side, and the clip limit as a multiple of the mean bin count.
TILE_GRID_SIZE = 8
CLIP_LIMIT = 2

# Row r marks the evenly spaced bins that each receive one count when redistributing a residual of r clipped counts.
_RESIDUAL_LUT = np.array(
    [np.isin(range(256), np.arange(r) * (256 // max(r, 1))) for r in range(256)],
    np.int32,
)

# BGR-to-grayscale weights in thousandths (ITU-R BT.601).
GRAY_WEIGHTS = (114, 587, 299)

# Contrast stretch parameters, and the unsharp mask weights for the image and its blurred copy.
CONTRAST_GAIN = 1.2
CONTRAST_OFFSET = 10
SHARPEN_WEIGHTS = (1.2, -0.2)

# Separable kernels. A Sobel filter applies the derivative along one axis and the 3-tap blur along the other.
BLUR_KERNEL_3 = (1, 2, 1)
BLUR_KERNEL_5 = (1, 4, 6, 4, 1)
DERIVATIVE_KERNEL = (-1, 0, 1)

# Conversion matrix from linear sRGB (BGR order) to CIE XYZ, and the D65 white point.
_BGR_TO_XYZ = (
    (0.180423, 0.357580, 0.412453),
    (0.072169, 0.715160, 0.212671),
    (0.950227, 0.119193, 0.019334),
)
_D65_WHITE_POINT = (0.950456, 1.0, 1.088754)
_TO_XYZ = np.float32(_BGR_TO_XYZ) / np.float32(_D65_WHITE_POINT)[:, None]
_FROM_XYZ = np.linalg.inv(_TO_XYZ)

# sRGB-to-linear lookup table, and the threshold below which CIELAB uses a linear segment instead of the cube root.
_SRGB_TO_LINEAR = np.float32(
    [
        v / 12.92 if v <= 0.04045 else ((v + 0.055) / 1.055) ** 2.4
        for v in np.arange(256) / 255
    ]
)
_LAB_DELTA = 6 / 29


def equalize_grayscale(picture: np.ndarray) -> np.ndarray:
    """Convert to grayscale, stretch the contrast and apply CLAHE."""
    weighted = sum(
        picture[..., channel] * np.int32(weight)
        for channel, weight in enumerate(GRAY_WEIGHTS)
    )
    gray = (weighted + 500) // 1000
    return _apply_clahe(_weighted_sum([CONTRAST_GAIN], [gray], CONTRAST_OFFSET))


def edge_map(picture: np.ndarray) -> np.ndarray:
    """Compute edge strength: equalize, blur, sharpen, take Sobel gradients and dilate by one pixel."""
    blurred = _gaussian_blur(equalize_grayscale(picture), BLUR_KERNEL_3)
    sharpened = _weighted_sum(
        SHARPEN_WEIGHTS, [blurred, _gaussian_blur(blurred, BLUR_KERNEL_5)]
    )
    grad_x = np.minimum(
        abs(_separable_filter(sharpened, BLUR_KERNEL_3, DERIVATIVE_KERNEL)), 255
    )
    grad_y = np.minimum(
        abs(_separable_filter(sharpened, DERIVATIVE_KERNEL, BLUR_KERNEL_3)), 255
    )
    edges = ((grad_x + grad_y + 1) >> 1).astype(np.uint8)
    edges[1:] = np.maximum(edges[1:], edges[:-1])
    edges[:, 1:] = np.maximum(edges[:, 1:], edges[:, :-1])
    return edges


def overlay(
    picture: np.ndarray, threshold: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the image with strong edges in black and their border in gray, plus the edge and border masks."""
    edges = edge_map(picture)
    edge_mask = edges > threshold
    background_mask = (
        _separable_filter(edge_mask.view(np.uint8), (1, 1, 1), (1, 1, 1)) == 0
    )
    border_mask = ~(background_mask | edge_mask)
    gray = edges * border_mask
    return (
        np.dstack(
            [picture[..., channel] * background_mask + gray for channel in range(3)]
        ),
        edge_mask,
        border_mask,
    )


def brighten(picture: np.ndarray) -> np.ndarray:
    """Apply CLAHE to the CIELAB lightness channel, preserving a* and b*."""
    xyz = _TO_XYZ @ _SRGB_TO_LINEAR.take(picture.reshape(-1, 3)).T
    f_xyz = np.cbrt(np.maximum(xyz, _LAB_DELTA**3)) + np.minimum(
        xyz - _LAB_DELTA**3, 0
    ) / (3 * _LAB_DELTA**2)
    lightness = (
        ((116 * f_xyz[1] - 16) * 2.55 + 0.5).astype(np.uint8).reshape(picture.shape[:2])
    )
    # a* and b* depend on differences between f(X), f(Y) and f(Z), so shifting all three equally changes only L*.
    f_xyz += (_apply_clahe(lightness).ravel() / np.float32(2.55) + 16) / 116 - f_xyz[1]
    clamped = np.maximum(f_xyz, _LAB_DELTA)
    linear = (
        _FROM_XYZ
        @ (clamped * clamped * clamped + (f_xyz - clamped) * (3 * _LAB_DELTA**2))
    ).clip(1e-9, 1)
    srgb = np.where(
        linear <= 0.0031308,
        12.92 * linear,
        1.055 * np.exp(np.log(linear) / 2.4) - 0.055,
    )
    return np.dstack(list((srgb * 255 + 0.5).astype(np.uint8))).reshape(picture.shape)


@lru_cache(maxsize=1024)
def _reflect_indices(size: int, before: int, after: int) -> np.ndarray:
    """Return the indices that reflect-pad an axis without repeating the edge element."""
    period = max(2 * size - 2, 1)
    indices = np.arange(-before, size + after) % period
    return np.minimum(indices, period - indices)


def _separable_filter(
    plane: np.ndarray, kernel_y: Sequence[int], kernel_x: Sequence[int]
) -> np.ndarray:
    (height, width), radius = plane.shape, len(kernel_y) // 2
    plane = plane.take(_reflect_indices(height, radius, radius), axis=0)
    plane = sum(
        weight * plane[offset : offset + height]
        for offset, weight in enumerate(kernel_y)
        if weight
    )
    plane = plane.take(_reflect_indices(width, radius, radius), axis=1)
    return sum(
        weight * plane[:, offset : offset + width]
        for offset, weight in enumerate(kernel_x)
        if weight
    )


def _gaussian_blur(plane: np.ndarray, kernel: Sequence[int]) -> np.ndarray:
    divisor = sum(kernel) ** 2
    return (
        (_separable_filter(plane.astype(np.uint16), kernel, kernel) + divisor // 2)
        // divisor
    ).astype(np.int16)


def _weighted_sum(
    weights: Sequence[float], planes: Sequence[np.ndarray], offset: int = 0
) -> np.ndarray:
    """Compute a weighted sum in fixed-point tenths, then round and clip it to [0, 255]."""
    tenths = (
        sum(round(10 * weight) * plane for weight, plane in zip(weights, planes))
        + 10 * offset
    )
    return ((tenths + 5) // 10).clip(0, 255)


def _build_tile_luts(plane: np.ndarray) -> np.ndarray:
    """Build an equalization lookup table for each tile from its clipped histogram."""
    tile_area = plane.size // TILE_GRID_SIZE**2
    tile_rows, tile_cols = (
        np.arange(TILE_GRID_SIZE).repeat(length // TILE_GRID_SIZE)
        for length in plane.shape
    )
    bins = 256 * TILE_GRID_SIZE * tile_rows[:, None] + 256 * tile_cols + plane
    counts = np.bincount(bins.ravel(), minlength=256 * TILE_GRID_SIZE**2).reshape(
        -1, 256
    )
    counts = np.minimum(
        counts.astype(_accumulator_dtype(tile_area)),
        max(1, CLIP_LIMIT * tile_area // 256),
    )
    excess_per_bin, residual = np.divmod(
        tile_area - counts.sum(axis=1, dtype=counts.dtype), 256
    )
    cdf = (counts + excess_per_bin[:, None] + _RESIDUAL_LUT[residual]).cumsum(
        axis=1, dtype=counts.dtype
    )
    return (510 * cdf + tile_area) // (2 * tile_area)


def _accumulator_dtype(tile_area: int) -> type:
    """Choose int32 where possible: it is about twice as fast and does not overflow for images up to 130 megapixels."""
    return np.int32 if 4 * tile_area * 256 < 2**31 else np.int64


@lru_cache(maxsize=1024)
def _tile_interpolation_weights(
    size: int, tile: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the two neighbouring tiles for each position along an axis, with weights that sum to 2 * tile."""
    index, weight = np.divmod(2 * np.arange(size, dtype=np.int32) - tile, 2 * tile)
    return [
        (np.maximum(index, 0), 2 * tile - weight),
        (np.minimum(index + 1, TILE_GRID_SIZE - 1), weight),
    ]


def _apply_clahe(plane: np.ndarray) -> np.ndarray:
    height, width = plane.shape
    padded = plane
    if height % TILE_GRID_SIZE or width % TILE_GRID_SIZE:
        padded = plane.take(
            _reflect_indices(height, 0, TILE_GRID_SIZE - height % TILE_GRID_SIZE),
            axis=0,
        )
        padded = padded.take(
            _reflect_indices(width, 0, TILE_GRID_SIZE - width % TILE_GRID_SIZE), axis=1
        )
    tile_height = padded.shape[0] // TILE_GRID_SIZE
    tile_width = padded.shape[1] // TILE_GRID_SIZE
    luts = _build_tile_luts(padded).ravel()
    x_lookups = [
        (plane + 256 * column, x_weight)
        for column, x_weight in _tile_interpolation_weights(width, tile_width)
    ]
    total_weight = 4 * tile_height * tile_width
    blended = total_weight // 2
    for row, y_weight in _tile_interpolation_weights(height, tile_height):
        left, right = (
            x_weight * luts.take(index + 256 * TILE_GRID_SIZE * row[:, None])
            for index, x_weight in x_lookups
        )
        blended = blended + y_weight[:, None] * (left + right)
    return (blended // total_weight).astype(np.uint8)
