"""Correctness and performance tests for the per-image kernels used by the trained models."""

import cProfile
import pstats
import tracemalloc

import numpy as np
import pytest

from tallyframe.kernels.canvas import resize
from tallyframe.kernels.regions import inscribed_discs
from tallyframe.models.base import scale_to_unit_range
from tallyframe.models.learned import pixel_contexts
from tests import by_hand

CROSS_OFFSETS = [(0, 1), (0, -1), (1, 0), (-1, 0)]
SQUARE_OFFSETS = [(dy, dx) for dy in (-1, 0, 1) for dx in (-1, 0, 1)]


def erode(pixels, mask, offsets):
    return {
        (y, x) for y, x in pixels if all((y + dy, x + dx) in mask for dy, dx in offsets)
    }


@pytest.mark.parametrize("shape", [(1, 1), (1, 9), (9, 2), (16, 15), (23, 40)])
@pytest.mark.parametrize("share", [0, 0.7, 0.95, 1])
def test_inscribed_discs_match_reference(shape, share):
    foreground = np.random.default_rng(0).random(shape) < share
    all_pixels = set(np.ndindex(shape))
    layer, radius, expected = (
        {pixel for pixel in all_pixels if foreground[pixel]},
        1,
        [],
    )
    layer |= erode(all_pixels, layer, CROSS_OFFSETS)
    while layer:
        eroded = erode(layer, layer, CROSS_OFFSETS if radius % 2 else SQUARE_OFFSETS)
        peaks = sorted(
            erode(
                layer,
                erode(all_pixels, all_pixels - eroded, SQUARE_OFFSETS),
                SQUARE_OFFSETS,
            )
        )
        if radius >= 2:
            expected = [
                [x - radius, y - radius, x + radius, y + radius] for y, x in peaks
            ] + expected
        layer, radius = eroded, radius + 1
    assert (inscribed_discs(foreground, 2) - 0.5).tolist() == expected


def test_erosion_makes_few_function_calls_per_layer():
    n_layers, profiler = 100, cProfile.Profile()
    profiler.runcall(inscribed_discs, np.ones((2 * n_layers, 2 * n_layers), bool), 3)
    assert pstats.Stats(profiler).total_calls < 10 * n_layers


def test_pixel_contexts_match_for_uint8_and_normalized_input():
    def quantize_colour(channels):
        return sum(
            min(int(8 * value), 7) * weight
            for value, weight in zip(channels, (64, 8, 1))
        )

    pixels = (
        (np.random.default_rng(0).permutation(32 * 32 * 3) % 256)
        .astype(np.uint8)
        .reshape(32, 32, 3)
    )
    pixels[:12] = 255
    samples = np.pad(pixels[2::4, 2::4] / 255, ((2,), (2,), (0,)), mode="edge")
    expected = np.zeros((32, 32), int)
    for y, x in np.ndindex(32, 32):
        neighbourhood_mean = samples[y // 4 : y // 4 + 5, x // 4 : x // 4 + 5].mean(
            axis=(0, 1)
        )
        expected[y, x] = 512 * quantize_colour(pixels[y, x] / 255) + quantize_colour(
            neighbourhood_mean
        )
    assert np.array_equal(pixel_contexts(scale_to_unit_range(pixels)), expected)
    assert np.array_equal(pixel_contexts(pixels), expected)


@pytest.mark.parametrize("size", [16, 40])
def test_resize_interpolates_only_required_rows(size):
    tall_image = np.random.default_rng(0).integers(0, 256, (5000, 7, 3), np.uint8)
    tracemalloc.start()
    try:
        resized, (_, peak_bytes) = (
            resize(tall_image, size, size),
            tracemalloc.get_traced_memory(),
        )
    finally:
        tracemalloc.stop()
    assert np.array_equal(
        resized,
        by_hand.resized(
            tuple(tuple(map(tuple, row)) for row in tall_image.tolist()), size
        ),
    )
    assert peak_bytes < len(tall_image) * size * 3
