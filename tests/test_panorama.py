"""Tests for tiled connected-component labelling against a flood fill of the full panorama."""

import random

import numpy as np
import pytest

from tallyframe.operators import panorama
from tallyframe.operators.components import connected_components
from tallyframe.operators.panorama import find_regions
from tests import by_hand
from tests.support import assert_same_rows
from tests.test_sparse_masks import run_length_encode

SMALL_TILE_SIZE = 6


def find_regions_by_flood_fill(patches):
    left, top = (min(patch[axis] for patch in patches) for axis in (0, 1))
    right, bottom = (
        max(patch[axis] + by_hand.size(patch[2])[axis] for patch in patches)
        for axis in (0, 1)
    )
    canvas = np.zeros((bottom - top, right - left), bool)
    for x, y, mask in patches:
        canvas[y - top :, x - left :][: len(mask), : len(mask[0])] |= np.array(
            mask, bool
        )
    for region in by_hand.regions(canvas.tolist(), diagonal=True):
        xs = [x + left for x, _ in region]
        ys = [y + top for _, y in region]
        yield xs[0], ys[0], len(region), min(xs), min(ys), max(xs) + 1, max(ys) + 1


def table(spark, patches):
    schema = "left long, top long, runs array<struct<y: int, x1: int, x2: int, mask_label: int>>"
    return spark.createDataFrame(
        [(x, y, run_length_encode(mask)) for x, y, mask in patches], schema
    )


def make_spiral_mask(size):
    mask, x, y, (dx, dy) = np.zeros((size, size), int), 0, 0, (1, 0)
    for length in [size - 1, *(n for n in range(size - 1, 0, -2) for _ in range(2))]:
        for _ in range(length):
            mask[y, x], x, y = 1, x + dx, y + dy
        dx, dy = -dy, dx
    return mask.tolist()


def test_merges_spiral_and_diagonals_across_tile_corners(spark):
    diagonal = np.eye(130, dtype=int)
    patches = [
        (-100, -100, make_spiral_mask(200)),
        (319, 63, diagonal.tolist()),
        (511, 63, diagonal[::-1].tolist()),
    ]
    patches += [(767, 0, [[1, 0, 1]]), (800, 63, [[1], [0], [1]])]
    expected = list(find_regions_by_flood_fill(patches))
    assert len(expected) == 7
    assert_same_rows(find_regions(table(spark, patches), SMALL_TILE_SIZE), expected)


@pytest.mark.parametrize("tile_bits", [SMALL_TILE_SIZE, 10])
def test_overlapping_random_patches_match_flood_fill(spark, tile_bits):
    rng = random.Random(2)
    masks = [
        by_hand.make_grid(90, 70, lambda x, y: rng.choice([0] * 7 + [1, 2]))
        for _ in range(16)
    ]
    patches = [
        (rng.randrange(-120, 120), rng.randrange(-90, 90), mask) for mask in masks
    ]
    assert_same_rows(
        find_regions(table(spark, patches + patches[:1] * 20), tile_bits),
        find_regions_by_flood_fill(patches),
    )


def test_solid_region_spanning_many_tiles_at_large_offset(spark):
    width, height, offset = 50_000, 1500, 2**40
    df = spark.range(height).selectExpr(
        f"{offset} AS left", "id AS top", f"array(struct(0 y, 0 x1, {width} x2)) runs"
    )
    assert_same_rows(
        find_regions(df),
        [(offset, 0, width * height, offset, 0, offset + width, height)],
    )


def test_handles_invalid_patches_and_foreground_adjacent_to_tile_corner(spark):
    schema = "left long, top long, runs array<struct<y: int, x1: int, x2: int>>"
    near_corner_runs = [(0, 1, 2), (1, 0, 1)]
    patches = [
        (64, 64, near_corner_runs),
        (64, 64, near_corner_runs),
        (-128, -128, near_corner_runs),
    ]
    patches += [
        (None, 0, [(0, 0, 9)]),
        (0, None, [(0, 0, 9)]),
        (0, 0, None),
        (0, 0, []),
    ]
    patches += [
        (0, 0, [None, (None, 0, 9), (0, None, 9), (0, 0, None), (0, 5, 5), (0, 9, 2)])
    ]
    expected = [(65, 64, 2, 64, 64, 66, 66), (-127, -128, 2, -128, -128, -126, -126)]
    assert_same_rows(
        find_regions(spark.createDataFrame(patches, schema), SMALL_TILE_SIZE), expected
    )


def test_duplicate_patches_are_aggregated_to_one_row_per_block(spark):
    duplicates_df = table(spark, [(1, 1, [[1] * 127] * 63)] * 20)
    assert (
        panorama._assign_tiles(
            panorama._to_bitmap_blocks(duplicates_df), panorama.TILE_BITS
        ).count()
        == 2 * 4
    )


def test_empty_mask_returns_no_regions(spark):
    assert find_regions(table(spark, [(0, 0, [[0, 0]])])).isEmpty()


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(24), 24)
    edges = [
        *zip(path, path[1:]),
        *((200, leaf) for leaf in range(100, 130)),
        (7, 7),
        (300, 300),
        (200, 100),
    ]
    expected = [(node, 0) for node in range(1, 24)] + [
        (node, 100) for node in [*range(101, 130), 200]
    ]
    assert_same_rows(
        connected_components(spark.createDataFrame(edges, "a long, b long")), expected
    )
