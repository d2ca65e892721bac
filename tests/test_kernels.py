"""Property-based tests comparing the NumPy kernels with pure-Python reference implementations."""

import colorsys
import struct
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from tallyframe.kernels import canvas, enhance, graphs
from tallyframe.kernels.codec import PngCodec
from tallyframe.kernels.regions import UpscaledMask
from tallyframe.models.colour import ColourDetector
from tests import by_hand, made_up

deterministic_settings = settings(
    deadline=None, derandomize=True, database=None, max_examples=60
)

side_lengths = st.integers(1, 19)
pictures = arrays(np.uint8, st.tuples(side_lengths, side_lengths, st.just(3)))
masks = arrays(bool, st.tuples(side_lengths, side_lengths), fill=st.nothing())
box_lists = st.lists(
    st.builds(
        lambda class_id, x, y, w, h: (class_id, 0.5, x, y, x + w, y + h),
        st.integers(0, 1),
        *[st.integers(-6, 6)] * 2,
        *[st.integers(-1, 14)] * 2,
    ),
    max_size=30,
)


def plain(image):
    return by_hand.map_pixels(tuple, image.tolist())


def columns(boxes):
    box_array = np.array(boxes, float).reshape(-1, 6)
    return np.zeros(len(boxes), int), box_array[:, 2:].T


@deterministic_settings
@given(pictures, st.lists(st.integers(0, 4), min_size=1), st.sampled_from([2, 6]))
def test_png_and_bmp_variants_decode_to_original_pixels(image, filters, colour_type):
    codec, rows = PngCodec(), plain(image)
    files = [
        made_up.png(rows, filters, colour_type),
        made_up.bmp(rows),
        made_up.bmp(rows, True),
        codec.encode(image),
    ]
    assert all(np.array_equal(codec.decode(file), image) for file in files)


def is_png_rejected(content):
    try:
        return PngCodec().decode(content) is None
    except (ValueError, struct.error, zlib.error):
        return True


def test_truncated_files_and_corrupted_pngs_are_rejected():
    # The corruption is synthetic.
    png, bmp = (
        encode([[(1, 2, 3), (4, 5, 6)]]) for encode in (made_up.png, made_up.bmp)
    )
    assert all(
        is_png_rejected(file[:length])
        for file in (png, bmp)
        for length in range(len(file))
    )
    assert all(
        is_png_rejected(png[:i] + bytes([png[i] ^ 1]) + png[i + 1 :])
        for i in range(len(png))
    )


@pytest.mark.parametrize(
    ("header", "data"),
    [
        ((1, 1, 16, 0, 0, 0, 0), b"\0\0\0"),
        ((1, 1, 8, 3, 0, 0, 0), b"\0\0"),
        ((1, 1, 8, 0, 0, 0, 1), b"\0\0"),
        ((0, 1, 8, 0, 0, 0, 0), b"\0"),
        ((1, 1, 8, 0, 0, 0, 0), b"\5\0"),
        ((1, 2, 8, 0, 0, 0, 0), b"\0\0"),
        ((2**30, 2**30, 8, 0, 0, 0, 0), b"\0\0"),
    ],
)
def test_unsupported_or_malformed_pngs_are_rejected(header, data):
    chunks = (
        b"IHDR" + struct.pack(">IIBBBBB", *header),
        b"IDAT" + zlib.compress(data),
        b"IEND",
    )
    assert is_png_rejected(made_up.build_png_from_chunks(*chunks))


@deterministic_settings
@given(pictures)
def test_overlay(image):
    assert np.array_equal(enhance.edge_map(image), by_hand.edges(plain(image)))
    assert np.array_equal(
        enhance.overlay(image, 120)[0], by_hand.overlay(plain(image))[0]
    )


def test_equalization_redistributes_clipped_counts_in_large_tiles():
    image = np.random.default_rng(1).integers(60, 75, (170, 200, 3), np.uint8)
    assert np.array_equal(
        enhance.equalize_grayscale(image), by_hand.equalized(plain(image))
    )


@deterministic_settings
@given(pictures, side_lengths)
def test_resize(image, size):
    assert np.array_equal(
        canvas.resize(image, size, size), by_hand.resized(plain(image), size)
    )


@deterministic_settings
@given(pictures, st.floats(0.985, 1.015), st.floats(0.3, 1.7), st.floats(0.6, 1.4))
def test_adjust_hsv(image, hue, saturation, value):
    def adjust_pixel(pixel):
        h, s, v = colorsys.rgb_to_hsv(*pixel[::-1])
        return colorsys.hsv_to_rgb(
            h * hue % 1, min(s * saturation, 1), min(v * value, 255)
        )[::-1]

    expected = by_hand.map_pixels(adjust_pixel, plain(image))
    assert np.allclose(
        canvas.adjust_hsv(image, hue, saturation, value), expected, atol=0.51
    )


@deterministic_settings
@given(masks, st.integers(1, 40), st.integers(1, 40))
def test_upscaled_mask(source_mask, width, height):
    mask = UpscaledMask(source_mask, width, height)
    expected = by_hand.resize_nearest(source_mask.tolist(), width, height)
    assert np.array_equal(mask.pixels(), expected)
    assert mask.envelope(5) == by_hand.roi(expected)
    assert mask.region_sizes().tolist() == [
        len(region) for region in by_hand.regions(expected, diagonal=True)
    ]


@deterministic_settings
@given(masks)
def test_colour_detector(mask):
    image = np.dstack([mask, ~mask, mask]).astype(np.uint8) + 127
    detections = [
        (class_id, conf, *corners)
        for class_id, conf, corners in zip(*ColourDetector().find(image))
    ]
    assert detections == by_hand.detect(plain(image))


@deterministic_settings
@given(box_lists, st.booleans())
def test_nms_with_small_batch_sizes(boxes, by_class):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(graphs, "_WAVE_BOXES", 7)
        patch.setattr(graphs, "_PAIRS_AT_ONCE", 5)
        classes = np.array([box[0] for box in boxes]) if by_class else None
        keep_masks = graphs.non_max_suppression(*columns(boxes), [0, 0.3, 0.5], classes)
    expected = [by_hand.suppress(boxes, iou, by_class) for iou in (0, 0.3, 0.5)]
    assert [np.flatnonzero(mask).tolist() for mask in keep_masks] == expected


@deterministic_settings
@given(box_lists, st.sampled_from([0, 2.5, 5]))
def test_clustering(boxes, radius):
    assert graphs.cluster(*columns(boxes), radius).tolist() == by_hand.cluster_boxes(
        boxes, radius
    )


@deterministic_settings
@given(box_lists, box_lists)
def test_matching(boxes, gt_boxes):
    matches = graphs.match(
        *columns(boxes + gt_boxes), len(boxes), [0.2 - 1e-9, 0.5 - 1e-9]
    )
    expected = [
        by_hand.match(boxes, gt_boxes, iou, by_class=False) for iou in (0.2, 0.5)
    ]
    assert [
        dict(zip(box_indices, gt_indices)) for box_indices, gt_indices, _ in matches
    ] == expected
