"""Tests for mask and segmenter output queries against a pixel-by-pixel reference implementation."""

from collections import defaultdict
from math import isfinite, log

from tallyframe.operators.counting import CascadeSettings, replay_cascade
from tallyframe.operators.masks import Foreground
from tallyframe.queries import masks
from tallyframe.sources.tables import SCHEMAS
from tests import by_hand
from tests.by_hand import digest, flat, to_float32
from tests.support import assert_same_rows


def recorded(folder):
    """Yield each well-formed row of ``cascade_outputs`` with its binary mask."""
    for row in folder["cascade_outputs"]:
        size = row.map_size
        if (
            min(size, row.img_width, row.img_height) > 0
            and len(row.probs or ()) == size * size
        ):
            cells = [
                [
                    (p or 0) > to_float32(0.4)
                    for p in row.probs[y * size : (y + 1) * size]
                ]
                for y in range(size)
            ]
            yield row, by_hand.resize_nearest(cells, row.img_width, row.img_height)


def survivors(row, mask) -> dict[int, tuple]:
    boxes = {
        box_no: by_hand.parse_valid_box(box)
        for box_no, box in enumerate(row.boxes or ())
        if any(map(any, mask))
    }
    confident = [
        (box_no, box)
        for box_no, box in boxes.items()
        if box and box[1] > to_float32(0.3)
    ]
    return dict(
        confident[index]
        for index in by_hand.suppress([box for _, box in confident], 0.3)
    )


def test_binarize_masks(spark, folder):
    expected = [
        (
            row.image_id,
            sum(flat(mask)),
            digest(by_hand.map_pixels(lambda value: 255 * value, mask)),
        )
        for row, mask in recorded(folder)
    ]
    assert_same_rows(masks.binarize_masks(spark, folder.path), expected)


def test_mask_roi(spark, folder):
    expected = [
        (row.image_id, *(by_hand.roi(mask) or [None] * 4))
        for row, mask in recorded(folder)
    ]
    assert_same_rows(masks.mask_roi(spark, folder.path), expected)


def test_count_components(spark, folder):
    sizes = {
        row.image_id: list(map(len, by_hand.regions(mask, diagonal=True)))
        for row, mask in recorded(folder)
    }
    expected = [
        (key, len(areas), max(areas, default=None), min(areas, default=None))
        for key, areas in sizes.items()
    ]
    assert_same_rows(masks.count_components(spark, folder.path), expected)


def test_crop_to_roi(spark, folder):
    rois = {row.image_id: by_hand.roi(mask) for row, mask in recorded(folder)}
    crops = {
        key: by_hand.crop(image, *rois[key])
        for key, image in folder.pictures().items()
        if rois.get(key)
    }
    expected = [(key, *by_hand.size(crop), digest(crop)) for key, crop in crops.items()]
    assert_same_rows(masks.crop_to_roi(spark, folder.path), expected)


def test_cascade_boxes(spark, folder):
    expected = []
    for row, mask in recorded(folder):
        left, top, *_ = by_hand.roi(mask) or (0, 0)
        for box_no, (class_id, conf, x1, y1, x2, y2) in survivors(row, mask).items():
            expected.append(
                (
                    row.image_id,
                    box_no,
                    class_id,
                    conf,
                    x1 + left,
                    y1 + top,
                    x2 + left,
                    y2 + top,
                )
            )
    assert_same_rows(masks.cascade_boxes(spark, folder.path), expected)


def counts(folder):
    for row, mask in recorded(folder):
        num_boxes = len(survivors(row, mask))
        num_regions = len(by_hand.regions(mask, diagonal=True))
        counted_by = "detector" if num_boxes else "segmenter" if num_regions else "none"
        yield row.image_id, num_boxes, num_regions, num_boxes or num_regions, counted_by


def test_fallback_count(spark, folder):
    assert_same_rows(masks.fallback_count(spark, folder.path), counts(folder))


def test_roi_coverage(spark, folder):
    expected, pipes = [], folder.pipes()
    for row, mask in recorded(folder):
        centres = [
            (p.cx * row.img_width, p.cy * row.img_height)
            for p in pipes[row.image_id]
            if p.cx is not None
        ]
        x1, y1, x2, y2 = by_hand.roi(mask) or (0, 0, 0, 0)
        num_outside = sum(not (x1 <= x < x2 and y1 <= y < y2) for x, y in centres)
        if centres:
            expected.append(
                (
                    row.image_id,
                    len(centres),
                    num_outside,
                    (x2 - x1) * (y2 - y1) / len(flat(mask)),
                )
            )
    assert_same_rows(masks.roi_coverage(spark, folder.path), expected)


def test_rasterize_masks(spark, folder):
    coords_by_label = defaultdict(list)
    images = folder.pictures()
    for key, annotations in folder.annotations().items():
        if key in images:
            for y, row in enumerate(
                by_hand.rasterize_mask(annotations, *by_hand.size(images[key]), 256)
            ):
                for x, label in enumerate(row):
                    coords_by_label[key, label].append((x, y))
    expected = [
        (*key, len(coords), *map(sum, zip(*coords)))
        for key, coords in coords_by_label.items()
    ]
    assert_same_rows(masks.rasterize_masks(spark, folder.path), expected)


def test_segmentation_metrics(spark, folder):
    scores = defaultdict(list)
    annotations = folder.annotations()
    for row in folder["softmax_maps"]:
        finite_probs = [
            value for value in row.probs or () if value is not None and isfinite(value)
        ]
        if (
            row.image_id in annotations
            and len(finite_probs) == len(row.probs or ()) == 8 * row.map_size**2
        ):
            true_mask = by_hand.rasterize_mask(
                annotations[row.image_id], row.img_width, row.img_height, row.map_size
            )
            for cell, label in enumerate(flat(true_mask)):
                probs = row.probs[8 * cell : 8 * cell + 8]
                for group in (label, -1):
                    scores[group].append(
                        (
                            1,
                            probs.index(max(probs)) == label,
                            -log(max(probs[label], 1e-7)),
                        )
                    )
    totals = {
        label: list(map(sum, zip(*pixel_scores)))
        for label, pixel_scores in scores.items()
    }
    expected = [
        (label, n, correct, correct / n, loss / n)
        for label, (n, correct, loss) in totals.items()
    ]
    assert_same_rows(masks.segmentation_metrics(spark, folder.path), expected)


def test_cascade_options(spark):
    adjacent_boxes = [(i % 2, 0.9, 10.0 * i, 5.0, 8.0, 8.0) for i in range(51)]
    rows = [
        (1, 30, 30, 3, [0.9] + [0.1] * 8, adjacent_boxes),
        (2, 30, 30, 3, [0.9] * 8 + [0.1], adjacent_boxes[:50]),
    ]
    df = spark.createDataFrame(rows, SCHEMAS["cascade_outputs"]).selectExpr(
        "*", "1 AS class_id"
    )

    def replay_and_collect(column, **settings):
        return [
            row[column]
            for row in replay_cascade(df, CascadeSettings(**settings))
            .sort("image_id")
            .collect()
        ]

    assert replay_and_collect("final_count") == [51, 50]
    assert replay_and_collect("final_count", merge_crowds=True) == [1, 50]
    assert replay_and_collect("final_count", own_class_only=True) == [25, 25]
    assert replay_and_collect("counted_by", confidence=0.9) == ["segmenter"] * 2
    assert replay_and_collect(
        "roi_x1", foreground=Foreground(margin=2, invert=True)
    ) == [0, 18]
