"""Tests for run-length encoded (RLE) masks against dense masks and a pure-Python reference."""

import random
import re
from itertools import groupby

import pytest

from tallyframe.operators import masks
from tallyframe.operators.masks import Foreground
from tallyframe.operators.sparse_masks import (
    annotations_to_rle,
    decode_rle,
    predictions_to_rle,
    with_area_and_roi,
)
from tallyframe.queries.masks import mask_runs
from tallyframe.sources.tables import Tables
from tests import by_hand
from tests.support import assert_same_rows
from tests.test_masks import recorded

ANNOTATED_SCHEMA = "id int, width int, height int, annotations array<struct<x1:int, y1:int, x2:int, y2:int, mask_label:int>>"


def run_length_encode(mask):
    runs = []
    for y, row in enumerate(mask):
        for label, indices in groupby(range(len(row)), row.__getitem__):
            if label:
                start, *rest = indices
                runs.append(
                    {
                        "y": y,
                        "x1": start,
                        "x2": start + 1 + len(rest),
                        "mask_label": int(label),
                    }
                )
    return runs


def test_mask_runs(spark, folder):
    images = folder.pictures()
    annotation_masks = [
        (
            "annotation",
            image_id,
            by_hand.rasterize_mask(boxes, *by_hand.size(images[image_id]), 256),
        )
        for image_id, boxes in folder.annotations().items()
        if image_id in images
    ]
    expected = []
    for *key, mask in annotation_masks + [
        ("predicted", row.image_id, mask) for row, mask in recorded(folder)
    ]:
        area = sum(map(bool, by_hand.flat(mask)))
        roi = by_hand.roi(mask) or [None] * 4
        expected.append(
            (*key, *by_hand.size(mask), run_length_encode(mask), area, *roi)
        )
    assert_same_rows(mask_runs(spark, folder.path), expected)


def test_annotation_rle_decodes_to_rasterized_masks(spark):
    def random_box():
        return *(
            rng.choice([-(10**6), 2 * 10**6, *range(-3, 45)]) for _ in range(4)
        ), rng.choice([0, 1, 1, 2, 200])

    rng = random.Random(4)
    rows = [
        (
            n,
            rng.randint(1, 50),
            rng.randint(1, 50),
            [random_box() for _ in range(n % 40)],
        )
        for n in range(300)
    ]
    annotated_df = spark.createDataFrame(rows, ANNOTATED_SCHEMA)
    dense_df = masks.rasterize_masks(annotated_df, 24).select("id", "mask")
    assert_same_rows(
        decode_rle(annotations_to_rle(annotated_df, 24)).select("id", "mask"), dense_df
    )


@pytest.mark.parametrize(
    "foreground", [Foreground(), Foreground(0.6, margin=1, invert=True)]
)
def test_prediction_rle_matches_dense_masks_and_rois(spark, odd, foreground):
    maps_df = Tables(spark, odd.path)["cascade_outputs"].drop("boxes")
    sparse_df = decode_rle(
        with_area_and_roi(predictions_to_rle(maps_df, foreground), foreground.margin)
    )
    dense_df = masks.binarize_masks(maps_df, foreground).join(
        masks.compute_mask_roi(maps_df, foreground), "image_id"
    )
    columns = [
        "image_id",
        "foreground_pixels",
        *masks.ROI_COLUMNS_NAMES,
        "mask.width",
        "replace(hex(mask.data), 'FF', '01')",
    ]
    assert_same_rows(sparse_df.selectExpr(columns), dense_df.selectExpr(columns))
    assert not re.search(
        "Python|Arrow|Exchange",
        sparse_df._jdf.queryExecution().executedPlan().toString(),
    )
