"""Tests for missing, empty and duplicate labels in label joins and box matching. All rows are synthetic."""

import pytest

from tallyframe.operators.labels import with_label_boxes
from tallyframe.operators.matching import get_labelled_calls, match_detections
from tests.support import assert_same_rows

LABEL_LINE = "0 0.5 0.5 1 1"


@pytest.fixture
def labelled(spark):
    names = ["twice", "empty", "unreadable", "missing", "no_coordinates"]
    files = [
        (image_id, "yard", f"type/a/{name}.png") for image_id, name in enumerate(names)
    ]
    files += [(5, None, "type/a/twice.png"), (6, "yard", None)]
    texts = [
        *[("twice", f"3\n{LABEL_LINE}")] * 2,
        ("empty", ""),
        ("unreadable", None),
        ("no_coordinates", "3"),
    ]
    labels = [("yard", f"type/a/{name}.txt", text) for name, text in texts]
    labels += [(None, "type/a/twice.txt", LABEL_LINE), ("yard", None, LABEL_LINE)]
    return (
        spark.createDataFrame(
            files, "image_id bigint, dataset string, file_path string"
        ),
        spark.createDataFrame(
            labels, "dataset string, file_path string, file_text string"
        ),
    )


def test_empty_ground_truth_differs_from_missing_label_file(labelled):
    result_df = with_label_boxes(*labelled).selectExpr(
        "image_id", "array_size(truths)", "inline_outer(truths)"
    )
    sizes = {1: 0, 2: None, 3: None, 4: 0, 5: None}
    expected = [(0, 1, 2, 0, 0.5, 0.5, 1.0, 1.0)] * 2 + [
        (image, size, *[None] * 6) for image, size in sizes.items()
    ]
    assert result_df.columns[2:] == ["line_no", "class_id", "cx", "cy", "w", "h"]
    assert_same_rows(result_df, expected)


def test_duplicate_boxes_match_once_and_unlabelled_calls_are_excluded(spark, labelled):
    calls_df = spark.range(8).selectExpr(
        "id AS call_id",
        "nullif(id, 7) AS image_id",
        "string(NULL) AS model_name",
        "8 AS img_width",
        "4 AS img_height",
    )
    calls_df = calls_df.union(calls_df)
    boxes_df = calls_df.selectExpr(
        "call_id",
        "0 box_no",
        "0L class_id",
        "0.5F conf",
        "0D x1",
        "0D y1",
        "8D x2",
        "4D y2",
    )
    labelled_calls_df = get_labelled_calls(calls_df, *labelled)

    def get_matches(calls_df, boxes_df):
        return match_detections(calls_df, boxes_df).select(
            "call_id", "model_name", "box_no", "line_no", "hits"
        )

    # Each joined pair of call row and label file row contributes its own ground-truth box.
    missed = [(0, None, None, 2, 0)]
    detected = [(0, None, 0, 2, 1023), (1, None, 0, None, 0), (4, None, 0, None, 0)]
    assert_same_rows(get_matches(labelled_calls_df, boxes_df), detected + 3 * missed)
    assert_same_rows(get_matches(labelled_calls_df, boxes_df.limit(0)), 4 * missed)
    assert get_matches(labelled_calls_df.limit(0), boxes_df).isEmpty()
