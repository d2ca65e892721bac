"""Tests that read job outputs back from storage and pass them to downstream jobs."""

from datetime import UTC, datetime
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyframe.kernels.codec import DEFAULT_CODEC
from tallyframe.models.colour import ColourDetector, ColourSegmenter
from tallyframe.operators.inference import segment_images
from tallyframe.operators.labels import attach_annotations
from tallyframe.operators.masks import segmentation_metrics
from tallyframe.operators.pictures import prepare_model_inputs
from tallyframe.plans import recording
from tallyframe.queries import boxes, counting
from tallyframe.sources.coco import read_coco
from tallyframe.sources.tables import Tables
from tests import by_hand
from tests.support import assert_same_rows

FIXED_TIME = datetime(2025, 3, 10, tzinfo=UTC)


class SmallSegmenter(ColourSegmenter):
    input_size, channel_order = 16, "BGR"


def stored(path) -> dict[int, dict]:
    rows = {row["image_id"]: row for row in pq.read_table(path).to_pylist()}
    assert rows
    return rows


def get_stored_size(path) -> int:
    return sum(file.stat().st_size for file in path.rglob("part-*"))


def collect_sorted_by_image(df):
    return df.toArrow().sort_by("image_id").select(sorted(df.columns))


@pytest.fixture(scope="module")
def chequered(spark):
    """Return a DataFrame of synthetic images of coloured blocks, plus one undecodable file."""
    images = (
        np.random.default_rng(0)
        .integers(0, 256, (5, 8, 8, 3), np.uint8)
        .repeat(13, axis=1)
        .repeat(17, axis=2)
    )
    contents = [*map(DEFAULT_CODEC.encode, images), b"no picture"]
    return spark.createDataFrame(
        list(enumerate(contents)), "image_id bigint, file_bytes binary"
    ).coalesce(2)


def test_incremental_runs_record_each_image_once(spark, odd):
    (first_run, second_run), pixels_by_id, expected = (
        counting.RECORDING_TIMESTAMPS,
        odd.pictures(),
        [],
    )
    for file in (file for file in odd["image_files"] if file.image_id in pixels_by_id):
        pixels = pixels_by_id[file.image_id]
        call = (
            "stand-in",
            first_run if file.modified_at < first_run else second_run,
            *by_hand.size(pixels),
        )
        expected += [
            (
                file.image_id,
                box_no,
                *call,
                class_id,
                conf,
                (x1 + x2) / 2,
                (y1 + y2) / 2,
                float(x2 - x1),
                float(y2 - y1),
            )
            for box_no, (class_id, conf, x1, y1, x2, y2) in enumerate(
                by_hand.detect(pixels)
            )
        ] or [(file.image_id, -1, *call, *[None] * 6)]
    recorded_df = counting.record_detections(spark, odd.path)
    assert {row[3] for row in expected} == {first_run, second_run}
    assert_same_rows(recorded_df.drop("call_id"), expected, tolerance=1e-6)
    assert recorded_df.select("call_id").distinct().count() == len(pixels_by_id)


def test_recording_is_idempotent_after_partial_write(spark, odd, tmp_path, monkeypatch):
    def run_recording():
        files = Tables(spark, odd.path)["image_files"]
        return recording.record_detections(
            files, str(tmp_path), ColourDetector(), "colours", FIXED_TIME
        )

    def append_only_boxes(df, target, name, append=recording._append):
        if name != "detections":
            raise ConnectionError
        append(df.filter("box_no = 0"), target, name)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(recording, "_append", append_only_boxes)
        run_recording()
    assert_same_rows(run_recording().toArrow(), run_recording())
    expected = [
        (image_id, len(by_hand.detect(pixels)))
        for image_id, pixels in odd.pictures().items()
    ]
    assert_same_rows(
        boxes.count_per_image(spark, str(tmp_path)).select("image_id", "all_boxes"),
        expected,
    )
    assert Tables(spark, str(tmp_path))["detections"].count() == sum(
        count for _, count in expected
    )


def test_later_runs_write_higher_call_ids_to_separate_files(spark, odd, tmp_path):
    files = Tables(spark, odd.path).balanced("image_files")
    output_tables = Tables(spark, str(tmp_path))
    for model_name in ("first", "second"):
        recording.record_detections(
            files, str(tmp_path), ColourDetector(), model_name, FIXED_TIME
        )
    id_ranges = (
        output_tables["detector_calls"]
        .groupBy("model_name")
        .agg(F.min("call_id"), F.max("call_id"))
        .sort("model_name")
    )
    (_, _, first_max_id), (_, second_min_id, _) = id_ranges.collect()
    assert first_max_id < second_min_id
    runs_per_file = (
        output_tables["detections"]
        .groupBy("_metadata.file_name")
        .agg(F.count_distinct(F.col("call_id") > first_max_id))
    )
    assert {row[1] for row in runs_per_file.collect()} == {1}
