"""Tests for pinning model weights for the duration of a job and validating each weights version."""

from hashlib import sha256

import pytest

from tallyframe.models.colour import LevelDetector
from tallyframe.models.weights import distribute_weights
from tallyframe.operators.inference import detect_objects
from tallyframe.plans.validation import validate_weights
from tallyframe.queries import files_sql, quality_sql
from tallyframe.runtime import write_file_atomically
from tallyframe.sources.tables import Tables
from tests import by_hand, made_up
from tests.support import Folder, assert_same_rows, to_tuples


def detect_at_threshold(image, threshold):
    return by_hand.detect(
        by_hand.map_pixels(
            lambda pixel: tuple(255 * (value >= threshold) for value in pixel), image
        )
    )


def get_held_out_images(tables):
    """Return the (split, label state) of each image in the valid and test splits, keyed by image ID."""
    label_states = {
        row["image_id"]: row["label_state"]
        for row in tables.sql(files_sql.LABEL_PAIRS_SQL).to_pylist()
    }
    image_dirs = {
        row.image_id: row.file_path.split("/")[:-1]
        for row in tables["image_files"]
        if row.image_id in label_states
    }
    held_out_dirs = (["valid", "images"], ["test", "images"])
    return {
        image_id: (path[0], label_states[image_id])
        for image_id, path in image_dirs.items()
        if path in held_out_dirs
    }


def build_expected_report(tables, tmp_dir, thresholds):
    """Yield the expected report rows by running detection in plain Python and scoring it with the quality SQL queries."""
    calls = []
    boxes = []
    images = tables.pictures()
    held_out = get_held_out_images(tables)
    for threshold in thresholds:
        for image_id in (
            key
            for key in held_out
            if key in images and held_out[key][1] in ("empty", "present")
        ):
            detections = detect_at_threshold(images[image_id], threshold)
            version = sha256(b"%d" % threshold).hexdigest()
            calls.append(
                (
                    len(calls),
                    image_id,
                    version,
                    made_up.START_TIME,
                    *by_hand.size(images[image_id]),
                )
            )
            for box_no in by_hand.rank_by_confidence(detections)[:300]:
                class_id, conf, x1, y1, x2, y2 = detections[box_no]
                boxes.append(
                    (
                        calls[-1][0],
                        box_no,
                        image_id,
                        class_id,
                        conf,
                        (x1 + x2) / 2,
                        (y1 + y2) / 2,
                        x2 - x1,
                        y2 - y1,
                    )
                )
    input_rows = {
        "image_files": [
            (r.image_id, r.dataset, r.file_path, made_up.START_TIME, None)
            for r in tables["image_files"]
        ],
        "label_files": [
            (r.dataset, r.file_path, r.file_text) for r in tables["label_files"]
        ],
        "pipe_classes": [(r.class_id, r.class_name) for r in tables["pipe_classes"]],
    }
    reference_tables = Folder.of(
        tmp_dir / "by_hand", input_rows | {"detector_calls": calls, "detections": boxes}
    )
    average_precisions = {
        row[:3]: row[4:]
        for row in to_tuples(reference_tables.sql(quality_sql.AVERAGE_PRECISION_SQL))
    }
    for row in to_tuples(reference_tables.sql(quality_sql.PRECISION_RECALL_SQL)):
        yield *row[:3], sum(
            (call[2], held_out[call[1]][0]) == row[:2] for call in calls
        ), *row[3:], *average_precisions[row[:3]]


def run_validation(spark, tables, tmp_path, loader=LevelDetector):
    input_dfs = (
        Tables(spark, tables.path)[name]
        for name in ("image_files", "label_files", "pipe_classes")
    )
    return validate_weights(
        *input_dfs, f"{tmp_path}/level", loader, f"{tmp_path}/store"
    )


def test_overwriting_weights_during_job_does_not_affect_results(spark, odd, tmp_path):
    weights_path = tmp_path / "level"

    class WeightsOverwritingDetector(LevelDetector):
        def load(self):
            weights_path.write_text("255")
            return super().load()

    weights_path.write_text("100")
    detections_df = detect_objects(
        Tables(spark, odd.path).balanced("image_files"),
        WeightsOverwritingDetector(str(weights_path)),
    ).filter("readable")
    expected = [
        (image_id, len(detect_at_threshold(image, 100)))
        for image_id, image in odd.pictures().items()
    ]
    assert_same_rows(detections_df.selectExpr("image_id", "size(boxes)"), expected)


def test_weights_are_distributed_once_and_survive_source_deletion(spark, tmp_path):
    for name in ("one", "other"):
        (tmp_path / name).write_text("77")
    weights = distribute_weights(spark, f"{tmp_path}/one")
    assert (
        weights == distribute_weights(spark, f"{tmp_path}/other")
        and weights.sha256 == sha256(b"77").hexdigest()
    )
    assert sum(weights.sha256 in name for name in spark.sparkContext.listFiles) == 1
    (tmp_path / "one").unlink()
    assert weights.read() == b"77"


def test_atomic_write_preserves_old_content_for_open_reader(spark, tmp_path):
    write_file_atomically(spark, f"{tmp_path}/best", b"old weights")
    with open(tmp_path / "best", "rb") as reader:
        write_file_atomically(spark, f"{tmp_path}/best", b"new")
        assert reader.read() == b"old weights"
    assert spark.read.text(f"{tmp_path}/best").first().value == "new" and not list(
        tmp_path.glob("*draft*")
    )


def test_validation_reports_all_versions_and_is_idempotent(spark, odd, tmp_path):
    def overwrite_weights_and_load(weights):
        (tmp_path / "level").write_text("100")
        return LevelDetector(weights)

    (tmp_path / "level").write_text("200")
    run_validation(spark, odd, tmp_path, overwrite_weights_and_load)
    run_validation(spark, odd, tmp_path)
    stored_paths = sorted(tmp_path.glob("store/detect*/*"))
    (tmp_path / "level").write_text("200")
    assert_same_rows(
        run_validation(spark, odd, tmp_path),
        build_expected_report(odd, tmp_path, [200, 100]),
    )
    assert sorted(tmp_path.glob("store/detect*/*")) == stored_paths

    unlabelled_ids = {
        image_id
        for image_id, (_, state) in get_held_out_images(odd).items()
        if state in ("missing", "unreadable")
    }
    unreadable_ids = (
        set(get_held_out_images(odd)) - set(odd.pictures()) - unlabelled_ids
    )
    for name, expected in (
        ("unlabelled", unlabelled_ids),
        ("unreadable", unreadable_ids),
    ):
        assert_same_rows(
            spark.read.parquet(f"{tmp_path}/store/{name}").select("image_id"),
            zip(expected),
        )


def test_detector_call_keeps_highest_confidence_boxes(spark, tmp_path):
    def get_pixel(x, y):
        """Return a pixel from a grid of 400 squares, where each square in the first ten rows is missing a corner."""
        is_foreground = x % 5 < 4 and y % 5 < 4 and not (y < 50 and x % 5 == y % 5 == 3)
        return (255 * is_foreground, 0, 0)

    image_row = (
        1,
        "yard",
        "test/images/a.bmp",
        made_up.START_TIME,
        made_up.bmp(by_hand.make_grid(100, 100, get_pixel)),
    )
    input_rows = {
        "image_files": [image_row],
        "label_files": [("yard", "test/labels/a.txt", "")],
    }
    (tmp_path / "level").write_text("128")
    run_validation(spark, Folder.of(tmp_path / "tables", input_rows), tmp_path)
    boxes_df = Tables(spark, f"{tmp_path}/store")["detections"].select("box_no")
    assert_same_rows(boxes_df, zip([*range(100), *range(200, 400)]))


def test_missing_weights_raise_file_not_found(spark, odd, tmp_path):
    with pytest.raises(FileNotFoundError, match="level"):
        run_validation(spark, odd, tmp_path)
