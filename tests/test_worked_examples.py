"""Tests for metrics and training run analyses, using examples small enough to verify by hand."""

import pytest

from tallyframe.operators import runs as operators
from tallyframe.operators.runs import Monitor
from tallyframe.queries import runs
from tallyframe.sources.tables import Tables
from tests.made_up import START_TIME
from tests.support import Folder, assert_same_rows

# Four class A pipes in a row and one class B pipe below them, each 10 pixels wide in a 100 x 100 image.
LABELS = (
    "".join(f"0 {x} 0.1 0.1 0.1\n" for x in (0.1, 0.3, 0.5, 0.7))
    + "1 0.1 0.5 0.1 0.1\n"
)

# Class, confidence, centre and size. The second and third boxes tie on confidence; the fourth has an IoU of exactly 0.6 with its label.
BOXES = [
    (0, 0.875, 10, 10, 10, 10),
    (0, 0.75, 30, 10, 10, 10),
    (0, 0.75, 90, 90, 10, 10),
    (0, 0.5, 50, 10, 10, 6),
    (0, 0.375, 10, 50, 10, 10),
    (0, 0.3125, 90, 94, 10, 10),
]

# Keyed by run, then epoch. At the early stopping patience limit, run 1 improves and run 2 only ties its best. Run 3 has no valid score.
SCORES = {
    1: {1: 0.2, 101: 0.3, 200: 0.1},
    2: {1: 0.1, 2: 0.4, 101: 0.3, 102: 0.4, 103: 0.9},
    3: {1: "nan"},
}


@pytest.fixture(scope="module")
def worked(tmp_path_factory):
    input_rows = {
        "pipe_classes": [(0, "A"), (1, "B"), (7, "background")],
        "image_files": [(1, "yard", "type/A/p.png", START_TIME, None)],
        "label_files": [("yard", "type/A/p.txt", LABELS)],
        "detector_calls": [(1, 1, "m", START_TIME, 100, 100)],
        "detections": [(1, box_no, 1, *box) for box_no, box in enumerate(BOXES)],
        "training_logs": [
            (
                run_id,
                "".join(
                    f"{epoch},,,,,,,,{score},,,,,,\n" for epoch, score in scores.items()
                ),
            )
            for run_id, scores in SCORES.items()
        ],
        "segmenter_epochs": [
            (1, 1, START_TIME, 0, 0, 3, 0.5),
            (1, 2, START_TIME, 0, 0, 2, 0.5),
            (1, 3, START_TIME, 0, 0, 2, 0.75),
        ],
    }
    return Folder.of(tmp_path_factory.mktemp("worked"), input_rows).path


def test_detects_stalled_runs_at_patience_boundary(spark, worked):
    assert_same_rows(
        runs.stalled_runs(spark, worked), [(1, None, 101, 0.3), (2, 102, 2, 0.4)]
    )
    min_mode_df = operators.find_stalled_runs(
        runs.read_training_logs(spark, worked), 100, Monitor("map50_95", maximize=False)
    )
    assert_same_rows(min_mode_df, [(1, 101, 1, 0.2), (2, 101, 1, 0.1)])


def test_finds_improving_epochs_when_minimizing_or_maximizing(spark, worked):
    epochs_df = Tables(spark, worked)["segmenter_epochs"]
    assert_same_rows(
        operators.find_improving_epochs(epochs_df),
        [(1, 1, 3.0, None), (1, 2, 2.0, 3.0)],
    )
    max_mode_df = operators.find_improving_epochs(
        epochs_df, Monitor("val_accuracy", maximize=True)
    )
    assert_same_rows(max_mode_df, [(1, 1, 0.5, None), (1, 3, 0.75, 0.5)])


def test_compares_checkpoint_rules(spark, worked):
    rules = runs.compare_checkpoint_rules(spark, worked).collect()
    expected = [
        ("detector", "map50_95", 2, 1, 4, 1, 0.35),
        ("segmenter", "val_loss", 1, 0, 2, 0, 2.0),
        ("segmenter", "val_accuracy", 1, 0, 2, 0, 2.0),
    ]
    assert_same_rows([rule for rule in rules if rule.runs], expected)
    assert [rule[2:] for rule in rules if not rule.runs] == [(0, 0, 0, 0, None)] * 6
