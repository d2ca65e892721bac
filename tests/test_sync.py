"""Tests for incrementally syncing an edge map directory with its source. All files, even corrupt ones, are synthetic."""

import os
import re
from hashlib import sha256

import pytest

from tallyframe.plans import sync
from tallyframe.plans.sync import read_enhanced_folders, sync_enhanced_folders
from tests import by_hand, made_up
from tests.support import assert_same_rows
from tests.test_folders import write_files


def get_source_files(folder, images):
    texts = {
        (row.dataset, row.file_path): row.file_text for row in folder["label_files"]
    }
    labels = {key: text.encode() for key, text in texts.items() if text is not None}
    return labels | {
        (row.dataset, row.file_path): row.file_bytes
        for row in images
        if row.file_bytes is not None
    }


def enhanced(source):
    """Return the expected target rows for the given source files."""
    rows = set()
    for (dataset, path), content in source.items():
        is_eligible = re.fullmatch(
            r"(train|valid|test)/images/[^/]*\.(jpg|jpeg|png|bmp)", path
        )
        if is_eligible and (image := by_hand.decode(content)):
            rows.add((dataset, path, "edge_map", by_hand.digest(by_hand.edges(image))))
            if (label_key := (dataset, by_hand.label_path(path))) in source:
                rows.add((*label_key, "label", sha256(source[label_key]).hexdigest()))
    return rows


def picture(width):
    return made_up.bmp(
        by_hand.make_grid(width, 9, lambda x, y: (255 * (x > 3), 9 * y, 0))
    )


def get_file_versions(root):
    files = (path for path in root.glob("[!.]*/**/*") if path.is_file())
    return {path: (path.stat().st_ino, path.stat().st_mtime_ns) for path in files}


@pytest.fixture
def run(spark, tmp_path):
    def run_sync(**options):
        report_df = sync_enhanced_folders(
            spark, f"{tmp_path}/source", f"{tmp_path}/target", **options
        )
        return sorted(
            (f"{row.dataset}/{row.file_path}", row.outcome)
            for row in report_df.collect()
        )

    return run_sync


def test_sync_is_idempotent(spark, odd, tmp_path, run):
    source = get_source_files(odd, odd["image_files"])
    write_files(tmp_path / "source", source)
    first_report = run()
    initial_versions = get_file_versions(tmp_path / "target")
    assert_same_rows(
        read_enhanced_folders(spark, f"{tmp_path}/target"), enhanced(source)
    )
    assert {outcome for _, outcome in first_report} == {
        "written",
        "unreadable",
        "missing",
    }
    assert run() == [
        (path, outcome.replace("written", "unchanged"))
        for path, outcome in first_report
    ]
    assert get_file_versions(tmp_path / "target") == initial_versions


def test_sync_propagates_additions_updates_and_deletions(spark, tmp_path, run):
    names = [
        "same.png",
        "changed.png",
        "gone.png",
        "broken.png",
        "tampered.png",
        "twin.png",
        "twin.bmp",
    ]
    source = {("yard", f"train/images/{name}"): picture(8) for name in names}
    source |= {
        (dataset, by_hand.label_path(path)): b"0 .5 .5 .1 .1"
        for dataset, path in source
    }
    out_of_scope = {
        ("yard", "test/images/a.png"): picture(8),
        ("quay", "train/images/a.png"): picture(8),
    }
    write_files(tmp_path / "source", source | out_of_scope)
    run()

    changes = {
        "images/changed.png": picture(12),
        "images/broken.png": b"junk",
        "images/_new.png": picture(7),
    }
    changes = {
        ("yard", f"train/{path}"): content
        for path, content in (changes | {"labels/same.txt": b""}).items()
    }
    write_files(
        tmp_path / "source", changes | {("yard", "train/labels/_new.txt"): b"\xff"}
    )
    os.utime(tmp_path / "source/yard/train/images/changed.png", (0, 0))
    deleted = [("yard", "train/images/gone.png"), ("yard", "train/images/twin.bmp")]
    for dataset, path in [*deleted, *out_of_scope]:
        (tmp_path / "source" / dataset / path).unlink()
    write_files(
        tmp_path / "target",
        {("yard", "train/images/tampered.png"): b"?", ("yard", "train/notes"): b"mine"},
    )

    expected = {
        "written": [
            "images/changed.png",
            "images/_new.png",
            "images/tampered.png",
            "labels/same.txt",
        ],
        "unreadable": ["images/broken.png", "labels/_new.txt"],
        "retired": [
            "images/gone.png",
            "images/twin.bmp",
            "images/broken.png",
            "labels/gone.txt",
            "labels/broken.txt",
        ],
    }
    expected["retired"].append("notes")
    actual = [
        entry
        for entry in run(datasets=["yard"], splits=["train"])
        if entry[1] != "unchanged"
    ]
    assert actual == sorted(
        (f"yard/train/{path}", outcome)
        for outcome, paths in expected.items()
        for path in paths
    )
    remaining = {key: content for key, content in source.items() if key not in deleted}
    assert_same_rows(
        read_enhanced_folders(spark, f"{tmp_path}/target"),
        enhanced(remaining | changes | out_of_scope),
    )
    assert (
        next(
            tmp_path.glob("target/.tallyframe/retired/*/yard/train/notes")
        ).read_bytes()
        == b"mine"
    )


def test_file_that_fails_to_open_is_reported_and_retried(tmp_path, run, monkeypatch):
    def load_from_missing_dir(listing, root, original_load=sync.load_files):
        return original_load(listing, f"{root}/nowhere")

    write_files(tmp_path / "source", {("yard", "train/images/a.png"): picture(8)})
    with monkeypatch.context() as patch:
        patch.setattr(sync, "load_files", load_from_missing_dir)
        assert run() == [("yard/train/images/a.png", "unopened")]
    assert run() == [
        ("yard/train/images/a.png", "written"),
        ("yard/train/labels/a.txt", "missing"),
    ]


def test_unmanaged_target_folder_is_rejected(tmp_path, run):
    write_files(tmp_path / "target", {("yard", "train/images/a.png"): picture(8)})
    with pytest.raises(FileExistsError):
        run()
