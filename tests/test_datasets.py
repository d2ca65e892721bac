"""Tests for the jobs that prepare training data."""

from collections import Counter, defaultdict
from hashlib import sha256
from statistics import correlation, fmean

import numpy as np
import pytest

from tallyframe.kernels.codec import PngCodec
from tallyframe.operators import catalog, ranking
from tallyframe.operators.augmentation import Augmentation, sample_mosaic_tiles
from tallyframe.plans import datasets
from tallyframe.queries import files, files_sql, training
from tallyframe.sources.tables import SCHEMAS, Tables
from tests import by_hand, made_up
from tests.by_hand import digest
from tests.support import Folder, assert_same_rows


def get_augmented_image_datasets(folder) -> dict[int, str]:
    """Map the ID of each readable image selected for augmentation to its dataset."""
    selected = folder.sql(
        f"WITH {files_sql.FILES_CTE} FROM files WHERE in_split AND is_image AND top_folder = 'train'"
    )
    return {
        row["image_id"]: row["dataset"]
        for row in selected.to_pylist()
        if row["image_id"] in folder.pictures()
    }


def clip_and_sort(*coords):
    return sorted(min(max(coord, 0.0), 1.0) for coord in coords)


@pytest.fixture
def marked(spark):
    """Return image and label DataFrames for black images that each contain one labelled red rectangle."""
    images, labels = [], []
    for n in range(12):
        pixels = by_hand.make_grid(
            80,
            40,
            lambda x, y: (0, 0, 255 * (4 * n <= x < 4 * n + 16 and 10 <= y < 22)),
        )
        images.append(
            (
                n,
                "yard",
                f"train/images/{n}.png",
                made_up.START_TIME,
                made_up.bmp(pixels),
            )
        )
        labels.append(
            ("yard", f"train/labels/{n}.txt", f"3 {(4 * n + 8) / 80} 0.4 0.2 0.3")
        )
    return spark.createDataFrame(images, SCHEMAS["image_files"]), spark.createDataFrame(
        labels, SCHEMAS["label_files"]
    )


def assert_red_matches_boxes(pixels, boxes, blur):
    y, x = np.indices(pixels.shape[:2]) + 0.5
    height, width = pixels.shape[:2]
    edge_distances = [
        np.min(
            [x - b.x1 * width, b.x2 * width - x, y - b.y1 * height, b.y2 * height - y],
            axis=0,
        )
        for b in boxes
    ]
    signed_distance = np.max([*edge_distances, np.full(x.shape, -np.inf)], axis=0)
    is_red = pixels[..., 2] > 127
    assert (
        is_red[signed_distance > blur].all()
        and not is_red[signed_distance < -blur].any()
    )


def test_enhance_dataset(spark, folder):
    selected_ids = {
        row["image_id"]
        for row in folder.sql(files_sql.FILES_PER_JOB_SQL).to_pylist()
        if row["for_enhancement"]
    }
    label_texts = {
        (row.dataset, row.file_path): row.file_text for row in folder["label_files"]
    }
    pixels_by_id = folder.pictures()
    expected = []
    for row in (row for row in folder["image_files"] if row.image_id in selected_ids):
        (split, _, name), text = row.file_path.split("/"), label_texts.get(
            (row.dataset, by_hand.label_path(row.file_path))
        )
        outcome = ("unreadable", None, None)
        if row.image_id in pixels_by_id:
            edges_hash = digest(by_hand.edges(pixels_by_id[row.image_id]))
            label_hash = None if text is None else sha256(text.encode()).hexdigest()
            outcome = (
                "labelled" if label_hash else "unlabelled",
                edges_hash,
                label_hash,
            )
        expected.append((row.image_id, row.dataset, split, name, *outcome))
    assert_same_rows(training.enhance_dataset(spark, folder.path), expected)


def test_enhance_dataset_is_idempotent_and_writes_a_valid_dataset(spark, odd, tmp_path):
    source = Tables(spark, odd.path)
    target = Tables(spark, str(tmp_path))
    for _ in range(2):
        report = datasets.enhance_dataset(
            source["image_files"], source["label_files"], target.root
        )
    pixels_by_id = odd.pictures()
    edge_maps = target["image_files"].filter("file_bytes IS NOT NULL").collect()
    assert len(edge_maps) == report.filter("outcome <> 'unreadable'").count()
    for row in edge_maps:
        edges = by_hand.edges(pixels_by_id[row.image_id])
        assert by_hand.decode(row.file_bytes) == by_hand.map_pixels(
            lambda e: (e, e, e), edges
        )
    assert target["label_files"].exceptAll(source["label_files"]).isEmpty()


def test_job_does_not_overwrite_data_it_did_not_write(spark, tmp_path):
    source = Folder.of(
        tmp_path,
        {"image_files": [(1, "yard", "train/images/a.png", made_up.START_TIME, b"")]},
    )
    tables = Tables(spark, source.path)
    with pytest.raises(FileExistsError):
        datasets.enhance_dataset(
            tables["image_files"], tables["label_files"], source.path
        )
    assert len(source["image_files"]) == 1


def test_every_epoch_is_a_new_permutation(spark, large):
    positions = defaultdict(dict)
    for row in files.assign_batches(spark, large.path).collect():
        assert row.batch_no == row.place // 4
        positions[row.dataset, row.split_name, row.epoch][row.image_id] = row.place
    assert all(
        sorted(order.values()) == list(range(len(order)))
        for order in positions.values()
    )
    assert Counter(
        key for order in positions.values() for key in order
    ) == dict.fromkeys(large.annotations(), 50)
    dataset, split, _ = max(positions, key=lambda key: len(positions[key]))
    orders = [positions[dataset, split, epoch] for epoch in range(1, 51)]
    assert len({tuple(sorted(order, key=order.get)) for order in orders}) == 50
    assert (
        abs(fmean(correlation(list(order), list(order.values())) for order in orders))
        < 0.1
    )


def test_batches_depend_only_on_the_seed(spark, odd, monkeypatch):
    images = Tables(spark, odd.path)["image_files"]
    baseline = set(catalog.assign_batches(images, epochs=2).collect())
    assert set(catalog.assign_batches(images, epochs=2, seed=1).collect()) != baseline
    monkeypatch.setattr(ranking, "BUCKET_ROWS", 3)
    assert (
        set(catalog.assign_batches(images.repartition(5), epochs=2).collect())
        == baseline
    )


def test_build_training_set(spark, folder):
    batches = {
        row.image_id: row
        for row in files.assign_batches(spark, folder.path)
        .filter("epoch = 1")
        .collect()
    }
    expected, pixels_by_id = [], folder.pictures()
    for key, annotations in folder.annotations().items():
        if key in pixels_by_id:
            rgb = by_hand.map_pixels(
                lambda pixel: pixel[::-1], by_hand.resized(pixels_by_id[key])
            )
            mask = by_hand.rasterize_mask(
                annotations, *by_hand.size(pixels_by_id[key]), 256
            )
            summary = (
                len(annotations),
                digest(rgb),
                digest(mask),
                sum(map(bool, by_hand.flat(mask))),
            )
            expected.append(
                (
                    key,
                    batches[key].dataset,
                    batches[key].split_name,
                    batches[key].batch_no,
                    *summary,
                )
            )
    assert_same_rows(training.build_training_set(spark, folder.path), expected)


def test_training_pairs_are_stored_as_floats_partitioned_by_split(spark, odd, tmp_path):
    tables = Tables(spark, odd.path)
    for _ in range(2):
        pairs = datasets.build_training_set(
            tables["image_files"], tables["coco_files"], str(tmp_path), 8, 3
        ).collect()
    assert (
        max(
            Counter(
                (row.dataset, row.split_name, row.batch_no) for row in pairs
            ).values()
        )
        == 3
    )
    for row in pairs:
        expected = (
            np.array(by_hand.resized(odd.pictures()[row.image_id], 8))[..., ::-1] / 255
        )
        assert np.allclose(
            np.frombuffer(row.input_values, "<f4").reshape(8, 8, 3), expected
        )
    assert {path.name for path in tmp_path.glob("pairs/*/")} == {
        "split_name=train",
        "split_name=valid",
    }
    problems = odd.sql(files_sql.COCO_PROBLEMS_SQL)
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/annotations/usable=false").select(
            problems.column_names
        ),
        problems,
    )


def test_augmented_boxes_match_sampled_parameters(spark, folder):
    rows = training.augment_dataset(spark, folder.path).collect()
    labels_by_id = folder.pipes()
    expected = []
    params = {
        row.image_id: (row.flipped, row.zoom, row.shift_x, row.shift_y) for row in rows
    }
    for key in get_augmented_image_datasets(folder):
        flipped, zoom, shift_x, shift_y = params[key]
        labels = [label for label in labels_by_id[key] if label.cx is not None]
        for box in labels:
            x_bounds = [
                1 - x if flipped else x
                for x in (box.cx - box.w / 2, box.cx + box.w / 2)
            ]
            x1, x2 = clip_and_sort(
                *(0.5 + zoom * (x - 0.5) + shift_x for x in x_bounds)
            )
            y1, y2 = clip_and_sort(
                *(
                    0.5 + zoom * (y - 0.5) + shift_y
                    for y in (box.cy - box.h / 2, box.cy + box.h / 2)
                )
            )
            expected.append(
                (
                    key,
                    box.line_no,
                    box.class_id,
                    *params[key],
                    x1,
                    y1,
                    x2,
                    y2,
                    x1 < x2 and y1 < y2,
                )
            )
        if not labels:
            expected.append((key, 0, None, *params[key], *[None] * 5))
    assert_same_rows(rows, expected)


def test_augmentation_parameters_are_uniform_and_independent(spark, large):
    params_df = (
        training.augment_dataset(spark, large.path)
        .select("flipped", "zoom", "shift_x", "shift_y")
        .distinct()
    )
    scaled = (np.array(params_df.collect(), float) - [0, 0.5, -0.1, -0.1]) / [
        1,
        1,
        0.2,
        0.2,
    ]
    assert 0 <= scaled.min() and scaled.max() <= 1
    assert np.allclose(scaled.mean(axis=0), 0.5, atol=0.06) and np.allclose(
        scaled[:, 1:].var(axis=0), 1 / 12, atol=0.01
    )
    assert np.allclose(np.corrcoef(scaled.T), np.eye(4), atol=0.13)


def test_augmented_pixels_align_with_boxes(marked, tmp_path):
    rows = datasets.augment_dataset(
        *marked, str(tmp_path), Augmentation(saturation=0, value=0)
    ).collect()
    assert {row.flipped for row in rows} == {True, False}
    for row in rows:
        pixels = PngCodec().decode(row.out_bytes)
        assert pixels.shape == (40, 80, 3)
        assert_red_matches_boxes(pixels, row.boxes, blur=1.5)


def test_mosaic_tiles(spark, folder):
    rows = training.mosaic_dataset(spark, folder.path).collect()
    labels_by_id = folder.pipes()
    dataset_by_id = get_augmented_image_datasets(folder)
    assert sorted(row[:2] for row in rows) == [
        (key, tile) for key in sorted(dataset_by_id) for tile in range(4)
    ]
    for key, tile, source_id, cut_x, cut_y, n_boxes in rows:
        assert dataset_by_id[source_id] == dataset_by_id[key] and (
            tile > 0 or source_id == key
        )
        assert 0.25 <= cut_x <= 0.75 and 0.25 <= cut_y <= 0.75
        left = cut_x - 0.5 * (tile in (0, 2))
        top = cut_y - 0.5 * (tile in (0, 1))
        n_visible = 0
        for box in (label for label in labels_by_id[source_id] if label.cx is not None):
            x1, x2 = clip_and_sort(
                left + (box.cx - box.w / 2) / 2, left + (box.cx + box.w / 2) / 2
            )
            y1, y2 = clip_and_sort(
                top + (box.cy - box.h / 2) / 2, top + (box.cy + box.h / 2) / 2
            )
            n_visible += x1 < x2 and y1 < y2
        assert n_boxes == n_visible


def test_mosaic_sampling_is_uniform_and_deterministic(spark):
    images = spark.range(3000).selectExpr(
        "id AS image_id", "string(id div 3) AS dataset"
    )
    tiles = sample_mosaic_tiles(images).collect()
    pair_counts = Counter(
        (row.image_id % 3, row.source_id % 3) for row in tiles if row.tile
    )
    assert len(pair_counts) == 9 and all(
        900 < count < 1100 for count in pair_counts.values()
    )
    assert set(sample_mosaic_tiles(images.repartition(5)).collect()) == set(tiles)


def test_mosaic_pixels_align_with_boxes(marked, tmp_path):
    for row in datasets.mosaic_dataset(*marked, str(tmp_path)).collect():
        pixels = PngCodec().decode(row.out_bytes)
        assert pixels.shape == (640, 640, 3)
        assert_red_matches_boxes(
            pixels, [box for tile in row.tiles for box in tile.boxes], blur=3
        )
