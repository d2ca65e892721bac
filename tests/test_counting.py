"""Tests that compare the counting and evaluation jobs with reference implementations."""

from base64 import b64decode

from tallyframe.models.colour import BrightnessSegmenter, ColourDetector
from tallyframe.plans import counting as jobs
from tallyframe.plans import evaluation
from tallyframe.queries import counting, files
from tallyframe.sources.tables import Tables
from tests import by_hand, made_up
from tests.support import Folder, assert_same_rows, to_tuples

MODELS = (BrightnessSegmenter(), ColourDetector())


def load_class_folder_tables(spark, folder):
    return [
        Tables(spark, folder.path)[name]
        for name in ("image_files", "label_files", "pipe_classes")
    ]


def compute_direct_outcomes(folder) -> dict[int, tuple]:
    """Map each evaluated image ID to its class, ground-truth count and predicted count."""
    pixels_by_id = folder.pictures()
    return {
        i.image_id: (
            i.exact_class,
            i.exact_truth,
            by_hand.count_direct(pixels_by_id[i.image_id], i.exact_class)[0],
        )
        for i in folder.class_images()
        if i.exact_truth and i.image_id in pixels_by_id
    }


def compute_cascade_outcomes(folder) -> dict[int, tuple]:
    pixels_by_id = folder.pictures()
    return {
        i.image_id: (
            i.loose_class,
            i.loose_truth,
            by_hand.count_cascade(pixels_by_id[i.image_id])[-1],
        )
        for i in folder.class_images()
        if i.is_direct_child and i.loose_truth and i.image_id in pixels_by_id
    }


def accuracy(folder, outcomes):
    for class_id, name in folder.kinds().items():
        correct = [
            truth == predicted
            for image_class, truth, predicted in outcomes.values()
            if image_class == class_id
        ]
        yield class_id, name, len(correct), sum(correct), (
            100 * sum(correct) / len(correct) if correct else None
        )


def test_count_objects(spark, folder):
    expected = []
    for record in folder.records():
        status, image = by_hand.parse_request(record.msg_value)
        if status == "accepted":
            pixels = by_hand.decode(by_hand.payload(image, strip_header=True))
            expected.append(
                (record.msg_partition, record.msg_offset, *by_hand.count_direct(pixels))
            )
    assert_same_rows(counting.count_objects(spark, folder.path), expected)


def test_count_class_objects(spark, folder):
    pixels_by_id = folder.pictures()
    expected = [
        (
            image.image_id,
            image.exact_class,
            *by_hand.count_direct(pixels_by_id.get(image.image_id), image.exact_class),
        )
        for image in folder.class_images()
        if image.exact_class is not None
    ]
    assert_same_rows(counting.count_class_objects(spark, folder.path), expected)


def test_cascade_count(spark, folder):
    expected = [
        (image_id, *by_hand.count_cascade(pixels))
        for image_id, pixels in folder.pictures().items()
    ]
    assert_same_rows(counting.cascade_count(spark, folder.path), expected)


def test_detections_are_merged_when_count_exceeds_fifty(spark, tmp_path):
    def make_pipe_image(n_pipes):
        """Return a BMP with 17 pipes per row, with centres exactly 20 pixels apart within rows and 21 between rows."""

        def pixel_colour(x, y):
            is_pipe = (
                8 <= x % 20 < 14
                and 8 <= y % 21 < 14
                and y // 21 * 17 + x // 20 < n_pipes
            )
            return (0, 0, 255) if is_pipe else (0, 0, 0)

        return made_up.bmp(by_hand.make_grid(340, 63, pixel_colour))

    rows = [
        (
            n_pipes,
            "yard",
            f"{n_pipes}.bmp",
            made_up.START_TIME,
            make_pipe_image(n_pipes),
        )
        for n_pipes in (0, 50, 51)
    ]
    counts = counting.cascade_count_merged(
        spark, Folder.of(tmp_path, {"image_files": rows}).path
    )
    expected = [
        (0, 0, False, 0, 0, 0),
        (50, 50, False, 50, 50, 50),
        (51, 51, True, 3, 51, 3),
    ]
    assert_same_rows(counts.drop("roi_x1", "roi_y1", "roi_x2", "roi_y2"), expected)


def test_preview_detections(spark, folder):
    expected = [
        (
            image_id,
            len(by_hand.detect(pixels)),
            by_hand.digest(by_hand.draw_boxes(pixels, by_hand.detect(pixels))[0]),
        )
        for image_id, pixels in folder.pictures().items()
    ]
    assert_same_rows(counting.preview_detections(spark, folder.path), expected)


def test_count_brightened(spark, folder):
    expected = [
        (
            image_id,
            len(by_hand.detect(pixels)),
            len(by_hand.detect(by_hand.brightened(pixels))),
        )
        for image_id, pixels in folder.pictures().items()
    ]
    assert_same_rows(counting.count_brightened(spark, folder.path), expected)


def test_eligible_images(spark, folder):
    def get_skip_reason(image):
        checks = {
            "unknown_folder": image.loose_class is not None,
            "no_label": image.is_labelled,
            "no_truth": image.loose_truth,
            "unreadable": image.image_id in pixels_by_id,
        }
        return next((name for name, passed in checks.items() if not passed), None)

    pixels_by_id = folder.pictures()
    images = [image for image in folder.class_images() if image.is_direct_child]
    expected = [
        (image.image_id, image.loose_class, image.loose_truth, get_skip_reason(image))
        for image in images
    ]
    assert_same_rows(files.eligible_images(spark, folder.path), expected)


def test_evaluate_direct(spark, folder):
    assert_same_rows(
        counting.evaluate_direct(spark, folder.path),
        accuracy(folder, compute_direct_outcomes(folder)),
    )


def test_evaluate_cascade(spark, folder):
    assert_same_rows(
        counting.evaluate_cascade(spark, folder.path),
        accuracy(folder, compute_cascade_outcomes(folder)),
    )


def test_compare_methods(spark, folder):
    direct = compute_direct_outcomes(folder)
    cascade = compute_cascade_outcomes(folder)
    expected = []
    for class_id in folder.kinds():
        common = [
            (*direct[key][1:], cascade[key][2])
            for key in direct.keys() & cascade
            if direct[key][0] == class_id
        ]
        correct = [(a == truth, b == truth) for truth, a, b in common]
        contingency_counts = [
            correct.count((a, b)) for a in (True, False) for b in (True, False)
        ]
        expected.append(
            (
                class_id,
                len(common),
                *contingency_counts,
                sum(a == b for _, a, b in common),
            )
        )
    assert_same_rows(counting.compare_methods(spark, folder.path), expected)


def test_sampling_the_whole_population_matches_full_evaluation(spark, folder):
    eligible = [
        i.loose_class
        for i in folder.class_images()
        if i.is_direct_child and i.loose_truth
    ]
    full_accuracy = accuracy(folder, compute_cascade_outcomes(folder))
    expected = [
        (key, eligible.count(key), eligible.count(key), *rest)
        for key, _, *rest in full_accuracy
    ]
    assert_same_rows(counting.sampled_accuracy(spark, folder.path), expected)


def test_sample_depends_only_on_the_seed(spark, odd, tmp_path):
    images, *other_tables = load_class_folder_tables(spark, odd)

    def sample_ids(images, seed):
        result = evaluation.sampled_accuracy(
            images, *other_tables, str(tmp_path), *MODELS, sample_size=2, seed=seed
        )
        assert all(row.sampled == min(row.population, 2) for row in result.collect())
        return sorted(
            to_tuples(spark.read.parquet(f"{tmp_path}/sample").select("image_id"))
        )

    assert (
        sample_ids(images, 0)
        == sample_ids(images.repartition(5), 0)
        != sample_ids(images, 1)
    )


def test_counts_are_stored_with_output_image_and_captions(spark, odd, tmp_path):
    rows = jobs.count_objects(
        Tables(spark, odd.path)["count_requests"], str(tmp_path), ColourDetector()
    ).collect()
    assert any(row.total_pipe > 1 for row in rows)
    for row in (row for row in rows if row.readable):
        assert (
            by_hand.digest(by_hand.decode(b64decode(row.out_image, validate=True)))
            == row.out_sha256
        )
        captions = [
            f"Count: {n}, Class: {box.class_id}, Conf: {box.conf:.2f}"
            for n, box in enumerate(row.boxes, 1)
        ]
        assert [box.full_caption for box in row.boxes] == captions and len(
            captions
        ) == row.total_pipe


def test_class_thresholds_override_the_default(spark, odd, tmp_path):
    images, _, classes = load_class_folder_tables(spark, odd)
    thresholds = spark.createDataFrame([(0, 1.01)], "class_id bigint, threshold double")
    counts = jobs.count_class_objects(
        images, classes, str(tmp_path), ColourDetector(), class_thresholds=thresholds
    )
    totals = dict(counts.groupBy("class_id").sum("total_pipe").collect())
    assert totals[0] == 0 < totals[1]


def test_cascade_reports_unreadable_files(spark, odd, tmp_path):
    jobs.cascade_count(Tables(spark, odd.path)["image_files"], str(tmp_path), *MODELS)
    unreadable_ids = {row.image_id for row in odd["image_files"]} - set(odd.pictures())
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/counts/outcome=unreadable").select("image_id"),
        zip(unreadable_ids),
    )


def test_evaluations_write_reports(spark, odd, tmp_path):
    def read_output(name):
        return spark.read.parquet(f"{tmp_path}/{name}")

    for _ in range(2):
        evaluation.evaluate_direct(
            *load_class_folder_tables(spark, odd),
            f"{tmp_path}/direct",
            ColourDetector(),
        )
    evaluation.evaluate_cascade(
        *load_class_folder_tables(spark, odd), f"{tmp_path}/cascade", *MODELS
    )

    outcome_columns = ["image_id", "class_id", "truth_count", "predicted_count"]
    evaluated_df = (
        read_output("direct/images")
        .filter("skip_reason IS NULL")
        .select(outcome_columns)
    )
    assert_same_rows(
        evaluated_df,
        [(key, *rest) for key, rest in compute_direct_outcomes(odd).items()],
    )
    assert ("yard", "Unused") in to_tuples(
        read_output("direct/missing_folders").select("dataset", "class_name")
    )
    report_df = read_output("cascade/report").select(outcome_columns)
    assert_same_rows(
        report_df, [(key, *rest) for key, rest in compute_cascade_outcomes(odd).items()]
    )
    part_files = sorted((tmp_path / "cascade/report").glob("part-*"))
    sort_keys = [
        row
        for part in part_files
        for row in to_tuples(
            spark.read.parquet(str(part)).select("class_id", "file_name")
        )
    ]
    assert sort_keys == sorted(sort_keys)
    unmatched_folders = {
        row.folder for row in read_output("cascade/unmatched_folders").collect()
    }
    assert unmatched_folders == {"Bore 10", "background", "unsorted"}
