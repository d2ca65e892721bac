"""Tests that evaluate trained models on held-out images, both after fitting and after a save/load round trip."""

from shutil import copytree

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tallyframe.kernels.codec import DEFAULT_CODEC
from tallyframe.learning import calibration, correction, detector, segmenter, thresholds
from tallyframe.models.learned import (
    PixelClassifier,
    RegionDetector,
    serialize_weights,
    read_weights,
    softmax,
)
from tallyframe.operators.augmentation import Augmentation
from tallyframe.operators.counting import CascadeSettings, count_cascade
from tallyframe.operators.inference import detect_objects
from tallyframe.operators.labels import with_label_boxes, with_label_classes
from tallyframe.operators.masks import Foreground
from tallyframe.operators.matching import match_detections, ground_truth_in_pixels
from tallyframe.operators.metrics import mean_average_precision
from tallyframe.queries import counting, training
from tallyframe.queries.boxes_sql import CALL_COUNTS_CTE
from tallyframe.queries.files_sql import FILES_CTE, PIPES_CTE
from tallyframe.queries.quality_sql import BOX_MATCHES_SQL
from tallyframe.queries.training_sql import BEST_THRESHOLDS_SQL
from tallyframe.sources.logs import read_log_files, read_training_logs
from tallyframe.sources.tables import Tables
from tests.support import assert_same_rows


def read(spark, dataset, *table_names):
    return [Tables(spark, dataset.path).balanced(name) for name in table_names]


def load_labelled_calls(spark, dataset):
    return read(
        spark, dataset, "detector_calls", "detections", "image_files", "label_files"
    )


@pytest.fixture(scope="module")
def trained_segmenter(spark, medium, tmp_path_factory):
    model_dir = tmp_path_factory.mktemp("segmenter")
    return (
        model_dir,
        segmenter.train_segmenter(
            *read(spark, medium, "image_files", "coco_files"), str(model_dir)
        ).toPandas(),
    )


@pytest.fixture(scope="module")
def trained_detector(spark, medium, tmp_path_factory):
    model_dir = tmp_path_factory.mktemp("detector")
    inputs = read(spark, medium, "image_files", "label_files", "pipe_classes")
    return (
        model_dir,
        inputs,
        detector.train_detector(*inputs, str(model_dir)).toPandas(),
    )


def test_segmenter_beats_all_background_baseline(trained_segmenter):
    scores = trained_segmenter[1].query("foreground_pixels > 0")
    assert scores.wrong_pixels.sum() <= 0.6 * scores.foreground_pixels.sum()


def test_segmenter_saves_epoch_with_lowest_validation_loss(spark, trained_segmenter):
    model_dir, scores = trained_segmenter
    log = spark.read.csv(f"{model_dir}/log", header=True, inferSchema=True).toPandas()
    assert (
        list(log.epoch_no) == list(range(1, 51))
        and log.loss.iloc[-1] < log.loss.iloc[0]
    )
    assert scores.loss.mean() == pytest.approx(log.val_loss.min(), rel=1e-5)


def test_distributed_epoch_matches_local_computation(spark):
    rng = np.random.default_rng(0)
    cells = rng.choice(40 * 512 * 8, 5000, replace=False)
    pixels = rng.integers(1, 900, 5000)
    counts_df = spark.createDataFrame(
        pa.table({"split_name": ["train"] * 5000, "cell": cells, "pixels": pixels})
    )
    observed = np.bincount(cells, pixels, 512 * 512 * 8).reshape(512, 512, 8)
    expected = {"own": np.zeros((512, 8)), "around": np.zeros((512, 8))}

    def predict_proba():
        return softmax(expected["own"][:, None] + expected["around"])

    epochs = list(segmenter._fit(segmenter._group_by_colour(counts_df), 2))
    assert len(epochs) == 2
    for weights, (loss, _, val_loss, _) in epochs:
        for name, sum_axis in (("own", 1), ("around", 0)):
            predicted = predict_proba() * observed.sum(axis=2, keepdims=True)
            expected[name] += np.log(
                (observed.sum(axis=sum_axis) + 10) / (predicted.sum(axis=sum_axis) + 10)
            )
            assert np.allclose(weights[name], expected[name])
        assert val_loss is None and loss == pytest.approx(
            -(observed * np.log(predict_proba())).sum() / pixels.sum()
        )


def test_segmenter_scores_are_null_without_training_images(spark, odd, tmp_path):
    files_df, coco_files_df = read(spark, odd, "image_files", "coco_files")
    rows = segmenter.train_segmenter(
        files_df.where("file_path LIKE 'valid/%'"), coco_files_df, str(tmp_path)
    ).collect()
    assert any(row.foreground_pixels for row in rows)
    assert {(row.wrong_pixels, row.loss) for row in rows} == {(None, None)}


def test_detector_training_reduces_loss_and_logs_epochs(spark, trained_detector):
    model_dir, _, log = trained_detector
    assert log.class_loss.is_monotonic_decreasing and log.map50.max() > 0.8
    assert log[log.is_best].map50_95.item() == log.map50_95.max()
    saved_log_df = read_training_logs(read_log_files(spark, f"{model_dir}/results.csv"))
    assert_same_rows(
        saved_log_df.select("epoch", "map50_95"),
        zip(log.epoch.tolist(), log.map50_95.tolist()),
    )


def test_epoch_validation_map_approximates_exact_map(trained_detector):
    model_dir, (files_df, label_files_df, classes_df), log = trained_detector
    validation_df = files_df.where(
        "file_path LIKE 'valid/images/%' AND size(split(file_path, '/')) = 3"
    )
    detections_df = detect_objects(
        validation_df, RegionDetector(f"{model_dir}/best.npz"), with_size=True
    ).where("readable")
    labelled_df = (
        with_label_boxes(detections_df, label_files_df)
        .where("truths IS NOT NULL")
        .cache()
    )
    ground_truth_col = ground_truth_in_pixels("img_width", "img_height").alias("truths")
    ground_truth_df = labelled_df.select(
        "image_id", F.lit(0).alias("run"), ground_truth_col
    )
    matches_df = match_detections(
        ground_truth_df,
        labelled_df.select("image_id", F.inline("boxes")),
        keys=["image_id"],
    )
    exact_metrics = (
        mean_average_precision(matches_df, classes_df, ["run"])
        .where("class_name = 'all'")
        .first()
    )
    # Stored boxes are truncated to integer pixel coordinates, but those used in per-epoch validation are not.
    assert log[log.is_best].map50.item() == pytest.approx(exact_metrics.ap50, abs=0.03)


def test_training_resumes_from_last_checkpoint(trained_detector, tmp_path):
    _, inputs, log = trained_detector
    detector.train_detector(*inputs, f"{tmp_path}/first", epochs=1)
    resumed_df = detector.train_detector(
        *inputs,
        f"{tmp_path}/second",
        epochs=1,
        resume_from=f"{tmp_path}/first/last.npz",
    )
    assert resumed_df.first().class_loss == pytest.approx(log.class_loss[1])


def test_training_stops_on_patience_or_convergence(trained_detector):
    log = trained_detector[2]
    patience_exhausted = (
        log.epoch.max() - log[log.is_best].epoch.item() == detector.DETECTOR_PATIENCE
    )
    assert patience_exhausted or log.class_loss.pct_change().abs().iloc[-1] <= 1e-3


def test_flip_augmentation_gives_similar_loss(trained_detector, tmp_path):
    _, inputs, log = trained_detector
    flip_only = Augmentation(flip=1, zoom=0, shift=0, hue=0, saturation=0, value=0)
    loss = (
        detector.train_detector(
            *inputs, str(tmp_path), epochs=1, augmentation=flip_only
        )
        .first()
        .class_loss
    )
    assert loss != log.class_loss[0] and loss == pytest.approx(
        log.class_loss[0], rel=0.05
    )


def test_mosaics_are_regenerated_each_epoch_with_aligned_boxes(
    trained_detector, tmp_path
):
    _, inputs, log = trained_detector
    dataset = detector._TrainingDataset(*inputs[:2], list(range(7)), DEFAULT_CODEC)
    (epoch1_df,), (epoch2_df,) = (dataset.redrawn(epoch, None, 320) for epoch in (1, 2))
    assert (
        epoch1_df.count() == dataset.unchanged().where("split_name = 'train'").count()
    )
    assert (
        epoch1_df.join(epoch2_df, ["image_id", "truths"])
        .where("size(truths) > 0")
        .isEmpty()
    )
    assert (
        detector._with_targets(epoch1_df)
        .selectExpr("avg(int(goal IS NOT NULL))")
        .first()[0]
        > 0.6
    )
    loss = (
        detector.train_detector(*inputs, str(tmp_path), epochs=1, mosaic_size=320)
        .first()
        .class_loss
    )
    assert loss != log.class_loss[0] and loss == pytest.approx(
        log.class_loss[0], rel=0.2
    )


def test_worse_resumed_run_preserves_best_weights_and_history(
    trained_detector, tmp_path
):
    original_dir, inputs, log = trained_detector
    model_dir = copytree(original_dir, tmp_path / "run")
    weights = read_weights(f"{model_dir}/best.npz")
    (tmp_path / "untrained.npz").write_bytes(
        serialize_weights(weights | {"head": 0 * weights["head"]})
    )
    resumed_log = detector.train_detector(
        *inputs, str(model_dir), epochs=1, resume_from=f"{tmp_path}/untrained.npz"
    ).toPandas()
    assert list(resumed_log.epoch) == list(range(1, len(log) + 2)) and resumed_log.iloc[
        :-1
    ].equals(log)
    assert (model_dir / "best.npz").read_bytes() == (
        original_dir / "best.npz"
    ).read_bytes()
    assert (
        (model_dir / "results.csv")
        .read_text()
        .startswith((original_dir / "results.csv").read_text())
    )


def test_trained_cascade_is_at_least_as_accurate_as_colour_baseline(spark, large):
    trained_df = training.train_and_count(spark, large.path)
    baseline_df = counting.cascade_count(spark, large.path).selectExpr(
        "image_id", "final_count AS by_rules"
    )
    counts = trained_df.join(baseline_df, "image_id").toPandas()
    assert len(counts) >= 500
    assert counts.final_count.equals(
        counts.detector_count.where(counts.detector_count > 0, counts.region_count)
    )
    assert (counts.final_count == counts.truth_count).sum() >= (
        counts.by_rules == counts.truth_count
    ).sum()


def test_trained_models_generalize_to_unseen_images(
    trained_segmenter, trained_detector
):
    model_dir, (files_df, label_files_df, _), _ = trained_detector
    unseen_df = with_label_classes(
        files_df.where("file_path LIKE 'type/%'"), label_files_df
    ).where("size(label_classes) > 0")
    models = PixelClassifier(f"{trained_segmenter[0]}/best.npz"), RegionDetector(
        f"{model_dir}/best.npz"
    )
    counts_df = count_cascade(
        unseen_df, *models, CascadeSettings(Foreground(invert=True))
    )
    assert (
        counts_df.selectExpr("median(abs(final_count - size(label_classes)))").first()[
            0
        ]
        <= 1
    )


@pytest.mark.parametrize("tables", ["odd", "medium"])
def test_calibration_minimizes_loss(spark, request, tables):
    dataset = request.getfixturevalue(tables)
    examples = dataset.sql(f"""
        WITH matches AS ({BOX_MATCHES_SQL}), {FILES_CTE}
        SELECT model_name, top_folder, conf::DOUBLE AS conf, (line_no IS NOT NULL)::INT AS hit
        FROM matches JOIN (SELECT DISTINCT call_id, box_no, conf FROM detections) USING (call_id, box_no)
        JOIN detector_calls USING (call_id) JOIN files USING (image_id) WHERE in_split
    """).to_pandas()
    curves = training.calibrate_confidence(spark, dataset.path).collect()
    assert {row.model_name for row in curves} == set(
        examples[examples.top_folder == "train"].model_name
    )
    for model_name, train_boxes, valid_boxes, intercept, slope, brier in curves:
        model_examples = examples[examples.model_name == model_name]
        model_examples = model_examples.assign(
            error=1 / (1 + np.exp(-intercept - slope * model_examples.conf))
            - model_examples.hit
        )
        train = model_examples[model_examples.top_folder == "train"]
        valid = model_examples[model_examples.top_folder == "valid"]
        assert (train_boxes, valid_boxes, brier) == (
            len(train),
            len(valid),
            pytest.approx((valid.error**2).mean()),
        )
        assert [
            train.error.sum(),
            (train.error * train.conf).sum() + slope,
        ] == pytest.approx([0, 0], abs=1e-7)


def test_calibration_handles_single_class_separable_and_outlier_data(spark):
    rows = [
        ("sure", 0.5, 9, 9),
        ("split", 0.1, 10**7, 0),
        ("split", 0.9, 10**7, 10**7),
        ("flat", 0.5, 4, 1),
    ]
    rows += [("wild", 1e6, 1, 1), ("wild", 0.2, 50, 10), ("wild", 0.8, 50, 40)]
    outcomes_df = spark.createDataFrame(
        rows, "model_name string, conf float, boxes bigint, hits bigint"
    ).cache()
    calibrated_df = calibration.with_match_probability(
        outcomes_df, calibration.fit_curves(outcomes_df)
    )
    predicted_hits_df = calibrated_df.groupBy("model_name").agg(
        F.sum(F.col("chance") * F.col("boxes"))
    )
    assert_same_rows(
        predicted_hits_df,
        [("sure", None), ("split", 1e7), ("flat", 1.0), ("wild", 51.0)],
        tolerance=1e-6,
    )
    assert (
        calibrated_df.where("model_name = 'wild' AND conf < 0.5").first().chance < 0.4
    )


def test_saved_thresholds_and_curves_can_be_loaded(spark, odd, tmp_path):
    inputs = load_labelled_calls(spark, odd)
    model_dir = str(tmp_path)
    thresholds_df = thresholds.tune_class_thresholds(
        *inputs, *read(spark, odd, "pipe_classes"), model_dir
    )
    expected = [
        (row.class_id, row.threshold_pct / 100)
        for row in thresholds_df.collect()
        if row.model_name == "alpha"
    ]
    assert_same_rows(thresholds.load_thresholds(spark, model_dir, "alpha"), expected)
    curves_df = calibration.calibrate_confidence(*inputs, model_dir)
    assert_same_rows(
        calibration.load_curves(spark, model_dir),
        curves_df.select("model_name", "intercept", "slope"),
    )


def test_count_correction_beats_threshold_baseline_and_can_be_loaded(
    spark, large, tmp_path
):
    inputs = load_labelled_calls(spark, large)
    result_df = correction.learn_count_correction(*inputs, str(tmp_path))
    baseline_mae, learned_mae = result_df.selectExpr(
        *(f"avg(abs({prefix}_count - truth_count))" for prefix in ("plain", "learned"))
    ).first()
    assert learned_mae <= 0.8 * baseline_mae
    model = correction.load_count_model(spark, str(tmp_path))
    rescored_df = correction.with_learned_count(
        correction.build_count_features(inputs[1]), model
    )
    assert result_df.join(
        rescored_df, ["call_id", "plain_count", "learned_count"], "anti"
    ).isEmpty()


def test_count_correction_falls_back_to_baseline_without_training_data(
    spark, odd, tmp_path
):
    calls_df, detections_df, files_df, label_files_df = load_labelled_calls(spark, odd)
    held_out_df = files_df.where("file_path NOT LIKE 'train/%'")
    result_df = correction.learn_count_correction(
        calls_df, detections_df, held_out_df, label_files_df, str(tmp_path)
    )
    expected = odd.sql(f"""
        WITH {CALL_COUNTS_CTE}, {PIPES_CTE}
        SELECT call_id, count(*), total_pipe, total_pipe AS learned FROM call_counts JOIN pipes USING (image_id)
        WHERE in_split AND top_folder <> 'train' AND call_id IN (SELECT call_id FROM sound) GROUP BY ALL
    """)
    assert_same_rows(result_df, expected)


def test_counting_applies_saved_correction_and_thresholds(spark, odd, tmp_path):
    expected = odd.sql(f"""
        WITH tuned AS ({BEST_THRESHOLDS_SQL}), {CALL_COUNTS_CTE}
        SELECT call_id, total_pipe, count(*) FILTER (conf::DOUBLE >= coalesce(threshold_pct, 34) / 100)
        FROM detector_calls JOIN (SELECT call_id, total_pipe FROM call_counts) USING (call_id)
        LEFT JOIN sound USING (call_id) LEFT JOIN tuned USING (model_name, class_id) GROUP BY ALL
    """)
    counts_df = training.count_corrected(spark, odd.path)
    assert_same_rows(counts_df.drop("corrected_count"), expected)
    learned_df = training.learn_count_correction(spark, odd.path).select(
        "call_id", "learned_count"
    )
    assert_same_rows(
        counts_df.join(learned_df, "call_id", "semi").select(
            "call_id", "corrected_count"
        ),
        learned_df,
    )
    with pytest.raises(AnalysisException, match="model"):
        correction.apply_count_correction(
            *load_labelled_calls(spark, odd)[:2], *[str(tmp_path)] * 3
        )
