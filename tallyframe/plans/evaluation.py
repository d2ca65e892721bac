"""Jobs that measure each counting method's exact-match accuracy on the images in the class folders.

Images are scored in the partitions that read them, and only their counts are joined to the labels. Scoring the
few unlabelled images is far cheaper than shuffling every image to filter them out first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.defaults import DIRECT_CONFIDENCE, SEED
from tallyframe.functions import paths
from tallyframe.functions.encoding import file_format
from tallyframe.functions.scalars import uniform
from tallyframe.kernels.codec import DEFAULT_CODEC, Codec
from tallyframe.models.base import Detector, Segmenter
from tallyframe.operators import accuracy, catalog
from tallyframe.operators.counting import (
    CascadeSettings,
    count_cascade,
    count_direct,
    replay_cascade,
)
from tallyframe.operators.pictures import with_readable
from tallyframe.runtime import materialize, repartition_by_keys
from tallyframe.sources.sinks import write_table

SAMPLE_SIZE = 100

_IMAGE_COLUMNS = ("image_id", "dataset", "file_path", "class_id")


def _nullify_unclassified_images(images: DataFrame) -> DataFrame:
    """Set ``file_bytes`` to null for files with no class, so they stay in the report but are not scored."""
    content = F.expr("IF(class_id IS NOT NULL, file_bytes, NULL) AS file_bytes")
    return images.select(
        *_IMAGE_COLUMNS, file_format("file_bytes").alias("file_format"), content
    )


def _with_skip_reasons(scored: DataFrame, label_files: DataFrame) -> DataFrame:
    return accuracy.mark_unreadable_skipped(
        accuracy.with_skip_reason(scored, label_files)
    )


def _build_image_outcomes(
    scored: DataFrame, label_files: DataFrame, **counts: str
) -> DataFrame:
    """Return each image's outcome. ``file_format`` distinguishes unsupported image formats from non-image files."""
    return _with_skip_reasons(scored, label_files).selectExpr(
        *(*_IMAGE_COLUMNS, "file_format", "label_state", "truth_count", "skip_reason"),
        *(
            f"IF(skip_reason IS NULL, bigint({count}), NULL) AS {name}"
            for name, count in counts.items()
        ),
        "predicted_count = truth_count AS correct",
    )


def eligible_images(
    files: DataFrame,
    label_files: DataFrame,
    classes: DataFrame,
    codec: Codec = DEFAULT_CODEC,
) -> DataFrame:
    """Return each image's ground-truth count and skip reason, as a dry run of ``evaluate_cascade``."""
    images = _nullify_unclassified_images(catalog.cascade_images(files, classes)).drop(
        "file_format"
    )
    return _with_skip_reasons(with_readable(images, codec), label_files)


def evaluate_direct(
    files: DataFrame,
    label_files: DataFrame,
    classes: DataFrame,
    target: str,
    detector: Detector,
    threshold: float = DIRECT_CONFIDENCE,
    codec: Codec = DEFAULT_CODEC,
) -> DataFrame:
    """Write and return the direct method's per-class ``accuracy``.

    Also writes each image's ground truth, prediction and outcome, or its skip reason, to ``images``,
    and the classes for which a dataset has no folder to ``missing_folders``.
    """
    images = _nullify_unclassified_images(catalog.direct_images(files, classes))
    scored = count_direct(images, detector, threshold, own_class_only=True, codec=codec)
    outcomes = _build_image_outcomes(scored, label_files, predicted_count="total_pipe")
    outcomes = write_table(outcomes, f"{target}/images").filter("skip_reason IS NULL")
    write_table(
        catalog.find_missing_class_folders(files, classes), f"{target}/missing_folders"
    )
    return write_table(
        accuracy.accuracy_by_class(outcomes, classes), f"{target}/accuracy"
    )


def evaluate_cascade(
    files: DataFrame,
    label_files: DataFrame,
    classes: DataFrame,
    target: str,
    segmenter: Segmenter,
    detector: Detector,
    settings: CascadeSettings = CascadeSettings(),
    codec: Codec = DEFAULT_CODEC,
) -> DataFrame:
    """Write and return the cascade's per-class ``accuracy``.

    Also writes each image's outcome or skip reason to ``images``, the evaluated images sorted by class
    and file name to ``report``, and the folders that match no class to ``unmatched_folders``.
    """
    images = _nullify_unclassified_images(catalog.cascade_images(files, classes))
    scored = count_cascade(images, segmenter, detector, settings, codec)
    counts = {
        "detector_count": "detector_count",
        "region_count": "region_count",
        "predicted_count": "final_count",
    }
    outcomes = write_table(
        _build_image_outcomes(scored, label_files, **counts), f"{target}/images"
    ).filter("skip_reason IS NULL")
    report = outcomes.select(
        *_IMAGE_COLUMNS, "truth_count", "predicted_count", "correct"
    )
    write_table(accuracy.sort_for_report(report), f"{target}/report")
    unmatched = catalog.resolve_classes(files, classes).filter("loose_class_id IS NULL")
    write_table(
        unmatched.select("dataset", "folder", "files"), f"{target}/unmatched_folders"
    )
    return write_table(
        accuracy.accuracy_by_class(outcomes, classes), f"{target}/accuracy"
    )


def evaluation_report(
    outputs: DataFrame,
    files: DataFrame,
    label_files: DataFrame,
    classes: DataFrame,
    target: str,
    settings: CascadeSettings = CascadeSettings(),
) -> DataFrame:
    """Replay the recorded cascade and write each image's outcome to ``report``, sorted by class and file name."""
    counts = replay_cascade(outputs, settings).select("image_id", "final_count")
    outcomes = counts.join(
        accuracy.cascade_ground_truth(files, label_files, classes), "image_id"
    )
    evaluated = materialize(
        outcomes.selectExpr("*", "final_count = truth_count AS correct")
    )
    return write_table(accuracy.sort_for_report(evaluated), f"{target}/report")


def compare_methods(
    files: DataFrame,
    label_files: DataFrame,
    classes: DataFrame,
    segmenter: Segmenter,
    detector: Detector,
    codec: Codec = DEFAULT_CODEC,
) -> DataFrame:
    """Compare the direct and cascade methods' correctness per class, on the images that both evaluate."""
    images = catalog.direct_images(files.filter(paths.for_cascade()), classes).select(
        *_IMAGE_COLUMNS, "file_bytes"
    )
    direct = count_direct(
        images.selectExpr("*", "file_bytes AS original"),
        detector,
        own_class_only=True,
        codec=codec,
    )
    cascade_input = direct.filter("readable").selectExpr(
        *_IMAGE_COLUMNS, "total_pipe", "original AS file_bytes"
    )
    scored = _with_skip_reasons(
        count_cascade(cascade_input, segmenter, detector, codec=codec), label_files
    ).filter("skip_reason IS NULL")
    conditions = {
        "images": "true",
        "both_right": "total_pipe = truth_count AND final_count = truth_count",
        "only_direct": "total_pipe = truth_count AND final_count <> truth_count",
        "only_cascade": "total_pipe <> truth_count AND final_count = truth_count",
        "both_wrong": "total_pipe <> truth_count AND final_count <> truth_count",
        "same_count": "total_pipe = final_count",
    }
    counts = scored.groupBy("class_id").agg(
        *(
            F.expr(f"count_if({condition}) AS {name}")
            for name, condition in conditions.items()
        )
    )
    return (
        catalog.foreground_classes(classes)
        .select("class_id")
        .join(counts, "class_id", "left")
        .fillna(0)
    )


def sampled_accuracy(
    files: DataFrame,
    label_files: DataFrame,
    classes: DataFrame,
    target: str,
    segmenter: Segmenter,
    detector: Detector,
    sample_size: int = SAMPLE_SIZE,
    seed: int = SEED,
    codec: Codec = DEFAULT_CODEC,
) -> DataFrame:
    """Estimate the cascade's per-class accuracy from a uniform sample of each class, written to ``sample``.

    Sampling uses only paths and labels. The sampled ids, at most ``sample_size`` per class, are pushed down
    as a scan filter, so only the sampled images are shuffled and scored.
    """
    population = materialize(accuracy.cascade_ground_truth(files, label_files, classes))
    sample_window = Window.partitionBy("class_id").orderBy(
        uniform(seed, "sample", "image_id"), "image_id"
    )
    sampled = materialize(
        population.withColumn("draw", F.row_number().over(sample_window)).filter(
            f"draw <= {sample_size}"
        )
    )
    is_sampled = F.col("image_id").isin(
        sampled.select("image_id").toArrow()["image_id"].to_pylist()
    )
    images = files.filter(paths.for_cascade() & is_sampled).select(
        "image_id", "file_bytes"
    )
    images = images.join(F.broadcast(sampled), "image_id")
    scored = count_cascade(
        repartition_by_keys(images, "image_id"), segmenter, detector, codec=codec
    )
    outcomes = write_table(
        scored.selectExpr(
            *sampled.columns,
            "readable",
            "final_count",
            "final_count = truth_count AS correct",
        ),
        f"{target}/sample",
    )
    class_counts = outcomes.groupBy("class_id").agg(
        F.expr("count(*) AS sampled"),
        F.expr("count_if(readable) AS evaluated"),
        F.expr("count_if(correct) AS correct"),
    )
    return (
        catalog.foreground_classes(classes)
        .select("class_id")
        .join(
            population.groupBy("class_id").agg(F.expr("count(*) AS population")),
            "class_id",
            "left",
        )
        .join(class_counts, "class_id", "left")
        .fillna(0)
        .selectExpr("*", "try_divide(100 * correct, evaluated) AS accuracy_pct")
    )
