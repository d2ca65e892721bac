"""End-to-end evaluation of each version of a detector's weights on the holdout splits: precision, recall and mAP."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.defaults import MAX_DETECTIONS
from tallyframe.functions import paths
from tallyframe.functions.boxes import passes_direct
from tallyframe.kernels.codec import DEFAULT_CODEC, Codec
from tallyframe.models.base import Detector
from tallyframe.models.weights import DistributedWeights, distribute_weights
from tallyframe.operators import matching, metrics
from tallyframe.operators.detections import filter_valid_boxes
from tallyframe.operators.labels import with_label_state
from tallyframe.plans.recording import record_detections
from tallyframe.runtime import materialize, store
from tallyframe.sources.sinks import write_table
from tallyframe.sources.tables import Tables

HOLDOUT_SPLITS = ("valid", "test")


def validate_weights(
    files: DataFrame,
    label_files: DataFrame,
    classes: DataFrame,
    weights_path: str,
    loader: Callable[[DistributedWeights], Detector],
    target: str,
    splits: Sequence[str] = HOLDOUT_SPLITS,
    codec: Codec = DEFAULT_CODEC,
) -> DataFrame:
    """Score the labelled images in ``splits`` with the current weights, and report on all recorded versions.

    ``loader`` (e.g. ``OnnxDetector``) builds a detector from a snapshot of the weights. Calls are recorded in the
    target with the weights' digest as ``model_name``, so each version scores an image only once and versions stay
    separate. Writes the result of ``build_version_report`` to ``report``, and skipped images to ``unlabelled``
    and ``unreadable``.
    """
    weights = distribute_weights(files.sparkSession, weights_path)
    holdout_files = files.filter(paths.in_split(splits))
    label_states = materialize(with_label_state(holdout_files, label_files))
    is_labelled = F.col("label_state").isin("empty", "present")
    write_table(label_states.filter(~is_labelled), f"{target}/unlabelled")
    options = {"only": label_states.filter(is_labelled), "max_boxes": MAX_DETECTIONS}
    record_detections(
        holdout_files,
        target,
        loader(weights),
        weights.sha256,
        datetime.now(UTC),
        codec,
        **options,
    )
    report = build_version_report(
        Tables(files.sparkSession, target), files, label_files, classes
    )
    return write_table(report, f"{target}/report")


def build_version_report(
    tables: Tables, files: DataFrame, label_files: DataFrame, classes: DataFrame
) -> DataFrame:
    """Compute precision, recall and average precision per weights version, split and class, with an ``all`` rollup.

    All metrics share one matching pass. Boxes are matched in descending confidence order, so the low-confidence boxes
    excluded from precision and recall cannot take a ground-truth match from a higher-confidence box.
    """
    calls = tables["detector_calls"]
    group_keys = list(metrics.FOLDER_KEYS)
    labelled_calls = matching.get_labelled_calls(calls, files, label_files)
    matches = store(
        matching.match_detections(
            labelled_calls, filter_valid_boxes(tables["detections"], truncate=False)
        ),
        "matches",
    )
    passes_threshold = passes_direct()
    thresholded_matches = matches.withColumns(
        {
            "box_no": F.when(passes_threshold, F.col("box_no")),
            "hits": F.when(passes_threshold, F.col("hits")).otherwise(0),
        }
    )
    calls_with_folder = calls.join(
        files.select("image_id", paths.top_folder().alias("top_folder")), "image_id"
    )
    metric_columns = (
        "calls",
        "truths",
        "boxes",
        "hits",
        "box_precision",
        "box_recall",
        "ap50",
        "ap50_95",
    )
    return (
        metrics.precision_recall(thresholded_matches, classes)
        .join(
            metrics.mean_average_precision(matches, classes).drop("truths"),
            [*group_keys, "class_name"],
        )
        .join(
            calls_with_folder.groupBy(group_keys).agg(F.count("*").alias("calls")),
            group_keys,
        )
        .selectExpr(
            "model_name AS weights_sha256", "top_folder", "class_name", *metric_columns
        )
    )
