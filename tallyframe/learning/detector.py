"""Fine-tune the head of the two-stage detector.

Images are decoded once into region proposals with features and targets. Each epoch sums the gradient and
Hessian over all proposals on the cluster and takes one damped Newton step. Every epoch is validated, logged
and checkpointed, so an interrupted run loses at most one epoch. Only augmentation decodes the images again,
because it is resampled each epoch.
"""

from __future__ import annotations

import csv
import logging
import time
from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.defaults import MATCH_IOU_THRESHOLDS, MIN_PROBABILITY
from tallyframe.functions import paths
from tallyframe.kernels.codec import DEFAULT_CODEC, Codec
from tallyframe.learning.validation import DETECTION_METRICS, evaluate_detector
from tallyframe.models import learned
from tallyframe.models.learned import NUM_REGION_FEATURES, Weights
from tallyframe.operators.augmentation import (
    Augmentation,
    augment_boxes,
    augment_images,
    compose_mosaics,
    sample_mosaic_tiles,
    with_tile_boxes,
)
from tallyframe.operators.catalog import foreground_classes
from tallyframe.operators.groups import to_corner_matrix
from tallyframe.operators.labels import with_label_boxes
from tallyframe.operators.matching import match_detections, ground_truth_in_pixels
from tallyframe.operators.pictures import map_images
from tallyframe.operators.rowwise import to_batch_function
from tallyframe.runtime import exists, materialize, qualify_path, write_file_atomically
from tallyframe.sources.logs import LOG_FIELDS
from tallyframe.sources.storage import read_file

# Stop early after this many epochs without improvement, or once the relative change in loss is within the tolerance.
DETECTOR_PATIENCE = 5
_CONVERGENCE_TOLERANCE = 1e-3

# The Hessian has (features x classes) squared entries, which limits the number of classes per head.
MAX_CLASSES = 100

_WEIGHT_DECAY = 1e-5
_DAMPING = 1e-4
_MAX_STEP = 5.0

_IMAGE_KEY = ["image_id"]
_LOSS_COLUMNS = ("box_loss", "class_loss", "val_box_loss", "val_class_loss")
_LOG_SCHEMA = pa.schema(
    {
        "epoch": pa.int32(),
        **dict.fromkeys([*_LOSS_COLUMNS, *DETECTION_METRICS], pa.float64()),
        "is_best": pa.bool_(),
    }
)

_logger = logging.getLogger(__name__)


def train_detector(
    files: DataFrame,
    label_files: DataFrame,
    classes: DataFrame,
    target: str,
    epochs: int | None = None,
    resume_from: str | None = None,
    codec: Codec = DEFAULT_CODEC,
    patience: int = DETECTOR_PATIENCE,
    augmentation: Augmentation | None = None,
    mosaic_size: int | None = None,
) -> DataFrame:
    """Train on the train split until convergence, early stopping or ``epochs``, and return the full training log.

    Training starts from ``resume_from`` if given, otherwise from ``last.npz`` in ``target``, otherwise from scratch.
    An existing log in ``target`` is appended to. ``best.npz`` is replaced only when validation mAP50-95 improves or,
    if that is unavailable, when the loss decreases. Load either checkpoint with ``RegionDetector``, and
    ``results.csv`` with ``read_training_logs``.

    With ``augmentation``, each epoch also trains on a new random augmentation of every training image. With
    ``mosaic_size``, it also trains on a new mosaic of each image with three others. Logged losses are computed on
    the original images only.
    """
    run = _TrainingRun(files.sparkSession, target)
    weights = _initial_weights(
        classes,
        qualify_path(run.spark, resume_from) if resume_from else run.saved("last.npz"),
    )
    dataset = _TrainingDataset(files, label_files, weights["class_ids"].tolist(), codec)
    images = dataset.unchanged()
    examples = materialize(_with_targets(images))
    val_images = images.where("split_name = 'valid'")

    def evaluate_weights(candidate: Weights) -> tuple[dict, dict]:
        totals = _sum_terms(examples, candidate)
        losses = dict(
            zip(
                _LOSS_COLUMNS,
                [*_mean_losses(totals["train"]), *_mean_losses(totals.get("valid"))],
            )
        )
        return totals, losses | evaluate_detector(val_images, candidate)

    sums = _sum_terms(examples, weights)
    if "train" not in sums:
        return run.table()
    # Re-evaluate the previous best checkpoint, since the data may have changed.
    best_fitness = (
        _fitness(evaluate_weights(_initial_weights(classes, path))[1])
        if (path := run.saved("best.npz"))
        else -np.inf
    )
    first_epoch = run.last_epoch + 1
    for epoch in islice(count(first_epoch), epochs):
        terms = sums["train"]
        for augmented_images in dataset.redrawn(epoch, augmentation, mosaic_size):
            augmented_terms = _sum_terms(_with_targets(augmented_images), weights).get(
                "train", {}
            )
            terms = {
                name: total + augmented_terms.get(name, 0)
                for name, total in terms.items()
            }
        weights = _update_weights(weights, terms)
        prev_loss = _mean_losses(sums["train"])[1]
        sums, metrics = evaluate_weights(weights)
        run.record(epoch, weights, metrics, is_best=_fitness(metrics) > best_fitness)
        best_fitness = max(best_fitness, _fitness(metrics))
        has_plateaued = epoch - max(run.best_epoch, first_epoch - 1) >= patience
        if (
            has_plateaued
            or abs(prev_loss - metrics["class_loss"])
            <= _CONVERGENCE_TOLERANCE * prev_loss
        ):
            break
    return run.table()


class _TrainingRun:
    """Manages the checkpoints and log of a resumable training run."""

    def __init__(self, spark: SparkSession, target: str):
        self.spark = spark
        self._root = qualify_path(spark, target)
        lines = (
            read_file(path).decode().splitlines()
            if (path := self.saved("results.csv"))
            else []
        )
        self._log = [
            {name: float(value) for name, value in row.items() if value}
            for row in csv.DictReader(lines)
        ]
        self._log = [entry | {"epoch": int(entry["epoch"])} for entry in self._log]
        self._began = time.monotonic() - (self._log[-1]["seconds"] if self._log else 0)
        self.best_epoch = (
            int(learned.read_weights(path)["epoch"])
            if (path := self.saved("best.npz"))
            else 0
        )

    @property
    def last_epoch(self) -> int:
        return self._log[-1]["epoch"] if self._log else 0

    def saved(self, filename: str) -> str | None:
        return path if exists(self.spark, path := f"{self._root}/{filename}") else None

    def record(
        self, epoch: int, weights: Weights, metrics: dict, is_best: bool
    ) -> None:
        _logger.info("Epoch %d: %s", epoch, metrics)
        self._log.append(
            {"epoch": epoch, "seconds": time.monotonic() - self._began, **metrics}
        )
        rows = [
            LOG_FIELDS,
            *([entry.get(name) for name in LOG_FIELDS] for entry in self._log),
        ]
        csv_text = "".join(
            ",".join("" if value is None else str(value) for value in row) + "\n"
            for row in rows
        )
        write_file_atomically(
            self.spark, f"{self._root}/results.csv", csv_text.encode()
        )
        for name in ["best.npz", "last.npz"] if is_best else ["last.npz"]:
            write_file_atomically(
                self.spark,
                f"{self._root}/{name}",
                learned.serialize_weights(weights | {"epoch": epoch}),
            )
        if is_best:
            self.best_epoch = epoch

    def table(self) -> DataFrame:
        rows = [
            entry | {"is_best": entry["epoch"] == self.best_epoch}
            for entry in self._log
        ]
        return self.spark.createDataFrame(pa.Table.from_pylist(rows, _LOG_SCHEMA))


def _fitness(metrics: dict) -> float:
    return metrics.get("map50_95", -metrics["class_loss"])


def _initial_weights(classes: DataFrame, resume_from: str | None) -> Weights:
    class_ids = np.array(
        sorted(
            row.class_id for row in foreground_classes(classes).take(MAX_CLASSES + 1)
        ),
        np.int64,
    )
    if not 0 < len(class_ids) <= MAX_CLASSES:
        raise ValueError(
            f"The detector needs between 1 and {MAX_CLASSES} kinds of pipe."
        )
    if resume_from is None:
        head = np.zeros((NUM_REGION_FEATURES, len(class_ids) + 1))
        correction = np.zeros((NUM_REGION_FEATURES, 4))
        return {"class_ids": class_ids, "head": head, "correction": correction}
    weights = learned.read_weights(resume_from)
    if not np.array_equal(weights["class_ids"], class_ids):
        raise ValueError(f"{resume_from} was trained on other classes.")
    return weights


class _TrainingDataset:
    """Readable, labelled train and validation images, with ``proposals`` and ``truths`` in pixel coordinates."""

    def __init__(
        self,
        files: DataFrame,
        label_files: DataFrame,
        class_ids: list[int],
        codec: Codec,
    ):
        image_files = files.where(
            paths.in_split(("train", "valid")) & paths.has_extension()
        )
        self._codec = codec
        self._training = image_files.where(paths.is_augmentation_input()).select(
            "image_id", "file_bytes"
        )
        images = image_files.select("image_id", "dataset", "file_path", "file_bytes")
        known_class_boxes = F.filter("truths", lambda box: box.class_id.isin(class_ids))
        labelled = with_label_boxes(self._propose(images), label_files).where(
            "truths IS NOT NULL"
        )
        self._labelled = materialize(
            labelled.withColumns(
                {"truths": known_class_boxes, "split_name": paths.top_folder()}
            )
        )

    def unchanged(self) -> DataFrame:
        gt_boxes = ground_truth_in_pixels("width", "height").alias("truths")
        return self._labelled.select("image_id", "split_name", "proposals", gt_boxes)

    def redrawn(
        self, seed: int, augmentation: Augmentation | None, mosaic_size: int | None
    ) -> Iterator[DataFrame]:
        """Yield the augmented training images and the mosaics, each only if enabled."""
        labels = self._labelled.where("split_name = 'train'").select(
            "image_id", "dataset", "truths"
        )
        if augmentation:
            augmented = self._propose(
                augment_images(self._training, augmentation, seed, self._codec)
            )
            yield self._with_truths(
                augment_boxes(augmented.join(labels, "image_id")), "boxes"
            )
        if mosaic_size:
            tiles = materialize(
                with_tile_boxes(sample_mosaic_tiles(labels, seed), labels)
            )
            mosaics = self._propose(
                compose_mosaics(self._training, tiles, mosaic_size, self._codec)
            )
            yield self._with_truths(mosaics, "flatten(tiles.boxes)")

    def _propose(self, images: DataFrame) -> DataFrame:
        def extract_proposals(image: np.ndarray) -> dict:
            corners, features = learned.propose_regions(image)
            proposals = [
                (box_no, *box, values)
                for box_no, (box, values) in enumerate(zip(corners.tolist(), features))
            ]
            return {
                "width": image.shape[1],
                "height": image.shape[0],
                "proposals": proposals,
            }

        proposal_type = "struct<box_no: int, x1: double, y1: double, x2: double, y2: double, features: array<double>>"
        output_schema = f"width int, height int, proposals array<{proposal_type}>"
        files = images.withColumnRenamed("out_bytes", "file_bytes")
        return map_images(
            files,
            to_batch_function(extract_proposals),
            output_schema,
            codec=self._codec,
        ).where("readable")

    @staticmethod
    def _with_truths(images: DataFrame, boxes_sql: str) -> DataFrame:
        """Add ``truths`` in pixel coordinates. Boxes are renumbered because a mosaic combines four label files."""
        corners_sql = "box.x1 * width AS x1, box.y1 * height AS y1, box.x2 * width AS x2, box.y2 * height AS y2"
        gt_boxes_sql = f"transform({boxes_sql}, (box, number) -> struct(number AS line_no, box.class_id, {corners_sql})) AS truths"
        return materialize(
            images.selectExpr(
                "image_id", "'train' AS split_name", "proposals", gt_boxes_sql
            )
        )


def _with_targets(images: DataFrame) -> DataFrame:
    """Return one row per proposal, with the class and corners of its matching ground-truth box, if any."""
    proposals = images.select("image_id", "split_name", F.inline("proposals"))
    unscored_proposals = proposals.selectExpr("*", "0L AS class_id", "0D AS conf")
    ground_truth = images.select("image_id", "truths")
    targets = (
        match_detections(
            ground_truth,
            unscored_proposals,
            MATCH_IOU_THRESHOLDS[:1],
            by_class=False,
            keys=_IMAGE_KEY,
        )
        .join(
            ground_truth.select("image_id", F.inline("truths")), ["image_id", "line_no"]
        )
        .selectExpr(
            "image_id", "box_no", "truth_class_id", "array(x1, y1, x2, y2) AS goal"
        )
    )
    return proposals.join(targets, ["image_id", "box_no"], "left")


def _to_matrix(list_array: pa.Array, num_cols: int) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(-1, num_cols)


def _terms(examples: pa.RecordBatch, weights: Weights) -> dict[str, np.ndarray]:
    """Sum the loss, gradient and Hessian of the classification head and the box regression over ``examples``."""
    features = _to_matrix(examples["features"], NUM_REGION_FEATURES)
    is_positive = examples["goal"].is_valid().to_numpy(zero_copy_only=False)
    labels = np.zeros(len(features), np.int64)
    labels[is_positive] = (
        np.searchsorted(
            weights["class_ids"], examples["truth_class_id"].drop_null().to_numpy()
        )
        + 1
    )
    probs = learned.softmax(features @ weights["head"])
    one_hot = np.eye(probs.shape[1])[labels]
    weighted_features = (features[:, :, None] * probs[:, None, :]).reshape(
        len(features), -1
    )
    same_class_mask = np.tile(
        np.eye(probs.shape[1]), (NUM_REGION_FEATURES, NUM_REGION_FEATURES)
    )
    same_class_term = (weighted_features.T @ features).repeat(
        probs.shape[1], axis=1
    ) * same_class_mask

    corners = to_corner_matrix(examples).T[is_positive]
    positive_features = features[is_positive]
    residuals = positive_features @ weights["correction"] - (
        _to_matrix(examples["goal"], 4) - corners
    ) / learned.box_scale(corners)
    return {
        "head_count": np.array(len(features)),
        "head_loss": -(one_hot * np.log(np.maximum(probs, MIN_PROBABILITY))).sum(),
        "head_gradient": features.T @ (probs - one_hot),
        "head_curvature": same_class_term - weighted_features.T @ weighted_features,
        "correction_count": np.array(len(positive_features)),
        "correction_loss": (residuals**2).sum() / 2,
        "correction_gradient": positive_features.T @ residuals,
        "correction_curvature": np.kron(
            positive_features.T @ positive_features, np.eye(4)
        ),
    }


def _sum_terms(
    examples: DataFrame, weights: Weights
) -> dict[str, dict[str, np.ndarray]]:
    """Sum the flattened ``_terms`` over all examples, for each non-empty split."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for split in batch["split_name"].unique():
                for term, values in _terms(
                    batch.filter(pc.equal(batch["split_name"], split)), weights
                ).items():
                    totals[split.as_py(), term] = (
                        totals.get((split.as_py(), term), 0.0) + values.ravel()
                    )
        if totals:
            yield pa.record_batch(
                [*map(list, zip(*totals)), list(totals.values())],
                ["split_name", "term", "values"],
            )

    totals_pdf = (
        examples.mapInArrow(
            sum_partition, "split_name string, term string, values array<double>"
        )
        .select("split_name", "term", F.posexplode("values"))
        .groupBy("split_name", "term", "pos")
        .agg(F.sum("col").alias("total"))
        .toArrow()
        .to_pandas()
    )
    sums = {}
    for (split, term), group in totals_pdf.sort_values("pos").groupby(
        ["split_name", "term"]
    ):
        sums.setdefault(split, {})[term] = group["total"].to_numpy()
    return sums


def _update_weights(weights: Weights, sums: dict[str, np.ndarray]) -> Weights:
    updated = dict(weights)
    for layer in ("head", "correction"):
        params = weights[layer].ravel()
        num_examples = max(sums[f"{layer}_count"].item(), 1)
        gradient = sums[f"{layer}_gradient"] / num_examples + _WEIGHT_DECAY * params
        hessian = sums[f"{layer}_curvature"].reshape(
            len(params), -1
        ) / num_examples + _DAMPING * np.eye(len(params))
        step = np.linalg.solve(hessian, gradient)
        updated[layer] = (params - step / max(1, abs(step).max() / _MAX_STEP)).reshape(
            weights[layer].shape
        )
    return updated


def _mean_losses(sums: dict[str, np.ndarray] | None) -> list[float | None]:
    """Return the mean box loss and class loss, with None for a loss that has no examples."""
    return [
        (
            (sums[f"{layer}_loss"] / sums[f"{layer}_count"]).item()
            if sums and sums[f"{layer}_count"].item()
            else None
        )
        for layer in ("correction", "head")
    ]
