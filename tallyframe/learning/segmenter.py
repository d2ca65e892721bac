"""Train the per-pixel classifier.

The model's only input is a pixel's context (its own colour and the surrounding colour), which has fixed
cardinality. One pass over the images therefore aggregates all pixels into counts per context and label, and an
epoch on those counts is exactly equivalent to an epoch on all pixels. The counts stay on the cluster: each epoch
is one Spark job that returns per-colour sums.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.defaults import EPOCHS, MASK_LABELS, MIN_PROBABILITY, SEGMENTER_SIZE
from tallyframe.kernels import canvas
from tallyframe.kernels.codec import DEFAULT_CODEC, Codec
from tallyframe.learning.sums import sum_arrays
from tallyframe.models.base import Scorer, Segmenter, to_channel_order
from tallyframe.models.learned import (
    NUM_COLOURS,
    PixelClassifier,
    Weights,
    serialize_weights,
    pixel_contexts,
    softmax,
)
from tallyframe.operators.groups import flatten_lists
from tallyframe.operators.labels import attach_annotations
from tallyframe.operators.masks import score_mask_pixels
from tallyframe.operators.pictures import map_images
from tallyframe.operators.rowwise import to_batch_function
from tallyframe.plans.datasets import import_annotations
from tallyframe.runtime import (
    qualify_path,
    write_file_atomically,
    repartition_by_keys,
    store,
)
from tallyframe.sources.sinks import write_csv

# Additive smoothing: a pseudocount for each colour and label that keeps the weights of rare colours small.
_PRIOR_PIXELS = 10

_SPLITS = ("train", "valid")
_METRIC_COLUMNS = ("loss", "accuracy", "val_loss", "val_accuracy")
_LOG_SCHEMA = pa.schema(
    {"epoch_no": pa.int32(), **dict.fromkeys(_METRIC_COLUMNS, pa.float64())}
)


def train_segmenter(
    files: DataFrame,
    coco_files: DataFrame,
    target: str,
    epochs: int = EPOCHS,
    codec: Codec = DEFAULT_CODEC,
) -> DataFrame:
    """Train on the train split and return the pixel errors and loss for each validation image.

    Writes per-epoch loss and accuracy to ``log``, and the weights with the lowest validation loss to ``best.npz``
    for use by ``PixelClassifier``. If there are no training images, no model is fitted or scored.
    """
    spark = files.sparkSession
    annotated = attach_annotations(files, import_annotations(coco_files, target))
    counts = store(_group_by_colour(_count_pixels(annotated, codec)), "pixel-counts")
    model = None
    if history := list(_fit(counts, epochs)):
        log = [
            dict(zip(_LOG_SCHEMA.names, (epoch, *metrics)))
            for epoch, (_, metrics) in enumerate(history, 1)
        ]
        write_csv(
            spark.createDataFrame(pa.Table.from_pylist(log, _LOG_SCHEMA)).coalesce(1),
            f"{target}/log",
        )
        best_idx = np.argmin(
            [
                entry["loss" if entry["val_loss"] is None else "val_loss"]
                for entry in log
            ]
        )
        model = PixelClassifier(qualify_path(spark, f"{target}/best.npz"))
        write_file_atomically(
            spark, model.path, serialize_weights(history[best_idx][0])
        )
    return score_segmenter(annotated.filter("split_name = 'valid'"), model, codec)


def score_segmenter(
    annotated: DataFrame, segmenter: Segmenter | None, codec: Codec = DEFAULT_CODEC
) -> DataFrame:
    """Return the foreground pixel count, misclassified pixel count and mean cross-entropy for each readable image."""
    scorer = Scorer(segmenter, Segmenter, annotated.sparkSession) if segmenter else None
    size = segmenter.input_size if segmenter else SEGMENTER_SIZE

    def score_batch(batch: Sequence[tuple]) -> list[dict]:
        masks = [
            canvas.rasterize_mask(boxes, image.shape[1], image.shape[0], size)
            for image, boxes in batch
        ]
        results = [{"foreground_pixels": np.count_nonzero(mask)} for mask in masks]
        for result, mask, probs in zip(
            results, masks, scorer([image for image, _ in batch]) if scorer else ()
        ):
            is_correct, loss = score_mask_pixels(probs, mask)
            result.update(wrong_pixels=np.count_nonzero(~is_correct), loss=loss.mean())
        return results

    images = annotated.select("image_id", "file_bytes", "annotations")
    output_schema = "foreground_pixels bigint, wrong_pixels bigint, loss double"
    scored = map_images(
        images, score_batch, output_schema, ["annotations"], codec=codec
    )
    return scored.filter("readable").drop("readable", "annotations")


def _count_pixels(annotated: DataFrame, codec: Codec) -> DataFrame:
    """Count pixels by split and ``cell``, an encoded (context, label) pair. At most two million rows per split."""

    def count_image_pixels(image: np.ndarray, annotations: list[dict]) -> dict:
        resized = canvas.resize(
            to_channel_order(image, PixelClassifier.channel_order),
            SEGMENTER_SIZE,
            SEGMENTER_SIZE,
        )
        mask = canvas.rasterize_mask(
            annotations, image.shape[1], image.shape[0], SEGMENTER_SIZE
        )
        cells, pixel_counts = np.unique(
            pixel_contexts(resized) * MASK_LABELS + mask, return_counts=True
        )
        return {"cell": cells, "pixels": pixel_counts}

    images = annotated.select("split_name", "file_bytes", "annotations")
    return (
        map_images(
            images,
            to_batch_function(count_image_pixels),
            "cell array<int>, pixels array<bigint>",
            ["annotations"],
            codec=codec,
        )
        .selectExpr("split_name", "inline(arrays_zip(cell, pixels))")
        .groupBy("split_name", "cell")
        .agg(F.sum("pixels").alias("pixels"))
    )


def _group_by_colour(counts: DataFrame) -> DataFrame:
    """Group the counts into one row per pixel colour (``own``), each with at most 8,192 ``cells``."""
    cell_fields_sql = f"split_name = 'valid' AS is_valid, cell % {NUM_COLOURS * MASK_LABELS} AS place, pixels"
    partitioned = repartition_by_keys(
        counts.withColumn("own", F.expr(f"cell div {NUM_COLOURS * MASK_LABELS}")), "own"
    )
    return partitioned.groupBy("own").agg(
        F.expr(f"collect_list(struct({cell_fields_sql})) AS cells")
    )


def _fit(
    counts: DataFrame, epochs: int
) -> Iterator[tuple[Weights, list[float | None]]]:
    """Yield the weights and metrics after each epoch of iterative scaling.

    Iterative scaling matches predicted to observed pixel counts per colour. A single pass computes both the
    current epoch's ``_METRIC_COLUMNS`` and the next epoch's update.
    """
    weights = {
        "own": np.zeros((NUM_COLOURS, MASK_LABELS)),
        "around": np.zeros((NUM_COLOURS, MASK_LABELS)),
    }
    for epoch in range(epochs + 1):
        sums = sum_arrays(counts, partial(_epoch_terms, weights))
        if "train" not in sums:
            return
        if epoch:
            metrics = {
                split: (sums[split][1:] / sums[split][0]).tolist()
                for split in _SPLITS
                if split in sums
            }
            yield weights, [*metrics["train"], *metrics.get("valid", [None, None])]
        step, observed, predicted = (
            sums[name].reshape(NUM_COLOURS, -1)
            for name in ("step", "observed", "predicted")
        )
        weights = {
            "own": weights["own"] + step,
            "around": weights["around"] + _smoothed_log_ratio(observed, predicted),
        }


def _epoch_terms(
    weights: Weights, colours: pa.RecordBatch
) -> Iterator[tuple[str, np.ndarray]]:
    """Yield the contributions of a batch of pixel colours to the epoch's sums.

    Each row holds all the counts for its colour, so that colour's weight update (``step``) is computed locally.
    The ``predicted`` counts per surrounding colour then use the updated weights. Also yields the pixel count,
    total loss and number of correctly classified pixels for each split.
    """
    for row_idx, colour in enumerate(colours["own"].to_pylist()):
        cells, _ = flatten_lists(colours["cells"][row_idx : row_idx + 1])
        pixel_counts = np.zeros((len(_SPLITS), NUM_COLOURS * MASK_LABELS))
        pixel_counts[
            cells["is_valid"].to_numpy().astype(int), cells["place"].to_numpy()
        ] = cells["pixels"].to_numpy()
        pixel_counts = pixel_counts.reshape(len(_SPLITS), NUM_COLOURS, -1)
        probs = softmax(weights["own"][colour] + weights["around"])
        for split, counts in zip(_SPLITS, pixel_counts):
            if counts.any():
                loss = -(counts * np.log(np.maximum(probs, MIN_PROBABILITY))).sum()
                yield split, np.array(
                    [
                        counts.sum(),
                        loss,
                        counts[np.arange(NUM_COLOURS), probs.argmax(axis=1)].sum(),
                    ]
                )

        observed = pixel_counts[0]
        context_totals = pixel_counts[0].sum(axis=1, keepdims=True)
        step = np.zeros_like(weights["own"])
        step[colour] = _smoothed_log_ratio(
            observed.sum(axis=0), (probs * context_totals).sum(axis=0)
        )
        predicted = (
            softmax(weights["own"][colour] + step[colour] + weights["around"])
            * context_totals
        )
        yield from {"step": step, "observed": observed, "predicted": predicted}.items()


def _smoothed_log_ratio(observed: np.ndarray, predicted: np.ndarray) -> np.ndarray:
    return np.log((observed + _PRIOR_PIXELS) / (predicted + _PRIOR_PIXELS))
