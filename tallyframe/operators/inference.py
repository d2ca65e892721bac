"""Batch inference on image DataFrames with user-supplied models."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyframe.functions.boxes import MAX_COORDINATE
from tallyframe.kernels.codec import DEFAULT_CODEC, Codec
from tallyframe.models.base import Detections, Detector, Scorer, Segmenter
from tallyframe.operators.pictures import OutputFormat, map_images
from tallyframe.operators.rowwise import to_batch_function, map_rows

BOXES_TYPE = "array<struct<box_no: int, class_id: bigint, conf: double, x1: int, y1: int, x2: int, y2: int>>"


def to_boxes(detections: Detections) -> list[tuple]:
    """Convert a detector's valid boxes to a ``BOXES_TYPE`` value, truncating corners toward zero."""
    conf = np.asarray(detections.conf, np.float64)
    corners = np.asarray(detections.corners).reshape(-1, 4)
    valid_indices = np.flatnonzero(
        np.isfinite(conf) & (abs(corners) <= MAX_COORDINATE).all(axis=1)
    )
    fields = [
        valid_indices,
        np.asarray(detections.class_id, np.int64)[valid_indices],
        conf[valid_indices],
        *corners[valid_indices].astype(np.int32).T,
    ]
    return list(zip(*(field.tolist() for field in fields)))


def detect_objects(
    df: DataFrame,
    detector: Detector,
    preprocess: Callable[[np.ndarray], np.ndarray] | None = None,
    deliver: OutputFormat = OutputFormat.NOTHING,
    codec: Codec = DEFAULT_CODEC,
    with_size: bool = False,
    isolate: bool = False,
) -> DataFrame:
    """Run the detector on each image, after ``preprocess`` if given, and add all detected ``boxes``.

    The output image is the one passed to the detector. ``with_size`` adds its ``img_width`` and ``img_height``.
    With ``isolate``, an image on which the detector fails gets a ``failure`` value instead of boxes.
    """
    scorer = Scorer(detector, Detector, df.sparkSession)

    def detect_batch(batch: Sequence[tuple]) -> list[dict]:
        images = [preprocess(image) if preprocess else image for (image,) in batch]
        return [
            {
                "picture": image,
                "boxes": to_boxes(detections),
                "img_width": image.shape[1],
                "img_height": len(image),
            }
            for image, detections in zip(images, scorer(images), strict=True)
        ]

    added_schema = f"boxes {BOXES_TYPE}" + (
        ", img_width int, img_height int" if with_size else ""
    )
    return map_images(
        df, detect_batch, added_schema, deliver=deliver, codec=codec, isolate=isolate
    )


def _compute_label_stats(probs: np.ndarray) -> Iterator[tuple[int, int, float]]:
    planes = np.ascontiguousarray(np.moveaxis(probs, -1, 0))
    max_probs, unassigned = planes.max(axis=0), True
    for label, plane in enumerate(planes):
        is_argmax = (plane == max_probs) & unassigned
        unassigned = unassigned & ~is_argmax
        yield label, np.count_nonzero(is_argmax), plane.mean(dtype=np.float64)


def segment_images(
    df: DataFrame,
    segmenter: Segmenter,
    codec: Codec = DEFAULT_CODEC,
    packed: bool = False,
) -> DataFrame:
    """Add ``labels``: for each label, the number of pixels where it is the argmax and its mean probability.

    Also adds the full probability map, using the ``softmax_maps`` columns. If ``packed``, ``packed_probs`` replaces ``probs``:
    the same little-endian float32 values in one Zstandard frame, which avoids per-element overhead in Spark.
    """
    scorer = Scorer(segmenter, Segmenter, df.sparkSession)

    def summarize(image: np.ndarray, probs: np.ndarray) -> dict:
        flat_probs = probs.astype("<f4", order="C").ravel()
        return {
            "labels": list(_compute_label_stats(probs)),
            "img_width": image.shape[1],
            "img_height": image.shape[0],
            "map_size": len(probs),
            **(
                {"packed_probs": pa.compress(flat_probs, "zstd", asbytes=True)}
                if packed
                else {"probs": flat_probs}
            ),
        }

    def segment_batch(batch: Sequence[tuple]) -> list[dict]:
        images = [image for (image,) in batch]
        return list(map(summarize, images, scorer(images)))

    labels_ddl = (
        "labels array<struct<mask_label: int, pixels: bigint, mean_prob: double>>"
    )
    probs_ddl = "packed_probs binary" if packed else "probs array<float>"
    return map_images(
        df,
        segment_batch,
        f"{labels_ddl}, img_width int, img_height int, map_size int, {probs_ddl}",
        codec=codec,
    )


def unpack_probabilities(maps_df: DataFrame) -> DataFrame:
    """Replace ``packed_probs`` with the losslessly decompressed ``probs``."""

    def decompress(compressed: bytes | None) -> dict:
        if compressed is None:
            return {}
        with pa.input_stream(pa.py_buffer(compressed), compression="zstd") as stream:
            return {"probs": np.frombuffer(stream.read(), "<f4")}

    return map_rows(
        maps_df,
        to_batch_function(decompress),
        ["packed_probs"],
        "probs array<float>",
        drops=["packed_probs"],
    )
