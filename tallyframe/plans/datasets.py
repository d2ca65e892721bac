"""Jobs that prepare images and labels for training."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.defaults import BATCH_SIZE, DETECTOR_SIZE, SEED, SEGMENTER_SIZE
from tallyframe.functions import paths
from tallyframe.kernels import canvas
from tallyframe.kernels.codec import DEFAULT_CODEC, Codec, swap_channels
from tallyframe.models.base import scale_to_unit_range
from tallyframe.operators import augmentation
from tallyframe.operators.augmentation import Augmentation
from tallyframe.operators.catalog import assign_batches, with_split
from tallyframe.operators.labels import (
    attach_annotations,
    with_label_value,
    with_label_boxes,
)
from tallyframe.operators.pictures import (
    OutputFormat,
    enhance_edges,
    map_images,
    with_readable,
)
from tallyframe.operators.rowwise import to_batch_function
from tallyframe.runtime import join_large_payloads, materialize
from tallyframe.sources.coco import audit_coco, filter_valid_annotations
from tallyframe.sources.folders import write_tree
from tallyframe.sources.sinks import write_dense_arrays, write_images, write_table

_FILE_COLUMNS = ("image_id", "dataset", "file_path", "file_bytes")


def enhance_dataset(
    files: DataFrame,
    label_files: DataFrame,
    target: str,
    as_tree: bool = False,
    codec: Codec = DEFAULT_CODEC,
) -> DataFrame:
    """Convert the images in all three splits to edge maps and copy the label files of the readable images.

    Writes ``image_files`` and ``label_files`` tables, so the target can be used as input to other jobs,
    and a ``report`` of each image's outcome. Unreadable images keep their row, with null content.
    If ``as_tree`` is set, individual files are also written under ``tree``.
    """
    enhanced = enhance_edges(
        with_split(files.filter(paths.for_enhancement())),
        deliver=OutputFormat.FILE,
        codec=codec,
    )
    enhanced = enhanced.withColumnsRenamed(
        {"out_bytes": "file_bytes", "out_sha256": "edge_sha256"}
    )
    edge_maps = write_images(enhanced, f"{target}/image_files.parquet", ["split_name"])

    label_keys = edge_maps.filter("readable").select(
        "dataset", paths.label_path().alias("file_path")
    )
    matched_labels = label_files.filter("file_text IS NOT NULL").join(
        label_keys, ["dataset", "file_path"], "semi"
    )
    copied_labels = write_table(matched_labels, f"{target}/label_files.parquet")
    if as_tree:
        label_contents = copied_labels.selectExpr(
            "dataset", "file_path", "binary(file_text) AS file_bytes"
        )
        write_tree(
            edge_maps.select(label_contents.columns).unionByName(label_contents),
            f"{target}/tree",
        )

    report = with_label_value(
        edge_maps, copied_labels, "label_sha256", F.sha2("file_text", 256)
    ).selectExpr(
        *("image_id", "dataset", "split_name", "file_name"),
        "IF(readable, IF(label_sha256 IS NULL, 'unlabelled', 'labelled'), 'unreadable') AS outcome",
        "edge_sha256",
        "IF(readable, label_sha256, NULL) AS label_sha256",
    )
    return write_table(report, f"{target}/report")


def import_annotations(coco_files: DataFrame, target: str) -> DataFrame:
    """The usable COCO annotations. ``annotations/usable=false`` reports the others and unusable documents."""
    audited = audit_coco(coco_files).withColumn("usable", F.isnull("problem"))
    return filter_valid_annotations(
        write_table(audited, f"{target}/annotations", ["usable"])
        .filter("usable")
        .drop("usable")
    )


def build_training_set(
    files: DataFrame,
    coco_files: DataFrame,
    target: str,
    size: int = SEGMENTER_SIZE,
    batch_size: int = BATCH_SIZE,
    seed: int = SEED,
    codec: Codec = DEFAULT_CODEC,
) -> DataFrame:
    """Write the segmenter's image-mask ``pairs``, partitioned by split, with shuffled batch assignments.

    ``input_values`` holds size x size x (R, G, B) little-endian float32 values from 0 to 1, and ``mask``
    size x size bytes; ``numpy.frombuffer`` reads both without a copy.
    """

    def build_training_pair(image: np.ndarray, annotations: list[dict]) -> dict:
        resized = canvas.resize(swap_channels(image), size, size)
        mask = canvas.rasterize_mask(annotations, image.shape[1], image.shape[0], size)
        return {
            "input_values": scale_to_unit_range(resized)
            .astype("<f4", copy=False)
            .tobytes(),
            "image_sha256": sha256(resized).hexdigest(),
            "mask": mask.tobytes(),
            "foreground_pixels": np.count_nonzero(mask),
        }

    batches = assign_batches(files, 1, batch_size, seed).select("image_id", "batch_no")
    annotated = attach_annotations(files, import_annotations(coco_files, target)).join(
        batches, "image_id"
    )
    metadata = materialize(
        annotated.select("image_id", "dataset", "split_name", "batch_no", "annotations")
    )
    pair_schema = "input_values binary, image_sha256 string, mask binary, foreground_pixels bigint"

    # Write each split separately, because partitionBy would first sort these very large rows by split.
    def write_split(split: str) -> DataFrame:
        contents = files.filter(paths.in_split([split])).select(
            "image_id", "file_bytes"
        )
        split_metadata = metadata.filter(F.col("split_name") == split).drop(
            "split_name"
        )
        pairs = (
            map_images(
                join_large_payloads(contents, split_metadata),
                to_batch_function(build_training_pair),
                pair_schema,
                ["annotations"],
                codec=codec,
            )
            .filter("readable")
            .withColumns(
                {
                    "annotations": F.expr("bigint(size(annotations))"),
                    "mask_sha256": F.sha2("mask", 256),
                }
            )
        )
        stored = write_dense_arrays(
            pairs.drop("readable"), f"{target}/pairs/split_name={split}"
        )
        return stored.withColumn("split_name", F.lit(split))

    return write_split("train").unionByName(write_split("valid"))


def augment_dataset(
    files: DataFrame,
    label_files: DataFrame,
    target: str,
    config: Augmentation = Augmentation(),
    seed: int = SEED,
    codec: Codec = DEFAULT_CODEC,
) -> DataFrame:
    """Write augmented training images to ``augmented`` and their transformed labels to ``boxes``; return them joined."""
    images = augmentation.augment_images(
        files.filter(paths.is_augmentation_input()).select(*_FILE_COLUMNS),
        config,
        seed,
        codec,
    )
    augmented = write_images(images, f"{target}/augmented")
    transformed = augmentation.augment_boxes(with_label_boxes(augmented, label_files))
    boxes = write_table(
        transformed.select("image_id", "boxes", "lost_boxes"), f"{target}/boxes"
    )
    return augmented.join(boxes.hint("merge"), "image_id")


def mosaic_dataset(
    files: DataFrame,
    label_files: DataFrame,
    target: str,
    size: int = DETECTOR_SIZE,
    seed: int = SEED,
    codec: Codec = DEFAULT_CODEC,
) -> DataFrame:
    """Write one mosaic per training image to ``mosaics``, with the boxes of each of its tiles."""
    images = files.filter(paths.is_augmentation_input()).select(*_FILE_COLUMNS)
    readable = materialize(with_readable(images, codec).filter("readable"))
    tiles = augmentation.sample_mosaic_tiles(readable, seed)
    tiles = materialize(
        augmentation.with_tile_boxes(tiles, with_label_boxes(readable, label_files))
    )
    return write_images(
        augmentation.compose_mosaics(images, tiles, size, codec), f"{target}/mosaics"
    )
