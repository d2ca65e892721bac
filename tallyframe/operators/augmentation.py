"""Random augmentation of training images and their bounding boxes.

Random parameters are hashes of the seed and the image id. Spark samples them and transforms the boxes in normalised
coordinates; Python transforms only the pixels. Keeping the two separate avoids shuffling images to join their labels.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.defaults import DETECTOR_SIZE, SEED
from tallyframe.functions.scalars import uniform
from tallyframe.kernels import canvas
from tallyframe.kernels.codec import DEFAULT_CODEC, Codec
from tallyframe.operators.pictures import OutputFormat, map_images
from tallyframe.operators.ranking import with_random_row_number, with_group_size
from tallyframe.operators.rowwise import to_batch_function, map_rows
from tallyframe.runtime import join_large_payloads


@dataclass(frozen=True)
class Augmentation:
    """The horizontal flip probability, and the maximum relative change for each of the other augmentations."""

    flip: float = 0.5
    zoom: float = 0.5
    shift: float = 0.1
    hue: float = 0.015
    saturation: float = 0.7
    value: float = 0.4


def _transform_boxes(x: str, y: str) -> Column:
    """Map ``truths`` to clipped corners using the SQL templates ``x`` and ``y``; ``kept`` flags a positive area."""

    def clipped_bounds(template: str, centre: str, size: str) -> list[str]:
        endpoints = ", ".join(
            template.format(f"(box.{centre} {sign} box.{size} / 2)") for sign in "-+"
        )
        return [
            f"least(greatest({func}({endpoints}), 0D), 1D)"
            for func in ("least", "greatest")
        ]

    (x1, x2), (y1, y2) = clipped_bounds(x, "cx", "w"), clipped_bounds(y, "cy", "h")
    fields = f"{x1} AS x1, {y1} AS y1, {x2} AS x2, {y2} AS y2, {x2} > {x1} AND {y2} > {y1} AS kept"
    return F.expr(
        f"transform(nvl(truths, array()), box -> struct(box.line_no, box.class_id, {fields}))"
    )


def augment_images(
    images: DataFrame,
    config: Augmentation = Augmentation(),
    seed: int = SEED,
    codec: Codec = DEFAULT_CODEC,
) -> DataFrame:
    """Flip, zoom, shift and colour-jitter the readable images, and return them with the sampled parameters."""

    def sample_uniform(centre: float, max_delta: float, name: str) -> Column:
        return uniform(
            seed, name, "image_id", low=centre - max_delta, high=centre + max_delta
        )

    def augment(
        image: np.ndarray,
        flipped: bool,
        zoom: float,
        shift_x: float,
        shift_y: float,
        *gains: float,
    ) -> dict:
        result = canvas.create_canvas(image.shape[1], image.shape[0])
        left = (1 - zoom) / 2 + shift_x
        top = (1 - zoom) / 2 + shift_y
        source = canvas.adjust_hsv(image[:, ::-1] if flipped else image, *gains)
        canvas.paste(result, source, left, top, left + zoom, top + zoom)
        return {"picture": result}

    params = {
        "flipped": uniform(seed, "flipped", "image_id") < config.flip,
        "zoom": sample_uniform(1, config.zoom, "zoom"),
        "shift_x": sample_uniform(0, config.shift, "shift_x"),
        "shift_y": sample_uniform(0, config.shift, "shift_y"),
        "hue_gain": sample_uniform(1, config.hue, "hue"),
        "saturation_gain": sample_uniform(1, config.saturation, "saturation"),
        "value_gain": sample_uniform(1, config.value, "value"),
    }
    with_params = images.withColumns(params)
    augmented = map_images(
        with_params,
        to_batch_function(augment),
        reads=list(params),
        deliver=OutputFormat.FILE,
        codec=codec,
    )
    return augmented.filter("readable").drop("readable")


def augment_boxes(augmented: DataFrame) -> DataFrame:
    """Apply the parameters from ``augment_images`` to ``truths``, and split it into visible ``boxes`` and ``lost_boxes``."""
    transformed = _transform_boxes(
        x="0.5D + zoom * (IF(flipped, 1 - {0}, {0}) - 0.5D) + shift_x",
        y="0.5D + zoom * ({0} - 0.5D) + shift_y",
    )
    split_exprs = (
        "filter(truths, box -> box.kept) AS boxes",
        "filter(truths, box -> NOT box.kept) AS lost_boxes",
    )
    return (
        augmented.withColumn("truths", transformed)
        .selectExpr("*", *split_exprs)
        .drop("truths")
    )


def sample_mosaic_tiles(images: DataFrame, seed: int = SEED) -> DataFrame:
    """Return each image's mosaic centre and four tiles: the image itself, then three sampled from its dataset.

    Images are numbered within their dataset, so sampling is an equi-join on the row number.
    """
    sized = with_group_size(images.select("dataset", "image_id"), ["dataset"])
    numbered = with_random_row_number(
        sized, ["dataset"], uniform(seed, "slot", "image_id"), "image_id", "slot"
    )
    return (
        sized.withColumn("tile", F.expr("explode(sequence(0, 3))"))
        .withColumn(
            "slot",
            F.floor(uniform(seed, "source", "image_id", "tile") * F.col("group_size")),
        )
        .join(
            numbered.selectExpr("dataset", "slot", "image_id AS drawn_id"),
            ["dataset", "slot"],
        )
        .select(
            "dataset",
            "image_id",
            "tile",
            F.expr("IF(tile = 0, image_id, drawn_id) AS source_id"),
            *(
                uniform(seed, name, "image_id", low=0.25, high=0.75).alias(name)
                for name in ("cut_x", "cut_y")
            ),
        )
    )


def with_tile_boxes(tiles: DataFrame, labelled_images: DataFrame) -> DataFrame:
    """Add each tile's origin and ``boxes``, the source image's ``truths`` that are visible in the mosaic."""
    visible_boxes = F.filter(
        _transform_boxes("origin_x + {0} / 2", "origin_y + {0} / 2"),
        lambda box: box.kept,
    )
    return (
        tiles.join(
            labelled_images.selectExpr("image_id AS source_id", "truths"), "source_id"
        )
        .selectExpr(
            "*",
            "cut_x - IF(tile % 2 = 0, 0.5D, 0) AS origin_x",
            "cut_y - IF(tile < 2, 0.5D, 0) AS origin_y",
        )
        .withColumn("boxes", visible_boxes)
        .drop("truths")
    )


def compose_mosaics(
    images: DataFrame,
    tiles: DataFrame,
    size: int = DETECTOR_SIZE,
    codec: Codec = DEFAULT_CODEC,
) -> DataFrame:
    """Return a square mosaic (``out_bytes``) and its ``tiles`` for each image in the output of ``with_tile_boxes``.

    The images are shuffled once by id. Only the three sampled tiles of each mosaic are shuffled again, since the
    mosaic's base image is already in the right partition.
    """

    def compose(
        base_image: bytes, sampled_images: list[bytes], origins: list[dict]
    ) -> dict:
        mosaic = canvas.create_canvas(size, size)
        for content, origin in zip([base_image, *sampled_images], origins, strict=True):
            left, top = origin["origin_x"], origin["origin_y"]
            canvas.paste(
                mosaic, codec.decode(content), left, top, left + 0.5, top + 0.5
            )
        return {"out_bytes": codec.encode(mosaic)}

    contents = images.select("image_id", "file_bytes")
    sampled_contents = (
        join_large_payloads(
            contents,
            tiles.filter("tile > 0").selectExpr(
                "source_id AS image_id", "image_id AS mosaic", "tile"
            ),
        )
        .groupBy(F.col("mosaic").alias("image_id"))
        .agg(
            F.expr(
                "sort_array(collect_list(struct(tile, file_bytes))).file_bytes AS others"
            )
        )
    )
    layouts = tiles.groupBy("image_id", "dataset", "cut_x", "cut_y").agg(
        F.expr("sort_array(collect_list(struct(tile, source_id, boxes))) AS tiles"),
        F.expr("sort_array(collect_list(struct(tile, origin_x, origin_y))) AS origins"),
    )
    input_columns = ["file_bytes", "others", "origins"]
    joined = join_large_payloads(contents, layouts).join(
        sampled_contents.hint("merge"), "image_id"
    )
    return map_rows(
        joined,
        to_batch_function(compose),
        input_columns,
        "out_bytes binary",
        drops=input_columns,
    )
