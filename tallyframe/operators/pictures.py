"""Operators on image DataFrames.

Each accepts encoded ``file_bytes`` or decoded pixels in ``image``, such as those from Spark's image data
source. It decodes, processes and encodes within one stage, passes all other columns through and adds
``readable``. Unreadable files produce null results and never fail the job.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import nullcontext
from enum import Enum
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.defaults import SEGMENTER_SIZE, STRONG_EDGE_THRESHOLD
from tallyframe.functions.encoding import to_base64
from tallyframe.kernels import canvas, enhance
from tallyframe.kernels.codec import DEFAULT_CODEC, Codec
from tallyframe.models.base import to_channel_order, scale_to_unit_range
from tallyframe.operators import batching
from tallyframe.operators.containment import containing
from tallyframe.operators.rowwise import (
    ROWS_PER_BATCH,
    BatchFunction,
    to_batch_function,
    map_rows,
)
from tallyframe.runtime import ship_package

# Row-major BGR or grayscale bytes. Field names match Spark's image data source.
IMAGE_TYPE = "struct<height: int, width: int, nChannels: int, data: binary>"

_CHANNEL_MEANS_SCHEMA = "mean_r double, mean_g double, mean_b double"


class OutputFormat(Enum):
    """The format in which an operator returns its output image."""

    NOTHING = ""
    PIXELS = f"image {IMAGE_TYPE}"
    FILE = "out_bytes binary, out_sha256 string"


def pixel_digest(image: str = "image") -> Column:
    """Return the SHA-256 of the pixel data, which identifies an image regardless of its file format."""
    return F.sha2(f"{image}.data", 256)


def to_image_struct(pixels: np.ndarray) -> dict:
    """Convert a pixel array to an ``IMAGE_TYPE`` struct."""
    channels = pixels.shape[2] if pixels.ndim == 3 else 1
    return {
        "height": pixels.shape[0],
        "width": pixels.shape[1],
        "nChannels": channels,
        "data": pixels.tobytes(),
    }


def from_image_struct(image: dict) -> np.ndarray:
    """Convert an ``IMAGE_TYPE`` struct to a height x width x channels array."""
    return np.frombuffer(image["data"], np.uint8).reshape(
        image["height"], image["width"], image["nChannels"]
    )


def map_images(
    df: DataFrame,
    batch_fn: BatchFunction,
    added_schema: str = "",
    reads: Sequence[str] = (),
    deliver: OutputFormat = OutputFormat.NOTHING,
    codec: Codec = DEFAULT_CODEC,
    isolate: bool = False,
) -> DataFrame:
    """Apply ``batch_fn`` to the readable rows, like ``map_rows``, with the pixels as the first value of each tuple.

    ``batch_fn`` returns its output image under the key ``picture``. Its batches are limited by ``MAX_BATCH_PIXELS``.
    With ``isolate``, an image that is too large to decode, or that makes ``batch_fn`` raise, gets null results and
    a ``failure`` instead of failing the job. The same applies to an image that crashes the worker process (see
    ``containment``), in which case ``readable`` is unknown.
    """
    source_column = "image" if "image" in df.columns else "file_bytes"
    max_pixels = batching.MAX_BATCH_PIXELS

    def apply_and_format(sub_batch: Sequence[tuple]) -> list[dict]:
        results = [
            result for _, result in zip(sub_batch, batch_fn(sub_batch), strict=True)
        ]
        return [
            output
            | _format_output(output.get("picture"), deliver, codec)
            | {"picture": None}
            for output in results
        ]

    process_sub_batch = (
        batching.bisect_on_failure(apply_and_format) if isolate else apply_and_format
    )

    def process_batch(batch: Sequence[tuple]) -> list[dict]:
        results = [{"readable": False} for _ in batch]

        def decode_rows() -> Iterator[tuple]:
            for result, (content, *values) in zip(results, batch):
                try:
                    if (image := _try_decode(content, codec)) is not None:
                        yield result, image, *values
                    del image
                except MemoryError as error:
                    if not isolate:
                        raise
                    result["failure"] = batching.format_error(error)

        for sub_batch in batching.batch_by_cost(
            decode_rows(), lambda row: row[1].shape[0] * row[1].shape[1], max_pixels
        ):
            for i, output in enumerate(
                process_sub_batch([row[1:] for row in sub_batch])
            ):
                sub_batch[i][0].update(output, readable=True)
        return results

    result_schema = ", ".join(
        filter(
            None,
            [
                "readable boolean",
                added_schema,
                deliver.value,
                isolate and "failure string",
            ],
        )
    )
    return map_rows(
        df,
        process_batch,
        [source_column, *reads],
        result_schema,
        drops=[source_column],
        guard=containing if isolate else nullcontext,
    )


def _try_decode(content: bytes | dict | None, codec: Codec) -> np.ndarray | None:
    if isinstance(content, dict):
        if content["height"] <= 0 or content["width"] <= 0:
            return None
        pixels = from_image_struct(content)
        return (
            pixels.repeat(3, axis=2) if content["nChannels"] == 1 else pixels[..., :3]
        )
    try:
        return codec.decode(content) if content else None
    except (ImportError, MemoryError):
        raise
    except Exception:
        # Image libraries raise many different exception types for corrupt files.
        return None


def _format_output(
    image: np.ndarray | None, deliver: OutputFormat, codec: Codec
) -> dict:
    if deliver is OutputFormat.PIXELS:
        return {"image": to_image_struct(image)}
    if deliver is OutputFormat.FILE:
        return {
            "out_bytes": codec.encode(image),
            "out_sha256": sha256(image.tobytes()).hexdigest(),
        }
    return {}


def _channel_means(image: np.ndarray, scale: float = 1) -> dict:
    means = image.sum(axis=0, dtype=np.uint32).sum(axis=0) / (
        image.shape[0] * image.shape[1] * scale
    )
    return dict(zip(("mean_b", "mean_g", "mean_r"), means))


def with_readable(df: DataFrame, codec: Codec = DEFAULT_CODEC) -> DataFrame:
    """Replace the image data with the ``readable`` flag."""
    return map_images(df, to_batch_function(lambda image: {}), codec=codec)


def with_image_size(df: DataFrame, codec: Codec = DEFAULT_CODEC) -> DataFrame:
    """Replace the image data with ``readable``, ``width`` and ``height``."""
    get_size = to_batch_function(
        lambda image: {"width": image.shape[1], "height": image.shape[0]}
    )
    return map_images(df, get_size, "width int, height int", codec=codec)


def decode_images(df: DataFrame, codec: Codec = DEFAULT_CODEC) -> DataFrame:
    """Decode images into a three-channel ``image`` column and add the sum of their pixel values."""

    def build_result(image: np.ndarray) -> dict:
        return {"picture": image, "pixel_sum": int(image.sum())}

    return map_images(
        df,
        to_batch_function(build_result),
        "pixel_sum bigint",
        deliver=OutputFormat.PIXELS,
        codec=codec,
    )


def encode_images(df: DataFrame, codec: Codec = DEFAULT_CODEC) -> DataFrame:
    """Encode each image in the codec's format and return it as base64 in ``out_image``."""

    def build_result(image: np.ndarray) -> dict:
        return {"picture": image, "width": image.shape[1], "height": image.shape[0]}

    encoded = map_images(
        df,
        to_batch_function(build_result),
        "width int, height int",
        deliver=OutputFormat.FILE,
        codec=codec,
    )
    return with_base64(
        encoded.withColumn("image_format", F.when(F.col("readable"), codec.name))
    )


def with_base64(df: DataFrame) -> DataFrame:
    """Replace ``out_bytes`` with ``out_image``, its base64 encoding for use in JSON."""
    return df.withColumn("out_image", to_base64("out_bytes")).drop("out_bytes")


def equalize_contrast(
    df: DataFrame,
    deliver: OutputFormat = OutputFormat.PIXELS,
    codec: Codec = DEFAULT_CODEC,
) -> DataFrame:
    """Convert images to grayscale, equalize contrast per tile and add the sum of their pixel values."""

    def equalize(image: np.ndarray) -> dict:
        gray = enhance.equalize_grayscale(image)
        return {"picture": gray, "gray_sum": int(gray.sum())}

    return map_images(
        df, to_batch_function(equalize), "gray_sum bigint", deliver=deliver, codec=codec
    )


def enhance_edges(
    df: DataFrame,
    threshold: int = STRONG_EDGE_THRESHOLD,
    deliver: OutputFormat = OutputFormat.PIXELS,
    codec: Codec = DEFAULT_CODEC,
) -> DataFrame:
    """Compute edge maps, with the sum of their values and the number of pixels above ``threshold``."""

    def find_edges(image: np.ndarray) -> dict:
        edges = enhance.edge_map(image)
        return {
            "picture": edges,
            "edge_sum": int(edges.sum()),
            "strong_pixels": np.count_nonzero(edges > threshold),
        }

    added_schema = "edge_sum bigint, strong_pixels bigint"
    return map_images(
        df, to_batch_function(find_edges), added_schema, deliver=deliver, codec=codec
    )


def overlay_edges(
    df: DataFrame,
    threshold: int = STRONG_EDGE_THRESHOLD,
    deliver: OutputFormat = OutputFormat.PIXELS,
    codec: Codec = DEFAULT_CODEC,
) -> DataFrame:
    """Overlay strong edges on each image and count the pixels set to black and to gray."""

    def apply_overlay(image: np.ndarray) -> dict:
        result, black_mask, gray_mask = enhance.overlay(image, threshold)
        return {
            "picture": result,
            "black_pixels": np.count_nonzero(black_mask),
            "gray_pixels": np.count_nonzero(gray_mask),
        }

    added_schema = "black_pixels bigint, gray_pixels bigint"
    return map_images(
        df, to_batch_function(apply_overlay), added_schema, deliver=deliver, codec=codec
    )


def normalize_brightness(
    df: DataFrame,
    deliver: OutputFormat = OutputFormat.PIXELS,
    codec: Codec = DEFAULT_CODEC,
) -> DataFrame:
    """Normalize brightness while preserving colours, and add each image's size and channel means."""

    def brighten(image: np.ndarray) -> dict:
        result = enhance.brighten(image)
        return {
            "picture": result,
            "width": result.shape[1],
            "height": result.shape[0],
            **_channel_means(result),
        }

    added_schema = f"width int, height int, {_CHANNEL_MEANS_SCHEMA}"
    return map_images(
        df, to_batch_function(brighten), added_schema, deliver=deliver, codec=codec
    )


def prepare_model_inputs(
    df: DataFrame,
    size: int = SEGMENTER_SIZE,
    channel_order: str = "RGB",
    codec: Codec = DEFAULT_CODEC,
    packed: bool = False,
    digest: bool = False,
) -> DataFrame:
    """Resize images to square segmenter inputs in ``channel_order`` and add their channel means in [0, 1].

    ``input_bytes`` holds the pixels as bytes and ``input_values`` as floats in [0, 1]. If ``packed``, the floats are
    omitted; add them with ``with_input_values`` where needed. ``digest`` adds the bytes' hash as ``input_sha256``.
    """

    def preprocess(image: np.ndarray) -> dict:
        resized = canvas.resize(image, size, size)
        reordered = to_channel_order(resized, channel_order)
        values = None if packed else scale_to_unit_range(reordered).ravel()
        content = reordered.tobytes()
        checksum = sha256(content).hexdigest() if digest else None
        return {
            "input_bytes": content,
            "input_sha256": checksum,
            "input_values": values,
            **_channel_means(resized, 255),
        }

    added_schema = f"input_bytes binary, {_CHANNEL_MEANS_SCHEMA}" + (
        ", input_sha256 string" if digest else ""
    )
    added_schema += "" if packed else ", input_values array<float>"
    return map_images(df, to_batch_function(preprocess), added_schema, codec=codec)


def with_input_values(inputs: DataFrame) -> DataFrame:
    """Add bit-identical ``input_values`` to packed ``prepare_model_inputs`` output. Spark can prune this column."""

    @F.arrow_udf("array<float>")
    def scale_pixels(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), ROWS_PER_BATCH):
                buffers = batch.slice(start, ROWS_PER_BATCH).to_pylist()
                values = [
                    (
                        None
                        if buf is None
                        else scale_to_unit_range(np.frombuffer(buf, np.uint8))
                    )
                    for buf in buffers
                ]
                yield pa.array(values, pa.list_(pa.float32()))

    ship_package(inputs.sparkSession)
    return inputs.withColumn("input_values", scale_pixels("input_bytes"))


def annotate_images(
    df: DataFrame,
    deliver: OutputFormat = OutputFormat.FILE,
    codec: Codec = DEFAULT_CODEC,
) -> DataFrame:
    """Draw a green outline for each of an image's ``boxes`` and count the pixels drawn."""

    def draw(image: np.ndarray, boxes: list[dict]) -> dict:
        annotated, pixel_count = canvas.draw_boxes(image, boxes)
        return {"picture": annotated, "frame_pixels": pixel_count}

    return map_images(
        df, to_batch_function(draw), "frame_pixels bigint", ["boxes"], deliver, codec
    )


def crop(image: np.ndarray, x1: int, y1: int, x2: int, y2: int) -> np.ndarray:
    """Crop an image to a half-open rectangle. An empty crop is returned as 0 x 0."""
    cropped = image[y1:y2, x1:x2]
    return cropped if cropped.size else cropped[:0, :0]


def crop_to_roi(df: DataFrame, codec: Codec = DEFAULT_CODEC) -> DataFrame:
    """Crop each image to its region of interest, making ``roi_x1, roi_y1`` the new origin."""
    crop_batch = to_batch_function(lambda image, *roi: {"picture": crop(image, *roi)})
    return map_images(
        df,
        crop_batch,
        reads=["roi_x1", "roi_y1", "roi_x2", "roi_y2"],
        deliver=OutputFormat.PIXELS,
        codec=codec,
    )
