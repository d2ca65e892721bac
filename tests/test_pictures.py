"""Tests for image queries against a pixel-by-pixel reference implementation."""

from math import prod

import numpy as np
import pytest

from tallyframe.kernels.codec import PngCodec
from tallyframe.models.colour import ColourSegmenter
from tallyframe.operators import inference
from tallyframe.operators import pictures as operators
from tallyframe.sources.tables import Tables
from tests import by_hand, made_up
from tests.by_hand import digest, flat, size
from tests.support import assert_same_rows

IMAGE = (((0, 100, 200), (10, 20, 30)), ((255, 0, 51), (1, 2, 3)))


def compute_rgb_means(image, scale=1):
    return [sum(values) / len(values) / scale for values in zip(*flat(image))][::-1]


@pytest.mark.parametrize(("order", "step"), [("BGR", 1), ("RGB", -1)])
def test_model_inputs_are_normalized_floats_in_requested_channel_order(
    spark, order, step
):
    files_df = spark.createDataFrame([(made_up.png(IMAGE),)], "file_bytes binary")
    values = (
        operators.prepare_model_inputs(files_df, size=2, channel_order=order)
        .first()
        .input_values
    )
    assert values == pytest.approx(
        [value / 255 for pixel in flat(IMAGE) for value in pixel[::step]]
    )


def test_segment_images_returns_full_probability_maps(spark):
    files_df = spark.createDataFrame(
        [(made_up.png([[(255, 0, 51)]]),)], "file_bytes binary"
    )
    row = inference.segment_images(files_df, ColourSegmenter()).first()
    assert np.allclose(
        np.reshape(row.probs, (row.map_size, row.map_size, 8)),
        [0, 0.8, 0, 0, 0, 0.2, 0, 0],
    )


def test_operators_chain_on_decoded_pixels(spark, odd):
    edges_df = operators.enhance_edges(
        operators.decode_images(Tables(spark, odd.path)["image_files"])
    ).filter("readable")
    expected = [
        (image_id, digest(by_hand.edges(image)))
        for image_id, image in odd.pictures().items()
    ]
    assert_same_rows(edges_df.select("image_id", operators.pixel_digest()), expected)


def test_spark_image_source_decodes_to_same_pixels(spark, tmp_path):
    (tmp_path / "alpha.png").write_bytes(
        made_up.png(IMAGE, filters=(4, 3), colour_type=6)
    )
    (tmp_path / "written.png").write_bytes(PngCodec().encode(np.array(IMAGE, np.uint8)))
    (tmp_path / "plain.bmp").write_bytes(made_up.bmp(IMAGE))
    (tmp_path / "text.png").write_bytes(b"no picture")
    decoded_df = operators.decode_images(spark.read.format("image").load(str(tmp_path)))
    assert_same_rows(
        decoded_df.select(operators.pixel_digest()), [(digest(IMAGE),)] * 3 + [(None,)]
    )


def test_custom_codec_is_used_and_errors_are_isolated_per_row(spark):
    class RawCodec:
        name = "raw"

        def decode(self, content):
            return np.frombuffer(content, np.uint8).reshape(1, -1, 3)

        def encode(self, pixels):
            return pixels.tobytes()

    files_df = spark.createDataFrame(
        [(b"abcdef",), (b"abcd",)], "file_bytes binary"
    ).coalesce(1)
    encoded_df = operators.encode_images(files_df, RawCodec()).select(
        "width", "image_format", "out_image"
    )
    assert_same_rows(encoded_df, [(2, "raw", "YWJjZGVm"), (None, None, None)])
