"""Tests for user-supplied models."""

import numpy as np
import pytest

from tallyframe.models.base import Detections, Detector, Scorer, Segmenter
from tallyframe.models.colour import ColourDetector
from tallyframe.models.onnx import OnnxDetector, OnnxSegmenter
from tallyframe.operators.counting import count_cascade
from tallyframe.operators.inference import detect_objects, segment_images
from tallyframe.sources.tables import Tables
from tests import made_up


def field(field_number: int, value: int | str | bytes) -> bytes:
    """Encode a single protobuf field."""

    def encode_varint(n: int) -> bytes:
        return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + encode_varint(n >> 7)

    if isinstance(value, int):
        return encode_varint(field_number << 3) + encode_varint(value)
    content = value.encode() if isinstance(value, str) else value
    return encode_varint(field_number << 3 | 2) + encode_varint(len(content)) + content


def write_onnx_model(path, constant: np.ndarray | None = None) -> str:
    """Write an ONNX model that returns ``constant`` if given, or its input otherwise."""
    float_type = field(2, field(1, field(1, 1)))
    graph = field(
        1,
        field(1, "x" if constant is None else "c")
        + field(2, "y")
        + field(4, "Identity"),
    ) + field(2, "g")
    if constant is not None:
        shape = b"".join(field(1, dim) for dim in constant.shape)
        graph += field(
            5,
            shape
            + field(2, 1)
            + field(8, "c")
            + field(9, constant.astype("<f4").tobytes()),
        )
    graph += field(11, field(1, "x") + float_type) + field(
        12, field(1, "y") + float_type
    )
    path.write_bytes(field(1, 8) + field(7, graph) + field(8, field(2, 13)))
    return str(path)


def test_onnx_detector_converts_candidates_to_boxes_in_image_coordinates(
    spark, tmp_path
):
    candidates = [
        (32, 32, 16, 16, 0.5, 0),
        (32, 33, 16, 16, 0.75, 0),
        (32, 32, 16, 16, 0, 0.5),
        (9, 20, 4, 4, 0.1, 0),
    ]
    model = OnnxDetector(
        write_onnx_model(tmp_path / "d.onnx", np.array(candidates).T[None]),
        input_size=64,
    )
    files_df = spark.createDataFrame(
        [(made_up.bmp([[(0, 0, 0)] * 128] * 64),)], "file_bytes binary"
    )
    boxes = detect_objects(files_df, model).first().boxes
    assert [tuple(box) for box in boxes] == [
        (0, 0, 0.75, 48, 18, 80, 50),
        (1, 1, 0.5, 48, 16, 80, 48),
    ]


@pytest.mark.parametrize(
    ("limit", "expected"),
    [({}, 1024), ({"max_detections": 300}, 300), ({"min_confidence": 0.5}, 0)],
)
def test_onnx_detector_returns_all_detections_unless_limited(tmp_path, limit, expected):
    candidates = [
        (20 * x + 10, 20 * y + 10, 16, 16, 0.5) for x in range(32) for y in range(32)
    ]
    model = OnnxDetector(
        write_onnx_model(tmp_path / "d.onnx", np.array(candidates).T[None]), **limit
    )
    (detections,) = Scorer(model, Detector)([np.zeros((640, 640, 3), np.uint8)])
    assert len(detections.conf) == expected


@pytest.mark.parametrize(
    ("order", "expected"), [("RGB", [0.2, 0, 1]), ("BGR", [1, 0, 0.2])]
)
def test_onnx_segmenter_uses_declared_input_size_and_channel_order(
    tmp_path, order, expected
):
    scorer = Scorer(
        OnnxSegmenter(write_onnx_model(tmp_path / "s.onnx"), 4, order), Segmenter
    )
    (probs,) = scorer([np.array([[(255, 0, 51)]], np.uint8)])
    assert probs.shape == (4, 4, 3) and np.allclose(probs, expected)


def test_model_is_loaded_once_per_worker_and_invalid_boxes_are_dropped(
    spark, odd, tmp_path
):
    class LoggingDetector(Detector):
        def load(self):
            with open(tmp_path / "loads", "a") as log:
                log.write("x")
            result = Detections(
                [1, 2, 3],
                [0.5, np.nan, 0.5],
                [[-1.5, 0, 2.9, 3], [0, 0, 1, 1], [0, 0, np.inf, 1]],
            )
            return lambda images: [result] * len(images)

    rows = (
        detect_objects(Tables(spark, odd.path)["image_files"], LoggingDetector())
        .filter("readable")
        .collect()
    )
    assert [[tuple(box) for box in row.boxes] for row in rows] == [
        [(0, 1, 0.5, -1, 0, 2, 3)]
    ] * len(odd.pictures())
    assert (tmp_path / "loads").read_text() == "x"


def test_missing_model_fails_the_job(spark, odd, tmp_path):
    files_df = Tables(spark, odd.path)["image_files"]
    with pytest.raises(TypeError, match="needs a Detector"):
        detect_objects(files_df, None)
    with pytest.raises(TypeError, match="needs a Segmenter"):
        count_cascade(files_df, ColourDetector(), ColourDetector())
    with pytest.raises(Exception, match="gone.onnx"):
        segment_images(files_df, OnnxSegmenter(f"{tmp_path}/gone.onnx")).collect()
