"""Externally trained models exported to ONNX. ``onnxruntime`` is only required for inference."""

from __future__ import annotations

from dataclasses import dataclass
from importlib import import_module

import numpy as np
from pyspark import TaskContext

from tallyframe.defaults import DETECTOR_IOU, DETECTOR_SIZE, SEGMENTER_SIZE
from tallyframe.kernels import canvas, graphs
from tallyframe.models.base import Detections, Detector, Segmenter, StoredModel
from tallyframe.models.weights import WeightsFile, read_weights_bytes


def _load_network(path: WeightsFile):
    """Load the network at ``path`` and return a single-input inference function that uses one thread per task CPU."""
    ort = import_module("onnxruntime")
    options = ort.SessionOptions()
    task_context = TaskContext.get()
    options.intra_op_num_threads = task_context.cpus() if task_context else 1
    session = ort.InferenceSession(
        read_weights_bytes(path), options, providers=ort.get_available_providers()
    )
    input_name = session.get_inputs()[0].name
    return lambda tensor: session.run(None, {input_name: tensor[None]})[0][0]


@dataclass(frozen=True)
class OnnxDetector(StoredModel, Detector):
    """A single-stage detector with input 1 x 3 x size x size and output 1 x (cx, cy, w, h, class scores) x candidates.

    Images are letterboxed to a square. Candidates above ``min_confidence`` are filtered with per-class non-maximum
    suppression. All remaining detections are returned unless ``max_detections`` is set.
    """

    input_size: int = DETECTOR_SIZE
    min_confidence: float = 0.25
    iou: float = DETECTOR_IOU
    max_detections: int | None = None
    channel_order: str = "RGB"

    def load(self):
        network = _load_network(self.path)
        return lambda images: [self._find(network, image) for image in images]

    def _find(self, network, image: np.ndarray) -> Detections:
        image_size = np.array(image.shape[1::-1])
        padding = (1 - image_size / image_size.max()) / 2
        letterboxed = canvas.create_canvas(self.input_size, self.input_size)
        canvas.paste(letterboxed, image, *padding, *(1 - padding))
        output = network(np.moveaxis(letterboxed, -1, 0) / np.float32(255)).astype(
            np.float64
        )

        conf = output[4:].max(axis=0)
        order = np.argsort(-conf, kind="stable")[
            : np.count_nonzero(conf > self.min_confidence)
        ]
        centre = output[:2, order]
        size = output[2:4, order]
        class_ids = output[4:, order].argmax(axis=0)
        corners = np.vstack([centre - size / 2, centre + size / 2])
        keep_mask = graphs.non_max_suppression(
            np.zeros(len(order), np.int64), corners, [self.iou], class_ids
        )[0]
        keep_idx = np.flatnonzero(keep_mask)[: self.max_detections]
        image_corners = (
            corners[:, keep_idx].T / self.input_size - np.tile(padding, 2)
        ) * image_size.max()
        return Detections(
            class_ids[keep_idx],
            conf[order][keep_idx],
            image_corners.clip(0, np.tile(image_size, 2)),
        )


@dataclass(frozen=True)
class OnnxSegmenter(StoredModel, Segmenter):
    """A segmentation network with input 1 x size x size x 3 and output 1 x size x size x labels."""

    input_size: int = SEGMENTER_SIZE
    channel_order: str = "RGB"

    def load(self):
        network = _load_network(self.path)
        return lambda inputs: [network(image) for image in inputs]
