"""Model interfaces used by inference jobs.

A model is a small, picklable spec, such as the path to its weights. Each Python worker loads it once and caches
it for later tasks. A job snapshots the weights at startup, so all of its tasks use the same version.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import lru_cache
from typing import NamedTuple, Self
from uuid import uuid4

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import SparkSession

from tallyframe.defaults import SEGMENTER_SIZE
from tallyframe.kernels.canvas import resize
from tallyframe.kernels.codec import swap_channels
from tallyframe.models.weights import WeightsFile, distribute_weights


class ModelUnavailableError(RuntimeError):
    """A model could not be loaded. Unlike a failure on one picture, this stops every job."""


class Detections(NamedTuple):
    """Bounding boxes for one image in model output order: n class ids, n confidences and n x (x1, y1, x2, y2)."""

    class_id: np.ndarray
    conf: np.ndarray
    corners: np.ndarray


class Model(ABC):
    """Base class for detectors and segmenters."""

    def pinned(self, spark: SparkSession) -> Self:
        """Return a snapshot of this model that does not depend on mutable files."""
        return self


@dataclass(frozen=True)
class StoredModel(Model):
    """A model whose weights are stored at ``path``. Its ``load`` method reads them with ``read_weights_bytes``."""

    path: WeightsFile

    def pinned(self, spark: SparkSession) -> Self:
        return replace(self, path=distribute_weights(spark, self.path))


class Detector(Model):
    """Detects bounding boxes in ``uint8`` images of any size, with channels in ``channel_order``."""

    channel_order = "BGR"

    @abstractmethod
    def load(self) -> Callable[[Sequence[np.ndarray]], Iterable[Detections]]:
        """Return a function that maps a batch of images to their detections. Raise if the model is unavailable."""


class Segmenter(Model):
    """Predicts label probabilities for square inputs with values in [0, 1], or [0, 255] if ``takes_bytes`` is set."""

    channel_order = "RGB"
    input_size = SEGMENTER_SIZE
    input_type = np.float32
    takes_bytes = False

    @abstractmethod
    def load(self) -> Callable[[Sequence[np.ndarray]], Iterable[np.ndarray]]:
        """Return a function that maps a batch of inputs to probability arrays of shape (size, size, labels)."""


class Scorer:
    """Serializable model wrapper that preprocesses stored images and runs inference on the executors.

    Given a Spark session, it snapshots and distributes the model's weights. Without one, it is for in-process use.
    """

    def __init__(
        self, model: Detector | Segmenter, kind: type, spark: SparkSession | None = None
    ):
        if not isinstance(model, kind):
            raise TypeError(f"This job needs a {kind.__name__}, but got {model!r}.")
        self._pickled = cloudpickle.dumps(model.pinned(spark) if spark else model)
        # Use a per-job cache key: a model may read its own files, so later jobs must not reuse the cached instance.
        self._job = uuid4().hex

    def load(self) -> tuple[Detector | Segmenter, Callable]:
        """Return the model and its inference function, using this worker's cache when possible."""
        return _load_model(self._job, self._pickled)

    def __call__(self, images: Sequence[np.ndarray]) -> Iterable:
        model, predict = self.load()
        inputs = [to_channel_order(image, model.channel_order) for image in images]
        if isinstance(model, Segmenter):
            resized = (
                resize(image, model.input_size, model.input_size) for image in inputs
            )
            inputs = [
                (
                    image
                    if model.takes_bytes
                    else scale_to_unit_range(image, model.input_type)
                )
                for image in resized
            ]
        return predict(inputs) if inputs else []


@lru_cache(maxsize=4)
def _load_model(job: str, pickled: bytes) -> tuple[Detector | Segmenter, Callable]:
    try:
        model = cloudpickle.loads(pickled)
        to_channel_order(np.zeros((1, 1, 3)), model.channel_order)
        return model, model.load()
    except Exception as error:
        raise ModelUnavailableError(
            f"The model could not be loaded: {error}"
        ) from error


def to_channel_order(image: np.ndarray, channel_order: str) -> np.ndarray:
    """Convert a stored (BGR) image to ``channel_order``, either ``BGR`` or ``RGB``."""
    if channel_order not in ("BGR", "RGB"):
        raise ValueError(f"Unknown channel order {channel_order!r}.")
    return swap_channels(image) if channel_order == "RGB" else image


def scale_to_unit_range(image: np.ndarray, dtype: type = np.float32) -> np.ndarray:
    """Scale pixel values from [0, 255] to [0, 1]."""
    return np.divide(image, 255, dtype=dtype)
