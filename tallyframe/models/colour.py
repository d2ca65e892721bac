"""Rule-based models for pipes whose caps are colour-coded by class.

They need no training, so every job can run out of the box, and they serve as baselines for trained models.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tallyframe.kernels.regions import find_connected_runs
from tallyframe.models.base import Detections, Detector, Segmenter, StoredModel
from tallyframe.models.weights import read_weights_bytes


@dataclass(frozen=True)
class ColourDetector(Detector):
    """Detects single-colour connected components, using the bounding box fill ratio as the confidence.

    A pixel's colour code is a bitmask of the channels at or above the ``level`` threshold: red is 4, green 2 and
    blue 1. Code 0 is background, and the class id is the code minus 1.
    """

    level: int = 128
    min_pixels: int = 12

    def load(self):
        return lambda images: [self.find(image) for image in images]

    def find(self, image: np.ndarray) -> Detections:
        """Return the detections for one image, ordered by the first pixel of each component."""
        mask = (image >= self.level).view(np.uint8)
        runs = find_connected_runs(
            4 * mask[..., 2] + 2 * mask[..., 1] + mask[..., 0], diagonal=False
        )
        order = np.argsort(runs.region, kind="stable")
        row, start, stop, code, region = (field[order] for field in runs)
        first_run = np.flatnonzero(np.diff(region, prepend=-1))
        areas = np.add.reduceat(stop - start, first_run)
        x1 = np.minimum.reduceat(start, first_run)
        y1 = row[first_run]
        x2 = np.maximum.reduceat(stop, first_run)
        y2 = np.maximum.reduceat(row, first_run) + 1
        candidates = (
            code[first_run].astype(np.int64) - 1,
            areas / ((x2 - x1) * (y2 - y1)),
            np.array([x1, y1, x2, y2]).T,
        )
        return Detections(*(field[areas >= self.min_pixels] for field in candidates))


class LevelDetector(StoredModel, Detector):
    """A ``ColourDetector`` that reads its ``level`` threshold from a weights file containing a single integer."""

    def load(self):
        return ColourDetector(int(read_weights_bytes(self.path))).load()


class ColourSegmenter(Segmenter):
    """Interprets the red, green and blue values as the probabilities of the three bits of a pixel's label."""

    input_type = np.float64

    def load(self):
        return lambda inputs: map(self._probabilities, inputs)

    @staticmethod
    def _probabilities(image: np.ndarray) -> np.ndarray:
        probs = np.empty((8, *image.shape[:2]))
        probs[0] = 1
        for bit, channel in ((1, 2), (2, 1), (4, 0)):
            np.multiply(
                probs[:bit], image[..., channel].copy(), out=probs[bit : 2 * bit]
            )
            probs[:bit] -= probs[bit : 2 * bit]
        return np.moveaxis(probs, 0, -1)


class BrightnessSegmenter(Segmenter):
    """Outputs a single foreground probability per pixel: the maximum of its three channel values."""

    def load(self):
        return lambda inputs: [
            np.maximum(np.maximum(x[..., 0], x[..., 1]), x[..., 2])[..., None]
            for x in inputs
        ]
