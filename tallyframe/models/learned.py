"""Models trained by the jobs in ``tallyframe.learning``. Each is constructed from the path to its weights."""

from __future__ import annotations

import io

import numpy as np

from tallyframe.defaults import CASCADE_IOU
from tallyframe.kernels import graphs
from tallyframe.kernels.regions import inscribed_discs
from tallyframe.models.base import Detections, Detector, Segmenter, StoredModel
from tallyframe.models.colour import ColourDetector
from tallyframe.models.weights import WeightsFile, read_weights_bytes

Weights = dict[str, np.ndarray]

# Colours are quantized to eight levels per channel.
_LEVEL_BITS = 3
_LEVELS = 1 << _LEVEL_BITS
NUM_COLOURS = _LEVELS**3

# A pixel's neighbourhood is sampled on a _SAMPLES x _SAMPLES grid, with samples _STRIDE pixels apart.
_STRIDE = 4
_SAMPLES = 5

NUM_REGION_FEATURES = 10

# Anything with lower contrast or a smaller radius is treated as texture rather than a pipe cap.
_MIN_CONTRAST = 20
_MIN_RADIUS = 3


def serialize_weights(weights: Weights) -> bytes:
    """Serialize weights to bytes in ``.npz`` format."""
    buffer = io.BytesIO()
    np.savez(buffer, **weights)
    return buffer.getvalue()


def read_weights(path: WeightsFile) -> Weights:
    """Load the named arrays from a weights file."""
    return dict(np.load(io.BytesIO(read_weights_bytes(path)), allow_pickle=False))


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def pixel_contexts(image: np.ndarray) -> np.ndarray:
    """Encode each pixel of a segmenter input as the context id ``pixel_colour * NUM_COLOURS + neighbourhood_colour``.

    The input is either ``uint8`` or scaled to [0, 1].
    """

    def encode_colour(levels: np.ndarray) -> np.ndarray:
        return (levels[0] * _LEVELS + levels[1]).astype(np.int32) * _LEVELS + levels[2]

    pixels = image if image.dtype == np.uint8 else np.rint(image * 255).astype(np.uint8)
    channels = np.ascontiguousarray(pixels.transpose(2, 0, 1))
    sample_idx = np.arange(_STRIDE // 2, len(pixels), _STRIDE)
    padded_idx = sample_idx.take(
        np.arange(len(sample_idx) + _SAMPLES - 1) - _SAMPLES // 2, mode="clip"
    )
    padded = channels.take(padded_idx, axis=1).take(padded_idx, axis=2).astype(np.int32)
    vertical_sums = sum(
        padded[:, offset : offset + len(sample_idx)] for offset in range(_SAMPLES)
    )
    window_sums = sum(
        vertical_sums[..., offset : offset + len(sample_idx)]
        for offset in range(_SAMPLES)
    )
    neighbourhood = encode_colour(
        np.minimum(window_sums * _LEVELS // (255 * _SAMPLES**2), _LEVELS - 1)
    )
    return encode_colour(
        channels >> (8 - _LEVEL_BITS)
    ) * NUM_COLOURS + neighbourhood.repeat(_STRIDE, axis=1).repeat(_STRIDE, axis=0)


def context_probabilities(weights: Weights, contexts: np.ndarray) -> np.ndarray:
    """Return the label probabilities for each context id in ``contexts``."""
    return softmax(
        weights["own"][contexts // NUM_COLOURS]
        + weights["around"][contexts % NUM_COLOURS]
    )


class PixelClassifier(StoredModel, Segmenter):
    """Softmax regression on the colours of a pixel and its neighbourhood. Output channel 0 is background."""

    takes_bytes = True

    def load(self):
        weights = {
            name: array.astype(np.float32)
            for name, array in read_weights(self.path).items()
        }
        probabilities = context_probabilities(weights, np.arange(NUM_COLOURS**2))
        return lambda inputs: (
            probabilities.take(pixel_contexts(image), axis=0) for image in inputs
        )


def propose_regions(image: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the corners of candidate pipe regions, and ``NUM_REGION_FEATURES`` colour and shape features for each.

    Proposals are single-colour connected components plus inscribed discs, since touching pipes form one component.
    """
    # Lighting varies, so set the threshold per image, midway between its dark and bright percentiles.
    brightness = np.maximum.reduce([image[..., channel] for channel in range(3)])
    dark, bright = np.percentile(brightness[::2, ::2], [5, 99.5])
    threshold = int(max((dark + bright) / 2, min(dark + _MIN_CONTRAST, 255)))
    components = ColourDetector(threshold).find(image)
    discs = inscribed_discs(brightness >= threshold, _MIN_RADIUS)
    corners = np.vstack([components.corners, discs])
    keep_mask = graphs.non_max_suppression(
        np.zeros(len(corners), np.int64), corners.T, [CASCADE_IOU]
    )[0]
    corners = corners[keep_mask]
    fill_ratio = np.append(components.conf, np.full(len(discs), np.pi / 4))[keep_mask]
    # A disc much narrower than the widest is often just a gap between pipes. The head learns how to weight this.
    disc_widths = np.append(np.zeros(len(components.conf)), discs[:, 2] - discs[:, 0])
    is_disc = disc_widths[keep_mask] > 0
    narrowness = is_disc * (1 - disc_widths[keep_mask] / disc_widths.max(initial=1))

    size = corners[:, 2:] - corners[:, :2]
    x, y = (
        corners[:, :2].T[..., None] + size.T[..., None] * np.array([0.25, 0.5, 0.75])
    ).astype(np.int64)
    colour_features = image[y[:, :, None], x[:, None, :]].mean(axis=(1, 2)) / threshold
    log_area = np.log(size.prod(axis=1))
    median_log_area = np.median(log_area) if len(log_area) else 0
    shape_features = [
        fill_ratio,
        abs(np.log(size[:, 0] / size[:, 1])),
        abs(log_area - median_log_area),
        log_area / 10,
        is_disc,
        narrowness,
    ]
    return corners, np.column_stack(
        [np.ones(len(fill_ratio)), colour_features, *shape_features]
    )


def box_scale(corners: np.ndarray) -> np.ndarray:
    """Return (width, height, width, height) for each box, used to scale bounding box regression offsets."""
    return np.tile(corners[:, 2:] - corners[:, :2], 2)


def classify_regions(
    weights: Weights, corners: np.ndarray, features: np.ndarray
) -> Detections:
    """Return each proposal's most likely pipe class, its probability, and the refined box corners."""
    class_probs = softmax(features @ weights["head"])[:, 1:]
    refined_corners = corners + features @ weights["correction"] * box_scale(corners)
    return Detections(
        weights["class_ids"][class_probs.argmax(axis=1)],
        class_probs.max(axis=1),
        refined_corners,
    )


class RegionDetector(StoredModel, Detector):
    """Two-stage detector: region proposals, then a linear head for classification and bounding box regression."""

    def load(self):
        weights = read_weights(self.path)
        return lambda images: [
            classify_regions(weights, *propose_regions(image)) for image in images
        ]
