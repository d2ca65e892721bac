"""Naive Python reference implementations of the pixel and bounding box operations.

A picture is a list of rows of (B, G, R) tuples. A plane is a single channel, stored as a list of rows of numbers.
"""

from __future__ import annotations

import json
import re
import struct
import zlib
from base64 import b64decode
from collections import Counter
from fractions import Fraction
from functools import cache
from hashlib import sha256
from itertools import accumulate
from math import floor, hypot

import numpy as np


def size(picture) -> tuple[int, int]:
    return (len(picture[0]), len(picture)) if picture and picture[0] else (0, 0)


def flat(plane) -> list:
    return [value for row in plane for value in row]


def digest(picture) -> str:
    values = flat(picture)
    return sha256(
        bytes(flat(values) if values and isinstance(values[0], tuple) else values)
    ).hexdigest()


def map_pixels(func, *planes):
    return tuple(tuple(map(func, *rows)) for rows in zip(*planes))


def make_grid(width: int, height: int, value_fn):
    return tuple(tuple(value_fn(x, y) for x in range(width)) for y in range(height))


def level(numerator: int, denominator: int) -> int:
    """Convert a quotient to a pixel value by rounding half up and clamping to [0, 255]."""
    return min(max((2 * numerator + denominator) // (2 * denominator), 0), 255)


def to_float32(value: float) -> float:
    return struct.unpack("f", struct.pack("f", value))[0]


def label_path(path: str) -> str:
    return (
        re.sub("^(train|valid|test)/images/", r"\1/labels/", path).rpartition(".")[0]
        + ".txt"
    )


def png_predictor(filter_type: int, left: int, up: int, upper_left: int) -> int:
    if filter_type == 4:
        return min(
            (left, up, upper_left),
            key=lambda value: abs(left + up - upper_left - value),
        )
    return (0, left, up, (left + up) // 2)[filter_type]


@cache
def decode(content: bytes | None):
    """Decode a PNG or BMP file, returning None if it is unreadable."""
    try:
        return (
            _decode_bmp(content) if content.startswith(b"BM") else _decode_png(content)
        )
    except (AssertionError, AttributeError, struct.error, zlib.error):
        return None


def _decode_bmp(content: bytes):
    offset, _, width, height = struct.unpack_from("<IIii", content, 10)
    stride = 3 * width + -3 * width % 4
    assert len(content) >= offset + stride * abs(height)
    rows = make_grid(
        width,
        abs(height),
        lambda x, y: struct.unpack_from("3B", content, offset + y * stride + 3 * x),
    )
    return rows[::-1] if height > 0 else rows


def _decode_png(content: bytes):
    assert content.startswith(b"\x89PNG")
    remaining, chunks = content[8:], {}
    while b"IEND" not in chunks:
        length = int.from_bytes(remaining[:4])
        chunk_type, data, crc = struct.unpack_from(f">4s{length}sI", remaining, 4)
        assert zlib.crc32(chunk_type + data) == crc
        chunks[chunk_type], remaining = (
            chunks.get(chunk_type, b"") + data,
            remaining[length + 12 :],
        )
    width, height, _, color_type = struct.unpack_from(">IIBB", chunks[b"IHDR"])
    n_channels = {0: 1, 2: 3, 6: 4}[color_type]
    raw = iter(zlib.decompress(chunks[b"IDAT"]))
    lines = [[0] * (width + 1) * n_channels]
    for _ in range(height):
        filter_type, line = next(raw), [0] * n_channels
        for i in range(width * n_channels):
            line.append(
                (
                    next(raw)
                    + png_predictor(
                        filter_type, line[i], lines[-1][i + n_channels], lines[-1][i]
                    )
                )
                % 256
            )
        lines.append(line)
    channel_order = (0, 0, 0) if n_channels == 1 else (2, 1, 0)
    return make_grid(
        width,
        height,
        lambda x, y: tuple(
            lines[y + 1][(x + 1) * n_channels + channel] for channel in channel_order
        ),
    )


def reflect_index(position: int, length: int) -> int:
    while length > 1 and not 0 <= position < length:
        position = -position if position < 0 else 2 * (length - 1) - position
    return position if length > 1 else 0


def _interpolation_weights(
    position: Fraction, length: int, scale: int
) -> list[tuple[int, int]]:
    """Return the two indices around a position, clamped to bounds, with weights that sum to ``scale``."""
    lower = floor(position)
    upper_weight = int((position - lower) * scale)
    return [
        (min(max(lower, 0), length - 1), scale - upper_weight),
        (min(max(lower + 1, 0), length - 1), upper_weight),
    ]


def equalize_tiles(plane):
    width, height = size(plane)
    padding = 1 if width % 8 or height % 8 else 0
    tile_w = width // 8 + padding
    tile_h = height // 8 + padding

    def build_lookup_table(column: int, row: int) -> list[int]:
        xs = range(column * tile_w, (column + 1) * tile_w)
        ys = range(row * tile_h, (row + 1) * tile_h)
        counts = Counter(
            plane[reflect_index(y, height)][reflect_index(x, width)]
            for x in xs
            for y in ys
        )
        bins = [
            min(counts[value], max(1, tile_w * tile_h // 128)) for value in range(256)
        ]
        excess = tile_w * tile_h - sum(bins)
        bins = [count + excess // 256 for count in bins]
        for i in range(excess % 256):
            bins[i * (256 // (excess % 256))] += 1
        return [
            level(255 * cumulative, tile_w * tile_h) for cumulative in accumulate(bins)
        ]

    lookup_tables = make_grid(8, 8, build_lookup_table)
    x_weights = [
        _interpolation_weights(Fraction(x, tile_w) - Fraction(1, 2), 8, 2 * tile_w)
        for x in range(width)
    ]
    y_weights = [
        _interpolation_weights(Fraction(y, tile_h) - Fraction(1, 2), 8, 2 * tile_h)
        for y in range(height)
    ]

    def interpolate(x: int, y: int) -> int:
        total = sum(
            a * b * lookup_tables[j][i][plane[y][x]]
            for i, a in x_weights[x]
            for j, b in y_weights[y]
        )
        return level(total, 4 * tile_w * tile_h)

    return make_grid(width, height, interpolate)


@cache
def equalized(picture):
    gray = map_pixels(
        lambda p: level(114 * p[0] + 587 * p[1] + 299 * p[2], 1000), picture
    )
    return equalize_tiles(map_pixels(lambda value: level(12 * value + 100, 10), gray))


def _convolve(plane, kernel_x, kernel_y):
    def convolve_and_transpose(rows, weights):
        length, radius = len(rows[0]), len(weights) // 2
        taps = [
            [
                (reflect_index(x + i, length), weight)
                for i, weight in enumerate(weights, -radius)
            ]
            for x in range(length)
        ]
        return [
            [sum(weight * row[index] for index, weight in window) for row in rows]
            for window in taps
        ]

    return convolve_and_transpose(convolve_and_transpose(plane, kernel_x), kernel_y)


def _around(plane, x: int, y: int, after: int) -> list:
    return [
        value
        for row in plane[max(y - 1, 0) : y + after + 1]
        for value in row[max(x - 1, 0) : x + after + 1]
    ]


@cache
def edges(picture):
    blurred = map_pixels(
        lambda total: level(total, 16),
        _convolve(equalized(picture), [1, 2, 1], [1, 2, 1]),
    )
    smoothed = map_pixels(
        lambda total: level(total, 256),
        _convolve(blurred, [1, 4, 6, 4, 1], [1, 4, 6, 4, 1]),
    )
    sharpened = map_pixels(lambda b, c: level(12 * b - 2 * c, 10), blurred, smoothed)
    gradients = _convolve(sharpened, [-1, 0, 1], [1, 2, 1]), _convolve(
        sharpened, [1, 2, 1], [-1, 0, 1]
    )
    magnitude = map_pixels(
        lambda gx, gy: level(min(abs(gx), 255) + min(abs(gy), 255), 2), *gradients
    )
    return make_grid(*size(picture), lambda x, y: max(_around(magnitude, x, y, 0)))


@cache
def overlay(picture):
    """Return the edge overlay and a label per pixel: ``black``, ``gray`` or ``own`` (unchanged)."""
    edge_map = edges(picture)
    dilated = make_grid(*size(edge_map), lambda x, y: max(_around(edge_map, x, y, 1)))
    labels = map_pixels(
        lambda edge, local_max: (
            "black" if edge > 120 else "gray" if local_max > 120 else "own"
        ),
        edge_map,
        dilated,
    )
    return (
        map_pixels(
            lambda label, edge, pixel: {
                "black": (0, 0, 0),
                "gray": (edge,) * 3,
                "own": pixel,
            }[label],
            labels,
            edge_map,
            picture,
        ),
        labels,
    )


@cache
def brightened(picture):
    to_xyz = np.array(
        [
            [0.412453, 0.357580, 0.180423],
            [0.212671, 0.715160, 0.072169],
            [0.019334, 0.119193, 0.950227],
        ]
    )
    to_rgb = np.linalg.inv(to_xyz)
    white_point = to_xyz.sum(axis=1)

    @cache
    def to_lab(pixel):
        linear = [
            (
                v / 255 / 12.92
                if v / 255 <= 0.04045
                else ((v / 255 + 0.055) / 1.055) ** 2.4
            )
            for v in pixel[::-1]
        ]
        x, y, z = (
            t ** (1 / 3) if t > 216 / 24389 else (24389 / 27 * t + 16) / 116
            for t in to_xyz @ linear / white_point
        )
        return 116 * y - 16, 500 * (x - y), 200 * (y - z)

    @cache
    def with_lightness(pixel, lightness):
        (_, a, b), y = to_lab(pixel), (lightness * 100 / 255 + 16) / 116
        xyz = [
            t**3 if t > 6 / 29 else (116 * t - 16) * 27 / 24389
            for t in (y + a / 500, y, y - b / 200)
        ]
        values = [
            12.92 * v if v <= 0.0031308 else 1.055 * v ** (1 / 2.4) - 0.055
            for v in to_rgb @ (xyz * white_point)
        ]
        return tuple(min(max(floor(255 * v + 0.5), 0), 255) for v in values[::-1])

    return map_pixels(
        with_lightness,
        picture,
        equalize_tiles(
            map_pixels(lambda pixel: floor(to_lab(pixel)[0] * 2.55 + 0.5), picture)
        ),
    )


@cache
def resized(picture, side: int = 256):
    x_weights, y_weights = (
        [
            _interpolation_weights(
                Fraction((2 * i + 1) * length, 2 * side) - Fraction(1, 2),
                length,
                2 * side,
            )
            for i in range(side)
        ]
        for length in size(picture)
    )

    def interpolate(x: int, y: int) -> tuple:
        (left, a), (right, b), (top, c), (bottom, d) = *x_weights[x], *y_weights[y]
        neighbors = zip(
            picture[top][left],
            picture[top][right],
            picture[bottom][left],
            picture[bottom][right],
        )
        return tuple(
            level(c * (a * p + b * q) + d * (a * r + b * s), 4 * side * side)
            for p, q, r, s in neighbors
        )

    return make_grid(side, side, interpolate)


def resize_nearest(plane, width: int, height: int):
    return make_grid(
        width,
        height,
        lambda x, y: plane[y * len(plane) // height][x * len(plane[0]) // width],
    )


def regions(plane, diagonal: bool) -> list[list[tuple[int, int]]]:
    """Return the (x, y) pixels of each connected component of equal non-zero values, by flood fill in raster order."""
    unvisited = {
        (x, y): value
        for y, row in enumerate(plane)
        for x, value in enumerate(row)
        if value
    }
    offsets = [
        (dx, dy)
        for dx in (-1, 0, 1)
        for dy in (-1, 0, 1)
        if diagonal or not (dx and dy)
    ]
    components = []
    for seed in list(unvisited):
        if value := unvisited.pop(seed, None):
            components.append([seed])
            for x, y in components[-1]:
                for neighbor in [(x + dx, y + dy) for dx, dy in offsets]:
                    if unvisited.get(neighbor) == value:
                        components[-1].append(neighbor)
                        del unvisited[neighbor]
    return components


def roi(mask) -> tuple[int, int, int, int] | None:
    foreground = [
        (x, y) for y, row in enumerate(mask) for x, value in enumerate(row) if value
    ]
    if not foreground:
        return None
    (xs, ys), (width, height) = zip(*foreground), size(mask)
    return (
        max(min(xs) - 5, 0),
        max(min(ys) - 5, 0),
        min(max(xs) + 6, width - 1),
        min(max(ys) + 6, height - 1),
    )


def crop(picture, x1: int, y1: int, x2: int, y2: int):
    return tuple(row[x1:x2] for row in picture[y1:y2])


@cache
def detect(picture) -> list[tuple]:
    """Return the detected boxes as (class_id, conf, x1, y1, x2, y2) tuples."""
    color_codes = map_pixels(
        lambda p: (p[0] >= 128) + 2 * (p[1] >= 128) + 4 * (p[2] >= 128), picture
    )
    boxes = []
    for region in regions(color_codes, diagonal=False):
        xs, ys = zip(*region)
        x1 = min(xs)
        y1 = min(ys)
        x2 = max(xs) + 1
        y2 = max(ys) + 1
        if len(region) >= 12:
            boxes.append(
                (
                    color_codes[ys[0]][xs[0]] - 1,
                    len(region) / ((x2 - x1) * (y2 - y1)),
                    x1,
                    y1,
                    x2,
                    y2,
                )
            )
    return boxes


def draw_boxes(picture, boxes):
    """Return the picture with the boxes outlined, and the outline pixel count. Box tuples end in x1, y1, x2, y2."""
    width, height = size(picture)
    outline = {
        (x, y)
        for *_, x1, y1, x2, y2 in boxes
        for x in range(max(x1, 0), min(x2 + 1, width))
        for y in range(max(y1, 0), min(y2 + 1, height))
        if not (x1 + 2 <= x <= x2 - 2 and y1 + 2 <= y <= y2 - 2)
    }
    return make_grid(
        width, height, lambda x, y: (0, 255, 0) if (x, y) in outline else picture[y][x]
    ), len(outline)


def rasterize_mask(annotations, width: int, height: int, side: int):
    mask = [[0] * width for _ in range(height)]
    for box in annotations:
        for y in range(max(box["y1"], 0), min(box["y2"], height)):
            for x in range(max(box["x1"], 0), min(box["x2"], width)):
                mask[y][x] = box["mask_label"]
    return resize_nearest(mask, side, side)


def iou(a, b) -> float:
    """Return the intersection over union of two box tuples that end in x1, y1, x2, y2."""
    (*_, ax1, ay1, ax2, ay2), (*_, bx1, by1, bx2, by2) = a, b
    intersection = max(min(ax2, bx2) - max(ax1, bx1), 0) * max(
        min(ay2, by2) - max(ay1, by1), 0
    )
    return (
        intersection
        / ((ax2 - ax1) * (ay2 - ay1) + (bx2 - bx1) * (by2 - by1) - intersection)
        if intersection
        else 0.0
    )


def rank_by_confidence(boxes) -> list[int]:
    return sorted(range(len(boxes)), key=lambda index: -boxes[index][1])


def suppress(boxes, threshold: float, by_class: bool = False) -> list[int]:
    """Apply non-maximum suppression and return the indices of the kept boxes, highest confidence first."""
    kept_indices = []
    for index in rank_by_confidence(boxes):
        kept_boxes = [
            boxes[other]
            for other in kept_indices
            if not by_class or boxes[other][0] == boxes[index][0]
        ]
        if all(iou(kept_box, boxes[index]) <= threshold for kept_box in kept_boxes):
            kept_indices.append(index)
    return kept_indices


def center_distance(a, b) -> float:
    """Return the distance between the centers of two box tuples that end in x1, y1, x2, y2."""
    return hypot(a[-4] + a[-2] - b[-4] - b[-2], a[-3] + a[-1] - b[-3] - b[-1]) / 2


def cluster_boxes(boxes, radius: float) -> list[int]:
    """Return each box's cluster id, which is the index of the first box in its cluster."""
    cluster_ids = {}
    for seed in range(len(boxes)):
        queue = [] if seed in cluster_ids else [seed]
        for index in queue:
            cluster_ids[index] = seed
            neighbors = [
                i
                for i, box in enumerate(boxes)
                if i not in cluster_ids and center_distance(box, boxes[index]) <= radius
            ]
            cluster_ids.update(dict.fromkeys(neighbors, seed))
            queue += neighbors
    return [cluster_ids[index] for index in range(len(boxes))]


def match(boxes, gt_boxes, threshold: float, by_class: bool = True) -> dict[int, int]:
    """Greedily match boxes to ground truth and return a mapping from box index to ground-truth index."""
    matches = {}
    for index in rank_by_confidence(boxes):
        candidates = [
            i
            for i, gt_box in enumerate(gt_boxes)
            if not by_class or gt_box[0] == boxes[index][0]
        ]
        unmatched = sorted(set(candidates) - set(matches.values()))
        best = max(
            unmatched, key=lambda i: iou(gt_boxes[i], boxes[index]), default=None
        )
        if best is not None and iou(gt_boxes[best], boxes[index]) >= threshold - 1e-9:
            matches[index] = best
    return matches


def parse_valid_box(box: dict | None, cast_coord=int) -> tuple | None:
    """Convert a recorded box to (class_id, conf, x1, y1, x2, y2), returning None if it is invalid."""
    values = [box and box[name] for name in ("conf", "cx", "cy", "w", "h")]
    if (
        None in values
        or box["class_id"] is None
        or not all(abs(value) <= 1e6 for value in values)
    ):
        return None
    conf, cx, cy, w, h = values
    return (
        box["class_id"],
        conf,
        *map(cast_coord, (cx - w / 2, cy - h / 2, cx + w / 2, cy + h / 2)),
    )


def count_direct(picture, class_id: int | None = None) -> tuple[int, str | None]:
    """Return the direct method's count and the digest of its overlay with the boxes drawn on it."""
    if picture is None:
        return 0, None
    overlaid, _ = overlay(picture)
    boxes = [
        box for box in detect(overlaid) if box[1] >= 0.34 and class_id in (None, box[0])
    ]
    return len(boxes), digest(draw_boxes(overlaid, boxes)[0])


@cache
def count_cascade(picture) -> tuple:
    """Return the ROI's x1, y1, x2, y2, followed by the detector, segmenter and final counts."""
    mask = resize_nearest(
        map_pixels(lambda pixel: max(pixel) > 102, resized(picture)), *size(picture)
    )
    region = roi(mask)
    segmenter_count = len(regions(mask, diagonal=True))
    detector_count = (
        len(
            suppress(
                [box for box in detect(crop(picture, *region)) if box[1] > 0.3], 0.3
            )
        )
        if region
        else 0
    )
    return (
        *(region or [None] * 4),
        detector_count,
        segmenter_count,
        detector_count or segmenter_count,
    )


def request_id(record) -> str:
    return (
        f"{record.msg_partition}-{record.msg_offset}"
        if record.msg_key is None
        else record.msg_key
    )


def parse_request(value: bytes | None) -> tuple[str, object]:
    """Return a message's validation verdict and the value of its ``image`` field."""
    if value is None:
        return "null_value", None
    try:
        body = json.loads(value.decode(), parse_constant=int)
    except ValueError:
        return "bad_json", None
    if not isinstance(body, dict):
        return "not_object", None
    return ("accepted", body["image"]) if "image" in body else ("no_image", None)


def payload(image, strip_header: bool) -> bytes | None:
    if not isinstance(image, str):
        return None
    if strip_header and image.startswith("data:image"):
        return payload(image.split(",")[1], False) if "," in image else None
    base64_text = re.sub("[^A-Za-z0-9+/=]", "", image)
    return (
        b64decode(base64_text)
        if len(base64_text) % 4 == 0 and re.fullmatch("[^=]*={0,2}", base64_text)
        else None
    )


def expected_response(value: bytes | None) -> tuple[str, int | None, str | None] | None:
    """Return the expected (status, count, cause) for a message, or None if it is not an accepted request."""
    verdict, image = parse_request(value)
    if verdict != "accepted":
        return None
    content = payload(image, strip_header=False)
    if picture := decode(content):
        return "success", len(detect(picture)), None
    if not isinstance(image, str):
        return "error", None, "not_string"
    return "error", None, "bad_base64" if content is None else "bad_image"
