"""Connected regions of one mask, found on its horizontal runs rather than on single pixels."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tallyframe.kernels.graphs import expand_ranges, merge_components


class Runs(NamedTuple):
    """Half-open runs of one non-zero value, in reading order. Regions are numbered in that order too."""

    row: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    value: np.ndarray
    region: np.ndarray


def find_connected_runs(plane: np.ndarray, diagonal: bool) -> Runs:
    """The runs of ``plane`` with their regions; ``diagonal`` also joins runs that touch at a corner."""
    stride = plane.shape[1] + 1
    flat = np.zeros(len(plane) * stride + 1, plane.dtype)
    flat[1:].reshape(-1, stride)[:, :-1] = plane
    changes = np.flatnonzero(flat[1:] != flat[:-1])
    opening = np.flatnonzero(flat[changes + 1])
    start = changes[opening]
    stop = changes[opening + 1]
    value = flat[start + 1]
    upper, lower = expand_ranges(
        np.searchsorted(stop, start + stride - diagonal, "right"),
        np.searchsorted(start, stop + stride + diagonal, "left"),
    )
    alike = value[upper] == value[lower]
    index = np.arange(len(start))
    first = merge_components(index, upper[alike], lower[alike])
    region = (np.cumsum(first == index) - 1)[first]
    return Runs(start // stride, start % stride, stop % stride, value, region)


def inscribed_discs(foreground: np.ndarray, min_radius: int) -> np.ndarray:
    """The corners of the discs that just fit into the foreground, largest first, by eroding it layer by layer."""
    # A mask is one integer with a bit per pixel and an empty bit after each row, so that a shift moves all of it.
    stride = foreground.shape[1] + 1
    planes = np.zeros((2, len(foreground), stride), bool)
    planes[0, :, :-1], planes[1, :, :-1] = True, foreground
    packed = np.packbits(planes.reshape(2, -1), axis=1, bitorder="little")
    picture, layer = (int.from_bytes(plane.tobytes(), "little") for plane in packed)

    def shrunk(mask: int, diagonal: bool) -> int:
        across = mask & (mask << 1) & (mask >> 1)
        down = across if diagonal else mask
        return across & (down << stride) & (down >> stride)

    def places(mask: int) -> np.ndarray:
        octets = np.frombuffer(mask.to_bytes(packed.shape[1], "little"), np.uint8)
        (filled,) = (octets != 0).nonzero()
        (bits,) = np.unpackbits(octets[filled], bitorder="little").nonzero()
        return 8 * filled[bits // 8] + bits % 8

    # A single dark pixel is dirt on a cap, not a gap between two.
    layer |= (layer << 1) & (layer >> 1) & (layer << stride) & (layer >> stride)
    centres = [np.empty(0, np.intp)]
    radii = [0]
    radius = 1
    while layer:
        deeper = shrunk(layer, diagonal=radius % 2 == 0)
        if radius >= min_radius and (
            peaks := layer & shrunk(shrunk(picture ^ deeper, True), True)
        ):
            centres.insert(0, places(peaks))
            radii.insert(0, radius)
        layer, radius = deeper, radius + 1
    (y, x), radii = np.divmod(np.concatenate(centres), stride), np.repeat(
        radii, list(map(len, centres))
    )
    return np.column_stack([x - radii, y - radii, x + radii, y + radii]) + 0.5


class UpscaledMask:
    """A map of foreground cells, stretched over a picture by nearest neighbour.

    It is measured on the cells, so the cost does not depend on the size of the picture.
    """

    def __init__(self, cells: np.ndarray, width: int, height: int):
        rows, self.y_edges = self._visible(cells.shape[0], height)
        columns, self.x_edges = self._visible(cells.shape[1], width)
        self.cells = cells.take(rows, axis=0).take(columns, axis=1)

    @staticmethod
    def _visible(cells: int, pixels: int) -> tuple[np.ndarray, np.ndarray]:
        edges = -(-np.arange(cells + 1) * pixels // cells)
        visible = np.flatnonzero(edges[1:] > edges[:-1])
        return visible, np.append(edges[visible], pixels)

    def pixels(self) -> np.ndarray:
        """The mask at the picture's size."""
        return self.cells.repeat(np.diff(self.x_edges), axis=1).repeat(
            np.diff(self.y_edges), axis=0
        )

    def envelope(self, margin: int) -> tuple[int, int, int, int] | None:
        """The corners around all foreground plus a margin, kept on the picture; None without foreground."""
        columns = np.flatnonzero(self.cells.any(axis=0))
        rows = np.flatnonzero(self.cells.any(axis=1))
        if not len(rows):
            return None
        return (
            int(max(self.x_edges[columns[0]] - margin, 0)),
            int(max(self.y_edges[rows[0]] - margin, 0)),
            int(min(self.x_edges[columns[-1] + 1] + margin, self.x_edges[-1] - 1)),
            int(min(self.y_edges[rows[-1] + 1] + margin, self.y_edges[-1] - 1)),
        )

    def region_sizes(self) -> np.ndarray:
        """The pixels in each 8-connected region of foreground."""
        runs = find_connected_runs(self.cells, diagonal=True)
        pixels = (self.x_edges[runs.stop] - self.x_edges[runs.start]) * np.diff(
            self.y_edges
        )[runs.row]
        return np.bincount(runs.region, pixels).astype(np.int64)
