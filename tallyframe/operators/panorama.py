"""Connected-component labelling for masks too large for one row or task, such as a stitched view of a whole yard.

The plane is split into square tiles that overlap by one pixel, so any two adjacent pixels, including diagonal ones,
share a tile. Each tile is labelled independently. Components of neighbouring tiles that share a pixel are then merged
and their statistics aggregated. A task processes only one tile at a time, regardless of region size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.kernels.regions import Runs, find_connected_runs
from tallyframe.operators.components import connected_components
from tallyframe.runtime import (
    ship_package,
    repartition_by_keys,
    store,
    materialize_with_cleanup,
)

# Log2 of the tile size. A tile must be at least as wide as the 64 pixels packed into one word.
TILE_BITS = 10
_WORD_BITS = 6

# Scanlines are grouped into bands, one per shuffled row. With one row per word, the key would dominate the row size.
_BAND_BITS = 4
_BAND_LINES = 1 << _BAND_BITS

_COMPONENT_SCHEMA = (
    "first_y bigint, first_x bigint, pixels bigint, x1 bigint, x2 bigint, y2 bigint, "
    "contacts array<struct<x: bigint, y: bigint>>"
)


def find_regions(masks: DataFrame, tile_bits: int = TILE_BITS) -> DataFrame:
    """Find the 8-connected regions of sparse masks whose ``runs`` are offset by ``left`` and ``top`` on one plane.

    Masks may overlap and have negative offsets; every label counts as foreground. Each region has its first pixel
    in row-major order (``first_x``, ``first_y``), its area in ``pixels``, and a half-open bounding box.
    """
    if tile_bits < _WORD_BITS:
        raise ValueError(f"A tile needs at least {_WORD_BITS} bits.")
    ship_package(masks.sparkSession)

    def label_group(key: tuple[pa.Scalar, ...], blocks: pa.Table) -> pa.Table:
        return _label_tile(
            *(tile_idx.as_py() << tile_bits for tile_idx in key), 1 << tile_bits, blocks
        )

    def build_regions() -> DataFrame:
        tiles = repartition_by_keys(
            _assign_tiles(_to_bitmap_blocks(masks), tile_bits), "tile_x", "tile_y"
        ).groupBy("tile_x", "tile_y")
        components = store(
            tiles.applyInArrow(label_group, _COMPONENT_SCHEMA).withColumn(
                "node", F.monotonically_increasing_id()
            ),
            "parts",
        )
        # A pixel belongs to at most four tiles.
        min_node = F.min("node").over(Window.partitionBy("x", "y")).alias("partner")
        edges = store(
            components.select("node", F.inline("contacts"))
            .select("node", min_node)
            .distinct(),
            "links",
        )
        first_pixel = F.min(F.struct("first_y", "first_x"))
        merged = (
            components.filter("size(contacts) > 0")
            .join(connected_components(edges), "node", "left")
            .groupBy(F.coalesce("root", "node").alias("region"))
            .agg(
                first_pixel.first_y,
                first_pixel.first_x,
                F.sum("pixels"),
                F.min("x1"),
                F.max("x2"),
                F.max("y2"),
            )
        )
        regions = (
            components.filter("size(contacts) = 0")
            .drop("contacts", "node")
            .union(merged.drop("region"))
        )
        return regions.selectExpr(
            "first_x", "first_y", "pixels", "x1", "first_y AS y1", "x2", "y2"
        )

    return materialize_with_cleanup(build_regions, "regions")


def _to_bitmap_blocks(masks: DataFrame) -> DataFrame:
    """Pack the foreground into blocks one 64-pixel ``word`` wide and one ``band`` high, with one word per scanline.

    Partial aggregation merges overlapping masks before the shuffle.
    """
    runs = masks.select("left", "top", F.inline("runs")).filter("x1 < x2")
    line_exprs = [
        F.expr(f"bit_or(IF(line = {line}, bits, 0))") for line in range(_BAND_LINES)
    ]
    return (
        runs.selectExpr(
            "bigint(top) + y AS y",
            "bigint(left) + x1 AS first",
            "bigint(left) + x2 - 1 AS last",
        )
        .selectExpr(
            "*",
            f"explode(sequence(first >> {_WORD_BITS}, last >> {_WORD_BITS})) AS word",
        )
        .selectExpr(
            "*",
            "int(greatest(first - 64 * word, 0)) AS low",
            "int(least(last - 64 * word, 63)) AS high",
        )
        .selectExpr(
            "*",
            f"pmod(y, {_BAND_LINES}) AS line",
            "(-1L >>> (63 - high + low)) << low AS bits",
        )
        .groupBy(F.expr(f"y >> {_BAND_BITS} AS band"), "word")
        .agg(F.array(line_exprs).alias("lines"))
    )


def _assign_tiles(blocks: DataFrame, tile_bits: int) -> DataFrame:
    """Assign each block to its tile, replicating it to adjacent tiles if it has foreground on the top or left edge."""
    x, y = "64 * word", f"{_BAND_LINES} * band"
    tile_x_range = f"sequence(({x} - int(exists(lines, bits -> (bits & 1) = 1))) >> {tile_bits}, ({x}) >> {tile_bits})"
    tile_y_range = (
        f"sequence(({y} - int(lines[0] != 0)) >> {tile_bits}, ({y}) >> {tile_bits})"
    )
    return blocks.selectExpr("*", f"explode({tile_x_range}) AS tile_x").selectExpr(
        "*", f"explode({tile_y_range}) AS tile_y"
    )


def _label_tile(left: int, top: int, tile_size: int, blocks: pa.Table) -> pa.Table:
    """Find a tile's connected components. The last row and column belong to adjacent tiles and add no ``pixels``."""
    y = _BAND_LINES * blocks["band"].to_numpy()[:, None] - top + np.arange(_BAND_LINES)
    word_idx = blocks["word"].to_numpy()[:, None] - (left >> _WORD_BITS)
    packed = np.zeros((tile_size + _BAND_LINES, (tile_size >> _WORD_BITS) + 1), "<i8")
    packed[y, word_idx] = (
        pc.list_flatten(blocks["lines"]).to_numpy().reshape(-1, _BAND_LINES)
    )
    pixels = np.unpackbits(
        packed[: tile_size + 1].view(np.uint8),
        axis=1,
        count=tile_size + 1,
        bitorder="little",
    )
    runs = find_connected_runs(pixels, True)
    contact_x, contact_y, contact_labels = _find_border_contacts(runs, tile_size)
    order = np.argsort(runs.region, kind="stable")
    row, start, stop, _, labels = (field[order] for field in runs)
    offsets = np.flatnonzero(np.diff(labels, prepend=-1))
    contacts = pa.StructArray.from_arrays(
        [left + contact_x, top + contact_y], ["x", "y"]
    )
    return pa.table(
        {
            "first_y": top + row[offsets],
            "first_x": left + start[offsets],
            "pixels": np.add.reduceat(
                (np.minimum(stop, tile_size) - start) * (row < tile_size), offsets
            ),
            "x1": left + np.minimum.reduceat(start, offsets),
            "x2": left + np.maximum.reduceat(stop, offsets),
            "y2": top + np.maximum.reduceat(row, offsets) + 1,
            "contacts": pa.ListArray.from_arrays(
                np.searchsorted(contact_labels, np.arange(len(offsets) + 1)), contacts
            ),
        }
    )


def _find_border_contacts(runs: Runs, tile_size: int) -> np.ndarray:
    """Return the x, y and label of the first pixel of each foreground run along the four tile edges, sorted by label.

    The adjacent tile has the same runs on the shared edge, so one pixel per run is enough to link the components.
    """
    edge_contacts = [
        np.array([runs.start, runs.row, runs.region])[:, runs.row % tile_size == 0]
    ]
    for x, touches_edge in ((0, runs.start == 0), (tile_size, runs.stop > tile_size)):
        rows = runs.row[touches_edge]
        labels = runs.region[touches_edge]
        edge_contacts.append(
            np.array([np.full(len(rows), x), rows, labels])[
                :, np.diff(rows, prepend=-2) > 1
            ]
        )
    contacts = np.hstack(edge_contacts)
    return contacts[:, np.argsort(contacts[2])]
