"""Masks as runs of pixels, made, measured and expanded by built-in functions alone.

A sparse mask is a row with ``width``, ``height`` and ``runs``. A run is a longest stretch ``x1 <= x < x2`` of the row
``y`` with one ``mask_label`` other than 0, and runs are listed in reading order.

Both kinds of mask are made of rectangles, so they are swept from edge to edge rather than painted pixel by pixel: all
rows between two horizontal edges have the same runs, and the label can change only at a vertical edge.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.defaults import ROI_MARGIN, SEGMENTER_SIZE
from tallyframe.functions.scalars import let
from tallyframe.operators.masks import ROI_COLUMNS_NAMES, Foreground, is_well_formed
from tallyframe.operators.rowwise import evaluate_once


def annotations_to_rle(rows: DataFrame, size: int = SEGMENTER_SIZE) -> DataFrame:
    """Turn pictures of ``width`` and ``height`` with ``annotations`` into the sparse form of ``rasterize_masks``."""
    scaled = "int((least(greatest(bigint(box.{0}), 0), {1}) * {2} + {1} - 1) div {1}) AS {0}".format
    sides = {"x1": "width", "y1": "height", "x2": "width", "y2": "height"}
    corners = ", ".join(scaled(corner, side, size) for corner, side in sides.items())
    on_mask = F.expr(
        f"transform(annotations, box -> struct({corners}, box.mask_label))"
    )

    def sweep(boxes: Column) -> Column:
        def spans_at(y: Column) -> Column:
            return let(
                F.filter(boxes, lambda box: (box.y1 <= y) & (y < box.y2)), topmost_spans
            )

        return _sweep_rows(_edges(boxes.y1, boxes.y2), spans_at)

    def topmost_spans(boxes: Column) -> Column:
        def label_at(x: Column) -> Column:
            return F.try_element_at(
                F.filter(boxes, lambda box: (box.x1 <= x) & (x < box.x2)), F.lit(-1)
            ).mask_label

        return let(
            _edges(boxes.x1, boxes.x2),
            lambda edges: _build_row_runs(edges, F.transform(edges, label_at)),
        )

    runs = let(
        F.filter(on_mask, lambda box: (box.x1 < box.x2) & (box.y1 < box.y2)), sweep
    )
    return (
        evaluate_once(rows, "runs", runs)
        .drop("annotations")
        .withColumns(dict.fromkeys(sides.values(), F.lit(size)))
    )


def predictions_to_rle(
    maps: DataFrame, foreground: Foreground = Foreground()
) -> DataFrame:
    """Turn the well-formed probability maps into the sparse form of ``binarize_masks``, with foreground as label 1."""
    size = F.col("map_size").cast("bigint")
    width = F.col("img_width")
    height = F.col("img_height")

    def first_pixels(side: Column) -> Column:
        return _edges(
            F.transform(
                F.sequence(F.lit(0), size),
                lambda cell: _int_divide(cell * side + size - 1, size),
            )
        )

    def label(probability: Column) -> Column:
        value = (
            (F.lit(1).cast("float") - probability).cast("float")
            if foreground.invert
            else probability
        )
        return F.when(
            (value > F.lit(foreground.threshold).cast("float")) & ~F.isnan(value), 1
        )

    def sweep(edges: Column) -> Column:
        def over_columns(columns: Column) -> Column:
            def spans_of(first: Column) -> Column:
                return _build_row_runs(
                    edges,
                    F.transform(
                        columns, lambda column: label(F.get("probs", first + column))
                    ),
                )

            return _sweep_rows(
                first_pixels(height),
                lambda y: let(_int_divide(y * size, height) * maps.map_size, spans_of),
            )

        return let(
            F.transform(
                edges, lambda x: F.when(x < width, _int_divide(x * size, width))
            ),
            over_columns,
        )

    swept = evaluate_once(
        maps.filter(is_well_formed()), "runs", let(first_pixels(width), sweep)
    )
    return swept.drop("probs", "map_size").withColumnsRenamed(
        {"img_width": "width", "img_height": "height"}
    )


def with_area_and_roi(masks: DataFrame, margin: int = ROI_MARGIN) -> DataFrame:
    """Add ``foreground_pixels`` and, as ``mask_roi`` does, the padded envelope of all runs; null without any."""
    corners = [
        f"greatest(array_min(runs.x1) - {margin}, 0)",
        f"greatest(runs[0].y - {margin}, 0)",
        f"least(bigint(array_max(runs.x2)) + {margin}, width - 1)",
        f"least(element_at(runs, -1).y + 1L + {margin}, height - 1)",
    ]
    region = (
        f"IF(size(runs) > 0, int({corner}), NULL) AS {name}"
        for corner, name in zip(corners, ROI_COLUMNS_NAMES)
    )
    return masks.selectExpr(
        "*",
        "aggregate(runs, 0L, (n, run) -> n + run.x2 - run.x1) AS foreground_pixels",
        *region,
    )


def decode_rle(masks: DataFrame) -> DataFrame:
    """Replace ``runs`` by a dense one-channel ``mask`` of their labels, of the type that picture operators use."""
    end_of = "nvl(bigint({0}.y) * width + {0}.x2, 0)".format
    gap = f"repeat('00', int(bigint(run.y) * width + run.x1 - {end_of('get(runs, place - 1)')}))"
    painted = f"transform(runs, (run, place) -> {gap} || repeat(lpad(hex(run.mask_label), 2, '0'), run.x2 - run.x1))"
    data = f"rpad(unhex(concat_ws('', {painted})), width * height, X'00')"
    return masks.withColumn(
        "mask", F.expr(f"struct(height, width, 1 AS nChannels, {data} AS data)")
    ).drop("runs")


def _int_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor).cast("int")


def _edges(*positions: Column) -> Column:
    return F.sort_array(F.array_distinct(F.concat(*positions)))


def _build_row_runs(edges: Column, labels: Column) -> Column:
    """The runs of one row, from the label that begins at each of its ``edges``; null is background, as is the last."""

    def between_changes(label: Column) -> Column:
        changes = F.transform(
            label, lambda own, at: F.when(~own.eqNullSafe(F.get(label, at - 1)), at)
        )

        def spans(starts: Column) -> Column:
            def span(at: Column, number: Column) -> Column:
                stop = F.get(edges, F.get(starts, number + 1))
                return F.struct(
                    edges[at].alias("x1"),
                    stop.alias("x2"),
                    label[at].alias("mask_label"),
                )

            return F.filter(F.transform(starts, span), lambda one: one.mask_label != 0)

        return let(F.array_compact(changes), spans)

    return let(labels, between_changes)


def _sweep_rows(edges: Column, spans_at: Callable[[Column], Column]) -> Column:
    """All runs of a mask. The spans at each horizontal edge are worked out once and repeated down to the next."""

    def bands(tops: Column) -> Column:
        def band(top: Column, number: Column) -> Column:
            def repeated(spans: Column) -> Column:
                def row(y: Column) -> Column:
                    fields = ("x1", "x2", "mask_label")
                    return F.transform(
                        spans,
                        lambda one: F.struct(
                            y.alias("y"), *(one[x].alias(x) for x in fields)
                        ),
                    )

                return F.flatten(
                    F.transform(
                        F.sequence(top, F.nvl(F.get(tops, number + 1) - 1, top)), row
                    )
                )

            return let(spans_at(top), repeated)

        return F.flatten(
            F.transform(F.slice(tops, 1, F.greatest(F.size(tops) - 1, F.lit(0))), band)
        )

    return let(edges, bands)
