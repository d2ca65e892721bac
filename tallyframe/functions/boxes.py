"""Confidence filters, geometry and captions for bounding boxes.

A box is either a row or an array element. Recorded boxes have ``class_id``, ``conf`` and a centre and
size ``cx, cy, w, h``; operators use the corners ``x1, y1, x2, y2``. Each rule is defined once, as a SQL
template parameterized by a field prefix, and exposed for both rows and arrays.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyframe.defaults import CASCADE_CONFIDENCE, DIRECT_CONFIDENCE
from tallyframe.functions.scalars import double_literal

CORNER_COLUMNS = ("x1", "y1", "x2", "y2")

# No image is a million pixels wide, so larger values indicate a model or annotation error.
MAX_COORDINATE = 1_000_000

# Offset in pixels of a caption's baseline above its box.
CAPTION_Y_OFFSET = 10


def _is_valid_box_sql(prefix: str) -> str:
    fields = ("conf", "cx", "cy", "w", "h")
    range_checks = [
        f"{prefix}{field} BETWEEN -{MAX_COORDINATE}F AND {MAX_COORDINATE}F"
        for field in fields
    ]
    return " AND ".join([f"{prefix}class_id IS NOT NULL", *range_checks])


def _passes_direct_sql(prefix: str, threshold: float | str) -> str:
    return f"double({prefix}conf) >= {threshold if isinstance(threshold, str) else double_literal(threshold)}"


def _passes_cascade_sql(prefix: str, threshold: float) -> str:
    return f"float({prefix}conf) > float({double_literal(threshold)})"


def _corners_sql(prefix: str, data_type: str) -> list[str]:
    return [
        f"{data_type}(double({prefix}cx) - double({prefix}w) / 2) AS x1",
        f"{data_type}(double({prefix}cy) - double({prefix}h) / 2) AS y1",
        f"{data_type}(double({prefix}cx) + double({prefix}w) / 2) AS x2",
        f"{data_type}(double({prefix}cy) + double({prefix}h) / 2) AS y2",
    ]


def _captions_sql(prefix: str, ordinal: str) -> list[str]:
    # Spark's number formatting rounds half up; rint rounds half to even.
    hundredths = f"bigint(rint(abs(double({prefix}conf)) * 100))"
    conf_parts = f"IF({prefix}conf < 0, '-', ''), {hundredths} div 100, '.', lpad({hundredths} % 100, 2, '0')"
    short_caption = f"concat('Class: ', {prefix}class_id, ', Conf: ', {conf_parts})"
    return [
        f"concat('Count: ', {ordinal}, ', ', {short_caption}) AS full_caption",
        f"{short_caption} AS short_caption",
        f"{prefix}x1 AS text_x",
        f"{prefix}y1 - {CAPTION_Y_OFFSET} AS text_y",
    ]


def is_valid_box() -> Column:
    """Check that a box has no null, NaN or out-of-range fields. Invalid boxes evaluate to false or null."""
    return F.expr(_is_valid_box_sql(""))


def passes_direct(threshold: float | str = DIRECT_CONFIDENCE) -> Column:
    """Check the direct method's rule, ``conf >= threshold`` as doubles. ``threshold`` is a number or column name."""
    return F.expr(_passes_direct_sql("", threshold))


def passes_cascade_threshold(threshold: float = CASCADE_CONFIDENCE) -> Column:
    """Check the cascade's rule, ``conf > threshold``, in single precision to match the model."""
    return F.expr(_passes_cascade_sql("", threshold))


def corners(truncate: bool = True) -> list[Column]:
    """Convert centre and size to the four corner columns, as integers truncated toward zero or as doubles."""
    return [
        F.expr(corner) for corner in _corners_sql("", "int" if truncate else "double")
    ]


def caption_columns(ordinal: str) -> list[Column]:
    """Return columns for a box's caption, with and without its sequence number, and the text anchor position."""
    return [F.expr(field) for field in _captions_sql("", ordinal)]


def intersection_over_union(a: str, b: str) -> Column:
    """Compute the IoU of two boxes given as struct columns or table aliases; 0 if they do not overlap."""
    width = f"greatest(double(least({a}.x2, {b}.x2)) - greatest({a}.x1, {b}.x1), 0D)"
    height = f"greatest(double(least({a}.y2, {b}.y2)) - greatest({a}.y1, {b}.y1), 0D)"
    intersection = f"({width} * {height})"
    area_sum = " + ".join(
        f"double({box}.x2 - {box}.x1) * ({box}.y2 - {box}.y1)" for box in (a, b)
    )
    return F.expr(
        f"IF({intersection} > 0, {intersection} / ({area_sum} - {intersection}), 0D)"
    )


def filter_valid_boxes(boxes: str) -> Column:
    """Return the valid boxes in a recorded array, with their original index as ``box_no`` and integer corners."""
    box_struct = f"struct(place AS box_no, box.class_id, box.conf, {', '.join(_corners_sql('box.', 'int'))})"
    return F.expr(
        f"array_compact(transform({boxes}, (box, place) -> IF({_is_valid_box_sql('box.')}, {box_struct}, NULL)))"
    )


def filter_direct_boxes(
    boxes: str, threshold: float | str = DIRECT_CONFIDENCE
) -> Column:
    """Filter an array of boxes by the direct method's confidence rule. ``threshold`` is a number or column name."""
    return F.expr(f"filter({boxes}, box -> {_passes_direct_sql('box.', threshold)})")


def filter_cascade_boxes(boxes: str, threshold: float = CASCADE_CONFIDENCE) -> Column:
    """Filter an array of boxes by the cascade's confidence rule."""
    return F.expr(f"filter({boxes}, box -> {_passes_cascade_sql('box.', threshold)})")


def filter_boxes_by_class(boxes: str, class_column: str) -> Column:
    """Filter an array of boxes to those whose ``class_id`` matches ``class_column``."""
    return F.expr(f"filter({boxes}, box -> box.class_id = {class_column})")


def add_box_captions(boxes: str) -> Column:
    """Add a 1-based sequence number and captions to each box in an array."""
    fields = [
        "place + 1 AS ordinal",
        *(f"box.{name}" for name in ("class_id", "conf", *CORNER_COLUMNS)),
    ]
    fields += _captions_sql("box.", "place + 1")
    return F.expr(f"transform({boxes}, (box, place) -> struct({', '.join(fields)}))")
