"""Parse label files: one line per pipe, ``class cx cy w h``, with coordinates normalized to the image size.

A line counts as a pipe if it starts with an integer. It has coordinates only if exactly four
finite numbers follow. Each file is parsed within its row, which avoids a shuffle to regroup its lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyframe.functions.scalars import DECIMAL_PATTERN

LINE_FIELDS = ("line_no", "class_id", "cx", "cy", "w", "h")

_CLASS_ID_PATTERN = r"[+-]?[0-9]{1,9}"
_LINE_CLASS_ID_PATTERN = (
    rf"(?:\A|[\r\n])[ \t]*+({_CLASS_ID_PATTERN})(?![^ \t\r\n])[^\r\n]*+"
)

# Matches every line of single-spaced text and captures all five numbers, only the class ID, or an empty string.
_LINE_PATTERN = rf" ?+({_CLASS_ID_PATTERN}(?:(?: {DECIMAL_PATTERN}){{4}}(?= ?+(?![^\r\n]))|(?![^ \r\n]))|)[^\r\n]*+\r?\n?"


def _parse_lines_sql(text: str) -> str:
    needs_normalization = rf"contains({text}, '  ') OR contains({text}, '\t')"
    normalized_text = (
        rf"IF({needs_normalization}, regexp_replace({text}, '[ \t]+', ' '), {text})"
    )
    numbered_lines = f"""
        transform(
            regexp_extract_all({normalized_text}, r'{_LINE_PATTERN}', 1),
            (numbers, place) -> struct(place + 1 AS line_no, try_cast(split(numbers, ' ') AS ARRAY<DOUBLE>) AS n))
    """
    has_overflow = (
        "array_max(line.n) = double('inf') OR array_min(line.n) = double('-inf')"
    )
    validated_lines = f"""
        transform(
            filter({numbered_lines}, line -> line.n[0] IS NOT NULL),
            line -> struct(line.line_no, IF({has_overflow}, slice(line.n, 1, 1), line.n) AS n))
    """
    return f"""
        transform({validated_lines}, line -> struct(
            line.line_no, bigint(line.n[0]) AS class_id,
            get(line.n, 1) AS cx, get(line.n, 2) AS cy, get(line.n, 3) AS w, get(line.n, 4) AS h))
    """


def parse_label_lines(text: str) -> Column:
    """Parse label text into an array of ``line_no, class_id, cx, cy, w, h`` structs, or null for null text."""
    return F.expr(_parse_lines_sql(text))


def parse_label_boxes(text: str) -> Column:
    """Return the entries of ``parse_label_lines`` that have coordinates."""
    return F.expr(f"filter({_parse_lines_sql(text)}, line -> line.cx IS NOT NULL)")


def unzip_boxes(boxes: Column, fields: Sequence[str]) -> Column:
    """Convert an array of box structs to a struct of arrays, to avoid shuffling per-struct headers and padding."""
    return F.when(
        boxes.isNotNull(), F.struct(*(boxes[name].alias(name) for name in fields))
    )


def label_classes(text: str) -> Column:
    """Extract only the class IDs, which is enough for counting and much cheaper than ``parse_label_lines``."""
    return F.expr(
        f"CAST(regexp_extract_all({text}, r'{_LINE_CLASS_ID_PATTERN}', 1) AS ARRAY<INT>)"
    )


def label_state(text: str) -> Column:
    """Classify an existing label file as ``unreadable``, ``empty`` or ``present``."""
    return F.expr(
        f"CASE WHEN {text} IS NULL THEN 'unreadable' WHEN {text} = '' THEN 'empty' ELSE 'present' END"
    )
