"""Parallel reader for the arrays of a top-level JSON object, in a file of any size and formatting.

Interpreting a byte requires the parser state: whether it is inside a string, and the nesting depth. The first pass
summarizes each byte range for both cases, starting inside and outside a string, and a prefix sum over the summaries
gives each range its actual start state. The second pass splits the text at the delimiters of the two outer levels.

This module only splits the text; Spark's parser validates each segment. A file is strict JSON if and only if all its
segments are valid and enclosed by the expected delimiters.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyframe.functions.encoding import JSON_OPTIONS, validate_json
from tallyframe.operators.rowwise import to_batch_function, evaluate_once, map_rows
from tallyframe.runtime import (
    broadcast_if_small,
    materialize_summary,
    repartition_by_keys,
    store,
)
from tallyframe.sources.storage import open_file

RANGE_BYTES = 8 << 20

# Read-ahead size for a segment that extends past the end of its range.
_STEP_BYTES = 1 << 16

_DEPTH_CHANGE = np.array(
    [(chr(byte) in "[{") - (chr(byte) in "]}") for byte in range(256)], np.int8
)
_IS_PUNCTUATION = np.array([chr(byte) in "[]{},:" for byte in range(256)])

_SEGMENT_SCHEMA = "file_no bigint, range_no bigint, part int, place int, depth int, before string, after string, content binary"

# A segment's signature is its depth, leading delimiter, value type and trailing delimiter. The value types are _ for
# empty, s for a string and v for any other value; ^ and $ mark the start and end of the file.
_ROLE_PATTERNS = {
    "element": r"2[\[,][sv][,\]]",
    "field": r"2(\{_\}|[{,]s:|:[sv][,}])",
    "frame": r"0(\^_\{|\}_\$)|1(\{_\}|[{,]s:|:[sv][,}]|:_[\[{]|[\]}]_[,}])|2\[_\]",
}


class JsonArrays(NamedTuple):
    """The valid files (``usable``: ``file_no``) and their ``elements`` (``file_no``, ``key``, ``place``, ``text``)."""

    usable: DataFrame
    elements: DataFrame


def read_json_arrays(
    files: DataFrame, keys: Sequence[str], range_bytes: int = RANGE_BYTES
) -> JsonArrays:
    """Read the elements of the arrays under ``keys`` as JSON text, given rows of ``file_no`` and ``file_uri``.

    A file is usable if it is a single strict JSON object in UTF-8 with an array under every key; for duplicate keys the
    last one is used. ``place`` is an element's zero-based index. An element must fit in a row; an array need not.
    """
    ranges = store(_with_start_states(_split_byte_ranges(files, range_bytes)), "ranges")
    schema = StructType.fromDDL(_SEGMENT_SCHEMA)

    def split_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            yield from _read_segments(**row).cast(to_arrow_schema(schema)).to_batches(
                10_000
            )

    repartitioned = repartition_by_keys(
        ranges,
        "file_no",
        "range_no",
        total_bytes=ranges.selectExpr("nvl(sum(stop - start), 0)").first()[0],
    )
    segments = store(
        _with_roles(repartitioned.mapInArrow(split_ranges, schema)), "pieces"
    )
    parts, part_count = materialize_summary(_select_array_parts(segments, keys))
    elements = segments.where("role = 'element'").join(
        broadcast_if_small(parts, part_count), ["file_no", "range_no", "part"]
    )
    indexed_elements = elements.selectExpr(
        "file_no", "key", "first_place + place AS place", "text"
    )
    return JsonArrays(parts.select("file_no").distinct(), indexed_elements)


def _split_byte_ranges(files: DataFrame, range_bytes: int) -> DataFrame:
    def get_file_size(uri: str) -> dict:
        with open_file(uri) as file:
            return {"size": file.size()}

    file_sizes = store(
        map_rows(
            files.select("file_no", "file_uri"),
            to_batch_function(get_file_size),
            ["file_uri"],
            "size long",
        ),
        "sizes",
    )
    total_bytes = file_sizes.selectExpr("nvl(sum(size), 0)").first()[0]
    # Use shorter ranges for small inputs to keep all cores busy.
    bytes_per_core = total_bytes // files.sparkSession.sparkContext.defaultParallelism
    range_bytes = min(range_bytes, max(bytes_per_core // 2, _STEP_BYTES))
    ranges = file_sizes.selectExpr(
        "*",
        f"explode(sequence(0L, greatest(size - 1, 0) div {range_bytes})) AS range_no",
    )
    bound_exprs = (
        f"range_no * {range_bytes} AS start",
        f"least(start + {range_bytes}, size) AS stop",
    )
    return repartition_by_keys(
        ranges.selectExpr("*", *bound_exprs).drop("size"),
        "file_no",
        "range_no",
        total_bytes=total_bytes,
    )


def _with_start_states(ranges: DataFrame) -> DataFrame:
    """Add each range's start state, ``in_string`` and ``depth``. Drop files with unbalanced quotes or brackets."""

    def summarize_range(uri: str, start: int, stop: int) -> dict:
        with open_file(uri) as file:
            _, delimiters, has_odd_parity, quote_count = _scan_delimiters(
                file, start, stop
            )
        from_outside, from_inside = (
            _DEPTH_CHANGE[delimiters[has_odd_parity == is_odd]].sum()
            for is_odd in (False, True)
        )
        return {
            "quotes": quote_count,
            "from_outside": from_outside,
            "from_inside": from_inside,
        }

    summary_schema = "quotes bigint, from_outside bigint, from_inside bigint"
    file_window = Window.partitionBy("file_no")
    running_window = file_window.orderBy("range_no")
    return (
        map_rows(
            ranges,
            to_batch_function(summarize_range),
            ["file_uri", "start", "stop"],
            summary_schema,
        )
        .withColumn(
            "in_string",
            (F.sum("quotes").over(running_window) - F.col("quotes")) % 2 == 1,
        )
        .withColumn("change", F.expr("IF(in_string, from_inside, from_outside)"))
        .withColumn("depth", F.sum("change").over(running_window) - F.col("change"))
        .withColumn(
            "is_balanced",
            (F.sum("quotes").over(file_window) % 2 == 0)
            & (F.sum("change").over(file_window) == 0),
        )
        .where("is_balanced")
        .select(*ranges.columns, "in_string", "depth")
    )


def _scan_delimiters(
    file: pa.NativeFile, start: int, stop: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Return the offsets, byte values and quote parity of a range's delimiters, and its count of unescaped quotes.

    The parity is true where a delimiter follows an odd number of unescaped quotes within the range.
    """
    data = np.frombuffer(file.read_at(stop - start, start), np.uint8)
    backslashes = (
        np.flatnonzero(np.append(_is_escaped(file, start), data == ord("\\"))) - 1
    )
    run_starts = np.maximum.accumulate(
        np.where(np.diff(backslashes, prepend=-3) > 1, backslashes, -1)
    )
    escaped = backslashes[(backslashes - run_starts) % 2 == 0] + 1
    quotes = np.setdiff1d(np.flatnonzero(data == ord('"')), escaped, assume_unique=True)
    offsets = np.flatnonzero(_IS_PUNCTUATION[data])
    return (
        start + offsets,
        data[offsets],
        np.searchsorted(quotes, offsets) % 2 == 1,
        len(quotes),
    )


def _is_escaped(file: pa.NativeFile, position: int) -> bool:
    """Return whether ``position`` is immediately preceded by an odd number of backslashes."""
    run_start = position
    while run_start and file.read_at(1, run_start - 1) == b"\\":
        chunk_start = max(run_start - _STEP_BYTES, 0)
        run_start = chunk_start + len(
            file.read_at(run_start - chunk_start, chunk_start).rstrip(b"\\")
        )
    return (position - run_start) % 2 == 1


def _iter_outer_delimiters(
    file: pa.NativeFile, start: int, stop: int, in_string: bool, depth: int
) -> Iterator[np.ndarray]:
    """Yield the offset, byte and resulting depth of outer delimiters, for the range and then each read-ahead chunk."""
    while start < stop:
        offsets, delimiters, has_odd_parity, quote_count = _scan_delimiters(
            file, start, stop
        )
        offsets = offsets[has_odd_parity == in_string]
        delimiters = delimiters[has_odd_parity == in_string]
        depth_changes = _DEPTH_CHANGE[delimiters]
        depths = depth + depth_changes.cumsum()
        yield np.column_stack([offsets, delimiters, depths])[
            np.maximum(depths, depths - depth_changes) <= 2
        ]
        in_string = in_string != (quote_count % 2 == 1)
        depth = depth + depth_changes.sum()
        start = stop
        stop = min(stop + _STEP_BYTES, file.size())
    yield np.array([[stop, ord("$"), 0]])


def _read_segments(
    file_no: int,
    file_uri: str,
    range_no: int,
    start: int,
    stop: int,
    in_string: bool,
    depth: int,
) -> pa.Table:
    """Read the text from each outer delimiter of a range to the next. Each top-level key starts a new ``part``."""
    with open_file(file_uri) as file:
        chunks = _iter_outer_delimiters(file, start, stop, in_string, depth)
        in_range = next(chunks) if start < stop else np.empty((0, 3), np.int64)
        in_range = in_range if start else np.vstack([[-1, ord("^"), 0], in_range])
        end_delimiter = (
            next(chunk[0] for chunk in chunks if len(chunk))
            if len(in_range)
            else [stop, 0, 0]
        )
        offsets, delimiters, depths = np.vstack([in_range, end_delimiter]).T
        text = (
            b"^" + file.read_at(offsets[-1] - offsets[0] - 1, offsets[0] + 1)
            if len(in_range)
            else b""
        )

    prefixed_segments = pa.Array.from_buffers(
        pa.large_binary(),
        len(in_range),
        [None, *map(pa.py_buffer, (offsets - offsets[0], text))],
    )
    delimiter_chars = pa.array(delimiters.astype(np.uint8).view("S1"))
    depths = depths[:-1]
    is_key = (depths == 1) & (delimiters[1:] == ord(":"))
    prior_nested_count = np.cumsum(depths == 2) - (depths == 2)
    index_in_part = prior_nested_count - np.maximum.accumulate(
        np.where(is_key, prior_nested_count, 0)
    )
    key_columns = {
        "file_no": np.full(len(in_range), file_no),
        "range_no": np.full(len(in_range), range_no),
        "part": is_key.cumsum(),
    }
    text_columns = {
        "before": delimiter_chars[:-1],
        "after": delimiter_chars[1:],
        "content": pc.binary_replace_slice(prefixed_segments, 0, 1, b""),
    }
    return pa.table(
        {
            **key_columns,
            "place": index_in_part,
            "depth": depths.clip(-1),
            **text_columns,
        }
    )


def _with_roles(segments: DataFrame) -> DataFrame:
    """Add each segment's decoded ``text``, its ``role`` (null if invalid) and, for top-level keys, the ``name``."""
    decoded = segments.withColumn("text", F.expr("try_validate_utf8(string(content))"))
    value_type_expr = r"""
        CASE WHEN text RLIKE r'\A[ \t\r\n]*+\z' THEN '_' WHEN json RLIKE r'\A\s*+"' THEN 's'
             WHEN json IS NOT NULL THEN 'v' END
    """
    annotated = evaluate_once(decoded, "json", validate_json("text"))
    annotated = annotated.withColumn(
        "sign", F.expr(f"concat(string(depth), before, {value_type_expr}, after)")
    )
    role = F.coalesce(
        *(
            F.when(F.col("sign").rlike(rf"\A({pattern})\z"), role_name)
            for role_name, pattern in _ROLE_PATTERNS.items()
        )
    )
    key_name = F.from_json(
        F.concat(F.lit("["), "json", F.lit("]")), "array<string>", JSON_OPTIONS
    )[0]
    return annotated.select(
        *("file_no", "range_no", "part", "place", "text"),
        role.alias("role"),
        F.when(F.expr("depth = 1 AND after = ':'"), key_name).alias("name"),
        F.expr("depth = 1 AND after = '['").alias("opens_list"),
    )


def _select_array_parts(segments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the parts of the requested arrays in valid files, with their ``key`` and start index ``first_place``."""
    parts = segments.groupBy("file_no", "range_no", "part").agg(
        F.max("name").alias("name"),
        F.bool_or("opens_list").alias("opens_list"),
        F.expr("count_if(role = 'element') AS elements"),
        F.expr("count_if(role = 'field') AS fields"),
        F.expr("count_if(role IS NULL) AS faults"),
    )
    file_window = Window.partitionBy("file_no")
    member_window = Window.partitionBy("file_no", "member")
    members = parts.withColumn(
        "member", F.count("name").over(file_window.orderBy("range_no", "part"))
    ).withColumns(
        {
            "key": F.max("name").over(member_window),
            "is_list": F.bool_or("opens_list").over(member_window),
            "first_place": F.sum("elements").over(
                member_window.orderBy("range_no", "part")
            )
            - F.col("elements"),
        }
    )
    is_last_occurrence = F.col("member") == F.max("member").over(
        Window.partitionBy("file_no", "key")
    )
    return (
        members.withColumn(
            "is_wanted",
            is_last_occurrence & F.col("is_list") & F.col("key").isin(list(keys)),
        )
        .withColumn(
            "lists",
            F.count_if(F.col("is_wanted") & F.isnotnull("name")).over(file_window),
        )
        .withColumn(
            "faults",
            F.sum(F.expr("faults + IF(is_list, fields, elements)")).over(file_window),
        )
        .where(f"is_wanted AND faults = 0 AND lists = {len(set(keys))}")
        .select("file_no", "range_no", "part", "key", "first_place")
    )
