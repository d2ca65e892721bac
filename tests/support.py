"""Test helpers for local Parquet tables and order-insensitive result comparison."""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass
from functools import cache
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tallyframe.queries.files_sql import (
    ANNOTATION_LISTS_SQL,
    NORMALIZED_CLASS_LOOKUP,
    PIPES_CTE,
)
from tests import by_hand

_LONG = pa.int64()
_INT = pa.int32()
_TEXT = pa.string()
_TIME = pa.timestamp("us", "UTC")
_BOX_FIELDS = {
    "class_id": _LONG,
    **dict.fromkeys(["conf", "cx", "cy", "w", "h"], pa.float32()),
}
_SIZE_FIELDS = {"img_width": _INT, "img_height": _INT}
_SOFTMAX_MAP_FIELDS = {
    "image_id": _LONG,
    **_SIZE_FIELDS,
    "map_size": _INT,
    "probs": pa.list_(pa.float32()),
}
_PATH_FIELDS = {"dataset": _TEXT, "file_path": _TEXT}
_RECORD_FIELDS = {"msg_offset": _LONG, "msg_partition": _INT}
_METRIC_FIELDS = dict.fromkeys(
    ["loss", "accuracy", "val_loss", "val_accuracy"], pa.float64()
)

TABLE_SCHEMAS = {
    "pipe_classes": {"class_id": _LONG, "class_name": _TEXT},
    "image_files": {
        "image_id": _LONG,
        **_PATH_FIELDS,
        "modified_at": _TIME,
        "file_bytes": pa.binary(),
    },
    "label_files": {**_PATH_FIELDS, "file_text": _TEXT},
    "coco_files": {
        "coco_id": _LONG,
        "dataset": _TEXT,
        "split_name": _TEXT,
        "file_text": _TEXT,
    },
    "count_requests": {
        **_RECORD_FIELDS,
        "msg_key": _TEXT,
        "sent_at": _TIME,
        "msg_value": pa.binary(),
    },
    "detector_calls": {
        "call_id": _LONG,
        "image_id": _LONG,
        "model_name": _TEXT,
        "called_at": _TIME,
        **_SIZE_FIELDS,
    },
    "detections": {"call_id": _LONG, "box_no": _INT, "image_id": _LONG, **_BOX_FIELDS},
    "cascade_outputs": {
        **_SOFTMAX_MAP_FIELDS,
        "boxes": pa.list_(pa.struct(_BOX_FIELDS)),
    },
    "softmax_maps": _SOFTMAX_MAP_FIELDS,
    "training_logs": {"run_id": _LONG, "file_text": _TEXT},
    "segmenter_epochs": {
        "run_id": _LONG,
        "epoch_no": _INT,
        "logged_at": _TIME,
        **_METRIC_FIELDS,
    },
}


@dataclass(frozen=True)
class Folder:
    """A directory of Parquet tables, read without Spark."""

    root: Path

    @classmethod
    def of(cls, root: Path, tables: dict[str, list[tuple]]) -> Folder:
        """Write the given rows as Parquet under ``root``. Tables not in ``tables`` are written empty."""
        root.mkdir(exist_ok=True)
        for name, columns in TABLE_SCHEMAS.items():
            rows = [
                dict(zip(columns, row, strict=True)) for row in tables.get(name, [])
            ]
            pq.write_table(
                pa.Table.from_pylist(rows, pa.schema(columns)), root / f"{name}.parquet"
            )
        return cls(root)

    @property
    def path(self) -> str:
        return str(self.root)

    def arrow(self, name: str) -> pa.Table:
        return pq.read_table(self.root / f"{name}.parquet")

    @cache
    def __getitem__(self, name: str) -> list[SimpleNamespace]:
        return [SimpleNamespace(**row) for row in self.arrow(name).to_pylist()]

    def pictures(self) -> dict[int, tuple]:
        """Return decoded images keyed by ``image_id``, skipping unreadable files."""
        return {
            row.image_id: picture
            for row in self["image_files"]
            if (picture := by_hand.decode(row.file_bytes))
        }

    def records(self) -> list[SimpleNamespace]:
        """Return the request topic's records, deduplicated by partition and offset."""
        return list(
            {
                (row.msg_partition, row.msg_offset): row
                for row in self["count_requests"]
            }.values()
        )

    def annotations(self) -> dict[int, list[dict]]:
        """Return the annotations of each training image, keyed by ``image_id``."""
        return {
            row["image_id"]: row["annotations"]
            for row in self.sql(ANNOTATION_LISTS_SQL).to_pylist()
        }

    def pipes(self) -> dict[int, list[SimpleNamespace]]:
        """Return the parsed label lines of each image, keyed by ``image_id``."""
        lines_by_image = defaultdict(list)
        for row in self.sql(
            f"WITH {PIPES_CTE} SELECT * FROM pipes ORDER BY line_no"
        ).to_pylist():
            lines_by_image[row["image_id"]].append(SimpleNamespace(**row))
        return lines_by_image

    def class_images(self) -> list[SimpleNamespace]:
        """Return images under class folders, with their exact and normalized class matches and ground-truth counts."""
        images = self.sql(f"""
            WITH {PIPES_CTE}
            SELECT *, (SELECT count(*) FROM pipes WHERE image_id = i.image_id AND class_id = exact_class) exact_truth,
                      (SELECT count(*) FROM pipes WHERE image_id = i.image_id AND class_id = loose_class) loose_truth
            FROM (
                SELECT image_id, file_name, len(parts) = 3 AS is_direct_child, file_text IS NOT NULL AS is_labelled,
                       (SELECT class_id FROM kinds WHERE class_name = folder) exact_class, {NORMALIZED_CLASS_LOOKUP} loose_class
                FROM paired WHERE folder IS NOT NULL
            ) i
        """)
        return [SimpleNamespace(**row) for row in images.to_pylist()]

    def kinds(self) -> dict[int, str]:
        return {
            row.class_id: row.class_name
            for row in self["pipe_classes"]
            if row.class_name != "background"
        }

    def sql(self, statement: str) -> pa.Table:
        with duckdb.connect() as connection:
            for name in TABLE_SCHEMAS:
                connection.read_parquet(f"{self.root}/{name}.parquet").create_view(name)
            return pa.table(connection.sql(statement))


def to_tuples(rows) -> list[tuple]:
    """Convert a DataFrame, an Arrow table or any iterable of rows to a list of tuples."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        columns = [
            column.cast(_TIME) if pa.types.is_timestamp(column.type) else column
            for column in rows.columns
        ]
        return list(zip(*(column.to_pylist() for column in columns)))
    return [tuple(row) for row in rows]


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that both inputs contain the same rows, ignoring order. Floats may differ by ``tolerance``."""
    actual, expected = (
        sorted(to_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [f"{value:.6f}" for value in row if isinstance(value, float)]


def _values_match(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=tolerance) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
