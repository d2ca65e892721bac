"""Apply row-level Python functions over Arrow batches without a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, nullcontext

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyframe.runtime import ship_package

# Maximum number of rows held in memory as decoded images, and passed to a model in one call.
ROWS_PER_BATCH = 8

BatchFunction = Callable[[Sequence[tuple]], Sequence[dict]]


def to_batch_function(row_func: Callable[..., dict]) -> BatchFunction:
    """Wrap a function of one row's values as a batch function for ``map_rows``."""
    return lambda rows: [row_func(*row) for row in rows]


def map_rows(
    df: DataFrame,
    batch_func: BatchFunction,
    reads: Sequence[str],
    adds: str,
    drops: Sequence[str] = (),
    guard: Callable[
        [BatchFunction], AbstractContextManager[BatchFunction]
    ] = nullcontext,
) -> DataFrame:
    """Apply ``batch_func`` to add the columns in the DDL string ``adds``, and drop the columns in ``drops``.

    ``batch_func`` receives small batches of rows, as tuples of the ``reads`` columns, and returns a dict per row.
    Missing keys become null and extra keys are ignored. Spark cannot prune columns or push down filters through
    this step, so select and filter first. ``guard`` is a context manager that wraps ``batch_func`` for each task.
    """
    ship_package(df.sparkSession)
    added_schema = StructType.fromDDL(adds)
    passthrough_schema = StructType(
        [
            field
            for field in df.schema
            if field.name not in {*drops, *added_schema.names}
        ]
    )
    added_arrow_schema, reads = to_arrow_schema(added_schema), list(reads)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(start, ROWS_PER_BATCH)
            for batch in batches
            for start in range(0, len(batch), ROWS_PER_BATCH)
        )
        with guard(batch_func) as guarded_func:
            for chunk in chunks:
                results = guarded_func(
                    list(zip(*(_to_python_values(chunk[name]) for name in reads)))
                )
                columns = [
                    pa.array([result.get(field.name) for result in results], field.type)
                    for field in added_arrow_schema
                ]
                yield pa.record_batch(
                    [*chunk.select(passthrough_schema.names).columns, *columns],
                    passthrough_schema.names + added_schema.names,
                )

    return df.mapInArrow(
        process_batches, StructType(passthrough_schema.fields + added_schema.fields)
    )


def for_each_row(df: DataFrame, action: Callable[..., None]) -> None:
    """Call ``action`` on the executors with each row's values. It may be called again if a task is retried."""
    processed = map_rows(
        df,
        to_batch_function(lambda *values: action(*values) or {}),
        df.columns,
        "done boolean",
        df.columns,
    )
    processed.write.format("noop").mode("append").save()


def _to_python_values(column: pa.Array) -> list:
    """Convert an Arrow column to Python values. Float arrays become NumPy arrays, with NaN for null elements."""
    if pa.types.is_list(column.type) and pa.types.is_floating(column.type.value_type):
        return [
            value.values.to_numpy(zero_copy_only=False) if value.is_valid else None
            for value in column
        ]
    return column.to_pylist()


def evaluate_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column so that it is evaluated only once per row.

    Catalyst inlines a regular column's expression into every filter that uses it, but never inlines a generator.
    """
    return df.withColumn(name, F.explode(F.array(value)))
