"""Sum small arrays over a DataFrame. These sums are the only data a training epoch collects to the driver."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyframe.runtime import ship_package

Terms = Iterable[tuple[str, np.ndarray]]

# Maximum number of tasks that send partial sums to the driver.
_MAX_TASKS = 512


def sum_arrays(
    df: DataFrame, compute_terms: Callable[[pa.RecordBatch], Terms]
) -> dict[str, np.ndarray]:
    """Sum, by name, the arrays that ``compute_terms`` produces for each batch.

    Runs as a single job with no shuffle. The returned arrays are flattened.
    """
    ship_package(df.sparkSession)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if totals := _added(term for batch in batches for term in compute_terms(batch)):
            yield pa.record_batch(
                {
                    "name": list(totals),
                    "values": [total.tobytes() for total in totals.values()],
                }
            )

    partial_sums = (
        df.coalesce(_MAX_TASKS)
        .mapInArrow(sum_partition, "name string, values binary")
        .collect()
    )
    return _added((name, np.frombuffer(values)) for name, values in partial_sums)


def _added(terms: Terms) -> dict[str, np.ndarray]:
    totals = {}
    for name, values in terms:
        totals[name] = totals.get(name, 0.0) + values.ravel()
    return totals
