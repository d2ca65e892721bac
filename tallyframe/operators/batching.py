"""Batch images within a memory budget, and bisect failing batches to isolate bad rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import TypeVar

from tallyframe.models.base import ModelUnavailableError
from tallyframe.operators.rowwise import BatchFunction

Item = TypeVar("Item")

# Just enough for eight 1920 x 1080 images.
MAX_BATCH_PIXELS = 1 << 24

# These errors are not caused by the input. Treating them as row failures would return an error for every request.
_FATAL_ERRORS = (ModelUnavailableError, ImportError)


def batch_by_cost(
    items: Iterable[Item], cost_fn: Callable[[Item], int], budget: int
) -> Iterator[list[Item]]:
    """Yield batches of consecutive items costing at most ``budget``. An item over budget gets its own batch.

    Each batch is cleared when the next is requested, and a full batch is yielded before another item is read, so two
    items that each reach the budget are never in memory together. The last batch may be empty.
    """
    batch: list[Item] = []
    for item in items:
        if batch and sum(map(cost_fn, batch)) + cost_fn(item) > budget:
            yield batch
            batch.clear()
        batch.append(item)
        del item
        if sum(map(cost_fn, batch)) >= budget:
            yield batch
            batch.clear()
    yield batch


def bisect_on_failure(batch_fn: BatchFunction) -> BatchFunction:
    """Wrap ``batch_fn`` so that a batch that raises is split in half and retried, down to single rows.

    A row that fails on its own returns only a ``failure`` field describing the error. One bad row among n costs about
    ``2 * log2(n)`` extra calls, and a successful batch costs none.
    """

    def run_batch(rows: Sequence[tuple]) -> list[dict]:
        try:
            return list(batch_fn(rows))
        except _FATAL_ERRORS:
            raise
        except Exception as error:
            if len(rows) <= 1:
                return [{"failure": format_error(error)} for _ in rows]
        # Retry outside the except block, so the exception and the memory held by its traceback are released first.
        middle = len(rows) // 2
        return run_batch(rows[:middle]) + run_batch(rows[middle:])

    return run_batch


def format_error(error: Exception) -> str:
    """Format an exception's type and message as valid Unicode."""
    return (
        f"{type(error).__name__}: {error}".removesuffix(": ")
        .encode(errors="replace")
        .decode()
    )
