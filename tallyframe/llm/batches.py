"""Helpers for Python-side text processing: size-bounded Arrow batches and NumPy views of string and list arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from tallyframe.runtime import ship_package

Columns = Mapping[str, object]


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema_ddl: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields mappings of column names to Arrow-convertible values."""
    ship_package(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def to_record_batch(columns: Columns) -> pa.RecordBatch:
        return pa.record_batch(
            [
                _to_arrow_array(columns[field.name], field.type)
                for field in arrow_schema
            ],
            schema=arrow_schema,
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from map(to_record_batch, func(batches))
        # Python workers are reused across tasks, so release pooled memory to make it available to later stages.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return df.mapInArrow(process_partition, schema)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema_ddl: str,
    chunk_bytes: int = 1 << 20,
) -> DataFrame:
    """Apply ``func`` to record batches that each hold about ``chunk_bytes`` of the ``text`` column."""
    return map_partitions(
        df, lambda batches: map(func, chunks(batches, chunk_bytes)), schema_ddl
    )


def chunks(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks whose text size, excluding the last row, is less than ``chunk_bytes``."""
    for batch in batches:
        for start, stop in split_by_budget(
            pc.binary_length(batch["text"]).to_numpy(), chunk_bytes
        ):
            yield batch.slice(start, stop - start)


def rows_to_batches(
    rows: Iterator[dict], column_names: Iterable[str], batch_bytes: int = 4 << 20
) -> Iterator[Columns]:
    """Convert rows to columnar batches of about ``batch_bytes`` each. Missing values become null."""
    while True:
        batch, estimated_bytes = [], 0
        while estimated_bytes < batch_bytes and (row := next(rows, None)):
            batch.append(row)
            estimated_bytes += 1000 + sum(
                len(value) for value in row.values() if isinstance(value, (bytes, str))
            )
        if not batch:
            return
        yield {name: [row.get(name) for row in batch] for name in column_names}


def split_by_budget(costs: np.ndarray, budget: int) -> Iterator[tuple[int, int]]:
    """Return ``(start, stop)`` ranges whose total cost, excluding the last item, is less than ``budget``."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(costs)[:-1] // budget, prepend=-1)
    ).tolist()
    return zip(starts, [*starts[1:], len(costs)])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last run."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def expand_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each item's run index and its position within that run."""
    run_idx = np.repeat(np.arange(len(lengths)), lengths)
    return run_idx, np.arange(len(run_idx)) - lengths_to_offsets(lengths)[run_idx]


def flatten_binary_array(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of a string or binary array."""
    array = array.cast(pa.large_binary())
    _, offset_buffer, data = array.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from bytes and offsets. Inverse of ``flatten_binary_array``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_list_array(array: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the offsets of a numeric list array."""
    offsets = array.offsets.to_numpy().astype(np.int64)
    return array.flatten().to_numpy(), offsets - offsets[0]


def lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from values and offsets. Inverse of ``flatten_list_array``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit integers whose output bits appear independent."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


@dataclass(frozen=True)
class EncodedWords:
    """The flattened words of a batch of texts, dictionary-encoded as ``codes`` that index into ``vocabulary``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedWords:
        tokens = pc.ascii_split_whitespace(texts)
        # Leading or trailing whitespace produces an empty token.
        is_word = pc.binary_length(tokens.values).to_numpy() > 0
        encoded = (
            tokens.values if is_word.all() else tokens.values.filter(is_word)
        ).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            lengths_to_offsets(is_word)[tokens.offsets.to_numpy()],
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


class NgramHasher:
    """Computes the 64-bit hash of any word n-gram in constant time from the prefix sums of a polynomial hash."""

    _BASE = 0x9E3779B97F4A7C15

    def __init__(self, words: EncodedWords):
        vocab_bytes = words.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(
            map(xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[words.codes]
        self._sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(
            hashes * np.cumprod(np.full(len(hashes), self._BASE, np.uint64)),
            out=self._sums[1:],
        )
        self._inverse_powers = np.cumprod(
            np.full(len(hashes) + 1, pow(self._BASE, -1, 1 << 64), np.uint64)
        )

    def between(
        self, starts: np.ndarray | slice, stops: np.ndarray | slice
    ) -> np.ndarray:
        return splitmix64(
            (self._sums[stops] - self._sums[starts]) * self._inverse_powers[starts]
        )


class MemoizedFunction:
    """Applies an expensive function of a byte string to an array, evaluating it once per distinct value.

    Results for the first ``capacity`` short values are cached across calls. Frequent words tend to appear early, so
    the first values seen are the most useful to cache.
    """

    _LONGEST_KEPT = 64

    def __init__(
        self,
        func: Callable[[bytes], object],
        return_type: pa.DataType,
        capacity: int = 400_000,
    ):
        self._function, self._capacity = func, capacity
        self._keys = pa.array([], pa.large_binary())
        self._results = pa.array([], return_type)

    def __call__(self, values: pa.Array) -> pa.Array:
        n_cached = len(self._keys)
        encoded = pa.concat_arrays(
            [self._keys, values.cast(pa.large_binary())]
        ).dictionary_encode()
        cache_misses = encoded.dictionary[n_cached:].to_numpy(zero_copy_only=False)
        results = pa.concat_arrays(
            [
                self._results,
                pa.array(map(self._function, cache_misses), self._results.type),
            ]
        )
        cache_idx = np.flatnonzero(
            pc.binary_length(encoded.dictionary).to_numpy() <= self._LONGEST_KEPT
        )[: self._capacity]
        self._keys, self._results = encoded.dictionary.take(cache_idx), results.take(
            cache_idx
        )
        return results.take(encoded.indices[n_cached:])


def _to_arrow_array(values: object, data_type: pa.DataType) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )
