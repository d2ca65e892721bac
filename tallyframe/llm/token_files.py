"""Read and write binary token files with random access to individual documents.

A dataset directory contains ``part-*.tokens.zst`` files, ordered by name, and a ``_manifest`` Parquet table with one
row per file. The manifest is written last, so a directory without one is incomplete. Files use the Zstandard seekable
format. Each frame stores whole documents as little-endian 16-bit token ids, or 32-bit if the vocabulary requires it.
A file's index stores the token width in bytes, followed by each document's id and length.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.batches import (
    build_binary_array,
    chunks,
    lists,
    map_partitions,
    lengths_to_offsets,
    split_by_budget,
    flatten_list_array,
)
from tallyframe.llm.bpe import CHUNK_BYTES, LibraryBpe, read_tokenizer_json
from tallyframe.llm.corpus import texts
from tallyframe.llm.files import create_output_dir, partition_file_name, whole_file
from tallyframe.llm.seekable import SeekableReader, SeekableWriter
from tallyframe.operators.ranking import with_running_sums
from tallyframe.runtime import qualify_path, repartition_by_keys
from tallyframe.sources.storage import open_file

_MANIFEST_SCHEMA = (
    "file_name string, first_id long, last_id long, n_docs long, n_tokens long"
)
_INDEX_ENTRY_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("lacks_id", "?"), ("n_tokens", "<u4")]
)

_IDS_PER_BATCH = 1 << 20


def write_token_files(
    docs_df: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_token_id: int,
    tokens_per_frame: int = 1 << 15,
    compression_level: int = 1,
    position: str | None = None,
    tokens_per_file: int = 1 << 26,
) -> DataFrame:
    """Tokenize documents, append ``eos_token_id`` to each, write them to a new directory, and return the manifest.

    Rows are range-partitioned by ``doc_id``. Each partition is written as one file, or split into files of about
    ``tokens_per_file`` tokens. Null ids sort first. Rows sharing an id, including exact duplicates, are all written,
    ordered by text. A null or empty text produces only ``eos_token_id``. A very long text produces an oversized frame,
    and empty input produces an empty manifest. ``position`` names a column to sort by before ``doc_id``, such as the
    position in a dataset mix; other columns are ignored.
    """
    spark = docs_df.sparkSession
    tokenizer_json = read_tokenizer_json(tokenizer_path)
    folder = create_output_dir(spark, path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        chunk_iter = chunks(batches, CHUNK_BYTES)
        for file_no, first_chunk in enumerate(chunk_iter):
            yield write_file(
                partition_file_name(f"-{file_no:05d}.tokens.zst"),
                chain([first_chunk], chunk_iter),
            )

    def write_file(file_name: str, chunk_iter: Iterator[pa.RecordBatch]) -> dict:
        tokenizer = LibraryBpe.cached(tokenizer_json)
        token_dtype = np.dtype(
            "<u2"
            if max(tokenizer.vocabulary_size - 1, eos_token_id) < 1 << 16
            else "<u4"
        )
        index_entries, n_tokens = [], 0
        with whole_file(folder, file_name) as stream:
            writer = SeekableWriter(stream, compression_level)
            while (
                n_tokens < tokens_per_file
                and (chunk := next(chunk_iter, None)) is not None
            ):
                ids, offsets = flatten_list_array(tokenizer.encode(chunk["text"]))
                ids, lengths = (
                    np.insert(ids.astype(token_dtype), offsets[1:], eos_token_id),
                    np.diff(offsets) + 1,
                )
                offsets, n_tokens = lengths_to_offsets(lengths), n_tokens + len(ids)
                for start, stop in split_by_budget(lengths, tokens_per_frame):
                    writer.add_frame(ids[offsets[start] : offsets[stop]].tobytes())
                index_entries.append(_build_index_entries(chunk["doc_id"], lengths))
            index = np.concatenate(index_entries)
            writer.finish(bytes([token_dtype.itemsize]) + index.tobytes())
        return _build_manifest_row(file_name, index)

    sort_keys = ["position", "doc_id"] if position else ["doc_id"]
    sorted_df = (
        texts(docs_df, position)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys, "text")
    )
    map_partitions(sorted_df, write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{folder}/_manifest"
    )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per file with its ``doc_id`` range, document and token counts, and token offset ``start``."""
    manifest_df = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{path}/_manifest")
    file_prefix = F.substring("file_name", 1, len("part-000"))
    cumulative_df = with_running_sums(
        manifest_df, [], file_prefix, ["file_name"], {"start": "n_tokens"}
    )
    return cumulative_df.withColumn("start", F.col("start") - F.col("n_tokens"))


def read_token_files(
    spark: SparkSession,
    path: str,
    doc_ids: Sequence[int] | None = None,
    as_bytes: bool = False,
) -> DataFrame:
    """Read ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for all documents, or only those in ``doc_ids``.

    Files and frames that cannot contain a requested document are skipped. A frame checksum mismatch fails the job.
    With ``as_bytes``, ``ids`` is a binary value of little-endian 32-bit integers instead of an array.
    """
    wanted = None if doc_ids is None else np.unique(np.array(doc_ids, np.int64))
    manifest_df = repartition_by_keys(read_manifest(spark, path), "file_name")
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if as_bytes else 'array<int>'}"
    return map_partitions(
        manifest_df,
        partial(_read_files, qualify_path(spark, path), wanted, as_bytes),
        schema,
    )


def _build_index_entries(doc_ids: pa.Array, lengths: np.ndarray) -> np.ndarray:
    columns = [
        doc_ids.fill_null(0).to_numpy(),
        doc_ids.is_null().to_numpy(zero_copy_only=False),
        lengths,
    ]
    return np.rec.fromarrays(columns, dtype=_INDEX_ENTRY_DTYPE)


def _build_manifest_row(file_name: str, index: np.ndarray) -> dict:
    doc_ids = index["doc_id"][~index["lacks_id"]].tolist() or [None]
    counts = {"n_docs": [len(index)], "n_tokens": [int(index["n_tokens"].sum())]}
    return {
        "file_name": [file_name],
        "first_id": [min(doc_ids)],
        "last_id": [max(doc_ids)],
        **counts,
    }


def _read_files(
    folder: str,
    wanted: np.ndarray | None,
    as_bytes: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[dict]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        min_id = entry["first_id"]
        max_id = entry["last_id"]
        if wanted is None or (
            min_id is not None and ((wanted >= min_id) & (wanted <= max_id)).any()
        ):
            with open_file(folder, entry["file_name"]) as file:
                yield from _read_documents(
                    SeekableReader(file), entry["start"], wanted, as_bytes
                )


def _read_documents(
    reader: SeekableReader, file_start: int, wanted: np.ndarray | None, as_bytes: bool
) -> Iterator[dict]:
    index_bytes = reader.index()
    width = index_bytes[0]
    index = np.frombuffer(index_bytes, _INDEX_ENTRY_DTYPE, offset=1)
    doc_starts = lengths_to_offsets(index["n_tokens"])[:-1]
    if wanted is not None:
        is_requested = np.isin(index["doc_id"], wanted) & ~index["lacks_id"]
        index = index[is_requested]
        doc_starts = doc_starts[is_requested]
    frame_starts = reader.plain_offsets // width
    frame_ids = np.searchsorted(frame_starts, doc_starts, side="right") - 1

    for start, stop in split_by_budget(index["n_tokens"], _IDS_PER_BATCH):
        rows, lengths = slice(start, stop), index["n_tokens"][start:stop].astype(
            np.int64
        )
        frames = {
            i: np.frombuffer(reader.frame(i), f"<u{width}")
            for i in np.unique(frame_ids[rows])
        }
        spans = zip(
            frame_ids[rows], doc_starts[rows] - frame_starts[frame_ids[rows]], lengths
        )
        ids = np.concatenate(
            [frames[i][offset : offset + length] for i, offset, length in spans],
            dtype="<u4",
        )
        offsets = lengths_to_offsets(lengths)
        yield {
            "doc_id": pa.array(
                index["doc_id"][rows], mask=index["lacks_id"][rows].copy()
            ),
            "start": doc_starts[rows] + file_start,
            "n_tokens": lengths,
            "ids": (
                build_binary_array(ids, offsets * ids.itemsize)
                if as_bytes
                else lists(ids, offsets)
            ),
        }
