"""Pipeline from raw documents to training tokens: filter, deduplicate, mix and encode.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the input columns, regardless of their names. No stage truncates long texts, and every stage returns an empty
DataFrame for empty input.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm import bpe, mixing, near_duplicates, quality, substrings
from tallyframe.llm.corpus import (
    with_write_position,
    read_documents,
    resolve_tokenizer_path,
)
from tallyframe.llm.queries import BYTE_BPE_FILE
from tallyframe.runtime import scratch_folder, materialize_with_cleanup


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents that pass the default quality policy.

    Null and empty texts are rejected, and duplicate rows get the same result. An audit table covering all documents
    is left in a ``quality-ledger-*`` directory under ``spark.checkpoint.dir``.
    """
    return quality.keep_good_documents(
        docs, ledger=scratch_folder(spark, "quality-ledger")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate cluster, plus all documents with a null id.

    Null and empty texts form a single cluster. Ties on id and text are broken by ordering on the remaining columns.
    """
    return near_duplicates.drop_near_duplicates(docs)


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document, and drop documents left empty.

    Null texts, short texts and rows with a null id are unchanged. Rows that share an id are not deduplicated against
    each other.
    """
    return substrings.drop_repeated_passages(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents using the default mixture. Each appears up to three times; those with no words are dropped.

    Rows are returned in mixture order. Null is treated as a regular source, and duplicate rows count separately.
    """
    return mixing.mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into ``doc_id``, ``ids``, ``position`` and ``n_tokens``. Null or empty texts have no tokens.

    ``position`` numbers all rows, including duplicates, in mixture order. Sort by it for training.
    """
    encoded = bpe.encode_documents(
        with_write_position(docs),
        resolve_tokenizer_path(BYTE_BPE_FILE),
        position="position",
    )
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    return _run_stages(STAGES, spark, sf_dir)


def _run_stages(
    stages: Sequence[tuple[str, Callable]], spark: SparkSession, sf_dir: str
) -> DataFrame:
    """Run the stages in order, materializing each output as Parquet and cleaning it up once the next is written."""
    if not stages:
        return read_documents(spark, sf_dir)
    *upstream_stages, (name, stage) = stages
    return materialize_with_cleanup(
        lambda: stage(spark, _run_stages(upstream_stages, spark, sf_dir), sf_dir), name
    )
