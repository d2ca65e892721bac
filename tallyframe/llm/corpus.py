"""Corpus table readers and column expressions shared by the text operators."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.ranking import with_running_sums
from tallyframe.runtime import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    materialize_summary,
    store,
)

# In Java regexes, \s matches only ASCII whitespace: the space and characters 9 to 13.
WORD_PATTERN = r"\S+"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    return spark.read.schema(schema).parquet(f"{data_dir}/documents.parquet")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pages table: ``page_id``, ``url`` and ``html``."""
    return spark.read.schema("page_id bigint, url string, html string").parquet(
        f"{data_dir}/pages.parquet"
    )


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the conversations table: ``conv_id``, ``turn``, ``role`` and ``text``."""
    schema = "conv_id bigint, turn bigint, role string, text string"
    return spark.read.schema(schema).parquet(f"{data_dir}/conversations.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{name}"


def sanitize_text(column: str = "text") -> Column:
    """Return a text column with nulls converted to empty strings and invalid UTF-8 replaced."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit("")))


def texts(docs: DataFrame, position_col: str | None = None) -> DataFrame:
    """Select ``doc_id``, the sanitized ``text`` and, if given, ``position_col`` aliased as ``position``."""
    extra_cols = (
        [F.col(position_col).cast("long").alias("position")] if position_col else []
    )
    return docs.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text"), *extra_cols
    )


def words(text: Column | str) -> Column:
    """Split text on whitespace into an ordered array of words."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def split_words_with_whitespace(text: Column | str) -> Column:
    """Split text into words with their trailing whitespace, so that edits can preserve formatting."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN + r"\s*"), 0)


def trim_end(text: Column) -> Column:
    """Strip trailing whitespace."""
    return F.rtrim(text, F.lit(" \t\n\v\f\r"))


def packed(docs: DataFrame) -> DataFrame:
    """Pack all columns into a ``doc`` struct to avoid name collisions with an operator's temporary columns."""
    return docs.select(F.struct("*").alias("doc"))


def unpack_documents(packed_df: DataFrame, text: Column) -> DataFrame:
    """Unpack the ``doc`` struct created by ``packed``, replacing ``text`` and recomputing ``n_chars`` if present."""
    unpacked_df = packed_df.select(
        F.col("doc").withField("text", text).alias("doc")
    ).select("doc.*")
    return (
        unpacked_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in unpacked_df.columns
        else unpacked_df
    )


def with_write_position(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, the sanitized ``text`` and a zero-based ``position`` in the order Spark wrote the rows.

    Spark packs files into read tasks by size, so the order must be recovered from part file numbers and row indexes.
    Input that is not read directly from files is materialized first.
    """
    try:
        file_metadata = docs.metadataColumn("_metadata")
    except AnalysisException:
        return with_write_position(store(texts(docs), "ordered"))
    indexed_docs = docs.select(
        "doc_id",
        "text",
        file_metadata["file_path"].alias("file"),
        file_metadata["row_index"].alias("row"),
    )
    file_counts = indexed_docs.groupBy("file").agg(F.expr("max(row) + 1 AS rows"))
    file_counts = file_counts.withColumn(
        "part",
        F.expr(
            r"nvl(try_cast(regexp_extract(file, r'part-(\d+)[^/]*$') AS BIGINT), 0)"
        ),
    )
    running_counts = with_running_sums(
        materialize_summary(file_counts)[0],
        [],
        F.expr("part div 1000"),
        ["part", "file"],
        {"through": "rows"},
    )
    file_offsets, n_files = materialize_summary(
        running_counts.selectExpr("xxhash64(file) AS file", "through - rows AS start")
    )
    joined_df = indexed_docs.withColumn("file", F.xxhash64("file")).join(
        broadcast_if_small(file_offsets, n_files), "file"
    )
    return texts(joined_df.withColumn("position", F.expr("start + row")), "position")


def split_by_ids(df: DataFrame, ids_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose ``doc_id`` is definitely not in ``ids_df`` and possible matches.

    This lets a join against a few ids avoid shuffling all texts. ``ids_df`` should already be materialized. Membership
    is tested with a Bloom filter of at most a million 64-bit words. Its false positive rate is about 1 in 40, and
    increases beyond six million ids.
    """
    n_words = min(ids_df.count() // 6 + 1, MAX_BROADCAST_ROWS)
    word_idx = F.expr(f"pmod(xxhash64(doc_id) >> 18, {n_words})")
    mask = F.expr(
        " | ".join(
            f"(1L << int((xxhash64(doc_id) >> {shift}) & 63))" for shift in (0, 6, 12)
        )
    )
    bloom_filter = store(
        ids_df.groupBy(word_idx.alias("_word")).agg(F.bit_or(mask).alias("_bits")),
        "bloom-filter",
    )
    joined_df = df.join(F.broadcast(bloom_filter), word_idx == F.col("_word"), "left")
    might_match = F.col("doc_id").isNotNull() & F.col("_bits").bitwiseAND(
        mask
    ).eqNullSafe(mask)
    return joined_df.filter(~might_match).select(df.columns), joined_df.filter(
        might_match
    ).select(df.columns)
