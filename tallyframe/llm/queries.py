"""Predefined ``(spark, data_dir)`` queries over the ``documents`` and ``pages`` tables.

Each query runs one operator over a full table. Large outputs are returned as digests.
Tokenizer vocabularies are loaded from the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm import (
    bpe,
    divergence,
    exact_duplicates,
    extraction,
    mixing,
    near_duplicates,
    quality,
    substrings,
    token_counts,
    token_files,
    warc,
)
from tallyframe.llm.corpus import (
    read_documents,
    read_pages,
    resolve_tokenizer_path,
    sanitize_text,
    words,
)
from tallyframe.runtime import scratch_folder

BYTE_BPE_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
END_OF_DOCUMENT_ID = 2


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, failure bitmask and results under the base and default policies."""
    metrics_df = quality.write_quality_metrics(
        read_documents(spark, data_dir), scratch_folder(spark, "ledger")
    )
    evaluated_df = quality.apply_policy(metrics_df).withColumn(
        "base_failed", ~quality.BASE_POLICY.keeps(F.col("failures"))
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return evaluated_df.select(
        *leading_cols,
        *(name for name in evaluated_df.columns if name not in leading_cols),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    encoded_df = bpe.encode_documents(
        read_documents(spark, data_dir),
        resolve_tokenizer_path(BYTE_BPE_FILE),
        with_decoded=True,
    )
    return encoded_df.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the cluster's representative."""
    return near_duplicates.cluster_near_duplicates(read_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with source weights cycling through 5, 2, 1."""
    return mixing.plan_mix(read_documents(spark, data_dir)).summary()


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words removed as duplicates of earlier documents, and a digest of the rest."""
    kept_digest = F.sha2(F.concat_ws(" ", words(sanitize_text())), 256).alias(
        "kept_sha256"
    )
    return substrings.remove_repeated_spans(read_documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", kept_digest
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, read them back, and return each document's offset, length and checksum."""
    output_dir = scratch_folder(spark, "tokens")
    token_files.write_token_files(
        read_documents(spark, data_dir),
        output_dir,
        resolve_tokenizer_path(BYTE_BPE_FILE),
        END_OF_DOCUMENT_ID,
    )
    tokens_df = token_files.read_token_files(spark, output_dir, as_bytes=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing markup and boilerplate."""
    return extraction.extract_text(read_pages(spark, data_dir))


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words, WordPiece tokens and unknown tokens in each document."""
    vocabulary = token_counts.WordPieceVocabulary.from_sentencepiece(
        resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    )
    return token_counts.count_tokens(read_documents(spark, data_dir), vocabulary)


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back, and return each page's record type and payload metadata."""
    output_dir = scratch_folder(spark, "warc")
    warc.write_warc(read_pages(spark, data_dir), output_dir)
    records_df = warc.resolve_revisits(
        warc.read_warc(spark, output_dir, with_payloads=False)
    )
    payload_cols = ("payload_bytes", "payload_digest")
    return records_df.select(
        "page_id", *payload_cols, "record_type", "refers_to", "n_segments", "problem"
    )


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's term divergence from other same-language sources, and its top 200 overrepresented terms."""
    return divergence.compute_source_divergences(read_documents(spark, data_dir))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring ASCII case. The largest id in each group is kept."""
    config = exact_duplicates.DedupConfig(
        exact_duplicates.fold_ascii_case, keep_largest=True
    )
    return exact_duplicates.exact_duplicates(read_documents(spark, data_dir), config)
