"""Command-line interface: ``python -m tallyframe.llm <job> --source ... --target ...``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyframe.llm import (
    extraction,
    fingerprints,
    mixing,
    near_duplicates,
    quality,
    substrings,
    token_files,
    warc,
)
from tallyframe.llm.bpe import encode_documents
from tallyframe.llm.conversations import prefix_trie
from tallyframe.llm.divergence import DivergenceConfig, compute_source_divergences
from tallyframe.llm.exact_duplicates import (
    DedupConfig,
    drop_exact_duplicates,
    fold_ascii_case,
)
from tallyframe.llm.token_counts import WordPieceVocabulary, count_tokens
from tallyframe.llm.web_content import decode_pages
from tallyframe.runtime import build_session
from tallyframe.sources.sinks import write_table

_POLICIES = {policy.version: policy for policy in quality.POLICIES}

_OPTIONS = {
    "source": {
        "required": True,
        "help": "the input: a Parquet table, or a folder of web archives",
    },
    "target": {"required": True, "help": "the folder to write"},
    "policy": {"choices": _POLICIES, "default": quality.DEFAULT_POLICY.version},
    "threshold": {
        "type": float,
        "default": near_duplicates.SimilarityConfig.threshold,
        "help": "least similarity",
    },
    "window": {
        "type": int,
        "default": substrings.SubstringDedupConfig.window_words,
        "help": "least words of a repeated passage",
    },
    "weights": {"nargs": "+", "required": True, "metavar": "SOURCE=WEIGHT"},
    "block_words": {
        "type": int,
        "default": mixing.Recipe.block_words,
        "help": "most words of a block",
    },
    "tokenizer": {"required": True, "help": "JSON file of a byte-level BPE tokenizer"},
    "end_id": {"type": int, "required": True, "help": "the id that ends each document"},
    "position": {
        "help": "a column to keep the order of, such as position in the output of mix"
    },
    "ignore_case": {"action": "store_true", "help": "take A to Z for a to z"},
    "top_terms": {
        "type": int,
        "default": DivergenceConfig.top_terms,
        "help": "overused terms to list for each source",
    },
    "vocabulary": {
        "required": True,
        "help": "word pieces, one per line, or a SentencePiece .model file",
    },
}


class Jobs:
    """CLI subcommands. Each public method's parameters define its options, and its docstring is its help text."""

    def __init__(self, spark: SparkSession, source: str, target: str):
        self._spark = spark
        self._source = source
        self._target = target

    def ledger(self):
        """Write each document's quality metrics and the rules it fails."""
        return quality.write_quality_metrics(self._read(), self._target)

    def ablations(self):
        """Report the impact of each rule in each policy, using the output of the ledger job."""
        return self._write(quality.rule_ablations(self._read()))

    def filter(self, policy: str):
        """Keep the documents that pass a quality policy."""
        return self._write(quality.keep_good_documents(self._read(), _POLICIES[policy]))

    def fingerprint(self):
        """Compute a fingerprint of each document's shingles."""
        return self._write(fingerprints.fingerprint_documents(self._read()))

    def drop_copies(self, ignore_case: bool):
        """Remove exact duplicates, keeping the document with the smallest id in each group."""
        config = DedupConfig(fold_ascii_case) if ignore_case else DedupConfig()
        return self._write(drop_exact_duplicates(self._read(), config))

    def audit_sources(self, top_terms: int):
        """Report the divergence between the word distributions of the sources in each language."""
        return self._write(
            compute_source_divergences(
                self._read(), DivergenceConfig(top_terms=top_terms)
            )
        )

    def conversation_trie(self):
        """Report shared conversation prefixes and the tokens that prefix sharing would save."""
        return self._write(prefix_trie(self._read()))

    def drop_duplicates(self, threshold: float):
        """Remove near duplicates, keeping one document per cluster."""
        return self._write(
            near_duplicates.drop_near_duplicates(
                self._read(), near_duplicates.SimilarityConfig.at(threshold)
            )
        )

    def drop_passages(self, window: int):
        """Remove passages that already appear in an earlier document."""
        return self._write(
            substrings.drop_repeated_passages(
                self._read(), substrings.SubstringDedupConfig(window)
            )
        )

    def mix(self, weights: Sequence[str]):
        """Upsample and downsample documents to match the given source weights."""
        return self._write(
            mixing.mix_documents(
                self._read(), _build_recipe(weights), position="position"
            )
        )

    def mix_blocks(self, weights: Sequence[str], block_words: int):
        """Split the sources into numbered blocks of equal word count and interleave them by weight."""
        return self._write(
            mixing.mix_blocks(self._read(), _build_recipe(weights, block_words))
        )

    def count_tokens(self, vocabulary: str):
        """Count the word pieces in each document."""
        load_vocabulary = (
            WordPieceVocabulary.from_sentencepiece
            if vocabulary.endswith(".model")
            else WordPieceVocabulary.from_lines
        )
        return self._write(count_tokens(self._read(), load_vocabulary(vocabulary)))

    def encode(self, tokenizer: str, position: str | None):
        """Encode the documents into a table of token ids."""
        return self._write(encode_documents(self._read(), tokenizer, position=position))

    def token_files(self, tokenizer: str, end_id: int, position: str | None):
        """Encode the documents into seekable binary files."""
        return token_files.write_token_files(
            self._read(), self._target, tokenizer, end_id, position=position
        )

    def extract(self):
        """Extract the main text of pages."""
        return self._write(extraction.extract_text(self._read()))

    def write_warc(self):
        """Write pages as WARC files."""
        return warc.write_warc(self._read(), self._target)

    def read_warc(self):
        """Read WARC response and revisit records as pages."""
        return self._write(
            decode_pages(
                warc.resolve_revisits(warc.read_warc(self._spark, self._source))
            )
        )

    def _read(self) -> DataFrame:
        return self._spark.read.parquet(self._source)

    def _write(self, df: DataFrame) -> DataFrame:
        return write_table(df, self._target)


def _build_recipe(
    weights: Sequence[str], block_words: int = mixing.Recipe.block_words
) -> mixing.Recipe:
    source_weights = {
        source: float(weight)
        for source, weight in (entry.rsplit("=", 1) for entry in weights)
    }
    return mixing.Recipe(source_weights, block_words=block_words)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the selected job and show the first rows of its result."""
    parser = argparse.ArgumentParser(
        prog="tallyframe.llm", description="Prepare text for language-model training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in vars(Jobs).items():
        if not name.startswith("_"):
            subparser = subparsers.add_parser(
                name.replace("_", "-"), help=job.__doc__, description=job.__doc__
            )
            subparser.set_defaults(job=job)
            for option in ("source", "target", *job.__annotations__):
                subparser.add_argument(
                    f"--{option.replace('_', '-')}", **_OPTIONS[option]
                )
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    jobs = Jobs(spark or build_session(), options.pop("source"), options.pop("target"))
    job(jobs, **options).show()
