"""Document quality rules, with the results stored as a failure bitmask.

A single scan of the text computes each document's metrics and sets one bit for every rule it fails.
A policy is a mask over those bits, so evaluating another policy or the impact of a single rule never rescans
the text. Only built-in Spark expressions are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.scalars import let
from tallyframe.llm.corpus import packed, texts, sanitize_text, words
from tallyframe.operators.rowwise import evaluate_once
from tallyframe.runtime import store
from tallyframe.sources.sinks import write_table

# Failure condition per rule. A rule's position is its bit in persisted metrics: append new rules, and never reorder.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "odd_word_length": "word_chars < 3 * n_words OR word_chars > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines AND 100 * dup_line_chars > 20 * word_chars",
    "shouting": "100 * n_capitals > 30 * word_chars",
    "mostly_digits": "100 * n_digits > 40 * word_chars",
}
RULE_BITS = {name: 1 << position for position, name in enumerate(RULES)}


@dataclass(frozen=True)
class Policy:
    """A versioned, immutable set of rules. A document is kept if it passes all of them."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(RULE_BITS[name] for name in set(self.rules))

    def keeps(self, failures: Column) -> Column:
        return failures.bitwiseAND(self.mask) == 0


BASE_POLICY = Policy("v1", ("too_few_words", "repeated_phrases"))
DEFAULT_POLICY = Policy(
    "v2",
    (
        *BASE_POLICY.rules,
        "many_symbols",
        "odd_word_length",
        "repeated_lines",
        "shouting",
        "mostly_digits",
    ),
)
POLICIES = (BASE_POLICY, DEFAULT_POLICY)

_NGRAM_SIZE = 3
_POSITION_BITS = 31


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, the text metrics and the ``failures`` bitmask (see ``RULE_BITS``) for each input row.

    Null or empty text scores zero on every metric and fails only ``too_few_words``. Null ids and duplicate rows
    are preserved, long texts are never truncated, and empty input produces empty output.
    """
    metrics_df = evaluate_once(texts(docs), "measured", _text_metrics(F.col("text")))
    return metrics_df.select("doc_id", "measured.*").withColumn(
        "failures", _failure_bitmask()
    )


def write_quality_metrics(docs: DataFrame, path: str) -> DataFrame:
    """Write the output of ``compute_quality_metrics`` to ``path`` and return the written rows."""
    return write_table(compute_quality_metrics(docs), path)


def apply_policy(ledger: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add a ``kept`` flag and the ``policy`` version to the quality metrics in ``ledger``."""
    return ledger.withColumns(
        {"kept": policy.keeps(F.col("failures")), "policy": F.lit(policy.version)}
    )


def keep_good_documents(
    docs: DataFrame, policy: Policy = DEFAULT_POLICY, ledger: str | None = None
) -> DataFrame:
    """Return the rows that pass ``policy``, unchanged and without a shuffle.

    Rules are evaluated as in ``compute_quality_metrics``. If ``ledger`` is a path, the metrics for all rows are
    written there, and the policy is applied to the materialized bitmask.
    """
    metrics_df = evaluate_once(
        packed(docs), "measured", _text_metrics(sanitize_text("doc.text"))
    )
    evaluated_df = metrics_df.select(
        "doc", F.col("doc.doc_id").cast("long").alias("doc_id"), "measured.*"
    )
    evaluated_df = evaluated_df.withColumn("failures", _failure_bitmask())
    if ledger:
        evaluated_df = store(evaluated_df, "judged")
        write_table(evaluated_df.drop("doc"), ledger)
    return evaluated_df.filter(policy.keeps(F.col("failures"))).select("doc.*")


def rule_ablations(
    ledger: DataFrame, policies: Sequence[Policy] = POLICIES
) -> DataFrame:
    """For each rule of each policy, count the documents that fail it and those that would pass if it were removed.

    ``fails_with`` is the bitmask of other rules failed by any of the failing documents, and ``implies`` of those
    failed by all of them. The metrics in ``ledger`` are pre-aggregated to one row per distinct bitmask. Empty input
    produces no rows.
    """
    bitmask_counts = ledger.groupBy("failures").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    ablations = [
        F.struct(*(F.lit(value).alias(field) for field, value in ablation.items()))
        for policy in policies
        for ablation in (
            {
                "policy": policy.version,
                "mask": policy.mask,
                "rule": r,
                "bit": RULE_BITS[r],
            }
            for r in policy.rules
        )
    ]
    fails_rule = "FILTER (WHERE failures & bit != 0)"
    fails_only_rule = "FILTER (WHERE failures & mask = bit)"
    return (
        bitmask_counts.select("*", F.inline(F.array(*ablations)))
        .groupBy("policy", "rule", "bit")
        .agg(
            F.expr(f"nvl(sum(docs) {fails_rule}, 0) AS failing_docs"),
            F.expr(f"nvl(sum(docs) {fails_only_rule}, 0) AS regained_docs"),
            F.expr(f"nvl(sum(words) {fails_only_rule}, 0) AS regained_words"),
            F.expr(f"nvl(bit_or(failures & ~bit) {fails_rule}, 0) AS fails_with"),
            F.expr(f"nvl(bit_and(failures & ~bit) {fails_rule}, 0) AS implies"),
        )
    )


def _failure_bitmask() -> Column:
    bits = (
        F.when(F.expr(condition), RULE_BITS[name]).otherwise(0).cast("long")
        for name, condition in RULES.items()
    )
    return reduce(Column.bitwiseOR, bits)


def _text_metrics(text: Column) -> Column:
    def build_metrics(
        all_words: Column, lines: Column, residual_chars: Column
    ) -> Column:
        distinct_lines = F.array_distinct(lines)
        counts = {
            "n_words": F.size(all_words),
            "word_chars": F.length(F.concat_ws("", all_words)),
            "n_symbols": F.regexp_count(residual_chars, F.lit("[#*$%&|<>]")),
            "n_dup_lines": F.size(lines) - F.size(distinct_lines),
            "n_repeat_words": _count_words_in_repeated_trigrams(all_words),
            "n_lines": F.size(lines),
            "dup_line_chars": F.length(F.concat_ws("", lines))
            - F.length(F.concat_ws("", distinct_lines)),
            "n_capitals": F.regexp_count(residual_chars, F.lit(r"\p{Lu}")),
            "n_digits": F.regexp_count(residual_chars, F.lit("[0-9]")),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    parsed_text = F.struct(
        words(text).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S")).alias("lines"),
        # Stripping the most common characters leaves a short string, so each character class is cheap to count.
        F.regexp_replace(text, "[a-z ]+", "").alias("marks"),
    )
    return let(
        parsed_text,
        lambda parsed: build_metrics(parsed["words"], parsed["lines"], parsed["marks"]),
    )


def _count_words_in_repeated_trigrams(all_words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once in the text.

    Sorting integers is much cheaper than sorting strings, so each trigram's hash and position are packed into one
    long. Only candidates with a duplicate hash are then sorted and compared as strings.
    """
    position_mask = (1 << _POSITION_BITS) - 1

    def trigram_at(start: Column) -> list[Column]:
        return [F.get(all_words, start + offset) for offset in range(_NGRAM_SIZE)]

    def pack_key(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*trigram_at(start)), _POSITION_BITS).bitwiseOR(
            start
        )

    def resolve_trigram(packed_key: Column) -> Column:
        start = packed_key.bitwiseAND(position_mask).cast("int")
        return F.struct(
            F.concat_ws(" ", *trigram_at(start)).alias("phrase"), start.alias("start")
        )

    def count_newly_covered(starts: Column) -> Column:
        return F.transform(
            starts,
            lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(_NGRAM_SIZE)),
        )

    keys = F.transform(F.sequence(F.lit(0), F.size(all_words) - _NGRAM_SIZE), pack_key)
    candidates = _find_duplicates(
        keys, lambda packed_key: F.shiftright(packed_key, _POSITION_BITS)
    )
    duplicates = _find_duplicates(
        F.transform(candidates, resolve_trigram), lambda candidate: candidate["phrase"]
    )
    n_covered = F.aggregate(
        let(F.sort_array(duplicates["start"]), count_newly_covered),
        F.lit(0),
        lambda acc, n: acc + n,
    )
    return F.when(F.size(all_words) > _NGRAM_SIZE, n_covered).otherwise(0)


def _find_duplicates(items: Column, key_fn) -> Column:
    """Return the items whose ``key_fn`` value is not unique. Sorting the items must make equal keys adjacent."""

    def filter_adjacent_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            return key_fn(item).isin(
                key_fn(F.get(sorted_items, i - 1)), key_fn(F.get(sorted_items, i + 1))
            )

        return F.filter(sorted_items, is_duplicate)

    return let(F.sort_array(items), filter_adjacent_duplicates)
