"""Exact substring deduplication across documents, using one FM-index per shard.

A window is a fixed number of consecutive words. It is a duplicate if it also occurs in a document with a smaller id.
Querying every shard with every document would be quadratic, so the data is partitioned by content. A window's anchor
(minimizer) is the minimum hash of its n-grams, so identical windows have the same anchor. Adjacent windows usually
share an anchor and are merged into a passage, which is routed to that anchor's shard. Each shard indexes its passages,
queries the index with them, and emits the intervals whose matching statistics against earlier documents are at least
one window long.

Only hashes are shuffled until the anchors shared by multiple documents are known, and texts with no shared anchor are
never shuffled. Identical passages are indexed once, then queried once for the first document containing them and once
for all later ones, so a million copies cost a shard no more than two. If an anchor is skewed (has too many distinct
passages), its passages are searched recursively as a separate corpus in which every window is its own anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.scalars import let
from tallyframe.llm.batches import (
    NgramHasher,
    EncodedWords,
    expand_runs,
    lists,
    map_chunks,
    map_partitions,
    lengths_to_offsets,
    split_by_budget,
)
from tallyframe.llm.corpus import (
    packed,
    split_words_with_whitespace,
    split_by_ids,
    texts,
    trim_end,
    unpack_documents,
    sanitize_text,
    words,
)
from tallyframe.llm.fm_index import FmIndex
from tallyframe.runtime import join_aggregates, store, materialize_with_cleanup

# ``version`` is a hash of the text, which distinguishes rows that share an id.
_TEXT_KEYS = ["doc_id", "version"]
_PASSAGE_KEYS = ["anchor", "digest"]
_OCCURRENCE_SCHEMA = (
    "anchor long, digest long, doc_id long, version long, start int, stop int"
)


@dataclass(frozen=True)
class SubstringDedupConfig:
    """Settings for finding duplicate spans of at least ``window_words`` words. Other fields only affect performance.

    ``anchor_words`` is the anchor n-gram size and ``shard_words`` the approximate number of words per shard. An anchor
    is treated as skewed (``is_crowded``) if it has more than ``anchor_passages`` distinct passages.
    """

    window_words: int = 50
    anchor_words: int = 16
    shard_words: int = 300_000
    anchor_passages: int = 2_000

    def find_passages(self, chunk: pa.RecordBatch) -> dict:
        """Group all windows of each text into passages: runs of consecutive windows with the same anchor."""
        encoded_words = EncodedWords.of(chunk["text"])
        hasher = NgramHasher(encoded_words)
        ngram_size = min(self.anchor_words, self.window_words)
        row_idx, start = expand_runs(
            np.maximum(encoded_words.counts - self.window_words + 1, 0)
        )
        n_ngrams = max(len(encoded_words.codes) - ngram_size + 1, 0)
        ngram_hashes = hasher.between(
            slice(n_ngrams), slice(ngram_size, ngram_size + n_ngrams)
        )
        anchors = _sliding_minimum(ngram_hashes, self.window_words - ngram_size + 1)[
            encoded_words.offsets[row_idx] + start
        ]

        run_starts = np.flatnonzero((start == 0) | (anchors != np.roll(anchors, 1)))
        # Repetitive text can keep the same anchor indefinitely, so split long runs.
        run_idx, split_idx = expand_runs(
            -(-np.diff(run_starts, append=len(start)) // self.window_words)
        )
        run_starts = run_starts[run_idx] + split_idx * self.window_words
        n_words = np.diff(run_starts, append=len(start)) + self.window_words - 1
        row_idx, start = row_idx[run_starts], start[run_starts]
        digests = hasher.between(
            encoded_words.offsets[row_idx] + start,
            encoded_words.offsets[row_idx] + start + n_words,
        )
        key_cols = {
            "anchor": anchors[run_starts].view(np.int64),
            "digest": digests.view(np.int64),
        }
        return (
            key_cols
            | {name: chunk[name].take(row_idx) for name in _TEXT_KEYS}
            | {"start": start, "stop": start + n_words}
        )

    def search_shards(self, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        """Yield each passage's duplicate intervals, separately for its first document and for later documents.

        The input must be sorted by ``route``.
        """
        for shard in _iter_shards(batches, self.shard_words):
            encoded_words = EncodedWords.of(shard["text"].combine_chunks())
            first_ids, doc_ranks = np.unique(
                shard["doc_id"].to_numpy(), return_inverse=True
            )
            index = FmIndex(encoded_words.codes, encoded_words.offsets, doc_ranks)

            passage_idx, is_later = expand_runs(1 + shard["has_later"].to_numpy())
            bounds = (
                encoded_words.offsets[passage_idx],
                encoded_words.offsets[passage_idx + 1],
            )
            query_idx, start, length = index.matching_statistics(
                encoded_words.codes,
                *bounds,
                doc_ranks[passage_idx] + is_later,
                self.window_words,
            )
            # Keep only maximal matches: one that ends at the same position as the previous match is contained in it.
            is_maximal = (np.diff(query_idx, prepend=-1) != 0) | (
                np.diff(start + length, prepend=-1) != 0
            )
            query_idx, start, length = (
                query_idx[is_maximal],
                start[is_maximal],
                length[is_maximal],
            )
            key_cols = {
                name: shard[name].to_numpy()[passage_idx[query_idx]]
                for name in _PASSAGE_KEYS
            }
            doc_cols = {
                "first_id": first_ids[doc_ranks[passage_idx[query_idx]]],
                "is_later": is_later[query_idx] > 0,
            }
            yield key_cols | doc_cols | {"skip": start, "length": length}


def find_repeated_spans(
    docs: DataFrame, config: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Return ``doc_id``, ``version`` and the word offsets ``starts`` and ``stops`` for each text with duplicate spans.

    Spans are half-open, sorted, and neither overlapping nor adjacent. They cover exactly the windows that also occur
    in a document with a smaller id, evaluated against the unmodified input. ``version`` is the text's ``xxhash64``.
    """
    corpus = (
        texts(docs)
        .filter("doc_id IS NOT NULL")
        .withColumn("version", F.xxhash64("text"))
    )
    return materialize_with_cleanup(
        lambda: _merge_intervals(_find_repeated_intervals(corpus, config)), "spans"
    )


def remove_repeated_spans(
    docs: DataFrame, config: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_removed``, the removed spans and the remaining ``text`` for each input row.

    Remaining words keep their trailing whitespace. Texts without duplicate spans are unchanged, including nulls and
    texts shorter than a window. Matches require different ids, so a document is never deduplicated against itself or
    a duplicate row. Rows with a null id are neither modified nor matched against. Long texts are processed in full,
    and empty input produces no rows.
    """
    span_lengths = F.zip_with("starts", "stops", lambda start, stop: stop - start)
    return _with_spans(docs.select("doc_id", "text"), config).select(
        "doc_id",
        F.size(words(sanitize_text("doc.text"))).cast("long").alias("n_words"),
        F.coalesce(
            F.aggregate(span_lengths, F.lit(0), lambda acc, n: acc + n), F.lit(0)
        )
        .cast("long")
        .alias("n_removed"),
        *(F.coalesce(name, F.array()).alias(name) for name in ("starts", "stops")),
        _text_without_spans().alias("text"),
    )


def drop_repeated_passages(
    docs: DataFrame, config: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Deduplicate text as in ``remove_repeated_spans``, keeping all columns and dropping fully duplicated documents."""
    with_spans_df = _with_spans(docs, config)
    # Drop emptied texts with explode; a row filter would evaluate the text expression twice.
    remaining_text = F.filter(
        F.array(_text_without_spans()),
        lambda text: F.col("starts").isNull() | (text != ""),
    )
    return unpack_documents(
        with_spans_df.select("doc", F.explode(remaining_text).alias("rest")),
        F.col("rest"),
    )


def _find_repeated_intervals(
    corpus: DataFrame, config: SubstringDedupConfig
) -> DataFrame:
    """Return possibly overlapping ``[start, stop)`` intervals that together cover each text's duplicate windows."""
    occurrences = _filter_shared_anchors(
        map_chunks(corpus, config.find_passages, _OCCURRENCE_SCHEMA)
    )
    passages = _deduplicate_passages(occurrences, config)
    schema = f"{_OCCURRENCE_SCHEMA}, has_later boolean, is_crowded boolean, text string"
    _, source_docs = split_by_ids(
        corpus, store(passages.select("doc_id").distinct(), "holders")
    )
    passage_texts = store(
        map_chunks(_join_texts(passages, source_docs), _extract_passage_texts, schema),
        "spelled-passages",
    )

    # Later documents match the passage itself, so for them a skewed anchor's passages can be routed to any shard.
    routed_df = passage_texts.filter("has_later OR NOT is_crowded").withColumn(
        "route", F.expr("if(is_crowded, digest, anchor)")
    )
    partitioned_df = routed_df.repartition("route").sortWithinPartitions("route")
    schema = "anchor long, digest long, first_id long, is_later boolean, skip int, length int"
    matches = store(
        map_partitions(partitioned_df, config.search_shards, schema), "matches"
    )
    interval_exprs = (
        *_TEXT_KEYS,
        "start + skip AS start",
        "start + skip + length AS stop",
    )
    intervals = (
        occurrences.join(matches, _PASSAGE_KEYS)
        .filter("is_later = (doc_id > first_id)")
        .selectExpr(*interval_exprs)
    )

    skewed_df = passage_texts.filter("is_crowded")
    if skewed_df.count() == 0:
        return intervals
    full_window_config = replace(config, anchor_words=config.window_words)
    skewed_matches = _find_repeated_intervals(
        skewed_df.selectExpr("doc_id", "digest AS version", "text"), full_window_config
    )
    skewed_matches = skewed_matches.selectExpr(
        "doc_id", "version AS digest", "start AS skip", "stop - start AS length"
    )
    # Skewed passages are deduplicated, but each may occur at several offsets in its first document.
    return intervals.union(
        occurrences.join(skewed_matches, ["doc_id", "digest"]).selectExpr(
            *interval_exprs
        )
    )


def _with_spans(docs: DataFrame, config: SubstringDedupConfig) -> DataFrame:
    join_keys = {
        "doc_id": F.col("doc.doc_id").cast("long"),
        "version": F.xxhash64(sanitize_text("doc.text")),
    }
    spans = find_repeated_spans(docs, config)
    unmatched_df, matched_df = split_by_ids(packed(docs).withColumns(join_keys), spans)
    # Force a sort-merge join: spans grow with the corpus, and their stored size is a poor estimate of memory use.
    return matched_df.join(spans.hint("merge"), _TEXT_KEYS, "left").unionByName(
        unmatched_df, allowMissingColumns=True
    )


def _text_without_spans() -> Column:
    def select_words_outside_spans(all_words: Column) -> Column:
        gap_starts = F.array_prepend("stops", 0)
        gap_stops = F.array_append("starts", F.size(all_words))
        return F.flatten(
            F.zip_with(
                gap_starts,
                gap_stops,
                lambda start, stop: F.slice(all_words, start + 1, stop - start),
            )
        )

    remaining_text = F.concat_ws(
        "",
        let(
            split_words_with_whitespace(sanitize_text("doc.text")),
            select_words_outside_spans,
        ),
    )
    return F.when(F.col("starts").isNull(), F.col("doc.text")).otherwise(
        trim_end(remaining_text)
    )


def _filter_shared_anchors(occurrences: DataFrame) -> DataFrame:
    """Keep passages whose anchor occurs in multiple documents, since only those can contain duplicates."""
    materialized_df = store(occurrences, "passages")
    anchors = materialized_df.groupBy("anchor").agg(
        F.expr("min(doc_id) < max(doc_id) AS is_shared")
    )
    return store(
        materialized_df.join(
            store(anchors.filter("is_shared"), "anchors"), "anchor", "left_semi"
        ),
        "shared-passages",
    )


def _deduplicate_passages(
    occurrences: DataFrame, config: SubstringDedupConfig
) -> DataFrame:
    """Keep each passage's first occurrence, flagging whether a later document has it and whether its anchor is skewed."""
    first_occurrence = F.min(F.struct(*_TEXT_KEYS, "start", "stop")).alias("first")
    last_id = F.max("doc_id").alias("last_id")
    distinct_df = occurrences.groupBy(*_PASSAGE_KEYS).agg(first_occurrence, last_id)
    distinct_df = distinct_df.selectExpr(
        *_PASSAGE_KEYS, "first.*", "last_id > first.doc_id AS has_later"
    )
    # An anchor that spans a full window has very few distinct passages, so skip skew detection.
    if config.anchor_words >= config.window_words:
        return distinct_df.withColumn("is_crowded", F.lit(False))
    distinct_df = store(distinct_df, "distinct-passages")
    skewed_anchors = (
        distinct_df.groupBy("anchor")
        .count()
        .filter(F.col("count") > config.anchor_passages)
    )
    return (
        join_aggregates(distinct_df, skewed_anchors, "anchor", "left")
        .withColumn("is_crowded", F.isnotnull("count"))
        .drop("count")
    )


def _join_texts(passages: DataFrame, corpus: DataFrame) -> DataFrame:
    """Return one row per text with its passages in ``listed``. The array size is bounded by the text's word count."""
    passage_struct = F.struct(
        *(name for name in passages.columns if name not in _TEXT_KEYS)
    )
    return corpus.hint("merge").join(
        passages.groupBy(*_TEXT_KEYS).agg(
            F.collect_list(passage_struct).alias("listed")
        ),
        _TEXT_KEYS,
    )


def _merge_intervals(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent intervals."""
    window_spec = Window.partitionBy(*_TEXT_KEYS).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    max_stop = F.greatest(prev_max_stop, "stop")
    boundaries = spans.select(
        *_TEXT_KEYS,
        F.when(F.col("start") <= prev_max_stop, None)
        .otherwise(F.col("start"))
        .alias("starts"),
        F.when(max_stop >= F.lead("start").over(window_spec), None)
        .otherwise(max_stop)
        .alias("stops"),
    )
    return boundaries.groupBy(*_TEXT_KEYS).agg(
        *(
            F.sort_array(F.collect_list(name)).alias(name)
            for name in ("starts", "stops")
        )
    )


def _flatten_passages(
    chunk: pa.RecordBatch,
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Flatten ``listed`` into each passage's parent row index and one array per passage field."""
    passages = chunk["listed"].flatten()
    row_idx, _ = expand_runs(chunk["listed"].value_lengths().to_numpy())
    return row_idx, {
        field.name: passages.field(field.name).to_numpy(zero_copy_only=False)
        for field in passages.type
    }


def _extract_passage_texts(chunk: pa.RecordBatch) -> dict:
    encoded_words = EncodedWords.of(chunk["text"])
    row_idx, passages = _flatten_passages(chunk)
    n_words = passages["stop"] - passages["start"]
    passage_idx, word_offset = expand_runs(n_words)
    passage_words = encoded_words.vocabulary.take(
        encoded_words.codes[
            (encoded_words.offsets[row_idx] + passages["start"])[passage_idx]
            + word_offset
        ]
    )
    passage_texts = pc.binary_join(
        lists(passage_words, lengths_to_offsets(n_words)), " "
    )
    return (
        passages
        | {name: chunk[name].take(row_idx) for name in _TEXT_KEYS}
        | {"text": passage_texts}
    )


def _iter_shards(
    batches: Iterator[pa.RecordBatch], shard_words: int
) -> Iterator[pa.Table]:
    """Split passages sorted by ``route`` into shards, keeping each route within a single shard."""
    pending = None
    for batch in batches:
        table = pa.Table.from_batches(
            [*(pending.to_batches() if pending else []), batch]
        )
        routes = table["route"].to_numpy()
        n_words = table["stop"].to_numpy() - table["start"].to_numpy()
        route_starts = np.flatnonzero(np.append(True, routes[1:] != routes[:-1]))
        *complete_ranges, (last_start, _) = split_by_budget(
            np.add.reduceat(n_words, route_starts), shard_words
        )
        yield from (
            table[route_starts[start] : route_starts[stop]]
            for start, stop in complete_ranges
        )
        pending = table[route_starts[last_start] :]
    if pending:
        yield pending


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values, computed by repeatedly doubling the window."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
