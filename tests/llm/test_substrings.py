import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyframe.llm import queries
from tallyframe.llm.batches import lengths_to_offsets
from tallyframe.llm.fm_index import FmIndex
from tallyframe.llm.queries_sql import REPEATED_PASSAGES_SQL
from tallyframe.llm.substrings import (
    SubstringDedupConfig,
    remove_repeated_spans,
    drop_repeated_passages,
)
from tests.llm.samples import EDGE_CASE_ROWS, documents, random_text, split, sql
from tests.support import assert_same_rows


def remove_repeats_brute_force(rows, window_size):
    tokenized = [(doc_id, split(text)) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, words in sorted(row for row in tokenized if row[0] is not None):
        for start in range(len(words) - window_size + 1):
            first_doc_ids.setdefault(
                " ".join(words[start : start + window_size]), doc_id
            )
    for doc_id, words in tokenized:
        starts = range(0 if doc_id is None else len(words) - window_size + 1)
        repeat_starts = [
            start
            for start in starts
            if first_doc_ids[" ".join(words[start : start + window_size])] < doc_id
        ]
        removed = {
            start + offset for start in repeat_starts for offset in range(window_size)
        }
        yield doc_id, len(words), len(removed), [
            word for position, word in enumerate(words) if position not in removed
        ]


def assert_matches_brute_force(spark, rows, config):
    actual = remove_repeated_spans(documents(spark, rows), config).collect()
    assert any(row.n_removed for row in actual)
    actual = [
        (row.doc_id, row.n_words, row.n_removed, split(row.text)) for row in actual
    ]
    assert_same_rows(actual, remove_repeats_brute_force(rows, config.window_words))


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.tuples(st.text("012", min_size=1, max_size=20), st.integers(0, 4)),
        min_size=1,
    ),
    st.integers(1, 4),
)
def test_matching_statistics_match_brute_force_search(passages, threshold):
    symbols = np.array([int(symbol) for text, _ in passages for symbol in text])
    offsets = lengths_to_offsets([len(text) for text, _ in passages])
    doc_ids = np.array([doc_id for _, doc_id in passages])
    actual = FmIndex(symbols, offsets, doc_ids).matching_statistics(
        symbols, offsets[:-1], offsets[1:], doc_ids, threshold
    )

    expected = []
    for query_index, (text, doc_id) in enumerate(passages):
        earlier_text = "|".join(
            other_text for other_text, other_doc_id in passages if other_doc_id < doc_id
        )
        for start in range(len(text)):
            length = max(
                n
                for n in range(len(text) - start + 1)
                if text[start : start + n] in earlier_text
            )
            expected += [(query_index, start, length)] * (length >= threshold)
    assert list(zip(*actual)) == expected


def test_fifty_word_windows_and_edge_cases(spark):
    shared_words = split(random_text("shared", 200))
    spans = [(0, 200), (10, 59), (10, 60), (150, 200), (0, 200)]
    rows = [
        (30 + n, f"{random_text(n, 20)} {' '.join(shared_words[start:end])}")
        for n, (start, end) in enumerate(spans)
    ]
    # A window is not a duplicate if its parts only occur in two separate earlier documents.
    rows += [
        (40, f"{random_text('a', 30)} {random_text('b', 30)}"),
        (41, f"{random_text('b', 30)} {random_text('c', 30)}"),
    ]
    rows += [
        (
            42,
            " ".join(split(random_text("a", 30))[20:])
            + f" {random_text('b', 30)} {random_text('c', 15)}",
        )
    ]
    rows += [(43, "tock tick " * 100), (44, random_text("long", 40_000))]
    assert_matches_brute_force(spark, rows + EDGE_CASE_ROWS, SubstringDedupConfig())


@pytest.mark.parametrize("anchor_passages", [3, 1000])
def test_many_small_shards_and_skewed_anchors(spark, anchor_passages):
    rng = random.Random(anchor_passages)
    rows = [
        (rng.randrange(80), " ".join(rng.choices("abc", k=rng.randrange(90))))
        for _ in range(100)
    ]
    config = SubstringDedupConfig(
        window_words=8, anchor_words=3, shard_words=500, anchor_passages=anchor_passages
    )
    assert_matches_brute_force(spark, rows, config)


@pytest.mark.parametrize("anchor_passages", [3, 2000])
def test_frequent_passage_is_removed_from_every_occurrence_within_a_document(
    spark, anchor_passages
):
    def build_section(seed):
        return f"{random_text(f'before {seed}', 40)} {random_text('notice', 50)} {random_text(f'after {seed}', 40)}"

    rows = [(doc_id, build_section(doc_id)) for doc_id in range(10)]
    # One document contains its section twice, and two rows with the same doc_id share a section.
    rows += [
        (10, f"{build_section(10)} {build_section(10)}"),
        (11, build_section(11)),
        (11, f"Revised {build_section(11)}"),
    ]
    assert_matches_brute_force(
        spark, rows, SubstringDedupConfig(anchor_passages=anchor_passages)
    )


def test_drop_repeated_passages_preserves_columns_and_whitespace(spark):
    passage = random_text("passage", 50)
    rows = [
        (1, f" {passage}\n"),
        (2, f"Title\n\nfirst {passage}\nlast\tline "),
        (3, passage),
        (4, None),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_repeated_passages(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [
        (1, f" {passage}\n", len(passage) + 2),
        (2, "Title\n\nfirst last\tline", 22),
        (4, None, None),
    ]
    assert_same_rows(deduplicated_df.select("doc_id", "text", "n_chars"), expected)


def test_empty_input(spark):
    assert drop_repeated_passages(documents(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, medium):
    assert_same_rows(
        queries.repeated_passages(spark, medium.path),
        sql(medium, REPEATED_PASSAGES_SQL),
    )
