import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyframe.llm import queries
from tallyframe.llm.divergence import (
    DivergenceConfig,
    compute_source_divergences,
    build_term_stripes,
)
from tallyframe.llm.queries_sql import SOURCE_DIVERGENCES_SQL
from tests.llm.samples import EDGE_CASE_TEXTS, random_text, sql
from tests.support import assert_same_rows


def make_corpus(spark, rows):
    docs = spark.createDataFrame(rows, "lang string, source string, text string")
    return docs.withColumns(
        dict.fromkeys(
            ["term", "count", "counts", "sources", "shard", "rank"], F.lit("extra")
        )
    )


def by_hand(rows, config=DivergenceConfig()):
    counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for lang, source, text in rows:
        terms = re.findall(
            r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
        counts[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))

    def compute_distribution(term_counts, vocabulary):
        total = sum(term_counts[term] + config.smoothing for term in vocabulary)
        return {
            term: 1 + 10**9 * (term_counts[term] + config.smoothing) // total
            for term in vocabulary
        }

    for lang, sources in counts.items():
        vocabulary = [
            term for term, n in doc_freqs[lang].items() if n >= config.least_documents
        ]
        lang_dist = compute_distribution(sum(sources.values(), Counter()), vocabulary)
        source_dists = {
            source: compute_distribution(term_counts, vocabulary)
            for source, term_counts in sources.items()
        }
        for source, p in source_dists.items():
            pairs = {
                item: sum((p[t] - q[t]) ** 2 // q[t] for t in p)
                for item, q in source_dists.items()
                if q is not p
            }
            terms = {
                t: (p[t] - q) ** 2 // q
                for t, q in lang_dist.items()
                if sources[source][t] and p[t] > q
            }
            for part, values, limit in (
                ("pair", pairs, None),
                ("term", terms, config.top_terms),
            ):
                ranked = sorted(
                    (-value, item.encode(), item) for item, value in values.items()
                )[:limit]
                yield from (
                    (lang, source, part, item, -value, n)
                    for n, (value, _, item) in enumerate(ranked, 1)
                )


def skewed_rows():
    """Return rows with a small vocabulary, to produce ties, and one source holding half of the documents."""
    rng = random.Random(3)
    vocabulary = random_text("vocabulary", 150).split()
    sources = ["big"] * 12 + [f"s{n}" for n in range(12)]
    texts = (
        " ".join(rng.choices(vocabulary, range(150), k=rng.randrange(25)))
        for _ in range(300)
    )
    return [(rng.choice(["en", "fr"]), rng.choice(sources), text) for text in texts]


def test_query_matches_reference_sql(spark, medium):
    assert_same_rows(
        queries.source_divergences(spark, medium.path),
        sql(medium, SOURCE_DIVERGENCES_SQL),
    )


def test_matches_hand_computed_example(spark):
    rows = [("en", "x", "a a b"), ("en", "x", "A-b"), ("en", "y", "a b rare b b b")]
    # The smoothed probabilities of a and b are 4/7 and 3/7 in x, 2/7 and 5/7 in y, and 5/12 and 7/12 in the language.
    expected = [
        ("en", "x", "pair", "y", 285714286 + 114285714, 1),
        ("en", "y", "pair", "x", 142857143 + 190476190, 1),
        ("en", "x", "term", "a", (571428572 - 416666667) ** 2 // 416666667, 1),
        ("en", "y", "term", "b", (714285715 - 583333334) ** 2 // 583333334, 1),
    ]
    assert_same_rows(compute_source_divergences(make_corpus(spark, rows)), expected)


def test_handles_edge_case_rows(spark):
    rows = [
        (lang, source, text)
        for text in EDGE_CASE_TEXTS
        for lang, source in [(None, "a"), ("", None), (None, "")]
    ]
    rows += [("en", "a", "ÉCOLE école \uffff \U0001f600 x1y_z@w[v`u{t\x7fs")] * 3
    rows += [("en", "b", "x x"), ("en", "c", "12")]
    rows += [("wordless", "a", None), ("wordless", "b", "once"), ("alone", "a", "")]
    assert_same_rows(
        compute_source_divergences(make_corpus(spark, rows)), by_hand(rows)
    )


@pytest.mark.parametrize(
    "audit",
    [
        DivergenceConfig(top_terms=5, table_bytes=2000, shard_counts=50),
        DivergenceConfig(1, smoothing=4),
    ],
)
def test_spills_and_shards_do_not_change_the_result(spark, audit):
    rows = skewed_rows()
    assert_same_rows(
        compute_source_divergences(make_corpus(spark, rows).coalesce(2), audit),
        by_hand(rows, audit),
    )


def test_stripes_count_each_document_once_with_a_single_shuffle(spark):
    stripes = build_term_stripes(
        make_corpus(
            spark, [("en", "x", "a a a b b b"), ("en", "x", "a"), ("en", "y", "a a b")]
        )
    )
    assert (
        stripes._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )
    (stripe,) = stripes.collect()
    assert (stripe.term, stripe.n_docs, dict(zip(stripe.sources, stripe.counts))) == (
        "a",
        3,
        {"x": 4, "y": 2},
    )


def test_shares_are_exact_for_trillions_of_words():
    counts = [0, 1, 10**10 + 7, 3 * 10**13]
    total = 9 * 10**13 + 1
    assert DivergenceConfig().shares(np.array(counts), total, 11).tolist() == [
        1 + 10**9 * (n + 1) // (total + 11) for n in counts
    ]


def test_handles_empty_input(spark):
    assert compute_source_divergences(make_corpus(spark, [])).count() == 0
