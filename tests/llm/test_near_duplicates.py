import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyframe.llm import near_duplicates, queries
from tallyframe.llm.darts import WeightedSets, compute_signatures
from tallyframe.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    random_text,
    split,
)
from tests.support import assert_same_rows


def shingle_weights(text):
    words = split(text)
    counts = Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )
    return Counter({shingle: 1 + math.log(count) for shingle, count in counts.items()})


def cluster_brute_force(rows):
    weights = {doc_id: shingle_weights(text) for doc_id, text in rows}
    inverted_index = defaultdict(list)
    for doc_id, shingles in weights.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    clusters = {doc_id: doc_id for doc_id in weights}
    for left_id, right_id in {
        pair
        for group in set(map(tuple, inverted_index.values()))
        for pair in combinations(group, 2)
    }:
        a, b, (low, high) = (
            weights[left_id],
            weights[right_id],
            sorted([clusters[left_id], clusters[right_id]]),
        )
        if low != high and (a & b).total() >= 0.8 * (a | b).total() - 1e-9:
            clusters = {
                doc_id: low if label == high else label
                for doc_id, label in clusters.items()
            }
    return [(doc_id, label, doc_id == label) for doc_id, label in clusters.items()]


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ([1, 1, 1], [1, 1, 1]),
        ([1, 3], [2, 1.5]),
        ([1.2] * 900, [1.5] * 900),
        ([1, 1, 9.5], [1, 1]),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(one, other):
    elements = np.array([*range(len(one)), *range(len(other))], np.uint64) * np.uint64(
        0x2545F4914F6CDD1D
    )
    sets = WeightedSets(
        elements, np.array(one + other, float), np.array([0, len(one), len(elements)])
    )
    first, second = compute_signatures(sets, 4096)
    overlap = sum(map(min, one, other))
    assert (first == second).mean() == pytest.approx(
        overlap / (sum(one) + sum(other) - overlap), abs=0.025
    )


def test_signatures_are_independent_of_batching():
    texts = ["", "two words", random_text(1, 30), random_text(2, 5000), "la " * 50]
    batch_signatures = compute_signatures(
        WeightedSets.of_shingles(pa.array(texts), 5), 252
    )
    for text, signature in zip(texts, batch_signatures):
        assert (
            compute_signatures(WeightedSets.of_shingles(pa.array([text]), 5), 252)
            == signature
        ).all()
        assert len(set(signature)) == 252


@pytest.mark.parametrize("block_shingles", [100_000, 120])
def test_clusters_match_brute_force(spark, block_shingles):
    original = random_text("original", 150)
    boilerplate = random_text("notice", 120)
    chain = [random_text("chain", 120)]
    for step in range(12):
        chain.append(replace_random_words(chain[-1], step, 2))
    exactly_at_threshold = [
        " ".join(split(random_text("edge", 104))[:length]) for length in (104, 84)
    ]
    just_below_threshold = [
        " ".join(split(random_text("below", 104))[:length]) for length in (104, 83)
    ]
    texts = [
        *[random_text("copied", 60)] * 40,
        *(replace_random_words(original, n, 1 + n % 4) for n in range(50)),
        *(f"{boilerplate} {random_text(n, 10 + n % 40)}" for n in range(60)),
        *chain,
        *exactly_at_threshold,
        *just_below_threshold,
    ]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts))
    actual = cluster_near_duplicates(
        documents(spark, rows), SimilarityConfig(block_shingles=block_shingles)
    )
    assert_same_rows(actual, cluster_brute_force(rows))


def test_lower_threshold_uses_fewer_rows_per_band():
    assert SimilarityConfig.at(0.8) == SimilarityConfig()
    assert SimilarityConfig.at(0.5) == SimilarityConfig(0.5, bands=84, band_rows=3)


def test_deduplication_handles_edge_case_rows(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = [0, 3, 4, 5, 6, 7, 8, 20, 21, None, None, -(2**63)]
    assert_same_rows(
        deduplicated.select("doc_id", "label"),
        [(doc_id, "extra") for doc_id in expected],
    )


def test_keeps_distinct_text_among_rows_sharing_an_id(spark):
    rows = [
        (1, random_text(1, 60), "a"),
        (2, random_text(1, 60), "a"),
        (2, random_text(2, 60), "z"),
        (2, random_text(2, 60), "y"),
    ]
    rows += [(3, random_text(3, 60), "a"), (3, random_text(2, 60), "a")]
    deduplicated = drop_near_duplicates(documents(spark, rows)).select(
        "doc_id", "text", "source"
    )
    assert_same_rows(deduplicated, [rows[0], rows[3], rows[4]])


@pytest.mark.parametrize(
    "own_words",
    [lambda n: 20, lambda n: 10 + n % 25],
    ids=["all just short", "some similar"],
)
def test_comparison_cost_is_linear_for_templated_texts(spark, monkeypatch, own_words):
    def link_spy(groups, candidates, similarity, original_link=near_duplicates._link):
        block_count_sql = "ceil(sum({}) / 1000)".format
        tiles_per_group = groups.groupBy("group").agg(
            F.expr(
                f"{block_count_sql('n_shingles')} * {block_count_sql('int(is_probe) * n_shingles')}"
            )
        )
        tile_counts.extend(row[1] for row in tiles_per_group.collect())
        return original_link(groups, candidates, similarity)

    tile_counts = []
    template = random_text("template", 120)
    monkeypatch.setattr(near_duplicates, "_link", link_spy)
    rows = [
        (n, " ".join([template, *(f"own{n}x{index}" for index in range(own_words(n)))]))
        for n in range(1500)
    ]
    actual = cluster_near_duplicates(
        documents(spark, rows), SimilarityConfig(block_shingles=1000)
    )
    # Any two texts share 116 shingles, so they match if they have at most 29 unique shingles combined.
    assert_same_rows(
        actual.drop("kept"),
        [(n, 0 if own_words(n) + own_words(0) <= 29 else n) for n, _ in rows],
    )
    # The texts fill about 210 blocks, so an all-pairs comparison would need about 210 ** 2 tiles.
    assert sum(tile_counts) < 3 * 210


def test_detects_light_edits_by_default_and_heavier_edits_at_lower_threshold(spark):
    originals = [(n, random_text(n, 200)) for n in range(60)]
    copies = [
        (100 + n, replace_random_words(text, n, 1 + n % 12)) for n, text in originals
    ]
    for config, max_edits in ((SimilarityConfig(), 4), (SimilarityConfig.at(0.5), 12)):
        clusters = dict(
            cluster_near_duplicates(documents(spark, originals + copies), config)
            .drop("kept")
            .collect()
        )
        assert all(clusters[n] == n for n, _ in originals)
        assert all(clusters[100 + n] == n for n, _ in originals if n % 12 < max_edits)


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, medium):
    expected = cluster_brute_force(
        [(row.doc_id, row.text) for row in medium["documents"]]
    )
    assert sum(not is_kept for _, _, is_kept in expected) > 50
    assert_same_rows(queries.near_duplicate_clusters(spark, medium.path), expected)
