import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tallyframe.llm import queries
from tallyframe.llm.exact_duplicates import (
    MergeTreeConfig,
    DedupConfig,
    drop_exact_duplicates,
    exact_duplicates,
    fold_ascii_case,
    merge_runs,
)
from tallyframe.llm.queries_sql import EXACT_DUPLICATES_SQL
from tests.llm.samples import EDGE_CASE_ROWS, documents, sha256, sql
from tests.support import assert_same_rows

CASE_INSENSITIVE = DedupConfig(fold_ascii_case, keep_largest=True)
CASE_VARIANT_ROWS = [
    (30, "Straße"),
    (31, "STRAßE"),
    (32, "STRASSE"),
    (33, "École"),
    (34, "école"),
    (35, "ÉCOLE"),
    (36, "K"),
]


def by_hand(rows, ignore_case=False):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[
            (text or "").encode().lower().decode() if ignore_case else text or ""
        ].append(doc_id)
    for text, ids in groups.items():
        keep_id = (max if ignore_case else min)(
            (member_id for member_id in ids if member_id is not None), default=None
        )
        for index, doc_id in enumerate(ids):
            yield doc_id, keep_id, len(ids), index == ids.index(keep_id), sha256(text)


def skewed_rows():
    """Return rows where a third share one text and the rest form small duplicate groups."""
    rng = random.Random(1)
    return [
        (rng.randrange(-9999, 9999), "same" if n % 3 == 0 else f"t{rng.randrange(300)}")
        for n in range(900)
    ]


def test_query_matches_reference_sql(spark, medium):
    assert_same_rows(
        queries.exact_copies(spark, medium.path), sql(medium, EXACT_DUPLICATES_SQL)
    )


@pytest.mark.parametrize("caseless", [False, True])
def test_handles_edge_case_rows(spark, caseless):
    rows = [
        *EDGE_CASE_ROWS,
        *CASE_VARIANT_ROWS,
        (37, "k"),
        (None, "nobody's"),
        (None, "nobody's"),
    ]
    actual = exact_duplicates(
        documents(spark, rows), CASE_INSENSITIVE if caseless else DedupConfig()
    )
    assert_same_rows(actual, by_hand(rows, caseless))


@pytest.mark.parametrize(
    "tree",
    [
        MergeTreeConfig(leaf_rows=20, fan_in_bits=1),
        MergeTreeConfig(leaf_rows=7, fan_in_bits=3),
    ],
)
def test_result_is_independent_of_merge_tree_shape(spark, tree):
    rows = skewed_rows()
    assert_same_rows(
        exact_duplicates(documents(spark, rows).repartition(5), tree=tree),
        by_hand(rows),
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    rows = skewed_rows()
    weak_hash_config = MergeTreeConfig(
        leaf_rows=50, digest=lambda text: F.xxhash64(F.length(text))
    )
    assert_same_rows(
        exact_duplicates(documents(spark, rows), tree=weak_hash_config), by_hand(rows)
    )


def test_merged_runs_are_sorted_and_bounded_by_leaf_size(spark):
    df = spark.range(0, 6000, numPartitions=4).selectExpr(
        "struct(xxhash64(IF(id % 3 = 0, 0, id)) AS digest) AS key",
        "struct(id AS rank, monotonically_increasing_id() AS row_id) AS owner",
    )
    merged = merge_runs(df, MergeTreeConfig(leaf_rows=100, fan_in_bits=2))
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 4 and "Python" not in plan and "Arrow" not in plan
    runs = [row.run for row in merged.collect()]
    assert (
        len(runs) == 64
        and max(map(len, runs)) <= 100
        and all(run == sorted(run) for run in runs)
    )
    entries = sorted((entry.owner.rank, entry.copies) for run in runs for entry in run)
    assert entries == [(0, 2000), *((n, 1) for n in range(6000) if n % 3)]


def test_deduplication_keeps_one_complete_row_per_group(spark):
    rows = [
        (1, "a", "x"),
        (2, "A", "z"),
        (2, "A", "y"),
        (2, "b", "x"),
        (None, "B", "x"),
        *[(None, None, None)] * 2,
    ]
    docs = documents(spark, rows)
    deduplicated = drop_exact_duplicates(docs, CASE_INSENSITIVE)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        deduplicated.select("doc_id", "text", "source"),
        [(2, "A", "y"), (2, "b", "x"), (None, None, None)],
    )


def test_deduplicating_skewed_data_preserves_unique_texts(spark):
    rows = [*skewed_rows(), *((n, f"unique {n}") for n in range(-500, 500))]
    id_by_digest = {
        digest: doc_id for doc_id, _, _, is_kept, digest in by_hand(rows) if is_kept
    }
    expected = {(id_by_digest[sha256(text)], text) for _, text in rows}
    assert_same_rows(
        drop_exact_duplicates(documents(spark, rows)).select("doc_id", "text"),
        list(expected),
    )


def test_handles_empty_input(spark):
    assert (
        exact_duplicates(documents(spark, [])).count()
        == drop_exact_duplicates(documents(spark, [])).count()
        == 0
    )
