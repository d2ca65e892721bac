import pytest
from pyspark.sql import functions as F

from tallyframe.llm.fingerprints import (
    BottomK,
    sketch_to_hex,
    fingerprint_documents,
    merge_fingerprints,
)
from tests.llm.samples import EDGE_CASE_ROWS, documents, random_text, split
from tests.support import assert_same_rows, to_tuples

WORDS = split(random_text("fingerprints", 6004))


def estimate_similarities(spark, sketcher, pairs):
    texts = spark.createDataFrame(pairs, "one string, other string").coalesce(1)
    sketches = texts.select(
        *(sketcher.sketch(F.col(name)).alias(name) for name in texts.columns)
    )
    left, right = F.col("one"), F.col("other")
    estimates = (
        sketcher.resemblance(left, right),
        sketcher.containment(left, right),
        sketcher.distinct_shingles(left),
    )
    return to_tuples(
        sketches.select(*(column.alias(f"c{n}") for n, column in enumerate(estimates)))
    )


def test_similarity_is_exact_for_small_texts(spark):
    pairs = [
        ("a b c d e f", "a b c d e f g h"),
        ("a b c d e f g h", "a  b\nc d e f"),
        ("a b", "a b"),
        ("a b", "ab"),
        ("a a a a a a a a", "a a a a a"),
        (None, " "),
        ("", "a"),
    ]
    expected = [
        (0.5, 1, 2),
        (0.5, 0.5, 4),
        (1, 1, 1),
        (0, 0, 1),
        (1, 1, 1),
        (1, 1, 0),
        (0, 1, 0),
    ]
    assert estimate_similarities(spark, BottomK(), pairs) == expected


def test_estimates_are_within_tolerance_for_large_texts(spark):
    pair = " ".join(WORDS[:4004]), " ".join(WORDS[2000:])
    [(resemblance, containment, count)] = estimate_similarities(
        spark, BottomK(512), [pair]
    )
    assert resemblance == pytest.approx(2000 / 6000, abs=0.07)
    assert containment == pytest.approx(2000 / 4000, abs=0.07)
    assert count == pytest.approx(4000, rel=0.14)


def test_merged_chunk_sketches_match_full_document_sketch(spark):
    chunks = [
        (1, " ".join(WORDS[start : start + 504])) for start in range(0, 6000, 500)
    ] + [(None, None), (1, None)]
    merged = merge_fingerprints(
        fingerprint_documents(documents(spark, chunks)), ["doc_id"]
    )
    assert_same_rows(
        merged,
        fingerprint_documents(documents(spark, [(1, " ".join(WORDS)), (None, "")])),
    )
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Python" not in plan


def test_handles_edge_case_rows_and_empty_input(spark):
    sketches = fingerprint_documents(documents(spark, EDGE_CASE_ROWS))
    actual = to_tuples(
        sketches.select("doc_id", sketch_to_hex(F.col("sketch")).alias("hex"))
    )
    assert [doc_id for doc_id, _ in actual] == [doc_id for doc_id, _ in EDGE_CASE_ROWS]
    assert max(len(sketch_hex) for _, sketch_hex in actual) == 128 * 16
    words_sketch_pairs = {
        (tuple(split(text)), sketch_hex)
        for (_, text), (_, sketch_hex) in zip(EDGE_CASE_ROWS, actual)
    }
    assert (
        len(words_sketch_pairs)
        == len(dict(words_sketch_pairs))
        == len({sketch_hex for _, sketch_hex in actual})
    )
    assert merge_fingerprints(
        fingerprint_documents(documents(spark, [])), ["doc_id"]
    ).isEmpty()
