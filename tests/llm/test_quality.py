import random
from collections import Counter

from tallyframe.llm import quality, queries
from tallyframe.llm.quality import RULE_BITS
from tallyframe.llm.queries_sql import QUALITY_VERDICTS_SQL
from tests.llm.samples import EDGE_CASE_ROWS, documents, random_text, split, sql
from tests.support import assert_same_rows, to_tuples

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]

# Synthetic texts, each paired with the quality rules it is expected to fail.
CASES = [
    (random_text(1, 50), []),
    (random_text(2, 49), ["too_few_words"]),
    (None, ["too_few_words"]),
    (f"{random_text(3, 25)} {random_text(4, 50)} {random_text(3, 25)}", []),
    (
        f"{random_text(3, 25)} {random_text(4, 49)} {random_text(3, 25)}",
        ["repeated_phrases"],
    ),
    (random_text(5, 60).replace(" ", "$$ "), ["many_symbols"]),
    (random_text(6, 60).replace(" ", "abcdefgh "), ["odd_word_length"]),
    (
        random_text(7, 60)
        + "\n"
        + "\n".join(f"{random_text(n, 1)}\nclickherenow" for n in range(20)),
        ["repeated_lines"],
    ),
    (random_text(8, 60).upper(), ["shouting"]),
    (random_text(9, 20).upper(), ["too_few_words", "shouting"]),
    (" ".join(map(str, range(1000, 1060))), ["mostly_digits"]),
]


def compute_text_metrics(text):
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def cases(spark):
    return documents(spark, [(doc_id, text) for doc_id, (text, _) in enumerate(CASES)])


def test_metrics_match_python_reference(spark):
    rng = random.Random(1)
    rows = EDGE_CASE_ROWS + [
        (100 + n, "".join(rng.choices(["a ", "b ", "c\n", "<", " \n", "\r"], k=n)))
        for n in range(90)
    ]
    expected = [(doc_id, *compute_text_metrics(text)) for doc_id, text in rows]
    assert_same_rows(
        quality.compute_quality_metrics(documents(spark, rows)).select(BASE_COLUMNS),
        expected,
    )


def test_each_rule_sets_its_own_bit(spark):
    expected = [
        (doc_id, sum(RULE_BITS[rule] for rule in rules))
        for doc_id, (_, rules) in enumerate(CASES)
    ]
    assert_same_rows(
        quality.compute_quality_metrics(cases(spark)).select("doc_id", "failures"),
        expected,
    )


def test_policies_and_ablations_run_on_stored_metrics(spark, tmp_path):
    metrics_df = quality.write_quality_metrics(cases(spark), str(tmp_path / "ledger"))
    for policy, expected_ids in [
        (quality.BASE_POLICY, [0, 3, 5, 6, 7, 8, 10]),
        (quality.DEFAULT_POLICY, [0, 3]),
    ]:
        assert (
            sorted(
                row.doc_id
                for row in quality.apply_policy(metrics_df, policy)
                .filter("kept")
                .collect()
            )
            == expected_ids
        )

    ablations = {
        row[:2]: row[3:] for row in to_tuples(quality.rule_ablations(metrics_df))
    }
    assert len(ablations) == 9
    assert ablations["v1", "too_few_words"] == (3, 3, 69, RULE_BITS["shouting"], 0)
    assert ablations["v2", "too_few_words"] == (3, 2, 49, RULE_BITS["shouting"], 0)
    assert ablations["v2", "shouting"] == (2, 1, 60, RULE_BITS["too_few_words"], 0)


def test_filter_preserves_rows_without_python_udfs_or_shuffles(spark):
    docs_df = cases(spark)
    filtered_df = quality.keep_good_documents(docs_df.union(docs_df))
    assert_same_rows(filtered_df, to_tuples(docs_df.filter("doc_id IN (0, 3)")) * 2)
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))


def test_empty_input(spark):
    assert quality.keep_good_documents(documents(spark, [])).isEmpty()
    assert quality.rule_ablations(
        quality.compute_quality_metrics(documents(spark, []))
    ).isEmpty()


def test_query_matches_reference_sql_and_labels(spark, medium):
    result_df = queries.quality_rules(spark, medium.path)
    assert_same_rows(result_df, sql(medium, QUALITY_VERDICTS_SQL))
    predictions = dict(
        to_tuples(result_df.filter("n_words >= 50").select("doc_id", "kept"))
    )
    agreement = [
        predictions[label.doc_id] == label.quality
        for label in medium["labels"]
        if label.doc_id in predictions
    ]
    assert sum(agreement) / len(agreement) > 0.98
