from bisect import bisect_right
from collections import Counter
from fractions import Fraction
from itertools import accumulate, count, cycle

import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from tallyframe.llm import mixing, queries
from tallyframe.llm.mixing import Recipe
from tests.llm.samples import EDGE_CASE_ROWS, documents, random_text, split
from tests.support import assert_same_rows, to_tuples


def sum_by_key(pairs):
    totals = Counter()
    for key, amount in pairs:
        totals[key] += amount
    return totals


def collect_schedule_slots(spark, block_counts):
    sources = pa.table({"source_no": range(len(block_counts)), "blocks": block_counts})
    return sorted(
        to_tuples(
            mixing.schedule_slots(
                spark.createDataFrame(sources, "source_no long, blocks long")
            )
        )
    )


def spark_xxhash64(*values: bytes) -> int:
    """Reproduce Spark's ``xxhash64``, which hashes each value using the previous hash as the seed."""
    digest = 42
    for value in values:
        digest = xxh64_intdigest(value, digest)
    return digest


def compute_expected_targets(sizes):
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    capped = {}
    while True:
        words_per_weight = Fraction(
            sizes.total() - sum(capped.values()),
            sum(w for name, w in weights.items() if name not in capped),
        )
        targets = {
            source: capped.get(source, weight * words_per_weight)
            for source, weight in weights.items()
        }
        if not (
            newly_capped := {
                source: 3 * size
                for source, size in sizes.items()
                if targets[source] > 3 * size
            }
        ):
            return targets
        capped |= newly_capped


def compute_expected_mix(docs, block_words=2048):
    """Yield the expected query rows, processing schedule points and documents sequentially."""
    sizes = sum_by_key((doc.source, len(split(doc.text))) for doc in docs)
    targets = compute_expected_targets(sizes)
    block_counts = [-(-round(target) // block_words) for target in targets.values()]
    slots = [[] for _ in block_counts]
    points = (step * (5**0.5 - 1) / 2 % 1 for step in count())
    while (slot := sum(map(len, slots))) < sum(block_counts):
        source_no = bisect_right(
            list(accumulate(block_counts)), next(points) * sum(block_counts)
        )
        slots[source_no] += [slot] * (len(slots[source_no]) < block_counts[source_no])

    def compute_sort_key(doc, epoch):
        content_hash = spark_xxhash64(
            bytes(4),
            *(value.encode() for value in (doc.source, doc.text) if value is not None),
        )
        fields = zip((0, epoch, doc.doc_id, content_hash), (4, 4, 8, 8))
        return (
            spark_xxhash64(
                *(value.to_bytes(width, "little") for value, width in fields)
            )
            ^ 1 << 63
        )

    for (source, target), source_slots in zip(targets.items(), slots):
        source_docs, sampled_words, first_slot = (
            [doc for doc in docs if doc.source == source],
            Counter(),
            {},
        )
        for doc in (
            doc
            for epoch in range(3)
            for doc in sorted(source_docs, key=lambda doc: compute_sort_key(doc, epoch))
        ):
            if n_words := min(
                len(split(doc.text)), round(target) - sampled_words.total()
            ):
                first_slot.setdefault(
                    doc.doc_id, source_slots[sampled_words.total() // block_words]
                )
                sampled_words[doc.doc_id] += n_words
        for doc in source_docs:
            stats = len(split(doc.text)), sizes[source], float(target)
            yield doc.doc_id, *stats, sampled_words[doc.doc_id], source, first_slot.get(
                doc.doc_id
            )


def test_redistributes_shortfall_of_capped_sources(spark):
    def collect_targets(total, weights, supplies):
        sources = spark.createDataFrame(
            pa.table({"weight": list(map(float, weights)), "supply": supplies})
        )
        return [row.target for row in mixing.allocate_targets(total, sources).collect()]

    # 500 exceeds the first source's cap; the second source's share of the remainder, 466.7, then exceeds its cap too.
    assert collect_targets(800, [5, 2, 1], [100, 400, 900]) == [100, 400, 300]
    assert collect_targets(90, [2, 0, 1], [900, 900, 900]) == [60, 0, 30]
    assert collect_targets(90, [1, 1], [10, 0]) == [10, 0]


def test_every_schedule_prefix_preserves_source_proportions(spark):
    counts, seen = [1500, 0, 600, 290, 10], Counter()
    slots = collect_schedule_slots(spark, counts)
    assert [slot for slot, _, _ in slots] == list(range(2400))
    for slot, source_no, block_no in slots:
        assert block_no == seen[source_no]
        seen[source_no] += 1
        assert all(
            abs(seen[index] - (slot + 1) * count / 2400) < 4
            for index, count in enumerate(counts)
        )


@pytest.mark.parametrize("counts", [[], [1], [1] * 89, [700, 1, 0, 1, 3, 1, 280]])
def test_every_block_gets_exactly_one_slot(spark, counts, monkeypatch):
    monkeypatch.setattr(mixing, "BUCKET_ROWS", 100)
    slots = collect_schedule_slots(spark, counts)
    assert [slot for slot, _, _ in slots] == list(range(sum(counts)))
    blocks = [
        (source_no, block_no)
        for source_no, count in enumerate(counts)
        for block_no in range(count)
    ]
    assert sorted((source_no, block_no) for _, source_no, block_no in slots) == blocks


def test_documents_and_blocks_follow_the_schedule(spark):
    rows = [
        (
            doc_id,
            random_text(doc_id, 10 + doc_id % 7),
            "rare" if doc_id < 60 else "common",
        )
        for doc_id in range(600)
    ]
    docs = documents(spark, rows)
    recipe = Recipe({"rare": 1, "common": 3}, block_words=6)
    blocks = mixing.mix_blocks(docs, recipe).collect()
    mixed = mixing.mix_documents(docs, recipe).collect()

    assert [block.slot for block in blocks] == list(range(len(blocks)))
    assert all(
        block.n_words == len(split(" ".join(block.texts))) <= 6 for block in blocks
    )
    assert all(
        text in rows[doc_id][1]
        for block in blocks
        for doc_id, text in zip(block.doc_ids, block.texts)
    )
    for source in recipe.weights:
        source_blocks = [block for block in blocks if block.source == source]
        assert {block.n_words for block in source_blocks[:-1]} == {6}
        stream = " ".join(text for block in source_blocks for text in block.texts)
        assert stream == " ".join(row.text for row in mixed if row.source == source)
    for start in range(0, len(mixed) - 100, 50):
        word_counts = sum_by_key(
            (row.source, len(split(row.text))) for row in mixed[start : start + 100]
        )
        assert word_counts["rare"] / word_counts.total() == pytest.approx(
            0.25, abs=0.025
        )


def test_mix_blocks_handles_edge_case_rows(spark):
    docs = documents(spark, [*EDGE_CASE_ROWS, *[(None, "one\n two ")] * 300])
    blocks = mixing.mix_blocks(docs).collect()
    actual = [
        (doc_id, word)
        for block in blocks
        for doc_id, text in zip(block.doc_ids, block.texts)
        for word in split(text)
    ]
    assert Counter(actual) == Counter(
        (row.doc_id, word) for row in docs.collect() for word in split(row.text)
    )
    assert "one\n two" in {text for block in blocks for text in block.texts}


def test_plan_meets_targets_fills_blocks_and_is_deterministic(spark):
    # In code point order the sources are "Z", "a", "é" and null, with weights 5, 2, 1 and 5.
    sources = ["Z"] * 2 + ["a"] * 60 + ["é"] * 20 + [None] * 38
    docs = documents(
        spark,
        [
            (doc_id, random_text(doc_id, 100), source)
            for doc_id, source in enumerate(sources)
        ],
    )
    mix = mixing.plan_mix(docs, Recipe(block_words=8))
    rows = mix.summary().collect()
    targets = {"Z": 600, "a": 2850, "é": 1425, None: 7125}
    assert {row.source: row.target for row in rows} == targets
    assert sum_by_key((row.source, row.taken) for row in rows) == targets
    for source in targets:
        sampled_words = [row.taken for row in rows if row.source == source]
        assert (
            max(sampled_words) - min(sampled_words) <= 100
            and sum(n_words % 100 > 0 for n_words in sampled_words) <= 1
        )

    slot_size_counts = Counter(
        sum_by_key(to_tuples(mix.pieces.select("slot", "n_words"))).values()
    )
    assert max(slot_size_counts) == 8 and slot_size_counts.total() - slot_size_counts[
        8
    ] <= len(targets)
    assert_same_rows(
        mixing.plan_mix(docs.repartition(5), Recipe(block_words=8)).summary(), rows
    )


def test_mix_documents_handles_edge_case_rows(spark):
    rows = [(doc_id, text, "odd") for doc_id, text in EDGE_CASE_ROWS]
    docs = documents(
        spark, [*rows, (50, random_text(1, 500), "unwanted"), (51, "", "wordless")]
    )
    mixed = mixing.mix_documents(
        docs, Recipe({"odd": 1, "wordless": 1}, volume=10, max_epochs=2)
    )
    assert mixed.columns == docs.columns
    assert_same_rows(
        mixed.select("doc_id", "text"),
        [row for row in EDGE_CASE_ROWS if split(row[1])] * 2,
    )


def test_truncates_last_document_at_target(spark):
    mixed = mixing.mix_documents(
        documents(spark, [(1, "one two\nthree four")]), Recipe(volume=1.75)
    )
    assert_same_rows(
        mixed.select("text", "n_chars"),
        [("one two\nthree four", 18), ("one two\nthree", 13)],
    )


def test_respects_block_size_for_small_corpus(spark):
    blocks = mixing.mix_blocks(
        documents(spark, [(doc_id, random_text(doc_id, 500)) for doc_id in range(10)])
    )
    assert_same_rows(blocks.select("slot", "n_words"), [(0, 2048), (1, 2048), (2, 904)])


def test_scales_to_150_000_sources(spark):
    docs = spark.range(150_000).selectExpr(
        "id AS doc_id", "string(id) AS source", "repeat('a ', id % 10) AS text"
    )
    targets = compute_expected_targets(
        Counter({str(doc_id): doc_id % 10 for doc_id in range(150_000)})
    )
    actual = mixing.plan_mix(docs).summary().select("source", "target", "taken")
    assert_same_rows(
        actual,
        [(source, float(target), round(target)) for source, target in targets.items()],
    )


def test_handles_empty_input(spark):
    assert mixing.mix_documents(documents(spark, [])).isEmpty()
    assert mixing.mix_blocks(documents(spark, [])).isEmpty()


def test_query_matches_reference(spark, medium):
    rows = queries.source_mix(spark, medium.path).collect()
    assert_same_rows(
        [row[:2] for row in rows],
        [(row.doc_id, len(split(row.text))) for row in medium["documents"]],
    )
    assert all(0 <= row.taken <= 3 * row.size for row in rows)
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in rows))
    assert sum_by_key((row.source, row.taken) for row in rows) == pytest.approx(
        targets, abs=0.5
    )
    assert_same_rows(rows, compute_expected_mix(medium["documents"]))
