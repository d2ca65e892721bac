from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyframe.llm import mixing, token_files
from tallyframe.runtime import session_setting, shared_folder, store
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    random_text,
    split,
)
from tests.llm.test_bpe import REFERENCE_TOKENIZER, TOKENIZER_PATH, reference_token_ids
from tests.support import assert_same_rows


def test_pipeline_applies_every_stage(spark, tmp_path):
    # All texts are synthetic. Each document that remains after deduplication has 100 words.
    first = random_text(1, 100)
    second = random_text(2, 100)
    third = random_text(3, 100)
    rows = [
        (1, first, "a"),
        (2, second, "b"),
        (3, f"{third} {' '.join(first.split()[:60])}", "b"),
        *((doc_id, random_text(doc_id, 100), "b") for doc_id in (4, 5, 6, 7)),
        (10, replace_random_words(second, "near copy", 2), "a"),
        (11, first, "a"),
        (12, random_text(12, 100).upper(), "a"),
        (13, None, None),
    ]
    records = [
        {"doc_id": n, "text": text, "lang": "en", "source": source, "n_chars": 0}
        for n, text, source in rows
    ]
    pq.write_table(pa.Table.from_pylist(records), tmp_path / "documents.parquet")

    shared_dir = Path(shared_folder(spark).removeprefix("file:"))
    existing_paths = set(shared_dir.iterdir())
    encoded = corpus_pipeline.run(spark, str(tmp_path)).collect()
    # Source "a" should supply 500 of the 700 words but is capped at three epochs. Source "b" supplies the other 400.
    doc_counts = Counter(row.doc_id for row in encoded)
    assert doc_counts.pop(1) == 3
    assert list(doc_counts.values()) == [1] * 4 and set(doc_counts) < {2, 3, 4, 5, 6, 7}
    assert all(
        REFERENCE_TOKENIZER.decode(row.ids) == random_text(row.doc_id, 100)
        and row.n_tokens == len(row.ids)
        for row in encoded
    )
    assert sorted(row.position for row in encoded) == list(range(7))

    table_paths = [
        path
        for path in set(shared_dir.iterdir()) - existing_paths
        if any(path.glob("*.parquet"))
    ]
    remaining_tables = {path.name.rpartition("-")[0]: path for path in table_paths}
    assert set(remaining_tables) == {"quality-ledger", "bpe_encoding"}
    failed = spark.read.parquet(str(remaining_tables["quality-ledger"])).filter(
        "failures <> 0"
    )
    assert_same_rows(failed.select("doc_id"), [(12,), (13,)])


def test_preserves_mix_order_across_multiple_files(spark, tmp_path):
    docs = documents(
        spark,
        [
            (n, random_text(n, 5 + n % 40), "rare" if n < 50 else "common")
            for n in range(500)
        ],
    )
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        mixed = store(
            mixing.mix_documents(docs, mixing.Recipe(block_words=4), position="due"),
            "mixed",
        )
        token_files.write_token_files(
            mixed, str(tmp_path), TOKENIZER_PATH, 2, position="due"
        )
    assert len(mixed.inputFiles()) == len(list(tmp_path.glob("*.zst"))) == 8
    schedule = [row.doc_id for row in mixed.sort("due").collect()]
    assert schedule != [row.doc_id for row in mixed.collect()] and len(
        set(schedule)
    ) < len(schedule)

    encoded = corpus_pipeline.encode(spark, mixed.drop("due"), "")
    assert_same_rows(encoded.select("position", "doc_id"), enumerate(schedule))
    stored = token_files.read_token_files(spark, str(tmp_path))
    assert [row.doc_id for row in stored.sort("start").collect()] == schedule
    assert token_files.read_token_files(
        spark, str(tmp_path), doc_ids=[7]
    ).count() == schedule.count(7)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, name, stage):
    docs = documents(spark, EDGE_CASE_ROWS)
    result = stage(spark, docs, "")
    if name == "bpe_encoding":
        assert_same_rows(
            result.select("doc_id", "ids"),
            [(doc_id, reference_token_ids(text)) for doc_id, text in EDGE_CASE_ROWS],
        )
    else:
        larger_hash_row = tuple(
            docs.filter("doc_id = 21")
            .select("doc_id", "text")
            .sort(F.xxhash64("text"))
            .collect()[1]
        )
        dropped_by_stage = {
            "quality_rules": [*EDGE_CASE_ROWS[:8], (None, None)],
            "near_duplicates": [
                *EDGE_CASE_ROWS[1:3],
                (20, random_text("twice", 80)),
                larger_hash_row,
                EDGE_CASE_ROWS[-1],
            ],
            "repeated_passages": EDGE_CASE_ROWS[-1:],
            "source_mix": [row for row in EDGE_CASE_ROWS if not split(row[1])],
        }
        assert result.dtypes == docs.dtypes
        assert_same_rows(
            result.select("doc_id", "text"),
            (Counter(EDGE_CASE_ROWS) - Counter(dropped_by_stage[name])).elements(),
        )
    assert stage(spark, store(documents(spark, []), "empty"), "").isEmpty()
