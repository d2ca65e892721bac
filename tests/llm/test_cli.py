import shlex

from tallyframe.llm import cli
from tallyframe.llm.token_files import read_token_files
from tests.llm.samples import documents, random_text
from tests.llm.test_bpe import TOKENIZER_PATH, reference_token_ids


def test_pipeline_from_pages_through_warc_to_token_files(spark, small, tmp_path):
    def run_job(command, source, target):
        cli.main(
            [
                *shlex.split(command),
                "--source",
                str(source),
                "--target",
                str(tmp_path / target),
            ],
            spark,
        )
        return tmp_path / target

    pages_path = run_job(
        "read-warc",
        run_job("write-warc", small.root / "pages.parquet", "archives"),
        "pages",
    )
    articles_df = spark.read.parquet(
        str(run_job("extract", pages_path, "articles"))
    ).withColumnRenamed("page_id", "doc_id")
    articles_df.write.parquet(f"{tmp_path}/documents")
    filtered_path = run_job("filter", tmp_path / "documents", "good")
    tokens_path = run_job(
        f"token-files --tokenizer {TOKENIZER_PATH} --end-id 50256",
        filtered_path,
        "tokens",
    )

    texts = {row.doc_id: row.text for row in articles_df.collect()}
    token_rows = read_token_files(spark, str(tokens_path)).collect()
    assert len(small["pages"]) == len(texts) > len(token_rows) > len(texts) / 2
    assert all(
        row.ids == [*reference_token_ids(texts[row.doc_id]), 50256]
        for row in token_rows
    )


def test_mix_blocks_applies_source_weights(spark, tmp_path):
    documents(
        spark, [(1, random_text(1, 3000), "a=b"), (2, random_text(2, 3000), "c")]
    ).write.parquet(f"{tmp_path}/documents")
    path_args = ["--source", f"{tmp_path}/documents", "--target", f"{tmp_path}/blocks"]
    cli.main(
        ["mix-blocks", "--weights", "a=b=3", "c=1", "--block-words", "5", *path_args],
        spark,
    )
    assert dict(
        spark.read.parquet(path_args[-1]).groupBy("source").count().collect()
    ) == {"a=b": 900, "c": 300}


def test_drop_copies_deduplicates_case_insensitively(spark, tmp_path):
    documents(spark, [(1, "a b"), (2, "A B"), (3, "c")]).write.parquet(
        f"{tmp_path}/documents"
    )
    cli.main(
        [
            "drop-copies",
            "--ignore-case",
            "--source",
            f"{tmp_path}/documents",
            "--target",
            f"{tmp_path}/to",
        ],
        spark,
    )
    assert sorted(
        row.doc_id for row in spark.read.parquet(f"{tmp_path}/to").collect()
    ) == [1, 3]
