"""Sample documents for the tests. All texts are synthetic."""

from __future__ import annotations

import hashlib
import random
import re

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import Folder

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = """anchor bucket buckets class_id content digest doc epoch failures group id ids kept key label measured
    n_words rest row_id size sketch start starts stops target version""".split()


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def random_text(seed: object, n_words: int) -> str:
    """Generate a text of random words that is unlikely to contain repeated phrases."""
    rng = random.Random(repr(seed))
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstuéß", k=rng.randint(2, 8)))
        for _ in range(n_words)
    )


def replace_random_words(text: str, seed: object, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng = random.Random(repr(seed))
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = random_text((seed, index), 1) + "x"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "a a a a",
    "  it's 12 o'clock   they'LL've  \n\n go<|endoftext|> 'd \U0001f600 漢字\x00\x1c\x85 ",
    "x" * 30_000,
    "tick tock " * 2_000,
    random_text("long", 40_000),
]

# Edge-case texts, then a duplicate row, an id with two texts, null ids, and the minimum and maximum int64 ids.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *[(20, random_text("twice", 80))] * 2,
    (21, random_text("one version", 70)),
    (21, random_text("another version", 70)),
    (None, random_text("twice", 80)),
    (None, None),
    (-(2**63), random_text("least", 60)),
    (2**63 - 1, random_text("least", 60)),
]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from rows of ``doc_id``, ``text`` and optionally ``source``, adding ``CONFLICTING_COLUMNS``."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    return _make_table(spark, rows, schema).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def pages(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    schema = pa.schema(
        {
            "page_id": pa.int64(),
            "url": pa.string(),
            "html": pa.string(),
            "text": pa.string(),
        }
    )
    return _make_table(spark, rows, schema)


def sql(tables: Folder, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.register("documents", tables.arrow("documents"))
        return pa.table(connection.sql(statement))


def _make_table(spark: SparkSession, rows: list[tuple], schema: pa.Schema) -> DataFrame:
    df = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))
