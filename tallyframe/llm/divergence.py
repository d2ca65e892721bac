"""Vocabulary divergence between the sources of each language, using the stripes pattern with in-mapper combining.

A stripe holds one term of one language, with its document frequency and its count in each source. Tasks aggregate
whole documents into a hash table of stripes and spill it when it is full; Spark merges the spills by key. A merged
stripe has all the statistics for its term, so divergences are computed from it directly, without a self-join on source.

The metric is Pearson's chi-square on smoothed relative frequencies in parts per billion. It uses integer arithmetic,
so results do not depend on Spark's summation order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.llm.batches import (
    Columns,
    EncodedWords,
    build_binary_array,
    flatten_binary_array,
    chunks,
    expand_runs,
    map_partitions,
)
from tallyframe.llm.corpus import sanitize_text
from tallyframe.runtime import repartition_by_keys, store, materialize_with_cleanup

# Byte lookup table: lowercase ASCII letters, keep non-ASCII bytes, and map everything else to a space.
_TERM_BYTE_LUT = np.array(
    [
        (
            byte
            if byte > 127
            else ord(chr(byte).lower() if chr(byte) in ascii_letters else " ")
        )
        for byte in range(256)
    ],
    np.uint8,
)

_STRIPE_SCHEMA = (
    "lang string, term string, n_docs long, sources array<string>, counts array<long>"
)
_RESULT_COLUMN_TYPES = {
    "lang": "string",
    "source": "string",
    "part": "string",
    "item": "string",
    "value": "long",
}


@dataclass(frozen=True)
class DivergenceConfig:
    """Settings for the divergence computation.

    A language's vocabulary is the terms that occur in at least ``least_documents`` documents. ``smoothing`` is added
    to every count.

    The size settings do not affect the result: a task spills its stripes at about ``table_bytes``, and the merged
    stripes are scored in shards of about ``shard_counts`` counts.
    """

    least_documents: int = 3
    smoothing: int = 1
    top_terms: int = 200
    table_bytes: int = 48 << 20
    shard_counts: int = 500_000

    def shares(
        self, counts: np.ndarray | int, totals: np.ndarray, n_terms: int
    ) -> np.ndarray:
        """Return ``1 + floor(10 ** 9 * smoothed count / smoothed total)``, using long division to avoid overflow."""
        divisor = np.maximum(totals + self.smoothing * n_terms, 1)
        quotient, remainder = 0, counts + self.smoothing
        for _ in range(3):
            digits, remainder = np.divmod(remainder * 1000, divisor)
            quotient = quotient * 1000 + digits
        return quotient + 1


def compute_source_divergences(
    docs: DataFrame, config: DivergenceConfig = DivergenceConfig()
) -> DataFrame:
    """Compare the sources within each language.

    Returns the columns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.

    A term is a run of lowercased ASCII letters and non-ASCII characters. With ``p`` its relative frequency in the
    source and ``q`` a reference frequency, its divergence is ``floor((p - q) ** 2 / q)``. Where ``part`` is ``pair``,
    the items are all other sources of the language, and the value is the sum over the vocabulary. Where it is ``term``,
    they are the ``top_terms`` most overrepresented in the source relative to the whole language. Rows are ranked by
    descending value, with ties broken by item.

    A null text, language or source is treated as an empty string. Sources without terms are still compared, long texts
    are not truncated, and duplicate rows are each counted. Other columns are ignored, and empty input yields no rows.
    """

    def build() -> DataFrame:
        stripes = store(build_term_stripes(docs, config), "stripes")
        n_counts = stripes.selectExpr("nvl(sum(size(counts)), 0)").first()[0]
        n_shards = max(
            n_counts // config.shard_counts,
            docs.sparkSession.sparkContext.defaultParallelism,
        )
        replicated_totals = _language_totals(docs, stripes).withColumn(
            "shard", F.expr(f"explode(sequence(0L, {n_shards - 1}))")
        )
        sharded = stripes.withColumn(
            "shard", F.pmod(F.xxhash64("term"), F.lit(n_shards))
        )
        partitioned = repartition_by_keys(
            sharded.drop("n_docs").unionByName(
                replicated_totals, allowMissingColumns=True
            ),
            "lang",
            "shard",
        )

        def score_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            shard = _StripeShard(pa.Table.from_batches(batches), config)
            yield shard.overused_terms()
            yield from map(shard.divergences_from, range(len(shard.sources)))

        schema = ", ".join(
            f"{name} {dtype}" for name, dtype in _RESULT_COLUMN_TYPES.items()
        )
        partial_scores = partitioned.groupBy("lang", "shard").applyInArrow(
            score_shard, schema
        )
        scores = partial_scores.groupBy("lang", "source", "part", "item").agg(
            F.sum("value").alias("value")
        )
        rank = F.row_number().over(
            Window.partitionBy("lang", "source", "part").orderBy(
                F.desc("value"), "item"
            )
        )
        return scores.withColumn("rank", rank).filter(
            f"part = 'pair' OR rank <= {config.top_terms}"
        )

    return materialize_with_cleanup(build, "divergences")


def build_term_stripes(
    docs: DataFrame, config: DivergenceConfig = DivergenceConfig()
) -> DataFrame:
    """Return one merged stripe per vocabulary term: ``lang``, ``term``, ``n_docs``, ``sources`` and ``counts``.

    A task emits each term once per spill, regardless of its frequency. The stripes are shuffled once.
    """

    def combine_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffered: list[pa.Table] = []
        for chunk in chunks(batches, config.table_bytes // 16):
            buffered.append(_count_terms(chunk))
            if sum(table.nbytes for table in buffered) > config.table_bytes:
                buffered = [_merge_counts(buffered)]
                if 2 * buffered[0].nbytes > config.table_bytes:
                    yield from _spill(buffered.pop())
        if buffered:
            yield from _spill(_merge_counts(buffered))

    spills = map_partitions(
        docs.select(*_grouping_columns(), sanitize_text().alias("text")),
        combine_partition,
        _STRIPE_SCHEMA,
    )
    return (
        spills.repartition("lang", "term")
        .selectExpr(
            "lang", "term", "n_docs", "counts", "posexplode(sources) AS (place, source)"
        )
        .groupBy("lang", "term", "source")
        .agg(
            F.expr("sum(IF(place = 0, n_docs, 0)) AS n_docs"),
            F.expr("sum(counts[place]) AS count"),
        )
        .groupBy("lang", "term")
        .agg(
            F.sum("n_docs").alias("n_docs"),
            F.collect_list(F.struct("source", "count")).alias("cells"),
        )
        .filter(F.col("n_docs") >= config.least_documents)
        .selectExpr(
            "lang", "term", "n_docs", "cells.source AS sources", "cells.count AS counts"
        )
    )


def _grouping_columns() -> list[Column]:
    return [sanitize_text(name).alias(name) for name in ("lang", "source")]


def _count_terms(chunk: pa.RecordBatch) -> pa.Table:
    """Count documents and occurrences per language, source and term in a batch of whole documents."""
    data, offsets = flatten_binary_array(chunk["text"])
    terms = EncodedWords.of(
        build_binary_array(_TERM_BYTE_LUT[data], offsets).view(pa.large_string())
    )
    langs, sources = (
        chunk[name].dictionary_encode().indices.to_numpy()
        for name in ("lang", "source")
    )
    _, first_rows, group_ids = np.unique(
        langs.astype(np.int64) * len(chunk) + sources,
        return_index=True,
        return_inverse=True,
    )
    vocab_size = max(len(terms.vocabulary), 1)
    doc_idx = np.arange(len(chunk)).repeat(terms.counts)
    doc_terms, counts = np.unique(
        doc_idx * vocab_size + terms.codes, return_counts=True
    )
    group_terms, inverse = np.unique(
        group_ids[doc_terms // vocab_size] * vocab_size + doc_terms % vocab_size,
        return_inverse=True,
    )
    columns = {
        name: chunk[name].take(first_rows[group_terms // vocab_size])
        for name in ("lang", "source")
    }
    sums = {
        "n_docs": np.bincount(inverse),
        "count": np.bincount(inverse, counts).astype(np.int64),
    }
    return pa.table(
        {**columns, "term": terms.vocabulary.take(group_terms % vocab_size), **sums}
    )


def _merge_counts(tables: list[pa.Table]) -> pa.Table:
    grouped = pa.concat_tables(tables).group_by(
        ["lang", "source", "term"], use_threads=False
    )
    return grouped.aggregate([("n_docs", "sum"), ("count", "sum")]).rename_columns(
        tables[0].column_names
    )


def _spill(term_counts: pa.Table) -> Iterator[Columns]:
    by_term = term_counts.group_by(["lang", "term"], use_threads=False)
    for batch in by_term.aggregate(
        [("n_docs", "sum"), ("source", "list"), ("count", "list")]
    ).to_batches(10_000):
        yield dict(zip(("lang", "term", "n_docs", "sources", "counts"), batch.columns))


def _language_totals(docs: DataFrame, stripes: DataFrame) -> DataFrame:
    """Return one summary stripe per language, with no term: all its sources, their total counts, and ``n_terms``."""
    source_counts = stripes.selectExpr(
        "lang", "counts", "posexplode(sources) AS (place, source)"
    ).selectExpr(
        "lang", "source", "counts[place] AS count", "bigint(place = 0) AS n_terms"
    )
    return (
        source_counts.union(docs.select(*_grouping_columns(), F.lit(0), F.lit(0)))
        .groupBy("lang", "source")
        .agg(F.sum("count").alias("count"), F.sum("n_terms").alias("n_terms"))
        .groupBy("lang")
        .agg(
            F.sum("n_terms").alias("n_terms"),
            F.collect_list(F.struct("source", "count")).alias("cells"),
        )
        .selectExpr(
            "lang", "n_terms", "cells.source AS sources", "cells.count AS counts"
        )
    )


def _chi_square_term(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


class _StripeShard:
    """One shard of a language's stripes plus its totals, stored as sparse matrix entries sorted by source."""

    def __init__(self, rows: pa.Table, config: DivergenceConfig):
        (totals,) = rows.filter(rows["term"].is_null()).to_pylist()
        stripes = rows.filter(rows["term"].is_valid()).sort_by("term")
        self._lang = totals["lang"]
        self._top_terms = config.top_terms
        self.sources = pa.array(totals["sources"])
        self._terms = stripes["term"].combine_chunks()

        source_idx = pc.index_in(
            pc.list_flatten(stripes["sources"]), self.sources
        ).to_numpy()
        term_idx = np.arange(len(stripes)).repeat(
            pc.list_value_length(stripes["counts"]).to_numpy()
        )
        order = np.argsort(source_idx, kind="stable")
        counts = pc.list_flatten(stripes["counts"]).to_numpy()[order]
        self._source = source_idx[order]
        self._term = term_idx[order]
        self._starts = np.searchsorted(self._source, np.arange(len(self.sources) + 1))

        source_totals = np.array(totals["counts"])
        n_terms = totals["n_terms"]
        term_totals = np.zeros(len(stripes), np.int64)
        np.add.at(term_totals, self._term, counts)
        self._share = config.shares(counts, source_totals[self._source], n_terms)
        self._unused_share = config.shares(0, source_totals, n_terms)
        self._language_share = config.shares(term_totals, source_totals.sum(), n_terms)

    def overused_terms(self) -> pa.RecordBatch:
        """Return each source's most overrepresented terms within this shard."""
        expected = self._language_share[self._term]
        overused = np.flatnonzero(self._share > expected)
        source_idx = self._source[overused]
        term_idx = self._term[overused]
        scores = _chi_square_term(self._share[overused], expected[overused])
        _, rank = expand_runs(np.bincount(source_idx))
        top_idx = np.lexsort((term_idx, -scores, source_idx))[rank < self._top_terms]
        return self._findings(
            source_idx[top_idx],
            "term",
            self._terms.take(term_idx[top_idx]),
            scores[top_idx],
        )

    def divergences_from(self, source_idx: int) -> pa.RecordBatch:
        """Return this shard's partial sums of one source's divergence from each other source.

        The sums are initialized as if all counts of the other sources were zero, which depends only on this source's
        few distinct frequencies. Each nonzero count then applies a correction, so the cost scales with the number of
        nonzero counts rather than terms times sources.
        """
        source_slice = slice(*self._starts[source_idx : source_idx + 2])
        shares = np.full(len(self._terms), self._unused_share[source_idx])
        shares[self._term[source_slice]] = self._share[source_slice]
        sums = np.zeros(len(self.sources), np.int64)
        for share, count in zip(*np.unique(shares, return_counts=True)):
            sums += count * _chi_square_term(share, self._unused_share)
        p = shares[self._term]
        np.add.at(
            sums,
            self._source,
            _chi_square_term(p, self._share)
            - _chi_square_term(p, self._unused_share[self._source]),
        )
        other_idx = np.delete(np.arange(len(sums)), source_idx)
        return self._findings(
            np.full(len(other_idx), source_idx),
            "pair",
            self.sources.take(other_idx),
            sums[other_idx],
        )

    def _findings(
        self, source_idx: np.ndarray, part: str, items: pa.Array, values: np.ndarray
    ) -> pa.RecordBatch:
        langs, parts = (pa.repeat(text, len(values)) for text in (self._lang, part))
        return pa.record_batch(
            [langs, self.sources.take(source_idx), parts, items, pa.array(values)],
            list(_RESULT_COLUMN_TYPES),
        )
