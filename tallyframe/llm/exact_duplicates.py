"""Exact deduplication by a tree merge of sorted runs of digests. No Python runs on the executors.

Each input partition is split into leaves, and each leaf's digests are sorted into a run. In each round, the nodes
(``holder``) whose ids differ only in their last digit exchange runs: each splits its run by the next bits of the digest
and receives the same digest range from all the others. The received slices are merged, and entries with equal keys
are reduced to one with their smallest id and their count.

Each digest range is thus merged up its own binomial tree, and no task ever holds the full dataset. Runs stay leaf-sized
in every round, and even a hot key that makes up a third of the corpus is a single entry per run.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.scalars import let
from tallyframe.llm.corpus import packed, split_by_ids, sanitize_text
from tallyframe.operators.rowwise import evaluate_once
from tallyframe.runtime import (
    broadcast_if_small,
    materialize_summary,
    store,
    materialize_with_cleanup,
)

# Number of low bits of ``monotonically_increasing_id`` that hold the row's position within its partition.
_POSITION_BITS = 33


def fold_ascii_case(text: Column) -> Column:
    """Lowercase A to Z, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


@dataclass(frozen=True)
class DedupConfig:
    """Settings for exact deduplication.

    Texts are duplicates if they are equal after ``normalize``. The smallest id is kept, unless ``keep_largest`` is set.
    """

    normalize: Callable[[Column], Column] = lambda text: text
    keep_largest: bool = False

    def rank(self, doc_id: Column) -> Column:
        """Map an id to a sort key that is smallest for the row to keep. The mapping is its own inverse."""
        return F.bitwise_not(doc_id) if self.keep_largest else doc_id


@dataclass(frozen=True)
class MergeTreeConfig:
    """Tuning settings for the merge tree. They do not affect the result.

    A leaf has at most ``leaf_rows`` rows, and each merge combines ``2 ** fan_in_bits`` runs. The 64-bit ``digest`` is
    only used to sort and partition entries: two entries are combined only if their SHA-256 and length also match.
    """

    leaf_rows: int = 4096
    fan_in_bits: int = 4
    digest: Callable[[Column], Column] = F.xxhash64


def exact_duplicates(
    docs: DataFrame,
    config: DedupConfig = DedupConfig(),
    tree: MergeTreeConfig = MergeTreeConfig(),
) -> DataFrame:
    """Assign each input row to its group of exact duplicates.

    Returns one row per input row: ``doc_id``, its group's ``keep_id`` and ``group_size``, ``kept`` and ``text_sha256``.

    The digest is computed on the normalized text. Null text is treated as empty, and long texts are not truncated.
    Exactly one row per group is kept, even if rows are identical or share an id. A row with a null id is kept only if
    all ids in its group are null. Other columns are ignored, and empty input yields no rows.
    """

    def build() -> DataFrame:
        digests = store(_compute_digests(docs, config, tree), "digests")
        groups = merge_runs(digests, tree).select(F.inline("run")).filter("copies > 1")
        groups = store(
            groups.selectExpr("key.*", "owner AS keeper", "copies"), "copies"
        )
        canonical = F.coalesce("keeper", "owner")
        return _join_duplicate_groups(
            digests.select("key.*", "owner"), groups, tree.leaf_rows
        ).select(
            config.rank(F.col("owner.rank")).alias("doc_id"),
            config.rank(canonical["rank"]).alias("keep_id"),
            F.expr("nvl(copies, 1) AS group_size"),
            (canonical["row_id"] == F.col("owner.row_id")).alias("kept"),
            F.expr("lower(hex(sha256)) AS text_sha256"),
        )

    return materialize_with_cleanup(build, "exact-duplicates")


def drop_exact_duplicates(
    docs: DataFrame,
    config: DedupConfig = DedupConfig(),
    tree: MergeTreeConfig = MergeTreeConfig(),
) -> DataFrame:
    """Return the kept row of each ``exact_duplicates`` group, with all its columns and its original text.

    If several duplicates share the kept id, the row that sorts first when cast to a string is kept. Rows whose id is
    known to have no dropped rows pass straight through, so their texts are neither rehashed nor shuffled.
    """
    dedup_results = exact_duplicates(docs, config, tree)
    rows = packed(docs).withColumn("doc_id", F.col("doc.doc_id").cast("long"))
    passthrough, candidates = split_by_ids(
        rows.filter("doc_id IS NOT NULL"), dedup_results.filter("NOT kept")
    )

    # Wrap the id in a struct to make the join key null-safe.
    null_safe_id = F.struct("doc_id").alias("id")
    digest = F.sha2(config.normalize(sanitize_text("doc.text")), 256).alias(
        "text_sha256"
    )
    hashed_candidates = candidates.union(rows.filter("doc_id IS NULL")).select(
        null_safe_id, digest, "doc"
    )
    kept_keys = dedup_results.filter("kept").select(null_safe_id, "text_sha256")
    deduplicated = hashed_candidates.groupBy(kept_keys.columns).agg(
        F.min_by("doc", F.col("doc").cast("string")).alias("doc")
    )
    return passthrough.select("doc.*").union(
        deduplicated.join(kept_keys, kept_keys.columns, "semi").select("doc.*")
    )


def merge_runs(digests: DataFrame, tree: MergeTreeConfig) -> DataFrame:
    """Merge materialized ``key`` and ``owner`` rows into sorted ``run`` arrays, with exactly one entry per key."""
    leaf_entries = digests.selectExpr(
        f"shiftright(owner.row_id, {_POSITION_BITS}) AS part",
        f"(owner.row_id & {(1 << _POSITION_BITS) - 1}) div {tree.leaf_rows} AS leaf",
        "struct(key, owner, 1L AS copies) AS entry",
    )
    n_partitions, n_leaves = leaf_entries.selectExpr(
        "nvl(max(part), 0) + 1", "nvl(max(leaf), 0) + 1"
    ).first()
    node_id = (F.col("part") * n_leaves + F.col("leaf")).alias("holder")
    runs = leaf_entries.groupBy(node_id).agg(
        _merge_entries_by_key(F.collect_list("entry")).alias("run")
    )
    node_bits = (n_partitions * n_leaves - 1).bit_length()
    for used_bits in range(0, node_bits, tree.fan_in_bits):
        bits = min(tree.fan_in_bits, node_bits - used_bits)
        runs = _shuffle_runs(runs, bits, used_bits + bits)
    return runs


def _compute_digests(
    docs: DataFrame, config: DedupConfig, tree: MergeTreeConfig
) -> DataFrame:
    projected = docs.select(F.col("doc_id").cast("long"), "text")
    doc_id, text = F.col("doc_id"), F.col("text")
    key_fields = [
        tree.digest(text).alias("digest"),
        F.unhex(F.sha2(text, 256)).alias("sha256"),
        F.octet_length(text).alias("n_bytes"),
    ]
    owner_fields = [
        doc_id.isNull().alias("is_nameless"),
        config.rank(doc_id).alias("rank"),
        F.monotonically_increasing_id().alias("row_id"),
    ]
    normalized = evaluate_once(projected, "text", config.normalize(sanitize_text()))
    return normalized.select(
        F.struct(key_fields).alias("key"), F.struct(owner_fields).alias("owner")
    )


def _shuffle_runs(runs: DataFrame, bits: int, range_bits: int) -> DataFrame:
    """Merge every ``2 ** bits`` nodes into one, partitioning its runs by the top ``range_bits`` of the digest."""
    run = F.col("run")

    def digest_range(entry: Column) -> Column:
        return F.shiftright(entry["key"]["digest"], 64 - range_bits)

    slices = _stretches(
        run, digest_range, lambda start, stop: F.slice(run, start + 1, stop - start)
    )
    exploded = runs.select(
        F.shiftright("holder", bits).alias("holder"),
        F.explode_outer(slices).alias("run"),
    )
    grouped = exploded.groupBy("holder", digest_range(run[0]).alias("digest_range"))
    return grouped.agg(
        _merge_entries_by_key(F.flatten(F.collect_list(run))).alias("run")
    )


def _merge_entries_by_key(entries: Column) -> Column:
    """Sort entries and combine those with equal keys. The JVM's sort detects and merges the presorted runs."""

    def reduce_by_key(sorted_entries: Column) -> Column:
        def reduce_group(start: Column, stop: Column) -> Column:
            zero = F.lit(0).cast("long")
            indices = F.sequence(start, stop - 1)
            return sorted_entries[start].withField(
                "copies",
                F.aggregate(
                    indices, zero, lambda acc, i: acc + sorted_entries[i]["copies"]
                ),
            )

        return _stretches(sorted_entries, lambda entry: entry["key"], reduce_group)

    return let(F.sort_array(entries), reduce_by_key)


def _stretches(
    run: Column,
    key_fn: Callable[[Column], Column],
    group_fn: Callable[[Column, Column], Column],
) -> Column:
    """Apply ``group_fn(start, stop)`` to each group of consecutive entries with the same ``key_fn`` value."""

    def is_boundary(index: Column) -> Column:
        return (
            (index == 0)
            | (index == F.size(run))
            | (key_fn(F.get(run, index)) != key_fn(F.get(run, index - 1)))
        )

    def map_groups(boundaries: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(1), F.size(boundaries) - 1),
            lambda i: group_fn(boundaries[i - 1], boundaries[i]),
        )

    return let(F.filter(F.sequence(F.lit(0), F.size(run)), is_boundary), map_groups)


def _join_duplicate_groups(
    rows: DataFrame, groups: DataFrame, rows_per_salt: int
) -> DataFrame:
    """Left-join rows to their duplicate groups, salting large groups into buckets of about ``rows_per_salt`` rows."""
    join_keys = ["digest", "sha256", "n_bytes"]
    sized_groups = groups.withColumn("parts", F.expr(f"ceil(copies / {rows_per_salt})"))
    skewed_keys, n_skewed = materialize_summary(
        sized_groups.filter("parts > 1").select(*join_keys, "parts")
    )
    salted = rows.join(
        broadcast_if_small(skewed_keys, n_skewed), join_keys, "left"
    ).selectExpr(*rows.columns, "pmod(xxhash64(owner.row_id), nvl(parts, 1)) AS salt")
    return salted.join(
        sized_groups.withColumn("salt", F.expr("explode(sequence(0, parts - 1))")),
        [*join_keys, "salt"],
        "left",
    )
