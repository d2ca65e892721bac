"""Near-duplicate clustering with DartMinHash signatures and locality-sensitive hashing (LSH).

Texts whose signatures match on a whole band share a bucket and are candidates. Candidates are linked if their exact
weighted Jaccard similarity reaches the threshold, and each connected component of the resulting graph is a cluster.

Buckets are never capped or expanded into pairs. Exact duplicates are collapsed first. Each text is then compared with
one leader, the most central text of its buckets, which resolves typical groups of any size in linear time. In buckets
that still contain several clusters, the unmatched texts (probes) are compared with all members, in bounded-size tiles
that return only the edges that merge two clusters. Groups with many probes, such as texts generated from one template,
are first pruned by a prefix filter on their rarest shingles. The clusters are identical to those from an all-pairs
comparison within every bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tallyframe.llm.batches import lists, map_chunks
from tallyframe.llm.corpus import packed, split_by_ids, texts, sanitize_text
from tallyframe.llm.darts import WeightedSets, compute_band_keys, compute_signatures
from tallyframe.operators.components import connected_components
from tallyframe.operators.groups import split_by_groups
from tallyframe.runtime import (
    broadcast_if_small,
    materialize_summary,
    join_aggregates,
    store,
    materialize_with_cleanup,
)

# Floating-point tolerance, so that a similarity exactly at the threshold is not lost to rounding.
_EPSILON = 1e-9

# Above this many blocks of probes, counting a group's shingles is cheaper than replicating its texts across tiles.
_SKEW_THRESHOLD_BLOCKS = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Texts are near duplicates if their shingles of ``shingle_words`` words have a similarity of at least ``threshold``.
    A pair with similarity ``s`` shares no bucket with probability ``(1 - s ** band_rows) ** bands``: by default 2 in
    10,000 at 0.8, and 1 in a million at 0.85. A tile has about ``block_shingles`` shingles on each side.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 36
    band_rows: int = 7
    block_shingles: int = 100_000
    seed: int = 0

    @classmethod
    def at(cls, threshold: float, max_miss_rate: float = 1e-3) -> SimilarityConfig:
        """Choose the longest bands of the default signature that stay within ``max_miss_rate`` at ``threshold``."""
        n_hashes = cls.bands * cls.band_rows
        valid_sizes = (
            rows
            for rows in range(1, n_hashes)
            if (1 - threshold**rows) ** (n_hashes // rows) <= max_miss_rate
        )
        band_rows = max(valid_sizes, default=1)
        return cls(threshold, bands=n_hashes // band_rows, band_rows=band_rows)

    def sketch(self, batch: pa.RecordBatch) -> dict:
        sets = WeightedSets.of_shingles(batch["text"], self.shingle_words)
        band_keys = compute_band_keys(
            compute_signatures(sets, self.bands * self.band_rows, self.seed), self.bands
        )
        return {
            "doc_id": batch["doc_id"],
            "version": batch["version"],
            "digest": [xxh3_128_digest(text.as_buffer()) for text in batch["text"]],
            "n_shingles": sets.sizes,
            "buckets": lists(
                band_keys.reshape(-1), np.arange(len(band_keys) + 1) * self.bands
            ),
        }

    def link_tile(self, tile: pa.Table) -> pa.Table:
        """Compare a tile's probes with all its texts and return edges between labels that were not yet connected."""
        sets = WeightedSets.of_shingles(
            tile["text"].combine_chunks(), self.shingle_words
        )
        labels = tile["label"].to_numpy().copy()
        edges = []
        for probe, is_similar in self._compare(sets, tile["is_probe"].to_numpy()):
            probe_label = labels[probe]
            if len(matched_labels := np.setdiff1d(labels[is_similar], probe_label)):
                edges += [
                    {"label": probe_label, "linked": label} for label in matched_labels
                ]
                labels[np.isin(labels, matched_labels)] = probe_label
                if (labels == probe_label).all():
                    break
        return pa.Table.from_pylist(
            edges, pa.schema({"label": pa.int64(), "linked": pa.int64()})
        )

    def _compare(
        self, sets: WeightedSets, is_probe: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        _, shingle_ids, doc_freqs = np.unique(
            sets.elements, return_inverse=True, return_counts=True
        )
        # Skip texts with too much weight in shingles that are unique within the tile: they cannot reach the threshold.
        is_shared = doc_freqs[shingle_ids] > 1
        can_match = (
            np.bincount(sets.owners, sets.weights * is_shared)
            >= self.threshold * sets.norms - _EPSILON
        )
        mask = is_shared & can_match[sets.owners]
        shingle_ids = shingle_ids[mask]
        text_indices = sets.owners[mask]
        weights = sets.weights[mask]
        offsets = np.searchsorted(text_indices, np.arange(len(sets) + 1))
        probe_weights = np.zeros(len(doc_freqs))
        overlap = np.zeros(len(sets))
        for probe in np.flatnonzero(is_probe & can_match):
            probe_slice = slice(offsets[probe], offsets[probe + 1])
            probe_weights[shingle_ids[probe_slice]] = weights[probe_slice]
            overlap[can_match] = np.add.reduceat(
                np.minimum(probe_weights[shingle_ids], weights), offsets[:-1][can_match]
            )
            probe_weights[shingle_ids[probe_slice]] = 0
            yield probe, overlap >= self.threshold * (
                sets.norms + sets.norms[probe] - overlap
            ) - _EPSILON


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each input row to a near-duplicate cluster.

    Returns ``doc_id``, ``class_id`` (the smallest id in the cluster) and ``kept`` (whether the two are equal).

    Texts without words, including nulls, form one cluster. A text shorter than a shingle only matches texts with the
    same words, and very long texts are compared in full. Rows that share an id, identical or not, are versions of one
    document. Rows with a null id are not clustered: they get a null ``class_id`` and are kept. Other columns are
    ignored, and an empty input returns no rows.
    """
    return materialize_with_cleanup(
        lambda: _assign_clusters(texts(docs), similarity).drop("version"),
        "near-duplicates",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per cluster from ``cluster_near_duplicates``, plus all rows with a null id, with all their columns.

    Among rows that share an id, the retained row is one whose text makes that id the smallest in its cluster. Ties are
    broken by the smallest text hash, then by the other columns. Only the texts of ids that lose a row are shuffled.
    """

    def find_duplicate_ids() -> DataFrame:
        by_id = (
            _assign_clusters(texts(docs), similarity)
            .filter("doc_id IS NOT NULL")
            .groupBy("doc_id")
        )
        id_stats = by_id.agg(
            F.expr("count(*) AS n_rows"),
            F.expr("min(IF(kept, version, NULL)) AS kept_version"),
        )
        return id_stats.filter("n_rows > 1 OR kept_version IS NULL")

    duplicate_ids = materialize_with_cleanup(find_duplicate_ids, "near-duplicates")
    unaffected, flagged = split_by_ids(
        packed(docs).withColumn("doc_id", F.col("doc.doc_id").cast("long")),
        duplicate_ids,
    )
    should_keep = F.isnull("n_rows") | (
        F.col("kept_version") == F.xxhash64(sanitize_text("doc.text"))
    )
    first_doc = F.min_by(
        "doc",
        F.struct(F.isnull("doc.text"), F.col("doc").dropFields("text").cast("string")),
    )
    retained_by_id = (
        flagged.join(duplicate_ids.hint("merge"), "doc_id", "left")
        .filter(should_keep)
        .groupBy("doc_id")
    )
    return unaffected.select("doc.*").union(
        retained_by_id.agg(first_doc.alias("doc")).select("doc.*")
    )


def _assign_clusters(corpus: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    schema = (
        "doc_id long, version long, digest binary, n_shingles long, buckets array<long>"
    )
    sketches = store(
        map_chunks(_with_text_hash(corpus), similarity.sketch, schema), "sketches"
    )
    rows_with_id = sketches.filter("doc_id IS NOT NULL")
    first_aggs = (F.first(name).alias(name) for name in ("n_shingles", "buckets"))
    unique_texts = store(
        rows_with_id.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"), *first_aggs
        ),
        "distinct-texts",
    )

    members = _bucket_members(unique_texts)
    candidate_ids = members.select("doc_id").distinct()
    candidates = store(
        corpus.join(
            broadcast_if_small(candidate_ids, candidate_ids.count()),
            "doc_id",
            "left_semi",
        ),
        "candidates",
    )
    leader_edges = _link(_with_best_leader(members), candidates, similarity)
    edges, unresolved = _prune_skewed_groups(
        leader_edges, _unresolved_groups(members, leader_edges), candidates, similarity
    )
    components = connected_components(
        edges.union(_link(unresolved, candidates, similarity))
    )

    clusters = unique_texts.selectExpr("digest", "doc_id AS node").join(
        components, "node", "left"
    )
    clustered = rows_with_id.join(clusters, "digest").selectExpr(
        "doc_id", "version", "nvl(root, node) AS class_id"
    )
    null_id_rows = sketches.filter("doc_id IS NULL").selectExpr(
        "doc_id", "version", "doc_id AS class_id"
    )
    return clustered.union(null_id_rows).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("class_id"))
    )


def _with_text_hash(corpus: DataFrame) -> DataFrame:
    """Add ``version``, a hash of the text that distinguishes rows with the same id."""
    return corpus.withColumn("version", F.xxhash64("text"))


def _bucket_members(unique_texts: DataFrame) -> DataFrame:
    """Return the members of every bucket that has more than one text, along with the bucket's ``leader``.

    The leader is the member whose shared buckets have the largest total size. Among edited copies, that is the original.
    """
    entries = unique_texts.select(
        "doc_id", "n_shingles", F.explode("buckets").alias("bucket")
    )
    shared_buckets = entries.groupBy("bucket").count().filter("count > 1")
    per_text = join_aggregates(entries, shared_buckets, "bucket").groupBy(
        "doc_id", "n_shingles"
    )
    per_text = per_text.agg(
        F.sum("count").alias("company"), F.collect_list("bucket").alias("buckets")
    )
    members = (
        store(per_text, "company")
        .select("*", F.explode("buckets").alias("bucket"))
        .drop("buckets")
    )
    leaders = members.groupBy("bucket").agg(
        F.max(F.struct("company", "doc_id", "n_shingles")).alias("leader")
    )
    return store(join_aggregates(members.drop("company"), leaders, "bucket"), "members")


def _with_best_leader(members: DataFrame) -> DataFrame:
    """Build groups for ``_link`` by assigning each text to its highest-ranked leader, which acts as the probe."""
    best_leaders = members.groupBy("doc_id").agg(
        F.max("leader").alias("leader"), F.max("n_shingles").alias("n_shingles")
    )
    explode_pair_sql = "inline(array(struct(doc_id, n_shingles), struct(leader.doc_id, leader.n_shingles)))"
    rows = (
        best_leaders.filter("doc_id != leader.doc_id")
        .selectExpr("leader.doc_id AS group", explode_pair_sql)
        .distinct()
    )
    return store(
        rows.selectExpr("*", "doc_id AS label", "doc_id = group AS is_probe"),
        "followers",
    )


def _unresolved_groups(members: DataFrame, leader_edges: DataFrame) -> DataFrame:
    """Build groups for ``_link`` from buckets with multiple labels.

    Members whose label differs from the leader's are the probes. Buckets with the same leader are merged into one
    group, so that their common members are compared only once.
    """
    labels = leader_edges.groupBy(F.col("linked").alias("doc_id")).agg(
        F.min("label").alias("label")
    )
    labelled = members.join(labels, "doc_id", "left").selectExpr(
        "bucket",
        "leader.doc_id AS group",
        "doc_id",
        "n_shingles",
        "nvl(label, doc_id) AS label",
    )
    bucket_stats = labelled.groupBy("bucket").agg(
        F.expr("min(label) < max(label) AS is_mixed"),
        F.expr("max(label) FILTER (WHERE doc_id = group) AS leading"),
    )
    rows = join_aggregates(
        labelled, bucket_stats.filter("is_mixed"), "bucket"
    ).withColumn("is_probe", F.expr("label != leading"))
    return store(
        rows.select("group", "doc_id", "n_shingles", "label", "is_probe").distinct(),
        "strays",
    )


def _prune_skewed_groups(
    edges: DataFrame,
    groups: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
) -> tuple[DataFrame, DataFrame]:
    """Prune groups with so many probes that tiling would be quadratic, and return the updated ``edges`` and ``groups``.

    Texts that cannot match any other are dropped, which loses no edges. The rest are compared with their most likely
    match as a second leader. This fully resolves texts from one template: any text with a match also matches the
    shortest text.
    """
    probe_loads = (
        groups.filter("is_probe")
        .groupBy("group")
        .agg(F.sum("n_shingles").alias("load"))
    )
    skewed_keys, n_skewed = materialize_summary(
        probe_loads.filter(
            F.col("load") > _SKEW_THRESHOLD_BLOCKS * similarity.block_shingles
        )
    )
    if n_skewed == 0:
        return edges, groups
    regular_groups, skewed_groups = split_by_groups(
        groups, broadcast_if_small(skewed_keys, n_skewed), ["group"]
    )
    candidate_pairs = _prefix_filter_candidates(
        candidates.join(skewed_groups, "doc_id", "left_semi"), similarity
    )
    edges = edges.union(
        _link(_with_best_leader(candidate_pairs), candidates, similarity)
    )

    candidate_ids = candidate_pairs.selectExpr(
        "explode(array(doc_id, leader.doc_id)) AS doc_id"
    ).distinct()
    pruned = skewed_groups.join(candidate_ids, "doc_id", "left_semi").join(
        connected_components(edges), F.expr("doc_id = node"), "left"
    )
    pruned = store(
        pruned.selectExpr(
            "group", "doc_id", "n_shingles", "nvl(root, doc_id) AS label"
        ),
        "hopeful",
    )
    top_labels = (
        pruned.groupBy("group", "label")
        .count()
        .groupBy("group")
        .agg(F.expr("max(struct(count, label)) AS most"))
    )
    pruned = join_aggregates(pruned, top_labels, "group").selectExpr(
        *pruned.columns, "label != most.label AS is_probe"
    )
    return edges, store(regular_groups.unionByName(pruned), "strays")


def _prefix_filter_candidates(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return rows for ``_with_best_leader`` that cover both texts of every similar pair, though not always in one row.

    Applies the prefix and positional filters (Xiao et al., 2008) without enumerating pairs. With shingles ordered from
    rare to common, the overlap of two texts is bounded by each text's suffix weight from their first shared shingle.
    That weight determines ``reach``, the largest norm that another text can have and still meet the threshold. A text
    remains a candidate only if, for one of its shingles, the smallest other text is within its ``reach``.
    """

    def explode_shingles(batch: pa.RecordBatch) -> dict:
        sets = WeightedSets.of_shingles(batch["text"], similarity.shingle_words)
        key_columns = {
            name: batch[name].take(sets.owners) for name in ("doc_id", "version")
        }
        size_columns = {
            "norm": sets.norms[sets.owners],
            "n_shingles": sets.sizes[sets.owners],
        }
        return (
            key_columns
            | size_columns
            | {"shingle": sets.elements.view(np.int64), "weight": sets.weights}
        )

    schema = "doc_id long, version long, norm double, n_shingles long, shingle long, weight double"
    shingles = store(
        map_chunks(_with_text_hash(docs), explode_shingles, schema), "shingles"
    )
    threshold = similarity.threshold
    frequency_window = Window.partitionBy("doc_id", "version").orderBy(
        F.desc("count"), F.desc("shingle")
    )
    suffix_weight = F.sum("weight").over(frequency_window) * (1 + _EPSILON) + _EPSILON
    prefixes = (
        join_aggregates(
            shingles, shingles.groupBy("shingle").count().filter("count > 1"), "shingle"
        )
        .withColumn(
            "reach", suffix_weight * (1 + threshold) / threshold - F.col("norm")
        )
        .filter(F.col("reach") >= threshold * F.col("norm"))
        .selectExpr(
            "shingle",
            "reach",
            "struct(-norm AS smallness, doc_id, n_shingles) AS holder",
        )
    )
    prefixes = store(prefixes, "prefixes")
    smallest_texts = prefixes.groupBy("shingle").agg(F.max("holder").alias("leader"))
    candidate_pairs = join_aggregates(prefixes, smallest_texts, "shingle").filter(
        "holder != leader AND -leader.smallness <= reach"
    )
    return store(
        candidate_pairs.select(
            "holder.doc_id", "holder.n_shingles", "leader"
        ).distinct(),
        "partners",
    )


def _link(
    groups: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare each ``group``'s probes with all its members and return edges from the probe's ``label`` to ``linked``.

    Each group is partitioned into a grid of tiles. Probes are replicated to every tile in their row, and all members
    to every tile in their column.
    """
    grids = groups.groupBy("group").agg(
        F.ceil(
            F.sum(F.when(F.col("is_probe"), F.col("n_shingles")))
            / similarity.block_shingles
        ).alias("height"),
        F.ceil(F.sum("n_shingles") / similarity.block_shingles).alias("width"),
    )
    positioned = join_aggregates(
        groups, grids.filter("height > 0"), "group"
    ).selectExpr(
        "*",
        "pmod(xxhash64(doc_id), height) AS row",
        "pmod(xxhash64(doc_id), width) AS column",
    )
    column_tiles_sql = "sequence(column, height * width - 1, width)"
    row_tiles_sql = (
        "if(is_probe, sequence(row * width, row * width + width - 1), array())"
    )
    tiled = positioned.withColumn(
        "tile", F.expr(f"explode(array_union({column_tiles_sql}, {row_tiles_sql}))")
    ).selectExpr(
        "group",
        "tile",
        "doc_id",
        "label",
        "is_probe AND tile div width = row AS is_probe",
    )
    tiles = tiled.join(candidates.hint("merge"), "doc_id").groupBy("group", "tile")
    return store(
        tiles.applyInArrow(
            lambda tile: similarity.link_tile(tile), "label long, linked long"
        ),
        "links",
    )
