"""Incremental sync of a directory tree of edge maps and labels with its source tree.

A manifest in the target (``ledger``) records which source version produced which target version, where a version is
a file's size and modification time. A file is up to date if an entry matches both current versions. Entries never
become invalid, so the manifest is append-only, and files left by a failed run or modified externally are regenerated.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions import paths
from tallyframe.kernels.codec import DEFAULT_CODEC, Codec
from tallyframe.operators.pictures import OutputFormat, enhance_edges, map_images
from tallyframe.operators.rowwise import to_batch_function, map_rows
from tallyframe.runtime import (
    hadoop_path,
    qualify_path,
    store,
    materialize_with_cleanup,
)
from tallyframe.sources.folders import (
    PATH_COLUMNS,
    list_tree,
    load_files,
    retire_files,
    write_tree,
)
from tallyframe.sources.sinks import (
    IMAGE_WRITE_OPTIONS,
    claim_output_folder,
    write_table,
)
from tallyframe.sources.storage import open_root
from tallyframe.sources.trees import RESERVED_FOLDER

# ``target_version`` is an empty string if the source produces no output file.
_MANIFEST_SCHEMA = "dataset string, file_path string, source_version string, target_version string, image_format string"


def sync_enhanced_folders(
    spark: SparkSession,
    source: str,
    target: str,
    datasets: Sequence[str] | None = None,
    splits: Sequence[str] = paths.SPLITS,
    codec: Codec = DEFAULT_CODEC,
) -> DataFrame:
    """Sync the selected datasets and splits of ``target`` to match the output of ``enhance_dataset`` for ``source``.

    Other folders are neither listed nor modified, and only new and changed files are read. Orphaned target files are
    moved by ``retire_files``, never deleted. The target must be new or created by an earlier run.

    Returns each file's ``outcome``, which is also stored in ``.tallyframe/report``: ``written``, ``unchanged`` or
    ``retired``; ``unreadable`` if the source is not a valid image or valid UTF-8, ``unopened`` if it could not be
    opened, and ``missing`` for the absent label file of a readable image.
    """
    metadata_dir = f"{claim_output_folder(spark, target.rstrip('/'))}/{RESERVED_FOLDER}"
    file_system, manifest_dir = hadoop_path(spark, f"{metadata_dir}/ledger")
    file_system.mkdirs(manifest_dir)
    in_scope = _build_scope_filter(datasets, splits)

    def enhance_images(images: DataFrame) -> DataFrame:
        return enhance_edges(
            images, deliver=OutputFormat.FILE, codec=codec
        ).withColumnRenamed("out_bytes", "file_bytes")

    def nullify_invalid_utf8(labels: DataFrame) -> DataFrame:
        return labels.withColumn(
            "file_bytes",
            F.expr("IF(is_valid_utf8(string(file_bytes)), file_bytes, NULL)"),
        )

    def synchronize() -> DataFrame:
        source_files = list_tree(spark, source, where=in_scope).select(
            *PATH_COLUMNS, "byte_count", _file_version("source_version")
        )
        target_files = list_tree(spark, target, where=in_scope).select(
            *PATH_COLUMNS, _file_version("target_version")
        )
        ledger = spark.read.schema(f"{_MANIFEST_SCHEMA}, top_folder string").parquet(
            f"{metadata_dir}/ledger"
        )
        states = store(
            _with_sync_state(
                source_files,
                target_files,
                ledger.filter(in_scope & (ledger.image_format == codec.name)),
            ),
            "states",
        )

        images = _convert_stale_files(
            states.filter(paths.for_enhancement()), enhance_images, source
        )
        has_output = F.col("outcome").isin("written", "unchanged")
        label_keys = images.filter(has_output).select(
            "dataset", paths.label_path().alias("file_path")
        )
        outcomes = images.unionByName(
            _convert_stale_files(
                states.join(label_keys, PATH_COLUMNS, "semi"),
                nullify_invalid_utf8,
                source,
            )
        )
        write_tree(outcomes.filter("outcome = 'written'"), target)
        entries = _build_manifest_entries(
            outcomes.filter("was_read"), target
        ).withColumn("image_format", F.lit(codec.name))
        entries.write.parquet(f"{metadata_dir}/ledger", "append", "top_folder")
        orphaned = target_files.join(
            outcomes.filter(has_output), PATH_COLUMNS, "anti"
        ).selectExpr(*PATH_COLUMNS, "'retired' AS outcome")
        retire_files(orphaned, target)
        missing = (
            label_keys.distinct()
            .join(source_files, PATH_COLUMNS, "anti")
            .selectExpr(*PATH_COLUMNS, "'missing' AS outcome")
        )
        return outcomes.select(*PATH_COLUMNS, "outcome").union(orphaned).union(missing)

    return write_table(
        materialize_with_cleanup(synchronize, "outcomes"), f"{metadata_dir}/report"
    )


def read_enhanced_folders(
    spark: SparkSession,
    target: str,
    datasets: Sequence[str] | None = None,
    splits: Sequence[str] = paths.SPLITS,
    codec: Codec = DEFAULT_CODEC,
) -> DataFrame:
    """Return each synced file with its ``file_kind`` and the SHA-256 of its bytes (labels) or pixels (edge maps)."""
    listing = list_tree(spark, target, where=_build_scope_filter(datasets, splits))
    labels, edge_maps = (
        load_files(listing.filter(condition), target)
        for condition in (paths.is_label_file(), ~paths.is_label_file())
    )
    hash_pixels = to_batch_function(
        lambda image: {"content_sha256": sha256(image[..., 0].tobytes()).hexdigest()}
    )
    edge_maps = map_images(edge_maps, hash_pixels, "content_sha256 string", codec=codec)
    labels = labels.selectExpr(
        *PATH_COLUMNS, "'label' AS file_kind", "sha2(file_bytes, 256) AS content_sha256"
    )
    return edge_maps.selectExpr(
        *PATH_COLUMNS, "'edge_map' AS file_kind", "content_sha256"
    ).unionByName(labels)


def _build_scope_filter(
    datasets: Sequence[str] | None, splits: Sequence[str]
) -> Column:
    if not set(splits) <= set(paths.SPLITS):
        raise ValueError(f"The splits must be among {paths.SPLITS}.")
    in_splits = F.col("top_folder").isin(list(splits))
    return (
        in_splits
        if datasets is None
        else in_splits & F.col("dataset").isin(list(datasets))
    )


def _file_version(name: str) -> Column:
    return F.concat_ws("@", "byte_count", "modified_ns").alias(name)


def _with_sync_state(
    source_files: DataFrame, target_files: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Add each source file's ``target_version``, and ``is_current`` for whether the manifest has that version pair."""
    joined = source_files.join(target_files, PATH_COLUMNS, "left").fillna(
        "", ["target_version"]
    )
    synced_versions = ledger.select(
        *PATH_COLUMNS, "source_version", "target_version"
    ).distinct()
    return joined.join(
        synced_versions.withColumn("is_current", F.lit(True)),
        synced_versions.columns,
        "left",
    ).fillna(False)


def _convert_stale_files(
    states: DataFrame, convert: Callable[[DataFrame], DataFrame], source: str
) -> DataFrame:
    """Return each source file's ``outcome``, with the ``file_bytes`` produced by ``convert`` for stale files."""
    stale = load_files(states.filter("NOT is_current"), source).withColumn(
        "was_read", F.isnotnull("file_bytes")
    )
    stale_outcome_expr = "IF(file_bytes IS NOT NULL, 'written', IF(was_read, 'unreadable', 'unopened')) AS outcome"
    converted = convert(stale).selectExpr(
        *PATH_COLUMNS, "source_version", "was_read", "file_bytes", stale_outcome_expr
    )
    current_outcome_expr = (
        "IF(target_version = '', 'unreadable', 'unchanged') AS outcome"
    )
    current = states.filter("is_current").selectExpr(
        *PATH_COLUMNS, "false AS was_read", current_outcome_expr
    )
    return store(converted, "made", **IMAGE_WRITE_OPTIONS).unionByName(
        current, allowMissingColumns=True
    )


def _build_manifest_entries(outcomes: DataFrame, target: str) -> DataFrame:
    """Build manifest entries that pair each processed source version with the target version it produced."""
    target = qualify_path(outcomes.sparkSession, target)

    def stat_target_file(dataset: str, file_path: str, outcome: str) -> dict:
        file_system, base_path = open_root(target)
        file_info = (
            file_system.get_file_info(f"{base_path}/{dataset}/{file_path}")
            if outcome == "written"
            else None
        )
        return (
            {"byte_count": file_info.size, "modified_ns": file_info.mtime_ns}
            if file_info
            else {}
        )

    metadata = outcomes.select(*PATH_COLUMNS, "source_version", "outcome")
    file_stats = map_rows(
        metadata,
        to_batch_function(stat_target_file),
        [*PATH_COLUMNS, "outcome"],
        "byte_count bigint, modified_ns bigint",
    )
    file_stats = file_stats.filter("outcome <> 'written' OR byte_count IS NOT NULL")
    return file_stats.select(
        *PATH_COLUMNS,
        "source_version",
        _file_version("target_version"),
        paths.top_folder().alias("top_folder"),
    )
