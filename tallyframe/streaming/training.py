"""Streaming queries for training: edge maps of incoming images and the best checkpoint of each active run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyframe.functions import paths
from tallyframe.functions.scalars import is_finite
from tallyframe.kernels.codec import DEFAULT_CODEC, Codec
from tallyframe.operators.catalog import with_split
from tallyframe.operators.pictures import OutputFormat, enhance_edges
from tallyframe.sources.sinks import AppendOnlyTable, BatchTable
from tallyframe.streaming.control import start
from tallyframe.streaming.deliveries import deduplicate_deliveries


def edge_maps_table(spark: SparkSession, path: str) -> AppendOnlyTable:
    """Return the output table of ``enhance_incoming_images``. Unreadable files are recorded as rows without content."""
    schema = (
        "image_id bigint, dataset string, file_path string, modified_at timestamp, file_bytes binary, "
        "readable boolean, edge_sum bigint, split_name string"
    )
    return AppendOnlyTable(spark, path, schema, partition_by=["split_name"])


def enhance_incoming_images(
    files_df: DataFrame,
    table: AppendOnlyTable,
    checkpoint: str,
    codec: Codec = DEFAULT_CODEC,
    drain: bool = False,
) -> StreamingQuery:
    """Append the edge map of each new image in a dataset split. The query is stateless and needs no shuffle."""
    images_df = with_split(files_df.filter(paths.for_enhancement()))
    enhanced_df = enhance_edges(
        images_df, deliver=OutputFormat.FILE, codec=codec
    ).withColumnRenamed("out_bytes", "file_bytes")
    return start(table.writer(enhanced_df), checkpoint, drain)


def summarize_enhancement_progress(edge_maps_df: DataFrame) -> DataFrame:
    """Aggregate the rows of ``edge_maps_table`` by dataset and split."""
    return edge_maps_df.groupBy("dataset", "split_name").agg(
        F.expr("count_if(readable) AS written"),
        F.expr("count_if(NOT readable) AS skipped"),
        F.expr("nvl(sum(edge_sum), 0) AS edge_sum"),
        F.expr("max(modified_at) AS newest"),
    )


def best_checkpoints_table(spark: SparkSession, path: str) -> BatchTable:
    """Return the output table of ``maintain_best_checkpoints``."""
    schema = "run_id bigint, epochs bigint, last_epoch int, best_epoch_no int, best_val_loss double"
    return BatchTable(spark, path, schema, ["run_id"])


def maintain_best_checkpoints(
    reports_df: DataFrame, table: BatchTable, checkpoint: str, drain: bool = False
) -> StreamingQuery:
    """Upsert each segmenter run's epoch count and the epoch with the lowest validation loss (the earliest on ties)."""
    best_epoch = F.min(
        F.when(is_finite("val_loss"), F.struct("val_loss", "epoch_no"))
    ).alias("best")
    runs_df = (
        deduplicate_deliveries(
            reports_df.select("run_id", "epoch_no", "val_loss"),
            "run_id",
            "epoch_no",
            lane_bits=0,
        )
        .groupBy("run_id")
        .agg(
            F.expr("count(*) AS epochs"),
            F.expr("max(epoch_no) AS last_epoch"),
            best_epoch,
        )
        .selectExpr(
            "*", "best.epoch_no AS best_epoch_no", "best.val_loss AS best_val_loss"
        )
    )
    return start(
        runs_df.writeStream.outputMode("update").foreachBatch(table.write),
        checkpoint,
        drain,
    )
