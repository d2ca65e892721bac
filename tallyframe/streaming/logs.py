"""Best-checkpoint and early-stopping decisions for detector runs that are still writing their logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyframe.defaults import EARLY_STOPPING_PATIENCE
from tallyframe.operators.runs import DETECTOR_MONITOR, Monitor, find_stalled_runs
from tallyframe.sources.growing_files import tail_lines
from tallyframe.sources.logs import parse_log_epoch, parse_log_value
from tallyframe.sources.sinks import BatchTable
from tallyframe.streaming.control import start


def run_decisions_table(
    spark: SparkSession, path: str, monitor: Monitor = DETECTOR_MONITOR
) -> BatchTable:
    """Return the output table of ``tail_training_logs``, keyed by each run's log path relative to the log directory."""
    schema = (
        "run_path string, epoch_lines bigint, epochs bigint, last_epoch int, stop_epoch int, best_epoch_no int, "
        f"best_{monitor.metric} double"
    )
    return BatchTable(spark, path, schema, ["run_path"])


def tail_training_logs(
    spark: SparkSession,
    log_dir: str,
    target_path: str,
    checkpoint: str,
    patience: int = EARLY_STOPPING_PATIENCE,
    monitor: Monitor = DETECTOR_MONITOR,
    drain: bool = False,
    interval_seconds: int = 10,
) -> StreamingQuery:
    """Tail the CSV logs under ``log_dir`` and upsert each run's progress and stop decision into ``target_path``.

    A resumed run logs epochs again, which can invalidate a best score or a stop decision. The state therefore holds
    a few values per epoch line, and each batch re-evaluates only the runs with new lines, applying
    ``find_stalled_runs`` to their full history. A log that is rewritten from the start replaces its run's history.
    The directory is polled every ``interval_seconds``.
    """
    table = run_decisions_table(spark, target_path, monitor)
    epoch = parse_log_epoch("line").alias("epoch")
    entry = F.struct(
        "read_at", "position", epoch, parse_log_value("line", monitor.metric)
    )
    lines_df = tail_lines(spark, log_dir, "*.csv").filter(
        epoch.isNotNull() | (F.col("position") == 0)
    )
    lines_df = lines_df.withColumn("read_at", F.current_timestamp())
    histories_df = lines_df.groupBy(F.col("path").alias("run_id")).agg(
        F.collect_list(entry).alias("entries")
    )

    def upsert_decisions(batch_df: DataFrame, batch_id: int) -> None:
        entries_df = batch_df.select("run_id", F.inline("entries")).persist()
        try:
            table.write(
                _compute_run_decisions(entries_df, patience, monitor).withColumnRenamed(
                    "run_id", "run_path"
                ),
                batch_id,
            )
        finally:
            entries_df.unpersist()

    writer = histories_df.writeStream.outputMode("update").foreachBatch(
        upsert_decisions
    )
    if not drain:
        return start(
            writer.trigger(processingTime=f"{interval_seconds} seconds"),
            checkpoint,
            drain=False,
        )
    # With a Python data source, the drain trigger runs a single batch, which after a crash is only the replayed batch.
    query = start(writer, checkpoint, drain=False)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return query


def _compute_run_decisions(
    entries_df: DataFrame, patience: int, monitor: Monitor
) -> DataFrame:
    log_started_at = F.max(F.when(F.col("position") == 0, F.col("read_at"))).over(
        Window.partitionBy("run_id")
    )
    epochs_df = (
        entries_df.withColumn("begun_at", log_started_at)
        .filter("epoch IS NOT NULL AND read_at >= begun_at")
        .groupBy("run_id", "epoch")
        .agg(
            F.count("*").alias("lines"),
            F.max_by(monitor.metric, "position").alias(monitor.metric),
        )
    )
    progress_aggs = map(
        F.expr,
        ["sum(lines) AS epoch_lines", "count(*) AS epochs", "max(epoch) AS last_epoch"],
    )
    return (
        epochs_df.groupBy("run_id")
        .agg(*progress_aggs)
        .join(find_stalled_runs(epochs_df, patience, monitor), "run_id", "left")
    )
