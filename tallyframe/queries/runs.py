"""Queries on training run logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyframe.operators import runs
from tallyframe.plans import history
from tallyframe.runtime import scratch_folder
from tallyframe.sources import logs
from tallyframe.sources.tables import Tables


def read_training_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the detector training logs into one row per run and epoch, with all 15 logged fields."""
    return logs.read_training_logs(Tables(spark, data_dir)["training_logs"])


def export_training_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the per-epoch metrics of all detector runs to CSV and return the exported rows."""
    return history.export_training_metrics(
        Tables(spark, data_dir)["training_logs"], scratch_folder(spark, "history")
    )


def improving_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the epochs at which segmenter training saves a new best checkpoint."""
    return runs.find_improving_epochs(Tables(spark, data_dir)["segmenter_epochs"])


def stalled_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the epoch at which early stopping would end each detector run."""
    return runs.find_stalled_runs(read_training_logs(spark, data_dir))


def best_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best checkpoint of each run and rank the runs."""
    return runs.best_epoch(
        read_training_logs(spark, data_dir), Tables(spark, data_dir)["segmenter_epochs"]
    )


def compare_checkpoint_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare simulated checkpointing and early stopping results for each choice of monitored metric."""
    tables = Tables(spark, data_dir)
    output_dir = scratch_folder(spark, "rules")
    return history.compare_checkpoint_rules(
        tables["training_logs"], tables["segmenter_epochs"], output_dir
    )


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each detector run's epoch count, epoch durations and final validation losses."""
    return runs.summarize_runs(read_training_logs(spark, data_dir))
