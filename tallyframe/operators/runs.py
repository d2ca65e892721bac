"""Training runs: checkpoints, early stopping and summaries.

``epochs`` is the result of ``read_training_logs``. ``reports`` holds rows of ``segmenter_epochs``, which
may contain duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.defaults import EARLY_STOPPING_PATIENCE
from tallyframe.functions.scalars import is_finite
from tallyframe.operators.ranking import (
    BUCKET_ROWS,
    with_preceding_minimum,
    with_row_number_by_range,
)


@dataclass(frozen=True)
class Monitor:
    """The logged ``metric`` used to compare epochs, and whether higher values are better."""

    metric: str
    maximize: bool

    def value(self) -> Column:
        """Return the metric, or null if it is not finite."""
        return F.when(is_finite(self.metric), F.col(self.metric))

    def cost(self) -> Column:
        """Return ``value``, negated if necessary so that lower is better."""
        return -self.value() if self.maximize else self.value()


DETECTOR_MONITOR = Monitor("map50_95", maximize=True)
SEGMENTER_MONITOR = Monitor("val_loss", maximize=False)


def find_improving_epochs(
    reports: DataFrame, monitor: Monitor = SEGMENTER_MONITOR
) -> DataFrame:
    """Return the epochs that improve on all earlier epochs of their run, with the ``previous_best`` metric."""
    epochs = (
        reports.select(
            "run_id", "epoch_no", monitor.metric, monitor.cost().alias("cost")
        )
        .dropna()
        .distinct()
    )
    bucket = F.expr(f"epoch_no div {BUCKET_ROWS}")
    with_min_cost = with_preceding_minimum(
        epochs, ["run_id"], bucket, ["epoch_no"], "cost", "least"
    )
    previous_best = f"{'-' if monitor.maximize else ''}least AS previous_best"
    improving = with_min_cost.filter("least IS NULL OR cost < least")
    return improving.selectExpr("run_id", "epoch_no", monitor.metric, previous_best)


def find_stalled_runs(
    epochs: DataFrame,
    patience: int = EARLY_STOPPING_PATIENCE,
    monitor: Monitor = DETECTOR_MONITOR,
) -> DataFrame:
    """Find where each run first goes ``patience`` epochs without improvement, and its best epoch up to that point."""
    running_best = F.min(_epoch_sort_key(monitor, monitor)).over(
        Window.partitionBy("run_id").orderBy("epoch")
    )
    return _find_early_stops(
        epochs.select("run_id", "epoch", running_best.alias("best")),
        ["run_id"],
        patience,
    ).selectExpr(
        "run_id",
        "stop_epoch",
        "best.epoch AS best_epoch_no",
        f"best.score AS best_{monitor.metric}",
    )


def best_epoch(
    epochs: DataFrame,
    reports: DataFrame,
    detector_monitor: Monitor = DETECTOR_MONITOR,
    segmenter_monitor: Monitor = SEGMENTER_MONITOR,
) -> DataFrame:
    """Return each run's best epoch (the earliest on a tie) and the run's rank within its model kind as ``place``."""

    def select_best_epochs(
        log: DataFrame, model_kind: str, monitor: Monitor
    ) -> DataFrame:
        per_run = log.groupBy("run_id").agg(
            F.min(_epoch_sort_key(monitor, monitor)).alias("best")
        )
        return per_run.filter("best IS NOT NULL").selectExpr(
            f"'{model_kind}' AS model_kind", "run_id", "best.*"
        )

    detectors = select_best_epochs(epochs, "detector", detector_monitor)
    segmenters = select_best_epochs(
        reports.withColumnRenamed("epoch_no", "epoch"), "segmenter", segmenter_monitor
    )
    return with_row_number_by_range(
        detectors.unionByName(segmenters), ["model_kind"], ["cost", "run_id"], "place"
    ).drop("cost")


def replay_checkpoints(
    log: DataFrame,
    monitors: Sequence[Monitor],
    score_monitor: Monitor,
    patience: int = EARLY_STOPPING_PATIENCE,
) -> DataFrame:
    """Simulate checkpointing and early stopping for each run under each of ``monitors``.

    ``log`` has one row per ``run_id`` and ``epoch``. Each result row has the ``checkpoint_epoch``, its ``score`` under
    ``score_monitor``, the ``stop_epoch`` if any, the number of ``saves`` up to it and the ``epochs_spared`` after it.
    """
    keys = ["run_id", "metric"]
    sort_keys = (
        F.struct(
            F.lit(monitor.metric).alias("metric"),
            _epoch_sort_key(monitor, score_monitor).alias("own"),
        )
        for monitor in monitors
    )
    exploded = log.select("run_id", "epoch", F.inline(F.array(*sort_keys)))
    with_previous_best = with_preceding_minimum(
        exploded, keys, F.expr(f"epoch div {BUCKET_ROWS}"), ["epoch"], "own", "earlier"
    )
    running_best = with_previous_best.select(
        *keys, "epoch", F.least("own", "earlier").alias("best")
    )
    result_exprs = ("best.epoch AS checkpoint_epoch", "best.score", "stop_epoch")
    early_stops = _find_early_stops(running_best, keys, patience).selectExpr(
        *keys, *result_exprs
    )
    return (
        running_best.join(early_stops, keys)
        .groupBy(early_stops.columns)
        .agg(
            F.expr(
                "count_if(epoch = best.epoch AND epoch <= checkpoint_epoch) AS saves"
            ),
            F.expr("count_if(epoch > stop_epoch) AS epochs_spared"),
        )
    )


def _epoch_sort_key(monitor: Monitor, score_monitor: Monitor) -> Column:
    """Build a struct that sorts the best epoch first, the earliest on a tie; null without a finite metric."""
    sort_key = F.struct(
        monitor.cost().alias("cost"), "epoch", score_monitor.value().alias("score")
    )
    return F.when(is_finite(monitor.metric), sort_key)


def _find_early_stops(epochs: DataFrame, keys: list[str], patience: int) -> DataFrame:
    """Given the running ``best`` per epoch, return the ``stop_epoch`` and the ``best`` at that epoch or at the end."""
    return (
        epochs.filter("best IS NOT NULL")
        .withColumn(
            "stalled",
            F.expr(f"IF(bigint(epoch) - best.epoch >= {patience}, epoch, NULL)"),
        )
        .groupBy(keys)
        .agg(
            F.expr("min(stalled) AS stop_epoch"),
            F.expr("nvl(min_by(best, stalled), min(best)) AS best"),
        )
    )


def summarize_runs(epochs: DataFrame) -> DataFrame:
    """Return each run's length, fastest and slowest epoch durations, and final validation losses."""
    losses = ("val_box_loss", "val_class_loss", "val_dfl_loss")
    epoch_window = Window.partitionBy("run_id").orderBy("epoch")
    start_seconds = F.when(F.col("epoch") == 1, 0).when(
        F.lag("epoch").over(epoch_window) == F.col("epoch") - 1,
        F.lag("seconds").over(epoch_window),
    )
    return (
        epochs.withColumn("duration", F.col("seconds") - start_seconds)
        .groupBy("run_id")
        .agg(
            F.expr("count(*) AS epochs"),
            F.expr("max(epoch) AS last_epoch"),
            F.expr("max_by(seconds, epoch) AS total_seconds"),
            F.expr("min(duration) AS fastest_seconds"),
            F.expr("max(duration) AS slowest_seconds"),
            *(F.expr(f"max_by({loss}, epoch) AS {loss}") for loss in losses),
        )
    )
