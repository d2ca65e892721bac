"""Jobs that export and analyze training run histories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.defaults import EARLY_STOPPING_PATIENCE
from tallyframe.operators.groups import union_all
from tallyframe.operators.runs import (
    DETECTOR_MONITOR,
    SEGMENTER_MONITOR,
    Monitor,
    replay_checkpoints,
)
from tallyframe.runtime import materialize
from tallyframe.sources.logs import read_training_logs
from tallyframe.sources.sinks import write_csv, write_table

# Maps each exported column to its CSV header.
HISTORY_HEADERS = {
    "run_id": "run_id",
    "epoch": "Epoch",
    "box_loss": "Box Loss",
    "class_loss": "Class Loss",
    "dfl_loss": "DFL Loss",
    "box_precision": "Precision",
    "box_recall": "Recall",
    "map50": "mAP50",
    "map50_95": "mAP50-95",
}

# All logged metrics that are suitable for checkpoint selection.
DETECTOR_MONITORS = (
    *(
        Monitor(metric, maximize=True)
        for metric in ("box_precision", "box_recall", "map50", "map50_95")
    ),
    *(
        Monitor(metric, maximize=False)
        for metric in ("val_box_loss", "val_class_loss", "val_dfl_loss")
    ),
)
SEGMENTER_MONITORS = (
    Monitor("val_accuracy", maximize=True),
    Monitor("val_loss", maximize=False),
)


def export_training_metrics(logs: DataFrame, target: str) -> DataFrame:
    """Write the training losses and validation scores of every epoch to ``history`` as CSV.

    If the logs were read from files, ``runs`` maps each ``run_id`` to its source file.
    """
    if "run_path" in logs.columns:
        write_csv(logs.select("run_id", "run_path"), f"{target}/runs")
    history = read_training_logs(logs).select(*HISTORY_HEADERS)
    return write_csv(history.toDF(*HISTORY_HEADERS.values()), f"{target}/history").toDF(
        *HISTORY_HEADERS
    )


def compare_checkpoint_rules(
    logs: DataFrame,
    reports: DataFrame,
    target: str,
    detector_monitors: Sequence[Monitor] = DETECTOR_MONITORS,
    segmenter_monitors: Sequence[Monitor] = SEGMENTER_MONITORS,
    patience: int = EARLY_STOPPING_PATIENCE,
) -> DataFrame:
    """Return the mean checkpoint score and the epochs saved by early stopping for each monitored metric.

    Detector checkpoints are scored by mAP50-95 and segmenter checkpoints by validation loss.
    Each run's selected checkpoint and stop epoch for each metric are written to ``checkpoints``.
    """
    distinct_reports = reports.withColumnRenamed("epoch_no", "epoch").dropDuplicates(
        ["run_id", "epoch"]
    )
    inputs_by_kind = {
        "detector": (read_training_logs(logs), detector_monitors, DETECTOR_MONITOR),
        "segmenter": (distinct_reports, segmenter_monitors, SEGMENTER_MONITOR),
    }
    replays = union_all(
        replay_checkpoints(
            materialize(log), monitors, score_monitor, patience
        ).withColumn("model_kind", F.lit(kind))
        for kind, (log, monitors, score_monitor) in inputs_by_kind.items()
        if monitors
    )
    count_exprs = {
        "runs": "count(*)",
        "stopped_runs": "count(stop_epoch)",
        "saves": "sum(saves)",
    }
    count_exprs["epochs_spared"] = "sum(epochs_spared)"
    totals = (
        write_table(replays, f"{target}/checkpoints")
        .groupBy("model_kind", "metric")
        .agg(
            *(F.expr(f"{expr} AS {name}") for name, expr in count_exprs.items()),
            F.expr("avg(score) AS mean_score"),
        )
    )
    rules = [
        (kind, monitor.metric)
        for kind, (_, monitors, _) in inputs_by_kind.items()
        for monitor in monitors
    ]
    rules_df = logs.sparkSession.createDataFrame(
        rules, "model_kind string, metric string"
    )
    return rules_df.join(totals, rules_df.columns, "left").fillna(0, list(count_exprs))
