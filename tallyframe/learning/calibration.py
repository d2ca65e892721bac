"""Calibrate model confidence to the probability that a box is a true positive, using Platt scaling (Platt, 1999)."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallyframe.defaults import MATCH_IOU_THRESHOLDS
from tallyframe.functions import paths
from tallyframe.operators.detections import filter_valid_boxes
from tallyframe.operators.matching import get_labelled_calls, match_detections
from tallyframe.runtime import materialize
from tallyframe.sources.sinks import write_table

_MAX_ITERATIONS = 200

# Newton's method converges quadratically, so after a step this small the remaining error is negligible.
_STEP_TOLERANCE = 1e-6

_CURVE_SCHEMA = pa.schema(
    {"model_name": pa.string(), "intercept": pa.float64(), "slope": pa.float64()}
)
_LOGIT_SQL = "(intercept + slope * conf)"
_PROBABILITY_SQL = f"1 / (1 + exp(-{_LOGIT_SQL}))"


def calibrate_confidence(
    calls: DataFrame,
    detections: DataFrame,
    files: DataFrame,
    label_files: DataFrame,
    output_path: str,
) -> DataFrame:
    """Fit a logistic curve per model on the train split and write it to ``curves`` with its validation Brier score.

    A box is a true positive if it is matched at IoU 0.50. No curve is fitted for a model whose training
    boxes are all true positives or all false positives.
    """
    labelled_calls = get_labelled_calls(
        calls, files.filter(paths.in_split(("train", "valid"))), label_files
    )
    outcomes = materialize(
        match_detections(
            labelled_calls,
            filter_valid_boxes(detections, truncate=False),
            MATCH_IOU_THRESHOLDS[:1],
        )
        .filter("box_no IS NOT NULL")
        .groupBy("model_name", F.expr("top_folder = 'train' AS trains"), "conf")
        .agg(F.expr("count(*) AS boxes"), F.expr("sum(hits) AS hits"))
    )
    squared_error = f"hits * pow(1 - {_PROBABILITY_SQL}, 2) + (boxes - hits) * pow({_PROBABILITY_SQL}, 2)"
    curves = (
        outcomes.join(fit_curves(outcomes.filter("trains")), "model_name", "left")
        .groupBy("model_name")
        .agg(
            F.expr("sum(IF(trains, boxes, 0)) AS train_boxes"),
            F.expr("sum(IF(trains, 0, boxes)) AS valid_boxes"),
            F.expr("max(intercept) AS intercept"),
            F.expr("max(slope) AS slope"),
            F.expr(
                f"sum(IF(trains, NULL, {squared_error})) / sum(IF(trains, NULL, boxes)) AS valid_brier"
            ),
        )
    )
    return write_table(curves.filter("train_boxes > 0"), f"{output_path}/curves")


def load_curves(spark: SparkSession, path: str) -> DataFrame:
    """Load the curves saved by ``calibrate_confidence``."""
    return spark.read.parquet(f"{path}/curves").select(_CURVE_SCHEMA.names)


def with_match_probability(boxes: DataFrame, curves: DataFrame) -> DataFrame:
    """Add the calibrated probability as ``chance``, joining on ``model_name``. It is null if the model has no curve."""
    return boxes.join(curves, "model_name", "left").selectExpr(
        *boxes.columns, f"{_PROBABILITY_SQL} AS chance"
    )


@dataclass
class _NewtonSolver:
    """Newton's method with step halving, minimizing the log loss plus an L2 penalty of half the squared slope."""

    point: np.ndarray
    step: np.ndarray = field(default_factory=lambda: np.zeros(2))
    loss: float = np.inf
    done: bool = False

    def advance(self, sums: Row) -> None:
        candidate = self.point + self.step
        loss = sums.loss + candidate[1] ** 2 / 2
        if loss > self.loss * (1 + 1e-10):
            self.step = self.step / 2
            return
        gradient = [sums.residual, sums.residual_conf + candidate[1]]
        hessian = [
            [sums.weight, sums.weight_conf],
            [sums.weight_conf, sums.weight_conf_conf + 1],
        ]
        self.point, self.loss, self.step = (
            candidate,
            loss,
            -np.linalg.lstsq(hessian, gradient, rcond=None)[0],
        )
        self.done = abs(self.step).max() < _STEP_TOLERANCE and -(
            self.step @ gradient
        ) < _STEP_TOLERANCE**2 * (1 + loss)


def fit_curves(outcomes: DataFrame) -> DataFrame:
    """Fit ``intercept`` and ``slope`` per model from its ``boxes`` and ``hits`` counts at each ``conf``.

    Each iteration runs a single aggregation across all models and collects six sums per model.
    """
    rates = (
        outcomes.groupBy("model_name")
        .agg(F.expr("sum(hits) / sum(boxes) AS rate"))
        .filter("rate > 0 AND rate < 1")
    )
    solvers = {
        name: _NewtonSolver(np.array([np.log(rate / (1 - rate)), 0]))
        for name, rate in rates.collect()
    }

    def build_curves(names: list[str]) -> DataFrame:
        rows = [
            dict(
                zip(
                    _CURVE_SCHEMA.names,
                    [name, *(solvers[name].point + solvers[name].step)],
                )
            )
            for name in names
        ]
        return outcomes.sparkSession.createDataFrame(
            pa.Table.from_pylist(rows, _CURVE_SCHEMA)
        )

    residual = "(boxes * chance - hits)"
    weight = "(boxes * chance * (1 - chance))"
    terms = {
        "loss": f"boxes * (greatest({_LOGIT_SQL}, 0) + log1p(exp(-abs({_LOGIT_SQL})))) - hits * {_LOGIT_SQL}",
        "residual": residual,
        "residual_conf": f"{residual} * conf",
        "weight": weight,
        "weight_conf": f"{weight} * conf",
        "weight_conf_conf": f"{weight} * conf * conf",
    }
    agg_exprs = [F.expr(f"sum({term}) AS {name}") for name, term in terms.items()]
    for _ in range(_MAX_ITERATIONS):
        unconverged = [name for name, solver in solvers.items() if not solver.done]
        if not unconverged:
            return build_curves(list(solvers))
        predictions = outcomes.join(build_curves(unconverged), "model_name").selectExpr(
            "*", f"{_PROBABILITY_SQL} AS chance"
        )
        for sums in predictions.groupBy("model_name").agg(*agg_exprs).collect():
            solvers[sums.model_name].advance(sums)
    raise RuntimeError(f"The calibration did not converge in {_MAX_ITERATIONS} passes.")
