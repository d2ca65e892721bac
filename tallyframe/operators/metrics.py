"""Detection metrics computed from the output of ``match_detections``, which each operator scans once.

Results have one row per group and pipe class that has ground-truth boxes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.defaults import BACKGROUND, MATCH_IOU_THRESHOLDS
from tallyframe.operators.catalog import foreground_classes
from tallyframe.operators.matching import match_detections
from tallyframe.operators.ranking import BUCKET_ROWS, with_running_sums
from tallyframe.runtime import broadcast_if_small, materialize_summary, materialize

FOLDER_KEYS = ("model_name", "top_folder")

# Precision is averaged over the recall levels 0, 1/100, ..., 1.
_RECALL_STEPS = 100

_HISTOGRAM_BINS = 4096


def _aggregate_matches(
    matches: DataFrame, by: Sequence[Column | str], num_thresholds: int = 1
) -> DataFrame:
    """Count ``truths``, ``boxes`` and true positives per threshold (``hits_0``, ...) for each group and class."""
    return matches.groupBy(
        *by, F.expr("nvl(class_id, truth_class_id) AS class_id")
    ).agg(
        F.expr("count(line_no) AS truths"),
        F.expr("count(box_no) AS boxes"),
        *(F.expr(f"sum(getbit(hits, {i})) AS hits_{i}") for i in range(num_thresholds)),
    )


def _compute_class_totals(
    counts: DataFrame, keys: list[str], classes: DataFrame
) -> DataFrame:
    sums = map(
        F.expr, ["sum(truths) AS truths", "sum(boxes) AS boxes", "sum(hits_0) AS hits"]
    )
    return (
        counts.groupBy(keys)
        .agg(*sums)
        .filter("truths > 0")
        .join(foreground_classes(classes), "class_id")
    )


def _with_totals(
    counts: DataFrame, totals: DataFrame, num_groups: int, keys: list[str]
) -> DataFrame:
    """Keep rows with detections and add ``group_truths`` and ``group_boxes`` from ``totals`` (``num_groups`` rows)."""
    group_sizes = totals.selectExpr(
        *keys, "truths AS group_truths", "boxes AS group_boxes"
    )
    return counts.filter("boxes > 0").join(
        broadcast_if_small(group_sizes, num_groups), keys
    )


def _with_macro_average(
    per_class: DataFrame,
    by: Sequence[str],
    sum_columns: Sequence[str],
    mean_columns: Sequence[str],
) -> DataFrame:
    """Return the per-class rows plus an ``all`` row per group, with summed counts and unweighted means."""
    return (
        per_class.groupingSets(
            [[*by, "class_id", "class_name"], by], *by, "class_id", "class_name"
        )
        .agg(
            *(F.sum(name).alias(name) for name in sum_columns),
            *(F.avg(name).alias(name) for name in mean_columns),
        )
        .fillna("all", ["class_name"])
        .drop("class_id")
    )


def precision_recall(
    matches: DataFrame, classes: DataFrame, by: Sequence[str] = FOLDER_KEYS
) -> DataFrame:
    """Compute precision and recall at the first IoU threshold."""
    per_class = _compute_class_totals(
        _aggregate_matches(matches, by), [*by, "class_id"], classes
    ).selectExpr(
        "*",
        "nvl(try_divide(hits, boxes), 0) AS box_precision",
        "hits / truths AS box_recall",
    )
    return _with_macro_average(
        per_class, by, ["truths", "boxes", "hits"], ["box_precision", "box_recall"]
    )


def mean_average_precision(
    matches: DataFrame, classes: DataFrame, by: Sequence[str] = FOLDER_KEYS
) -> DataFrame:
    """Compute exact average precision at IoU 0.50 and averaged over IoU 0.50 to 0.95."""
    keys = [*by, "class_id"]
    num_thresholds = len(MATCH_IOU_THRESHOLDS)
    counts_by_conf = materialize(
        _aggregate_matches(matches, [*by, "conf"], num_thresholds)
    )
    totals, num_groups = materialize_summary(
        _compute_class_totals(counts_by_conf, keys, classes)
    )
    per_class = (
        _exact_average_precision(
            _with_totals(counts_by_conf, totals, num_groups, keys), keys, num_thresholds
        )
        .groupBy(keys)
        .agg(
            F.expr("sum(IF(curve = 0, ap, 0)) AS ap50"),
            F.expr(f"sum(ap) / {num_thresholds} AS ap50_95"),
        )
    )
    class_metrics = totals.join(per_class, keys, "left").fillna(0, ["ap50", "ap50_95"])
    return _with_macro_average(class_metrics, by, ["truths"], ["ap50", "ap50_95"])


def _exact_average_precision(
    counts_by_conf: DataFrame, keys: list[str], num_thresholds: int
) -> DataFrame:
    """Compute ``ap`` per ``curve``, using one point per distinct confidence so that ties are counted together."""
    hit_columns = [f"hits_{i}" for i in range(num_thresholds)]
    sum_columns = {f"all_{name}": name for name in ["boxes", *hit_columns]}
    bucket = F.expr(f"-floor(double(conf) * (group_boxes div {BUCKET_ROWS}))")
    cumulative = with_running_sums(
        counts_by_conf, keys, bucket, [F.desc("conf")], sum_columns
    )
    true_positives_sql = ", ".join(
        f"IF({name} > 0, all_{name}, NULL)" for name in hit_columns
    )
    points = cumulative.selectExpr(
        "*",
        "all_boxes AS shown",
        f"posexplode(array({true_positives_sql})) AS (curve, found)",
    )
    return _area_under_pr_curve(points, keys)


def _area_under_pr_curve(points: DataFrame, keys: list[str]) -> DataFrame:
    """Compute interpolated AP per ``curve`` from cumulative true positives (``found``) and detections (``shown``)."""
    recall_window = Window.partitionBy(*keys, "curve").orderBy(F.desc("recall_step"))
    return (
        points.filter("found > 0")
        .groupBy(
            *keys,
            "curve",
            F.expr(f"{_RECALL_STEPS} * found div group_truths AS recall_step"),
        )
        .agg(F.expr("max(found / shown) AS precision"))
        .withColumn("best", F.max("precision").over(recall_window))
        .withColumn("next_step", F.lead("recall_step", 1, -1).over(recall_window))
        .groupBy(*keys, "curve")
        .agg(
            F.expr(f"sum(best * (recall_step - next_step)) / {_RECALL_STEPS + 1} AS ap")
        )
    )


def approx_average_precision(
    matches: DataFrame,
    classes: DataFrame,
    by: Sequence[str] = ("model_name",),
    max_error: float = 0.01,
) -> DataFrame:
    """Estimate average precision at the first threshold, within ``max_error``, from a confidence histogram.

    Ranking each bin's true positives last or first gives a lower and an upper bound. Groups whose bounds are
    too far apart are rescanned and computed exactly.
    """
    keys = [*by, "class_id"]
    histogram = materialize(
        _aggregate_matches(
            matches,
            [*by, F.expr(f"width_bucket(conf, 0, 1, {_HISTOGRAM_BINS}) AS bin")],
        )
    )
    totals, num_groups = materialize_summary(
        _compute_class_totals(histogram, keys, classes)
    )
    bin_window = Window.partitionBy(keys).orderBy(F.desc("bin"))
    points = (
        _with_totals(histogram, totals, num_groups, keys)
        .withColumns(
            {
                "found": F.sum("hits_0").over(bin_window),
                "through": F.sum("boxes").over(bin_window),
            }
        )
        .selectExpr(
            "*",
            "posexplode(array(through, through - boxes + hits_0)) AS (curve, shown)",
        )
    )
    bounds = materialize(
        _area_under_pr_curve(points, keys)
        .groupBy(keys)
        .agg(
            F.expr("avg(ap) AS ap"),
            F.expr(f"(max(ap) - min(ap)) / 2 < {max_error} AS close"),
        )
    )
    estimates = bounds.filter("close").drop("close")
    imprecise_groups = bounds.filter("NOT close")
    if not imprecise_groups.isEmpty():
        counts_by_conf = materialize(
            _aggregate_matches(
                matches.join(imprecise_groups, keys, "semi"), [*by, "conf"]
            )
        )
        exact_ap = _exact_average_precision(
            _with_totals(counts_by_conf, totals, num_groups, keys), keys, 1
        )
        estimates = estimates.unionByName(exact_ap.drop("curve"))
    return totals.join(estimates, keys, "left").selectExpr(
        *keys, "truths", "boxes", "hits", "nvl(ap, 0) AS ap50"
    )


def confusion_matrix(
    labelled_calls: DataFrame, boxes: DataFrame, classes: DataFrame
) -> DataFrame:
    """Count cases per model, true class and predicted class, using class-agnostic matching at IoU 0.50.

    Only known foreground classes are included. Unmatched detections (false positives) and unmatched ground-truth
    boxes (false negatives) are paired with ``background``.
    """
    known_classes = foreground_classes(classes)
    labelled_calls = labelled_calls.withColumn(
        "kinds", known_classes.selectExpr("collect_list(class_id)").scalar()
    ).selectExpr(
        "call_id",
        "model_name",
        "filter(truths, box -> array_contains(kinds, box.class_id)) AS truths",
    )
    return (
        match_detections(
            labelled_calls,
            boxes.join(known_classes, "class_id", "semi"),
            MATCH_IOU_THRESHOLDS[:1],
            by_class=False,
        )
        .groupBy("model_name", "truth_class_id", "class_id")
        .agg(F.expr("count(*) AS cases"))
        .join(
            known_classes.toDF("truth_class_id", "true_class"), "truth_class_id", "left"
        )
        .join(known_classes.toDF("class_id", "predicted_class"), "class_id", "left")
        .select("model_name", "true_class", "predicted_class", "cases")
        .fillna(BACKGROUND, ["true_class", "predicted_class"])
    )
