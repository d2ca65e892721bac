"""Tests that approximate queries match the exact results within their error bounds."""

import pytest

from tallyframe.operators import metrics
from tallyframe.operators.catalog import create_class_table
from tallyframe.queries import boxes
from tallyframe.queries.boxes_sql import BOXES_CTE
from tallyframe.runtime import materialize
from tests.support import assert_same_rows, to_tuples


@pytest.fixture(params=["odd", "large"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_confidence_quantiles(spark, tables):
    exact = tables.sql(f"""
        WITH {BOXES_CTE}
        SELECT model_name, class_id, list(conf ORDER BY conf)
        FROM sound JOIN detector_calls USING (call_id) GROUP BY ALL
    """)
    groups = {(model, class_id): confs for model, class_id, confs in to_tuples(exact)}
    for model, class_id, count, *quantiles in boxes.approx_confidence_quantiles(
        spark, tables.path
    ).collect():
        confs = groups.pop((model, class_id))
        assert count == len(confs) and quantiles == sorted(quantiles)
        for prob, value in zip((0.05, 0.25, 0.5, 0.75, 0.95), quantiles):
            assert (
                min(
                    abs(rank - prob * count)
                    for rank, conf in enumerate(confs, 1)
                    if conf == value
                )
                <= 0.01 * count + 1
            )
    assert not groups


def test_images_per_class(spark, tables):
    exact = tables.sql(f"""
        WITH {BOXES_CTE}
        SELECT DISTINCT class_id, day, count(*) OVER today, count(DISTINCT b.image_id) OVER today,
               count(DISTINCT b.image_id) OVER (PARTITION BY class_id ORDER BY day)
        FROM counted b
        JOIN (SELECT call_id, make_timestamp(epoch_us(called_at))::DATE AS day FROM detector_calls) USING (call_id)
        WINDOW today AS (PARTITION BY class_id, day)
    """)
    estimates = sorted(to_tuples(boxes.approx_images_per_class(spark, tables.path)))
    for actual, expected in zip(estimates, sorted(to_tuples(exact)), strict=True):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_confidences_below_histogram_resolution_are_ranked_exactly(spark):
    matches = spark.range(200).selectExpr(
        "'m' AS model_name",
        "id AS box_no",
        "id % 2 AS class_id",
        "0.5D + id * 1e-7 AS conf",
        "int((id >= 100) = (class_id = 0)) AS hits",
        "IF(hits = 1, id, NULL) AS line_no",
        "IF(hits = 1, class_id, NULL) AS truth_class_id",
    )
    estimates = metrics.approx_average_precision(
        matches, create_class_table(spark, ["hits first", "hits last"])
    )
    assert_same_rows(estimates.select("class_id", "ap50"), [(0, 1.0), (1, 0.5)])
