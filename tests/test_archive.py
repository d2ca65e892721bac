"""Tests for the archive of detector calls and boxes, bucketed by ``call_id``."""

import pytest
from pyspark.sql import DataFrameWriter

from tallyframe.operators import accuracy, matching
from tallyframe.operators.detections import filter_valid_boxes
from tallyframe.plans import archive
from tallyframe.runtime import materialize, session_setting
from tallyframe.sources.tables import Tables
from tests.support import assert_same_rows
from tests.test_query_plans import shuffled_columns


@pytest.fixture(scope="module")
def tables(spark, odd):
    return Tables(spark, odd.path)


def build_ground_truth(tables):
    return accuracy.direct_ground_truth(
        tables["image_files"], tables["label_files"], tables["pipe_classes"]
    )


def test_bucketed_join_does_not_shuffle_boxes(spark, tables, tmp_path):
    archive_path = f"{tmp_path}/it's 100% here"
    archive.archive_calls(tables["detector_calls"], tables["detections"], archive_path)
    archived = archive.open_archive(spark, archive_path)
    assert not spark.catalog.listTables(pattern="tallyframe*")
    assert archived.boxes.count() == tables["detections"].distinct().count()
    assert len(archived.boxes.inputFiles()) <= spark.sparkContext.defaultParallelism
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        matches_df = archived.match_detections(
            tables["image_files"], tables["label_files"]
        )
        for result_df in (
            archived.compare_counts(materialize(build_ground_truth(tables))),
            matches_df,
        ):
            assert (
                "Bucketed: true"
                in result_df._jdf.queryExecution().executedPlan().toString()
            )
            assert "image_id" in shuffled_columns(result_df)
            assert not shuffled_columns(result_df) & {
                "box_no",
                "conf",
                "cx",
                "x1",
                "boxes",
                "buf",
                "count",
            }


def test_oversized_calls_are_stored_separately_without_changing_results(
    tables, tmp_path
):
    detector_dfs = tables["detector_calls"], tables["detections"]
    file_dfs = tables["image_files"], tables["label_files"]
    archived = archive.archive_calls(*detector_dfs, str(tmp_path), max_group_rows=8)
    assert archived.boxes.groupBy("call_id").count().filter("count > 8").isEmpty()
    assert_same_rows(
        archived.compare_counts(build_ground_truth(tables)),
        accuracy.compare_counts(*detector_dfs, build_ground_truth(tables)),
    )
    labelled_calls_df = matching.get_labelled_calls(detector_dfs[0], *file_dfs)
    boxes_df = filter_valid_boxes(detector_dfs[1], truncate=False)
    assert_same_rows(
        archived.match_detections(*file_dfs),
        matching.match_detections(labelled_calls_df, boxes_df),
    )


def test_partially_overwritten_archive_is_rejected(spark, tables, tmp_path):
    archive.archive_calls(tables["detector_calls"], tables["detections"], str(tmp_path))
    failing_df = tables["detections"].selectExpr(
        "* EXCEPT (conf)", "float(raise_error('disk full')) AS conf"
    )
    with pytest.raises(Exception, match="disk full"):
        archive.archive_calls(tables["detector_calls"], failing_df, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="not written to its end"):
        archive.open_archive(spark, str(tmp_path))


def generate_detector_calls(spark, n_calls, boxes_per_call):
    """Return synthetic ``detector_calls`` and ``detections`` DataFrames of the given size."""
    call_exprs = (
        "'model' AS model_name",
        "timestamp_seconds(id) AS called_at",
        "64 AS img_width",
        "64 AS img_height",
    )
    box_exprs = (
        f"int(id % {boxes_per_call}) AS box_no",
        "call_id AS image_id",
        "0L AS class_id",
        "0.5F AS conf",
    )
    coord_exprs = (f"8F AS {name}" for name in ("cx", "cy", "w", "h"))
    return (
        spark.range(n_calls).selectExpr("id AS call_id", "id AS image_id", *call_exprs),
        spark.range(n_calls * boxes_per_call).selectExpr(
            f"id div {boxes_per_call} AS call_id", *box_exprs, *coord_exprs
        ),
    )


@pytest.mark.parametrize(("calls", "boxes_per_call"), [(3_000, 400), (70_000, 1)])
def test_bucket_size_stays_bounded_as_input_grows(
    spark, tmp_path, monkeypatch, calls, boxes_per_call
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    archived = archive.archive_calls(
        *generate_detector_calls(spark, calls, boxes_per_call), str(tmp_path)
    )
    for df, total_rows, max_rows in (
        (archived.calls, calls, 20_000),
        (archived.boxes, calls * boxes_per_call, 500_000),
    ):
        rows_per_file = [
            row["count"]
            for row in df.selectExpr("input_file_name() AS file")
            .groupBy("file")
            .count()
            .collect()
        ]
        assert sum(rows_per_file) == total_rows
        assert max(rows_per_file) <= max_rows


def test_removes_duplicates_without_hash_aggregation(spark, tmp_path, monkeypatch):
    plans = []
    original_save = DataFrameWriter.saveAsTable

    def capture_plan_and_save(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_save(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "saveAsTable", capture_plan_and_save)
    calls_df, boxes_df = generate_detector_calls(spark, 20, 5)
    archived = archive.archive_calls(
        calls_df.union(calls_df),
        boxes_df.union(boxes_df.filter("box_no <> 2")),
        str(tmp_path),
    )
    assert_same_rows(archived.calls, calls_df)
    assert_same_rows(archived.boxes, boxes_df)
    assert [(plan.count("Exchange"), plan.count("Aggregate")) for plan in plans] == [
        (1, 0)
    ] * 2
