"""Tests that streaming results are correct and unaffected by micro-batch boundaries, restarts and replays."""

import time
from collections import Counter, defaultdict

import pytest
from pyspark.errors import StreamingQueryException

from tallyframe.models.colour import ColourDetector
from tallyframe.models.learned import RegionDetector
from tallyframe.operators.accuracy import direct_ground_truth
from tallyframe.queries import files_sql, streams, streams_sql
from tallyframe.sources.sinks import BatchTable
from tallyframe.sources.tables import Tables
from tallyframe.sources.topics import ResponseFileSink
from tallyframe.streaming import calls, requests, training
from tests import by_hand
from tests.support import assert_same_rows

RESPONSE_COLUMNS = ["msg_partition", "msg_offset", "request_id", "status", "total_pipe"]


def answers(records):
    """Return the expected (partition, offset, request ID, status, count, error cause) of each request record."""
    responses = [
        (record, by_hand.expected_response(record.msg_value)) for record in records
    ]
    return [
        (r.msg_partition, r.msg_offset, by_hand.request_id(r), *response)
        for r, response in responses
        if response
    ]


def expected_hourly_totals(folder):
    totals = defaultdict(Counter)
    for record in folder.records():
        status, count, _ = by_hand.expected_response(record.msg_value) or (
            "dropped",
            None,
            None,
        )
        hour = record.sent_at.replace(minute=0, second=0, microsecond=0)
        totals[hour].update({"all": 1, status: 1, "pipes": count or 0})
    return [
        (hour, *(n[name] for name in ("all", "dropped", "success", "error", "pipes")))
        for hour, n in totals.items()
    ]


def expected_latest_responses(folder):
    latest, attempts = {}, Counter()
    for r in sorted(
        folder.records(), key=lambda r: (r.sent_at, r.msg_partition, r.msg_offset)
    ):
        if response := by_hand.expected_response(r.msg_value):
            latest[by_hand.request_id(r)] = (
                r.msg_partition,
                r.msg_offset,
                r.sent_at,
                *response[:2],
            )
            attempts[by_hand.request_id(r)] += 1
    return [(key, *row, attempts[key]) for key, row in latest.items()]


def expected_enhancement_progress(folder):
    eligible = {
        row["image_id"]
        for row in folder.sql(files_sql.FILES_PER_JOB_SQL).to_pylist()
        if row["for_enhancement"]
    }
    rows_by_split = defaultdict(list)
    images = folder.pictures()
    for row in folder["image_files"]:
        if row.image_id in eligible:
            rows_by_split[row.dataset, row.file_path.split("/")[0]].append(row)
    for key, rows in rows_by_split.items():
        sums = [
            sum(by_hand.flat(by_hand.edges(images[row.image_id])))
            for row in rows
            if row.image_id in images
        ]
        yield *key, len(sums), len(rows) - len(sums), sum(sums), max(
            row.modified_at for row in rows
        )


def test_count_stream(spark, folder):
    responses_df = streams.count_stream(spark, folder.path).selectExpr(
        *RESPONSE_COLUMNS, "length(error_message) > 0"
    )
    assert_same_rows(
        responses_df,
        [(*row[:5], row[5] and True) for row in answers(folder["count_requests"])],
    )


def test_isolate_failures(spark, folder):
    expected = [
        (*row[:3], row[5]) for row in answers(folder["count_requests"]) if row[5]
    ]
    assert_same_rows(streams.isolate_failures(spark, folder.path), expected)


def test_stream_hourly_totals(spark, folder):
    assert_same_rows(
        streams.stream_hourly_totals(spark, folder.path), expected_hourly_totals(folder)
    )


def test_stream_upsert_responses(spark, folder):
    assert_same_rows(
        streams.stream_upsert_responses(spark, folder.path),
        expected_latest_responses(folder),
    )


def test_stream_enhance_images(spark, folder):
    assert_same_rows(
        streams.stream_enhance_images(spark, folder.path),
        expected_enhancement_progress(folder),
    )


def bind_request_job(job, sink):
    return lambda df, checkpoint: job(
        df, sink, checkpoint, ColourDetector(), drain=True
    )


def test_responses_are_written_exactly_once_across_restarts(
    spark, odd, tmp_path, run_with_restarts
):
    sink = ResponseFileSink(f"{tmp_path}/out")
    run_with_restarts("count_requests", bind_request_job(requests.count_stream, sink))
    assert_same_rows(
        sink.read(spark).select(RESPONSE_COLUMNS),
        [row[:5] for row in answers(odd["count_requests"])],
    )
    for row in sink.read(spark).collect():
        assert time.strptime(row.processed_time, "%Y-%m-%d %H:%M:%S")
        assert (row.out_image is None) == (row.status == "error")


def test_requests_are_routed_exactly_once_across_restarts(
    spark, odd, tmp_path, run_with_restarts
):
    table = requests.routed_requests_table(spark, f"{tmp_path}/out")
    run_with_restarts(
        "count_requests", bind_request_job(requests.isolate_failures, table)
    )
    responses = [
        (record.msg_value, by_hand.expected_response(record.msg_value))
        for record in odd["count_requests"]
    ]
    assert_same_rows(
        table.read().select("msg_value", "status"),
        [(msg, resp[0]) for msg, resp in responses if resp],
    )


def test_hourly_totals_are_correct_across_restarts(
    spark, odd, tmp_path, run_with_restarts
):
    table = requests.hourly_totals_table(spark, f"{tmp_path}/out")
    run_with_restarts(
        "count_requests", bind_request_job(requests.keep_hourly_totals, table)
    )
    assert_same_rows(table.read(), expected_hourly_totals(odd))


def test_latest_responses_are_correct_across_restarts(
    spark, odd, tmp_path, run_with_restarts
):
    table = requests.latest_responses_table(spark, f"{tmp_path}/out")
    run_with_restarts(
        "count_requests", bind_request_job(requests.keep_current_answers, table)
    )
    assert_same_rows(table.read(), expected_latest_responses(odd))


def test_images_are_enhanced_exactly_once_across_restarts(
    spark, odd, tmp_path, run_with_restarts
):
    table = training.edge_maps_table(spark, f"{tmp_path}/out")
    run_with_restarts(
        "image_files",
        lambda df, path: training.enhance_incoming_images(df, table, path, drain=True),
    )
    assert_same_rows(
        training.summarize_enhancement_progress(table.read()),
        expected_enhancement_progress(odd),
    )


def test_latest_counts_are_correct_across_restarts(
    spark, odd, tmp_path, run_with_restarts
):
    boxes_df = Tables(spark, odd.path)["detections"]
    table = calls.latest_counts_table(spark, f"{tmp_path}/out")
    run_with_restarts(
        "detector_calls",
        lambda df, path: calls.maintain_latest_counts(df, boxes_df, table, path, True),
    )
    assert_same_rows(table.read(), odd.sql(streams_sql.LATEST_COUNTS_SQL))


def test_daily_accuracy_is_correct_across_restarts(
    spark, odd, tmp_path, run_with_restarts
):
    tables = Tables(spark, odd.path)
    table = calls.daily_accuracy_table(spark, f"{tmp_path}/out")
    static_dfs = tables["detections"], direct_ground_truth(
        tables["image_files"], tables["label_files"], tables["pipe_classes"]
    )
    run_with_restarts(
        "detector_calls",
        lambda df, path: calls.maintain_daily_accuracy(
            df, *static_dfs, table, path, True
        ),
    )
    assert_same_rows(table.read(), odd.sql(streams_sql.DAILY_ACCURACY_SQL))


def test_best_checkpoints_are_correct_across_restarts(
    spark, odd, tmp_path, run_with_restarts
):
    table = training.best_checkpoints_table(spark, f"{tmp_path}/out")
    run_with_restarts(
        "segmenter_epochs",
        lambda df, path: training.maintain_best_checkpoints(df, table, path, True),
    )
    assert_same_rows(table.read(), odd.sql(streams_sql.BEST_CHECKPOINTS_SQL))


def test_missing_model_fails_the_stream(spark, odd, tmp_path):
    stream_df = Tables(spark, odd.path).stream("count_requests")
    sink = ResponseFileSink(f"{tmp_path}/out")
    model = RegionDetector(f"{tmp_path}/none.npz")
    with pytest.raises(FileNotFoundError, match="none.npz"):
        requests.count_stream(stream_df, sink, f"{tmp_path}/checkpoint", model)
    (tmp_path / "none.npz").write_text("Made up for the test: no weights.")
    with pytest.raises(StreamingQueryException, match="could not be loaded"):
        requests.count_stream(
            stream_df, sink, f"{tmp_path}/checkpoint", model
        ).awaitTermination(60)
    assert sink.read(spark).isEmpty()


def test_sink_error_fails_the_stream(spark, odd, tmp_path):
    class FailingSink:
        def writer(self, responses_df):
            return responses_df.selectExpr(
                "raise_error('no space left')"
            ).writeStream.format("noop")

    stream_df = Tables(spark, odd.path).stream("count_requests")
    with pytest.raises(StreamingQueryException, match="no space left"):
        requests.count_stream(
            stream_df, FailingSink(), f"{tmp_path}/checkpoint", ColourDetector()
        ).awaitTermination(60)


@pytest.mark.parametrize(
    ("combine", "shared"), [((), 4), (["sum(amount) AS amount"], 10)]
)
def test_batch_table_writes_are_idempotent_on_replay(spark, tmp_path, combine, shared):
    table = BatchTable(
        spark, f"{tmp_path}/table", "name string, amount bigint", ["name"], combine
    )
    assert table.read().isEmpty()
    for batch in (0, 1, 1, 2, 2, 3, 4):
        table.write(
            spark.createDataFrame(
                [("shared", batch), (f"own{batch}", 1)], table.schema
            ),
            batch,
        )
    assert_same_rows(
        table.read(), [("shared", shared), *((f"own{batch}", 1) for batch in range(5))]
    )
    assert_same_rows(
        spark.read.parquet(table.path).groupBy("batch_id").count(),
        [(batch, 2) for batch in range(5)],
    )
    with pytest.raises(ValueError, match="another checkpoint"):
        table.write(table.read(), 0)
