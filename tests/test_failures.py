"""Tests for model failures, out-of-memory errors and replay of failed requests. All requests are synthetic."""

import json
import random
import struct
import weakref
import zlib
from base64 import b64encode

import numpy as np
import pytest

from tallyframe.kernels.codec import PngCodec
from tallyframe.models.base import Detections, Detector, ModelUnavailableError
from tallyframe.models.colour import ColourDetector
from tallyframe.operators.batching import bisect_on_failure, batch_by_cost
from tallyframe.operators.inference import detect_objects
from tallyframe.operators.messages import process_requests
from tallyframe.sources.tables import SCHEMAS, Tables
from tallyframe.sources.topics import ResponseFileSink
from tallyframe.streaming import requests
from tallyframe.streaming.retries import (
    Journal,
    answer_into_journal,
    get_latest_responses,
    publish_responses,
    replay_failures,
)
from tests import by_hand, made_up
from tests.support import Folder, assert_same_rows
from tests.test_streams import RESPONSE_COLUMNS

FINAL_COLUMNS = [
    "msg_partition",
    "msg_offset",
    "request_id",
    "first_outcome",
    "attempts",
    "status",
    "total_pipe",
]


def make_stub_detector(predict):
    class StubDetector(Detector):
        def load(self):
            return predict

    return StubDetector()


def make_failing_detector(should_fail):
    """Return a detector that fails the whole batch if ``should_fail(width, height)`` is true for any image."""

    def predict(images):
        if any(should_fail(image.shape[1], len(image)) for image in images):
            raise ValueError("no good")
        return ColourDetector().load()(images)

    return make_stub_detector(predict)


def expected_after_replay(folder, should_fail=lambda width, height: height > width):
    """Yield the expected ``FINAL_COLUMNS`` values for each request that gets a response."""
    for record in folder["count_requests"]:
        if response := by_hand.expected_response(record.msg_value):
            status, count, cause = response
            content = by_hand.payload(
                by_hand.parse_request(record.msg_value)[1], strip_header=False
            )
            failed = not cause and should_fail(*by_hand.size(by_hand.decode(content)))
            attempt_info = ("model_error", 2) if failed else (cause or "success", 1)
            yield record.msg_partition, record.msg_offset, by_hand.request_id(
                record
            ), *attempt_info, status, count


def expected_first_responses(folder, should_fail):
    return [
        (*row[:3], *(row[5:] if row[4] == 1 else ("error", None)))
        for row in expected_after_replay(folder, should_fail)
    ]


def build_request_records(encoded_images):
    payloads = (
        json.dumps({"image": b64encode(content).decode()}) for content in encoded_images
    )
    return [
        (offset, 0, None, made_up.START_TIME, payload.encode())
        for offset, payload in enumerate(payloads)
    ]


def create_requests_with_widths(spark, widths):
    """Return a single-partition DataFrame with one image request for each width."""
    records = build_request_records(
        made_up.bmp([[(0, 0, 0)] * width]) for width in widths
    )
    return spark.createDataFrame(records, SCHEMAS["count_requests"]).coalesce(1)


@pytest.fixture
def is_odd():
    return lambda width, height: width % 2 == 1


def test_bisection_isolates_only_the_failing_rows():
    def process_batch(rows):
        calls.append(len(rows))
        return ({"inverse": 1 / value} for (value,) in rows)

    rng, calls = random.Random(0), []
    for values in ([rng.randrange(3) for _ in range(size)] for size in range(20)):
        expected = [
            (
                {"inverse": 1 / n}
                if n
                else {"failure": "ZeroDivisionError: division by zero"}
            )
            for n in values
        ]
        assert bisect_on_failure(process_batch)(list(zip(values))) == expected
    for values, n_calls in (([1] * 64, 1), (range(64), 13)):
        calls.clear()
        bisect_on_failure(process_batch)(list(zip(values)))
        assert len(calls) == n_calls


def test_batch_by_cost_respects_the_budget():
    batches = [
        list(batch)
        for batch in batch_by_cost([3, 4, 4, 30, 1, 9, 10, 2], lambda cost: cost, 10)
    ]
    assert batches == [[3, 4], [4], [30], [1, 9], [10], [2]]


def test_each_failure_mode_affects_only_the_offending_image(spark):
    def predict(images):
        for width in (image.shape[1] for image in images):
            if width == 2:
                raise MemoryError
            if width == 3:
                raise KeyError("\ud800")
            detections = Detections(
                [0], [0.5], [[0, 0, 1]] if width == 4 else [[0, 0, 1, 1]]
            )
            yield from [detections] * {5: 0, 6: 3}.get(width, 1)

    class FailingCodec(PngCodec):
        def decode(self, content):
            if content[18] == 7:
                raise MemoryError
            return super().decode(content)

        def encode(self, pixels):
            return super().encode(None if pixels.shape[1] == 8 else pixels)

    widths = [1, 2, 3, 1, 4, 5, 6, 1, 7, 8, 1]
    responses = process_requests(
        create_requests_with_widths(spark, widths),
        make_stub_detector(predict),
        FailingCodec(),
    )
    outcomes = {1: ("success", None, 1, True), 7: ("error", "too_large", None, False)}
    assert_same_rows(
        responses.selectExpr(
            "msg_offset", "status", "cause", "total_pipe", "out_image IS NOT NULL"
        ),
        [
            (offset, *outcomes.get(width, ("error", "model_error", None, False)))
            for offset, width in enumerate(widths)
        ],
    )


def test_model_load_failure_raises_model_unavailable(spark):
    class UnloadableDetector(Detector):
        def load(self):
            raise OSError("no such device")

    with pytest.raises(
        Exception, match=f"{ModelUnavailableError.__name__}.*no such device"
    ):
        process_requests(
            create_requests_with_widths(spark, [1, 2]), UnloadableDetector()
        ).collect()


def test_batch_job_fails_on_model_error(spark, odd, is_odd):
    with pytest.raises(Exception, match="no good"):
        detect_objects(
            Tables(spark, odd.path)["image_files"], make_failing_detector(is_odd)
        ).collect()


def test_large_images_are_held_in_memory_one_at_a_time(spark, tmp_path):
    class MemoryTrackingCodec(PngCodec):
        decoded = []

        def decode(self, content):
            if any(reference() is not None for reference in self.decoded):
                raise MemoryError
            self.decoded.append(weakref.ref(image := super().decode(content)))
            return image

    side = 4200
    header = struct.pack(">IIBBBBB", side, side, 8, 0, 0, 0, 0)
    data = zlib.compress(bytes(side * (side + 1)))
    records = build_request_records(
        [made_up.build_png_from_chunks(b"IHDR" + header, b"IDAT" + data, b"IEND")] * 8
    )
    request_stream = Tables(
        spark, Folder.of(tmp_path / "in", {"count_requests": records}).path
    ).stream("count_requests")
    model = make_stub_detector(
        lambda images: [Detections([], [], np.empty((0, 4)))] * len(images)
    )
    table = requests.routed_requests_table(spark, f"{tmp_path}/out")
    requests.isolate_failures(
        request_stream,
        table,
        f"{tmp_path}/progress",
        model,
        MemoryTrackingCodec(),
        drain=True,
    ).awaitTermination()
    assert_same_rows(table.read().select("status", "total_pipe"), [("success", 0)] * 8)


def test_count_stream_survives_failures_and_restarts(
    spark, odd, tmp_path, run_with_restarts, is_odd
):
    sink = ResponseFileSink(f"{tmp_path}/out")
    model = make_failing_detector(is_odd)
    run_with_restarts(
        "count_requests",
        lambda df, checkpoint: requests.count_stream(
            df, sink, checkpoint, model, drain=True
        ),
    )
    assert_same_rows(
        sink.read(spark).select(RESPONSE_COLUMNS), expected_first_responses(odd, is_odd)
    )
    assert (
        sink.read(spark)
        .filter("error_message = 'The image could not be counted. ValueError: no good'")
        .count()
        > 3
    )


def test_model_errors_are_routed_with_their_cause(spark, odd, tmp_path, is_odd):
    records = Tables(spark, odd.path).stream("count_requests")
    table = requests.routed_requests_table(spark, f"{tmp_path}/to")
    requests.isolate_failures(
        records,
        table,
        f"{tmp_path}/progress",
        make_failing_detector(is_odd),
        drain=True,
    ).awaitTermination()
    routed_df = table.read().selectExpr(*FINAL_COLUMNS[:3], "nvl(cause, status)")
    assert_same_rows(routed_df, [row[:4] for row in expected_after_replay(odd, is_odd)])


def test_failures_are_replayed_once(spark, odd, tmp_path, run_with_restarts, is_odd):
    journal = Journal(spark, f"{tmp_path}/first")
    replay_journal = Journal(spark, f"{tmp_path}/second")
    sink = ResponseFileSink(f"{tmp_path}/responses")

    def process_and_replay(records, checkpoint):
        query = answer_into_journal(
            records, journal, checkpoint, make_failing_detector(is_odd), drain=True
        )
        query.awaitTermination()
        replay_failures(
            journal, replay_journal, f"{tmp_path}/replay", ColourDetector(), drain=True
        ).awaitTermination()
        return query

    run_with_restarts("count_requests", process_and_replay)
    assert_same_rows(
        get_latest_responses(journal, replay_journal).select(FINAL_COLUMNS),
        expected_after_replay(odd, is_odd),
    )
    assert (
        journal.read()
        .filter(
            "(status = 'error') <> (msg_value IS NOT NULL AND error_message IS NOT NULL)"
        )
        .isEmpty()
    )
    publish_responses(
        journal, sink, f"{tmp_path}/publish", drain=True
    ).awaitTermination()
    assert_same_rows(
        sink.read(spark).select(RESPONSE_COLUMNS), expected_first_responses(odd, is_odd)
    )


def test_failed_replays_can_be_retried(spark, tmp_path):
    create_requests_with_widths(spark, [1, 2, 3]).write.parquet(
        f"{tmp_path}/count_requests.parquet"
    )
    records = Tables(spark, str(tmp_path)).stream("count_requests")
    journals = [Journal(spark, f"{tmp_path}/journal{n}") for n in range(3)]
    for n, (job, source) in enumerate(
        zip([answer_into_journal, *[replay_failures] * 2], [records, *journals])
    ):
        model = make_failing_detector(
            lambda width, height, max_width=n + 1: width > max_width
        )
        job(
            source, journals[n], f"{tmp_path}/progress{n}", model, drain=True
        ).awaitTermination()
    expected = [
        ("success", 1, "success", 0),
        ("model_error", 2, "success", 0),
        ("model_error", 3, "success", 0),
    ]
    assert_same_rows(
        get_latest_responses(*journals).select(FINAL_COLUMNS[3:]), expected
    )
