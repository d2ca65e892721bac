"""Tests for process isolation when an image crashes or hangs inference. All requests and faults are synthetic."""

import json
import os
import signal
import subprocess
import sys
import time
from contextlib import closing
from pathlib import Path

import pytest

from tallyframe.models.base import Detector, ModelUnavailableError, StoredModel
from tallyframe.models.colour import ColourDetector
from tallyframe.models.weights import read_weights_bytes
from tallyframe.operators.batching import bisect_on_failure
from tallyframe.operators.containment import (
    ALWAYS_ISOLATE_KEY,
    TIMEOUT_SECONDS_KEY,
    IsolatedWorker,
)
from tallyframe.operators.messages import process_requests
from tallyframe.runtime import build_session, session_setting
from tallyframe.sources.tables import Tables
from tallyframe.streaming.retries import (
    Journal,
    answer_into_journal,
    get_latest_responses,
    replay_failures,
)
from tests.support import assert_same_rows
from tests.test_failures import make_stub_detector, create_requests_with_widths


def make_crashing_detector(width):
    """Return a detector that kills its own process on images of the given width, simulating an OOM kill."""

    def predict(images):
        if any(image.shape[1] == width for image in images):
            os.kill(os.getpid(), signal.SIGKILL)
        return ColourDetector().load()(images)

    return make_stub_detector(predict)


def print_causes_with_retries():
    """Process requests with task retries enabled and print each response's failure cause as JSON.

    Must run in a separate process because the shared test session does not retry tasks.
    """
    spark = build_session("local[1,2]", {"spark.ui.showConsoleProgress": "false"})
    responses = process_requests(
        create_requests_with_widths(spark, [1, 2, 3]), make_crashing_detector(2)
    ).collect()
    print(json.dumps([response.cause for response in responses]))
    spark.stop()


def test_kill_exit_and_exception_fail_only_the_offending_row(tmp_path):
    def process_batch(rows):
        for (action,) in rows:
            print("chatter", flush=True)
            if action == "kill":
                os.kill(os.getpid(), signal.SIGKILL)
            if action == "exit":
                os._exit(3)
            if action == "raise":
                raise ValueError("no good")
            yield {"echo": action}

    with closing(IsolatedWorker(process_batch, str(tmp_path))) as worker:
        results = bisect_on_failure(worker)(
            list(zip(["kill", "a" * 200_000, "exit", "raise", "b"]))
        )
    assert results == [
        {"failure": f"ProcessLostError: {signal.strsignal(signal.SIGKILL)}"},
        {"echo": "a" * 200_000},
        {"failure": "ProcessLostError: exit status 3"},
        {"failure": "ValueError: no good"},
        {"echo": "b"},
    ]


def test_worker_process_is_reused_across_batches_and_exits_on_close(tmp_path):
    with closing(
        IsolatedWorker(lambda rows: [{"pid": os.getpid()} for _ in rows], str(tmp_path))
    ) as worker:
        (pid,) = {result["pid"] for _ in range(5) for result in worker([(), ()])}
    with pytest.raises(ProcessLookupError):
        os.kill(pid, 0)


def test_crash_during_model_load_raises_model_unavailable(tmp_path):
    with closing(IsolatedWorker(lambda rows: os._exit(1), str(tmp_path))) as worker:
        with pytest.raises(ModelUnavailableError, match="exit status 1"):
            bisect_on_failure(worker)([(), ()])


def test_task_retry_isolates_the_image_that_crashed_the_first_attempt():
    command = [
        sys.executable,
        "-c",
        f"from {__name__} import print_causes_with_retries as run; run()",
    ]
    result = subprocess.run(
        command,
        cwd=Path(__file__).parents[1],
        capture_output=True,
        text=True,
        timeout=600,
    )
    assert result.returncode == 0, result.stderr[-3000:]
    assert json.loads(result.stdout.splitlines()[-1]) == [None, "model_error", None]


def test_stream_survives_worker_crash_and_failed_request_can_be_replayed(
    spark, tmp_path
):
    create_requests_with_widths(spark, [1, 2, 3]).write.parquet(
        f"{tmp_path}/count_requests.parquet"
    )
    records = Tables(spark, str(tmp_path)).stream("count_requests")
    journal = Journal(spark, f"{tmp_path}/first")
    replay_journal = Journal(spark, f"{tmp_path}/second")
    with session_setting(spark, ALWAYS_ISOLATE_KEY, "true"):
        answer_into_journal(
            records,
            journal,
            f"{tmp_path}/answering",
            make_crashing_detector(2),
            drain=True,
        ).awaitTermination()
    replay_failures(
        journal, replay_journal, f"{tmp_path}/replaying", ColourDetector(), drain=True
    ).awaitTermination()
    expected = [
        (0, "success", 1, "success"),
        (1, "model_error", 2, "success"),
        (2, "success", 1, "success"),
    ]
    assert_same_rows(
        get_latest_responses(journal, replay_journal).select(
            "msg_offset", "first_outcome", "attempts", "status"
        ),
        expected,
    )


def test_hung_worker_times_out_and_restarts_with_the_distributed_weights(
    spark, tmp_path
):
    class HangingDetector(StoredModel, Detector):
        def load(self):
            width = int(read_weights_bytes(self.path))

            def predict(images):
                time.sleep(600 * any(image.shape[1] == width for image in images))
                return ColourDetector().load()(images)

            return predict

    (tmp_path / "weights").write_text("1")
    responses = process_requests(
        create_requests_with_widths(spark, [1, 2]),
        HangingDetector(f"{tmp_path}/weights"),
    ).select("msg_offset", "error_message")
    (tmp_path / "weights").write_text("2")
    message = (
        "The image could not be counted. ProcessLostError: no answer within 3 seconds"
    )
    with session_setting(spark, TIMEOUT_SECONDS_KEY, "3"):
        assert_same_rows(responses, [(0, message), (1, None)])


def test_process_isolation_does_not_change_responses(spark, odd):
    def collect_responses():
        responses_df = process_requests(
            Tables(spark, odd.path)["count_requests"], ColourDetector()
        )
        return responses_df.drop("processed_time", "response").collect()

    baseline = collect_responses()
    with session_setting(spark, ALWAYS_ISOLATE_KEY, "true"):
        assert collect_responses() == baseline
