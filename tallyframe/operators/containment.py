"""Process isolation for rows that crash the process instead of raising, through a native fault or memory exhaustion.

Such a row kills the Python worker, and Spark retries the task. Retries therefore run their batches in a subprocess.
If the subprocess dies, the batch is bisected and retried in a new one until the bad row is found. First attempts
incur no overhead.

Two session settings change this. ``ALWAYS_ISOLATE_KEY`` also isolates first attempts, for masters such as ``local[*]``
that do not retry tasks. ``TIMEOUT_SECONDS_KEY`` does the same, and also kills a subprocess that spends more than the
given number of seconds on one batch.
"""

from __future__ import annotations

import os
import pickle
import select
import signal
import subprocess
import sys
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager, suppress

from pyspark import SparkFiles, TaskContext, cloudpickle

from tallyframe.models.base import ModelUnavailableError
from tallyframe.operators.batching import bisect_on_failure
from tallyframe.operators.rowwise import BatchFunction

ALWAYS_ISOLATE_KEY = "spark.tallyframe.containment.always"
TIMEOUT_SECONDS_KEY = "spark.tallyframe.containment.patienceSeconds"


class ProcessLostError(RuntimeError):
    """The subprocess exited or was killed before it responded."""


@contextmanager
def containing(work: BatchFunction) -> Iterator[BatchFunction]:
    """Yield ``work``, isolated if this task attempt requires it. A row that kills the subprocess gets only a ``failure``."""
    context = TaskContext.get()
    always_isolate, timeout = (
        context.getLocalProperty(key) or ""
        for key in (ALWAYS_ISOLATE_KEY, TIMEOUT_SECONDS_KEY)
    )
    if context.attemptNumber() or timeout or always_isolate.lower() == "true":
        with closing(
            IsolatedWorker(
                work, SparkFiles.getRootDirectory(), float(timeout) if timeout else None
            )
        ) as worker:
            yield bisect_on_failure(worker)
    else:
        yield work


class IsolatedWorker:
    """Run ``work`` in a subprocess that is reused across batches and restarted if it dies.

    The subprocess is spawned rather than forked, since a loaded model's thread pools and devices are not fork-safe. It
    finds the job's ``SparkFiles`` in ``spark_files_dir``. ``patience`` is the per-batch timeout in seconds. An empty
    warm-up batch with no timeout loads the model first, so a crash during startup is not attributed to any row.
    """

    def __init__(
        self, work: BatchFunction, spark_files_dir: str, patience: float | None = None
    ):
        self._work = work
        self._files_folder = spark_files_dir
        self._patience = patience
        self._process: subprocess.Popen | None = None

    def __call__(self, rows: Sequence[tuple]) -> list[dict]:
        if self._process is None:
            self._start()
        return self._ask(rows, patience=self._patience)

    def close(self) -> None:
        """Kill the subprocess, if there is one."""
        process, self._process = self._process, None
        if process:
            with suppress(BrokenPipeError), process:
                process.kill()

    def _start(self) -> None:
        command = [
            sys.executable,
            "-c",
            f"from {__name__} import serve; serve()",
            self._files_folder,
        ]
        environment = os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)}
        try:
            self._process = subprocess.Popen(
                command, stdin=subprocess.PIPE, stdout=subprocess.PIPE, env=environment
            )
            self._ask(self._work, [], patience=None)
        except Exception as error:
            self.close()
            raise ModelUnavailableError(
                f"The model could not be started in a helper process: {error}"
            ) from error

    def _ask(self, *messages: object, patience: float | None) -> list[dict]:
        process = self._process
        try:
            for message in messages:
                cloudpickle.dump(message, process.stdin)
            process.stdin.flush()
            if not select.select([process.stdout], [], [], patience)[0]:
                self.close()
                raise ProcessLostError(f"no answer within {patience:g} seconds")
            response = pickle.load(process.stdout)
        except (BrokenPipeError, EOFError, pickle.UnpicklingError):
            self.close()
            status = process.returncode
            raise ProcessLostError(
                signal.strsignal(-status) if status < 0 else f"exit status {status}"
            ) from None
        if isinstance(response, Exception):
            raise response
        return response


def serve() -> None:
    """Run the subprocess loop: read the batch function, then process batches until the task closes the pipe."""
    request_stream = sys.stdin.buffer
    response_stream = os.fdopen(os.dup(sys.stdout.fileno()), "wb")
    # Redirect stdout to stderr, so anything a model prints goes to the executor log instead of the response stream.
    os.dup2(sys.stderr.fileno(), sys.stdout.fileno())
    SparkFiles._root_directory, SparkFiles._is_running_on_worker = sys.argv[1], True
    batch_fn = pickle.load(request_stream)
    while request_stream.peek(1):
        rows = pickle.load(request_stream)
        try:
            response = list(batch_fn(rows))
        except Exception as error:
            response = error
        cloudpickle.dump(response, response_stream)
        response_stream.flush()
