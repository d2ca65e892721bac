import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyframe.runtime import build_session
from tallyframe.sources.tables import Tables
from tests import made_up
from tests.support import Folder


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Tests run thousands of tiny jobs, too short to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.driver.memory": "3g",
        # Results must not depend on the session time zone, so use one with an unusual UTC offset.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    """Small synthetic tables covering every edge case the jobs must handle."""
    return Folder.of(tmp_path_factory.mktemp("odd"), made_up.tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Tables that are all empty except for ``pipe_classes``."""
    return Folder.of(
        tmp_path_factory.mktemp("empty"), {"pipe_classes": made_up.CLASSES}
    )


def sample_tables(scale: str) -> Folder:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Folder(Path(os.environ["TEST_DATA_DIR"], scale))


@pytest.fixture(scope="session")
def small():
    return sample_tables("sf0.001")


@pytest.fixture(scope="session")
def medium():
    return sample_tables("sf0.01")


@pytest.fixture(scope="session")
def large():
    return sample_tables("sf0.1")


@pytest.fixture(params=["odd", "small"])
def folder(request):
    """Tables small enough for the per-pixel Python reference implementations."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def run_with_restarts(spark, odd, tmp_path):
    """Stream a table in three batches, restarting the query for each and forcing a replay of the second."""

    def run(table_name, start_query):
        table = odd.arrow(table_name)
        input_dir = tmp_path / f"{table_name}.parquet"
        checkpoint = tmp_path / "checkpoint"
        input_dir.mkdir()
        for part in (2, 0, 1):
            pq.write_table(
                table.take(list(range(part, len(table), 3))),
                input_dir / f"{part}.parquet",
            )
            start_query(
                Tables(spark, str(tmp_path)).stream(table_name), str(checkpoint)
            ).awaitTermination()
            if part == 0:
                # Simulate a crash between writing a batch and committing it to the checkpoint.
                for commit_file in ("1", ".1.crc"):
                    (checkpoint / "commits" / commit_file).unlink()
        idle_query = start_query(
            Tables(spark, str(tmp_path)).stream(table_name), str(checkpoint)
        )
        idle_query.awaitTermination()
        assert all(progress.numInputRows == 0 for progress in idle_query.recentProgress)

    return run
