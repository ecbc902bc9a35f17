"""Shared Spark session and test data fixtures."""

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from claimsift.session import build_session
from tests.made_up import Tables

pytest.register_assert_rewrite("tests.comparing")

# With tiny inputs, JIT compilation and checkpoint file overhead would dominate the run time.
_FAST_STARTUP_SETTINGS = {
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "3g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    # Use eight cores and retry failed tasks once to mimic a cluster.
    session = build_session(
        "claimsift-tests", "local[8,2]", settings | _FAST_STARTUP_SETTINGS
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the sample data directory, with about 20,000 claims and their related tables."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture
def tables(spark: SparkSession, tmp_path: Path) -> Tables:
    """Return empty input tables for the test to populate."""
    return Tables(spark, tmp_path / "data")


@pytest.fixture
def output_dir(tmp_path: Path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def nothing_is_small(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins so operators use their large-table code path."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(params=["small", "large"])
def either_route(request: pytest.FixtureRequest) -> None:
    """Run a test against both the small-table and large-table code paths."""
    if request.param == "large":
        request.getfixturevalue("nothing_is_small")


@pytest.fixture(scope="session")
def outcomes() -> dict[Callable, dict[str, Future]]:
    return {}


@pytest.fixture
def side_by_side(request: pytest.FixtureRequest, outcomes: dict) -> Callable:
    """Return a runner that checks the cases of a test parametrized by ``name`` concurrently.

    Jobs on small tables leave most cores idle, so the first case runs the check for all selected
    names in a thread pool. Each case then passes or fails based on its own result.
    """

    def run(check: Callable[[str], None], name: str) -> None:
        test = request.function
        if test not in outcomes:
            cases = [item for item in request.session.items if item.function is test]
            names = [case.callspec.params["name"] for case in cases]
            with ThreadPoolExecutor(4) as pool:
                outcomes[test] = {
                    case_name: pool.submit(check, case_name) for case_name in names
                }
        outcomes[test][name].result()

    return run
