"""Shared fixtures."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from logvitals.session import get_session
from logvitals.sources.warehouse import Warehouse
from tests import awkward, samples
from tests.helpers import CLUSTER_LIKE_SETTINGS, session_with


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session with a fractional-hour UTC offset to expose any dependence on the session time zone."""
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.ui.showConsoleProgress": "false",
        # The suite runs thousands of tiny jobs, so code compilation and file I/O dominate its runtime.
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    }
    session = get_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def cluster_like(spark: SparkSession) -> SparkSession:
    return session_with(spark, CLUSTER_LIKE_SETTINGS)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def recordings() -> Path:
    """Return the directory containing the recorded logs for each scale factor."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return samples.write_inputs(tmp_path_factory.mktemp("awkward"), **awkward.inputs())


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return samples.write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def run_ahead(
    request: pytest.FixtureRequest,
) -> Iterator[Callable[[Callable, Callable], dict[tuple, Future]]]:
    """Submit all selected cases of a test to a thread pool. Small Spark jobs mostly wait, so they overlap well."""
    with ThreadPoolExecutor(max_workers=6) as pool:

        def submit_cases(test: Callable, run_case: Callable) -> dict[tuple, Future]:
            cases = [
                item.callspec.params
                for item in request.session.items
                if item.function is test
            ]
            return {
                tuple(sorted(case.items())): pool.submit(run_case, **case)
                for case in cases
            }

        yield submit_cases
        pool.shutdown(cancel_futures=True)
