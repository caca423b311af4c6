import os
from collections.abc import Iterator
from pathlib import Path

import hypothesis
import pytest
from pyspark.sql import SparkSession

from sievehouse.runtime.session import build_session, temporary_settings
from tests.awkward_tables import generate_edge_case_tables, write_tables

# Each example is a whole table and triggers a Spark job, so generate only a few large ones.
hypothesis.settings.register_profile(
    "tables",
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(hypothesis.HealthCheck),
)
hypothesis.settings.load_profile("tables")

SESSION_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "2g",
    # The tests run thousands of tiny jobs, so startup time matters more than peak throughput.
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.buffer.pageSize": "1m",
    "spark.log.level": "ERROR",
    # Use a zone with daylight saving time to verify that results don't depend on the session time zone.
    "spark.sql.session.timeZone": "America/New_York",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        **SESSION_SETTINGS,
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("sievehouse-tests", master="local[*]", settings=settings)
    yield session
    session.stop()


@pytest.fixture
def no_broadcasts(spark) -> Iterator[None]:
    """Disable automatic broadcast joins to simulate tables that are too large to broadcast."""
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def fixed_partitions(spark) -> Iterator[None]:
    """Disable AQE so that small partitions aren't coalesced and tests can inspect the row distribution."""
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR doesn't name the folder of the sample tables.")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")
