"""Shared Spark session and data lake fixtures."""

import os
from pathlib import Path

import pytest

from playlake.session import build_session
from tests.support.awkward import write_edge_case_lake, write_empty_lake
from tests.support.lake import Lake


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.playlake.keyBuckets": "4",
        "spark.driver.memory": "4g",
        # The tests run many short jobs, for which the optimizing JIT compiler is not worth its overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_lake():
    """Return the sample lake. Set TEST_DATA_SIZE to select another scale factor under TEST_DATA_DIR."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Lake(
        Path(os.environ["TEST_DATA_DIR"]) / os.environ.get("TEST_DATA_SIZE", "sf0.01")
    )


@pytest.fixture(scope="session")
def awkward_lake(tmp_path_factory):
    """Create a lake with a few dozen edge-case rows per table."""
    return write_edge_case_lake(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_lake(tmp_path_factory):
    return write_empty_lake(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_lake", "awkward_lake"])
def lake(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def without_broadcasts(spark):
    """Disable automatic broadcast joins so that joins are planned as they would be for large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
