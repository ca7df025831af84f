"""Shared fixtures for the Spark session, sample tables and edge-case tables."""

import os

import pytest

from spanwise.session import build_session
from tests.awkward_tables import write_edge_case_tables
from tests.support import LARGE_TABLE_CONF, SourceFolder, configured


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            # Use a time zone with DST to expose arithmetic that depends on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
            # Thousands of tiny jobs don't benefit from large memory pages or the optimizing JIT.
            "spark.buffer.pageSize": "1m",
            "spark.shuffle.sort.bypassMergeThreshold": "0",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return SourceFolder(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return SourceFolder(str(data_dir))


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def as_if_large(spark):
    with configured(spark, LARGE_TABLE_CONF):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Run a test with both the default and the large-table query plans."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
