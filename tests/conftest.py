"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from petalake.session import build_session, configured
from petalake.sources.warehouse import Warehouse
from tests.odd_tables import make_edge_case_tables
from tests.support import LARGE_DATA_SETTINGS, write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # A large UTC offset and a DST transition in March expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        # Thousands of small queries would otherwise fill the heap with their plans.
        "spark.sql.ui.retainedExecutions": "10",
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    session = build_session("petalake-tests", settings)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(params=[{}, LARGE_DATA_SETTINGS], ids=["small", "as_if_large"])
def either_size(request, spark):
    """Run a test twice: with default settings and with settings that force the large-table code paths."""
    with configured(spark, request.param):
        yield


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("Set TEST_DATA_DIR to the folder that holds the sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("empty"))
