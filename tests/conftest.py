"""Shared Spark session and test data directory fixtures."""

import os
from pathlib import Path

import pytest
from hypothesis import settings
from pyspark.sql import SparkSession

from imageframe.models.layouts import ModelSpec
from tests import builders, odd_tables

settings.register_profile("repeatable", deadline=None, database=None, derandomize=True)
settings.load_profile("repeatable")


def pytest_addoption(parser):
    parser.addoption(
        "--tables", default="sf0.001", help="folder under TEST_DATA_DIR to test on"
    )
    parser.addoption(
        "--thorough", action="store_true", help="run costly tests on that folder too"
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        is_costly = metafunc.definition.get_closest_marker("costly") is not None
        include_sample = metafunc.config.getoption("--thorough") or not is_costly
        dir_fixtures = ["odd_dir", "sample_dir"] if include_sample else ["odd_dir"]
        metafunc.parametrize("data_dir", dir_fixtures, indirect=True, scope="session")


def pytest_collection_modifyitems(items):
    items.sort(key=lambda item: item.get_closest_marker("whole_heap") is None)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*, 2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Days and hours are defined in UTC; a fractional-hour offset exposes time zone bugs.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir(request):
    """Return the directory of a generated dataset with realistic size and production layouts."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption("--tables"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Write small, hand-built edge-case tables and return their directory."""
    tables_dir = tmp_path_factory.mktemp("tables")
    odd_tables.write_all_tables(tables_dir)
    return str(tables_dir)


@pytest.fixture(scope="session")
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def tiny_cnn():
    return builders.checkpoint(ModelSpec("cnn", "cnn", 12, 2, "serve_cnn"))


@pytest.fixture(scope="session")
def tiny_resnet():
    return builders.checkpoint(ModelSpec("resnet50", "resnet50", 32, 2, "serve_resnet"))
