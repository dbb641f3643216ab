"""Shared fixtures for the Spark session and crawl directories."""

import os

import pytest
from pyspark.sql import SparkSession

from shelfworth.session import SPARK_CONFIG
from tests.made_up import make_edge_case_tables, write_crawl


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SPARK_CONFIG)
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        # Use a time zone with daylight saving time to catch code that assumes UTC.
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _get_test_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(f"set TEST_DATA_DIR to the folder that holds {name}", returncode=2)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_crawl():
    """A realistic crawl of about 4,500 players."""
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_crawl():
    """A crawl ten times the size of ``sample_crawl``, so that sketches are no longer exact."""
    return _get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_crawl(tmp_path_factory):
    """A small edge-case crawl with nulls, duplicates, ties, hot keys and adversarial strings."""
    return write_crawl(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_crawl(tmp_path_factory):
    return write_crawl(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample_crawl", "awkward_crawl", "empty_crawl"])
def any_crawl(request):
    return request.getfixturevalue(request.param)
