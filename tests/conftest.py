"""Shared fixtures for the Spark session and test datasets."""

import os
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from lossbook.runtime.session import overridden
from tests.deliveries import (
    LARGE_TABLE_CONF,
    generate_edge_case_tables,
    write_source_tables,
)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("lossbook-tests")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        # Use a time zone with daylight saving time to verify that local times are never shifted.
        .config("spark.sql.session.timeZone", "Europe/Vienna")
        # Code generation and compilation dominate the runtime of hundreds of tiny jobs.
        .config("spark.driver.extraJavaOptions", "-XX:ReservedCodeCacheSize=512m")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.buffer.pageSize", "1m")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides the session configuration until the test ends."""
    with ExitStack() as stack:
        yield lambda conf: stack.enter_context(overridden(spark, conf))


@pytest.fixture
def as_if_large(configure):
    """Force small tables to use the same execution paths as large ones."""
    configure(LARGE_TABLE_CONF)


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to a realistic dataset of 30,000 claims."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    """Return the path to a realistic dataset of 3,000 claims."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Return the path to a dataset with nulls, duplicates, ties, boundary dates and hot keys."""
    return write_source_tables(
        tmp_path_factory.mktemp("awkward"), files=4, **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Return the path to a dataset in which every table is empty."""
    return write_source_tables(tmp_path_factory.mktemp("empty"))
