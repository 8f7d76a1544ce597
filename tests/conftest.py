import os

import pytest
from pyspark.sql import SparkSession

from tests.samples import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Return a SparkSession in a time zone with daylight saving time, which must not affect any result."""
    builder = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    return os.environ.get("TEST_DATA_DIR") or pytest.fail(
        "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1"
    )


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Return a directory of small generated edge-case tables with nulls, ties, duplicates and boundary timestamps."""
    data_dir = tmp_path_factory.mktemp("odd-tables")
    write_edge_case_tables(data_dir)
    return str(data_dir)
