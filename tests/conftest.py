import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from landfall.runtime import BROADCAST_LIMIT_SETTING
from landfall.sources.tables import Warehouse
from tests.data import write_input_files, make_edge_case_outputs, make_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone whose DST transition skips midnight, to expose time zone dependencies."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Sao_Paulo")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_input_files(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Create an input folder with populated lookup tables and empty transactional tables."""
    empty_tables = dict.fromkeys(
        (
            "arrivals",
            "arrival_revisions",
            "arrival_lines",
            "fact_lines",
            *make_edge_case_outputs(),
        ),
        (),
    )
    return write_input_files(
        tmp_path_factory.mktemp("empty"), **make_edge_case_tables() | empty_tables
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def settings(spark):
    """Override Spark session settings for a single test."""
    overridden_keys = []

    def set_conf(key, value):
        overridden_keys.append(key)
        spark.conf.set(key, value)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def without_broadcasts(settings):
    """Treat every join side as too large to broadcast."""
    settings(BROADCAST_LIMIT_SETTING, "-1")
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
