"""Shared Spark session and data directory fixtures."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from graftwood import limits
from graftwood.sources.tables import SCHEMAS
from tests import awkward as awkward_tables
from tests.support import append_parquet_file, load, session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Use a fractional UTC offset (+05:30) to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Asia/Kolkata")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def test_data() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny(test_data) -> str:
    return str(test_data / "sf0.001")


@pytest.fixture(scope="session")
def small(test_data) -> str:
    return str(test_data / "sf0.01")


@pytest.fixture(scope="session")
def medium(test_data) -> str:
    return str(test_data / "sf0.1")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> str:
    return awkward_tables.build_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty(spark, tiny, tmp_path_factory) -> str:
    """Create a dataset where every table is empty except ``pool_nodes`` and ``traffic_classes``."""
    output_dir = tmp_path_factory.mktemp("empty")
    for table in SCHEMAS:
        append_parquet_file(
            output_dir,
            table,
            load(tiny, table) if table in ("pool_nodes", "traffic_classes") else [],
        )
    return str(output_dir)


@pytest.fixture
def data_dir(request) -> str:
    """Resolve the data directory fixture named by an indirect parameter."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def large_scale_plans(spark):
    """Force large-scale query plans on small inputs: split groups, salted joins and no broadcasts."""
    settings = {
        limits.GROUP_ROWS.setting: 3,
        limits.BROADCAST_BYTES.setting: 0,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield
