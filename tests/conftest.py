"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from shiftsignal.session import build_session
from shiftsignal.sources.warehouse import Warehouse
from tests import odd_tables
from tests.compare import connect_duckdb


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with daylight saving time, which must not shift any punch times.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(data_root, tmp_path_factory) -> str:
    """Directory holding the smallest dataset, with edge-case rows added to each table."""
    output_dir = tmp_path_factory.mktemp("tables")
    odd_tables.write(data_root / "sf0.001", output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def odd_database(odd_dir):
    with connect_duckdb(odd_dir) as connection:
        yield connection


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
