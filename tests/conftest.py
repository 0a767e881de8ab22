from __future__ import annotations

import os
from pathlib import Path

import pytest

from roadpulse.session import build_session
from tests import awkward
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a time zone with DST to expose any step that treats wall-clock times as instants.
    spark_conf = {
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("roadpulse tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_tables() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(sample_tables) -> str:
    return str(sample_tables / "sf0.001")


@pytest.fixture(scope="session")
def medium_data(sample_tables) -> str:
    return str(sample_tables / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def make_data(tmp_path_factory):
    """Factory that writes input tables and returns their directory; omitted tables are empty."""
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("data"), **rows_by_table
    )
