"""Shared fixtures for the Spark session and test data folders."""

import os
from pathlib import Path

import pytest

from kinscope.session import build_session
from tests.awkward_rows import EDGE_CASE_ROWS
from tests.support import copy_with_extra_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Use a zone with daylight saving time; results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return get_sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return get_sample_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(small_dir, tmp_path_factory) -> str:
    """Return a folder containing the small sample tables plus the edge-case rows."""
    return copy_with_extra_rows(
        small_dir, EDGE_CASE_ROWS, tmp_path_factory.mktemp("awkward")
    )
