"""Shared fixtures: a local SparkSession and the test data directories."""

import os
import sys
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tablewright.plans import sizing
from tests.awkward_tables import EDGE_CASE_ROWS
from tests.helpers import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    os.environ.setdefault("PYSPARK_PYTHON", sys.executable)
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tablewright-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.default.parallelism", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Use a zone with daylight saving to expose unintended dependence on the session time zone.
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("FATAL")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(EDGE_CASE_ROWS, ())
    )


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def any_dir(request) -> str:
    """Parametrize a test over the realistic, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def as_if_large(monkeypatch):
    """Override the sizing thresholds so that small tables exercise the large-table code paths."""
    monkeypatch.setattr(sizing, "MIN_ROWS_PER_TASK", 1)
    monkeypatch.setattr(sizing, "MAX_ROWS_PER_TASK", 1)
    monkeypatch.setattr(sizing, "DEFAULT_MAX_TASKS", 8)
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(sizing, "PLAN_CONSTANT_BYTES", 0)
    monkeypatch.setattr(sizing, "IDLE_SCAN_SHARE", 0)
    monkeypatch.setattr(sizing, "SKETCHES_PER_MERGE", 2)
