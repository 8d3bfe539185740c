"""Shared fixtures for the SparkSession and the input directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import made_up
from tripmart.session import build_session

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # A zone with a DST transition in the data's date range exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def get_test_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_tables() -> str:
    return get_test_data_path("sf0.001")


@pytest.fixture(scope="session")
def usual_tables() -> str:
    return get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_tables() -> str:
    return get_test_data_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_inputs(
        tmp_path_factory.mktemp("inputs") / "awkward [1] 100%",
        **made_up.awkward_tables(),
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def deliver(tmp_path: Path) -> Callable[..., str]:
    """Return a function that writes the given trips and tables to the test's input directory, overwriting it."""
    return lambda trips=(), **tables: made_up.write_inputs(
        tmp_path / "inputs", raw_trips=trips, **tables
    )


@pytest.fixture
def output(tmp_path: Path) -> str:
    return str(tmp_path / "output")
