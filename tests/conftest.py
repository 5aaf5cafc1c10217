"""Shared fixtures for the Spark session and sample data folders."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from riskframe.session import get_spark_session
from tests.rough_data import inject_edge_cases
from tests.support import load_tables, save_tables


def sample_dir(name: str) -> str:
    """Return the path of the named sample dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.default.parallelism": "2",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # The inputs are tiny, so the optimising JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = get_spark_session("local[6]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Dataset of about 100 applications."""
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Dataset of about 1,000 applications, enough to train models."""
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Dataset of about 10,000 applications, enough to test model accuracy."""
    return sample_dir("sf0.1")


@pytest.fixture(scope="session")
def rough_dir(small_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """The small dataset with edge-case rows added."""
    return save_tables(
        inject_edge_cases(load_tables(small_dir)), tmp_path_factory.mktemp("rough")
    )
