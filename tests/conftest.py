"""Fixtures shared by all tests."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from daybreak.session import build_session
from tests.awkward_market import write_edge_case_market_data

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Provide a SparkSession with a large UTC offset to expose any dependence on the session time zone."""
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of sample tables with realistic, dirty market data."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the standard tables under sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small synthetic tables that cover many edge cases."""
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_market_data(output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of empty tables with the standard schemas."""
    output_dir = tmp_path_factory.mktemp("empty")
    write_edge_case_market_data(output_dir, keep_rows=False)
    return str(output_dir)


@pytest.fixture
def data_dir(request: pytest.FixtureRequest) -> str:
    """Resolve the directory fixture named by an indirect parameter."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def spark_setting(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Provide a function that overrides Spark config values, and restore the originals after the test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
