"""Shared fixtures for the Spark session and the test data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Mapping

import pytest
from pyspark.sql import SparkSession

from perdiem.operators.joins import BROADCAST_BYTES_SETTING, HOT_KEY_ROWS_SETTING
from perdiem.plans.silver import build_silver
from perdiem.session import build_session
from tests import odd_data
from tests.support import write_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[Mapping[str, object]], None]]:
    """Override session settings for the duration of a test."""
    original_settings = {}

    def apply_settings(settings: Mapping[str, object]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def at_scale(configure) -> None:
    """Force the large-data code paths by disabling broadcasts and lowering the hot-key limit."""
    configure(
        {
            BROADCAST_BYTES_SETTING: -1,
            HOT_KEY_ROWS_SETTING: 20,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Sample dataset of about 8,000 trips with their payments, tickets, legs and source files."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_data_folder(
        tmp_path_factory.mktemp("odd"), odd_data.tables(), odd_data.FILES
    )


@pytest.fixture(scope="session")
def odd_silver_dir(
    spark: SparkSession, odd_dir: str, tmp_path_factory: pytest.TempPathFactory
) -> str:
    silver_dir = str(tmp_path_factory.mktemp("silver"))
    build_silver(spark, odd_dir, silver_dir)
    return silver_dir


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("empty"), {}, {})


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)
