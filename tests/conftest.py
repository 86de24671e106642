from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from climalake.session import get_session
from climalake.sources.lake import Lake
from climalake.sources.warehouse import ParquetWarehouse
from tests.odd_archive import write_edge_case_archive


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    # A time zone with a large, fractional UTC offset exposes unintended date and timestamp conversions.
    session = get_session("local[*]", {"spark.sql.session.timeZone": "Pacific/Chatham"})
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_archive() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_archive() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_archive(tmp_path_factory: pytest.TempPathFactory) -> str:
    archive_dir = tmp_path_factory.mktemp("odd_archive")
    write_edge_case_archive(archive_dir)
    return str(archive_dir)


@pytest.fixture
def lake(spark: SparkSession, tmp_path) -> Lake:
    return Lake(spark, f"{tmp_path}/weather data")


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path) -> ParquetWarehouse:
    return ParquetWarehouse(spark, f"{tmp_path}/warehouse")
