"""Shared fixtures for the local Spark session and test datasets.

``TEST_DATA_DIR`` must point to the directory containing ``sf0.001``, ``sf0.01`` and ``sf0.1``.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallyhouse.session import build_session, session_settings
from tallyhouse.sources.location import Location
from tallyhouse.sources.warehouse import Warehouse
from tests.awkward_data import write_edge_case_data
from tests.support import LARGE_SCALE_CONF

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
        "spark.local.dir": str(tmp_path_factory.mktemp("local")),
        # The test data is too small to benefit from large memory pages or the optimizing JIT compiler.
        "spark.buffer.pageSize": "1m",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        # Use a time zone with DST gaps to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    with session_settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample data")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root: Path) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_data(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_data(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture
def folder(spark: SparkSession, tmp_path: Path) -> Location:
    return Location(spark, str(tmp_path))


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
