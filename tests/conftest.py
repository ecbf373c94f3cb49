"""Shared Spark session and warehouse fixtures."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from curbwatch.plans.warehouse import Warehouse
from curbwatch.session import session_settings
from tests.made_up import write_warehouse
from tests.messy_city import generate_messy_tables
from tests.support import local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session in a time zone whose 2024-03-10 DST transition must not affect results."""
    return local_session(tmp_path_factory.mktemp("spark"), time_zone="America/New_York")


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return the path to a dataset with 30 sensors."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Return the path to a dataset with 300 sensors, large enough to train models on."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to a dataset in which nearly every row is an edge case."""
    return write_warehouse(tmp_path_factory.mktemp("messy"), **generate_messy_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to a dataset whose tables are all empty."""
    return write_warehouse(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["messy_dir", "medium_dir"])
def any_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the messy and medium datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def city(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., Warehouse]:
    """Return a factory that builds a warehouse from lists of rows keyed by table name."""

    def build_warehouse(**tables: list[dict]) -> Warehouse:
        return Warehouse(
            spark, write_warehouse(tmp_path_factory.mktemp("city"), **tables)
        )

    return build_warehouse


@pytest.fixture
def nothing_fits_broadcast(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins so every join runs as if both sides were large."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
