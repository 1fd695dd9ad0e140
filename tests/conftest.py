"""Shared fixtures for the Spark session and test datasets."""

import os

import pytest

from tallypress.session import get_local_session
from tests.awkward_tables import write_tables


@pytest.fixture(scope="session")
def spark():
    """Create a Spark session in a time zone with daylight saving. Results must not depend on the time zone."""
    settings = {
        "spark.sql.session.timeZone": "Europe/London",
        "spark.sql.shuffle.partitions": "4",
    }
    session = get_local_session(settings=settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark config for one test and restore the original values afterwards."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


def _get_test_data_path(dataset_name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], dataset_name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _get_test_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})
