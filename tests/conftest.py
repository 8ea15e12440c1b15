"""Shared Spark session and data directory fixtures."""

import pytest

from marketloom import build_session
from tests import odd_shop, small_shop
from tests.support import get_sample_dir, write_tables


@pytest.fixture(scope="session")
def settings(tmp_path_factory) -> dict[str, str]:
    """Return the Spark config. The time zone observes DST, which must not affect any result."""
    return {
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn512m",
        "spark.driver.memory": "4g",
        "spark.log.level": "ERROR",
        "spark.sql.session.timeZone": "Europe/Berlin",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }


@pytest.fixture(scope="module")
def spark(settings):
    return build_session("local[*]", settings)


@pytest.fixture(scope="session")
def sample() -> str:
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample() -> str:
    return get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def small(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("small"), small_shop.tables())


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), odd_shop.tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})
