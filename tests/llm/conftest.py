"""Spark session fixture with fewer shuffle partitions, since the test tables are tiny."""

import pytest

from tests.support import configured


@pytest.fixture(scope="module")
def spark(spark):
    with configured(spark, {"spark.sql.shuffle.partitions": 2}):
        yield spark
