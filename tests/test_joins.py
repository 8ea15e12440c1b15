"""Tests that skew-resistant joins and row expansion are correct and distribute work across tasks."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, spark_partition_id

from marketloom.operators.expansion import PAGE, repeat_rows
from marketloom.operators.joins import BROADCAST_ROWS, join_dimension, lookup
from marketloom.session import create_small_df
from tests.support import assert_same_rows, configured


@pytest.fixture
def rows(spark):
    key_expr = "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 9 > 0 THEN string(id % 700) END AS key"
    return spark.range(6000).selectExpr("id", key_expr)


@pytest.fixture
def dimension(spark):
    keys = ["hot", "unused", None, *map(str, range(500))]
    return create_small_df(
        spark, [(key, n) for n, key in enumerate(keys)], "key string, value int"
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(
    "size", [BROADCAST_ROWS, BROADCAST_ROWS + 1], ids=["broadcast", "salted"]
)
def test_dimension_join_matches_standard_join(rows, dimension, size, how):
    joined_df = join_dimension(rows, dimension, "key", size, ["id"], how)
    assert_same_rows(joined_df.collect(), rows.join(dimension, "key", how).collect())


def test_salting_distributes_hot_key_without_adaptive_execution(spark, rows, dimension):
    shuffle_join_conf = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with configured(spark, {**shuffle_join_conf, "spark.sql.shuffle.partitions": 32}):
        joined_df = join_dimension(rows, dimension, "key", BROADCAST_ROWS + 1, ["id"])
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < sum(partition_sizes) / 8


def test_lookup_matches_null_keys(rows, dimension):
    matched_df = lookup(rows, dimension, ["key"]).filter("key IS NULL")
    assert matched_df.groupBy("value").count().collect() == [
        (2, rows.filter("key IS NULL").count())
    ]


def test_repeat_rows_assigns_contiguous_indexes_across_partitions(spark):
    counts = [1, PAGE, PAGE + 1, 30 * PAGE]
    df = create_small_df(spark, [(count,) for count in counts], "times bigint")
    repeated_df = repeat_rows(df, ["times"], col("times"), "n")
    summary_df = repeated_df.groupBy("times").agg(
        F.count("*"), count_distinct("n"), F.max("n") + 1
    )
    assert sorted(summary_df.collect()) == [(count,) * 4 for count in counts]
    assert repeated_df.select(spark_partition_id()).distinct().count() > len(counts)
