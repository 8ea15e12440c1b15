"""Query plan tests: column pruning, no Python on executors, and recovery from executor loss."""

import re

import pytest

from marketloom.analytics import categories, cohorts, concentration, funnel, repeat, rfm
from marketloom.ingest.checks import check_column_types
from marketloom.operators import joins
from tests.support import assert_matches_sql, configured


@pytest.fixture
def plan_of(spark, sample, capsys):
    def explain(query) -> str:
        query(spark, sample).explain("formatted")
        return capsys.readouterr().out

    return explain


def get_scanned_columns(plan: str) -> set[str]:
    return set(re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: (.*)", plan))))


def test_weekly_gmv_pushes_down_filters_and_prunes_columns(plan_of):
    plan = plan_of(categories.category_weekly_gmv)
    pushed_filters = " ".join(re.findall(r"PushedFilters: .*", plan))
    assert "IsNotNull(order_purchase_timestamp)" in pushed_filters
    assert "Not(In(order_status, [canceled,unavailable]))" in pushed_filters
    assert len(get_scanned_columns(plan)) == 8


def test_shared_joins_prune_unused_columns(plan_of):
    assert get_scanned_columns(plan_of(repeat.repeat_rate)) == {
        "customer_id",
        "customer_unique_id",
    }
    assert len(get_scanned_columns(plan_of(funnel.funnel_monthly))) == 2


def test_top_n_queries_apply_limit_before_shuffle(plan_of):
    assert "TakeOrderedAndProject" in plan_of(concentration.top_customers)
    assert "row_number(), 5, Partial" in plan_of(categories.top_products_per_category)


@pytest.mark.parametrize(
    "query",
    [
        check_column_types,
        categories.gmv_cube,
        categories.top_category_trend,
        cohorts.cohort_activity,
        concentration.customer_spend_rank,
        repeat.rolling_active_buyers,
        rfm.rfm_metrics,
    ],
)
def test_plan_has_no_python_udf_cross_join_or_unchecked_broadcast(
    spark, plan_of, monkeypatch, query
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 10)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert not re.search(
            "EvalPython|InPandas|Cartesian|NestedLoop|Broadcast", plan_of(query)
        )


def test_result_survives_executor_loss(spark, sample):
    result = rfm.rfm_summary(spark, sample)
    for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_matches_sql(result, "rfm_summary", sample)


@pytest.mark.parametrize(
    ("query", "keys"),
    [
        (cohorts.cohort_retention, {"customer_id": 2, "customer_unique_id": 1}),
        (categories.category_weekly_gmv, {"order_id": 2, "_salt": 0}),
        (concentration.gmv_concentration, {"customer_unique_id": 0}),
        (concentration.customer_spend_rank, {"customer_unique_id": 0}),
        (concentration.product_abc_classes, {"product_id": 0}),
    ],
)
def test_large_tables_are_not_shuffled_twice_on_same_key(
    spark, plan_of, monkeypatch, query, keys
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 10)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        exchanges = re.findall(r"Arguments: hashpartitioning\((.*)", plan_of(query))
    assert {
        key: sum(f"{key}#" in exchange for exchange in exchanges) for key in keys
    } == keys
