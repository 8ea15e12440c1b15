"""Tests that bucketed tables preserve results, avoid shuffles and are not bucketed on skewed keys."""

import pytest

from marketloom import Marketplace
from marketloom.analytics.categories import item_revenue
from marketloom.analytics.concentration import top_customers
from marketloom.analytics.facts import buyer_orders
from marketloom.analytics.orders import gmv_reconciliation
from marketloom.cli import main
from marketloom.ingest import bucketing
from marketloom.operators import windows
from marketloom.sources.schema import CUSTOMERS
from marketloom.streaming.sales import stream_customer_spend
from tests.support import assert_matches_sql, configured


@pytest.fixture(scope="module")
def bucketed(spark, sample) -> str:
    assert (
        main(["bucket", "--data", sample, "--database", "by_order", "--buckets", "4"])
        == 0
    )
    return "catalog:by_order"


@pytest.mark.parametrize("query", [gmv_reconciliation, item_revenue])
def test_joins_on_order_id_avoid_shuffle(spark, sample, bucketed, capsys, query):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        result = query(spark, bucketed)
        result.explain()
        assert "Exchange hashpartitioning" not in capsys.readouterr().out
        assert_matches_sql(result, query.__name__, sample)


def test_top_customers_shuffles_only_once(spark, sample, bucketed, capsys):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        result = top_customers(spark, bucketed)
        result.explain()
        assert capsys.readouterr().out.count("Exchange") == 1
        assert_matches_sql(result, "top_customers", sample)


def test_materialized_join_is_bypassed_when_customers_are_replaced(spark, bucketed):
    shop = Marketplace.open(spark, bucketed)
    assert buyer_orders(shop.with_table(CUSTOMERS, shop.customers.limit(0))).isEmpty()


def test_catalog_table_can_be_streamed(spark, sample, bucketed, tmp_path):
    spend_df = stream_customer_spend(spark, bucketed, str(tmp_path))
    assert_matches_sql(spend_df, "stream_customer_spend", sample)


def test_existing_tables_are_not_overwritten(spark, small, bucketed):
    count_before = spark.table("by_order.shop_orders").count()
    assert (
        main(["bucket", "--data", small, "--database", "by_order", "--buckets", "4"])
        == 1
    )
    assert spark.table("by_order.shop_orders").count() == count_before


def test_table_with_hot_key_is_not_bucketed(spark, odd, monkeypatch):
    monkeypatch.setattr(windows, "TASK_ROWS", 10)
    bucketing.write_bucketed_tables(
        spark, Marketplace.open(spark, odd), "with_hot_orders", buckets=16
    )

    def get_bucket_columns(table: str) -> list[str]:
        columns = spark.catalog.listColumns(f"with_hot_orders.{table}")
        return [column.name for column in columns if column.isBucket]

    assert (get_bucket_columns("order_items"), get_bucket_columns("payments")) == (
        [],
        ["order_id"],
    )
