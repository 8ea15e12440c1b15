"""Streaming sales and buyer metrics. Each job streams one table and looks up the rest in `shop`.

Joins run inside each micro-batch rather than in the streaming plan, where adaptive query execution
cannot split skewed keys. State is persisted in tables, and a batch rewrites only the affected data.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, to_date

from marketloom.analytics import cohorts
from marketloom.analytics.categories import weekly_totals
from marketloom.analytics.facts import (
    BUYER_KEY,
    ITEM_KEY,
    PURCHASED_AT,
    buyer_orders,
    filter_dated_orders,
    aggregate_order_payments,
    get_sold_items,
)
from marketloom.functions.dates import MINUTE
from marketloom.functions.numbers import TOTAL_TYPE, sums, cast_decimals_to_double
from marketloom.operators.joins import union_all
from marketloom.operators.spans import merge_close_spans
from marketloom.sources.keyed_table import KeyedTable
from marketloom.sources.marketplace import Marketplace
from marketloom.sources.schema import ORDER_ITEMS, ORDERS, PAYMENTS
from marketloom.sources.workspace import cached, new_folder_path
from marketloom.streaming.base import StreamJob, stream_table


class WeeklySales(StreamJob):
    """Maintain weekly category totals from a stream of order items."""

    def __init__(self, spark: SparkSession, folder: str, shop: Marketplace):
        super().__init__(folder)
        self.shop = shop
        schema = f"week date, category string, gmv {TOTAL_TYPE}, items_sold bigint"
        self.totals = KeyedTable(
            spark, f"{folder}/totals", schema, key=["week", "category"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*ITEM_KEY, "product_id", "price", "freight_value")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        increments_df = weekly_totals(
            get_sold_items(self.shop.around(ORDER_ITEMS, batch_df))
        )
        self.totals.accumulate(batch_id, increments_df, *sums("gmv", "items_sold"))

    def result(self) -> DataFrame:
        return self.totals.read()


class BuyerSpend(StreamJob):
    """Maintain each buyer's paid order count, spend and last order date from a payment stream."""

    def __init__(self, spark: SparkSession, folder: str, shop: Marketplace):
        super().__init__(folder)
        self.shop = shop
        schema = f"{BUYER_KEY} string, orders bigint, total_spend {TOTAL_TYPE}, last_order_date date"
        self.spend = KeyedTable(spark, f"{folder}/spend", schema, key=[BUYER_KEY])
        self.counted = KeyedTable(
            spark, f"{folder}/counted", "order_id string", key=["order_id"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("order_id", "payment_value")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        shop = self.shop.around(PAYMENTS, batch_df)
        with cached(
            aggregate_order_payments(batch_df).select("order_id", "paid")
        ) as payments_df:
            existing_df = self.counted.matching(
                payments_df.select("order_id"), before=batch_id
            )
            flagged_df = payments_df.join(
                existing_df.withColumn("known", lit(True)), "order_id", "left"
            )
            is_new_order = col("known").isNull()
            increments_df = (
                flagged_df.join(shop.orders, "order_id")
                .join(shop.customers, "customer_id")
                .groupBy(BUYER_KEY)
                .agg(
                    count_if(is_new_order).alias("orders"),
                    F.sum("paid").alias("total_spend"),
                    to_date(F.max(PURCHASED_AT)).alias("last_order_date"),
                )
            )
            self.counted.merge(batch_id, flagged_df.filter(is_new_order))
            last_order_date = F.max("last_order_date").alias("last_order_date")
            self.spend.accumulate(
                batch_id, increments_df, *sums("orders", "total_spend"), last_order_date
            )

    def result(self) -> DataFrame:
        return self.spend.read()


class LiveRetention(StreamJob):
    """Maintain cohort retention from a stream of orders.

    Each batch retracts its buyers' previous counts and adds them back with the new active months
    included. This also moves a buyer to an earlier cohort when an older order arrives late.
    """

    def __init__(self, spark: SparkSession, folder: str, shop: Marketplace):
        super().__init__(folder)
        self.shop = shop
        self.months = KeyedTable(
            spark,
            f"{folder}/months",
            f"{BUYER_KEY} string, order_month date",
            [BUYER_KEY, "order_month"],
        )
        schema = (
            "cohort_month date, cohort_users bigint, month_number int, retained_users bigint,"
            " retention_pct decimal(5,2)"
        )
        self.retention = KeyedTable(
            spark, f"{folder}/retention", schema, key=cohorts.COHORT_CELL_KEY
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_dated_orders(stream_df).select("customer_id", PURCHASED_AT)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        orders_df = buyer_orders(self.shop.around(ORDERS, batch_df))
        self.months.merge(batch_id, cohorts.get_active_buyer_months(orders_df))
        upserted_df = self.months.upserted_by(batch_id)
        with cached(
            self.months.matching(upserted_df.select(BUYER_KEY), before=batch_id)
        ) as existing_df:
            users = col("retained_users")
            count_dfs = [
                self.retention.read(before=batch_id).select(
                    *cohorts.COHORT_CELL_KEY, users
                ),
                cohorts.count_by_cohort_cell(existing_df).withColumn(
                    "retained_users", -users
                ),
                cohorts.count_by_cohort_cell(
                    existing_df.unionByName(upserted_df).distinct()
                ),
            ]
            totals_df = (
                union_all(count_dfs)
                .groupBy(cohorts.COHORT_CELL_KEY)
                .agg(F.sum(users).alias("retained_users"))
            )
            self.retention.replace(
                batch_id, cohorts.compute_retention_rates(totals_df.filter(users > 0))
            )

    def result(self) -> DataFrame:
        return self.retention.read()


class PurchaseSessions(StreamJob):
    """Sessionize a stream of orders. A gap longer than `max_gap` microseconds ends a session.

    New orders are merged with their buyers' stored sessions, so a late-arriving order can
    combine two sessions into one.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        shop: Marketplace,
        max_gap: int = 30 * MINUTE,
    ):
        super().__init__(folder)
        self.shop = shop
        self.max_gap = max_gap
        schema = f"{BUYER_KEY} string, session_start timestamp_ntz, session_end timestamp_ntz, orders bigint"
        self.sessions = KeyedTable(
            spark, f"{folder}/sessions", schema, [BUYER_KEY, "session_start"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_dated_orders(stream_df).select("customer_id", PURCHASED_AT)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        orders_df = buyer_orders(self.shop.around(ORDERS, batch_df))
        order_spans_df = orders_df.select(BUYER_KEY, PURCHASED_AT, PURCHASED_AT, lit(1))
        with cached(order_spans_df.toDF(*self.sessions.schema.names)) as incoming_df:
            existing_df = self.sessions.matching(
                incoming_df.select(BUYER_KEY), before=batch_id
            )
            spans_df = existing_df.unionByName(incoming_df)
            merged_df = merge_close_spans(
                spans_df, *self.sessions.schema.names, max_gap=self.max_gap
            )
            self.sessions.merge(batch_id, merged_df, removed=existing_df)

    def result(self) -> DataFrame:
        return self.sessions.read()


def stream_category_weekly_gmv(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Update weekly category totals as sold items arrive."""
    folder = folder or new_folder_path(spark, "weekly-sales")
    job = WeeklySales(spark, folder, Marketplace.open(spark, data_dir))
    return cast_decimals_to_double(
        job.catch_up(stream_table(spark, data_dir, ORDER_ITEMS))
    )


def stream_customer_spend(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Update each buyer's paid order count, spend and last order date as payments arrive."""
    folder = folder or new_folder_path(spark, "buyer-spend")
    job = BuyerSpend(spark, folder, Marketplace.open(spark, data_dir))
    return cast_decimals_to_double(
        job.catch_up(stream_table(spark, data_dir, PAYMENTS))
    )


def stream_cohort_retention(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Update cohort retention as orders arrive, including out-of-order arrivals."""
    folder = folder or new_folder_path(spark, "live-retention")
    job = LiveRetention(spark, folder, Marketplace.open(spark, data_dir))
    return cast_decimals_to_double(job.catch_up(stream_table(spark, data_dir, ORDERS)))


def stream_purchase_sessions(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Sessionize each buyer's orders to distinguish split carts from repeat visits."""
    folder = folder or new_folder_path(spark, "purchase-sessions")
    job = PurchaseSessions(spark, folder, Marketplace.open(spark, data_dir))
    return job.catch_up(stream_table(spark, data_dir, ORDERS))
