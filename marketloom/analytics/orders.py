"""Order-level amounts. Items, payments and reviews are each aggregated to one row per order
before joining, which prevents join fan-out and gives large and small orders equal weight.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when

from marketloom.analytics.facts import (
    BUYER_KEY,
    PURCHASED_AT,
    aggregate_order_payments,
    revenue,
)
from marketloom.functions.dates import month_start
from marketloom.functions.numbers import (
    TOTAL_TYPE,
    zero_if_null,
    percent,
    ratio,
    cast_decimals_to_double,
)
from marketloom.sources.marketplace import Marketplace
from marketloom.sources.monthly_tables import MonthlyTables
from marketloom.sources.workspace import new_folder_path

FACTS_TABLE = "order_facts"
FACTS_SCHEMA = (
    f"order_id string, order_status string, {BUYER_KEY} string, customer_state string, month date,"
    f" item_count bigint, item_gmv {TOTAL_TYPE}, paid {TOTAL_TYPE}, review_score smallint"
)


def compute_order_amounts(marketplace: Marketplace) -> DataFrame:
    """Return every order with its item and payment totals, null where there are no such rows."""
    item_totals = marketplace.items.groupBy("order_id").agg(
        count("*").alias("item_count"),
        count_if(revenue().isNull()).alias("blank_items"),
        F.sum(revenue()).alias("item_gmv"),
    )
    orders_with_items = marketplace.orders.join(item_totals, "order_id", "left")
    return orders_with_items.join(
        aggregate_order_payments(marketplace.payments), "order_id", "left"
    )


def denormalize_orders(marketplace: Marketplace) -> DataFrame:
    """Return one row per order with its buyer, amounts and latest answered review's score."""
    latest_review = F.max(
        struct("review_answer_timestamp", "review_id", "review_score")
    )
    review_scores = marketplace.reviews.groupBy("order_id").agg(
        latest_review["review_score"].alias("review_score")
    )
    orders_with_scores = compute_order_amounts(marketplace).join(
        review_scores, "order_id", "left"
    )
    return orders_with_scores.join(marketplace.customers, "customer_id", "left").select(
        "order_id",
        "order_status",
        BUYER_KEY,
        "customer_state",
        month_start(PURCHASED_AT).alias("month"),
        zero_if_null("item_count").alias("item_count"),
        col("item_gmv").cast(TOTAL_TYPE),
        col("paid").cast(TOTAL_TYPE),
        "review_score",
    )


def find_payment_mismatches(order_amounts: DataFrame) -> DataFrame:
    """Return orders whose payments and items do not reconcile, with the first matching `issue`.

    Expects the output of `compute_order_amounts`.
    """
    difference = col("paid") - col("item_gmv")
    issue = (
        when(col("item_count").isNull(), "no_items")
        .when(col("payment_count").isNull(), "no_payments")
        .when(col("blank_items") + col("blank_payments") > 0, "null_amount")
        .when(difference > 0, "overpaid")
        .when(difference < 0, "underpaid")
    )
    return order_amounts.select(
        "order_id",
        "item_gmv",
        "paid",
        difference.alias("difference"),
        issue.alias("issue"),
    ).filter(col("issue").isNotNull())


def compute_payment_mix(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate payments by purchase month and type, with each type's share of the month total."""
    order_payments = payments.groupBy("order_id", "payment_type").agg(
        count("*").alias("payment_count"),
        F.sum("payment_value").alias("paid"),
        F.sum("payment_installments").alias("installments"),
        count("payment_installments").alias("plans"),
    )
    payment_mix = (
        order_payments.join(
            orders.select("order_id", month_start(PURCHASED_AT).alias("month")),
            "order_id",
        )
        .groupBy("month", "payment_type")
        .agg(
            F.sum("payment_count").alias("payment_count"),
            count("*").alias("orders"),
            zero_if_null(F.sum("paid")).alias("paid"),
            ratio(F.sum("installments"), F.sum("plans")).alias("avg_installments"),
        )
    )
    month_total = F.sum("paid").over(Window.partitionBy("month"))
    share = percent(col("paid"), month_total).alias("share_pct")
    return payment_mix.select(
        "month",
        "payment_type",
        "payment_count",
        "orders",
        "paid",
        share,
        "avg_installments",
    )


def order_facts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    month: date | None = None,
) -> DataFrame:
    """Write the denormalized order fact table, partitioned by purchase month, and return it.

    If `month` is given, only that partition is overwritten.
    """
    tables = MonthlyTables(
        spark,
        output_dir or new_folder_path(spark, "order-facts"),
        {FACTS_TABLE: FACTS_SCHEMA},
    )
    tables.replace(
        {FACTS_TABLE: denormalize_orders(Marketplace.open(spark, data_dir))}, month
    )
    return cast_decimals_to_double(tables.read(FACTS_TABLE))


def gmv_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose payments do not reconcile with item price plus freight."""
    return cast_decimals_to_double(
        find_payment_mismatches(
            compute_order_amounts(Marketplace.open(spark, data_dir))
        )
    )


def payment_mix_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly payments by type, with shares and average installment counts."""
    marketplace = Marketplace.open(spark, data_dir)
    return cast_decimals_to_double(
        compute_payment_mix(marketplace.payments, marketplace.orders)
    )
