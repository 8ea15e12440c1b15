"""Shared joins and definitions for the analytics modules.

`customer_id` is generated per order; `customer_unique_id` identifies the buyer across orders.
Gross merchandise value (GMV) is based on payments at the buyer level and on price plus freight
at the item level. The two totals may differ.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lit,
    to_date,
    when,
)

from marketloom.operators.joins import join_dimension
from marketloom.sources.marketplace import Marketplace

BUYER_KEY = "customer_unique_id"
ITEM_KEY = ["order_id", "order_item_id"]
PURCHASED_AT = "order_purchase_timestamp"
APPROVED_AT = "order_approved_at"
SHIPPED_AT = "order_delivered_carrier_date"
DELIVERED_AT = "order_delivered_customer_date"
ESTIMATED_DELIVERY_AT = "order_estimated_delivery_date"

# Order statuses, matched exactly, and the label for a missing category or state.
STATUSES = (
    "created",
    "approved",
    "processing",
    "shipped",
    "delivered",
    "canceled",
    "unavailable",
)
CANCELED = "canceled"
UNSOLD_STATUSES = ("canceled", "unavailable")
UNKNOWN = "unknown"


def filter_dated_orders(orders: DataFrame) -> DataFrame:
    """Return orders with a non-null purchase timestamp."""
    return orders.filter(col(PURCHASED_AT).isNotNull())


def is_sold(excluded: Sequence[str] = UNSOLD_STATUSES) -> Column:
    """Return whether an order has a purchase timestamp and a non-null status not in `excluded`."""
    status = col("order_status")
    return (
        col(PURCHASED_AT).isNotNull()
        & status.isNotNull()
        & ~status.isin(list(excluded))
    )


def latest_purchase_date(orders: DataFrame) -> Column:
    """Return the latest purchase date as a scalar subquery, for use as the as-of date."""
    return orders.agg(to_date(F.max(PURCHASED_AT))).scalar()


def revenue() -> Column:
    """Return an item's price plus freight, or null if either is null."""
    return col("price") + col("freight_value")


def delay_band() -> Column:
    """Bucket orders by delivery delay, in calendar days past the estimated delivery date."""
    delay_days = datediff(DELIVERED_AT, ESTIMATED_DELIVERY_AT)
    return (
        when(col(DELIVERED_AT).isNull(), "not_delivered")
        .when(col(ESTIMATED_DELIVERY_AT).isNull(), "no_estimate")
        .when(delay_days <= 0, "on_time")
        .when(delay_days <= 3, "late_1_3")
        .when(delay_days <= 7, "late_4_7")
        .otherwise("late_8_plus")
        .alias("band")
    )


def buyer_orders(
    marketplace: Marketplace, order_details: DataFrame | None = None
) -> DataFrame:
    """Return orders joined to their buyers and, optionally, left-joined to `order_details`.

    Orders without a customer record are dropped. `order_details` is joined first so that
    `order_id` can be pruned before the customer join.
    """
    orders = (
        marketplace.orders if marketplace.prejoined is None else marketplace.prejoined
    )
    if order_details is not None:
        orders = orders.join(order_details, "order_id", "left")
    return (
        orders.join(marketplace.customers, "customer_id")
        if marketplace.prejoined is None
        else orders
    )


def aggregate_order_payments(payments: DataFrame) -> DataFrame:
    """Return the payment count, null payment value count and total `paid` for each order."""
    return payments.groupBy("order_id").agg(
        count("*").alias("payment_count"),
        count_if(col("payment_value").isNull()).alias("blank_payments"),
        F.sum("payment_value").alias("paid"),
    )


def get_buyer_payments(marketplace: Marketplace) -> DataFrame:
    """Return one row per order with its buyer and payment totals (null if it has no payments)."""
    orders = buyer_orders(marketplace, aggregate_order_payments(marketplace.payments))
    return orders.select(BUYER_KEY, "order_id", PURCHASED_AT, "payment_count", "paid")


def aggregate_buyer_totals(orders: DataFrame) -> DataFrame:
    """Aggregate the output of `get_buyer_payments` to one row per buyer.

    `total_spend` is null for buyers with no payment values.
    """
    return orders.groupBy(BUYER_KEY).agg(
        to_date(F.max(PURCHASED_AT)).alias("last_order_date"),
        count("*").alias("orders"),
        count("payment_count").alias("paid_orders"),
        F.sum("paid").alias("total_spend"),
    )


def buyers(marketplace: Marketplace) -> DataFrame:
    """Return order and payment totals for every buyer in the marketplace."""
    return aggregate_buyer_totals(get_buyer_payments(marketplace))


def get_product_categories(marketplace: Marketplace) -> DataFrame:
    """Return each product's English `category`, falling back to the original, then "unknown"."""
    translated_products = marketplace.products.join(
        marketplace.category_translation, "product_category_name", "left"
    )
    category = coalesce(
        "product_category_name_english", "product_category_name", lit(UNKNOWN)
    )
    return translated_products.select("product_id", category.alias("category"))


def get_categorized_items(marketplace: Marketplace) -> DataFrame:
    """Return items that have a matching product, with `revenue` and `category` added."""
    items = marketplace.items.withColumn("revenue", revenue())
    products = get_product_categories(marketplace)
    return join_dimension(
        items, products, "product_id", marketplace.products.count(), spread_by=ITEM_KEY
    )


def get_items_with_sellers(
    marketplace: Marketplace, seller_details: DataFrame
) -> DataFrame:
    """Left-join items to `seller_details` on `seller_id`."""
    return join_dimension(
        marketplace.items,
        seller_details,
        "seller_id",
        marketplace.sellers.count(),
        ITEM_KEY,
        "left",
    )


def get_sold_items(
    marketplace: Marketplace, excluded: Sequence[str] = UNSOLD_STATUSES
) -> DataFrame:
    """Join categorized items to the orders that satisfy `is_sold`."""
    return get_categorized_items(marketplace).join(
        marketplace.orders.filter(is_sold(excluded)), "order_id"
    )
