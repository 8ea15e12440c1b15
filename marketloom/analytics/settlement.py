"""Seller settlement: allocate each order's payments among its sellers, exact to the cent."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, greatest, isnotnull, lit, pmod, when

from marketloom.analytics.facts import PURCHASED_AT, aggregate_order_payments, revenue
from marketloom.functions.dates import month_start
from marketloom.functions.numbers import (
    TOTAL_TYPE,
    from_cents,
    integer_divide,
    to_cents,
    cast_decimals_to_double,
)
from marketloom.operators.joins import lookup
from marketloom.operators.windows import window_for
from marketloom.sources.marketplace import Marketplace
from marketloom.sources.monthly_tables import MonthlyTables
from marketloom.sources.workspace import new_folder_path, stage

SCHEMAS = {
    "ledger": f"month date, order_id string, seller_id string, amount {TOTAL_TYPE}",
    "statements": f"month date, seller_id string, orders bigint, allocated {TOTAL_TYPE}",
}

# Two values of this type can be multiplied without losing precision.
CENTS_TYPE = "decimal(19,0)"


class UnbalancedLedgerError(Exception):
    """Seller allocations do not reconcile with order payments. Nothing has been published."""


def paid_orders(marketplace: Marketplace) -> DataFrame:
    """Return the purchase `month` and total `paid` for each order with a non-null payment."""
    payment_totals = aggregate_order_payments(marketplace.payments).filter(
        isnotnull("paid")
    )
    orders = marketplace.orders.select(
        "order_id", month_start(PURCHASED_AT).alias("month")
    )
    return orders.join(payment_totals.select("order_id", "paid"), "order_id")


def allocate_payments(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Build the ledger from the output of `paid_orders`, with one `amount` per order and seller.

    Payments are allocated pro rata by item value, or equally if no seller has a positive value.
    Uses the largest remainder method: shares are rounded down, and leftover cents go to the
    largest remainders, with ties broken by lowest seller ID. An order without items is allocated
    to a null seller.
    """
    seller_value = greatest(to_cents(F.sum(revenue())), lit(0)).alias("value")
    seller_totals = items.groupBy("order_id", "seller_id").agg(seller_value)
    order_sellers = stage(
        orders.join(seller_totals, "order_id", "left").fillna(0, "value")
    )
    order_totals = stage(
        order_sellers.groupBy("order_id").agg(
            F.sum("value").alias("worth"), count("*").alias("sellers")
        )
    )

    is_pro_rata = col("worth") > 0
    paid_cents = to_cents(col("paid"))
    weighted_cents = paid_cents.cast(CENTS_TYPE) * when(
        is_pro_rata, col("value")
    ).otherwise(1).cast(CENTS_TYPE)
    total_weight = when(is_pro_rata, col("worth")).otherwise(col("sellers"))
    remainder = pmod(weighted_cents, total_weight)
    shares = lookup(order_sellers, order_totals, ["order_id"]).withColumns(
        {
            "share": integer_divide(weighted_cents - remainder, total_weight),
            "remainder": remainder,
            "claims": lit(1),
        }
    )
    max_sellers = order_totals.agg(F.max("sellers")).first()[0] or 0
    remainder_window = window_for(
        shares, ["order_id"], [desc("remainder"), "seller_id"], max_sellers
    )
    gets_extra_cent = col("claims_before") < paid_cents - col("share_total")
    amount = from_cents(col("share") + gets_extra_cent.cast("int")).cast(TOTAL_TYPE)
    ranked_shares = remainder_window.running_totals("share", "claims")
    return ranked_shares.select(
        "month", "order_id", "seller_id", amount.alias("amount")
    )


def check_balance(ledger: DataFrame, orders: DataFrame) -> None:
    """Raise `UnbalancedLedgerError` unless each order's ledger amounts sum to its `paid` total."""
    entries = ledger.select("order_id", "amount").union(
        orders.select("order_id", -col("paid"))
    )
    balances = entries.groupBy("order_id").agg(F.sum("amount").alias("balance"))
    if unbalanced_count := balances.filter("balance != 0").count():
        raise UnbalancedLedgerError(
            f"The amounts of {unbalanced_count} orders differ from their payments"
        )


def statements(ledger: DataFrame) -> DataFrame:
    """Aggregate the order count and allocated amount per month and seller."""
    totals = count("*").alias("orders"), F.sum("amount").cast(TOTAL_TYPE).alias(
        "allocated"
    )
    return ledger.groupBy("month", "seller_id").agg(*totals)


def seller_settlement(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    month: date | None = None,
) -> DataFrame:
    """Write the seller ledger and monthly statements, and return the stored statements.

    If `month` is given, only that month is recomputed and overwritten.
    """
    marketplace = Marketplace.open(spark, data_dir)
    orders = paid_orders(marketplace)
    if month:
        orders = orders.filter(col("month") == month.replace(day=1))
    orders = stage(orders)
    ledger = stage(allocate_payments(orders, marketplace.items))
    check_balance(ledger, orders)

    tables = MonthlyTables(
        spark, folder or new_folder_path(spark, "settlement"), SCHEMAS
    )
    tables.replace({"ledger": ledger, "statements": statements(ledger)}, month)
    return cast_decimals_to_double(tables.read("statements"))
