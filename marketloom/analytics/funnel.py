"""Order funnel metrics: stage counts, conversion rates, step durations and backlog.

Each stage is counted from its own timestamp, independently of the status and the other stages.
A later stage can therefore have a higher count than an earlier one, and canceled orders can be
counted in any stage.
"""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count_if,
    date_add,
    greatest,
    inline,
    least,
    lit,
    struct,
    to_date,
    when,
)

from marketloom.analytics.facts import (
    APPROVED_AT,
    CANCELED,
    DELIVERED_AT,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
    SHIPPED_AT,
    filter_dated_orders,
    is_sold,
)
from marketloom.functions.dates import HOUR, micros_between, month_start, time_bucket
from marketloom.functions.numbers import zero_if_null, percent, cast_decimals_to_double
from marketloom.operators.quantiles import MEDIAN, P90, exact_quantiles
from marketloom.operators.spans import count_open_spans_per_day
from marketloom.sources.marketplace import Marketplace

STAGES = ("purchased", "approved", "shipped", "delivered")
STAGE_TIMESTAMP_COLUMNS = (PURCHASED_AT, APPROVED_AT, SHIPPED_AT, DELIVERED_AT)
STEPS = ("approve", "ship", "deliver")

# Maps each rate to its (numerator, denominator) count columns.
RATE_DEFINITIONS = {
    "approve_rate_pct": ("approved", "purchased"),
    "ship_rate_pct": ("shipped", "approved"),
    "deliver_rate_pct": ("delivered", "shipped"),
    "overall_conversion_pct": ("delivered", "purchased"),
    "cancel_rate_pct": ("canceled", "purchased"),
}


def stage_conditions() -> dict[str, Column]:
    """Return the order predicate for each funnel count."""
    return {
        "purchased": lit(True),
        "approved": col(APPROVED_AT).isNotNull(),
        "shipped": col(SHIPPED_AT).isNotNull(),
        "delivered": col(DELIVERED_AT).isNotNull(),
        "canceled": col("order_status").eqNullSafe(CANCELED),
    }


def _stage_counts(counted: bool = False) -> list[Column]:
    if counted:
        return [zero_if_null(F.sum(name)).alias(name) for name in stage_conditions()]
    return [
        count_if(condition).alias(name)
        for name, condition in stage_conditions().items()
    ]


def _rate(name: str) -> Column:
    numerator, denominator = RATE_DEFINITIONS[name]
    return percent(col(numerator), col(denominator))


def count_stages_by_hour(orders: DataFrame) -> DataFrame:
    """Return the funnel counts and latest purchase timestamp for each purchase hour."""
    orders_by_hour = orders.groupBy(time_bucket(col(PURCHASED_AT), HOUR).alias("hour"))
    return orders_by_hour.agg(F.max(PURCHASED_AT).alias(PURCHASED_AT), *_stage_counts())


def compute_conversion(orders: DataFrame, counted: bool = False) -> DataFrame:
    """Return a single row of funnel counts and rates.

    Set `counted` if `orders` is the pre-aggregated output of `count_stages_by_hour`.
    """
    totals = orders.agg(*_stage_counts(counted))
    return totals.withColumns({name: _rate(name) for name in RATE_DEFINITIONS})


def compute_monthly_delivery(orders: DataFrame, counted: bool = False) -> DataFrame:
    """Compute delivery counts and rates by purchase month.

    Orders without a purchase timestamp are grouped under a null month, sorted last.
    """
    counts = orders.groupBy(month_start(PURCHASED_AT).alias("month")).agg(
        *_stage_counts(counted)
    )
    rate = _rate("overall_conversion_pct").alias("delivery_rate_pct")
    return counts.select("month", "purchased", "delivered", rate).orderBy(
        asc_nulls_last("month")
    )


def unpivot_stages(counts: DataFrame) -> DataFrame:
    """Unpivot the four stage counts from `compute_conversion` into numbered rows."""
    stage_structs = [
        struct(lit(i), lit(stage), col(stage).alias("orders"))
        for i, stage in enumerate(STAGES, 1)
    ]
    return counts.select(
        inline(array(*stage_structs)).alias("stage_order", "stage", "orders")
    )


def compute_conversion_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute the funnel per raw `customer_state` value, grouping missing states under null."""
    orders_with_state = orders.join(customers, "customer_id", "left")
    counts = orders_with_state.groupBy("customer_state").agg(*_stage_counts())
    rate_names = ("overall_conversion_pct", "cancel_rate_pct")
    return counts.withColumns({name: _rate(name) for name in rate_names})


def compute_step_durations(orders: DataFrame) -> DataFrame:
    """Compute each step's median and 90th percentile duration in hours, by purchase month.

    Negative durations are counted as `out_of_order` and excluded from the quantiles.
    """
    step_structs = [
        struct(lit(step), micros_between(col(start), col(end)))
        for step, (start, end) in zip(STEPS, pairwise(STAGE_TIMESTAMP_COLUMNS))
    ]
    month = month_start(PURCHASED_AT).alias("month")
    durations = (
        filter_dated_orders(orders)
        .select(month, inline(array(*step_structs)).alias("step", "micros"))
        .filter(col("micros").isNotNull())
        .withColumn("micros", when(col("micros") >= 0, col("micros")))
    )
    quantiles = {"median_hours": MEDIAN, "p90_hours": P90}
    return exact_quantiles(
        durations, ["month", "step"], "micros", quantiles, band_width=HOUR
    ).select(
        "month",
        "step",
        col("row_count").alias("orders"),
        (col("row_count") - col("value_count")).alias("out_of_order"),
        *[(col(name) / HOUR).alias(name) for name in quantiles],
    )


def compute_daily_backlog(orders: DataFrame) -> DataFrame:
    """Count the undelivered, unshipped and overdue sold orders at the end of each day."""
    purchase_date, ship_date, delivery_date, estimated_date = map(
        to_date, (PURCHASED_AT, SHIPPED_AT, DELIVERED_AT, ESTIMATED_DELIVERY_AT)
    )
    overdue_start = when(
        estimated_date.isNotNull(), greatest(purchase_date, date_add(estimated_date, 1))
    )
    spans = {
        "open_orders": (purchase_date, delivery_date),
        "not_shipped": (purchase_date, least(ship_date, delivery_date)),
        "overdue": (overdue_start, delivery_date),
    }
    return count_open_spans_per_day(orders.filter(is_sold()), purchase_date, spans)


def funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchased, approved, shipped, delivered and canceled counts with conversion rates."""
    return cast_decimals_to_double(
        compute_conversion(Marketplace.open(spark, data_dir).orders)
    )


def funnel_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchased and delivered order counts and the delivery rate by purchase month."""
    return cast_decimals_to_double(
        compute_monthly_delivery(Marketplace.open(spark, data_dir).orders)
    )


def funnel_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per funnel stage, for use in a bar chart."""
    return unpivot_stages(compute_conversion(Marketplace.open(spark, data_dir).orders))


def funnel_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return funnel counts and rates by customer state."""
    marketplace = Marketplace.open(spark, data_dir)
    return cast_decimals_to_double(
        compute_conversion_by_state(marketplace.orders, marketplace.customers)
    )


def funnel_stage_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approval, shipping and delivery durations by purchase month."""
    return compute_step_durations(Marketplace.open(spark, data_dir).orders)


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return end-of-day counts of open, unshipped and overdue orders."""
    return compute_daily_backlog(Marketplace.open(spark, data_dir).orders)
