"""Monthly cohorts: buyers grouped by the month of their first dated order, regardless of status."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_min,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    first,
    lag,
    lead,
    lit,
    map_from_entries,
    sort_array,
    stack,
    struct,
    when,
)

from marketloom.analytics.facts import (
    BUYER_KEY,
    PURCHASED_AT,
    buyer_orders,
    get_buyer_payments,
    filter_dated_orders,
)
from marketloom.functions.dates import month_start, calendar_months_between
from marketloom.functions.numbers import (
    zero_if_null,
    percent,
    ratio,
    cast_decimals_to_double,
)
from marketloom.operators.expansion import repeat_rows
from marketloom.sources.marketplace import Marketplace

BUYER_MONTH_KEY = [BUYER_KEY, "order_month"]
COHORT_CELL_KEY = ["cohort_month", "month_number"]
TWO_YEAR_MONTH_OFFSETS = range(24)


def with_order_month(orders: DataFrame) -> DataFrame:
    """Drop orders without a purchase date and add `order_month`."""
    return filter_dated_orders(orders).withColumn(
        "order_month", month_start(PURCHASED_AT)
    )


def get_cohort_activity(orders: DataFrame) -> DataFrame:
    """Return one row per dated order with its buyer's cohort month and the month offset.

    A buyer's orders in the same month produce identical rows, so they are pre-aggregated to a
    count and only expanded at the end.
    """
    order_counts = with_cohort_columns(
        with_order_month(orders).groupBy(BUYER_MONTH_KEY).count()
    )
    expanded = repeat_rows(order_counts, BUYER_MONTH_KEY, col("count"), "copy")
    return expanded.select("cohort_month", "order_month", BUYER_KEY, "month_number")


def get_active_buyer_months(orders: DataFrame) -> DataFrame:
    """Return one row per buyer and month with at least one order."""
    return with_order_month(orders).select(BUYER_MONTH_KEY).distinct()


def with_cohort_columns(buyer_months: DataFrame) -> DataFrame:
    """Add `cohort_month` and `month_number`.

    The input has one row per buyer and month, so window partitions stay small.
    """
    cohort_month = F.min("order_month").over(Window.partitionBy(BUYER_KEY))
    with_cohort = buyer_months.withColumn("cohort_month", cohort_month)
    return with_cohort.withColumn(
        "month_number", calendar_months_between("cohort_month", "order_month")
    )


def count_by_cohort_cell(buyer_months: DataFrame) -> DataFrame:
    """Count buyers per cohort and month offset from `get_active_buyer_months` output."""
    return (
        with_cohort_columns(buyer_months)
        .groupBy(COHORT_CELL_KEY)
        .agg(count("*").alias("retained_users"))
    )


def count_retained_buyers(orders: DataFrame) -> DataFrame:
    """Compute the `count_by_cohort_cell` result directly from orders, with one shuffle by buyer.

    Each collected set is bounded by the number of calendar months in the data.
    """
    months_by_buyer = (
        with_order_month(orders)
        .groupBy(BUYER_KEY)
        .agg(collect_set("order_month").alias("months"))
    )
    buyer_months = months_by_buyer.select(
        array_min("months").alias("cohort_month"), explode("months").alias("month")
    ).withColumn("month_number", calendar_months_between("cohort_month", "month"))
    return buyer_months.groupBy(COHORT_CELL_KEY).agg(count("*").alias("retained_users"))


def cohort_size(count_col: str) -> Column:
    """Return the count for a cohort's first month, when all its buyers are active by definition."""
    return first(count_col).over(
        Window.partitionBy("cohort_month").orderBy("month_number")
    )


def compute_retention_rates(cohort_counts: DataFrame) -> DataFrame:
    """Add the cohort size and retention percentage to the `retained_users` counts."""
    with_cohort_size = cohort_counts.withColumn(
        "cohort_users", cohort_size("retained_users")
    )
    retention_pct = percent(col("retained_users"), col("cohort_users")).alias(
        "retention_pct"
    )
    return with_cohort_size.select(
        "cohort_month", "cohort_users", "month_number", "retained_users", retention_pct
    )


def retention(orders: DataFrame) -> DataFrame:
    """Compute non-cumulative monthly retention per cohort. Months without orders are omitted."""
    return compute_retention_rates(count_retained_buyers(orders)).orderBy(
        COHORT_CELL_KEY
    )


def pivot_retention(
    rates: DataFrame, offsets: Sequence[int] | None = None
) -> DataFrame:
    """Pivot retention rates to one column per month offset, defaulting to all offsets present."""
    if offsets is None:
        offsets = rates.agg(sort_array(collect_set("month_number"))).first()[0]
    rates_by_offset = map_from_entries(
        collect_list(struct("month_number", "retention_pct"))
    )
    cohorts = rates.groupBy("cohort_month").agg(rates_by_offset.alias("rates"))
    columns = [col("rates")[offset].alias(f"month_{offset}") for offset in offsets]
    return cohorts.select("cohort_month", *columns).orderBy("cohort_month")


def compute_cohort_revenue(orders: DataFrame) -> DataFrame:
    """Compute each cohort's monthly revenue, cumulative revenue and cumulative revenue per buyer."""
    buyer_months = (
        with_order_month(orders)
        .groupBy(BUYER_MONTH_KEY)
        .agg(F.sum("paid").alias("paid"))
    )
    monthly_totals = (
        with_cohort_columns(buyer_months)
        .groupBy(COHORT_CELL_KEY)
        .agg(count("*").alias("users"), zero_if_null(F.sum("paid")).alias("revenue"))
    )
    cumulative_window = Window.partitionBy("cohort_month").orderBy("month_number")
    return monthly_totals.select(
        *COHORT_CELL_KEY,
        cohort_size("users").alias("cohort_users"),
        "revenue",
        F.sum("revenue").over(cumulative_window).alias("cumulative_revenue"),
    ).withColumn(
        "revenue_per_user", ratio(col("cumulative_revenue"), col("cohort_users"))
    )


def compute_growth_accounting(buyer_months: DataFrame) -> DataFrame:
    """Count new, retained, returned and lapsed buyers per month.

    Expects `get_active_buyer_months` output. Retained and lapsed buyers were active in the
    previous month, while returned buyers were last active before that.
    """
    month = col("order_month")
    buyer_window = Window.partitionBy(BUYER_KEY).orderBy("order_month")
    prev_active_month = lag(month).over(buyer_window)
    next_month = add_months(month, 1)
    status = when(prev_active_month.isNull(), "new").when(
        add_months(prev_active_month, 1) == month, "retained"
    )
    lapses_next_month = ~next_month.eqNullSafe(lead(month).over(buyer_window))
    classified = buyer_months.withColumns(
        {
            "flow": status.otherwise("returned"),
            "lapse_month": when(lapses_next_month, next_month),
        }
    )
    stacked_events = stack(lit(2), month, "flow", "lapse_month", lit("lapsed"))
    events = classified.select(stacked_events.alias("month", "flow")).dropna()

    statuses = ("new", "retained", "returned", "lapsed")
    monthly_counts = events.groupBy("month").agg(
        count_if(col("flow") != "lapsed").alias("active_buyers"),
        *[count_if(col("flow") == name).alias(f"{name}_buyers") for name in statuses],
    )
    # Drop the last row: it is the month after the data ends, when every buyer appears to lapse.
    # The unpartitioned window is safe because there is only one row per month.
    is_observed = lead("month").over(Window.orderBy("month")).isNotNull()
    return (
        monthly_counts.withColumn("is_known", is_observed)
        .filter("is_known")
        .drop("is_known")
    )


def cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dated order with its buyer's first purchase month and the month offset."""
    return get_cohort_activity(buyer_orders(Marketplace.open(spark, data_dir)))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retention rate of each monthly cohort by month offset."""
    return cast_decimals_to_double(
        retention(buyer_orders(Marketplace.open(spark, data_dir)))
    )


def cohort_matrix(
    spark: SparkSession,
    data_dir: str,
    offsets: Sequence[int] | None = TWO_YEAR_MONTH_OFFSETS,
) -> DataFrame:
    """Return retention with one row per cohort and one column per month offset, for a heat map."""
    cohort_counts = count_retained_buyers(
        buyer_orders(Marketplace.open(spark, data_dir))
    )
    return pivot_retention(
        cast_decimals_to_double(compute_retention_rates(cohort_counts)), offsets
    )


def cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cohort's monthly revenue and cumulative revenue per buyer."""
    return cast_decimals_to_double(
        compute_cohort_revenue(get_buyer_payments(Marketplace.open(spark, data_dir)))
    )


def buyer_growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly active buyers with new, retained, returned and lapsed counts."""
    return compute_growth_accounting(
        get_active_buyer_months(buyer_orders(Marketplace.open(spark, data_dir)))
    )
