"""Repeat purchase rates and intervals. Orders of all statuses are included."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_distinct,
    count_if,
    date_add,
    datediff,
    desc,
    exists,
    explode,
    greatest,
    lead,
    least,
    min_by,
    product,
    row_number,
    struct,
    to_date,
    when,
)

from marketloom.analytics.facts import (
    BUYER_KEY,
    DELIVERED_AT,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
    UNSOLD_STATUSES,
    buyer_orders,
    get_categorized_items,
    filter_dated_orders,
    delay_band,
    latest_purchase_date,
)
from marketloom.functions.dates import DAY, HOUR, micros_between, time_bucket
from marketloom.functions.numbers import (
    TOTAL_TYPE,
    percent,
    ratio,
    cast_decimals_to_double,
)
from marketloom.operators.quantiles import MEDIAN, exact_quantiles
from marketloom.operators.spans import count_open_spans_per_day
from marketloom.operators.windows import (
    ChunkedWindow,
    RangePartitionedWindow,
    has_hot_group,
)
from marketloom.sources.marketplace import Marketplace
from marketloom.sources.workspace import checkpoint


def has_hourly_skew(orders: DataFrame) -> bool:
    """Return whether any purchase hour has too many orders for a single task.

    Assumes the worst case, in which all orders in an hour belong to the same buyer.
    """
    return has_hot_group(
        filter_dated_orders(orders), time_bucket(col(PURCHASED_AT), HOUR)
    )


def _buyer_order_window(
    orders: DataFrame, burst: bool, ties_by_id: bool = True
) -> ChunkedWindow:
    """Build a per-buyer window over dated orders, chunked by hour or, if `burst`, by range."""
    if burst:
        return RangePartitionedWindow(orders, [BUYER_KEY], [PURCHASED_AT, "order_id"])
    tiebreakers = ["order_id"] if ties_by_id else []
    return ChunkedWindow.over_hours(orders, [BUYER_KEY], PURCHASED_AT, *tiebreakers)


def gaps(orders: DataFrame, burst: bool = True, ties_by_id: bool = True) -> DataFrame:
    """Return each dated repeat order with the microseconds since the buyer's previous order.

    Pass `burst=False` to save a shuffle when the data is known to have no hourly skew. With
    `ties_by_id=False`, gaps are assigned arbitrarily among orders with the same timestamp.
    Aggregate statistics are unaffected and can then skip reading `order_id`.
    """
    order_window = _buyer_order_window(
        filter_dated_orders(orders).select(BUYER_KEY, "order_id", PURCHASED_AT),
        burst,
        ties_by_id,
    )
    repeat_orders = order_window.lag(PURCHASED_AT, "prev_order_ts").filter(
        col("prev_order_ts").isNotNull()
    )
    return repeat_orders.withColumn(
        "gap", micros_between(col("prev_order_ts"), col(PURCHASED_AT))
    )


def compute_marketplace_order_gaps(
    marketplace: Marketplace, ties_by_id: bool
) -> DataFrame:
    """Compute `gaps` for the marketplace. The skew check reads one column and needs no join."""
    return gaps(
        buyer_orders(marketplace), has_hourly_skew(marketplace.orders), ties_by_id
    )


def compute_gap_statistics(order_gaps: DataFrame) -> DataFrame:
    """Summarize the output of `gaps` in a single row, in days rounded to one decimal place.

    Statistics are computed over individual gaps, not over buyers.
    """

    def micros_to_days(micros: Column) -> Column:
        return ratio(micros, DAY, places=1)

    order_gaps = checkpoint(order_gaps.select(BUYER_KEY, "gap"))
    median_gap = exact_quantiles(
        order_gaps, [], "gap", {"median": MEDIAN}, band_width=DAY
    )
    total = F.sum(col("gap").cast(TOTAL_TYPE))
    count = F.count("*").cast("decimal(19,0)")
    return order_gaps.agg(
        F.count("*").alias("repeat_orders"),
        count_distinct(BUYER_KEY).alias("repeat_buyers"),
        ratio(total, count * DAY, places=1).alias("avg_days_between_orders"),
        micros_to_days(median_gap.select("median").scalar()).alias(
            "median_days_between_orders"
        ),
        micros_to_days(F.min("gap")).alias("min_days"),
        micros_to_days(F.max("gap")).alias("max_days"),
    )


def compute_repeat_rate(order_counts: DataFrame) -> DataFrame:
    """Compute the percentage of buyers with multiple orders from per-buyer `orders` counts."""
    buyer_count = F.count("*")
    repeat_buyer_count = count_if(col("orders") > 1)
    return order_counts.agg(
        buyer_count.alias("total_users"),
        repeat_buyer_count.alias("repeat_users"),
        percent(repeat_buyer_count, buyer_count).alias("repeat_rate_pct"),
    )


def _get_first_orders(orders: DataFrame, *extra_columns: Column) -> DataFrame:
    """Return each buyer's first dated order with `extra_columns`.

    `came_back` indicates whether the buyer has an order with a later purchase timestamp.
    """
    orders_by_buyer = filter_dated_orders(orders).groupBy(BUYER_KEY)
    return orders_by_buyer.agg(
        F.min(struct(PURCHASED_AT, "order_id", *extra_columns)).alias("first"),
        (F.max(PURCHASED_AT) > F.min(PURCHASED_AT)).alias("came_back"),
    ).select("first.*", "came_back")


def _aggregate_repeat_rates(first_orders: DataFrame, group_column: str) -> DataFrame:
    buyer_count = F.count("*")
    repeat_buyer_count = count_if("came_back")
    return first_orders.groupBy(group_column).agg(
        buyer_count.alias("users"),
        repeat_buyer_count.alias("repeat_users"),
        percent(repeat_buyer_count, buyer_count).alias("repeat_rate_pct"),
    )


def get_first_item_categories(items: DataFrame) -> DataFrame:
    """Return the `category` of each order's first item in the `get_categorized_items` output."""
    return items.groupBy("order_id").agg(
        min_by("category", "order_item_id").alias("category")
    )


def compute_repeat_rate_by_first_category(
    orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Compute the repeat rate by the category of the first item in each buyer's first order."""
    first_orders = _get_first_orders(orders).join(
        get_first_item_categories(items), "order_id", "left"
    )
    return _aggregate_repeat_rates(first_orders, "category")


def compute_repeat_rate_by_first_delivery(
    orders: DataFrame, as_of_date: Column, days: int
) -> DataFrame:
    """Compute the repeat rate by first-order delivery outcome, within `days` after that outcome.

    The outcome date is the delivery date. Undelivered orders are labeled `stopped` if canceled or
    unavailable and `not_delivered` otherwise; they use the estimated delivery date, falling back
    to the purchase date. Buyers whose observation window extends past `as_of_date` are excluded
    so that every buyer has had the same amount of time to reorder.
    """
    is_stopped = col(DELIVERED_AT).isNull() & col("order_status").isin(*UNSOLD_STATUSES)
    band = when(is_stopped, "stopped").otherwise(delay_band()).alias("band")
    outcome_date = to_date(
        greatest(PURCHASED_AT, coalesce(DELIVERED_AT, ESTIMATED_DELIVERY_AT))
    )
    # Each buyer's collected set is bounded by the number of calendar days in the data.
    orders_by_buyer = filter_dated_orders(orders).groupBy(BUYER_KEY)
    first_orders = orders_by_buyer.agg(
        F.min(
            struct(PURCHASED_AT, "order_id", band, outcome_date.alias("ended"))
        ).alias("first"),
        collect_set(to_date(PURCHASED_AT)).alias("days"),
    ).select("first.*", "days")
    has_repurchased = exists(
        "days", lambda day: datediff(day, "ended").between(1, days)
    )
    eligible_buyers = first_orders.filter(datediff(as_of_date, "ended") >= days)
    return _aggregate_repeat_rates(
        eligible_buyers.withColumn("came_back", has_repurchased), "band"
    )


def count_category_transitions(marketplace: Marketplace) -> DataFrame:
    """Count category transitions between each buyer's consecutive orders, skipping empty orders.

    Every category in an order is paired with every category in the buyer's next order.
    `share_pct` is a transition's percentage of all transitions with the same `from_category`.
    """
    items = get_categorized_items(marketplace)
    baskets = items.groupBy("order_id").agg(collect_set("category").alias("basket"))
    buyer_baskets = buyer_orders(marketplace, baskets).select(
        BUYER_KEY, "order_id", PURCHASED_AT, "basket"
    )
    transitions = (
        _buyer_order_window(
            filter_dated_orders(buyer_baskets).dropna(subset="basket"),
            has_hourly_skew(marketplace.orders),
        )
        .lag("basket", "earlier")
        .withColumn("from_category", explode("earlier"))
        .withColumn("to_category", explode("basket"))
        .groupBy("from_category", "to_category")
        .agg(F.count("*").alias("orders"))
    )
    from_category_total = F.sum("orders").over(Window.partitionBy("from_category"))
    shares = transitions.withColumn(
        "share_pct", percent(col("orders"), from_category_total)
    )
    return shares.orderBy("from_category", desc("orders"), "to_category")


def get_buyer_purchase_days(orders: DataFrame) -> DataFrame:
    """Return one row per buyer and purchase `day`, with `is_first` and `next_day` columns.

    Aggregating by day first bounds each buyer's window partition by the number of calendar days.
    """
    orders_by_buyer_day = filter_dated_orders(orders).groupBy(
        BUYER_KEY, to_date(PURCHASED_AT).alias("day")
    )
    buyer_window = Window.partitionBy(BUYER_KEY).orderBy("day")
    return orders_by_buyer_day.agg(F.count("*").alias("orders")).withColumns(
        {
            "is_first": row_number().over(buyer_window) == 1,
            "next_day": lead("day").over(buyer_window),
        }
    )


def compute_repurchase_curve(orders: DataFrame, as_of_date: Column) -> DataFrame:
    """Compute the Kaplan-Meier curve of days to a second order.

    One-time buyers are right-censored at `as_of_date`.
    """
    second_order_date = when(col("orders") > 1, col("day")).otherwise(col("next_day"))
    durations = (
        get_buyer_purchase_days(orders)
        .filter("is_first")
        .select(
            datediff(coalesce(second_order_date, as_of_date), "day").alias("days"),
            second_order_date.isNotNull().alias("returned"),
        )
        .groupBy("days")
        .agg(F.count("*").alias("people"), count_if("returned").alias("repeated"))
    )
    # These unpartitioned windows process only one row per distinct duration in days.
    at_risk = F.sum("people").over(Window.orderBy(desc("days"))).alias("at_risk")
    censored = (col("people") - col("repeated")).alias("censored")
    survival_probability = product(1 - col("repeated") / col("at_risk")).over(
        Window.orderBy("days")
    )
    counts = durations.select("days", at_risk, "repeated", censored)
    return counts.withColumn("not_returned_share", survival_probability)


def active_buyers(
    orders: DataFrame, lookback_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Count new buyers per day and distinct buyers in each lookback window ending on that day.

    Each purchase starts an activity span that ends after the lookback period or at the buyer's
    next purchase, whichever is earlier. A buyer's spans never overlap, so counting open spans
    gives the distinct buyer count.
    """
    day = col("day")
    spans = {"new_buyers": (when(col("is_first"), day), date_add(day, 1))}
    for days in lookback_days:
        spans[f"active_{days}d"] = (day, least(date_add(day, days), "next_day"))
    return count_open_spans_per_day(get_buyer_purchase_days(orders), day, spans)


def purchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of days between each order and the same buyer's previous order."""
    order_gaps = compute_marketplace_order_gaps(
        Marketplace.open(spark, data_dir), ties_by_id=True
    )
    return order_gaps.withColumn("days_since_prev", col("gap") / DAY).drop("gap")


def repeat_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, exact median, minimum and maximum of the days between orders."""
    order_gaps = compute_marketplace_order_gaps(
        Marketplace.open(spark, data_dir), ties_by_id=False
    )
    return cast_decimals_to_double(compute_gap_statistics(order_gaps))


def repeat_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of buyers with more than one order, including undated orders."""
    orders = buyer_orders(Marketplace.open(spark, data_dir))
    return cast_decimals_to_double(
        compute_repeat_rate(orders.groupBy(BUYER_KEY).agg(F.count("*").alias("orders")))
    )


def repeat_rate_by_first_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repeat purchase rate by first-purchase category."""
    marketplace = Marketplace.open(spark, data_dir)
    return cast_decimals_to_double(
        compute_repeat_rate_by_first_category(
            buyer_orders(marketplace), get_categorized_items(marketplace)
        )
    )


def repeat_rate_by_first_delivery(
    spark: SparkSession, data_dir: str, days: int = 90
) -> DataFrame:
    """Return the repeat purchase rate by the delivery outcome of each buyer's first order."""
    marketplace = Marketplace.open(spark, data_dir)
    as_of_date = latest_purchase_date(marketplace.orders)
    return cast_decimals_to_double(
        compute_repeat_rate_by_first_delivery(
            buyer_orders(marketplace), as_of_date, days
        )
    )


def category_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return category transitions between consecutive orders, for cross-sell targeting."""
    return cast_decimals_to_double(
        count_category_transitions(Marketplace.open(spark, data_dir))
    )


def time_to_second_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the survival curve of time to a second order, accounting for censored buyers."""
    marketplace = Marketplace.open(spark, data_dir)
    return compute_repurchase_curve(
        buyer_orders(marketplace), latest_purchase_date(marketplace.orders)
    )


def rolling_active_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of new buyers and rolling 1-, 7- and 30-day active buyers."""
    return active_buyers(buyer_orders(Marketplace.open(spark, data_dir)))
