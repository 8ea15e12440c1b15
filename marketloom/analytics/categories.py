"""Gross merchandise value (GMV) by category: weekly trends, rankings and drill-downs.

The weekly window functions run over aggregates with one row per category and week.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    desc_nulls_first,
    explode,
    expr,
    lag,
    lit,
    row_number,
    sequence,
    sort_array,
    stack,
    struct,
    transform,
    try_divide,
    when,
)

from marketloom.analytics.facts import (
    BUYER_KEY,
    PURCHASED_AT,
    UNKNOWN,
    get_categorized_items,
    is_sold,
    get_product_categories,
    revenue,
    get_sold_items,
)
from marketloom.functions.dates import month_start, week_start
from marketloom.functions.numbers import (
    growth_percent,
    zero_if_null,
    ratio,
    sums,
    to_cents,
    cast_decimals_to_double,
)
from marketloom.operators.joins import can_broadcast
from marketloom.sources.marketplace import Marketplace
from marketloom.sources.workspace import checkpoint

WEEKS_PER_YEAR = 52
CUBE_DIMENSIONS = ["month", "category", "customer_state"]

# Scale factors and outlier threshold for the modified z-score (Iglewicz and Hoaglin, 1993).
MEDIAN_DEVIATION_SCALE = 0.6745
MEAN_DEVIATION_SCALE = 0.7979
OUTLIER_THRESHOLD = 3.5


def get_weekly_items(items: DataFrame) -> DataFrame:
    """Return the purchase week, category and revenue of each sold item."""
    return items.select(week_start(PURCHASED_AT).alias("week"), "category", "revenue")


def weekly_totals(items: DataFrame) -> DataFrame:
    """Aggregate GMV and items sold by week and category. The count includes unpriced items."""
    grouped = get_weekly_items(items).groupBy("week", "category")
    return grouped.agg(F.sum("revenue").alias("gmv"), count("*").alias("items_sold"))


def compute_marketplace_weekly_totals(marketplace: Marketplace) -> DataFrame:
    """Compute `weekly_totals` for a whole marketplace, shuffling the items once, by order ID.

    If the products table is too large to broadcast, sales are pre-aggregated by product and week.
    That reduces a skewed product to one row per week, so the category join needs no salting.
    """
    sales = marketplace.items.join(
        marketplace.orders.filter(is_sold()), "order_id"
    ).select(
        "product_id",
        week_start(PURCHASED_AT).alias("week"),
        revenue().alias("gmv"),
        lit(1).alias("items_sold"),
    )
    products = get_product_categories(marketplace)
    agg_exprs = sums("gmv", "items_sold")
    if can_broadcast(marketplace.products.count()):
        products = broadcast(products)
    else:
        sales = sales.groupBy("product_id", "week").agg(*agg_exprs)
    return (
        sales.join(products, "product_id").groupBy("week", "category").agg(*agg_exprs)
    )


def compute_weekly_growth(totals: DataFrame) -> DataFrame:
    """Add GMV growth to `weekly_totals`, relative to the category's previous week with sales."""
    prev_gmv = lag("gmv").over(Window.partitionBy("category").orderBy("week"))
    return (
        totals.withColumn("prev_week_gmv", prev_gmv)
        .withColumn("wow_growth_pct", growth_percent(col("gmv"), col("prev_week_gmv")))
        .orderBy("week", desc_nulls_first("gmv"), "category")
    )


def aggregate_by_order_category(items: DataFrame) -> DataFrame:
    """Aggregate categorized items to one row per order and category."""
    return items.groupBy("order_id", "category").agg(
        F.sum("revenue").alias("gmv"),
        count("*").alias("items_sold"),
        lit(1).alias("orders"),
    )


def aggregate_by_category_week(marketplace: Marketplace) -> DataFrame:
    """Aggregate GMV, items and orders by category and week. Unsold orders get a null week.

    This lets one scan of the items serve both the weekly series and the all-time ranking.
    """
    sold_orders = marketplace.orders.filter(is_sold()).select(
        "order_id", week_start(PURCHASED_AT).alias("week")
    )
    order_totals = aggregate_by_order_category(get_categorized_items(marketplace)).join(
        sold_orders, "order_id", "left"
    )
    return order_totals.groupBy("week", "category").agg(
        *sums("gmv", "items_sold", "orders")
    )


def filter_sales_weeks(weeks: DataFrame) -> DataFrame:
    """Extract `weekly_totals` from `aggregate_by_category_week` output by dropping null weeks."""
    return weeks.filter(col("week").isNotNull()).drop("orders")


def get_top_categories(partial_totals: DataFrame, size: int = 10) -> DataFrame:
    """Return the top `size` categories by GMV, breaking ties by name.

    Accepts the output of `aggregate_by_order_category` or `aggregate_by_category_week`.
    """
    totals = partial_totals.groupBy("category").agg(*sums("orders", "gmv"))
    return totals.orderBy(desc_nulls_first("gmv"), "category").limit(size)


def get_top_category_trends(
    weekly_growth: DataFrame, top_category_totals: DataFrame
) -> DataFrame:
    """Return the weekly growth series of the top categories, ordered by rank and week."""
    rank = row_number().over(Window.orderBy(desc_nulls_first("gmv"), "category"))
    ranked = top_category_totals.select(rank.alias("category_rank"), "category")
    series = weekly_growth.join(ranked, "category").select(
        "category_rank", *weekly_growth.columns
    )
    return series.orderBy("category_rank", "week")


def fill_missing_weeks(totals: DataFrame) -> DataFrame:
    """Zero-fill `weekly_totals` from each category's first week to the latest week overall."""
    totals = checkpoint(totals)
    last_week = totals.agg(F.max("week")).scalar()
    first_weeks = totals.groupBy("category").agg(F.min("week").alias("first_week"))
    weeks = sequence("first_week", "last_week", expr("INTERVAL 7 DAYS"))
    date_spine = first_weeks.withColumn("last_week", last_week).withColumn(
        "week", explode(weeks)
    )
    filled = date_spine.join(totals, ["category", "week"], "left")
    return filled.select("category", "week", zero_if_null("gmv").alias("gmv"))


def add_growth_metrics(series: DataFrame) -> DataFrame:
    """Add a four-week moving average and WoW and YoY growth to `fill_missing_weeks` output."""
    category_window = Window.partitionBy("category").orderBy("week")
    rolling_window = category_window.rowsBetween(-3, 0)
    gmv = col("gmv")
    return series.withColumns(
        {
            "avg_4w_gmv": ratio(
                F.sum(gmv).over(rolling_window), count(gmv).over(rolling_window)
            ),
            "wow_growth_pct": growth_percent(gmv, lag(gmv).over(category_window)),
            "yoy_growth_pct": growth_percent(
                gmv, lag(gmv, WEEKS_PER_YEAR).over(category_window)
            ),
        }
    )


def detect_weekly_anomalies(series: DataFrame, weeks: int) -> DataFrame:
    """Return outliers in a gap-filled series, by modified z-score over the preceding `weeks` weeks.

    The score uses the median absolute deviation (MAD), so an earlier spike does not mask later
    outliers. If the MAD is zero, it falls back to the mean absolute deviation. If the history is
    constant, as in a dormant category, any other value is returned with a null score. Rows without
    a full lookback window are skipped.
    """

    def median(values: Column | str) -> Column:
        sorted_values = sort_array(values)
        return (sorted_values[(weeks - 1) // 2] + sorted_values[weeks // 2]) / 2

    gmv_cents = to_cents(col("gmv"))
    baseline = col("usual")
    lookback_window = (
        Window.partitionBy("category").orderBy("week").rowsBetween(-weeks, -1)
    )
    deviations = transform("history", lambda value: F.abs(value - baseline))
    mean_deviation = aggregate(deviations, lit(0.0), lambda acc, x: acc + x) / weeks
    z_score = coalesce(
        try_divide(MEDIAN_DEVIATION_SCALE * (gmv_cents - baseline), median(deviations)),
        try_divide(MEAN_DEVIATION_SCALE * (gmv_cents - baseline), mean_deviation),
    )
    return (
        series.withColumn("history", collect_list(gmv_cents).over(lookback_window))
        .withColumn("history", when(F.size("history") == weeks, col("history")))
        .withColumn("usual", median("history"))
        .withColumn("score", z_score)
        .filter(coalesce(F.abs("score") > OUTLIER_THRESHOLD, gmv_cents != baseline))
        .select("category", "week", "gmv", (baseline / 100).alias("usual_gmv"), "score")
    )


def compute_monthly_revenue_bridge(items: DataFrame) -> DataFrame:
    """Decompose each category's month-over-month GMV change into volume and price effects.

    Only consecutive calendar months that both have priced sold items are compared. The volume
    effect is the change in item count times the previous month's average item revenue. The price
    effect is the remainder, so it includes changes in product mix.
    """
    monthly_totals = (
        items.filter(col("revenue").isNotNull())
        .groupBy(month_start(PURCHASED_AT).alias("month"), "category")
        .agg(F.sum("revenue").alias("gmv"), count("*").alias("items"))
    )
    category_window = Window.partitionBy("category").orderBy("month")
    lagged = monthly_totals.withColumn(
        "earlier", lag(struct("month", "gmv", "items")).over(category_window)
    )
    prev_gmv = col("earlier.gmv")
    prev_item_count = col("earlier.items")
    volume_effect = ratio((col("items") - prev_item_count) * prev_gmv, prev_item_count)
    return lagged.filter(add_months("earlier.month", 1) == col("month")).select(
        "month",
        "category",
        "gmv",
        prev_gmv.alias("prev_month_gmv"),
        volume_effect.alias("volume_effect"),
        (col("gmv") - prev_gmv - volume_effect).alias("price_effect"),
    )


def get_monthly_top_products(items: DataFrame, size: int = 5) -> DataFrame:
    """Return the top `size` products by sold-item GMV for each month and category.

    Spark pushes the limit into each task before the window shuffle, so even a large category
    shuffles only a few rows per task.
    """
    month = month_start(PURCHASED_AT).alias("month")
    totals = items.groupBy(month, "category", "product_id").agg(
        count("*").alias("items_sold"), zero_if_null(F.sum("revenue")).alias("gmv")
    )
    rank_window = Window.partitionBy("month", "category").orderBy(
        desc("gmv"), "product_id"
    )
    rank = row_number().over(rank_window).alias("place")
    ranked = totals.select("month", "category", rank, "product_id", "items_sold", "gmv")
    return ranked.filter(col("place") <= size)


def build_sales_cube(marketplace: Marketplace) -> DataFrame:
    """Build a sales cube over month, category and state. A null dimension means "all".

    An order has one month and one state, so order counts are additive across both. Buyer counts
    become additive by counting each buyer only in their first cell within a subtotal. Distinct
    counts are therefore exact, even though subtotals are rolled up from cells rather than items.
    """
    customer_orders = marketplace.orders.filter(is_sold()).join(
        marketplace.customers, "customer_id", "left"
    )
    orders = customer_orders.select(
        "order_id",
        BUYER_KEY,
        month_start(PURCHASED_AT).alias("month"),
        coalesce("customer_state", lit(UNKNOWN)).alias("customer_state"),
    )
    # Each row also feeds the all-categories subtotal, which counts an order only on its first row.
    is_first = (
        row_number().over(Window.partitionBy("order_id").orderBy("category")) == 1
    )
    category_levels = stack(lit(2), "category", "orders", lit(None), "first_of_order")
    per_buyer = (
        aggregate_by_order_category(get_categorized_items(marketplace))
        .join(orders, "order_id")
        .withColumn("first_of_order", is_first.cast("int"))
        .select(
            *orders.columns,
            "items_sold",
            "gmv",
            category_levels.alias("category", "orders")
        )
        .groupBy(BUYER_KEY, *CUBE_DIMENSIONS)
        .agg(*sums("items_sold", "orders", "gmv"))
    )
    return _with_subtotals(per_buyer)


def _with_subtotals(per_buyer: DataFrame) -> DataFrame:
    """Aggregate one row per buyer and cube cell over all four grouping sets of month and state."""
    buyer_window = Window.partitionBy(BUYER_KEY, "category")
    month = col("month")
    state = col("customer_state")
    prev_month = lag(month).over(buyer_window.orderBy(month))
    prev_state = lag(state).over(buyer_window.orderBy(state))
    # Map each grouping level to (month, state, whether this is the buyer's first row in the group).
    levels = {
        "in_cell": (month, state, lit(True)),
        "in_month": (month, None, ~month.eqNullSafe(prev_month)),
        "in_state": (None, state, ~state.eqNullSafe(prev_state)),
        "in_all": (None, None, prev_month.isNull()),
    }
    flagged = per_buyer.withColumns(
        {name: is_first for name, (_, _, is_first) in levels.items()}
    )
    buyer_counts = [
        count(when(col(name), col(BUYER_KEY))).alias(name) for name in levels
    ]
    cells = flagged.groupBy(CUBE_DIMENSIONS).agg(
        *sums("items_sold", "orders", "gmv"), *buyer_counts
    )

    stack_args = [
        lit(v) for name, (*keys, _) in levels.items() for v in (*keys, col(name))
    ]
    stacked_levels = stack(lit(len(levels)), *stack_args).alias(
        "month", "customer_state", "buyers"
    )
    expanded = cells.select(stacked_levels, "category", "items_sold", "orders", "gmv")
    return expanded.groupBy(CUBE_DIMENSIONS).agg(
        *sums("items_sold", "orders", "buyers", "gmv")
    )


def item_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the week, category and revenue of each sold item."""
    return cast_decimals_to_double(
        get_weekly_items(get_sold_items(Marketplace.open(spark, data_dir)))
    )


def category_weekly_gmv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly GMV, items sold and growth for each category."""
    return cast_decimals_to_double(
        compute_weekly_growth(
            compute_marketplace_weekly_totals(Marketplace.open(spark, data_dir))
        )
    )


def top_categories(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    """Return the top categories by all-time GMV, regardless of order status."""
    items = get_categorized_items(Marketplace.open(spark, data_dir))
    return cast_decimals_to_double(
        get_top_categories(aggregate_by_order_category(items), size)
    )


def top_category_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly series of the top ten categories for a line chart."""
    weeks = checkpoint(aggregate_by_category_week(Marketplace.open(spark, data_dir)))
    return cast_decimals_to_double(
        get_top_category_trends(
            compute_weekly_growth(filter_sales_weeks(weeks)), get_top_categories(weeks)
        )
    )


def category_weekly_gmv_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled weekly GMV with a moving average and WoW and YoY growth."""
    totals = compute_marketplace_weekly_totals(Marketplace.open(spark, data_dir))
    return cast_decimals_to_double(add_growth_metrics(fill_missing_weeks(totals)))


def category_gmv_anomalies(
    spark: SparkSession, data_dir: str, weeks: int = 13
) -> DataFrame:
    """Return the weeks in which a category's GMV is an outlier relative to the preceding weeks."""
    totals = compute_marketplace_weekly_totals(Marketplace.open(spark, data_dir))
    return cast_decimals_to_double(
        detect_weekly_anomalies(fill_missing_weeks(totals), weeks)
    )


def category_gmv_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's monthly GMV change, split into volume and price effects."""
    return cast_decimals_to_double(
        compute_monthly_revenue_bridge(
            get_sold_items(Marketplace.open(spark, data_dir))
        )
    )


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by GMV for each category and month."""
    return cast_decimals_to_double(
        get_monthly_top_products(get_sold_items(Marketplace.open(spark, data_dir)))
    )


def gmv_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return GMV, orders and buyers by month, category and state, with all subtotals."""
    return cast_decimals_to_double(build_sales_cube(Marketplace.open(spark, data_dir)))
