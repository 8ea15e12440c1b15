"""RFM segmentation: buyers scored 1 to 5 on recency, frequency and monetary value.

Orders of all statuses are included. Recency is measured from the latest purchase in the data
rather than the current date, so results are reproducible for the same input.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, datediff, desc, lit, when

from marketloom.analytics.facts import (
    BUYER_KEY,
    PURCHASED_AT,
    get_buyer_payments,
    aggregate_buyer_totals,
    buyers,
    get_categorized_items,
    latest_purchase_date,
)
from marketloom.functions.dates import timestamp_ntz_literal
from marketloom.functions.numbers import (
    exact_mean,
    zero_if_null,
    percent,
    to_cents,
    cast_decimals_to_double,
)
from marketloom.operators.joins import lookup
from marketloom.operators.quantiles import with_ntiles
from marketloom.session import map_concurrently
from marketloom.sources.marketplace import Marketplace
from marketloom.sources.workspace import checkpoint

MAX_SCORE = 5

# Inclusive (min, max) score ranges for each segment. The first matching segment is assigned.
SEGMENTS = {
    "Champions": {"r_score": (4, 5), "f_score": (4, 5), "m_score": (4, 5)},
    "Loyal": {"r_score": (4, 5), "f_score": (3, 5)},
    "New Customers": {"r_score": (4, 5)},
    "Potential Loyalist": {"r_score": (3, 3), "f_score": (3, 5)},
    "At Risk": {"r_score": (1, 2), "f_score": (4, 5)},
    "Hibernating": {"r_score": (1, 2), "f_score": (2, 5)},
    "Lost": {},
}
NON_BUYER_SEGMENT = "None"


def compute_rfm_metrics(buyer_totals: DataFrame, as_of_date: Column) -> DataFrame:
    """Compute recency, frequency and monetary value from the output of `aggregate_buyer_totals`.

    Recency is null for buyers whose orders are all undated; frequency includes undated orders.
    """
    return buyer_totals.select(
        BUYER_KEY,
        "last_order_date",
        datediff(as_of_date, "last_order_date").alias("recency_days"),
        col("orders").alias("frequency"),
        zero_if_null("total_spend").alias("monetary"),
    )


def compute_marketplace_rfm_metrics(marketplace: Marketplace) -> DataFrame:
    """Compute RFM metrics for every buyer in the marketplace."""
    return compute_rfm_metrics(
        buyers(marketplace), latest_purchase_date(marketplace.orders)
    )


def ranking_columns() -> dict[str, Column]:
    """Return the integer sort key for each score. Higher is better, and nulls rank lowest."""
    return {
        "r_score": -col("recency_days"),
        "f_score": col("frequency"),
        "m_score": to_cents(col("monetary")),
    }


def segment() -> Column:
    """Return the first segment that matches a row's RFM scores."""
    segment_cases = []
    for name, score_ranges in SEGMENTS.items():
        condition = lit(True)
        for score_column, (min_score, max_score) in score_ranges.items():
            condition &= col(score_column).between(min_score, max_score)
        segment_cases.append(when(condition, name))
    return coalesce(*segment_cases)


def score_buyers(buyer_metrics: DataFrame, stored: bool = False) -> DataFrame:
    """Score buyers by quintile on each metric and assign their segment.

    Ties are broken by buyer ID, so equal values may score differently but results are
    deterministic. The metrics are checkpointed eagerly unless `stored` indicates that they are
    already materialized.
    """
    materialized_metrics = buyer_metrics if stored else checkpoint(buyer_metrics)
    return with_ntiles(
        materialized_metrics, ranking_columns(), BUYER_KEY, MAX_SCORE
    ).withColumn("segment", segment())


def summarize_segments(scored_buyers: DataFrame) -> DataFrame:
    """Return each non-empty segment's size, mean metrics and total spend, highest spend first."""
    summary = scored_buyers.groupBy("segment").agg(
        count("*").alias("users"),
        exact_mean("recency_days", places=1).alias("avg_recency_days"),
        exact_mean("frequency").alias("avg_frequency"),
        exact_mean("monetary").alias("avg_monetary"),
        F.sum("monetary").alias("total_monetary"),
    )
    return summary.orderBy(desc("total_monetary"), "segment")


def preview_scored_buyers(scored_buyers: DataFrame, max_rows: int = 5000) -> DataFrame:
    """Return the first `max_rows` scored buyers ordered by ID, to fit in a dashboard sheet."""
    return scored_buyers.orderBy(BUYER_KEY).limit(max_rows)


def compute_segment_migration(marketplace: Marketplace, since: date) -> DataFrame:
    """Count buyers by their segment before `since` and their current segment."""
    orders = checkpoint(get_buyer_payments(marketplace))

    def assign_segments(order_history: DataFrame) -> DataFrame:
        # Scores depend only on the recency ranking, so any as-of date gives the same result.
        return score_buyers(
            compute_rfm_metrics(aggregate_buyer_totals(order_history), lit(since))
        ).select(BUYER_KEY, "segment")

    earlier_orders = orders.filter(col(PURCHASED_AT) < timestamp_ntz_literal(since))
    previous_segments, current_segments = map_concurrently(
        orders.sparkSession, assign_segments, [earlier_orders, orders]
    )
    transitions = (
        current_segments.withColumnRenamed("segment", "to_segment")
        .join(previous_segments, BUYER_KEY, "left")
        .groupBy(
            coalesce("segment", lit(NON_BUYER_SEGMENT)).alias("from_segment"),
            "to_segment",
        )
        .agg(count("*").alias("users"))
    )
    from_segment_total = F.sum("users").over(Window.partitionBy("from_segment"))
    return transitions.withColumn(
        "share_pct", percent(col("users"), from_segment_total)
    )


def compute_category_mix(marketplace: Marketplace) -> DataFrame:
    """Aggregate buyers, items and GMV by segment and category, across all order statuses."""
    orders = checkpoint(get_buyer_payments(marketplace))
    scored_buyers = score_buyers(
        compute_rfm_metrics(
            aggregate_buyer_totals(orders), latest_purchase_date(marketplace.orders)
        )
    )
    buyer_category_totals = (
        get_categorized_items(marketplace)
        .join(orders, "order_id")
        .groupBy(BUYER_KEY, "category")
        .agg(count("*").alias("items_sold"), F.sum("revenue").alias("gmv"))
    )
    return (
        lookup(
            buyer_category_totals,
            scored_buyers.select(BUYER_KEY, "segment"),
            [BUYER_KEY],
        )
        .groupBy("segment", "category")
        .agg(
            count("*").alias("buyers"),
            F.sum("items_sold").alias("items_sold"),
            F.sum("gmv").alias("gmv"),
        )
    )


def rfm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's last order date, recency, order count and total paid."""
    return cast_decimals_to_double(
        compute_marketplace_rfm_metrics(Marketplace.open(spark, data_dir))
    )


def rfm_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every buyer with their RFM scores (1 to 5) and one of seven segments."""
    return cast_decimals_to_double(
        score_buyers(compute_marketplace_rfm_metrics(Marketplace.open(spark, data_dir)))
    )


def rfm_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the buyer count, mean RFM metrics and total spend for each segment."""
    return cast_decimals_to_double(
        summarize_segments(
            score_buyers(
                compute_marketplace_rfm_metrics(Marketplace.open(spark, data_dir))
            )
        )
    )


def rfm_segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of buyers in each segment, for use in a bar chart."""
    return rfm_summary(spark, data_dir).select("segment", "users")


def rfm_users_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to 5,000 buyers for the dashboard, with scores computed over all buyers."""
    return preview_scored_buyers(rfm_users(spark, data_dir))


def rfm_segment_migration(
    spark: SparkSession, data_dir: str, since: date = date(2023, 7, 1)
) -> DataFrame:
    """Return buyer counts and shares for each segment transition since the given date."""
    return cast_decimals_to_double(
        compute_segment_migration(Marketplace.open(spark, data_dir), since)
    )


def rfm_segment_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's spend by category."""
    return cast_decimals_to_double(
        compute_category_mix(Marketplace.open(spark, data_dir))
    )
