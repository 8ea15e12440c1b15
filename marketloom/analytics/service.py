"""Service quality metrics: seller performance, delivery lanes and review scores by delay."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff

from marketloom.analytics.facts import (
    CANCELED,
    DELIVERED_AT,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
    SHIPPED_AT,
    delay_band,
    revenue,
    get_items_with_sellers,
)
from marketloom.functions.dates import DAY, HOUR, micros_between
from marketloom.functions.numbers import (
    zero_if_null,
    percent,
    ratio,
    cast_decimals_to_double,
)
from marketloom.operators.joins import lookup
from marketloom.operators.quantiles import MEDIAN, P90, exact_quantiles
from marketloom.sources.marketplace import Marketplace
from marketloom.sources.workspace import checkpoint

LANE_KEY = ["seller_state", "customer_state"]


def aggregate_order_ratings(reviews: DataFrame) -> DataFrame:
    """Aggregate valid scores (1 to 5) per order: count, sum (`stars`) and low (1 or 2) count."""
    score = col("review_score")
    return (
        reviews.filter(score.between(1, 5))
        .groupBy("order_id")
        .agg(
            count("*").alias("ratings"),
            F.sum(score).alias("stars"),
            count_if(score <= 2).alias("low_ratings"),
        )
    )


def build_seller_scorecard(marketplace: Marketplace) -> DataFrame:
    """Build one row of metrics per seller, counting each order and its reviews once per seller.

    An order is late for a seller if it reached the carrier after the earliest shipping deadline
    of that seller's items in the order.
    """
    shipments = marketplace.items.groupBy("order_id", "seller_id").agg(
        count("*").alias("items_sold"),
        F.sum(revenue()).alias("gmv"),
        F.min("shipping_limit_date").alias("deadline"),
    )
    orders_with_ratings = marketplace.orders.join(
        aggregate_order_ratings(marketplace.reviews), "order_id", "left"
    )
    metrics = {
        "orders": count("*"),
        "items_sold": F.sum("items_sold"),
        "gmv": F.sum("gmv"),
        "canceled_orders": count_if(col("order_status") == CANCELED),
        "late_orders": count_if(col(SHIPPED_AT) > col("deadline")),
    }
    seller_metrics = (
        lookup(shipments, orders_with_ratings, ["order_id"])
        .groupBy("seller_id")
        .agg(
            *[metric.alias(name) for name, metric in metrics.items()],
            ratio(F.sum("stars"), F.sum("ratings")).alias("avg_review_score"),
        )
    )
    return marketplace.sellers.join(seller_metrics, "seller_id", "left").select(
        "seller_id",
        *[zero_if_null(name).alias(name) for name in metrics],
        "avg_review_score",
    )


def aggregate_scores_by_delay(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate review scores by delay band, in calendar days past the estimated delivery date."""
    rated_orders = aggregate_order_ratings(reviews).join(
        orders.select("order_id", delay_band()), "order_id"
    )
    return rated_orders.groupBy("band").agg(
        F.sum("ratings").alias("review_count"),
        ratio(F.sum("stars"), F.sum("ratings")).alias("avg_score"),
        percent(F.sum("low_ratings"), F.sum("ratings")).alias("low_score_pct"),
    )


def compute_lane_delivery_times(marketplace: Marketplace) -> DataFrame:
    """Compute the delivered order count, delivery time quantiles and on-time rate per lane.

    A lane is a (seller state, customer state) pair. An order counts once for each state it ships
    from. Orders with a delivery timestamp before their purchase timestamp are excluded.
    """
    delivery_micros = micros_between(col(PURCHASED_AT), col(DELIVERED_AT))
    on_time = datediff(DELIVERED_AT, ESTIMATED_DELIVERY_AT) <= 0
    delivered_orders = marketplace.orders.filter(delivery_micros >= 0).join(
        marketplace.customers, "customer_id", "left"
    )
    origins = (
        get_items_with_sellers(marketplace, marketplace.sellers)
        .select("order_id", "seller_state")
        .distinct()
    )
    lane_orders = origins.join(delivered_orders, "order_id")
    deliveries = checkpoint(
        lane_orders.select(
            *LANE_KEY, delivery_micros.alias("took"), on_time.alias("on_time")
        )
    )

    on_time_pct = percent(count_if("on_time"), count("on_time")).alias("on_time_pct")
    lane_metrics = deliveries.groupBy(LANE_KEY).agg(
        count("*").alias("orders"), on_time_pct
    )
    quantiles = {"median_days": MEDIAN, "p90_days": P90}
    lane_quantiles = exact_quantiles(
        deliveries, LANE_KEY, "took", quantiles, band_width=HOUR
    )
    quantiles_in_days = [(col(name) / DAY).alias(name) for name in quantiles]
    return lookup(
        lane_metrics, lane_quantiles.select(*LANE_KEY, *quantiles_in_days), LANE_KEY
    )


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's sales, cancellations, late shipments and mean review score."""
    return cast_decimals_to_double(
        build_seller_scorecard(Marketplace.open(spark, data_dir))
    )


def review_score_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review score metrics by delivery delay band."""
    marketplace = Marketplace.open(spark, data_dir)
    return cast_decimals_to_double(
        aggregate_scores_by_delay(marketplace.reviews, marketplace.orders)
    )


def delivery_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivery times and on-time rates by seller state and customer state."""
    return cast_decimals_to_double(
        compute_lane_delivery_times(Marketplace.open(spark, data_dir))
    )
