"""Predict an order's delivery time at checkout."""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expm1,
    greatest,
    least,
    lit,
    log1p,
    when,
)

from marketloom.analytics.facts import (
    DELIVERED_AT,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
    filter_dated_orders,
    get_items_with_sellers,
)
from marketloom.functions.dates import DAY, micros_between, timestamp_ntz_literal
from marketloom.functions.numbers import zero_if_null
from marketloom.models.training import PLACES, with_features, z_scores
from marketloom.operators.joins import lookup, materialise_for_join
from marketloom.sources.marketplace import Marketplace
from marketloom.sources.workspace import checkpoint

# Grouping keys for each target-encoded delivery time feature.
TARGET_ENCODING_KEYS = {
    "route_record": ["seller_state", "customer_state"],
    "seller_record": ["seller_id"],
    "area_record": ["customer_zip_code_prefix"],
}

# Each target encoding is smoothed with this many pseudo-observations at the global mean.
PRIOR_DELIVERIES = 10


def _days_until(timestamp_col: str) -> Column:
    return micros_between(col(PURCHASED_AT), col(timestamp_col)) / DAY


def _build_shipments(marketplace: Marketplace, cutoff: date) -> DataFrame:
    """Build one row per order and seller, with a `label` (log days) if delivered before `cutoff`."""
    delivery_days = _days_until(DELIVERED_AT)
    has_label = (col(DELIVERED_AT) < timestamp_ntz_literal(cutoff)) & (
        delivery_days >= 0
    )
    is_future = col(PURCHASED_AT) >= timestamp_ntz_literal(cutoff)
    orders = (
        filter_dated_orders(marketplace.orders)
        .filter(has_label | is_future)
        .join(marketplace.customers, "customer_id", "left")
    )
    order_sellers = get_items_with_sellers(marketplace, marketplace.sellers).select(
        "order_id", "seller_id", "seller_state"
    )
    return orders.join(order_sellers.distinct(), "order_id", "left").select(
        "order_id",
        *[key for keys in TARGET_ENCODING_KEYS.values() for key in keys],
        log1p(_days_until(ESTIMATED_DELIVERY_AT)).alias("promise"),
        delivery_days.alias("actual_days"),
        when(has_label, log1p(delivery_days)).alias("label"),
    )


def _with_target_encodings(shipments: DataFrame, mean_label: float) -> DataFrame:
    """Add leave-one-out target encodings for route, seller and area, centred on `mean_label`."""
    residual = col("label") - mean_label
    encoded_df = shipments
    for name, keys in TARGET_ENCODING_KEYS.items():
        totals = shipments.groupBy(keys).agg(
            F.sum(residual).alias("sum"), count(residual).alias("n")
        )
        other_count = col("n") - residual.isNotNull().cast("int")
        encoding = (zero_if_null("sum") - zero_if_null(residual)) / (
            other_count + PRIOR_DELIVERIES
        )
        encoded_df = lookup(encoded_df, materialise_for_join(totals), keys).withColumn(
            name, encoding
        )
        encoded_df = encoded_df.drop("sum", "n")
    return encoded_df


def forecast_delivery_days(marketplace: Marketplace, cutoff: date) -> DataFrame:
    """Return predicted and actual delivery days for each order placed on or after `cutoff`.

    A linear model combines the estimated delivery time with the target encodings, taking the maximum
    across an order's sellers. It fits log days, so it predicts the typical time rather than the mean.
    """
    shipments = checkpoint(_build_shipments(marketplace, cutoff))
    mean_label, max_label = shipments.agg(
        F.round(avg("label"), PLACES), F.max("label")
    ).first()
    feature_cols = ["promise", *TARGET_ENCODING_KEYS]
    orders = checkpoint(
        _with_target_encodings(shipments, mean_label or 0.0)
        .groupBy("order_id")
        .agg(
            *[
                F.max(name).alias(name)
                for name in (*feature_cols, "actual_days", "label")
            ]
        )
    )
    has_label = col("label").isNotNull()
    if mean_label is None:
        predictions = orders.withColumn("prediction", col("promise"))
    else:
        features = z_scores(
            orders.filter(has_label), [col(name) for name in feature_cols]
        )
        orders = with_features(orders, features)
        model = LinearRegression(solver="normal", regParam=1e-4).fit(
            orders.filter(has_label)
        )
        predictions = model.transform(orders.filter(~has_label))
    clipped_prediction = greatest(least("prediction", lit(max_label)), lit(0.0))
    predicted_days = F.round(expm1(clipped_prediction), 3).alias("predicted_days")
    return predictions.select("order_id", "actual_days", predicted_days)


def delivery_days_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2023, 9, 1)
) -> DataFrame:
    """Predict delivery days at checkout for each order placed on or after the cutoff."""
    return forecast_delivery_days(Marketplace.open(spark, data_dir), cutoff)
