"""Buyer models: segmentation, repeat purchase prediction and spend forecasting.

The forecasts train on the period just before the cutoff: features are computed as of one horizon
earlier, and labels come from the horizon that follows. No data after the cutoff is used to train.
"""

from datetime import date, timedelta

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    datediff,
    greatest,
    lit,
    log,
    log1p,
    sqrt,
    try_divide,
    when,
)

from marketloom.analytics import rfm
from marketloom.analytics.facts import (
    BUYER_KEY,
    PURCHASED_AT,
    get_buyer_payments,
    filter_dated_orders,
)
from marketloom.functions.numbers import zero_if_null, cast_decimals_to_double
from marketloom.models.training import (
    PLACES,
    SEED,
    learn_probability,
    training_set,
    with_features,
    z_scores,
)
from marketloom.sources.marketplace import Marketplace
from marketloom.sources.workspace import checkpoint

# Days added to a buyer's tenure to smooth their order rate, so that a single order placed
# yesterday does not imply one order per day.
PACE_PRIOR_DAYS = 180


def cluster_buyers(buyer_metrics: DataFrame, n_clusters: int = 7) -> DataFrame:
    """Run k-means on the scaled recency, log frequency and log spend of buyers with a dated order."""
    columns = [BUYER_KEY, "recency_days", "frequency", "monetary"]
    buyers = training_set(
        buyer_metrics.select(columns).dropna(subset="recency_days"), BUYER_KEY
    )
    if buyers.isEmpty():
        return buyers.withColumn("cluster", lit(0))
    features = [
        col("recency_days"),
        log1p("frequency"),
        log1p(greatest("monetary", lit(0))),
    ]
    features_df = with_features(buyers, z_scores(buyers, features))
    model = KMeans(
        k=n_clusters, seed=SEED, maxIter=50, tol=0.02, predictionCol="cluster"
    ).fit(features_df)
    return model.transform(features_df).drop("features")


def build_buyer_snapshot(
    orders: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Aggregate order history and horizon outcomes for each buyer with an order before `cutoff`."""
    age_days = datediff(lit(cutoff), PURCHASED_AT)
    is_past, is_future = age_days > 0, age_days <= 0
    buyers = (
        orders.filter(age_days > -horizon_days)
        .groupBy(BUYER_KEY)
        .agg(
            count_if(is_past).alias("orders"),
            count_if(age_days.between(1, horizon_days)).alias("recent_orders"),
            F.min(when(is_past, age_days)).alias("recency"),
            F.max(age_days).alias("tenure"),
            greatest(F.sum(when(is_past, col("paid"))), lit(0)).alias("spend"),
            count_if(is_future).alias("orders_ahead"),
            zero_if_null(F.sum(when(is_future, col("paid")))).alias("spend_ahead"),
        )
        .filter(col("orders") > 0)
    )
    return buyers.withColumn("label", (col("orders_ahead") > 0).cast("int"))


def _with_buyer_features(buyers: DataFrame) -> DataFrame:
    active_days = col("tenure") - col("recency")
    features = [
        log("orders"),
        log1p("recent_orders"),
        sqrt("recency"),
        log("tenure"),
        log1p(active_days),
        log1p(col("spend") / col("orders")),
    ]
    return with_features(buyers, features)


def _predict_return_probabilities(
    orders: DataFrame, cutoff: date, horizon_days: int
) -> tuple[DataFrame, DataFrame]:
    """Return the training and `cutoff` snapshots, each with a repeat purchase `probability`."""
    orders = checkpoint(
        filter_dated_orders(orders).select(BUYER_KEY, PURCHASED_AT, "paid")
    )
    train_snapshot = training_set(
        build_buyer_snapshot(orders, cutoff - timedelta(horizon_days), horizon_days),
        BUYER_KEY,
    )
    train_df = _with_buyer_features(train_snapshot)
    scoring_df = _with_buyer_features(
        build_buyer_snapshot(orders, cutoff, horizon_days)
    )
    predict = learn_probability(train_df, regParam=0.001, maxIter=30, tol=1e-4)
    return predict(train_df), predict(scoring_df)


def forecast_repeat_purchases(
    orders: DataFrame, cutoff: date, horizon_days: int = 90
) -> DataFrame:
    """Return each buyer's probability of ordering within the horizon and the actual outcome."""
    _, buyers = _predict_return_probabilities(orders, cutoff, horizon_days)
    return buyers.select(
        BUYER_KEY, (col("label") == 1).alias("bought_again"), "probability"
    )


def forecast_spend(
    orders: DataFrame, cutoff: date, horizon_days: int = 180
) -> DataFrame:
    """Return each buyer's predicted and actual spend within the horizon.

    The prediction is repeat purchase probability times order rate times average order value, shrunk
    towards the global mean. The rate is calibrated to the training set's total horizon orders.
    """
    train_df, buyers = _predict_return_probabilities(orders, cutoff, horizon_days)
    expected_rate = (
        col("probability") * col("orders") / (col("tenure") + PACE_PRIOR_DAYS)
    )
    scale, mean_order_value = train_df.agg(
        F.round(try_divide(F.sum("orders_ahead"), F.sum(expected_rate)), PLACES),
        (F.sum("spend") / F.sum("orders")).cast("double"),
    ).first()
    expected_orders = expected_rate * (horizon_days if scale is None else scale)
    order_value = (col("spend") + (mean_order_value or 0.0)) / (col("orders") + 1)
    return buyers.select(
        BUYER_KEY,
        col("spend_ahead").alias("actual_spend"),
        F.round(expected_orders * order_value, 2).alias("predicted_spend"),
    )


def rfm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buyers into seven segments by recency, frequency and spend, without fixed rules."""
    return cast_decimals_to_double(
        cluster_buyers(
            rfm.compute_marketplace_rfm_metrics(Marketplace.open(spark, data_dir))
        )
    )


def repeat_purchase_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2023, 10, 1)
) -> DataFrame:
    """Predict which buyers will order again within 90 days of the cutoff."""
    return forecast_repeat_purchases(
        get_buyer_payments(Marketplace.open(spark, data_dir)), cutoff
    )


def customer_value_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = date(2023, 7, 1)
) -> DataFrame:
    """Forecast what each existing buyer will spend in the 180 days from the cutoff."""
    return cast_decimals_to_double(
        forecast_spend(get_buyer_payments(Marketplace.open(spark, data_dir)), cutoff)
    )
