"""Forecasts of weekly gross merchandise value (GMV) per category."""

from datetime import date, timedelta
from statistics import median

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, explode, greatest, lit, when

from marketloom.analytics.categories import compute_marketplace_weekly_totals
from marketloom.functions.numbers import zero_if_null, cast_decimals_to_double
from marketloom.sources.marketplace import Marketplace
from marketloom.sources.workspace import checkpoint

# Baseline market GMV is the median of this many weeks, so a promotion week does not inflate it.
LEVEL_WEEKS = 8

# Half-life of the exponential decay that weights past weeks in a category's market share.
SHARE_HALF_LIFE_WEEKS = 8


def forecast_weekly_demand(
    weekly_totals: DataFrame, first_week: date, horizon_weeks: int = 4
) -> DataFrame:
    """Return forecast and actual GMV from `first_week` (a Monday), fitting on earlier weeks only.

    Weekly GMV per category is noisy, while total market GMV and each category's share of it are
    stable. The forecast is the product of those two.
    """
    if first_week.weekday() != 0:
        raise ValueError(f"{first_week} is not a Monday")
    weekly_totals = checkpoint(weekly_totals)
    age_weeks = datediff(lit(first_week), "week") / 7
    history = weekly_totals.filter(age_weeks > 0).withColumn(
        "gmv", greatest("gmv", lit(0))
    )

    recent_gmv_aggs = [
        zero_if_null(F.sum(when(age_weeks == n, col("gmv"))))
        for n in range(1, LEVEL_WEEKS + 1)
    ]
    weighted_gmv = F.sum(col("gmv") * 0.5 ** (age_weeks / SHARE_HALF_LIFE_WEEKS))
    weighted_total, *recent_totals = history.agg(weighted_gmv, *recent_gmv_aggs).first()
    scale = float(median(recent_totals)) / weighted_total if weighted_total else 0.0

    forecast_weeks = lit(
        [first_week + timedelta(weeks=n) for n in range(horizon_weeks)]
    )
    forecasts = (
        history.groupBy("category")
        .agg(F.round(weighted_gmv * scale, 2).alias("forecast_gmv"))
        .withColumn("week", explode(forecast_weeks))
    )
    return forecasts.join(weekly_totals, ["category", "week"], "left").select(
        "category", "week", zero_if_null("gmv").alias("actual_gmv"), "forecast_gmv"
    )


def category_gmv_forecast(
    spark: SparkSession, data_dir: str, first_week: date = date(2023, 12, 4)
) -> DataFrame:
    """Forecast each category's GMV for four weeks."""
    weekly_totals = compute_marketplace_weekly_totals(Marketplace.open(spark, data_dir))
    return cast_decimals_to_double(forecast_weekly_demand(weekly_totals, first_week))
