"""Approximate analytics using bounded-size sketches, for when exact results need costly shuffles."""

import math
from collections.abc import Sequence
from itertools import repeat

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    when,
)

from marketloom.analytics import rfm
from marketloom.analytics.cohorts import (
    COHORT_CELL_KEY,
    count_retained_buyers,
    compute_retention_rates,
)
from marketloom.analytics.concentration import TOP_PCTS
from marketloom.analytics.facts import (
    BUYER_KEY,
    PURCHASED_AT,
    buyer_orders,
    buyers,
    get_sold_items,
)
from marketloom.analytics.repeat import compute_marketplace_order_gaps
from marketloom.functions.dates import DAY, month_start
from marketloom.functions.numbers import (
    from_cents,
    percent,
    to_cents,
    cast_decimals_to_double,
)
from marketloom.sources.files import replace_table
from marketloom.sources.marketplace import Marketplace
from marketloom.sources.schema import ORDERS
from marketloom.sources.workspace import checkpoint, new_folder_path

# Each HyperLogLog (HLL) sketch has 2 ** 15 registers: at most 16 KB, with a 0.6% standard error.
SKETCH_BITS = 15

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def estimate_gap_quantiles(
    order_gaps: DataFrame, pcts: Sequence[int] = (25, 50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of the days between orders, per month and overall (null month)."""
    gap_days = col("gap") / DAY
    quantiles = percentile_approx(
        gap_days, [pct / 100 for pct in pcts], QUANTILE_ACCURACY
    )
    monthly_rollup = order_gaps.withColumn("month", month_start(PURCHASED_AT)).rollup(
        "month"
    )
    return monthly_rollup.agg(
        count("*").alias("repeat_orders"),
        *[quantiles[i].alias(f"p{pct}_days") for i, pct in enumerate(pcts)],
    )


def estimate_score_cut_points(buyer_metrics: DataFrame) -> DataFrame:
    """Estimate the four quintile cut points for each of `rfm.ranking_columns`, as a single row."""
    probabilities = [step / rfm.MAX_SCORE for step in range(1, rfm.MAX_SCORE)]
    return buyer_metrics.agg(
        *[
            percentile_approx(metric, probabilities, QUANTILE_ACCURACY).alias(
                score_name
            )
            for score_name, metric in _null_safe_ranking_columns().items()
        ]
    )


def score_by_cut_points(buyer_metrics: DataFrame, cut_points: DataFrame) -> DataFrame:
    """Score existing or new buyers as 1 plus the number of cut points each metric exceeds.

    `cut_points` comes from `estimate_score_cut_points`. Equal values get the same score.
    """
    thresholds = cut_points.first()
    scores = {
        score_name: sum(
            (
                (metric > threshold).cast("int")
                for threshold in thresholds[score_name] or []
            ),
            lit(1),
        )
        for score_name, metric in _null_safe_ranking_columns().items()
    }
    return buyer_metrics.withColumns(scores)


def _null_safe_ranking_columns() -> dict[str, Column]:
    """Return the RFM ranking columns with nulls replaced by -inf, since sketches skip nulls."""
    neg_inf = lit(float("-inf"))
    return {
        score_name: coalesce(metric.cast("double"), neg_inf)
        for score_name, metric in rfm.ranking_columns().items()
    }


def estimate_spend_cutoffs(
    buyer_totals: DataFrame, top_pcts: Sequence[int] = TOP_PCTS
) -> DataFrame:
    """Estimate each top-spender tier's cutoff, with the exact buyer count and GMV at or above it."""
    spend = col("total_spend")
    buyer_spend = checkpoint(buyer_totals.filter(spend.isNotNull()).select(spend))
    probabilities = [1 - pct / 100 for pct in top_pcts]
    [cutoffs] = buyer_spend.agg(
        percentile_approx(to_cents(spend), probabilities, QUANTILE_ACCURACY)
    ).first()

    def aggregate_tier(pct: int, cutoff_cents: int) -> Column:
        cutoff = from_cents(lit(cutoff_cents).cast("bigint"))
        return struct(
            lit(pct).alias("top_pct"),
            cutoff.alias("spend_cutoff"),
            count_if(spend >= cutoff).alias("users"),
            F.sum(when(spend >= cutoff, spend)).alias("gmv"),
            F.sum(spend).alias("total_gmv"),
        )

    tiers = array(*map(aggregate_tier, top_pcts, cutoffs or repeat(0)))
    tier_totals = (
        buyer_spend.agg(tiers.alias("groups"))
        .select(inline("groups"))
        .filter(col("users") > 0)
    )
    return tier_totals.withColumn("share_pct", percent(col("gmv"), col("total_gmv")))


def build_monthly_buyer_sketches(marketplace: Marketplace) -> DataFrame:
    """Count items sold and build a mergeable HLL sketch of buyers per category and month."""
    items = get_sold_items(marketplace.with_table(ORDERS, buyer_orders(marketplace)))
    return items.groupBy("category", month_start(PURCHASED_AT).alias("month")).agg(
        count("*").alias("items_sold"),
        hll_sketch_agg(BUYER_KEY, SKETCH_BITS).alias("sketch"),
    )


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches to estimate each category's distinct buyers by month, year and overall."""
    month = date_format("month", "yyyy-MM")
    year = date_format("month", "yyyy")
    return (
        sketches.withColumn("period", explode(array(month, year, lit("all"))))
        .groupBy("category", "period")
        .agg(
            F.sum("items_sold").alias("items_sold"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("buyers"),
        )
    )


def find_heavy_hitters(items: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find all products and sellers with at least `min_share` of units, and none below half of it.

    A single pass builds one frequent-items sketch per entity type. With 20 / `min_share` counters,
    the error stays below a quarter of `min_share`, so the threshold is set at three quarters of it.
    """
    top_k = lit(math.ceil(2 / min_share))
    max_items_tracked = lit(math.ceil(20 / min_share))
    entity_types = ["product", "seller"]
    top_k_exprs = [
        call_function("approx_top_k", f"{entity}_id", top_k, max_items_tracked).alias(
            entity
        )
        for entity in entity_types
    ]
    sketches = items.agg(count("*").alias("total_units"), *top_k_exprs)
    candidates = sketches.unpivot(
        "total_units", entity_types, "kind", "leaders"
    ).select("kind", inline("leaders").alias("id", "units"), "total_units")
    return candidates.filter(col("units") >= 0.75 * min_share * col("total_units"))


def approx_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unsorted cohort retention for very large buyer bases. The counts are exact.

    Assigning exact cohorts already requires grouping orders by buyer, after which counting is
    cheaper than building a sketch.
    """
    cohort_counts = count_retained_buyers(
        buyer_orders(Marketplace.open(spark, data_dir))
    )
    rates = compute_retention_rates(cohort_counts).select(
        *COHORT_CELL_KEY, "cohort_users", "retained_users", "retention_pct"
    )
    return cast_decimals_to_double(rates)


def approx_repeat_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the days between orders, per month and overall."""
    return estimate_gap_quantiles(
        compute_marketplace_order_gaps(
            Marketplace.open(spark, data_dir), ties_by_id=False
        )
    )


def approx_rfm_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save approximate quintile cut points for reuse and score every buyer against them."""
    marketplace = Marketplace.open(spark, data_dir)
    metrics = checkpoint(
        rfm.compute_marketplace_rfm_metrics(marketplace).drop("last_order_date")
    )
    output_dir = output_dir or new_folder_path(spark, "rfm-cut-points")
    cut_points = replace_table(
        estimate_score_cut_points(metrics), output_dir, "cut_points"
    )
    return cast_decimals_to_double(score_by_cut_points(metrics, cut_points))


def approx_gmv_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the spend cutoff and GMV share of the top 5, 10, 20 and 50 percent of buyers."""
    return cast_decimals_to_double(
        estimate_spend_cutoffs(buyers(Marketplace.open(spark, data_dir)))
    )


def approx_category_buyers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save monthly buyer sketches per category and use them to estimate distinct buyers per period."""
    sketches = build_monthly_buyer_sketches(Marketplace.open(spark, data_dir))
    output_dir = output_dir or new_folder_path(spark, "category-buyers")
    return estimate_distinct_buyers(
        replace_table(sketches, output_dir, "buyer_sketches")
    )


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the products and sellers with a large share of all units, using bounded memory."""
    return find_heavy_hitters(Marketplace.open(spark, data_dir).items)
