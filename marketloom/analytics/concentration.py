"""Concentration of gross merchandise value (GMV) among buyers, products and sellers.

Equal amounts share a rank. A buyer whose payment values are all null has a null spend, which
ranks first.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc_nulls_first,
    explode,
    greatest,
    inline,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from marketloom.analytics.facts import BUYER_KEY, buyers, revenue, get_sold_items
from marketloom.functions.numbers import (
    TOTAL_TYPE,
    percent,
    integer_divide,
    cast_decimals_to_double,
)
from marketloom.operators.joins import lookup
from marketloom.operators.windows import rank_distinct_amounts
from marketloom.sources.marketplace import Marketplace
from marketloom.sources.workspace import checkpoint

# Top-spender tiers to report, as percentages of all paying buyers.
TOP_PCTS = (5, 10, 20, 50)

# A product gets the first class whose threshold exceeds the GMV share (%) of higher-ranked products.
ABC_THRESHOLDS = {"A": 80, "B": 95}
DEFAULT_ABC_CLASS = "C"


def filter_paying_buyers(buyer_totals: DataFrame) -> DataFrame:
    """Filter `aggregate_buyer_totals` output to buyers with a payment, even a null-valued one."""
    return buyer_totals.filter(col("paid_orders") > 0)


def rank_by_spend(buyer_totals: DataFrame) -> DataFrame:
    """Return each paying buyer's spend, percent rank from 0 (highest) to 1, and the grand total."""
    buyer_spend = checkpoint(
        filter_paying_buyers(buyer_totals).select(BUYER_KEY, "total_spend")
    )
    rank_denominator = greatest(col("holders_total") - 1, lit(1))
    ranks = rank_distinct_amounts(buyer_spend, "total_spend").select(
        "total_spend",
        (col("holders_before") / rank_denominator).alias("pct_rank"),
        col("value_total").alias("total_gmv"),
    )
    return lookup(buyer_spend, ranks, ["total_spend"])


def compute_top_spend_shares(
    buyer_totals: DataFrame, top_pcts: Sequence[int] = TOP_PCTS
) -> DataFrame:
    """Return a single row with the spend and GMV share of each top-spender tier.

    The top p% are the paying buyers with a percent rank of at most p%, so ties are never split.
    """
    buyers_above = col("holders_before")
    rank_denominator = col("holders_total") - 1
    tier_totals = rank_distinct_amounts(
        filter_paying_buyers(buyer_totals), "total_spend"
    ).agg(
        *[
            F.sum(
                when(100 * buyers_above <= pct * rank_denominator, col("value"))
            ).alias(f"top_{pct}_pct_gmv")
            for pct in top_pcts
        ],
        F.sum("value").alias("total_gmv"),
    )
    return tier_totals.withColumns(
        {
            f"top_{pct}_pct_share": percent(col(f"top_{pct}_pct_gmv"), col("total_gmv"))
            for pct in top_pcts
        }
    )


def unpivot_shares(shares: DataFrame, top_pcts: Sequence[int] = TOP_PCTS) -> DataFrame:
    """Unpivot `compute_top_spend_shares` output into one labelled row per tier."""
    rows = [
        struct(lit(pct), lit(f"Top {pct}%"), col(f"top_{pct}_pct_share").alias("share"))
        for pct in top_pcts
    ]
    return shares.select(inline(array(*rows)).alias("top_pct", "label", "share_pct"))


def get_top_spenders(buyer_totals: DataFrame, size: int = 20) -> DataFrame:
    """Return the top `size` buyers by spend, with their rank and paid order count.

    Ties at the cutoff are broken by buyer ID. Ranking after the limit is safe because every
    higher-ranked buyer is also in the result.
    """
    spend_desc = desc_nulls_first("total_spend")
    top_buyers = (
        filter_paying_buyers(buyer_totals).orderBy(spend_desc, BUYER_KEY).limit(size)
    )
    rank = F.rank().over(Window.orderBy(spend_desc)).cast("bigint").alias("rank")
    ranked = top_buyers.select(
        rank, BUYER_KEY, col("paid_orders").alias("orders"), "total_spend"
    )
    return ranked.orderBy(spend_desc, BUYER_KEY)


def compute_lorenz_curve(buyer_totals: DataFrame) -> DataFrame:
    """Compute the cumulative spend of the top 1%, 2%, ... 100% of buyers and the Gini coefficient.

    Buyers with a null spend are excluded.
    """
    non_null_totals = buyer_totals.filter(col("total_spend").isNotNull())
    spend_ranks = rank_distinct_amounts(non_null_totals, "total_spend")
    buyers_above = col("holders_before")
    buyers_tied = col("holders")
    buyer_count = col("holders_total")

    # To sum pairwise differences, add each spend once per buyer below it and subtract it once per
    # buyer above it.
    buyers_below = buyer_count - buyers_above - buyers_tied
    pairwise_diff_sum = F.sum(
        col("value").cast("double") * (buyers_below - buyers_above)
    )
    gini = spend_ranks.agg(
        try_divide(
            pairwise_diff_sum, F.max(buyer_count) * F.sum("value").cast("double")
        )
    )

    # Find the range of percentiles whose cutoff falls on this spend amount.
    first_pct = integer_divide(100 * buyers_above, buyer_count) + 1
    last_pct = integer_divide(100 * (buyers_above + buyers_tied), buyer_count)
    points = spend_ranks.filter(first_pct <= last_pct).withColumn(
        "top_pct", explode(sequence(first_pct.cast("int"), last_pct.cast("int")))
    )
    top_buyer_count = integer_divide(col("top_pct") * buyer_count + 99, 100)
    gmv = col("value_before") + (
        col("total_spend") * (top_buyer_count - buyers_above)
    ).cast(TOTAL_TYPE)
    return points.select(
        "top_pct",
        top_buyer_count.alias("users"),
        gmv.alias("gmv"),
        percent(gmv, col("value_total")).alias("share_pct"),
        gini.scalar().alias("gini"),
    )


def assign_abc_classes(items: DataFrame) -> DataFrame:
    """Rank products with positive GMV and assign ABC classes by cumulative share."""
    totals = items.groupBy("product_id").agg(F.sum(revenue()).alias("gmv"))
    products = checkpoint(totals.filter("gmv > 0"))
    gmv_above = col("value_before").cast(TOTAL_TYPE)
    total_gmv = col("value_total").cast(TOTAL_TYPE)
    class_exprs = [
        when(100 * gmv_above < threshold * total_gmv, name)
        for name, threshold in ABC_THRESHOLDS.items()
    ]
    gmv_ranks = rank_distinct_amounts(products, "gmv").select(
        "gmv",
        (col("holders_before") + 1).alias("rank"),
        percent(gmv_above + col("value"), total_gmv).alias("cumulative_share_pct"),
        coalesce(*class_exprs, lit(DEFAULT_ABC_CLASS)).alias("abc_class"),
    )
    return lookup(products, gmv_ranks, ["gmv"])


def compute_seller_concentration(items: DataFrame) -> DataFrame:
    """Compute seller concentration per category from sold items, over sellers with positive GMV.

    The Herfindahl index is the sum of squared shares: 1 for one seller, 1 / n for n equal sellers.
    """
    gmv = col("gmv")
    seller_totals = items.groupBy("category", "seller_id").agg(
        F.sum("revenue").alias("gmv")
    )
    return (
        seller_totals.filter(gmv > 0)
        .groupBy("category")
        .agg(
            count("*").alias("sellers"),
            F.sum(gmv).alias("gmv"),
            F.min(struct(-gmv, "seller_id"))["seller_id"].alias("top_seller_id"),
            percent(F.max(gmv), F.sum(gmv)).alias("top_seller_share_pct"),
            (F.sum(gmv**2) / F.sum(gmv) ** 2).alias("herfindahl_index"),
        )
    )


def customer_spend_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each paying buyer's total spend and percent rank, with the grand total."""
    return cast_decimals_to_double(
        rank_by_spend(buyers(Marketplace.open(spark, data_dir)))
    )


def gmv_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of total payments from the top 5, 10, 20 and 50 percent of spenders."""
    return cast_decimals_to_double(
        compute_top_spend_shares(buyers(Marketplace.open(spark, data_dir)))
    )


def pareto_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four top-spender shares as labelled rows for a bar chart."""
    return unpivot_shares(gmv_concentration(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str, size: int = 20) -> DataFrame:
    """Return the top buyers by spend, with their rank and paid order count."""
    return cast_decimals_to_double(
        get_top_spenders(buyers(Marketplace.open(spark, data_dir)), size)
    )


def spend_lorenz_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Lorenz curve of buyer spend by percentile, with its Gini coefficient."""
    return cast_decimals_to_double(
        compute_lorenz_curve(buyers(Marketplace.open(spark, data_dir)))
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by cumulative GMV share."""
    return cast_decimals_to_double(
        assign_abc_classes(Marketplace.open(spark, data_dir).items)
    )


def seller_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's top-seller share and Herfindahl index."""
    return cast_decimals_to_double(
        compute_seller_concentration(get_sold_items(Marketplace.open(spark, data_dir)))
    )
