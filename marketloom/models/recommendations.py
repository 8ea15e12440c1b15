"""Product recommendations based on the purchases of similar buyers.

Buyers whose latest purchase was the same product form a peer group. A product's score for a group
is its popularity among those peers plus its global popularity, the fallback for sparse groups.
No buyer or product pairs are generated, so the cost is linear in the size of the purchase history.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    desc,
    lit,
    row_number,
    sqrt,
    struct,
)

from marketloom.analytics.facts import BUYER_KEY, PURCHASED_AT, buyer_orders
from marketloom.functions.dates import timestamp_ntz_literal
from marketloom.operators.expansion import repeat_rows
from marketloom.operators.joins import find_hot_keys, join_dimension, salted_join
from marketloom.operators.windows import window_for, with_positions
from marketloom.sources.marketplace import Marketplace
from marketloom.sources.workspace import checkpoint

# Pseudo-count added to each group's size, so that very small groups get little weight.
PRIOR_PEERS = 20


def _join_skewed(
    df: DataFrame, dimension: DataFrame, key: str, *spread_by: str
) -> DataFrame:
    """Join `df`, which may be skewed on `key`, to a `dimension` with one row per key."""
    return join_dimension(df, dimension, key, dimension.count(), spread_by)


def _rank_products_by_group(
    interactions: DataFrame, buyers: DataFrame, popularity: DataFrame, top_n: int
) -> DataFrame:
    """Rank the top-scoring products for each `peers` group, with a zero-based `position`.

    Each ranking is long enough to leave `top_n` unowned products for the member who owns the most.
    """
    groups = checkpoint(
        buyers.groupBy("peers").agg(
            count("*").alias("members"), (F.max("owned") + top_n).alias("length")
        )
    )
    # Down-weight buyers who own many products. Decimals make the sum independent of row order.
    vote_weight = (1 / sqrt("owned")).cast("decimal(8,7)")
    votes = interactions.groupBy("peers", "product_id").agg(
        F.sum(vote_weight).cast("double").alias("votes")
    )
    with_popularity = _join_skewed(checkpoint(votes), popularity, "product_id", "peers")
    peer_candidates = _join_skewed(with_popularity, groups, "peers", "product_id")
    combined_score = col("score") + col("votes") / (col("members") + PRIOR_PEERS)

    # Among products that no peer bought, only the global best sellers can make a group's ranking.
    global_ranking = with_positions(popularity, [desc("score"), "product_id"])
    group_positions = checkpoint(
        repeat_rows(groups, ["peers"], col("length"), "position")
    )
    columns = ["peers", "length", "product_id"]
    scored = (
        peer_candidates.select(*columns, combined_score.alias("score"))
        .union(
            _join_skewed(group_positions, global_ranking, "position", "peers").select(
                *columns, "score"
            )
        )
        .groupBy(columns)
        .agg(F.max("score").alias("score"), lit(1).alias("entries"))
    )
    score_window = window_for(
        scored, ["peers"], [desc("score"), "product_id"], popularity.count()
    )
    ranked = score_window.running_totals("entries").withColumnRenamed(
        "entries_before", "position"
    )
    return ranked.filter("position < length").select("peers", "position", "product_id")


def _select_unowned_products(
    interactions: DataFrame, buyers: DataFrame, rankings: DataFrame, top_n: int
) -> DataFrame:
    """Return each buyer's first `top_n` unowned products from their peer group's ranking."""
    slot_key = concat_ws(" ", "position", "peers").alias("slot")
    buyer_positions = repeat_rows(buyers, [BUYER_KEY], col("owned") + top_n, "position")
    slots = checkpoint(buyer_positions.select(BUYER_KEY, "position", slot_key))
    candidates = _join_skewed(
        slots, checkpoint(rankings.select(slot_key, "product_id")), "slot", BUYER_KEY
    )
    unowned = candidates.join(interactions, [BUYER_KEY, "product_id"], "left_anti")
    rank = row_number().over(Window.partitionBy(BUYER_KEY).orderBy("position"))
    return unowned.select(BUYER_KEY, rank.alias("place"), "product_id").filter(
        col("place") <= top_n
    )


def recommend(purchases: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank the `top_n` highest-scoring products that each buyer in `purchases` does not own."""
    buyer_products = checkpoint(
        purchases.groupBy(BUYER_KEY, "product_id").agg(F.max(PURCHASED_AT).alias("at"))
    )
    latest_product = F.max(struct("at", "product_id"))["product_id"].alias("peers")
    buyers = checkpoint(
        buyer_products.groupBy(BUYER_KEY).agg(latest_product, count("*").alias("owned"))
    )
    buyer_fraction = (count("*") / buyers.count()).alias("score")
    popularity = checkpoint(buyer_products.groupBy("product_id").agg(buyer_fraction))

    hot_keys = find_hot_keys(buyer_products, BUYER_KEY)
    interactions = checkpoint(
        salted_join(
            buyer_products.drop("at"), buyers, BUYER_KEY, hot_keys, ["product_id"]
        )
    )
    return _select_unowned_products(
        interactions,
        buyers,
        _rank_products_by_group(interactions, buyers, popularity, top_n),
        top_n,
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = date(2023, 10, 1)
) -> DataFrame:
    """Recommend ten new products to each buyer, based on orders placed before the cutoff."""
    marketplace = Marketplace.open(spark, data_dir)
    past_orders = buyer_orders(marketplace).filter(
        col(PURCHASED_AT) < timestamp_ntz_literal(cutoff)
    )
    return recommend(marketplace.items.join(past_orders, "order_id"))
