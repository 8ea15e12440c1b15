"""Market basket analysis. A basket is the set of distinct products in an order of any status."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    greatest,
    lit,
    size,
    sort_array,
)

from marketloom.analytics.facts import get_categorized_items
from marketloom.operators.graphs import CoMembershipGraph, connected_components
from marketloom.operators.joins import lookup, materialise_for_join
from marketloom.operators.overlaps import MembershipGroups
from marketloom.session import shuffle_partitions
from marketloom.sources.marketplace import Marketplace
from marketloom.sources.workspace import checkpoint


def build_baskets(items: DataFrame) -> MembershipGroups:
    """Group products into one basket per order."""
    return MembershipGroups.of(items, group="order_id", member="product_id")


def get_co_purchase_pairs(baskets: MembershipGroups) -> DataFrame:
    """Return product pairs (`a`, `b`) with at least two `shared` baskets, plus each basket count."""
    pairs = baskets.repeated_pairs()
    basket_counts = materialise_for_join(baskets.group_counts())
    for side in ("a", "b"):
        pairs = pairs.join(basket_counts.toDF(side, f"baskets_{side}"), side)
    return pairs


def compute_pair_affinity(baskets: MembershipGroups) -> DataFrame:
    """Compute the lift and the confidence in both directions for each co-purchase pair."""
    shared_count = col("shared")
    return get_co_purchase_pairs(baskets).select(
        col("a").alias("product_a"),
        col("b").alias("product_b"),
        shared_count.alias("orders"),
        (shared_count / col("baskets_a")).alias("confidence_ab"),
        (shared_count / col("baskets_b")).alias("confidence_ba"),
        (shared_count / col("baskets_a") * baskets.count() / col("baskets_b")).alias(
            "lift"
        ),
    )


def families(baskets: MembershipGroups, min_overlap_pct: int = 5) -> DataFrame:
    """Assign each product to a family: its connected component in the co-purchase graph.

    An edge is kept if the pair shares at least `min_overlap_pct` percent of each product's
    baskets. The family ID is the lowest product ID in the component.
    """
    meets_min_overlap = 100 * col("shared") >= min_overlap_pct * greatest(
        "baskets_a", "baskets_b"
    )
    components = connected_components(
        get_co_purchase_pairs(baskets).filter(meets_min_overlap)
    )
    product_components = checkpoint(components.withColumnRenamed("node", "product_id"))
    family_stats = product_components.groupBy("component").agg(
        F.min("product_id").alias("family_id"), count("*").alias("family_size")
    )
    products = baskets.group_counts().select(col("member").alias("product_id"))
    return products.join(
        lookup(product_components, family_stats, ["component"]), "product_id", "left"
    ).select(
        "product_id",
        coalesce("family_id", "product_id").alias("family_id"),
        coalesce("family_size", lit(1)).alias("family_size"),
    )


def compute_centrality(baskets: MembershipGroups) -> DataFrame:
    """Compute the degree and PageRank of every product that shares a basket with another."""
    edges = checkpoint(baskets.small_ties())
    centrality = baskets.partner_counts(edges).join(
        CoMembershipGraph(baskets, edges).pagerank(), "member"
    )
    return centrality.withColumnsRenamed(
        {"member": "product_id", "partners": "neighbours"}
    )


def find_frequent_itemsets(
    items: DataFrame, min_orders: int = 5, min_support: Fraction = Fraction(2, 1000)
) -> DataFrame:
    """Mine categorized items for category sets of any size that meet both frequency thresholds."""
    category_set = collect_set("category").alias("items")
    baskets = checkpoint(items.groupBy("order_id").agg(category_set).select("items"))
    basket_count = baskets.count()
    min_count = max(min_orders, math.ceil(min_support * basket_count))
    # FP-growth rounds support * count up, so subtract 0.5 to guard against floating-point error.
    support_threshold = min((min_count - 0.5) / max(basket_count, 1), 1.0)
    fp_growth = FPGrowth(
        minSupport=support_threshold,
        numPartitions=shuffle_partitions(items.sparkSession),
    )
    return (
        fp_growth.fit(baskets)
        .freqItemsets.filter(col("freq") >= min_count)
        .select(
            array_join(sort_array("items"), "|").alias("categories"),
            size("items").alias("set_size"),
            col("freq").alias("orders"),
            (col("freq") / basket_count).alias("support"),
        )
    )


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-purchased product pairs with their confidence and lift."""
    return compute_pair_affinity(build_baskets(Marketplace.open(spark, data_dir).items))


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product families, the connected components of frequently co-purchased products."""
    return families(build_baskets(Marketplace.open(spark, data_dir).items))


def product_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's degree and PageRank in the co-purchase graph."""
    return compute_centrality(build_baskets(Marketplace.open(spark, data_dir).items))


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sets of categories that frequently appear in the same order."""
    return find_frequent_itemsets(
        get_categorized_items(Marketplace.open(spark, data_dir))
    )
