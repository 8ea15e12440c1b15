"""Zip prefix centroids and freight cost by distance. Prefixes are matched as exact strings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, struct, when

from marketloom.analytics.facts import get_items_with_sellers
from marketloom.functions.geo import great_circle_km, is_valid_coordinate
from marketloom.functions.numbers import (
    exact_mean,
    zero_if_null,
    cast_decimals_to_double,
)
from marketloom.operators.joins import materialise_for_join
from marketloom.operators.quantiles import MEDIAN, exact_quantiles
from marketloom.sources.marketplace import Marketplace
from marketloom.sources.workspace import checkpoint

ZIP_PREFIX = "zip_code_prefix"
COORDINATE_COLUMNS = ["lat", "lng"]


def _select_geolocation_samples(geolocation: DataFrame) -> DataFrame:
    columns = [
        col(f"geolocation_{name}").alias(name)
        for name in (ZIP_PREFIX, *COORDINATE_COLUMNS, "city")
    ]
    return geolocation.select(columns).filter(col(ZIP_PREFIX).isNotNull())


def compute_prefix_centroids(geolocation: DataFrame) -> DataFrame:
    """Compute each zip prefix's count of distinct valid `points` and their median coordinates.

    Taking medians over deduplicated points is robust to both repeated samples and outliers.
    """
    valid_samples = _select_geolocation_samples(geolocation).filter(
        is_valid_coordinate(col("lat"), col("lng"))
    )
    points = checkpoint(
        valid_samples.select(ZIP_PREFIX, *COORDINATE_COLUMNS).distinct()
    )
    coordinates = points.unpivot(ZIP_PREFIX, COORDINATE_COLUMNS, "axis", "degrees")
    medians = exact_quantiles(
        coordinates,
        [ZIP_PREFIX, "axis"],
        "degrees",
        {"median": MEDIAN},
        band_width=0.005,
    )
    return medians.groupBy(ZIP_PREFIX).agg(
        F.max("value_count").alias("points"),
        *[
            F.max(when(col("axis") == axis, col("median"))).alias(axis)
            for axis in COORDINATE_COLUMNS
        ],
    )


def build_prefix_lookup(geolocation: DataFrame) -> DataFrame:
    """Return every sampled zip prefix with its centroid, if any, and its most frequent city."""
    city_counts = (
        _select_geolocation_samples(geolocation)
        .groupBy(ZIP_PREFIX, "city")
        .agg(count("*").alias("samples"))
    )
    city_sort_key = when(col("city").isNotNull(), struct(-col("samples"), "city"))
    prefixes = city_counts.groupBy(ZIP_PREFIX).agg(
        F.sum("samples").alias("samples"), F.min(city_sort_key)["city"].alias("city")
    )
    return prefixes.join(
        compute_prefix_centroids(geolocation), ZIP_PREFIX, "left"
    ).select(
        ZIP_PREFIX,
        "samples",
        zero_if_null("points").alias("points"),
        *COORDINATE_COLUMNS,
        "city",
    )


def aggregate_freight_by_distance(
    marketplace: Marketplace, band_km: int = 100
) -> DataFrame:
    """Aggregate item counts and freight by seller-to-buyer distance band.

    The band is null when the seller or buyer has no coordinates.
    """
    centroids = materialise_for_join(
        compute_prefix_centroids(marketplace.geolocation).select(
            ZIP_PREFIX, *COORDINATE_COLUMNS
        )
    )

    def geocode(df: DataFrame, role: str) -> DataFrame:
        geocoded = df.withColumnRenamed(f"{role}_{ZIP_PREFIX}", ZIP_PREFIX).join(
            centroids, ZIP_PREFIX
        )
        return geocoded.select(f"{role}_id", struct(*COORDINATE_COLUMNS).alias(role))

    destinations = marketplace.orders.join(
        geocode(marketplace.customers, "customer"), "customer_id"
    )
    items_with_origin = get_items_with_sellers(
        marketplace, geocode(marketplace.sellers, "seller")
    )
    item_routes = items_with_origin.join(destinations, "order_id", "left")
    distance = great_circle_km(col("seller"), col("customer"))
    return item_routes.groupBy(
        (floor(distance / band_km) * band_km).cast("int").alias("band_km")
    ).agg(
        count("*").alias("items_sold"),
        F.sum("freight_value").alias("freight"),
        exact_mean("freight_value").alias("avg_freight"),
    )


def zip_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one centroid per zip prefix, derived from noisy and duplicated coordinate samples."""
    return build_prefix_lookup(Marketplace.open(spark, data_dir).geolocation)


def freight_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return freight cost by seller-to-buyer distance, in 100 km bands."""
    return cast_decimals_to_double(
        aggregate_freight_by_distance(Marketplace.open(spark, data_dir))
    )
