"""Data quality reports. Ingestion enforces types and keys but does not clean the data."""

from functools import reduce
from itertools import combinations, pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collate,
    count,
    count_if,
    explode,
    inline,
    lit,
    nanvl,
    struct,
    trim,
    upper,
    when,
)

from marketloom.analytics.facts import DELIVERED_AT, PURCHASED_AT, STATUSES
from marketloom.analytics.funnel import STAGE_TIMESTAMP_COLUMNS
from marketloom.operators.joins import lookup, union_all
from marketloom.sources.marketplace import Marketplace
from marketloom.sources.schema import TABLES, TEXT, TIMESTAMP, Field, Table
from marketloom.sources.workspace import checkpoint

PROFILE_SCHEMA = (
    "struct<column_name string, row_count bigint, nulls bigint, blanks bigint, padded bigint,"
    " least_number double, greatest_number double, earliest timestamp_ntz, latest timestamp_ntz>"
)


def _column_profile(field: Field) -> Column:
    value = col(field.name)
    text_stats = numeric_stats = timestamp_stats = [lit(None)] * 2
    if field.type == TEXT:
        text_stats = [count_if(trim(value) == ""), count_if(trim(value) != value)]
    elif field.type == TIMESTAMP:
        timestamp_stats = [F.min(value), F.max(value)]
    else:
        numeric_value = nanvl(value.cast("double"), lit(None))
        numeric_stats = [F.min(numeric_value), F.max(numeric_value)]
    counts = [count("*"), count_if(value.isNull())]
    return struct(
        lit(field.name), *counts, *text_stats, *numeric_stats, *timestamp_stats
    ).cast(PROFILE_SCHEMA)


def profile_table(df: DataFrame, table: Table) -> DataFrame:
    """Profile a table in a single scan, returning one row per column.

    Metrics that do not apply to a column's type are null.
    """
    profiles = df.agg(array(*map(_column_profile, table.fields)).alias("columns"))
    return profiles.select(lit(table.name).alias("table_name"), inline("columns"))


def find_order_inconsistencies(orders: DataFrame) -> DataFrame:
    """Check status and timestamp consistency, returning one row per order and `issue`."""
    status = col("order_status")
    has_delivery_timestamp = col(DELIVERED_AT).isNotNull()
    timestamps = [col(name) for name in STAGE_TIMESTAMP_COLUMNS]
    skipped_stage_checks = [
        earlier.isNull() & later.isNotNull()
        for earlier, later in pairwise(timestamps[1:])
    ]
    issue_conditions = {
        "undated": col(PURCHASED_AT).isNull(),
        "unknown_status": status.isNull() | ~status.isin(*STATUSES),
        "delivered_without_time": (status == "delivered") & ~has_delivery_timestamp,
        "arrived_under_other_status": (status != "delivered") & has_delivery_timestamp,
        "stage_skipped": reduce(or_, skipped_stage_checks),
        "stages_out_of_order": reduce(
            or_, [a > b for a, b in combinations(timestamps, 2)]
        ),
    }
    issue = explode(
        array(*[when(condition, name) for name, condition in issue_conditions.items()])
    )
    return orders.select("order_id", status, issue.alias("issue")).dropna(
        subset="issue"
    )


def build_canonical_city_mapping(addresses: DataFrame) -> DataFrame:
    """Map each raw (`state`, `city`) pair to the most frequent spelling of that city.

    Spellings are equivalent if they differ only in case, accents or surrounding spaces.
    """
    addresses_with_city = addresses.filter(trim("city") != "")
    spelling_counts = checkpoint(
        addresses_with_city.groupBy("state", "city").agg(count("*").alias("addresses"))
    )
    normalized_keys = {
        "standard_state": upper("state"),
        "name": collate(trim("city"), "UNICODE_CI_AI"),
    }
    spellings = spelling_counts.withColumns(normalized_keys)
    most_frequent_spelling = F.min(struct(-col("addresses"), "city"))["city"]
    canonical_cities = spellings.groupBy(*normalized_keys).agg(
        trim(most_frequent_spelling).alias("standard_city")
    )
    return lookup(spellings, canonical_cities, list(normalized_keys)).drop("name")


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every loaded column: null, blank and padded counts; numeric and timestamp ranges."""
    marketplace = Marketplace.open(spark, data_dir)
    return union_all(profile_table(marketplace.read(table), table) for table in TABLES)


def order_inconsistencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with an inconsistent status or stage timestamps, which distort the funnel."""
    return find_order_inconsistencies(Marketplace.open(spark, data_dir).orders)


def city_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each city spelling to a canonical name so that regional reports aggregate correctly."""
    marketplace = Marketplace.open(spark, data_dir)
    tables = {
        "customer": marketplace.customers,
        "seller": marketplace.sellers,
        "geolocation": marketplace.geolocation,
    }
    return build_canonical_city_mapping(
        union_all(
            df.select(f"{prefix}_state", f"{prefix}_city").toDF("state", "city")
            for prefix, df in tables.items()
        )
    )
