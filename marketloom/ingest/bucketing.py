"""Bucket tables by their join keys so that downstream queries can avoid a shuffle."""

import logging

from pyspark.sql import SparkSession

from marketloom.analytics.facts import buyer_orders
from marketloom.operators.windows import has_hot_group
from marketloom.session import map_concurrently
from marketloom.sources.marketplace import Marketplace
from marketloom.sources.schema import BUYER_ORDERS, TABLES, Table

log = logging.getLogger(__name__)

# Each table is bucketed by the first of these keys it has.
# Tables with neither key are small or never joined.
JOIN_KEYS = ("order_id", "customer_id")


def write_bucketed_tables(
    spark: SparkSession, marketplace: Marketplace, database: str, buckets: int
) -> None:
    """Copy the nine tables into a catalog `database`, where they must not already exist.

    Orders can be bucketed by only one of their two join keys, so the orders-customers join is also
    materialized. A bucket cannot be split across tasks, so tables with a hot key are not bucketed.
    """

    def write_table(table: Table) -> None:
        df = (
            buyer_orders(marketplace)
            if table == BUYER_ORDERS
            else marketplace.read(table)
        )
        writer = df.write
        if key := next((key for key in JOIN_KEYS if key in table.columns), None):
            if has_hot_group(df, key, share=1 / buckets):
                log.warning(
                    "%s is not bucketed, because one %s is too frequent",
                    table.name,
                    key,
                )
            else:
                writer = (
                    df.repartition(buckets, key)
                    .write.bucketBy(buckets, key)
                    .sortBy(key)
                )
        writer.saveAsTable(f"{database}.{table.name}", format="parquet")

    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", args={"name": database}
    )
    map_concurrently(spark, write_table, TABLES)
    # Write the joined table last so that it is never created alongside pre-existing tables.
    write_table(BUYER_ORDERS)
