"""The stored orders table, kept current by upserts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from marketloom.incremental.feed import (
    VERSION_COLUMNS,
    split_by_arrival_time,
    get_newer_updates,
)
from marketloom.sources.keyed_table import KeyedTable
from marketloom.sources.marketplace import Marketplace
from marketloom.sources.schema import ORDERS
from marketloom.sources.workspace import new_folder_path

KEPT = "kept"
INSERTED = "inserted"
UPDATED = "updated"


class CurrentOrders:
    """The current state of each order: its latest update, or its seed row if it has no updates."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = (
            f"{ORDERS.ddl}, updated_at timestamp_ntz, update_id bigint, action string"
        )
        self.table = KeyedTable(spark, folder, schema, key=["order_id"])

    def seed(self, orders: DataFrame) -> None:
        """Write the loaded orders table as the initial snapshot (batch 0)."""
        initial_metadata = {
            "updated_at": lit(None),
            "update_id": lit(None),
            "action": lit(KEPT),
        }
        self.table.replace(0, orders.withColumns(initial_metadata))

    def apply(self, updates: DataFrame, batch_id: int) -> None:
        """Upsert updates that are newer than the stored rows, ignoring stale or duplicate ones."""
        stored_orders = self.table.matching(updates.select("order_id"), before=batch_id)
        stored_versions = stored_orders.select("order_id", *VERSION_COLUMNS, "action")
        newer_updates = get_newer_updates(
            updates.select(*VERSION_COLUMNS, *ORDERS.columns), stored_versions
        )
        action = when(col("earlier.action") != INSERTED, UPDATED).otherwise(INSERTED)
        self.table.merge(batch_id, newer_updates.withColumn("action", action))

    def read(self) -> DataFrame:
        """Return the current orders, each with its last update ID and merge action."""
        last_update_id = col("update_id").alias("last_update_id")
        return self.table.read().select(*ORDERS.columns, last_update_id, "action")


def merge_order_updates(
    spark: SparkSession, data_dir: str, folder: str | None = None, batches: int = 3
) -> DataFrame:
    """Seed the orders table, upsert the change feed in arrival order, and return the table.

    Rerunning on the same `folder` resumes an interrupted run and processes new changes.
    """
    marketplace = Marketplace.open(spark, data_dir)
    orders = CurrentOrders(spark, folder or new_folder_path(spark, "current-orders"))
    orders.seed(marketplace.orders)
    for updates in split_by_arrival_time(marketplace.order_updates, batches):
        orders.apply(updates, orders.table.last_batch_id() + 1)
    return orders.read()
