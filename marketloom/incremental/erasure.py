"""Personal data retention: erase buyers who have been inactive beyond the retention period."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff

from marketloom.analytics.facts import (
    BUYER_KEY,
    PURCHASED_AT,
    buyer_orders,
    latest_purchase_date,
)
from marketloom.ingest.loading import row_counts
from marketloom.operators.joins import materialise_for_join
from marketloom.session import map_concurrently, create_small_df
from marketloom.sources.batch_log import BatchLog
from marketloom.sources.files import VersionedFolder
from marketloom.sources.marketplace import Marketplace, table_path
from marketloom.sources.schema import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    REVIEWS,
    Table,
)
from marketloom.sources.workspace import new_folder_path

log = logging.getLogger(__name__)

PERSONAL_TABLES = (CUSTOMERS, ORDERS, ORDER_ITEMS, PAYMENTS, REVIEWS)
AUDIT_SCHEMA = "run_no int, table_name string, rows_before bigint, rows_erased bigint, rows_after bigint"


def find_inactive_buyers(marketplace: Marketplace, days: int) -> DataFrame:
    """Find buyers whose last dated order is more than `days` before the dataset's latest order."""
    last_orders = (
        buyer_orders(marketplace)
        .groupBy(BUYER_KEY)
        .agg(F.max(PURCHASED_AT).alias("last"))
    )
    inactive_days = datediff(latest_purchase_date(marketplace.orders), "last")
    return last_orders.filter(inactive_days > days).select(BUYER_KEY)


def remove_buyers(marketplace: Marketplace, buyers: DataFrame) -> Marketplace:
    """Return `marketplace` without `buyers` and their orders, items, payments and reviews."""
    customer_ids = materialise_for_join(
        marketplace.customers.join(buyers, BUYER_KEY, "left_semi").select("customer_id")
    )
    order_ids = materialise_for_join(
        marketplace.orders.join(customer_ids, "customer_id", "left_semi").select(
            "order_id"
        )
    )
    result = marketplace
    for table in PERSONAL_TABLES:
        keys_to_delete = customer_ids if table == CUSTOMERS else order_ids
        retained_rows = marketplace.read(table).join(
            keys_to_delete, keys_to_delete.columns, "left_anti"
        )
        result = result.with_table(table, retained_rows.select(table.columns))
    return result


class PersonalDataStore:
    """Versioned copies of the five personal data tables, with an audit log of row counts only."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = VersionedFolder(spark, f"{folder}/tables")
        self.audit = BatchLog(spark, f"{folder}/audit", {"counts": AUDIT_SCHEMA})

    def seed(self, marketplace: Marketplace) -> None:
        """Write the initial version of the tables from `marketplace`, unless one already exists."""
        if self.folder.current() is None:
            self._replace(marketplace, run_no=0)

    def tables(self) -> Marketplace:
        return Marketplace.open(self.spark, self.folder.current())

    def erase_inactive(self, days: int) -> list[str]:
        """Erase inactive buyers from all five tables together and expire the older versions.

        Rerun after an interruption. Each version is labelled with the run that wrote it, so a run
        interrupted before writing its audit finds its baseline version on retry and still counts
        every erased row.

        Versions written by another process are returned instead of deleted. They still contain the
        erased rows, so the erasure is complete only once the caller has deleted them.
        """
        batch_id = self.audit.last_batch_id() + 1
        run_no = batch_id + 1
        *_, baseline = (
            version
            for version in self.folder.versions()
            if version.label != _run_label(run_no)
        )
        inactive_buyers = materialise_for_join(
            find_inactive_buyers(self.tables(), days)
        )
        if not inactive_buyers.isEmpty():
            self._replace(remove_buyers(self.tables(), inactive_buyers), run_no)
        counts_before = self._counts(baseline.path)
        counts_after = self._counts(self.folder.current())
        audit_rows = [
            (run_no, name, counts_before[name], counts_before[name] - n, n)
            for name, n in counts_after.items()
        ]
        self.audit.append(
            batch_id, {"counts": create_small_df(self.spark, audit_rows, AUDIT_SCHEMA)}
        )
        return self.folder.expire()

    def _counts(self, path: str) -> dict[str, int]:
        return dict(
            row_counts(Marketplace.open(self.spark, path), PERSONAL_TABLES).collect()
        )

    def _replace(self, marketplace: Marketplace, run_no: int) -> None:
        with self.folder.replacing(label=_run_label(run_no)) as path:

            def write_table(table: Table) -> None:
                marketplace.read(table).write.parquet(table_path(path, table))

            map_concurrently(self.spark, write_table, PERSONAL_TABLES)


def _run_label(run_no: int) -> str:
    return f"run{run_no}"


def erase_inactive_buyers(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    days: int = 365,
    runs: int = 2,
) -> DataFrame:
    """Erase long-inactive buyers from stored copies of the tables, and return the audit log.

    The second of the `runs` demonstrates idempotence: the first leaves nothing to erase.
    """
    if days < 0:
        raise ValueError("The retention period cannot be negative")
    store = PersonalDataStore(spark, folder or new_folder_path(spark, "personal-data"))
    store.seed(Marketplace.open(spark, data_dir))
    for _ in range(runs):
        for path in store.erase_inactive(days):
            log.warning("%s still holds erased rows, and has to be removed", path)
    return store.audit.read("counts")
