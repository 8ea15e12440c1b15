"""Access to the marketplace's tables as DataFrames."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from marketloom.operators.joins import can_broadcast
from marketloom.sources import schema
from marketloom.sources.schema import Table

CATALOG_PREFIX = "catalog:"


def table_path(data_dir: str, table: Table) -> str:
    """Return the path of a table's Parquet file or folder in `data_dir`."""
    return f"{data_dir}/{table.name}.parquet"


def catalog_name(data_dir: str, table: Table) -> str | None:
    """Return the qualified table name if `data_dir` is "catalog:<database>", otherwise `None`."""
    if str(data_dir).startswith(CATALOG_PREFIX):
        return f"{data_dir.removeprefix(CATALOG_PREFIX)}.{table.name}"
    return None


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read one table with its declared columns, without schema inference."""
    if name := catalog_name(data_dir, table):
        return spark.table(name).select(table.columns)
    # Select explicitly to drop any columns added by partition discovery.
    return (
        spark.read.schema(table.ddl)
        .parquet(table_path(data_dir, table))
        .select(table.columns)
    )


class Marketplace:
    """Loads tables lazily through `read`, so a job accesses only the ones it uses.

    `prejoined` is the materialised join of orders and customers, if available.
    """

    def __init__(
        self, read: Callable[[Table], DataFrame], prejoined: DataFrame | None = None
    ):
        self.read = read
        self.prejoined = prejoined

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str) -> Marketplace:
        """Open the Parquet tables in `data_dir`, or the catalog tables for "catalog:<database>"."""
        read = partial(read_table, spark, data_dir)
        prejoined_name = catalog_name(data_dir, schema.BUYER_ORDERS)
        has_prejoined = prejoined_name is not None and spark.catalog.tableExists(
            prejoined_name
        )
        return cls(read, read(schema.BUYER_ORDERS) if has_prejoined else None)

    def create_views(self) -> None:
        """Register each of the nine tables as a temporary view with the same name."""
        for table in schema.TABLES:
            self.read(table).createOrReplaceTempView(table.name)

    def with_table(self, table: Table, df: DataFrame) -> Marketplace:
        """Return a copy of this marketplace with `table` replaced by `df`."""
        prejoined = (
            None if table in (schema.ORDERS, schema.CUSTOMERS) else self.prejoined
        )
        return Marketplace(lambda t: df if t == table else self.read(t), prejoined)

    def around(self, table: Table, batch_df: DataFrame) -> Marketplace:
        """Like `with_table`, but optimised for joining `batch_df` to its parent tables.

        If the batch's row count is small enough to broadcast, the parents are pruned with semi
        joins during the scan. Shuffle size is then bounded by the batch, regardless of table size.
        """
        if can_broadcast(batch_df.count()):
            return self._cut_to(table, batch_df)
        return self.with_table(table, batch_df)

    def _cut_to(self, table: Table, df: DataFrame) -> Marketplace:
        """Replace `table` with `df` and recursively prune its parents to the referenced rows.

        Foreign keys are many-to-one, so no pruned table has more rows than `df`.
        """
        pruned = self.with_table(table, df)
        for fk in (field for field in table.foreign_keys if field.name in df.columns):
            parent = schema.TABLES_BY_NAME[fk.parent]
            ids = broadcast(df.select(fk.name))
            pruned = pruned._cut_to(
                parent, pruned.read(parent).join(ids, fk.name, "left_semi")
            )
        return pruned

    @property
    def customers(self) -> DataFrame:
        return self.read(schema.CUSTOMERS)

    @property
    def sellers(self) -> DataFrame:
        return self.read(schema.SELLERS)

    @property
    def products(self) -> DataFrame:
        return self.read(schema.PRODUCTS)

    @property
    def category_translation(self) -> DataFrame:
        return self.read(schema.CATEGORY_TRANSLATION)

    @property
    def geolocation(self) -> DataFrame:
        return self.read(schema.GEOLOCATION)

    @property
    def orders(self) -> DataFrame:
        return self.read(schema.ORDERS)

    @property
    def items(self) -> DataFrame:
        return self.read(schema.ORDER_ITEMS)

    @property
    def payments(self) -> DataFrame:
        return self.read(schema.PAYMENTS)

    @property
    def reviews(self) -> DataFrame:
        return self.read(schema.REVIEWS)

    @property
    def order_updates(self) -> DataFrame:
        return self.read(schema.ORDER_UPDATES)

    @property
    def csv_records(self) -> DataFrame:
        return self.read(schema.CSV_RECORDS)
