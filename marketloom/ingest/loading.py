"""Load a delivery atomically into nine typed tables."""

import hashlib
import logging
from collections.abc import Mapping, Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, sha1

from marketloom.ingest.checks import count_field_violations
from marketloom.ingest.deliveries import Delivery, DeliveryTable
from marketloom.ingest.quarantine import QUARANTINE, load_valid_records
from marketloom.ingest.records import cast_to_schema, with_fields
from marketloom.operators.joins import union_all
from marketloom.session import map_concurrently, create_small_df
from marketloom.sources.csv_files import read_records
from marketloom.sources.files import (
    HIGH_COMPRESSION_CODEC,
    VersionedFolder,
    exists,
    list_matching_files,
    move_folder,
    write_parquet,
)
from marketloom.sources.marketplace import Marketplace, table_path
from marketloom.sources.schema import ORDERS, TABLE_NAMES, TABLES, Table
from marketloom.sources.workspace import new_folder_path, create_scratch_folder

log = logging.getLogger(__name__)

LOADED = "loaded"
SKIPPED = "skipped"


class LoadError(Exception):
    """Raised when a delivery is rejected. The target is left unchanged."""

    outcome: str


class MissingFiles(LoadError):
    outcome = "missing_files"

    def __init__(self, tables: Sequence[str]):
        super().__init__(f"No CSV file for: {', '.join(tables)}")
        self.tables = tables


class ValidationError(LoadError):
    outcome = "rejected"

    def __init__(self, violations: Sequence[Row]):
        messages = [
            f"{v.table_name}.{v.rule} ({v.check}): {v.records}" for v in violations
        ]
        super().__init__(f"Rules broken: {'; '.join(messages)}")
        self.violations = violations


def read_csv_table(spark: SparkSession, table: Table, pattern: str) -> DataFrame:
    """Read one table's CSV files from a path or glob and cast them to its schema.

    Raises `ValidationError` if record-level validation fails. Key constraints are not checked.
    """
    files = list_matching_files(spark, pattern)
    if not files:
        raise MissingFiles([table.name])
    records = read_records(spark, {table.name: files}).withColumn(
        "delivery", lit(pattern)
    )
    if violations := count_field_violations(records).collect():
        raise ValidationError(sorted(violations))
    return cast_to_schema(with_fields(records), table)


def row_counts(marketplace: Marketplace, tables: Sequence[Table] = TABLES) -> DataFrame:
    """Count the rows in each of the `tables`."""
    return union_all(
        marketplace.read(table).agg(
            lit(table.name).alias("name"), F.count("*").alias("row_count")
        )
        for table in tables
    )


class Warehouse:
    """The target folder for loaded deliveries. All state is read from storage."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = VersionedFolder(spark, folder)

    def tables(self) -> Marketplace:
        """Return the tables from the last successful load."""
        current = self.folder.current()
        if current is None:
            raise FileNotFoundError(f"Nothing has been loaded into {self.folder.root}")
        return Marketplace.open(self.spark, current)

    def has_orders(self) -> bool:
        return self.folder.current() is not None and not self.tables().orders.isEmpty()

    def row_counts(self) -> dict[str, int]:
        """Return the row count per table. All counts are 0 before the first load."""
        if self.folder.current() is None:
            return dict.fromkeys(TABLE_NAMES, 0)
        return dict(row_counts(self.tables()).collect())

    def quarantined(self) -> DataFrame | None:
        """Return the last successful load's quarantined records, or `None` if it wasn't lenient."""
        current = self.folder.current()
        path = f"{current}/{QUARANTINE}.parquet"
        return (
            self.spark.read.parquet(path)
            if current and exists(self.spark, path)
            else None
        )

    def load(
        self, delivery: Delivery, only_if_absent: bool = False, lenient: bool = False
    ) -> str:
        """Atomically replace all nine tables with a delivery, or raise a `LoadError`.

        With `only_if_absent`, the load is skipped if the warehouse already has orders. The files
        must still exist, but are not read. A `lenient` load quarantines invalid records instead of
        rejecting the delivery. Returns `LOADED` or `SKIPPED`.
        """
        if delivery.missing_tables:
            raise MissingFiles(delivery.missing_tables)
        if only_if_absent and self.has_orders():
            return SKIPPED
        if lenient:
            load_valid_records(delivery.records, self.folder.root)
            return LOADED
        if delivery.violations:
            raise ValidationError(delivery.violations)

        records = with_fields(delivery.records)
        with self.folder.replacing() as folder:

            def write_table(table: Table) -> None:
                df = cast_to_schema(records, table)
                df.write.parquet(
                    table_path(folder, table), compression=HIGH_COMPRESSION_CODEC
                )

            map_concurrently(self.spark, write_table, TABLES)
        return LOADED

    def offer(self, delivery: Delivery, only_if_absent: bool = False) -> str:
        """Like `load`, but log any `LoadError` and return its outcome instead of raising."""
        try:
            return self.load(delivery, only_if_absent)
        except LoadError as error:
            log.info("Delivery %s was not loaded. %s", delivery.name, error)
            return error.outcome


def load_deliveries(
    delivery_table: DeliveryTable, warehouses: Mapping[str, Warehouse]
) -> dict[tuple, int]:
    """Load each valid delivery into its warehouse and return row counts per delivery and table.

    Each table is written once, partitioned by delivery. The partitions are then moved into place.
    """
    if not warehouses:
        return {}
    spark = delivery_table.records.sparkSession
    staging_folder = create_scratch_folder(spark, "loads")
    records = with_fields(delivery_table.records_of(list(warehouses))).withColumn(
        "part", sha1("delivery")
    )

    def write_table(table: Table) -> DataFrame:
        df = cast_to_schema(records, table, "part")
        df = write_parquet(
            df, table_path(staging_folder, table), "part", codec=HIGH_COMPRESSION_CODEC
        )
        return df.select("part", lit(table.name).alias("table_name"))

    counts_df = (
        union_all(map_concurrently(spark, write_table, TABLES))
        .groupBy("part", "table_name")
        .count()
    )
    counts = {
        (partition, table): count for partition, table, count in counts_df.collect()
    }
    partitions = {name: hashlib.sha1(name.encode()).hexdigest() for name in warehouses}

    def publish_delivery(name: str) -> None:
        with warehouses[name].folder.replacing() as folder:
            for table in TABLES:
                target = table_path(folder, table)
                if (partitions[name], table.name) in counts:
                    move_folder(
                        spark,
                        f"{table_path(staging_folder, table)}/part={partitions[name]}",
                        target,
                    )
                else:
                    create_small_df(spark, [], table.ddl).write.parquet(target)

    map_concurrently(spark, publish_delivery, warehouses)
    return {
        (name, t): counts.get((partition, t), 0)
        for name, partition in partitions.items()
        for t in TABLE_NAMES
    }


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each loaded table."""
    return row_counts(Marketplace.open(spark, data_dir))


def load_dataset(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load each delivery into its own warehouse, unless it has an invalid record or missing file."""
    folder = folder or new_folder_path(spark, "warehouses")
    delivery_table = DeliveryTable(Marketplace.open(spark, data_dir).csv_records)
    outcomes, target_warehouses, counts = {}, {}, {}
    for delivery in delivery_table.deliveries:
        name = delivery.name
        warehouse = Warehouse(spark, f"{folder}/delivery-{quote(name, safe='')}")
        if delivery.missing_tables or delivery.violations:
            outcomes[name] = warehouse.offer(delivery)
            counts |= {
                (name, table): count for table, count in warehouse.row_counts().items()
            }
        else:
            outcomes[name], target_warehouses[name] = LOADED, warehouse
    counts |= load_deliveries(delivery_table, target_warehouses)

    rows = [
        (d.name, table, d.file_counts[table], outcomes[d.name], counts[d.name, table])
        for d in delivery_table.deliveries
        for table in TABLE_NAMES
    ]
    schema = "delivery string, table_name string, files bigint, outcome string, row_count bigint"
    return create_small_df(spark, rows, schema)


def load_if_absent(
    spark: SparkSession, data_dir: str, folder: str | None = None, passes: int = 2
) -> DataFrame:
    """Try loading each delivery into one warehouse `passes` times; only the first valid one loads."""
    warehouse = Warehouse(spark, folder or new_folder_path(spark, "warehouse"))
    deliveries = DeliveryTable(Marketplace.open(spark, data_dir).csv_records).deliveries
    counts, attempts = warehouse.row_counts(), []
    for round_no in range(1, passes + 1):
        for delivery in deliveries:
            should_skip = counts[ORDERS.name] and not delivery.missing_tables
            outcome = SKIPPED if should_skip else warehouse.offer(delivery)
            if outcome == LOADED:
                counts = warehouse.row_counts()
            totals = counts[ORDERS.name], sum(counts.values())
            attempts.append((round_no, delivery.name, outcome, *totals))
    schema = "round_no int, delivery string, outcome string, order_rows bigint, total_rows bigint"
    return create_small_df(spark, attempts, schema)
