"""Append-only Parquet tables, written in batches."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from marketloom.session import map_concurrently, create_small_df
from marketloom.sources.files import VersionedFolder


class BatchLog:
    """Named tables with idempotent batch appends that are atomic across all tables."""

    def __init__(self, spark: SparkSession, folder: str, schemas: Mapping[str, str]):
        self.spark = spark
        self.folder = VersionedFolder(spark, folder)
        self.schemas = schemas

    def last_batch_id(self) -> int:
        """Return the ID of the last committed batch, or -1 if there is none."""
        return self.folder.last_number()

    def has_applied(self, batch_id: int) -> bool:
        return batch_id <= self.last_batch_id()

    def append(self, batch_id: int, tables: Mapping[str, DataFrame]) -> None:
        """Append rows to every table, unless `batch_id` has already been applied."""
        if self.has_applied(batch_id):
            return
        with self.folder.replacing(batch_id, "batch") as path:
            map_concurrently(
                self.spark,
                lambda name: tables[name].write.parquet(f"{path}/{name}"),
                self.schemas,
            )

    def read(self, name: str) -> DataFrame:
        """Read one table's rows from all committed batches."""
        paths = [f"{version.path}/{name}" for version in self.folder.versions()]
        if not paths:
            return create_small_df(self.spark, [], self.schemas[name])
        return self.spark.read.schema(self.schemas[name]).parquet(*paths)
