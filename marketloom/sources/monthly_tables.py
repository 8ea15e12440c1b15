"""Tables partitioned by month, so each month can be read or overwritten independently."""

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from marketloom.session import map_concurrently, create_small_df
from marketloom.sources.files import FULL, VersionedFolder


class MonthlyTables:
    """A set of named tables, partitioned by `month` and updated together atomically."""

    def __init__(self, spark: SparkSession, folder: str, schemas: Mapping[str, str]):
        self.spark = spark
        self.folder = VersionedFolder(spark, folder)
        self.schemas = schemas

    def replace(
        self, tables: Mapping[str, DataFrame], month: date | None = None
    ) -> None:
        """Overwrite one `month` of `tables`, or by default all rows, including null months."""
        label = FULL if month is None else f"{month:%Y%m}"
        with self.folder.replacing(label=label) as path:

            def write_table(name: str) -> None:
                # Rebalance so that a large month is written by many tasks and a small one by one.
                df = (
                    tables[name]
                    .filter(_month_predicate(label))
                    .hint("rebalance", "month")
                )
                df.write.partitionBy("month").parquet(f"{path}/{name}")

            map_concurrently(self.spark, write_table, self.schemas)

    def read(self, name: str) -> DataFrame:
        """Read one table, using the latest version of each month."""
        df = create_small_df(self.spark, [], self.schemas[name])
        for version in self.folder.versions():
            version_df = self.spark.read.schema(df.schema).parquet(
                f"{version.path}/{name}"
            )
            df = df.filter(~_month_predicate(version.label)).unionByName(version_df)
        return df


def _month_predicate(label: str) -> Column:
    if label == FULL:
        return lit(True)
    return col("month").eqNullSafe(datetime.strptime(label, "%Y%m").date())
