"""A delivery is one export of the nine tables as CSV files, one or more files per table."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, count_if, lit

from marketloom.ingest.checks import collect_violations
from marketloom.ingest.records import filter_data_records
from marketloom.sources.csv_files import read_records
from marketloom.sources.files import escape_glob, list_matching_files
from marketloom.sources.schema import TABLE_NAMES
from marketloom.sources.workspace import stage

# Glob patterns used to find a table's files unless the caller overrides them.
DEFAULT_PATTERNS = ("{table}.csv", "{table}_*.csv", "{table}/*.csv")


@dataclass
class Delivery:
    """The files of a delivery. Their contents are read lazily and only once."""

    name: str
    file_counts: Mapping[str, int]
    read: Callable[[], DataFrame]
    held_in: DeliveryTable | None = None

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, patterns: Mapping[str, str] | None = None
    ) -> Delivery:
        """Discover the CSV files in `folder`. `patterns` overrides a table's file name or glob."""
        patterns = patterns or {}
        if unknown := sorted(set(patterns) - set(TABLE_NAMES)):
            raise ValueError(f"No such tables: {', '.join(unknown)}")

        files = {}
        for table in TABLE_NAMES:
            default_patterns = [
                pattern.format(table=table) for pattern in DEFAULT_PATTERNS
            ]
            for pattern in [patterns[table]] if table in patterns else default_patterns:
                for path in list_matching_files(
                    spark, f"{escape_glob(folder)}/{pattern}"
                ):
                    files.setdefault(table, []).append(path)

        name = folder.rstrip("/").rpartition("/")[2]

        def read() -> DataFrame:
            return read_records(spark, files).withColumn("delivery", lit(name))

        return cls(
            name, {table: len(files.get(table, [])) for table in TABLE_NAMES}, read
        )

    @property
    def missing_tables(self) -> list[str]:
        return [table for table in TABLE_NAMES if not self.file_counts[table]]

    @cached_property
    def records(self) -> DataFrame:
        """A staged copy of the records, so that validation and loading see identical data."""
        return self.read()

    @cached_property
    def violations(self) -> list[Row]:
        """The delivery's rule violations; empty only if it is valid."""
        if self.held_in:
            return self.held_in.violations[self.name]
        return collect_violations(self.records, [self.name])[self.name]


class DeliveryTable:
    """The `deliveries` stored in a table of CSV records, sorted by name.

    They are staged and validated together on first use, so more deliveries need no extra scans.
    """

    def __init__(self, records: DataFrame):
        self._source = records
        files = records.select("delivery", "table_name", "file_name").distinct()
        file_counts = files.groupBy("delivery").agg(
            *[
                count_if(col("table_name") == table).alias(table)
                for table in TABLE_NAMES
            ]
        )
        self.deliveries = [
            Delivery(
                name,
                dict(zip(TABLE_NAMES, counts)),
                partial(self.records_of, [name]),
                self,
            )
            for name, *counts in sorted(file_counts.collect())
        ]

    @cached_property
    def records(self) -> DataFrame:
        """A staged copy of the data records, excluding deliveries with missing files."""
        incomplete_names = [
            delivery.name for delivery in self.deliveries if delivery.missing_tables
        ]
        complete_deliveries = self._source.filter(
            ~col("delivery").isin(incomplete_names)
        )
        return stage(filter_data_records(complete_deliveries), "table_name")

    @cached_property
    def violations(self) -> dict[str, list[Row]]:
        return collect_violations(
            self.records, [delivery.name for delivery in self.deliveries]
        )

    def records_of(self, names: list[str]) -> DataFrame:
        return self.records.filter(col("delivery").isin(names))
