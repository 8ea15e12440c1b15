"""Republish the tables, reports and dashboard at stable paths as the data grows."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from marketloom.operators.joins import union_all
from marketloom.plans import publishing
from marketloom.plans.job import (
    DASHBOARD,
    LOAD,
    PUBLISHERS,
    REPORTS,
    STAGES,
    stage_folder,
)
from marketloom.session import map_concurrently
from marketloom.sources.csv_files import CSV_OPTIONS
from marketloom.sources.files import CURRENT, HIGH_COMPRESSION_CODEC, VersionedFolder
from marketloom.sources.marketplace import Marketplace, table_path
from marketloom.sources.schema import TABLE_NAMES, TABLES, Table

# For each stage, maps output names to their subfolders within a version.
OUTPUT_FOLDERS = {
    LOAD: {name: f"{name}.parquet" for name in TABLE_NAMES},
    REPORTS: {name: name for name in publishing.REPORT_CONTROL_COLUMNS},
    DASHBOARD: {name: name for name in publishing.SHEET_CONTROL_COLUMNS},
}


class PublishedOutput(NamedTuple):
    """An output's stable `path` within the target, with its version count and row counts."""

    stage: str
    name: str
    path: str
    row_count: int | None
    versions: int
    previous_row_count: int | None


class PublishTarget:
    """The destination of repeated exports. All of its state is read from storage."""

    def __init__(self, spark: SparkSession, target_dir: str):
        self.spark = spark
        self.folders = {
            s: VersionedFolder(spark, stage_folder(target_dir, s)) for s in STAGES
        }

    def republish(self, source: Marketplace, keep: int = 2) -> list[str]:
        """Rebuild all outputs from `source` without validating it, and `expire` older versions.

        Each stage is replaced atomically, so an interrupted call is safe to retry.
        """
        spark = self.spark
        tables_folder = self.folders[LOAD]
        with tables_folder.replacing() as path:

            def write_table(table: Table) -> None:
                source.read(table).write.parquet(
                    table_path(path, table), compression=HIGH_COMPRESSION_CODEC
                )

            map_concurrently(spark, write_table, TABLES)
        results = publishing.compute_report_results(
            spark, Marketplace.open(spark, tables_folder.publish())
        )
        for stage, (write, _) in PUBLISHERS.items():
            write(spark, results, self.folders[stage].root)
        return self.expire(keep)

    def expire(self, keep: int) -> list[str]:
        """Delete incomplete writes and all but the latest `keep` versions.

        Paths written by another process are instead returned for the caller to delete.
        """
        return [
            path for folder in self.folders.values() for path in folder.expire(keep)
        ]

    def outputs(self) -> list[PublishedOutput]:
        """List every output with the row counts of its current and previous versions."""
        versions = {
            stage: folder.versions()[::-1] for stage, folder in self.folders.items()
        }
        paths = {
            (stage, name, age): f"{version.path}/{folder}"
            for stage in STAGES
            for age, version in enumerate(versions[stage][:2])
            for name, folder in OUTPUT_FOLDERS[stage].items()
        }
        counts = dict.fromkeys(paths, 0)
        if paths:
            df = union_all(self._rows(path, *key) for key, path in paths.items())
            counts |= {
                row[:3]: row[3] for row in df.groupBy(df.columns).count().collect()
            }
        return [
            PublishedOutput(
                stage,
                name,
                f"{stage_folder('', stage)}/{CURRENT}/{folder}",
                counts.get((stage, name, 0)),
                len(versions[stage]),
                counts.get((stage, name, 1)),
            )
            for stage in STAGES
            for name, folder in OUTPUT_FOLDERS[stage].items()
        ]

    def _rows(self, path: str, stage: str, name: str, age: int) -> DataFrame:
        """Return a (stage, name, age) row per record at `path`, without reading any columns."""
        reader = self.spark.read.schema("unread string")
        if stage == REPORTS:
            df = reader.options(**CSV_OPTIONS, multiLine=True, lineSep="\n").csv(path)
        else:
            df = reader.parquet(path)
        return df.select(*map(lit, (stage, name, age))).toDF("stage", "name", "age")
