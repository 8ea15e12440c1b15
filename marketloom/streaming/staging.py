"""Streaming ingestion of CSV records into typed staging tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when

from marketloom.ingest.records import parse_error_reason, cast_to_schema, with_fields
from marketloom.operators.joins import union_all
from marketloom.sources.batch_log import BatchLog
from marketloom.sources.schema import CSV_RECORDS, TABLE_NAMES, TABLES, Table
from marketloom.sources.workspace import cached, new_folder_path
from marketloom.streaming.base import StreamJob, stream_table

FILE_KEY = ["delivery", "table_name", "file_name"]
FILE_SCHEMA = ", ".join(f"{column} string" for column in FILE_KEY)
COUNT_COLUMNS = ["staged", "quarantined", "null_fields"]

OUTPUT_SCHEMAS = {
    **{table.name: f"record_id bigint, {FILE_SCHEMA}, {table.ddl}" for table in TABLES},
    "quarantine": f"{CSV_RECORDS.ddl}, reason string",
    "files": FILE_SCHEMA,
}


class CsvStaging(StreamJob):
    """Append parsed records to nine typed staging tables and quarantine malformed records.

    Required columns, primary keys and foreign keys are not validated, because those checks
    need a complete delivery.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(folder)
        self.outputs = BatchLog(spark, f"{folder}/batches", OUTPUT_SCHEMAS)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(col("table_name").isin(TABLE_NAMES))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.outputs.has_applied(batch_id):
            return
        is_malformed = col("reason").isNotNull()
        # Sort by table so each write can skip the cached batches that hold other tables.
        parsed_df = (
            with_fields(batch_df.sortWithinPartitions("table_name"))
            .withColumn("reason", parse_error_reason())
            .withColumn("record_text", when(is_malformed, col("record_text")))
        )
        with cached(parsed_df) as records_df:
            valid_df = records_df.filter(~is_malformed)
            outputs = {
                t.name: cast_to_schema(valid_df, t, "record_id", *FILE_KEY)
                for t in TABLES
            }
            outputs["quarantine"] = records_df.filter(is_malformed).drop("fields")
            outputs["files"] = batch_df.select(FILE_KEY).distinct()
            self.outputs.append(batch_id, outputs)

    def staged(self, table: Table) -> DataFrame:
        """Return the staged rows of a table, each with its source record ID and file."""
        return self.outputs.read(table.name)

    def quarantine(self) -> DataFrame:
        """Return the malformed records with their raw text and error reason."""
        return self.outputs.read("quarantine")

    def result(self) -> DataFrame:
        """Return per-file counts of staged rows, quarantined rows and nulls in staged rows."""
        count_dfs = [
            _compute_row_counts(self.staged(table), staged=1, columns=table.columns)
            for table in TABLES
        ]
        count_dfs += [
            _compute_row_counts(self.quarantine(), quarantined=1),
            _compute_row_counts(self.outputs.read("files")),
        ]
        return (
            union_all(count_dfs)
            .groupBy(FILE_KEY)
            .agg(*[F.sum(name).alias(name) for name in COUNT_COLUMNS])
        )


def _compute_row_counts(
    df: DataFrame, staged: int = 0, quarantined: int = 0, columns: Sequence[str] = ()
) -> DataFrame:
    """Return each row's contribution to the `COUNT_COLUMNS` of its source file."""
    null_count = sum((isnull(column).cast("int") for column in columns), lit(0))
    return df.select(*FILE_KEY, lit(staged), lit(quarantined), null_count).toDF(
        *FILE_KEY, *COUNT_COLUMNS
    )


def stream_load_csv(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Stage CSV records as they arrive and return staged and quarantined counts per file."""
    job = CsvStaging(spark, folder or new_folder_path(spark, "csv-staging"))
    return job.catch_up(stream_table(spark, data_dir, CSV_RECORDS, files_per_batch))
