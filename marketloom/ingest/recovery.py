"""Recover well-formed records from corrupt CSV files so that they can be loaded later."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, least, lit, regexp_count

from marketloom.ingest.quarantine import QUARANTINE
from marketloom.ingest.records import with_fields
from marketloom.sources.files import VersionedFolder, write_parquet
from marketloom.sources.marketplace import table_path
from marketloom.sources.schema import CSV_RECORDS


def recover_records(records: DataFrame, folder: str) -> DataFrame:
    """Atomically replace the recovered records and the quarantine in `folder`; return their union.

    `records` is the output of `read_records` plus a `delivery` column. Well-formed records go to a
    table of CSV records, partitioned by delivery and table, for validation and loading. Every other
    line is quarantined with its file name, 1-based line number and text.
    """
    parsed_records = with_fields(records).withColumn(
        "line_no", col("record_no").cast("bigint") + 1
    )
    well_formed = isnotnull("fields")
    location_columns = ["delivery", "table_name", "file_name", "line_no"]
    # Cap `record_no` to avoid int overflow on large files. Loads only check whether it is 0.
    record_no = least("record_no", lit(2**31 - 1)).cast("int")
    recovered = (
        parsed_records.filter(well_formed)
        .withColumn("record_no", record_no)
        .drop("fields")
    )
    malformed = parsed_records.filter(~well_formed).select(
        *location_columns, "record_text"
    )
    with VersionedFolder(records.sparkSession, folder).replacing() as path:
        recovered = write_parquet(
            recovered, table_path(path, CSV_RECORDS), "delivery", "table_name"
        )
        malformed = write_parquet(malformed, f"{path}/{QUARANTINE}.parquet")

    def build_report(df: DataFrame, is_well_formed: bool) -> DataFrame:
        line_count = (regexp_count("record_text", lit("\n")) + 1).cast("bigint")
        detail_columns = line_count.alias("line_count"), lit(is_well_formed).alias(
            "well_formed"
        )
        return df.select(*location_columns, *detail_columns, "record_text")

    # Empty strings in a partition column are read back as null, so restore them.
    return build_report(recovered.fillna("", "delivery"), True).union(
        build_report(malformed, False)
    )
