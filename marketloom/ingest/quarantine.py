"""Lenient loading: load the valid records of each delivery and quarantine the rest."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, count, lit, to_json, when

from marketloom.ingest.keys import KEY_COLUMNS, is_primary_key, extract_key_occurrences
from marketloom.ingest.records import (
    validation_error_reason,
    cast_to_schema,
    with_fields,
)
from marketloom.operators.joins import join_dimension, materialise_for_join
from marketloom.session import map_concurrently
from marketloom.sources.files import VersionedFolder, write_parquet
from marketloom.sources.marketplace import Marketplace, table_path
from marketloom.sources.schema import ORDERS, TABLES, Table
from marketloom.sources.workspace import checkpoint, new_folder_path, stage

DUPLICATE_KEY = "repeated_key"
ORPHAN = "orphan"
QUARANTINE = "quarantine"


def _prioritize_reasons(violations: DataFrame) -> DataFrame:
    """Return one `reason` per record, with `DUPLICATE_KEY` taking precedence over `ORPHAN`."""
    reason = when(bool_or("repeated"), DUPLICATE_KEY).otherwise(ORPHAN)
    return violations.groupBy("record_id").agg(reason.alias("reason"))


def _filter_occurrences_by_keys(keys: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Return the `occurrences` of the given distinct `keys`, spreading hot keys across all tasks."""
    join_key = to_json(array(*KEY_COLUMNS))
    keys = checkpoint(keys.withColumn("key", join_key).drop(*KEY_COLUMNS))
    return join_dimension(
        occurrences.withColumn("key", join_key),
        keys,
        "key",
        keys.count(),
        ["record_id"],
    )


def find_key_rejections(occurrences: DataFrame) -> DataFrame:
    """Return `record_id` and `reason` for orphans and records that duplicate an earlier key."""
    pk_record_id = when(is_primary_key(), col("record_id"))
    key_stats = occurrences.groupBy(KEY_COLUMNS).agg(
        count(pk_record_id).alias("holders"), F.min(pk_record_id).alias("first")
    )
    direct_violations = checkpoint(
        _filter_occurrences_by_keys(key_stats.filter(col("holders") != 1), occurrences)
        .filter((pk_record_id > col("first")) | (col("holders") == 0))
        .select("record_id", is_primary_key().alias("repeated"))
    )
    # Only orders are both children and parents, so rejections cascade only through them.
    order_occurrences = occurrences.filter(col("owner") == ORDERS.name)
    orphans = materialise_for_join(
        _prioritize_reasons(direct_violations).filter(col("reason") == ORPHAN)
    )
    orphan_order_keys = (
        order_occurrences.filter(is_primary_key())
        .join(orphans, "record_id", "left_semi")
        .select(KEY_COLUMNS)
    )
    cascaded_violations = _filter_occurrences_by_keys(
        orphan_order_keys, order_occurrences
    )
    return _prioritize_reasons(
        direct_violations.union(cascaded_violations.select("record_id", lit(False)))
    )


def _validate_records(records: DataFrame) -> DataFrame:
    """Stage each data record's `fields`, with a `reason` if it fails record-level validation."""
    columns = [
        "record_id",
        "delivery",
        "table_name",
        "fields",
        validation_error_reason().alias("reason"),
    ]
    return stage(with_fields(records).select(columns), "table_name")


def _find_rejections(validated_records: DataFrame) -> DataFrame:
    invalid_records = validated_records.filter(col("reason").isNotNull()).select(
        "record_id", "reason"
    )
    occurrences = checkpoint(
        extract_key_occurrences(validated_records.filter(col("reason").isNull()))
    )
    return materialise_for_join(invalid_records.union(find_key_rejections(occurrences)))


def find_invalid_records(records: DataFrame) -> DataFrame:
    """Return the records that `load_valid_records` would quarantine, each with its `reason`."""
    return records.join(_find_rejections(_validate_records(records)), "record_id")


def load_valid_records(records: DataFrame, folder: str) -> DataFrame:
    """Atomically replace the nine tables and the quarantine in `folder`; return the quarantine.

    The tables are partitioned by delivery and satisfy every rule. Each rejected record is
    quarantined with its file, position, text and the first applicable reason.
    """
    spark = records.sparkSession
    validated_records = _validate_records(records)
    rejected = _find_rejections(validated_records)
    accepted = validated_records.join(rejected, "record_id", "left_anti")

    with VersionedFolder(spark, folder).replacing() as path:

        def write_table(table: Table) -> None:
            df = cast_to_schema(accepted, table, "delivery")
            df.write.partitionBy("delivery").parquet(table_path(path, table))

        map_concurrently(spark, write_table, TABLES)
        return write_parquet(
            records.join(rejected, "record_id"), f"{path}/{QUARANTINE}.parquet"
        )


def load_with_quarantine(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load each delivery's valid records and return the quarantined ones with their reasons."""
    records = Marketplace.open(spark, data_dir).csv_records
    quarantine = load_valid_records(
        records, folder or new_folder_path(spark, "lenient-load")
    )
    return quarantine.select("record_id", "delivery", "table_name", "reason")
