"""Parse CSV records according to their table schemas.

Records from multiple tables are parsed in a single pass. A fast-path regex per table accepts the
clearly valid ones, and only the rest are validated field by field. The column expressions are large
and never change, so they are cached.
"""

import json
from collections.abc import Callable, Iterable
from dataclasses import asdict
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    coalesce,
    col,
    from_json,
    get,
    is_valid_utf8,
    lit,
    transform,
    when,
)

from marketloom.functions.csv_fields import (
    is_valid,
    fast_path_record_pattern,
    split_fields,
    cast_field,
    unquote,
)
from marketloom.functions.numbers import cast_decimals_to_double
from marketloom.sources.marketplace import Marketplace
from marketloom.sources.schema import ORDER_ITEMS, REVIEWS, TABLE_NAMES, TABLES, Table

MALFORMED = "malformed"
BAD_VALUE = "bad_value"
NULL_REQUIRED = "null_required"

_FIELD_SPEC_SCHEMA = (
    "struct<name string, type string, max_length int, required boolean>"
)


def dispatch_by_table(
    build_expr: Callable[[Table], Column], tables: Iterable[Table] = TABLES
) -> Column:
    """Evaluate `build_expr(table)` for the table matching each row's `table_name`."""
    table_name = col("table_name")
    return coalesce(
        *[when(table_name == table.name, build_expr(table)) for table in tables]
    )


def filter_data_records(records: DataFrame) -> DataFrame:
    """Return the records of the nine tables, excluding header rows."""
    return records.filter((col("record_no") != 0) & col("table_name").isin(TABLE_NAMES))


def with_fields(records: DataFrame) -> DataFrame:
    """Return the data records with a raw `fields` array, which is null for malformed records."""
    parsed_records = filter_data_records(records).withColumn("fields", _raw_fields())
    field_count_matches = array_size("fields") == array_size(_field_specs())
    return parsed_records.withColumn("fields", when(field_count_matches, col("fields")))


@cache
def _raw_fields() -> Column:
    return split_fields(col("record_text"))


def with_unquoted_fields(parsed_records: DataFrame, field_count: int) -> DataFrame:
    """Add the first `field_count` fields as unquoted columns, accessible via `field_text_at`."""
    return parsed_records.withColumns(
        {f"text_{n}": _unquoted_field(n) for n in range(field_count)}
    )


def field_text_at(position: int) -> Column:
    return col(f"text_{position}")


@cache
def _unquoted_field(position: int) -> Column:
    return unquote(get("fields", position))


@cache
def is_plain() -> Column:
    """Fast path for record-level validation: true for most valid records, never for invalid ones."""
    text = col("record_text")
    matches_pattern = dispatch_by_table(
        lambda table: text.rlike(fast_path_record_pattern(table.fields))
    )
    return matches_pattern & is_valid_utf8(text)


@cache
def invalid_columns() -> Column:
    """Return the names of fields with an invalid type or length, or null for a malformed record."""
    return _columns_where(
        lambda value, spec: ~is_valid(value, spec["type"], spec["max_length"])
    )


@cache
def missing_columns() -> Column:
    """Return the names of required fields that are null, or null for a malformed record."""
    return _columns_where(lambda value, spec: spec["required"] & value.isNull())


def _columns_where(predicate: Callable[[Column, Column], Column]) -> Column:
    values = transform("fields", unquote)
    fields = arrays_zip(values.alias("text"), _field_specs().alias("declared"))
    return F.filter(fields, lambda field: predicate(field["text"], field["declared"]))[
        "declared"
    ]["name"]


@cache
def _field_specs() -> Column:
    """Look up the field specs for the row's table in a map that Spark constant-folds."""
    specs_by_table = {
        table.name: [asdict(field) for field in table.fields] for table in TABLES
    }
    spec_map = from_json(
        lit(json.dumps(specs_by_table)), f"map<string, array<{_FIELD_SPEC_SCHEMA}>>"
    )
    return spec_map[col("table_name")]


def parse_error_reason() -> Column:
    """Return why a record from `with_fields` cannot be cast to its schema, or null if it can."""
    return (
        when(is_plain(), None)
        .when(col("fields").isNull(), MALFORMED)
        .when(array_size(invalid_columns()) > 0, BAD_VALUE)
    )


def validation_error_reason() -> Column:
    """Return the first record-level violation for a record from `with_fields`, or null if none."""
    return parse_error_reason().when(array_size(missing_columns()) > 0, NULL_REQUIRED)


def cast_to_schema(
    parsed_records: DataFrame, table: Table, *passthrough_columns: str
) -> DataFrame:
    """Cast one table's `fields` to typed columns, preceded by `passthrough_columns`.

    The `fields` must be free of parse errors (see `parse_error_reason`).
    """
    table_records = parsed_records.filter(col("table_name") == table.name)
    return with_unquoted_fields(table_records, len(table.fields)).select(
        *passthrough_columns, *_typed_columns(table)
    )


@cache
def _typed_columns(table: Table) -> list[Column]:
    return [
        cast_field(field_text_at(n), field.type).alias(field.name)
        for n, field in enumerate(table.fields)
    ]


def parse_table_records(records: DataFrame, table: Table) -> DataFrame:
    """Parse one table's data records into typed columns, all null where `readable` is false."""
    parsed_records = with_fields(records.filter(col("table_name") == table.name))
    flagged_records = parsed_records.withColumn(
        "readable", parse_error_reason().isNull()
    )
    sanitized_records = flagged_records.withColumn(
        "fields", when(col("readable"), col("fields"))
    )
    return cast_to_schema(sanitized_records, table, "record_id", "delivery", "readable")


def read_csv_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse review records into typed columns, preserving free text."""
    return parse_table_records(Marketplace.open(spark, data_dir).csv_records, REVIEWS)


def read_csv_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse order items into typed columns, with strict number, money and timestamp formats."""
    return cast_decimals_to_double(
        parse_table_records(Marketplace.open(spark, data_dir).csv_records, ORDER_ITEMS)
    )
