"""Extract primary and foreign keys from CSV records.

A record has one primary key and up to three foreign keys. Counting both kinds of occurrence per key
checks all fourteen key constraints in one shuffle, to which a hot key adds only one row per task.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat, inline, length, lit, struct, when

from marketloom.functions.csv_fields import TYPE_PATTERNS, matches_format, cast_field
from marketloom.ingest.records import (
    dispatch_by_table,
    field_text_at,
    with_unquoted_fields,
)
from marketloom.sources.schema import TABLES, TEXT, Field, Table

# `owner` is the table that defines the key. `detail` is the second part of a composite key, or "".
KEY_COLUMNS = ["delivery", "owner", "id", "detail"]

KEYED_TABLES = [table for table in TABLES if table.primary_key]
FOREIGN_KEY_FIELDS = [
    (table, field) for table in TABLES for field in table.foreign_keys
]
PARENT_TABLES = sorted({field.parent for _, field in FOREIGN_KEY_FIELDS})

# Number of leading fields needed to cover every key column.
_KEY_FIELD_COUNT = 1 + max(
    position
    for table in TABLES
    for position, field in enumerate(table.fields)
    if field.parent or field.name in table.primary_key
)


def extract_key_occurrences(parsed_records: DataFrame) -> DataFrame:
    """Return one row for each non-null primary or foreign key in a well-formed record.

    `link` is the foreign key's index in `FOREIGN_KEY_FIELDS`, or null for a primary key. A primary
    key is `usable` if all its parts are non-null and valid.
    """
    occurrences = with_unquoted_fields(parsed_records, _KEY_FIELD_COUNT).select(
        "record_id",
        "delivery",
        inline(dispatch_by_table(_table_key_occurrences, KEYED_TABLES)),
    )
    return occurrences.filter(col("id").isNotNull())


def is_primary_key() -> Column:
    """Return whether a row from `extract_key_occurrences` is a primary key occurrence."""
    return col("link").isNull()


@cache
def _table_key_occurrences(table: Table) -> Column:
    text_by_field = {field: field_text_at(n) for n, field in enumerate(table.fields)}
    key_fields = [field for field in table.fields if field.name in table.primary_key]
    key_parts = [
        _normalize_key_part(text_by_field[field], field) for field in key_fields
    ]
    second_part = key_parts[1] if len(key_parts) > 1 else ""
    primary_key = _key_occurrence_struct(
        table.name,
        text_by_field[key_fields[0]],
        second_part,
        usable=concat(*key_parts).isNotNull(),
    )
    foreign_keys = [
        _key_occurrence_struct(
            field.parent,
            text_by_field[field],
            link=FOREIGN_KEY_FIELDS.index((table, field)),
        )
        for field in table.foreign_keys
    ]
    return array(primary_key, *foreign_keys)


def _normalize_key_part(text: Column, field: Field) -> Column:
    """Normalize numbers so that "01" equals "1". Text is unchanged; invalid values become null."""
    if field.type == TEXT:
        return when(length(text) <= field.max_length, text)
    return when(
        matches_format(text, TYPE_PATTERNS[field.type]),
        cast_field(text, field.type).cast(TEXT),
    )


def _key_occurrence_struct(
    owner_table: str,
    first_part: Column,
    second_part: Column | str = "",
    link: int | None = None,
    usable: Column | bool = True,
) -> Column:
    values = struct(*map(lit, (owner_table, first_part, second_part, link, usable)))
    return values.cast(
        "struct<owner string, id string, detail string, link int, usable boolean>"
    )
