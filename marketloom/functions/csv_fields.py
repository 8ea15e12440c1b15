"""Strict CSV field parsing. Rejects values like "1,50" or "2018" that Spark's own casts accept."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    is_valid_utf8,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    trim,
    when,
)

from marketloom.sources.schema import (
    DOUBLE,
    INT,
    MONEY,
    SMALLINT,
    TEXT,
    TIMESTAMP,
    Field,
)

# A field is either fully quoted with inner quotes doubled, or has no quotes, commas or line breaks.
FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",\r\n]*+'

# Accepted formats for each data type, excluding surrounding spaces.
INTEGER_PATTERN = r"[+-]?\d++"
NUMBER_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
TIMESTAMP_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d(?: \d\d:\d\d:\d\d(?:\.\d{1,6})?)?"
TYPE_PATTERNS = {
    TIMESTAMP: TIMESTAMP_PATTERN,
    MONEY: NUMBER_PATTERN,
    INT: INTEGER_PATTERN,
    SMALLINT: INTEGER_PATTERN,
    DOUBLE: NUMBER_PATTERN,
}

# Fast path: the most common of those formats, restricted to values that cannot be out of range.
SHORT_NUMBER_PATTERN = r"-?\d{1,9}+(?:\.\d{1,20}+)?+"
MONTH_DAY_PATTERN = (
    r"(?!02-29|02-30|0[2469]-31|11-31)(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])"
)
TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6}+)?+"
FAST_PATH_PATTERNS = {
    TIMESTAMP: rf"[12]\d\d\d-{MONTH_DAY_PATTERN}(?: {TIME_PATTERN})?+",
    MONEY: SHORT_NUMBER_PATTERN,
    INT: r"\d{1,9}+",
    SMALLINT: r"\d{1,4}+",
    DOUBLE: SHORT_NUMBER_PATTERN,
}


def split_fields(record: Column) -> Column:
    """Split a record into raw fields, or return null if its quoting or encoding is invalid."""
    has_special_chars = (
        record.contains('"') | record.contains("\r") | record.contains("\n")
    )
    has_valid_quoting = record.rlike(
        rf"\A(?:{FIELD_PATTERN})(?:,(?:{FIELD_PATTERN}))*+\z"
    )
    extracted_fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({FIELD_PATTERN}),")
    )
    return (
        when(~is_valid_utf8(record), None)
        .when(~has_special_chars, split(record, ","))
        .when(has_valid_quoting, extracted_fields)
    )


def unquote(field: Column) -> Column:
    """Unquote a raw field and normalise its line endings. An empty unquoted field becomes null."""
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    normalised = replace(
        replace(unescaped, lit("\r\n"), lit("\n")), lit("\r"), lit("\n")
    )
    return when(field.startswith('"'), normalised).when(field != "", field)


def cast_field(text: Column, data_type: str) -> Column:
    """Cast a correctly formatted field to `data_type`, or return null if it is out of range."""
    if data_type == TEXT:
        return text
    value = trim(text).try_cast(data_type)
    if data_type == DOUBLE:
        return when(F.abs(value) < float("inf"), value)
    if data_type == MONEY:
        # Range-check as a double first: a decimal cast expands extreme exponents digit by digit.
        magnitude = F.abs(text.try_cast(DOUBLE))
        return when(magnitude < 0.001, lit(0).cast(MONEY)).when(magnitude < 1e11, value)
    return value


def is_valid(text: Column, data_type: Column, max_length: Column) -> Column:
    """Check whether a field is null, text within `max_length`, or a valid `data_type` value."""
    result = when(text.isNull(), True).when(
        data_type == TEXT, max_length.isNull() | (length(text) <= max_length)
    )
    for type_name, pattern in TYPE_PATTERNS.items():
        result = result.when(
            data_type == type_name,
            matches_format(text, pattern) & cast_field(text, type_name).isNotNull(),
        )
    return result


def matches_format(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A *+{pattern} *+\z")


def fast_path_record_pattern(fields: Sequence[Field]) -> str:
    """Build a regex matching nearly all valid records with these fields, and no invalid ones."""
    return rf"\A{','.join(map(_fast_path_field_pattern, fields))}\z"


def _fast_path_field_pattern(field: Field) -> str:
    if field.type == TEXT:
        quantifier = f"{{1,{field.max_length or ''}}}+"
        unquoted = rf'[^",\r\n]{quantifier}'
        quoted = f'(?:[^"]|""){quantifier}'
    else:
        unquoted = quoted = FAST_PATH_PATTERNS[field.type]
    return f'(?:{unquoted}|"{quoted}")' + ("" if field.required else "?+")
