"""Validate CSV deliveries against the schema's types and key constraints."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    map_from_arrays,
    struct,
    when,
)

from marketloom.functions.ids import pack_id
from marketloom.ingest.keys import (
    KEY_COLUMNS,
    KEYED_TABLES,
    FOREIGN_KEY_FIELDS,
    PARENT_TABLES,
    is_primary_key,
    extract_key_occurrences,
)
from marketloom.ingest.records import (
    invalid_columns,
    is_plain,
    missing_columns,
    with_fields,
)
from marketloom.operators.joins import union_all
from marketloom.sources.marketplace import Marketplace
from marketloom.sources.schema import TABLES

TYPE = "type"
NOT_NULL = "not null"
PRIMARY_KEY = "primary key"
FOREIGN_KEY = "foreign key"
SHAPE_RULE = "record_shape"

# The (table, rule) pairs of each check.
RULES = {
    TYPE: [
        (table.name, rule) for table in TABLES for rule in (SHAPE_RULE, *table.columns)
    ],
    NOT_NULL: [
        (t.name, field.name) for t in TABLES for field in t.fields if field.required
    ],
    PRIMARY_KEY: [(table.name, ",".join(table.primary_key)) for table in KEYED_TABLES],
    FOREIGN_KEY: [(table.name, field.name) for table, field in FOREIGN_KEY_FIELDS],
}
RULE_KEY = ["delivery", "check", "table_name", "rule"]


def count_field_violations(
    records: DataFrame, checks: Sequence[str] = (TYPE, NOT_NULL)
) -> DataFrame:
    """Count records that are malformed or have an invalid or missing value, by `RULE_KEY`."""

    def violated_rules(check: str) -> Column:
        if check == NOT_NULL:
            return missing_columns()
        return coalesce(invalid_columns(), lit([SHAPE_RULE]))

    violations = map_from_arrays(lit(list(checks)), array(*map(violated_rules, checks)))
    return (
        with_fields(records.filter(~is_plain()))
        .select("delivery", "table_name", explode(violations).alias("check", "rules"))
        .withColumn("rule", explode("rules"))
        .groupBy(RULE_KEY)
        .agg(count("*").alias("records"))
    )


def count_key_violations(occurrences: DataFrame) -> DataFrame:
    """Count duplicate or missing `keys` and the violating `records`, by `RULE_KEY`.

    Violating records are duplicates after the first for a primary key, and orphans for a foreign key.
    """
    pk_count = col("holders")
    fk_counts = [
        count_if(col("link") == n).alias(f"link_{n}")
        for n in range(len(FOREIGN_KEY_FIELDS))
    ]
    occurrences = occurrences.withColumn("id", pack_id("id"))
    key_counts = occurrences.groupBy(KEY_COLUMNS).agg(
        count_if(is_primary_key()).alias("holders"), *fk_counts
    )

    def build_violation(check: str, table: str, rule: str, records: Column) -> Column:
        return struct(lit(check), lit(table), lit(rule), records)

    violations = [
        build_violation(
            PRIMARY_KEY, table, rule, when(col("owner") == table, pk_count - 1)
        )
        for table, rule in RULES[PRIMARY_KEY]
    ] + [
        build_violation(FOREIGN_KEY, table, rule, when(pk_count == 0, col(f"link_{n}")))
        for n, (table, rule) in enumerate(RULES[FOREIGN_KEY])
    ]
    return (
        key_counts.filter(pk_count != 1)
        .select("delivery", inline(array(*violations)))
        .toDF(*RULE_KEY, "records")
        .filter(col("records") > 0)
        .groupBy(RULE_KEY)
        .agg(F.sum("records").alias("records"), count("*").alias("keys"))
    )


def collect_violations(
    records: DataFrame, deliveries: Collection[str]
) -> dict[str, list[Row]]:
    """Return each delivery's violated rules with record counts, or an empty list if it is valid.

    A delivery's keys are checked only if all its records pass record-level validation, which needs
    no shuffle. The records are scanned at most twice, regardless of the number of deliveries.
    """
    violations = count_field_violations(records).collect()
    invalid_deliveries = {row.delivery for row in violations}
    if set(deliveries) - invalid_deliveries:
        remaining_records = with_fields(
            records.filter(~col("delivery").isin(list(invalid_deliveries)))
        )
        violations += (
            count_key_violations(extract_key_occurrences(remaining_records))
            .drop("keys")
            .collect()
        )
    violations_by_delivery = {name: [] for name in deliveries}
    for row in sorted(violations):
        violations_by_delivery[row.delivery].append(row)
    return violations_by_delivery


def _build_check_report(
    records: DataFrame, check: str, violation_counts: DataFrame, **count_columns: str
) -> DataFrame:
    """Return one row per delivery and rule of `check`, with `count_columns` defaulting to zero."""
    table_names, rule_names = (lit(list(names)) for names in zip(*RULES[check]))
    exploded_rules = inline(arrays_zip(table_names, rule_names))
    deliveries = records.select("delivery").distinct()
    all_rules = deliveries.select("delivery", lit(check), exploded_rules).toDF(
        *RULE_KEY
    )
    columns = [
        coalesce(source, lit(0)).alias(name) for name, source in count_columns.items()
    ]
    return all_rules.join(violation_counts, RULE_KEY, "left").select(
        "delivery", "table_name", "rule", *columns
    )


def type_report(records: DataFrame) -> DataFrame:
    """Count malformed records and values that are too long, out of range or of the wrong type."""
    return _build_check_report(
        records, TYPE, count_field_violations(records, [TYPE]), violations="records"
    )


def null_report(records: DataFrame) -> DataFrame:
    """Count nulls in required columns of well-formed records."""
    return _build_check_report(
        records,
        NOT_NULL,
        count_field_violations(records, [NOT_NULL]),
        violations="records",
    )


def primary_key_report(records: DataFrame) -> DataFrame:
    """Count duplicate primary keys and their surplus records, ignoring null or invalid keys."""
    violation_counts = count_key_violations(
        extract_key_occurrences(with_fields(records)).filter(
            is_primary_key() & col("usable")
        )
    )
    return _build_check_report(
        records,
        PRIMARY_KEY,
        violation_counts,
        violations="keys",
        surplus_records="records",
    )


def foreign_key_report(records: DataFrame) -> DataFrame:
    """Count well-formed records with no well-formed parent, and the distinct missing parents."""
    violation_counts = count_key_violations(
        extract_key_occurrences(with_fields(records)).filter(
            col("owner").isin(PARENT_TABLES)
        )
    )
    return _build_check_report(
        records,
        FOREIGN_KEY,
        violation_counts,
        violations="records",
        missing_parents="keys",
    )


def build_validation_report(records: DataFrame) -> DataFrame:
    """Run all four checks and return the `violations` count for each `RULE_KEY`."""
    report_builders = {
        TYPE: type_report,
        NOT_NULL: null_report,
        PRIMARY_KEY: primary_key_report,
        FOREIGN_KEY: foreign_key_report,
    }
    return union_all(
        build_report(records)
        .withColumn("check", lit(check))
        .select(*RULE_KEY, "violations")
        for check, build_report in report_builders.items()
    )


def check_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed records and invalid values per delivery, table and column."""
    return type_report(Marketplace.open(spark, data_dir).csv_records)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in the fifteen required columns of each delivery."""
    return null_report(Marketplace.open(spark, data_dir).csv_records)


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate values of the eight primary keys in each delivery."""
    return primary_key_report(Marketplace.open(spark, data_dir).csv_records)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphan records for the six foreign keys in each delivery."""
    return foreign_key_report(Marketplace.open(spark, data_dir).csv_records)
