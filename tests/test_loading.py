"""Tests for strict and lenient loading. All invalid records are synthetic."""

from pathlib import Path

import pytest
from pyspark.sql.functions import count

from marketloom.ingest.checks import build_validation_report
from marketloom.ingest.deliveries import Delivery
from marketloom.ingest.loading import (
    LOADED,
    SKIPPED,
    MissingFiles,
    ValidationError,
    Warehouse,
    read_csv_table,
)
from marketloom.ingest.quarantine import load_with_quarantine
from marketloom.sources.files import VersionedFolder
from marketloom.sources.schema import SELLERS, TABLES
from tests import small_shop
from tests.support import (
    Stopped,
    assert_same_rows,
    configured,
    read_rows,
    select,
    stopping_at,
    write_csv_files,
    write_tables,
)

INVALID_FIELD_RECORDS = {
    "customers": ["c98,u1,,,ABC", "c99,,,,"],
    "payments": ['o01,7,,,"1,50"', "o01,8,,,10000000000.00", "o01,9"],
}
EXPECTED_FIELD_VIOLATIONS = {
    ("type", "customers", "customer_state", 1),
    ("not null", "customers", "customer_unique_id", 1),
    ("type", "payments", "payment_value", 2),
    ("type", "payments", "record_shape", 1),
}
INVALID_KEY_RECORDS = {
    "order_items": ["o01,01,p1,s1,,,", "o01,3,P1,s1,,,"],
    "reviews": ["r1,o99,,,,,"],
}
EXPECTED_KEY_VIOLATIONS = {
    ("primary key", "order_items", "order_id,order_item_id", 1),
    ("foreign key", "order_items", "product_id", 1),
    ("foreign key", "reviews", "order_id", 1),
}


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def deliver(spark, tmp_path_factory):
    """Return a factory for deliveries of the small_shop dataset plus extra records per table."""

    def make_delivery(**extra_records: list) -> Delivery:
        rows_by_table = {
            name: rows + extra_records.get(name, [])
            for name, rows in small_shop.tables().items()
        }
        return Delivery.from_folder(
            spark, write_csv_files(tmp_path_factory.mktemp("csv"), rows_by_table)
        )

    return make_delivery


def test_loaded_tables_match_source_records(spark, warehouse, tmp_path):
    rows = small_shop.tables()
    rows["geolocation"] = [("01037", -23.5, -46.625, "", None), (None,), (None,)]
    rows["reviews"] = [
        ("r1", "o01", 5, "", 'a, "b"\n\\ é'),
        ("r1", "o02", None, " NULL "),
    ]
    folder = write_csv_files(tmp_path / "csv", rows)
    assert warehouse.load(Delivery.from_folder(spark, folder)) == LOADED

    expected_dir = write_tables(tmp_path / "expected", rows)
    for table in TABLES:
        assert_same_rows(
            warehouse.tables().read(table).collect(), read_rows(expected_dir, table)
        )


@pytest.mark.parametrize(
    ("faults", "broken"),
    [
        (INVALID_FIELD_RECORDS, EXPECTED_FIELD_VIOLATIONS),
        (INVALID_KEY_RECORDS, EXPECTED_KEY_VIOLATIONS),
    ],
)
def test_invalid_delivery_is_rejected_before_any_write(
    warehouse, deliver, faults, broken
):
    with pytest.raises(ValidationError) as exc_info:
        warehouse.load(deliver(**faults))
    assert {row[1:] for row in exc_info.value.violations} == broken
    assert not Path(warehouse.folder.root).exists()


def test_validation_report_includes_all_four_checks(deliver):
    report = build_validation_report(
        deliver(**INVALID_FIELD_RECORDS, **INVALID_KEY_RECORDS).records
    ).collect()
    assert len(report) == 61 + 15 + 8 + 6
    assert {
        row[1:] for row in report if row.violations
    } == EXPECTED_FIELD_VIOLATIONS | EXPECTED_KEY_VIOLATIONS


def test_read_csv_table_requires_valid_utf8_file(spark, tmp_path):
    path = tmp_path / "sellers.csv"
    text = "header\ns1,007,são paulo,\n"
    with pytest.raises(MissingFiles):
        read_csv_table(spark, SELLERS, str(path))
    path.write_text(text, "latin-1")
    with pytest.raises(ValidationError, match="sellers.record_shape"):
        read_csv_table(spark, SELLERS, str(path))
    path.write_text(text, "utf-8")
    assert read_csv_table(spark, SELLERS, str(path)).collect() == [
        ("s1", "007", "são paulo", None)
    ]


def test_only_if_absent_skips_load_only_when_orders_exist(
    spark, warehouse, deliver, tmp_path
):
    empty_delivery = Delivery.from_folder(spark, write_csv_files(tmp_path / "csv", {}))
    assert warehouse.load(empty_delivery, only_if_absent=True) == LOADED
    valid_delivery = deliver()
    with stopping_at("warehouse"), pytest.raises(Stopped):
        warehouse.load(valid_delivery, only_if_absent=True)
    assert warehouse.load(valid_delivery, only_if_absent=True) == LOADED
    counts = warehouse.row_counts()

    reopened = Warehouse(spark, warehouse.folder.root)
    invalid_delivery = deliver(**INVALID_FIELD_RECORDS)
    assert reopened.offer(invalid_delivery, only_if_absent=True) == SKIPPED
    assert reopened.offer(invalid_delivery) == "rejected"
    missing_files = {"sellers": "vendors.csv", "reviews": "ratings.csv"}
    with pytest.raises(MissingFiles, match="sellers, reviews"):
        reopened.load(
            Delivery.from_folder(spark, str(tmp_path / "csv"), missing_files), True
        )
    assert reopened.row_counts() == counts


def test_loads_table_from_multiple_files_matching_glob(spark, warehouse, tmp_path):
    folder = write_csv_files(tmp_path / "csv", {})
    for n in range(3):
        Path(folder, f"vendors-{n}.txt").write_text(f"﻿any header\ns{n},,,\n", "utf-8")
    warehouse.load(Delivery.from_folder(spark, folder, {"sellers": "vendors-*"}))
    assert warehouse.row_counts()["sellers"] == 3


def test_lenient_load_reconciles_row_counts_and_enforces_key_constraints(
    spark, odd, tmp_path
):
    load_with_quarantine(spark, odd, str(tmp_path))
    quarantined_rows = load_with_quarantine(spark, odd, str(tmp_path)).collect()
    current_path = VersionedFolder(spark, str(tmp_path)).current()
    loaded_rows = {
        t.name: spark.read.parquet(f"{current_path}/{t.name}.parquet").collect()
        for t in TABLES
    }
    counts_sql = (
        "SELECT table_name, count(*) FROM csv_records WHERE record_no > 0 GROUP BY ALL"
    )
    source_counts = dict(select(counts_sql, odd))

    assert len({row.reason for row in quarantined_rows}) == 5
    for table in TABLES:
        rows = loaded_rows[table.name]
        quarantined_count = sum(
            row.table_name == table.name for row in quarantined_rows
        )
        assert len(rows) + quarantined_count == source_counts[table.name]
        if table.primary_key:
            keys = {
                (row.delivery, *[row[name] for name in table.primary_key])
                for row in rows
            }
            assert len(keys) == len(rows)
        for foreign_key in table.foreign_keys:
            parent_keys = {
                (row.delivery, row[0]) for row in loaded_rows[foreign_key.parent]
            }
            assert {
                (row.delivery, row[foreign_key.name]) for row in rows
            } <= parent_keys
    quarantine_df = spark.read.parquet(f"{current_path}/quarantine.parquet")
    assert quarantine_df.agg(count("record_text")).first()[0] == len(quarantined_rows)


def test_truncated_record_is_quarantined_without_losing_valid_records(
    spark, warehouse, deliver
):
    valid_rows = [
        (f"r{n}", "o01", 1, None, "one" if n % 100 else "two\nlines")
        for n in range(1000)
    ]
    delivery = deliver(reviews=['rx,o01,1,,"cut off', *valid_rows])
    with configured(spark, {"spark.sql.files.maxPartitionBytes": 3000}):
        warehouse.load(delivery, lenient=True)
    assert warehouse.row_counts()["reviews"] == 1000
    assert [row.record_text for row in warehouse.quarantined().collect()] == [
        'rx,o01,1,,"cut off'
    ]
