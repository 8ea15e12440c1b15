"""End-to-end tests for the CLI and the job, from CSV input to reports and dashboard."""

import csv
from datetime import date
from pathlib import Path

import pytest

from marketloom import Marketplace
from marketloom.analytics.orders import order_facts
from marketloom.cli import main
from marketloom.ingest.records import read_csv_reviews
from marketloom.plans.job import run_job
from marketloom.plans.publishing import export_reports
from marketloom.plans.republishing import PublishTarget
from marketloom.registry import discover_queries
from marketloom.sources.files import VersionedFolder
from tests import small_shop
from tests.support import (
    Stopped,
    run_sql_definition,
    stopping_at,
    write_csv_files,
    write_tables,
)


def current(spark, folder: Path) -> str | None:
    return VersionedFolder(spark, str(folder)).current()


def read_csv_rows(folder: Path) -> list[dict]:
    rows = []
    for path in sorted(folder.glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


@pytest.fixture
def inputs(tmp_path) -> str:
    return write_csv_files(tmp_path / "csv", small_shop.tables())


def test_interrupted_stage_blocks_downstream_stages_and_job_can_resume(
    spark, inputs, tmp_path
):
    with stopping_at("reports"), pytest.raises(Stopped):
        run_job(spark, inputs, str(tmp_path))
    assert (
        current(spark, tmp_path / "reports")
        is current(spark, tmp_path / "dashboard")
        is None
    )

    outputs = run_job(spark, inputs, str(tmp_path))
    assert len(outputs) == 9 + 11 + 11
    assert ("load", "shop_orders", "skipped", 11) in outputs
    assert ("reports", "cohort_retention", "written", 7) in outputs
    assert ("dashboard", "cohort_retention", "written", 4) in outputs
    assert read_csv_rows(Path(current(spark, tmp_path / "reports"), "repeat_rate")) == [
        {"total_users": "7", "repeat_users": "3", "repeat_rate_pct": "42.86"}
    ]


def test_stages_run_individually_and_queries_read_loaded_tables(
    spark, inputs, tmp_path
):
    run_args = ["run", "--output", str(tmp_path)]
    assert main([*run_args, "--stage", "load", "--input", inputs]) == 0
    assert main([*run_args, "--stage", "dashboard", "--database", "default"]) == 0
    assert not (tmp_path / "reports").exists()
    assert spark.table("default.top_20_customers").count() == 6

    query_args = ["--data", str(tmp_path / "tables"), "--set", "since=2017-01-01"]
    output_args = ["--output", str(tmp_path / "moves"), "--format", "csv"]
    assert main(["query", "rfm_segment_migration", *query_args, *output_args]) == 0
    assert {row["from_segment"] for row in read_csv_rows(tmp_path / "moves")} == {
        "None"
    }


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        ("run --output {0} --input {0}", "No CSV file for: customers, sellers"),
        ("run --output {0}", "needs an input folder"),
        ("run --output {0} --stage reports", "Nothing has been loaded"),
        ("check --input {0} --file vendors=v.csv", "No such tables: vendors"),
        ("recover --input {0} --output {0}", "No CSV file for: customers"),
        ("superseded --output {0} --keep 0", "has to be kept"),
        ("query tunnel --data {0}", "No such query"),
        ("query funnel --data {0} --set size=3", "has no parameter size"),
    ],
)
def test_invalid_usage_exits_with_error_message(
    spark, tmp_path, capsys, arguments, message
):
    assert main([arg.format(tmp_path) for arg in arguments.split()]) == 1
    assert message in capsys.readouterr().err


def test_check_reports_constraint_violations_with_source_location(
    spark, tmp_path, capsys
):
    input_dir = write_csv_files(tmp_path / "csv", {"payments": [("o99", 1)]})
    assert (
        main(
            [
                "check",
                "--input",
                input_dir,
                "--output",
                f"{tmp_path}/bad",
                "--format",
                "csv",
            ]
        )
        == 1
    )
    assert "payments.order_id (foreign key): 1" in capsys.readouterr().out
    [violation] = read_csv_rows(tmp_path / "bad")
    assert violation["file_name"].endswith("/csv/payments.csv")
    assert (violation["record_no"], violation["record_text"]) == ("1", "o99,1,,,")
    assert violation["reason"] == "orphan"


def test_lenient_run_quarantines_invalid_records_and_loads_valid_ones(
    spark, tmp_path, capsys
):
    tables = small_shop.tables()
    # Synthetic invalid records: a duplicate key, an orphaned foreign key and a decimal comma.
    tables["payments"] += [
        ("o01", 1, None, 1, 999),
        ("o99", 1, None, 1, 999),
        'o02,2,,,"9,99"',
    ]
    run_args = ["run", "--stage", "load", "--output", str(tmp_path)]
    run_args += ["--input", write_csv_files(tmp_path / "csv", tables)]
    assert main(run_args) == 1
    assert main([*run_args, "--lenient"]) == 0
    assert "load quarantine written 3" in " ".join(capsys.readouterr().out.split())

    statement = "SELECT count(*) AS n, sum(payment_value) AS paid FROM payments"
    output_args = ["--output", str(tmp_path / "sum"), "--format", "csv"]
    assert (
        main(["sql", statement, "--data", str(tmp_path / "tables"), *output_args]) == 0
    )
    assert read_csv_rows(tmp_path / "sum") == [{"n": "11", "paid": "735.00"}]


def test_recovered_records_are_readable(spark, tmp_path, capsys):
    # The truncated record is synthetic.
    reviews = ['r0,o0,1,,"cut off', ("r1", "o1", 5, None, "two\nlines"), ("r2", "o2")]
    input_dir = write_csv_files(tmp_path / "csv", {"reviews": reviews})
    assert main(["recover", "--input", input_dir, "--output", f"{tmp_path}/saved"]) == 0
    assert "Records recovered: 2. Lines set aside: 1." in capsys.readouterr().out
    recovered_dir = current(spark, tmp_path / "saved")
    assert sorted(
        row.review_id for row in read_csv_reviews(spark, recovered_dir).collect()
    ) == ["r1", "r2"]
    assert spark.read.parquet(f"{recovered_dir}/quarantine.parquet").first()[3:] == (
        2,
        reviews[0],
    )


def test_list_describes_every_query(capsys):
    assert main(["list"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == 2 * len(discover_queries())


def test_readme_documents_every_query():
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    assert [name for name in discover_queries() if f"| `{name}` | " not in readme] == []


def test_export_overwrites_reports_and_preserves_row_order(
    spark, small, sample, tmp_path
):
    export_reports(spark, small, str(tmp_path))
    export_reports(spark, sample, str(tmp_path))
    for report, definition, column in [
        ("category_weekly_gmv", "category_weekly_gmv", "category"),
        ("gmv_top20", "top_customers", "customer_unique_id"),
        ("rfm_summary", "rfm_summary", "segment"),
    ]:
        actual = [row[column] for row in read_csv_rows(tmp_path / "current" / report)]
        assert actual == [row[column] for row in run_sql_definition(definition, sample)]


def test_order_facts_month_partition_can_be_read_or_overwritten_independently(
    spark, small, tmp_path
):
    facts_dir = tmp_path / "facts"
    order_facts(spark, small, str(facts_dir))
    assert (
        spark.read.parquet(
            f"{current(spark, facts_dir)}/order_facts/month=2018-01-01"
        ).count()
        == 5
    )

    orders = [
        ("new", "c", None, "2018-01-09"),
        ("in another month", "c", None, "2018-02-09"),
    ]
    corrected_dir = write_tables(tmp_path / "corrected", {"shop_orders": orders})
    order_facts(spark, corrected_dir, str(facts_dir), month=date(2018, 1, 1))
    stored_rows = order_facts(
        spark, corrected_dir, str(facts_dir), month=date(2018, 3, 1)
    ).collect()
    assert sorted(row.order_id for row in stored_rows) == [
        "new",
        "o01",
        "o08",
        "o09",
        "o10",
    ]


def test_interrupted_republish_can_be_retried_with_version_expiry(
    spark, small, tmp_path
):
    target = PublishTarget(spark, str(tmp_path))
    shop = Marketplace.open(spark, small)
    with stopping_at("tables"), pytest.raises(Stopped):
        target.republish(shop)
    assert target.republish(shop, keep=1) == []
    assert [path.name for path in tmp_path.glob("*/*")] == ["current"] * 3
    outputs = target.outputs()
    assert (
        "load",
        "shop_orders",
        "tables/current/shop_orders.parquet",
        11,
        1,
        None,
    ) in outputs
    assert ("reports", "rfm_users", "reports/current/rfm_users", 7, 1, None) in outputs
