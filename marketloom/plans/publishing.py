"""Publish the eleven main results as CSV reports and typed dashboard tables."""

from collections.abc import Callable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, to_date

from marketloom.analytics import (
    categories,
    cohorts,
    concentration,
    facts,
    funnel,
    repeat,
    rfm,
)
from marketloom.functions.ids import pack_id, unpack_id
from marketloom.functions.numbers import TOTAL_TYPE, zero_if_null
from marketloom.operators import windows
from marketloom.operators.joins import union_all
from marketloom.session import map_concurrently, run_concurrently, create_small_df
from marketloom.sources.csv_files import read_written_csv, write_csv
from marketloom.sources.files import VersionedFolder, resolve_hadoop_path
from marketloom.sources.marketplace import Marketplace
from marketloom.sources.schema import Table
from marketloom.sources.workspace import checkpoint, new_folder_path, stage

Results = Mapping[str, DataFrame]


class OutputSpec(NamedTuple):
    """A result's report name, dashboard table name and control total column."""

    report: str
    sheet: str
    control_column: str


OUTPUTS = (
    OutputSpec("funnel", "funnel", "purchased"),
    OutputSpec("funnel_monthly", "funnel_monthly", "delivered"),
    OutputSpec("cohort_retention", "cohort_retention", "retained_users"),
    OutputSpec("rfm_users", "rfm_users", "monetary"),
    OutputSpec("rfm_summary", "rfm_summary", "users"),
    OutputSpec("repeat_intervals", "repeat_intervals", "repeat_orders"),
    OutputSpec("repeat_rate", "repeat_rate", "repeat_users"),
    OutputSpec("gmv_concentration", "gmv_concentration", "top_20_pct_gmv"),
    OutputSpec("gmv_top20", "top_20_customers", "total_spend"),
    OutputSpec("category_weekly_gmv", "category_weekly_gmv", "gmv"),
    OutputSpec("category_top10", "top_10_categories", "gmv"),
)
REPORT_CONTROL_COLUMNS = {output.report: output.control_column for output in OUTPUTS}
SHEET_CONTROL_COLUMNS = {output.sheet: output.control_column for output in OUTPUTS}
SHEET_CONTROL_COLUMNS["cohort_retention"] = "month_1"


def compute_report_results(spark: SparkSession, marketplace: Marketplace) -> Results:
    """Compute the eleven results once, keyed by report name.

    Seven share the join of orders, buyers and payments, and two share the join of items, products
    and orders. Each join runs only once. Buyers are materialized once and scored on each read.
    One scan of the orders yields both funnels, the as-of date and the peak hourly order count.
    """
    marketplace = _with_packed_ids(marketplace)
    # After the join, `order_id` only spreads ties across tasks, so a short hash is enough.
    payments = facts.get_buyer_payments(marketplace).withColumn(
        "order_id", F.hash("order_id")
    )
    orders, weekly_df, hourly_df = run_concurrently(
        spark,
        lambda: checkpoint(payments),
        lambda: checkpoint(categories.aggregate_by_category_week(marketplace)),
        lambda: checkpoint(funnel.count_stages_by_hour(marketplace.orders)),
    )
    latest_date = to_date(F.max(facts.PURCHASED_AT))
    as_of_date, peak_orders = (
        facts.filter_dated_orders(hourly_df)
        .agg(latest_date, zero_if_null(F.max("purchased")))
        .first()
    )
    has_hot_hour = peak_orders > windows.TASK_ROWS
    buyers = stage(
        facts.aggregate_buyer_totals(orders).withColumn(
            facts.BUYER_KEY, unpack_id(facts.BUYER_KEY)
        )
    )
    metrics = rfm.compute_rfm_metrics(buyers, lit(as_of_date).cast("date"))
    compute_gaps = partial(repeat.gaps, orders, has_hot_hour, ties_by_id=False)
    analyses: dict[str, Callable[[], DataFrame]] = {
        "repeat_intervals": lambda: repeat.compute_gap_statistics(compute_gaps()),
        "cohort_retention": lambda: cohorts.retention(orders),
        "gmv_concentration": lambda: concentration.compute_top_spend_shares(buyers),
        "gmv_top20": lambda: concentration.get_top_spenders(buyers),
        "repeat_rate": lambda: repeat.compute_repeat_rate(buyers),
        "category_weekly_gmv": lambda: categories.compute_weekly_growth(
            categories.filter_sales_weeks(weekly_df)
        ),
        "category_top10": lambda: categories.get_top_categories(weekly_df),
        "funnel": lambda: funnel.compute_conversion(hourly_df, counted=True),
        "funnel_monthly": lambda: funnel.compute_monthly_delivery(
            hourly_df, counted=True
        ),
    }

    def compute_segments() -> Results:
        users = rfm.score_buyers(metrics, stored=True)
        return {
            "rfm_users": users,
            "rfm_summary": checkpoint(rfm.summarize_segments(users)),
        }

    def run_analysis(name: str) -> Results:
        return {name: checkpoint(analyses[name]())}

    results = run_concurrently(
        spark, compute_segments, *(partial(run_analysis, name) for name in analyses)
    )
    return {name: df for result in results for name, df in result.items()}


def _with_packed_ids(marketplace: Marketplace) -> Marketplace:
    """Apply `pack_id` to the ID columns that make up most of the analyses' shuffle data.

    Pre-joined datasets keep their join keys unchanged, because the tables are bucketed by them.
    """
    is_bucketed = marketplace.prejoined is not None
    id_columns = (
        [facts.BUYER_KEY]
        if is_bucketed
        else [facts.BUYER_KEY, "order_id", "customer_id"]
    )

    def pack_ids(df: DataFrame) -> DataFrame:
        return df.withColumns(
            {name: pack_id(name) for name in id_columns if name in df.columns}
        )

    def read(table: Table) -> DataFrame:
        return pack_ids(marketplace.read(table))

    return Marketplace(read, pack_ids(marketplace.prejoined) if is_bucketed else None)


def write_reports(spark: SparkSession, results: Results, folder: str) -> Results:
    """Replace the reports in `folder` with one CSV folder per result, then read them back."""
    target = VersionedFolder(spark, folder)
    with target.replacing() as path:
        map_concurrently(
            spark, lambda name: write_csv(results[name], f"{path}/{name}"), results
        )
    current_path = target.publish()
    return {
        name: read_written_csv(spark, f"{current_path}/{name}", results[name].schema)
        for name in REPORT_CONTROL_COLUMNS
    }


def write_dashboard(spark: SparkSession, results: Results, folder: str) -> Results:
    """Replace the dashboard in `folder` with one Parquet table per sheet; return those tables.

    Retention is pivoted into a matrix, and the scored buyers are limited to a preview.
    """
    sheets = {output.sheet: results[output.report] for output in OUTPUTS}
    sheets["cohort_retention"] = cohorts.pivot_retention(results["cohort_retention"])
    sheets["rfm_users"] = rfm.preview_scored_buyers(results["rfm_users"])
    target = VersionedFolder(spark, folder)
    with target.replacing() as path:
        map_concurrently(
            spark, lambda name: sheets[name].write.parquet(f"{path}/{name}"), sheets
        )
    current_path = target.publish()
    return {
        name: spark.read.schema(df.schema).parquet(f"{current_path}/{name}")
        for name, df in sheets.items()
    }


def register_dashboard(spark: SparkSession, folder: str, database: str) -> None:
    """Register a view for each current dashboard sheet, so that BI tools have stable names."""

    def quote_identifier(name: str) -> str:
        return "`" + name.replace("`", "``") + "`"

    current_path = VersionedFolder(spark, folder).current()
    if current_path is None:
        raise FileNotFoundError(f"No dashboard has been published in {folder}")
    file_system, hadoop_path = resolve_hadoop_path(spark, current_path)
    uri = file_system.makeQualified(hadoop_path).toString()
    for sheet in SHEET_CONTROL_COLUMNS:
        view = f"{quote_identifier(database)}.{sheet}"
        table = quote_identifier(f"{uri}/{sheet}")
        spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM parquet.{table}")


def summarise_outputs(
    spark: SparkSession, outputs: Results, control_cols: Mapping[str, str]
) -> DataFrame:
    """Return each output's row count, column count and the exact total of its control column."""

    def select_control_values(name: str, df: DataFrame) -> DataFrame:
        value = (
            col(control_cols[name]) if control_cols[name] in df.columns else lit(None)
        )
        return df.select(lit(name).alias("name"), value.cast(TOTAL_TYPE).alias("value"))

    # One extra row per output holds its column count and ensures empty outputs are listed.
    column_counts = [(name, len(df.columns)) for name, df in outputs.items()]
    return checkpoint(
        union_all(select_control_values(name, df) for name, df in outputs.items())
        .unionByName(
            create_small_df(spark, column_counts, "name string, width int"),
            allowMissingColumns=True,
        )
        .groupBy("name")
        .agg(
            count_if(col("width").isNull()).alias("row_count"),
            F.max("width").alias("column_count"),
            F.sum("value").cast("double").alias("total"),
        )
    )


def export_reports(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the eleven analyses as CSV reports and return a summary of the written files."""
    results = compute_report_results(spark, Marketplace.open(spark, data_dir))
    reports = write_reports(spark, results, folder or new_folder_path(spark, "reports"))
    return summarise_outputs(spark, reports, REPORT_CONTROL_COLUMNS).drop(
        "column_count"
    )


def publish_dashboard(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the eleven dashboard sheets as typed tables and return a summary of them."""
    results = compute_report_results(spark, Marketplace.open(spark, data_dir))
    tables = write_dashboard(
        spark, results, folder or new_folder_path(spark, "dashboard")
    )
    return summarise_outputs(spark, tables, SHEET_CONTROL_COLUMNS)
