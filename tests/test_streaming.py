"""Tests for streaming jobs with out-of-order batches, failures between writes, and restarts."""

import random
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from marketloom.sources import schema
from marketloom.sources.schema import Table
from marketloom.streaming import order_changes, sales, staging
from tests import odd_shop
from tests.support import ALL_TABLES, make_arrow_table, assert_matches_sql, stopping_at

# Each entry is (streaming job, source table, last table the job writes).
JOBS = [
    (staging.stream_load_csv, schema.CSV_RECORDS, "batches"),
    (order_changes.stream_funnel_daily, schema.ORDER_UPDATES, "funnel"),
    (order_changes.stream_status_counts, schema.ORDER_UPDATES, "counts"),
    (order_changes.stream_approval_alerts, schema.ORDER_UPDATES, "waiting"),
    (sales.stream_category_weekly_gmv, schema.ORDER_ITEMS, "totals"),
    (sales.stream_cohort_retention, schema.ORDERS, "retention"),
    (sales.stream_customer_spend, schema.PAYMENTS, "spend"),
    (sales.stream_purchase_sessions, schema.ORDERS, "sessions"),
]


class Feed:
    """Runs a streaming job against a data directory where one table arrives file by file."""

    def __init__(
        self, spark, base_dir: Path, query, source_table: Table, rows_by_table: dict
    ):
        self.streamed = source_table
        self.data_dir = base_dir / "data"
        self.inbox = self.data_dir / f"{source_table.name}.parquet"
        self.inbox.mkdir(parents=True)
        for table in set(ALL_TABLES) - {source_table}:
            arrow_table = make_arrow_table(table, rows_by_table.get(table.name, []))
            pq.write_table(arrow_table, self.data_dir / f"{table.name}.parquet")
        self.catch_up = lambda: query(spark, str(self.data_dir), str(base_dir / "job"))

    def send(self, *rows):
        """Write the rows to a new source file, process all pending input, and return the result."""
        file_path = self.inbox / f"{len(list(self.inbox.iterdir()))}.parquet"
        pq.write_table(make_arrow_table(self.streamed, rows), file_path)
        return self.catch_up()


@pytest.mark.parametrize(("query", "table", "written_last"), JOBS)
def test_restarted_stream_counts_rows_exactly_once(
    spark, tmp_path, query, table, written_last
):
    rows_by_table = odd_shop.tables()
    shuffled_rows = random.Random(6).sample(
        rows_by_table[table.name], len(rows_by_table[table.name])
    )
    harness = Feed(spark, tmp_path, query, table, rows_by_table)

    assert_matches_sql(
        harness.send(*shuffled_rows[0::3]), query.__name__, harness.data_dir
    )
    with stopping_at(written_last), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        harness.send(*shuffled_rows[1::3])
    assert_matches_sql(
        harness.send(*shuffled_rows[2::3]), query.__name__, harness.data_dir
    )


def test_approval_alert_fires_on_timeout_and_is_retracted_by_late_update(
    spark, tmp_path
):
    def make_update(day: int, order_id: str, status: str) -> tuple:
        return day, f"2024-01-{day:02}", "2024-02-01", order_id, "c", status

    harness = Feed(
        spark, tmp_path, order_changes.stream_approval_alerts, schema.ORDER_UPDATES, {}
    )
    assert harness.send(
        make_update(1, "silent", "created"), make_update(3, "other", "shipped")
    ).isEmpty()
    alerts = harness.send(make_update(4, "other", "delivered")).collect()
    assert alerts == [("silent", datetime(2024, 1, 1), datetime(2024, 1, 3), None)]
    assert harness.send(make_update(2, "silent", "canceled")).isEmpty()


def make_order_stream(spark, base_dir: Path, query) -> Feed:
    return Feed(spark, base_dir, query, schema.ORDERS, {"customers": [("c", "u")]})


def make_order_at(timestamp: str) -> tuple:
    return timestamp, "c", None, timestamp


def test_late_order_merges_two_sessions(spark, tmp_path):
    harness = make_order_stream(spark, tmp_path, sales.stream_purchase_sessions)
    assert (
        harness.send(
            make_order_at("2024-01-01 10:00"), make_order_at("2024-01-01 11:00")
        ).count()
        == 2
    )
    sessions = harness.send(make_order_at("2024-01-01 10:30")).collect()
    assert sessions == [("u", datetime(2024, 1, 1, 10), datetime(2024, 1, 1, 11), 3)]


def test_late_order_moves_buyer_to_earlier_cohort(spark, tmp_path):
    harness = make_order_stream(spark, tmp_path, sales.stream_cohort_retention)
    harness.send(make_order_at("2024-03-10"))
    retention_rows = sorted(harness.send(make_order_at("2024-01-20")).collect())
    assert retention_rows == [
        (date(2024, 1, 1), 1, 0, 1, 100),
        (date(2024, 1, 1), 1, 2, 1, 100),
    ]
