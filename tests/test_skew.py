"""When one key holds a third of the rows, results stay right and no task receives that key whole.

Spark's size thresholds are scaled down to the test tables, so that it plans as for large ones.
"""

import json
import os

import pytest
from pyspark.sql import SparkSession, Window
from pyspark.sql.functions import col, expr, row_number, timestamp_add, when

from marketloom import Marketplace
from marketloom.analytics.repeat import has_hourly_skew
from marketloom.incremental.orders import CurrentOrders
from marketloom.incremental.weekly_totals import WeeklyTotals
from marketloom.ingest.loading import load_dataset, load_if_absent
from marketloom.operators import joins, windows
from marketloom.registry import discover_queries
from marketloom.sources.schema import TABLES
from marketloom.sql_definitions import list_definitions
from marketloom.streaming.base import STATE_STORE_SETTING
from marketloom.streaming.order_changes import stream_status_counts
from tests import small_shop
from tests.support import (
    assert_matches_sql,
    copy_with_updates,
    format_csv_records,
    write_tables,
)

# The smallest hot key has about 10,000 rows.
MAX_ROWS_PER_TASK = 9_000

# The smallest table that a batch looks rows up in has 6,000.
MAX_ROWS_PER_SMALL_BATCH = 3_000

HOT_ORDER = "(SELECT min(order_id) FROM shop_orders WHERE order_status = 'delivered')"
HOT_KEY_UPDATES = [
    """UPDATE shop_orders SET customer_id = (SELECT min(customer_id) FROM customers),
           order_purchase_timestamp = TIMESTAMP '2023-05-01' + INTERVAL (rowid * 9) SECOND
       WHERE rowid % 3 = 0""",
    """UPDATE order_items SET product_id = (SELECT min(product_id) FROM products),
           seller_id = (SELECT min(seller_id) FROM sellers)
       WHERE rowid % 3 = 0""",
    f"UPDATE order_items SET order_id = {HOT_ORDER}, order_item_id = -rowid WHERE rowid % 3 = 1",
    f"UPDATE payments SET order_id = {HOT_ORDER}, payment_sequential = -rowid WHERE rowid % 3 = 1",
    f"""INSERT INTO order_updates
        SELECT * REPLACE (-rowid AS update_id, {HOT_ORDER} AS order_id)
        FROM order_updates WHERE rowid % 2 = 0""",
    "UPDATE geolocation SET geolocation_zip_code_prefix = '01000' WHERE rowid % 3 = 0",
    "UPDATE customers SET customer_zip_code_prefix = '01000' WHERE rowid % 3 = 0",
    """UPDATE csv_records SET delivery = 'east', table_name = 'payments', record_text = 'o,1,,,'
       WHERE rowid % 8 < 3 AND record_no > 0""",
]

# A third of the orders are one checkout, and a third of the changes one message, over and over.
DUPLICATE_UPDATES = [
    """UPDATE shop_orders SET customer_id = (SELECT min(customer_id) FROM customers),
           order_purchase_timestamp = TIMESTAMP '2023-05-01 10:00:00'
       WHERE rowid % 3 = 0""",
    "INSERT INTO order_updates SELECT u.* FROM (FROM order_updates LIMIT 1) u, range(10000)",
]

SCALED_DOWN_CONF = {
    "spark.shuffle.compress": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    "spark.sql.autoBroadcastJoinThreshold": "8k",
    "spark.sql.files.minPartitionNum": "8",
    "spark.sql.files.openCostInBytes": "16k",
    "spark.sql.shuffle.partitions": "24",
}

# Between them, these use every shared join and every way of splitting a group.
QUERIES = [
    "category_weekly_gmv",
    "check_foreign_keys",
    "cohort_activity",
    "customer_spend_rank",
    "freight_by_distance",
    "gmv_cube",
    "load_with_quarantine",
    "order_status_history",
    "product_families",
    "product_pairs",
    "product_recommendations",
    "repeat_intervals",
    "rfm_segment_category_mix",
    "seller_settlement",
    "stream_category_weekly_gmv",
    "stream_purchase_sessions",
]


@pytest.fixture(scope="module")
def event_folder(tmp_path_factory):
    return tmp_path_factory.mktemp("events")


@pytest.fixture(scope="module")
def spark(spark, settings, event_folder):
    """A session without the library's tuning, which logs its tasks."""
    spark.stop()
    logging = {
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(event_folder),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
    }
    session = SparkSession.builder.config(
        map={**settings, **SCALED_DOWN_CONF, **logging}
    ).getOrCreate()
    yield session
    session.stop()


@pytest.fixture(scope="module")
def skewed(large_sample, tmp_path_factory) -> str:
    return copy_with_updates(
        large_sample, tmp_path_factory.mktemp("skewed"), *HOT_KEY_UPDATES
    )


@pytest.fixture(scope="module")
def flooded(large_sample, tmp_path_factory) -> str:
    return copy_with_updates(
        large_sample, tmp_path_factory.mktemp("flooded"), *DUPLICATE_UPDATES
    )


@pytest.fixture(autouse=True)
def small_limits(monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 500)
    monkeypatch.setattr(windows, "TASK_ROWS", 1000)


@pytest.fixture
def shuffle_reads(spark, event_folder):
    """Tells the shuffled rows that each task has read since the test began or last asked."""
    [path] = event_folder.glob("local-*")
    with path.open("rb") as log:
        log.seek(0, os.SEEK_END)

        def measure() -> list[int]:
            spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
            events = [
                json.loads(line) for line in log if b"SparkListenerTaskEnd" in line[:40]
            ]
            tasks = [
                event["Task Metrics"] for event in events if "Task Metrics" in event
            ]
            return [
                task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks
            ]

        yield measure


@pytest.mark.parametrize("name", QUERIES)
def test_no_task_receives_a_hot_key_whole(spark, skewed, shuffle_reads, name):
    result = discover_queries()[name](spark, skewed)
    if name in list_definitions():
        assert_matches_sql(result, name, skewed)
    else:
        assert result.collect()
    assert max(shuffle_reads()) <= MAX_ROWS_PER_TASK


@pytest.mark.parametrize(
    "name", ["purchase_intervals", "export_reports", "stream_status_counts"]
)
def test_no_task_receives_a_flood_of_copies_whole(spark, flooded, shuffle_reads, name):
    assert_matches_sql(discover_queries()[name](spark, flooded), name, flooded)
    assert max(shuffle_reads()) <= MAX_ROWS_PER_TASK


def test_a_plain_window_does_receive_it_whole(spark, skewed, shuffle_reads):
    place = row_number().over(Window.partitionBy("customer_id").orderBy("order_id"))
    Marketplace.open(spark, skewed).orders.select(place).collect()
    assert max(shuffle_reads()) > MAX_ROWS_PER_TASK


@pytest.mark.parametrize(
    ("name", "streamed"),
    [
        ("stream_category_weekly_gmv", "order_items"),
        ("stream_customer_spend", "payments"),
    ],
)
def test_a_small_batch_of_a_stream_shuffles_no_large_table(
    spark, large_sample, tmp_path, shuffle_reads, name, streamed
):
    tables = copy_with_updates(
        large_sample, tmp_path, f"DELETE FROM {streamed} WHERE rowid >= 200"
    )
    assert_matches_sql(discover_queries()[name](spark, tables), name, tables)
    assert sum(shuffle_reads()) <= MAX_ROWS_PER_SMALL_BATCH


def test_a_few_order_changes_shuffle_no_large_table(
    spark, large_sample, tmp_path, shuffle_reads
):
    shop = Marketplace.open(spark, large_sample)
    orders = CurrentOrders(spark, f"{tmp_path}/orders")
    weekly = WeeklyTotals(spark, f"{tmp_path}/weekly", shop)
    orders.seed(shop.orders)
    weekly.seed()
    shuffle_reads()

    updates = shop.order_updates.filter(
        "order_status = 'canceled' AND day(received_at) < 4"
    )
    orders.apply(updates, 1)
    weekly.refresh(updates)
    assert sum(shuffle_reads()) <= MAX_ROWS_PER_SMALL_BATCH
    assert not weekly.totals.upserted_by(1).isEmpty()


def test_a_burst_is_measured_in_rows_and_not_as_a_share(spark):
    def orders(in_one_hour: int):
        minutes = when(col("id") < in_one_hour, -1).otherwise(col("id"))
        moment = timestamp_add("minute", minutes, expr("TIMESTAMP_NTZ '2020-01-01'"))
        return spark.range(200_000).select(moment.alias("order_purchase_timestamp"))

    assert has_hourly_skew(orders(windows.TASK_ROWS + 1)) and not has_hourly_skew(
        orders(windows.TASK_ROWS)
    )


def test_a_plain_session_keeps_stream_state_off_the_heap(spark, odd, tmp_path):
    stream_status_counts(spark, odd, str(tmp_path))
    assert "RocksDB" in (tmp_path / "checkpoint/offsets/0").read_text()
    assert spark.conf.get(STATE_STORE_SETTING, None) is None


def make_delivery_records(count: int) -> list[tuple]:
    """CSV records of made-up deliveries, in turn with a bad field, with an orphan and sound."""
    records = []
    for n in range(count):
        rows = small_shop.tables() | {
            "geolocation": [("01037",)],
            "reviews": [("r1", "o01")],
        }
        rows["payments"] += [[("o01", "x")], [("o99", 1)], []][n % 3]
        for table in TABLES:
            texts = enumerate(format_csv_records(table, rows[table.name]))
            records += [
                (f"d{n:02}", table.name, f"{table.name}.csv", *text) for text in texts
            ]
    return [(n, *record) for n, record in enumerate(records)]


@pytest.mark.parametrize("load", [load_dataset, load_if_absent])
def test_thirty_deliveries_take_as_many_scans_as_three(
    spark, event_folder, tmp_path, load
):
    def statements_so_far() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        [path] = event_folder.glob("local-*")
        with path.open("rb") as log:
            return sum(b"SQLExecutionStart" in line[:100] for line in log)

    def statements_for(count: int) -> int:
        folder = write_tables(
            tmp_path / str(count), {"csv_records": make_delivery_records(count)}
        )
        before = statements_so_far()
        assert_matches_sql(load(spark, folder), load.__name__, folder)
        return statements_so_far() - before

    assert statements_for(30) == statements_for(3)
