"""Tests that incremental tables reach the same state however the change feed is batched or replayed."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from marketloom import Marketplace
from marketloom.incremental.erasure import PersonalDataStore, erase_inactive_buyers
from marketloom.incremental.orders import CurrentOrders, merge_order_updates
from marketloom.incremental.status_history import StatusHistory, order_status_history
from marketloom.incremental.weekly_totals import (
    WeeklyTotals,
    refresh_category_weekly_gmv,
)
from marketloom.operators import windows
from marketloom.sources.schema import ORDER_UPDATES
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_same_rows,
    make_dataframe,
    select,
    stopping_at,
)


def update(
    spark,
    update_id: int,
    order: str,
    status: str | None,
    purchased_at: str | None = None,
):
    """Build a single-update batch whose event time is day `update_id` of May 2018."""
    event_time = f"2018-05-{update_id:02}"
    return make_dataframe(
        spark,
        ORDER_UPDATES,
        [(update_id, event_time, event_time, order, "c", status, purchased_at)],
    )


def test_interrupted_merge_leaves_table_readable_and_can_resume(spark, odd, tmp_path):
    table_dir = str(tmp_path / "orders")
    with stopping_at("orders", 2), pytest.raises(Stopped):
        merge_order_updates(spark, odd, table_dir)
    order_ids = [
        row.order_id for row in CurrentOrders(spark, table_dir).read().collect()
    ]
    assert len(order_ids) == len(set(order_ids)) > 200

    merged_df = merge_order_updates(spark, odd, table_dir, batches=2)
    assert_matches_sql(merged_df, "merge_order_updates", odd)


def test_interrupted_status_history_can_resume(spark, odd, tmp_path):
    with stopping_at("runs", 1), pytest.raises(Stopped):
        order_status_history(spark, odd, str(tmp_path))
    history_df = order_status_history(spark, odd, str(tmp_path), batches=2)
    assert_matches_sql(history_df, "order_status_history", odd)
    update_log = StatusHistory(spark, str(tmp_path)).log
    upsert_count = sum(
        update_log.upserted_by(batch.number).count()
        for batch in update_log.folder.versions()
    )
    assert [(upsert_count,)] == select(
        "SELECT count(DISTINCT update_id) FROM order_updates", odd
    )


def test_status_history_handles_hot_keys(spark, odd, tmp_path, monkeypatch):
    monkeypatch.setattr(windows, "TASK_ROWS", 1)
    history_df = order_status_history(spark, odd, str(tmp_path), batches=1)
    assert_matches_sql(history_df, "order_status_history", odd)


def test_late_arriving_update_splits_existing_status_period(spark, tmp_path):
    history = StatusHistory(spark, str(tmp_path))
    history.apply(
        update(spark, 1, "o", "created").union(update(spark, 3, "o", "created"))
    )
    assert [row.updates for row in history.read().collect()] == [2]

    history.apply(update(spark, 2, "o", None))
    periods_df = history.read().selectExpr(
        "version", "order_status", "day(valid_from)", "day(valid_to)"
    )
    expected = [(1, "created", 1, 2), (2, None, 2, 3), (3, "created", 3, None)]
    assert_same_rows(periods_df.collect(), expected)


def test_out_of_order_refreshes_match_full_rebuild(spark, odd, tmp_path):
    shop = Marketplace.open(spark, odd)
    weekly = WeeklyTotals(spark, str(tmp_path), shop)
    with stopping_at("totals", 1), pytest.raises(Stopped):
        weekly.refresh(shop.order_updates.filter("update_id >= 200"))
    weekly.refresh(shop.order_updates.filter("update_id < 100"))
    weekly.refresh(shop.order_updates)

    rebuild_sql = """
        -- uses: refresh_category_weekly_gmv
        SELECT week, category, gmv, items_sold FROM refresh_category_weekly_gmv WHERE items_sold > 0
    """
    stored_df = weekly.read().selectExpr(
        "week", "category", "double(gmv)", "items_sold"
    )
    assert_same_rows(stored_df.collect(), select(rebuild_sql, odd))


def test_refresh_upserts_only_changed_rows(spark, small, tmp_path):
    weekly = WeeklyTotals(spark, str(tmp_path), Marketplace.open(spark, small))
    date_change_df = update(spark, 1, "o04", "delivered", "2018-03-01")
    weekly.refresh(date_change_df)
    assert weekly.totals.upserted_by(1).collect() == [
        (date(2018, 2, 26), "jogos", 44, 2, 1)
    ]
    weekly.refresh(date_change_df)
    assert weekly.totals.upserted_by(2).isEmpty()

    # The week's remaining item has a null value, so GMV must be null rather than 0.
    weekly.refresh(update(spark, 2, "o04", "canceled", "2018-03-01"))
    remaining_rows = weekly.read().filter("category = 'jogos'").collect()
    assert remaining_rows == [(date(2018, 2, 26), "jogos", None, 1)]


def test_refresh_is_idempotent(spark, odd, tmp_path):
    for _ in range(2):
        result = refresh_category_weekly_gmv(spark, odd, str(tmp_path))
        assert_matches_sql(result, "refresh_category_weekly_gmv", odd)


def test_interrupted_erasure_can_resume_and_purges_buyer_data(spark, small, tmp_path):
    with stopping_at("tables", 1), pytest.raises(Stopped):
        erase_inactive_buyers(spark, small, str(tmp_path), days=49)
    assert PersonalDataStore(spark, str(tmp_path)).tables().orders.count() == 11

    # u2 last ordered 54 days before the end of the dataset; u3 is exactly at the 49-day cutoff.
    audit_rows = erase_inactive_buyers(spark, small, str(tmp_path), days=49).collect()
    erased_counts = {row[:2]: row.rows_erased for row in audit_rows if row.rows_erased}
    assert erased_counts == {
        (1, t): 2 for t in ("customers", "shop_orders", "order_items", "payments")
    }
    contents = str(
        [pq.read_table(file).to_pylist() for file in tmp_path.rglob("part-*")]
    )
    assert "'u3'" in contents and not any(
        erased_id in contents for erased_id in ("'u2'", "o04", "o05")
    )


def test_erasure_interrupted_before_audit_is_recorded_on_retry(spark, small, tmp_path):
    with stopping_at("audit"), pytest.raises(Stopped):
        erase_inactive_buyers(spark, small, str(tmp_path), days=49)
    assert PersonalDataStore(spark, str(tmp_path)).tables().orders.count() == 9

    audit_df = erase_inactive_buyers(spark, small, str(tmp_path), days=49)
    orders_audit_df = audit_df.filter("table_name = 'shop_orders'").drop("table_name")
    assert sorted(orders_audit_df.collect()) == [(1, 11, 2, 9), (2, 9, 0, 9)]
    assert len(list((tmp_path / "tables").iterdir())) == 1
