"""Tests comparing the additional analyses with hand-calculated results. All orders are synthetic."""

from datetime import date, datetime, timedelta

import pytest

from marketloom.analytics import (
    categories,
    cohorts,
    concentration,
    quality,
    repeat,
    service,
)
from marketloom.analytics.settlement import (
    UnbalancedLedgerError,
    check_balance,
    seller_settlement,
)
from marketloom.incremental.status_history import order_status_transitions
from marketloom.session import create_small_df
from tests import small_shop
from tests.support import assert_same_rows, write_tables

DECEMBER = date(2017, 12, 1)
JANUARY = date(2018, 1, 1)
FEBRUARY = date(2018, 2, 1)
MARCH = date(2018, 3, 1)

SMALL_SHOP_EXPECTED = {
    cohorts.buyer_growth_accounting: [
        (DECEMBER, 1, 1, 0, 0, 0),
        (JANUARY, 4, 3, 1, 0, 0),
        (FEBRUARY, 2, 1, 1, 0, 3),
        (MARCH, 2, 1, 0, 1, 2),
    ],
    categories.category_gmv_bridge: [
        (JANUARY, "beauty", 55.0, 110.0, -55.0, 0.0),
        (FEBRUARY, "unknown", 85.0, 0.0, 0.0, 85.0),
    ],
}


@pytest.fixture
def rows_of(spark, tmp_path):
    return lambda query, **tables: query(
        spark, write_tables(tmp_path, tables)
    ).collect()


@pytest.mark.parametrize("query", SMALL_SHOP_EXPECTED)
def test_small_shop_results_match_expected(spark, small, query):
    assert_same_rows(query(spark, small).collect(), SMALL_SHOP_EXPECTED[query])


def test_category_transitions_include_every_category_in_an_order(rows_of):
    tables = small_shop.tables()
    tables["order_items"].append(("o02", 2, "p2", "s1"))
    expected = [
        ("beauty", "beauty", 2, 50.0),
        ("beauty", "jogos", 1, 25.0),
        ("beauty", "unknown", 1, 25.0),
        ("jogos", "beauty", 1, 50.0),
        ("jogos", "jogos", 1, 50.0),
    ]
    assert rows_of(repeat.category_transitions, **tables) == expected


def test_flags_spike_after_weeks_without_sales(spark):
    weeks = [JANUARY + timedelta(weeks=n) for n in range(14)]
    sales = {
        "idle": [0] * 14,
        "woken": [0] * 13 + [1000],
        "rare": [26] + [0] * 12 + [100],
    }
    sales["as before"] = [26] + [0] * 12 + [8]
    rows = [
        (category, week, gmv)
        for category in sales
        for week, gmv in zip(weeks, sales[category])
    ]
    weekly_df = create_small_df(spark, rows, "category string, week date, gmv bigint")
    expected = [
        ("woken", weeks[13], 1000, 0.0, None),
        ("rare", weeks[13], 100, 0.0, 0.7979 * 50),
    ]
    assert_same_rows(
        categories.detect_weekly_anomalies(weekly_df, weeks=13).collect(), expected
    )


def test_repeat_rate_counts_only_orders_placed_after_first_order_outcome(rows_of):
    # Per buyer: first order's status and delivery date (estimated 10 January), and next order date.
    buyers = {
        "impatient": ("delivered", "2018-01-20", "2018-01-15"),
        "forgiving": ("delivered", "2018-01-20", "2018-04-20"),
        "slow": ("delivered", "2018-01-05", "2018-04-06"),
        "lost": ("shipped", None, "2018-01-11"),
        "refused": ("canceled", None, "2018-05-01"),
        "too recent": ("delivered", "2018-03-01", "2018-03-02"),
    }
    orders = []
    for name, (status, delivered_at, next_order_at) in buyers.items():
        orders.append(
            (
                f"{name} 1",
                name,
                status,
                "2018-01-01",
                None,
                None,
                delivered_at,
                "2018-01-10",
            )
        )
        orders.append((f"{name} 2", name, "created", next_order_at))
    customers = [(name, name) for name in buyers]
    actual = rows_of(
        repeat.repeat_rate_by_first_delivery, shop_orders=orders, customers=customers
    )
    expected = [
        ("late_8_plus", 2, 1, 50.0),
        ("not_delivered", 1, 1, 100.0),
        ("on_time", 1, 0, 0.0),
        ("stopped", 1, 0, 0.0),
    ]
    assert_same_rows(actual, expected)


def test_seller_concentration_with_dominant_seller(rows_of):
    tables = small_shop.tables()
    tables["order_items"] = [
        ("o01", n, "p1", seller, None, 9, 1) for n, seller in enumerate("abbb")
    ]
    [row] = rows_of(concentration.seller_concentration, **tables)
    assert row == ("beauty", 2, 40, "b", 75, 1 / 16 + 9 / 16)


def test_delivery_lanes_count_each_order_once(rows_of):
    delivery_dates = {
        "o1": "2018-01-02",
        "o2": "2018-01-04",
        "o3": "2018-01-14",
        "never": None,
    }
    [row] = rows_of(
        service.delivery_lanes,
        customers=[("c", "u", None, None, "TO")],
        sellers=[("s", None, None, "FR")],
        shop_orders=[
            (order, "c", None, "2018-01-01", None, None, delivered_at, "2018-01-04")
            for order, delivered_at in delivery_dates.items()
        ],
        order_items=[(order, n, "p", "s") for order in delivery_dates for n in (1, 2)],
    )
    assert row == ("FR", "TO", 3, 66.67, 3, pytest.approx(11))


def test_reports_every_inconsistency_per_order(rows_of):
    day1 = "2018-01-01"
    day2 = "2018-01-02"
    day3 = "2018-01-03"
    orders = [
        ("sound", "c", "delivered", day1, day1, day2, day3),
        ("blank", "c"),
        ("promised", "c", "delivered", day2, day1),
        ("jumped", "c", "shipped", day1, None, day2, day3),
    ]
    actual = rows_of(quality.order_inconsistencies, shop_orders=orders)
    assert sorted((row.order_id, row.issue) for row in actual) == [
        ("blank", "undated"),
        ("blank", "unknown_status"),
        ("jumped", "arrived_under_other_status"),
        ("jumped", "stage_skipped"),
        ("promised", "delivered_without_time"),
        ("promised", "stages_out_of_order"),
    ]


def test_profiles_string_numeric_and_timestamp_columns(rows_of):
    reviews = [
        ("r1", "o", 5, " ", None, "2018-01-02"),
        ("r2", "o", 0, "ok "),
        ("r3", "o"),
    ]
    profile = {
        row.column_name: row[2:]
        for row in rows_of(quality.table_profile, reviews=reviews)
    }
    assert profile["review_comment_title"] == (3, 1, 1, 2, None, None, None, None)
    assert profile["review_score"] == (3, 1, None, None, 0, 5, None, None)
    assert profile["review_creation_date"] == (
        3,
        2,
        *[None] * 4,
        *[datetime(2018, 1, 2)] * 2,
    )


def test_transition_duration_starts_when_status_is_entered(rows_of):
    histories = {
        "a": {0: "created", 1: "created", 2: "approved"},
        "b": {0: "created", 12: "approved"},
        "c": {0: "created", 5: "canceled"},
    }
    changes = [
        (order, *event)
        for order, history in histories.items()
        for event in history.items()
    ]
    updates = [
        (n, f"2018-01-01 {hour:02}:00", "2018-02-01", order, "c", status)
        for n, (order, hour, status) in enumerate(changes)
    ]
    expected = [
        ("created", "approved", 2, 66.67, 7.0, 11.0),
        ("created", "canceled", 1, 33.33, 5.0, 5.0),
    ]
    assert_same_rows(rows_of(order_status_transitions, order_updates=updates), expected)


def test_leftover_cents_are_allocated_by_largest_remainder(spark, tmp_path):
    # Per order: the amount paid and the item value for each seller.
    orders = {
        "thirds": (1, {"a": 5, "b": 5, "c": 5}),
        "uneven": ("0.10", {"a": 1, "b": 2, "c": -4}),
        "refund": ("-0.03", {"a": None, "b": 0}),
        "no items": (7, {}),
        "unpaid": (None, {"a": 9}),
    }
    tables = {
        "shop_orders": [(order, "c", None, "2018-01-09") for order in orders],
        "payments": [(order, 1, None, 1, paid) for order, (paid, _) in orders.items()],
        "order_items": [
            (order, n, "p", seller, None, value, 0)
            for order, (_, seller_values) in orders.items()
            for n, (seller, value) in enumerate(seller_values.items())
        ],
    }
    expected = [("a", 3, 0.36), ("b", 3, 0.38), ("c", 2, 0.33), (None, 1, 7.0)]
    output_dir = str(tmp_path / "settled")
    data_dir = write_tables(tmp_path / "data", tables)
    for month in (None, JANUARY):
        actual = seller_settlement(spark, data_dir, output_dir, month).collect()
        assert_same_rows(actual, [(JANUARY, *row) for row in expected])


def test_rejects_ledger_unbalanced_by_one_cent(spark):
    ledger_df = spark.sql("SELECT 'o' AS order_id, 0.99 AS amount")
    with pytest.raises(UnbalancedLedgerError):
        check_balance(ledger_df, spark.sql("SELECT 'o' AS order_id, 1.00 AS paid"))
