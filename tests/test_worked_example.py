"""Check the main analyses against hand-computed results, since the reference SQL could also be wrong."""

from datetime import date, timedelta

import pytest

from marketloom import Marketplace
from marketloom.analytics import (
    categories,
    cohorts,
    concentration,
    facts,
    funnel,
    repeat,
    rfm,
)
from marketloom.analytics.quality import build_canonical_city_mapping
from marketloom.session import create_small_df
from tests import small_shop
from tests.support import assert_same_rows, write_tables

DECEMBER = date(2017, 12, 1)
JANUARY = date(2018, 1, 1)
FEBRUARY = date(2018, 2, 1)
MARCH = date(2018, 3, 1)

EXPECTED = {
    repeat.category_transitions: [
        ("beauty", "beauty", 2, 66.67),
        ("beauty", "unknown", 1, 33.33),
        ("jogos", "jogos", 1, 100.0),
    ],
    funnel.funnel: [(11, 9, 7, 6, 1, 81.82, 77.78, 85.71, 54.55, 9.09)],
    funnel.funnel_monthly: [
        (DECEMBER, 1, 1, 100.0),
        (JANUARY, 5, 2, 40.0),
        (FEBRUARY, 2, 1, 50.0),
        (MARCH, 2, 2, 100.0),
        (None, 1, 0, 0.0),
    ],
    cohorts.cohort_retention: [
        (DECEMBER, 1, 0, 1, 100.0),
        (DECEMBER, 1, 1, 1, 100.0),
        (DECEMBER, 1, 3, 1, 100.0),
        (JANUARY, 3, 0, 3, 100.0),
        (JANUARY, 3, 1, 1, 33.33),
        (FEBRUARY, 1, 0, 1, 100.0),
        (MARCH, 1, 0, 1, 100.0),
    ],
    rfm.rfm_users_preview: [
        ("u1", date(2018, 3, 5), 0, 3, 385.0, 5, 5, 5, "Champions"),
        ("u2", date(2018, 1, 10), 54, 2, 100.0, 1, 3, 2, "Hibernating"),
        ("u3", date(2018, 1, 15), 49, 1, 100.0, 2, 1, 3, "Lost"),
        ("u4", date(2018, 2, 20), 13, 2, 115.0, 3, 4, 4, "Potential Loyalist"),
        ("u5", date(2018, 2, 5), 28, 1, 25.0, 2, 1, 2, "Lost"),
        ("u6", None, None, 1, 10.0, 1, 2, 1, "Hibernating"),
        ("u7", MARCH, 4, 1, 0.0, 4, 2, 1, "New Customers"),
    ],
    rfm.rfm_summary: [
        ("Champions", 1, 0.0, 3.0, 385.0, 385.0),
        ("Lost", 2, 38.5, 1.0, 62.5, 125.0),
        ("Potential Loyalist", 1, 13.0, 2.0, 115.0, 115.0),
        ("Hibernating", 2, 54.0, 1.5, 55.0, 110.0),
        ("New Customers", 1, 4.0, 1.0, 0.0, 0.0),
    ],
    # The intervals are 0, 0.25, 30.25 and 63.5 days, so the median (15.25) is rounded half up.
    repeat.repeat_intervals: [(4, 3, 23.5, 15.3, 0.0, 63.5)],
    repeat.repeat_rate: [(7, 3, 42.86)],
    # u4 has a percent rank of exactly 20%, and the cutoff is inclusive.
    concentration.gmv_concentration: [
        (385.0, 385.0, 500.0, 700.0, 735.0, 52.38, 52.38, 68.03, 95.24)
    ],
    concentration.top_customers: [
        (1, "u1", 3, 385.0),
        (2, "u4", 2, 115.0),
        (3, "u2", 2, 100.0),
        (3, "u3", 1, 100.0),
        (5, "u5", 1, 25.0),
        (6, "u6", 1, 10.0),
    ],
    categories.category_weekly_gmv: [
        (date(2017, 12, 25), "beauty", 110.0, 2, None, None),
        (JANUARY, "beauty", 55.0, 1, 110.0, -50.0),
        (date(2018, 1, 8), "jogos", 44.0, 1, None, None),
        (date(2018, 1, 15), "unknown", 0.0, 1, None, None),
        (date(2018, 2, 19), "unknown", 85.0, 1, 0.0, None),
        (date(2018, 2, 26), "jogos", None, 1, 44.0, None),
        (date(2018, 3, 5), "beauty", 220.0, 1, 55.0, 300.0),
    ],
    categories.top_categories: [
        ("beauty", 4, 415.0),
        ("jogos", 4, 125.0),
        ("unknown", 3, 95.0),
    ],
}


@pytest.mark.parametrize("query", EXPECTED)
def test_query_matches_hand_computed_result(spark, small, query):
    assert_same_rows(query(spark, small).collect(), EXPECTED[query], ordered=True)


def test_buyer_with_null_spend_ranks_first(spark, tmp_path):
    tables = small_shop.tables()
    tables["payments"] = [
        row[:4] if row[0] == "o10" else row for row in tables["payments"]
    ]
    data_dir = write_tables(tmp_path, tables)

    assert concentration.top_customers(spark, data_dir).first() == (1, "u6", 1, None)
    assert concentration.gmv_concentration(spark, data_dir).first()[:5] == (
        None,
        None,
        385,
        500,
        725,
    )


def test_undated_order_counts_toward_repeat_rate_but_not_intervals(spark, tmp_path):
    tables = small_shop.tables()
    tables["customers"][tables["customers"].index(("c-o10", "u6"))] = ("c-o10", "u5")
    data_dir = write_tables(tmp_path, tables)

    assert repeat.repeat_rate(spark, data_dir).collect() == [(6, 4, 66.67)]
    assert (
        repeat.repeat_intervals(spark, data_dir).collect()
        == EXPECTED[repeat.repeat_intervals]
    )


def test_funnel_conversion_rate_can_exceed_100_percent(spark, tmp_path):
    tables = small_shop.tables()
    tables["shop_orders"][:3] = [
        (*row[:4], None, *row[5:]) for row in tables["shop_orders"][:3]
    ]
    assert (
        funnel.funnel(spark, write_tables(tmp_path, tables)).first().ship_rate_pct
        == 116.67
    )


def test_single_buyer_has_lowest_rfm_scores_and_full_gmv_share(spark, tmp_path):
    tables = small_shop.tables()
    tables["customers"] = [row for row in tables["customers"] if row[1] == "u1"]
    data_dir = write_tables(tmp_path, tables)

    assert rfm.rfm_users(spark, data_dir).first()[-4:] == (1, 1, 1, "Lost")
    assert concentration.gmv_concentration(spark, data_dir).first()[-4:] == (100,) * 4
    assert concentration.customer_spend_rank(spark, data_dir).collect() == [
        ("u1", 385, 0, 385)
    ]


def test_top_n_percentiles_offsets_and_excluded_statuses_are_configurable(spark, small):
    shop = Marketplace.open(spark, small)
    buyers_df = facts.buyers(shop)

    top_spenders = concentration.get_top_spenders(buyers_df, size=3).collect()
    assert [row.customer_unique_id for row in top_spenders] == ["u1", "u4", "u2"]
    assert (
        concentration.compute_top_spend_shares(buyers_df, top_pcts=[40])
        .first()
        .top_40_pct_gmv
        == 700
    )
    assert facts.get_sold_items(shop, excluded=["delivered"]).count() == 3
    matrix_columns = cohorts.cohort_matrix(spark, small, offsets=None).columns
    assert matrix_columns == ["cohort_month", "month_0", "month_1", "month_3"]


def test_weekly_gmv_spike_does_not_mask_subsequent_drop(spark):
    weeks = [JANUARY + timedelta(weeks=n) for n in range(8)]
    sales = {
        "toys": [900, 98, 100, 102, 104, 500, 20, 101],
        "flat": [5, 5, 5, 5, 5, 5, 5, 9],
    }
    rows = [
        (category, week, gmv)
        for category in sales
        for week, gmv in zip(weeks, sales[category])
    ]
    weekly_gmv_df = create_small_df(
        spark, rows, "category string, week date, gmv bigint"
    )
    expected = [
        ("toys", weeks[5], 500, 102.0, 0.6745 * 398 / 2),
        ("toys", weeks[6], 20, 102.0, 0.6745 * -82 / 2),
        ("flat", weeks[7], 9, 5.0, None),
    ]
    assert_same_rows(
        categories.detect_weekly_anomalies(weekly_gmv_df, weeks=5).collect(), expected
    )


def test_city_spellings_are_canonicalized_per_state(spark):
    # The city names are fictional; the third uses a Unicode combining accent.
    address_rows = [
        ("AB", "São Lis"),
        ("AB", "São Lis"),
        ("ab", "SA\u0303O LIS "),
        ("AB", "sao lis"),
    ]
    address_rows += [("CD", "sao lis"), (None, "sao lis "), ("AB", " "), ("AB", None)]
    expected = [
        ("AB", "São Lis", 2, "AB", "São Lis"),
        ("ab", "SA\u0303O LIS ", 1, "AB", "São Lis"),
        ("AB", "sao lis", 1, "AB", "São Lis"),
        ("CD", "sao lis", 1, "CD", "sao lis"),
        (None, "sao lis ", 1, None, "sao lis"),
    ]
    addresses_df = create_small_df(spark, address_rows, "state string, city string")
    assert_same_rows(build_canonical_city_mapping(addresses_df).collect(), expected)
