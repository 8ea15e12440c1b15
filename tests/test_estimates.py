"""Tests that each approximate query stays within its error bound of the exact result."""

import math
from bisect import bisect_left
from collections import Counter, defaultdict

import pytest

from marketloom.analytics import estimates
from marketloom.sources.files import VersionedFolder
from tests.support import select, run_sql_definition


@pytest.fixture(params=["large_sample", "odd", "empty"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def is_within_tolerance(estimate: int, exact_count: int) -> bool:
    return abs(estimate - exact_count) <= max(0.05 * exact_count, 2)


def test_approx_cohort_retention(spark, folder):
    rows = run_sql_definition("cohort_retention", folder)
    exact = {(row["cohort_month"], row["month_number"]): row for row in rows}
    cells = estimates.approx_cohort_retention(spark, folder).collect()
    assert sorted(cell[:2] for cell in cells) == sorted(exact)
    for cohort, offset, cohort_size, retained, retention_pct in cells:
        assert cohort_size == exact[cohort, offset]["cohort_users"]
        assert is_within_tolerance(retained, exact[cohort, offset]["retained_users"])
        assert 1 <= retained <= cohort_size and (offset > 0 or retained == cohort_size)
        assert retention_pct == pytest.approx(100 * retained / cohort_size, abs=0.00501)


def test_approx_purchase_interval_quantiles(spark, folder):
    intervals_by_month = defaultdict(list)
    for row in run_sql_definition("purchase_intervals", folder):
        for month in (None, row["order_purchase_timestamp"].date().replace(day=1)):
            intervals_by_month[month].append(row["days_since_prev"])

    monthly_quantiles = estimates.approx_repeat_quantiles(spark, folder).collect()
    assert len(monthly_quantiles) == len(intervals_by_month)
    for month, count, *quantiles in monthly_quantiles:
        days = sorted(intervals_by_month[month])
        assert count == len(days) and quantiles == sorted(quantiles)
        for probability, quantile in zip((0.25, 0.5, 0.9, 0.99), quantiles):
            min_rank = max(math.floor((probability - 0.005) * count), 1)
            max_rank = min(math.ceil((probability + 0.005) * count) + 1, count)
            assert days[min_rank - 1] <= quantile <= days[max_rank - 1]


def test_approx_rfm_scores_and_stored_cut_points(spark, folder, tmp_path):
    buyers = estimates.approx_rfm_scores(spark, folder, str(tmp_path)).collect()
    exact_sql = (
        "-- uses: rfm_metrics\nSELECT * EXCLUDE (last_order_date) FROM rfm_metrics"
    )
    assert sorted(buyer[:4] for buyer in buyers) == sorted(select(exact_sql, folder))

    metrics = {
        "r_score": [
            -math.inf if b.recency_days is None else -b.recency_days for b in buyers
        ],
        "f_score": [b.frequency for b in buyers],
        "m_score": [b.monetary for b in buyers],
    }
    for name, values in metrics.items():
        sorted_values, scored = sorted(values), sorted(
            set(zip(values, [b[name] for b in buyers]))
        )
        assert len(scored) == len(set(values))
        assert [score for _, score in scored] == sorted(score for _, score in scored)
        for value, score in scored:
            pct_rank = bisect_left(sorted_values, value) / len(buyers)
            tolerance = 0.01 + 1 / len(buyers)
            assert (
                math.floor(5 * (pct_rank - tolerance))
                <= score - 1
                <= min(5 * (pct_rank + tolerance), 4)
            )
    cut_points_path = f"{VersionedFolder(spark, str(tmp_path)).current()}/cut_points"
    assert spark.read.parquet(cut_points_path).columns == list(metrics)


def test_approx_spend_cutoffs(spark, folder):
    exact_sql = (
        "-- uses: spenders\nSELECT spend::DOUBLE FROM spenders WHERE spend IS NOT NULL"
    )
    spends = [spend for (spend,) in select(exact_sql, folder)]
    groups = estimates.approx_gmv_concentration(spark, folder).collect()
    assert [group.top_pct for group in groups] == ([5, 10, 20, 50] if spends else [])
    for pct, cutoff, users, gmv, total, share in groups:
        top_spends = [spend for spend in spends if spend >= cutoff]
        assert cutoff in spends
        assert (
            len(top_spends) - spends.count(cutoff)
            <= (pct + 0.5) * len(spends) / 100 + 1
        )
        assert users == len(top_spends) >= (pct - 0.5) * len(spends) / 100 - 1
        assert (gmv, total) == pytest.approx((sum(top_spends), sum(spends)), abs=0.001)
        assert share == pytest.approx(100 * gmv / total, abs=0.00501)


def test_approx_category_buyers(spark, folder, tmp_path):
    exact_sql = """
        -- uses: sales
        SELECT category, period, count(*), count(DISTINCT customer_unique_id)
        FROM (SELECT *, unnest([strftime(month, '%Y-%m'), strftime(month, '%Y'), 'all']) AS period
              FROM sales JOIN customers USING (customer_id))
        GROUP BY ALL
    """
    exact = sorted(select(exact_sql, folder))
    actual = sorted(
        estimates.approx_category_buyers(spark, folder, str(tmp_path)).collect()
    )
    assert [row[:3] for row in actual] == [row[:3] for row in exact]
    assert all(
        is_within_tolerance(row.buyers, exact_row[3])
        for row, exact_row in zip(actual, exact)
    )


def assert_heavy_hitters(actual: list, units: list[tuple]) -> None:
    total = len(units)
    counts = Counter(
        (kind, id_) for row in units for kind, id_ in zip(("product", "seller"), row)
    )
    assert {key for key, n in counts.items() if n >= 0.002 * total} <= {
        row[:2] for row in actual
    }
    for kind, id_, estimate, reported_total in actual:
        assert counts[kind, id_] >= 0.001 * total and reported_total == total
        assert abs(estimate - counts[kind, id_]) <= max(0.001 * total, 1)


def test_approx_best_sellers(spark, folder):
    units = select("SELECT product_id, seller_id FROM order_items", folder)
    assert_heavy_hitters(estimates.approx_best_sellers(spark, folder).collect(), units)


def test_heavy_hitters_when_cardinality_far_exceeds_counter_capacity(spark):
    items_df = spark.range(200_000, numPartitions=5).selectExpr(
        "CASE WHEN id % 500 = 0 THEN 'just in' WHEN id % 1010 = 1 THEN 'just out'"
        " ELSE string(id) END AS product_id",
        "if(id % 3 = 0, 'hot', string(id % 30011)) AS seller_id",
    )
    assert_heavy_hitters(
        estimates.find_heavy_hitters(items_df).collect(), items_df.collect()
    )
