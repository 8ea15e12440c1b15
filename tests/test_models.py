"""Tests for model accuracy on held-out data, data leakage and handling of edge-case input."""

import math
from collections import Counter, defaultdict
from itertools import islice

import numpy as np
import pandas as pd
import pytest
from marketloom.models.buyers import (
    customer_value_forecast,
    repeat_purchase_model,
    rfm_clusters,
)
from marketloom.models.catalog import product_category_model
from marketloom.models.delivery import delivery_days_model
from marketloom.models.demand import category_gmv_forecast
from marketloom.models.recommendations import product_recommendations, recommend
from marketloom.operators import expansion
from marketloom.session import create_small_df
from tests.support import assert_same_rows, copy_with_updates, select, write_tables


def to_sorted_pandas(df) -> pd.DataFrame:
    """Collect a Spark DataFrame into pandas, sorted by its first two columns."""
    pdf = pd.DataFrame(df.collect(), columns=df.columns)
    return pdf.sort_values(df.columns[:2], ignore_index=True)


def build_postpone_orders_sql(cutoff: str) -> str:
    return f"""
        UPDATE shop_orders SET order_purchase_timestamp = order_purchase_timestamp + INTERVAL 20 DAY
        WHERE order_purchase_timestamp >= '{cutoff}'
    """


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


@pytest.mark.parametrize("tables", ["sample", "large_sample"])
def test_rfm_clusters_are_compact_and_converged(request, spark, tables):
    buyers = to_sorted_pandas(rfm_clusters(spark, request.getfixturevalue(tables)))
    features = [
        buyers.recency_days,
        np.log1p(buyers.frequency),
        np.log1p(buyers.monetary.clip(0)),
    ]
    points = np.column_stack([(col - col.mean()) / col.std(ddof=0) for col in features])
    assert set(buyers.cluster) == set(range(7))

    centroids = np.array([points[buyers.cluster == n].mean(axis=0) for n in range(7)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        squared_distances[buyers.index, buyers.cluster].sum() <= 0.3 * (points**2).sum()
    )
    assert (squared_distances.argmin(axis=1) == buyers.cluster).mean() >= 0.95


def test_repeat_purchase_model_is_accurate_without_leakage(spark, sample, tmp_path):
    buyers = to_sorted_pandas(repeat_purchase_model(spark, sample))
    labels_sql = """
        -- uses: purchases
        SELECT buyer, bool_or(bought_on - DATE '2023-10-01' BETWEEN 0 AND 89)
        FROM purchases GROUP BY buyer HAVING min(bought_on) < '2023-10-01'
    """
    assert_same_rows(
        zip(buyers.customer_unique_id, buyers.bought_again), select(labels_sql, sample)
    )
    assert compute_roc_auc(buyers.probability, buyers.bought_again) >= 0.75
    assert buyers.probability.mean() == pytest.approx(
        buyers.bought_again.mean(), abs=0.05
    )

    shifted_dir = copy_with_updates(
        sample, tmp_path, build_postpone_orders_sql("2023-10-01")
    )
    rerun = to_sorted_pandas(repeat_purchase_model(spark, shifted_dir))
    assert rerun.probability.equals(buyers.probability)


def test_customer_value_forecast_is_accurate_without_leakage(spark, sample, tmp_path):
    buyers = to_sorted_pandas(customer_value_forecast(spark, sample))
    labels_sql = """
        -- uses: purchases
        SELECT buyer,
               coalesce(sum(paid) FILTER (bought_on - DATE '2023-07-01' BETWEEN 0 AND 179), 0)
                   ::DOUBLE
        FROM purchases GROUP BY buyer HAVING min(bought_on) < '2023-07-01'
    """
    assert_same_rows(
        zip(buyers.customer_unique_id, buyers.actual_spend), select(labels_sql, sample)
    )
    total = buyers.actual_spend.sum()
    assert total / 2 <= buyers.predicted_spend.sum() <= total * 2
    assert (
        buyers.nlargest(len(buyers) // 5, "predicted_spend").actual_spend.sum()
        >= 0.45 * total
    )

    shifted_dir = copy_with_updates(
        sample, tmp_path, build_postpone_orders_sql("2023-07-01")
    )
    rerun = to_sorted_pandas(customer_value_forecast(spark, shifted_dir))
    assert rerun.predicted_spend.equals(buyers.predicted_spend)


def test_category_gmv_forecast_is_accurate_without_leakage(
    spark, large_sample, tmp_path
):
    forecast = to_sorted_pandas(category_gmv_forecast(spark, large_sample))
    baseline_sql = """
        -- uses: weekly_sales
        SELECT category, coalesce(sum(worth) FILTER (week >= '2023-10-09'), 0) / 8
        FROM weekly_sales WHERE week < '2023-12-04' GROUP BY category
    """
    baseline = dict(select(baseline_sql, large_sample))
    assert Counter(forecast.category) == dict.fromkeys(baseline, 4)
    sales_sql = "-- uses: weekly_sales\nSELECT category, week, worth FROM weekly_sales"
    actual = {row[:2]: float(row[2] or 0) for row in select(sales_sql, large_sample)}
    keys = zip(forecast.category, forecast.week)
    assert list(forecast.actual_gmv) == [actual.get(key, 0) for key in keys]
    error = (forecast.forecast_gmv - forecast.actual_gmv).abs().sum()
    assert (
        error
        <= 1.25 * (forecast.category.map(baseline) - forecast.actual_gmv).abs().sum()
    )

    shifted_dir = copy_with_updates(
        large_sample, tmp_path, build_postpone_orders_sql("2023-12-04")
    )
    rerun = to_sorted_pandas(category_gmv_forecast(spark, shifted_dir))
    assert rerun.forecast_gmv.equals(forecast.forecast_gmv)


def test_delivery_days_model_is_accurate_without_leakage(spark, sample, tmp_path):
    orders = to_sorted_pandas(delivery_days_model(spark, sample))
    stats_sql = """
        SELECT count(*) FILTER (order_purchase_timestamp >= '2023-09-01'),
               median(epoch(order_delivered_customer_date - order_purchase_timestamp) / 86400)
                   FILTER (order_delivered_customer_date < '2023-09-01')
        FROM shop_orders
    """
    [(held_out_count, median_days)] = select(stats_sql, sample)
    assert len(orders) == held_out_count
    durations_sql = """
        SELECT order_id,
               epoch(order_delivered_customer_date - order_purchase_timestamp) / 86400 AS days
        FROM shop_orders WHERE order_purchase_timestamp >= '2023-09-01' AND days IS NOT NULL
    """
    assert_same_rows(
        orders[["order_id", "actual_days"]].dropna().values,
        select(durations_sql, sample),
    )
    mae = (orders.predicted_days - orders.actual_days).abs().mean()
    assert mae <= 0.85 * (median_days - orders.actual_days).abs().mean()

    mask_labels_sql = """
        UPDATE shop_orders SET order_delivered_customer_date = NULL, order_status = 'created'
        WHERE order_delivered_customer_date >= '2023-09-01'
    """
    rerun = to_sorted_pandas(
        delivery_days_model(spark, copy_with_updates(sample, tmp_path, mask_labels_sql))
    )
    assert rerun.predicted_days.equals(orders.predicted_days)


def test_product_category_model_is_accurate_without_leakage(spark, sample, tmp_path):
    products = to_sorted_pandas(product_category_model(spark, sample))
    held_out = products[products.role == "test"]
    assert set(held_out.product_id.str[-1]) == set("012")
    assert (
        held_out.predicted_category == held_out.product_category_name
    ).mean() >= 0.45

    relabel_sql = "UPDATE products SET product_category_name = 'other' WHERE product_id[-1] <= '2'"
    rerun = to_sorted_pandas(
        product_category_model(spark, copy_with_updates(sample, tmp_path, relabel_sql))
    )
    assert rerun.predicted_category.equals(products.predicted_category)


def get_products_by_buyer(folder: str, condition: str) -> dict[str, set[str]]:
    products_by_buyer = defaultdict(set)
    purchases_sql = (
        "SELECT buyer, product_id FROM purchases JOIN order_items USING (order_id)"
    )
    for buyer, product in select(
        f"-- uses: purchases\n{purchases_sql} WHERE {condition}", folder
    ):
        products_by_buyer[buyer].add(product)
    return products_by_buyer


def get_validated_recommendations(spark, folder: str) -> dict[str, list[str]]:
    """Return recommendations by buyer, checking each has 10 distinct new products or all available."""
    history = get_products_by_buyer(folder, "bought_on < '2023-10-01'")
    recs = defaultdict(list)
    for buyer, rank, product in sorted(
        product_recommendations(spark, folder).collect()
    ):
        recs[buyer].append(product)
        assert buyer in history and rank == len(recs[buyer])
    known_products = set().union(*history.values())
    for buyer, purchased in history.items():
        candidates = known_products - purchased
        assert (
            len(recs[buyer])
            == len(candidates.intersection(recs[buyer]))
            == min(10, len(candidates))
        )
    return recs


def test_recommendations_are_relevant_and_diverse_without_leakage(
    spark, sample, tmp_path
):
    recs = get_validated_recommendations(spark, sample)
    history = get_products_by_buyer(sample, "bought_on < '2023-10-01'")
    held_out = get_products_by_buyer(sample, "bought_on >= '2023-10-01'")
    buyer_counts = Counter(
        product for purchased in history.values() for product in purchased
    )
    popular = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    repeat_buyers = history.keys() & held_out.keys()
    baseline = {
        b: list(islice((p for p in popular if p not in history[b]), 10))
        for b in repeat_buyers
    }

    def count_hits(recs_by_buyer: dict) -> int:
        return sum(
            not held_out[buyer].isdisjoint(recs_by_buyer[buyer])
            for buyer in repeat_buyers
        )

    def count_distinct_products(recs_by_buyer: dict) -> int:
        return len(
            {product for buyer in repeat_buyers for product in recs_by_buyer[buyer]}
        )

    assert count_hits(recs) >= count_hits(baseline) / 2
    assert count_distinct_products(recs) >= 3 * count_distinct_products(baseline)
    shifted_dir = copy_with_updates(
        sample, tmp_path, build_postpone_orders_sql("2023-10-01")
    )
    assert get_validated_recommendations(spark, shifted_dir) == recs


def test_recommends_next_ten_when_top_45_in_group_are_already_purchased(spark):
    rows = [("peer", f"p{n:02}", 0) for n in range(60)]
    rows += [("heavy", f"p{n:02}", 0) for n in range(45)]
    rows += [("peer", "latest", 1), ("heavy", "latest", 1)]
    rows += [(f"other{n}", f"best seller {n // 2}", 0) for n in range(1000)]
    schema = (
        "customer_unique_id string, product_id string, order_purchase_timestamp int"
    )
    recs_df = recommend(create_small_df(spark, rows, schema)).where(
        "customer_unique_id = 'heavy'"
    )
    assert [row.product_id for row in sorted(recs_df.collect())] == [
        f"p{n}" for n in range(45, 55)
    ]


@pytest.mark.parametrize("tables", ["small", "odd", "empty"])
def test_recommendations_paginate_past_purchased_products(
    request, spark, monkeypatch, tables
):
    monkeypatch.setattr(expansion, "PAGE", 7)
    get_validated_recommendations(spark, request.getfixturevalue(tables))


@pytest.mark.parametrize("tables", ["odd", "empty"])
@pytest.mark.parametrize(
    ("model", "highest"),
    [
        (rfm_clusters, 6),
        (repeat_purchase_model, 1),
        (customer_value_forecast, math.inf),
        (category_gmv_forecast, math.inf),
        (delivery_days_model, math.inf),
    ],
)
def test_predictions_stay_in_range(request, spark, model, highest, tables):
    predictions = [
        row[-1] for row in model(spark, request.getfixturevalue(tables)).collect()
    ]
    assert bool(predictions) == (tables == "odd")
    assert all(math.isfinite(value) and 0 <= value <= highest for value in predictions)


@pytest.mark.parametrize("names", [[], ["only"], ["", "a", "a "]])
def test_predicted_categories_come_from_training_labels(spark, tmp_path, names):
    products = [
        ("p0", "held out", -5),
        ("p3",),
        *[(f"{name}9", name, 0) for name in names],
    ]
    result = product_category_model(
        spark, write_tables(tmp_path, {"products": products})
    ).collect()
    assert len(result) == len(products)
    assert {row.predicted_category for row in result} <= set(names or [None])
