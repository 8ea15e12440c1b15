"""Compare distributed windows, quantiles and spans with native Spark windows and plain Python."""

import random
from datetime import date, datetime, timedelta
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, desc, lag, length, lit, ntile

from marketloom.functions.dates import MINUTE
from marketloom.operators import joins, windows
from marketloom.operators.quantiles import exact_quantiles, with_ntiles
from marketloom.operators.spans import merge_close_spans, count_open_spans_per_day
from marketloom.session import create_small_df
from tests.support import assert_same_rows, configured

SCHEMA = "id int, key string, value bigint"


@pytest.fixture(scope="module", autouse=True)
def many_partitions(spark):
    """Disable AQE partition coalescing so that small inputs exercise cross-partition logic."""
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        yield


def make_rows_with_ties(count: int) -> list[tuple]:
    choice = random.Random(count).choice
    values = [None, 7, 7, 7, 7, *range(-20, 60, 9)]
    return [
        (n, choice(["hot", "hot", "cold", None]), choice(values)) for n in range(count)
    ]


@pytest.mark.parametrize("largest_group", [0, 10**9])
def test_plain_and_chunked_windows_match_native_windows(spark, largest_group):
    df = create_small_df(
        spark, [*make_rows_with_ties(300), (300, "blank", None)], SCHEMA
    )
    window = windows.window_for(df, ["key"], [desc("id")], largest_group)
    key_window = Window.partitionBy("key")
    ordered_window = key_window.orderBy(desc("id"))
    preceding_sum = F.sum("value").over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )

    expected_df = df.select(
        "id", coalesce(preceding_sum, lit(0)), F.sum("value").over(key_window)
    )
    totals_df = window.running_totals("value").select(
        "id", "value_before", "value_total"
    )
    assert_same_rows(totals_df.collect(), expected_df.collect())
    lagged_df = window.lag("value", "previous").select("id", "previous")
    assert_same_rows(
        lagged_df.collect(),
        df.select("id", lag("value").over(ordered_window)).collect(),
    )


def test_positions_match_sort_order(spark):
    rows = [row for row in make_rows_with_ties(200) if row[2] is not None]
    ranked_df = windows.with_positions(
        create_small_df(spark, rows, SCHEMA), [desc("value"), "id"]
    )
    sorted_rows = sorted(rows, key=lambda row: (-row[2], row[0]))
    expected = [
        (row[0], position, len(rows)) for position, row in enumerate(sorted_rows)
    ]
    assert_same_rows(
        ranked_df.select("id", "position", "positions").collect(), expected
    )


@pytest.mark.parametrize(
    ("count", "task_rows"),
    [(0, 99), (1, 99), (4, 99), (5, 99), (7, 99), (503, 10**6), (503, 1)],
)
def test_with_ntiles_matches_native_ntile(spark, monkeypatch, count, task_rows):
    monkeypatch.setattr(windows, "TASK_ROWS", task_rows)
    id_prefix = lit(["", "a", "é", "～", "\U0001f600"])[col("id") % 5]
    df = create_small_df(spark, make_rows_with_ties(count), SCHEMA).withColumn(
        "id", concat(id_prefix, "id")
    )
    value = col("value")
    measures = {"up": value, "down": -value, "flat": length("id") * 0}
    measures |= {"astride": value + 95, "close": value - 10**15}
    expected = {
        name: ntile(5).over(Window.orderBy(m, "id")) for name, m in measures.items()
    }
    ntiles_df = with_ntiles(df, measures, tie_break="id", tiles=5)
    assert_same_rows(ntiles_df.collect(), df.withColumns(expected).collect())


@pytest.mark.parametrize(("band_width", "limits"), [(1, 10**6), (25, 10**6), (1000, 0)])
def test_quantiles_are_exact_for_any_band_width(spark, monkeypatch, band_width, limits):
    monkeypatch.setattr(windows, "TASK_ROWS", limits)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", limits)
    rows = [
        *make_rows_with_ties(60),
        (0, "blank", None),
        (0, "one", 3),
        (0, "two", -90),
        (0, "two", 500),
    ]
    probabilities = {f"p{pct}": Fraction(pct, 100) for pct in (0, 33, 50, 90, 100)}

    expected = []
    for key in {row[1] for row in rows}:
        values = [row[2] for row in rows if row[1] == key]
        non_null = [value for value in values if value is not None]
        quantiles = [
            float(np.quantile(non_null, float(q))) if non_null else None
            for q in probabilities.values()
        ]
        expected.append((key, len(values), len(non_null), *quantiles))
    result = exact_quantiles(
        create_small_df(spark, rows, SCHEMA),
        ["key"],
        "value",
        probabilities,
        band_width,
    )
    assert_same_rows(result.collect(), expected)


def test_open_span_counts_match_brute_force(spark):
    choice = random.Random(3).choice
    days = [date(2024, 2, 1) + timedelta(n) for n in range(50)]
    endpoints = [None, *days[::4]]
    rows = [(day, choice(endpoints), choice(endpoints)) for day in days[10:40:29] * 20]

    df = create_small_df(spark, rows, "day date, start date, end date")
    counts_df = count_open_spans_per_day(
        df, col("day"), {"open": (col("start"), col("end"))}
    )
    expected = [
        (day, sum(start <= day < (end or date.max) for _, start, end in rows if start))
        for day in days[10:40]
    ]
    assert_same_rows(counts_df.collect(), expected)


def test_merged_spans_match_sequential_merge(spark):
    rng, gap = random.Random(4), timedelta(minutes=30)
    rows = []
    for _ in range(200):
        start = datetime(1969, 12, 30) + timedelta(minutes=10 * rng.randrange(700))
        rows.append(
            (rng.choice("ab"), start, start + rng.choice([0, 0, 0, 5]) * gap, 1)
        )

    expected = []
    for key, start, end, weight in sorted(rows):
        if expected and expected[-1][0] == key and start - expected[-1][2] <= gap:
            _, start, prev_end, prev_weight = expected.pop()
            end = max(end, prev_end)
            weight = weight + prev_weight
        expected.append((key, start, end, weight))
    spans_df = create_small_df(
        spark, rows, "key string, start timestamp_ntz, end timestamp_ntz, n int"
    )
    assert_same_rows(
        merge_close_spans(spans_df, *spans_df.columns, 30 * MINUTE).collect(), expected
    )
