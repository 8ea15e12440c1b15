"""Tests comparing column expressions with pure Python reference implementations."""

import math
from datetime import date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, struct

from marketloom.functions import dates, geo, numbers
from marketloom.session import create_small_df
from tests.support import configured

CENTS = st.integers(-(10**22), 10**22) | st.integers(-2000, 2000)


def divide_half_up(numerator: int, denominator: int, places: int) -> Fraction | None:
    if denominator == 0:
        return None
    scaled = Fraction(numerator, denominator) * 10**places
    return Fraction(
        math.floor(abs(scaled) + Fraction(1, 2)) * (-1 if scaled < 0 else 1), 10**places
    )


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(pairs=st.lists(st.tuples(CENTS, CENTS), min_size=20), places=st.integers(1, 2))
@example(
    pairs=[(2300, 160), (-2300, 160), (1005, 1000), (499_999_999, 10**11), (1, 0)],
    places=2,
)
def test_ratio_rounds_once_half_away_from_zero(spark, pairs, places):
    amounts = [tuple(Decimal(cents).scaleb(-2) for cents in pair) for pair in pairs]
    df = create_small_df(
        spark, amounts, f"top {numbers.TOTAL_TYPE}, bottom {numbers.TOTAL_TYPE}"
    )
    results = df.select(numbers.ratio(col("top"), col("bottom"), places)).collect()
    assert [row[0] for row in results] == [
        divide_half_up(*pair, places) for pair in pairs
    ]


@pytest.mark.parametrize(
    "zone", ["UTC", "Europe/Berlin", "America/Sao_Paulo", "Asia/Kathmandu"]
)
def test_date_functions_ignore_session_time_zone(spark, zone):
    timestamps = [
        datetime(2023, 3, 26, 2, 30),
        datetime(2017, 10, 15, 0, 30),
        datetime(2023, 1, 1, 23, 59, 59, 999_999),
        datetime(1969, 12, 31, 23, 59, 59, 1),
    ]
    df = create_small_df(spark, [(str(ts),) for ts in timestamps], "text string")
    ts_col = col("text").cast("timestamp_ntz")
    with configured(spark, {"spark.sql.session.timeZone": zone}):
        results = df.select(
            dates.month_start(ts_col),
            dates.week_start(ts_col),
            dates.hour_start(ts_col),
            dates.time_bucket(ts_col, dates.DAY),
        ).collect()
    assert results == [
        (
            ts.date().replace(day=1),
            ts.date() - timedelta(ts.weekday()),
            ts.replace(minute=0, second=0, microsecond=0),
            (ts.date() - date(1970, 1, 1)).days,
        )
        for ts in timestamps
    ]


@pytest.mark.parametrize(
    ("origin", "destination", "degrees"),
    [((0, 10), (90, 0), 90), ((0, 179), (0, -179), 2), ((12, 30), (-12, -150), 180)],
)
def test_great_circle_distance(spark, origin, destination, degrees):
    def make_point(lat: float, lng: float):
        return struct(lit(lat).alias("lat"), lit(lng).alias("lng"))

    distance = geo.great_circle_km(make_point(*origin), make_point(*destination))
    expected = math.radians(degrees) * geo.EARTH_RADIUS_KM
    assert spark.range(1).select(distance).first()[0] == pytest.approx(expected)
