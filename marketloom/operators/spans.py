"""Time interval operators: count open spans per day and merge nearby spans."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    date_sub,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from marketloom.functions.dates import micros_between, time_bucket
from marketloom.functions.numbers import zero_if_null


def count_open_spans_per_day(
    df: DataFrame, day: Column, spans: Mapping[str, tuple[Column, Column]]
) -> DataFrame:
    """For every date from the minimum to the maximum `day`, count the rows with each span open.

    A span is a half-open date interval [start, end). With a null start it never opens, and with a
    null end it never closes. Rows emit only +1 and -1 deltas, so the cost does not grow with span
    length, and the final window processes one row per date.
    """

    def make_delta(date: Column, span_id: int, change: int) -> Column:
        return struct(
            date.alias("day"), lit(span_id).alias("span"), lit(change).alias("change")
        )

    calendar_span_id = -1
    deltas = [make_delta(day, calendar_span_id, 0)]
    for span_id, (start, end) in enumerate(spans.values()):
        is_valid = start.isNotNull() & (end.isNull() | (end > start))
        deltas += [
            make_delta(when(is_valid, start), span_id, 1),
            make_delta(when(is_valid, end), span_id, -1),
        ]

    daily_deltas = (
        df.select(inline(array(*deltas)))
        .filter(col("day").isNotNull())
        .groupBy("day")
        .agg(
            F.max(when(col("span") == calendar_span_id, col("day"))).alias(
                "calendar_day"
            ),
            *[
                F.sum(when(col("span") == span_id, col("change"))).alias(name)
                for span_id, name in enumerate(spans)
            ],
        )
    )
    by_day = Window.orderBy("day")
    all_days = by_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    unchanged_until = date_sub(lead("day").over(by_day), 1)
    open_counts = daily_deltas.select(
        greatest("day", F.min("calendar_day").over(all_days)).alias("first_day"),
        least(unchanged_until, F.max("calendar_day").over(all_days)).alias("last_day"),
        *[zero_if_null(F.sum(name).over(by_day)).alias(name) for name in spans],
    )
    return open_counts.filter(col("first_day") <= col("last_day")).select(
        explode(sequence("first_day", "last_day")).alias("day"), *spans
    )


def merge_close_spans(
    spans: DataFrame, key: str, start: str, end: str, weight: str, max_gap: int
) -> DataFrame:
    """Merge each key's spans that are at most `max_gap` microseconds apart, summing `weight`.

    Spans starting in the same `max_gap`-wide time bucket always merge, so they are pre-aggregated
    before the shuffle. The window then processes at most one row per bucket, even for a hot key.
    """
    agg_exprs = [
        F.min(start).alias(start),
        F.max(end).alias(end),
        F.sum(weight).alias(weight),
    ]
    buckets = spans.groupBy(key, time_bucket(col(start), max_gap).alias("slot")).agg(
        *agg_exprs
    )

    window = Window.partitionBy(key).orderBy("slot")
    max_prev_end = F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged_df = buckets.withColumn(
        "breaks", micros_between(max_prev_end, col(start)) > max_gap
    )
    numbered_df = flagged_df.withColumn("run", count_if("breaks").over(window))
    return numbered_df.groupBy(key, "run").agg(*agg_exprs).drop("run")
