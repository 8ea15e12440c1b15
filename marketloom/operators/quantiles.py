"""Exact quantiles and ntiles without a full sort.

Both need only the rows at a few positions in the sort order. A first pass counts the rows in each
value range (band) to find the bands containing those positions. A second pass sorts only those.
"""

from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    floor,
    least,
    lit,
    log1p,
    posexplode,
    signum,
    struct,
    substring,
    when,
)

from marketloom.functions.numbers import zero_if_null, integer_divide
from marketloom.operators.joins import broadcast_if_small, lookup
from marketloom.operators.windows import PlainWindow, window_for
from marketloom.sources.workspace import checkpoint

MEDIAN = Fraction(1, 2)
P90 = Fraction(9, 10)

# Integers are banded on a log scale, fine enough that each value below this gets its own band.
SMALL_VALUE_THRESHOLD = 100


def exact_quantiles(
    df: DataFrame,
    group: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
    band_width: float,
) -> DataFrame:
    """Return each group's `row_count`, non-null `value_count` and the named quantiles.

    Quantile q is linearly interpolated at position q * (n - 1) of the n sorted values. `df` is
    scanned twice. `band_width` only affects performance; aim for a few thousand bands.
    """
    banded_df = df.select(
        *group, value_col, floor(col(value_col) / band_width).alias("band")
    )
    positions = [
        _floor_position(q) + offset for q in quantiles.values() for offset in (0, 1)
    ]
    candidates, max_band_size = _filter_bands_by_position(
        banded_df, group, value_col, positions
    )

    histogram = candidates.groupBy(candidates.columns).agg(
        count(value_col).alias("ties")
    )
    ranked_df = window_for(
        histogram, [*group, "band"], [value_col], max_band_size
    ).running_totals("ties")
    return ranked_df.groupBy(*group).agg(
        F.max("rows_total").alias("row_count"),
        F.max("size_total").alias("value_count"),
        *[_interpolate(value_col, q).alias(name) for name, q in quantiles.items()],
    )


def _floor_position(q: Fraction) -> Column:
    return integer_divide((col("size_total") - 1) * q.numerator, q.denominator)


def _interpolate(value_col: str, q: Fraction) -> Column:
    def value_at(position: Column) -> Column:
        at_or_before = col("size_before") + col("ties_before") <= position
        return F.max(when(at_or_before, col(value_col).cast("double")))

    lower = _floor_position(q)
    remainder = (F.max("size_total") - 1) * q.numerator % q.denominator
    weighted_sum = (
        value_at(lower) * (q.denominator - remainder) + value_at(lower + 1) * remainder
    )
    return weighted_sum / q.denominator


def with_ntiles(
    df: DataFrame, measures: Mapping[str, Column], tie_break: str, tiles: int
) -> DataFrame:
    """Add an `ntile(tiles)` column for each integer measure, in ascending order with nulls first.

    Ties are broken by the unique string column `tie_break`. Only the boundary row that starts each
    tile is collected, and all rows are scored against those. `df` is scanned three times.
    """
    sort_keys = [
        struct(m.cast("bigint").alias("value"), tie_break) for m in measures.values()
    ]
    stacked_df = df.select(posexplode(array(*sort_keys)).alias("measure", "key"))
    banded_df = stacked_df.select("measure", "key.*").withColumn(
        "band", _integer_band("value", tie_break)
    )

    size = col("size_total")
    starts = [
        integer_divide(size, tiles) * t + least(size % tiles, lit(t))
        for t in range(1, tiles)
    ]
    candidates, max_band_size = _filter_bands_by_position(
        banded_df, ["measure"], tie_break, starts
    )
    counted_df = candidates.withColumn("ties", lit(1))
    window = window_for(
        counted_df, ["measure", "band"], ["value", tie_break], max_band_size
    )
    position = col("size_before") + col("ties_before")
    boundaries = window.running_totals("ties").filter(position.isin(starts))

    scores = [lit(1)] * len(measures)
    for measure, value, tie_key in boundaries.select(
        "measure", "value", tie_break
    ).collect():
        boundary = struct(
            lit(value).cast("bigint").alias("value"), lit(tie_key).alias(tie_break)
        )
        scores[measure] += (sort_keys[measure] >= boundary).cast("int")
    return df.withColumns(dict(zip(measures, scores)))


def _integer_band(value_col: str, tie_break: str) -> Column:
    """Return an integer's log-scale band. Small values are common, so split them by `tie_break`."""
    log_band = floor(
        signum(value_col) * log1p(F.abs(value_col)) * 2 * SMALL_VALUE_THRESHOLD
    )
    prefix = substring(col(tie_break).cast("binary"), 1, 1)
    return struct(
        log_band, when(zero_if_null(F.abs(value_col)) < SMALL_VALUE_THRESHOLD, prefix)
    )


def _filter_bands_by_position(
    banded_df: DataFrame,
    group: Sequence[str],
    count_col: str,
    positions: Iterable[Column],
) -> tuple[DataFrame, int]:
    """Return the rows whose `band` contains one of `positions`, and the largest such band's size.

    Only rows with a non-null `count_col` have a position. Adds the band's `size_before` and the
    group's `size_total` and `rows_total`. A group with only nulls keeps all its rows.
    """
    band_keys = [*group, "band"]
    counts = banded_df.groupBy(band_keys).agg(
        count("*").alias("rows"), count(count_col).alias("size")
    )
    first = col("size_before")
    last = col("size_before") + col("size") - 1
    is_needed = col("size_total") == 0
    for position in positions:
        is_needed |= position.between(first, last)

    cumulative_counts = PlainWindow(counts, group, ["band"]).running_totals(
        "rows", "size"
    )
    selected_bands = checkpoint(cumulative_counts.filter(is_needed))
    num_bands, max_band_size = selected_bands.agg(
        count("*"), zero_if_null(F.max("size"))
    ).first()
    return (
        lookup(banded_df, broadcast_if_small(selected_bands, num_bands), band_keys),
        max_band_size,
    )
