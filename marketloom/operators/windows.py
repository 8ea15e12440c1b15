"""Skew-safe ordered windows that never send a large group, or a whole table, to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc_nulls_first,
    floor,
    greatest,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    signum,
    spark_partition_id,
    sqrt,
    struct,
    when,
)

from marketloom.functions.dates import HOUR, time_bucket
from marketloom.functions.numbers import zero_if_null
from marketloom.sources.workspace import checkpoint

Order = Sequence[Column | str]

# Maximum number of rows from one group to process in a single task.
TASK_ROWS = 100_000

_PRECEDING_ROWS = (Window.unboundedPreceding, -1)
_ALL_ROWS = (Window.unboundedPreceding, Window.unboundedFollowing)


def window_for(
    rows: DataFrame, group: Sequence[str], order: Order, largest_group: int
) -> PlainWindow | ChunkedWindow:
    """Return the cheapest window strategy that is safe for the measured `largest_group` size."""
    if largest_group <= TASK_ROWS:
        return PlainWindow(rows, group, order)
    return RangePartitionedWindow(rows, group, order)


def has_hot_group(rows: DataFrame, key: Column | str, share: float = 0.0) -> bool:
    """Return whether any `key` value's row count exceeds both `TASK_ROWS` and `share` of `rows`."""
    threshold = greatest(F.sum("count") * share, lit(TASK_ROWS))
    return bool(rows.groupBy(key).count().agg(F.max("count") > threshold).first()[0])


class PlainWindow:
    """Single-shuffle equivalent of `ChunkedWindow` for groups known to be small."""

    def __init__(self, rows: DataFrame, group: Sequence[str], order: Order):
        self.rows = rows
        self.window = Window.partitionBy(*group).orderBy(*order)

    def running_totals(self, *columns: str) -> DataFrame:
        return self.rows.withColumns(_running_totals(columns, self.window))

    def lag(self, column: str, name: str) -> DataFrame:
        return self.rows.withColumn(name, F.lag(column).over(self.window))


def _running_totals(columns: Sequence[str], window: WindowSpec) -> dict[str, Column]:
    totals = {}
    for name in columns:
        totals[f"{name}_before"] = zero_if_null(
            F.sum(name).over(window.rowsBetween(*_PRECEDING_ROWS))
        )
        totals[f"{name}_total"] = F.sum(name).over(window.rowsBetween(*_ALL_ROWS))
    return totals


class ChunkedWindow:
    """A window over `rows`, partitioned by `group`, sorted by `order` and split by `chunk`.

    `chunk` must be non-decreasing in the sort order. The window runs within each chunk, and a
    second window over one row per chunk carries values across chunk boundaries.
    """

    def __init__(
        self, rows: DataFrame, group: Sequence[str], order: Order, chunk: Column
    ):
        self.rows = rows.withColumn("_chunk", chunk)
        self.group = group
        self.order = order

    @classmethod
    def over_hours(
        cls, rows: DataFrame, group: Sequence[str], time_col: str, *tie_breaks: str
    ) -> ChunkedWindow:
        """Build a chronological window with hourly chunks. Each hour must fit in one task."""
        return cls(
            rows, group, [time_col, *tie_breaks], time_bucket(col(time_col), HOUR)
        )

    @classmethod
    def over_amounts(cls, rows: DataFrame, amount_col: str) -> ChunkedWindow:
        """Build a window over distinct monetary amounts in descending order, nulls first.

        Banding by square root keeps both the band count and the distinct amounts per band small.
        """
        band = floor(-signum(amount_col) * sqrt(F.abs(amount_col)))
        return cls(rows, [], [desc_nulls_first(amount_col)], band)

    def running_totals(self, *columns: str) -> DataFrame:
        """Add `<column>_before` (sum of preceding rows) and `<column>_total` (group sum)."""
        rows = self.rows.withColumn("_part", struct(*self.group, "_chunk"))
        across_chunks = Window.partitionBy(
            *[f"_part.{key}" for key in self.group]
        ).orderBy("_part._chunk")
        within_chunk = (
            Window.partitionBy("_part")
            .orderBy(*self.order)
            .rowsBetween(*_PRECEDING_ROWS)
        )

        chunk_totals = rows.groupBy("_part").agg(
            *[F.sum(name).alias(name) for name in columns]
        )
        offsets = chunk_totals.withColumns(
            _running_totals(columns, across_chunks)
        ).drop(*columns)
        prefix_sums = {
            f"{name}_before": col(f"{name}_before")
            + zero_if_null(F.sum(name).over(within_chunk))
            for name in columns
        }
        return (
            rows.join(offsets, "_part").withColumns(prefix_sums).drop("_part", "_chunk")
        )

    def lag(self, column: str, name: str) -> DataFrame:
        """Add `name` with the previous row's `column` value, or null for a group's first row."""
        within_chunk = Window.partitionBy(*self.group, "_chunk").orderBy(*self.order)
        lagged_df = self.rows.withColumns(
            {
                name: F.lag(column).over(within_chunk),
                "_opens_chunk": row_number().over(within_chunk) == 1,
                "_chunk_last": last(column).over(within_chunk.rowsBetween(*_ALL_ROWS)),
            }
        )
        # The first rows of a group's chunks share a partition; the rest stay partitioned by chunk.
        is_first = col("_opens_chunk")
        across_chunks = Window.partitionBy(
            *self.group, is_first, when(~is_first, col("_chunk"))
        )
        prev_chunk_last = F.lag("_chunk_last").over(across_chunks.orderBy("_chunk"))
        prev_value = when(is_first, prev_chunk_last).otherwise(col(name))
        return lagged_df.withColumn(name, prev_value).drop(
            "_chunk", "_opens_chunk", "_chunk_last"
        )


class RangePartitionedWindow(ChunkedWindow):
    """A window with evenly sized chunks for any sort order and value distribution.

    Range boundaries are sampled, so the rows are checkpointed to keep the partitioning stable.
    """

    def __init__(self, rows: DataFrame, group: Sequence[str], order: Order):
        self.numbered = _range_partition(rows, [*group, *order])
        super().__init__(self.numbered.drop("_serial"), group, order, col("_chunk"))

    def lag(self, column: str, name: str) -> DataFrame:
        """Add the lag column, carrying over only each range's last row to avoid a full shuffle."""
        group = struct(*self.group)
        last_row = max_by(
            struct(group.alias("group"), col(column).alias("value")), "_serial"
        )
        chunk_ends = self.numbered.groupBy("_chunk").agg(last_row.alias("_end"))
        prev_ends = chunk_ends.withColumn(
            "_end", F.lag("_end").over(Window.orderBy("_chunk"))
        )

        within_chunk = Window.partitionBy(*self.group, "_chunk").orderBy("_serial")
        lagged_df = self.numbered.withColumns(
            {
                name: F.lag(column).over(within_chunk),
                "_opens": row_number().over(within_chunk) == 1,
            }
        )
        continues_group = col("_opens") & (col("_end.group") == group)
        prev_value = when(continues_group, col("_end.value")).otherwise(col(name))
        # Safe to broadcast: one row per partition.
        joined_df = lagged_df.join(broadcast(prev_ends), "_chunk")
        return joined_df.withColumn(name, prev_value).drop(
            "_chunk", "_serial", "_opens", "_end"
        )


def _range_partition(rows: DataFrame, order: Order) -> DataFrame:
    """Sort and checkpoint `rows`, adding a partition ID (`_chunk`) and a row ID (`_serial`)."""
    sorted_df = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    id_columns = {
        "_chunk": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    return checkpoint(sorted_df.withColumns(id_columns))


def with_positions(rows: DataFrame, order: Order) -> DataFrame:
    """Add each row's zero-based `position` in `order`, and the total row count as `positions`.

    Requires one range shuffle. `order` should be unique, so that ties spread across partitions.
    """
    numbered_df = _range_partition(rows, order)
    chunk_stats = numbered_df.groupBy("_chunk").agg(
        count("*").alias("size"), F.min("_serial").alias("first_serial")
    )
    offsets = chunk_stats.withColumns(
        _running_totals(["size"], Window.orderBy("_chunk"))
    ).select(
        "_chunk",
        (col("size_before") - col("first_serial")).alias("_offset"),
        col("size_total").alias("positions"),
    )
    # Safe to broadcast: one row per partition.
    joined_df = numbered_df.join(broadcast(offsets), "_chunk")
    position = col("_offset") + col("_serial")
    return joined_df.withColumn("position", position).drop(
        "_offset", "_chunk", "_serial"
    )


def rank_distinct_amounts(rows: DataFrame, amount_col: str) -> DataFrame:
    """Rank the distinct values of `amount_col` in descending order, nulls first.

    Each amount gets its row count (`holders`), its sum (`value`) and running totals of both.
    Tied rows are pre-aggregated before the shuffle, however many there are.
    """
    totals = rows.groupBy(amount_col).agg(
        count("*").alias("holders"), F.sum(amount_col).alias("value")
    )
    return ChunkedWindow.over_amounts(checkpoint(totals), amount_col).running_totals(
        "holders", "value"
    )
