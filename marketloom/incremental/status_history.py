"""Order status history (SCD Type 2), with a validity interval for each status."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lit, struct, when

from marketloom.functions.dates import HOUR, micros_between
from marketloom.functions.numbers import zero_if_null, percent, cast_decimals_to_double
from marketloom.incremental.feed import VERSION_COLUMNS, split_by_arrival_time
from marketloom.operators.quantiles import MEDIAN, P90, exact_quantiles
from marketloom.operators.windows import window_for
from marketloom.sources.keyed_table import KeyedTable
from marketloom.sources.marketplace import Marketplace
from marketloom.sources.workspace import cached, checkpoint, new_folder_path

LOG_COLUMNS = ["order_id", *VERSION_COLUMNS, "order_status"]
LOG_KEY = ["order_id", "update_id"]
LOG_SCHEMA = (
    "order_id string, updated_at timestamp_ntz, update_id bigint, order_status string"
)
HISTORY_SCHEMA = (
    "order_id string, version int, order_status string,"
    " valid_from timestamp_ntz, valid_to timestamp_ntz, updates bigint"
)


def build_status_intervals(updates: DataFrame) -> DataFrame:
    """Collapse each order's consecutive updates with the same status into versioned intervals.

    `updates` must already be deduplicated.
    """
    max_updates_per_order = (
        updates.groupBy("order_id").count().agg(zero_if_null(F.max("count"))).first()[0]
    )
    order_window = partial(
        window_for,
        group=["order_id"],
        order=VERSION_COLUMNS,
        largest_group=max_updates_per_order,
    )

    # Wrap the status in a struct to distinguish a null status from having no previous update.
    with_previous = order_window(
        updates.withColumn("state", struct("order_status"))
    ).lag("state", "was")
    flagged = with_previous.withColumn(
        "starts", (~col("state").eqNullSafe(col("was"))).cast("int")
    )
    numbered = order_window(flagged.drop("state", "was")).running_totals("starts")

    # Each update belongs to its own interval; one that starts an interval also closes the previous.
    closes_previous = (col("starts") == 1) & (col("starts_before") > 0)
    membership_flags = when(closes_previous, lit([True, False])).otherwise(lit([True]))
    in_interval = col("own")
    version = col("starts_before") + when(in_interval, col("starts")).otherwise(0)
    return (
        numbered.withColumn("own", explode(membership_flags))
        .groupBy("order_id", version.cast("int").alias("version"))
        .agg(
            F.max(when(in_interval, col("order_status"))).alias("order_status"),
            F.min("updated_at").alias("valid_from"),
            F.max(when(~in_interval, col("updated_at"))).alias("valid_to"),
            count_if(in_interval).alias("updates"),
        )
    )


def summarize_status_transitions(intervals: DataFrame) -> DataFrame:
    """Compute transition frequencies and time in status from `build_status_intervals` output."""
    quantiles = {"median_hours": MEDIAN, "p90_hours": P90}
    duration = micros_between(col("valid_from"), col("valid_to")).alias("stay")
    from_statuses = intervals.select(
        "order_id", "version", col("order_status").alias("from_status"), duration
    )
    to_statuses = intervals.select(
        "order_id",
        (col("version") - 1).alias("version"),
        intervals.order_status.alias("to_status"),
    )
    transitions = from_statuses.join(to_statuses, ["order_id", "version"])
    transition_key = ["from_status", "to_status"]
    from_status_total = F.sum("row_count").over(Window.partitionBy("from_status"))
    durations = checkpoint(transitions.select(*transition_key, "stay"))
    return exact_quantiles(
        durations, transition_key, "stay", quantiles, band_width=HOUR
    ).select(
        *transition_key,
        col("row_count").alias("changes"),
        percent(col("row_count"), from_status_total).alias("share_pct"),
        *[(col(name) / HOUR).alias(name) for name in quantiles],
    )


class StatusHistory:
    """Stored status intervals, plus the update log needed to split them when updates arrive late."""

    def __init__(self, spark: SparkSession, folder: str):
        self.log = KeyedTable(spark, f"{folder}/log", LOG_SCHEMA, key=LOG_KEY)
        self.runs = KeyedTable(
            spark, f"{folder}/runs", HISTORY_SCHEMA, key=["order_id", "version"]
        )

    def apply(self, updates: DataFrame) -> None:
        """Log a batch's new updates and rebuild the status intervals of the affected orders.

        Reapply the batch after an interruption. Additional updates never reduce an order's version
        count, so no stored rows need to be deleted.
        """
        batch_id = self.log.last_batch_id() + 1
        distinct_updates = updates.select(LOG_COLUMNS).distinct()
        with cached(
            self.log.matching(updates.select("order_id"), before=batch_id)
        ) as logged_updates:
            self.log.merge(
                batch_id, distinct_updates.join(logged_updates, LOG_KEY, "left_anti")
            )
            self.runs.merge(
                batch_id,
                build_status_intervals(
                    logged_updates.union(self.log.upserted_by(batch_id))
                ),
            )

    def read(self) -> DataFrame:
        return self.runs.read()


def order_status_history(
    spark: SparkSession, data_dir: str, folder: str | None = None, batches: int = 3
) -> DataFrame:
    """Merge the change feed, in arrival order, into the stored order status history.

    Rerunning on the same `folder` resumes an interrupted run and processes new changes.
    """
    history = StatusHistory(spark, folder or new_folder_path(spark, "status-history"))
    for updates in split_by_arrival_time(
        Marketplace.open(spark, data_dir).order_updates, batches
    ):
        history.apply(updates)
    return history.read()


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return status transition frequencies and time in status, showing where orders drop off."""
    updates = checkpoint(
        Marketplace.open(spark, data_dir).order_updates.select(LOG_COLUMNS).distinct()
    )
    return cast_decimals_to_double(
        summarize_status_transitions(checkpoint(build_status_intervals(updates)))
    )
