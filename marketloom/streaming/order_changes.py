"""Streaming aggregations and alerts over the order change feed."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, current_timestamp, to_date, when

from marketloom.analytics.facts import APPROVED_AT, PURCHASED_AT, UNSOLD_STATUSES
from marketloom.analytics.funnel import stage_conditions
from marketloom.functions.dates import HOUR, hour_start, micros_between
from marketloom.functions.numbers import sums
from marketloom.incremental.orders import CurrentOrders
from marketloom.operators.joins import union_all
from marketloom.sources.keyed_table import KeyedTable
from marketloom.sources.schema import ORDER_UPDATES
from marketloom.sources.workspace import cached, new_folder_path
from marketloom.streaming.base import StreamJob, stream_table


class DailyFunnel(StreamJob):
    """Maintain funnel counts per purchase date, based on the latest update of each order."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(folder)
        self.orders = CurrentOrders(spark, f"{folder}/orders")
        counts_ddl = ", ".join(f"{stage} bigint" for stage in stage_conditions())
        self.funnel = KeyedTable(
            spark, f"{folder}/funnel", f"day date, {counts_ddl}", key=["day"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.drop("received_at")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Add the current version of each changed order and retract its previous version."""
        self.orders.apply(batch_df, batch_id)
        current_df = self.orders.table.upserted_by(batch_id)
        previous_df = self.orders.table.matching(
            current_df.select("order_id"), before=batch_id
        )
        funnel_df = self.funnel.read(before=batch_id)
        count_dfs = [
            funnel_df,
            self._counted(current_df, 1),
            self._counted(previous_df, -1),
        ]
        daily_df = union_all(count_dfs).groupBy("day").agg(*sums(*stage_conditions()))
        self.funnel.replace(batch_id, daily_df.filter(col("purchased") > 0))

    @staticmethod
    def _counted(orders_df: DataFrame, sign: int) -> DataFrame:
        counts = [
            (condition.cast("bigint") * sign).alias(stage)
            for stage, condition in stage_conditions().items()
        ]
        return orders_df.select(to_date(PURCHASED_AT).alias("day"), *counts)

    def result(self) -> DataFrame:
        return self.funnel.read()


class StatusCounts(StreamJob):
    """Count updates per hour and status, each only in the batch where it first appears.

    Spark's state store tracks when each update was first and last seen. Unlike
    `dropDuplicates`, this aggregation combines large numbers of duplicates before the shuffle.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(folder)
        schema = "hour_start timestamp_ntz, order_status string, updates bigint, late_updates bigint"
        self.counts = KeyedTable(
            spark, f"{folder}/counts", schema, ["hour_start", "order_status"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        is_late = micros_between(col("updated_at"), col("received_at")) > HOUR
        hour = hour_start("updated_at").alias("hour_start")
        # In a stream this is the batch timestamp, which Spark checkpoints and reuses on replay.
        timestamped_df = stream_df.withColumn("seen", current_timestamp())
        return timestamped_df.groupBy(
            "update_id", hour, "order_status", is_late.alias("late")
        ).agg((F.min("seen") == F.max("seen")).alias("is_new"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        grouped = batch_df.filter("is_new").groupBy(self.counts.key)
        counts_df = grouped.agg(
            count("*").alias("updates"), count_if("late").alias("late_updates")
        )
        # Spark commits state as the batch is computed, so materialize it even on replay.
        with cached(counts_df) as increments_df:
            self.counts.accumulate(
                batch_id, increments_df, *sums("updates", "late_updates")
            )

    def result(self) -> DataFrame:
        return self.counts.read()


class ApprovalAlerts(StreamJob):
    """Flag orders that are neither approved nor marked unsold within `allowed` of creation.

    The current event time is the maximum `updated_at` seen. Unresolved orders are held in a
    separate table until event time passes their deadline, so an order is flagged even if it
    receives no further updates.
    """

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, folder: str, allowed: timedelta = timedelta(hours=48)
    ):
        super().__init__(folder)
        self.allowed = allowed
        schema = (
            "order_id string, created_at timestamp_ntz, deadline timestamp_ntz,"
            " resolved_at timestamp_ntz"
        )
        self.alerts = KeyedTable(spark, f"{folder}/alerts", schema, key=["order_id"])
        self.waiting = KeyedTable(spark, f"{folder}/waiting", schema, key=["order_id"])
        self.clock = KeyedTable(
            spark, f"{folder}/clock", "seen_at timestamp_ntz", key=[]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        status = col("order_status")
        updated_at = col("updated_at")
        is_resolved = col(APPROVED_AT).isNotNull() | status.isin(*UNSOLD_STATUSES)
        milestones_df = stream_df.groupBy("order_id").agg(
            F.min(when(status == "created", updated_at)).alias("created_at"),
            F.min(when(is_resolved, updated_at)).alias("resolved_at"),
            F.max(updated_at).alias("seen_at"),
        )
        return milestones_df.withColumn("deadline", col("created_at") + self.allowed)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as changed_df:
            event_times_df = self.clock.read(before=batch_id).union(
                changed_df.select("seen_at")
            )
            self.clock.replace(
                batch_id, event_times_df.agg(F.max("seen_at").alias("seen_at"))
            )
            is_overdue = col("deadline") < self.clock.read().scalar()

            is_unresolved = col("resolved_at").isNull() | (
                col("resolved_at") > col("deadline")
            )
            unchanged_df = self.waiting.read(before=batch_id).join(
                changed_df, "order_id", "left_anti"
            )
            candidates_df = unchanged_df.unionByName(
                changed_df.filter(is_unresolved).drop("seen_at")
            )
            stale_alerts_df = self.alerts.matching(
                changed_df.select("order_id"), before=batch_id
            )
            self.alerts.merge(
                batch_id, candidates_df.filter(is_overdue), removed=stale_alerts_df
            )
            self.waiting.replace(batch_id, candidates_df.filter(~is_overdue))

    def result(self) -> DataFrame:
        return self.alerts.read()


def stream_funnel_daily(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Update funnel counts per purchase date as order changes arrive."""
    job = DailyFunnel(spark, folder or new_folder_path(spark, "daily-funnel"))
    return job.catch_up(stream_table(spark, data_dir, ORDER_UPDATES))


def stream_status_counts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Count deduplicated order updates and late arrivals per hour and status."""
    job = StatusCounts(spark, folder or new_folder_path(spark, "status-counts"))
    return job.catch_up(stream_table(spark, data_dir, ORDER_UPDATES))


def stream_approval_alerts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Flag orders that are neither approved nor marked unsold within 48 hours of creation."""
    job = ApprovalAlerts(spark, folder or new_folder_path(spark, "approval-alerts"))
    return job.catch_up(stream_table(spark, data_dir, ORDER_UPDATES))
