"""Materialized weekly category totals, updated incrementally for changes like late cancellations."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, stack, when

from marketloom.analytics.facts import PURCHASED_AT, get_categorized_items, is_sold
from marketloom.functions.dates import week_start
from marketloom.functions.numbers import TOTAL_TYPE, sums, cast_decimals_to_double
from marketloom.incremental.feed import VERSION_COLUMNS, get_newer_updates
from marketloom.operators.joins import make_semi_join_filter
from marketloom.sources.keyed_table import KeyedTable
from marketloom.sources.marketplace import Marketplace
from marketloom.sources.schema import ORDER_ITEMS
from marketloom.sources.workspace import cached, new_folder_path

TOTALS_KEY = ["week", "category"]
TOTALS_SCHEMA = f"week date, category string, gmv {TOTAL_TYPE}, items_sold bigint, items_priced bigint"
ORDER_CHANGES_SCHEMA = "order_id string, updated_at timestamp_ntz, update_id bigint, week date, earlier_week date"


def _sale_week() -> Column:
    """Return the order's purchase week, or null if the order does not count as a sale."""
    return when(is_sold(), week_start(PURCHASED_AT)).alias("week")


def _sum_partial_totals(partial_totals: DataFrame) -> DataFrame:
    """Sum partial totals by week and category. `items_priced` distinguishes zero GMV from null."""
    return partial_totals.groupBy(TOTALS_KEY).agg(
        *sums("gmv", "items_sold", "items_priced")
    )


def _compute_deltas(marketplace: Marketplace, orders: DataFrame) -> DataFrame:
    """Compute deltas to the totals from (order ID, week, sign) rows, where sign is 1 or -1."""
    orders = orders.toDF("order_id", "week", "items_sold").filter(
        col("week").isNotNull()
    )
    sign = col("items_sold")
    revenue = col("revenue")
    signed_columns = {
        "gmv": when(sign > 0, revenue).otherwise(-revenue),
        "items_priced": when(revenue.isNotNull(), sign).otherwise(0),
    }
    return _sum_partial_totals(
        get_categorized_items(marketplace)
        .join(orders, "order_id")
        .withColumns(signed_columns)
    )


class WeeklyTotals:
    """GMV and items sold per week and category, maintained incrementally from order updates.

    A refresh only processes items of orders whose sale week was set, cleared or changed. To detect
    these, it stores the week in which each updated order was last counted.
    """

    def __init__(self, spark: SparkSession, folder: str, marketplace: Marketplace):
        self.shop = marketplace
        self.seeded = KeyedTable(
            spark, f"{folder}/seeded", TOTALS_SCHEMA, key=TOTALS_KEY
        )
        self.totals = KeyedTable(
            spark, f"{folder}/totals", TOTALS_SCHEMA, key=TOTALS_KEY
        )
        self.moves = KeyedTable(
            spark, f"{folder}/moves", ORDER_CHANGES_SCHEMA, key=["order_id"]
        )

    def seed(self) -> None:
        """Write the initial totals from the loaded orders as batch 0."""
        sales = self.shop.orders.filter(is_sold()).select(
            "order_id", _sale_week(), lit(1)
        )
        self.seeded.replace(0, _compute_deltas(self.shop, sales))
        self.totals.replace(0, self.seeded.read())

    def refresh(self, updates: DataFrame) -> None:
        """Apply a batch of order updates, ignoring stale and duplicate ones."""
        if not self.totals.has_applied(0):
            self.seed()
        # A previous refresh may have been interrupted between recording and applying its changes.
        self._follow_moves()
        self._record_moves(updates, self.totals.last_batch_id() + 1)
        self._follow_moves()

    def read(self, as_loaded: bool = False) -> DataFrame:
        """Return the current totals, or the totals before any refresh if `as_loaded` is set."""
        gmv = when(col("items_priced") > 0, col("gmv")).alias("gmv")
        return (
            (self.seeded if as_loaded else self.totals)
            .read()
            .select(*TOTALS_KEY, gmv, "items_sold")
        )

    def _record_moves(self, updates: DataFrame, batch_id: int) -> None:
        order_ids = updates.select("order_id")
        base_orders = self.shop.orders.transform(make_semi_join_filter(order_ids))
        prior_changes = self.moves.matching(order_ids, before=batch_id).drop(
            "earlier_week"
        )
        prior_state = prior_changes.unionByName(
            base_orders.select("order_id", _sale_week()), allowMissingColumns=True
        )
        newer_updates = get_newer_updates(
            updates.select("order_id", *VERSION_COLUMNS, _sale_week()), prior_state
        )
        self.moves.merge(
            batch_id, newer_updates.withColumn("earlier_week", col("earlier.week"))
        )

    def _follow_moves(self) -> None:
        """Apply the latest batch of recorded order changes to the totals, if not yet applied."""
        batch_id = self.moves.last_batch_id()
        if self.totals.has_applied(batch_id):
            return
        changed_orders = self.moves.upserted_by(batch_id).filter(
            "week IS DISTINCT FROM earlier_week"
        )
        signed_weeks = stack(lit(2), "week", lit(1), "earlier_week", lit(-1))
        with cached(
            self.shop.items.transform(
                make_semi_join_filter(changed_orders.select("order_id"))
            )
        ) as items:
            marketplace = self.shop.around(ORDER_ITEMS, items)
            with cached(
                _compute_deltas(
                    marketplace, changed_orders.select("order_id", signed_weeks)
                )
            ) as deltas:
                prior_totals = self.totals.matching(
                    deltas.select(TOTALS_KEY), before=batch_id
                )
                new_totals = _sum_partial_totals(prior_totals.unionByName(deltas))
                self.totals.merge(
                    batch_id, new_totals.filter(col("items_sold") > 0), removed=deltas
                )


def refresh_category_weekly_gmv(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Seed weekly category totals, apply the change feed, and return the old and new values."""
    marketplace = Marketplace.open(spark, data_dir)
    weekly_totals = WeeklyTotals(
        spark, folder or new_folder_path(spark, "weekly-totals"), marketplace
    )
    weekly_totals.seed()
    initial_totals = weekly_totals.read(as_loaded=True).toDF(
        *TOTALS_KEY, "old_gmv", "old_items_sold"
    )
    weekly_totals.refresh(marketplace.order_updates)
    comparison = initial_totals.join(weekly_totals.read(), TOTALS_KEY, "full")
    return cast_decimals_to_double(
        comparison.fillna(0, ["old_items_sold", "items_sold"])
    )
