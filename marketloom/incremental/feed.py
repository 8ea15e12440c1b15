"""Order change feed helpers. Updates may be late, out of order or duplicated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from marketloom.functions.dates import timestamp_ntz_literal

# Columns that define the sequence of an order's updates.
VERSION_COLUMNS = ["updated_at", "update_id"]


def get_newer_updates(updates: DataFrame, existing: DataFrame) -> DataFrame:
    """Return each order's latest update, unless a row in `existing` is at least as new.

    The `earlier` column holds the latest existing row, if any. Nulls in `VERSION_COLUMNS` sort as
    the oldest version.
    """

    def pack_struct(df: DataFrame, struct_name: str) -> DataFrame:
        payload_columns = df.drop("order_id", *VERSION_COLUMNS).columns
        return df.select(
            "order_id", struct(*VERSION_COLUMNS, *payload_columns).alias(struct_name)
        )

    def get_version(struct_name: str) -> Column:
        return struct(*[f"{struct_name}.{column}" for column in VERSION_COLUMNS])

    return (
        pack_struct(updates, "latest")
        .unionByName(pack_struct(existing, "earlier"), allowMissingColumns=True)
        .groupBy("order_id")
        .agg(F.max("latest").alias("latest"), F.max("earlier").alias("earlier"))
        .filter(get_version("latest") > get_version("earlier"))
        .select("order_id", "latest.*", "earlier")
    )


def split_by_arrival_time(updates: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split updates into batches covering equal intervals of arrival time, earliest first."""
    received_at = col("received_at")
    start, end = updates.agg(F.min(received_at), F.max(received_at)).first()
    if start is None:
        return []
    boundaries = [
        timestamp_ntz_literal(start + (end - start) * n / num_batches)
        for n in range(1, num_batches)
    ]
    batch_dfs = []
    for boundary in boundaries:
        batch_dfs.append(updates.filter(received_at < boundary))
        updates = updates.filter(received_at >= boundary)
    return [*batch_dfs, updates]
