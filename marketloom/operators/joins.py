"""Joins and unions."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, lit, pmod, sequence, when

from marketloom.session import shuffle_partitions
from marketloom.sources.workspace import checkpoint

Filter = Callable[[DataFrame], DataFrame]

# Maximum row count for broadcasting a narrow table of ids and numbers: about 100 MB.
BROADCAST_ROWS = 1_000_000

# Keys with at least this fraction of the rows are salted. Adaptive execution handles milder skew.
HOT_KEY_FRACTION = 0.01
SALT = "_salt"


def can_broadcast(count: int) -> bool:
    return count <= BROADCAST_ROWS


def broadcast_if_small(df: DataFrame, count: int) -> DataFrame:
    """Mark a narrow `df` for broadcast if its measured row `count` allows; otherwise joins shuffle."""
    return broadcast(df) if can_broadcast(count) else df


def materialise_for_join(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a narrow `df` and apply `broadcast_if_small`.

    Otherwise, Spark learns its size only after it has shuffled the other side of the join.
    """
    df = checkpoint(df)
    return broadcast_if_small(df, df.count())


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Return up to 1 / `HOT_KEY_FRACTION` values of `key`, including all hot keys, without a shuffle."""
    return df.freqItems([key], HOT_KEY_FRACTION).first()[0]


def salted_join(
    df: DataFrame,
    dimension: DataFrame,
    key: str,
    hot_keys: Sequence,
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Inner or left join `df` to a `dimension` with one row per `key`.

    Rows matching `hot_keys` are distributed across all tasks by a hash of `spread_by`, and only
    those keys are replicated in the dimension.
    """
    salted_df = with_salt(df, key, hot_keys, spread_by)
    replicated_df = replicate_for_salts(dimension, key, hot_keys)
    return salted_df.join(replicated_df, [key, SALT], how).drop(SALT)


def with_salt(
    df: DataFrame, key: str, hot_keys: Sequence, spread_by: Sequence[str]
) -> DataFrame:
    """Add the salt column to the large side of a `salted_join`."""
    return df.withColumn(SALT, pmod(F.hash(*spread_by), _salt_count(df, key, hot_keys)))


def replicate_for_salts(
    dimension: DataFrame, key: str, hot_keys: Sequence
) -> DataFrame:
    """Salt the dimension side of a `salted_join`, replicating `hot_keys` rows once per salt."""
    salts = sequence(lit(0), _salt_count(dimension, key, hot_keys) - 1)
    return dimension.withColumn(SALT, explode(salts))


def _salt_count(df: DataFrame, key: str, hot_keys: Sequence) -> Column:
    return when(col(key).isin(hot_keys), shuffle_partitions(df.sparkSession)).otherwise(
        1
    )


def join_dimension(
    df: DataFrame,
    dimension: DataFrame,
    key: str,
    size: int,
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Broadcast join a narrow `dimension` of at most `size` rows, or use `salted_join` if too large."""
    if can_broadcast(size):
        return df.join(broadcast(dimension), key, how)
    return salted_join(df, dimension, key, find_hot_keys(df, key), spread_by, how)


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed `df` to a `lookup_df` with one row per join key.

    Null keys match each other. Adaptive execution splits a hot key across tasks only if both sides
    come directly from a shuffle, and a plain join would reuse the partitioning of the aggregation
    that produced `lookup_df`. Null-safe keys force the required shuffle on both sides.
    """
    aliases = {key: f"_summary_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return df.join(lookup_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def make_semi_join_filter(keys_df: DataFrame) -> Filter:
    """Build a filter for rows matching `keys_df`, which may have duplicates and is counted eagerly.

    A small key set is broadcast, so a large table is filtered during the scan without a shuffle.
    """
    distinct_keys = broadcast_if_small(keys_df.distinct(), keys_df.count())
    return lambda df: lookup(df, distinct_keys, keys_df.columns, "left_semi")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
