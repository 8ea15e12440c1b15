"""Explode a row into many copies, distributing the work across tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence

from marketloom.session import shuffle_partitions

# Maximum number of copies of a row generated in a single chunk.
PAGE = 4096


def repeat_rows(
    df: DataFrame, key: Sequence[str], n_copies: Column, index_col: str
) -> DataFrame:
    """Explode each row, identified by `key`, into `n_copies` (>= 1) with a zero-based `index_col`."""
    last_index = n_copies - 1
    page_start = col("_page")
    pages = df.withColumn("_page", explode(sequence(lit(0), last_index, lit(PAGE))))
    repartitioned = pages.repartition(
        shuffle_partitions(df.sparkSession), *key, page_start
    )
    page_indices = sequence(page_start, least(last_index, page_start + PAGE - 1))
    return repartitioned.withColumn(index_col, explode(page_indices)).drop("_page")
