"""DataFrame helpers shared by the corpus operators. None of them runs Python on the executors."""

import json
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    from_json,
    inline,
    lit,
    make_valid_utf8,
    sequence,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from marketloom.operators.joins import broadcast_if_small, lookup
from marketloom.session import shuffle_partitions
from marketloom.sources.workspace import stage

# Join key for per-document results. Includes the digest because IDs may be null or duplicated.
DOC_KEY = ["doc_id", "digest"]

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Approximate limit on shuffle bytes read per task, when the shuffle size is known in advance.
TASK_BYTES = 128 << 20


def text_or_empty(column: str = "text") -> Column:
    return coalesce(column, lit("")).alias(column)


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD, so Python can read the text."""
    return make_valid_utf8(text_or_empty(column)).alias(column)


def text_digest() -> Column:
    return xxhash64(text_or_empty()).alias("digest")


def evaluate_once(expr: Column) -> Column:
    """Wrap `expr` so that it is evaluated only once per row.

    Otherwise, Catalyst inlines the expression into every filter pushed down through its projection.
    """
    return explode(array(expr))


def materialize(df: DataFrame) -> DataFrame:
    """Stage `df` in the shared directory and immediately clean up its upstream shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_CONF)
    conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        return stage(df)
    finally:
        conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def materialize_for_join(rows: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame and add a broadcast hint if its row count is small."""
    rows = materialize(rows)
    return broadcast_if_small(rows, rows.count())


def group_by_with_size_hint(rows: DataFrame, size: int, *keys: str) -> GroupedData:
    """Group `rows` by `keys`, repartitioning first if the session has too few shuffle partitions.

    `size` is the estimated input size in bytes. Adaptive query execution coalesces an aggregation's
    small partitions, but never splits the large ones.
    """
    num_partitions = math.ceil(size / TASK_BYTES)
    if num_partitions > shuffle_partitions(rows.sparkSession):
        rows = rows.repartition(num_partitions, *keys)
    return rows.groupBy(*keys)


def join_by_doc_key(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join `results` on `DOC_KEY`, nesting `docs` in a `doc` struct to avoid name collisions."""
    nested_docs = docs.select(struct("*").alias("doc"), "doc_id", text_digest())
    return lookup(nested_docs, results, DOC_KEY, how)


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose `DOC_KEY` is not in `excluded_docs`."""
    keys = materialize_for_join(excluded_docs.select(DOC_KEY).distinct())
    return join_by_doc_key(docs, keys, "left_anti").select("doc.*")


def expand_duplicates(df: DataFrame) -> DataFrame:
    """Reverse deduplication by repeating each row according to its `copies` column."""
    copy_index = explode(sequence(lit(1), col("copies").cast("int")))
    return df.withColumn("copies", copy_index).drop("copies")


def chance(*columns: Column | str) -> Column:
    """Hash `columns` to a deterministic pseudorandom value in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)


def nested_literal(value: Sequence | Mapping, data_type: str) -> Column:
    """Convert a nested Python value to a single literal column."""
    return from_json(lit(json.dumps(value)), data_type)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping], fields: str
) -> DataFrame:
    """Create a small DataFrame from `rows` using only SQL expressions."""
    return spark.range(0, 1, 1, 1).select(
        inline(nested_literal(rows, f"array<struct<{fields}>>"))
    )
