"""Helpers for creating a Spark session and sharing it between concurrent jobs."""

import logging
import time
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow
from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

log = logging.getLogger(__name__)

Item = TypeVar("Item")
Result = TypeVar("Result")

# Settings that must be applied before the application starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}

# Tuning defaults, applied unless the cluster or the caller overrides them.
SQL_DEFAULTS = {
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}

CONCURRENT_JOBS = 8


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session tuned for these jobs. The tuning does not affect results."""
    conf = SparkConf().setAll(list({**STARTUP_SETTINGS, **(settings or {})}.items()))
    if master:
        conf.setMaster(master)
    spark = SparkSession.builder.appName("marketloom").config(conf=conf).getOrCreate()
    active_conf = spark.sparkContext.getConf()
    for name, value in SQL_DEFAULTS.items():
        if not active_conf.contains(name):
            spark.conf.set(name, value)
    return spark


@contextmanager
def step(spark: SparkSession, name: str) -> Iterator[None]:
    """Log a block's start and duration, and set `name` as its Spark job description."""
    context = spark.sparkContext
    start_time = time.monotonic()
    previous_description = context.getLocalProperty("spark.job.description")
    context.setJobDescription(name)
    log.info("%s: started", name)
    try:
        yield
    finally:
        context.setJobDescription(previous_description)
    log.info("%s: done in %.1f s", name, time.monotonic() - start_time)


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply `action` to the items concurrently, so small Spark jobs do not leave the cluster idle.

    Results preserve the order of `items`. An exception is raised only after all calls finish.
    """
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent zero-argument actions using `map_concurrently`."""
    return map_concurrently(spark, lambda action: action(), actions)


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows, such as job outcomes, without starting Python workers."""
    struct = StructType.fromDDL(schema)
    columns = {name: [row[i] for row in rows] for i, name in enumerate(struct.names)}
    return spark.createDataFrame(pyarrow.table(columns), struct)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, for work that must not be coalesced by input size."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
