"""Intermediate results, stored in the cluster's shared folder to survive executor loss."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from marketloom.sources.files import resolve_hadoop_path, write_parquet

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_setup_lock = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`; only a local session may leave it unset."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured_dir or _create_temp_folder(sc.master))
    return configured_dir or sc.getCheckpointDir()


def _create_temp_folder(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    folder = tempfile.mkdtemp(prefix="marketloom-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to truncate lineage, preserving partitioning and row order."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, *partition_by: str, codec: str | None = None) -> DataFrame:
    """Materialise `rows` as a temporary Parquet table that is deleted on application exit.

    This is slower to write than a checkpoint, but supports column and partition pruning, and
    provides size statistics that Spark uses to decide whether to broadcast the table.
    """
    folder = new_folder_path(rows.sparkSession, "stage")
    staged_df = write_parquet(rows, folder, *partition_by, codec=codec)
    file_system, jvm_path = resolve_hadoop_path(rows.sparkSession, folder)
    file_system.deleteOnExit(jvm_path)
    return staged_df


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a folder at a `new_folder_path`, to be deleted recursively on application exit."""
    folder = new_folder_path(spark, prefix)
    file_system, jvm_path = resolve_hadoop_path(spark, folder)
    file_system.mkdirs(jvm_path)
    file_system.deleteOnExit(jvm_path)
    return folder


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache `rows` for one block, so that Spark knows the size. Leaves no files behind."""
    rows = rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()
