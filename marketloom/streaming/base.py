"""Base class and shared helpers for the streaming jobs.

No job uses a watermark, so late data is never dropped. Each micro-batch reads the stored tables as
of the previous batch and commits under its own id, so a batch replayed after a failure updates the
tables it had not yet committed and skips the rest.
"""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from marketloom.sources.files import escape_glob
from marketloom.sources.marketplace import catalog_name
from marketloom.sources.schema import Table

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

_start_lock = threading.Lock()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB for streams started in the block, unless a state store is already configured."""
    with _start_lock:
        is_configured = spark.conf.get(STATE_STORE_SETTING, None) is not None
        if not is_configured:
            spark.conf.set(STATE_STORE_SETTING, ROCKSDB_PROVIDER)
        try:
            yield
        finally:
            if not is_configured:
                spark.conf.unset(STATE_STORE_SETTING)


def stream_table(
    spark: SparkSession, data_dir: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table in `data_dir` as a stream, including files that are added later.

    Each batch reads all pending files unless `files_per_batch` is set. Most jobs scan their lookup
    tables once per batch, so splitting a backlog into many batches would multiply the work.
    """
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    reader = spark.readStream.options(**options)
    if name := catalog_name(data_dir, table):
        return reader.table(name).select(table.columns)
    # Use a glob so that the path can be either a single file or a folder.
    return reader.schema(table.ddl).parquet(
        f"{escape_glob(data_dir)}/{{{table.name}.parquet}}"
    )


class StreamJob(ABC):
    """Base class for streaming jobs that maintain their tables and checkpoint in `folder`."""

    output_mode = "append"

    def __init__(self, folder: str):
        self.folder = folder

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operators.

        Only projections and filters applied here are pushed down; each batch is read in full.
        """

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the stored tables with one micro-batch of the prepared stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last committed batch."""

    def start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the job. `trigger` is passed on to `DataStreamWriter.trigger`."""
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self.apply)
        )
        with _use_rocksdb_state_store(stream_df.sparkSession):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, then stop and return the result."""
        self.start(stream_df, availableNow=True).awaitTermination()
        return self.result()
