"""Memory-efficient Arrow batch processing for long texts."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from marketloom.llm.arrays import SLICE_BYTES

Batches = Iterator[pa.RecordBatch]

BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run `mapInArrow` on small batches, then release the worker's unused Arrow memory.

    Spark's default text batches take tens of megabytes, with several copies held off-heap. This
    therefore lowers the session's batch size, unless it has been set explicitly.
    """
    conf = df.sparkSession.conf
    if conf.get(BATCH_BYTES_CONF, None) is None:
        conf.set(BATCH_BYTES_CONF, SLICE_BYTES)

    def apply_and_release_memory(batches: Batches) -> Batches:
        yield from func(batches)
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return df.mapInArrow(apply_and_release_memory, schema)
