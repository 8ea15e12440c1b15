"""Caching of pipeline stage results, so that an interrupted run can resume."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64

from marketloom.functions.numbers import zero_if_null
from marketloom.operators.joins import union_all
from marketloom.sources.files import VersionedFolder


class StageCache:
    """A cache in `cache_dir` of completed stages for a run over the Parquet tables in `inputs`.

    The cache key covers the input files' paths, sizes and modification times, so changed input
    invalidates it. Code and parameter changes are not detected and require a new `cache_dir`.
    """

    def __init__(self, cache_dir: str, inputs: Sequence[DataFrame]):
        self.spark = inputs[0].sparkSession
        self.root = f"{cache_dir}/input-{_hash_input_files(inputs)}"

    def result(self, stage_name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Return a stage's cached result, computing it first if no complete result exists."""
        stage_folder = VersionedFolder(self.spark, f"{self.root}/{stage_name}")
        if stage_folder.current() is None:
            with stage_folder.replacing() as path:
                compute().write.parquet(path)
        return self.spark.read.parquet(stage_folder.publish())


def _hash_input_files(tables: Sequence[DataFrame]) -> str:
    """Hash the metadata of the non-empty files in `tables` without reading any data columns."""
    file_hash = xxhash64(
        *(f"_metadata.file_{field}" for field in ("path", "size", "modification_time"))
    )
    file_hashes = union_all(
        table.select(file_hash.alias("file")) for table in tables
    ).distinct()
    return file_hashes.agg(F.hex(zero_if_null(bit_xor("file")))).first()[0]
