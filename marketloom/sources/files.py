"""Helpers for Hadoop-compatible file systems, and versioned folders with atomic replacement."""

import re
import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

COMPLETE_MARKER = "_COMPLETE"
FULL = "full"

# The published version's folder name, and the prefix of the marker recording its original name.
CURRENT = "current"
NAME_MARKER = "_VERSION-"
VERSION_NAME = re.compile(r"(\d{10})-(\w+)-[0-9a-f]{12}")

# The Parquet codec for id-heavy tables, which Spark's default codec barely compresses.
HIGH_COMPRESSION_CODEC = "zstd"

# Version folders created by this process. These are the only ones it may delete.
_made_here: set[str] = set()


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        jvm_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        jvm_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    file_system, jvm_path = resolve_hadoop_path(spark, path)
    return file_system.exists(jvm_path)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(path))


def list_matching_files(
    spark: SparkSession, pattern: str, folders: bool = False
) -> list[str]:
    """List the files matching a glob pattern, or the folders if `folders` is set, sorted by path."""
    file_system, jvm_path = resolve_hadoop_path(spark, pattern)
    statuses = file_system.globStatus(jvm_path) or []
    return sorted(
        status.getPath().toString() for status in statuses if status.isFile() != folders
    )


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder to `target`, which must not exist. Across file systems, copy it instead."""
    (src_fs, src), (dst_fs, dst) = resolve_hadoop_path(
        spark, source
    ), resolve_hadoop_path(spark, target)
    if dst_fs.exists(dst):
        raise FileExistsError(target)
    dst_fs.mkdirs(dst.getParent())
    if src_fs.getUri().equals(dst_fs.getUri()):
        moved = src_fs.rename(src, dst)
    else:
        copy = spark._jvm.org.apache.hadoop.fs.FileUtil.copy
        moved = copy(src_fs, src, dst_fs, dst, False, src_fs.getConf())
    if not moved:
        raise OSError(f"Could not move {source} to {target}")


def write_parquet(
    df: DataFrame, folder: str, *partition_by: str, codec: str | None = None
) -> DataFrame:
    """Write `df` as Parquet to a folder that does not exist yet, and return the stored table."""
    df.write.parquet(folder, partitionBy=list(partition_by) or None, compression=codec)
    return df.sparkSession.read.schema(df.schema).parquet(folder).select(df.columns)


class Version(NamedTuple):
    number: int
    label: str
    path: str


class VersionedFolder:
    """An output folder whose contents are replaced atomically, even across multiple tables.

    Each write goes to a new subfolder and is committed with a marker file. Readers use the latest
    committed version, so an interrupted write is never visible and can safely be retried.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._own: list[Version] = []

    def versions(self) -> list[Version]:
        """List the committed versions, oldest first."""
        root, committed = escape_glob(self.root), []
        for marker in list_matching_files(self.spark, f"{root}/*/{COMPLETE_MARKER}"):
            folder = marker.split("/")[-2]
            name = self._published_name() if folder == CURRENT else folder
            if match := VERSION_NAME.fullmatch(name or ""):
                committed.append(
                    Version(int(match[1]), match[2], f"{self.root}/{folder}")
                )
        return sorted(committed)

    def last_number(self) -> int:
        """Return the latest committed version number, or -1 if there is none."""
        return max((version.number for version in self.versions()), default=-1)

    def current(self) -> str | None:
        """Return the path of the latest committed version, or `None` if there is none."""
        versions = self.versions()
        return versions[-1].path if versions else None

    @contextmanager
    def replacing(self, number: int | None = None, label: str = FULL) -> Iterator[str]:
        """Yield the path for a new version, and commit it if the block exits without an error."""
        if number is None:
            number = self.last_number() + 1
        path = f"{self.root}/{number:010d}-{label}-{uuid.uuid4().hex[:12]}"
        _made_here.add(path)
        yield path
        self._mark(f"{path}/{COMPLETE_MARKER}")
        self._own.append(Version(number, label, path))

    def publish(self) -> str:
        """Move the latest version to a stable path for external readers, and return that path.

        The previously published version is kept under its original name. A failure between the
        two moves leaves the path empty until the next call, but never with mixed contents.
        """
        latest_path = self.current()
        published_path = f"{self.root}/{CURRENT}"
        if latest_path != published_path:
            self._mark(f"{latest_path}/{NAME_MARKER}{latest_path.rpartition('/')[2]}")
            if previous_name := self._published_name():
                move_folder(self.spark, published_path, f"{self.root}/{previous_name}")
            move_folder(self.spark, latest_path, published_path)
        return published_path

    def superseded(self, keep: int = 1) -> list[str]:
        """List folders safe to delete: aborted writes, and all but the latest `keep` versions.

        Only use this if every version is a full snapshot. In-progress writes are excluded.
        """
        if keep < 1:
            raise ValueError("The version in force has to be kept")
        versions = self.versions()
        retained = {v.path for v in versions[-keep:]}
        latest = versions[-1].number if versions else -1
        folders = list_matching_files(
            self.spark, f"{escape_glob(self.root)}/*", folders=True
        )
        matches = filter(
            None, (VERSION_NAME.fullmatch(path.rpartition("/")[2]) for path in folders)
        )
        candidates = [
            f"{self.root}/{match[0]}" for match in matches if int(match[1]) <= latest
        ]
        return [path for path in candidates if path not in retained]

    def expire(self, keep: int = 1) -> list[str]:
        """Delete the `superseded` folders created by this process, and return the rest."""
        expired = self.superseded(keep)
        unowned_paths = [path for path in expired if path not in _made_here]
        for path in _made_here.intersection(expired):
            self._remove(path)
        return unowned_paths

    def discard_own_versions(self, before: int, but: Collection[Version] = ()) -> None:
        """Delete the versions below `before` written by this instance, except those in `but`."""
        for version in [v for v in self._own if v.number < before and v not in but]:
            self._remove(version.path)
            self._own.remove(version)

    def _remove(self, path: str) -> None:
        file_system, jvm_path = resolve_hadoop_path(self.spark, path)
        file_system.delete(jvm_path, True)
        _made_here.discard(path)

    def _mark(self, path: str) -> None:
        file_system, marker = resolve_hadoop_path(self.spark, path)
        file_system.createNewFile(marker)

    def _published_name(self) -> str | None:
        pattern = f"{escape_glob(self.root)}/{CURRENT}/{NAME_MARKER}*"
        names = [
            path.rpartition(NAME_MARKER)[2]
            for path in list_matching_files(self.spark, pattern)
        ]
        return names[0] if names else None


def replace_table(df: DataFrame, root: str, name: str, *partition_by: str) -> DataFrame:
    """Write `df` as the only table of a `VersionedFolder`, and return the stored table."""
    with VersionedFolder(df.sparkSession, root).replacing() as folder:
        return write_parquet(df, f"{folder}/{name}", *partition_by)
