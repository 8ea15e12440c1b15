"""A merge-on-read Parquet table that supports batched upserts and deletes by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import BooleanType, StructField, StructType

from marketloom.operators.joins import Filter, make_semi_join_filter, lookup, union_all
from marketloom.sources.files import Version, VersionedFolder
from marketloom.sources.workspace import cached

# Version labels: the full table, compacted changes since the last snapshot, or one batch's changes.
SNAPSHOT = "snapshot"
DIGEST = "digest"
CHANGES = "changes"

# Write a new snapshot once the changes reach this fraction of the last snapshot's row count.
COMPACTION_THRESHOLD = 0.2


class KeyedTable:
    """A table with one row per `key`, updated by batches with increasing ids.

    A batch writes only the rows it changes and commits atomically. Batch ids that were already
    applied are skipped, so replays after a failure are idempotent. Reads apply the changes on top
    of the latest snapshot. Every `compact_every` batches the changes are compacted: into a digest
    while they are small, and into a new snapshot once they reach `COMPACTION_THRESHOLD`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: Sequence[str],
        compact_every: int = 16,
    ):
        self.spark = spark
        self.folder = VersionedFolder(spark, folder)
        self.schema = StructType.fromDDL(schema)
        self.key = list(key)
        self.compact_every = compact_every

    def last_batch_id(self) -> int:
        """Return the id of the last applied batch, or -1 if there is none."""
        return self.folder.last_number()

    def has_applied(self, batch_id: int) -> bool:
        return batch_id <= self.last_batch_id()

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table's current state, or its state prior to batch id `before`."""
        return self._overlay(self._chain(before))

    def matching(self, keys_df: DataFrame, before: int) -> DataFrame:
        """Return rows whose full or partial key is in `keys_df`. Small inputs avoid a shuffle."""
        chain = self._chain(before)
        return (
            self._overlay(chain, make_semi_join_filter(keys_df))
            if chain
            else self._overlay(chain)
        )

    def upserted_by(self, batch_id: int) -> DataFrame:
        """Return the rows upserted by a recent `merge` batch."""
        version = next(v for v in self.folder.versions() if v.number == batch_id)
        return self._live(self._stored(version._replace(label=CHANGES)))

    def merge(
        self, batch_id: int, df: DataFrame, removed: DataFrame | None = None
    ) -> None:
        """Upsert `df` and delete the keys in `removed`. Upserts take precedence over deletes."""
        if self.has_applied(batch_id):
            return
        changes = self._conform(df).withColumn("_removed", lit(False))
        if removed is not None:
            tombstones = removed.select(self.key).withColumn("_removed", lit(True))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)

        chain = self._chain(batch_id)
        label = (
            CHANGES if len(chain) < self.compact_every else self._compacted_form(chain)
        )
        with self.folder.replacing(batch_id, label) as path:
            changes.write.parquet(f"{path}/{CHANGES}")
            if label != CHANGES:
                chain.append(Version(batch_id, CHANGES, path))
                compacted = (
                    self._overlay(chain)
                    if label == SNAPSHOT
                    else self._newest(chain[1:])
                )
                compacted.write.parquet(f"{path}/{label}")
        self._discard_superseded()

    def accumulate(self, batch_id: int, df: DataFrame, *agg_exprs: Column) -> None:
        """Aggregate `df` with the matching stored rows using `agg_exprs`, and upsert the result."""
        if not self._chain(batch_id):
            self.merge(batch_id, df)
        elif not self.has_applied(batch_id):
            with cached(df) as batch_df:
                combined = batch_df.unionByName(
                    self.matching(batch_df.select(self.key), batch_id)
                )
                self.merge(batch_id, combined.groupBy(self.key).agg(*agg_exprs))

    def replace(self, batch_id: int, df: DataFrame) -> None:
        """Overwrite the table with `df`. Use for tables too small to need incremental writes."""
        if self.has_applied(batch_id):
            return
        with self.folder.replacing(batch_id, SNAPSHOT) as path:
            self._conform(df).write.parquet(f"{path}/{SNAPSHOT}")
        self._discard_superseded()

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.select(
            [col(field.name).cast(field.dataType) for field in self.schema]
        )

    def _compacted_form(self, chain: Sequence[Version]) -> str:
        n_base = self._stored(chain[0]).count()
        n_total = union_all(map(self._stored, chain)).count()
        return SNAPSHOT if n_total - n_base >= COMPACTION_THRESHOLD * n_base else DIGEST

    def _chain(self, before: int | None) -> list[Version]:
        """List the latest snapshot (or first batch), its latest digest, and all later changes."""
        versions = [
            v for v in self.folder.versions() if before is None or v.number < before
        ]
        versions = _versions_from_last_label(SNAPSHOT, versions)
        return versions[:1] + _versions_from_last_label(DIGEST, versions[1:])

    def _stored(self, version: Version) -> DataFrame:
        """Read one version's rows. Snapshots have no `_removed` column, so it reads as null."""
        schema = StructType([*self.schema, StructField("_removed", BooleanType())])
        return self.spark.read.schema(schema).parquet(f"{version.path}/{version.label}")

    def _live(self, df: DataFrame) -> DataFrame:
        return df.filter("_removed IS NOT TRUE").select(self.schema.names)

    def _newest(
        self, versions: Sequence[Version], key_filter: Filter = lambda df: df
    ) -> DataFrame:
        """Return the latest change (upsert or delete) for each key that passes `key_filter`."""
        changes = union_all(
            self._stored(v).withColumn("_batch", lit(v.number)) for v in versions
        )
        latest_first = Window.partitionBy(self.key).orderBy(desc("_batch"), "_removed")
        ranked = key_filter(changes).withColumn("_age", row_number().over(latest_first))
        return ranked.filter("_age = 1").drop("_age", "_batch")

    def _overlay(
        self, chain: Sequence[Version], key_filter: Filter = lambda df: df
    ) -> DataFrame:
        """Reconstruct the table from a version chain, for the keys that pass `key_filter`."""
        if not chain:
            return self.spark.createDataFrame([], self.schema).limit(0)
        base_version, *delta_versions = chain
        base_df = key_filter(self._live(self._stored(base_version)))
        if not delta_versions:
            return base_df
        changed_keys = key_filter(union_all(map(self._stored, delta_versions))).select(
            self.key
        )
        unchanged_df = lookup(base_df, changed_keys, self.key, "left_anti")
        return unchanged_df.unionByName(
            self._live(self._newest(delta_versions, key_filter))
        )

    def _discard_superseded(self) -> None:
        """Delete old versions, retaining the last `compact_every` states for active readers."""
        oldest_retained = self.folder.versions()[-self.compact_every :][0].number
        self.folder.discard_own_versions(
            before=oldest_retained, but=self._chain(oldest_retained)
        )


def _versions_from_last_label(label: str, versions: list[Version]) -> list[Version]:
    """Return the versions from the last one with `label` onwards, or all if none has it."""
    start = max(
        (i for i, version in enumerate(versions) if version.label == label), default=0
    )
    return versions[start:]
