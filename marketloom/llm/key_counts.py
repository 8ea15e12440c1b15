"""Join hashed document keys, such as n-grams, to their corpus-wide counts.

The plan is relational: explode documents into keys, count them in a hash-partitioned table, join
the keys to that table, and regroup the counts by document. Since there are several keys per word,
two optimizations keep the shuffles small:

- Documents are hashed into blocks, and each block emits a distinct key once, with its local count.
  A hot key therefore costs its partition one entry per block, not one per occurrence.
- A block's entries for one partition are shuffled as a single row, sorted and delta-encoded.

The number of blocks, partitions and tasks scales with the corpus while their size stays constant.
If even one entry per block would overload a task, groups of blocks ("teams") are pre-aggregated.
All assignments depend only on hashes, so a retried task produces the same rows.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from marketloom.functions.numbers import zero_if_null
from marketloom.llm.arrays import (
    from_byte_buffer,
    mix64,
    lengths_to_offsets,
    to_byte_buffer,
    slice_batches,
    sum_by_group,
)
from marketloom.llm.batches import Batches, map_batches
from marketloom.llm.frames import (
    DOC_KEY,
    group_by_with_size_hint,
    text_digest,
    text_or_empty,
)

BLOCK_BYTES = 2 << 20
ROW_OVERHEAD = 32
KEYS_PER_PARTITION = 1 << 20

# Maximum number of blocks aggregated at once, which also bounds the entries combined per key.
TEAM_BLOCKS = 1 << 18

# Width of the fingerprint that identifies a key within its partition. At any corpus size, at most
# about one key in 100,000 collides and shares a count with another; in a small corpus, almost none.
FINGERPRINT_BITS = 37
MIN_PARTITIONS = 128
MAX_PARTITIONS = 1 << (63 - FINGERPRINT_BITS)

ENTRIES_SCHEMA = "partition long, block long, fingerprints binary, counts binary"
GLOBAL_COUNTS_SCHEMA = "partition long, block long, counts binary"

# Sentinel block id for entries that contribute to the counts but need no lookup result.
NO_BLOCK = -1


@dataclass
class KeyOccurrences:
    """The 64-bit hash and source text index of each key occurrence in a batch of texts."""

    hashes: np.ndarray
    owner: np.ndarray


KeyExtractor = Callable[[pa.Array], KeyOccurrences]
BlockFinalizer = Callable[[pa.RecordBatch, KeyOccurrences, np.ndarray], pa.Table]


def build_count_table(docs: DataFrame, extract_keys: KeyExtractor) -> DataFrame:
    """Compute the `count` of each `key` in `docs`, to store and join to other documents later."""

    def count_keys(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            keys, counts = np.unique(
                extract_keys(batch["text"]).hashes, return_counts=True
            )
            yield pa.record_batch({"key": keys.view(np.int64), "count": counts})

    partial_counts = map_batches(
        docs.select("text"), count_keys, "key long, count long"
    )
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


def join_counts(
    docs: DataFrame,
    extract_keys: KeyExtractor,
    keys_per_byte: float,
    finalize_block: BlockFinalizer,
    schema: str,
    table: DataFrame | None = None,
) -> DataFrame:
    """Join the keys of `docs` to counts from `build_count_table`, or by default from `docs` itself.

    `finalize_block` receives each block's rows, keys and key counts, and returns rows of `schema`.
    `keys_per_byte` is an estimate used to choose the number of partitions.
    """
    rows, size = _assign_blocks(docs)
    blocks = group_by_with_size_hint(rows, size, "block")
    n_keys = size * keys_per_byte + (0 if table is None else table.count())
    n_partitions = min(
        max(math.ceil(n_keys / KEYS_PER_PARTITION), MIN_PARTITIONS), MAX_PARTITIONS
    )
    entries = _build_block_entries(
        blocks, extract_keys, n_partitions, counted=table is None
    )
    if table is not None:
        entries = entries.union(_build_table_entries(table, n_partitions))
    global_counts = _aggregate_global_counts(entries, _block_count(size), size)

    def join_block_counts(rows: pa.Table, encoded_counts: pa.Table) -> pa.Table:
        block = rows.combine_chunks().to_batches()[0]
        keys = extract_keys(block["text"])
        _, entry_indices = np.unique(
            _compute_key_addresses(keys.hashes, n_partitions), return_inverse=True
        )
        counts, _ = decode_varints(
            encoded_counts.sort_by("partition")["counts"].combine_chunks()
        )
        return finalize_block(block, keys, counts.astype(np.int64)[entry_indices])

    return blocks.cogroup(
        group_by_with_size_hint(global_counts, size, "block")
    ).applyInArrow(join_block_counts, schema)


def _assign_blocks(docs: DataFrame) -> tuple[DataFrame, int]:
    """Return rows of `block`, `doc_id`, `digest`, `text` and `copies`, and their size in bytes."""
    rows = docs.select("doc_id", text_digest(), text_or_empty())
    doc_sizes = rows.groupBy(DOC_KEY).agg(
        F.sum(octet_length("text") + ROW_OVERHEAD).alias("bytes"),
        count("*").alias("copies"),
    )
    duplicate_bytes = when(col("copies") > 1, col("bytes"))
    size, max_duplicate_bytes = doc_sizes.agg(
        zero_if_null(F.sum("bytes")), zero_if_null(F.max(duplicate_bytes))
    ).first()
    # Identical rows hash to the same block, so collapse heavy duplication first to avoid skew.
    if max_duplicate_bytes > BLOCK_BYTES:
        rows = rows.groupBy(rows.columns).agg(count("*").alias("copies"))
    else:
        rows = rows.withColumn("copies", lit(1).cast("long"))
    return rows.withColumn("block", pmod(xxhash64(*DOC_KEY), _block_count(size))), size


def _block_count(size: int) -> int:
    return size // BLOCK_BYTES + 1


def _compute_key_addresses(hashes: np.ndarray, n_partitions: int) -> np.ndarray:
    """Map each key to an address: partition in the high bits, fingerprint in the low bits."""
    return mix64(hashes) % np.uint64((n_partitions << FINGERPRINT_BITS) - 1)


def _build_block_entries(
    blocks: GroupedData, extract_keys: KeyExtractor, n_partitions: int, counted: bool
) -> DataFrame:
    """Emit each block's distinct keys, with local counts if `counted` is true and zeros otherwise."""

    def build_entries(group_key: tuple, rows: pa.Table) -> pa.Table:
        keys = extract_keys(rows["text"].combine_chunks())
        addresses = _compute_key_addresses(keys.hashes, n_partitions)
        copies = rows["copies"].to_numpy()
        unique_addresses, counts = np.unique(addresses, return_counts=True)
        if copies.max() > 1:
            counts = sum_by_group(
                np.searchsorted(unique_addresses, addresses),
                copies[keys.owner],
                len(counts),
            )
        return _pack_entries(group_key[0].as_py(), unique_addresses, counts * counted)

    return blocks.applyInArrow(build_entries, ENTRIES_SCHEMA)


def _build_table_entries(table: DataFrame, n_partitions: int) -> DataFrame:
    def build_entries(batches: Batches) -> Batches:
        for batch in batches:
            addresses = _compute_key_addresses(
                batch["key"].to_numpy().view(np.uint64), n_partitions
            )
            order = np.argsort(addresses)
            counts = batch["count"].to_numpy()
            yield from _pack_entries(
                NO_BLOCK, addresses[order], counts[order]
            ).to_batches()

    return table.select("key", "count").mapInArrow(build_entries, ENTRIES_SCHEMA)


def _pack_entries(block: int, addresses: np.ndarray, counts: np.ndarray) -> pa.Table:
    """Encode sorted `addresses` and their `counts` as one row per partition."""
    partition_ids, lengths = np.unique(
        addresses >> np.uint64(FINGERPRINT_BITS), return_counts=True
    )
    offsets = lengths_to_offsets(lengths)
    deltas = np.diff(addresses, prepend=np.uint64(0))
    deltas[offsets[:-1]] = addresses[offsets[:-1]] & np.uint64(
        (1 << FINGERPRINT_BITS) - 1
    )
    return pa.table(
        {
            "partition": partition_ids.astype(np.int64),
            "block": np.full(len(partition_ids), block),
            "fingerprints": encode_varints(deltas, offsets),
            "counts": encode_varints(counts, offsets),
        }
    )


def _aggregate_global_counts(entries: DataFrame, n_blocks: int, size: int) -> DataFrame:
    """Compute corpus-wide key counts for each row of `entries`, which spans `n_blocks` blocks.

    Above `TEAM_BLOCKS` blocks, use tree aggregation: pre-aggregate each group of blocks, treat it
    as a single block, then distribute the resulting counts back to the original blocks.
    """
    if n_blocks <= TEAM_BLOCKS:
        return group_by_with_size_hint(entries, size, "partition").applyInArrow(
            _answer, GLOBAL_COUNTS_SCHEMA
        )
    group_id = floor(col("block") / TEAM_BLOCKS)
    block_groups = group_by_with_size_hint(
        entries.withColumn("team", group_id), size, "partition", "team"
    )
    group_entries = block_groups.applyInArrow(_pre_aggregate_entries, ENTRIES_SCHEMA)
    global_counts = _aggregate_global_counts(
        group_entries, math.ceil(n_blocks / TEAM_BLOCKS), size
    )
    cogrouped = block_groups.cogroup(
        group_by_with_size_hint(global_counts, size, "partition", "block")
    )
    return cogrouped.applyInArrow(_distribute_counts_to_blocks, GLOBAL_COUNTS_SCHEMA)


class _PartitionCounts:
    """One partition's aggregated `entries`: the sorted `fingerprints` and their `sums`."""

    def __init__(self, entries: pa.Table):
        self._askers = entries.select(["partition", "block"])
        deltas, self._offsets = decode_varints(entries["fingerprints"].combine_chunks())
        fingerprints = np.cumsum(deltas)
        row_starts = self._offsets[:-1]
        fingerprints -= np.repeat(
            fingerprints[row_starts] - deltas[row_starts], np.diff(self._offsets)
        )
        self.fingerprints, self._places = np.unique(fingerprints, return_inverse=True)
        local_counts, _ = decode_varints(entries["counts"].combine_chunks())
        self.sums = sum_by_group(
            self._places, local_counts.astype(np.int64), len(self.fingerprints)
        )

    def answers(self, totals: np.ndarray) -> pa.Table:
        """Join the entries to `totals`, which holds one count per value in `fingerprints`."""
        joined = self._askers.append_column(
            "counts", encode_varints(totals[self._places], self._offsets)
        )
        return joined.filter(joined["block"].to_numpy() != NO_BLOCK)


def _answer(entries: pa.Table) -> pa.Table:
    """Aggregate one partition of the count table and join its entries to it in the same task."""
    partition_counts = _PartitionCounts(entries)
    return partition_counts.answers(partition_counts.sums)


def _pre_aggregate_entries(key: tuple, entries: pa.Table) -> pa.Table:
    partition, group_id = (part.as_py() for part in key)
    group_counts = _PartitionCounts(entries)
    return _pack_entries(
        group_id,
        group_counts.fingerprints | np.uint64(partition << FINGERPRINT_BITS),
        group_counts.sums,
    )


def _distribute_counts_to_blocks(entries: pa.Table, answer: pa.Table) -> pa.Table:
    """Split a group's global counts (`answer`) into one row per block. `NO_BLOCK` gets no rows."""
    if not len(answer):
        return answer
    totals, _ = decode_varints(answer["counts"].combine_chunks())
    return _PartitionCounts(entries).answers(totals)


def encode_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode non-negative `values` as base-128 varints, one binary value per `offsets` range."""
    values = values.astype(np.uint64)
    max_bytes = max(1, math.ceil(int(values.max(initial=0)).bit_length() / 7))
    encoded = np.empty((len(values), max_bytes), np.uint8)
    lengths = np.ones(len(values), np.uint8)
    for byte_index in range(max_bytes):
        continuation_bit = (values > 0x7F).view(np.uint8)
        encoded[:, byte_index] = values.astype(np.uint8) & 0x7F | continuation_bit << 7
        lengths += continuation_bit
        values >>= np.uint64(7)
    is_used = np.arange(max_bytes, dtype=np.uint8) < lengths[:, None]
    return from_byte_buffer(
        encoded[is_used], lengths_to_offsets(lengths)[offsets], pa.binary()
    )


def decode_varints(encoded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `encode_varints` into values and offsets."""
    data, byte_offsets = to_byte_buffer(encoded)
    ends = np.flatnonzero(data < 0x80)
    lengths = np.diff(ends, prepend=-1)
    values = data[ends].astype(np.uint64)
    for offset_from_end in range(1, lengths.max(initial=0)):
        extended = (
            values << np.uint64(7)
            | data.take(ends - offset_from_end, mode="clip") & 0x7F
        )
        np.copyto(values, extended, where=lengths > offset_from_end)
    return values, np.searchsorted(ends, byte_offsets)
