"""Vectorized text utilities for Python tasks: batch slicing, tokenization and n-gram hashing."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Bytes of text a task processes at a time. Intermediate arrays use roughly 12x as much memory.
SLICE_BYTES = 2 << 20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit `values`."""
    values = (values ^ (values >> np.uint64(30))) * MIX_MULTIPLIER_1
    values = (values ^ (values >> np.uint64(27))) * MIX_MULTIPLIER_2
    return values ^ (values >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment `lengths` to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate `values`. Much faster than `np.unique` when duplicates are rare."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def chunk_by_size(sizes: np.ndarray, budget: int) -> Iterator[tuple[int, int]]:
    """Split items into (start, stop) chunks whose size exceeds `budget` by at most one item."""
    chunk_ids = lengths_to_offsets(sizes)[:-1] // budget
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return zip(starts, [*starts[1:], len(sizes)])


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy()


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", budget: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about `budget` bytes in `column`. Rows are never split."""
    for batch in batches:
        for start, stop in chunk_by_size(byte_lengths(batch[column]), budget):
            yield batch.slice(start, stop - start)


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and offsets of a string or binary array, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build an Arrow array from a data buffer and offsets. Inverse of `to_byte_buffer`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), pa.array(values)
    )


def sum_by_group(
    group_ids: np.ndarray, values: np.ndarray, num_groups: int
) -> np.ndarray:
    """Return the integer sum of `values` for each group."""
    return np.bincount(group_ids, values, num_groups).astype(np.int64)


class Words:
    """A batch of texts tokenized on ASCII whitespace. Null texts have no words.

    For each word, `codes` holds its index in `vocabulary` and `owner` the index of its text.
    """

    def __init__(self, texts: pa.Array):
        token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        tokens = token_lists.flatten()
        is_word = byte_lengths(tokens) > 0
        encoded = tokens.filter(is_word).dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.codes = encoded.indices.to_numpy()
        self.owner = pc.list_parent_indices(token_lists).to_numpy()[is_word]
        self.counts = np.bincount(self.owner, minlength=len(texts))

    def positions(self) -> np.ndarray:
        """Return the zero-based position of each word within its text."""
        return concat_ranges(np.zeros_like(self.counts), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, stable across batches and processes."""
        terms = self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        term_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, terms), np.uint64, len(terms)
        )
        return term_hashes[self.codes]

    def windows(self, max_width: int) -> Iterator[np.ndarray]:
        """Yield the rolling hash of the window ending at each word, for widths 1 to `max_width`.

        Windows are truncated at the start of a text.
        """
        hashes = window_hashes = self.hashes()
        text_starts = lengths_to_offsets(self.counts)[:-1][self.counts > 0]
        yield window_hashes
        for _ in range(max_width - 1):
            window_hashes = np.roll(window_hashes, 1) * GOLDEN_GAMMA
            window_hashes[text_starts] = 0
            window_hashes += hashes
            yield window_hashes

    def window(self, width: int) -> np.ndarray:
        *_, widest = self.windows(width)
        return widest
