"""Surface-level text statistics: word, character and repetition counts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from marketloom.llm.arrays import (
    GOLDEN_GAMMA,
    Words,
    byte_lengths,
    mix64,
    lengths_to_offsets,
    to_byte_buffer,
    slice_batches,
    sum_by_group,
)
from marketloom.llm.batches import Batches, map_batches

SYMBOLS = b"#*$%&|<>"
MARKS = b"!?"
REPEAT_WINDOW = 8
SHORT_WORD_LENGTH = 3

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_marks",
    "n_short_words",
    "n_upper_words",
    "n_letterless_words",
    "n_echo_words",
)


def with_statistics(df: DataFrame) -> DataFrame:
    """Replace `text` with the `STATISTICS` columns, which are all 0 for null or blank text.

    Words are split on ASCII whitespace. Only non-blank lines are counted, and a line is a duplicate
    if it equals an earlier one. `n_repeat_words` counts words covered by an 8-gram that occurs more
    than once in the text, and `n_echo_words` counts words equal to the preceding word.
    """
    stat_fields = [StructField(name, LongType()) for name in STATISTICS]

    def compute_statistics(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            passthrough, stats = batch.drop_columns("text"), text_statistics(
                batch["text"]
            )
            columns = [*passthrough.columns, *(stats[name] for name in STATISTICS)]
            yield pa.record_batch(columns, [*passthrough.column_names, *STATISTICS])

    return map_batches(
        df, compute_statistics, StructType([*df.drop("text").schema, *stat_fields])
    )


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    words = Words(texts)
    vocabulary, n_texts = words.vocabulary, len(texts)
    data, offsets = to_byte_buffer(vocabulary)

    def sum_per_text(vocab_values: np.ndarray | pa.Array) -> np.ndarray:
        return sum_by_group(words.owner, np.asarray(vocab_values)[words.codes], n_texts)

    def count_characters(characters: bytes) -> np.ndarray:
        return np.diff(lengths_to_offsets(np.isin(data, list(characters)))[offsets])

    lengths = pc.utf8_length(vocabulary).to_numpy()
    equals_previous = (np.diff(words.codes) == 0) & (np.diff(words.owner) == 0)
    n_lines, n_distinct_lines = _line_counts(texts)
    return {
        "n_words": words.counts,
        "word_chars": sum_per_text(lengths),
        "n_symbols": sum_per_text(count_characters(SYMBOLS)),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": sum_by_group(
            words.owner, _in_repeated_window(words), n_texts
        ),
        "n_lines": n_lines,
        "n_marks": sum_per_text(count_characters(MARKS)),
        "n_short_words": sum_per_text(lengths <= SHORT_WORD_LENGTH),
        "n_upper_words": sum_per_text(
            pc.and_(pc.utf8_is_upper(vocabulary), lengths > 1)
        ),
        "n_letterless_words": sum_per_text(
            pc.invert(pc.match_substring_regex(vocabulary, r"\pL"))
        ),
        "n_echo_words": sum_by_group(words.owner[1:], equals_previous, n_texts),
    }


def _line_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    lines_per_text = pc.split_pattern(texts.fill_null(""), "\n")
    lines = lines_per_text.flatten()
    has_word = byte_lengths(pc.ascii_trim_whitespace(lines)) > 0
    text_indices = pc.list_parent_indices(lines_per_text).to_numpy()[has_word]
    codes = lines.dictionary_encode().indices.to_numpy()[has_word]
    deduped_text_indices = np.unique(text_indices * len(lines) + codes) // len(lines)
    return sum_by_group(text_indices, None, len(texts)), sum_by_group(
        deduped_text_indices, None, len(texts)
    )


def _in_repeated_window(words: Words) -> np.ndarray:
    ends = np.flatnonzero(words.positions() >= REPEAT_WINDOW - 1)
    window_keys = (
        mix64(words.window(REPEAT_WINDOW)[ends])
        + words.owner[ends].astype(np.uint64) * GOLDEN_GAMMA
    )
    _, window_ids, counts = np.unique(
        window_keys, return_inverse=True, return_counts=True
    )
    stops = ends[counts[window_ids] > 1] + 1
    coverage_deltas = np.zeros(len(words.codes) + 1, np.int64)
    coverage_deltas[stops - REPEAT_WINDOW] += 1
    coverage_deltas[stops] -= 1
    return np.cumsum(coverage_deltas[:-1]) > 0
