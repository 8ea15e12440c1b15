"""Sentence splitting for batches of texts, normalising the most common obfuscations of insults."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketloom.llm.arrays import (
    Words,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    sorted_distinct,
    sum_by_group,
)

# Maps lookalike characters to the letters they replace.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}

# Runs of at least this many single-letter tokens are merged into one word.
MIN_LETTER_RUN = 4

# Maximum words per sentence. Longer sentences are split.
SENTENCE_WORDS = 16


class Sentences:
    """Sentences stored as sets of word `codes` indexing a `vocabulary`; repeated words count once.

    Sentence n starts at `offsets[n]` and belongs to text `owner[n]`.
    """

    def __init__(self, texts: pa.Array):
        tokens = Words(pc.replace_substring(texts, "\n", " . "))
        normalised = _normalise_tokens(tokens.vocabulary).dictionary_encode()
        codes = normalised.indices.to_numpy()[tokens.codes]
        is_sentence_end = np.asarray(
            pc.match_substring_regex(tokens.vocabulary, "[.!?]$")
        )[tokens.codes]
        sentence_ids = np.cumsum(
            np.roll(is_sentence_end, 1) | (np.diff(tokens.owner, prepend=-1) > 0)
        )

        token_lengths = pc.utf8_length(normalised.dictionary).to_numpy()[codes]
        run_starts, lengths = _find_letter_runs(token_lengths == 1, tokens.owner)
        run_positions = concat_ranges(run_starts, lengths)
        runs = to_list_array(normalised.dictionary.take(codes[run_positions]), lengths)
        joined_words = pc.binary_join(runs, pa.scalar("", normalised.dictionary.type))
        merged = pa.concat_arrays(
            [normalised.dictionary, joined_words]
        ).dictionary_encode()
        is_word = token_lengths > 0
        is_word[run_positions], is_word[run_starts] = False, True
        codes[run_starts] = merged.indices.to_numpy()[len(normalised.dictionary) :]

        sentence_ids = sentence_ids[is_word]
        lengths = np.diff(np.flatnonzero(np.diff(sentence_ids, prepend=-1, append=-1)))
        is_sentence_start = (
            concat_ranges(np.zeros_like(lengths), lengths) % SENTENCE_WORDS == 0
        )
        self.vocabulary = merged.dictionary
        self.owner = tokens.owner[is_word][is_sentence_start]
        pair_keys = sorted_distinct(
            (np.cumsum(is_sentence_start) - 1) * len(self.vocabulary) + codes[is_word]
        )
        sentence_ids, self.codes = np.divmod(pair_keys, len(self.vocabulary))
        self.offsets = lengths_to_offsets(np.bincount(sentence_ids))
        self.counts = sum_by_group(self.owner, None, len(texts))

    def sums(self, word_values: np.ndarray) -> np.ndarray:
        """Sum `word_values`, indexed by vocabulary code, over the words of each sentence."""
        return np.add.reduceat(word_values[self.codes], self.offsets[:-1])

    def best(self, scores: np.ndarray, rank: int = 0) -> np.ndarray:
        """Return each text's sentence index at `rank` by descending score, or -1 if none exists."""
        order = np.append(np.lexsort((-scores, self.owner)), -1)
        return order[
            np.where(
                self.counts > rank, lengths_to_offsets(self.counts)[:-1] + rank, -1
            )
        ]


def _normalise_tokens(tokens: pa.Array) -> pa.Array:
    """Normalise tokens to lowercase letters only, e.g. `Id.i0t!` becomes `idiot`."""
    words = pc.utf8_lower(pc.ascii_trim(tokens, ".,"))
    is_non_alpha = pc.invert(pc.utf8_is_alpha(words))
    cleaned = pc.replace_substring_regex(
        words.filter(is_non_alpha), r"^\PL*$|\PL{2,}$", ""
    )
    for lookalike, letter in LEETSPEAK_MAP.items():
        cleaned = pc.replace_substring(cleaned, lookalike, letter)
    return pc.replace_with_mask(
        words, is_non_alpha, pc.replace_substring_regex(cleaned, r"\PL+", "")
    )


def _find_letter_runs(
    is_letter: np.ndarray, text_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of runs of `MIN_LETTER_RUN` or more single letters in a text."""
    positions = np.flatnonzero(is_letter)
    run_starts = np.flatnonzero(
        np.diff(positions + text_ids[positions], prepend=-2) > 1
    )
    lengths = np.diff(run_starts, append=len(positions))
    return (
        positions[run_starts][lengths >= MIN_LETTER_RUN],
        lengths[lengths >= MIN_LETTER_RUN],
    )
