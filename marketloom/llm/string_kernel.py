"""The gap-weighted subsequence kernel (Lodhi, Saunders, Shawe-Taylor, Cristianini, Watkins, 2002).

Word similarity is based on shared three-character subsequences, each down-weighted by the number of
characters it skips. This keeps obfuscations such as `idxiot` and `stuuupid` close to the originals.
"""

from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from marketloom.llm.arrays import (
    mix64,
    lengths_to_offsets,
    concat_ranges,
    chunk_by_size,
)

# Decay factor per skipped character, and the maximum span of a subsequence in characters.
DECAY = 0.7
SPAN = 6

# Subsequence hash width, which leaves room to pack the word index into the same sort key.
SUBSEQUENCE_BITS = 40
SKIP_BITS = 3

# Words are compared with the landmarks in chunks of about this many characters.
RUN_CHARACTERS = 8_000


class LandmarkKernel:
    """Squared cosine similarity between the subsequence vectors of words and fixed `landmarks`."""

    def __init__(self, landmarks: pa.Array):
        self.size = len(landmarks)
        landmark_ids, hashes, weights = _vectorise_subsequences(landmarks)
        order = np.argsort(hashes, kind="stable")
        unique_hashes, self.lengths = np.unique(hashes, return_counts=True)
        self.known, self.starts = pd.Index(unique_hashes), lengths_to_offsets(
            self.lengths
        )
        self.landmark = landmark_ids[order]
        self.weight = weights[order]

    def times(self, words: pa.Array, matrix: np.ndarray) -> np.ndarray:
        """Multiply the words-by-landmarks kernel matrix by `matrix`, which may also be a vector."""
        products = np.empty((len(words), *matrix.shape[1:]), matrix.dtype)
        for start, stop in chunk_by_size(
            pc.utf8_length(words).to_numpy() + 2, RUN_CHARACTERS
        ):
            products[start:stop] = (
                self._compare(words[start:stop]).astype(matrix.dtype) @ matrix
            )
        return products

    def _compare(self, words: pa.Array) -> np.ndarray:
        word_ids, hashes, weights = _vectorise_subsequences(words)
        hash_indices = self.known.get_indexer(hashes)
        shared = np.flatnonzero(hash_indices >= 0)
        lengths = self.lengths[hash_indices[shared]]
        matches = concat_ranges(self.starts[hash_indices[shared]], lengths)
        flat_indices = (
            np.repeat(word_ids[shared] * self.size, lengths) + self.landmark[matches]
        )
        products = np.repeat(weights[shared], lengths) * self.weight[matches]
        cosines = np.bincount(flat_indices, products, len(words) * self.size)
        return np.square(cosines).reshape(len(words), self.size)


def _vectorise_subsequences(
    words: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Encode space-padded words as sparse unit vectors: (word index, subsequence hash, weight)."""
    padded = "".join(f" {word} " for word in words.to_numpy(zero_copy_only=False))
    code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32).astype(np.uint64)
    lengths = pc.utf8_length(words).to_numpy() + 2
    remaining_chars = np.repeat(np.cumsum(lengths), lengths) - np.arange(
        len(code_points)
    )
    word_id_bits = np.repeat(np.arange(len(words)) << SUBSEQUENCE_BITS, lengths)

    packed = []
    for second, third in combinations(range(1, SPAN), 2):
        starts = np.flatnonzero(remaining_chars > third)
        trigrams = (
            code_points[starts] << 42
            | code_points[starts + second] << 21
            | code_points[starts + third]
        )
        trigram_hashes = (mix64(trigrams) >> 64 - SUBSEQUENCE_BITS).view(np.int64)
        packed.append((word_id_bits[starts] | trigram_hashes) << SKIP_BITS | third - 2)
    packed = np.sort(np.concatenate(packed))
    keys = packed >> SKIP_BITS
    skip_counts = packed & (1 << SKIP_BITS) - 1

    key_starts = np.flatnonzero(np.diff(keys, prepend=-1))
    weights = np.add.reduceat((DECAY ** np.arange(SPAN))[skip_counts], key_starts)
    word_ids = keys[key_starts] >> SUBSEQUENCE_BITS
    hashes = keys[key_starts] & (1 << SUBSEQUENCE_BITS) - 1
    return (
        word_ids,
        hashes,
        weights / np.sqrt(np.bincount(word_ids, weights**2))[word_ids],
    )
