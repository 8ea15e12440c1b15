"""Shingle sets and their parity sketches.

Each shingle in a set is hashed to one sketch position and XORed in. Shingles shared by two sets
cancel out, so the Hamming distance between their sketches is at most the size of their symmetric
difference. There are two kinds of sketch. Cell sketches use 64-bit cells, which are selective
enough to be join keys. Bit sketches are compact, so they cheaply filter the join's candidate pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketloom.llm.arrays import (
    Words,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    sorted_distinct,
)
from marketloom.llm.key_counts import KeyOccurrences

# Ratio of a band's sketch size to the maximum number of cells in which two similar sets can differ.
CELLS_PER_DIFFERENCE = 1.5

# Bits allocated per shingle in a bit sketch, based on the mean set size.
BITS_PER_SHINGLE = 6


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size in words (`width`) and minimum Jaccard similarity (`percent`) for a match."""

    width: int = 5
    percent: int = 75

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                f"The width must be positive and the share from 1 to 100: {self}"
            )

    def widest_difference(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference at which sets of these sizes still match."""
        return (100 - self.percent) * (size + other_size) // (100 + self.percent)


class ShingleSets:
    """Sorted sets of 64-bit shingle hashes, concatenated in the flat `hashes` array."""

    def __init__(self, hashes: np.ndarray, sizes: np.ndarray):
        self.hashes = hashes
        self.sizes = sizes
        self.offsets = lengths_to_offsets(sizes)

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Build a shingle set per text. A text with 1 to `width` words yields a single shingle."""
        words = Words(pc.ascii_lower(texts))
        window_hashes = mix64(words.window(width))
        offsets = lengths_to_offsets(words.counts).tolist()
        sets = [
            sorted_distinct(
                window_hashes[max(start, min(start + width, stop) - 1) : stop]
            )
            for start, stop in zip(offsets, offsets[1:])
        ]
        return cls(
            np.concatenate(sets), np.fromiter(map(len, sets), np.int64, len(sets))
        )

    def __getitem__(self, index: int) -> np.ndarray:
        return self.hashes[self.offsets[index] : self.offsets[index + 1]]

    def take(self, indices: np.ndarray) -> "ShingleSets":
        sizes = self.sizes[indices]
        return ShingleSets(
            self.hashes[concat_ranges(self.offsets[indices], sizes)], sizes
        )

    def overlaps(self, shingles: np.ndarray) -> np.ndarray:
        """Return the size of each set's intersection with `shingles`, which must be sorted."""
        nearest = shingles.take(np.searchsorted(shingles, self.hashes), mode="clip")
        return np.diff(lengths_to_offsets(nearest == self.hashes)[self.offsets])

    def bit_sketches(self) -> np.ndarray:
        """Build one row of 64-bit words per set by flipping one bit for each shingle."""
        n_words = int(BITS_PER_SHINGLE * self.sizes.mean()) // 64 + 1
        row_offsets = np.repeat(np.arange(len(self.sizes)) * n_words, self.sizes)
        word_indices = row_offsets + (
            (self.hashes >> np.uint64(6)) % np.uint64(n_words)
        ).astype(np.int64)
        sketches = np.zeros(len(self.sizes) * n_words, np.uint64)
        np.bitwise_xor.at(
            sketches, word_indices, np.uint64(1) << (self.hashes & np.uint64(63))
        )
        return sketches.reshape(-1, n_words)


@dataclass
class SketchCells(KeyOccurrences):
    """Sketch cells for `sets`, each hashed together with its band and position.

    `sketch` holds each cell's sketch index. `slack` is the maximum number of cells in which a
    sketch can differ from that of a matching set in the same band.
    """

    sets: ShingleSets
    sketch: np.ndarray
    slack: np.ndarray

    def probes(self, counts: np.ndarray) -> np.ndarray:
        """Return the indices of the cells to use as join keys, given their corpus frequencies.

        Uses prefix filtering: by the pigeonhole principle, two sketches that differ in at most
        `slack` cells share one of their first `slack` + 1 under any common ordering. Cells are
        ordered rarest first, so a set with enough unique cells needs no join keys, and passages
        shared by many texts come last.
        """
        is_shared = counts > 1
        n_probes = (
            self.slack
            + 1
            - np.bincount(self.sketch[~is_shared], minlength=len(self.slack))
        )
        shared_cells = np.flatnonzero(is_shared & (n_probes[self.sketch] > 0))
        shared_cells = shared_cells[
            np.lexsort(
                (
                    self.hashes[shared_cells],
                    counts[shared_cells],
                    self.sketch[shared_cells],
                )
            )
        ]
        sketch_indices = self.sketch[shared_cells]
        rank = np.arange(len(shared_cells)) - np.searchsorted(
            sketch_indices, sketch_indices
        )
        return shared_cells[rank < n_probes[sketch_indices]]


def sketch_cells(texts: pa.Array, similarity: SimilarityConfig) -> SketchCells:
    """Sketch each text's shingle set in its own size band and any lower band it could match in.

    Band b covers sizes in [2**b, 2**(b + 1)). A pair is compared in the band of its smaller set.
    """
    sets = ShingleSets.of(texts, similarity.width)
    percent = similarity.percent
    non_empty = np.flatnonzero(sets.sizes)
    min_band = _size_band(-(-sets.sizes[non_empty] * percent // 100))
    n_bands = _size_band(sets.sizes[non_empty]) - min_band + 1
    set_indices = np.repeat(non_empty, n_bands)
    band = concat_ranges(min_band, n_bands)

    size = sets.sizes[set_indices]
    band_max = (2 << band) - 1
    slack = similarity.widest_difference(
        size, np.where(size > band_max, band_max, size * 100 // percent)
    )
    n_cells = (CELLS_PER_DIFFERENCE * band_max * (100 - percent) / percent).astype(
        np.int64
    ) + 1

    shingles = sets.take(set_indices).hashes
    positions = (shingles >> np.uint64(32)).astype(np.int64) * np.repeat(
        n_cells, size
    ) >> 32
    cells = mix64(concat_ranges((band + 1) << 40, n_cells).astype(np.uint64))
    np.bitwise_xor.at(
        cells,
        np.repeat(lengths_to_offsets(n_cells)[:-1], size) + positions,
        mix64(shingles),
    )
    sketch_indices = np.repeat(np.arange(len(set_indices)), n_cells)
    return SketchCells(cells, set_indices[sketch_indices], sets, sketch_indices, slack)


def _size_band(sizes: np.ndarray) -> np.ndarray:
    return np.frexp(sizes)[1].astype(np.int64) - 1


class Tile:
    """A block of sets compared in one task: left against right, or all pairs if right is empty.

    Sets in the same `component` are already connected, so they are not compared.
    """

    def __init__(
        self,
        sets: ShingleSets,
        is_left: np.ndarray,
        component: np.ndarray,
        similarity: SimilarityConfig,
    ):
        self.sets = sets
        self.component = component.copy()
        self.similarity = similarity
        self.left = np.flatnonzero(is_left)
        self.right = np.flatnonzero(~is_left)
        self.sketches = sets.bit_sketches()

    def links(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each left set's index with the indices of its matches."""
        for index in self.left:
            yield index, self._verified(index, self._screened(index))

    def merged(self) -> np.ndarray:
        """Merge the components of matching sets under the lowest id and return each set's component."""
        for index in self.left:
            candidates = self._screened(index)
            if len(candidates):
                # Try each component's nearest candidate first, which usually avoids verifying the rest.
                self._merge(
                    index,
                    candidates[
                        np.unique(self.component[candidates], return_index=True)[1]
                    ],
                )
                self._merge(
                    index,
                    candidates[self.component[candidates] != self.component[index]],
                )
        return self.component

    def _merge(self, index: int, candidates: np.ndarray) -> None:
        if len(candidates) and len(matches := self._verified(index, candidates)):
            component_ids = self.component[np.append(matches, index)]
            self.component[np.isin(self.component, component_ids)] = component_ids.min()

    def _screened(self, index: int) -> np.ndarray:
        """Return the candidates for set `index` that pass the size and sketch filters, nearest first."""
        candidates = self.right if len(self.right) else np.arange(index)
        size = self.sets.sizes[index]
        sizes = self.sets.sizes[candidates]
        max_distance = self.similarity.widest_difference(size, sizes)
        is_eligible = (self.component[candidates] != self.component[index]) & (
            abs(sizes - size) <= max_distance
        )
        candidates = candidates[is_eligible]
        max_distance = max_distance[is_eligible]
        differing_bits = np.bitwise_count(
            self.sketches[candidates] ^ self.sketches[index]
        )
        distance = differing_bits.sum(axis=1, dtype=np.int64)
        is_close = distance <= max_distance
        return candidates[is_close][np.argsort(distance[is_close], kind="stable")]

    def _verified(self, index: int, candidates: np.ndarray) -> np.ndarray:
        intersection = self.sets.take(candidates).overlaps(self.sets[index])
        union = self.sets.sizes[index] + self.sets.sizes[candidates] - intersection
        return candidates[100 * intersection >= self.similarity.percent * union]
