"""Segmentation lattice for a batch of texts under a SentencePiece model."""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from marketloom.llm.arrays import (
    byte_lengths,
    from_byte_buffer,
    lengths_to_offsets,
    to_byte_buffer,
)

SPACE_MARK = "▁"
SPACE = 0x20


class PieceVocabulary:
    """A model's pieces as UTF-8 bytes, with their log weights and a lookup trie.

    A unigram model's scores are log probabilities. A BPE model only has merge ranks, so its
    piece probabilities are derived from Zipf's law. The model must have byte fallback.
    """

    def __init__(self, model_proto: bytes):
        self.model = model = sentencepiece.SentencePieceProcessor(
            model_proto=model_proto
        )
        ids = list(range(len(model)))
        self.byte_ids = np.array(
            model.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
        )
        if not all(model.is_byte(self.byte_ids.tolist())):
            raise ValueError(
                "The model has no byte fallback, so some texts could not be decoded"
            )
        is_special = np.any(
            [model.is_control(ids), model.is_unknown(ids), model.is_unused(ids)], 0
        )
        piece_bytes = [
            piece.replace(SPACE_MARK, " ").encode() for piece in model.id_to_piece(ids)
        ]
        normal_ids = np.flatnonzero(~is_special & ~np.array(model.is_byte(ids)))
        if any(b" " in piece_bytes[piece_id].lstrip(b" ") for piece_id in normal_ids):
            raise ValueError("The model has pieces that reach across words")
        self.steps, self.piece_at = _build_trie(
            {piece_bytes[piece_id]: piece_id for piece_id in normal_ids}
        )

        for byte, piece_id in enumerate(self.byte_ids):
            piece_bytes[piece_id] = bytes([byte])
        self.spellings = pc.if_else(is_special, b"", pa.array(piece_bytes))
        self.lengths = byte_lengths(self.spellings)
        self.log_weights = _log_weights(np.array(model.get_score(ids)), normal_ids)
        self.adds_space = model.normalize("a") != "a"
        # Every built-in normalization rule changes full-width letters and repeated spaces.
        self.keeps_text = model.normalize("a  ｆ").endswith(f"a{SPACE_MARK * 2}ｆ")

    def normalised(self, texts: pa.Array) -> pa.Array:
        """Apply the model's normalization, matching decoded output. Nulls become empty strings."""
        texts = texts.fill_null("").cast(pa.string())
        if self.keeps_text:
            return texts
        escaped_texts = (
            self.model.normalize(text)[self.adds_space :] for text in texts.to_pylist()
        )
        return pa.array(
            [text.replace(SPACE_MARK, " ") for text in escaped_texts], pa.string()
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of `ids` to UTF-8 bytes, skipping special and null ids."""
        data, piece_offsets = to_byte_buffer(self.spellings.take(ids.flatten()))
        lengths = pc.list_value_length(ids).fill_null(0).to_numpy()
        decoded = from_byte_buffer(
            data, piece_offsets[lengths_to_offsets(lengths)], pa.binary()
        )
        if not self.adds_space:
            return decoded
        trimmed = pc.binary_replace_slice(decoded, 0, 1, b"")
        return pc.if_else(pc.starts_with(decoded, " "), trimmed, decoded)


def _build_trie(piece_to_id: dict[bytes, int]) -> tuple[pd.Index, np.ndarray]:
    """Build a byte trie in which transition n, keyed by `256 * parent + byte`, leads to node n + 1."""
    nodes = {b"": 0}
    for piece in piece_to_id:
        for length in range(1, len(piece) + 1):
            nodes.setdefault(piece[:length], len(nodes))
    transitions = [256 * nodes[prefix[:-1]] + prefix[-1] for prefix in nodes if prefix]
    return pd.Index(transitions), np.array(
        [piece_to_id.get(prefix, -1) for prefix in nodes], np.int32
    )


def _log_weights(scores: np.ndarray, normal_ids: np.ndarray) -> np.ndarray:
    normal_scores = scores[normal_ids]
    if (normal_scores == np.round(normal_scores)).all():
        ranks = np.argsort(np.argsort(-normal_scores, kind="stable")) + 1.0
        normal_scores = -np.log(ranks * (1 / ranks).sum())
    weights = np.full(len(scores), normal_scores.min())
    weights[normal_ids] = normal_scores
    return weights


class Lattice:
    """All segmentations of `texts`, weighted by the product of their piece weights raised to `alpha`.

    Pieces never cross word boundaries, so a text's lattice is a chain of word lattices. Each node
    is a suffix, shared by all words that end with it. Its outgoing edges run from `first[node]` up
    to `first[node + 1]`. Each edge has a `piece`, a `source`, a `target` (-1 at the end of a word),
    and a `chance`, the exact transition probability from its source.
    """

    def __init__(self, vocabulary: PieceVocabulary, texts: pa.Array, alpha: float):
        words, self.word_offsets = _split_words(texts, vocabulary.adds_space)
        suffixes = _Suffixes(words.dictionary)
        self.word_starts = suffixes.whole[words.indices.to_numpy()]
        self.source, self.piece, self.target = _build_edges(vocabulary, suffixes)
        self.first = lengths_to_offsets(np.bincount(self.source))
        self.log_chance = self._log_chances(
            alpha * vocabulary.log_weights[self.piece], suffixes.levels
        )
        self.chance = np.exp(self.log_chance)
        # Cumulative edge probabilities per node; the last is infinite so an edge is always chosen.
        self.ceiling = self.chance.copy()
        edge_ranks = np.arange(len(self.source)) - self.first[self.source]
        non_first_edges = np.flatnonzero(edge_ranks)
        for rank in range(1, edge_ranks.max(initial=0) + 1):
            edges = non_first_edges[edge_ranks[non_first_edges] == rank]
            self.ceiling[edges] += self.ceiling[edges - 1]
        self.ceiling[self.first[1:] - 1] = np.inf

    def walk(
        self, sample_uniform: Callable[[np.ndarray, int], np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample a path through each word and return the edges with their per-word offsets.

        `sample_uniform(word_indices, step)` returns one uniform random value per word for that step.
        """
        word_indices = np.arange(len(self.word_starts))
        nodes = self.word_starts
        steps = []
        lengths = np.zeros(len(word_indices), np.int64)
        while len(word_indices):
            edges = self.first[nodes]
            samples = sample_uniform(word_indices, len(steps))
            pending = np.flatnonzero(samples > self.ceiling[edges])
            while len(pending):
                edges[pending] += 1
                pending = pending[samples[pending] > self.ceiling[edges[pending]]]
            steps.append((word_indices, edges))
            lengths[word_indices] = len(steps)
            nodes = self.target[edges]
            active = np.flatnonzero(nodes >= 0)
            word_indices = word_indices[active]
            nodes = nodes[active]
        offsets = lengths_to_offsets(lengths)
        path = np.empty(offsets[-1], np.int64)
        for step, (word_indices, edges) in enumerate(steps):
            path[offsets[word_indices] + step] = edges
        return path, offsets

    def _log_chances(self, log_weights: np.ndarray, levels: list[int]) -> np.ndarray:
        """Compute edge log probabilities with a backward pass, batching nodes by suffix length."""
        log_totals = np.zeros(len(self.first))
        for start, stop in pairwise(levels):
            edge_starts = self.first[start:stop]
            edges = slice(edge_starts[0], self.first[stop])
            edge_scores = log_weights[edges] + log_totals[self.target[edges]]
            log_totals[start:stop] = np.logaddexp.reduceat(
                edge_scores, edge_starts - edge_starts[0]
            )
        return log_weights + log_totals[self.target] - log_totals[self.source]


class _Suffixes:
    """The distinct suffixes of `words`, shortest first; `levels` holds the offsets for each length.

    A suffix is stored as its first `byte` and `rest`, the id of the remaining suffix or -1 if none.
    `whole` maps each word to the id of its full-length suffix.
    """

    def __init__(self, words: pa.Array):
        data, offsets = to_byte_buffer(words)
        self.whole = np.full(len(words), -1)
        self.levels = [0]
        suffix_keys = [np.empty(0, np.int64)]
        word_indices = np.arange(len(words))
        positions = offsets[1:] - 1
        while len(word_indices):
            codes, unique_keys = pd.factorize(
                256 * self.whole[word_indices] + data[positions]
            )
            self.whole[word_indices] = self.levels[-1] + codes
            self.levels.append(self.levels[-1] + len(unique_keys))
            suffix_keys.append(unique_keys)
            active = np.flatnonzero(positions > offsets[word_indices])
            word_indices = word_indices[active]
            positions = positions[active] - 1
        self.rest, self.byte = np.divmod(np.concatenate(suffix_keys), 256)


def _split_words(
    texts: pa.Array, add_prefix_space: bool
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split `texts` into words, keeping leading spaces, and return them with per-text offsets."""
    if add_prefix_space:
        texts = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
        )
    data, offsets = to_byte_buffer(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == SPACE) & (data[:-1] != SPACE)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return from_byte_buffer(
        data, boundaries, pa.binary()
    ).dictionary_encode(), np.searchsorted(boundaries, offsets)


def _build_edges(vocabulary: PieceVocabulary, suffixes: _Suffixes) -> list[np.ndarray]:
    """Return the source, piece and target of each edge, sorted by source, longest piece first.

    Nodes with no matching piece use byte fallback.
    """
    sources = targets = np.arange(len(suffixes.byte))
    trie_nodes = np.zeros_like(sources)
    needs_fallback = np.ones(len(sources), bool)
    edge_batches = []
    while len(sources):
        trie_nodes = (
            vocabulary.steps.get_indexer(256 * trie_nodes + suffixes.byte[targets]) + 1
        )
        piece_ids = vocabulary.piece_at[trie_nodes]
        targets = suffixes.rest[targets]
        matches = np.flatnonzero(piece_ids >= 0)
        edge_batches.append((sources[matches], piece_ids[matches], targets[matches]))
        needs_fallback[sources[matches]] = False
        active = np.flatnonzero((trie_nodes > 0) & (targets >= 0))
        sources = sources[active]
        trie_nodes = trie_nodes[active]
        targets = targets[active]
    unmatched = np.flatnonzero(needs_fallback)
    edge_batches.append(
        (
            unmatched,
            vocabulary.byte_ids[suffixes.byte[unmatched]].astype(np.int32),
            suffixes.rest[unmatched],
        )
    )
    columns = list(map(np.concatenate, zip(*reversed(edge_batches))))
    order = np.argsort(columns[0], kind="stable")
    return [column[order] for column in columns]
