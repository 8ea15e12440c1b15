"""Tests of sampled segmentations against exhaustive enumeration and the SentencePiece decoder."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketloom.llm.arrays import to_list_array, mix64
from marketloom.llm.gumbel_search import search_texts
from marketloom.llm.lattice import Lattice, PieceVocabulary
from marketloom.llm.queries import SEGMENTING_TOKENIZER
from marketloom.llm.segmentation import decode, sample_segmentations
from marketloom.llm.vocabularies import TokenizerFile
from marketloom.session import create_small_df
from tests.llm.corpus import documents, make_edge_case_rows, with_conflicting_columns
from tests.support import assert_same_rows

ALPHA = 0.15


@pytest.fixture(scope="module")
def model():
    return TokenizerFile.read(SEGMENTING_TOKENIZER)


@pytest.fixture(scope="module")
def pieces(model):
    return PieceVocabulary(model.content)


def enumerate_segmentations(pieces: PieceVocabulary, text: str) -> dict[tuple, float]:
    """Map the token IDs of every possible segmentation to its probability."""

    def segment(suffix: str) -> list[tuple]:
        prefixes = [
            (n, pieces.model.piece_to_id(suffix[:n])) for n in range(1, len(suffix) + 1)
        ]
        return [
            (piece_id, *tail)
            for n, piece_id in prefixes
            if piece_id
            for tail in segment(suffix[n:])
        ] or [()]

    segmentations = segment(pieces.model.normalize(text))
    weights = np.exp(
        [ALPHA * pieces.log_weights[list(ids)].sum() for ids in segmentations]
    )
    return dict(zip(segmentations, weights / weights.sum()))


def draw_segmentation_samples(
    pieces: PieceVocabulary, texts: list[str], num_samples: int
) -> list[list[tuple]]:
    """Return each text's samples as (token IDs, log probability, log inclusion probability)."""
    lattice = Lattice(pieces, pa.array(texts), ALPHA)
    searches = search_texts(
        lattice, mix64(np.arange(len(texts), dtype=np.uint64)), num_samples
    )
    return [
        [
            (tuple(lattice.piece[s.edges]), s.log_prob, search.log_inclusion(s))
            for s in search.found
        ]
        for search in searches
    ]


def test_large_sample_size_returns_all_segmentations(pieces):
    expected = enumerate_segmentations(pieces, "the  cat")
    [samples] = draw_segmentation_samples(pieces, ["the  cat"], len(expected) + 5)
    assert len(samples) == len(expected)
    assert {ids: math.exp(log_prob) for ids, log_prob, _ in samples} == pytest.approx(
        expected
    )
    assert {log_inclusion for _, _, log_inclusion in samples} == {0}


def test_finds_alternative_segmentations_after_long_prefix(pieces):
    short_samples, long_samples = draw_segmentation_samples(
        pieces, ["\n cat", "\n" * 5000 + " cat"], 100
    )
    assert sorted(log_prob for _, log_prob, _ in long_samples) == pytest.approx(
        sorted(s[1] for s in short_samples)
    )


def test_samples_without_replacement_with_unbiased_weights(pieces):
    probabilities = enumerate_segmentations(pieces, "to a")
    num_trials = 6000
    draws = draw_segmentation_samples(pieces, ["to a"] * num_trials, 2)
    pair_counts = Counter((first[0], second[0]) for first, second in draws)
    for first, p in probabilities.items():
        for second, q in probabilities.items():
            expected = p * q / (1 - p) * (first != second)
            assert pair_counts[first, second] / num_trials == pytest.approx(
                expected, abs=0.015
            )
    estimates = defaultdict(float)
    for ids, log_prob, log_inclusion in sum(draws, []):
        estimates[ids] += math.exp(log_prob - log_inclusion) / num_trials
    assert estimates == pytest.approx(probabilities, abs=0.03)


@settings(deadline=None, max_examples=60)
@given(st.lists(st.text() | st.text(" \n▁ab<s>"), min_size=1, max_size=4))
def test_arbitrary_text_round_trips(pieces, texts):
    for text, samples in zip(texts, draw_segmentation_samples(pieces, texts, 3)):
        assert len({ids for ids, _, _ in samples}) == len(samples) > 0
        for ids, _, _ in samples:
            decoded = pieces.decode(to_list_array(np.array(ids, np.int32), [len(ids)]))
            assert (
                decoded[0].as_py().decode()
                == pieces.model.decode(list(map(int, ids)))
                == text
            )


def test_edge_case_encoding_is_lossless_and_independent_of_partitioning(spark, model):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    encoded = sample_segmentations(docs, model, samples=3)
    rows = encoded.collect()
    assert all(row.round_trip and row.log_inclusion <= 0 for row in rows)
    sample_counts = {9000: 1, 9001: 1, 9002: 2}
    expected = [
        (n, text or "")
        for n, text in make_edge_case_rows()
        for _ in range(sample_counts.get(n, 3))
    ]
    assert_same_rows(
        decode(encoded, model).select("doc_id", "text").collect(), expected
    )

    assert_same_rows(
        sample_segmentations(docs.repartition(3), model, samples=3).collect(), rows
    )
    duplicate_doc_segmentations = {
        tuple(row.ids) for row in rows if row.doc_id in (9007, 9008)
    }
    assert len(duplicate_doc_segmentations) == 6


def test_decode_handles_edge_case_token_ids(spark, model):
    ids = create_small_df(
        spark, [(None,), ([],), ([1, 264, None, 2],), ([258],)], "ids array<int>"
    )
    assert [row.text for row in decode(ids, model).collect()] == ["", "", "a", "�"]


def test_empty_input(spark, model):
    assert sample_segmentations(documents(spark, []), model).isEmpty()
