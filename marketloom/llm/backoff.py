"""Language-model scoring with stupid backoff (Brants, Popat, Xu, Och and Dean, 2007).

A word's score is the count of the longest known n-gram ending in it, divided by the count of that
n-gram's context and multiplied by a fixed factor per backoff step. The model is just a count table,
so it is never collected to the driver: `key_counts` joins it to the documents' n-grams.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide

from marketloom.llm.arrays import (
    GOLDEN_GAMMA,
    Words,
    to_list_array,
    mix64,
    sum_by_group,
)
from marketloom.llm.frames import expand_duplicates
from marketloom.llm.key_counts import KeyOccurrences, build_count_table, join_counts

# Estimated distinct n-grams in a block, per byte of text and per n-gram order.
NGRAMS_PER_BYTE = 0.1

SCORES_SCHEMA = "doc_id long, copies long, n_words long, log10_score double, words_by_order array<long>"


@dataclass
class Ngrams(KeyOccurrences):
    """The n-grams of `words`, grouped by order. Order 0 has one empty n-gram per word."""

    words: Words


def score_documents(
    docs: DataFrame, model: DataFrame | None = None, order: int = 3, factor: float = 0.4
) -> DataFrame:
    """Score `docs` (`doc_id`, `text`) against a `model` built by `count_ngrams`.

    Without a `model`, scoring is leave-one-out: each document uses the counts from all other rows
    of `docs`, so it cannot inflate its own score, although its duplicates can. Texts are split on
    ASCII whitespace and only A-Z are lowercased. The first words of a text use the available
    context with no backoff penalty. An unknown word backs off once more, to 1 / (total words + 1).

    Returns `doc_id`, `n_words`, the summed `log10_score`, `perplexity` and `words_by_order`, which
    counts the words scored as unknown, as unigrams, as bigrams and so on. Null and empty texts
    score 0 with null perplexity. Duplicate rows get equal scores, and empty input returns no rows.
    """
    if order < 1 or not 0 < factor <= 1:
        raise ValueError(
            "The order must be positive and the factor above 0 and at most 1"
        )
    score_fn = partial(
        _compute_scores, order=order, factor=factor, leave_own_out=model is None
    )
    extract_fn = partial(_extract_ngrams, order=order)
    scores = join_counts(
        docs, extract_fn, NGRAMS_PER_BYTE * order, score_fn, SCORES_SCHEMA, model
    )
    perplexity = F.pow(10, -try_divide("log10_score", "n_words"))
    return expand_duplicates(scores).withColumn("perplexity", perplexity)


def count_ngrams(docs: DataFrame, order: int = 3) -> DataFrame:
    """Build a model from `docs`: the `count` of each n-gram up to `order`, by hash (`key`)."""
    return build_count_table(docs, partial(_extract_ngrams, order=order))


def _extract_ngrams(texts: pa.Array, order: int) -> Ngrams:
    words = Words(pc.ascii_lower(texts))
    positions = words.positions()
    doc_indices = words.owner.astype(np.int32)
    hashes = [np.zeros(len(doc_indices), np.uint64)]
    indices_by_order = [doc_indices]
    for context_length, window_hashes in enumerate(words.windows(order)):
        has_full_context = positions >= context_length
        hashes.append(window_hashes[has_full_context])
        indices_by_order.append(doc_indices[has_full_context])
    return Ngrams(np.concatenate(hashes), np.concatenate(indices_by_order), words)


def _compute_scores(
    block: pa.RecordBatch,
    ngrams: Ngrams,
    counts: np.ndarray,
    order: int,
    factor: float,
    leave_own_out: bool,
) -> pa.Table:
    words, num_docs = ngrams.words, len(block)
    positions = words.positions()
    start = len(words.owner)
    context_counts = counts[:start] - leave_own_out * words.counts[words.owner]
    ratio = 1 / (context_counts + 1)
    used_order = np.zeros(start, np.int64)
    for length in range(1, order + 1):
        ends = np.flatnonzero(positions >= length - 1)
        segment = slice(start, start + len(ends))
        in_doc_counts = (
            _count_within_document(ngrams.hashes[segment], ngrams.owner[segment])
            if leave_own_out
            else 0
        )
        ngram_counts = np.zeros(len(positions), np.int64)
        ngram_counts[ends] = counts[segment] - in_doc_counts
        is_known = (ngram_counts > 0) & (ngram_counts <= context_counts)
        np.divide(ngram_counts, context_counts, out=ratio, where=is_known)
        used_order[is_known] = length
        context_counts = np.roll(ngram_counts, 1)
        start = segment.stop

    backoffs = np.minimum(positions + 1, order) - used_order
    scores = np.log10(ratio) + backoffs * np.log10(factor)
    by_order = sum_by_group(
        words.owner * (order + 1) + used_order, None, num_docs * (order + 1)
    )
    return pa.table(
        {
            "doc_id": block["doc_id"].cast(pa.int64()),
            "copies": block["copies"],
            "n_words": words.counts,
            "log10_score": np.bincount(words.owner, scores, num_docs).astype(float),
            "words_by_order": to_list_array(by_order, np.full(num_docs, order + 1)),
        }
    )


def _count_within_document(hashes: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
    """Return the frequency of each n-gram within its own document."""
    doc_ngram_keys = mix64(hashes) + doc_indices.astype(np.uint64) * GOLDEN_GAMMA
    _, inverse, counts = np.unique(
        doc_ngram_keys, return_inverse=True, return_counts=True
    )
    return counts[inverse]
