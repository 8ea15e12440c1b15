"""A sentence-level support vector machine (SVM) with a Nystroem-approximated string kernel.

The kernel between two sentences is the sum of the subsequence kernel over all their word pairs. A
sentence's margin is therefore a sum of per-word scores, and each word is compared only with the
landmarks, regardless of the training set size.

Labels are per text. Every sentence in a clean text is negative. In a toxic text, a sentence is
positive if it contains an indicative word or is flagged by an initial fit (Andrews, Tsochantaridis
and Hofmann, 2002). The other sentences are excluded, so mislabelled texts do not affect the fit.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketloom.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    chunk_by_size,
    sorted_distinct,
)
from marketloom.llm.memo import Memo
from marketloom.llm.sentences import Sentences
from marketloom.llm.string_kernel import LandmarkKernel

FIT_ITERATIONS = 2
COST = 1.0

# Prefix length used to match rare variants of the same insult.
STEM_LENGTH = 5

# A word is indicative of toxicity if at least this many toxic texts are attributed to it.
MIN_ATTRIBUTION = 1.0

# Margins are clipped to this range before computing a text's score.
MARGIN_RANGE = (-1.0, 1.5)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted sentence SVM with logistic calibration of text-level scores.

    A sentence's margin is `bias` plus the dot product of `weights` with its words' summed kernel
    values at the `landmarks`. A text's score is a logistic function of its two highest margins and
    its length, with coefficients `calibration`.
    """

    landmarks: list[str]
    weights: np.ndarray
    bias: float
    calibration: np.ndarray

    def scorer(self) -> Callable[[pa.Array], np.ndarray]:
        kernel = LandmarkKernel(pa.array(self.landmarks, pa.string()))
        word_scores = Memo(lambda words: kernel.times(words, self.weights))

        def score_texts(texts: pa.Array) -> np.ndarray:
            sentences = Sentences(texts)
            margins = sentences.sums(word_scores(sentences.vocabulary)) + self.bias
            probs = _sigmoid(
                _compute_calibration_features(sentences, margins) @ self.calibration
            )
            return probs * (sentences.counts > 0)

        return score_texts


def train(
    texts: pa.Array,
    toxic: np.ndarray,
    n_landmarks: int,
    sentences_per_class: int | None,
) -> ToxicityModel:
    """Fit a model to labelled `texts`, or return a constant model if either class has no words."""
    sentences = Sentences(texts)
    has_words = sentences.counts > 0
    if toxic[has_words].all() or not toxic[has_words].any():
        prior_log_odds = np.log((toxic.sum() + 1) / ((~toxic).sum() + 1))
        return ToxicityModel([], np.zeros(0), 0.0, np.array([prior_log_odds, 0, 0, 0]))

    rng = np.random.default_rng(0)
    stems = (
        pc.utf8_slice_codeunits(sentences.vocabulary, 0, STEM_LENGTH)
        .dictionary_encode()
        .indices
    )
    term_mappings = (np.arange(len(stems)), stems.to_numpy())
    attribution, purity = np.max(
        [_compute_word_attribution(sentences, toxic, kind) for kind in term_mappings],
        axis=0,
    )
    landmarks = sentences.vocabulary.take(
        _select_landmarks(sentences, attribution, n_landmarks, rng)
    )
    kernel = LandmarkKernel(landmarks)
    eigenvalues, eigenvectors = np.linalg.eigh(
        kernel.times(landmarks, np.eye(len(landmarks)))
    )
    projection = eigenvectors[:, eigenvalues > 1e-6] / np.sqrt(
        eigenvalues[eigenvalues > 1e-6]
    )

    in_toxic_text = toxic[sentences.owner]
    is_indicative = (purity >= purity.max() / 2) & (
        attribution >= min(MIN_ATTRIBUTION, attribution.max())
    )
    positives = np.flatnonzero(
        in_toxic_text & (sentences.sums(is_indicative.astype(int)) > 0)
    )
    negatives = rng.permutation(np.flatnonzero(~in_toxic_text))[:sentences_per_class]
    for _ in range(FIT_ITERATIONS):
        train_indices = np.concatenate(
            [rng.permutation(positives)[:sentences_per_class], negatives]
        )
        features = _compute_nystrom_features(
            sentences, train_indices, kernel, projection.astype(np.float32)
        )
        coefs, bias = _squared_hinge(features, in_toxic_text[train_indices])
        weights = projection @ coefs
        margins = sentences.sums(kernel.times(sentences.vocabulary, weights)) + bias
        positives = np.union1d(positives, np.flatnonzero(in_toxic_text & (margins > 0)))
        negatives = np.union1d(negatives, sentences.best(margins)[~toxic & has_words])
    calibration = _fit_logistic_regression(
        _compute_calibration_features(sentences, margins), toxic
    )
    return ToxicityModel(landmarks.to_pylist(), weights, bias, calibration)


def _compute_word_attribution(
    sentences: Sentences, toxic: np.ndarray, kind: np.ndarray
) -> np.ndarray:
    """Return each word's attribution (toxic texts explained) and purity (rarity in clean texts).

    `kind` maps each word to a term id, such as its stem's. Each toxic text distributes one unit of
    attribution among its terms, weighted by purity and current attribution. The words of a heavily
    duplicated text therefore split its contribution rather than each receiving all of it.
    """
    word_text_ids = np.repeat(sentences.owner, np.diff(sentences.offsets))
    n_terms = kind.max() + 1
    text_ids, term_ids = np.divmod(
        sorted_distinct(word_text_ids * n_terms + kind[sentences.codes]), n_terms
    )
    class_ratio = toxic[text_ids].sum() / (~toxic[text_ids]).sum()
    clean_counts = class_ratio * np.bincount(
        term_ids[~toxic[text_ids]], minlength=n_terms
    )
    text_ids, term_ids = text_ids[toxic[text_ids]], term_ids[toxic[text_ids]]
    toxic_counts = np.bincount(term_ids, minlength=n_terms)
    purity = toxic_counts / (toxic_counts + 4 * clean_counts + 3)
    attribution = np.ones(n_terms)
    for _ in range(3):
        weights = (purity**4 * np.sqrt(attribution))[term_ids]
        attribution = np.bincount(
            term_ids, weights / np.bincount(text_ids, weights)[text_ids], n_terms
        )
    in_toxic_text = (
        np.bincount(sentences.codes[toxic[word_text_ids]], minlength=len(kind)) > 0
    )
    return np.array([attribution[kind], purity[kind]]) * in_toxic_text


def _select_landmarks(
    sentences: Sentences, attribution: np.ndarray, count: int, rng: np.random.Generator
) -> np.ndarray:
    """Select the top words by attribution, sampling a quarter of `count` to represent the rest."""
    top_words = np.argsort(-attribution, kind="stable")[: count - count // 4]
    return np.union1d(top_words, rng.choice(sentences.codes, count // 4))


def _compute_nystrom_features(
    sentences: Sentences,
    indices: np.ndarray,
    kernel: LandmarkKernel,
    projection: np.ndarray,
) -> np.ndarray:
    """Compute Nystroem features for the sentences at `indices` by summing their word features."""
    lengths = np.diff(sentences.offsets)[indices]
    codes = sentences.codes[concat_ranges(sentences.offsets[indices], lengths)]
    unique_codes, inverse = np.unique(codes, return_inverse=True)
    word_features = kernel.times(sentences.vocabulary.take(unique_codes), projection)
    offsets = lengths_to_offsets(lengths)
    return np.concatenate(
        [
            np.add.reduceat(
                word_features[inverse[offsets[lo] : offsets[hi]]],
                offsets[lo:hi] - offsets[lo],
            )
            for lo, hi in chunk_by_size(lengths, 4096)
        ]
    )


def _squared_hinge(
    features: np.ndarray, positive: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM by Newton steps on the margin violators and return its weights and bias."""
    design_matrix = np.column_stack([features, np.ones(len(features), features.dtype)])
    labels, coefs = np.where(positive, 1.0, -1.0), np.zeros(design_matrix.shape[1])
    penalty = np.diag([*[1 / COST] * features.shape[1], 1e-6])

    def compute_slack(candidate: np.ndarray) -> np.ndarray:
        return np.maximum(
            1 - labels * (design_matrix @ candidate.astype(design_matrix.dtype)), 0
        )

    def compute_loss(candidate: np.ndarray) -> float:
        return (
            np.square(compute_slack(candidate)).sum() + candidate @ penalty @ candidate
        )

    while True:
        in_margin = compute_slack(coefs) > 0
        support = design_matrix[in_margin]
        newton_coefs = np.linalg.solve(
            support.T @ support + penalty, labels[in_margin] @ support
        )
        next_coefs = min(
            (coefs + (newton_coefs - coefs) / 2**n for n in range(6)), key=compute_loss
        )
        if compute_loss(next_coefs) > compute_loss(coefs) * (1 - 1e-4):
            return coefs[:-1], float(coefs[-1])
        coefs = next_coefs


def _compute_calibration_features(
    sentences: Sentences, margins: np.ndarray
) -> np.ndarray:
    """Return an intercept, the top two clipped margins and the log sentence count for each text."""
    clipped = np.append(np.clip(margins, *MARGIN_RANGE), MARGIN_RANGE[0])
    top_margins = [clipped[sentences.best(margins, rank)] for rank in range(2)]
    return np.column_stack(
        [np.ones(len(sentences.counts)), *top_margins, np.log1p(sentences.counts)]
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _fit_logistic_regression(features: np.ndarray, positive: np.ndarray) -> np.ndarray:
    """Fit an L2-regularised logistic regression with balanced class weights."""
    weights = 0.5 / np.where(positive, positive.mean(), 1 - positive.mean())
    penalty = np.diag([1e-3, 0.1, 1, 10])
    coefs = np.zeros(features.shape[1])
    for _ in range(25):
        probs = _sigmoid(features @ coefs)
        hessian = features.T * (weights * probs * (1 - probs)) @ features + penalty
        coefs += np.linalg.solve(
            hessian, weights * (positive - probs) @ features - penalty @ coefs
        )
    return coefs
