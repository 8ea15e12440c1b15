"""Tests of the string kernel against its definition and of the classifier on held-out texts.

The toxic sentences and their obfuscated variants are synthetic test data.
"""

import math
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from marketloom.llm import sentence_svm, toxicity
from marketloom.llm.queries import toxicity_scores
from marketloom.llm.string_kernel import DECAY, SPAN, LandmarkKernel
from marketloom.llm.toxicity import fit_toxicity_model, score_toxicity
from marketloom.session import create_small_df
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

INSULTS = ["idiot", "stupid", "worthless", "moron"]


def around(seed: object, phrase: str) -> str:
    return f"{generate_text(seed, 30)} {phrase} {generate_text((seed, 1), 30)}"


def labels(spark, rows):
    return create_small_df(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        (n, around(n, INSULTS[n // 3 % 4] if n % 3 == 0 else "friend"))
        for n in range(300)
    ]
    label_rows = [(n, int(n % 3 == 0)) for n in range(300)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (9000, 1),
    ]
    return with_conflicting_columns(
        documents(spark, rows + make_edge_case_rows())
    ), labels(spark, label_rows)


@pytest.fixture(scope="module")
def model(training):
    return fit_toxicity_model(*training)


def test_kernel_equals_squared_cosine_of_weighted_subsequences():
    def vectorize(word: str) -> Counter:
        weights = Counter()
        for positions in combinations(range(len(word) + 2), 3):
            if (span := positions[2] - positions[0] + 1) <= SPAN:
                weights[tuple(f" {word} "[n] for n in positions)] += DECAY ** (span - 3)
        return weights

    def dot(left: str, right: str) -> float:
        return sum(
            weight * vectorize(right)[key] for key, weight in vectorize(left).items()
        )

    words = ["idiot", "idxiot", "a", "banana", "éléphant"]
    expected = [
        [dot(a, b) ** 2 / dot(a, a) / dot(b, b) for b in words[:4]] for a in words
    ]
    actual = LandmarkKernel(pa.array(words[:4])).times(
        pa.array([*words, ""]), np.eye(4)
    )
    assert actual == pytest.approx(np.array([*expected, [0] * 4]))


def test_detects_obfuscated_insults(model):
    obfuscated = ["IDIOT!!", "i d i o t", "s.t.u.p.i.d", "m0r0n"]
    obfuscated += ["worthlesss", "stuupid", "worthxless"]
    benign = ["friend", "idea", "studio", "word", "more"]
    scores = model.scorer()(
        pa.array([around(word, word) for word in obfuscated + benign])
    )
    assert scores[:4].min() >= 0.7
    assert scores[: len(obfuscated)].min() > 0.3 > scores[len(obfuscated) :].max()


def test_scores_edge_cases_and_detects_insult_at_end_of_long_text(spark, model):
    rows = [*make_edge_case_rows(), (1, generate_text("end", 30_000) + ". idiot.")]
    scores = score_toxicity(
        with_conflicting_columns(documents(spark, rows)), model
    ).collect()
    assert Counter(row.doc_id for row in scores) == Counter(n for n, _ in rows)
    assert [row.doc_id for row in scores if row.score >= 0.7] == [1]
    assert {row.score for row in scores if row.doc_id in (9000, 9001, 9002)} == {0}
    assert model.scorer()(pa.array([None], pa.string())).tolist() == [0]


def test_training_sample_respects_byte_limit_per_class(training, monkeypatch):
    monkeypatch.setattr(toxicity, "train", lambda texts, toxic, *_: (texts, toxic))
    texts, toxic = fit_toxicity_model(*training, sample_bytes=10_000)
    for class_mask in (toxic, ~toxic):
        assert (
            5_000
            < sum(len(text.encode()) for text in texts.filter(class_mask).to_pylist())
            < 10_000
        )


def test_sentence_limit_can_be_set_or_disabled(training, monkeypatch):
    original_fit = sentence_svm._squared_hinge
    toxic_sentence_counts = []

    def counting_fit(features, positive):
        toxic_sentence_counts.append(positive.sum())
        return original_fit(features, positive)

    monkeypatch.setattr(sentence_svm, "_squared_hinge", counting_fit)
    for limit in (20, None):
        fit_toxicity_model(*training, sentences_per_class=limit)
    assert (
        toxic_sentence_counts[:2] == [20, 20] and min(toxic_sentence_counts[2:]) >= 100
    )


def test_scores_are_constant_when_a_class_is_missing(spark):
    docs = documents(spark, [(1, "some words"), (2, "idiot")])
    for label_rows, expected_score in (([], 1 / 2), ([(1, 0)], 1 / 3)):
        scores = score_toxicity(
            docs, fit_toxicity_model(docs, labels(spark, label_rows))
        ).collect()
        assert all(math.isclose(row.score, expected_score) for row in scores)
    empty_df = documents(spark, [])
    assert score_toxicity(
        empty_df, fit_toxicity_model(empty_df, labels(spark, []))
    ).isEmpty()


def test_predicts_held_out_labels_without_leakage(spark, sample, tmp_path):
    ground_truth = pq.read_table(f"{sample}/labels.parquet").to_pandas()
    held_out = ground_truth.doc_id.map(lambda n: zlib.crc32(str(n).encode()) % 3 == 1)
    scores = toxicity_scores(spark, sample).orderBy("doc_id").toPandas()
    labeled_scores = scores.merge(ground_truth[held_out])
    assert labeled_scores.held_out.all()
    assert labeled_scores.predicted[labeled_scores.toxic == 1].mean() >= 0.75
    assert labeled_scores.predicted[labeled_scores.toxic == 0].mean() <= 0.03

    (tmp_path / "documents.parquet").symlink_to(f"{sample}/documents.parquet")
    ground_truth.assign(toxic=ground_truth.toxic.mask(held_out, 1)).to_parquet(
        tmp_path / "labels.parquet"
    )
    assert (
        toxicity_scores(spark, str(tmp_path))
        .orderBy("doc_id")
        .toPandas()
        .equals(scores)
    )
