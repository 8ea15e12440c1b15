"""Tests for text statistics and per-group outlier detection, using synthetic text."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from marketloom.llm.quality import assess_quality, drop_low_quality
from marketloom.llm.queries import quality_verdicts, read
from marketloom.llm.robust_covariance import fit_robust_covariance
from marketloom.llm.text_statistics import text_statistics
from marketloom.session import create_small_df
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [
    "a ",
    "a ",
    "a ",
    "b ",
    "é#",
    "\n",
    "\r",
    "\x0b",
    " ",
    "<|>",
    "a b a b a b a b\n",
]


def plain_statistics(text: str | None) -> dict[str, int]:
    words = [word.decode() for word in (text or "").encode().split()]
    lines = [line for line in (text or "").split("\n") if line.encode().split()]
    ngrams = [tuple(words[n : n + 8]) for n in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        n + k
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_statistics_match_reference_implementation(texts):
    actual = text_statistics(pa.array(texts, pa.string()))
    for n, expected in enumerate(map(plain_statistics, texts)):
        assert {name: actual[name][n] for name in expected} == expected


def test_robust_covariance_tolerates_20_percent_outliers(spark):
    rng = np.random.default_rng(3)
    covariance = np.array([[1, 1.6], [1.6, 4]])
    inliers = rng.multivariate_normal([2, -1], covariance, 4000)
    contaminated = np.concatenate([inliers, rng.normal([9, -9], 0.3, (1000, 2))])
    rows = [
        (n, point)
        for n, group in enumerate((inliers, contaminated))
        for point in group.tolist()
    ]
    points = create_small_df(spark, rows, "group long, point array<double>").coalesce(2)
    for estimate in fit_robust_covariance(
        points, floors=[0.01, 0.01], support=0.7
    ).collect():
        whitening = np.reshape(estimate.whitening, (2, 2))
        assert estimate.centre == pytest.approx([2, -1], abs=0.15)
        scales = np.linalg.inv(whitening.T @ whitening) / covariance
        assert (
            scales == pytest.approx(scales.mean(), rel=0.15)
            and 0.85 < scales.mean() < 1.6
        )


def test_detects_outliers_per_group(spark):
    def make_table_text(seed: int) -> str:
        return generate_text(seed, 150).replace(" ", " | ")

    inliers = [(n, generate_text(n, 100 + n), None, "news") for n in range(200)]
    inliers += [(200 + n, make_table_text(n), None, None) for n in range(60)]
    inliers += [
        (300, generate_text("few", 80), None, "rare"),
        (301, generate_text("fewer", 80), "rare", "rare"),
    ]
    outliers = [(400 + n, make_table_text(-1), None, "news") for n in range(300)]
    outliers += [
        (800, generate_text(800, 150), None, None),
        (801, generate_text(801, 150).upper(), "rare", "rare"),
    ]
    docs = with_conflicting_columns(
        documents(spark, inliers + outliers + [(0, "too short")])
    )
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    assert sorted(row[:4] for row in filtered_df.collect()) == inliers


def test_edge_cases_in_corpus_too_small_for_outlier_detection(spark):
    rows = make_edge_case_rows() + [
        (1, generate_text(1, 20)),
        (2, generate_text(2, 19)),
        (3, generate_text(3, 9) + " a" * 16),
    ]
    verdicts = assess_quality(documents(spark, rows)).collect()
    assert len(verdicts) == len(rows)
    assert all(row.distance is None and row.kept != row.base_failed for row in verdicts)
    retained_counts = Counter(row.doc_id for row in verdicts if row.kept)
    assert retained_counts == {1: 1, 9003: 1, 9006: 1, 9007: 1, 9008: 2, None: 1}


def test_verdicts_match_sample_labels(spark, sample):
    labeled_df = quality_verdicts(spark, sample).join(
        read(spark, sample, "labels"), "doc_id"
    )
    confusion_matrix = Counter(
        (row.quality, row.kept)
        for row in labeled_df.filter("NOT base_failed").collect()
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]


def test_invalid_utf8_bytes_count_as_one_character_each(spark):
    # Inject a synthetic invalid UTF-8 byte.
    docs = documents(spark, [(1, "")]).withColumn(
        "text", lit(b"a\xff b").cast("string")
    )
    assert assess_quality(docs).select("n_words", "word_chars").collect() == [(2, 3)]


def test_empty_input(spark):
    assert assess_quality(documents(spark, [])).isEmpty()
