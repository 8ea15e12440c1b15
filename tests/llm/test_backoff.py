"""Test backoff scores against a recursive reference implementation, using synthetic documents."""

import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from marketloom.llm import frames, key_counts
from marketloom.llm.arrays import lengths_to_offsets
from marketloom.llm.backoff import count_ngrams, score_documents
from marketloom.session import shuffle_partitions
from tests.llm.corpus import (
    documents,
    mutate_text,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

ROWS = [(n, mutate_text(generate_text(n % 4, 40), n, n)) for n in range(30)]


def words_of(text: str | None) -> tuple:
    return tuple((text or "").encode().lower().split())


def counted(texts, order: int) -> Counter:
    counts = Counter()
    for words in map(words_of, texts):
        ends = range(1, len(words) + 1)
        counts.update(
            words[end - n : end] for end in ends for n in range(min(order, end) + 1)
        )
    return counts


def reference_score(
    text: str | None, counts: Counter, held_out_counts: Counter, order: int
) -> float:
    def score_ngram(ngram: tuple) -> float:
        if not ngram:
            return 1 / (counts[()] - held_out_counts[()] + 1)
        if ngram_count := counts[ngram] - held_out_counts[ngram]:
            return ngram_count / (counts[ngram[:-1]] - held_out_counts[ngram[:-1]])
        return 0.4 * score_ngram(ngram[1:])

    words = words_of(text)
    return sum(
        math.log10(score_ngram(words[max(0, n - order) : n]))
        for n in range(1, len(words) + 1)
    )


def assert_scores(result_df, expected: list[tuple]) -> None:
    rows = sorted(result_df.collect(), key=lambda row: str(row[:2]))
    expected = sorted(expected, key=lambda row: str(row[:2]))
    assert [row[:2] for row in rows] == [row[:2] for row in expected]
    for row, (_, n_words, score) in zip(rows, expected):
        assert (
            row.log10_score == pytest.approx(score)
            and sum(row.words_by_order) == n_words
        )
        assert row.perplexity == (
            pytest.approx(10 ** (-score / n_words)) if n_words else None
        )


@pytest.mark.parametrize("flood", [0, 300])
def test_leave_one_out_scores_match_reference(spark, monkeypatch, flood):
    monkeypatch.setattr(key_counts, "BLOCK_BYTES", 50_000)
    monkeypatch.setattr(key_counts, "KEYS_PER_PARTITION", 10_000)
    rows = ROWS + make_edge_case_rows() + ROWS[:1] * flood
    counts = counted([text for _, text in rows], 3)
    expected = [
        (
            doc_id,
            len(words_of(text)),
            reference_score(text, counts, counted([text], 3), 3),
        )
        for doc_id, text in rows
    ]
    assert_scores(
        score_documents(with_conflicting_columns(documents(spark, rows))), expected
    )


def test_scores_from_separate_corpus_match_hand_computed_values(spark):
    model = count_ngrams(
        documents(spark, [(1, "a b c"), (2, "A b d"), (3, "b c"), (4, None)])
    )
    [row] = score_documents(documents(spark, [(7, "a b c a b z")]), model).collect()
    word_scores = [2 / 8, 2 / 2, 1 / 2, 0.4**2 * 2 / 8, 0.4 * 2 / 2, 0.4**3 / 9]
    assert row.log10_score == pytest.approx(math.log10(math.prod(word_scores)))
    assert row.words_by_order == [1, 2, 2, 1]


@pytest.mark.parametrize("stored_model", [False, True])
def test_hot_key_is_aggregated_in_bounded_groups(spark, monkeypatch, stored_model):
    class BoundedPartitionCounts(key_counts._PartitionCounts):
        def __init__(self, entries):
            assert np.sum(entries["block"].to_numpy() != key_counts.NO_BLOCK) <= 3
            super().__init__(entries)

    def bounded_answer(entries):
        partition_counts = BoundedPartitionCounts(entries)
        return partition_counts.answers(partition_counts.sums)

    monkeypatch.setattr(key_counts, "_answer", bounded_answer)
    for name, value in {
        "BLOCK_BYTES": 500,
        "MIN_PARTITIONS": 4,
        "TEAM_BLOCKS": 3,
    }.items():
        monkeypatch.setattr(key_counts, name, value)
    rows = [(doc_id, f"the {text}") for doc_id, text in ROWS] + [(None, None)]
    docs_df = documents(spark, rows)
    counts = counted([text for _, text in rows], 3)
    held_out_counts = {
        text: Counter() if stored_model else counted([text], 3) for _, text in rows
    }
    assert_scores(
        score_documents(docs_df, count_ngrams(docs_df) if stored_model else None),
        [
            (
                doc_id,
                len(words_of(text)),
                reference_score(text, counts, held_out_counts[text], 3),
            )
            for doc_id, text in rows
        ],
    )


def test_scales_task_count_and_reuses_text_shuffle(spark, monkeypatch, capsys):
    expected = sorted(score_documents(documents(spark, ROWS)).collect())
    monkeypatch.setattr(key_counts, "BLOCK_BYTES", 500)
    monkeypatch.setattr(frames, "TASK_BYTES", 1000)
    scores_df = score_documents(documents(spark, ROWS))
    assert sorted(scores_df.collect()) == expected
    scores_df.explain()
    assert "ReusedExchange" in capsys.readouterr().out
    assert scores_df.select(
        spark_partition_id()
    ).distinct().count() > shuffle_partitions(spark)


def test_ngram_counts_match_reference(spark):
    actual = [
        row["count"] for row in count_ngrams(documents(spark, ROWS), order=4).collect()
    ]
    assert sorted(actual) == sorted(counted([text for _, text in ROWS], 4).values())


def test_handles_empty_input_and_blank_documents(spark):
    assert score_documents(documents(spark, [])).isEmpty()
    assert_scores(
        score_documents(documents(spark, [(1, None), (2, " ")])), [(1, 0, 0), (2, 0, 0)]
    )


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 2**64 - 1))))
def test_varint_encoding_round_trips(sequences):
    values = np.array(sum(sequences, []), np.uint64)
    offsets = lengths_to_offsets([len(seq) for seq in sequences])
    decoded, decoded_offsets = key_counts.decode_varints(
        key_counts.encode_varints(values, offsets)
    )
    assert (
        decoded.tolist() == values.tolist()
        and decoded_offsets.tolist() == offsets.tolist()
    )
