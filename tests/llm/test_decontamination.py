"""Test benchmark contamination detection against its SQL definition, using synthetic data."""

import pytest

from marketloom.llm import decontamination
from marketloom.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
)
from marketloom.llm.queries import benchmark_leaks
from marketloom.session import create_small_df
from tests.llm.corpus import (
    assert_matches_definition,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)

QUESTION = "one two three four five six seven eight nine ten eleven twelve"
ITEMS = [
    (2, QUESTION),
    (10, QUESTION),
    (10, QUESTION),
    (3, "Émile Zola"),
    (4, "la " * 12),
    (5, None),
    (6, "?!"),
    (7, "solo"),
    (8, "a b c d e f g"),
    (None, "nameless item"),
    (9, " ".join(generate_text("long", 40_000, per_line=50).split()[-15:])),
]
TEXTS = [
    f"Before: {QUESTION.upper().replace(' ', ',_')}!",
    "two three four five six seven eight nine ten",
    "three four five six seven eight nine ten eleven twelve and solo, solo",
    "five four three two one ten nine eight seven six",
    "Émile ZOLA",
    "émile zola",
    "la " * 9,
    "la " * 25,
    "x a b c d e f g x a b c d e f",
    "a nameless item",
]


def items(spark, rows):
    return with_conflicting_columns(
        create_small_df(spark, rows, "item_id long, text string")
    )


def test_leaks_match_sql_definition_on_sample(spark, sample):
    assert_matches_definition(benchmark_leaks(spark, sample), "benchmark_leaks", sample)


@pytest.mark.parametrize("shingles_per_scan", [1000, 15])
def test_leaks_match_sql_definition_on_edge_cases(
    spark, tmp_path, monkeypatch, shingles_per_scan
):
    monkeypatch.setattr(decontamination, "SHINGLES_PER_SCAN", shingles_per_scan)
    data_dir = write_corpus(
        tmp_path, [*enumerate(TEXTS), (0, TEXTS[0]), *make_edge_case_rows()], ITEMS
    )
    assert_matches_definition(
        benchmark_leaks(spark, data_dir), "benchmark_leaks", data_dir
    )


def test_lower_threshold_matches_despite_changed_word(spark):
    texts = [QUESTION.replace("five", "5"), "x " + QUESTION.replace("e ", " ")]
    fuzzy_config = MatchConfig(window=12, shingle=2, min_percent=80)
    leaks_df = find_contamination(
        documents(spark, list(enumerate(texts))), items(spark, ITEMS[:1]), fuzzy_config
    )
    actual = leaks_df.orderBy("doc_id").select("spans", "item_ids").collect()
    assert actual == [([(0, 12)], [2]), ([], [])]


def test_clean_documents_keep_all_columns(spark):
    docs_df = with_conflicting_columns(
        documents(spark, [(1, QUESTION), (1, "clean"), (None, None)])
    )
    clean_df = drop_contaminated(docs_df, items(spark, ITEMS))
    assert sorted(clean_df.collect(), key=str) == sorted(docs_df.collect()[1:], key=str)


def test_handles_empty_input(spark):
    assert find_contamination(documents(spark, []), items(spark, ITEMS)).isEmpty()
    [row] = find_contamination(
        documents(spark, [(1, QUESTION)]), items(spark, [])
    ).collect()
    assert row[2:] == (12, [], [])
