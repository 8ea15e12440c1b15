"""Tests that only lines matching a recurring template are removed, using synthetic documents."""

import random

import pytest

from marketloom.llm import line_templates
from marketloom.llm.line_templates import (
    TemplateRules,
    drop_recurring_lines,
    find_recurring_lines,
)
from marketloom.operators import joins
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, configured, traffic

USER_NAMES = "ada bo cyd dee eli fay gus hal".split()


def page(n: int) -> tuple[list[str], list[str]]:
    """Return all lines of page `n` and the subset that is not boilerplate."""
    content = [
        generate_text(n, 30),
        "",
        f"Posted by {generate_text(n, 10)}",
        f"{n} {7 * n}",
    ]
    content += ["Seen in four texts only", "Seen in four texts only"] * (n < 4)
    boilerplate = [
        "Accept  all cookies\r" if n % 2 else " Accept all\tcookies",
        f"{n}: page {n}/99 served in {3 * n}ms",
        f"Posted by {USER_NAMES[n]} in the forum about {USER_NAMES[n // 2]} and not moderated yet",
    ]
    return [boilerplate[0], *content, *boilerplate[1:]], content


PAGES = [(n, "\n".join(page(n)[0])) for n in range(8)]
CLEANED_PAGES = [(n, "\n".join(page(n)[1])) for n in range(8)]
DUPLICATE_DOCS = [(100 + n, generate_text("copied", 90, per_line=20)) for n in range(9)]


def test_templates_generalize_masked_and_learned_variables(spark):
    docs = with_conflicting_columns(
        documents(spark, PAGES + PAGES[:1] + DUPLICATE_DOCS + make_edge_case_rows())
    )
    result = drop_recurring_lines(docs)
    assert result.columns == docs.columns
    rows = result.collect()
    assert_same_rows(
        [row[:2] for row in rows],
        CLEANED_PAGES + CLEANED_PAGES[:1] + DUPLICATE_DOCS + make_edge_case_rows(),
    )
    assert {row.doc_id: row.dropped_lines for row in rows}[7] == [0, 5, 6]
    assert {row.numbers for row in rows} == {"in the way"}


def test_keep_first_preserves_first_text_with_broadcast_disabled(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    docs = documents(
        spark, [*PAGES[::-1], (50, PAGES[0][1]), (51, "Accept all cookies")]
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        rows = (
            drop_recurring_lines(docs, keep_first=True)
            .select("doc_id", "text")
            .collect()
        )
    assert_same_rows(rows, [PAGES[0], *CLEANED_PAGES[1:], (50, PAGES[0][1]), (51, "")])


def test_reports_document_count_per_template(spark):
    lines = find_recurring_lines(documents(spark, PAGES)).collect()
    assert len({row.template for row in lines}) == 3
    assert [row.n_documents for row in lines] == [8] * 24


def make_templated_docs(template: str, doc_ids: range) -> list[tuple]:
    """Build documents with one unique line plus `template` filled with unique, digit-free words."""
    digits_to_letters = str.maketrans("0123456789", "abcdefghij")
    words = {
        n: [f"{n}x{slot}".translate(digits_to_letters) for slot in range(9)]
        for n in doc_ids
    }
    return [
        (n, f"{generate_text(n, 20)}\n{template.format(*words[n])}") for n in doc_ids
    ]


def dropped(spark, rows: list[tuple], **options) -> dict[int, list[int]]:
    cleaned = drop_recurring_lines(documents(spark, rows), **options).collect()
    return {row.doc_id: row.dropped_lines for row in cleaned if row.dropped_lines}


@pytest.mark.parametrize("common", [9, 90])
def test_detects_both_templates_with_shared_prefix(spark, common):
    rows = make_templated_docs(
        "This article was written in {} and never checked again", range(9)
    )
    rows += make_templated_docs(
        "This article was written by {} for our weekly newsletter", range(9, 9 + common)
    )
    unmatched_rows = [
        (500, "This article was written long before anyone had heard otherwise")
    ]
    assert dropped(spark, rows + unmatched_rows) == {n: [1] for n, _ in rows}


def test_long_passage_in_two_distinct_texts_counts_as_recurring(spark):
    passages = [generate_text("two", 51)] * 2 + [generate_text("three", 150)] * 3
    passages += [
        f"{generate_text('left', 30)} {name} {generate_text('right', 30)}"
        for name in USER_NAMES[:2]
    ]
    passages += [generate_text("short", 50)] * 4
    rows = [
        (n, f"{generate_text(n, 200)}\n{passage}") for n, passage in enumerate(passages)
    ]
    rows += [(100 + n, generate_text("copied", 90)) for n in range(6)]
    assert dropped(spark, rows) == {n: [1] for n in range(7)}


def test_detects_variables_throughout_line(spark):
    rows = make_templated_docs(
        "Posted by {} in the {} forum on {} and filed under {} today", range(9)
    )
    rows += make_templated_docs(
        "Six of {} ten {} tokens {} are {} fixed", range(10, 15)
    )
    below_threshold_rows = make_templated_docs(
        "Five of {} ten {} are {} fixed {} {}", range(20, 29)
    )
    assert dropped(spark, rows + below_threshold_rows) == {n: [1] for n, _ in rows}


def test_lower_min_agreeing_allows_variables_in_short_lines(spark):
    rows = make_templated_docs("Posted by {}", range(9))
    assert dropped(spark, rows, rules=TemplateRules(min_agreeing=2)) == {
        n: [1] for n, _ in rows
    }


def test_long_lines_are_not_shuffled_per_token(spark):
    rows = make_templated_docs(
        f"{generate_text('left', 500)} {{}} {generate_text('right', 499)}", range(40)
    )
    rows += [(100 + n, f"Same start {generate_text(n, 998)}") for n in range(40)]
    with traffic(spark) as metrics:
        assert dropped(spark, rows) == {n: [1] for n in range(40)}
    assert metrics["shuffleWriteRecords"] < 50 * len(rows)


@pytest.mark.parametrize("small_tokens", [0, 200], ids=["all large", "mixed"])
def test_large_and_small_leaves_produce_same_templates(
    spark, monkeypatch, small_tokens
):
    rng = random.Random(3)
    same_leaf_lines = [
        " ".join(["One leaf", *rng.choices(USER_NAMES[:3], k=8)]) for _ in range(30)
    ]
    docs = documents(spark, PAGES + PAGES[:1] + list(enumerate(same_leaf_lines, 100)))
    expected = find_recurring_lines(docs).collect()
    assert any(row.doc_id >= 100 for row in expected)
    monkeypatch.setattr(line_templates, "SMALL_LEAF_TOKENS", small_tokens)
    assert_same_rows(find_recurring_lines(docs).collect(), expected)


def test_empty_input(spark):
    assert drop_recurring_lines(documents(spark, [])).isEmpty()
