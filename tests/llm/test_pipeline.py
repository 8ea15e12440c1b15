"""Tests for each pipeline stage on a synthetic corpus with injected defects and edge cases."""

from collections import Counter

import pytest

import corpus_pipeline
from marketloom.llm.queries import SEGMENTING_TOKENIZER
from marketloom.llm.segmentation import decode
from marketloom.llm.vocabularies import TokenizerFile
from tests.llm.corpus import (
    documents,
    mutate_text,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import traffic

QUESTION = generate_text("question", 25)
FOOTER = "\nThanks for reading page {} of this site"


def test_pipeline_applies_all_stages(spark, tmp_path):
    clean_texts = {n: generate_text(n, 120, per_line=40) for n in range(80)}
    rows = [(n, text + FOOTER.format(n)) for n, text in clean_texts.items()]
    rows += [(100, "too short"), (101, generate_text("junk", 100).replace(" ", "### "))]
    rows += [(110 + n, rows[1][1]) for n in range(10)] + [
        (120, mutate_text(clean_texts[2], 1, 2))
    ]
    rows += [(130, f"{generate_text('leak', 60)} {QUESTION}")]
    samples = corpus_pipeline.run(spark, write_corpus(tmp_path, rows, [(1, QUESTION)]))

    model = TokenizerFile.read(SEGMENTING_TOKENIZER)
    actual = Counter(decode(samples, model).select("doc_id", "text").collect())
    assert actual == dict.fromkeys((clean_texts | dict(rows[:1])).items(), 2)


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("quality_rules", [9000, 9000, 9001, 9002, 9003, 9004, 9005]),
        ("line_dedup", []),
        ("near_duplicates", [9008, 9008]),
        ("decontamination", [None]),
    ],
)
def test_stage_handles_edge_cases_and_empty_input(spark, tmp_path, name, dropped):
    run_stage = dict(corpus_pipeline.STAGES)[name]
    data_dir = write_corpus(tmp_path, [], [(1, generate_text("no id", 25))])
    docs = documents(spark, make_edge_case_rows())
    result = run_stage(spark, with_conflicting_columns(docs), data_dir)
    assert result.dtypes == docs.dtypes
    input_counts = Counter(docs.collect())
    output_counts = Counter(result.collect())
    assert output_counts <= input_counts
    assert Counter(
        row.doc_id for row in (input_counts - output_counts).elements()
    ) == Counter(dropped)
    assert run_stage(spark, documents(spark, []), data_dir).isEmpty()


def test_encoding_stage_handles_edge_cases_and_empty_input(spark):
    _, encode = corpus_pipeline.STAGES[-1]
    samples = encode(
        spark, with_conflicting_columns(documents(spark, make_edge_case_rows())), ""
    ).collect()
    assert sum(row["sample"] == 0 and row.round_trip for row in samples) == len(
        make_edge_case_rows()
    )
    assert encode(spark, documents(spark, []), "").isEmpty()


def test_shuffle_stays_below_input_size_for_lines_sharing_only_a_prefix(spark):
    rows = [(n, f"Same start {generate_text(n, 2000)}") for n in range(60)]
    with traffic(spark) as metrics:
        cleaned = corpus_pipeline.strip_recurring_lines(
            spark, documents(spark, rows), ""
        ).collect()
    assert sorted(row[:2] for row in cleaned) == rows
    assert metrics["shuffleWriteBytes"] < sum(len(text.encode()) for _, text in rows)
