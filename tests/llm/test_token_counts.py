"""Tests that token counts match the tokenizer library and are cached, using synthetic documents."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import trim

from marketloom.llm.__main__ import main
from marketloom.llm.queries import COUNTING_TOKENIZER, SEGMENTING_TOKENIZER
from marketloom.llm.token_counts import count_tokens
from marketloom.llm.vocabularies import TokenizerFile
from marketloom.operators import joins
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    " ",
    "\x85",
    "é",
    "a",
    "'s",
    "1",
    "<|endoftext|>",
    "中",
]


@pytest.fixture(scope="module")
def tokenizer():
    return TokenizerFile.read(COUNTING_TOKENIZER)


@pytest.fixture(scope="module")
def plain_count(tokenizer):
    reference_tokenizer = tokenizers.Tokenizer.from_buffer(tokenizer.content)
    return lambda text: len(
        reference_tokenizer.encode(text or "", add_special_tokens=False)
    )


@pytest.fixture(scope="module")
def counter(tokenizer):
    return tokenizer.counter()


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_counting_matches_reference_tokenizer(counter, plain_count, texts):
    assert counter(pa.array(texts)).tolist() == list(map(plain_count, texts))


def test_cli_handles_edge_cases_and_flags_documents_over_token_limit(
    spark, plain_count, tmp_path
):
    rows = [*make_edge_case_rows(), (1, " a" * 512), (2, " a" * 513)]
    counts = [(n, len((text or "").encode()), plain_count(text)) for n, text in rows]
    expected = [(*row, row[2] > 512) for row in counts]
    main(
        [
            "token_counts",
            "--data",
            write_corpus(tmp_path, rows),
            "--output",
            f"{tmp_path}/counts",
        ]
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/counts").collect(), expected)


def test_cache_appends_only_distinct_misses(spark, tokenizer, tmp_path, monkeypatch):
    def get_counts(
        *texts: str | None, tokenizer_file: TokenizerFile = tokenizer
    ) -> list[int]:
        docs = with_conflicting_columns(documents(spark, list(enumerate(texts))))
        counts = count_tokens(docs, tokenizer_file, str(tmp_path), content=trim("text"))
        return [row.n_tokens for row in sorted(counts.collect())]

    assert get_counts() == []
    assert get_counts("a b", " a b ", None, "") == [2, 2, 0, 0]
    assert pq.read_table(tmp_path).num_rows == 2
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    assert get_counts("a b", "a b c") == [2, 3]
    assert pq.read_table(tmp_path).num_rows == 3

    cache_files = set(tmp_path.rglob("*"))
    assert get_counts("a b c") == [3] and set(tmp_path.rglob("*")) == cache_files

    other_tokenizer = TokenizerFile.read(SEGMENTING_TOKENIZER)
    reference_tokenizer = sentencepiece.SentencePieceProcessor(
        model_proto=other_tokenizer.content
    )
    assert get_counts("a b", "2027", tokenizer_file=other_tokenizer) == [
        len(ids) for ids in reference_tokenizer.encode(["a b", "2027"])
    ]
    assert pq.read_table(tmp_path).num_rows == 5
