"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from marketloom.session import create_small_df
from marketloom.sql_definitions import load_definition
from tests.support import assert_same_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "block copies count digest doc dropped_lines group kept line lines n_words numbers position "
    "row_digest score seed shingle start tokens toxic width words"
).split()

SYLLABLES = "ba de fi go hu ka le ni po ru sa te vo wé zü".split()


def generate_text(seed: object, n_words: int, per_line: int | None = None) -> str:
    """Generate sentences of synthetic words. Texts from different seeds share no long passages."""
    rng = random.Random(str(seed))
    text = ""
    for n in range(1, n_words + 1):
        text += "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
        text += "." * (rng.random() < 0.12) + (
            "\n" if per_line and n % per_line == 0 else " "
        )
    return text[:-1]


def mutate_text(text: str, seed: object, n_edits: int) -> str:
    """Return `text` with random word substitutions, insertions and deletions."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [
            generate_text(rng.random(), 1)
        ] * rng.randint(0, 1)
    return " ".join(words)


def make_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return (id, text) rows with nulls, blanks, very long texts, and duplicate rows and IDs."""
    texts = [
        None,
        "",
        " \t\n\r\x0b\x0c",
        "one",
        "É é x y \U0001f600 \x00",
        "x" * 20_000,
    ]
    texts += [
        generate_text("long", 40_000, per_line=50),
        generate_text("twin", 30),
        generate_text("twin", 30),
    ]
    rows = list(enumerate(texts, first_id))
    id_edge_cases = [
        (rows[3][0], generate_text("same id", 25)),
        (None, generate_text("no id", 25)),
    ]
    return [*rows, rows[-1], rows[0], *id_edge_cases]


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a documents DataFrame with two partitions. Rows may omit the language and source."""
    return create_small_df(
        spark, _fill_default_fields(rows), DOCUMENTS_SCHEMA
    ).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("in the way")))


def write_corpus(
    folder: Path, document_rows: Sequence[tuple], benchmark_rows: Sequence[tuple] = ()
) -> str:
    """Write the documents and benchmark items to `folder` as Parquet and return its path."""
    for name, ddl, rows in (
        ("documents", DOCUMENTS_SCHEMA, _fill_default_fields(document_rows)),
        ("benchmark", "item_id long, text string", benchmark_rows),
    ):
        fields = (field.replace("long", "int64").split() for field in ddl.split(", "))
        schema = pa.schema(map(tuple, fields))
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def assert_matches_definition(result_df: DataFrame, name: str, data_dir: str) -> None:
    """Assert that `result_df` matches the SQL definition `name` on the columns the SQL returns."""
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        expected = connection.sql(load_definition(name))
        assert_same_rows(
            result_df.select(expected.columns).collect(), expected.fetchall()
        )


def _fill_default_fields(rows: Sequence[tuple]) -> list[tuple]:
    return [(*row, "xx", "web")[:4] + (row[1] and len(row[1]) or 0,) for row in rows]
