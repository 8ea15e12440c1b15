"""Test helpers for locating sample data, writing small tables and comparing results."""

import hashlib
import math
import os
import re
import textwrap
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from marketloom.sources import schema
from marketloom.sources.files import VersionedFolder
from marketloom.sources.marketplace import table_path
from marketloom.sources.schema import Table
from marketloom.sql_definitions import load_definition, inline_dependencies

ALL_TABLES = (*schema.TABLES, schema.ORDER_UPDATES, schema.CSV_RECORDS)

_SPARK_TO_ARROW_TYPES = {
    schema.TEXT: pa.string(),
    schema.SMALLINT: pa.int16(),
    schema.INT: pa.int32(),
    schema.BIGINT: pa.int64(),
    schema.DOUBLE: pa.float64(),
    schema.MONEY: pa.decimal128(12, 2),
    schema.TIMESTAMP: pa.timestamp("us"),
}
_SQL_TO_SPARK_TYPES = {
    "varchar": schema.TEXT,
    "integer": schema.INT,
    "timestamp": schema.TIMESTAMP,
}
_TYPE_CONVERTERS = {
    schema.MONEY: lambda value: Decimal(str(value)),
    schema.TIMESTAMP: lambda value: datetime.fromisoformat(str(value)),
}


def get_sample_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def make_arrow_table(table: Table, rows: Sequence[Sequence]) -> pa.Table:
    """Build an Arrow table from rows whose values follow the table's column order.

    Short rows are padded with nulls, and timestamps may be given as strings.
    """
    columns = {}
    for n, field in enumerate(table.fields):
        convert = _TYPE_CONVERTERS.get(field.type, lambda value: value)
        values = [
            None if n >= len(row) or row[n] is None else convert(row[n]) for row in rows
        ]
        columns[field.name] = pa.array(values, _SPARK_TO_ARROW_TYPES[field.type])
    return pa.table(columns)


def make_dataframe(
    spark: SparkSession, table: Table, rows: Sequence[Sequence]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), table.ddl)


def write_tables(output_dir: Path, rows: Mapping[str, Sequence[Sequence]]) -> str:
    """Write every table as Parquet. Tables missing from `rows` are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for table in ALL_TABLES:
        arrow_table = make_arrow_table(table, rows.get(table.name, []))
        pq.write_table(arrow_table, output_dir / f"{table.name}.parquet")
    return str(output_dir)


def make_shop_with_hashed_ids(num_buyers: int) -> dict[str, list[tuple]]:
    """Generate synthetic buyers with one order each, using MD5 hex digests as IDs."""
    ids = [
        [hashlib.md5(f"{k}{n}".encode()).hexdigest() for k in "ocb"]
        for n in range(num_buyers)
    ]
    return {
        "customers": [(customer_id, buyer_id) for _, customer_id, buyer_id in ids],
        "shop_orders": [
            (*keys, "delivered", "2023-05-01 10:00:00") for *keys, _ in ids
        ],
    }


def copy_with_updates(source: str, target: Path, *updates: str) -> str:
    """Copy the tables with SQL `updates` applied, reordering rows and using small row groups."""
    with duckdb.connect() as connection:
        for table in ALL_TABLES:
            connection.execute(
                f"CREATE TABLE {table.name} AS FROM '{table_path(source, table)}'"
            )
        for update in updates:
            connection.execute(update)
        for table in ALL_TABLES:
            query, path = f"FROM {table.name} ORDER BY md5(rowid::TEXT)", table_path(
                target, table
            )
            connection.execute(f"COPY ({query}) TO '{path}' (ROW_GROUP_SIZE 2048)")
    return str(target)


def format_csv_record(values: Sequence) -> str:
    """Format values as one CSV record, quoting fields only when necessary."""

    def format_field(value) -> str:
        if value is None:
            return ""
        text = str(value)
        skip_quoting = text and not set(text) & set('",\r\n')
        return text if skip_quoting else '"' + text.replace('"', '""') + '"'

    return ",".join(map(format_field, values))


def format_csv_records(table: Table, rows: Sequence[Sequence | str]) -> list[str]:
    """Return a CSV header and one record per row. String rows are passed through unchanged."""
    num_columns = len(table.fields)
    records = [
        (
            row
            if isinstance(row, str)
            else format_csv_record([*row, *[None] * (num_columns - len(row))])
        )
        for row in rows
    ]
    return [",".join(table.columns), *records]


def split_csv_records(
    lines: Sequence[str], table: Table
) -> Iterator[tuple[int, str, bool]]:
    """Yield (start line index, text, well-formed flag) for each CSV record.

    A record is the shortest well-formed sequence of lines, or a single line if there is none.
    """
    field_pattern = r'(?:"(?:[^"]|"")*+"|[^",\n]*+)'
    record_pattern = re.compile(",".join([field_pattern] * len(table.fields)) + "\n")
    text = "".join(line + "\n" for line in lines)
    start_line = 0
    offset = 0
    while start_line < len(lines):
        match = record_pattern.match(text, offset)
        record = match[0][:-1] if match else lines[start_line]
        yield start_line, record, bool(match)
        start_line = start_line + record.count("\n") + 1
        offset = offset + len(record) + 1


def write_csv_files(
    output_dir: Path, rows: Mapping[str, Sequence[Sequence | str]]
) -> str:
    """Write one CSV file per table. Tables missing from `rows` get a header-only file."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for table in schema.TABLES:
        lines = format_csv_records(table, rows.get(table.name, []))
        (output_dir / f"{table.name}.csv").write_bytes("\n".join([*lines, ""]).encode())
    return str(output_dir)


def read_rows(data_dir: str, table: Table) -> list[tuple]:
    records = pq.read_table(f"{data_dir}/{table.name}.parquet").to_pylist()
    return [tuple(record.values()) for record in records]


def run_sql(statement: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB statement over `data_dir` and return its (column, Spark type) pairs and rows."""
    with duckdb.connect() as connection:
        for table in ALL_TABLES:
            path = Path(data_dir, f"{table.name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table.name} AS FROM read_parquet('{files}')"
                )
        result = connection.sql(statement)
        types = [
            _SQL_TO_SPARK_TYPES.get(name, name)
            for name in (str(t).lower() for t in result.types)
        ]
        return list(zip(result.columns, types)), result.fetchall()


def run_sql_definition(name: str, data_dir: str) -> list[dict]:
    """Run one of the library's SQL definitions and return its rows as dicts."""
    columns, rows = run_sql(load_definition(name), data_dir)
    column_names = [name for name, _ in columns]
    return [dict(zip(column_names, row)) for row in rows]


def select(statement: str, data_dir: str) -> list[tuple]:
    """Return the rows of a DuckDB statement, which may reference the library's SQL definitions."""
    return run_sql(inline_dependencies(textwrap.dedent(statement)), data_dir)[1]


def assert_same_rows(
    actual: Iterable, expected: Iterable, ordered: bool = False
) -> None:
    """Assert that rows are equal, allowing a small tolerance for floating-point values."""

    def sort_key(row: tuple) -> list[str]:
        return [
            f"{value + 0.0:.7e}" if isinstance(value, float) else repr(value)
            for value in row
        ]

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-14)
        return left == right

    actual, expected = [tuple(row) for row in actual], [tuple(row) for row in expected]
    if not ordered:
        actual, expected = sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(
    result: DataFrame, name: str, data_dir: str, ordered: bool = False
) -> None:
    columns, rows = run_sql(load_definition(name), data_dir)
    assert result.dtypes == columns
    assert_same_rows(result.collect(), rows, ordered)


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def traffic(spark: SparkSession) -> Iterator[Counter]:
    """Sum the shuffle write and output metrics of the Spark stages run in the block.

    The yielded counter is only populated once the block exits.
    """
    jvm_context = spark.sparkContext._jsc.sc()
    metrics = Counter()
    status_store = jvm_context.statusStore()

    def run_marker_stage() -> int:
        spark.range(0, 1, 1, 1).collect()
        jvm_context.listenerBus().waitUntilEmpty()
        return status_store.jobsList(None).head().stageIds().head()

    first_stage_id = run_marker_stage()
    yield metrics
    for stage in map(
        status_store.lastStageAttempt, range(first_stage_id, run_marker_stage())
    ):
        for name in ("shuffleWriteBytes", "shuffleWriteRecords", "outputBytes"):
            metrics[name] += getattr(stage, name)()


def get_parquet_codecs(root_dir: Path) -> set[str]:
    """Return the compression codecs used by the Parquet files under `root_dir`."""
    footers = [pq.read_metadata(path) for path in root_dir.rglob("part-*.parquet")]
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_row_groups
    }


class Stopped(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stopping_at(folder_name: str, number: int | None = None) -> Iterator[None]:
    """Simulate a crash after a version of the named folder is written but before its commit."""
    original_replacing = VersionedFolder.replacing

    @contextmanager
    def fail_before_commit(folder: VersionedFolder, *args, **kwargs) -> Iterator[str]:
        with original_replacing(folder, *args, **kwargs) as path:
            yield path
            written_version = int(Path(path).name.split("-")[0])
            if Path(folder.root).name == folder_name and number in (
                None,
                written_version,
            ):
                raise Stopped

    with mock.patch.object(VersionedFolder, "replacing", fail_before_commit):
        yield
