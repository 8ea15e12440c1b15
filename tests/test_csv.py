"""Tests for reading and writing CSV. All malformed input here is synthetic."""

import gzip
import random
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import count, lit, right

from marketloom.ingest.records import (
    is_plain,
    validation_error_reason,
    parse_table_records,
    with_fields,
)
from marketloom.operators import windows
from marketloom.session import create_small_df
from marketloom.sources.csv_files import read_records, read_written_csv, write_csv
from marketloom.sources.schema import CSV_RECORDS, GEOLOCATION, PAYMENTS, REVIEWS, Table
from tests.support import (
    assert_same_rows,
    configured,
    make_dataframe,
    split_csv_records,
)

INVALID = object()

# Raw CSV fields and their expected parsed values, keyed by (table, column).
FIELD_PARSING_CASES = {
    (PAYMENTS, "payment_value"): {
        "": None,
        "1.005": Decimal("1.01"),
        '" -1.005 "': Decimal("-1.01"),
        "1.00499999999999999999999999999999999999999999": Decimal("1.00"),
        "+.5": Decimal("0.50"),
        "5.": Decimal(5),
        "1.5E2": Decimal(150),
        "1e-999999999": Decimal(0),
        "9999999999.994": Decimal("9999999999.99"),
        **dict.fromkeys(
            ["9999999999.995", "1e999999999", '"1,50"', "$5", '""', " ", "."], INVALID
        ),
    },
    (PAYMENTS, "payment_installments"): {
        " +007 ": 7,
        "-2147483648": -(2**31),
        **dict.fromkeys(["2147483648", "4.0", "1e2", "\t1", "٣", "0x1"], INVALID),
    },
    (REVIEWS, "review_score"): {"32767": 32767, "32768": INVALID},
    (GEOLOCATION, "geolocation_lat"): {
        "-2.5e-1": -0.25,
        **dict.fromkeys(["NaN", "Infinity", "1e999", "1d", "0x1p3"], INVALID),
    },
    (GEOLOCATION, "geolocation_state"): {
        "\U0001f600\U0001f600": "\U0001f600\U0001f600",
        '"a\r\n"': "a\n",
        '""""""': '""',
        **dict.fromkeys(["ABC", "AB ", '"A,B"'], INVALID),
    },
    (REVIEWS, "review_comment_message"): {
        "": None,
        '""': "",
        " NULL \\": " NULL \\",
        '"a, ""b""\rc\\"': 'a, "b"\nc\\',
        '"' + 'long ""text"", ' * 20_000 + '"': 'long "text", ' * 20_000,
    },
    (REVIEWS, "review_creation_date"): {
        " 2024-02-29 ": datetime(2024, 2, 29),
        "2023-03-26 02:30:00.000001": datetime(2023, 3, 26, 2, 30, 0, 1),
        **dict.fromkeys(
            ["2023", "2023-1-1", "2023-02-29", "0000-01-01", "now"], INVALID
        ),
        **{
            f"2023-01-01{time}": INVALID
            for time in ("T10:00:00", " 10:00", " 10:00:00Z")
        },
        **{
            f"2023-01-01 {time}": INVALID
            for time in ("24:00:00", "23:59:60", "10:00:00.1234567")
        },
    },
}


def records_of(spark, table: Table, texts):
    rows = [(n, "d", table.name, "f", n + 1, text) for n, text in enumerate(texts)]
    return make_dataframe(spark, CSV_RECORDS, rows)


@pytest.mark.parametrize(
    ("table", "column"),
    FIELD_PARSING_CASES,
    ids=[column for _, column in FIELD_PARSING_CASES],
)
def test_fields_are_parsed_strictly(spark, table, column):
    cases = FIELD_PARSING_CASES[table, column]
    texts = [
        ",".join(field if name == column else "" for name in table.columns)
        for field in cases
    ]
    rows = sorted(parse_table_records(records_of(spark, table, texts), table).collect())
    assert [row[column] if row.readable else INVALID for row in rows] == list(
        cases.values()
    )


def test_reports_first_validation_error_per_record(spark):
    expected_reasons = {
        "o,1,,,": None,
        '"",1,,,': None,
        ",1,,,": "null_required",
        ",x,,,": "bad_value",
        **dict.fromkeys(["", "o,1,,", "o,1,,,,", 'o,1,"a,,', 'o,1,a"b,,'], "malformed"),
        **dict.fromkeys(
            ['o,1,"a"b,,', 'o,1, "a",,', "o,1,a\nb,,", "o,1,,,\n"], "malformed"
        ),
    }
    validated_df = with_fields(records_of(spark, PAYMENTS, expected_reasons)).select(
        "record_text", validation_error_reason()
    )
    assert dict(validated_df.collect()) == expected_reasons


def test_fast_path_regex_accepts_exactly_the_dates_of_a_non_leap_year(spark):
    days = [f"2023-{month:02}-{day:02}" for month in range(14) for day in range(33)]
    matched_df = records_of(spark, REVIEWS, [f"r,o,,,,,{day}" for day in days]).filter(
        is_plain()
    )
    parsed_date = right("record_text", lit(10)).try_cast("date")
    assert matched_df.agg(count("*"), count(parsed_date)).first() == (365, 365)


def test_csv_round_trip_preserves_values(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        " a ",
        "NULL",
        "#",
        '"',
        '""',
        "a,b",
        "a\nb",
        "a\r\nb",
        "\r",
        "\\",
        "é",
    ]
    rows = [(text, Decimal("1234567890123456.70")) for text in texts] + [(None, None)]
    df = create_small_df(spark, rows, "text string, amount decimal(28,2)")
    write_csv(df, str(tmp_path / "out"))
    assert_same_rows(
        read_written_csv(spark, str(tmp_path / "out"), df.schema).collect(), rows
    )


def read_record_texts(spark, *paths) -> list[tuple[int, str]]:
    records_df = read_records(spark, {"reviews": [str(path) for path in paths]})
    return [
        (row.record_no, row.record_text)
        for row in records_df.orderBy("record_id").collect()
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reads_multiline_records_across_file_splits(spark, tmp_path, line_end):
    records = ["header", "", 'a,,,,,,"' + "long\n" * 120 + '"']
    records += ['a,,,,,"b\n\n""c""\nd","e\nf"', "plain,record", '"quoted ""x"""'] * 20
    path = tmp_path / "odd [name].csv"
    path.write_bytes("\n".join(records).replace("\n", line_end).encode())

    with configured(spark, {"spark.sql.files.maxPartitionBytes": 200}):
        actual = read_record_texts(spark, path)
    start_lines = [
        sum(text.count("\n") + 1 for text in records[:n]) for n in range(len(records))
    ]
    assert actual == list(zip(start_lines, records))


def test_unclosed_quote_does_not_consume_later_lines_or_files(spark, tmp_path):
    first_path = tmp_path / "1.csv"
    second_path = tmp_path / "2.csv.gz"
    first_path.write_text('header\n"cut off\nnext\n')
    second_path.write_bytes(gzip.compress(b'header\n"a\nb",,,,,,\n'))
    expected = [
        (0, "header"),
        (1, '"cut off'),
        (2, "next"),
        (0, "header"),
        (1, '"a\nb",,,,,,'),
    ]
    assert read_record_texts(spark, first_path, second_path) == expected


def test_stray_quotes_do_not_merge_lines_and_valid_records_have_no_length_limit(
    spark, tmp_path
):
    records = ["header", '"a', "b", "c", 'd"', 'r,o,,,"' + "\n" * 1_000_001 + '",,']
    (tmp_path / "1.csv").write_text("\n".join(records))
    assert read_record_texts(spark, tmp_path / "1.csv") == list(enumerate(records))


@pytest.mark.parametrize("task_rows", [1, 100_000])
def test_record_is_shortest_well_formed_line_sequence(
    spark, tmp_path, monkeypatch, task_rows
):
    monkeypatch.setattr(windows, "TASK_ROWS", task_rows)
    fragments = [
        ',,,"',
        '",,,',
        ',,,",,,',
        ',,,",,,',
        '"',
        "x",
        "",
        '","',
        '""',
        ',,,,,,"a"',
        'a"b',
    ]
    lines = random.Random(4).choices(fragments, k=1500) + [',,,",,,'] * 41
    (tmp_path / "1.csv").write_text("\n".join([',,,"', '",,,', *lines]))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": 1000}):
        actual = read_record_texts(spark, tmp_path / "1.csv")
    expected = split_csv_records(['",,,', *lines], REVIEWS)
    assert actual == [(0, ',,,"'), *((start + 1, text) for start, text, _ in expected)]
