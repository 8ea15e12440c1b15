"""Read and write CSV files.

Quotes inside quoted fields are escaped by doubling. An unquoted empty field is null, and a quoted
empty field is an empty string.
"""

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_size,
    col,
    collect_list,
    collect_set,
    concat_ws,
    contains,
    count,
    count_if,
    explode,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    replace,
    sequence,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from marketloom.functions.csv_fields import split_fields
from marketloom.functions.numbers import zero_if_null
from marketloom.operators.joins import (
    broadcast_if_small,
    lookup,
    materialise_for_join,
    union_all,
)
from marketloom.operators.windows import window_for
from marketloom.sources.files import HIGH_COMPRESSION_CODEC, escape_glob
from marketloom.sources.schema import TABLES_BY_NAME
from marketloom.sources.workspace import checkpoint, stage

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

_FILE_KEY = ["table_name", "file_name"]
_SPLIT_KEY = [*_FILE_KEY, "split_start"]
_RECORD_COLUMNS = ["record_id", *_FILE_KEY, "record_no", "record_text"]


def write_csv(df: DataFrame, folder: str) -> None:
    """Write `df` as CSV files to a new folder, preserving any sort order across the files."""
    df.write.options(**CSV_OPTIONS).csv(folder)


def read_written_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the output of `write_csv`. External files need `read_records` and validation."""
    # Spark reads a quoted empty string as null unless `nullValue` is set to something else.
    options = {
        **CSV_OPTIONS,
        "multiLine": True,
        "lineSep": "\n",
        "nullValue": uuid.uuid4().hex,
    }
    return spark.read.schema(schema).options(**options).csv(folder, mode="FAILFAST")


def read_records(spark: SparkSession, files: Mapping[str, Sequence[str]]) -> DataFrame:
    """Split each table's CSV files into raw records, without validating their values.

    In multiline mode, Spark's CSV reader uses a single task per file. It also silently repairs
    malformed quoting. Reading lines instead keeps large files splittable and errors detectable.
    A record is the shortest sequence of lines that is well-formed for its table. Any other line
    becomes its own record, so a record truncated inside quotes does not corrupt the others.

    `record_id` increases across files, and `record_no` is the record's zero-based starting line.
    """
    lines = union_all(
        _read_lines(spark, table, paths) for table, paths in files.items()
    )
    lines = stage(lines, codec=HIGH_COMPRESSION_CODEC)
    splits = checkpoint(_compute_split_offsets(lines))
    multiline_tables_agg = collect_set(when(col("quotes") > 0, col("table_name")))
    split_count, multiline_tables = splits.agg(count("*"), multiline_tables_agg).first()

    offset_in_split = col("serial") - col("first_serial")
    numbered_lines = lines.join(
        broadcast_if_small(splits, split_count), _SPLIT_KEY
    ).withColumns(
        {
            col_name: col(col_name) + offset_in_split
            for col_name in ("record_id", "record_no")
        }
    )
    may_be_multiline = col("table_name").isin(multiline_tables)
    records = numbered_lines.filter(~may_be_multiline).select(_RECORD_COLUMNS)
    if multiline_tables:
        reassembled = _reassemble_records(numbered_lines.filter(may_be_multiline))
        records = records.union(
            stage(reassembled, "table_name", codec=HIGH_COMPRESSION_CODEC)
        )
    return records


def _read_lines(
    spark: SparkSession, table_name: str, paths: Sequence[str]
) -> DataFrame:
    """Read one table's files as lines, flagging lines with an odd quote count as `unbalanced`."""
    text = col("value")
    quote_count = octet_length(text) - octet_length(replace(text, lit('"')))
    return spark.read.text([escape_glob(path) for path in paths]).select(
        lit(table_name).alias("table_name"),
        lit(len(TABLES_BY_NAME[table_name].fields)).alias("width"),
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("serial"),
        text.alias("record_text"),
        (quote_count % 2 == 1).alias("unbalanced"),
    )


def _compute_split_offsets(lines: DataFrame) -> DataFrame:
    """Compute each file split's line and quote offsets, used to number lines without a sort."""
    splits = lines.groupBy(_SPLIT_KEY).agg(
        count("*").alias("lines"),
        count_if("unbalanced").alias("quotes"),
        F.min("serial").alias("first_serial"),
    )
    preceding = Window.orderBy(_SPLIT_KEY).rowsBetween(Window.unboundedPreceding, -1)
    preceding_in_file = preceding.partitionBy(_FILE_KEY)
    return splits.withColumns(
        {
            "record_id": zero_if_null(F.sum("lines").over(preceding)),
            "record_no": zero_if_null(F.sum("lines").over(preceding_in_file)),
            "quotes_before": zero_if_null(F.sum("quotes").over(preceding_in_file)),
        }
    )


def _reassemble_records(lines: DataFrame) -> DataFrame:
    """Convert numbered lines to records, concatenating the lines of each multiline record."""
    parts = materialise_for_join(_find_multiline_parts(lines))
    sorted_lines = sort_array(collect_list(struct("record_id", "record_text")))
    merged = (
        lines.join(parts, "record_id")
        .groupBy(*_FILE_KEY, "first_line")
        .agg(
            F.min("record_no").alias("record_no"),
            array_join(sorted_lines["record_text"], "\n").alias("record_text"),
        )
        .withColumnRenamed("first_line", "record_id")
    )
    return (
        lines.join(parts, "record_id", "left_anti")
        .select(_RECORD_COLUMNS)
        .unionByName(merged)
    )


def _find_multiline_parts(lines: DataFrame) -> DataFrame:
    """Map each line of a multiline record to that record's `first_line`.

    Adjacent spans overlap by one line, which cannot both close one record and open the next. So
    in each run of consecutive valid spans, only every other span is kept, starting with the first.
    """
    spans = checkpoint(_find_valid_spans(lines).withColumn("spans", lit(1)))
    ranked_spans = window_for(spans, _FILE_KEY, ["span"], spans.count()).running_totals(
        "spans"
    )
    spans = ranked_spans.withColumn("series", col("span") - col("spans_before"))
    starts = spans.groupBy(*_FILE_KEY, "series").agg(F.min("span").alias("first_span"))
    selected = lookup(spans, starts, [*_FILE_KEY, "series"]).filter(
        "(span - first_span) % 2 = 0"
    )
    line_id = explode(sequence("first_line", "last_line"))
    return selected.select("first_line", line_id.alias("record_id"))


def _find_valid_spans(lines: DataFrame) -> DataFrame:
    """Find the spans from one unbalanced line to the next that are well-formed records.

    Every multiline record is such a span. Each line is validated independently, with a quote
    substituted for each line break, so invalid spans are never concatenated.
    """
    unbalanced = col("unbalanced")
    quote = lit('"')
    split_window = Window.partitionBy(_SPLIT_KEY).orderBy("record_id")
    span_id = col("quotes_before") + count_if(unbalanced).over(split_window)
    closes = col("closes")
    is_header = col("record_no") == 0
    opens = unbalanced & ~closes
    balanced_line = concat_ws(
        "", when(~opens, quote), "record_text", when(~closes, quote)
    )
    return (
        lines.filter(contains("record_text", quote))
        .withColumn("span", span_id)
        .withColumn("closes", explode(array_distinct(array(lit(False), unbalanced))))
        .withColumn(
            "commas", array_size(split_fields(make_valid_utf8(balanced_line))) - 1
        )
        .groupBy(*_FILE_KEY, "width", (col("span") - closes.cast("int")).alias("span"))
        .agg(
            F.min(when(opens & ~is_header, col("record_id"))).alias("first_line"),
            F.max(when(closes, col("record_id"))).alias("last_line"),
            when(count("commas") == count("*"), F.sum("commas") + 1).alias("fields"),
        )
        .filter("first_line < last_line AND fields = width")
        .select(*_FILE_KEY, "span", "first_line", "last_line")
    )
