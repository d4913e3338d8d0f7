"""Read numbered records from CSV files whose quoted fields may contain line breaks.

Spark's CSV source applies one header to all files, doesn't number records, and reads a file with
multi-line fields in a single task regardless of its size. This module works around all three limitations.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    format_string,
    get,
    isnotnull,
    length,
    lit,
    ltrim,
    monotonically_increasing_id,
    posexplode_outer,
    raise_error,
    regexp_count,
    regexp_extract_all,
    replace,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from filmloom.functions.columns import ColumnOrName
from filmloom.location import require_input
from filmloom.operators.joins import salted_lookup_join
from filmloom.operators.ordering import (
    POSITION_COLUMN,
    PARTITION_ID_COLUMN,
    add_preceding_aggregates,
)
from filmloom.workspace import materialize

LARGE_FILE_BYTES = 32 * 2**20

# An escaped quote ("") closes and reopens its field, so quote parity tells whether a position is inside quotes.
_RECORD_PATTERN = r'\G(?!\z)((?:[^"\r\n]++|"[^"]*+"?|\r(?!\n|\z))*+)\r?(?:\n|\z)'
_VALID_QUOTING_PATTERN = r'\A(?:[^"]++|(?<![^,])(?:"[^"]*+")++(?![^,]))*+\z'
_FIELD_PATTERN = r'\G((?:[^",]++|"[^"]*+"?)*+),'
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def read_records(
    spark: SparkSession, path: str, large_file_bytes: int = LARGE_FILE_BYTES
) -> DataFrame:
    """Return one row per CSV record: `file_path`, zero-based `record_no`, `record` and the file's `header`.

    All files use the same parser, which raises an error naming the file on a stray or unclosed quote.
    `large_file_bytes` only controls how the input is split: files up to that size are parsed whole, without a
    shuffle, while larger ones are split at unquoted line breaks and parsed in parallel.
    """
    require_input(spark, path)
    is_large = col("_metadata.file_size") > large_file_bytes
    small_files = spark.read.text(path, wholetext=True).filter(~is_large)
    records = _parse_records(
        small_files.select("_metadata.file_path", lit(0).alias("first_no"), "value")
    )
    large_file_lines = spark.read.text(path, lineSep="\n").filter(is_large)
    if large_file_lines.isEmpty():
        return records
    large_file_records = materialize(
        _parse_records(_merge_multiline_records(large_file_lines)).drop("header")
    )
    headers = materialize(
        large_file_records.filter("record_no = 0").select(
            "file_path", fields("record").alias("header")
        )
    )
    return records.unionByName(
        salted_lookup_join(
            large_file_records, headers, ["file_path"], spread_by="record_no"
        )
    )


def fields(record: ColumnOrName) -> Column:
    """Split a CSV record into unquoted fields, preserving whitespace."""
    return transform(
        regexp_extract_all(concat(record, lit(",")), lit(_FIELD_PATTERN)), _unquote
    )


def _unquote(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def _parse_records(chunks: DataFrame) -> DataFrame:
    """Split file chunks into records numbered from `first_no`, using each chunk's first record as its `header`."""
    text = when(col("first_no") == 0, ltrim("value", lit(_BYTE_ORDER_MARK))).otherwise(
        col("value")
    )
    split_chunks = chunks.select(
        "file_path",
        "first_no",
        regexp_extract_all(text, lit(_RECORD_PATTERN)).alias("records"),
    )
    with_header = split_chunks.withColumn("header", fields(get("records", 0)))
    # The outer explode keeps Spark from splitting each file a second time just to check that it has records.
    exploded = with_header.select(
        "file_path",
        "first_no",
        posexplode_outer("records").alias("step", "record"),
        "header",
    )
    record = col("record")
    record_no = col("first_no") + col("step")
    error_message = format_string(
        "Stray or unclosed quote in record %d of %s", record_no, "file_path"
    )
    validated_record = when(record.rlike(_VALID_QUOTING_PATTERN), record).otherwise(
        raise_error(error_message)
    )
    return exploded.filter(when(isnotnull(record), isnotnull(validated_record))).select(
        "file_path", record_no.alias("record_no"), "record", "header"
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Concatenate consecutive lines until their quotes are balanced, producing one chunk per record."""
    lines = materialize(
        lines.select(
            "_metadata.file_path",
            col("_metadata.file_block_start").alias(PARTITION_ID_COLUMN),
            monotonically_increasing_id().alias(POSITION_COLUMN),
            regexp_count("value", lit('"')).alias("quotes"),
            "value",
        )
    )
    lines = add_preceding_aggregates(
        lines, ["file_path"], quotes_before=(F.sum, col("quotes"))
    )
    ends_record = (coalesce("quotes_before", lit(0)) + col("quotes")) % 2 == 0
    lines = add_preceding_aggregates(
        materialize(lines),
        ["file_path"],
        records_before=(F.sum, ends_record.cast("int")),
    )

    text = array_join(
        sort_array(collect_list(struct(PARTITION_ID_COLUMN, POSITION_COLUMN, "value")))[
            "value"
        ],
        "\n",
    )
    first_no = coalesce("records_before", lit(0)).cast("int").alias("first_no")
    return lines.groupBy("file_path", first_no).agg(
        concat(text, lit("\n")).alias("value")
    )
