"""Sectioned text reports. Each section consists of a blank line, `=== NAME ===`, and a CSV table or scalar value."""

import csv
import io
from collections.abc import Iterable, Mapping
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    size,
    struct,
    substr,
    to_csv,
    when,
)

from filmloom.functions.columns import quoted
from filmloom.location import validate_output_path
from filmloom.operators.ordering import add_row_numbers
from filmloom.sources.csv_records import fields, read_records
from filmloom.sources.csv_tables import CSV_OPTIONS, nested_to_json
from filmloom.workspace import checkpoint

_HEADING_PATTERN = r"\A=== (.*) ===\z"


def write_report(
    spark: SparkSession, sections: Mapping[str, object], folder: str, name: str
) -> str:
    """Write named tables and scalar values to `<folder>/<name>` in the given order, and return that path.

    A table with a `place` column is sorted by it, and the column is omitted. Other tables keep their
    existing row order. A small report is a single file; a large one spans several, to be read in file name
    order. An existing report at that path is overwritten.
    """
    preamble_rows, table_lines = [], []
    for section_no, (section, content) in enumerate(sections.items()):
        if isinstance(content, DataFrame):
            output_fields = [column for column in content.columns if column != "place"]
            table_lines.append(_table_to_lines(content, output_fields, section_no))
        else:
            output_fields = [content]
        preamble = f"\n=== {section.upper()} ===\n{_format_csv_record(output_fields)}"
        preamble_rows.append(
            {"section_no": section_no, "line_no": -1, "line": preamble}
        )

    schema = pa.schema(
        {"section_no": pa.int32(), "line_no": pa.int64(), "line": pa.string()}
    )
    preambles = spark.createDataFrame(pa.Table.from_pylist(preamble_rows, schema))
    lines = checkpoint(reduce(DataFrame.unionByName, table_lines, preambles))
    path = validate_output_path(spark, folder, name)
    lines.orderBy("section_no", "line_no").select("line").write.mode("overwrite").text(
        path
    )
    return path


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a report into one row per record: `section_name`, `record_no` and `fields`.

    The header is record 0 and data starts at 1. A section with only one field is read as a scalar value, record 1.
    """
    records = read_records(spark, path).filter("record != ''").drop("header")
    lines = add_row_numbers(records, ["file_path", "record_no"], size_as="line_count")
    is_heading = col("record").rlike(_HEADING_PATTERN)
    # Safe to collect: there is only one heading per named section passed to the writer.
    headings = lines.filter(is_heading).select(
        "place", regexp_extract("record", _HEADING_PATTERN, 1), "line_count"
    )

    section = when(lit(False), expr("named_struct('name', '', 'zero', 0L)"))
    next_heading_pos = None
    for heading_pos, name, line_count in sorted(headings.collect(), reverse=True):
        has_single_record = (next_heading_pos or line_count + 1) == heading_pos + 2
        offset = when(
            lit(has_single_record) & (size("fields") == 1), heading_pos
        ).otherwise(heading_pos + 1)
        section = section.when(
            col("place") > heading_pos,
            struct(lit(name).alias("name"), offset.alias("zero")),
        )
        next_heading_pos = heading_pos

    with_section = (
        lines.filter(~is_heading)
        .withColumn("fields", fields("record"))
        .withColumn("section", section)
    )
    return with_section.selectExpr(
        "section.name AS section_name",
        "int(place - section.zero) AS record_no",
        "fields",
    )


def _table_to_lines(df: DataFrame, columns: list[str], section_no: int) -> DataFrame:
    line_no = col("place") if "place" in df.columns else monotonically_increasing_id()
    # `to_csv` fails on a record with a single empty field, so prepend a dummy field and strip it afterwards.
    record = substr(
        to_csv(struct(lit(0), *map(quoted, columns)), CSV_OPTIONS), lit(len("0,") + 1)
    )
    # Quote the first field if the record could be mistaken for a heading or for the blank line before one.
    line = regexp_replace(record, r"\A(?:=== [^,]*+|\z)", '"$0"')
    return nested_to_json(df).select(
        lit(section_no).alias("section_no"),
        line_no.alias("line_no"),
        line.alias("line"),
    )


def _format_csv_record(values: Iterable[object]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(values)
    return buffer.getvalue().removesuffix("\r\n")
