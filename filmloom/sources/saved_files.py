"""Load directories of saved CSV files, resolving columns by each file's own header."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrays_zip,
    col,
    create_map,
    explode_outer,
    lit,
    map_from_entries,
    regexp_extract,
    size,
    transform,
    transform_values,
    try_element_at,
    when,
)

from filmloom import schemas
from filmloom.functions.values import parse_date, parse_number, parse_whole_number
from filmloom.sources.csv_records import fields, read_records

# Tokens that spreadsheets and DataFrame libraries write for missing values.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "None",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Files are ordered by the numeric suffix of their name, as in `raw_0042.csv`, then by path.
FILE_ORDER = ("file_id", "file_path", "record_no")
_FILE_ID_PATTERN = r"[/_](-?[0-9]+)\.csv[^/]*\z"

_MAX_COLUMNS = 10_000
PARSERS = {"bigint": parse_whole_number, "double": parse_number, "date": parse_date}


def read_cells(
    spark: SparkSession, path: str, aliases: Mapping[str, str] | None = None
) -> DataFrame:
    """Return one row per data record: the `FILE_ORDER` columns, the file's `header` and a `cells` map keyed by name."""
    return records_to_cells(read_records(spark, path), aliases)


def records_to_cells(
    records: DataFrame, aliases: Mapping[str, str] | None = None
) -> DataFrame:
    """Map header names to each record's fields. Empty lines are skipped; short records are padded with nulls."""
    entries = F.slice(arrays_zip("header", fields("record")), 1, size("header"))
    data_records = records.filter(
        "record_no > 0 AND (record != '' OR size(header) = 1)"
    )
    return data_records.withColumn("header", aliased_header(aliases)).select(
        file_id().alias("file_id"),
        "file_path",
        "record_no",
        "header",
        transform_values(map_from_entries(entries), _null_if_missing).alias("cells"),
    )


def aliased_header(aliases: Mapping[str, str] | None) -> Column:
    """Replace aliases in `header`, such as `cast`, with their canonical names unless those are already present."""
    if not aliases:
        return col("header")
    canonical_names = create_map(
        *(lit(name) for pair in aliases.items() for name in pair)
    )

    def resolve_alias(name: Column) -> Column:
        return when(
            ~array_contains("header", canonical_names[name]), canonical_names[name]
        ).otherwise(name)

    return transform("header", resolve_alias)


def file_id() -> Column:
    """Extract the file name's numeric suffix from `file_path`, or null if it has none."""
    return regexp_extract("file_path", _FILE_ID_PATTERN, 1).try_cast("bigint")


def cell_columns(names: Iterable[str]) -> list[Column]:
    """Return the named cells as string columns, with null where a file lacks the column."""
    return [try_element_at("cells", lit(name)).alias(name) for name in names]


def column_names(cells: DataFrame) -> list[str]:
    """Return the sorted, distinct column names across all headers."""
    names_df = (
        cells.select("header")
        .distinct()
        .select(explode_outer("header").alias("name"))
        .distinct()
    )
    names = [
        row.name for row in names_df.dropna().orderBy("name").take(_MAX_COLUMNS + 1)
    ]
    if len(names) > _MAX_COLUMNS:
        raise ValueError(
            f"The input names more than {_MAX_COLUMNS} columns; does it lack headers?"
        )
    return names


def load_raw(
    spark: SparkSession, path: str, aliases: Mapping[str, str] | None = None
) -> DataFrame:
    """Load raw CSV files into one table: `file_id`, one-based `record_no` and the 30 raw columns as strings."""
    return read_cells(spark, path, aliases).select(
        "file_id", "record_no", *cell_columns(schemas.RAW_COLUMNS)
    )


def load_catalog(
    spark: SparkSession, path: str, aliases: Mapping[str, str] | None = None
) -> DataFrame:
    """Load catalogue files into one typed table, `FILE_ORDER` columns first. Invalid numbers and dates become null."""
    return parse_columns(
        read_cells(spark, path, aliases).select(
            *FILE_ORDER, *cell_columns(schemas.CATALOG_SCHEMA)
        ),
        schemas.CATALOG_SCHEMA,
    )


def parse_columns(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Parse string columns into the numeric and date types declared in `schema`."""
    return df.withColumns(
        {
            name: PARSERS[dtype](col(name))
            for name, dtype in schema.items()
            if dtype in PARSERS
        }
    )


def _null_if_missing(name: Column, value: Column) -> Column:
    return when(~value.isin(*MISSING_TOKENS), value)
