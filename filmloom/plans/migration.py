"""Migration of CSV archives to Parquet tables, with cell count reconciliation."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    explode,
    explode_outer,
    inline,
    isnotnull,
    isnull,
    lit,
    when,
)

from filmloom import schemas
from filmloom.cleaning.rules import resolve_name_collisions
from filmloom.functions.columns import quoted
from filmloom.location import require_input
from filmloom.sources import saved_files
from filmloom.sources.csv_records import read_records
from filmloom.sources.tables import write_table
from filmloom.workspace import materialize

# Legacy tools name the actors column `cast`, which is a reserved word in SQL.
LEGACY_COLUMN_ALIASES = {"cast": "cast_names"}

_COUNT_COLUMNS = ("record_count", "missing_count", "unreadable_count", "stored_count")


def migrate_archives(
    spark: SparkSession,
    raw_dir: str,
    catalog_dir: str,
    output_dir: str,
    aliases: Mapping[str, str] = LEGACY_COLUMN_ALIASES,
) -> DataFrame:
    """Write the tables `migrated_raw` and `migrated_catalog`, and reconcile them with the source files.

    Every record is kept, along with its position in the source file. Unknown columns are appended as strings, with
    underscores added to resolve name collisions. The result has one row per file and source column, with its
    `target_column` (null if unknown) and counts of missing, unparseable and stored cells.
    """
    for input_dir in (raw_dir, catalog_dir):
        require_input(spark, input_dir)
    raw_report = _migrate_archive(
        spark,
        "raw",
        raw_dir,
        dict.fromkeys(schemas.RAW_COLUMNS, "string"),
        output_dir,
        aliases,
    )
    return raw_report.union(
        _migrate_archive(
            spark, "catalog", catalog_dir, schemas.CATALOG_SCHEMA, output_dir, aliases
        )
    )


def _migrate_archive(
    spark: SparkSession,
    archive: str,
    input_dir: str,
    schema: Mapping[str, str],
    output_dir: str,
    aliases: Mapping[str, str],
) -> DataFrame:
    records = materialize(read_records(spark, input_dir))
    headers = records.filter("record_no = 0").select(
        "file_path",
        col("header").alias("as_written"),
        saved_files.aliased_header(aliases).alias("header"),
    )
    unknown_columns = [
        name for name in saved_files.column_names(headers) if name not in schema
    ]
    column_map = dict(
        zip(
            [*schema, *unknown_columns],
            [*schema, *resolve_name_collisions(unknown_columns)],
        )
    )

    cells = saved_files.records_to_cells(records, aliases)
    text_columns = (
        cell.alias(column)
        for cell, column in zip(
            saved_files.cell_columns(column_map), column_map.values()
        )
    )
    parsed = saved_files.parse_columns(
        cells.select(*saved_files.FILE_ORDER, *text_columns), schema
    )
    migrated = write_table(parsed, output_dir, f"migrated_{archive}")

    non_null_names = array(
        *(when(isnotnull(quoted(column)), name) for name, column in column_map.items())
    )
    stored_counts = migrated.select(
        "file_path", explode(array_compact(non_null_names)).alias("name")
    )
    stored_counts = stored_counts.groupBy("file_path", "name").agg(
        count("*").alias("stored_count")
    )
    return (
        headers.select(
            "file_path",
            inline(arrays_zip("as_written", "header")).alias("source_column", "name"),
        )
        .join(_cell_counts(cells, schema), ["file_path", "name"], "left")
        .join(stored_counts, ["file_path", "name"], "left")
        .fillna(0, _COUNT_COLUMNS)
        .select(
            lit(archive).alias("archive"),
            saved_files.file_id().alias("file_id"),
            "source_column",
            when(col("name").isin(*schema), col("name")).alias("target_column"),
            *_COUNT_COLUMNS,
        )
    )


def _cell_counts(cells: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    text = col("text")
    parse_failures = (
        when(
            col("name").isin([name for name in schema if schema[name] == data_type]),
            isnull(parse(text)),
        )
        for data_type, parse in saved_files.PARSERS.items()
    )
    return (
        cells.select("file_path", explode_outer("cells").alias("name", "text"))
        .groupBy("file_path", "name")
        .agg(
            count("*").alias("record_count"),
            count_if(isnull(text)).alias("missing_count"),
            count_if(isnotnull(text) & coalesce(*parse_failures)).alias(
                "unreadable_count"
            ),
        )
    )
