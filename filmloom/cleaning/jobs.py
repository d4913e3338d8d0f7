"""Jobs that clean raw films and write the resulting catalogue."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col

from filmloom import schemas
from filmloom.cleaning import rules
from filmloom.functions.values import parse_whole_number
from filmloom.sources import saved_files
from filmloom.sources.csv_tables import write_csv
from filmloom.workspace import materialize

log = logging.getLogger(__name__)


def clean_and_save(
    raw_df: DataFrame,
    output_dir: str,
    min_filled: int = rules.MIN_NON_NULL_COLUMNS,
    order: Sequence[str] = ("row_id",),
) -> DataFrame:
    """Clean a raw table, write it as CSV to `<output_dir>/clean`, and log how many rows each rule removed.

    The returned catalogue is backed by materialized data, so reports can reuse it without recomputing the cleaning.
    """
    validated_df = materialize(
        rules.validate_rows(rules.deduplicate_by_id(raw_df, order), order, min_filled)
    )
    catalog_df = rules.select_valid_rows(validated_df, order)
    path = write_csv(catalog_df, output_dir, "clean")
    # An `Observation` would avoid this narrow scan, but in Spark 4.1 it breaks ML model serialization in the session.
    log.info(
        "Cleaned films to %s: %s",
        path,
        validated_df.agg(*rules.build_audit_metrics()).first().asDict(),
    )
    return catalog_df


def reclean(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    min_filled: int = rules.MIN_NON_NULL_COLUMNS,
    order_column: str | None = None,
    aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Clean saved raw CSV files as one table, even if their headers differ, and write the catalogue.

    Rows are ordered by file and record by default. Extraction writes files in parallel and stores the order
    in `request_id`, so pass that as `order_column` for its output. Files without a status column are
    exempt from the status rule. `aliases` maps external column names to filmloom column names.
    """
    cells_df = saved_files.read_cells(spark, input_dir, aliases)
    unknown_names = [
        name
        for name in saved_files.column_names(cells_df)
        if name not in (*schemas.RAW_COLUMNS, order_column)
    ]
    extra_columns = [
        column.alias(name)
        for column, name in zip(
            saved_files.cell_columns(unknown_names),
            rules.resolve_name_collisions(unknown_names),
        )
    ]
    order = list(saved_files.FILE_ORDER)
    if order_column:
        extra_columns.append(
            parse_whole_number(col("cells")[order_column]).alias("row_id")
        )
        order.insert(0, "row_id")
    raw_df = cells_df.select(
        *saved_files.FILE_ORDER,
        *saved_files.cell_columns(schemas.RAW_COLUMNS),
        *extra_columns,
        (~array_contains("header", "status")).alias(rules.STATUS_WAIVED),
    )
    return clean_and_save(raw_df, output_dir, min_filled, order)
