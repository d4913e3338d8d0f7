"""Deduplication and validation rules for building the catalogue from raw rows.

Deduplication runs first and keeps the first row per id. That row must have a title, enough non-null columns and
the status `Released`; if it fails validation, the id is dropped even when a later row is valid.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    expr,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from filmloom import schemas
from filmloom.cleaning import conversion
from filmloom.cleaning.nested import flatten_nested
from filmloom.functions.columns import quoted
from filmloom.operators.joins import salted_lookup_join
from filmloom.operators.picking import first_per_key

MIN_NON_NULL_COLUMNS = 10
RELEASED = "Released"

# Set this column to true to skip the status rule for rows whose source has no status column.
STATUS_WAIVED = "_status_waived"

# Lineage and validation metadata. These columns are not film data, so they are excluded
# from the non-null count and from the catalogue.
_LINEAGE_COLUMNS = (
    "row_id",
    "fetched_at",
    "request_id",
    "file_id",
    "file_path",
    "record_no",
)
_ZERO_COUNT_COLUMNS = {
    "_zero_budget": "budget",
    "_zero_revenue": "revenue",
    "_zero_runtime": "runtime",
}
COUNT_COLUMNS = ("_rows", *_ZERO_COUNT_COLUMNS)
INTERNAL_COLUMNS = (
    *_LINEAGE_COLUMNS,
    *COUNT_COLUMNS,
    STATUS_WAIVED,
    "_raw",
    "_filled",
    "_fault",
    "_parsed",
)


def clean(
    raw_df: DataFrame,
    order_columns: Sequence[str] = ("row_id",),
    min_filled: int = MIN_NON_NULL_COLUMNS,
) -> DataFrame:
    """Build the catalogue by deduplicating and validating raw rows, with `order_columns` defining the input order.

    Rules whose columns are absent are skipped, and unknown film columns are kept after the known ones.
    """
    validated_df = validate_rows(
        deduplicate_by_id(raw_df, order_columns), order_columns, min_filled
    )
    # The generator blocks predicate pushdown, which would otherwise decode every value a second time.
    return select_valid_rows(
        validated_df.select(inline_outer(array(struct("*")))), order_columns
    )


def add_audit_counts(raw_df: DataFrame) -> DataFrame:
    """Cast only the id and add `COUNT_COLUMNS`: 1 per row, and 1 for each zero budget, revenue or runtime."""
    zero_flags = {
        count_column: conversion.is_zero(raw_df, name).cast("bigint")
        for count_column, name in _ZERO_COUNT_COLUMNS.items()
    }
    films_df = conversion.convert_types(conversion.drop_unused_columns(raw_df), ["id"])
    return films_df.withColumns({"_rows": lit(1), **zero_flags})


def deduplicate_by_id(
    raw_df: DataFrame, order_columns: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Return the first raw row per id, still undecoded, with `COUNT_COLUMNS` summed over all rows for that id."""
    if "id" not in raw_df.columns:
        return add_audit_counts(raw_df)
    return first_per_key(
        add_audit_counts(raw_df),
        ["id"],
        order_columns,
        **{name: F.sum(name) for name in COUNT_COLUMNS},
    )


def validate_rows(
    raw_df: DataFrame,
    order_columns: Sequence[str] = ("row_id",),
    min_filled: int = MIN_NON_NULL_COLUMNS,
) -> DataFrame:
    """Convert each row and record the first row-level rule it fails in `_fault`."""
    films_df = conversion.convert_values(
        flatten_nested(conversion.drop_unused_columns(raw_df))
    )
    data_columns = [
        name
        for name in films_df.columns
        if name not in (*INTERNAL_COLUMNS, *order_columns)
    ]
    non_null_count = expr(
        " + ".join(
            ["0", *(f"int({quoted(name)} IS NOT NULL)" for name in data_columns)]
        )
    )
    return films_df.withColumn("_filled", non_null_count).withColumn(
        "_fault", _first_failed_rule(films_df.columns, min_filled)
    )


def select_valid_rows(
    validated_df: DataFrame,
    order_columns: Sequence[str] = ("row_id",),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the valid rows as a catalogue, dropping status, internal and ordering columns not listed in `keep`."""
    columns_to_drop = [
        name
        for name in ("status", *INTERNAL_COLUMNS, *order_columns)
        if name not in keep
    ]
    return conversion.reorder_catalog_columns(
        validated_df.filter("_fault IS NULL").drop(*columns_to_drop)
    )


def build_audit_metrics() -> list[Column]:
    """Build audit aggregates for deduplicated, validated rows. A removed row counts once, at its first failed rule."""
    rows_in = coalesce(F.sum("_rows"), lit(0))
    sparse_count = count_if(col("_fault") == "too_sparse")
    unreleased_count = count_if(col("_fault") == "not_released")
    rows_out = count_if(isnull("_fault"))
    return [
        rows_in.alias("rows_in"),
        *(
            coalesce(F.sum(name), lit(0)).alias(name.removeprefix("_"))
            for name in _ZERO_COUNT_COLUMNS
        ),
        (rows_in - sparse_count - unreleased_count - rows_out).alias(
            "removed_duplicate_or_invalid"
        ),
        sparse_count.alias("removed_sparse"),
        unreleased_count.alias("removed_unreleased"),
        rows_out.alias("rows_out"),
    ]


def audit_raw(
    raw_df: DataFrame,
    order_columns: Sequence[str] = ("row_id",),
    min_filled: int = MIN_NON_NULL_COLUMNS,
) -> DataFrame:
    """Apply the cleaning rules and return a single row with the metrics from `build_audit_metrics`."""
    return validate_rows(
        deduplicate_by_id(raw_df, order_columns), order_columns, min_filled
    ).agg(*build_audit_metrics())


def resolve_name_collisions(names: Sequence[str]) -> list[str]:
    """Append underscores to unknown column names that are empty or collide under Spark's case-insensitive matching."""
    used_names = {"", *schemas.RAW_COLUMNS, *schemas.CATALOG_SCHEMA, *INTERNAL_COLUMNS}
    unique_names = []
    for name in names:
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        unique_names.append(name)
    return unique_names


def get_rejected_rows(
    raw_df: DataFrame, min_filled: int = MIN_NON_NULL_COLUMNS
) -> DataFrame:
    """Return the rows that `clean` drops, keyed by `row_id`, with a `reason` and original values in a `raw` struct."""
    ids_df = conversion.convert_types(raw_df.select("id", "row_id"))
    first_row_ids_df = ids_df.groupBy("id").agg(F.min("row_id").alias("first_row_id"))
    validated_df = validate_rows(
        raw_df.withColumn("_raw", struct("*")), min_filled=min_filled
    )
    results_df = validated_df.select("row_id", "id", "_fault", "_filled", "_raw")
    is_duplicate = col("row_id") > col("first_row_id")
    return (
        salted_lookup_join(
            results_df, first_row_ids_df, ["id"], spread_by="row_id", how="left"
        )
        .select(
            "row_id",
            "id",
            when(is_duplicate, "duplicate").otherwise(col("_fault")).alias("reason"),
            when(is_duplicate, col("first_row_id")).alias("first_row_id"),
            col("_filled").alias("filled_columns"),
            col("_raw").alias("raw"),
        )
        .filter(isnotnull("reason"))
    )


def is_usable() -> Column:
    """Return a predicate matching converted rows that have an id, a title and the status `Released`."""
    return isnotnull("title") & col("status").eqNullSafe(RELEASED) & isnotnull("id")


def _first_failed_rule(columns: Sequence[str], min_filled: int) -> Column:
    failure_conditions = {}
    if "id" in columns:
        failure_conditions["missing_id"] = isnull("id")
    if "title" in columns:
        failure_conditions["missing_title"] = isnull("title")
    failure_conditions["too_sparse"] = col("_filled") < min_filled
    if "status" in columns:
        is_waived = col(STATUS_WAIVED) if STATUS_WAIVED in columns else lit(False)
        failure_conditions["not_released"] = ~(
            col("status").eqNullSafe(RELEASED) | is_waived
        )
    return coalesce(
        *(when(condition, name) for name, condition in failure_conditions.items())
    )
