"""Upsert newly cleaned films into the stored catalogue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr, lit, when

from filmloom import schemas
from filmloom.cleaning import rules
from filmloom.sources.versioned import VersionedTable


def changed_rows(target_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Label each batch row with its merge `action`, inserted or updated. An update replaces the whole target row."""
    existing_ids_df = target_df.select("id", lit("updated").alias("action"))
    return (
        batch_df.select(*schemas.CATALOG_SCHEMA)
        .join(existing_ids_df, "id", "left")
        .fillna("inserted", "action")
    )


def compute_merge_impact(target_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Count, per column, the values in matched rows that would be `filled`, `cleared` or `altered` by a merge.

    Nulls in the batch overwrite existing values, so review the batch before merging if the cleared count is high.
    """
    value_columns = [name for name in schemas.CATALOG_SCHEMA if name != "id"]
    comparison_exprs = (
        f"struct('{name}' AS column_name, old.{name} IS NULL AS was_null, new.{name} IS NULL AS is_null, "
        f"old.{name} != new.{name} AS differs)"
        for name in value_columns
    )
    return (
        target_df.alias("old")
        .join(batch_df.alias("new"), "id")
        .selectExpr(f"inline(array({', '.join(comparison_exprs)}))")
        .groupBy("column_name")
        .agg(
            count("*").alias("movie_count"),
            expr("count_if(was_null AND NOT is_null) AS filled"),
            expr("count_if(is_null AND NOT was_null) AS cleared"),
            count_if("differs").alias("altered"),
        )
    )


def upsert(
    raw: DataFrame,
    catalog_dir: str,
    first_fill: DataFrame | None = None,
    min_filled: int = rules.MIN_NON_NULL_COLUMNS,
) -> DataFrame:
    """Clean a raw batch, upsert it into the catalogue in `catalog_dir`, and return the new version.

    If no version exists yet, the catalogue is initialised from `first_fill`, or empty if that is omitted. The upsert
    writes only the batch's rows and commits them only after key validation, so an interrupted or failed run
    leaves the previous version current and is safe to retry.
    """
    catalog = get_catalog_table(raw.sparkSession, catalog_dir)
    batch_df = rules.clean(raw, min_filled=min_filled)
    if catalog.latest_version() is None:
        initial_df = batch_df.limit(0) if first_fill is None else first_fill
        catalog.replace(
            initial_df.selectExpr(
                *schemas.CATALOG_SCHEMA, "'kept' AS action", "0 AS merged_in"
            ),
            0,
            check_keys,
        )
    version = catalog.latest_version() + 1
    catalog.upsert(
        changed_rows(catalog.read(), batch_df).withColumn("merged_in", lit(version)),
        version,
        check_keys,
    )
    action = when(col("merged_in") == version, col("action")).otherwise("kept")
    return catalog.read().select(*schemas.CATALOG_SCHEMA, action.alias("action"))


def get_catalog_table(spark: SparkSession, catalog_dir: str) -> VersionedTable:
    """Return the target table of `upsert`, which stores each film with its last `action` and `merged_in` version."""
    return VersionedTable(spark, catalog_dir, ["id"])


def check_keys(catalog: DataFrame) -> None:
    """Raise `ValueError` if any id is null or duplicated, or any title is null."""
    counts_df = catalog.groupBy("id").agg(
        count("*").alias("rows"), count("title").alias("titles")
    )
    violations = (
        counts_df.filter("id IS NULL OR rows > 1 OR titles < rows")
        .orderBy("id")
        .take(5)
    )
    if violations:
        raise ValueError(
            f"Ids must be unique, and ids and titles filled; see ids {[row.id for row in violations]}"
        )
