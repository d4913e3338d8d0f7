"""Data quality queries over a data folder."""

from pyspark.sql import DataFrame, SparkSession

from filmloom.quality import duplicates, history, profile, spellings, validation
from filmloom.sources.tables import (
    read_with_stored_schema,
    read_catalog,
    read_table,
    write_table,
)
from filmloom.workspace import resolve_output_folder


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw columns before cleaning: null, blank and distinct counts, maximum length and mode."""
    return profile.profile_columns(read_table(spark, data_dir, "raw_films"))


def validate_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save and return catalogue rule violations that distort reports, such as negative amounts or repeated names."""
    violations = validation.find_rule_violations(
        read_with_stored_schema(spark, data_dir, "film_catalog")
    )
    return write_table(
        violations, resolve_output_folder(spark, output_dir), "catalog_findings"
    )


def film_change_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save and return the SCD Type 2 history of each film's title, status, revenue and votes."""
    versions = history.change_history(read_table(spark, data_dir, "raw_films"))
    return write_table(
        versions, resolve_output_folder(spark, output_dir), "film_history"
    )


def duplicate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find films that are probably listed under two ids and therefore double-counted in reports."""
    return duplicates.find_duplicate_listings(read_catalog(spark, data_dir))


def merge_duplicate_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save and return the deduplicated catalogue, and save the mapping from retired to canonical ids."""
    folder = resolve_output_folder(spark, output_dir)
    merged = write_table(
        duplicates.merge_listings(read_catalog(spark, data_dir)),
        folder,
        "merged_catalog",
    )
    write_table(duplicates.retired_ids(merged), folder, "retired_ids")
    return merged


def trending_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the twenty films that gained votes fastest between their first and their latest fetch."""
    return history.trending_films(read_table(spark, data_dir, "raw_films"))


def name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants that split a director, company or genre into multiple groups in reports."""
    return spellings.find_name_variants(read_catalog(spark, data_dir))
