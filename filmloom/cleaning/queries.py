"""Cleaning queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from filmloom import schemas
from filmloom.cleaning import companies, conversion, jobs, merging, nested, rules
from filmloom.sources.archives import extract_archive_files
from filmloom.sources.tables import (
    read_with_stored_schema,
    read_catalog,
    read_table,
    write_table,
)
from filmloom.workspace import materialize, resolve_output_folder


def clean_films(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the raw films into a catalogue of released films, deduplicated by id, and write it as CSV."""
    return jobs.clean_and_save(
        read_with_stored_schema(spark, data_dir, "raw_films"),
        resolve_output_folder(spark, output_dir),
    )


def flatten_nested_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each raw row's serialized nested columns into a collection name and four delimited name lists."""
    return nested.flatten_nested(
        read_table(spark, data_dir, "raw_films").select(
            "row_id", *nested.NESTED_COLUMNS
        )
    )


def convert_raw_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each raw row's id, numbers and date, and nullify invalid values, sentinel zeros and placeholder text."""
    return conversion.convert_values(read_table(spark, data_dir, "raw_films")).select(
        "row_id",
        "id",
        "release_date",
        "budget_musd",
        "revenue_musd",
        "runtime",
        "popularity",
        "vote_average",
        "vote_count",
        "cast_size",
        "crew_size",
        "overview",
        "tagline",
    )


def quarantine_rejected_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write rejected raw rows to a quarantine table with the rejection reason, so dropped films can be traced."""
    rejected_df = rules.get_rejected_rows(read_table(spark, data_dir, "raw_films"))
    return write_table(
        rejected_df, resolve_output_folder(spark, output_dir), "quarantined_rows"
    ).drop("raw")


def clean_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count input rows, rows removed by each cleaning rule, output rows and zeros replaced with null."""
    return rules.audit_raw(read_table(spark, data_dir, "raw_films"))


def reclean_saved_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the saved raw CSV files, clean them as one table and write the catalogue, without refetching."""
    target_dir = resolve_output_folder(spark, output_dir)
    landing_dir = extract_archive_files(
        read_table(spark, data_dir, "raw_csv_files"), f"{target_dir}/raw_files"
    )
    return jobs.reclean(spark, landing_dir, target_dir).select(*schemas.CATALOG_SCHEMA)


def upsert_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the cleaned raw films into a stored copy of the catalogue: insert new ids and replace existing ones."""
    raw_df = read_table(spark, data_dir, "raw_films")
    catalog_df = read_catalog(spark, data_dir)
    return merging.upsert(
        raw_df,
        f"{resolve_output_folder(spark, output_dir)}/catalog",
        first_fill=catalog_df,
    )


def upsert_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per column, the stored values that upserting the raw films would fill, clear or alter."""
    return merging.compute_merge_impact(
        read_catalog(spark, data_dir),
        rules.clean(read_table(spark, data_dir, "raw_films")),
    )


def company_directory(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the production company table, and write the film-company bridge table."""
    target_dir = resolve_output_folder(spark, output_dir)
    mentions_df = materialize(
        companies.extract_company_mentions(read_table(spark, data_dir, "raw_films"))
    )
    links_df = write_table(
        companies.build_film_company_links(mentions_df), target_dir, "film_companies"
    )
    return write_table(
        companies.build_company_directory(mentions_df, links_df),
        target_dir,
        "companies",
    )
