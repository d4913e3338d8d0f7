"""Multi-stage queries over a data folder. Service calls are replayed from its call log."""

from pyspark.sql import DataFrame, SparkSession

from filmloom.cleaning.nested import NESTED_COLUMNS, flatten_nested
from filmloom.ingest.extraction import raw_films
from filmloom.ingest.outcomes import fetch_outcomes
from filmloom.ingest.services import load_recorded_run
from filmloom.plans import analysis, new_fields, runs
from filmloom.sources.archives import extract_archive_files
from filmloom.sources.csv_tables import write_and_read_back
from filmloom.sources.report_file import read_report, write_report
from filmloom.sources.tables import read_with_stored_schema, read_catalog, read_table
from filmloom.workspace import resolve_output_folder


def fetch_and_clean(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fetch and clean the requested films, save the raw and clean tables, and return the catalogue."""
    _, catalog = runs.fetch_and_clean(
        *load_recorded_run(spark, data_dir), resolve_output_folder(spark, output_dir)
    )
    return catalog


def full_catalog_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract, clean, and write every report and chart table; return the output manifest."""
    return runs.full_run(
        *load_recorded_run(spark, data_dir), resolve_output_folder(spark, output_dir)
    )


def carry_new_fields(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Propagate new service fields to the raw and clean tables, and report them for each request."""
    return new_fields.carry_new_fields(
        *load_recorded_run(spark, data_dir), resolve_output_folder(spark, output_dir)
    )


def save_raw_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the extracted films as CSV, read them back, and return the text and flattened nested columns."""
    folder = resolve_output_folder(spark, output_dir)
    films = raw_films(
        fetch_outcomes(*load_recorded_run(spark, data_dir), f"{folder}/outcomes")
    )
    saved = write_and_read_back(films, folder, "raw")
    projected = saved.select(
        "request_id",
        "id",
        "title",
        "overview",
        "cast_names",
        "director",
        *NESTED_COLUMNS,
    )
    return flatten_nested(projected)


def analyze_saved_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the saved catalogue CSV files, write all reports from them, and return summary statistics."""
    folder = resolve_output_folder(spark, output_dir)
    landing_dir = extract_archive_files(
        read_table(spark, data_dir, "catalog_csv_files"), f"{folder}/catalog_files"
    )
    return runs.analyze_saved(spark, landing_dir, folder)


def chart_datasets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the five standard chart tables, continuing on failure, and return the manifest."""
    catalog = read_with_stored_schema(spark, data_dir, "film_catalog")
    return analysis.write_chart_tables(
        catalog, resolve_output_folder(spark, output_dir)
    ).withColumnRenamed("name", "dataset")


def analysis_report_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the rankings and group reports as one sectioned text report, and return an outline of its records."""
    sections = analysis.report_sections(read_catalog(spark, data_dir))
    path = write_report(
        spark, sections, resolve_output_folder(spark, output_dir), "analysis_report"
    )
    return read_report(spark, path).selectExpr(
        "section_name",
        "record_no",
        "fields[0] AS first_field",
        "size(fields) AS field_count",
    )
