"""Queries that load or save the film tables as CSV."""

from pyspark.sql import DataFrame, SparkSession

from filmloom.sources import saved_files
from filmloom.sources.archives import extract_archive_files
from filmloom.sources.csv_tables import write_and_read_back
from filmloom.sources.tables import read_table
from filmloom.workspace import resolve_output_folder


def load_raw_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the archived raw CSV files and load them into one table of strings, regardless of column order."""
    folder = f"{resolve_output_folder(spark, output_dir)}/raw_files"
    return saved_files.load_raw(
        spark,
        extract_archive_files(read_table(spark, data_dir, "raw_csv_files"), folder),
    )


def load_catalog_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the archived catalogue CSV files and load them into the typed 24-column table."""
    folder = f"{resolve_output_folder(spark, output_dir)}/catalog_files"
    landing_dir = extract_archive_files(
        read_table(spark, data_dir, "catalog_csv_files"), folder
    )
    return saved_files.load_catalog(spark, landing_dir).drop("file_path")


def save_catalog_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the catalogue as standard CSV with a header row and read it back."""
    catalog = read_table(spark, data_dir, "film_catalog")
    return write_and_read_back(
        catalog, resolve_output_folder(spark, output_dir), "catalog_csv"
    )
