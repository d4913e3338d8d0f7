"""End-to-end pipelines. Rerunning with the same output folder overwrites the previous outputs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, isnotnull, lit

from filmloom import schemas
from filmloom.cleaning.jobs import clean_and_save
from filmloom.cleaning.rules import MIN_NON_NULL_COLUMNS
from filmloom.ingest.extraction import extract, finish_run
from filmloom.ingest.policy import DEFAULT_POLICY, RetryPolicy
from filmloom.ingest.services import FilmService
from filmloom.operators.picking import first_per_key
from filmloom.plans.analysis import DEFAULT_SETTINGS, ReportSettings, write_analysis
from filmloom.reports.summary import summary_statistics
from filmloom.sources import saved_files
from filmloom.sources.csv_tables import nested_to_json, read_csv
from filmloom.workspace import materialize


def fetch_and_clean(
    requests: DataFrame,
    service: FilmService,
    output_dir: str,
    policy: RetryPolicy = DEFAULT_POLICY,
    min_filled: int = MIN_NON_NULL_COLUMNS,
    keep_new_fields: bool = False,
    finish: bool = True,
) -> tuple[DataFrame, DataFrame]:
    """Fetch and clean the requested films, saving and returning both the raw and clean tables.

    Cleaning uses the fetched values rather than the saved CSV, so a title such as `NA` is not read as null.
    See `extract` for `keep_new_fields` and `finish`.
    """
    raw = extract(requests, service, output_dir, policy, keep_new_fields, finish=False)
    catalog = clean_and_save(raw, output_dir, min_filled, order=["request_id"])
    if finish:
        finish_run(requests.sparkSession, output_dir)
    return raw, catalog


def full_run(
    requests: DataFrame,
    service: FilmService,
    output_dir: str,
    settings: ReportSettings = DEFAULT_SETTINGS,
    policy: RetryPolicy = DEFAULT_POLICY,
    min_filled: int = MIN_NON_NULL_COLUMNS,
    keep_new_fields: bool = False,
) -> DataFrame:
    """Extract, clean and analyse; return a manifest of the 14 outputs, with row counts from the written files."""
    raw, catalog = fetch_and_clean(
        requests, service, output_dir, policy, min_filled, keep_new_fields, finish=False
    )
    manifest = write_analysis(catalog, output_dir, settings).selectExpr(
        "name AS output_name", "row_count", "path"
    )
    for name, df in (("clean", catalog), ("raw", raw)):
        path = f"{output_dir}/{name}"
        saved = read_csv(requests.sparkSession, path, nested_to_json(df).schema)
        manifest = (
            saved.agg(lit(name), count("*"), lit(path))
            .toDF(*manifest.columns)
            .union(manifest)
        )
    finish_run(requests.sparkSession, output_dir)
    return manifest


def analyze_saved(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    settings: ReportSettings = DEFAULT_SETTINGS,
    aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write the standard analysis from saved catalogue CSV files, and return summary statistics.

    The files may overlap, so records are deduplicated by id, keeping the first. Nothing is fetched or cleaned.
    """
    records = saved_files.load_catalog(spark, input_dir, aliases)
    deduplicated = first_per_key(records, ["id"], saved_files.FILE_ORDER).select(
        *schemas.CATALOG_SCHEMA
    )
    catalog = materialize(deduplicated).filter(isnotnull("id"))
    write_analysis(catalog, output_dir, settings)
    return summary_statistics(catalog)
