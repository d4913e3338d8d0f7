"""Extraction queries over a data directory. API calls are replayed from its `api_responses` call log."""

from pyspark.sql import DataFrame, SparkSession

from filmloom import schemas
from filmloom.ingest import credits, extraction, outcomes, payloads, planning
from filmloom.ingest.services import load_recorded_run
from filmloom.sources.tables import read_catalog, read_table, write_table
from filmloom.workspace import materialize, resolve_output_folder


def extract_films(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the raw film table from the requested ids, one row per successful request, and write it as CSV."""
    return extraction.extract(
        *load_recorded_run(spark, data_dir), resolve_output_folder(spark, output_dir)
    )


def fetch_outcomes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the final outcome of each details and credits call under the retry policy."""
    return outcomes.fetch_outcomes(
        *load_recorded_run(spark, data_dir),
        f"{resolve_output_folder(spark, output_dir)}/outcomes",
    )


def extract_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful requests, failed requests by reason, and total API calls."""
    requests, service = load_recorded_run(spark, data_dir)
    return outcomes.audit_outcomes(
        outcomes.get_recorded_outcomes(requests, service.calls)
    )


def resume_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the state of each request in an interrupted run, and write the pending ones to `pending_requests`."""
    requests, service = load_recorded_run(spark, data_dir)
    states = materialize(planning.get_request_states(requests, service.calls))
    write_table(
        states.filter("state = 'pending'"),
        resolve_output_folder(spark, output_dir),
        "pending_requests",
    )
    return states


def refetch_plan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the films without a recent successful fetch, most popular first, and write them as fetch requests."""
    catalog = read_catalog(spark, data_dir)
    calls = read_table(spark, data_dir, "api_responses")
    plan = planning.plan_refetch(catalog, calls)
    write_table(
        planning.to_fetch_requests(plan),
        resolve_output_folder(spark, output_dir),
        "refetch_requests",
    )
    return plan


def parse_detail_payloads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the logged details payloads into typed columns, and quarantine the malformed ones."""
    bodies = materialize(
        payloads.validate_detail_bodies(read_table(spark, data_dir, "api_responses"))
    )
    write_table(
        payloads.get_invalid_bodies(bodies),
        resolve_output_folder(spark, output_dir),
        "quarantined_payloads",
    )
    return payloads.parse_detail_bodies(bodies)


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the keys in the API payloads and when they were seen, to detect added and removed fields."""
    return payloads.detect_schema_drift(read_table(spark, data_dir, "api_responses"))


def flatten_credits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return one row per film and credit, the base table for person-level queries."""
    credit_rows = credits.explode_credits(read_table(spark, data_dir, "film_credits"))
    return write_table(credit_rows, resolve_output_folder(spark, output_dir), "credits")


def person_directory(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return each person's most frequent name and film counts, as a lookup table for other reports."""
    credit_rows = credits.explode_credits(read_table(spark, data_dir, "film_credits"))
    person_credits = materialize(
        credit_rows.select("person_id", "film_id", "name", "credit_kind", "is_director")
    )
    return write_table(
        credits.build_person_directory(person_credits),
        resolve_output_folder(spark, output_dir),
        "people",
    )


def refresh_catalog_credits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the catalog with cast and directors from the latest credits, and flag the rows that changed."""
    catalog = read_catalog(spark, data_dir)
    film_credits = read_table(spark, data_dir, "film_credits")
    refreshed = credits.refresh_credits(catalog, film_credits)
    written = write_table(
        refreshed, resolve_output_folder(spark, output_dir), "refreshed_catalog"
    )
    return written.select("id", *schemas.CREDIT_COLUMNS, "credits_at", "changed")
