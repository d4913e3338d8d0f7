"""Build the raw film table from the outcomes of details and credits calls."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, map_keys, try_element_at

from filmloom import schemas
from filmloom.cleaning.rules import resolve_name_collisions
from filmloom.functions.documents import (
    credit_columns,
    new_fields,
    parse_credits,
    parse_details,
)
from filmloom.ingest.fetch_runs import FetchRun
from filmloom.ingest.outcomes import audit_outcomes, fetch_outcomes, has_outcome
from filmloom.ingest.policy import (
    CREDITS,
    DEFAULT_POLICY,
    DETAILS,
    FOUND,
    NOT_FOUND,
    RetryPolicy,
)
from filmloom.ingest.services import FilmService
from filmloom.sources.csv_tables import write_csv
from filmloom.sources.saved_files import column_names
from filmloom.workspace import materialize

log = logging.getLogger(__name__)


def raw_films(outcomes: DataFrame, keep_new_fields: bool = False) -> DataFrame:
    """Return one row per request whose details were found and whose credits call didn't fail.

    Films without credits are retained with null names and sizes of 0. With `keep_new_fields`, each
    undeclared details field is appended as a JSON string column; see `new_field_columns`.
    """
    details = outcomes.filter(has_outcome(DETAILS, FOUND)).select(
        "request_id",
        parse_details("body").alias("details"),
        new_fields("body").alias("new_fields"),
    )
    extra_columns = _extra_columns(details) if keep_new_fields else []
    credits = (
        outcomes.filter(has_outcome(CREDITS, FOUND) | has_outcome(CREDITS, NOT_FOUND))
        .select("request_id", parse_credits("body").alias("credits"))
        .select("request_id", *credit_columns(col("credits.cast"), col("credits.crew")))
    )
    # Use the unique `request_id` as the join key, since the same film can be requested multiple times.
    return details.join(credits, "request_id").select(
        "request_id", "details.*", *schemas.CREDIT_COLUMNS, *extra_columns
    )


def new_field_columns(films: DataFrame) -> dict[str, str]:
    """Map each new field to its `raw_films` column name, which may have underscores added to avoid collisions."""
    return {
        field.metadata["new_field"]: field.name
        for field in films.schema
        if "new_field" in field.metadata
    }


def extract(
    requests: DataFrame,
    service: FilmService,
    output_dir: str,
    policy: RetryPolicy = DEFAULT_POLICY,
    keep_new_fields: bool = False,
    finish: bool = True,
) -> DataFrame:
    """Fetch the requested films, write them as CSV to `<output_dir>/raw`, and return them.

    Failed IDs are counted and excluded. Responses are stored in `<output_dir>/outcomes`, so rerunning after an
    interruption fetches only what is missing, while rerunning after a finished run refetches everything. Jobs with
    downstream stages should pass `finish=False` and call `finish_run` after the final stage.
    """
    outcomes = fetch_outcomes(
        requests, service, f"{output_dir}/outcomes", policy, finish=False
    )
    films = materialize(raw_films(outcomes, keep_new_fields))
    path = write_csv(films, output_dir, "raw")
    log.info(
        "Extracted films to %s: %s", path, audit_outcomes(outcomes).first().asDict()
    )
    if finish:
        finish_run(requests.sparkSession, output_dir)
    return films


def finish_run(spark: SparkSession, output_dir: str) -> None:
    """Mark the run in `output_dir` as finished so that the next extraction doesn't resume it."""
    FetchRun(spark, f"{output_dir}/outcomes").finish()


def _extra_columns(details: DataFrame) -> list[Column]:
    field_names = column_names(details.select(map_keys("new_fields").alias("header")))
    return [
        try_element_at("new_fields", lit(field_name)).alias(
            column_name, metadata={"new_field": field_name}
        )
        for field_name, column_name in zip(
            field_names, resolve_name_collisions(field_names)
        )
    ]
