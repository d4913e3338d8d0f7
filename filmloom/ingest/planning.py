"""Plan retries and refetches from a call log."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    convert_timezone,
    desc_nulls_last,
    greatest,
    isnull,
    lit,
    localtimestamp,
    when,
)

from filmloom.ingest.outcomes import (
    has_outcome,
    get_recorded_outcomes,
    seconds_for_attempt,
)
from filmloom.ingest.policy import (
    DEFAULT_POLICY,
    DETAILS,
    FAILED,
    FOUND,
    NOT_FOUND,
    RetryPolicy,
    verdict,
)
from filmloom.operators.ordering import add_row_numbers


def get_request_states(
    requests: DataFrame, calls: DataFrame, policy: RetryPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return the state of each request in an interrupted run: `done`, `not_found`, `given_up` or `pending`.

    Pending requests also include the endpoint and attempt number to resume from, and that attempt's backoff delay.
    """
    latest_outcomes = get_recorded_outcomes(requests, calls, policy).filter(
        ~has_outcome(DETAILS, FOUND)
    )
    next_attempt = coalesce("last_recorded", lit(0)) + 1
    state = (
        when(has_outcome(DETAILS, NOT_FOUND), "not_found")
        .when(col("outcome") != FAILED, "done")
        .when(policy.allows(next_attempt), "pending")
        .otherwise("given_up")
    )
    is_pending = col("state") == "pending"
    return latest_outcomes.withColumn("state", state).select(
        "request_id",
        "film_id",
        "state",
        when(is_pending, col("endpoint")).alias("next_endpoint"),
        when(is_pending, next_attempt).alias("next_attempt"),
        when(is_pending, seconds_for_attempt(policy.waits, next_attempt)).alias(
            "wait_seconds"
        ),
    )


def plan_refetch(
    catalog: DataFrame, calls: DataFrame, max_age: timedelta = timedelta(days=7)
) -> DataFrame:
    """Return catalog films with no successful fetch within `max_age` of the last logged call, ranked by popularity.

    Films that returned 404 in that period are excluded to avoid wasted calls.
    """
    sent_at = col("sent_at")
    latest_responses = (
        calls.filter(col("endpoint") == DETAILS)
        .groupBy(col("film_id").alias("id"))
        .agg(
            F.max(when(verdict() == FOUND, sent_at)).alias("last_found_at"),
            F.max(when(col("status_code") == 404, sent_at)).alias("last_gone_at"),
        )
    )
    cutoff = calls.agg(F.max(sent_at) - lit(max_age)).scalar()
    last_response_at = greatest("last_found_at", "last_gone_at")
    films_to_fetch = (
        catalog.select("id", "popularity")
        .join(latest_responses, "id", "left")
        .filter(isnull(last_response_at) | (last_response_at < cutoff))
        .drop("last_gone_at")
    )
    reason = when(isnull("last_found_at"), "never_fetched").otherwise("stale")
    ranked = add_row_numbers(films_to_fetch, [desc_nulls_last("popularity"), "id"])
    return ranked.select("id", "place", reason.alias("reason"), "last_found_at")


def to_fetch_requests(plan: DataFrame) -> DataFrame:
    """Convert a refetch plan to the `fetch_requests` schema, with `queued_at` set to the current UTC time."""
    queued_at = convert_timezone(None, lit("UTC"), localtimestamp())
    return plan.select(
        col("place").alias("request_id"),
        col("id").alias("film_id"),
        queued_at.alias("queued_at"),
    )
