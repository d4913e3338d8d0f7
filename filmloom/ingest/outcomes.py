"""Apply the retry policy to a call log to produce one outcome per request and endpoint."""

from collections.abc import Iterator
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    min_by,
    pmod,
    try_element_at,
    when,
    xxhash64,
)

from filmloom.ingest.fetch_runs import FetchRun
from filmloom.ingest.policy import (
    CREDITS,
    DEFAULT_POLICY,
    DETAILS,
    ENDPOINTS,
    FAILED,
    FOUND,
    NOT_FOUND,
    RetryPolicy,
    verdict,
)
from filmloom.ingest.services import FilmService
from filmloom.location import Location
from filmloom.workspace import materialize, create_scratch_folder

_OUTCOMES_SCHEMA = (
    "request_id bigint, endpoint string, film_id bigint, outcome string, attempts int, "
    "waited_seconds int, status_code int, body string"
)


def decide(
    requests: DataFrame, calls: DataFrame, policy: RetryPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Resolve the outcome of each requested `(request_id, endpoint, film_id)` from a call log.

    The first attempt with a terminal response determines the outcome; without one, the outcome is `failed`.
    Attempts missing from the log count as network errors. `last_recorded` is the highest logged attempt number.
    """
    attempt = col("attempt")
    terminal_attempt = when(isnotnull("verdict"), attempt)
    final_attempt = coalesce(
        terminal_attempt, when(attempt == policy.max_attempts, attempt)
    )
    responses = (
        calls.filter(policy.allows(attempt))
        .withColumn("verdict", verdict())
        .groupBy("request_id", "endpoint")
        .agg(
            min_by("verdict", terminal_attempt).alias("verdict"),
            F.min(terminal_attempt).alias("settled"),
            min_by("status_code", final_attempt).alias("status_code"),
            min_by(when(col("verdict") == FOUND, col("body")), terminal_attempt).alias(
                "body"
            ),
            F.max(attempt).alias("last_recorded"),
        )
    )
    attempts = coalesce("settled", lit(policy.max_attempts))
    return requests.join(responses, ["request_id", "endpoint"], "left").select(
        "request_id",
        "endpoint",
        "film_id",
        coalesce("verdict", lit(FAILED)).alias("outcome"),
        attempts.alias("attempts"),
        seconds_for_attempt(list(accumulate(policy.waits)), attempts).alias(
            "waited_seconds"
        ),
        "status_code",
        "body",
        "last_recorded",
    )


def get_recorded_outcomes(
    requests: DataFrame, calls: DataFrame, policy: RetryPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Compute a run's outcomes in one pass over its call log. Credits are included only if details were found."""
    endpoint_requests = requests.select(
        "request_id", explode(lit(list(ENDPOINTS))).alias("endpoint"), "film_id"
    )
    # Each window partition has at most two rows, one per endpoint.
    details_found = bool_or(has_outcome(DETAILS, FOUND)).over(
        Window.partitionBy("request_id")
    )
    outcomes = decide(endpoint_requests, calls, policy).withColumn(
        "counts", details_found | (col("endpoint") == DETAILS)
    )
    return outcomes.filter("counts").drop("counts")


def fetch_outcomes(
    requests: DataFrame,
    service: FilmService,
    folder: str,
    policy: RetryPolicy = DEFAULT_POLICY,
    finish: bool = True,
) -> DataFrame:
    """Fetch all details, then credits for the films found, and store the outcomes as a run in `folder`.

    An unfinished run is resumed without repeating calls that it has stored or that the service has logged for it.
    After a finished run, everything is refetched. Callers with downstream processing should pass
    `finish=False` and finish the `FetchRun` themselves.
    """
    run = FetchRun(requests.sparkSession, folder)
    service = service.for_run(run.name)
    logged_calls = service.earlier_calls(requests.sparkSession)
    details = _fetch_endpoint(requests, DETAILS, service, logged_calls, run, policy)
    credits = _fetch_endpoint(
        details.filter(col("outcome") == FOUND),
        CREDITS,
        service,
        logged_calls,
        run,
        policy,
    )
    if finish:
        run.finish()
    return details.unionByName(credits)


def audit_outcomes(outcomes: DataFrame) -> DataFrame:
    """Summarize a run in one row: requested, succeeded and failed counts, failures by reason, and total calls."""
    counts = outcomes.agg(
        count_if(col("endpoint") == DETAILS).alias("requested"),
        count_if(has_outcome(DETAILS, NOT_FOUND)).alias("details_not_found"),
        count_if(has_outcome(DETAILS, FAILED)).alias("details_failed"),
        count_if(has_outcome(CREDITS, FAILED)).alias("credits_failed"),
        count_if(has_outcome(CREDITS, NOT_FOUND)).alias("without_credits"),
        coalesce(F.sum("attempts"), lit(0)).alias("calls"),
    )
    failed = expr("details_not_found + details_failed + credits_failed")
    succeeded = col("requested") - failed
    return counts.select(
        "requested",
        succeeded.alias("succeeded"),
        failed.alias("failed"),
        *counts.columns[1:],
    )


def has_outcome(endpoint: str, outcome: str) -> Column:
    """Return whether a row matches the given endpoint and outcome."""
    return (col("endpoint") == endpoint) & (col("outcome") == outcome)


def seconds_for_attempt(seconds_by_attempt: list[float], attempt: Column) -> Column:
    """Look up the duration for a 1-based attempt number, rounded to whole seconds."""
    return try_element_at(
        lit([round(seconds) for seconds in seconds_by_attempt]), attempt
    )


def _fetch_endpoint(
    requests: DataFrame,
    endpoint: str,
    service: FilmService,
    logged_calls: DataFrame | None,
    run: FetchRun,
    policy: RetryPolicy,
) -> DataFrame:
    spark = requests.sparkSession
    path = f"{run.folder}/{endpoint}"
    is_resuming = Location(spark, path).exists()
    Location(spark, path).make_folder()
    pending = requests.select("request_id", "film_id", lit(endpoint).alias("endpoint"))
    if is_resuming:
        pending = materialize(
            _join_on_request(
                pending, spark.read.schema(_OUTCOMES_SCHEMA).parquet(path), "anti"
            )
        )
    if logged_calls is not None:
        recovered = materialize(
            decide(
                pending,
                _join_on_request(logged_calls, pending, "semi", or_unnamed=True),
                policy,
            )
        )
        recovered = recovered.withColumn(
            "next_attempt", coalesce("last_recorded", lit(0)) + 1
        )
        needs_fetch = (col("outcome") == FAILED) & policy.allows(col("next_attempt"))
        recovered.filter(~needs_fetch).drop(
            "last_recorded", "next_attempt"
        ).write.parquet(path, mode="append")
        pending = recovered.filter(needs_fetch).select(*pending.columns, "next_attempt")
    for batch in _split_into_batches(pending, service.requests_per_wave):
        outcomes = decide(batch, service.ask(batch, endpoint, policy), policy)
        outcomes.drop("last_recorded").write.parquet(path, mode="append")
    stored_outcomes = spark.read.schema(_OUTCOMES_SCHEMA).parquet(path)
    return (
        _join_on_request(stored_outcomes, requests, "semi")
        if is_resuming
        else stored_outcomes
    )


def _split_into_batches(
    requests: DataFrame, batch_size: int | None
) -> Iterator[DataFrame]:
    """Yield batches of roughly `batch_size` requests. The requests are written once, partitioned by batch."""
    if batch_size is None:
        yield requests
        return
    spark = requests.sparkSession
    folder = create_scratch_folder(spark)
    batched = requests.withColumn(
        "wave", pmod(xxhash64("request_id"), lit(requests.count() // batch_size + 1))
    )
    batched.repartition("wave").write.partitionBy("wave").parquet(folder, mode="append")
    for name in sorted(Location(spark, folder).names()):
        if name.startswith("wave="):
            yield spark.read.schema(requests.schema).parquet(f"{folder}/{name}")


def _join_on_request(
    left: DataFrame, right: DataFrame, how: str, or_unnamed: bool = False
) -> DataFrame:
    """Join on both `request_id` and `film_id` so that a changed ID list can't reuse another film's responses."""
    right = right.selectExpr("request_id AS other_request", "film_id AS other_film")
    film_id_matches = expr("film_id <=> other_film") | (isnull("film_id") & or_unnamed)
    return left.join(right, expr("request_id = other_request") & film_id_matches, how)
