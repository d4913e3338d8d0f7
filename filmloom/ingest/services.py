"""Services that supply API responses for extraction."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from filmloom import schemas
from filmloom.ingest.policy import RetryPolicy
from filmloom.sources.tables import read_table


class FilmService(Protocol):
    """Interface for fetching responses for a DataFrame of requests."""

    @property
    def requests_per_wave(self) -> int | None:
        """Approximate number of requests to make before persisting outcomes; None if requests are free to repeat."""

    def ask(self, requests: DataFrame, endpoint: str, policy: RetryPolicy) -> DataFrame:
        """Return a call log (`schemas.API_CALLS_SCHEMA`) containing the attempts for these `(request_id, film_id)` rows.

        An optional `next_attempt` column gives the attempt number to start from. Evaluating the result must not call
        the service again.
        """

    def for_run(self, name: str) -> "FilmService":
        """Return the service scoped to the named run. This matters for services that keep a call log."""
        return self

    def earlier_calls(self, spark: SparkSession) -> DataFrame | None:
        """Return previously logged calls that the run can skip, or None if there are none."""
        return None


@dataclass(frozen=True)
class RecordedService(FilmService):
    """Replays responses from the call log of an earlier run, without delays. Use it to reprocess a run."""

    calls: DataFrame
    requests_per_wave = None

    def ask(self, requests: DataFrame, endpoint: str, policy: RetryPolicy) -> DataFrame:
        return self.calls.filter(col("endpoint") == endpoint)


@dataclass(frozen=True)
class ResumedService(FilmService):
    """Resumes a run from its call log alone, delegating only the remaining attempts to `service`."""

    calls: DataFrame
    service: FilmService

    @property
    def requests_per_wave(self) -> int | None:
        return self.service.requests_per_wave

    def ask(self, requests: DataFrame, endpoint: str, policy: RetryPolicy) -> DataFrame:
        return self.service.ask(requests, endpoint, policy)

    def for_run(self, name: str) -> FilmService:
        return ResumedService(self.calls, self.service.for_run(name))

    def earlier_calls(self, spark: SparkSession) -> DataFrame:
        service_calls = self.service.earlier_calls(spark)
        return (
            self.calls
            if service_calls is None
            else self.calls.select(*schemas.API_CALLS_SCHEMA).union(service_calls)
        )


def load_recorded_run(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, RecordedService]:
    """Return a data directory's fetch requests and a service that replays its call log."""
    return read_table(spark, data_dir, "fetch_requests"), RecordedService(
        read_table(spark, data_dir, "api_responses")
    )
