"""Retry policy and classification of API responses as terminal or retryable."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from filmloom.functions.documents import is_json_object

DETAILS, CREDITS = ENDPOINTS = ("details", "credits")
FOUND = "found"
NOT_FOUND = "not_found"
FAILED = "failed"


@dataclass(frozen=True)
class RetryPolicy:
    """Retry a failed call up to `retries` times with exponential backoff, multiplying the delay by `growth`."""

    retries: int = 3
    first_wait_seconds: float = 1
    growth: float = 2

    def __post_init__(self) -> None:
        if min(self.retries, self.first_wait_seconds, self.growth) < 0:
            raise ValueError(f"A retry policy can't have negative values: {self}")

    @property
    def max_attempts(self) -> int:
        return self.retries + 1

    @property
    def waits(self) -> list[float]:
        """The backoff delay in seconds before each attempt; 0, 1, 2 and 4 by default."""
        retry_delays = [
            self.first_wait_seconds * self.growth**retry
            for retry in range(self.retries)
        ]
        return [0, *retry_delays]

    def allows(self, attempt: Column) -> Column:
        """Return whether an attempt number is within the retry limit. Logs can also contain extra manual attempts."""
        return attempt.between(1, self.max_attempts)


DEFAULT_POLICY = RetryPolicy()


def verdict() -> Column:
    """Classify a logged call as `found` or `not_found`, or return null if it is retryable."""
    status = col("status_code")
    return when(status == 404, NOT_FOUND).when(
        (status == 200) & is_json_object("body"), FOUND
    )
