"""Call the live film service from the executors under a job-wide rate limit."""

import json
import math
import os
import threading
import time
import urllib.error
import urllib.parse
import urllib.request
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from functools import partial
from http.client import HTTPException
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from filmloom import schemas
from filmloom.ingest.policy import CREDITS, DETAILS, RetryPolicy
from filmloom.ingest.services import FilmService
from filmloom.location import Location

# Endpoint path templates, relative to the base URL.
ROUTES = {DETAILS: "/movie/{}", CREDITS: "/movie/{}/credits"}

# Takes a route and a timeout in seconds; returns (status, body), or (None, None) if there was no response.
Transport = Callable[[str, float], tuple[int | None, str | None]]


@dataclass(frozen=True)
class HttpTransport:
    """HTTP GET transport that passes an API key in the query string.

    Only the *name* of the key's environment variable is serialized with the job. The key is read on the
    executor, so it never appears in a plan, task or event log. It is redacted from responses that echo it,
    and network errors, whose messages can include the URL, are returned as `(None, None)`.
    """

    base_url: str
    credential_variable: str
    credential_parameter: str = "api_key"

    def __call__(self, route: str, timeout: float) -> tuple[int | None, str | None]:
        credential = os.environ.get(self.credential_variable)
        if not credential:
            raise RuntimeError(
                f"The variable {self.credential_variable} is not set on the executors"
            )
        query = urllib.parse.urlencode({self.credential_parameter: credential})
        try:
            status, content = self._get(
                f"{self.base_url.rstrip('/')}{route}?{query}", timeout
            )
        except (OSError, HTTPException):
            return None, None
        except ValueError:
            raise ValueError(f"Not a usable service address: {self.base_url}") from None
        body = content.decode(errors="replace")
        for secret in (credential, urllib.parse.quote_plus(credential)):
            body = body.replace(secret, "***")
        return status, body

    @staticmethod
    def _get(url: str, timeout: float) -> tuple[int, bytes]:
        try:
            response = urllib.request.urlopen(url, timeout=timeout)
        except urllib.error.HTTPError as error_response:
            response = error_response
        with response:
            return response.status, response.read()


class RateLimiter:
    """Enforce a minimum interval between call start times across the threads of one task."""

    def __init__(self, interval_seconds: float):
        self._interval = interval_seconds
        self._next_turn = time.monotonic()
        self._lock = threading.Lock()

    def wait_for_turn(self) -> None:
        with self._lock:
            scheduled_at = max(self._next_turn, time.monotonic())
            self._next_turn = scheduled_at + self._interval
        _pause(scheduled_at - time.monotonic())


@dataclass(frozen=True)
class LiveService(FilmService):
    """Film service client that runs `tasks` parallel tasks and logs every attempt under `log_folder`.

    Each task gets an equal share of `calls_per_second`, including retries, and makes up to
    `connections_per_task` concurrent calls so that slow responses and backoff don't leave its quota unused.
    A restarted run resumes from its own call log, so an interruption loses at most `seconds_per_wave` of work.

    Keep `spark.speculation` disabled: speculative tasks would send duplicate API calls.
    """

    transport: Transport
    log_folder: str
    calls_per_second: float = 8
    timeout_seconds: float = 10
    tasks: int = 4
    connections_per_task: int = 8
    seconds_per_wave: float = 300

    @property
    def requests_per_wave(self) -> int:
        return math.ceil(self.calls_per_second * self.seconds_per_wave)

    def for_run(self, name: str) -> FilmService:
        return replace(self, log_folder=f"{self.log_folder}/{name}")

    def earlier_calls(self, spark: SparkSession) -> DataFrame | None:
        if not Location(spark, self.log_folder).exists():
            return None
        return spark.read.schema(schemas.to_ddl(schemas.API_CALLS_SCHEMA)).parquet(
            self.log_folder, recursiveFileLookup=True
        )

    def ask(self, requests: DataFrame, endpoint: str, policy: RetryPolicy) -> DataFrame:
        schema = StructType.fromDDL(schemas.to_ddl(schemas.API_CALLS_SCHEMA))
        first_attempt = (
            col("next_attempt") if "next_attempt" in requests.columns else lit(1)
        )
        pending = requests.select(
            "request_id", "film_id", first_attempt.alias("attempt")
        ).where(isnotnull("film_id"))
        fetch_partition = partial(
            self._fetch_all, endpoint, policy.waits, to_arrow_schema(schema)
        )
        path = f"{self.log_folder}/{endpoint}-{uuid.uuid4().hex}"
        pending.repartition(self.tasks, "request_id").mapInArrow(
            fetch_partition, schema
        ).write.parquet(path)
        return requests.sparkSession.read.schema(schema).parquet(path)

    def _fetch_all(
        self,
        endpoint: str,
        delays: list[float],
        schema: pa.Schema,
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        fetch_one = partial(
            self._fetch_one,
            endpoint,
            delays,
            RateLimiter(self.tasks / self.calls_per_second),
        )
        with ThreadPoolExecutor(self.connections_per_task) as pool:
            for batch in batches:
                calls = chain.from_iterable(pool.map(fetch_one, batch.to_pylist()))
                yield from pa.Table.from_pylist(list(calls), schema).to_batches()

    def _fetch_one(
        self,
        endpoint: str,
        delays: list[float],
        rate_limiter: RateLimiter,
        request: dict,
    ) -> list[dict]:
        calls = []
        for attempt in range(request["attempt"], len(delays) + 1):
            _pause(delays[attempt - 1])
            rate_limiter.wait_for_turn()
            sent_at = datetime.now(UTC).replace(tzinfo=None)
            start_time = time.monotonic()
            status, body = self.transport(
                ROUTES[endpoint].format(request["film_id"]), self.timeout_seconds
            )
            timing = {
                "sent_at": sent_at,
                "elapsed_ms": int((time.monotonic() - start_time) * 1000),
            }
            calls.append(
                dict(
                    request,
                    endpoint=endpoint,
                    attempt=attempt,
                    status_code=status,
                    body=body,
                    **timing,
                )
            )
            if status == 404 or (status == 200 and _is_json_object(body)):
                break
        return calls


def _pause(seconds: float) -> None:
    if seconds > 0:
        time.sleep(seconds)


def _is_json_object(body: str | None) -> bool:
    try:
        # `int` rejects NaN and Infinity, which are invalid JSON and are also rejected when parsing the stored log.
        return isinstance(json.loads(body or "", parse_constant=int), dict)
    except (ValueError, RecursionError):
        return False
