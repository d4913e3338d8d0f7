"""Tests for retries, restarts and the live fetcher. No test uses the network; all responses and API keys are fake."""

import io
import json
import logging
import pickle
import urllib.error
import urllib.request
from dataclasses import dataclass, field

import pytest

from filmloom.ingest import planning
from filmloom.ingest.extraction import extract
from filmloom.ingest.live import HttpTransport, LiveService
from filmloom.ingest.outcomes import fetch_outcomes, get_recorded_outcomes
from filmloom.ingest.policy import RetryPolicy
from filmloom.ingest.services import FilmService, ResumedService
from filmloom.plans import runs
from filmloom.sources.tables import create_fetch_requests
from tests.support import make_catalog_df, table, collect_sorted_values

# Test placeholder, not a real credential.
FAKE_API_KEY = "not a/real key"


@dataclass
class FakeFilmService(FilmService):
    """Fake service that records requests, returns 404 only for film 2, and can fail after `breaks_after` batches."""

    requests_per_wave = 5
    breaks_after: int | None = None
    asked: list[list[tuple[str, int]]] = field(default_factory=list)

    def ask(self, requests, endpoint, policy):
        if len(self.asked) == self.breaks_after:
            raise ConnectionError("stopped")
        rows = [row.asDict() for row in requests.collect()]
        self.asked.append([(endpoint, row["film_id"]) for row in rows])
        for row in rows:
            body = json.dumps({"id": row["film_id"]})
            row.update(
                endpoint=endpoint,
                attempt=1,
                status_code=404 if row["film_id"] == 2 else 200,
                body=body,
            )
        return table(requests.sparkSession, "api_responses", rows)

    def all_calls(self) -> list[tuple[str, int]]:
        return [call for batch in self.asked for call in batch]


def test_restart_fetches_only_pending_requests(spark, tmp_path, caplog):
    requests = create_fetch_requests(spark, range(1, 9))
    failing_service = FakeFilmService(breaks_after=3)
    healthy_service = FakeFilmService()
    with pytest.raises(ConnectionError):
        extract(requests, failing_service, str(tmp_path))
    with caplog.at_level(logging.INFO, "filmloom"):
        films = extract(requests, healthy_service, str(tmp_path))

    expected_ids = [1, 3, 4, 5, 6, 7, 8]
    expected_calls = [("credits", film_id) for film_id in expected_ids] + [
        ("details", film_id) for film_id in range(1, 9)
    ]
    assert (
        healthy_service.all_calls()
        and sorted(failing_service.all_calls() + healthy_service.all_calls())
        == expected_calls
    )
    assert collect_sorted_values(films, "id") == [
        (film_id,) for film_id in expected_ids
    ]
    assert "'succeeded': 7, 'failed': 1" in caplog.text


def test_changed_id_list_does_not_reuse_stale_responses(spark, tmp_path):
    extract(
        create_fetch_requests(spark, [1, 3, 4]),
        FakeFilmService(),
        str(tmp_path),
        finish=False,
    )
    service = FakeFilmService()
    films = extract(create_fetch_requests(spark, [1, 9]), service, str(tmp_path))
    assert collect_sorted_values(films, "request_id", "id") == [(1, 1), (2, 9)]
    assert service.all_calls() == [("details", 9), ("credits", 9)]


@pytest.mark.parametrize(
    ("policy", "expected"),
    [
        (RetryPolicy(), ("failed", 4, 7, 503)),
        (RetryPolicy(retries=0), ("failed", 1, 0, 503)),
        (RetryPolicy(retries=5, first_wait_seconds=2, growth=3), ("found", 5, 80, 200)),
    ],
)
def test_retry_policy_is_configurable(spark, policy, expected):
    attempts = enumerate([503, 401, None, 503, 200], start=1)
    responses = [
        {
            "request_id": 1,
            "endpoint": "details",
            "attempt": n,
            "status_code": status,
            "body": "{}",
        }
        for n, status in attempts
    ]
    outcomes = get_recorded_outcomes(
        create_fetch_requests(spark, [7]),
        table(spark, "api_responses", responses),
        policy,
    )
    details = outcomes.filter("endpoint = 'details'")
    assert collect_sorted_values(
        details, "outcome", "attempts", "waited_seconds", "status_code"
    ) == [expected]


def test_extraction_accepts_refetch_plan(spark, tmp_path):
    catalog = make_catalog_df(
        spark, [{"id": 5, "popularity": 1.0}, {"id": 6, "popularity": 9.0}]
    )
    plan = planning.plan_refetch(catalog, table(spark, "api_responses", []))
    films = extract(planning.to_fetch_requests(plan), FakeFilmService(), str(tmp_path))
    assert collect_sorted_values(films, "request_id", "id") == [(1, 6), (2, 5)]


def read_calls(spark, log_dir):
    return spark.read.option("recursiveFileLookup", True).parquet(str(log_dir))


def test_live_service_retries_with_exponential_backoff(spark, tmp_path):
    responses_by_route = {
        "/movie/2": [(404, "")],
        "/movie/3": [(None, None), (200, '{"cut'), (200, "{}")],
        "/movie/4": [(401, "")] * 4,
        "/movie/5/credits": [(404, "")],
    }

    def transport(route, timeout):
        assert timeout == 10
        return (
            responses_by_route[route].pop(0)
            if route in responses_by_route
            else (200, "{}")
        )

    service = LiveService(
        transport, str(tmp_path / "calls"), calls_per_second=1000, tasks=2
    )
    requests = create_fetch_requests(spark, [1, 2, 3, 4, 5, None])
    outcomes = fetch_outcomes(
        requests,
        service,
        str(tmp_path / "outcomes"),
        RetryPolicy(first_wait_seconds=0.1),
    )
    assert collect_sorted_values(
        outcomes, "request_id", "endpoint", "outcome", "attempts"
    ) == [
        (1, "credits", "found", 1),
        (1, "details", "found", 1),
        (2, "details", "not_found", 1),
        (3, "credits", "found", 1),
        (3, "details", "found", 3),
        (4, "details", "failed", 4),
        (5, "credits", "not_found", 1),
        (5, "details", "found", 1),
        (6, "details", "failed", 4),
    ]
    timestamps = [
        sent_at
        for (sent_at,) in collect_sorted_values(
            read_calls(spark, tmp_path / "calls").filter("film_id = 4"), "sent_at"
        )
    ]
    delays = [
        (later - earlier).total_seconds()
        for earlier, later in zip(timestamps, timestamps[1:])
    ]
    assert all(
        delay >= min_delay
        for delay, min_delay in zip(delays, [0.1, 0.2, 0.4], strict=True)
    )


def test_resumed_run_makes_only_remaining_attempts(spark, tmp_path):
    previous_calls = [
        (1, "details", 1, 200),
        (1, "credits", 1, 200),
        (2, "details", 1, 200),
        (3, "details", 2, 503),
    ]
    previous_calls += [(4, "details", 4, 503), (5, "details", 1, 404)]
    responses = [
        dict(zip(("request_id", "endpoint", "attempt", "status_code"), call), body="{}")
        for call in previous_calls
    ]
    live_service = LiveService(
        lambda route, timeout: (200, "{}"),
        str(tmp_path / "calls"),
        calls_per_second=1000,
    )
    service = ResumedService(table(spark, "api_responses", responses), live_service)

    films = extract(
        create_fetch_requests(spark, range(6)),
        service,
        str(tmp_path),
        RetryPolicy(first_wait_seconds=0),
    )
    assert collect_sorted_values(films, "request_id") == [(1,), (2,), (3,), (6,)]
    expected_calls = [
        (2, "credits", 1),
        (3, "credits", 1),
        (3, "details", 3),
        (6, "credits", 1),
        (6, "details", 1),
    ]
    assert (
        collect_sorted_values(
            read_calls(spark, tmp_path / "calls"), "request_id", "endpoint", "attempt"
        )
        == expected_calls
    )


def test_crash_after_logging_batch_does_not_duplicate_calls(
    spark, tmp_path, monkeypatch
):
    def raise_connection_error(*_):
        raise ConnectionError("stopped")

    requests = create_fetch_requests(spark, range(20))
    service = LiveService(
        lambda route, timeout: (200, "{}"),
        str(tmp_path / "calls"),
        calls_per_second=1000,
    )
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr("filmloom.ingest.outcomes.decide", raise_connection_error)
        extract(requests, service, str(tmp_path))
    assert read_calls(spark, tmp_path / "calls").count() == 20
    assert extract(requests, service, str(tmp_path)).count() == 20
    expected_calls = [
        (endpoint, film_id)
        for endpoint in ("credits", "details")
        for film_id in range(20)
    ]
    assert (
        collect_sorted_values(
            read_calls(spark, tmp_path / "calls"), "endpoint", "film_id"
        )
        == expected_calls
    )


def test_resumes_incomplete_run_and_refetches_after_completion(
    spark, tmp_path, monkeypatch
):
    def run_and_collect_titles(title, failing_id=None):
        def transport(route, timeout):
            film = {
                "id": int(route.split("/")[2]),
                "title": title,
                "status": "Released",
            }
            return (503, "") if film["id"] == failing_id else (200, json.dumps(film))

        service = LiveService(
            transport, str(tmp_path / "calls"), calls_per_second=1000, tasks=1
        )
        _, catalog = runs.fetch_and_clean(
            create_fetch_requests(spark, [1, 2]),
            service,
            str(tmp_path),
            RetryPolicy(0),
            3,
        )
        return collect_sorted_values(catalog, "id", "title")

    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(runs, "clean_and_save", None)
        run_and_collect_titles("Old", failing_id=2)
    assert run_and_collect_titles("Never asked for") == [(1, "Old")]
    assert run_and_collect_titles("New") == [(1, "New"), (2, "New")]


def test_each_batch_reads_only_its_own_files(spark, tmp_path):
    input_files = []

    class SpyFilmService(FakeFilmService):
        def ask(self, requests, endpoint, policy):
            input_files.extend(requests.inputFiles())
            assert (
                spark.read.parquet(*requests.inputFiles()).count()
                == requests.count()
                < 12
            )
            return super().ask(requests, endpoint, policy)

    fetch_outcomes(
        create_fetch_requests(spark, range(10, 22)), SpyFilmService(), str(tmp_path)
    )
    assert len(input_files) == len(set(input_files)) >= 6


def test_rate_limit_applies_across_all_tasks(spark, tmp_path):
    service = LiveService(
        lambda route, timeout: (200, "{}"), str(tmp_path), calls_per_second=40, tasks=4
    )
    calls = service.ask(
        create_fetch_requests(spark, range(120)), "details", RetryPolicy()
    )
    timestamps = [sent_at for (sent_at,) in collect_sorted_values(calls, "sent_at")]
    peak_calls_per_second = max(
        sum(0 <= (other - start).total_seconds() < 1 for other in timestamps)
        for start in timestamps
    )
    assert len(timestamps) == 120 and peak_calls_per_second <= 40 + service.tasks


@pytest.fixture
def transport(monkeypatch):
    monkeypatch.setenv("FILM_SERVICE_KEY", FAKE_API_KEY)
    return HttpTransport("https://films.example/3/", "FILM_SERVICE_KEY")


def test_api_key_is_sent_but_never_serialized_or_returned(transport, monkeypatch):
    def raise_unauthorized(url, timeout):
        assert (url, timeout) == (
            "https://films.example/3/movie/7?api_key=not+a%2Freal+key",
            10,
        )
        raise urllib.error.HTTPError(
            url, 401, "no", {}, io.BytesIO(f"{FAKE_API_KEY} in {url}".encode())
        )

    monkeypatch.setattr(urllib.request, "urlopen", raise_unauthorized)
    assert transport("/movie/7", 10) == (
        401,
        "*** in https://films.example/3/movie/7?api_key=***",
    )
    assert FAKE_API_KEY.encode() not in pickle.dumps(transport)


def test_network_error_returns_no_status_or_body(transport, monkeypatch):
    def raise_timeout(url, timeout):
        raise TimeoutError(url)

    monkeypatch.setattr(urllib.request, "urlopen", raise_timeout)
    assert transport("/movie/7", 10) == (None, None)


def test_missing_api_key_raises_error(transport, monkeypatch):
    monkeypatch.delenv("FILM_SERVICE_KEY")
    with pytest.raises(RuntimeError, match="FILM_SERVICE_KEY"):
        transport("/movie/7", 10)
