"""Live tables after every batch: late rows, withdrawals, and stops at the worst moment."""

import json
from datetime import datetime, timedelta
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from filmloom.sources.tables import write_table
from filmloom.streaming import queries, sql
from filmloom.streaming.feeds import replay_table, watch_folder
from filmloom.streaming.films import (
    CleanCatalog,
    ExtractedFilms,
    LatestFigures,
    SearchAlerts,
)
from filmloom.streaming.monitoring import FailureBursts, FetchHealth
from filmloom.streaming.reports import DailyMostPopular, YearlyBoxOffice
from tests.awkward_tables import make_edge_case_tables
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    make_catalog_df,
    table,
    collect_sorted_values,
    write_data_dir,
)

BASE_TIME = datetime(2025, 3, 1, 12)


@pytest.fixture
def feed(spark, tmp_path):
    """Land one more batch, then start the job afresh on its folder and return its table."""
    numbers = count()
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    def land(job, name, rows, **options):
        pq.write_table(make_arrow_table(name, rows), inbox / f"{next(numbers)}.parquet")
        return job(spark, str(tmp_path / "live"), **options).catch_up(
            watch_folder(spark, str(inbox), name)
        )

    return land


def raw_row(row_id, **cells):
    return {
        "row_id": row_id,
        "fetched_at": BASE_TIME,
        "id": "1",
        "title": "T",
        "status": "Released",
        **cells,
    }


def test_a_late_lower_row_takes_over_and_can_remove_the_film(feed):
    def after(row):
        return collect_sorted_values(
            feed(CleanCatalog, "raw_films", [row], min_filled=3), "row_id"
        )

    assert after(raw_row(5)) == [(5,)]
    assert after(raw_row(3, status="Planned")) == []
    assert after(raw_row(4)) == []
    assert after(raw_row(2)) == [(2,)]


def test_one_stream_serves_more_searches_than_fit_one_scan(spark, feed):
    searches = [
        {"search_id": n, "cast_pattern": pattern}
        for n, pattern in enumerate(["ada", "(", "bo", "cy", "ada"])
    ]
    stored = {
        "saved_searches": table(spark, "saved_searches", searches),
        "catalog": make_catalog_df(spark, [{"id": 9}]),
    }

    def after(*rows):
        return collect_sorted_values(
            feed(SearchAlerts, "raw_films", rows, per_scan=2, **stored),
            "search_id",
            "id",
            "title",
        )

    assert after(raw_row(5, cast_names="Ada"), raw_row(6, id="9", cast_names="Cy")) == [
        (0, 1, "T"),
        (4, 1, "T"),
    ]
    assert after(raw_row(7, title="U", cast_names="Ada|Bo")) == [
        (0, 1, "T"),
        (2, 1, "U"),
        (4, 1, "T"),
    ]


def test_credits_may_come_first_and_a_late_404_withdraws_the_film(feed):
    def after(endpoint, attempt, status, **document):
        call = {
            "request_id": 1,
            "endpoint": endpoint,
            "attempt": attempt,
            "sent_at": BASE_TIME,
            "status_code": status,
        }
        films = feed(
            ExtractedFilms, "api_responses", [call | {"body": json.dumps(document)}]
        )
        return collect_sorted_values(films, "title", "cast_size")

    assert after("credits", 1, 200, cast=[{}]) == []
    assert after("details", 2, 200, title="Found") == [("Found", 1)]
    assert after("details", 1, 404) == []


def test_a_batch_of_duplicates_rewrites_no_film_but_is_counted(spark, feed, tmp_path):
    feed(
        CleanCatalog,
        "raw_films",
        [raw_row(1), raw_row(2, id="2", status="Planned")],
        min_filled=3,
    )
    feed(
        CleanCatalog,
        "raw_films",
        [raw_row(3, budget="0"), raw_row(4, id="2"), raw_row(5, id=None)],
        min_filled=3,
    )
    assert count_stored_rows(tmp_path) == 2
    assert collect_sorted_values(
        CleanCatalog(spark, str(tmp_path / "live")).audit()
    ) == [(5, 1, 0, 0, 3, 0, 1, 1)]


def test_repeated_and_later_answers_rewrite_nothing(feed, tmp_path):
    calls = [
        {"request_id": 1, "endpoint": name, "status_code": 200, "body": "{}"}
        for name in ("details", "credits")
    ]
    for attempts in ([1], [1, 2]):
        films = feed(
            ExtractedFilms,
            "api_responses",
            [call | {"attempt": n} for call in calls for n in attempts],
        )
    assert (count_stored_rows(tmp_path), films.count(), len(films.columns)) == (
        2,
        1,
        32,
    )


def count_stored_rows(folder):
    return sum(
        pq.read_metadata(file).num_rows
        for file in (folder / "live" / "table").rglob("*.parquet")
    )


def test_a_refetch_moves_a_film_and_junk_amounts_leave_no_trace(feed):
    def after(*rows):
        return collect_sorted_values(
            feed(YearlyBoxOffice, "raw_films", rows),
            "year",
            "movie_count",
            "total_budget",
        )

    film = {"release_date": "1994-01-01", "budget": "100000", "revenue": "1"}
    assert after(
        raw_row(1, **film | {"budget": "1e300"}), raw_row(2, id="2", **film)
    ) == [(1994, 2, 1e294)]
    assert after(raw_row(3, **film | {"release_date": "1995-01-01"})) == [
        (1994, 1, 0.1),
        (1995, 1, 0.1),
    ]
    assert after(raw_row(4, id="2"), raw_row(0, **film)) == [(1995, 1, 0.1)]


def test_a_late_failure_joins_two_bursts(feed):
    def after(*failures):
        calls = [
            {
                "request_id": request,
                "endpoint": "details",
                "attempt": at,
                "sent_at": BASE_TIME + timedelta(seconds=at),
            }
            for request, at in failures
        ]
        return collect_sorted_values(
            feed(FailureBursts, "api_responses", calls), "failures", "requests_hit"
        )

    assert after((1, 0), (1, 120), (2, 121), (3, 182)) == [(1, 1), (1, 1), (2, 2)]
    assert after((2, 60), (1, 0)) == [(1, 1), (4, 2)]
    assert after((2, 60)) == [(1, 1), (4, 2)]


@pytest.mark.parametrize("files", [1, 7])
def test_a_table_of_one_file_or_many_is_replayed_whole_in_several_batches(
    spark, tmp_path, files
):
    rows = table(spark, "raw_films", [raw_row(n) for n in range(50)])
    write_table(rows.repartition(files), str(tmp_path), "raw_films")
    batches = []
    stream = replay_table(spark, str(tmp_path), "raw_films", str(tmp_path / "inbox"))
    writer = stream.writeStream.foreachBatch(
        lambda batch, _: batches.append(collect_sorted_values(batch))
    )
    writer.option("checkpointLocation", str(tmp_path / "offsets")).trigger(
        availableNow=True
    ).start().awaitTermination()
    assert len(batches) >= 3 and sorted(
        row for batch in batches for row in batch
    ) == collect_sorted_values(rows)
    assert (tmp_path / "inbox").exists() == (files == 1)


@pytest.mark.parametrize(
    ("job", "query", "statement"),
    [
        pytest.param(job, query, statement, id=query.__name__)
        for job, query, statement in [
            (ExtractedFilms, queries.stream_extract_films, sql.JOINED_RESPONSES_SQL),
            (CleanCatalog, queries.stream_clean_films, sql.CLEAN_CATALOG_SQL),
            (LatestFigures, queries.stream_latest_figures, sql.LATEST_METRICS_SQL),
            (SearchAlerts, queries.stream_search_alerts, sql.SEARCH_ALERTS_SQL),
            (
                YearlyBoxOffice,
                queries.stream_yearly_box_office,
                sql.CURRENT_BOX_OFFICE_SQL,
            ),
            (
                DailyMostPopular,
                queries.stream_daily_most_popular,
                sql.DAILY_MOST_POPULAR_SQL,
            ),
            (FetchHealth, queries.stream_fetch_health, sql.FETCH_HEALTH_SQL),
            (FailureBursts, queries.stream_failure_bursts, sql.FAILURE_BURSTS_SQL),
        ]
    ],
)
def test_a_stop_between_storing_a_batch_and_recording_it(
    spark, tmp_path, monkeypatch, job, query, statement
):
    data_dir = write_data_dir(tmp_path / "data", **make_edge_case_tables(seed=3))
    store = job.store

    def store_then_stop(self, changes, version):
        store(self, changes, version)
        if version == 2:
            raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(job, "store", store_then_stop)
        query(spark, str(data_dir), str(tmp_path / "out"))
    assert_matches_sql(
        query(spark, str(data_dir), str(tmp_path / "out")), statement, data_dir
    )
