"""Streaming queries that replay a table from a data directory in micro-batches and return the final state.

Rerunning a query with the same `output_dir` resumes it from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from filmloom import schemas
from filmloom.sources.tables import read_catalog, read_table
from filmloom.streaming.feeds import replay_table
from filmloom.streaming.films import (
    CleanCatalog,
    ExtractedFilms,
    LatestFigures,
    SearchAlerts,
)
from filmloom.streaming.live_table import LiveTable
from filmloom.streaming.monitoring import FailureBursts, FetchHealth
from filmloom.streaming.reports import DailyMostPopular, YearlyBoxOffice
from filmloom.workspace import resolve_output_folder


def stream_extract_films(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the raw film table incrementally by joining details and credits responses that arrive in any order."""
    films = ExtractedFilms(
        spark, f"{resolve_output_folder(spark, output_dir)}/extracted_films"
    )
    return _replay(films, data_dir, "api_responses").select(
        "request_id",
        "id",
        "title",
        "status",
        "budget",
        "revenue",
        *schemas.CREDIT_COLUMNS,
        "completed_at",
    )


def stream_clean_films(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a catalog equivalent to batch cleaning all raw films received so far."""
    catalog = CleanCatalog(
        spark, f"{resolve_output_folder(spark, output_dir)}/clean_catalog"
    )
    return _replay(catalog, data_dir, "raw_films")


def stream_latest_figures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the latest revenue, votes and popularity per film, seeded from the stored catalog."""
    folder = f"{resolve_output_folder(spark, output_dir)}/latest_figures"
    return _replay(
        LatestFigures(spark, folder, read_catalog(spark, data_dir)),
        data_dir,
        "raw_films",
    )


def stream_yearly_box_office(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain yearly box office aggregates, replacing a refetched film's values to avoid double counting."""
    report = YearlyBoxOffice(
        spark, f"{resolve_output_folder(spark, output_dir)}/live_yearly_box_office"
    )
    return _replay(report, data_dir, "raw_films")


def stream_daily_most_popular(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the top ten released films by popularity for each fetch date."""
    ranking = DailyMostPopular(
        spark, f"{resolve_output_folder(spark, output_dir)}/daily_most_popular"
    )
    return _replay(ranking, data_dir, "raw_films")


def stream_fetch_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track hourly extraction metrics: calls, responses, errors, throttling, retries and latency."""
    health = FetchHealth(
        spark, f"{resolve_output_folder(spark, output_dir)}/fetch_health"
    )
    return _replay(health, data_dir, "api_responses")


def stream_failure_bursts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group failed calls into bursts to identify service outages and count the affected requests."""
    bursts = FailureBursts(
        spark, f"{resolve_output_folder(spark, output_dir)}/failure_bursts"
    )
    return _replay(bursts, data_dir, "api_responses")


def stream_search_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Record one alert when a newly fetched film that is not yet in the catalog matches a saved search."""
    folder = f"{resolve_output_folder(spark, output_dir)}/search_alerts"
    alerts = SearchAlerts(
        spark,
        folder,
        read_table(spark, data_dir, "saved_searches"),
        read_catalog(spark, data_dir),
    )
    return _replay(alerts, data_dir, "raw_films")


def _replay(target: LiveTable, data_dir: str, table_name: str) -> DataFrame:
    return target.catch_up(
        replay_table(target.spark, data_dir, table_name, inbox=f"{target.folder}/inbox")
    )
