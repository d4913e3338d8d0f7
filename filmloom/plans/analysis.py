"""The standard analysis of a catalogue: seven reports and five chart tables."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from filmloom.plans.outputs import Output, write_outputs
from filmloom.reports import (
    charts,
    franchises,
    markets,
    people,
    rankings,
    returns,
    summary,
)
from filmloom.search import criteria
from filmloom.workspace import checkpoint

# Maps each standard chart to its table name and builder function.
CHARTS = {
    "revenue_vs_budget": ("revenue_vs_budget_points", charts.revenue_vs_budget_points),
    "roi_by_genre": ("roi_by_genre", returns.roi_by_genre),
    "popularity_vs_rating": (
        "popularity_vs_rating_points",
        charts.popularity_vs_rating_points,
    ),
    "yearly_trends": ("yearly_box_office", markets.yearly_box_office),
    "franchise_comparison": (
        "franchise_metrics_long",
        franchises.franchise_metrics_long,
    ),
}


@dataclass(frozen=True)
class ReportSettings:
    """Thresholds and search criteria for the standard reports."""

    ranking_length: int = 5
    min_budget_musd: float = 10
    min_votes: int = 10
    group_ranking_length: int = 10
    genre_actor: str = criteria.EXAMPLE_GENRE_ACTOR
    paired_actor: str = criteria.EXAMPLE_PAIRED_ACTOR
    paired_director: str = criteria.EXAMPLE_PAIRED_DIRECTOR


DEFAULT_SETTINGS = ReportSettings()


def write_analysis(
    catalog: DataFrame, output_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write all twelve tables and return their manifest. A failed chart table does not fail the job.

    Each table re-evaluates `catalog`, so pass a materialized DataFrame to avoid recomputing its lineage.
    """
    reports = {
        "franchise_vs_standalone": lambda: franchises.franchise_vs_standalone(catalog),
        "best_worst_rankings": lambda: rankings.best_and_worst(
            catalog,
            settings.ranking_length,
            settings.min_budget_musd,
            settings.min_votes,
        ),
        "search_genres_actor": lambda: criteria.search_by_actor_and_genres(
            catalog, settings.genre_actor
        ),
        "search_actor_director": lambda: criteria.search_by_actor_and_director(
            catalog, settings.paired_actor, settings.paired_director
        ),
        "summary_statistics": lambda: summary.summary_statistics(catalog),
        "top_franchises": lambda: franchises.top_franchises(
            catalog, settings.group_ranking_length
        ),
        "top_directors": lambda: people.top_directors(
            catalog, settings.group_ranking_length
        ),
    }
    outputs = [Output(name, build) for name, build in reports.items()]
    outputs += [
        Output(name, partial(build, catalog), optional=True)
        for name, build in CHARTS.values()
    ]
    return write_outputs(catalog.sparkSession, outputs, output_dir)


def write_chart_tables(catalog: DataFrame, output_dir: str) -> DataFrame:
    """Write each chart's table under the chart name, continuing on failure, and return the manifest."""
    outputs = [
        Output(chart, partial(build, catalog), optional=True)
        for chart, (_, build) in CHARTS.items()
    ]
    return write_outputs(catalog.sparkSession, outputs, output_dir)


def report_sections(catalog: DataFrame) -> dict[str, object]:
    """Build the sections of the text report: twelve rankings, three group reports and the film count."""
    ranked = checkpoint(rankings.best_and_worst(catalog))
    standalone_first = when(col("type") == "Standalone", 1).otherwise(2)
    return {
        **{
            category: ranked.filter(col("category") == category).select(
                "place", *rankings.DISPLAY_COLUMNS
            )
            for category in rankings.CATEGORIES
        },
        "franchise_vs_standalone": franchises.franchise_vs_standalone(
            catalog
        ).withColumn("place", standalone_first),
        "top_franchises": franchises.top_franchises(catalog),
        "top_directors": people.top_directors(catalog),
        "total_movies": catalog.count(),
    }
