"""Tests comparing every query that has an exact expected result with its DuckDB reference SQL."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from filmloom.cleaning import queries as cleaning
from filmloom.cleaning import sql as cleaning_sql
from filmloom.ingest import queries as ingest
from filmloom.ingest import sql as ingest_sql
from filmloom.network import queries as network
from filmloom.network import sql as network_sql
from filmloom.plans import queries as plans
from filmloom.plans import sql as plans_sql
from filmloom.quality import queries as quality
from filmloom.quality import sql as quality_sql
from filmloom.reports import queries as reports
from filmloom.reports import sql as reports_sql
from filmloom.search import queries as search
from filmloom.search import sql as search_sql
from filmloom.session import settings
from filmloom.sources import queries as sources
from filmloom.sources import sql as sources_sql
from filmloom.streaming import queries as streaming
from filmloom.streaming import sql as streaming_sql
from tests.awkward_tables import make_edge_case_tables
from tests.support import assert_matches_sql, treated_as_large, write_data_dir

REFERENCE_SQL = {
    plans.fetch_and_clean: plans_sql.FETCHED_CATALOG_SQL,
    plans.save_raw_csv: plans_sql.SAVED_RAW_SQL,
    plans.analyze_saved_catalog: plans_sql.SAVED_FILES_SUMMARY_SQL,
    plans.analysis_report_export: plans_sql.REPORT_OUTLINE_SQL,
    ingest.extract_films: ingest_sql.EXTRACTED_FILMS_SQL,
    ingest.fetch_outcomes: ingest_sql.FETCH_OUTCOMES_SQL,
    ingest.extract_audit: ingest_sql.EXTRACT_AUDIT_SQL,
    ingest.resume_extract: ingest_sql.REQUEST_STATES_SQL,
    ingest.refetch_plan: ingest_sql.REFETCH_PLAN_SQL,
    ingest.parse_detail_payloads: ingest_sql.DETAIL_PAYLOADS_SQL,
    ingest.payload_schema_drift: ingest_sql.SCHEMA_DRIFT_SQL,
    ingest.flatten_credits: ingest_sql.CREDIT_ROWS_SQL,
    ingest.person_directory: ingest_sql.PERSON_DIRECTORY_SQL,
    ingest.refresh_catalog_credits: ingest_sql.REFRESHED_CREDITS_SQL,
    sources.load_raw_csv: sources_sql.LOADED_RAW_SQL,
    sources.load_catalog_csv: sources_sql.LOADED_CATALOG_SQL,
    sources.save_catalog_csv: sources_sql.SAVED_CATALOG_SQL,
    cleaning.clean_films: cleaning_sql.CLEAN_FILMS_SQL,
    cleaning.flatten_nested_cells: cleaning_sql.FLATTENED_CELLS_SQL,
    cleaning.convert_raw_values: cleaning_sql.CONVERTED_VALUES_SQL,
    cleaning.quarantine_rejected_rows: cleaning_sql.REJECTED_ROWS_SQL,
    cleaning.clean_audit: cleaning_sql.CLEAN_AUDIT_SQL,
    cleaning.reclean_saved_files: cleaning_sql.RECLEANED_FILES_SQL,
    cleaning.upsert_catalog: cleaning_sql.MERGED_CATALOG_SQL,
    cleaning.upsert_impact: cleaning_sql.MERGE_IMPACT_SQL,
    cleaning.company_directory: cleaning_sql.COMPANY_DIRECTORY_SQL,
    quality.raw_column_profile: quality_sql.COLUMN_PROFILE_SQL,
    quality.validate_catalog: quality_sql.CATALOG_FINDINGS_SQL,
    quality.film_change_history: quality_sql.CHANGE_HISTORY_SQL,
    quality.trending_films: quality_sql.TRENDING_FILMS_SQL,
    quality.duplicate_listings: quality_sql.DUPLICATE_LISTINGS_SQL,
    quality.merge_duplicate_listings: quality_sql.MERGED_LISTINGS_SQL,
    quality.name_variants: quality_sql.NAME_VARIANTS_SQL,
    reports.summary_statistics: reports_sql.SUMMARY_STATISTICS_SQL,
    reports.name_index: reports_sql.NAME_INDEX_SQL,
    reports.film_profit_roi: reports_sql.PROFIT_AND_ROI_SQL,
    reports.best_worst_rankings: reports_sql.BEST_AND_WORST_SQL,
    reports.rank_films_by_column: reports_sql.LONGEST_FILMS_SQL,
    reports.best_rated_per_decade: reports_sql.BEST_RATED_PER_DECADE_SQL,
    reports.franchise_vs_standalone: reports_sql.FRANCHISE_VS_STANDALONE_SQL,
    reports.franchise_metrics_long: reports_sql.FRANCHISE_METRICS_SQL,
    reports.top_franchises: reports_sql.TOP_FRANCHISES_SQL,
    reports.franchise_installments: reports_sql.INSTALLMENTS_SQL,
    reports.sequel_continuity: reports_sql.SEQUEL_CONTINUITY_SQL,
    reports.top_directors: reports_sql.TOP_DIRECTORS_SQL,
    reports.director_track_record: reports_sql.DIRECTOR_TRACK_RECORD_SQL,
    reports.director_actor_partnerships: reports_sql.PARTNERSHIPS_SQL,
    reports.actor_scorecard: reports_sql.ACTOR_SCORECARD_SQL,
    reports.yearly_box_office: reports_sql.YEARLY_BOX_OFFICE_SQL,
    reports.genre_year_leaders: reports_sql.GENRE_YEAR_LEADERS_SQL,
    reports.genre_yearly_growth: reports_sql.GENRE_YEARLY_GROWTH_SQL,
    reports.company_market_share: reports_sql.COMPANY_MARKET_SHARE_SQL,
    reports.release_competition: reports_sql.RELEASE_COMPETITION_SQL,
    reports.market_rollup: reports_sql.MARKET_ROLLUP_SQL,
    reports.roi_by_genre: reports_sql.ROI_BY_GENRE_SQL,
    reports.roi_distribution_by_genre: reports_sql.ROI_BOX_PLOTS_SQL,
    reports.budget_band_returns: reports_sql.BUDGET_BAND_RETURNS_SQL,
    reports.revenue_vs_budget_points: reports_sql.REVENUE_VS_BUDGET_SQL,
    reports.popularity_vs_rating_points: reports_sql.POPULARITY_VS_RATING_SQL,
    reports.chart_top_labels: reports_sql.TOP_LABELS_SQL,
    reports.revenue_budget_density: reports_sql.REVENUE_BUDGET_DENSITY_SQL,
    reports.popularity_trend_line: reports_sql.TREND_LINE_SQL,
    reports.measure_correlations: reports_sql.MEASURE_CORRELATIONS_SQL,
    search.search_films: search_sql.EXAMPLE_SEARCH_SQL,
    search.search_genres_actor: search_sql.ACTOR_GENRES_SEARCH_SQL,
    search.search_actor_director: search_sql.ACTOR_DIRECTOR_SEARCH_SQL,
    search.run_saved_searches: search_sql.SAVED_SEARCH_RESULTS_SQL,
    search.search_full_cast: search_sql.FULL_CAST_SEARCH_SQL,
    search.similar_films_by_people: search_sql.SIMILAR_BY_PEOPLE_SQL,
    network.collaboration_groups: network_sql.COLLABORATION_GROUPS_SQL,
    network.degrees_of_separation: network_sql.DEGREES_OF_SEPARATION_SQL,
    streaming.stream_extract_films: streaming_sql.JOINED_RESPONSES_SQL,
    streaming.stream_clean_films: streaming_sql.CLEAN_CATALOG_SQL,
    streaming.stream_latest_figures: streaming_sql.LATEST_METRICS_SQL,
    streaming.stream_yearly_box_office: streaming_sql.CURRENT_BOX_OFFICE_SQL,
    streaming.stream_daily_most_popular: streaming_sql.DAILY_MOST_POPULAR_SQL,
    streaming.stream_fetch_health: streaming_sql.FETCH_HEALTH_SQL,
    streaming.stream_failure_bursts: streaming_sql.FAILURE_BURSTS_SQL,
    streaming.stream_search_alerts: streaming_sql.SEARCH_ALERTS_SQL,
}

# A mean halfway between two hundredths may round either way, depending on floating-point summation order.
ROUNDED_QUERIES = (
    reports.franchise_vs_standalone,
    reports.franchise_metrics_long,
    reports.top_franchises,
    reports.top_directors,
)


def check(spark, query, data_dir: Path) -> None:
    tolerance = 0.0101 if query in ROUNDED_QUERIES else 1e-9
    assert_matches_sql(
        query(spark, str(data_dir)), REFERENCE_SQL[query], data_dir, tolerance
    )


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def data_dir(request, spark, data_root, tmp_path_factory):
    if request.param == "sample":
        yield data_root / "sf0.01"
    elif request.param == "empty":
        yield write_data_dir(tmp_path_factory.mktemp("empty"))
    else:
        # The test data spans a daylight saving time transition in this time zone.
        with treated_as_large(spark), settings(
            spark, {"spark.sql.session.timeZone": "America/New_York"}
        ):
            yield write_data_dir(
                tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=1)
            )


@pytest.fixture(scope="module")
def checks(request, spark, data_dir):
    """Run the checks for all selected queries in a thread pool, since each is mostly idle on small tables."""
    selected_queries = (
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module
    )
    pool = ThreadPoolExecutor(4)
    yield {
        query: pool.submit(check, spark, query, data_dir)
        for query in dict.fromkeys(selected_queries)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(checks, query):
    checks[query].result()
