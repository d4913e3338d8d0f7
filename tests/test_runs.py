"""Tests for the end-to-end jobs and the CLI."""

import csv
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from filmloom import cli
from filmloom.ingest.sql import EXTRACTED_FILMS_SQL
from filmloom.plans import analysis, queries
from filmloom.plans.sql import FETCHED_CATALOG_SQL
from filmloom.reports import sql as reports
from filmloom.search import sql as search
from filmloom.sources.tables import read_catalog
from tests.support import run_sql, collect_sorted_values, write_data_dir

ANALYSIS_REFERENCE_SQL = {
    "summary_statistics": reports.SUMMARY_STATISTICS_SQL,
    "best_worst_rankings": f"FROM ({reports.BEST_AND_WORST_SQL}) WHERE place <= 5",
    "search_genres_actor": search.ACTOR_GENRES_SEARCH_SQL,
    "search_actor_director": search.ACTOR_DIRECTOR_SEARCH_SQL,
    "franchise_vs_standalone": reports.FRANCHISE_VS_STANDALONE_SQL,
    "top_franchises": reports.TOP_FRANCHISES_SQL,
    "top_directors": reports.TOP_DIRECTORS_SQL,
    "revenue_vs_budget_points": reports.REVENUE_VS_BUDGET_SQL,
    "roi_by_genre": reports.ROI_BY_GENRE_SQL,
    "popularity_vs_rating_points": reports.POPULARITY_VS_RATING_SQL,
    "yearly_box_office": reports.YEARLY_BOX_OFFICE_SQL,
    "franchise_metrics_long": reports.FRANCHISE_METRICS_SQL,
}


def count_csv_records(directory: str | Path) -> int:
    files = list(Path(directory).glob("*.csv"))
    assert files
    return sum(
        len(list(csv.DictReader(file.read_text().splitlines(keepends=True))))
        for file in files
    )


def test_full_run_writes_all_outputs_and_is_idempotent(spark, data_root, tmp_path):
    data_dir = data_root / "sf0.01"
    catalog = run_sql(FETCHED_CATALOG_SQL, data_dir)
    cleaned_dir = write_data_dir(tmp_path / "cleaned")
    pq.write_table(catalog, cleaned_dir / "film_catalog.parquet")
    expected = {
        name: len(run_sql(statement, cleaned_dir))
        for name, statement in ANALYSIS_REFERENCE_SQL.items()
    }
    expected |= {
        "raw": len(run_sql(EXTRACTED_FILMS_SQL, data_dir)),
        "clean": len(catalog),
    }

    for _ in range(2):
        manifest = queries.full_catalog_run(
            spark, str(data_dir), str(tmp_path / "out")
        ).collect()
        assert {output.output_name: output.row_count for output in manifest} == expected
        assert {
            output.output_name: count_csv_records(output.path) for output in manifest
        } == expected


def test_chart_table_failure_does_not_block_other_tables(
    spark, data_root, tmp_path, caplog
):
    data_dir = data_root / "sf0.001"
    manifest_df = analysis.write_chart_tables(
        read_catalog(spark, str(data_dir)).drop("genres"), str(tmp_path)
    )
    assert collect_sorted_values(manifest_df, "name", "status", "row_count") == [
        ("franchise_comparison", "written", 8),
        (
            "popularity_vs_rating",
            "written",
            len(run_sql(reports.POPULARITY_VS_RATING_SQL, data_dir)),
        ),
        (
            "revenue_vs_budget",
            "written",
            len(run_sql(reports.REVENUE_VS_BUDGET_SQL, data_dir)),
        ),
        ("roi_by_genre", "failed", None),
        (
            "yearly_trends",
            "written",
            len(run_sql(reports.YEARLY_BOX_OFFICE_SQL, data_dir)),
        ),
    ]
    assert "Could not write roi_by_genre" in caplog.text


@pytest.mark.parametrize(
    ("name", "rows"),
    [
        ("full_catalog_run", 14),
        ("carry_new_fields", 0),
        ("chart_datasets", 5),
        ("robust_popularity_trend", 1),
        ("scatter_sample", 0),
        ("actor_influence", 0),
        ("collaboration_communities", 0),
        ("more_like_this", 0),
        ("film_segments", 0),
        ("approx_busiest_actors", 0),
        ("approx_distinct_people", 0),
        ("approx_franchise_median_roi", 0),
        ("forecast_revenue", 0),
        ("predict_break_even", 0),
        ("impute_missing_budgets", 0),
        ("suggest_genres", 0),
    ],
)
def test_queries_without_reference_sql_handle_empty_tables(spark, tmp_path, name, rows):
    assert (
        len(
            cli.discover_queries()[name](spark, str(write_data_dir(tmp_path))).collect()
        )
        == rows
    )


def test_cli_commands_read_previous_stage_output(spark, data_root, tmp_path, capsys):
    data_dir = data_root / "sf0.001"
    source_args = [
        f"--requests={data_dir}/fetch_requests.parquet",
        f"--recorded-calls={data_dir}/api_responses.parquet",
    ]
    cli.main(
        [
            "run",
            f"{tmp_path}",
            *source_args,
            "--stop-after",
            "extract",
            "--retries",
            "2",
        ]
    )
    cli.main(
        ["reclean", f"{tmp_path}/raw", f"{tmp_path}", "--order-column", "request_id"]
    )
    cli.main(["analyze", f"{tmp_path}/clean", f"{tmp_path}", "--ranking-length", "2"])
    assert count_csv_records(tmp_path / "best_worst_rankings") == 24
    assert "total_movies" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("command", "table", "made"),
    [
        ("clean", "raw_films", "clean"),
        ("upsert", "raw_films", "_published"),
        ("charts", "film_catalog", "roi_by_genre"),
    ],
)
def test_cli_commands_accept_parquet_input(
    spark, data_root, tmp_path, command, table, made
):
    cli.main([command, str(data_root / "sf0.001" / f"{table}.parquet"), str(tmp_path)])
    assert any((tmp_path / made).iterdir())


def test_cli_lists_named_queries_and_writes_results(spark, data_root, tmp_path, capsys):
    cli.main(["list"])
    assert "Rank the ten directors" in capsys.readouterr().out
    cli.main(
        [
            "query",
            "top_directors",
            str(data_root / "sf0.001"),
            "--output",
            str(tmp_path),
        ]
    )
    assert len(pq.read_table(tmp_path / "top_directors.parquet")) == 10


def test_every_named_query_is_documented():
    docs_text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert [
        name for name in cli.discover_queries() if f"| `{name}` |" not in docs_text
    ] == []
