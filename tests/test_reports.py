"""Tests for report parameters, degenerate input, and reports that have no exact SQL reference."""

import random
from datetime import date
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col

from filmloom.reports import charts, correlations, franchises, people, rankings, trends
from filmloom.sources.tables import read_catalog
from tests.support import make_catalog_df, collect_sorted_values


@pytest.fixture
def sample_catalog(spark, data_root):
    return read_catalog(spark, str(data_root / "sf0.1"))


def test_rounded_reports_match_hand_computed_values(spark):
    columns = (
        "belongs_to_collection",
        "director",
        "budget_musd",
        "revenue_musd",
        "popularity",
        "vote_average",
    )
    films = [
        ("Saga", "Zed| Abe", 100.0, 500.004, 0.125, 8.0),
        ("Saga", "Abe|Zed", 200.0, 800.004, 0.125, 8.75),
        ("", None, 3.0, None, None, None),
        (None, "Cy|Cy", 50.0, 100.0, 1.015, 6.0),
    ]
    catalog = make_catalog_df(spark, [dict(zip(columns, film)) for film in films])
    assert collect_sorted_values(franchises.franchise_vs_standalone(catalog)) == [
        ("Franchise", 650.0, 350.0, 101.0, 0.12, 8.38, 3),
        ("Standalone", 100.0, 100.0, 50.0, 1.01, 6.0, 1),
    ]
    assert collect_sorted_values(franchises.top_franchises(catalog)) == [
        (1, "Saga", 2, 300.0, 150.0, 1300.01, 650.0, 8.38),
        (2, "", 1, 3.0, 3.0, 0.0, None, None),
    ]
    assert collect_sorted_values(people.top_directors(catalog)) == [
        (1, "Abe", 2, 1300.01, 8.38),
        (2, "Zed", 2, 1300.01, 8.38),
        (3, "Cy", 2, 200.0, 6.0),
    ]


def test_ranking_parameters(spark):
    catalog = make_catalog_df(
        spark, [{"runtime": runtime} for runtime in (90.0, None, 80.0, 80.0, 70.0)]
    )
    shortest_df = rankings.rank_films(
        catalog, "runtime", True, 2, lambda df: df.runtime > 75, ["absent", "id"]
    )
    assert shortest_df.collect() == [(1, 3), (2, 4)]
    assert rankings.rank_films(shortest_df, "id").collect() == [(1, 4), (2, 3)]
    with pytest.raises(ValueError, match="box_office"):
        rankings.rank_films(catalog, "box_office")


def test_ranking_thresholds_and_limit_exceeding_catalog_size(spark):
    film = {"revenue_musd": 50.0, "vote_average": 7.0, "popularity": 1.0}
    below_threshold = {"budget_musd": 9.99, "vote_count": 9}
    at_threshold = {"budget_musd": 10.0, "vote_count": 10}
    catalog = make_catalog_df(spark, [film | below_threshold, film | at_threshold])
    has_threshold = col("category").isin("highest_roi", "lowest_rated")
    assert collect_sorted_values(
        rankings.best_and_worst(catalog).where(has_threshold), "id"
    ) == [(2,), (2,)]
    assert (
        rankings.best_and_worst(
            catalog, length=5000, min_budget_musd=1, min_votes=1
        ).count()
        == 24
    )


def test_constant_measures_produce_nulls(spark):
    catalog = make_catalog_df(
        spark,
        [
            {"vote_average": 0.1, "popularity": float(n), "vote_count": 0}
            for n in range(30)
        ],
    )
    assert set(
        collect_sorted_values(
            trends.least_squares_line(catalog), "slope", "fitted_popularity"
        )
    ) == {(None, None)}
    assert trends.robust_line(catalog).collect() == [(30, None, None, None)]
    assert set(
        collect_sorted_values(
            charts.popularity_vs_rating_points(catalog), "marker_size"
        )
    ) == {(None,)}
    assert set(
        collect_sorted_values(
            correlations.measure_correlations(catalog), "pearson", "spearman"
        )
    ) == {(None, None)}


POINT_CLOUDS = {
    "a few huge hits": lambda rng: [
        (rng.uniform(0, 10), rng.paretovariate(0.6)) for _ in range(150)
    ],
    "many ties": lambda rng: [
        (rng.randint(5, 8), rng.randint(0, 3)) for _ in range(150)
    ],
    "one absurd rating": lambda rng: [
        (1e7, 3),
        *((x := rng.uniform(0, 10), x + rng.random()) for _ in range(100)),
    ],
    "a line and an outlier": lambda rng: [
        (4, 1000),
        *((x, 2 * x + 1) for x in range(30)),
    ],
    "a tight band far from zero": lambda rng: [
        (x, 1e6 + 3 * x + rng.gauss(0, 1e-3)) for x in range(100)
    ],
    "two points": lambda rng: [(1, 5), (3, 2)],
    "all zero": lambda rng: [(x, 0) for x in range(5)],
}


@pytest.mark.parametrize("cloud", POINT_CLOUDS)
def test_robust_line_matches_brute_force_minimum_mae(spark, cloud):
    points = POINT_CLOUDS[cloud](random.Random(1))
    x, y = np.array(points, float).T
    candidate_lines = (
        ((y2 - y1) / (x2 - x1), x1, y1)
        for (x1, y1), (x2, y2) in combinations(points, 2)
        if x1 != x2
    )
    min_mae = min(
        np.abs(y - y1 - slope * (x - x1)).mean() for slope, x1, y1 in candidate_lines
    )

    films = [
        {"vote_average": a, "popularity": b, "vote_count": 1} for a, b in zip(x, y)
    ] + [{"popularity": 1.0}]
    fit = trends.robust_line(make_catalog_df(spark, films)).first()
    assert fit.movie_count == len(points)
    assert fit.mean_abs_error == pytest.approx(
        np.abs(y - fit.intercept - fit.slope * x).mean(), abs=1e-9
    )
    assert fit.mean_abs_error <= min_mae * 1.001 + 1e-12


def test_approx_percentiles_are_within_rank_error_bound(sample_catalog):
    returns_pdf = (
        rankings.with_returns(sample_catalog)
        .select("type", "roi_percent")
        .toPandas()
        .dropna()
    )
    estimates = franchises.approx_roi_percentiles(
        sample_catalog.repartition(7)
    ).collect()
    assert len(estimates) == 2
    for film_type, count, *percentiles in estimates:
        roi_values = returns_pdf.roi_percent[returns_pdf.type == film_type]
        assert count == len(roi_values)
        for p, estimate in zip((0.1, 0.5, 0.9), percentiles):
            assert (roi_values < estimate).sum() <= (p + 0.001) * count + 1
            assert (roi_values > estimate).sum() <= (1.001 - p) * count + 1


def test_scatter_sample_is_uniform_per_decade_weighted_and_deterministic(spark):
    years = [1994] * 900 + [2001] * 30
    films = [
        {"release_date": date(year, 1, 1), "budget_musd": 1.0, "revenue_musd": 2.0}
        for year in years
    ]
    catalog = make_catalog_df(
        spark, [*films, {"budget_musd": 1.0, "revenue_musd": 2.0}]
    )
    sample_pdf = charts.scatter_sample(catalog).toPandas()

    assert sample_pdf.groupby("decade").id.nunique().to_dict() == {1990: 200, 2000: 30}
    assert sample_pdf.sample_weight.sum() == pytest.approx(930)
    assert (
        np.abs(
            np.sort(sample_pdf.id[sample_pdf.decade == 1990]) / 900
            - np.arange(200) / 200
        ).max()
        < 0.12
    )
    assert collect_sorted_values(
        charts.scatter_sample(catalog.repartition(5)), "id"
    ) == [(n,) for n in sorted(sample_pdf.id)]
