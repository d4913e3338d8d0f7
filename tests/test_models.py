"""Tests for model accuracy on held-out sample data, and for behaviour on small and edge-case catalogues."""

from datetime import date

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import upper

from filmloom.models import box_office, genres, segments
from filmloom.sources.tables import nan_to_null, read_catalog
from tests.awkward_tables import make_edge_case_tables
from tests.support import make_catalog_df, table, collect_sorted_values


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def catalog(request, spark, data_root):
    return read_catalog(spark, str(data_root / request.param))


def split_train_test(estimates_df, catalog, *columns):
    films_pdf = estimates_df.join(catalog.select("id", *columns), "id").toPandas()
    return (
        films_pdf[films_pdf.data_role == "train"],
        films_pdf[films_pdf.data_role == "test"],
    )


def root_mean_square(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def test_revenue_forecast_beats_mean_and_budget_regression_baselines(catalog, tmp_path):
    trained = box_office.train_revenue_forecast(catalog).save(str(tmp_path), "model")
    train, test = split_train_test(trained.estimates, catalog, "budget_musd")
    log_revenue = np.log(test.revenue_musd)
    baseline_coeffs = np.polyfit(
        np.log(train.budget_musd), np.log(train.revenue_musd), 1
    )
    log_rmse = root_mean_square(np.log(test.predicted_revenue_musd) - log_revenue)
    assert trained.quality == {
        "test_films": len(test),
        "log_rmse": pytest.approx(log_rmse),
    }
    assert log_rmse <= 0.7 * root_mean_square(
        np.log(train.revenue_musd).mean() - log_revenue
    )
    assert log_rmse <= 0.95 * root_mean_square(
        np.polyval(baseline_coeffs, np.log(test.budget_musd)) - log_revenue
    )

    unreleased_df = catalog.drop(
        "revenue_musd", "vote_count", "vote_average", "popularity"
    )
    reloaded_predictions = dict(
        box_office.forecast_revenue(
            PipelineModel.load(str(tmp_path / "model")), unreleased_df
        ).collect()
    )
    assert [reloaded_predictions[film_id] for film_id in test.id] == pytest.approx(
        list(test.predicted_revenue_musd)
    )


def test_break_even_model_meets_roc_auc_threshold_and_beats_baseline_brier_score(
    catalog, tmp_path
):
    trained = box_office.train_break_even(catalog).save(str(tmp_path), "model")
    train, test = split_train_test(trained.estimates, catalog)
    labels = test.broke_even.to_numpy(bool)
    probabilities = test.probability.to_numpy()
    roc_auc = np.mean(probabilities[labels][:, None] > probabilities[~labels])
    # With about 100 test films, the AUC is uncertain by about 0.05, so small test sets use a looser threshold.
    assert roc_auc >= (0.64 if len(test) >= 500 else 0.55)
    assert trained.quality["roc_area"] == pytest.approx(roc_auc, abs=0.01)
    assert np.mean((probabilities - labels) ** 2) < np.mean(
        (train.broke_even.mean() - labels) ** 2
    )

    unreleased_df = catalog.drop(
        "revenue_musd", "vote_count", "vote_average", "popularity"
    )
    reloaded_predictions = dict(
        box_office.predict_break_even(
            PipelineModel.load(str(tmp_path / "model")), unreleased_df
        ).collect()
    )
    assert [reloaded_predictions[film_id] for film_id in test.id] == pytest.approx(
        list(probabilities)
    )


def test_budget_imputation_beats_mean_baseline_and_preserves_known_budgets(catalog):
    estimates_df = box_office.train_budget_estimate(catalog).estimates
    train, test = split_train_test(estimates_df, catalog)
    log_budget = np.log(test.budget_musd)
    log_rmse = root_mean_square(np.log(test.estimated_budget_musd) - log_budget)
    assert log_rmse <= 0.65 * root_mean_square(
        np.log(train.budget_musd).mean() - log_budget
    )
    is_correctly_imputed = "filled_budget_musd = if(budget_musd >= 0.01, budget_musd, estimated_budget_musd)"
    assert estimates_df.where(is_correctly_imputed).count() == catalog.count()


def test_genre_suggestions_are_accurate_and_case_insensitive(catalog):
    trained = genres.train_genre_suggester(catalog)
    _, test = split_train_test(trained.estimates, catalog, "genres")
    is_correct = [
        film.suggested_genre in map(str.strip, film.genres.split("|"))
        for film in test.itertuples()
    ]
    assert np.mean(is_correct) >= 0.8 and trained.quality[
        "share_right"
    ] == pytest.approx(np.mean(is_correct))

    uppercase_df = catalog.where("overview IS NOT NULL").withColumn(
        "overview", upper("overview")
    )
    suggestions_df = genres.suggest_genres(trained.model, uppercase_df)
    assert collect_sorted_values(
        suggestions_df, "id", "suggested_genre"
    ) == collect_sorted_values(trained.estimates, "id", "suggested_genre")


def test_segments_are_compact_and_numbered_by_revenue(catalog):
    assignments_df, summaries = segments.segment_films(catalog)
    films_pdf = (
        assignments_df.join(catalog, "id")
        .select("segment", "distance", *segments.FEATURE_COLUMNS)
        .toPandas()
    )
    features = np.column_stack(
        [
            np.log(films_pdf[["budget_musd", "revenue_musd", "popularity"]]),
            films_pdf.vote_average,
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[films_pdf.segment == segment].mean(axis=0) for segment in range(1, 7)]
    )
    distances = np.linalg.norm(features[:, None] - centroids, axis=2)

    assert np.all(np.diff(centroids[:, 1]) > 0)
    assert list(films_pdf.distance) == pytest.approx(
        distances[films_pdf.index, films_pdf.segment - 1]
    )
    assert (
        np.mean(distances.argmin(axis=1) + 1 == films_pdf.segment) >= 0.95
        and np.mean(films_pdf.distance**2) <= 2
    )
    assert {
        s["segment"]: s["movie_count"] for s in summaries
    } == films_pdf.segment.value_counts().to_dict()


@pytest.mark.parametrize("points", [1, 3, 6])
def test_each_distinct_point_gets_a_segment_regardless_of_frequency(spark, points):
    film = {
        "budget_musd": 1.0,
        "popularity": 1.0,
        "vote_average": 5.0,
        "vote_count": 10,
    }
    revenues = (
        [1.0] * 300
        + [1 + n * n / 1e3 for n in range(points - 1)]
        + [1e4] * (points > 1)
    )
    assignments_df, _ = segments.segment_films(
        make_catalog_df(spark, [film | {"revenue_musd": r} for r in revenues])
    )
    assert [
        segment for _, segment in collect_sorted_values(assignments_df, "id", "segment")
    ][-points:] == list(range(1, points + 1))


def build_small_catalogs() -> dict[str, list[dict]]:
    film = {
        "id": 1,
        "title": "One",
        "budget_musd": 5.0,
        "revenue_musd": 9.0,
        "overview": "",
        "genres": "Drama",
    }
    older_film = film | {"release_date": date(2000, 1, 1)}
    return {
        "awkward": make_edge_case_tables(seed=2)["film_catalog"],
        "one film to learn from": [
            older_film,
            film | {"id": 5, "release_date": date(2021, 1, 1), "runtime": 1e300},
        ],
        "nothing but equal films": [
            older_film | {"id": n, "genres": None if n in (1, 2) else "Drama"}
            for n in (0, 1, 2, 7)
        ],
    }


@pytest.mark.parametrize("name", build_small_catalogs())
def test_estimates_stay_in_range_on_edge_case_catalogs(spark, name):
    films_df = nan_to_null(table(spark, "film_catalog", build_small_catalogs()[name]))
    range_checks = {
        box_office.train_revenue_forecast: "predicted_revenue_musd BETWEEN 1e-30 AND 1e30",
        box_office.train_break_even: "probability BETWEEN 0 AND 1",
        box_office.train_budget_estimate: "estimated_budget_musd BETWEEN 1e-30 AND 1e30",
        genres.train_genre_suggester: "suggested_genre IS NOT NULL AND confidence BETWEEN 0 AND 1",
    }
    for train_fn, condition in range_checks.items():
        assert (
            train_fn(films_df)
            .estimates.selectExpr(f"bool_and(({condition}) <=> true)")
            .first()[0]
        ), train_fn.__name__


def test_revenue_forecast_learns_high_cardinality_company_feature(spark):
    films = [
        {
            "production_companies": f"Studio {n % 1500}",
            "revenue_musd": 100.0 if n % 2 else 1.0,
        }
        | {"budget_musd": 10.0, "release_date": date(2000, 1, 1)}
        for n in range(4500)
    ]
    estimates_df = box_office.train_revenue_forecast(
        make_catalog_df(spark, films)
    ).estimates
    reflects_company_effect = (
        "if(revenue_musd > 10, predicted_revenue_musd > 12, predicted_revenue_musd < 8)"
    )
    assert estimates_df.where(reflects_company_effect).count() > 4200


def test_revenue_forecast_falls_back_to_budget_without_training_data(spark):
    films_df = make_catalog_df(
        spark, [{"release_date": date(2024, 1, 1), "budget_musd": 5.0}]
    )
    assert box_office.train_revenue_forecast(films_df).estimates.collect() == [
        (1, "unlabelled", None, 5.0)
    ]
