"""Model queries over the catalogue in a data folder. Each query logs its model's metrics."""

import logging

from pyspark.sql import DataFrame, SparkSession

from filmloom.models import box_office, genres, segments
from filmloom.sources.tables import read_catalog
from filmloom.workspace import resolve_output_folder

log = logging.getLogger(__name__)


def forecast_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast each film's revenue from pre-release features and save the model."""
    trained = box_office.train_revenue_forecast(read_catalog(spark, data_dir))
    return (
        trained.save(resolve_output_folder(spark, output_dir), "revenue_model")
        .report("the revenue forecast")
        .estimates
    )


def predict_break_even(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each film's break-even probability from pre-release features and save the model."""
    trained = box_office.train_break_even(read_catalog(spark, data_dir))
    return (
        trained.save(resolve_output_folder(spark, output_dir), "break_even_model")
        .report("the break-even model")
        .estimates
    )


def impute_missing_budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing budgets so that those films can be included in ROI analyses."""
    return (
        box_office.train_budget_estimate(read_catalog(spark, data_dir))
        .report("the budget estimate")
        .estimates
    )


def suggest_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a genre from each overview so that genre searches and reports can include unlabelled films."""
    return (
        genres.train_genre_suggester(read_catalog(spark, data_dir))
        .report("the genre suggestions")
        .estimates
    )


def film_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster films into six commercial segments by budget, revenue, popularity and rating."""
    films, summaries = segments.segment_films(read_catalog(spark, data_dir))
    for summary in summaries:
        log.info("Film segment: %s", summary)
    return films
