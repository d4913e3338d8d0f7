"""Return on investment (ROI) by genre and by budget."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    when,
)

from filmloom.functions.films import film_type, roi_percent
from filmloom.functions.text import distinct_names, split_names, strip
from filmloom.operators.joins import salted_lookup_join
from filmloom.operators.ordering import add_row_numbers
from filmloom.operators.quantiles import exact_quantiles
from filmloom.workspace import materialize


def roi_by_genre(catalog: DataFrame) -> DataFrame:
    """Rank genres by ascending mean ROI. A genre listed twice for a film counts twice."""
    exploded = _with_roi(catalog).select(
        explode(split_names("genres")).alias("piece"), "roi"
    )
    genre_stats = exploded.groupBy(strip("piece").alias("genre")).agg(
        avg("roi").alias("mean_roi_percent"), count("*").alias("movie_count")
    )
    return add_row_numbers(genre_stats, ["mean_roi_percent", "genre"]).withColumns(
        {"place": col("place").cast("int"), "is_negative": col("mean_roi_percent") < 0}
    )


def roi_box_plots(catalog: DataFrame, iqr_multiplier: float = 1.5) -> DataFrame:
    """Compute exact ROI quartiles, whiskers and outlier counts per genre, robust to extreme ROI from tiny budgets.

    A value is an outlier if it is more than `iqr_multiplier` interquartile ranges below Q1 or above Q3.
    """
    genre_roi = _with_roi(catalog).select(
        "id", explode(distinct_names("genres")).alias("genre"), "roi"
    )
    quartiles = {"q1": 0.25, "median_roi": 0.5, "q3": 0.75}
    genre_quartiles = materialize(
        exact_quantiles(genre_roi, ["genre"], "roi", quartiles)
    )
    roi = col("roi")
    outlier_margin = iqr_multiplier * expr("q3 - q1")
    is_inlier = roi.between(col("q1") - outlier_margin, col("q3") + outlier_margin)
    return (
        salted_lookup_join(genre_roi, genre_quartiles, ["genre"], spread_by="id")
        .groupBy("genre")
        .agg(
            count("*").alias("movie_count"),
            *(F.max(name).alias(name) for name in quartiles),
            F.min(when(is_inlier, roi)).alias("whisker_low"),
            F.max(when(is_inlier, roi)).alias("whisker_high"),
            count_if(~is_inlier).alias("outlier_count"),
        )
    )


def budget_band_returns(catalog: DataFrame, num_bands: int = 10) -> DataFrame:
    """Compute break-even rate and pooled ROI per budget band and film type.

    Bands are equal-frequency bins, except that films with the same budget always fall in the same band.
    """
    films = _with_roi(catalog).select(
        "id", "budget_musd", "revenue_musd", film_type().alias("type")
    )
    ranked = add_row_numbers(
        films.select("budget_musd", "id"), ["budget_musd", "id"], size_as="films"
    )
    # Each band's upper bound is a budget quantile. A film's band is 1 plus the number of bounds below its budget.
    upper_bounds = ranked.agg(
        array(
            *(
                expr(
                    f"min(if(place * {num_bands} >= films * {band}, budget_musd, null))"
                )
                for band in range(1, num_bands + 1)
            )
        )
    )
    band = expr("size(filter(ends, band_end -> band_end < budget_musd)) + 1")
    return (
        films.withColumn("ends", lit(upper_bounds.first()[0]).cast("array<double>"))
        .groupBy(band.alias("band"), "type")
        .agg(
            count("*").alias("movie_count"),
            F.min("budget_musd").alias("min_budget_musd"),
            F.max("budget_musd").alias("max_budget_musd"),
            expr("avg(int(revenue_musd >= budget_musd)) AS break_even_share"),
            expr(
                "(sum(revenue_musd) - sum(budget_musd)) / sum(budget_musd) * 100 AS pooled_roi_percent"
            ),
        )
    )


def _with_roi(catalog: DataFrame) -> DataFrame:
    return catalog.filter("budget_musd > 0 AND revenue_musd IS NOT NULL").withColumn(
        "roi", roi_percent()
    )
