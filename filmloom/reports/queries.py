"""Queries that read the catalogue from a data directory and run each report with its default settings."""

from pyspark.sql import DataFrame, SparkSession

from filmloom.reports import (
    charts,
    correlations,
    franchises,
    markets,
    people,
    rankings,
    returns,
    summary,
    trends,
)
from filmloom.sources.tables import read_catalog, read_table


def summary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the catalogue in one row: size, date range, financials, ratings, genres and franchise share."""
    return summary.summary_statistics(read_catalog(spark, data_dir))


def name_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the six delimited name columns into one row per film and name, for exact lookups."""
    return summary.build_name_index(read_catalog(spark, data_dir))


def film_profit_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each film's profit, return on investment (ROI) and type (franchise or standalone)."""
    films = rankings.with_returns(read_catalog(spark, data_dir))
    return films.select(
        "id",
        "title",
        "budget_musd",
        "revenue_musd",
        "profit_musd",
        "roi_percent",
        "type",
    )


def best_worst_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten best and worst films by revenue, budget, profit, ROI, votes, rating and popularity."""
    return rankings.best_and_worst(read_catalog(spark, data_dir))


def rank_films_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten longest films with at least 100 votes, including the `box_office` column if it exists."""
    return rankings.rank_films(
        read_catalog(spark, data_dir),
        "runtime",
        condition="vote_count >= 100",
        display_columns=["id", "title", "runtime", "box_office", "vote_count"],
    )


def best_rated_per_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten films per decade by Bayesian average rating."""
    return rankings.best_rated_per_decade(read_catalog(spark, data_dir))


def franchise_vs_standalone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare franchise and standalone films on revenue, median ROI, budget, popularity and rating."""
    return franchises.franchise_vs_standalone(read_catalog(spark, data_dir))


def franchise_metrics_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the data for the franchise comparison chart: one row per film type and metric."""
    return franchises.franchise_metrics_long(read_catalog(spark, data_dir))


def approx_franchise_median_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10th, 50th and 90th ROI percentiles for franchise and standalone films in a single pass."""
    return franchises.approx_roi_percentiles(read_catalog(spark, data_dir))


def top_franchises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten franchises with the highest total revenue."""
    return franchises.top_franchises(read_catalog(spark, data_dir))


def franchise_installments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sequel with the previous and first films in its franchise."""
    return franchises.installments(read_catalog(spark, data_dir))


def sequel_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sequel performance by the number of returning top-billed actors and whether a director returned."""
    return franchises.sequel_continuity(read_catalog(spark, data_dir))


def top_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten directors with the highest total revenue, crediting each co-director in full."""
    return people.top_directors(read_catalog(spark, data_dir))


def director_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute director metrics for each film, using earlier releases only."""
    return people.director_track_record(read_catalog(spark, data_dir))


def director_actor_partnerships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recurring director-actor pairs and aggregate their revenue and ratings."""
    return people.partnerships(read_catalog(spark, data_dir))


def actor_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each actor's film count, top billings, revenue, rating and highest-grossing film from full cast lists."""
    return people.actor_scorecard(
        read_catalog(spark, data_dir), read_table(spark, data_dir, "film_credits")
    )


def yearly_box_office(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean and total budget and revenue per release year."""
    return markets.yearly_box_office(read_catalog(spark, data_dir))


def genre_year_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the three highest-grossing films per genre and year, with their revenue share."""
    return markets.genre_year_leaders(read_catalog(spark, data_dir))


def genre_yearly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly revenue per genre, with year-over-year growth and a five-year moving average."""
    return markets.genre_yearly_growth(read_catalog(spark, data_dir))


def company_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each production company's share of yearly box office revenue."""
    return markets.company_market_share(read_catalog(spark, data_dir))


def release_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count same-genre releases within two weeks of each film, and compute its revenue share in that window."""
    return markets.release_competition(read_catalog(spark, data_dir))


def market_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate film count, revenue and rating by genre, country and decade, with all subtotals."""
    return markets.market_rollup(read_catalog(spark, data_dir))


def roi_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank genres by ascending mean ROI and flag those with a negative mean."""
    return returns.roi_by_genre(read_catalog(spark, data_dir))


def roi_distribution_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROI box plot statistics per genre."""
    return returns.roi_box_plots(read_catalog(spark, data_dir))


def budget_band_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pooled ROI and break-even rate per budget decile and film type."""
    return returns.budget_band_returns(read_catalog(spark, data_dir))


def revenue_vs_budget_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the data for the revenue vs. budget chart."""
    return charts.revenue_vs_budget_points(read_catalog(spark, data_dir))


def popularity_vs_rating_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the data for the popularity vs. rating chart."""
    return charts.popularity_vs_rating_points(read_catalog(spark, data_dir))


def chart_top_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the top three films to label on each scatter chart."""
    return charts.top_labels(read_catalog(spark, data_dir))


def revenue_budget_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin revenue and budget into a 2D histogram."""
    return charts.revenue_budget_density(read_catalog(spark, data_dir))


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of up to 200 films per decade, small enough to plot."""
    return charts.scatter_sample(read_catalog(spark, data_dir))


def popularity_trend_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares regression of popularity on rating, and return the line as 100 points."""
    return trends.least_squares_line(read_catalog(spark, data_dir))


def robust_popularity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a robust regression of popularity on rating to limit the influence of popularity outliers."""
    return trends.robust_line(read_catalog(spark, data_dir))


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between budget, revenue, popularity, rating, votes and runtime."""
    return correlations.measure_correlations(read_catalog(spark, data_dir))
