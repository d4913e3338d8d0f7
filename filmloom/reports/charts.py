"""Data for the two scatter charts. Rendering is left to an external plotting tool."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    desc,
    floor,
    greatest,
    lit,
    struct,
    substring,
    try_divide,
    xxhash64,
    year,
)

from filmloom.functions.columns import all_not_null
from filmloom.functions.films import decade_of, profit
from filmloom.operators.picking import top_per_key, top_rows
from filmloom.sources.tables import filtered

# Marker area scales from SMALLEST_MARKER at zero votes to SMALLEST_MARKER + MARKER_RANGE at the maximum vote count.
SMALLEST_MARKER, MARKER_RANGE = 50, 300
MAX_LABEL_LENGTH = 20


def complete_cases(catalog: DataFrame, *measures: str) -> DataFrame:
    """Select the id, title and given measures, dropping films where any of those measures is null."""
    return filtered(catalog, all_not_null(*measures)).select("id", "title", *measures)


def money_points(catalog: DataFrame) -> DataFrame:
    """Return films with non-null budget and revenue."""
    return complete_cases(catalog, "budget_musd", "revenue_musd")


def rating_points(catalog: DataFrame) -> DataFrame:
    """Return films with non-null popularity, rating and vote count."""
    return complete_cases(catalog, "popularity", "vote_average", "vote_count")


def revenue_vs_budget_points(catalog: DataFrame) -> DataFrame:
    """Return one point per film, with its profit and the endpoint of a break-even line spanning all points."""
    points = money_points(catalog)
    line_end = points.agg(F.max(greatest("budget_musd", "revenue_musd"))).scalar()
    return points.withColumns({"profit_musd": profit(), "line_end_musd": line_end})


def popularity_vs_rating_points(catalog: DataFrame) -> DataFrame:
    """Return one point per film, with marker size scaled by vote count. The size is null if no film has votes."""
    points = rating_points(catalog)
    normalized_votes = try_divide(
        "vote_count", points.agg(F.max("vote_count")).scalar()
    )
    return points.withColumn(
        "marker_size", normalized_votes * MARKER_RANGE + SMALLEST_MARKER
    )


def top_labels(catalog: DataFrame, per_chart: int = 3) -> DataFrame:
    """Return the top points of each scatter chart by y value, with truncated titles as labels."""

    def build_labels(
        chart: str, points: DataFrame, x_col: str, y_col: str
    ) -> DataFrame:
        label = substring("title", 1, MAX_LABEL_LENGTH).alias("label")
        top_points = top_rows(
            points.withColumnsRenamed({x_col: "x", y_col: "y"}),
            [desc("y"), "id"],
            per_chart,
        )
        return top_points.select(
            lit(chart).alias("chart"), "place", "id", label, "x", "y"
        )

    revenue_labels = build_labels(
        "revenue_vs_budget", money_points(catalog), "budget_musd", "revenue_musd"
    )
    return revenue_labels.union(
        build_labels(
            "popularity_vs_rating", rating_points(catalog), "vote_average", "popularity"
        )
    )


def revenue_budget_density(catalog: DataFrame, bin_width_musd: int = 10) -> DataFrame:
    """Bin revenue and budget into a 2D histogram, for catalogues too large to plot point by point."""

    def floor_to_bin(amount: Column) -> Column:
        return floor(amount / bin_width_musd) * bin_width_musd

    budget = col("budget_musd")
    revenue = col("revenue_musd")
    return (
        money_points(catalog)
        .groupBy(
            floor_to_bin(budget).alias("budget_from"),
            floor_to_bin(revenue).alias("revenue_from"),
        )
        .agg(
            count("*").alias("movie_count"),
            count_if(revenue > budget).alias("profitable_count"),
            avg(profit()).alias("mean_profit_musd"),
            F.min(struct(-revenue, "id"))["id"].alias("top_id"),
        )
    )


def scatter_sample(
    catalog: DataFrame, per_decade: int = 200, seed: int = 0
) -> DataFrame:
    """Return a uniform sample stratified by decade, with weights that sum to the population size.

    Films are selected in order of their hashed id, so the sample is deterministic for the same films
    and seed, regardless of partitioning or row order.
    """
    dated_films = complete_cases(catalog, "budget_musd", "revenue_musd", "release_date")
    population = dated_films.withColumn("decade", decade_of(year("release_date")))
    weights = population.groupBy("decade").agg(
        greatest(count("*") / per_decade, lit(1.0)).alias("sample_weight")
    )
    sampled = top_per_key(
        population, ["decade"], [xxhash64("id", lit(seed)), "id"], per_decade
    )
    weighted = sampled.join(
        broadcast(weights), "decade"
    )  # Safe to broadcast: one row per decade.
    return weighted.select(
        "id", "decade", "title", "budget_musd", "revenue_musd", "sample_weight"
    )
