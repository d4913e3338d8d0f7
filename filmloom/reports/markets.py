"""Box office reports by year, genre, company and country."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    explode_outer,
    expr,
    isnotnull,
    lag,
    lead,
    lit,
    size,
    try_divide,
    unix_date,
    when,
    year,
)

from filmloom.functions.columns import all_not_null, explode_with_size, evaluate_once
from filmloom.functions.films import decade_of
from filmloom.functions.text import distinct_names
from filmloom.functions.values import total
from filmloom.operators.joins import salted_lookup_join
from filmloom.operators.picking import top_per_key
from filmloom.sources.tables import filtered
from filmloom.workspace import materialize

ALL, UNKNOWN = "(all)", "(unknown)"


def yearly_box_office(catalog: DataFrame) -> DataFrame:
    """Compute mean and total budget and revenue per release year, over films where both amounts are non-null."""
    return (
        filtered(catalog, all_not_null("release_date", "budget_musd", "revenue_musd"))
        .groupBy(year("release_date").alias("year"))
        .agg(
            avg("budget_musd").alias("avg_budget"),
            F.sum("budget_musd").alias("total_budget"),
            avg("revenue_musd").alias("avg_revenue"),
            F.sum("revenue_musd").alias("total_revenue"),
        )
    )


def genre_year_leaders(catalog: DataFrame, length: int = 3) -> DataFrame:
    """Return the highest-grossing films per genre and year, with each film's share of the group's revenue."""
    genre_films = _explode_genre_revenue(catalog)
    top_films = top_per_key(
        genre_films, ["genre", "year"], [desc("revenue_musd"), "id"], length
    )
    return top_films.join(
        _aggregate_by_genre_year(genre_films), ["genre", "year"]
    ).selectExpr(
        "genre",
        "year",
        "place",
        "id",
        "title",
        "revenue_musd",
        "movie_count",
        "revenue_musd / total_revenue_musd AS revenue_share",
    )


def genre_yearly_growth(catalog: DataFrame, moving_avg_years: int = 5) -> DataFrame:
    """Compute yearly revenue, growth, moving average and running total per genre, filling missing years with 0."""
    # Window partitions stay small: at most one row per calendar year.
    genre_window = Window.partitionBy("genre").orderBy("year")
    next_year = coalesce(lead("year").over(genre_window), col("year") + 1)
    gap_filled = (
        _aggregate_by_genre_year(_explode_genre_revenue(catalog))
        .withColumn("gap", next_year - col("year"))
        .withColumn("step", expr("explode(sequence(0, gap - 1))"))
        .selectExpr(
            "genre",
            "year + step AS year",
            "if(step = 0, movie_count, 0) AS movie_count",
            "if(step = 0, total_revenue_musd, 0) AS total_revenue_musd",
        )
    )
    revenue = col("total_revenue_musd")
    previous_revenue = lag(revenue).over(genre_window)
    return gap_filled.withColumns(
        {
            "growth_percent": try_divide(revenue - previous_revenue, previous_revenue)
            * 100,
            "moving_avg_musd": avg(revenue).over(
                genre_window.rowsBetween(1 - moving_avg_years, 0)
            ),
            "cumulative_revenue_musd": F.sum(revenue).over(
                genre_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        }
    )


def company_market_share(catalog: DataFrame) -> DataFrame:
    """Compute each company's yearly and prior-year revenue share. Co-production revenue is split evenly."""
    producers = explode_with_size(distinct_names("production_companies"), "company")
    credits = (
        _filter_dated_with_revenue(catalog)
        .select("*", producers)
        .selectExpr("year", "company", "revenue_musd / size AS portion")
    )
    company_totals = credits.groupBy("year", "company").agg(
        count("*").alias("movie_count"), F.sum("portion").alias("credited_revenue_musd")
    )
    yearly_totals = credits.groupBy("year").agg(F.sum("portion").alias("market"))
    # The broadcast table and each window partition stay small: at most one row per calendar year.
    prior_year_window = (
        Window.partitionBy("company").orderBy("year").rangeBetween(-1, -1)
    )
    return (
        company_totals.join(broadcast(yearly_totals), "year")
        .withColumn("market_share", expr("credited_revenue_musd / market"))
        .withColumn("previous_share", F.max("market_share").over(prior_year_window))
        .drop("market")
    )


def release_competition(catalog: DataFrame, days: int = 14) -> DataFrame:
    """For each dated film and genre, count other films in that genre released up to `days` before or after it.

    `revenue_share` is the film's share of the genre's revenue in that window. To avoid a pairwise self-join,
    daily genre totals are summed over the window and the film itself is subtracted from the counts.
    """
    positive_revenue = when(col("revenue_musd") > 0, col("revenue_musd")).alias(
        "earned"
    )
    films = catalog.filter(isnotnull("release_date")).select(
        "id",
        explode(distinct_names("genres")).alias("genre"),
        "release_date",
        positive_revenue,
    )
    daily = films.groupBy("genre", "release_date").agg(
        count("*").alias("films"), F.sum("earned").alias("revenue")
    )
    # Window partitions stay small: at most one row per calendar day.
    window = (
        Window.partitionBy("genre")
        .orderBy(unix_date("release_date"))
        .rangeBetween(-days, days)
    )
    rolling = daily.withColumns(
        {
            "in_period": F.sum("films").over(window),
            "market": F.sum("revenue").over(window),
        }
    )
    return salted_lookup_join(
        films, materialize(rolling), ["genre", "release_date"], spread_by="id"
    ).selectExpr(
        "id",
        "genre",
        "in_period - 1 AS rivals",
        "films - 1 AS same_day_rivals",
        "earned / market AS revenue_share",
    )


def market_rollup(catalog: DataFrame) -> DataFrame:
    """Aggregate film count, revenue and rating by genre, country and decade, with `(all)` subtotals for each.

    A cube over exploded names would double-count a film with two genres in its subtotals. Instead, `(all)`
    is appended to each dimension array before exploding, so a film is counted exactly once in each of its groups.
    """
    dimensions = {
        "genre": distinct_names("genres"),
        "country": distinct_names("production_countries"),
        "decade": array_compact(array(decade_of(year("release_date")).cast("string"))),
    }
    films = catalog.select(
        "revenue_musd",
        "vote_average",
        *(
            evaluate_once(v, _rollup_dimension_values).alias(n)
            for n, v in dimensions.items()
        )
    )
    for name in dimensions:
        films = films.withColumn(name, explode_outer(name))
    return films.groupBy(*dimensions).agg(
        count("*").alias("movie_count"),
        total("revenue_musd").alias("total_revenue_musd"),
        avg("vote_average").alias("mean_rating"),
    )


def _rollup_dimension_values(names: Column) -> Column:
    return array_union(
        when(size(names) > 0, names).otherwise(lit([UNKNOWN])), lit([ALL])
    )


def _filter_dated_with_revenue(catalog: DataFrame) -> DataFrame:
    return catalog.filter("release_date IS NOT NULL AND revenue_musd > 0").withColumn(
        "year", year("release_date")
    )


def _explode_genre_revenue(catalog: DataFrame) -> DataFrame:
    genre = explode(distinct_names("genres")).alias("genre")
    return _filter_dated_with_revenue(catalog).select(
        genre, "year", "id", "title", "revenue_musd"
    )


def _aggregate_by_genre_year(genre_films: DataFrame) -> DataFrame:
    return genre_films.groupBy("genre", "year").agg(
        count("*").alias("movie_count"),
        F.sum("revenue_musd").alias("total_revenue_musd"),
    )
