"""Per-franchise reports and comparisons between franchise and standalone films."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrays_overlap,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    datediff,
    expr,
    isnotnull,
    lit,
    percentile_approx,
    size,
    struct,
    when,
)

from filmloom.functions.columns import ColumnOrName, all_not_null
from filmloom.functions.films import film_type, roi_percent
from filmloom.functions.text import distinct_names
from filmloom.functions.values import precise_sum, total, two_places
from filmloom.operators.ordering import (
    add_preceding_aggregates,
    range_partition_and_sort,
)
from filmloom.operators.quantiles import exact_quantiles
from filmloom.reports.rankings import top_by_revenue

COMPARISON_METRICS = ("revenue_musd", "budget_musd", "popularity", "vote_average")


def franchise_vs_standalone(catalog: DataFrame) -> DataFrame:
    """Compute the count, four metric means and exact median ROI per film type, rounded to two decimals."""
    medians = exact_quantiles(
        _select_type_and_roi(catalog), ["type"], "roi", {"median": 0.5}
    )
    joined = _means_by_film_type(catalog).join(
        broadcast(medians), "type", "left"
    )  # Broadcasts at most two rows.
    median = two_places(col("median")).alias("roi_percent")
    return joined.select(
        "type",
        "revenue_musd",
        median,
        "budget_musd",
        "popularity",
        "vote_average",
        "movie_count",
    )


def franchise_metrics_long(catalog: DataFrame) -> DataFrame:
    """Unpivot the four means of `franchise_vs_standalone` to one row per film type and metric, for a bar chart."""
    return _means_by_film_type(catalog).unpivot(
        "type", list(COMPARISON_METRICS), "metric", "value"
    )


def approx_roi_percentiles(catalog: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate the 10th, 50th and 90th ROI percentiles per film type in a single pass, without sorting.

    The rank error is at most `1 / accuracy` of the group size.
    """
    estimates = percentile_approx("roi", [0.1, 0.5, 0.9], accuracy)
    percentile_cols = (
        estimates[index].alias(name)
        for index, name in enumerate(["p10_roi", "median_roi", "p90_roi"])
    )
    return (
        _select_type_and_roi(catalog)
        .groupBy("type")
        .agg(count("*").alias("movie_count"), *percentile_cols)
    )


def top_franchises(catalog: DataFrame, length: int = 10) -> DataFrame:
    """Return the top franchises by total revenue, with their film count, budgets and mean rating."""
    franchises = (
        catalog.filter(isnotnull("belongs_to_collection"))
        .groupBy(col("belongs_to_collection").alias("franchise"))
        .agg(
            count("*").alias("movie_count"),
            total("budget_musd").alias("total_budget_musd"),
            avg("budget_musd").alias("mean_budget_musd"),
            precise_sum(col("revenue_musd")).alias("total_revenue_musd"),
            avg("revenue_musd").alias("mean_revenue_musd"),
            avg("vote_average").alias("mean_rating"),
        )
    )
    return top_by_revenue(franchises, "franchise", length)


def installments(catalog: DataFrame) -> DataFrame:
    """Number each franchise's dated films in release order and compare each with the previous and first films."""
    film = struct("release_date", "id", "vote_average", "revenue_musd")
    with_preceding = add_preceding_aggregates(
        _sort_by_release_date(catalog, "vote_average", "revenue_musd"),
        ["franchise"],
        earlier_films=(F.sum, lit(1)),
        previous=(F.max, film),
        original=(F.min, film),
    )
    return with_preceding.select(
        "id",
        "franchise",
        expr("int(coalesce(earlier_films, 0) + 1) AS installment"),
        datediff("release_date", "previous.release_date").alias("days_since_previous"),
        expr("vote_average - previous.vote_average AS rating_change"),
        _revenue_ratio(col("previous")).alias("revenue_vs_previous"),
        _revenue_ratio(coalesce("original", film)).alias("revenue_vs_first"),
    )


def sequel_continuity(catalog: DataFrame) -> DataFrame:
    """Aggregate sequel performance by the number of returning top-billed actors and whether a director returned.

    Each sequel is compared with the previous installment. `outgrossed_share` is the fraction that earned
    more than that film, among those where both revenues are non-null.
    """
    credit_cols = [
        distinct_names("cast_names").alias("actors"),
        distinct_names("director").alias("directors"),
    ]
    film = struct(
        "release_date", "id", "actors", "directors", "vote_average", "revenue_musd"
    )
    ordered = _sort_by_release_date(
        catalog, *credit_cols, "vote_average", "revenue_musd"
    )
    sequels = add_preceding_aggregates(
        ordered, ["franchise"], previous=(F.max, film)
    ).filter(isnotnull("previous"))
    return sequels.groupBy(
        size(array_intersect("actors", "previous.actors")).alias("returning_actors"),
        arrays_overlap("directors", "previous.directors").alias("director_returned"),
    ).agg(
        count("*").alias("sequel_count"),
        expr("avg(vote_average - previous.vote_average) AS mean_rating_change"),
        expr("avg(int(revenue_musd > previous.revenue_musd)) AS outgrossed_share"),
    )


def _sort_by_release_date(catalog: DataFrame, *extra_cols: ColumnOrName) -> DataFrame:
    dated_films = catalog.filter(all_not_null("belongs_to_collection", "release_date"))
    films = dated_films.select(
        col("belongs_to_collection").alias("franchise"),
        "release_date",
        "id",
        *extra_cols,
    )
    return range_partition_and_sort(films, ["release_date", "id"], keys=["franchise"])


def _means_by_film_type(catalog: DataFrame) -> DataFrame:
    means = (two_places(avg(name)).alias(name) for name in COMPARISON_METRICS)
    return catalog.groupBy(film_type().alias("type")).agg(
        *means, count("*").alias("movie_count")
    )


def _select_type_and_roi(catalog: DataFrame) -> DataFrame:
    return catalog.select(film_type().alias("type"), roi_percent().alias("roi")).filter(
        isnotnull("roi")
    )


def _revenue_ratio(baseline: Column) -> Column:
    return when(
        baseline["revenue_musd"] > 0, col("revenue_musd") / baseline["revenue_musd"]
    )
