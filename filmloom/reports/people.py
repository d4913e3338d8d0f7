"""Director and actor reports. A film's full revenue is attributed to each credited person."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    expr,
    isnotnull,
    lit,
    posexplode,
    struct,
    try_divide,
)

from filmloom.functions.documents import TOP_BILLED
from filmloom.functions.text import distinct_names, split_names, strip
from filmloom.functions.values import precise_sum, split_precision_sum, total
from filmloom.ingest.credits import get_latest_credits
from filmloom.operators.joins import salted_lookup_join
from filmloom.reports.rankings import top_by_revenue
from filmloom.workspace import materialize


def top_directors(catalog: DataFrame, length: int = 10) -> DataFrame:
    """Return the top directors by total revenue. Each name in the `director` column counts as one credit."""
    credits = catalog.select(
        explode(split_names("director")).alias("name"), "revenue_musd", "vote_average"
    )
    directors = credits.groupBy(strip("name").alias("director")).agg(
        count("*").alias("movie_count"),
        precise_sum(col("revenue_musd")).alias("total_revenue_musd"),
        avg("vote_average").alias("mean_rating"),
    )
    return top_by_revenue(directors, "director", length)


def director_track_record(catalog: DataFrame) -> DataFrame:
    """For each dated film and director, aggregate that director's films with strictly earlier release dates."""
    credits = _explode_directors(
        catalog.filter(isnotnull("release_date")), "release_date"
    )
    # Pre-aggregate by day so window partition size is bounded by the number of dates rather than films.
    daily = credits.groupBy("director", "release_date").agg(
        count("*").alias("films"),
        F.sum("revenue_musd").alias("revenue"),
        F.sum("vote_average").alias("rating_sum"),
        count("vote_average").alias("rated"),
    )
    prior_window = (
        Window.partitionBy("director")
        .orderBy("release_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_metrics = {
        "prior_movies": coalesce(F.sum("films").over(prior_window), lit(0)),
        "prior_revenue_musd": coalesce(F.sum("revenue").over(prior_window), lit(0.0)),
        "prior_mean_rating": try_divide(
            F.sum("rating_sum").over(prior_window), F.sum("rated").over(prior_window)
        ),
        "days_since_last": datediff(
            "release_date", F.max("release_date").over(prior_window)
        ),
    }
    joined = salted_lookup_join(
        credits,
        daily.withColumns(prior_metrics),
        ["director", "release_date"],
        spread_by="id",
    )
    return joined.select("id", "director", *prior_metrics)


def partnerships(catalog: DataFrame, min_films: int = 2) -> DataFrame:
    """Aggregate metrics for director and top-billed actor pairs with at least `min_films` films in common.

    `mean_rating_apart` is the mean rating of the director's other films.
    """
    credits = _explode_directors(catalog, "cast_names")
    ratings = struct(
        count("vote_average").alias("rated"),
        split_precision_sum(col("vote_average")).alias("total"),
    )
    director_totals = credits.groupBy("director").agg(
        count("*").alias("all_films"), ratings.alias("overall")
    )
    pairs = (
        credits.withColumn("actor", explode(distinct_names("cast_names")))
        .filter("actor != director")
        .groupBy("director", "actor")
        .agg(
            count("*").alias("movie_count"),
            total("revenue_musd").alias("total_revenue_musd"),
            avg("vote_average").alias("mean_rating"),
            ratings.alias("together"),
        )
        .filter(col("movie_count") >= min_films)
    )
    rating_sum_apart = expr(
        "(overall.total.coarse - together.total.coarse) + (overall.total.fine - together.total.fine)"
    )
    return salted_lookup_join(
        materialize(pairs), director_totals, ["director"], spread_by="actor"
    ).select(
        "director",
        "actor",
        "movie_count",
        "total_revenue_musd",
        "mean_rating",
        expr("movie_count / all_films AS director_share"),
        try_divide(rating_sum_apart, expr("overall.rated - together.rated")).alias(
            "mean_rating_apart"
        ),
    )


def actor_scorecard(catalog: DataFrame, credits: DataFrame) -> DataFrame:
    """Compute each actor's film count, top billings, revenue, mean rating and highest-grossing film.

    Uses full cast lists, deduplicated by film and person id, keeping the first entry.
    """
    entries = arrays_zip(
        col("cast_members.id").alias("person_id"),
        col("cast_members.name").alias("name"),
    )
    casts = get_latest_credits(credits, entries.alias("entries")).withColumnRenamed(
        "film_id", "id"
    )
    # Rows are already partitioned by film, so deduplication needs no extra shuffle.
    row_number = F.row_number().over(
        Window.partitionBy("id", "person_id").orderBy("index")
    )
    roles = (
        casts.join(
            catalog.select("id", "revenue_musd", "vote_average", "release_date"), "id"
        )
        .select("*", posexplode("entries").alias("index", "entry"))
        .select(
            "id", "revenue_musd", "vote_average", "release_date", "index", "entry.*"
        )
        .withColumn("entry_no", row_number)
        .filter("person_id IS NOT NULL AND entry_no = 1")
    )
    top_grossing_role = F.min(
        expr("struct(revenue_musd IS NULL, -revenue_musd, id, name)")
    )
    return roles.groupBy("person_id").agg(
        top_grossing_role["name"].alias("name"),
        count("*").alias("movie_count"),
        count_if(col("index") < TOP_BILLED).alias("top_billed_count"),
        total("revenue_musd").alias("total_revenue_musd"),
        avg("vote_average").alias("mean_rating"),
        F.min("release_date").alias("first_release"),
        F.max("release_date").alias("last_release"),
        top_grossing_role["id"].alias("best_film_id"),
    )


def _explode_directors(catalog: DataFrame, *extra_cols: str) -> DataFrame:
    director = explode(distinct_names("director")).alias("director")
    return catalog.select("id", director, "revenue_musd", "vote_average", *extra_cols)
