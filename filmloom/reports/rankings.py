"""Film rankings. Ties are broken by ascending id, so results never depend on row order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    desc,
    expr,
    get,
    isnotnull,
    lit,
    pmod,
    posexplode,
    rint,
    when,
    year,
)

from filmloom.functions.columns import quoted
from filmloom.functions.films import decade_of, film_type, profit, roi_percent
from filmloom.functions.values import two_places
from filmloom.operators.picking import top_per_key, top_rows
from filmloom.sources.tables import Condition, filtered

# Maps each category to its ranking measure and eligibility condition.
CATEGORIES = {
    "highest_revenue": ("revenue_musd", None),
    "lowest_revenue": ("revenue_musd", "positive"),
    "highest_budget": ("budget_musd", None),
    "lowest_budget": ("budget_musd", "positive"),
    "highest_profit": ("profit_musd", None),
    "lowest_profit": ("profit_musd", None),
    "highest_roi": ("roi_percent", "budget_floor"),
    "lowest_roi": ("roi_percent", "budget_floor"),
    "most_voted": ("vote_count", None),
    "highest_rated": ("vote_average", "vote_floor"),
    "lowest_rated": ("vote_average", "vote_floor"),
    "most_popular": ("popularity", None),
}

DISPLAY_COLUMNS = (
    "title",
    "release_date",
    "budget_musd",
    "revenue_musd",
    "profit_musd",
    "roi_percent",
    "vote_average",
    "vote_count",
    "popularity",
)

_NUM_BUCKETS = 1024


def with_returns(catalog: DataFrame) -> DataFrame:
    """Add the `profit_musd`, `roi_percent` and `type` (franchise or standalone) columns."""
    return catalog.withColumns(
        {"profit_musd": profit(), "roi_percent": roi_percent(), "type": film_type()}
    )


def rank_films(
    films: DataFrame,
    column: str,
    ascending: bool = False,
    length: int = 10,
    condition: Condition | None = None,
    display_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return the top `length` films by `column`, with their rank in a leading `place` column.

    Films that fail the condition or have a null in `column` are filtered out before the limit is applied.
    Display columns missing from the input are ignored.
    """
    if column not in films.columns:
        raise ValueError(
            f"Can't rank by {column!r}: the table has only {', '.join(films.columns)}"
        )
    if condition is not None:
        films = filtered(films, condition)
    value = col(quoted(column))
    ranked = top_rows(
        films.filter(isnotnull(value)),
        [value.asc() if ascending else value.desc(), "id"],
        length,
    )
    output_cols = [
        name
        for name in display_columns or films.columns
        if name in films.columns and name != "place"
    ]
    return ranked.select("place", *map(quoted, output_cols))


def best_and_worst(
    catalog: DataFrame,
    length: int = 10,
    min_budget_musd: float = 10,
    min_votes: int = 10,
) -> DataFrame:
    """Return the twelve `CATEGORIES` rankings in one DataFrame, keyed by `category` and `place`.

    ROI rankings require a minimum budget and rating rankings a minimum vote count, since tiny budgets
    and low vote counts produce extreme values.

    All rankings share two scans. The first finds the best score in each hash bucket of films. At least
    `length` films match or beat the `length`-th best of those scores, so the second scan can use it as
    a threshold to prune rows before sorting.
    """
    scores = _category_scores(min_budget_musd, min_votes)
    films = with_returns(catalog).select("id", *DISPLAY_COLUMNS).withColumns(scores)
    bucket_mins = films.groupBy(pmod(F.hash("id"), lit(_NUM_BUCKETS))).agg(
        *(expr(f"min({name}) AS {name}") for name in scores)
    )
    cutoff_index = max(length, 1) - 1
    thresholds = bucket_mins.agg(
        array(
            *(
                expr(f"get(sort_array(collect_list({n})), {cutoff_index})")
                for n in scores
            )
        )
    )

    exploded = films.select(
        "id", *DISPLAY_COLUMNS, posexplode(array(*scores)).alias("index", "score")
    )
    candidates = exploded.filter(
        col("score") <= coalesce(get(thresholds.scalar(), "index"), "score")
    )
    # Very large vote counts lose precision as doubles, so also sort by the original integer value.
    exact_votes = when(col("category") == "most_voted", col("vote_count")).desc()
    with_category = candidates.withColumn("category", get(lit(list(scores)), "index"))
    ranked = top_per_key(
        with_category, ["category"], ["score", exact_votes, "id"], length
    )
    return ranked.select("category", "place", "id", *DISPLAY_COLUMNS)


def best_rated_per_decade(
    catalog: DataFrame, length: int = 10, prior_votes: int = 100
) -> DataFrame:
    """Return the top films per decade by Bayesian average rating.

    Each rating is smoothed with `prior_votes` extra votes at the catalogue mean. Unlike a minimum vote count,
    this keeps a 10 from a dozen votes from outranking a 9 from thousands. Ratings outside 0 to 10 are ignored.
    """
    rated = filtered(catalog, "vote_count > 0 AND vote_average BETWEEN 0 AND 10")
    mean_rating = rated.agg(avg("vote_average")).scalar()
    vote_weight = col("vote_count") / (col("vote_count") + float(prior_votes))
    weighted = rated.filter(isnotnull("release_date")).withColumns(
        {
            "decade": decade_of(year("release_date")),
            "weighted_rating": mean_rating
            + vote_weight * (col("vote_average") - mean_rating),
        }
    )
    ranked = top_per_key(weighted, ["decade"], [desc("weighted_rating"), "id"], length)
    return ranked.select(
        "decade",
        "place",
        "id",
        "title",
        "vote_average",
        "vote_count",
        "weighted_rating",
    )


def top_by_revenue(groups: DataFrame, name_column: str, length: int) -> DataFrame:
    """Return the top groups by `total_revenue_musd`, with double columns rounded to two decimals.

    Revenue is compared to the nearest dollar, and ties are broken by name.
    """
    ranked = top_rows(
        groups, [rint(col("total_revenue_musd") * 1e6).desc(), name_column], length
    )
    double_cols = [name for name, data_type in groups.dtypes if data_type == "double"]
    return ranked.withColumns({name: two_places(col(name)) for name in double_cols})


def _category_scores(min_budget_musd: float, min_votes: int) -> dict[str, Column]:
    """Build a score expression per category. Lower is better, and null means the film is ineligible."""
    eligibility_filters = {
        None: lit(True),
        "budget_floor": col("budget_musd") >= min_budget_musd,
        "vote_floor": col("vote_count") >= min_votes,
    }
    scores = {}
    for category, (measure, condition) in CATEGORIES.items():
        value = col(measure).cast("double")
        is_eligible = (
            value > 0 if condition == "positive" else eligibility_filters[condition]
        )
        scores[category] = when(
            is_eligible, value if category.startswith("lowest") else -value
        )
    return scores
