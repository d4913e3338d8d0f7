"""Feature engineering for the film models. Features are never null or infinite."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, expr, isnotnull, lit, transform

from filmloom.functions.text import distinct_names

# Approximate values for a typical film, used to scale numeric features and impute missing values.
TYPICAL_VALUES = {
    "budget_musd": 10,
    "revenue_musd": 20,
    "runtime": 100,
    "cast_size": 10,
    "crew_size": 5,
    "vote_count": 50,
    "popularity": 5,
    "vote_average": 6,
}


def tags() -> Column:
    """Return a film's genres, companies and language as one array, each value prefixed with its source column."""

    def prefix_values(column: str) -> Column:
        return transform(
            distinct_names(column), lambda name: concat(lit(f"{column}: "), name)
        )

    return concat(
        *map(prefix_values, ("genres", "production_companies", "original_language"))
    )


def pre_release_features() -> list[Column]:
    """Return the numeric features available before release, excluding budget."""
    decades_since_2000 = expr(
        "greatest(least((coalesce(year(release_date), 2000) - 2000) / 10, 10), -10)"
    )
    return [
        isnotnull("belongs_to_collection").cast("double"),
        decades_since_2000,
        *(
            feature
            for column in ("runtime", "cast_size", "crew_size")
            for feature in log_feature_with_missing_flag(column)
        ),
    ]


def post_release_features() -> list[Column]:
    """Return the numeric features available only after release, excluding revenue."""
    return [
        feature
        for column in ("vote_count", "popularity", "vote_average")
        for feature in log_feature_with_missing_flag(column)
    ]


def log_feature_with_missing_flag(column: str) -> list[Column]:
    """Return the log ratio of a column to its typical value, and a missing flag for null or non-positive values."""
    return [
        expr(f"coalesce(ln({column} / {TYPICAL_VALUES[column]}), 0)"),
        expr(f"if({column} > 0, 0D, 1D)"),
    ]
