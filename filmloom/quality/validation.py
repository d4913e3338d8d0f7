"""Data quality checks for catalogue values that pass cleaning but distort rankings and reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_remove,
    array_size,
    col,
    explode,
    least,
    when,
)

from filmloom import schemas
from filmloom.functions.columns import evaluate_once
from filmloom.functions.text import is_blank, stripped_names

# Budgets under $1,000 are placeholders and produce extreme ROI values.
MIN_PLAUSIBLE_BUDGET_MUSD = 0.001


def validate_schema(catalog: DataFrame) -> None:
    """Check the 24 catalogue columns and raise a ValueError listing all missing columns and type mismatches."""
    actual_types = dict(catalog.dtypes)
    errors = [
        (
            f"{name} is {actual_types[name]} instead of {expected_type}"
            if name in actual_types
            else f"{name} is missing"
        )
        for name, expected_type in schemas.CATALOG_SCHEMA.items()
        if actual_types.get(name) != expected_type
    ]
    if errors:
        raise ValueError(f"Not a film catalogue: {'; '.join(errors)}")


def find_rule_violations(catalog: DataFrame) -> DataFrame:
    """Return one row per film and violated rule. Null values are not violations."""
    validate_schema(catalog)
    violations = array_compact(
        array(*(when(is_violated, name) for name, is_violated in _rules().items()))
    )
    return catalog.select("id", explode(violations).alias("rule_name"), "title")


def _rules() -> dict[str, Column]:
    budget = col("budget_musd")
    rating = col("vote_average")
    genres = stripped_names("genres")
    directors = stripped_names("director")
    return {
        "negative_figure": least(
            budget, "revenue_musd", "runtime", "popularity", "vote_count"
        )
        < 0,
        "token_budget": (budget > 0) & (budget < MIN_PLAUSIBLE_BUDGET_MUSD),
        "rating_out_of_range": ~rating.between(0, 10),
        "rating_without_votes": (col("vote_count") == 0) & (rating > 0),
        "blank_title": is_blank("title"),
        "blank_collection": is_blank("belongs_to_collection"),
        "empty_name": array_contains(genres, "") | array_contains(directors, ""),
        "repeated_name": _has_duplicate_names(genres) | _has_duplicate_names(directors),
    }


def _has_duplicate_names(names: Column) -> Column:
    return evaluate_once(
        array_remove(names, ""),
        lambda arr: array_size(array_distinct(arr)) < array_size(arr),
    )
