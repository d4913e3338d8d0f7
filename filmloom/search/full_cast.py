"""Search over the full credits, including roles billed too low to appear in the catalogue's cast."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    desc_nulls_last,
    get,
    lit,
    struct,
    transform,
    when,
)

from filmloom.functions.columns import evaluate_once
from filmloom.ingest.credits import get_latest_credits
from filmloom.operators.ordering import add_row_numbers
from filmloom.search.criteria import matches_pattern


def search_full_cast(catalog: DataFrame, credits: DataFrame, name: str) -> DataFrame:
    """Return catalogue films whose latest credits have a cast name containing `name`, highest rated first.

    `billing` and `role_name` come from the first matching cast entry. `in_stored_cast` indicates whether
    searching the catalogue alone would have found the film.
    """
    pattern = re.escape(name)
    match_flags = transform(
        "cast_members.name", lambda member_name: matches_pattern(member_name, pattern)
    )
    role = evaluate_once(array_position(match_flags, True).cast("int"), _role_at)
    roles = (
        get_latest_credits(credits, role.alias("role"))
        .selectExpr("film_id AS id", "role.*")
        .dropna(subset="billing")
    )
    in_stored_cast = coalesce(matches_pattern("cast_names", pattern), lit(False)).alias(
        "in_stored_cast"
    )
    matches = catalog.join(roles, "id").select(
        "id", "title", "vote_average", "billing", "role_name", in_stored_cast
    )
    return add_row_numbers(matches, [desc_nulls_last("vote_average"), "id"])


def _role_at(billing: Column) -> Column:
    role_name = get("cast_members.role_name", billing - 1)
    return when(
        billing > 0, struct(billing.alias("billing"), role_name.alias("role_name"))
    )
