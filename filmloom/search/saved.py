"""Batch execution of a table of saved searches.

The searches remain in a DataFrame. Regex patterns provide no join key, so every film is tested against every search.
Each task handles one partition of films and one bounded partition of searches, and only matches are shuffled.
"""

import logging
import math
from collections import defaultdict
from collections.abc import Mapping

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    desc_nulls_last,
    explode,
    forall,
    isnotnull,
    isnull,
    lit,
    rlike,
    try_reflect,
    when,
)

from filmloom.functions.columns import quoted
from filmloom.operators.ordering import add_row_numbers
from filmloom.operators.parallelism import repartition_small_table
from filmloom.search.criteria import DEFAULT_SORT, PATTERN_FLAGS, Search
from filmloom.workspace import ScratchSpace, cached

log = logging.getLogger(__name__)

SEARCHES_PER_SCAN = 500


def run_saved_searches(
    catalog: DataFrame, saved_searches: DataFrame, per_scan: int = SEARCHES_PER_SCAN
) -> DataFrame:
    """Return each saved search's matches with their rank (`place`) in that search's sort order.

    The catalogue is read once, and all results go through one distributed sort. There is a sort column for each
    data type and direction in use, and each search populates only the one it needs.
    """
    dtypes = dict(catalog.dtypes)
    sort_by = coalesce("sort_by", lit(DEFAULT_SORT))
    is_ascending = col("sort_ascending").eqNullSafe(True)
    # Safe to collect: at most two rows per catalogue column.
    sort_specs = (
        saved_searches.filter(sort_by.isin(*dtypes))
        .select(sort_by, is_ascending)
        .distinct()
        .collect()
    )
    sort_groups: dict[tuple[str, bool], list[str]] = defaultdict(list)
    for name, ascending in sorted(sort_specs):
        sort_groups[dtypes[name], ascending].append(name)

    sort_values: list[Column] = []
    sort_order: list[Column] = []
    for index, ((_, ascending), names) in enumerate(sort_groups.items()):
        cases = (
            when((sort_by == name) & (is_ascending == ascending), col(quoted(name)))
            for name in names
        )
        sort_values.append(coalesce(*cases).alias(f"sort_{index}"))
        sort_order.append(
            (asc_nulls_last if ascending else desc_nulls_last)(f"sort_{index}")
        )

    required_columns = {
        "id",
        "title",
        "genres",
        "cast_names",
        "director",
        "vote_average",
        *(name for name, _ in sort_specs),
    }
    with ScratchSpace() as scratch, cached(
        repartition_small_table(catalog.select(*map(quoted, sorted(required_columns))))
    ) as films:
        matches = match_saved_searches(films, saved_searches, scratch, per_scan)
        # Persist the matches: sorting reads its input twice (first to sample it), and regex matching is expensive.
        matches = scratch.store(
            matches.select("search_id", "id", "title", *sort_values)
        )
        return add_row_numbers(matches, [*sort_order, "id"], keys=["search_id"]).select(
            "search_id", "id", "place", "title"
        )


def match_saved_searches(
    films: DataFrame,
    saved_searches: DataFrame,
    scratch: ScratchSpace,
    per_scan: int = SEARCHES_PER_SCAN,
) -> DataFrame:
    """Join each film to every saved search it matches, with about `per_scan` searches per task.

    Searches with an invalid pattern are logged and skipped.
    """

    def matches_optional_pattern(column: str, pattern: Column) -> Column:
        return (
            pattern.isNull()
            | (pattern == "")
            | rlike(column, _with_regex_flags(pattern))
        )

    searches = scratch.store(
        saved_searches.withColumn("is_valid", _has_valid_patterns())
    )
    _log_invalid_searches(searches.filter("NOT is_valid"), per_scan)
    valid_searches = searches.filter("is_valid").drop("is_valid")
    partitioned_searches = valid_searches.repartition(
        max(1, math.ceil(valid_searches.count() / per_scan))
    )
    # The cast is the longest string, so check it last, only when all other criteria match.
    join_condition = (
        (isnull("min_rating") | (col("vote_average") >= col("min_rating")))
        & (
            isnull("genre_patterns")
            | forall(
                "genre_patterns",
                lambda pattern: matches_optional_pattern("genres", pattern),
            )
        )
        & matches_optional_pattern("director", col("director_pattern"))
        & matches_optional_pattern("cast_names", col("cast_pattern"))
    )
    return films.join(partitioned_searches.hint("shuffle_replicate_nl"), join_condition)


def match_searches(films: DataFrame, searches: Mapping[int, Search]) -> DataFrame:
    """Return one row per film and matching search, adding the `search_id`. Supports streaming DataFrames."""
    matched_ids = array(
        *(when(search.condition(), search_id) for search_id, search in searches.items())
    )
    return repartition_small_table(films).withColumn(
        "search_id", explode(array_compact(matched_ids.cast("array<bigint>")))
    )


def _with_regex_flags(pattern: Column) -> Column:
    return concat(lit(PATTERN_FLAGS), pattern)


def _has_valid_patterns() -> Column:
    """Check that all of a search's patterns compile on the JVM, since one invalid pattern would fail the whole job."""

    def is_valid_regex(pattern: Column) -> Column:
        return isnotnull(
            try_reflect(
                lit("java.util.regex.Pattern"),
                lit("compile"),
                _with_regex_flags(pattern),
            )
        )

    patterns = concat(
        coalesce("genre_patterns", array()), array("director_pattern", "cast_pattern")
    )
    return forall(array_compact(patterns), is_valid_regex)


def _log_invalid_searches(invalid_searches: DataFrame, batch_size: int) -> None:
    """Log the pattern error for each invalid search, paging through them in batches of `batch_size`."""
    remaining = invalid_searches
    while True:
        rows = remaining.orderBy("search_id").take(batch_size + 1)
        for row in rows[:batch_size]:
            log.warning(
                "Saved search %s is skipped: %s",
                row.search_id,
                _get_pattern_error(invalid_searches.sparkSession, row),
            )
        if len(rows) <= batch_size:
            return
        remaining = invalid_searches.filter(
            col("search_id") >= rows[batch_size].search_id
        )


def _get_pattern_error(spark: SparkSession, row: Row) -> str | None:
    """Return an error message for the first pattern in a saved search that the JVM rejects, or None."""
    search = Search(
        genres=tuple(row.genre_patterns or ()),
        cast=row.cast_pattern,
        director=row.director_pattern,
    )
    compile_pattern = spark._jvm.java.util.regex.Pattern.compile
    for column, pattern in search.patterns():
        try:
            compile_pattern(PATTERN_FLAGS + pattern)
        except IllegalArgumentException as error:
            return f"the {column} pattern {pattern!r} is invalid ({str(error).splitlines()[0]})"
    return None
