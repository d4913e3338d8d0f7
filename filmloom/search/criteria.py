"""Catalogue search by genre, cast, director and rating."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last, lit, rlike

from filmloom.functions.columns import ColumnOrName, quoted
from filmloom.operators.ordering import add_row_numbers
from filmloom.sources.tables import filtered
from filmloom.workspace import cached

DEFAULT_SORT = "vote_average"

# Names from the sample tables, used as defaults for the two standard searches.
EXAMPLE_GENRE_ACTOR = "Torvin Quellmark"
EXAMPLE_PAIRED_ACTOR = "Ysmera Vrañik"
EXAMPLE_PAIRED_DIRECTOR = "Caspel O'Dravenne"

# Unicode-aware, case-insensitive matching, with line feed as the only line terminator.
PATTERN_FLAGS = "(?iUd)"


@dataclass(frozen=True)
class Search:
    """Search criteria and sort order. Criteria that are None or empty are ignored.

    Patterns are Java regular expressions matched anywhere in the delimited names, so `fiction` matches
    `Science Fiction` and `Western|War` matches either genre. All genre patterns must match.
    """

    genres: Sequence[str | None] = ()
    cast: str | None = None
    director: str | None = None
    min_rating: float | None = None
    sort_by: str = DEFAULT_SORT
    ascending: bool = False

    def patterns(self) -> list[tuple[str, str]]:
        """Return a (column, pattern) pair for each non-empty pattern."""
        genres = [self.genres] if isinstance(self.genres, str) else self.genres or ()
        # The cast is the longest string, so check it last, only when all other criteria match.
        column_patterns = [
            *(("genres", genre) for genre in genres),
            ("director", self.director),
            ("cast_names", self.cast),
        ]
        return [(column, pattern) for column, pattern in column_patterns if pattern]

    def condition(self) -> Column:
        """Build a predicate for films that meet all criteria. Null values never match."""
        predicates = (
            [] if self.min_rating is None else [col("vote_average") >= self.min_rating]
        )
        predicates += [
            matches_pattern(column, pattern) for column, pattern in self.patterns()
        ]
        return reduce(operator.and_, predicates) if predicates else lit(True)


def matches_pattern(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the pattern matches anywhere in the text, ignoring case."""
    return rlike(text, lit(PATTERN_FLAGS + pattern))


def search_films(catalog: DataFrame, search: Search) -> DataFrame:
    """Return all matching films, with their rank in a leading `place` column.

    Nulls sort last and ties are broken by ascending id. An unknown sort column falls back to sorting by id.
    """
    sort_order: list[ColumnOrName] = ["id"]
    if search.sort_by in catalog.columns:
        direction = asc_nulls_last if search.ascending else desc_nulls_last
        sort_order.insert(0, direction(quoted(search.sort_by)))
    # Cache the matches: sorting reads its input twice (first to sample it), and regex matching is expensive.
    with cached(filtered(catalog, search.condition())) as matches:
        return add_row_numbers(matches, sort_order)


def search_by_actor_and_genres(
    catalog: DataFrame,
    actor: str,
    genres: Sequence[str] = ("Science Fiction", "Action"),
) -> DataFrame:
    """Return an actor's top-billed films that match all the genres, highest rated first."""
    return search_films(catalog, Search(genres=genres, cast=actor))


def search_by_actor_and_director(
    catalog: DataFrame, actor: str, director: str
) -> DataFrame:
    """Return the films that an actor made with a director, shortest first."""
    return search_films(
        catalog,
        Search(cast=actor, director=director, sort_by="runtime", ascending=True),
    )
