"""Find pairs of films with largely overlapping cast and directors."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    ceil,
    col,
    collect_list,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    row_number,
)

from filmloom.functions.columns import explode_with_size
from filmloom.functions.text import distinct_names
from filmloom.operators.joins import salted_lookup_join, salted_many_to_many_join
from filmloom.workspace import materialize


def find_similar_by_people(
    catalog: DataFrame, min_similarity: float = 0.5, min_people: int = 4
) -> DataFrame:
    """Return film pairs whose top-billed actors and directors have a Jaccard similarity of at least `min_similarity`.

    The result is exact. With each film's people sorted by ascending frequency, two sufficiently similar
    films must share one of their first few people (prefix filtering). Only those are used as join keys, so
    an actor who appears in a third of the catalogue generates no candidate pairs.
    """
    size = col("film.size")
    # A pair meets the threshold if its overlap is at least this fraction of the sum of the two set sizes.
    overlap_ratio = min_similarity / (1 + min_similarity)
    min_candidate_size = greatest(
        _ceil_with_tolerance(size * min_similarity), lit(min_people)
    )
    person_index = _build_person_index(catalog, min_people)
    # A person can be the rarest in an overlap only if enough people follow them to reach the required overlap size.
    long_prefixes = materialize(
        person_index.filter(
            col("from_here")
            >= _ceil_with_tolerance((size + min_candidate_size) * overlap_ratio)
        )
    )
    short_prefixes = long_prefixes.filter(
        col("from_here") >= _ceil_with_tolerance(2 * size * overlap_ratio)
    )

    shared_people = array_intersect("small.people", "large.people")
    small = short_prefixes.selectExpr("person", "film AS small")
    large = long_prefixes.selectExpr("person", "film AS large")
    return (
        salted_many_to_many_join(small, large, ["person"], spread_by="small.id")
        .filter("(small.size, small.id) < (large.size, large.id)")
        # A pair can match on several people; deduplicate by keeping only the match on the rarest.
        .filter(get(shared_people, 0) == col("person"))
        .withColumn("shared_count", F.size(shared_people))
        .selectExpr(
            "least(small.id, large.id) AS id_a",
            "greatest(small.id, large.id) AS id_b",
            "shared_count",
            "shared_count / (small.size + large.size - shared_count) AS similarity",
            "coalesce(small.franchise = large.franchise, false) AS same_franchise",
        )
        .filter(col("similarity") >= min_similarity)
    )


def _build_person_index(catalog: DataFrame, min_people: int) -> DataFrame:
    """Return one row per `film` and numeric `person` ID, limited to people who appear in multiple films.

    Each film lists those people by ascending frequency; `from_here` counts the current person and all later ones.
    """
    people = array_union(distinct_names("cast_names"), distinct_names("director"))
    film_people = materialize(
        catalog.select(
            "id",
            col("belongs_to_collection").alias("franchise"),
            explode_with_size(people, "name"),
        )
    ).filter(col("size") >= min_people)
    recurring_people = (
        film_people.groupBy("name").agg(F.count("*").alias("films")).filter("films > 1")
    )
    person_ids = materialize(
        recurring_people.withColumn("person", monotonically_increasing_id())
    )

    frequency_window = Window.partitionBy("id").orderBy("films", "person")
    unbounded_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        salted_lookup_join(film_people, person_ids, ["name"], spread_by="id")
        .withColumns(
            {
                "people": collect_list("person").over(unbounded_window),
                "rank": row_number().over(frequency_window),
            }
        )
        .selectExpr(
            "person",
            "size(people) - rank + 1 AS from_here",
            "struct(id, franchise, size, people) AS film",
        )
    )


def _ceil_with_tolerance(count: Column) -> Column:
    return ceil(count - 1e-9)
