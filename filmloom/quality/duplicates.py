"""Fuzzy matching and deduplication of films listed under multiple ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    col,
    collect_list,
    explode,
    expr,
    floor,
    inline,
    isnotnull,
    lower,
    min_by,
    regexp_replace,
    sort_array,
    struct,
    unix_date,
    when,
)

from filmloom.functions.columns import quoted
from filmloom.operators.components import connected_components
from filmloom.operators.joins import salted_lookup_join, salted_many_to_many_join
from filmloom.workspace import materialize

_BLOCKING_KEYS = ["director", "window"]
_MAX_TITLE_SEGMENTS = 64


def find_duplicate_listings(catalog: DataFrame, max_days_apart: int = 31) -> DataFrame:
    """Return all pairs of films with the same director, close release dates and titles within edit distance 1.

    Titles are normalised to lowercase letters and digits (the `plain` column). Candidates are matched on
    join keys rather than compared pairwise per director, so the cost scales with the output size even when
    the catalogue is heavily skewed towards one director.
    """
    blocked_films = materialize(_assign_date_windows(catalog, max_days_apart))
    title_matches = _match_similar_titles(blocked_films)
    left = salted_lookup_join(
        blocked_films, title_matches, [*_BLOCKING_KEYS, "plain"], spread_by="film.id"
    ).selectExpr(*_BLOCKING_KEYS, "other_plain AS plain", "title_edits", "film AS one")
    pairs = salted_many_to_many_join(
        materialize(left),
        blocked_films.withColumnRenamed("film", "other"),
        [*_BLOCKING_KEYS, "plain"],
        "one.id",
    )
    return (
        pairs.filter("title_edits = 1 OR one.id < other.id")
        .filter("window = greatest(one.period, other.period)")
        .selectExpr(
            "least(one, other) AS a", "greatest(one, other) AS b", "title_edits"
        )
        .selectExpr(
            "a.id AS id_a",
            "b.id AS id_b",
            "a.title AS title_a",
            "b.title AS title_b",
            "title_edits",
            "abs(a.day - b.day) AS days_apart",
        )
        .filter(col("days_apart") <= max_days_apart)
    )


def merge_listings(catalog: DataFrame, max_days_apart: int = 31) -> DataFrame:
    """Deduplicate the catalogue by merging each connected component of `find_duplicate_listings` pairs.

    A merged row takes the component's lowest id and, for each column, the first non-null value in id order.
    `merged_ids` lists the other ids in order. Films without duplicates are unchanged and get an empty list.
    """
    labels = connected_components(
        materialize(_build_spanning_edges(catalog, max_days_apart))
    ).toDF("id", "_group")
    aggregates = {
        name: min_by(quoted(name), when(isnotnull(quoted(name)), col("id")))
        for name in catalog.columns
    }
    aggregates["merged_ids"] = array_remove(sort_array(collect_list("id")), F.min("id"))
    merged = (
        catalog.join(labels, "id")
        .groupBy("_group")
        .agg(*(agg.alias(name) for name, agg in aggregates.items()))
    )
    unmatched = catalog.join(labels, "id", "anti").withColumn(
        "merged_ids", array().cast("array<bigint>")
    )
    return merged.drop("_group").unionByName(unmatched)


def retired_ids(merged: DataFrame) -> DataFrame:
    """Map each id retired by `merge_listings` to its canonical id."""
    return merged.select(explode("merged_ids").alias("retired_id"), "id")


def _build_spanning_edges(catalog: DataFrame, max_days_apart: int) -> DataFrame:
    """Build an edge list, linear in the film count, with the same connected components as all duplicate pairs.

    Films with the same title and release day link to their lowest id. Only that representative is matched
    against other days and titles.
    """
    blocked_films = materialize(
        _assign_date_windows(catalog, max_days_apart).select(
            *_BLOCKING_KEYS, "plain", "film.*"
        )
    )
    title_keys = [*_BLOCKING_KEYS, "plain"]
    representatives = materialize(
        blocked_films.groupBy(*title_keys, "day").agg(F.min("id").alias("source"))
    )
    same_day_edges = salted_lookup_join(
        blocked_films, representatives, [*title_keys, "day"], spread_by="id"
    ).selectExpr("source", "id AS target")
    # Join fan-out is bounded: a title has at most one row per day of its window.
    left = representatives.join(
        _match_similar_titles(blocked_films), title_keys
    ).selectExpr(*_BLOCKING_KEYS, "other_plain AS plain", "day", "source")
    pairs = left.join(
        representatives.selectExpr(*title_keys, "day AS other_day", "source AS target"),
        title_keys,
    )
    pairs = pairs.filter(F.abs(col("day") - col("other_day")) <= max_days_apart)
    return same_day_edges.union(pairs.select("source", "target")).filter(
        "source != target"
    )


def _assign_date_windows(catalog: DataFrame, max_days_apart: int) -> DataFrame:
    """Assign each film to the windows for its release period and the next, so that close releases share a window."""
    normalised_title = regexp_replace(lower("title"), r"[^\p{L}\p{Nd}]+", "")
    day = unix_date("release_date")
    period = floor(day / (max_days_apart + 1))
    blocked_films = catalog.filter(
        "director != '' AND release_date IS NOT NULL"
    ).select(
        "id",
        "title",
        "director",
        "release_date",
        explode(array(period, period + 1)).alias("window"),
    )
    candidate_blocks = (
        blocked_films.groupBy(*_BLOCKING_KEYS).count().filter("count > 1").drop("count")
    )
    film = struct("id", "title", day.alias("day"), period.alias("period"))
    return (
        salted_lookup_join(
            blocked_films, candidate_blocks, _BLOCKING_KEYS, spread_by="id", how="semi"
        )
        .select(*_BLOCKING_KEYS, normalised_title.alias("plain"), film.alias("film"))
        .filter("plain != ''")
    )


def _match_similar_titles(blocked_films: DataFrame) -> DataFrame:
    """Pair each block's normalised titles at edit distance 1; titles shared by several films also match themselves."""
    titles = blocked_films.groupBy(*_BLOCKING_KEYS, "plain").count()
    keyed_titles = _with_deletion_keys(titles)
    # Most keys are unique, and finding the repeated ones only requires shuffling the key column.
    repeated_keys = materialize(
        keyed_titles.groupBy("key").count().filter("count > 1").drop("count")
    )
    candidates = materialize(keyed_titles.join(repeated_keys, "key", "semi").distinct())
    fuzzy_matches = (
        salted_many_to_many_join(
            candidates,
            candidates.withColumnRenamed("plain", "other_plain"),
            ["key", *_BLOCKING_KEYS],
            "plain",
        )
        .filter("plain < other_plain AND levenshtein(plain, other_plain, 1) = 1")
        .selectExpr(*_BLOCKING_KEYS, "plain", "other_plain", "1 AS title_edits")
        .distinct()
    )
    return fuzzy_matches.union(
        titles.filter("count > 1").selectExpr(*_BLOCKING_KEYS, "plain", "plain", "0")
    )


def _with_deletion_keys(titles: DataFrame) -> DataFrame:
    """Generate one join key per title segment by hashing the title with that segment deleted.

    Titles within edit distance 1 are equal once the edited segment is deleted. A segment is one character,
    or several in long titles to cap the number of keys. To match a long title that is one character shorter,
    keys are also generated at that title's stride, deleting one extra character.
    """
    stride, shorter_stride = (
        expr(
            f"int(greatest(ceil((length(plain) - {delta}) / {_MAX_TITLE_SEGMENTS}), 1))"
        )
        for delta in (0, 1)
    )
    extended_width = when(shorter_stride > 1, shorter_stride + 1).otherwise(1)
    deletion_specs = array_distinct(
        array(struct(stride, stride), struct(shorter_stride, extended_width))
    )
    return (
        titles.select("*", inline(deletion_specs).alias("stride", "width"))
        .withColumn("start", expr("explode(sequence(1, length(plain) + 1, stride))"))
        .selectExpr(
            "xxhash64(director, window, overlay(plain, '', start, width)) AS key",
            *_BLOCKING_KEYS,
            "plain",
        )
    )
