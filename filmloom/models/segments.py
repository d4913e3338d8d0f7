"""Commercial segmentation of films using k-means on budget, revenue, popularity and rating."""

from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    count,
    create_map,
    desc,
    lit,
    sqrt,
    when,
)

from filmloom.models.box_office import MIN_REAL_BUDGET_MUSD
from filmloom.workspace import materialize

FEATURE_COLUMNS = ("budget_musd", "revenue_musd", "popularity", "vote_average")

_FEATURE_EXPRS = (
    "ln(budget_musd)",
    "ln(revenue_musd)",
    "ln(popularity)",
    "vote_average",
)
_REVENUE_FEATURE_INDEX = 1


class Segmentation(NamedTuple):
    """Each film's `segment` and `distance` to its centroid, plus each segment's size and feature means."""

    films: DataFrame
    segments: list[dict[str, float]]


def segment_films(
    catalog: DataFrame, num_segments: int = 6, min_votes: int = 10, seed: int = 0
) -> Segmentation:
    """Cluster films with reliable feature values. Segments are numbered by ascending mean log revenue.

    Budget, revenue and popularity are log-transformed, and all four features are standardised.
    """
    is_reliable = (col("budget_musd") >= MIN_REAL_BUDGET_MUSD) & (
        col("vote_count") >= min_votes
    )
    films = catalog.filter(is_reliable).filter(
        "revenue_musd > 0 AND popularity > 0 AND vote_average IS NOT NULL"
    )
    points = materialize(_standardise_features(films.select("id", *FEATURE_COLUMNS)))
    if points.isEmpty():
        return Segmentation(
            points.selectExpr("id", "0 AS segment", "0D AS distance"), []
        )

    vectors = points.withColumn("features", array_to_vector(col("point")))
    k_means = KMeans(
        k=num_segments, seed=seed, predictionCol="cluster", maxIter=100, tol=0.025
    )
    clustered, centroids = _fill_empty_clusters(
        k_means.fit(vectors).transform(vectors), num_segments
    )

    centroids.sort(
        key=lambda centroid: (centroid.point[_REVENUE_FEATURE_INDEX], centroid.point)
    )
    segment_id = array_position(
        lit([centroid.cluster for centroid in centroids]), col("cluster")
    ).cast("int")
    summaries = [
        {
            "segment": segment,
            **{name: centroid[name] for name in ("movie_count", *FEATURE_COLUMNS)},
        }
        for segment, centroid in enumerate(centroids, start=1)
    ]
    assignments = clustered.select(
        "id",
        segment_id.alias("segment"),
        _distance_to_centroid(centroids).alias("distance"),
    )
    return Segmentation(assignments, summaries)


def _standardise_features(films: DataFrame) -> DataFrame:
    stat_exprs = (
        f"struct(avg({expr}), if(min({expr}) < max({expr}), stddev_pop({expr}), null))"
        for expr in _FEATURE_EXPRS
    )
    stats = films.selectExpr(*stat_exprs).first()
    z_scores = (
        (F.expr(expr) - mean) / stddev
        for expr, (mean, stddev) in zip(_FEATURE_EXPRS, stats)
    )
    return films.withColumn(
        "point", array(*(coalesce(z_score, lit(0.0)) for z_score in z_scores))
    )


def _fill_empty_clusters(
    clustered: DataFrame, num_clusters: int
) -> tuple[DataFrame, list[Row]]:
    """Reseed empty clusters from the farthest points. K-means can leave some empty when many points are identical."""
    while len(centroids := _compute_centroids(clustered)) < num_clusters:
        farthest = (
            clustered.withColumn("distance", _distance_to_centroid(centroids))
            .orderBy(desc("distance"), "id")
            .first()
        )
        if farthest.distance < 1e-9:
            break
        new_cluster_id = max(centroid.cluster for centroid in centroids) + 1
        cluster = when(col("point") == lit(farthest.point), new_cluster_id).otherwise(
            col("cluster")
        )
        clustered = clustered.withColumn("cluster", cluster)
    return clustered, centroids


def _compute_centroids(clustered: DataFrame) -> list[Row]:
    """Collect one row per cluster with its centroid, size and feature means."""
    mean_point = array(
        *(F.expr(f"avg(point[{dim}])") for dim in range(len(_FEATURE_EXPRS)))
    )
    means = (avg(name).alias(name) for name in FEATURE_COLUMNS)
    centroids = clustered.groupBy("cluster").agg(
        mean_point.alias("point"), count("*").alias("movie_count"), *means
    )
    return centroids.collect()


def _distance_to_centroid(centroids: list[Row]) -> Column:
    centroid = create_map(
        *(lit(item) for c in centroids for item in (c.cluster, c.point))
    )[col("cluster")]
    return sqrt(
        sum(
            (col("point")[dim] - centroid[dim]) ** 2
            for dim in range(len(_FEATURE_EXPRS))
        )
    )
