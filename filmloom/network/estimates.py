"""Sketch-based approximate counts of people, for when the shuffle for an exact count is too expensive."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count,
    explode,
    expr,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    inline_outer,
    isnotnull,
    lit,
    spark_partition_id,
)

from filmloom.functions.films import decade_of
from filmloom.functions.text import distinct_names
from filmloom.network.members import CAST, CREW
from filmloom.operators.joins import salted_lookup_join

# A HyperLogLog sketch with 2 ** 14 registers has a standard error of 0.8%.
_PRECISION = 14
_MERGE_GROUPS = 256


def estimate_distinct_people(catalog: DataFrame, credits: DataFrame) -> DataFrame:
    """Estimate distinct counts of `actors`, `crew` and `people` per release year, per decade and for `all` time.

    All credits documents are included, even superseded ones. Only the yearly sketches are built from the
    data; longer periods are unions of those sketches.
    """
    years = catalog.filter(isnotnull("release_date")).selectExpr(
        "id AS film_id", "year(release_date) AS year"
    )
    id_arrays = (
        coalesce(f"{column}.id", array()).alias(name)
        for column, name in ((CAST, "actors"), (CREW, "crew"))
    )
    # Salt by input partition id, since nothing else distinguishes duplicate documents.
    documents = credits.select(
        "film_id", *id_arrays, spark_partition_id().alias("partition")
    )
    yearly_sketches = (
        salted_lookup_join(documents, years, ["film_id"], spread_by="partition")
        .select("year", inline_outer(arrays_zip("actors", "crew")))
        .groupBy("year")
        .agg(
            *(
                hll_sketch_agg(name, _PRECISION).alias(name)
                for name in ("actors", "crew")
            )
        )
    )
    year = col("year")
    periods = array(
        year.cast("string"), format_string("%ds", decade_of(year)), lit("all")
    )
    actors = hll_union_agg("actors")
    crew = hll_union_agg("crew")
    sketches = {"actors": actors, "crew": crew, "people": hll_union(actors, crew)}
    return (
        yearly_sketches.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            *(
                hll_sketch_estimate(sketch).alias(name)
                for name, sketch in sketches.items()
            )
        )
    )


def estimate_frequent_actors(catalog: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find the most frequently top-billed actors using a fixed-size frequent-items sketch.

    Every actor with at least `min_share` of all billings is returned, and none with less than half that
    share. The count error is at most `min_share / 4` of the total billings.
    """
    # The sketch overestimates a count by at most 3.5 / max_tracked of the total.
    max_tracked = math.ceil(14 / min_share)
    billings = catalog.select(explode(distinct_names("cast_names")).alias("actor"))
    # Merge sketches in two stages so that no task has to read one from every input partition.
    partial_sketches = (
        billings.withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(actor, {max_tracked}) AS sketch"),
            count("*").alias("billings"),
        )
    )
    merged = partial_sketches.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
        F.sum("billings").alias("total_billings"),
    )
    top_k = expr(f"approx_top_k_estimate(sketch, {math.ceil(2 / min_share)})")
    actors = merged.select(
        inline(top_k).alias("actor", "estimated_movies"), "total_billings"
    )
    return actors.filter(
        col("estimated_movies") >= col("total_billings") * 0.75 * min_share
    )
