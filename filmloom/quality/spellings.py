"""Detection of inconsistently spelled names in the catalogue."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, count, count_distinct, expr

from filmloom.operators.joins import salted_lookup_join
from filmloom.reports.summary import build_name_index
from filmloom.workspace import materialize


def find_name_variants(catalog: DataFrame) -> DataFrame:
    """Return each name variant with the most frequent spelling (`usual_name`) and the film counts for both.

    Reports compare names exactly, so variants split a director or genre into separate groups. Spellings match
    if they differ only in case or Unicode composition (precomposed or combining accents). Names with
    different accents, scripts, whitespace or invisible characters are treated as distinct.
    """
    names = build_name_index(catalog).filter("name != ''")
    spellings = names.groupBy("list_name", "name").agg(
        count_distinct("id").alias("movie_count")
    )
    spellings = materialize(
        spellings.withColumn("folded", arrow_udf(_normalise_names, "string")("name"))
    )
    canonical_names = (
        spellings.groupBy("list_name", "folded")
        .agg(
            F.min(expr("struct(-movie_count AS negated, name)")).alias("usual"),
            count("*").alias("spellings"),
        )
        .filter("spellings > 1")
    )
    return (
        salted_lookup_join(
            spellings,
            materialize(canonical_names),
            ["list_name", "folded"],
            spread_by="name",
        )
        .filter("name != usual.name")
        .selectExpr(
            "list_name",
            "name",
            "movie_count",
            "usual.name AS usual_name",
            "-usual.negated AS usual_count",
        )
    )


def _normalise_names(names: pa.Array) -> pa.Array:
    """Apply NFD normalisation and case folding using Arrow.

    Spark has no Unicode normalisation, and its collations also equate scripts and ignore invisible characters.
    """
    return pc.utf8_lower(pc.utf8_upper(pc.utf8_normalize(names, "NFD")))
