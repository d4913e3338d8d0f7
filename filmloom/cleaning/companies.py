"""Production company tables keyed by id, including the logos and countries lost when flattening to names."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    count,
    isnotnull,
    posexplode,
    schema_of_variant,
    try_variant_get,
)

from filmloom.cleaning.conversion import convert_types
from filmloom.cleaning.nested import decode_nested
from filmloom.operators.picking import last_per_key

_COMPANIES_SCHEMA = (
    "array<struct<id:variant,name:string,logo_path:string,origin_country:string>>"
)


def extract_company_mentions(raw_df: DataFrame) -> DataFrame:
    """Explode `production_companies` into one row per entry with an integer company id and a valid film id."""
    films_df = convert_types(
        raw_df.select("row_id", "fetched_at", "id", "production_companies")
    )
    companies = try_variant_get("production_companies", "$", _COMPANIES_SCHEMA)
    return (
        decode_nested(films_df.filter(isnotnull("id")), ["production_companies"])
        .select(
            "id",
            "fetched_at",
            "row_id",
            posexplode(companies).alias("list_index", "company"),
        )
        .filter(schema_of_variant("company.id") == "BIGINT")
        .selectExpr(
            "bigint(company.id) AS company_id",
            "id AS film_id",
            "company.name",
            "company.logo_path",
            "company.origin_country",
            "struct(fetched_at, row_id, -list_index AS earliness) AS recency",
        )
    )


def build_film_company_links(mentions_df: DataFrame) -> DataFrame:
    """Return the distinct (film_id, company_id) pairs."""
    return mentions_df.select("film_id", "company_id").distinct()


def build_company_directory(mentions_df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Return the latest record for each company, with its distinct name count and film count."""
    latest_per_name_df = last_per_key(
        mentions_df.drop("film_id"), ["company_id", "name"], ["recency"]
    )
    latest_df = last_per_key(
        latest_per_name_df, ["company_id"], ["recency"], name_count=count("name")
    )
    film_counts_df = links_df.groupBy("company_id").agg(count("*").alias("film_count"))
    return latest_df.drop("recency").join(film_counts_df, "company_id")
