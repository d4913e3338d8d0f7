"""Schema evolution: propagate new service fields through extraction and cleaning."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    expr,
    isnotnull,
    lit,
    map_filter,
    map_keys,
    parse_json,
    to_json,
    transform_values,
)

from filmloom.functions.columns import quoted
from filmloom.ingest.extraction import new_field_columns
from filmloom.ingest.services import FilmService
from filmloom.operators.joins import salted_lookup_join
from filmloom.plans.runs import fetch_and_clean
from filmloom.sources.csv_tables import nested_to_json, read_csv
from filmloom.workspace import materialize


def carry_new_fields(
    requests: DataFrame, service: FilmService, output_dir: str
) -> DataFrame:
    """Fetch and clean films, preserving undeclared fields, and report the fields saved for each request.

    `extra_names` and `extra_json` hold the request's new fields from the raw table. `in_catalog` is true if the
    clean table retains the request's row with the same values for those fields.
    """
    raw, catalog = fetch_and_clean(requests, service, output_dir, keep_new_fields=True)
    extra_fields = _new_fields_map(new_field_columns(raw)).alias("extras")
    saved_raw, saved_catalog = (
        read_csv(
            requests.sparkSession, f"{output_dir}/{name}", nested_to_json(df).schema
        )
        for name, df in (("raw", raw), ("clean", catalog))
    )
    raw_extras = materialize(saved_raw.select("request_id", "id", extra_fields))
    first_requests = raw_extras.groupBy("id").agg(
        F.min("request_id").alias("first_request")
    )
    catalog_extras = first_requests.join(
        saved_catalog.select("id", extra_fields.alias("kept_extras")), "id"
    )
    parsed_extras = transform_values("extras", lambda _, value: parse_json(value))
    return salted_lookup_join(
        raw_extras, catalog_extras, ["id"], spread_by="request_id", how="left"
    ).select(
        "request_id",
        "id",
        map_keys("extras").alias("extra_names"),
        to_json(parsed_extras).alias("extra_json"),
        expr(
            "request_id <=> first_request AND map_entries(extras) <=> map_entries(kept_extras) AS in_catalog"
        ),
    )


def _new_fields_map(columns: Mapping[str, str]) -> Column:
    """Build a map from field name to JSON string for a row's non-null new fields, sorted by name."""
    entries = (
        part
        for name in sorted(columns)
        for part in (lit(name), col(quoted(columns[name])))
    )
    return map_filter(
        create_map(*entries).cast("map<string,string>"),
        lambda _, value: isnotnull(value),
    )
