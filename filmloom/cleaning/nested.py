"""Flatten nested film columns to name strings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    get,
    lit,
    nullif,
    to_variant_object,
    transform,
    try_variant_get,
)
from pyspark.sql.types import ArrayType, MapType, StructType

from filmloom.functions.literals import parse_literal
from filmloom.functions.text import SEPARATOR
from filmloom.operators.parallelism import repartition_small_table

COLLECTION = "belongs_to_collection"
NAME_LIST_COLUMNS = (
    "genres",
    "production_companies",
    "production_countries",
    "spoken_languages",
)
NESTED_COLUMNS = (COLLECTION, *NAME_LIST_COLUMNS)


def flatten_nested(df: DataFrame) -> DataFrame:
    """Replace the collection with its name and each list with its delimited names, skipping missing columns.

    Columns can be complex types or their serialized strings; both give the same result.
    """
    flatteners = {
        COLLECTION: collection_name,
        **dict.fromkeys(NAME_LIST_COLUMNS, joined_names),
    }
    present_columns = [name for name in NESTED_COLUMNS if name in df.columns]
    return decode_nested(df, present_columns).withColumns(
        {name: flatteners[name](col(name)) for name in present_columns}
    )


def decode_nested(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert nested or serialized columns to variants, so a malformed element doesn't invalidate the others."""
    serialized_columns = [
        name
        for name in columns
        if not isinstance(df.schema[name].dataType, ArrayType | MapType | StructType)
    ]
    df = df.withColumns(
        {
            name: to_variant_object(name)
            for name in columns
            if name not in serialized_columns
        }
    )
    if not serialized_columns:
        return df
    # Parse the values as one array so the large parsing expression appears only once in the query plan.
    serialized_values = array(
        *(col(name).cast("string") for name in serialized_columns)
    )
    parsed_df = repartition_small_table(df).withColumn(
        "_parsed", transform(serialized_values, parse_literal)
    )
    return parsed_df.withColumns(
        {name: get("_parsed", index) for index, name in enumerate(serialized_columns)}
    ).drop("_parsed")


def collection_name(value: Column) -> Column:
    """Return the `name` field of a variant object, even if empty, or null for any other value."""
    return try_variant_get(value, "$.name", "string")


def joined_names(value: Column, separator: str = SEPARATOR) -> Column:
    """Concatenate the non-empty names in an array of objects in order, or return null if there are none.

    Falls back to `english_name` when `name` is null or empty, which is common for languages in non-Latin scripts.
    """
    items = try_variant_get(
        value, "$", "array<struct<name:string,english_name:string>>"
    )
    return _null_if_empty(array_join(transform(items, _extract_name), separator))


def _extract_name(item: Column) -> Column:
    return coalesce(_null_if_empty(item["name"]), _null_if_empty(item["english_name"]))


def _null_if_empty(text: Column) -> Column:
    return nullif(text, lit(""))
