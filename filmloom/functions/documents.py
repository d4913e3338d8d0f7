"""The JSON documents of the film service: details and credits."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    concat,
    expr,
    from_json,
    lit,
    map_filter,
    to_json,
    transform_values,
)

from filmloom import schemas
from filmloom.functions.columns import ColumnOrName
from filmloom.functions.text import join_names

TOP_BILLED = 5
DIRECTOR_JOB = "Director"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_object(body: ColumnOrName) -> Column:
    """Whether the text is one whole JSON object and nothing else; false for null.

    The JSON reader ignores whatever follows the first value, so the body is read as the first item of a
    list that must end in a mark. Its fields are skipped, not built, which keeps the check cheap.
    """
    marked = concat(lit("["), body, lit(',{"_end_of_body":true}]'))
    items = from_json(
        marked, "array<struct<_end_of_body:boolean>>", _STRICT_JSON_OPTIONS
    )
    expected = "array(named_struct('_end_of_body', boolean(null)), named_struct('_end_of_body', true))"
    return items.eqNullSafe(expr(expected))


def parse_details(body: ColumnOrName) -> Column:
    """A details document as a struct of its 26 fields. Absent keys are null; unknown keys are ignored."""
    return from_json(body, schemas.to_ddl(schemas.DETAILS_SCHEMA), _STRICT_JSON_OPTIONS)


def top_level_values(body: ColumnOrName) -> Column:
    """Any JSON object as a map from its keys to their values as text; JSON null is null."""
    return from_json(body, "map<string,string>", _STRICT_JSON_OPTIONS)


def new_fields(body: ColumnOrName) -> Column:
    """The fields of a details document that no raw column is declared for, as a map to their values as JSON text."""
    values = from_json(body, "map<string,variant>", _STRICT_JSON_OPTIONS)
    new = map_filter(values, lambda name, _: ~name.isin("cast", *schemas.RAW_COLUMNS))
    return map_filter(
        transform_values(new, lambda _, value: to_json(value)),
        lambda _, text: text != "null",
    )


def parse_credits(body: ColumnOrName) -> Column:
    """The parts of a credits document that `credit_columns` needs."""
    layout = (
        "cast array<struct<name:string>>, crew array<struct<name:string,job:string>>"
    )
    return from_json(body, layout, _STRICT_JSON_OPTIONS)


def credit_columns(cast: Column, crew: Column) -> list[Column]:
    """Reduce full cast and crew lists to the top-billed names, the directors and the two list lengths."""
    directors = F.filter(crew, lambda member: member["job"] == DIRECTOR_JOB)
    return [
        join_names(F.slice(cast["name"], 1, TOP_BILLED)).alias("cast_names"),
        _size_or_zero(cast).alias("cast_size"),
        join_names(directors["name"]).alias("director"),
        _size_or_zero(crew).alias("crew_size"),
    ]


def _size_or_zero(members: Column) -> Column:
    return coalesce(array_size(members), lit(0)).cast("bigint")
