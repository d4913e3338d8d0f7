"""Type conversion and value normalisation for raw rows. Every step skips columns missing from its input."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, nullifzero, when
from pyspark.sql.types import DataType, DatetimeType, IntegralType, NumericType

from filmloom import schemas
from filmloom.functions.columns import quoted
from filmloom.functions.text import is_blank
from filmloom.functions.values import (
    nullify_non_finite,
    parse_date,
    parse_number,
    parse_whole_number,
)

# Raw columns that no analysis uses.
UNUSED_COLUMNS = ("adult", "imdb_id", "original_title", "video", "homepage")

# Placeholders the source uses for missing values in free-text columns.
PLACEHOLDERS = ("No Data", "N/A", "NA", "None", "Unknown")
FREE_TEXT_COLUMNS = ("overview", "tagline")

# Numeric columns where the source uses 0 for missing values.
ZERO_AS_NULL_COLUMNS = ("budget_musd", "revenue_musd", "runtime")

_INTEGER_COLUMNS = ("id", "vote_count", "cast_size", "crew_size")
_DOUBLE_COLUMNS = ("budget", "revenue", "runtime", "popularity", "vote_average")
_MUSD_COLUMN_MAP = {"budget": "budget_musd", "revenue": "revenue_musd"}


def convert_values(df: DataFrame) -> DataFrame:
    """Cast ids, numbers and dates, convert money to millions, and nullify invalid and placeholder values."""
    return nullify_placeholders(
        nullify_zeros(convert_money_to_millions(convert_types(df)))
    )


def drop_unused_columns(df: DataFrame) -> DataFrame:
    """Drop the raw columns that the catalogue doesn't keep."""
    return df.drop(*UNUSED_COLUMNS)


def convert_types(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Cast ids, numeric columns and the release date from any input type. Invalid values become null."""
    converters = {
        **dict.fromkeys(_INTEGER_COLUMNS, _as_integer),
        **dict.fromkeys(_DOUBLE_COLUMNS, _as_number),
        "release_date": _as_date,
    }
    fields = [field for field in df.schema if field.name in (subset or converters)]
    return df.withColumns(
        {f.name: converters[f.name](col(f.name), f.dataType) for f in fields}
    )


def convert_money_to_millions(df: DataFrame) -> DataFrame:
    """Replace `budget` and `revenue` in dollars with `budget_musd` and `revenue_musd`, without rounding."""
    present_columns = [name for name in _MUSD_COLUMN_MAP if name in df.columns]
    return df.withColumns(
        {_MUSD_COLUMN_MAP[name]: col(name) / 1e6 for name in present_columns}
    ).drop(*present_columns)


def nullify_zeros(df: DataFrame) -> DataFrame:
    """Replace a zero budget, revenue or runtime with null. Negative values are preserved."""
    present_columns = [name for name in ZERO_AS_NULL_COLUMNS if name in df.columns]
    return df.withColumns({name: nullifzero(name) for name in present_columns})


def is_zero(raw_df: DataFrame, column_name: str) -> Column:
    """Return whether the column (or its `_musd` equivalent) is numerically zero; false if neither exists."""
    name = next(
        (
            name
            for name in (column_name, _MUSD_COLUMN_MAP.get(column_name))
            if name in raw_df.columns
        ),
        None,
    )
    return (
        _as_number(col(name), raw_df.schema[name].dataType).eqNullSafe(0)
        if name
        else lit(False)
    )


def nullify_placeholders(df: DataFrame) -> DataFrame:
    """Replace a blank or placeholder overview or tagline with null. Other text is kept as is, without trimming."""

    def nullify_placeholder(text: Column) -> Column:
        return when(~(text.isin(*PLACEHOLDERS) | is_blank(text)), text)

    return df.withColumns(
        {
            name: nullify_placeholder(col(name))
            for name in FREE_TEXT_COLUMNS
            if name in df.columns
        }
    )


def reorder_catalog_columns(df: DataFrame) -> DataFrame:
    """Select the catalogue columns in schema order, followed by any others in their original order."""
    catalog_columns = [name for name in schemas.CATALOG_SCHEMA if name in df.columns]
    return df.select(
        *catalog_columns,
        *(quoted(name) for name in df.columns if name not in catalog_columns)
    )


def _as_integer(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, IntegralType):
        return value.cast("bigint")
    return parse_whole_number(value.cast("string"))


def _as_number(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, NumericType):
        return nullify_non_finite(value.cast("double"))
    return parse_number(value.cast("string"))


def _as_date(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, DatetimeType):
        return value.cast("date")
    return parse_date(value.cast("string"))
