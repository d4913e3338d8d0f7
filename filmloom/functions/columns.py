"""Helpers for building column expressions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrays_zip,
    expr,
    get,
    inline,
    size,
    transform,
)

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote a column name so that dots and backticks in it are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name, prefixed with underscores as needed to avoid collisions with `df`'s columns."""
    used_names = {name.lower() for name in df.columns}
    while candidate.lower() in used_names:
        candidate = f"_{candidate}"
    return candidate


def all_not_null(*names: str) -> Column:
    """Return a predicate that all the columns are non-null. Unlike `dropna`, it supports predicate pushdown."""
    return expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in names))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating an expensive `value` once per row however often `func` references it."""
    return get(transform(array(value), func), 0)


def explode_with_size(items: Column, name: str) -> Column:
    """Explode an array into one row per element, with the element as `name` and the array length as `size`."""
    items_with_size = evaluate_once(
        items, lambda arr: arrays_zip(arr, array_repeat(size(arr), size(arr)))
    )
    return inline(items_with_size).alias(name, "size")
