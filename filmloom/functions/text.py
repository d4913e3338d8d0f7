"""Column expressions for strings and pipe-delimited name lists, such as `Drama|Romance`."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_remove,
    btrim,
    coalesce,
    col,
    greatest,
    isnotnull,
    least,
    lit,
    lower,
    ltrim,
    regexp_extract_all,
    split,
    substring,
    transform,
    upper,
    when,
)

from filmloom.functions.columns import ColumnOrName

SEPARATOR = "|"

# Spark's `trim` only removes ASCII spaces by default. The ideographic space is the highest whitespace code point.
WHITE_SPACE = "".join(
    filter(str.isspace, map(chr, range(ord("\N{IDEOGRAPHIC SPACE}") + 1)))
)


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    text = col(text) if isinstance(text, str) else text
    # Trimming with a character set is slow; checking the first and last bytes skips it for nearly all names.
    first_byte, last_byte = (
        substring(text.cast("binary"), position, 1) for position in (1, -1)
    )
    is_trimmed = (least(first_byte, last_byte) > b" ") & (
        greatest(first_byte, last_byte) <= b"~"
    )
    return when(is_trimmed, text).otherwise(btrim(text, lit(WHITE_SPACE)))


def is_blank(text: ColumnOrName) -> Column:
    """Return whether the string is empty or only whitespace; null for null input."""
    return ltrim(text, lit(WHITE_SPACE)) == ""


def split_names(cell: ColumnOrName) -> Column:
    """Split a pipe-delimited string without trimming its elements."""
    return split(cell, "\\" + SEPARATOR)


def stripped_names(cell: ColumnOrName) -> Column:
    """Split a pipe-delimited string and trim each element, keeping duplicates and empty strings."""
    return transform(split_names(cell), strip)


def distinct_names(cell: ColumnOrName) -> Column:
    """Return the distinct, trimmed, non-empty names in a pipe-delimited string; an empty array for null."""
    return coalesce(array_distinct(array_remove(stripped_names(cell), "")), array())


def join_names(names: Column) -> Column:
    """Join names in order into a pipe-delimited string, skipping nulls; null if no names remain."""
    return when(isnotnull(array_max(names)), array_join(names, SEPARATOR))


def words(text: ColumnOrName) -> Column:
    """Tokenize text into case-folded words, returning an empty array for null."""
    case_folded = lower(upper(coalesce(text, lit(""))))
    return regexp_extract_all(case_folded, lit(r"[\p{L}\p{M}\p{N}]+"), 0)
