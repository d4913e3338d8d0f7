"""Parse numbers and dates from untrusted strings, and sum and round numbers reproducibly.

These functions never raise on invalid input, regardless of ANSI mode.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    rint,
    rtrim,
    struct,
    when,
)

# Spark's casts also accept `3d`, `NaN` or a year alone, so validate the format before casting.
_INTEGER = r"\A *+[+-]?[0-9]++ *+\z"
_DECIMAL = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def nullify_non_finite(number: Column) -> Column:
    """Replace NaN and infinite values with null. Spark would otherwise sort NaN above every number."""
    return when(F.abs(number) < math.inf, number)


def parse_number(text: Column) -> Column:
    """Parse a finite decimal such as ` +.5 ` or `1e3` as a double, returning null for anything else."""
    return when(text.rlike(_DECIMAL), nullify_non_finite(text.try_cast("double")))


def parse_whole_number(text: Column) -> Column:
    """Parse a 64-bit integer from integer, decimal or scientific notation: `007`, `7.0` and `0.7e1` all yield 7."""
    # Casting rounds, so check the digits: the last nonzero digit must precede the exponent-adjusted decimal point.
    digits = rtrim(regexp_replace(text, r"[eE].*|[^0-9]", ""), lit("0"))
    exponent = coalesce(regexp_extract(text, r"[eE](.*)", 1).try_cast("double"), lit(0))
    decimal_position = length(regexp_extract(text, r"\A[ +-]*+([0-9]*)", 1)) + exponent
    is_integer = (length(digits) <= decimal_position) & (
        F.abs(text.try_cast("double")) < 1e19
    )
    value = when(digits == "", 0).when(
        is_integer, text.try_cast("decimal(38,0)").try_cast("bigint")
    )
    return when(text.rlike(_INTEGER), text.try_cast("bigint")).when(
        text.rlike(_DECIMAL), value
    )


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in year-month-day format, returning null for anything else."""
    return when(text.rlike(_DATE), text.try_cast("date"))


def two_places(number: Column) -> Column:
    """Round to two decimal places by scaling first, then rounding half to even."""
    return rint(number * 100) / 100


def total(amount: Column | str) -> Column:
    """Sum the non-null amounts in a group, returning 0 if there are none."""
    return coalesce(F.sum(amount), lit(0.0))


def split_precision_sum(amount: Column) -> Column:
    """Sum a group's amounts into a struct of `coarse` and `fine` components, both 0 if there are no amounts.

    Coarse components are multiples of 1/1024, which sum exactly as doubles in any order. Rounding error is
    confined to the small fine components, so totals can be compared to the dollar or subtracted.
    """
    coarse = rint(amount * 1024) / 1024
    return struct(total(coarse).alias("coarse"), total(amount - coarse).alias("fine"))


def precise_sum(amount: Column) -> Column:
    """Sum like `total`, but minimize order-dependent floating-point error over large groups."""
    parts = split_precision_sum(amount)
    return parts["coarse"] + parts["fine"]
