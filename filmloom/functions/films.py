"""Row-level derived columns for the film catalog."""

from pyspark.sql import Column
from pyspark.sql.functions import col, isnull, lit, pmod, when


def profit() -> Column:
    """Return revenue minus budget in millions of dollars, or null if either is null."""
    return col("revenue_musd") - col("budget_musd")


def roi_percent() -> Column:
    """Return profit as a percentage of budget; null unless the budget is positive."""
    budget = col("budget_musd")
    return when(budget > 0, profit() / budget * 100)


def film_type() -> Column:
    """Return `Franchise` if the film belongs to a collection (even one with an empty name), otherwise `Standalone`."""
    return when(isnull("belongs_to_collection"), "Standalone").otherwise("Franchise")


def decade_of(year: Column) -> Column:
    """Round a year down to its decade, e.g. 1994 to 1990."""
    return year - pmod(year, lit(10))
