"""Aggregate functions that return null instead of raising when a statistic is undefined."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import covar_pop, stddev_pop, try_divide


def value_range(column: str) -> Column:
    """Return the column's maximum minus its minimum."""
    return F.max(column) - F.min(column)


def correlation(col1: str, col2: str) -> Column:
    """Compute the Pearson correlation. ``F.corr`` fails on a constant column in ANSI mode."""
    return try_divide(covar_pop(col1, col2), stddev_pop(col1) * stddev_pop(col2))
