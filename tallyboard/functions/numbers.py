"""Numeric helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit


def is_finite(column: str) -> Column:
    """Return whether the value is neither NaN nor infinite, or null for null input."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    return F.abs(column) < float("inf")


def sum_or_zero(column: Column | str) -> Column:
    """Sum the column, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(column), lit(0))
