"""Arithmetic on nullable numeric columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, log1p, try_divide, when


def truncate_value(value: Column) -> Column:
    """A figure as it is published: truncated toward zero, and blank if it is missing."""
    return value.cast("bigint")


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(column), lit(0))


def delta(new: Column, old: Column) -> Column:
    """Return ``new - old``, treating a single null as 0. Return null if both are null."""
    return coalesce(new - old, new, -old)


def percent_change(new: Column, old: Column) -> Column:
    """Return the percent change from ``old`` to ``new``, or null if ``old`` is 0."""
    return try_divide(new - old, old) * 100


def symmetric_relative_error(predicted: Column, actual: Column) -> Column:
    """Return a symmetric error bounded to [0, 1], so one outlier cannot dominate an average."""
    denominator = F.abs(predicted) + F.abs(actual)
    return when(denominator == 0, 0.0).otherwise(
        F.abs(predicted - actual) / denominator
    )


def clipped_log1p(value: Column) -> Column:
    """Return ``ln(1 + value)``, clipping negative values to 0 and preserving nulls."""
    return when(value < 0, 0.0).otherwise(log1p(value))
