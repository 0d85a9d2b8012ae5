"""Exact medians of groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, percentile_approx, when

from panelmend.operators.skew import broadcast_if_small
from panelmend.session import materialize

# At this accuracy, the quantile sketch's rank error is at most 1/10,000 of the group size.
_PERCENTILE_ACCURACY = 10_000

# Allow three times the maximum rank error on either side of the median.
_PERCENTILE_MARGIN = 3 / _PERCENTILE_ACCURACY


def summarize_with_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    *aggregates: Column,
) -> DataFrame:
    """Compute ``aggregates`` and the exact median of ``value_col`` as ``output_col`` per group.

    Spark's ``median`` holds a whole group in one task's memory. Instead, a quantile sketch first
    brackets the median. A second pass counts the values below the bracket and sorts only the
    distinct values inside it, at most 0.1% of the group. Keys and values must not be null.
    """
    bracket = percentile_approx(
        value_col,
        [0.5 - _PERCENTILE_MARGIN, 0.5 + _PERCENTILE_MARGIN],
        _PERCENTILE_ACCURACY,
    )
    groups = materialize(df.groupBy(*keys).agg(bracket.alias("bracket"), *aggregates))
    value = col(value_col)
    low = col("bracket")[0]
    high = col("bracket")[1]
    bucket = (
        when(value < low, float("-inf"))
        .when(value > high, float("inf"))
        .otherwise(value)
    )
    # Keep each bucket's minimum: in a small group, the upper middle value can be the first value
    # above the bracket.
    histogram = (
        df.join(broadcast_if_small(groups.select(*keys, "bracket")), list(keys))
        .groupBy(*keys, bucket.alias("step"))
        .agg(count("*").alias("rows"), F.min(value_col).alias("least"))
    )
    window = Window.partitionBy(*keys)
    ranked = histogram.withColumns(
        {
            "rank": F.sum("rows").over(window.orderBy("step")),
            "size": F.sum("rows").over(window),
        }
    )
    lower = expr("min(least) FILTER (WHERE 2 * rank >= size)")
    upper = expr("min(least) FILTER (WHERE 2 * rank > size)")
    medians = ranked.groupBy(*keys).agg(((lower + upper) / 2).alias(output_col))
    return groups.drop("bracket").join(medians, list(keys))
