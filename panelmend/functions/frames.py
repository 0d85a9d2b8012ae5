"""Helpers for building query plans."""

import json
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, expr, from_json, inline, lit, struct


def typed_literal(value: Any, data_type: str) -> Column:
    """Convert a list or dict to a single typed literal, even if it is empty or nested."""
    return from_json(lit(json.dumps(value)), data_type)


def is_in_numbers(expression: str, numbers: Iterable[int]) -> Column:
    """Build an SQL ``IN`` predicate that, unlike ``isin``, is fast for thousands of integers."""
    in_list = ", ".join(f"{number:d}" for number in sorted(numbers))
    return expr(f"{expression} IN ({in_list})") if in_list else lit(False)


def single_row_df(spark: SparkSession) -> DataFrame:
    """Return a single-row DataFrame with no columns, for selecting literals."""
    return spark.range(1, numPartitions=1).drop("id")


def quote_identifier(name: str) -> str:
    """Quote a column name so Spark treats it literally, even if it contains dots or spaces."""
    return f"`{name.replace('`', '``')}`"


def with_computed_columns(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive ``columns`` so that each is evaluated only once per row.

    Spark inlines a projected expression into every downstream filter that references it. It does
    not inline through a generator, so the columns are added by one that yields a single row.
    """
    computed = struct(*[column.alias(name) for name, column in columns.items()])
    return df.select("*", inline(array(computed)))
