"""Deduplicate saves to one value per cell, keeping the first non-blank value in arrival order.

Deduplication always uses a ``min_by`` aggregate. Spark partially aggregates before the shuffle, so
each task emits a single row for a cell even if a feed saves it millions of times.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    element_at,
    expr,
    lit,
    min_by,
    struct,
    trim,
)

from panelmend.functions.codes import CELL_KEY, SERIES_KEY
from panelmend.functions.frames import typed_literal
from panelmend.functions.parsing import has_text, moment_of, number_of


def filter_non_blank_saves(
    values: DataFrame, codes: Sequence[str] | None = None, years: range | None = None
) -> DataFrame:
    """Return non-blank saves with a non-null entity, optionally filtered by code and year."""
    saves = values.where(col("doncode").isNotNull() & has_text("value"))
    if codes is not None:
        saves = saves.where(col("kpi_code").isin(*codes))
    if years is not None:
        saves = saves.where(col("kpi_year").between(years[0], years[-1]))
    return saves


def resolve_cells(
    values: DataFrame, codes: Sequence[str] | None = None, years: range | None = None
) -> DataFrame:
    """Return one row per non-blank cell: ``first_seq``, ``cell_text``, ``number``, ``moment``."""
    return (
        filter_non_blank_saves(values, codes, years)
        .groupBy(*CELL_KEY)
        .agg(
            F.min("seq").alias("first_seq"),
            trim(min_by("value", "seq")).alias("cell_text"),
        )
        .withColumns(
            {"number": number_of("cell_text"), "moment": moment_of("cell_text")}
        )
    )


def resolve_typed_cells(
    values: DataFrame, codes: Sequence[str] | None = None, years: range | None = None
) -> DataFrame:
    """Like ``resolve_cells``, but omit the text so Spark uses hash instead of sort aggregation."""
    return (
        filter_non_blank_saves(values, codes, years)
        .groupBy(*CELL_KEY)
        .agg(
            F.min("seq").alias("first_seq"),
            min_by(number_of("value"), "seq").alias("number"),
            min_by(moment_of("value"), "seq").alias("moment"),
        )
    )


def resolve_series(
    values: DataFrame, codes: Sequence[str] | None, years: range
) -> DataFrame:
    """Return the ``series`` of each entity and code with a non-blank value in ``years``.

    See ``panelmend.functions.series`` for the series layout and its accessors.
    """
    readings = _first_readings([f"kpi_year = {year}" for year in years])
    return (
        _with_readings(values, codes, years)
        .groupBy(*SERIES_KEY)
        .agg(readings.alias("series"))
    )


def resolve_cells_as_of(
    values: DataFrame, codes: Sequence[str], years: range, cutoffs: Sequence[date]
) -> DataFrame:
    """Return one row per cell, with its reading as of 00:00 UTC on each cutoff in ``by_cutoff``.

    Each code is encoded as ``code_number``, its position in ``codes``, to reduce shuffle size.
    """
    readings = _first_readings(
        [f"saved_at < TIMESTAMP '{day} 00:00:00Z'" for day in cutoffs]
    )
    code_number = array_position(typed_literal(codes, "array<string>"), col("kpi_code"))
    return (
        _with_readings(values, codes, years)
        .groupBy("doncode", "kpi_year", code_number.cast("int").alias("code_number"))
        .agg(readings.alias("by_cutoff"))
    )


def resolve_series_as_of(
    cells: DataFrame, codes: Sequence[str], years: range, cutoffs: Sequence[date]
) -> DataFrame:
    """Pivot ``resolve_cells_as_of`` rows into series with one block of ``years`` per cutoff.

    Rows unioned into ``cells`` from another table keep their columns and get a null series.
    """
    elements = [
        f"in_{year}[{block}]" for block in range(len(cutoffs)) for year in years
    ]
    group_cols = cells.drop("kpi_year", "code_number", "by_cutoff").columns
    return (
        cells.groupBy(*group_cols, "code_number")
        .agg(
            *[
                expr(f"max(IF(kpi_year = {y}, by_cutoff, NULL)) AS in_{y}")
                for y in years
            ]
        )
        .select(
            *group_cols,
            element_at(typed_literal(codes, "array<string>"), col("code_number")).alias(
                "kpi_code"
            ),
            expr(
                f"IF(code_number IS NULL, NULL, array({', '.join(elements)})) AS series"
            ),
        )
    )


def upsert_cells(stored_values: DataFrame, fetched_values: DataFrame) -> DataFrame:
    """Upsert fetched cells into stored cells, recording each cell's outcome in ``action``."""
    payload = struct("number", "moment")
    stored = resolve_typed_cells(stored_values).select(
        *CELL_KEY, payload.alias("stored")
    )
    fetched = resolve_typed_cells(fetched_values).select(
        *CELL_KEY, payload.alias("fetched")
    )
    return stored.join(fetched, CELL_KEY, "full").selectExpr(
        *CELL_KEY,
        "coalesce(fetched, stored).number AS number",
        "coalesce(fetched, stored).moment AS moment",
        """CASE WHEN stored IS NULL THEN 'inserted'
                WHEN fetched IS NULL THEN 'kept'
                WHEN fetched <=> stored THEN 'confirmed'
                ELSE 'updated' END AS action""",
    )


def union_value_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union value tables by column name, keeping duplicates and tagging rows with ``origin``."""
    string_value = col("value").cast("string")
    tagged_dfs = [
        df.withColumns({"origin": lit(origin), "value": string_value})
        for origin, df in tables.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )


def _with_readings(
    values: DataFrame, codes: Sequence[str] | None, years: range
) -> DataFrame:
    reading = coalesce(number_of("value"), lit(float("nan")))
    return filter_non_blank_saves(values, codes, years).withColumn("reading", reading)


def _first_readings(conditions: Sequence[str]) -> Column:
    agg_exprs = [
        f"min_by(reading, seq) FILTER (WHERE {condition})" for condition in conditions
    ]
    return expr(f"array({', '.join(agg_exprs)})")
