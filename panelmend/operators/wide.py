"""Pivot cells to wide format for spreadsheets: one row per entity and year, one column per code.

Columns are derived from the policy's layout and the catalog, never from the data, so the schema
of a wide table stays stable when an indicator has no reported values.
"""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_position, col, expr, inline, lit, struct

from panelmend.functions.codes import is_date_code, row_key
from panelmend.functions.frames import typed_literal, quote_identifier
from panelmend.functions.parsing import moment_of, number_of
from panelmend.operators.cells import filter_non_blank_saves
from panelmend.operators.panel import Panel, build_entity_year_grid
from panelmend.operators.published import filter_published_measures

_ROW_KEY = ["doncode", "kpi_year"]


def pivot_panel(panel: Panel, years: range) -> DataFrame:
    """Pivot the panel for ``years``, parsing values as numbers, or as timestamps for date codes."""
    layout = panel.policy.measure_layout + panel.policy.status_layout
    codes = _resolve_column_codes(layout, panel.indicators.classified)
    agg_exprs = [
        _aggregate_at_position(
            f"min_by({'moment' if is_date_code(code) else 'number'}, seq)",
            position,
            code,
        )
        for position, code in enumerate(codes, start=1)
    ]
    pivoted = (
        filter_non_blank_saves(panel.values, panel.indicators.classified, years)
        .withColumns(
            {
                "place": _code_position(codes),
                "number": number_of("value"),
                "moment": moment_of("value"),
            }
        )
        .groupBy(*_ROW_KEY)
        .agg(struct(*agg_exprs).alias("answers"))
    )
    return _join_entity_year_grid(pivoted, panel.registry, years).select(
        *_ROW_KEY,
        row_key().alias("row_key"),
        "registered",
        "nso_don_name",
        col("zone").alias("nso_zon_name"),
        "iso_3",
        "answers.*",
    )


def pivot_published(
    published: DataFrame,
    registry: DataFrame,
    measures: Sequence[str],
    years: Sequence[int],
    layout: Sequence[str] = (),
) -> DataFrame:
    """Pivot published values in ``years`` for all registered entities and any others with data."""
    codes = _resolve_column_codes(layout, measures)
    agg_exprs = [
        _aggregate_at_position("min_by(value, seq)", position, code)
        for position, code in enumerate(codes, start=1)
    ]
    pivoted = (
        filter_published_measures(published, measures)
        .where(col("kpi_year").isin(*years))
        .where("doncode IS NOT NULL AND value IS NOT NULL")
        .withColumn("place", _code_position(codes))
        .groupBy(*_ROW_KEY)
        .agg(struct(*agg_exprs).alias("figures"))
    )
    return _join_entity_year_grid(pivoted, registry, years).select(
        *_ROW_KEY, "registered", "figures.*"
    )


def pivot_release(
    release: DataFrame, measures: Sequence[str], layout: Sequence[str] = ()
) -> DataFrame:
    """Pivot one year's release to a value column and a source column per measure."""
    codes = _resolve_column_codes(layout, measures)
    agg_exprs = [
        _aggregate_at_position(agg_sql, position, code + suffix)
        for position, code in enumerate(codes, start=1)
        for agg_sql, suffix in (("max(value)", ""), ("max(source)", "_source"))
    ]
    return (
        release.withColumn("place", _code_position(codes))
        .groupBy("doncode", "nso_don_name")
        .agg(*agg_exprs)
    )


def unpivot_to_saves(wide_df: DataFrame, codes: Sequence[str]) -> DataFrame:
    """Unpivot a wide panel to long-format saves so that wide tables can also be imputed.

    The input must have ``doncode``, ``kpi_year`` and a column named after each of ``codes``.
    """
    cell_structs = [
        struct(
            lit(code).alias("kpi_code"),
            col(quote_identifier(code)).cast("string").alias("value"),
        )
        for code in codes
    ]
    return wide_df.select(lit(0).alias("seq"), *_ROW_KEY, inline(array(*cell_structs)))


def _resolve_column_codes(
    layout: Sequence[str], catalog_codes: Sequence[str]
) -> list[str]:
    codes = list(dict.fromkeys([*layout, *catalog_codes]))
    collisions = [
        name for name, count in Counter(map(str.lower, codes)).items() if count > 1
    ]
    if collisions:
        raise ValueError(
            f"codes that differ only in case cannot both be columns: {collisions}"
        )
    return codes


def _code_position(codes: list[str]) -> Column:
    return array_position(typed_literal(codes, "array<string>"), col("kpi_code"))


def _aggregate_at_position(agg_sql: str, position: int, name: str) -> Column:
    return expr(f"{agg_sql} FILTER (WHERE place = {position})").alias(name.lower())


def _join_entity_year_grid(
    rows: DataFrame, registry: DataFrame, years: Sequence[int]
) -> DataFrame:
    return (
        build_entity_year_grid(registry, years)
        .join(rows, _ROW_KEY, "full")
        .fillna({"registered": False})
    )
