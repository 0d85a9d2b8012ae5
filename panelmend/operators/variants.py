"""Variants of the standard imputation rule: capped mean, column-gated, forced and chained."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    coalesce,
    col,
    count_if,
    isnull,
    when,
)

from panelmend.functions.codes import CELL_KEY, SERIES_KEY
from panelmend.functions.series import (
    count_non_null,
    history,
    last_non_null,
    loaded_numbers,
    mean_non_null,
)
from panelmend.operators.impute import (
    SECTION,
    UNSUBMITTED,
    get_gap_reason,
    estimate_from_history,
)
from panelmend.operators.panel import Panel, spread
from panelmend.policy import REACH, span


def impute_capped_mean(panel: Panel, loaded_years: range) -> DataFrame:
    """Impute the first ``policy.lookback`` gaps of each reach series with the series mean."""
    cells = panel.registered().cells(
        loaded_years, loaded_years, panel.indicators.of_family(REACH)
    )
    return cells.select(
        *CELL_KEY,
        col("number").alias("original"),
        _gap_rank(loaded_years).alias("gap_rank"),
        coalesce(
            "number", _capped_mean_estimate(loaded_years, panel.policy.lookback)
        ).alias("filled"),
    )


def impute_with_column_gate(panel: Panel, loaded_years: range) -> DataFrame:
    """Impute a measure for all entities and years if it has an eligible gap in the last year.

    The first pass is enabled by a gap of an entity that has not submitted. A second pass is enabled
    by a governance gap in an unsubmitted section that the first left unfilled. It forward-fills the
    first pass's output, which is equivalent to a single forward fill over twice the lookback.
    """
    lookback = panel.policy.lookback
    cells = panel.cells(loaded_years, loaded_years)
    num_passes = col("passes")
    estimate = when(
        col("family") == REACH, _capped_mean_estimate(loaded_years, lookback)
    ).otherwise(last_non_null(history(2 * lookback, within=num_passes * lookback)))
    # Safe to broadcast: one row per measure, and the measure count is checked on catalog load.
    pass_counts = broadcast(
        _count_enabled_passes(
            cells.where(col("kpi_year") == loaded_years[-1]), lookback
        )
    )
    return cells.join(pass_counts, "kpi_code", "left").withColumn(
        "filled",
        coalesce("number", when(col("registered") & (num_passes > 0), estimate)),
    )


def impute_forced(panel: Panel, forced_entities: DataFrame, year: int) -> DataFrame:
    """Impute ``forced_entities`` in every loaded year, and other entities by the standard rule."""
    loaded_years = panel.policy.window(year)
    forced_flags = forced_entities.selectExpr("doncode", "true AS listed").distinct()
    rows = (
        panel.rows(loaded_years, loaded_years)
        .join(forced_flags, "doncode", "left")
        .withColumn("forced", F.expr("registered AND listed IS NOT NULL"))
    )
    # A gap in the last year has no later values, so for that year this is the standard estimate.
    estimate = estimate_from_history(
        history(panel.policy.lookback), averaged=loaded_numbers(loaded_years)
    )
    is_eligible = col("forced") | (
        (col("kpi_year") == year) & get_gap_reason().isNotNull()
    )
    return spread(rows).select(
        *CELL_KEY,
        "forced",
        col("number").alias("original"),
        coalesce("number", when(is_eligible, estimate)).alias("filled"),
    )


def impute_chained(panel: Panel, years: range) -> DataFrame:
    """Impute ``years`` in ascending order, using each year's results as history for the next.

    ``depth`` is 0 for a reported value and otherwise one more than the maximum depth of its inputs.
    Each series is pivoted to one row, so this runs as chained projections, not a job per year.
    """
    lookback = panel.policy.lookback
    loaded_years = span(years[0] - lookback, years[-1])
    series = (
        panel.registered()
        .cells(loaded_years, loaded_years)
        .withColumn("eligible", get_gap_reason().isNotNull())
        .groupBy(*SERIES_KEY, "family")
        .agg(
            *[
                F.expr(f"max(IF(kpi_year = {y}, number, NULL)) AS filled_{y}")
                for y in loaded_years
            ],
            *[
                F.expr(f"bool_or(kpi_year = {y} AND eligible) AS eligible_{y}")
                for y in years
            ],
        )
        .selectExpr(
            "*",
            *[f"IF(filled_{y} IS NULL, NULL, 0) AS depth_{y}" for y in loaded_years],
        )
    )
    for year in years:
        series = series.withColumns(
            _build_chained_fill_columns(year, range(year - lookback, year))
        )
    stack_args = ", ".join(f"{y}, filled_{y}, depth_{y}" for y in years)
    cells = series.selectExpr(
        "*", f"stack({len(years)}, {stack_args}) AS (kpi_year, filled, depth)"
    )
    return cells.select(*CELL_KEY, "filled", "depth")


def _build_chained_fill_columns(year: int, lookback_years: range) -> dict[str, Column]:
    depths = [col(f"depth_{y}") for y in lookback_years]
    max_input_depth = when(col("family") == REACH, array_max(array(*depths))).otherwise(
        last_non_null(depths)
    )
    updates = {
        f"filled_{year}": estimate_from_history(
            [col(f"filled_{y}") for y in lookback_years]
        ),
        f"depth_{year}": max_input_depth + 1,
    }
    is_eligible = col(f"eligible_{year}")
    return {
        name: when(is_eligible, expr).otherwise(col(name))
        for name, expr in updates.items()
    }


def _gap_rank(loaded_years: range) -> Column:
    prior_gap_count = col("slot") - count_non_null(history(len(loaded_years)))
    return when(isnull("number"), prior_gap_count + 1)


def _capped_mean_estimate(loaded_years: range, max_gaps: int) -> Column:
    return when(
        _gap_rank(loaded_years) <= max_gaps, mean_non_null(loaded_numbers(loaded_years))
    )


def _count_enabled_passes(target_cells: DataFrame, lookback: int) -> DataFrame:
    """Count the imputation passes (0 to 2) that the target year's gaps enable for each measure."""
    is_section_gap = col("reason") == SECTION
    first_enabled = count_if(col("reason") == UNSUBMITTED) > 0
    remaining_gap_count = count_if(
        is_section_gap & last_non_null(history(lookback)).isNull()
    )
    second_enabled = (
        when(first_enabled, remaining_gap_count).otherwise(count_if(is_section_gap)) > 0
    )
    return (
        target_cells.withColumn("reason", get_gap_reason())
        .groupBy("kpi_code")
        .agg((first_enabled.cast("int") + second_enabled.cast("int")).alias("passes"))
    )
