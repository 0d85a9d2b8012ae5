"""Reports on indicator totals and how imputation affects them."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_if,
    desc,
    explode,
    get,
    grouping_id,
    inline,
    isnull,
    lag,
    lit,
    row_number,
    try_divide,
    when,
)

from panelmend.functions.codes import SERIES_KEY
from panelmend.functions.figures import sum_or_zero
from panelmend.functions.series import history, loaded_numbers
from panelmend.operators.impute import (
    MISSING,
    REPORTED,
    SECTION_CARRY_FORWARD,
    UNSUBMITTED,
    fill_gaps,
    get_gap_reason,
    estimate_from_history,
    was_filled,
)
from panelmend.operators.panel import Panel, spread
from panelmend.operators.release import prepare, add_value_and_source
from panelmend.operators.variants import impute_with_column_gate


def summarize_release(panel: Panel, year: int) -> DataFrame:
    """Summarize the prepared release per measure, with totals and cell counts by method."""
    return panel.indicators.group(prepare(panel, [year]), with_family=True).agg(
        count("method").alias("cells"),
        _count_by_method(REPORTED).alias("reported_cells"),
        count_if(was_filled()).alias("filled_cells"),
        _count_by_method(MISSING).alias("missing_cells"),
        _count_by_method(SECTION_CARRY_FORWARD).alias("section_cells"),
        sum_or_zero("value").alias("total"),
        _sum_imputed().alias("imputed_total"),
    )


def compare_totals_before_after(panel: Panel, year: int) -> DataFrame:
    """Compute unrounded totals before and after imputation for ``year`` and the previous year.

    Both years are imputed from the same window, so the earlier year's means include the later year.
    """
    window_years = panel.policy.window(year)
    target_years = window_years[-2:]
    estimate = estimate_from_history(
        history(panel.policy.lookback), averaged=loaded_numbers(window_years)
    )
    cells = fill_gaps(panel.cells(target_years, window_years), estimate)
    return panel.indicators.group(cells, kpi_year=target_years).agg(
        sum_or_zero("number").alias("total_before"),
        sum_or_zero("filled").alias("total_after"),
        count_if(was_filled()).alias("filled_cells"),
    )


def compute_totals_by_lookback(panel: Panel, year: int, max_lookback: int) -> DataFrame:
    """Compute the release's coverage and totals for each lookback from 1 to ``max_lookback``."""
    lookbacks = list(range(1, max_lookback + 1))
    cells = panel.cells([year], range(year - max_lookback, year + 1)).withColumn(
        "lookback", explode(lit(lookbacks))
    )
    release = add_value_and_source(
        fill_gaps(
            cells, estimate_from_history(history(max_lookback, within=col("lookback")))
        )
    )
    return panel.indicators.group(release, lookback=lookbacks).agg(
        count_if(was_filled()).alias("filled_cells"),
        _count_by_method(MISSING).alias("missing_cells"),
        sum_or_zero("value").alias("total"),
    )


def compute_totals_by_vintage(
    panel: Panel, year: int, cutoffs: Sequence[date]
) -> DataFrame:
    """Compute release totals as of each cutoff, with the ``revision`` since the previous one."""
    cells = spread(panel.rows_as_of(year, cutoffs))
    release = add_value_and_source(
        fill_gaps(cells, estimate_from_history(history(panel.policy.lookback)))
    )
    previous_total = lag("total").over(Window.partitionBy("kpi_code").orderBy("cutoff"))
    return (
        panel.indicators.group(release, cutoff=cutoffs)
        .agg(
            _count_by_method(REPORTED).alias("reported_cells"),
            count_if(was_filled()).alias("filled_cells"),
            sum_or_zero("value").alias("total"),
        )
        .withColumn("revision", col("total") - previous_total)
    )


def compute_gate_effects(panel: Panel, loaded_years: range) -> DataFrame:
    """Compare column-gated imputation with the cell-level rule, per measure.

    Counts the gaps that trigger the gate, the cells it imputes, and how many of those are
    ineligible under the cell-level rule.
    """
    cells = (
        impute_with_column_gate(panel.registered(), loaded_years)
        .where(col("kpi_year") == loaded_years[-1])
        .withColumn("reason", get_gap_reason())
    )
    trigger_count = count_if(col("reason") == UNSUBMITTED)
    is_filled = F.expr("number IS NULL AND filled IS NOT NULL")
    return panel.indicators.group(cells, with_family=True).agg(
        trigger_count.alias("trigger_gaps"),
        (trigger_count > 0).alias("gate_open"),
        count_if(is_filled).alias("gated_fills"),
        count_if(is_filled & isnull("reason")).alias("extra_fills"),
    )


def compute_totals_by_region(panel: Panel, years: range) -> DataFrame:
    """Roll up registered entities' totals by country, zone and overall, with the imputed share."""
    agg_exprs = {
        "entities": count("value"),
        "total": sum_or_zero("value"),
        "imputed_total": _sum_imputed(),
    }
    group_keys = ["kpi_year", "kpi_code", "zone", "iso_3"]
    level = get(lit(["country", "zone", "all"]), bit_count(grouping_id()))
    # Grouping sets replicate their input per level, so pre-aggregate by country.
    return (
        prepare(panel.registered(), years)
        .groupBy(*group_keys)
        .agg(*[expr.alias(name) for name, expr in agg_exprs.items()])
        .groupingSets([group_keys, group_keys[:3], group_keys[:2]], *group_keys)
        .agg(level.alias("level"), *[F.sum(name).alias(name) for name in agg_exprs])
        .select(*group_keys[:2], "level", *group_keys[2:], *agg_exprs)
        .withColumn("imputed_share", try_divide("imputed_total", "total"))
    )


def decompose_yearly_change(panel: Panel, years: range) -> DataFrame:
    """Split each total's year-over-year change into continuing, entering and exiting entities."""
    basis_conditions = {"reported": f"method = '{REPORTED}'", "imputed": "true"}
    year_pairs_sql = ", ".join(
        f"""struct('{basis}' AS basis, {year} AS kpi_year,
                   max(value) FILTER (WHERE kpi_year = {year} AND {condition}) AS now,
                   max(value) FILTER (WHERE kpi_year = {year - 1} AND {condition}) AS before)"""
        for basis, condition in basis_conditions.items()
        for year in years[1:]
    )
    # The cells of a series are already in the same partition, so this groupBy needs no shuffle.
    year_pairs = (
        prepare(panel, years)
        .groupBy(*SERIES_KEY)
        .agg(F.expr(f"array({year_pairs_sql}) AS steps"))
        .select("kpi_code", inline("steps"))
    )
    dropped_value = F.expr("IF(now IS NULL, before, NULL)")
    return panel.indicators.group(
        year_pairs, basis=basis_conditions, kpi_year=years[1:]
    ).agg(
        sum_or_zero(F.expr("now - before")).alias("continuing"),
        sum_or_zero(F.expr("IF(before IS NULL, now, NULL)")).alias("entered"),
        sum_or_zero(dropped_value).alias("dropped"),
        (sum_or_zero("now") - sum_or_zero("before")).alias("change"),
        count(dropped_value).alias("dropouts"),
    )


def get_largest_imputations(panel: Panel, year: int, top_n: int) -> DataFrame:
    """Return the ``top_n`` largest imputed cells per measure, with their share of its total."""
    release = prepare(panel, [year])
    # Spark applies the per-measure limit within each task before shuffling for this window.
    rank = row_number().over(
        Window.partitionBy("kpi_code").orderBy(desc("value"), "doncode")
    )
    top_cells = (
        release.where(was_filled())
        .withColumn("place", rank)
        .where(col("place") <= top_n)
    )
    totals = release.groupBy("kpi_code").agg(F.sum("value").alias("total"))
    return top_cells.join(totals, "kpi_code").selectExpr(
        "kpi_code",
        "place",
        "doncode",
        "nso_don_name",
        "value",
        "try_divide(value, total) AS share",
    )


def _count_by_method(method: str) -> Column:
    return count_if(col("method") == method)


def _sum_imputed() -> Column:
    return sum_or_zero(when(was_filled(), col("value")))
