"""Entity participation in each year's data collection."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_repeat, coalesce, col, expr, lit, when

from panelmend.functions.parsing import number_of
from panelmend.operators.cells import filter_non_blank_saves
from panelmend.operators.panel import normalize_registry
from panelmend.policy import DEFAULT_POLICY, Policy


def build_participation_history(
    values: DataFrame,
    registry: DataFrame,
    years: range,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return one row per registered entity, with its ``zone`` and two per-year boolean arrays.

    ``submitted`` marks the years it submitted, and ``active`` the years it saved a non-blank value.
    """
    is_flag = col("kpi_code") == policy.submitted_flag
    submitted_exprs = [
        f"min_by(flag, seq) FILTER (WHERE is_flag AND kpi_year = {y}) <=> 1"
        for y in years
    ]
    active_exprs = [f"bool_or(kpi_year = {y})" for y in years]
    per_entity = (
        filter_non_blank_saves(values, years=years)
        .withColumns({"is_flag": is_flag, "flag": when(is_flag, number_of("value"))})
        .groupBy("doncode")
        .agg(
            expr(f"array({', '.join(submitted_exprs)}) AS submitted"),
            expr(f"array({', '.join(active_exprs)}) AS active"),
        )
    )
    all_false = array_repeat(lit(False), len(years))
    return (
        normalize_registry(registry)
        .select("doncode", "zone")
        .join(per_entity, "doncode", "left")
        .withColumns(
            {name: coalesce(name, all_false) for name in ("submitted", "active")}
        )
    )
