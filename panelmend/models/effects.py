"""Estimate missing values with a two-way fixed effects model (entity and year)."""

from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, exp, expr, log, posexplode, try_element_at

from panelmend.functions.codes import SERIES_KEY
from panelmend.functions.frames import typed_literal
from panelmend.functions.series import count_non_null, loaded_numbers, mean_non_null
from panelmend.operators.impute import get_gap_reason
from panelmend.operators.panel import Panel
from panelmend.session import materialize


def two_way_estimates(panel: Panel, years: range) -> DataFrame:
    """Fit ``ln(value) = entity effect + year effect`` per measure and estimate final-year gaps.

    Demeaning each series (the within transformation) removes the entity effects from the
    least-squares problem. This leaves one years-by-years linear system per measure, which is built
    in a single aggregation and solved exactly, so no iterative passes over the data are needed.
    """
    log_values = [col(f"log_{i}") for i in range(len(years))]
    # Zero and negative values have a null logarithm, which excludes them from the fit.
    series = materialize(
        panel.registered()
        .cells(years[-1:], years)
        .select(
            *SERIES_KEY,
            get_gap_reason().isNotNull().alias("eligible"),
            *[log(x).alias(f"log_{i}") for i, x in enumerate(loaded_numbers(years))],
        )
    ).withColumns(
        {
            "fitted_years": count_non_null(log_values),
            "mean_log": mean_non_null(log_values),
        }
    )
    year_effects = typed_literal(
        _fit_year_effects(series, len(years)), "map<string, array<double>>"
    )
    detrended = [log_value - col("trend")[i] for i, log_value in enumerate(log_values)]
    return (
        series.where("eligible")
        .withColumn("trend", try_element_at(year_effects, col("kpi_code")))
        .select(
            *SERIES_KEY, "fitted_years", exp(mean_non_null(detrended)).alias("estimate")
        )
    )


def _fit_year_effects(
    series: DataFrame, num_years: int
) -> dict[str, list[float | None]]:
    """Return each measure's year effects, relative to the last year."""
    log_columns = [f"log_{i}" for i in range(num_years)]
    weights_sql = ", ".join(
        f"sum(IF({name} IS NULL, 0, 1 / fitted_years))" for name in log_columns
    )
    # One normal equation per measure and year.
    equations = (
        series.select("*", posexplode(array(*log_columns)).alias("slot", "log"))
        .where("log IS NOT NULL")
        .groupBy("kpi_code", "slot")
        .agg(
            expr(f"array({weights_sql}) AS links"),
            expr("sum(log - mean_log) AS excess"),
        )
        .collect()
    )
    systems = defaultdict(
        lambda: (np.zeros((num_years, num_years)), np.zeros(num_years))
    )
    for equation in equations:
        adjacency, rhs = systems[equation.kpi_code]
        adjacency[equation.slot] = equation.links
        rhs[equation.slot] = equation.excess
    return {
        code: _solve_year_effects(adjacency, rhs)
        for code, (adjacency, rhs) in systems.items()
    }


def _solve_year_effects(adjacency: np.ndarray, rhs: np.ndarray) -> list[float | None]:
    """Solve for the year effects, with the last year's effect fixed at 0.

    Years not connected to the last year through overlapping series are unidentified and get None.
    """
    last_idx = len(rhs) - 1
    connected = np.linalg.matrix_power(adjacency > 0, last_idx + 1)[last_idx]
    free_idx = np.flatnonzero(connected[:last_idx])
    laplacian = np.diag(adjacency.sum(axis=1)) - adjacency
    effects = np.zeros(last_idx + 1)
    effects[free_idx] = np.linalg.solve(
        laplacian[np.ix_(free_idx, free_idx)], rhs[free_idx]
    )
    return [
        float(effect) if is_connected else None
        for effect, is_connected in zip(effects, connected)
    ]
