"""Rule-based imputation of missing cells.

Reported numbers are always kept, including zeros. A registered entity's gap is imputed if the
entity has not submitted that year, or if it is a governance gap and that section was not submitted.
Reach uses the mean of the preceding years; governance and finance carry the latest value forward.
Imputation uses only reported numbers, never other imputed values.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    when,
)

from panelmend.functions.codes import CELL_KEY, SERIES_KEY
from panelmend.functions.series import (
    count_non_null,
    history,
    last_non_null,
    mean_non_null,
)
from panelmend.operators.cells import resolve_typed_cells
from panelmend.operators.panel import Panel
from panelmend.policy import GOVERNANCE, REACH

# Values of ``reason``: why a gap is eligible for imputation.
UNSUBMITTED = "unsubmitted"
SECTION = "section"

# Values of ``method``: how a cell's value was obtained.
REPORTED = "reported"
MEAN = "mean"
CARRY_FORWARD = "carry_forward"
SECTION_CARRY_FORWARD = "section_carry_forward"
MISSING = "missing"


def get_gap_reason() -> Column:
    """Return the reason a cell is eligible for imputation, or null if it is not eligible."""
    section_unsubmitted = (col("family") == GOVERNANCE) & ~col("submitted_governance")
    reason = when(~col("submitted"), UNSUBMITTED).when(section_unsubmitted, SECTION)
    return when(expr("registered AND number IS NULL"), reason)


def was_filled() -> Column:
    """Return whether a cell's ``method`` is an imputation method."""
    return col("method").isin(MEAN, CARRY_FORWARD, SECTION_CARRY_FORWARD)


def estimate_from_history(
    lags: Sequence[Column], averaged: Sequence[Column] | None = None
) -> Column:
    """Return the last non-null value in ``lags``, or their mean for reach measures.

    Pass ``averaged`` to compute the mean over a wider window.
    """
    is_reach = col("family") == REACH
    return when(is_reach, mean_non_null(averaged or lags)).otherwise(
        last_non_null(lags)
    )


def fill_gaps(cells: DataFrame, estimate: Column) -> DataFrame:
    """Impute eligible gaps with ``estimate``, adding ``reason``, ``filled`` and ``method``."""
    reason = col("reason")
    method = (
        when(isnotnull("number"), REPORTED)
        .when(isnull("filled"), MISSING)
        .when(reason == SECTION, SECTION_CARRY_FORWARD)
        .when(col("family") == REACH, MEAN)
        .otherwise(CARRY_FORWARD)
    )
    return (
        cells.withColumn("reason", get_gap_reason())
        .withColumn("filled", coalesce("number", when(reason.isNotNull(), estimate)))
        .withColumn("method", method)
    )


def impute(
    panel: Panel, years: Sequence[int], codes: list[str] | None = None
) -> DataFrame:
    """Impute each of ``years`` from its preceding years, for ``codes`` (default: all measures)."""
    return fill_gaps(
        panel.cells(years, codes=codes),
        estimate_from_history(history(panel.policy.lookback)),
    )


def impute_with_history(panel: Panel, year: int) -> DataFrame:
    """Return the cells of ``year`` after imputation, plus the unmodified lookback cells."""
    window = panel.policy.window(year)
    estimate = when(
        col("kpi_year") == year, estimate_from_history(history(panel.policy.lookback))
    )
    return fill_gaps(panel.cells(window, window), estimate).selectExpr(
        *CELL_KEY, "family", "number AS original", "filled", "method"
    )


def find_eligible_gaps(panel: Panel, year: int) -> DataFrame:
    """Return the cells eligible for imputation, with ``reason`` and a ``history_years`` count."""
    lags = history(panel.policy.lookback)
    gap_cols = {"reason": get_gap_reason(), "history_years": count_non_null(lags)}
    return (
        panel.registered()
        .cells([year])
        .withColumns(gap_cols)
        .where("reason IS NOT NULL")
    )


def find_expiring_imputations(panel: Panel, year: int) -> DataFrame:
    """Return the imputed cells of ``year`` that depend only on the oldest lookback year."""
    lags = history(panel.policy.lookback)
    has_only_oldest = lags[0].isNotNull() & (count_non_null(lags) == 1)
    return impute(panel.registered(), [year]).where(was_filled() & has_only_oldest)


def build_lineage(panel: Panel, year: int) -> DataFrame:
    """Return one row per imputed cell of ``year`` and donor cell used, with the donor's weight."""
    lookback_years = panel.policy.window(year)[:-1]
    reported_years = [
        when(number.isNotNull(), lookback_year)
        for lookback_year, number in zip(lookback_years, history(len(lookback_years)))
    ]
    donor_years = when(
        col("method") == MEAN, array_compact(array(*reported_years))
    ).otherwise(array(last_non_null(reported_years)))
    donor_weights = (
        impute(panel, [year])
        .where(was_filled())
        .select(*SERIES_KEY, "method", donor_years.alias("used"))
        .selectExpr(
            *SERIES_KEY,
            "method",
            "1 / size(used) AS weight",
            "explode(used) AS kpi_year",
        )
    )
    donors = resolve_typed_cells(
        panel.values, panel.indicators.measures, lookback_years
    )
    return donor_weights.join(donors, CELL_KEY).selectExpr(
        *SERIES_KEY,
        "kpi_year AS donor_year",
        "method",
        "first_seq AS donor_seq",
        "number AS donor_number",
        "weight",
    )
